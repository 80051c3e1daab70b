from playrank.cli import discover_jobs, main
from playrank.llm import jobs

if __name__ == "__main__":
    main(jobs=discover_jobs(jobs))
