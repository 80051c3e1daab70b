"""Corpus pipeline: quality filtering, near-deduplication, decontamination, secret redaction and tokenization.

Each stage takes a session, the previous stage's output, and the directory containing the `labels` and `benchmark`
tables. All stages except the last preserve their input columns, including extra ones. Null text is treated as empty,
long text is not truncated, null ids pass through, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from playrank.cli import main
from playrank.llm.bpe import Tokenizer, encode_documents
from playrank.llm.decontamination import drop_contaminated
from playrank.llm.near_dedup import drop_near_duplicates
from playrank.llm.quality import fit_quality_model
from playrank.llm.secret_scan import redact_documents
from playrank.llm.tables import SOUND, read_quality_grades, read_table, read_texts
from playrank.plans.staging import create_scratch_folder, scratch_scope


def select_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents predicted to be low quality. Duplicates are kept or dropped together. No-op without labels."""
    return fit_quality_model(docs, read_quality_grades(spark, sf_dir)).select_documents(
        docs, min_grade=SOUND
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate repeated rows and identical or near-identical texts, keeping one row with the lowest id per group."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item. No-op if the benchmark is empty.

    Duplicate rows are kept or dropped together. The search space is fitted on all passages of the input documents.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials with a placeholder and recompute `n_chars`. No rows are dropped."""
    return redact_documents(docs)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return `doc_id, token_ids, n_tokens` for each row, using the byte-level vocabulary in $TOKENIZER_DIR."""
    return encode_documents(docs, Tokenizer.load())


STAGES = [
    ("quality_classifier", select_by_quality),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", decontaminate),
    ("secret_scan", redact_secrets),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table.

    Each stage's output is written as Parquet to the shared checkpoint directory and read back, so losing an executor
    recomputes at most part of one stage. A stage's input and scratch tables are deleted once its output is written.
    """
    docs = read_texts(spark, sf_dir)
    previous_checkpoint = None
    for name, stage_fn in STAGES:
        checkpoint = create_scratch_folder(spark)
        with scratch_scope():
            result = stage_fn(spark, docs, sf_dir)
            result.write.parquet(f"{checkpoint.path}/{name}")
        if previous_checkpoint:
            previous_checkpoint.remove()
        docs = spark.read.schema(result.schema).parquet(f"{checkpoint.path}/{name}")
        previous_checkpoint = checkpoint
    return docs


if __name__ == "__main__":
    main(jobs={"run": run})
