"""Job entry points.

Each job takes a session and an input directory, and returns a DataFrame. Jobs that also write files take `out_dir`
and publish them there in a single `Store` commit; if `out_dir` is omitted, they write to a temporary directory.
The `*_sql` modules contain DuckDB reference queries that the tests use to verify exact results.
"""
