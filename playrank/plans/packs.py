"""A join that shuffles rows as packs: small tables serialized to Parquet.

A play takes about ten bytes in Parquet but several times that as a shuffled row, which repeats its keys and artist
name. Here a task emits one row per bucket instead, holding many plays as compressed columns.
"""

import math
from collections.abc import Iterable, Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from playrank.session import task_slots

# Approximate per-task limits on lookup rows in memory and on buffered bytes of fact rows.
KEYS_PER_BUCKET = 250_000
BUFFER_BYTES = 2**25

_PACK_SCHEMA = "bucket int, pack binary"


def packed_join(
    facts: DataFrame, lookup: DataFrame, key: str, salt_col: str, n_keys: int
) -> DataFrame:
    """Inner join `facts` to a lookup table with `n_keys` keys.

    Lookup rows with the same key must differ only in `salt_col`, which is dropped from the result.
    """
    slots = task_slots(facts.sparkSession)
    n_buckets = slots * max(math.ceil(n_keys / KEYS_PER_BUCKET / slots), 1)
    value_fields = [
        field
        for df in (facts, lookup)
        for field in df.schema
        if field.name not in (key, salt_col)
    ]
    schema = StructType([facts.schema[key], *value_fields]).toNullable()

    def pack_side(df: DataFrame, is_fact: bool) -> DataFrame:
        bucket = F.pmod(F.xxhash64(key, F.col(salt_col).cast("long")), F.lit(n_buckets))
        return pack_rows(df, df.drop(salt_col).columns, bucket).withColumn(
            "of_facts", F.lit(is_fact)
        )

    def join_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packed_rows = (row for batch in batches for row in zip(*batch.columns))
        lookup_bucket = None
        for (bucket, is_fact), rows in groupby(
            packed_rows, lambda row: (row[0].as_py(), row[2].as_py())
        ):
            tables = (read_pack(row[1].as_buffer()) for row in rows)
            if not is_fact:
                lookup_bucket = bucket
                lookup_table = pa.concat_tables(tables).combine_chunks()
            elif lookup_bucket == bucket:
                for chunk in _buffer_tables(tables):
                    indices = pc.index_in(
                        chunk[key], lookup_table[key], skip_nulls=True
                    )
                    left = chunk.filter(indices.is_valid())
                    right = lookup_table.drop_columns(key).take(indices.drop_null())
                    joined = pa.table(
                        left.columns + right.columns,
                        left.column_names + right.column_names,
                    )
                    yield from joined.select(schema.names).combine_chunks().to_batches()

    partitioned = (
        pack_side(lookup, False)
        .unionByName(pack_side(facts, True))
        .repartitionById(n_buckets, "bucket")
    )
    return partitioned.sortWithinPartitions("bucket", "of_facts").mapInArrow(
        join_partition, schema
    )


def pack_rows(
    df: DataFrame, columns: Iterable[Column | str], bucket: Column
) -> DataFrame:
    """Serialize each partition's `columns` into `bucket, pack` rows, each a Parquet table of rows from one bucket."""
    return df.select(*columns, bucket.alias("_bucket")).mapInArrow(
        _pack_batches, _PACK_SCHEMA
    )


def read_pack(pack: bytes | pa.Buffer) -> pa.Table:
    """Deserialize a pack into an Arrow table."""
    return pq.ParquetFile(pa.BufferReader(pack)).read(use_threads=False)


def _pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for table in _buffer_tables(map(pa.table, batches)):
        buckets, counts = np.unique(table["_bucket"].to_numpy(), return_counts=True)
        table = table.combine_chunks().sort_by("_bucket").drop_columns("_bucket")
        dictionary_cols = [
            field.name
            for field in table.schema
            if not pa.types.is_primitive(field.type)
        ]
        # With byte stream split encoding, the high bytes of ids and counts compress to almost nothing.
        integer_cols = [
            field.name for field in table.schema if pa.types.is_integer(field.type)
        ]
        encodings = {
            "use_dictionary": dictionary_cols,
            "use_byte_stream_split": integer_cols,
        }
        for bucket, end, count in zip(buckets, counts.cumsum(), counts):
            sink = pa.BufferOutputStream()
            pq.write_table(
                table[end - count : end],
                sink,
                compression="zstd",
                write_statistics=False,
                **encodings,
            )
            yield pa.record_batch(
                {
                    "bucket": np.array([bucket], np.int32),
                    "pack": [sink.getvalue().to_pybytes()],
                }
            )


def _buffer_tables(tables: Iterable[pa.Table]) -> Iterator[pa.Table]:
    buffer, n_bytes = [], 0
    for table in tables:
        buffer.append(table)
        if (n_bytes := n_bytes + table.nbytes) >= BUFFER_BYTES:
            combined = pa.concat_tables(buffer)
            buffer = []
            n_bytes = 0
            yield combined
    if buffer:
        yield pa.concat_tables(buffer)
