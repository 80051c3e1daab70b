"""Shuffle large numbers of small records as compressed, packed rows.

A ten-byte record takes several times its size as a Spark row. To avoid that overhead, each task packs all its records
for a bucket into one row, and each bucket is then processed as a single NumPy array. When there are so many buckets
that a packed row would hold only a few records, the shuffle runs in two stages: first by bucket group, then by bucket.

Full texts are shuffled as ordinary rows but are also compressed, because Spark's default LZ4 saves little on prose.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playrank.llm.arrays import is_new, slice_by_size, run_offsets
from playrank.llm.texts import BLOCK_BYTES, blocks
from playrank.session import shuffle_partitions

PACKED_SCHEMA = "bucket long, numbers binary, texts binary"
FRAME_SCHEMA = "doc_id long, frame binary"

# Maximum number of buckets for a single-stage shuffle.
MAX_DIRECT_BUCKETS = 2**15

_COMPRESSION_BATCH_BYTES = 2**22
_RELAYED_BYTES = 2**24
_ADDRESS_DTYPE = np.dtype("u4")


def compute_bucket_count(
    spark: SparkSession, total_size: int, max_bucket_size: int
) -> int:
    """Return the bucket count that keeps buckets within `max_bucket_size` and divides evenly across partitions."""
    n_partitions = shuffle_partitions(spark)
    return n_partitions * max(math.ceil(total_size / max_bucket_size / n_partitions), 1)


def rebatch_records(
    chunks: Iterable[np.ndarray], batch_size: int
) -> Iterator[np.ndarray]:
    """Concatenate small record arrays into batches of about `batch_size` records."""
    buffer, count = [], 0
    for chunk in chunks:
        buffer.append(chunk)
        count += len(chunk)
        if count >= batch_size:
            records = np.concatenate(buffer)
            buffer = []
            count = 0
            yield records
    if count:
        yield np.concatenate(buffer)


def compress_texts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compress `doc_id, text` rows into `FRAME_SCHEMA` rows. Identical texts produce identical Zstandard frames."""
    compress = zstandard.ZstdCompressor(level=1).compress
    for block in blocks(batches, _COMPRESSION_BATCH_BYTES):
        frames = pa.array(
            (compress(text.as_buffer()) for text in block["text"]), pa.binary()
        )
        yield pa.record_batch({"doc_id": block["doc_id"], "frame": frames})


def decompress_blocks(
    batches: Iterable[pa.RecordBatch], block_bytes: int = BLOCK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Decompress `frame` into a new binary `text` column, yielding blocks of about `block_bytes` bytes of text."""
    decompress = zstandard.ZstdDecompressor().decompress
    for batch in batches:
        frames = [frame.as_buffer() for frame in batch["frame"]]
        for chunk in slice_by_size(
            np.fromiter(map(zstandard.frame_content_size, frames), np.int64),
            block_bytes,
        ):
            yield batch[chunk].append_column(
                "text", pa.array(map(decompress, frames[chunk]), pa.binary())
            )


@dataclass(frozen=True)
class Exchange:
    """A bucketed shuffle of records with numeric fields and an optional trailing byte array."""

    record: np.dtype
    n_buckets: int

    def packs(self, records: np.ndarray, shuffle_keys: np.ndarray) -> pa.RecordBatch:
        """Pack records into `PACKED_SCHEMA` rows within a task. Records with equal `shuffle_keys` share a bucket."""
        rows = records.view(np.uint8).reshape(-1, records.itemsize)
        buckets = shuffle_keys % self.n_buckets
        if self.n_buckets <= MAX_DIRECT_BUCKETS:
            return _pack(rows, buckets, self._number_bytes)
        prefixed_rows = np.hstack(
            [buckets.astype(_ADDRESS_DTYPE)[:, None].view(np.uint8), rows]
        )
        return _pack(
            prefixed_rows,
            buckets // math.isqrt(self.n_buckets),
            _ADDRESS_DTYPE.itemsize + self._number_bytes,
        )

    def per_bucket(
        self, packed: DataFrame, func: Callable[[np.ndarray], dict], schema: str
    ) -> DataFrame:
        """Shuffle the packed rows and apply `func` to each bucket's records to produce the columns in `schema`."""

        def process_bucket(bucket: pa.Table) -> pa.Table:
            rows = np.concatenate(
                list(self._unpack(bucket.to_batches(), self._number_bytes))
            )
            return pa.table(func(rows.ravel().view(self.record)))

        if self.n_buckets > MAX_DIRECT_BUCKETS:
            packed = (
                packed.hint("rebalance", "bucket")
                .sortWithinPartitions("bucket")
                .mapInArrow(self._relay, PACKED_SCHEMA)
            )
        n_partitions = shuffle_partitions(packed.sparkSession)
        partitioned = packed.withColumn(
            "task", (F.col("bucket") % n_partitions).cast("int")
        ).repartitionById(n_partitions, "task")
        return partitioned.groupBy("task", "bucket").applyInArrow(
            process_bucket, schema
        )

    @property
    def _number_bytes(self) -> int:
        return self.record.itemsize - (
            self.record[-1].itemsize if self.record[-1].shape else 0
        )

    def _relay(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpacked = self._unpack(batches, _ADDRESS_DTYPE.itemsize + self._number_bytes)
        for prefixed_rows in rebatch_records(
            unpacked, _RELAYED_BYTES // self.record.itemsize
        ):
            bucket_prefixes, rows = np.hsplit(prefixed_rows, [_ADDRESS_DTYPE.itemsize])
            yield _pack(
                rows, bucket_prefixes.ravel().view(_ADDRESS_DTYPE), self._number_bytes
            )

    def _unpack(
        self, batches: Iterable[pa.RecordBatch], numeric_bytes: int
    ) -> Iterator[np.ndarray]:
        """Decompress each packed row into a byte matrix with one row per record."""
        decompress = zstandard.ZstdDecompressor().decompress
        text_bytes = self.record.itemsize - self._number_bytes
        for batch in batches:
            for payloads in zip(batch["numbers"], batch["texts"]):
                numbers, texts = (
                    np.frombuffer(decompress(payload.as_buffer()), np.uint8)
                    for payload in payloads
                )
                rows = np.empty(
                    (len(numbers) // numeric_bytes, numeric_bytes + text_bytes),
                    np.uint8,
                )
                rows[:, :numeric_bytes] = numbers.reshape(numeric_bytes, -1).T
                rows[:, numeric_bytes:] = texts.reshape(len(rows), text_bytes)
                yield rows


def _pack(rows: np.ndarray, buckets: np.ndarray, numeric_bytes: int) -> pa.RecordBatch:
    """Compress records into one row per bucket. For best compression, numbers are byte-transposed and text is not."""
    order = np.argsort(
        buckets.astype(np.min_scalar_type(buckets.max(initial=0))), kind="stable"
    )
    rows, buckets = rows.take(order, axis=0), buckets[order]
    offsets = run_offsets(is_new(buckets)).tolist()
    groups = [rows[start:end] for start, end in pairwise(offsets)]
    compress = zstandard.ZstdCompressor(level=3).compress
    return pa.record_batch(
        {
            "bucket": buckets[offsets[:-1]].astype(np.int64),
            "numbers": pa.array(
                (compress(group[:, :numeric_bytes].T.tobytes()) for group in groups),
                pa.binary(),
            ),
            "texts": pa.array(
                (compress(group[:, numeric_bytes:].tobytes()) for group in groups),
                pa.binary(),
            ),
        }
    )
