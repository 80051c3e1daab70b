"""Text utilities: Spark column expressions, and byte- and word-level processing within a task.

Tasks process rows in small blocks, so memory usage depends on the longest text rather than the partition size.
"""

import unicodedata
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playrank.llm.arrays import (
    GOLDEN_RATIO_64,
    mix64,
    counts_to_offsets,
    slice_by_size,
    concat_ranges,
)

BLOCK_BYTES = 2**18

# Per-row overhead counted towards the block size, so that blocks of empty texts are also bounded.
_ROW_OVERHEAD_BYTES = 32

_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)
_SEPARATOR, _LETTER, _IDEOGRAPH = range(3)


def whole_text(text: Column | str = "text") -> Column:
    """Return the text, replacing null with the empty string and invalid UTF-8 with the replacement character."""
    column = F.col(text) if isinstance(text, str) else text
    return F.coalesce(F.make_valid_utf8(column.cast("string")), F.lit(""))


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select only `doc_id` and `whole_text` to avoid name collisions with an operator's own columns."""
    return docs.select(F.col("doc_id").cast("long"), whole_text().alias("text"))


def text_digest(text: Column | str = "text") -> Column:
    """Return the first 16 bytes of the SHA-256 of `whole_text`, used as a join key in place of the text."""
    return F.unhex(F.left(F.sha2(whole_text(text), 256), F.lit(32)))


def semi_join_docs(
    docs: DataFrame, doc_keys: DataFrame, once: bool = False
) -> DataFrame:
    """Return the rows of `docs` whose `doc_id` and `text_digest` are in `doc_keys`, deduplicated by key if `once`."""
    join_key, matched = _join_on_id_and_digest(docs, doc_keys, "left_semi")
    return (matched.dropDuplicates([join_key]) if once else matched).drop(join_key)


def anti_join_docs(docs: DataFrame, doc_keys: DataFrame) -> DataFrame:
    """Return the rows of `docs` whose `doc_id` and `text_digest` are not in `doc_keys`."""
    join_key, unmatched = _join_on_id_and_digest(docs, doc_keys, "left_anti")
    return unmatched.drop(join_key)


def _join_on_id_and_digest(
    docs: DataFrame, doc_keys: DataFrame, how: str
) -> tuple[str, DataFrame]:
    """Join on a struct key so that null ids match. The key's name is longer than any in `docs` to avoid collisions."""
    join_key = "_" * (1 + max(map(len, docs.columns)))
    key_expr = F.struct(
        F.col("doc_id").cast("long").alias("doc_id"), text_digest().alias("digest")
    )
    return join_key, docs.withColumn(join_key, key_expr).join(
        doc_keys.select(F.struct("doc_id", "digest").alias(join_key)), join_key, how
    )


def blocks(
    batches: Iterable[pa.RecordBatch], block_bytes: int = BLOCK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into blocks with about `block_bytes` bytes in their `text` column."""
    for batch in batches:
        for chunk in slice_by_size(
            byte_lengths(batch["text"]) + _ROW_OVERHEAD_BYTES, block_bytes
        ):
            yield batch[chunk]


def make_text_udf(
    kernel: Callable[..., pa.Array], return_type: str, block_bytes: int = BLOCK_BYTES
) -> Callable[..., Column]:
    """Wrap a function of non-null Arrow string arrays as a UDF over text columns, applied block by block."""

    def apply(*texts: pa.Array) -> pa.Array:
        chunks = list(
            slice_by_size(
                sum(map(byte_lengths, texts)) + _ROW_OVERHEAD_BYTES, block_bytes
            )
        ) or [slice(0)]
        return pa.concat_arrays(
            [kernel(*(column[chunk] for column in texts)) for chunk in chunks]
        )

    return lambda *columns: F.arrow_udf(apply, return_type)(*map(whole_text, columns))


def struct_array(**fields) -> pa.StructArray:
    """Build a struct array from Arrow or NumPy arrays, one per field."""
    return pa.record_batch(fields).to_struct_array()


def list_array(offsets: np.ndarray, values) -> pa.ListArray:
    """Build an Arrow list array from offsets and flattened values."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def binary_array(offsets: np.ndarray, data: np.ndarray) -> pa.BinaryArray:
    """Build an Arrow binary array from offsets and concatenated bytes."""
    buffers = [None, pa.array(offsets, pa.int32()).buffers()[1], pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def byte_lengths(texts: pa.Array) -> np.ndarray:
    """Return the length of each text in UTF-8 bytes."""
    return pc.binary_length(texts).to_numpy().astype(np.int64)


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the concatenated bytes of all texts, and their offsets."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points of all texts, and their offsets."""
    concatenated = str(utf8_bytes(texts)[0], "utf-8")
    return np.frombuffer(
        concatenated.encode("utf-32-le"), np.uint32
    ), counts_to_offsets(pc.utf8_length(texts).to_numpy())


def map_code_points(
    char_codes: np.ndarray, func: Callable[[str], int], dtype: type
) -> np.ndarray:
    """Map `func` over code points, calling it once per distinct character."""
    char_codes = char_codes.astype(np.intp, copy=False)
    lookup = np.zeros(char_codes.max(initial=0) + 1, dtype)
    lookup[char_codes] = 1
    distinct_codes = np.flatnonzero(lookup)
    lookup[distinct_codes] = [func(chr(code)) for code in distinct_codes.tolist()]
    return lookup[char_codes]


def hash_slices(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Compute a 64-bit hash of each slice of `data`, reading eight bytes at a time."""
    uint64_view = np.ndarray(
        len(data) + 1, "<u8", np.concatenate([data, np.zeros(8, np.uint8)]), strides=1
    )
    hashes = (
        uint64_view[starts] & _LOW_BYTE_MASKS.take(lengths, mode="clip")
    ) + lengths.astype(np.uint64) * GOLDEN_RATIO_64
    long_idx = np.flatnonzero(lengths > 8)
    counts = (lengths[long_idx] - 1) >> 3
    tail_offsets = concat_ranges(1, counts) << 3
    tail = uint64_view[np.repeat(starts[long_idx], counts) + tail_offsets]
    tail &= _LOW_BYTE_MASKS.take(
        np.repeat(lengths[long_idx], counts) - tail_offsets, mode="clip"
    )
    hashes[long_idx] += np.add.reduceat(
        mix64(tail + tail_offsets.astype(np.uint64) * GOLDEN_RATIO_64),
        counts_to_offsets(counts)[:-1],
    )
    return mix64(hashes)


@dataclass(frozen=True)
class Words:
    """A batch of tokenized texts, where word `i` is `data[starts[i]:ends[i]]`.

    `bounds` holds the text boundaries as byte offsets, and `offsets` holds them as word indices.
    """

    data: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def verbatim(cls, texts: pa.Array) -> "Words":
        """Tokenize on ASCII whitespace, without normalization."""
        data, bounds = utf8_bytes(texts)
        return cls._of_runs(data, bounds, (data != 0x20) & (data - 0x09 > 4), bounds)

    @classmethod
    def normalised(cls, texts: pa.Array, also: bytes = b"") -> "Words":
        """Lowercase and tokenize into runs of letters, combining marks, digits and the ASCII characters in `also`.

        Chinese and Japanese are written without spaces, so each of their characters is treated as a word.
        """
        data, bounds = utf8_bytes(pc.utf8_lower(texts))
        in_word = (data - ord("a") < 26) | (data - ord("0") < 10) | (data >= 0x80)
        for byte in also:
            in_word |= data == byte
        starts, widths, char_classes = _find_multibyte_characters(data)
        in_word[
            concat_ranges(
                starts[char_classes == _SEPARATOR], widths[char_classes == _SEPARATOR]
            )
        ] = False
        is_ideograph = char_classes == _IDEOGRAPH
        return cls._of_runs(
            data,
            bounds,
            in_word,
            np.concatenate(
                [bounds, starts[is_ideograph], (starts + widths)[is_ideograph]]
            ),
        )

    @classmethod
    def _of_runs(
        cls,
        data: np.ndarray,
        bounds: np.ndarray,
        in_word: np.ndarray,
        breaks: np.ndarray,
    ) -> "Words":
        continues_word = np.zeros(len(data) + 1, bool)
        continues_word[1:-1] = in_word[1:] & in_word[:-1]
        continues_word[breaks] = False
        starts = np.flatnonzero(in_word > continues_word[:-1])
        return cls(
            data,
            bounds,
            starts,
            np.flatnonzero(in_word > continues_word[1:]) + 1,
            np.searchsorted(starts, bounds),
        )

    def counts(self) -> np.ndarray:
        """Return the word count of each text."""
        return np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        return hash_slices(self.data, self.starts, self.ends - self.starts)

    def strings(self, selection: np.ndarray | slice = slice(None)) -> pa.StringArray:
        """Return the selected words as an Arrow string array."""
        words_and_gaps = binary_array(
            np.append(0, np.column_stack([self.starts, self.ends])), self.data
        )
        return words_and_gaps.take(
            np.arange(1, len(words_and_gaps), 2)[selection]
        ).view(pa.string())

    def joined(
        self, selection: np.ndarray | slice, offsets: np.ndarray
    ) -> pa.StringArray:
        """Group the selected words by `offsets` and join each group with single spaces."""
        return pc.binary_join(list_array(offsets, self.strings(selection)), " ")


def _find_multibyte_characters(
    data: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the byte offset, byte width and character class of each non-ASCII character."""
    starts = np.flatnonzero(data >= 0xC0)
    widths = 2 + (data[starts] >= 0xE0) + (data[starts] >= 0xF0)
    char_codes = data[starts] & (0x7F >> widths)
    for i in range(1, widths.max(initial=0)):
        char_codes = np.where(
            i < widths,
            char_codes << 6 | data.take(starts + i, mode="clip") & 0x3F,
            char_codes,
        )
    return starts, widths, map_code_points(char_codes, _classify_character, np.int8)


def _classify_character(character: str) -> int:
    if unicodedata.category(character)[0] not in "LMN":
        return _SEPARATOR
    return (
        _IDEOGRAPH
        if unicodedata.name(character, "").startswith(("CJK", "HIRAGANA", "KATAKANA"))
        else _LETTER
    )
