"""Document fingerprinting with winnowing (Schleimer, Wilkerson and Aiken, 2003).

Each text is normalized to its lowercased letters, marks and digits. A rolling hash is computed for every k-gram, and
the minimum of each sliding window of `window` hashes is selected, with ties going to the rightmost. Two texts that
share `k + window - 1` consecutive normalized characters therefore share a selected hash, and the stored positions
locate the match. Matches shorter than `k` are not detected. Texts are processed independently, so there is no shuffle.
"""

import unicodedata
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playrank.llm.arrays import (
    is_new,
    counts_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
    rolling_hashes,
    sliding_min,
)
from playrank.llm.texts import (
    code_points,
    list_array,
    map_code_points,
    struct_array,
    make_text_udf,
)

K = 16
WINDOW = 35

_FINGERPRINT_SCHEMA = "hashes array<long>, positions array<int>"
_BLOCK_BYTES = 2**16
_LOW_32_BITS_MASK = np.uint64(2**32 - 1)


def fingerprint_documents(
    docs: DataFrame, k: int = K, window: int = WINDOW
) -> DataFrame:
    """Return `doc_id` and `fingerprint` for each row.

    Null ids and duplicate rows are preserved, other columns are dropped, and empty input returns no rows.
    """
    return docs.select("doc_id", fingerprint("text", k, window).alias("fingerprint"))


def fingerprint(text: Column | str, k: int = K, window: int = WINDOW) -> Column:
    """Return a struct of the selected `hashes` in text order and their code point `positions` in the original text.

    Texts are never truncated. A text shorter than one window still gets its minimum hash, and one shorter than `k` gets
    a single hash of its whole content. A null text, or one without letters or digits, gets no hashes.
    """
    if min(k, window) < 1:
        raise ValueError("k and window must be at least 1")
    return make_text_udf(
        partial(_winnow, k=k, window=window), _FINGERPRINT_SCHEMA, _BLOCK_BYTES
    )(text)


def jaccard_similarity(left: Column, right: Column) -> Column:
    """Return the Jaccard similarity of two fingerprints' hash sets, or 1 if both are empty."""
    union_size = F.size(F.array_union(left["hashes"], right["hashes"]))
    return F.coalesce(
        F.try_divide(
            F.size(F.array_intersect(left["hashes"], right["hashes"])), union_size
        ),
        F.lit(1.0),
    )


def shared_positions(left_column: str, right_column: str) -> Column:
    """For each hash common to two fingerprint columns, return its first position in the `left` and `right` texts."""
    left = F.col(left_column)
    right = F.col(right_column)

    def first_position(side: Column, shared_hash: Column) -> Column:
        return F.element_at(
            side["positions"], F.array_position(side["hashes"], shared_hash).cast("int")
        )

    return F.transform(
        F.array_intersect(left["hashes"], right["hashes"]),
        lambda h: F.struct(
            first_position(left, h).alias("left"),
            first_position(right, h).alias("right"),
        ),
    )


def _winnow(texts: pa.Array, k: int, window: int) -> pa.StructArray:
    codepoints, text_offsets = code_points(texts)
    char_hashes = map_code_points(codepoints, _hash_character, np.uint64)
    valid_indices = np.flatnonzero(char_hashes != 0)
    offsets = np.searchsorted(valid_indices, text_offsets)
    lengths = np.diff(offsets)

    # Zero-pad each text so that its k-grams and windows do not overlap the next text.
    padding = k + window
    padded = np.insert(char_hashes[valid_indices], np.repeat(offsets[1:], padding), 0)
    starts = counts_to_offsets(lengths + padding)[:-1]
    hashes = rolling_hashes(np.append(padded, np.zeros(k - 1, np.uint64)), k)
    n_grams = np.maximum(lengths - k + 1, lengths > 0)
    n_windows = np.maximum(n_grams - window + 1, lengths > 0)

    # Compare hashes by their upper 32 bits. The lower 32 bits hold the inverted index, so ties go to the rightmost.
    sort_keys = (hashes | _LOW_32_BITS_MASK) - np.arange(len(hashes), dtype=np.uint64)
    sort_keys[concat_ranges(starts + n_grams, lengths + padding - n_grams)] = np.iinfo(
        np.uint64
    ).max
    window_mins = sliding_min(sort_keys, window)
    is_selected = np.append(is_new(window_mins), np.zeros(window - 1, bool))
    is_selected[starts] = True
    is_selected[concat_ranges(starts + n_windows, lengths + padding - n_windows)] = (
        False
    )
    selected = (~window_mins[np.flatnonzero(is_selected)] & _LOW_32_BITS_MASK).astype(
        np.int64
    )

    list_offsets = np.append(np.searchsorted(selected, starts), len(selected))
    row_indices = offsets_to_row_indices(list_offsets)
    positions = (
        valid_indices[selected - row_indices * padding] - text_offsets[row_indices]
    )
    return struct_array(
        hashes=list_array(list_offsets, hashes[selected].view(np.int64)),
        positions=list_array(list_offsets, positions.astype(np.int32)),
    )


def _hash_character(character: str) -> int:
    """Return a case-insensitive 64-bit hash of a letter, mark or digit, or 0 for any other character."""
    return (
        xxhash.xxh64_intdigest(character.lower().encode())
        if unicodedata.category(character)[0] in "LMN"
        else 0
    )
