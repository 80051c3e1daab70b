"""Normalize obfuscations that edit distance would miss: leetspeak, elongated words and invisible characters."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from playrank.llm.arrays import (
    is_new,
    counts_to_offsets,
    offsets_to_row_indices,
    run_offsets,
)
from playrank.llm.texts import Words, binary_array, utf8_bytes

# Maps leetspeak digits and symbols to the letters they represent.
_LEETSPEAK_TABLE = bytes.maketrans(b"013457@$", b"oieastas")
_SYMBOLS = "@$*"

# Soft hyphens, zero-width spaces and other Unicode format characters.
_INVISIBLE_CHAR_PATTERN = r"\p{Cf}"

# Minimum run length for collapsing a repeated letter, and maximum length of words exempted as possible abbreviations.
_DRAWN_OUT, _ABBREVIATION_BYTES = 3, 4


def tokenize_and_normalize(texts: pa.Array) -> tuple[Words, pa.Array, np.ndarray]:
    """Return the tokenized words, their vocabulary after `normalize_spellings`, and each word's vocabulary index."""
    words = Words.normalised(
        pc.replace_substring_regex(texts, _INVISIBLE_CHAR_PATTERN, ""),
        also=_SYMBOLS.encode(),
    )
    raw = words.strings().dictionary_encode()
    normalized = normalize_spellings(raw.dictionary).dictionary_encode()
    return words, normalized.dictionary, normalized.indices.take(raw.indices).to_numpy()


def normalize_spellings(words: pa.Array) -> pa.Array:
    """Decode leetspeak and collapse elongated letter runs in lowercase words. Numbers are preserved."""
    # Strip trailing symbols and leading asterisks, which do not represent letters.
    trimmed = pc.utf8_ltrim(pc.utf8_rtrim(words, _SYMBOLS), "*")
    data, offsets = utf8_bytes(trimmed)
    letters = np.frombuffer(data.tobytes().translate(_LEETSPEAK_TABLE), np.uint8)
    word_idx = offsets_to_row_indices(offsets)
    is_run_start = is_new(letters) | is_new(word_idx)
    run_lengths = np.diff(run_offsets(is_run_start))
    is_elongated = (
        np.repeat(run_lengths >= _DRAWN_OUT, run_lengths)
        & (letters < 0x80)
        & (np.diff(offsets) > _ABBREVIATION_BYTES)[word_idx]
    )
    keep_mask = is_run_start | ~is_elongated
    normalized = binary_array(
        counts_to_offsets(keep_mask)[offsets], letters[keep_mask]
    ).view(pa.string())
    return pc.if_else(pc.ascii_is_decimal(trimmed), trimmed, normalized)
