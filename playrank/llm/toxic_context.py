"""Distinguish abusive uses of a term from mere mentions, based on its context window."""

import re

import numpy as np
import pyarrow as pa

from playrank.llm.arrays import find_row_indices
from playrank.llm.texts import Words, hash_slices

# Each entry is (cue words, words to search before a hit, words to search after it, weight multiplier).
# In order, the entries cover direct address, reported speech or discussion of the term, and negation.
_CONTEXT_CUES = (
    (
        "you your yours yourself youre u ur dich dein deine bist toi tu tú eres usted vous",
        5,
        3,
        1.5,
    ),
    (
        "said says called calls calling wrote quote quoted quoting word words term insult slur means meaning "
        "sagte nannte wort zitat mot traité citation dijo llamó palabra",
        6,
        3,
        0.5,
    ),
    ("not never isn aren wasn weren nobody kein keine jamais nunca", 3, 0, 0.4),
)
_QUOTED_FACTOR = 0.2

# A hit is quoted if it is enclosed by quotation marks on the same line, each within `_QUOTE_WINDOW_BYTES` of it, or if
# its line starts with ">". A straight quote must open before a word and close after one, which distinguishes it from
# an apostrophe.
_QUOTE_WINDOW_BYTES = 240
_OPENING_QUOTE_PATTERN = re.compile(
    r"""(?:(?<![^\s(\[:])["'](?=\S|\Z)|[“„‘«「])(?:[^"'“”‘’«»」\n]|(?<=\w)['’](?=\w))*+\Z"""
)
_CLOSING_QUOTE_PATTERN = re.compile(
    r"""(?:[^"'“”‘’«»」\n]|(?<!\s)['’](?=\w))*+(?:(?<!\s)["'“’](?!\w)|[”»」])"""
)
_BLOCKQUOTE_PATTERN = re.compile(r"\n *>[^\n]*\Z")


def compute_context_weights(
    words: Words, hits: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the context weight of each word in `hits` and whether it is quoted. Windows never span texts."""
    rows = find_row_indices(words.offsets, hits)
    is_quoted = np.array(
        [_is_quoted(words, hit, row) for hit, row in zip(hits.tolist(), rows.tolist())],
        bool,
    )
    weights = np.where(is_quoted, _QUOTED_FACTOR, 1.0)
    for cues, n_before, n_after, factor in _CONTEXT_CUES:
        window = hits[:, None] + np.arange(-n_before, n_after + 1)
        window = window.clip(
            words.offsets[rows, None], words.offsets[rows + 1, None] - 1
        )
        starts = words.starts[window.ravel()]
        ends = words.ends[window.ravel()]
        is_cue = np.isin(
            hash_slices(words.data, starts, ends - starts),
            Words.normalised(pa.array([cues])).hashes(),
        )
        weights[is_cue.reshape(window.shape).any(axis=1)] *= factor
    return weights, is_quoted


def _is_quoted(words: Words, hit: int, row: int) -> bool:
    start = words.starts[hit]
    end = words.ends[hit]
    text_start = words.bounds[row]
    text_end = words.bounds[row + 1]
    before = str(
        words.data[max(start - _QUOTE_WINDOW_BYTES, text_start) : start],
        "utf-8",
        "ignore",
    )
    after = str(
        words.data[end : min(end + _QUOTE_WINDOW_BYTES, text_end)], "utf-8", "ignore"
    )
    if start - text_start <= _QUOTE_WINDOW_BYTES:
        before = "\n" + before
    return bool(
        _CLOSING_QUOTE_PATTERN.match(after)
        and _OPENING_QUOTE_PATTERN.search(before)
        or _BLOCKQUOTE_PATTERN.search(before)
    )
