"""Byte-level byte-pair encoding (BPE) and decoding that matches the output of tiktoken.

Each task pretokenizes a block of texts into pieces and encodes each distinct piece once. Pieces of similar length are
batched as the rows of a padded matrix. Each iteration merges the leftmost lowest-rank pair in every row, shrinks the
matrix by one column, and looks up the two new adjacent pairs in a hash table. No shuffle is required.
"""

import base64
import heapq
import os
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playrank.llm.arrays import (
    GOLDEN_RATIO_64,
    counts_to_offsets,
    slice_by_size,
    concat_ranges,
)
from playrank.llm.texts import (
    binary_array,
    code_points,
    list_array,
    map_code_points,
    make_text_udf,
    utf8_bytes,
)

# The pretokenization pattern that the 50k byte-level vocabularies were trained with.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
RANK_FILE = "byte_bpe_50k.tiktoken"

# Matrix merging takes quadratic time in the width, so longer pieces use an equivalent heap-based merge.
MATRIX_WIDTH = 2048

_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
_CHAR_CLASS_PATTERN = r"(\s)|(\p{L})|(\p{N})|(.)"
_WHITE_SPACE = 1

_BLOCK_BYTES = 2**21
_MATRIX_CELLS = 2**17
_NO_RANK = np.iinfo(np.int32).max


@dataclass(frozen=True)
class PairTable:
    """An open-addressing hash table that maps a pair of adjacent token ids to the rank of the merged token."""

    keys: np.ndarray
    ranks: np.ndarray

    @classmethod
    def of(cls, left: np.ndarray, right: np.ndarray, ranks: np.ndarray) -> "PairTable":
        capacity = 4 << len(ranks).bit_length()
        table = cls(np.full(capacity, -1), np.full(capacity, _NO_RANK, np.int32))
        keys, slots = table._locate(left, right)
        while len(keys):
            is_free = table.keys[slots] < 0
            table.keys[slots[is_free]] = keys[is_free]
            inserted = table.keys[slots] == keys
            table.ranks[slots[inserted]] = ranks[inserted]
            keys = keys[~inserted]
            ranks = ranks[~inserted]
            slots = (slots[~inserted] + 1) % capacity
        return table

    def find(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the rank of each pair, or `_NO_RANK` if the pair does not form a token."""
        keys, slots = self._locate(left.ravel(), right.ravel())
        stored_keys = self.keys[slots]
        probing = np.flatnonzero((stored_keys != keys) & (stored_keys >= 0))
        while len(probing):
            slots[probing] = (slots[probing] + 1) & (len(self.keys) - 1)
            stored_keys = self.keys[slots[probing]]
            probing = probing[(stored_keys != keys[probing]) & (stored_keys >= 0)]
        return self.ranks[slots].reshape(left.shape)

    def _locate(
        self, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        keys = left.astype(np.int64) << 32 | right
        return keys, (
            keys.view(np.uint64) * GOLDEN_RATIO_64 >> 65 - len(self.keys).bit_length()
        ).view(np.int64)


class Tokenizer:
    """A BPE tokenizer that uses ranks as token ids. It takes a few megabytes and is serialized with the tasks."""

    def __init__(self, ranks: dict[bytes, int]):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )
        self.ranks = ranks
        self.byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        tokens_by_id = {rank: token for token, rank in ranks.items()}
        self.tokens = pa.array(
            [tokens_by_id.get(rank) for rank in range(max(tokens_by_id) + 1)],
            pa.binary(),
        )
        merges = [
            (ranks[token[:split]], ranks[token[split:]], rank)
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        ]
        self.pairs = PairTable.of(*np.array(merges, np.int32).reshape(-1, 3).T)

    @classmethod
    def load(cls, rank_file: str | None = None) -> "Tokenizer":
        """Load base64 tokens and their ranks from a local file, by default `RANK_FILE` in $TOKENIZER_DIR."""
        lines = (
            Path(rank_file or Path(os.environ["TOKENIZER_DIR"], RANK_FILE))
            .read_bytes()
            .splitlines()
        )
        return cls(
            {
                base64.b64decode(token): int(rank)
                for token, rank in map(bytes.split, filter(None, lines))
            }
        )

    def encode(self, text: Column | str) -> Column:
        """Encode each full text as token ids, without special tokens. Null or empty text yields an empty array."""
        return make_text_udf(self.encode_texts, "array<int>", _BLOCK_BYTES)(text)

    def decode(self, ids: Column | str) -> Column:
        """Decode lists of token ids to bytes. A null list yields empty bytes, and a null or unknown id yields null."""
        return F.arrow_udf(self.decode_lists, "binary")(ids)

    def encode_texts(self, texts: pa.Array) -> pa.ListArray:
        """Encode an Arrow array of texts. This is the executor-side implementation of `encode`."""
        pieces = pretokenize(texts)
        dict_array = pieces.values.dictionary_encode()
        encoded = self._encode_pieces(dict_array.dictionary).take(dict_array.indices)
        return list_array(encoded.offsets.take(pieces.offsets), encoded.values)

    def decode_lists(self, id_lists: pa.Array) -> pa.Array:
        """Decode an Arrow array of token id lists. This is the executor-side implementation of `decode`."""
        counts = pc.list_value_length(id_lists).fill_null(0).to_numpy()
        decoded = []
        for chunk in slice_by_size(counts, _BLOCK_BYTES // 4):
            ids = id_lists[chunk].flatten().fill_null(-1).to_numpy()
            tokens = self.tokens.take(
                pa.array(ids, mask=(ids < 0) | (ids >= len(self.tokens)))
            )
            if tokens.null_count:
                decoded.append(
                    pc.binary_join(
                        list_array(counts_to_offsets(counts[chunk]), tokens), b""
                    )
                )
            else:
                data, offsets = utf8_bytes(tokens)
                decoded.append(
                    binary_array(offsets[counts_to_offsets(counts[chunk])], data)
                )
        return pa.chunked_array(decoded, pa.binary()).combine_chunks()

    def _encode_pieces(self, pieces: pa.BinaryArray) -> pa.ListArray:
        """Return the token ids of each piece, computed in place over its leading byte ids in one flat array."""
        data, offsets = utf8_bytes(pieces)
        ids = self.byte_ids[data]
        starts = offsets[:-1]
        counts = np.diff(offsets)
        vocab_ids = pc.index_in(pieces, self.tokens).fill_null(-1).to_numpy()
        ids[starts[vocab_ids >= 0]], counts[vocab_ids >= 0] = (
            vocab_ids[vocab_ids >= 0],
            1,
        )

        # Use two length buckets per power of two to keep padding under a third of each matrix.
        buckets = np.where(
            counts > MATRIX_WIDTH, -1, np.ceil(2 * np.log2(counts.clip(1)))
        )
        for bucket in np.unique(buckets[buckets > 0]):
            bucket_rows = np.flatnonzero(buckets == bucket)
            for chunk in slice_by_size(counts[bucket_rows], _MATRIX_CELLS):
                rows = bucket_rows[chunk]
                counts[rows] = self._merge_rows(ids, starts[rows], counts[rows])
        for row in np.flatnonzero(buckets < 0):
            merged = self._merge_with_heap(pieces[row].as_py())
            ids[starts[row] : starts[row] + len(merged)], counts[row] = merged, len(
                merged
            )
        return list_array(counts_to_offsets(counts), ids[concat_ranges(starts, counts)])

    def _merge_rows(
        self, ids: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Apply BPE merges in place to the pieces at `starts` and return their new lengths.

        The matrix has a column of padding on either side, so every pair has two neighbours. `ranks[:, c]` is the rank
        of the pair in columns `c` and `c + 1`.
        """
        pad_id = len(self.tokens)
        columns = np.arange(-1, lengths.max() + 1)
        in_bounds = (columns >= 0) & (columns < lengths[:, None])
        matrix = np.where(
            in_bounds, ids.take(starts[:, None] + columns, mode="clip"), pad_id
        )
        ranks = self.pairs.find(matrix[:, :-1], matrix[:, 1:])
        active, lengths = np.arange(len(starts)), lengths.copy()
        while len(active):
            merge_pos = ranks.argmin(axis=1)
            merged = ranks[np.arange(len(merge_pos)), merge_pos]
            if not (can_merge := merged != _NO_RANK).all():
                done_matrix = matrix[~can_merge]
                done_rows = active[~can_merge]
                ids[concat_ranges(starts[done_rows], lengths[done_rows])] = done_matrix[
                    done_matrix != pad_id
                ]
                matrix, ranks, merge_pos, merged, active = (
                    x[can_merge] for x in (matrix, ranks, merge_pos, merged, active)
                )
            rows = np.arange(len(merge_pos))
            before_merge = np.arange(ranks.shape[1]) < merge_pos[:, None]
            matrix = np.where(before_merge, matrix[:, :-1], matrix[:, 1:])
            ranks = np.where(before_merge[:, :-1], ranks[:, :-1], ranks[:, 1:])
            matrix[rows, merge_pos] = merged
            ranks[rows, merge_pos - 1] = self.pairs.find(
                matrix[rows, merge_pos - 1], merged
            )
            ranks[rows, merge_pos] = self.pairs.find(
                merged, matrix[rows, merge_pos + 1]
            )
            lengths[active] -= 1
        return lengths

    def _merge_with_heap(self, piece: bytes) -> list[int]:
        size = len(piece)
        token_ends = list(range(1, size + 2))
        prev_starts = list(range(-1, size))
        heap: list[tuple[int, int, int, int]] = []

        def push_pair(start: int) -> None:
            if start >= 0 and (middle := token_ends[start]) < size:
                if (
                    rank := self.ranks.get(piece[start : token_ends[middle]])
                ) is not None:
                    heapq.heappush(heap, (rank, start, middle, token_ends[middle]))

        for start in range(size):
            push_pair(start)
        while heap:
            _, start, middle, end = heapq.heappop(heap)
            if token_ends[start] == middle and token_ends[middle] == end:
                token_ends[start], token_ends[middle], prev_starts[end] = end, 0, start
                push_pair(prev_starts[start])
                push_pair(start)
        return [
            self.ranks[piece[start : token_ends[start]]]
            for start in range(size)
            if token_ends[start]
        ]


def encode_documents(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Tokenize each document and return `doc_id, token_ids, n_tokens`.

    Null or empty text yields no tokens. Texts and pieces are never truncated, and ties between pairs go to the
    leftmost. Null ids and duplicate rows are preserved, other columns are dropped, and empty input yields an empty
    result.
    """
    encoded = docs.select("doc_id", tokenizer.encode("text").alias("token_ids"))
    return encoded.withColumn("n_tokens", F.size("token_ids").cast("long"))


def pretokenize(texts: pa.Array) -> pa.ListArray:
    """Return the matches of `SPLIT_PATTERN` in each text as bytes, using vectorized character class comparisons."""
    codepoints, text_offsets = code_points(texts)
    char_classes = map_code_points(
        codepoints,
        lambda char: regex.match(_CHAR_CLASS_PATTERN, char).lastindex,
        np.int8,
    )
    is_text_start = np.zeros(len(codepoints) + 1, bool)
    is_text_start[text_offsets] = True

    # A piece starts wherever the character class changes. The last whitespace character before non-whitespace is split
    # from its run and, if it is a plain space, prefixed to the next piece.
    is_whitespace = char_classes == _WHITE_SPACE
    is_last_whitespace = is_whitespace[:-1] & ~is_whitespace[1:] & ~is_text_start[1:-1]
    is_piece_start = is_text_start.copy()
    is_piece_start[1:-1] |= (char_classes[1:] != char_classes[:-1]) & (
        codepoints[:-1] != ord(" ")
    )
    is_piece_start[:-2] |= is_last_whitespace

    apostrophes = np.flatnonzero((codepoints == ord("'")) & is_piece_start[:-1])
    for suffix in _CONTRACTIONS:
        matches = apostrophes
        for offset, letter in enumerate(suffix, 1):
            matches = matches[~is_text_start[matches + offset]]
            matches = matches[codepoints[matches + offset] == ord(letter)]
        is_piece_start[matches + 1], is_piece_start[matches + 1 + len(suffix)] = (
            False,
            True,
        )

    data, offsets = utf8_bytes(texts)
    starts = np.append(np.flatnonzero(data & 0xC0 != 0x80), len(data))[
        np.flatnonzero(is_piece_start)
    ]
    return list_array(np.searchsorted(starts, offsets), binary_array(starts, data))
