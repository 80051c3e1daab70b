"""Batch fuzzy matching of words against a lexicon by intersecting Levenshtein automata with a trie.

Each word has a nondeterministic automaton that accepts similar strings, stored as one bit vector per edit distance
(Wu and Manber, 1992): bit `i` of vector `e` is set if the input so far matches the word's first `i` characters with at
most `e` edits. All automata traverse the trie together, breadth-first, and a path is pruned as soon as its automaton
has no active states. An edit is an insertion, deletion, substitution, or transposition of adjacent characters.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from playrank.llm.arrays import offsets_to_row_indices, concat_ranges
from playrank.llm.texts import code_points, map_code_points

MAX_EDITS = 2

# A word's state vector must fit in 32 bits.
MAX_TERM_LENGTH = 31 - MAX_EDITS

_TRAVERSAL_BATCH_SIZE = 2**17


class FuzzyTrie:
    """A trie of distinct terms, each with its own maximum edit distance. Nodes are numbered in breadth-first order."""

    def __init__(self, terms: Sequence[str], tolerances: Sequence[int]):
        if any(not 0 < len(term) <= MAX_TERM_LENGTH for term in terms):
            raise ValueError(f"a term needs between 1 and {MAX_TERM_LENGTH} characters")
        prefixes = sorted(
            {"", *(term[: end + 1] for term in terms for end in range(len(term)))},
            key=lambda p: (len(p), p),
        )
        prefix_to_node = {prefix: node for node, prefix in enumerate(prefixes)}
        self.alphabet = {
            letter: letter_id
            for letter_id, letter in enumerate(sorted(set("".join(terms))), 1)
        }
        self.letters = np.array(
            [self.alphabet.get(prefix[-1:], 0) for prefix in prefixes]
        )
        parents = [prefix_to_node[prefix[:-1]] for prefix in prefixes[1:]]
        self.first_child = 1 + np.searchsorted(parents, np.arange(len(prefixes) + 1))
        self.n_children = np.diff(self.first_child)
        self.tolerances = np.array(tolerances, np.int64)
        self.term_at = np.full(len(prefixes), -1)
        # For each edit tolerance and node, a bitmask of the word lengths that can match a term in the node's subtree.
        self.accepts = np.zeros((MAX_EDITS + 1, len(prefixes)), np.uint32)
        for term_id, (term, tolerance) in enumerate(zip(terms, tolerances)):
            self.term_at[prefix_to_node[term]] = term_id
            length_mask = sum(
                2**length
                for length in range(
                    max(len(term) - tolerance, 1), len(term) + tolerance + 1
                )
            )
            self.accepts[
                tolerance, [prefix_to_node[term[:end]] for end in range(len(term) + 1)]
            ] |= np.uint32(length_mask)
        # Every automaton stays active for the first `MAX_EDITS` levels.
        self.words_at_once = max(
            _TRAVERSAL_BATCH_SIZE
            // max(sum(len(p) <= MAX_EDITS for p in prefixes), len(self.alphabet)),
            1,
        )

    def search(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the word index, term index and edit distance of every pair within the term's tolerance."""
        lengths = pc.utf8_length(words).to_numpy()
        candidate_ids = np.flatnonzero(
            np.int64(np.bitwise_or.reduce(self.accepts[:, 0])) >> lengths.clip(max=32)
            & 1
        )
        matches = [np.zeros((3, 0), np.int64)]
        for start in range(0, len(candidate_ids), self.words_at_once):
            batch_ids = candidate_ids[start : start + self.words_at_once]
            matches += [
                np.stack([batch_ids[word_ids], term_ids, edits])
                for word_ids, term_ids, edits in self._walk(words.take(batch_ids))
            ]
        return tuple(np.concatenate(matches, axis=1))

    def _walk(self, words: pa.Array) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        char_codes, offsets = code_points(words)
        alphabet_size = len(self.alphabet) + 1
        matches = []
        # One bitmask per (word, letter): bit `i + 1` is set if the letter occurs at position `i` of the word.
        letter_masks = np.zeros(len(words) * alphabet_size, np.uint32)
        letter_ids = map_code_points(
            char_codes, lambda letter: self.alphabet.get(letter, 0), np.int64
        )
        np.add.at(
            letter_masks,
            offsets_to_row_indices(offsets) * alphabet_size + letter_ids,
            (2 << concat_ranges(0, np.diff(offsets))).astype(np.uint32),
        )
        final_bits = (1 << np.diff(offsets)).astype(np.uint32)

        word_ids, nodes = np.arange(len(words)), np.zeros(len(words), np.int64)
        states = [
            np.full(len(words), 2 ** (edits + 1) - 1, np.uint32)
            for edits in range(MAX_EDITS + 1)
        ]
        swaps = [np.zeros(len(words), np.uint32)] * MAX_EDITS
        while len(word_ids):
            parent_idx = np.repeat(np.arange(len(word_ids)), self.n_children[nodes])
            word_ids, nodes = word_ids[parent_idx], concat_ranges(
                self.first_child[nodes], self.n_children[nodes]
            )
            states, swaps = _advance_states(
                [s[parent_idx] for s in states],
                [s[parent_idx] for s in swaps],
                letter_masks[word_ids * alphabet_size + self.letters[nodes]],
            )

            final_bit, active = final_bits[word_ids], np.zeros(len(word_ids), bool)
            for state, accepted_lengths in zip(states, self.accepts):
                active |= (state & (final_bit << 1) - 1 != 0) & (
                    accepted_lengths[nodes] & final_bit != 0
                )
            active = np.flatnonzero(active)
            word_ids, nodes = word_ids[active], nodes[active]
            states, swaps = [state[active] for state in states], [
                swap[active] for swap in swaps
            ]

            terminal_idx = np.flatnonzero(self.term_at[nodes] >= 0)
            term_ids, edits = self.term_at[nodes[terminal_idx]], sum(
                state[terminal_idx] & final_bits[word_ids[terminal_idx]] == 0
                for state in states
            )
            is_match = edits <= self.tolerances[term_ids]
            matches.append(
                (word_ids[terminal_idx][is_match], term_ids[is_match], edits[is_match])
            )
        return matches


def _advance_states(
    states: list[np.ndarray], swaps: list[np.ndarray], letter_mask: np.ndarray
) -> tuple[list, list]:
    """Consume one letter. `swaps` tracks pending transpositions: second letter of a pair read, first expected next."""
    next_states = [states[0] << 1 & letter_mask]
    for prev_row, state, swap in zip(states, states[1:], swaps):
        next_states.append(
            state << 1 & letter_mask
            | prev_row
            | (prev_row | next_states[-1]) << 1
            | swap & letter_mask << 1
        )
    return next_states, [state << 2 & letter_mask for state in states[:-1]]
