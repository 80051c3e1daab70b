"""Test byte-level and word-level exact deduplication against a brute-force reference."""

import hashlib
import re
from itertools import groupby

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from playrank.llm import exchange, jobs
from playrank.llm.de_bruijn import remove_repeated_words, find_repeated_spans
from playrank.llm.suffix_dedup import remove_repeated_bytes
from playrank.llm.suffix_sort import HASH_BASES, sort_suffixes
from tests.helpers import sort_rows, read_table, to_sorted_tuples
from tests.llm.corpora import documents, make_repeated_passage_rows


def remove_repeats_by_brute_force(
    rows: list[tuple], window_size: int, within_documents: bool
) -> list[tuple]:
    """Return the id, total and removed token counts, removed spans and kept tokens for each `doc_id, tokens` row."""
    first_occurrences = {}
    for doc_id, tokens in rows:
        for start in range(len(tokens) - window_size + 1) if doc_id is not None else ():
            position = (doc_id, start * within_documents)
            window = tokens[start : start + window_size]
            first_occurrences[window] = min(
                first_occurrences.get(window, position), position
            )
    results = []
    for doc_id, tokens in rows:
        removed_mask = [False] * len(tokens)
        for start in range(len(tokens) - window_size + 1) if doc_id is not None else ():
            if first_occurrences[tokens[start : start + window_size]] < (
                doc_id,
                start * within_documents,
            ):
                removed_mask[start : start + window_size] = [True] * window_size
        runs = [
            list(run)
            for is_removed, run in groupby(range(len(tokens)), removed_mask.__getitem__)
            if is_removed
        ]
        kept_tokens = [
            token for token, is_removed in zip(tokens, removed_mask) if not is_removed
        ]
        results.append(
            (
                doc_id,
                len(tokens),
                sum(removed_mask),
                [(run[0], run[-1] + 1) for run in runs],
                kept_tokens,
            )
        )
    return results


def expected_bytes(rows: list[tuple], window_size: int = 50) -> list[tuple]:
    deduplicated_rows = remove_repeats_by_brute_force(
        [(doc_id, (text or "").encode()) for doc_id, text in rows], window_size, False
    )
    return sort_rows(
        (*stats, bytes(kept_bytes)) for *stats, kept_bytes in deduplicated_rows
    )


def expected_words(rows: list[tuple], k: int = 20) -> list[tuple]:
    tokenized_rows = [
        (doc_id, tuple(re.findall(r"[^\x20\x09-\x0D]+", text or "")))
        for doc_id, text in rows
    ]
    return sort_rows(
        (*stats, " ".join(kept_words))
        for *stats, kept_words in remove_repeats_by_brute_force(tokenized_rows, k, True)
    )


def test_removes_repeated_bytes(spark):
    rows = make_repeated_passage_rows(1)
    assert sort_rows(
        remove_repeated_bytes(documents(spark, rows)).collect()
    ) == expected_bytes(rows)


def test_removes_repeated_words(spark):
    rows = make_repeated_passage_rows(3)
    assert sort_rows(
        remove_repeated_words(documents(spark, rows)).collect()
    ) == expected_words(rows)


def test_repeated_spans_split_only_at_graph_branches(spark):
    passage = [f"w{i}" for i in range(300)]
    rows = [
        (1, " ".join(["a", *passage])),
        (2, " ".join(["b", "c", *passage, "d"])),
        (3, " ".join(passage[:100])),
    ]
    assert to_sorted_tuples(find_repeated_spans(documents(spark, rows))) == [
        (2, 2, 102, 1, 1),
        (2, 83, 302, 1, 82),
        (3, 0, 100, 1, 1),
    ]


@pytest.mark.parametrize("operator", [remove_repeated_bytes, remove_repeated_words])
def test_empty_input_returns_no_rows(spark, operator):
    assert operator(documents(spark, [])).collect() == []


@pytest.mark.parametrize(
    "operator, n_shuffles", [(remove_repeated_bytes, 5), (remove_repeated_words, 16)]
)
def test_plan_has_no_redundant_shuffles(
    spark, small_dir, settings_for_test, capsys, operator, n_shuffles
):
    settings_for_test(
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    operator(spark.read.parquet(f"{small_dir}/documents.parquet")).explain()
    plan = capsys.readouterr().out
    assert (plan.count("- Exchange "), plan.count("FileScan")) == (n_shuffles, 2)


def test_blocks_are_split_by_uncompressed_size():
    texts = ["", "é", *["la " * 20_000] * 9]
    [batch] = exchange.compress_texts(
        [pa.record_batch({"doc_id": range(len(texts)), "text": texts})]
    )
    decompressed = [
        block["text"].to_pylist()
        for block in exchange.decompress_blocks([batch], 2**17)
    ]
    assert batch.nbytes < 1000 and list(map(len, decompressed)) == [4, 2, 2, 2, 1]
    assert [text.decode() for block in decompressed for text in block] == texts


def test_dedup_jobs_on_sample_data(spark, small_dir):
    rows = to_sorted_tuples(
        read_table(small_dir, "documents").select(["doc_id", "text"])
    )
    assert to_sorted_tuples(jobs.suffix_array_dedup(spark, small_dir)) == [
        (*stats, len(spans), hashlib.sha256(kept_bytes).hexdigest())
        for *stats, spans, kept_bytes in expected_bytes(rows)
    ]
    assert to_sorted_tuples(jobs.substring_dedup(spark, small_dir)) == [
        (*stats, hashlib.sha256(kept_text.encode()).hexdigest())
        for *stats, _, kept_text in expected_words(rows)
    ]


@settings(deadline=None, max_examples=60)
@given(
    st.integers(0, 2**32),
    st.integers(1, 12),
    st.sampled_from([HASH_BASES, (1, *HASH_BASES)]),
)
def test_suffix_sort_handles_hash_collisions(seed, depth, bases):
    # With base 1 the hash is the sum of the bytes, so collisions are frequent.
    rng = np.random.default_rng(seed)
    strings = rng.choice(np.array([0, 1, 255], np.uint8), (9, 20))
    starts = np.array(
        [row * 20 + column for row in range(9) for column in range(21 - depth)]
    )
    groups = np.sort(rng.integers(0, 4, len(starts)))
    order, lcp_lengths = sort_suffixes(strings, starts, groups, depth, bases)

    keys = [
        (group, strings.tobytes()[start : start + depth])
        for group, start in zip(groups, starts)
    ]
    assert [keys[index] for index in order] == sorted(keys)
    for (group, suffix), (next_group, next_suffix), lcp_length in zip(
        sorted(keys), sorted(keys)[1:], lcp_lengths[1:]
    ):
        assert lcp_length == (group == next_group) * max(
            n for n in range(depth + 1) if suffix[:n] == next_suffix[:n]
        )
