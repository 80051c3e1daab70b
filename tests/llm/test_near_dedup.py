import math
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from playrank.llm import jobs, near_dedup
from playrank.llm.dart_minhash import Similarities, WeightedSets
from playrank.llm.near_dedup import drop_near_duplicates, cluster_near_duplicates
from tests.helpers import sort_rows, read_table, to_sorted_tuples
from tests.llm.corpora import TextGenerator, documents, make_edge_case_rows


def weighted_shingles(text: str) -> dict:
    words = re.findall(r"[^\W_]+", text.lower()) or [text]
    counts = Counter(
        tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))
    )
    return {shingle: 1 + math.log(count) for shingle, count in counts.items()}


def similarity(left: dict, right: dict) -> float:
    intersection = sum(
        min(left[shingle], right[shingle]) for shingle in left.keys() & right.keys()
    )
    return intersection and intersection / (
        sum(left.values()) + sum(right.values()) - intersection
    )


def cluster_by_brute_force(rows: list[tuple]) -> list[list[tuple]]:
    shingle_sets = [weighted_shingles(text or "") for _, text in rows]
    labels = np.arange(len(rows))
    for a, b in combinations(range(len(rows)), 2):
        if (
            labels[a] != labels[b]
            and similarity(shingle_sets[a], shingle_sets[b]) >= 0.8
        ):
            labels[labels == labels[b]] = labels[a]
    return [
        [row for row, row_label in zip(rows, labels) if row_label == label]
        for label in set(labels)
    ]


def min_doc_id(members: list[tuple]) -> int | None:
    return min((doc_id for doc_id, _ in members if doc_id is not None), default=None)


def expected_clusters(rows: list[tuple]) -> list[tuple]:
    return sort_rows(
        (doc_id, min_doc_id(members))
        for members in cluster_by_brute_force(rows)
        for doc_id, _ in members
    )


def make_near_duplicate_rows() -> list[tuple]:
    """Build tight and loose clusters, a transitive chain, a shared passage, a pair at the threshold, and edge cases."""
    generator = TextGenerator(5)
    tight_base = generator.text(300)
    loose_base = generator.text(150)
    passage = generator.text(60)
    chain = [generator.text(120)]
    for _ in range(25):
        chain.append(generator.edited(chain[-1], 2))
    texts = [
        *chain,
        *[tight_base] * 10,
        tight_base.upper(),
        "one two",
        "One, two!",
        "a b c d e f g h",
        "a b c d e f g h i",
    ]
    texts += [generator.edited(tight_base, 1) for _ in range(40)] + [
        generator.edited(loose_base, 1 + n % 5) for n in range(80)
    ]
    texts += [f"{passage} {generator.text(5 + n)}" for n in range(40)] + [
        generator.text(80) for _ in range(20)
    ]
    return [
        *zip(generator.random.sample(range(1000), len(texts)), texts),
        *make_edge_case_rows(generator),
        (None, tight_base),
    ]


def test_keeps_one_row_per_cluster(spark):
    rows = make_near_duplicate_rows()
    docs_df = documents(spark, rows)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert to_sorted_tuples(deduplicated_df.select("doc_id")) == sort_rows(
        (min_doc_id(members),) for members in cluster_by_brute_force(rows)
    )


def test_texts_that_only_share_a_passage_are_never_compared(spark, monkeypatch):
    def fail_if_called(*_, **__):
        raise AssertionError("two texts were compared")

    monkeypatch.setattr(near_dedup, "Similarities", fail_if_called)
    generator = TextGenerator(7)
    passage = generator.text(150)
    rows = [(doc_id, f"{passage} {generator.text(45)}") for doc_id in range(200)]
    assert to_sorted_tuples(cluster_near_duplicates(documents(spark, rows))) == [
        (doc_id, doc_id) for doc_id in range(200)
    ]


def test_near_duplicates_job_on_sample_data(spark, small_dir):
    expected = expected_clusters(
        to_sorted_tuples(read_table(small_dir, "documents").select(["doc_id", "text"]))
    )
    assert to_sorted_tuples(jobs.near_duplicates(spark, small_dir)) == [
        (doc_id, cluster_id, doc_id != cluster_id) for doc_id, cluster_id in expected
    ]


def test_empty_input_returns_no_clusters(spark):
    assert cluster_near_duplicates(documents(spark, [])).collect() == []


@pytest.mark.parametrize(
    "length, changes, repeats", [(8, 1, 1), (100, 3, 1), (100, 0, 7), (5000, 300, 2)]
)
def test_signature_match_rate_approximates_weighted_jaccard(length, changes, repeats):
    generator = TextGenerator(6)
    text = generator.text(length)
    pair = [text, " ".join([generator.edited(text, changes)] * repeats)]
    shingle_sets = WeightedSets.of_shingles(pa.array(pair), 5)
    expected = similarity(*map(weighted_shingles, pair))
    left, right = shingle_sets.signatures(4000)
    assert Similarities(shingle_sets).to(0, np.array([1]))[0] == pytest.approx(expected)
    assert (left == right).mean() == pytest.approx(expected, abs=0.03)
    assert (
        WeightedSets.of_shingles(pa.array(pair[1:]), 5).signatures(4000) == right
    ).all()
