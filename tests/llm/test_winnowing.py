import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from playrank.llm import jobs, winnowing
from playrank.llm.arrays import rolling_hashes
from playrank.llm.winnowing import (
    WINDOW,
    K,
    fingerprint,
    fingerprint_documents,
    jaccard_similarity,
    shared_positions,
)
from tests.helpers import sort_rows, read_table, to_sorted_tuples
from tests.llm.corpora import TextGenerator, documents, make_edge_case_rows


def winnow_by_brute_force(
    text: str, k: int = K, window: int = WINDOW
) -> tuple[list, list]:
    positions = [pos for pos, char in enumerate(text) if char.isalnum()]
    char_hashes = [winnowing._hash_character(text[pos]) for pos in positions]
    hashes = rolling_hashes(
        np.array(char_hashes + [0] * (k - len(char_hashes)), np.uint64), k
    )[: len(char_hashes)]
    high_bits = (hashes >> 32).tolist()
    windows = (
        range(len(hashes))[start : start + window]
        for start in range(max(len(hashes) - window + 1, bool(char_hashes)))
    )
    selected = sorted(
        {min(reversed(indices), key=high_bits.__getitem__) for indices in windows}
    )
    return hashes[selected].view(np.int64).tolist(), [positions[i] for i in selected]


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.text("abAé日 .", max_size=40), max_size=5),
    st.integers(1, 5),
    st.integers(1, 6),
)
def test_selects_rightmost_minimum_hash_per_window(texts, k, window):
    actual = winnowing._winnow(pa.array(texts, pa.string()), k, window).to_pylist()
    assert [tuple(row.values()) for row in actual] == [
        winnow_by_brute_force(text, k, window) for text in texts
    ]


def test_handles_edge_case_rows_and_empty_input(spark):
    rows = make_edge_case_rows(TextGenerator())
    result_df = fingerprint_documents(documents(spark, rows)).select(
        "doc_id", "fingerprint.*"
    )
    assert to_sorted_tuples(result_df) == sort_rows(
        (doc_id, *winnow_by_brute_force(text or "")) for doc_id, text in rows
    )
    assert fingerprint_documents(documents(spark, [])).collect() == []


def test_locates_shared_substring_at_guarantee_threshold(spark):
    text_gen = TextGenerator(1)
    spans = ["".join(text_gen.words(30))[: K + WINDOW - 1] for _ in range(100)]
    rows = [
        (
            f"{text_gen.text(20)} {span} {text_gen.text(9)}",
            f"{text_gen.text(7)}, {span.upper()}! {text_gen.text(30)}",
        )
        for span in spans
    ]
    pairs_df = spark.createDataFrame(rows, "a string, b string").withColumns(
        {"x": fingerprint("a"), "y": fingerprint("b")}
    )
    for a, b, matches in pairs_df.select(
        "a", "b", shared_positions("x", "y")
    ).collect():
        assert matches
        for left, right in matches:
            assert (
                "".join(filter(str.isalpha, a[left:]))[:K]
                == "".join(filter(str.isalpha, b[right:].lower()))[:K]
            )


def test_jaccard_similarity_reflects_text_overlap(spark):
    text_gen = TextGenerator(2)
    a, b, c = (text_gen.text(1500) for _ in range(3))
    pairs_df = spark.createDataFrame(
        [(a, a.upper()), (a + b, a + c), (a, b), ("", None), (a, "")],
        "a string, b string",
    )
    actual = [
        row[0]
        for row in pairs_df.select(
            jaccard_similarity(fingerprint("a"), fingerprint("b"))
        ).collect()
    ]
    assert np.allclose(actual, [1, 1 / 3, 0, 1, 0], atol=0.03)


def test_job_matches_brute_force_on_sample_data(spark, small_dir):
    rows = to_sorted_tuples(
        read_table(small_dir, "documents").select(["doc_id", "text"])
    )
    result_df = jobs.document_fingerprints(spark, small_dir).select(
        "doc_id", "fingerprint.*"
    )
    assert to_sorted_tuples(result_df) == [
        (doc_id, *winnow_by_brute_force(text)) for doc_id, text in rows
    ]
