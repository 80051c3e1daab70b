import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from playrank.llm import decontamination, jobs, latent_space
from playrank.llm.decontamination import (
    common_subsequence_lengths,
    drop_contaminated,
    find_leaks,
    flag_documents,
)
from playrank.llm.latent_space import Passages, fit_latent_space, hashes_to_term_ids
from tests.helpers import sort_rows, read_table, to_sorted_tuples
from tests.llm.corpora import TextGenerator, documents, make_edge_case_rows

ITEMS_SCHEMA = "item_id long, text string"


def lcs_length(a: list, b: list) -> int:
    row = [0] * (len(b) + 1)
    for x in a:
        prev_row, row = row, [0]
        for j, y in enumerate(b):
            row.append(prev_row[j] + 1 if x == y else max(row[j], prev_row[j + 1]))
    return row[-1]


@given(
    st.lists(st.integers(0, 3), max_size=32), st.lists(st.integers(0, 3), max_size=64)
)
def test_common_subsequence_lengths_match_reference(a, b):
    masks = np.array(
        [[sum(1 << i for i, x in enumerate(a) if x == y) for y in b]], np.uint32
    )
    assert common_subsequence_lengths(masks)[0] == lcs_length(a, b)


def test_retrieval_recall_against_exhaustive_search(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "QUERY_BYTES", 50_000)
    generator = TextGenerator(1)
    items = [generator.text(10 + i % 70) for i in range(200)]
    leaked_texts = [
        generator.edited(item, len(item.split()) * (i % 4) // 10)
        for i, item in enumerate(items)
    ]
    rows = [
        (n, f"{generator.text(n % 50)} {text} {generator.text(n % 31)}")
        for n, text in enumerate(leaked_texts)
    ]
    docs_df = documents(
        spark, rows + [(1000 + i, generator.text(150)) for i in range(100)]
    )
    benchmark_df = documents(spark, list(enumerate(items)), ITEMS_SCHEMA)

    retrieved_pairs, exhaustive_pairs = (
        set(
            to_sorted_tuples(
                find_leaks(docs_df, benchmark_df, settings).select("doc_id", "item_id")
            )
        )
        for settings in (
            decontamination.LeakSettings(),
            decontamination.LeakSettings(min_cosine=1e-6),
        )
    )
    assert (
        {(i, i) for i in range(0, 200, 4)}
        <= retrieved_pairs
        <= exhaustive_pairs
        <= {(n, n) for n in range(200)}
    )
    assert len(exhaustive_pairs) > 190 and len(retrieved_pairs) >= 0.97 * len(
        exhaustive_pairs
    )


def test_latent_space_is_fitted_on_all_passages_of_large_corpus(spark):
    rare_texts = [f"topic{i % 2} word{i}" for i in range(60)]
    corpus_df = documents(
        spark, list(enumerate(["filler " * 16_000] * 100 + rare_texts))
    )
    space = fit_latent_space(corpus_df, documents(spark, [(0, "question")]), rank=64)
    norms = np.linalg.norm(space.term_vectors, axis=1)
    terms = hashes_to_term_ids(Passages.of(pa.array(rare_texts)).words)
    assert np.allclose(norms[terms], space.idf[terms], rtol=1e-4)


def test_latent_space_matches_exact_svd(spark):
    generator = TextGenerator(4)
    texts = [generator.text(length) for length in (5, 20, 70, 40)] + [
        "one one one two",
        "",
    ]
    item = generator.text(12)
    space = fit_latent_space(
        documents(spark, list(enumerate(texts))), documents(spark, [(0, item)]), rank=4
    )

    passages = hashes_to_term_ids(Passages.of(pa.array([*texts, item])).matrix())
    terms = np.unique(passages[passages > 0])
    tfidf = (passages[:, :, None] == terms).sum(axis=1) * space.idf[terms]
    tfidf /= np.linalg.norm(tfidf, axis=1, keepdims=True)
    tfidf[:-1] /= np.sqrt(len(tfidf) - 1)
    expected = np.linalg.svd(tfidf).Vh[:4].T
    actual = (
        space.term_vectors[terms]
        / space.idf[terms, None]
        * np.linalg.norm(expected, axis=1, keepdims=True)
    )
    assert np.allclose(actual @ actual.T, expected @ expected.T, atol=1e-3)


def test_fit_computes_gram_product_only_once(spark, monkeypatch):
    gram_product = latent_space._gram_product
    calls = []
    monkeypatch.setattr(
        latent_space,
        "_gram_product",
        lambda *args: calls.append(args) or gram_product(*args),
    )
    generator = TextGenerator(5)
    corpus_df = documents(spark, [(i, generator.text(40 * i)) for i in range(20)])
    fit_latent_space(corpus_df, documents(spark, [(0, generator.text(12))]), rank=4)
    assert len(calls) == 1
    expected = calls[0][-1].T @ gram_product(*calls[0])
    assert np.allclose(
        latent_space._compute_projected_gram(*calls[0]),
        expected,
        rtol=0,
        atol=1e-5 * expected.max(),
    )


def test_paraphrase_is_flagged_only_when_answer_is_present(spark):
    question = "Which river flows through the old town of Varnholm before reaching the northern salt marshes in May?"
    paraphrase = "Name the river that flows past the old quarter of Varnholm prior to meeting the northern salt marshes."
    generator = TextGenerator(2)
    texts = [
        f"{paraphrase} It is the Grey Aune.",
        f"{paraphrase} Nobody knows.",
        question.upper(),
        "We saw the Grey Aune.",
    ]
    rows = [
        (n, f"{generator.text(40)} {text} {generator.text(40)}")
        for n, text in enumerate(texts + [""] * 50)
    ]
    benchmark_df = spark.createDataFrame(
        [(7, question, "Grey Aune")], f"{ITEMS_SCHEMA}, answer string"
    )
    leaks_df = find_leaks(documents(spark, rows), benchmark_df).select(
        "doc_id", "item_id", "answer_found"
    )
    assert to_sorted_tuples(leaks_df) == [(0, 7, True), (2, 7, False)]


def test_handles_edge_case_rows(spark):
    generator = TextGenerator(3)
    item = generator.text(30)
    clean_rows = make_edge_case_rows(generator)
    contaminated_rows = [
        (1, item),
        (1, item),
        (None, item),
        (9020, f"{generator.text(40_000)} {item}"),
    ]
    docs_df = documents(spark, clean_rows + contaminated_rows)
    benchmark_df = documents(
        spark,
        [(5, item), (5, item), (None, item), (6, None), (7, ""), (8, "?"), (9, "x")],
        ITEMS_SCHEMA,
    )
    assert to_sorted_tuples(
        flag_documents(docs_df, benchmark_df).select(
            "doc_id", "contaminated", "n_items", "overlap"
        )
    ) == sort_rows(
        [(doc_id, False, 0, 0.0) for doc_id, _ in clean_rows]
        + [(doc_id, True, 2, 1.0) for doc_id, _ in contaminated_rows]
    )
    clean_df = drop_contaminated(docs_df, benchmark_df)
    assert clean_df.columns == docs_df.columns and to_sorted_tuples(
        clean_df.select("doc_id", "text")
    ) == sort_rows(clean_rows)


def test_handles_empty_tables(spark):
    empty_benchmark_df = documents(spark, [], ITEMS_SCHEMA)
    assert to_sorted_tuples(
        flag_documents(documents(spark, [(1, "a")]), empty_benchmark_df)
    ) == [(1, False, 0, None, 0.0)]
    assert (
        flag_documents(
            documents(spark, []), documents(spark, [(1, "?")], ITEMS_SCHEMA)
        ).collect()
        == []
    )


def test_benchmark_leaks_job_on_sample_data(spark, sample_dir):
    def normalize(text: str) -> str:
        return "".join(filter(str.isalnum, text.lower()))

    items = [
        normalize(item)
        for item in read_table(sample_dir, "benchmark")["text"].to_pylist()
    ]
    rows = [
        (doc_id, normalize(text))
        for doc_id, text in to_sorted_tuples(
            read_table(sample_dir, "documents").select(["doc_id", "text"])
        )
    ]
    flagged_df = jobs.benchmark_leaks(spark, sample_dir).select(
        "doc_id", "contaminated"
    )
    assert to_sorted_tuples(flagged_df) == [
        (doc_id, any(item in text for item in items)) for doc_id, text in rows
    ]
