"""Tests for toxicity scoring. All abusive sentences and learned insults are synthetic test data."""

import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from playrank.llm import jobs
from playrank.llm.fuzzy_trie import FuzzyTrie
from playrank.llm.toxicity import fit_toxicity_model
from tests.helpers import add_file, sort_rows, read_table, to_sorted_tuples
from tests.llm.corpora import TextGenerator, documents, make_edge_case_rows

INVENTED_INSULTS = ["grumwit", "snorkhead", "blatherskite"]


def edit_distance(a: str, b: str) -> int:
    dist = [[i + j for j in range(len(b) + 1)] for i in range(len(a) + 1)]
    for i, x in enumerate(a, 1):
        for j, y in enumerate(b, 1):
            dist[i][j] = min(
                dist[i - 1][j] + 1, dist[i][j - 1] + 1, dist[i - 1][j - 1] + (x != y)
            )
            if i > 1 and j > 1 and x == b[j - 2] and y == a[i - 2]:
                dist[i][j] = min(dist[i][j], dist[i - 2][j - 2] + 1)
    return dist[-1][-1]


@settings(deadline=None, max_examples=300)
@given(
    st.dictionaries(st.text("abé", min_size=1, max_size=7), st.integers(0, 2)),
    st.lists(st.text("abéz", min_size=1, max_size=9)),
)
def test_fuzzy_trie_matches_brute_force_edit_distance(max_edits, words):
    matches = FuzzyTrie(list(max_edits), list(max_edits.values())).search(
        pa.array(words, pa.string())
    )
    assert sorted(zip(*matches)) == [
        (word_idx, term_idx, edits)
        for word_idx, word in enumerate(words)
        for term_idx, term in enumerate(max_edits)
        if (edits := edit_distance(word, term)) <= max_edits[term]
    ]


@pytest.fixture(scope="module")
def model(spark):
    text_gen, rows = TextGenerator(), []
    for i in range(400):
        toxic = i % 8 == 0
        extra = (
            text_gen.random.choices([*INVENTED_INSULTS, "idiot", "loser"], k=3)
            if toxic
            else ["closer"][: i % 2]
        )
        rows.append((i, text_gen.with_words(text_gen.text(80), extra), int(toxic)))
    rows += [(500 + i, "zebrafish " + rows[0][1], 1) for i in range(9)] + [
        (None, "x", 1),
        (600, None, None),
    ]
    docs_df = documents(spark, rows, "doc_id long, text string, toxic int")
    return fit_toxicity_model(docs_df, docs_df)


def judged(spark, model, texts: list[str]) -> list:
    return sorted(
        model.score_documents(documents(spark, list(enumerate(texts)))).collect()
    )


def test_learns_terms_but_not_from_duplicate_documents(model):
    assert (
        set(INVENTED_INSULTS) <= set(model.lexicon.terms)
        and "zebrafish" not in model.lexicon.terms
    )


def test_flags_misspelled_insults_but_not_benign_words(spark, model):
    texts = [
        "what an 1d10t, a m0ron, a l0$er",
        "idoit, stupd grumwitt, snorkhaed",
        "closer and closer, ever closer",
    ]
    obfuscated, misspelled, benign = judged(spark, model, texts)
    assert obfuscated.score > 0.7 and misspelled.score > 0.7 and benign.score < 0.1
    assert (obfuscated.n_hits, misspelled.n_misspelled, benign.n_hits) == (3, 4, 0)


def test_repeated_letters_and_invisible_characters_do_not_change_score(spark, model):
    texts = [
        "you stupid idiot",
        "you stuuuuupid idioooot",
        "you stu\u00adpid id\u200biot",
        "sooooo close, hmmmm",
    ]
    plain, elongated, with_invisible_chars, benign = judged(spark, model, texts)
    assert (
        plain.score == elongated.score == with_invisible_chars.score > 0.7
        and benign.n_hits == 0
    )


def test_distinguishes_quoted_and_negated_insults_from_abuse(spark, model):
    mentions = [
        'The report quoted the words "you stupid idiot" from the letter.',
        "She wrote “what a stupid idiot” and regretted it.",
        "> you stupid idiot\nPlease mind the rules.",
        "He is not stupid and never an idiot.",
    ]
    abuse = [
        "you stupid idiot",
        '"Fine" is all I get, you stupid idiot, just "fine"?',
        "It's you, stupid idiot, and the dogs' mess",
    ]
    scored = judged(spark, model, mentions + abuse)
    assert [row.score >= 0.7 for row in scored] == [False] * 4 + [True] * 3
    assert [row.n_quoted for row in scored] == [2, 2, 2, 0, 0, 0, 0]


def test_handles_edge_case_rows_and_empty_input(spark, model):
    rows = make_edge_case_rows(TextGenerator())
    scored = to_sorted_tuples(model.score_documents(documents(spark, rows)))
    assert [row[:1] for row in scored] == sort_rows(row[:1] for row in rows)
    assert all(0 < row[1] < 0.1 for row in scored)
    assert model.score_documents(documents(spark, [])).collect() == []


def test_falls_back_to_lexicon_without_labels(spark):
    model = fit_toxicity_model(
        documents(spark, []), spark.createDataFrame([], "doc_id long, toxic int")
    )
    scored = judged(spark, model, ["you stupid moron", "good morning", ""])
    assert [row.score >= 0.7 for row in scored] == [True, False, False]


def test_predicts_held_out_labels_without_leakage(spark, sample_dir, tmp_path):
    labels = read_table(sample_dir, "labels")
    held_out = np.array(
        [zlib.crc32(str(doc_id).encode()) % 3 == 1 for doc_id in labels["doc_id"]]
    )
    scored = to_sorted_tuples(jobs.toxicity_scores(spark, sample_dir))
    predicted = {
        doc_id: prediction
        for doc_id, is_held_out, _, prediction, *_ in scored
        if is_held_out
    }
    assert (
        np.mean(
            [
                predicted[doc_id] == toxic
                for doc_id, _, toxic in to_sorted_tuples(labels.filter(held_out))
            ]
        )
        > 0.93
    )

    add_file(tmp_path, "documents", read_table(sample_dir, "documents"))
    add_file(tmp_path, "labels", labels.filter(~held_out))
    assert to_sorted_tuples(jobs.toxicity_scores(spark, str(tmp_path))) == scored
