import numpy as np
import pytest
from pyspark.sql import functions as F

from playrank.llm import jobs, quality
from playrank.llm.quality import fit_quality_model
from playrank.llm.tables import SOUND, read_quality_grades, read_table
from tests.helpers import sort_rows, to_sorted_tuples
from tests.llm.corpora import TextGenerator, documents, make_edge_case_rows

SPAM_RATE_BY_GRADE = {1: 0.6, 2: 0.3, 3: 0.12, 5: 0.0}


def make_graded_rows() -> list[tuple]:
    """Build graded texts in which lower grades contain more synthetic spam words."""
    generator = TextGenerator()
    grades = list(SPAM_RATE_BY_GRADE) * 150
    spam = [
        ["BUY!!", "FREE$$", "WIN!!"] * round(40 * SPAM_RATE_BY_GRADE[grade])
        for grade in grades
    ]
    return [
        (n, generator.with_words(generator.text(120 - len(spam[n])), spam[n]), grade)
        for n, grade in enumerate(grades)
    ]


@pytest.fixture(scope="module")
def model(spark):
    docs_df = documents(
        spark, make_graded_rows()[:400], "doc_id long, text string, grade int"
    )
    edge_case_ratings_df = spark.createDataFrame(
        [(None, 3), (0, None), (1, 2), (1, 5), (77_777, 4)], "doc_id long, grade int"
    )
    return fit_quality_model(
        docs_df,
        docs_df.select("doc_id", "grade").union(edge_case_ratings_df),
        max_examples=360,
    )


def test_predicts_grades_for_held_out_texts(spark, model):
    held_out_rows = make_graded_rows()[400:]
    graded_rows = to_sorted_tuples(
        model.grade_documents(
            documents(spark, [row[:2] for row in held_out_rows]), min_grade=3
        )
    )
    true_grades, (_, predicted_grades, tail_probs, keep) = np.array(
        [row[2] for row in held_out_rows]
    ), map(np.array, zip(*graded_rows))
    assert (
        model.grades.tolist() == list(SPAM_RATE_BY_GRADE)
        and (np.diff(model.thresholds) > 0).all()
    )
    assert np.abs(predicted_grades - true_grades).mean() < 0.2
    assert (keep == (true_grades >= 3)).mean() > 0.97
    assert (np.diff(tail_probs[np.argsort(predicted_grades)]) > -1e-9).all()


def test_grading_and_selection_agree_on_edge_case_rows(spark, model):
    rows = make_edge_case_rows(TextGenerator())
    docs_df = documents(spark, rows)
    graded_rows = to_sorted_tuples(model.grade_documents(docs_df, 3))
    selected_df = model.select_documents(docs_df, 3)
    assert [row[:1] for row in graded_rows] == sort_rows(row[:1] for row in rows)
    assert all(
        1 <= grade <= 5 + 1e-9 and 0 <= tail_prob <= 1
        for _, grade, tail_prob, _ in graded_rows
    )
    assert len({row[1:] for row in graded_rows if row[0] in (9000, 9001, 9002)}) == 1
    assert selected_df.columns == docs_df.columns
    assert to_sorted_tuples(selected_df.select("doc_id")) == [
        row[:1] for row in graded_rows if row[3]
    ]
    assert model.grade_documents(documents(spark, [])).collect() == []


@pytest.mark.parametrize(
    "ratings, expected", [([], (None, 1.0, True)), ([(1, 0)], (0.0, 0.0, False))]
)
def test_too_few_grades_give_a_constant_model(spark, ratings, expected):
    docs_df = documents(spark, [(1, "some text")])
    model = fit_quality_model(
        docs_df, spark.createDataFrame(ratings, "doc_id long, grade int")
    )
    assert to_sorted_tuples(model.grade_documents(docs_df)) == [(1, *expected)]


def test_fit_recovers_true_weights_and_thresholds():
    rng = np.random.default_rng(0)
    x = rng.normal(size=(20_000, 2)).astype(np.float32)
    weights = [1.5, -0.7]
    thresholds = [-1.0, 0.2, 2.0]
    levels = np.searchsorted(thresholds, x @ weights + rng.logistic(size=len(x)))
    fitted_thresholds, fitted_weights = quality._fit_cumulative_link(
        np.arange(len(x) + 1) * 2, np.tile([0, 1], len(x)), x.ravel(), levels
    )
    assert np.allclose(
        [*fitted_thresholds, *fitted_weights[:2]], [*thresholds, *weights], atol=0.06
    )


def test_model_separates_low_and_high_quality_sample_documents(spark, sample_dir):
    docs_df = read_table(spark, sample_dir, "documents")
    ratings_df = read_quality_grades(spark, sample_dir)
    is_held_out = F.col("doc_id") % 3 == 0
    model = fit_quality_model(docs_df, ratings_df.filter(~is_held_out))
    predictions_df = model.grade_documents(docs_df).join(
        ratings_df.filter(is_held_out), "doc_id"
    )
    assert (
        np.mean([row.keep == (row.grade >= SOUND) for row in predictions_df.collect()])
        > 0.96
    )
    assert jobs.quality_grades(spark, sample_dir).filter(
        "keep"
    ).count() == pytest.approx(0.86 * docs_df.count(), rel=0.05)
