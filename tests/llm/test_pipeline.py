import pyarrow as pa
import pytest

import corpus_pipeline
from playrank.llm.bpe import Tokenizer
from playrank.llm.tables import SCHEMAS
from playrank.plans.staging import materialize
from tests.helpers import add_file, to_sorted_tuples
from tests.llm.corpora import TextGenerator, documents, make_edge_case_rows


def write_corpus(
    data_dir, texts: list[str], labels: list[tuple], benchmark_items: list[str]
) -> str:
    doc_ids = pa.array([row[0] for row in labels], pa.int64())
    quality_labels = pa.array([row[1] for row in labels], pa.int32())
    add_file(
        data_dir,
        "labels",
        pa.table(
            {
                "doc_id": doc_ids,
                "quality": quality_labels,
                "toxic": pa.nulls(len(doc_ids), pa.int32()),
            }
        ),
    )
    for name, id_column, values in (
        ("documents", "doc_id", texts),
        ("benchmark", "item_id", benchmark_items),
    ):
        row_ids = pa.array(range(len(values)), pa.int64())
        add_file(
            data_dir,
            name,
            pa.table({id_column: row_ids, "text": pa.array(values, pa.string())}),
        )
    return str(data_dir)


def test_pipeline_applies_all_stages_and_keeps_clean_documents(spark, tmp_path):
    generator = TextGenerator()
    item = generator.text(30)
    clean_texts = [generator.text(120) for _ in range(60)]
    low_quality_texts = [" | ".join(generator.words(80)).upper() for _ in range(20)]
    # The password is a dummy value for this test.
    text_with_secret = (
        f"{generator.text(50)} password = hunter2hunter2 {generator.text(50)}"
    )
    texts = [
        *clean_texts,
        *low_quality_texts,
        clean_texts[3],
        generator.edited(clean_texts[4], 1),
        f"{generator.text(60)} {item}",
        text_with_secret,
    ]
    labels = [(n, 1) for n in range(30)] + [(n, 0) for n in range(60, 70)]

    encoded_df = corpus_pipeline.run(
        spark, write_corpus(tmp_path, texts, labels, [item])
    )
    decoded_df = encoded_df.select(
        "doc_id", Tokenizer.load().decode("token_ids").cast("string")
    )
    assert to_sorted_tuples(decoded_df) == [
        *enumerate(clean_texts),
        (83, text_with_secret.replace("hunter2hunter2", "<SECRET>")),
    ]


@pytest.mark.parametrize(
    "rows, n_distinct",
    [(make_edge_case_rows(TextGenerator()), 12), ([], 0)],
    ids=["odd", "empty"],
)
def test_stages_preserve_schema_for_edge_case_and_empty_inputs(
    spark, tmp_path, rows, n_distinct
):
    data_dir = write_corpus(tmp_path, [], [], [TextGenerator(9).text(30)])
    docs_df = input_df = documents(
        spark, [(*row, None, None, None) for row in rows], SCHEMAS["documents"]
    )
    for _, run_stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_df.dtypes
        docs_df = materialize(run_stage(spark, docs_df, data_dir))
    assert (
        docs_df.columns == ["doc_id", "token_ids", "n_tokens"]
        and docs_df.count() == n_distinct
    )
