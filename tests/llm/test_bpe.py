import hashlib
import sys
import unicodedata

import numpy as np
import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from playrank.llm import jobs
from playrank.llm.bpe import (
    MATRIX_WIDTH,
    SPLIT_PATTERN,
    Tokenizer,
    encode_documents,
    pretokenize,
)
from tests.helpers import sort_rows, read_table, to_sorted_tuples
from tests.llm.corpora import TextGenerator, documents, make_edge_case_rows

TRICKY_TEXTS = st.lists(
    st.text("''strevmld  \n\t \x1c\x85aé1².!日😀", max_size=25), max_size=6
)


@pytest.fixture(scope="module")
def tokenizer() -> Tokenizer:
    return Tokenizer.load()


@pytest.fixture(scope="module")
def expected_ids(tokenizer):
    return tiktoken.Encoding(
        "test",
        pat_str=SPLIT_PATTERN,
        mergeable_ranks=tokenizer.ranks,
        special_tokens={},
    ).encode_ordinary


@settings(deadline=None, max_examples=400)
@given(TRICKY_TEXTS)
def test_pretokenize_matches_split_pattern(texts):
    expected = [
        [piece.encode() for piece in regex.findall(SPLIT_PATTERN, text)]
        for text in texts
    ]
    assert pretokenize(pa.array(texts, pa.string())).to_pylist() == expected


@settings(deadline=None, max_examples=100)
@given(TRICKY_TEXTS | st.lists(st.text(), max_size=4))
def test_encoding_matches_tiktoken_for_arbitrary_text(tokenizer, expected_ids, texts):
    assert tokenizer.encode_texts(pa.array(texts, pa.string())).to_pylist() == [
        expected_ids(text) for text in texts
    ]


def test_encoding_matches_tiktoken_for_all_assigned_characters(tokenizer, expected_ids):
    characters = [
        chr(code_point)
        for code_point in range(sys.maxunicode)
        if unicodedata.category(chr(code_point)) not in ("Cn", "Cs", "Co")
    ]
    text = "'s ".join(characters)
    assert tokenizer.encode_texts(pa.array([text])).values.to_pylist() == expected_ids(
        text
    )


@pytest.mark.parametrize("length", [MATRIX_WIDTH, MATRIX_WIDTH + 1, 20_000])
def test_long_pieces_are_merged_without_splitting(tokenizer, expected_ids, length):
    texts = [
        "a" * length,
        "=" * length,
        "".join(TextGenerator().random.choices("etaoinshr", k=length)),
    ]
    assert tokenizer.encode_texts(pa.array(texts)).to_pylist() == [
        expected_ids(text) for text in texts
    ]


def test_edge_case_rows_round_trip(spark, tokenizer, expected_ids):
    rows = [
        *make_edge_case_rows(TextGenerator()),
        (1, "<|endoftext|> it's they'll  \n\n x"),
    ]
    encoded_df = encode_documents(documents(spark, rows), tokenizer)
    assert to_sorted_tuples(
        encoded_df.withColumn("bytes", tokenizer.decode("token_ids"))
    ) == sort_rows(
        (doc_id, ids := expected_ids(text or ""), len(ids), (text or "").encode())
        for doc_id, text in rows
    )
    assert encode_documents(documents(spark, []), tokenizer).collect() == []


def test_unknown_ids_decode_to_null(spark, tokenizer):
    ids_df = spark.createDataFrame(
        [([64, 65],), (None,), ([64, None],), ([-1],), ([10**6],)], "ids array<int>"
    )
    assert [row[0] for row in ids_df.select(tokenizer.decode("ids")).collect()] == [
        b"ab",
        b"",
        None,
        None,
        None,
    ]


def test_bpe_round_trip_job_on_sample_data(spark, sample_dir, expected_ids):
    expected = []
    for doc_id, text in to_sorted_tuples(
        read_table(sample_dir, "documents").select(["doc_id", "text"])
    ):
        ids = np.array(expected_ids(text), "<u4")
        expected.append(
            (
                doc_id,
                len(ids),
                hashlib.sha256(ids).hexdigest(),
                hashlib.sha256(text.encode()).hexdigest(),
            )
        )
    assert to_sorted_tuples(jobs.bpe_round_trip(spark, sample_dir)) == expected
