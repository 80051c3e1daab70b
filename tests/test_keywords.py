"""Compare jobs that use Unicode normalisation with plain Python reference implementations."""

import random
import re
import unicodedata

import pytest

from playrank.jobs import keywords
from tests.helpers import read_table, to_sorted_tuples


def tokens(text):
    return re.findall("[^ \t\r\n]+", text or "")


def fold_to_ascii(token):
    return unicodedata.normalize("NFKD", token).encode("ascii", "ignore").decode()


def rank_word_counts(counts):
    return [
        (word, n, rank)
        for rank, (word, n) in enumerate(
            sorted(counts.items(), key=lambda kv: (-kv[1], kv[0])), 1
        )
    ]


def test_keyword_bubbles_from_text_file(spark, tmp_path):
    (tmp_path / "keywords.txt").write_text(
        "café cafe\nCafe 東京 a\u00a0b\n", encoding="utf-8"
    )
    assert to_sorted_tuples(keywords.keyword_bubbles(spark, str(tmp_path))) == [
        ("Cafe", 1, 2),
        ("a b", 1, 3),
        ("cafe", 2, 1),
    ]
