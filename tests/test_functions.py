"""Test column functions against their Python standard library equivalents."""

import csv
import hashlib
import itertools
import json
import random
import unicodedata

import pyarrow as pa
from pyspark.sql import functions as F

from playrank.functions.csv_text import get_field_value, format_record, split_record
from playrank.functions.numbers import (
    parse_finite,
    parse_long,
    round_hundredths,
    scale_rating,
)
from playrank.functions.text import ascii_fold, hash_email, loose_name


def apply(spark, column_fn, *columns):
    table = pa.table({f"c{i}": column for i, column in enumerate(columns)})
    return (
        spark.createDataFrame(table)
        .select(column_fn(*map(F.col, table.column_names)))
        .toArrow()[0]
        .to_pylist()
    )


def test_rating_rounding_matches_printf(spark):
    plays, baselines = zip(
        *(
            (plays, baseline)
            for baseline in range(1, 401)
            for plays in range(baseline + 1)
        )
    )
    expected = [float(f"{10 * p / b:.2f}") for p, b in zip(plays, baselines)]
    assert apply(spark, scale_rating, plays, baselines) == expected


def test_rounding_is_exact_at_every_magnitude(spark):
    rng = random.Random(1)
    numbers = [
        sign * (rng.randrange(2**bits) + 0.5) / 100
        for bits in range(64)
        for sign in (1, -1) * 200
    ]
    numbers += [
        rng.uniform(1, 2) * 2.0**exponent
        for exponent in range(-60, 70)
        for _ in range(100)
    ] + [1e308]
    assert apply(spark, round_hundredths, numbers) == [
        float(f"{number:.2f}") for number in numbers
    ]


def test_scale_rating_returns_null_for_invalid_input_and_avoids_negative_zero(spark):
    ratings = apply(spark, scale_rating, [None, 1, 1, -1, 0], [5, None, 0, 10**6, -3])
    assert list(map(repr, ratings)) == ["None", "None", "None", "0.0", "0.0"]


def test_numbers_are_parsed_strictly(spark):
    texts = [
        " +7 ",
        "-07",
        "7.0",
        "1e2",
        ".5",
        "7d",
        "nan",
        "1e999",
        "٧",
        "7\n",
        str(2**63),
        "",
        None,
    ]
    assert apply(spark, parse_long, texts) == [7, -7] + [None] * 11
    assert apply(spark, parse_finite, texts) == [7, -7, 7, 100, 0.5] + [None] * 5 + [
        2.0**63,
        None,
        None,
    ]


def test_split_record_matches_strict_csv_reader_on_all_short_records(spark):
    def parse_with_stdlib(line):
        try:
            return (next(csv.reader([line], strict=True)) + [""] * 3)[:3]
        except csv.Error:
            return None

    def extract_first_three_fields(line):
        fields = split_record(line)
        return F.when(
            fields.isNotNull(), F.array(*(get_field_value(fields, i) for i in range(3)))
        )

    lines = [
        "".join(chars)
        for length in range(7)
        for chars in itertools.product('a," \\', repeat=length)
    ]
    assert apply(spark, extract_first_three_fields, lines) == list(
        map(parse_with_stdlib, lines)
    )


def test_format_record_uses_minimal_quoting(spark):
    values = [" a ", "a,b", 'a"b', "a\nb", "a\\", None]
    records = apply(spark, format_record, values, [1] * 6)
    assert records == [" a ,1", '"a,b",1', '"a""b",1', '"a\nb",1', "a\\,1", ",1"]


def test_ascii_fold_and_loose_name_normalize_unicode(spark):
    words = ["Björk", "ﬁve", "Straße", "Łódź", "①", "東京", None]
    assert apply(spark, ascii_fold, words) == [
        "Bjork",
        "five",
        "Strae",
        "odz",
        "1",
        "",
        None,
    ]
    assert apply(spark, loose_name, words) == [
        "bjork",
        "five",
        "straße",
        "łodz",
        "1",
        "東京",
        None,
    ]


def test_emails_are_hashed_without_normalization(spark):
    # Synthetic email addresses.
    emails = ["ann@example.org", " Ann@example.org", "é@example.org", ""]
    assert apply(spark, hash_email, emails) == [
        hashlib.sha1(email.encode()).hexdigest() for email in emails
    ]


def test_loose_name_lowercasing_matches_python(spark):
    rng = random.Random(2)
    names = [
        chr(codepoint)
        for codepoint in range(0x30000)
        if unicodedata.category(chr(codepoint)) not in ("Cn", "Cs")
    ]
    names += [
        "".join(rng.choices("ΣΣσςΟΆİI. '-1", k=rng.randint(1, 7)))
        for _ in range(20_000)
    ]
    unaccented_names = (
        "".join(
            c
            for c in unicodedata.normalize("NFKD", name)
            if unicodedata.category(c) != "Mn"
        )
        for name in names
    )
    assert apply(spark, loose_name, names) == [
        name.lower().strip(" ") for name in unaccented_names
    ]
