"""Synthetic documents for the tests."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "bands bucket candidates class_id count digest fingerprint judged kept label marks n_tokens node row score spans "
    "start token_ids variant vector"
).split()


class TextGenerator:
    """Generate random words with a long-tailed frequency distribution, deterministically for a given seed."""

    def __init__(self, seed: int = 0, vocab_size: int = 3000):
        self.random = random.Random(seed)
        syllables = [
            consonant + vowel for consonant in "bdfgklmnprsvz" for vowel in "aeiouéü"
        ]
        self.vocabulary = [
            "".join(self.random.choices(syllables, k=self.random.randint(2, 4)))
            for _ in range(vocab_size)
        ]
        self.weights = [1 / (rank + 5) for rank in range(vocab_size)]

    def words(self, n_words: int) -> list[str]:
        return self.random.choices(self.vocabulary, self.weights, k=n_words)

    def text(self, n_words: int) -> str:
        return " ".join(self.words(n_words))

    def edited(self, text: str, n_edits: int) -> str:
        """Return the text with `n_edits` randomly chosen words replaced."""
        words = text.split()
        for index in self.random.sample(range(len(words)), n_edits):
            words[index] = self.text(1)
        return " ".join(words)

    def with_words(self, text: str, extra_words: list[str]) -> str:
        """Return the text with `extra_words` inserted at random positions."""
        words = text.split()
        for word in extra_words:
            words.insert(self.random.randint(0, len(words)), word)
        return " ".join(words)


def make_edge_case_rows(generator: TextGenerator, first_id: int = 9000) -> list[tuple]:
    """Build rows covering nulls, empty and very long texts, non-Latin scripts, duplicate rows and duplicate ids."""
    duplicate_text = generator.text(60)
    texts = [
        None,
        "",
        " \t\n",
        "?!",
        "x",
        "日本語のテキスト 😀 \x00  é" * 9,
        generator.text(60_000),
        "z" * 5000,
    ]
    return [
        *enumerate(texts, first_id),
        *[(first_id + 20, duplicate_text)] * 2,
        (first_id + 20, generator.text(70)),
        (None, generator.text(50)),
        (None, None),
        (-(2**63), generator.text(40)),
        (2**63 - 1, generator.text(40)),
    ]


def documents(
    spark: SparkSession, rows: list[tuple], schema: str = "doc_id long, text string"
) -> DataFrame:
    """Create a three-partition DataFrame with extra columns whose names collide with the operators' internal ones."""
    extra_columns = {name: F.lit("extra") for name in CONFLICTING_COLUMN_NAMES}
    return spark.createDataFrame(
        spark.sparkContext.parallelize(rows, 3), schema
    ).withColumns(extra_columns)


def make_repeated_passage_rows(seed: int) -> list[tuple]:
    """Build documents that share passages of varying length and overlap, plus the edge-case rows."""
    generator = TextGenerator(seed)
    rng = generator.random
    passages = [generator.text(length) for length in (5, 7, 8, 19, 20, 21, 40, 150)] + [
        "la " * 45,
        "ab cd ef " * 20,
    ]
    texts = []
    for _ in range(120):
        parts = [
            (
                rng.choice(passages)
                if rng.random() < 0.4
                else generator.text(rng.randint(0, 30))
            )
            for _ in range(4)
        ]
        texts.append(rng.choice([" ", "\n", " \t "]).join(parts))
    texts += [rng.choice(texts) for _ in range(20)] + [
        generator.edited(passages[7], 2) for _ in range(20)
    ]
    texts += ["z" * 300, "b" + "z" * 120, passages[7][200:], passages[7][:333]]
    rows = list(zip(rng.sample(range(-500, 500), len(texts)), texts))
    return [
        *rows,
        *make_edge_case_rows(generator),
        (None, passages[6]),
        (-600, passages[6]),
        (-600, "so " + passages[6]),
        *rows[:3],
    ]
