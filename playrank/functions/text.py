"""Tokenization, Unicode normalisation and key hashing.

Spark has no built-in Unicode normalisation, so it is implemented with vectorised Arrow UDFs.
"""

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

_WHITE_SPACE = " \t\n\r\f\v"

# Character classes for Unicode's cased and case-ignorable characters.
_CASED = r"[\p{Lu}\p{Ll}\p{Lt}\x{1F150}-\x{1F169}\x{1F170}-\x{1F189}]"
_CASE_IGNORABLE = (
    r"[\p{Me}\p{Cf}\p{Lm}\p{Sk}'.:\x{B7}\x{55F}\x{5F4}\x{2018}\x{2019}\x{2027}]"
)


def strip(text: Column) -> Column:
    """Remove leading and trailing ASCII whitespace."""
    return F.btrim(text, F.lit(_WHITE_SPACE))


def non_empty(text: Column) -> Column:
    """Replace empty strings with null."""
    return F.when(text != "", text)


def null_to_empty(text: Column) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


def hash_email(address: Column) -> Column:
    """Return the user key for an email address: the SHA-1 hex digest of its UTF-8 bytes, without normalisation."""
    return F.sha1(address)


def tokens(text: Column) -> Column:
    """Split on spaces, tabs, carriage returns and line feeds. Consecutive separators produce empty tokens."""
    return F.split(_one_token_per_line(text), "\n")


def ascii_fold(text: Column) -> Column:
    """Apply Unicode NFKD normalisation, then remove non-ASCII characters."""
    return F.arrow_udf(_ascii_fold, "string")(text)


def ascii_fold_tokens(text: Column) -> Column:
    """Return the ASCII-folded form of each token in `tokens(text)`. Some may be empty.

    Folding can introduce spaces but never line feeds, so the whole text is folded once and then split on line feeds.
    """
    return F.split(ascii_fold(_one_token_per_line(text)), "\n")


def loose_name(name: Column) -> Column:
    """Normalise a name by lowercasing it and stripping accents and surrounding spaces. Non-Latin scripts are kept."""
    return F.arrow_udf(_normalise_name, "string")(name)


def _one_token_per_line(text: Column) -> Column:
    for separator in " \t\r":
        text = F.replace(text, F.lit(separator), F.lit("\n"))
    return text


def _ascii_fold(texts: pa.Array) -> pa.Array:
    return pc.replace_substring_regex(
        pc.utf8_normalize(texts, "NFKD"), r"[^\x00-\x7f]+", ""
    )


def _normalise_name(names: pa.Array) -> pa.Array:
    names = pc.replace_substring_regex(pc.utf8_normalize(names, "NFKD"), r"\p{Mn}+", "")
    # Arrow lowercases each character independently, but a word-final capital sigma has its own lowercase form. Regex
    # matches cannot overlap, so replacing all non-final sigmas takes two passes.
    for _ in range(2):
        names = pc.replace_substring_regex(
            names, f"Σ({_CASE_IGNORABLE}*{_CASED})", r"σ\1"
        )
    names = pc.replace_substring_regex(names, f"({_CASED}{_CASE_IGNORABLE}*)Σ", r"\1ς")
    return pc.utf8_trim(pc.utf8_lower(names), " ")
