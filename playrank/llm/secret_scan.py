"""Credential detection using regular expressions and compression-based novelty scores.

Three patterns find the base spans. In addition, every token-like string after a sensitive keyword is a candidate.
Zstandard is primed with a dictionary of identifiers and compresses the surrounding context with and without the
candidate. The difference is the candidate's cost in bytes. Names, paths and placeholders compress well because they
repeat the dictionary or nearby code, while a random key is incompressible and is reported. The scan itself requires no
shuffle.
"""

import re
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playrank.llm.texts import blocks, make_text_udf, whole_text

SECRET_KINDS = ("assign", "access", "hex", "novel")
BASE_SECRET_KINDS = SECRET_KINDS[:3]
PLACEHOLDER = "<SECRET>"

# Minimum compressed bytes per character to report a candidate. Random hexadecimal digits cannot compress below 0.5.
MIN_NOVELTY = 0.6

# Maps each base kind to (regex, capture group containing the secret, minimum length of that group).
_BASE_PATTERNS = {
    "assign": (
        r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": (r"AKIA[A-Z0-9]{16,}", 0, 20),
    "hex": (r"[0-9a-f]{24,}", 0, 24),
}

# Keywords that mark the following value as sensitive, and API key prefixes used by well-known services.
_SENSITIVE_WORDS = "auth bearer cookie credential key pass private pwd salt secret session signature token".split()
_KEY_PREFIXES = "AIza ASIA eyJ gho_ ghp_ ghs_ github_pat_ glpat- hf_ npm_ pypi- sk- sk_live_ xoxb- xoxp-".split()

# Identifiers and placeholders that are common in code and configuration.
COMMON_IDENTIFIERS = """
    access_key access_key_id access_token accessToken account_name api_key apiKey application/json authentication
    authorization Authorization AWS_ACCESS_KEY_ID AWS_SECRET_ACCESS_KEY base_url certificate changeme client_id
    client_secret clientSecret configuration connection_string content_type credentials current_user database_url
    DATABASE_PASSWORD default_value development encryption_key environment example.com expires_in file_name
    getenv getPassword getProperty getToken identifier localhost management os.environ.get parameters password
    placeholder primary_key private_key privateKey process.env production provider public_key refresh_token
    request.headers response.json secret_key secretKey service_account session_id settings signature undefined
    user_name username xxxxxxxxxxxxxxxx your-api-key-here your_token_here YOUR_API_KEY_HERE YOUR_SECRET_KEY
    0123456789 abcdefghijklmnopqrstuvwxyz ABCDEFGHIJKLMNOPQRSTUVWXYZ
""".split()

_BLOCK_BYTES = 2**23
_MIN_CHARS = 12
_MAX_KEYWORD_DISTANCE = 40
_CONTEXT_CHARS = 1024

_TOKEN = rf"[A-Za-z0-9+/_][A-Za-z0-9+/_.~-]{{{_MIN_CHARS - 2},}}[A-Za-z0-9+/_]={{0,2}}"
_SENSITIVE = f"(?i:{'|'.join(_SENSITIVE_WORDS)})"
# A candidate is a quoted string without spaces, an unquoted password with symbols, or a token.
_CANDIDATE = re.compile(
    rf"""(?<=["'])[!#-&(-\[\]-~]{{{_MIN_CHARS},}}+(?=["'])"""
    rf"|(?<=[=:\s])[\w!@#$%^&*+/~?-]{{{_MIN_CHARS},}}+(?!\S)|(?<![\\\w]){_TOKEN}",
    re.ASCII,
)
_SENSITIVE_LEFT_CONTEXT = re.compile(
    rf"(?:{_SENSITIVE})(?i:s|words?|wd|phrase|entication|orization)?(?![a-z])[^\n]{{0,{_MAX_KEYWORD_DISTANCE}}}\s*\Z",
    re.ASCII,
)
# Credentials identified by format: a prefixed key, a password in a URL and the body of a private key.
_CREDENTIAL_PATTERNS = (
    rf"\b((?:{'|'.join(_KEY_PREFIXES)}){_TOKEN})",
    r"://[^\s:/@]+:([!-.0-?A-~]{8,})@",
    r"PRIVATE KEY-----\s+([A-Za-z0-9+/][A-Za-z0-9+/=\s]{30,}[A-Za-z0-9+/=])",
)
# Exclude ordinary words, numbers and URLs, which can also score as novel but are not credentials.
_WORD = r"[A-Z]?[a-z]{1,30}+(?:[A-Z][a-z]{2,30}+|As|At|By|Id|In|Is|Of|On|Or|To|Up)*+|[A-Z]{1,30}+|[0-9]++"
_NON_SECRET = re.compile(rf"(?:(?:{_WORD})(?:[\W_]++|\Z)|[\W_]++)++|\w+://.*")
_IDENTIFIER = re.compile(r"\b[A-Za-z][a-z]{1,11}(?:(?:_[a-z]|[A-Z])[a-z]{2,11}){1,3}\b")


def scan_documents(docs: DataFrame, identifiers: list[str] | None = None) -> DataFrame:
    """Return `doc_id, spans` per row using `find_secret_spans`. `identifiers` defaults to `collect_corpus_identifiers`.

    Null ids and duplicate rows are preserved, other columns are dropped, and empty input returns no rows.
    """
    identifiers = (
        collect_corpus_identifiers(docs) if identifiers is None else identifiers
    )
    return docs.select("doc_id", find_secret_spans("text", identifiers).alias("spans"))


def redact_documents(
    docs: DataFrame, identifiers: list[str] | None = None
) -> DataFrame:
    """Replace each contiguous run of `find_secret_spans` matches in `text` with `PLACEHOLDER`.

    All rows and columns are preserved. For assignments, only the value is replaced. Null texts and texts without
    secrets are unchanged. If an `n_chars` column exists, it is set to the length of the resulting text.
    """
    identifiers = (
        collect_corpus_identifiers(docs) if identifiers is None else identifiers
    )
    redacted_text = make_text_udf(
        partial(_redact, identifiers=identifiers), "string", _BLOCK_BYTES
    )("text")
    redacted = docs.withColumn("text", F.coalesce(redacted_text, "text"))
    return (
        redacted.withColumn("n_chars", F.length("text").cast("long"))
        if "n_chars" in docs.columns
        else redacted
    )


def find_secret_spans(text: Column | str, identifiers: list[str]) -> Column:
    """Return `kind, start, end, novelty` for each secret in the full text, sorted by start, then `SECRET_KINDS` order.

    Offsets are in code points, and `end` is exclusive. A base span covers the full match, so an assignment's span runs
    from its keyword to the end of its value, though only the value is scored. Base spans can only overlap if their
    kinds differ, and all are kept regardless of novelty. A "novel" span is added only if the candidate is not already
    covered by the secret in a base span. Null or empty text has no spans.
    """
    return_type = "array<struct<kind: string, start: int, end: int, novelty: double>>"
    return make_text_udf(
        partial(_build_span_arrays, identifiers=identifiers), return_type, _BLOCK_BYTES
    )(text)


def collect_corpus_identifiers(docs: DataFrame, top_n: int = 2000) -> list[str]:
    """Return the `top_n` compound identifiers by document frequency, with the most frequent last.

    Only documents containing a sensitive keyword are counted. Only identifiers made of plain words qualify, so a widely
    copied key cannot enter the dictionary and evade detection.
    """

    def extract_names(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, _BLOCK_BYTES):
            texts = (
                block["text"]
                .filter(pc.match_substring_regex(block["text"], _SENSITIVE))
                .to_pylist()
            )
            names = [name for text in texts for name in set(_IDENTIFIER.findall(text))]
            yield pa.record_batch({"name": pa.array(names, pa.string())})

    counts = (
        docs.select(whole_text().alias("text"))
        .mapInArrow(extract_names, "name string")
        .groupBy("name")
        .count()
    )
    top_identifiers = (
        counts.filter(F.col("count") > 1).orderBy(F.desc("count"), "name").limit(top_n)
    )
    return [row.name for row in reversed(top_identifiers.collect())]


class _SecretScanner:
    def __init__(self, identifiers: list[str]):
        content = " ".join([*COMMON_IDENTIFIERS, *identifiers]).encode()
        dictionary = zstandard.ZstdCompressionDict(
            content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
        )
        self._compress = zstandard.ZstdCompressor(
            level=15, dict_data=dictionary, write_content_size=False
        ).compress

    def scan(self, texts: pa.Array) -> Iterator[tuple[int, str, list[tuple]]]:
        """Yield the row index, text and spans for each text that contains a secret."""
        # Prefilter with one pass of Arrow's linear-time regex engine to skip texts that cannot match any pattern.
        prefilter = "|".join(
            [
                _SENSITIVE,
                *(pattern for pattern, _, _ in _BASE_PATTERNS.values()),
                *_CREDENTIAL_PATTERNS,
            ]
        )
        for row in np.flatnonzero(pc.match_substring_regex(texts, prefilter)).tolist():
            text = texts[row].as_py()
            if spans := self._spans(text):
                yield row, text, spans

    def _spans(self, text: str) -> list[tuple]:
        """Return `kind, start, end, novelty` for each span, followed by the start offset of the secret itself."""
        spans, covered = [], np.zeros(len(text), bool)
        for kind, (pattern, group, min_length) in _BASE_PATTERNS.items():
            for match in re.finditer(pattern, text, re.ASCII):
                start, end = match.span(group)
                if end - start >= min_length:
                    spans.append(
                        (kind, *match.span(), self._novelty(text, start, end), start)
                    )
                    covered[start:end] = True
        for start, end in sorted(
            _candidates(text), key=lambda span: (span[0], -span[1])
        ):
            if (
                not covered[start:end].all()
                and (novelty := self._novelty(text, start, end)) >= MIN_NOVELTY
            ):
                spans.append(("novel", start, end, novelty, start))
                covered[start:end] = True
        return sorted(spans, key=lambda span: (span[1], SECRET_KINDS.index(span[0])))

    def _novelty(self, text: str, start: int, end: int) -> float:
        """Return the compressed bytes per character that a candidate adds to its context, ignoring copies of itself."""
        candidate = text[start:end]
        context = (
            text[end : end + _CONTEXT_CHARS]
            + text[max(start - _CONTEXT_CHARS, 0) : start]
        )
        baseline = context.replace(candidate, "").encode()
        return max(
            len(self._compress(baseline + candidate.encode()))
            - len(self._compress(baseline)),
            0,
        ) / len(candidate)


def _candidates(text: str) -> Iterator[tuple[int, int]]:
    for pattern in _CREDENTIAL_PATTERNS:
        yield from (
            match.span(1)
            for match in re.finditer(pattern, text, re.ASCII)
            if not _NON_SECRET.fullmatch(match[1])
        )
    for match in _CANDIDATE.finditer(text):
        start = match.start()
        if not _NON_SECRET.fullmatch(match[0]) and _SENSITIVE_LEFT_CONTEXT.search(
            text, max(start - 2 * _MAX_KEYWORD_DISTANCE, 0), start
        ):
            yield match.span()


def _build_span_arrays(texts: pa.Array, identifiers: list[str]) -> pa.Array:
    spans_by_row = {
        row: [span[:4] for span in spans]
        for row, _, spans in _SecretScanner(identifiers).scan(texts)
    }
    span_type = pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int32(),
            "end": pa.int32(),
            "novelty": pa.float64(),
        }
    )
    return pa.array(
        [spans_by_row.get(row, []) for row in range(len(texts))], pa.list_(span_type)
    )


def _redact(texts: pa.Array, identifiers: list[str]) -> pa.Array:
    """Return the redacted texts, with null for texts that contain no secrets."""
    redacted: list[str | None] = [None] * len(texts)
    for row, text, spans in _SecretScanner(identifiers).scan(texts):
        segments, cursor = [], 0
        for start, end in sorted(
            (secret_start, end) for _, _, end, _, secret_start in spans
        ):
            if start > cursor or not segments:
                segments.append(text[cursor:start])
            cursor = max(cursor, end)
        redacted[row] = PLACEHOLDER.join([*segments, text[cursor:]])
    return pa.array(redacted, pa.string())
