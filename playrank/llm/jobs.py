"""Job entry points for the corpus operators. Each reads a directory of tables and returns one result per input row.

For operators that rewrite text, the job returns a digest, which is enough to compare two runs. Call the operator
directly to get the texts, spans or ids.
"""

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playrank.llm import de_bruijn, extraction, secret_scan, suffix_dedup, winnowing
from playrank.llm.bpe import Tokenizer
from playrank.llm.decontamination import LeakSettings, flag_documents
from playrank.llm.near_dedup import SimilaritySettings, cluster_near_duplicates
from playrank.llm.quality import fit_quality_model
from playrank.llm.tables import SOUND, read_quality_grades, read_table, read_texts
from playrank.llm.texts import struct_array
from playrank.llm.toxicity import fit_toxicity_model


def html_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the article text from each web page.

    Returns `page_id, url, text, n_chars`.
    """
    return extraction.extract_articles(read_texts(spark, data_dir, "pages"))


def suffix_array_dedup(
    spark: SparkSession, data_dir: str, length: int = suffix_dedup.MIN_MATCH_LENGTH
) -> DataFrame:
    """Remove byte sequences that already occur in a document with a lower id.

    Returns `doc_id, n_bytes, n_removed, n_spans, kept_sha256`.
    """
    return suffix_dedup.remove_repeated_bytes(
        read_texts(spark, data_dir), length
    ).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def substring_dedup(
    spark: SparkSession, data_dir: str, k: int = de_bruijn.K
) -> DataFrame:
    """Remove word sequences that occur earlier in the same document or in a document with a lower id.

    Returns `doc_id, n_words, n_removed, kept_sha256`.
    """
    deduplicated = de_bruijn.remove_repeated_words(read_texts(spark, data_dir), k)
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256")
    )


def near_duplicates(
    spark: SparkSession,
    data_dir: str,
    likeness: SimilaritySettings = SimilaritySettings(),
) -> DataFrame:
    """Cluster exact and near-duplicate documents.

    Returns `doc_id, class_id, is_duplicate`. `class_id` is the lowest id in the cluster, and all other members are
    flagged as duplicates.
    """
    clusters = cluster_near_duplicates(read_texts(spark, data_dir), likeness)
    return clusters.withColumn(
        "is_duplicate", ~F.col("doc_id").eqNullSafe(F.col("class_id"))
    )


def document_fingerprints(
    spark: SparkSession,
    data_dir: str,
    k: int = winnowing.K,
    window: int = winnowing.WINDOW,
) -> DataFrame:
    """Fingerprint each document so that shared passages can be detected and located later.

    Returns `doc_id, fingerprint`, where `fingerprint` is a struct of `hashes` and `positions`.
    """
    return winnowing.fingerprint_documents(read_texts(spark, data_dir), k, window)


def quality_grades(
    spark: SparkSession, data_dir: str, min_grade: int = SOUND
) -> DataFrame:
    """Grade each document on the label scale: 0 (junk), 1 (well-formed but toxic) or 2 (well-formed and clean).

    Returns `doc_id, expected_grade, tail_probability, keep`. A document is kept if its grade is likely to be at least
    `min_grade`.
    """
    docs = read_texts(spark, data_dir)
    return fit_quality_model(
        docs, read_quality_grades(spark, data_dir)
    ).grade_documents(docs, min_grade)


def toxicity_scores(
    spark: SparkSession, data_dir: str, threshold: float = 0.7
) -> DataFrame:
    """Score each document for toxicity, holding out the labels of a third of the ids from training.

    Returns `doc_id, held_out, score, predicted, n_hits, n_misspelled, n_quoted`. An id is held out if the CRC-32 of its
    decimal string is 1 modulo 3.
    """
    docs = read_texts(spark, data_dir)
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    scored = fit_toxicity_model(
        docs, read_table(spark, data_dir, "labels").filter(~held_out)
    ).score_documents(docs)
    predicted = (F.col("score") >= threshold).cast("int").alias("predicted")
    return scored.select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        predicted,
        "n_hits",
        "n_misspelled",
        "n_quoted",
    )


def benchmark_leaks(
    spark: SparkSession, data_dir: str, settings: LeakSettings = LeakSettings()
) -> DataFrame:
    """Flag documents that contain a benchmark item, either verbatim or paraphrased.

    Returns `doc_id, contaminated, n_items, item_id, overlap`. The last two columns describe the best-matching item.
    """
    return flag_documents(
        read_texts(spark, data_dir), read_table(spark, data_dir, "benchmark"), settings
    )


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan each document for credentials.

    Returns `doc_id, n_assign, n_access, n_hex, base_sha256, spans, n_novel`. `spans` is a comma-separated list of all
    matches as `kind:start:end`, and `base_sha256` is the digest of that list excluding "novel" matches.
    """

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    *base_counts, n_novel = (
        F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
        for kind in secret_scan.SECRET_KINDS
    )
    return secret_scan.scan_documents(read_texts(spark, data_dir)).select(
        "doc_id",
        *base_counts,
        F.sha2(format_spans(filter_spans(*secret_scan.BASE_SECRET_KINDS)), 256).alias(
            "base_sha256"
        ),
        format_spans(F.col("spans")).alias("spans"),
        n_novel,
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, rank_file: str | None = None
) -> DataFrame:
    """Encode each document with byte-level BPE, then decode the token ids.

    Returns `doc_id, n_tokens, ids_sha256, decoded_sha256`. The ids are hashed as little-endian 32-bit integers.
    """
    tokenizer = Tokenizer.load(rank_file)

    @F.arrow_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def compute_digests(token_lists: pa.Array) -> pa.Array:
        counts = token_lists.value_lengths().to_numpy().astype(np.int64)
        token_ids = np.split(
            token_lists.flatten().to_numpy().astype("<i4", copy=False),
            np.cumsum(counts),
        )[:-1]
        return struct_array(
            n_tokens=counts,
            ids_sha256=[hashlib.sha256(row).hexdigest() for row in token_ids],
            decoded_sha256=[
                hashlib.sha256(row.as_buffer()).hexdigest()
                for row in tokenizer.decode_lists(token_lists)
            ],
        )

    # Chain the UDFs so they run in one Python worker and the token ids are never serialised to the JVM.
    report = read_texts(spark, data_dir).select(
        "doc_id", compute_digests(tokenizer.encode("text")).alias("report")
    )
    return report.select("doc_id", "report.*")
