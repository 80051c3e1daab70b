"""Score documents for toxicity using fuzzy lexicon matching and the context of each match.

The lexicon is a short seed list of insults plus the words associated with toxic documents in the labelled sample.
`fuzzy_trie` finds these terms and their misspellings. Each hit is weighted by its support in the sample: a misspelling
is down-weighted if many benign words resemble the term, and ignored if it is an ordinary word itself. A context window
then separates abuse from mention: direct address raises the weight, while quotation, reported speech and negation
lower it. Logistic regression maps the density and peak of the weighted hits to a probability. Scoring needs no shuffle.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playrank.llm.arrays import is_new, mix64, find_row_indices, offsets_to_row_indices
from playrank.llm.fuzzy_trie import MAX_EDITS, MAX_TERM_LENGTH, FuzzyTrie
from playrank.llm.optimise import sample_labelled_documents, minimise, sigmoid
from playrank.llm.spelling import tokenize_and_normalize, normalize_spellings
from playrank.llm.texts import blocks, struct_array, make_text_udf
from playrank.llm.toxic_context import compute_context_weights
from playrank.plans.staging import stage

# Seed terms: common English insults, treated as abusive unless the labels indicate otherwise.
INSULTS = """
    asshole bastard bitch cretin dickhead dimwit dumbass halfwit idiot imbecile jackass loser moron motherfucker nitwit
    pathetic scum scumbag shithead stupid worthless
""".split()

# Limits on the labelled ids used for training, and on the terms and ordinary words stored in the model.
MAX_EXAMPLES = 50_000
MAX_TERMS = 2_000
MAX_ORDINARY_WORDS = 100_000

_BLOCK_BYTES = 2**22

# Priors: the expected number of abusive words among a corpus's recurring words, the probability that a seed term is
# abusive, and the probability that a spelling variant of an abusive word is also abusive.
_ABUSIVE_WORDS = 150
_LISTED_PRIOR = 0.95
_VARIANT_PRIOR = 0.8
# The fraction of documents containing an abusive word that are toxic.
_TOXIC_SHARE = 0.9
# Minimum probability of being abusive for a word to become a term, and for a hit to be counted.
_MIN_TERM_CHANCE, _MIN_STRENGTH = 0.3, 0.1

# The fit is regularized towards these weights for the intercept, the hit density, the peak hit score in a sliding word
# window, and the text length in windows, which accounts for long texts having higher peaks by chance.
_PRIOR_WEIGHTS = np.array([-4.5, 4.0, 2.5, -0.5])
_PEAK_WORDS = 100


@dataclass(frozen=True)
class Lexicon:
    """Terms with their `priors` and their document frequencies in the sample, as `counts[term, edits, label]`."""

    terms: list[str]
    trie: FuzzyTrie
    priors: np.ndarray
    counts: np.ndarray
    ordinary_words: pa.Array
    toxic_rate: float

    def strengths(self, held_out_label: int | None = None) -> np.ndarray:
        """Return the probability that a hit is abusive, by term and edit distance.

        If `held_out_label` is given, leave one document with that label out of the counts.
        """
        log_ratios = _log_likelihood_ratios(self.toxic_rate)
        counts = (
            self.counts
            if held_out_label is None
            else (self.counts - np.eye(2)[held_out_label]).clip(0)
        )
        term_probs = sigmoid(_logit(self.priors) + self.counts[:, 0] @ log_ratios)
        priors = np.column_stack(
            [
                self.priors,
                *(
                    term_probs * _VARIANT_PRIOR**edits
                    for edits in range(1, MAX_EDITS + 1)
                ),
            ]
        )
        # Each edit distance pools many variants. Estimate the benign fraction from their counts in clean documents.
        purity = (
            1 - counts[:, :, 0] / (counts.sum(axis=2) + 1) / (1 - self.toxic_rate)
        ).clip(0)
        posteriors = sigmoid(
            _logit(priors)
            + counts
            @ _log_likelihood_ratios(self.toxic_rate, (1 + self.toxic_rate) / 2)
        )
        return np.column_stack(
            [
                sigmoid(_logit(self.priors) + counts[:, 0] @ log_ratios),
                (posteriors * purity)[:, 1:],
            ]
        )

    def evidence(
        self, texts: pa.Array, labels: np.ndarray | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's feature vector and its counts of total, misspelled and quoted hits.

        If `labels` is given, use leave-one-out counts so that each text is scored as if it were unseen.
        """
        words, spellings, spelling_ids = tokenize_and_normalize(texts)
        matched, terms, edits = self.trie.search(spellings)
        is_valid = (edits == 0) | ~np.array(
            pc.is_in(spellings.take(matched), self.ordinary_words), bool
        )
        matched = matched[is_valid]
        terms = terms[is_valid]
        edits = edits[is_valid]
        max_strengths = np.zeros((2, len(spellings)))
        min_edits = np.full(len(spellings), MAX_EDITS + 1, np.int8)
        for label, row in enumerate(max_strengths):
            np.maximum.at(
                row,
                matched,
                self.strengths(None if labels is None else label)[terms, edits],
            )
        np.minimum.at(min_edits, matched, edits)

        hits = np.flatnonzero((min_edits <= MAX_EDITS)[spelling_ids])
        rows = find_row_indices(words.offsets, hits)
        strengths = max_strengths[
            0 if labels is None else labels[rows], spelling_ids[hits]
        ]
        hits, rows, strengths = (
            column[strengths >= _MIN_STRENGTH] for column in (hits, rows, strengths)
        )
        weights, is_quoted = compute_context_weights(words, hits)

        totals = np.bincount(rows, strengths * weights, len(texts))
        peaks = np.zeros(len(texts))
        prefix_sums = np.append(0, np.cumsum(strengths * weights))
        window_ends = np.searchsorted(
            hits, np.minimum(hits + _PEAK_WORDS, words.offsets[rows + 1])
        )
        np.maximum.at(
            peaks, rows, (prefix_sums[window_ends] - prefix_sums[:-1]).round(9)
        )
        density = np.tanh(_PEAK_WORDS * totals / (words.counts() + _PEAK_WORDS))
        n_windows = words.counts() / _PEAK_WORDS
        features = np.column_stack(
            [np.ones(len(texts)), density, np.log1p(peaks), np.log1p(n_windows)]
        )
        rows_by_hit_type = (
            rows,
            rows[min_edits[spelling_ids[hits]] > 0],
            rows[is_quoted],
        )
        return features, np.array(
            [
                np.bincount(hit_rows, minlength=len(texts))
                for hit_rows in rows_by_hit_type
            ]
        )


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon and the logistic regression weights for its features."""

    lexicon: Lexicon
    weights: np.ndarray

    def judge(self, text: Column | str) -> Column:
        """Score the full text, returning a struct of `score` (0 to 1), `n_hits`, `n_misspelled` and `n_quoted`."""
        return_type = "score double, n_hits long, n_misspelled long, n_quoted long"
        return make_text_udf(self._judge, return_type, _BLOCK_BYTES)(text)

    def score_documents(self, docs: DataFrame) -> DataFrame:
        """Return `doc_id` and the fields of `judge` for each row. Scores depend only on the text, so equal texts tie.

        Null or empty text is scored as a text with no hits. Null ids and duplicate rows are preserved, other columns
        are dropped, and empty input returns no rows.
        """
        return docs.select("doc_id", self.judge("text").alias("judged")).select(
            "doc_id", "judged.*"
        )

    def _judge(self, texts: pa.Array) -> pa.Array:
        features, (n_hits, n_misspelled, n_quoted) = self.lexicon.evidence(texts)
        scores = sigmoid((features * self.weights).sum(axis=1))
        return struct_array(
            score=scores, n_hits=n_hits, n_misspelled=n_misspelled, n_quoted=n_quoted
        )


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    seed_terms: Sequence[str] = INSULTS,
    max_examples: int = MAX_EXAMPLES,
) -> ToxicityModel:
    """Fit a model from `labels` (`doc_id, toxic`, where 1 is toxic) and `seed_terms` (single lowercase words).

    Null labels are ignored, and the minimum is used if an id has several. Without labels, only the seed terms are used.
    """
    binary_labels = labels.select(
        "doc_id", (F.col("toxic").cast("int") > 0).alias("toxic")
    )
    examples = sample_labelled_documents(docs, binary_labels, "toxic", max_examples)
    lexicon = _fit_lexicon(
        examples, normalize_spellings(pa.array(seed_terms, pa.string())).to_pylist()
    )

    def extract_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, _BLOCK_BYTES):
            rows = lexicon.evidence(block["text"], block["label"].to_numpy())[0].round(
                3
            )
            yield pa.record_batch(
                {
                    "features": pa.array(list(rows), pa.list_(pa.float64())),
                    "label": block["label"],
                }
            )

    feature_counts = (
        examples.mapInArrow(extract_features, "features array<double>, label int")
        .groupBy("features", "label")
        .count()
    )
    training_data = np.array(
        sorted(
            [*row.features, row.label, row["count"]] for row in feature_counts.collect()
        )
    )
    x, y, counts = np.split(
        training_data.reshape(-1, len(_PRIOR_WEIGHTS) + 2), [-2, -1], axis=1
    )

    def objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
        logits = x @ weights[:, None]
        weight_delta = weights - _PRIOR_WEIGHTS
        loss = (
            counts * (np.logaddexp(0, logits) - y * logits)
        ).sum() + weight_delta @ weight_delta / 4
        return loss, (x * counts * (sigmoid(logits) - y)).sum(axis=0) + weight_delta / 2

    return ToxicityModel(lexicon, minimise(objective, _PRIOR_WEIGHTS, iterations=100))


def _fit_lexicon(examples: DataFrame, seed_terms: Sequence[str]) -> Lexicon:
    counts_by_word = examples.mapInArrow(
        _count_words, "word string, clean long, toxic long, contexts long"
    ).groupBy("word")
    word = F.col("word")
    clean = F.col("clean")
    toxic = F.col("toxic")
    # Count a word once per distinct context until it has many, so that duplicates of one toxic text do not turn all of
    # its words into terms.
    n_contexts = F.bit_count(F.bit_or("contexts"))
    effective_toxic_count = F.when(n_contexts < 16, n_contexts).otherwise(F.sum(toxic))
    vocabulary = stage(
        counts_by_word.agg(
            F.sum(clean).alias("clean"), effective_toxic_count.alias("toxic")
        ),
        n_clean=F.sum(F.when(word.isNull(), clean)),
        n_toxic=F.sum(F.when(word.isNull(), toxic)),
        n_recurring=F.count_if(clean + toxic > 1),
    )
    n_clean, n_toxic, n_recurring = (
        vocabulary.measures[name] or 0 for name in ("n_clean", "n_toxic", "n_recurring")
    )
    toxic_rate = min((n_toxic + 1) / (n_clean + n_toxic + 10), _TOXIC_SHARE - 0.1)
    word_prior = _ABUSIVE_WORDS / (n_recurring + 50 * _ABUSIVE_WORDS)

    clean_log_ratio, toxic_log_ratio = _log_likelihood_ratios(toxic_rate).tolist()
    log_odds = (
        F.lit(float(_logit(word_prior)))
        + clean * clean_log_ratio
        + toxic * toxic_log_ratio
    )
    is_term = (log_odds >= float(_logit(_MIN_TERM_CHANCE))) & F.length(word).between(
        1, MAX_TERM_LENGTH
    )
    top_terms = (
        vocabulary.rows.filter(is_term)
        .orderBy(log_odds.desc(), word)
        .limit(MAX_TERMS)
        .select(word, log_odds)
        .collect()
    )
    term_probs = {term: sigmoid(logit) for term, logit in top_terms} | dict.fromkeys(
        seed_terms, _LISTED_PRIOR
    )
    terms = sorted(term_probs)
    trie = FuzzyTrie(
        terms, [_max_edit_distance(term, term_probs[term]) for term in terms]
    )

    def match_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, term, edits = trie.search(batch["word"])
            yield batch.take(rows).append_column("term", pa.array(term)).append_column(
                "edits", pa.array(edits)
            )

    schema = "word string, clean long, toxic long, term long, edits long"
    matches = vocabulary.replace_with(
        vocabulary.rows.filter(word.isNotNull()).mapInArrow(match_terms, schema)
    )
    is_ordinary = (F.col("edits") > 0) & (clean >= 2) & (clean > toxic)
    ordinary_matches = (
        matches.rows.filter(is_ordinary)
        .select(word, clean)
        .distinct()
        .orderBy(clean.desc(), word)
    )
    ordinary_words = (
        ordinary_matches.limit(MAX_ORDINARY_WORDS).toArrow()["word"].combine_chunks()
    )
    counts = np.zeros((len(terms), MAX_EDITS + 1, 2))
    for term, edits, *label_counts in (
        matches.rows.filter(~is_ordinary)
        .groupBy("term", "edits")
        .sum("clean", "toxic")
        .collect()
    ):
        counts[term, edits] = label_counts
    matches.folder.remove()
    priors = np.where(np.isin(terms, list(seed_terms)), _LISTED_PRIOR, word_prior)
    return Lexicon(terms, trie, priors, counts, ordinary_words, toxic_rate)


def _count_words(examples: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each word's clean and toxic document frequencies per block. The row with a null word holds the totals.

    `contexts` is a bitmask of the hashes of the word's neighbours at its first occurrence in each toxic document.
    """
    for block in blocks(examples, _BLOCK_BYTES):
        labels, (words, spellings, spelling_ids) = block[
            "label"
        ].to_numpy(), tokenize_and_normalize(block["text"])
        rows = offsets_to_row_indices(words.offsets)
        vocab_size = len(spellings) + 1
        doc_word_keys = rows << 32 | spelling_ids
        clean_keys = np.sort(doc_word_keys[labels[rows] == 0])
        toxic_idx = np.flatnonzero(labels[rows])
        first_idx = toxic_idx[np.unique(doc_word_keys[toxic_idx], return_index=True)[1]]
        clean = np.bincount(
            clean_keys[is_new(clean_keys)] & 2**32 - 1, minlength=vocab_size
        )
        toxic = np.bincount(spelling_ids[first_idx], minlength=vocab_size)
        contexts = np.zeros(vocab_size, np.int64)

        hashes = words.hashes()
        doc_bounds = (
            words.offsets[rows[first_idx]],
            words.offsets[rows[first_idx] + 1] - 1,
        )
        context_hashes = (
            mix64(hashes[(first_idx - 1).clip(*doc_bounds)])
            + hashes[(first_idx + 1).clip(*doc_bounds)]
        )
        np.bitwise_or.at(
            contexts,
            spelling_ids[first_idx],
            (1 << (context_hashes >> 58)).view(np.int64),
        )
        clean[-1], toxic[-1], contexts[-1] = (
            len(labels) - labels.sum(),
            labels.sum(),
            -1,
        )
        spellings_with_null = pa.concat_arrays([spellings, pa.nulls(1, pa.string())])
        yield pa.record_batch(
            {
                "word": spellings_with_null,
                "clean": clean,
                "toxic": toxic,
                "contexts": contexts,
            }
        )


def _max_edit_distance(term: str, probability: float) -> int:
    """Return the maximum edit distance allowed when matching a term.

    Short terms resemble too many benign words for fuzzy matching, and low-probability terms are not worth the cost.
    """
    return 0 if len(term) < 4 or probability < 0.4 else 1 if len(term) < 9 else 2


def _log_likelihood_ratios(
    toxic_rate: float, toxic_share: float = _TOXIC_SHARE
) -> np.ndarray:
    """Return how much a clean and a toxic document containing a word each add to the log odds that it is abusive."""
    return np.log([(1 - toxic_share) / (1 - toxic_rate), toxic_share / toxic_rate])


def _logit(probability: np.ndarray | float) -> np.ndarray:
    return np.log(np.maximum(probability, 1e-300)) - np.log1p(-probability)
