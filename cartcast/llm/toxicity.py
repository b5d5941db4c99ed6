"""Toxicity scoring with class-conditional Kneser-Ney language models.

Even a toxic document consists mostly of non-toxic words, so its likelihood is modelled as a mixture that gives a small
weight to the toxic model and the rest to the non-toxic one. The length-normalized log-likelihood ratio of this mixture
to the non-toxic model is calibrated to a probability with Platt scaling, fitted on cross-validated ratios.

Spark takes a bounded sample of the labelled texts, counts words and n-grams for all folds at once, and scores each fold
with the counts of the other folds. No text is collected to the driver, only summary statistics per sampled text for
calibration and the final lookup table to broadcast. Scoring then runs map-side, without a shuffle.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    exp,
    explode,
    expr,
    floor,
    greatest,
    lit,
    log1p,
    octet_length,
    xxhash64,
)

from cartcast.llm.batches import (
    WordCache,
    lengths_to_offsets,
    flatten_words,
    broadcast_with_worker_cache,
    release_memory,
    iter_chunk_slices,
)
from cartcast.llm.columns import text_or_empty
from cartcast.llm.kneser_ney import (
    Table,
    count_ngrams,
    estimate_ngram_ratios,
    log_ratios,
    extract_ngrams,
    build_ratio_table,
)
from cartcast.operators.joins import lookup_join
from cartcast.sources.store import materialize

THRESHOLD = 0.3
# Smoothing term added to every word count, so that one unusual word cannot dominate the score of a very short text.
PRIOR_WORDS = 100

# One model is fitted per held-out fold, plus a final model on all folds.
_NUM_FOLDS = 4
# Candidate mixture weights (the fraction of toxic words in a toxic document), selected by cross-validation.
_TOXIC_SHARES = (0.01, 0.001, 0.0001)
_NON_WORD_PATTERN = r"[^\pL\pM\pN]+"
_BATCH_SIZE = 2**17
# Log values are summed as integer multiples of this unit, so the result does not depend on summation order.
_FIXED_POINT_UNIT = 2.0**-24


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted toxicity model. ``ratios`` is a materialized ``key, ratio`` table, bounded by the sample size."""

    ratios: DataFrame
    toxic_share: float
    intercept: float
    slope: float

    def score(self, text: Column | str) -> Column:
        """Return the probability that a text is toxic."""
        toxic_share = self.toxic_share
        intercept = self.intercept
        slope = self.slope

        def build_word_cache(entries: pa.Table) -> WordCache:
            table = build_ratio_table(entries)
            return WordCache(
                lambda tokens: _log_likelihood_ratios(table, tokens, toxic_share)
            )

        get_cache = broadcast_with_worker_cache(
            self.ratios.sparkSession, self.ratios.toArrow(), build_word_cache
        )
        release_memory()

        @arrow_udf("double")
        def toxicity(texts: pa.Array) -> pa.Array:
            raw_scores = np.zeros(len(texts))
            for chunk in iter_chunk_slices(texts):
                tokens, text_indices = flatten_words(
                    pc.ascii_split_whitespace(texts[chunk])
                )
                totals = (
                    np.bincount(text_indices, field, len(texts[chunk]))
                    for field in get_cache()(tokens).flatten()
                )
                raw_scores[chunk] = _normalize_log_ratios(*totals)
            release_memory()
            return pa.array(_logistic(intercept + slope * raw_scores))

        return toxicity(text_or_empty(text))


def _words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into lowercase alphanumeric words and return them with the index of each word's source text."""
    return flatten_words(
        pc.split_pattern_regex(pc.utf8_lower(texts), _NON_WORD_PATTERN)
    )


def _log_likelihood_ratios(
    table: Table, texts: pa.Array, toxic_share: float
) -> pa.StructArray:
    """Return the toxic to non-toxic log-likelihood ratio and the word count of each text."""
    words, text_indices = _words(texts)
    encoded = words.dictionary_encode()
    ratios = np.zeros(len(encoded.dictionary))
    for chunk in iter_chunk_slices(encoded.dictionary, _BATCH_SIZE):
        ratios[chunk] = log_ratios(table, encoded.dictionary[chunk])
    per_word = np.logaddexp(np.log1p(-toxic_share), np.log(toxic_share) + ratios)[
        encoded.indices.to_numpy()
    ]
    totals = np.bincount(text_indices, per_word, len(texts)).astype(float), np.bincount(
        text_indices, minlength=len(texts)
    )
    return pa.StructArray.from_arrays(totals, ["evidence", "words"])


def _normalize_log_ratios(
    log_ratio_sums: np.ndarray, word_counts: np.ndarray
) -> np.ndarray:
    """Return the log ratio per 1,000 words, arcsinh-scaled so that outliers do not flatten the calibration curve."""
    return np.arcsinh(1000 * log_ratio_sums / (word_counts + PRIOR_WORDS))


def _logistic(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))


def _continuation_counts(tokens: DataFrame) -> DataFrame:
    """Return ``word, counts`` with one continuation count per model and class.

    A word counts once per distinct preceding word, so duplicates and repeated passages do not inflate the counts.
    """
    bigrams = (
        tokens.dropna(subset="word")
        .groupBy("word", "before", "toxic")
        .agg(expr("bit_or(1 << fold) AS folds"))
    )
    conditions = [
        f"{class_filter} AND folds <> {1 << fold}"
        for fold in range(_NUM_FOLDS + 1)
        for class_filter in ("NOT toxic", "toxic")
    ]
    return bigrams.groupBy("word").agg(
        array(*(count_if(expr(condition)) for condition in conditions)).alias("counts")
    )


def _exact_sum(values: Column) -> Column:
    return (
        coalesce(F.sum(floor(values / _FIXED_POINT_UNIT)), lit(0)) * _FIXED_POINT_UNIT
    )


def _held_out_log_ratios(
    tokens: DataFrame, word_counts: DataFrame, ngram_ratios: DataFrame
) -> pa.Table:
    """Return each sampled text's label, word count and out-of-fold log ratio (``evidence``) per mixture weight."""
    word_ngrams = word_counts.select(
        "word", explode(extract_ngrams("word")).alias("ngram")
    )
    per_fold = array(*(_exact_sum(col("ratios")[fold]) for fold in range(_NUM_FOLDS)))
    word_ratios = (
        lookup_join(word_ngrams, ngram_ratios.dropna(), ["ngram"])
        .groupBy("word")
        .agg(per_fold.alias("ratios"))
    )

    def sum_log_ratios(share: float) -> Column:
        log_odds = col("ratios")[col("fold")] + math.log(share / (1 - share))
        return _exact_sum(
            math.log1p(-share)
            + greatest(log_odds, lit(0.0))
            + log1p(exp(-F.abs(log_odds)))
        )

    aggregations = count("word").alias("words"), array(
        *map(sum_log_ratios, _TOXIC_SHARES)
    ).alias("evidence")
    return (
        lookup_join(tokens, word_ratios, ["word"], "left")
        .groupBy("draw", "toxic")
        .agg(*aggregations)
        .toArrow()
        .sort_by("draw")
    )


def _fit_platt_scaling(
    raw_scores: np.ndarray, is_toxic: np.ndarray
) -> tuple[float, float, float]:
    """Fit Platt scaling and return the log loss, intercept and slope. All are finite for any labels or empty input."""
    targets = np.where(
        is_toxic, 1 - 1 / (is_toxic.sum() + 2), 1 / ((~is_toxic).sum() + 2)
    )
    inputs, weights, ridge = (
        np.stack([np.ones(len(raw_scores)), raw_scores]),
        np.zeros(2),
        np.diag([1e-6, 1e-2]),
    )

    def loss(weights: np.ndarray) -> float:
        logits = weights @ inputs
        return float(
            np.sum(np.logaddexp(0, logits) - targets * logits)
            + weights @ ridge @ weights / 2
        )

    for _ in range(30):
        probabilities = _logistic(weights @ inputs)
        hessian = (inputs * probabilities * (1 - probabilities)) @ inputs.T + ridge
        step = np.linalg.solve(
            hessian, inputs @ (probabilities - targets) + ridge @ weights
        )
        weights = min((weights - step / 2**halvings for halvings in range(8)), key=loss)
    return loss(weights), float(weights[0]), float(weights[1])


def _sample_labelled_texts(
    texts: DataFrame, labels: DataFrame, max_texts: int, max_bytes: int
) -> tuple[DataFrame, dict[bool, int]]:
    """Sample distinct labelled texts per class in hash order. Return the sample and the eligible count per class."""
    text_sizes = texts.select("id", "draw", octet_length("text").alias("bytes")).filter(
        col("bytes") <= max_bytes
    )
    labelled = (
        lookup_join(text_sizes, labels, ["id"])
        .groupBy("draw", "bytes")
        .agg(F.max("toxic").alias("toxic"))
    )
    labelled = materialize(labelled)
    non_toxic, toxic = (
        labelled.filter(class_filter).orderBy("draw").limit(max_texts)
        for class_filter in ("NOT toxic", "toxic")
    )
    cumulative_bytes = F.sum("bytes").over(Window.partitionBy("toxic").orderBy("draw"))
    sampled_hashes = (
        non_toxic.union(toxic)
        .withColumn("bytes", cumulative_bytes)
        .filter(col("bytes") <= max_bytes)
    )
    sample = (
        texts.join(broadcast(sampled_hashes), "draw")
        .select("draw", "toxic", "text")
        .distinct()
    )
    return sample, dict(labelled.groupBy("toxic").count().collect())


def _tokenize(sample: DataFrame) -> DataFrame:
    """Explode texts into ``draw, toxic, fold, word, before`` (the previous word). No words yields one null token."""

    @arrow_udf("array<string>")
    def split_words(texts: pa.Array) -> pa.Array:
        words, text_indices = _words(texts)
        return pa.ListArray.from_arrays(
            lengths_to_offsets(np.bincount(text_indices, minlength=len(texts))), words
        )

    bigrams_sql = "inline_outer(transform(words, (word, at) -> named_struct('word', word, 'before', get(words, at - 1))))"
    fold_sql = f"int(pmod(draw, {_NUM_FOLDS})) AS fold"
    return sample.withColumn("words", split_words("text")).selectExpr(
        "draw", "toxic", fold_sql, bigrams_sql
    )


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    max_texts: int = 20_000,
    max_bytes: int = 8 * 2**20,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "toxic",
) -> ToxicityModel:
    """Fit a model on untruncated labelled texts, using at most ``max_texts`` and ``max_bytes`` in total per class.

    Labels must be 0 or 1; other values and rows with a null id are ignored. Identical texts are deduplicated and
    treated as toxic if any of their labels is 1. If only one class is labelled, all texts score close to that class;
    with no labels, all score 0.5.
    """
    texts = documents.select(
        col(id_column).alias("id"), text_or_empty(text_column).alias("text")
    )
    doc_labels = labels.select(
        col(id_column).alias("id"), col(label_column).cast("int").alias("label")
    )
    doc_labels = (
        doc_labels.filter(col("label").isin(0, 1))
        .groupBy("id")
        .agg((F.max("label") == 1).alias("toxic"))
    )
    sample, class_counts = _sample_labelled_texts(
        texts.withColumn("draw", xxhash64("text")), doc_labels, max_texts, max_bytes
    )

    tokens = materialize(_tokenize(sample))
    word_counts = materialize(_continuation_counts(tokens))
    ngram_ratios = materialize(
        estimate_ngram_ratios(
            materialize(count_ngrams(word_counts, _NUM_FOLDS + 1)), _NUM_FOLDS + 1
        )
    )

    held_out = _held_out_log_ratios(tokens, word_counts, ngram_ratios)
    is_toxic = held_out["toxic"].to_numpy()
    log_ratio_sums = pc.list_flatten(held_out["evidence"]).to_numpy()
    raw_scores = _normalize_log_ratios(
        log_ratio_sums.reshape(-1, len(_TOXIC_SHARES)).T, held_out["words"].to_numpy()
    )
    _, intercept, slope, best_share = min(
        (*_fit_platt_scaling(scores, is_toxic), share)
        for scores, share in zip(raw_scores, _TOXIC_SHARES)
    )
    # Correct the intercept for the different sampling rates of the two classes.
    non_toxic_rate, toxic_rate = (
        (np.sum(is_toxic == label) + 1) / (class_counts.get(label, 0) + 1)
        for label in (False, True)
    )
    ratios = ngram_ratios.select("key", col("ratios")[_NUM_FOLDS].alias("ratio"))
    return ToxicityModel(
        ratios, best_share, intercept + math.log(non_toxic_rate / toxic_rate), slope
    )


def score_toxicity(
    documents: DataFrame, model: ToxicityModel, text_column: str = "text"
) -> DataFrame:
    """Add a toxicity ``score`` between 0 and 1, replacing any existing column of that name.

    The score depends only on the full, untruncated text, so duplicate rows get the same score. A null or empty text is
    scored with a log-likelihood ratio of 0. Other columns pass through unchanged, including nulls, and empty input
    returns no rows.
    """
    return documents.withColumn("score", model.score(text_column))


def drop_toxic(
    documents: DataFrame,
    model: ToxicityModel,
    threshold: float = THRESHOLD,
    text_column: str = "text",
) -> DataFrame:
    """Return the rows that score below ``threshold``, unchanged."""
    return documents.filter(model.score(text_column) < threshold)
