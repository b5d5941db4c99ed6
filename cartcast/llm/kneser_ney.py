"""Character-level interpolated Kneser-Ney models for two text classes with a shared backoff distribution.

Higher-order character n-grams are counted per class. Lower-order n-grams, which both classes back off to, are counted
over both classes combined. As a result, a string unseen in either class is equally likely in both, a string seen once
differs only by its discounted count, and an unseen form of a frequent stem inherits the stem's evidence.

N-grams are counted with Spark aggregations and then sharded by the two characters before the last, as in Brants et
al., "Large Language Models in Machine Translation", 2007. Each shard holds the full backoff chain of its n-grams, down
to character bigrams. Scoring needs only the likelihood ratio between the classes, which is 1 at the shared orders, so
only the higher orders are stored.
"""

from collections.abc import Iterator
from functools import reduce
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    explode,
    expr,
    lit,
    pmod,
    regexp_extract_all,
    right,
    sequence,
    substring,
)

from cartcast.llm.batches import scramble

ORDER = 8
SHARED_ORDERS = 5
# Higher than is typical for prediction, because a single occurrence in one class is very weak evidence for that class.
DISCOUNT = 0.99

_START = "\x02"
_END = "\x03"
_CODE_POINTS = 0x110000
# N-grams are hash-partitioned into shards by their second-to-last character, and into subshards by the one before it.
_SHARDS, _SUBSHARDS = 16, 8


class Table(NamedTuple):
    """Key-value lookup table, sorted by ascending key."""

    keys: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, keys: np.ndarray, values: np.ndarray) -> "Table":
        sort_order = np.argsort(keys)
        return cls(keys[sort_order], values[sort_order])

    def find(self, query_keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return a mask of the query keys present in the table, and the values of those keys."""
        # Searching in sorted order improves CPU cache locality on large tables.
        sort_order = np.argsort(query_keys)
        indices = np.zeros(len(query_keys), np.int64)
        indices[sort_order] = np.searchsorted(self.keys, query_keys[sort_order])
        found = indices < len(self.keys)
        found[found] = self.keys[indices[found]] == query_keys[found]
        return found, self.values[indices[found]]


def extract_ngrams(word: Column | str) -> Column:
    """Return the highest-order n-gram ending at each character and at the end marker, padded with start markers."""
    padded = concat(lit(_START * (ORDER - 1)), word, lit(_END))
    return regexp_extract_all(padded, lit(rf"(?=(\P{{Cs}}{{{ORDER}}}))"), 1)


def _code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def _context_keys(ngrams: np.ndarray) -> np.ndarray:
    return reduce(
        scramble, ngrams.T[-2::-1] + _CODE_POINTS, np.zeros(len(ngrams), np.uint64)
    )


def _ngram_keys(ngrams: np.ndarray) -> np.ndarray:
    return scramble(_context_keys(ngrams), ngrams[:, -1])


def _unpack_ngram_counts(
    ngram_counts: pa.Table, order: int, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a code point matrix and a count matrix, with one row per n-gram of the given order."""
    filtered = ngram_counts.filter(
        pc.equal(pc.utf8_length(ngram_counts["ngram"]), order)
    )
    counts = pc.list_flatten(filtered["counts"]).to_numpy().reshape(-1, width)
    return (
        _code_points("".join(filtered["ngram"].to_pylist())).reshape(-1, order),
        counts,
    )


def _sum_by_group(group_ids: np.ndarray, values: np.ndarray) -> np.ndarray:
    return np.stack([np.bincount(group_ids, column) for column in values.T], axis=1)


def _interpolate(
    ngrams: np.ndarray, counts: np.ndarray, backoff: np.ndarray | float
) -> tuple[Table, Table]:
    """Return interpolated probabilities for distinct n-grams of one order, and backoff weights for their contexts."""
    context_keys, context_ids = np.unique(_context_keys(ngrams), return_inverse=True)
    totals = _sum_by_group(context_ids, counts)
    weights = np.where(
        totals > 0,
        DISCOUNT * _sum_by_group(context_ids, counts > 0) / np.maximum(totals, 1),
        1,
    )
    probs = (
        np.maximum(counts - DISCOUNT, 0) / np.maximum(totals, 1)[context_ids]
        + weights[context_ids] * backoff
    )
    return Table.of(_ngram_keys(ngrams), probs), Table(context_keys, weights)


def _estimate_orders(
    ngrams: np.ndarray, counts: np.ndarray, bigram_probs: Table
) -> list[Table]:
    """Return probability and backoff weight tables for this order and each lower one, ending with ``bigram_probs``."""
    order, seen = ngrams.shape[1], counts > 0
    if order == 2:
        return [bigram_probs]
    if order - 1 == SHARED_ORDERS:
        seen = (seen[:, ::2] | seen[:, 1::2]).repeat(2, axis=1)
    # Lower orders use continuation counts (the number of distinct longer n-grams) instead of raw frequencies.
    keys, first_indices, suffix_ids = np.unique(
        _ngram_keys(ngrams[:, 1:]), return_index=True, return_inverse=True
    )
    lower_orders = _estimate_orders(
        ngrams[first_indices, 1:], _sum_by_group(suffix_ids, seen), bigram_probs
    )
    return [
        *_interpolate(ngrams, counts, lower_orders[0].find(keys)[1][suffix_ids]),
        *lower_orders,
    ]


def _build_ratio_entries(
    ngrams: pa.Array, keys: np.ndarray, values: np.ndarray
) -> pa.Table:
    ratios = np.log(values[:, 1::2] / values[:, ::2]).astype(np.float32)
    ratio_lists = pa.ListArray.from_arrays(
        np.arange(len(keys) + 1) * ratios.shape[1], ratios.ravel()
    )
    return pa.table(
        {"ngram": ngrams, "key": keys.view(np.int64), "ratios": ratio_lists}
    )


def _sum_by_ngram(
    df: DataFrame, ngram: Column, count_columns: list[Column]
) -> DataFrame:
    return df.groupBy(ngram.alias("ngram")).agg(
        array(*map(F.sum, count_columns)).alias("counts")
    )


def count_ngrams(word_counts: DataFrame, num_models: int) -> DataFrame:
    """Aggregate ``word, counts`` into ``ngram, counts``. ``counts`` has two entries per model, one for each class."""
    ngrams = word_counts.select(
        explode(extract_ngrams("word")).alias("ngram"), "counts"
    )
    return _sum_by_ngram(
        ngrams, col("ngram"), [col("counts")[i] for i in range(2 * num_models)]
    )


def estimate_ngram_ratios(ngrams: DataFrame, num_models: int) -> DataFrame:
    """Estimate ``ngram, key, ratios`` from the materialized output of ``count_ngrams``.

    ``ratios`` holds, per model, the log ratio of the second class's value to the first's. The values are probabilities
    for n-gram keys and backoff weights for context keys. ``ngram`` is populated only for the highest order. A model
    assigns a probability even to an n-gram it has not seen.
    """

    def count_continuations(higher_order: DataFrame, order: int) -> DataFrame:
        seen = [
            expr(f"bigint(counts[{i}] + counts[{i ^ 1}] > 0)")
            for i in range(2 * num_models)
        ]
        return _sum_by_ngram(higher_order, right("ngram", lit(order)), seen)

    bigrams = count_continuations(count_continuations(ngrams, 3), 2)
    # Safe to collect: there is one row per character, so the result is bounded by the size of Unicode.
    unigram_probs, _ = _interpolate(
        *_unpack_ngram_counts(
            count_continuations(bigrams, 1).toArrow(), 1, 2 * num_models
        ),
        1 / _CODE_POINTS,
    )

    def estimate_shard(shard: pa.Table) -> pa.Table:
        shard_bigrams, bigram_counts = _unpack_ngram_counts(shard, 2, 2 * num_models)
        bigram_probs, _ = _interpolate(
            shard_bigrams,
            bigram_counts,
            unigram_probs.find(_ngram_keys(shard_bigrams[:, 1:]))[1],
        )
        full_ngrams, counts = _unpack_ngram_counts(shard, ORDER, 2 * num_models)
        full_probs, *other_tables = _estimate_orders(full_ngrams, counts, bigram_probs)[
            : 2 * (ORDER - SHARED_ORDERS)
        ]
        strings = shard["ngram"].filter(pc.equal(pc.utf8_length(shard["ngram"]), ORDER))
        keys = _ngram_keys(full_ngrams)
        other_entries = (
            _build_ratio_entries(pa.nulls(len(table.keys), strings.type), *table)
            for table in other_tables
        )
        return pa.concat_tables(
            [
                _build_ratio_entries(strings, keys, full_probs.find(keys)[1]),
                *other_entries,
            ]
        )

    def bucket_by_char(position: int, num_buckets: int) -> Column:
        return pmod(F.hash(substring("ngram", position, 1)), lit(num_buckets))

    replicated_bigrams = bigrams.withColumn(
        "subshard", explode(sequence(lit(0), lit(_SUBSHARDS - 1)))
    )
    all_ngrams = ngrams.withColumn("subshard", bucket_by_char(-3, _SUBSHARDS)).union(
        replicated_bigrams
    )
    shards = all_ngrams.withColumn("shard", bucket_by_char(-2, _SHARDS)).groupBy(
        "shard", "subshard"
    )
    return shards.applyInArrow(
        estimate_shard, "ngram STRING, key BIGINT, ratios ARRAY<FLOAT>"
    )


def build_ratio_table(entries: pa.Table) -> Table:
    """Build the lookup table for ``log_ratios`` from one model's ``key, ratio`` rows."""
    return Table.of(
        entries["key"].to_numpy().view(np.uint64), entries["ratio"].to_numpy()
    )


def _iter_context_keys(
    characters: np.ndarray, positions: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield the keys of the contexts preceding ``positions``, for context lengths 0, 1, 2 and so on."""
    keys = np.zeros(len(positions), np.uint64)
    while True:
        yield keys
        positions = positions - (characters[positions] != ord(_START))
        keys = scramble(keys, characters[positions] + _CODE_POINTS)


def log_ratios(table: Table, words: pa.Array) -> np.ndarray:
    """Return each word's log-likelihood ratio (natural log) of the second class to the first.

    Each character's lookup starts at the highest order and backs off until an n-gram matches. Most match immediately.
    """
    characters = _code_points(
        "".join(_START + word + _END for word in words.to_numpy(zero_copy_only=False))
    )
    positions = np.flatnonzero(characters != ord(_START))
    char_scores = np.zeros(len(positions))
    unmatched = np.arange(len(positions))
    for context_keys in reversed(
        list(islice(_iter_context_keys(characters, positions), SHARED_ORDERS, ORDER))
    ):
        found, prob_ratios = table.find(
            scramble(context_keys[unmatched], characters[positions[unmatched]])
        )
        char_scores[unmatched[found]] += prob_ratios
        unmatched = unmatched[~found]
        found, backoff_ratios = table.find(context_keys[unmatched])
        char_scores[unmatched[found]] += backoff_ratios
    return np.bincount(
        np.cumsum(characters == ord(_START))[positions] - 1, char_scores, len(words)
    )
