"""Score documents with a log-bilinear language model trained on the corpus itself.

Tokens are ASCII-lowercased words plus one end-of-text token per text. Every token is counted and used for training. The
network predicts a bounded set of symbols: the most frequent words, and suffix hash buckets for all other words. Within
a bucket, probability is split by add-one smoothed counts, with one extra count for unknown words, so probabilities sum
to one over the whole vocabulary.

The vocabulary stays in a DataFrame. The most frequent words are broadcast, and only the remaining counts need a join.

For training, texts are hash-partitioned by content into phases, and each phase into shards with similar token counts.
Each shard trains a replica of the network, and the replicas are averaged. The result is therefore independent of file
layout, task count and batch size.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    xxhash64,
)

from cartcast.llm.batches import (
    lengths_to_offsets,
    group_batches_by_key,
    flatten_words,
    hash_words,
    rebatch_by_size,
    broadcast_with_worker_cache,
    iter_chunk_slices,
)
from cartcast.llm.columns import text_or_empty
from cartcast.llm.log_bilinear import LogBilinear
from cartcast.operators.joins import lookup_join
from cartcast.sources.layout import shuffle_partitions
from cartcast.sources.store import materialize, create_scratch_folder, scratch_scope

# Words are never empty, so the empty string can serve as the end-of-text token.
END = ""
_SUFFIX_BYTES = 3
_LONGEST_BROADCAST_WORD = 64
# Number of trained replicas summed at each node of the tree aggregation.
_FAN_IN = 16


@dataclass(frozen=True)
class ModelSize:
    """Size limits for all broadcast or collected data, and partitioning settings for the single training epoch."""

    broadcast_words: int = 2**18
    predicted_words: int = 8192
    context_words: int = 1024
    ending_buckets: int = 1024
    dimensions: int = 16
    phases: int = 4
    shard_tokens: int = 1_000_000


class Lexicon:
    """The most frequent words and their counts, sorted by descending count. Maps any word to its symbol ids."""

    def __init__(self, frequent: pa.Table, size: ModelSize):
        self.frequent, self.size = frequent, size

    def ranks(self, words: pa.Array, limit: int | None = None) -> np.ndarray:
        """Return each word's rank among the frequent words (or the top ``limit``), else -1. Words must be distinct."""
        frequent = self.frequent["word"][:limit]
        ranks = np.full(len(words) + 1, -1, np.int32)
        ranks[pc.index_in(frequent, words).fill_null(-1).to_numpy()] = np.arange(
            len(frequent)
        )
        return ranks[:-1]

    def symbols(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the context and target symbol ids of each word."""
        ranks = self.ranks(words, self.size.predicted_words)
        buckets = _suffix_buckets(words, self.size.ending_buckets)
        context_ids, target_ids = (
            np.where(
                (0 <= ranks) & (ranks < limit),
                self.size.ending_buckets + ranks,
                buckets,
            )
            for limit in (self.size.context_words, self.size.predicted_words)
        )
        return context_ids, target_ids

    def examples(
        self, tokens: pa.DictionaryArray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's two context symbols and its target symbol. Texts are left-padded with ``END``."""
        (context_ids, target_ids), word_ids = (
            self.symbols(tokens.dictionary),
            tokens.indices.to_numpy(),
        )
        contexts = np.stack(
            [np.roll(context_ids[word_ids], lag) for lag in (1, 2)], axis=1
        )
        contexts[offsets[:-1], 1] = contexts[0, 0]
        return contexts, target_ids[word_ids]


@dataclass(frozen=True)
class LanguageModel:
    """A model trained on ``tokens`` tokens. ``vocabulary`` holds ``word, count`` for all ``distinct`` words seen."""

    vocabulary: DataFrame
    tokens: int
    distinct: int
    lexicon: Lexicon
    network: LogBilinear


def _tokenize(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Return the tokens of all texts as one flat array, along with each text's offsets into it."""
    words, text_indices = flatten_words(
        pc.ascii_split_whitespace(pc.ascii_lower(texts))
    )
    encoded = pa.concat_arrays([pa.array([END], words.type), words]).dictionary_encode()
    lengths = np.bincount(text_indices, minlength=len(texts))
    word_ids = np.insert(encoded.indices.to_numpy()[1:], np.cumsum(lengths), 0)
    return pa.DictionaryArray.from_arrays(
        word_ids, encoded.dictionary
    ), lengths_to_offsets(lengths + 1)


def _suffix_buckets(words: pa.Array, num_buckets: int) -> np.ndarray:
    suffixes = pc.binary_slice(
        pc.binary_reverse(words.cast(pa.binary())), 0, _SUFFIX_BYTES
    ).dictionary_encode()
    return (hash_words(suffixes.dictionary) % num_buckets).astype(np.int32)[
        suffixes.indices.to_numpy()
    ]


def _count_words(texts: DataFrame, num_buckets: int) -> DataFrame:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in iter_chunk_slices(batch["text"]):
                tokens, _ = _tokenize(batch["text"][chunk])
                words = tokens.dictionary
                counts = np.bincount(tokens.indices)
                yield pa.record_batch(
                    {
                        "word": words,
                        "bucket": _suffix_buckets(words, num_buckets),
                        "count": counts,
                    }
                )

    partial_counts = texts.mapInArrow(
        count_partition, "word STRING, bucket INT, count BIGINT"
    )
    return partial_counts.groupBy("word", "bucket").agg(F.sum("count").alias("count"))


def _most_frequent_words(vocabulary: DataFrame, limit: int) -> pa.Table:
    """Collect the words above the lowest count threshold that selects at most ``limit`` words.

    The count histogram is safe to collect because N tokens have fewer than sqrt(2N) distinct word counts.
    """
    vocabulary = vocabulary.filter(octet_length("word") <= _LONGEST_BROADCAST_WORD)
    histogram = vocabulary.groupBy("count").agg(count("*").alias("words")).toArrow()
    histogram = histogram.sort_by([("count", "descending")])
    excluded_counts = histogram["count"].to_numpy()[
        np.cumsum(histogram["words"].to_numpy()) > limit
    ]
    frequent = vocabulary.filter(
        col("count") > int(excluded_counts.max(initial=0))
    ).toArrow()
    return frequent.sort_by([("count", "descending"), ("word", "ascending")])


def _symbol_shares(bucket_totals: pa.Table, lexicon: Lexicon) -> np.ndarray:
    """Return each target symbol's add-one smoothed count. A bucket sums over its words plus one unknown word."""
    predicted = lexicon.frequent[: lexicon.size.predicted_words]
    word_counts = predicted["count"].to_numpy() + 1
    bucket_counts = np.ones(lexicon.size.ending_buckets, np.int64)
    bucket_counts[bucket_totals["bucket"].to_numpy()] += pc.add(
        bucket_totals["tokens"], bucket_totals["words"]
    ).to_numpy()
    np.subtract.at(bucket_counts, predicted["bucket"].to_numpy(), word_counts)
    return np.concatenate([bucket_counts, word_counts])


def _tree_sum(arrays: DataFrame, num_rows: int) -> np.ndarray:
    """Sum up to ``num_rows`` float64 arrays, using tree aggregation so that each process receives only a few."""

    def sum_batches(batches: Iterable[pa.RecordBatch]) -> np.ndarray:
        rows = (
            np.frombuffer(row.as_buffer()) for batch in batches for row in batch["sums"]
        )
        return sum(rows, np.zeros(1))

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield pa.record_batch({"sums": [sum_batches(batches).tobytes()]})

    while num_rows > _FAN_IN:
        num_rows = math.ceil(num_rows / _FAN_IN)
        arrays = arrays.repartition(num_rows).mapInArrow(sum_partition, arrays.schema)
    return sum_batches(arrays.toArrow().to_batches())


def _train_phase(
    texts: DataFrame,
    num_shards: int,
    lexicon: Lexicon,
    network: LogBilinear,
    seed: list[int],
) -> LogBilinear:
    """Train one network replica per shard, in ``draw`` order, and average the replicas weighted by token count."""
    size = lexicon.size
    unigram = network.unigram
    shape = network.table.shape
    model_broadcast = texts.sparkSession.sparkContext.broadcast(
        (lexicon.frequent[: size.predicted_words], network.table)
    )

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent, table = model_broadcast.value
        local_lexicon = Lexicon(frequent, size)
        sums = np.zeros(table.size + 1)
        for shard, shard_batches in group_batches_by_key(batches, "shard"):
            replica = LogBilinear(table, unigram)
            num_tokens = 0
            rng = np.random.default_rng([*seed, shard])
            for chunk in rebatch_by_size(shard_batches):
                contexts, targets = local_lexicon.examples(*_tokenize(chunk["text"]))
                replica.learn(contexts, targets, rng)
                num_tokens += len(targets)
            sums += np.append(replica.table, 1.0) * num_tokens
        if sums[-1]:
            yield pa.record_batch({"sums": [sums.tobytes()]})

    num_tasks = min(num_shards, shuffle_partitions(texts.sparkSession))
    sharded = texts.withColumn(
        "shard", expr(f"int(pmod(draw, {num_shards}))")
    ).repartitionById(num_tasks, "shard")
    sums = _tree_sum(
        sharded.sortWithinPartitions("shard", "draw").mapInArrow(
            train_partition, "sums BINARY"
        ),
        num_tasks,
    )
    model_broadcast.destroy()
    return (
        LogBilinear((sums[:-1] / sums[-1]).reshape(shape), unigram)
        if sums[-1]
        else network
    )


@scratch_scope()
def _train(
    drawn: DataFrame, tokens: int, lexicon: Lexicon, network: LogBilinear, seed: int
) -> LogBilinear:
    """Run all training phases. Texts are written once, partitioned by phase, so each phase reads only its partition."""
    spark = drawn.sparkSession
    num_phases = lexicon.size.phases
    with_phase = drawn.withColumn("phase", pmod(F.hash("draw"), lit(num_phases)))
    path = create_scratch_folder(spark).path("phases")
    with_phase.write.partitionBy("phase").parquet(path)
    staged = spark.read.schema(with_phase.schema).parquet(path)
    num_shards = tokens // (num_phases * lexicon.size.shard_tokens) + 1
    for phase in range(num_phases):
        network = _train_phase(
            staged.filter(col("phase") == phase),
            num_shards,
            lexicon,
            network,
            [seed, phase],
        )
    return network


def fit_language_model(
    documents: DataFrame,
    size: ModelSize = ModelSize(),
    seed: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> LanguageModel:
    """Build the vocabulary and train on every token of every row, including duplicates. Null text is treated as empty.

    Counts are exact, and the network depends only on the rows and the seed. Ids may be null or duplicated; they are
    only used to spread duplicate texts across shards. With empty input, every word is unknown and all buckets are
    equally likely.
    """
    if not 0 <= size.context_words <= size.predicted_words <= size.broadcast_words:
        raise ValueError(
            "context words must be among the predicted ones, and those among the broadcast ones"
        )
    texts = documents.select(text_or_empty(text_column).alias("text"))
    vocabulary = materialize(_count_words(texts, size.ending_buckets))
    totals = (
        vocabulary.groupBy("bucket")
        .agg(F.sum("count").alias("tokens"), count("*").alias("words"))
        .toArrow()
    )
    lexicon = Lexicon(_most_frequent_words(vocabulary, size.broadcast_words), size)

    symbol_counts = _symbol_shares(totals, lexicon)
    num_contexts = size.ending_buckets + min(size.context_words, len(lexicon.frequent))
    network = LogBilinear.untrained(
        num_contexts, symbol_counts / symbol_counts.sum(), size.dimensions, seed
    )
    num_tokens, vocab_size = (
        int(totals[name].to_numpy().sum()) for name in ("tokens", "words")
    )
    hashed = documents.select(
        xxhash64(id_column, text_column).alias("draw"),
        text_or_empty(text_column).alias("text"),
    )
    network = _train(hashed, num_tokens, lexicon, network, seed)
    return LanguageModel(
        vocabulary.select("word", "count"), num_tokens, vocab_size, lexicon, network
    )


def _score_chunk(
    batch: pa.RecordBatch,
    lexicon: Lexicon,
    network: LogBilinear,
    log_normalisers: np.ndarray,
) -> pa.RecordBatch:
    """Compute each text's partial scores from the lexicon, and list the words missing from it as ``rare``."""
    tokens, offsets = _tokenize(batch["text"])
    counts = np.append(lexicon.frequent["count"].to_numpy(), 0)[
        lexicon.ranks(tokens.dictionary)
    ]
    word_ids = tokens.indices.to_numpy()
    rare_indices = np.flatnonzero(counts[word_ids] == 0)
    return pa.record_batch(
        {
            "id": batch["id"],
            "n_tokens": np.diff(offsets),
            "log_counts": np.add.reduceat(np.log10(counts + 1)[word_ids], offsets[:-1]),
            "lift": np.add.reduceat(
                network.log_lifts(*lexicon.examples(tokens, offsets), log_normalisers),
                offsets[:-1],
            ),
            "rare": pa.ListArray.from_arrays(
                np.searchsorted(rare_indices, offsets),
                tokens.dictionary.take(word_ids[rare_indices]),
            ),
        }
    )


def score_language(
    documents: DataFrame,
    model: LanguageModel,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's id, ``n_tokens``, ``n_known`` (tokens seen in training), ``base_score`` and ``score``.

    ``score`` is the model's log10 probability of the full, untruncated text, and ``base_score`` is an add-one smoothed
    unigram baseline. Null or empty text consists of just the end-of-text token. Rows with null or duplicate ids are
    scored independently. Other columns are ignored, and empty input produces empty output.
    """
    size = model.lexicon.size
    unigram = model.network.unigram
    model_state = (
        model.lexicon.frequent,
        model.network.table,
        model.network.log_normalisers(),
    )
    load_model = broadcast_with_worker_cache(
        documents.sparkSession,
        model_state,
        lambda state: (
            Lexicon(state[0], size),
            LogBilinear(state[1], unigram),
            state[2],
        ),
    )

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from (
                _score_chunk(batch[chunk], *load_model())
                for chunk in iter_chunk_slices(batch["text"])
            )

    texts = documents.select(
        col(id_column).alias("id"), text_or_empty(text_column).alias("text")
    )
    score_fields = "n_tokens BIGINT, log_counts DOUBLE, lift DOUBLE, rare ARRAY<STRING>"
    partial_scores = texts.mapInArrow(
        score_partition,
        f"id {texts.schema['id'].dataType.simpleString()}, {score_fields}",
    )
    partial_scores = materialize(
        partial_scores.withColumn("row", monotonically_increasing_id())
    )

    rare_counts = lookup_join(
        partial_scores.select("row", explode("rare").alias("word")),
        model.vocabulary,
        ["word"],
    )
    rare_totals = rare_counts.groupBy("row").agg(
        count("*").alias("rare_known"), expr("sum(log10(count + 1)) AS rare_logs")
    )
    log_counts = expr("log_counts + coalesce(rare_logs, 0)")
    smoothed_total = model.tokens + model.distinct

    def score_unigrams(unknown_count: int) -> Column:
        return log_counts - col("n_tokens") * math.log10(smoothed_total + unknown_count)

    return (
        partial_scores.withColumn("n_known", col("n_tokens") - F.size("rare"))
        .join(rare_totals, "row", "left")
        .select(
            col("id").alias(id_column),
            "n_tokens",
            expr("n_known + coalesce(rare_known, 0) AS n_known"),
            score_unigrams(1).alias("base_score"),
            (score_unigrams(size.ending_buckets) + col("lift") / math.log(10)).alias(
                "score"
            ),
        )
    )
