"""Helpers for processing Arrow batches in Python tasks."""

from collections.abc import Callable, Iterable, Iterator
from itertools import groupby, pairwise
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import SparkSession
from xxhash import xxh3_64_intdigest

from cartcast.sources.store import register_cleanup

# Target bytes of text per chunk. A task's working memory is a small multiple of this, or of its longest document.
CHUNK_BYTES = 2 * 2**20

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

Built = TypeVar("Built")


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap Arrow batches at two chunks instead of Spark's default of 32, unless the session already sets a limit.

    The setting is not restored because DataFrames are evaluated lazily. It saves memory without affecting results.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, 2 * CHUNK_BYTES)


def iter_chunk_slices(
    texts: pa.Array, target_bytes: int = CHUNK_BYTES, row_overhead: int = 1
) -> Iterator[slice]:
    """Return consecutive row slices of about ``target_bytes`` of text, adding ``row_overhead`` bytes per row."""
    lengths = pc.binary_length(texts).to_numpy().astype(np.int64) + row_overhead
    starts = np.unique(
        (np.cumsum(lengths) - lengths) // target_bytes, return_index=True
    )[1].tolist()
    return map(slice, starts, [*starts[1:], len(texts)])


def rebatch_by_size(
    batches: Iterable[pa.RecordBatch], target_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Regroup rows into batches of about ``target_bytes`` of ``text``, independent of the input batch boundaries."""

    def concat_batches(parts: list[pa.RecordBatch]) -> pa.RecordBatch:
        return pa.Table.from_batches(parts).combine_chunks().to_batches()[0]

    buffer, remaining = [], target_bytes
    for batch in batches:
        offsets = lengths_to_offsets(pc.binary_length(batch["text"]).to_numpy() + 1)
        start = 0
        while (end := np.searchsorted(offsets, offsets[start] + remaining)) <= len(
            batch
        ):
            yield concat_batches([*buffer, batch[start:end]])
            buffer, remaining, start = [], target_bytes, end
        if start < len(batch):
            buffer.append(batch[start:])
            remaining -= offsets[-1] - offsets[start]
    if buffer:
        yield concat_batches(buffer)


def group_batches_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[tuple[int, Iterator[pa.RecordBatch]]]:
    """Group consecutive rows by the integer column ``key``, returning ``(key value, batches)`` pairs."""

    def split_runs(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        boundaries = np.flatnonzero(np.diff(batch[key].to_numpy())) + 1
        return (
            batch[start:end]
            for start, end in pairwise([0, *boundaries, len(batch)])
            if start < end
        )

    return groupby(
        (run for batch in batches for run in split_runs(batch)),
        lambda run: run[key][0].as_py(),
    )


def release_memory() -> None:
    """Release unused memory to the OS. Otherwise the allocators keep a reused worker at its peak memory usage."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def run_indices_and_positions(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Given run lengths, return each element's run index and its position within that run."""
    run_indices = np.repeat(np.arange(len(lengths)), lengths)
    return (
        run_indices,
        np.arange(len(run_indices)) - lengths_to_offsets(lengths)[run_indices],
    )


def scramble(values: np.ndarray, salt: np.ndarray | int = 1) -> np.ndarray:
    """Hash uint64 values with a salt, returning the ``salt``-th output of SplitMix64 seeded with each value."""
    mixed = values + np.atleast_1d(salt).astype(np.uint64, copy=False) * np.uint64(
        0x9E3779B97F4A7C15
    )
    for shift, multiplier in (30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(multiplier)
    mixed ^= mixed >> np.uint64(31)
    return mixed


def flatten_words(token_lists: pa.ListArray) -> tuple[pa.Array, np.ndarray]:
    """Flatten tokenized texts, returning the non-empty tokens and the source row index of each."""
    tokens = token_lists.flatten()
    non_empty = pc.binary_length(tokens).to_numpy() > 0
    return (
        tokens.filter(non_empty),
        pc.list_parent_indices(token_lists).to_numpy()[non_empty],
    )


def hash_words(words: pa.Array) -> np.ndarray:
    word_bytes = words.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxh3_64_intdigest, word_bytes), np.uint64, len(words))


class WordCache:
    """Memoize an expensive per-word function for the first ``capacity`` words seen, which tend to be the frequent ones.

    Each hash slot points to one cached word that is checked for equality, so a collision only causes a cache miss.
    """

    def __init__(
        self,
        compute: Callable[[pa.Array], pa.Array],
        capacity: int = 1_500_000,
        step: int = 5_000,
    ):
        self._compute = compute
        self._capacity = capacity
        self._step = step
        self._slots = np.zeros(4 * capacity, np.int32)
        self._words = pa.array([""])
        self._results = compute(self._words)

    def __call__(self, words: pa.Array) -> pa.Array:
        encoded = words.cast(pa.string()).dictionary_encode()
        slots = hash_words(encoded.dictionary) % len(self._slots)
        indices = self._slots[slots]
        is_free = indices == 0
        is_miss = np.asarray(
            pc.not_equal(self._words.take(indices), encoded.dictionary)
        )
        uncached = encoded.dictionary.filter(is_miss)
        indices[is_miss] = len(self._words) + np.arange(len(uncached))
        computed = (
            self._compute(uncached[i : i + self._step])
            for i in range(0, len(uncached), self._step)
        )
        results = _concat_arrays(self._results, *computed)
        if len(results) <= self._capacity:
            self._slots[slots[is_free]] = indices[is_free]
            self._results = results
            self._words = _concat_arrays(self._words, uncached)
        return results.take(indices).take(encoded.indices)


def _concat_arrays(*arrays: pa.Array) -> pa.Array:
    """Concatenate arrays in the system memory pool, as Arrow's default allocator would retain every discarded copy."""
    return pa.concat_arrays(arrays, memory_pool=pa.system_memory_pool())


def broadcast_with_worker_cache(
    spark: SparkSession, payload: object, build: Callable[..., Built]
) -> Callable[[], Built]:
    """Broadcast ``payload`` and return a task-side getter that computes ``build(payload)`` once per worker.

    The broadcast is destroyed when the current scratch scope exits, if there is one.
    """
    # A plain broadcast would pickle this package's classes by reference, and workers may not have it installed.
    broadcast = spark.sparkContext.broadcast({"parts": cloudpickle.dumps(payload)})
    register_cleanup(broadcast.destroy)

    def get_or_build() -> Built:
        cache = broadcast.value
        if "built" not in cache:
            release_memory()
            cache["built"] = build(cloudpickle.loads(cache.pop("parts")))
        return cache["built"]

    return get_or_build
