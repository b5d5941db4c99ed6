"""Pack documents, in order, into training sequences that end at document or sentence boundaries.

The documents' token ids are concatenated, and dynamic programming selects the cuts that minimize padding plus the
penalties for splitting documents. Each task processes one chunk of a few megabytes of text at a time, so memory is
bounded and tasks are independent. The last sequence of each chunk is carried over and repacked with the next chunk, so
a partial sequence is left only at the end of a partition.
"""

from collections import deque
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    expr,
    least,
    lit,
    sort_array,
    spark_partition_id,
    struct,
    xxhash64,
)

from cartcast.llm.batches import (
    group_batches_by_key,
    rebatch_by_size,
    broadcast_with_worker_cache,
    run_indices_and_positions,
    release_memory,
)
from cartcast.llm.columns import digest, text_or_empty
from cartcast.llm.tokens import Encoder
from cartcast.operators.joins import fits_broadcast, lookup_join
from cartcast.sources.layout import shuffle_partitions

_PIECE_SCHEMA = "start BIGINT, length BIGINT, doc_tokens BIGINT, sequence_id BIGINT, offset BIGINT, ids BINARY"
_SAMPLES_PER_RANGE, _MOST_SAMPLES = 64, 1_000_000


@dataclass(frozen=True)
class PackingConfig:
    """Sequence length and cut penalties, measured in padding tokens. Cuts between documents have no penalty.

    A sentence is split only if it has more than ``run_on_tokens`` tokens or exceeds the window.
    """

    window: int = 2048
    end_id: int = 1
    sentence_penalty: int = 16
    run_on_penalty: int = 96
    run_on_tokens: int = 128
    run_on_step: int = 8

    def __post_init__(self) -> None:
        if min(self.window, self.run_on_tokens, self.run_on_step) < 1:
            raise ValueError("window, run_on_tokens and run_on_step must be positive")


def _merged(*sorted_arrays: np.ndarray) -> np.ndarray:
    positions = np.sort(np.concatenate(sorted_arrays), kind="stable")
    return positions[np.diff(positions, prepend=-1) > 0]


def find_allowed_cuts(
    doc_bounds: np.ndarray, sentence_starts: np.ndarray, packing: PackingConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted positions where a sequence may start or end, and the penalty for each."""
    boundaries = _merged(doc_bounds, sentence_starts)
    lengths = np.diff(boundaries)
    step = min(packing.run_on_step, packing.window)
    is_run_on = lengths > min(packing.run_on_tokens, packing.window)
    sentence_idx, step_idx = run_indices_and_positions(
        np.where(is_run_on, (lengths - 1) // step, 0)
    )
    positions = _merged(boundaries, boundaries[sentence_idx] + (step_idx + 1) * step)
    penalties = np.full(len(positions), packing.run_on_penalty)
    penalties[np.searchsorted(positions, sentence_starts)] = packing.sentence_penalty
    penalties[np.searchsorted(positions, doc_bounds)] = 0
    return positions, penalties


def find_optimal_cuts(
    positions: Sequence[int], penalties: Sequence[int], window: int
) -> list[int]:
    """Return cuts from the first position to the last, at most ``window`` apart, that minimize padding plus penalties.

    Padding is the total window size minus the fixed token count, so each window simply costs its size. A position's
    best predecessor is then the cheapest within one window, which a monotonic queue provides in constant time.
    """
    cost = [0] * len(positions)
    predecessors = [0] * len(positions)
    candidates = deque([0])
    for cut in range(1, len(positions)):
        while positions[candidates[0]] < positions[cut] - window:
            candidates.popleft()
        predecessors[cut] = candidates[0]
        cost[cut] = cost[candidates[0]] + window + penalties[cut]
        while candidates and cost[candidates[-1]] >= cost[cut]:
            candidates.pop()
        candidates.append(cut)
    path = [len(positions) - 1]
    while path[-1]:
        path.append(predecessors[path[-1]])
    return [positions[cut] for cut in reversed(path)]


class _Tokens(NamedTuple):
    """Concatenated token ids with document bounds. The first bound is negative if that document started earlier."""

    names: pa.Array
    ids: np.ndarray
    bounds: np.ndarray
    sentences: np.ndarray

    @classmethod
    def of(cls, batch: pa.RecordBatch, encoder: Encoder, end_id: int) -> "_Tokens":
        ids, bounds = encoder.encode(batch["text"])
        sentence_starts = encoder.sentence_starts(ids)
        # Shift each position by the number of end tokens inserted before it.
        sentence_starts += np.searchsorted(bounds[1:], sentence_starts, "right")
        ids = np.insert(ids.astype("<u4"), bounds[1:], end_id)
        return cls(batch["id"], ids, bounds + np.arange(len(bounds)), sentence_starts)

    def followed_by(self, other: "_Tokens") -> "_Tokens":
        return _Tokens(
            pa.concat_arrays([self.names, other.names]),
            np.concatenate([self.ids, other.ids]),
            np.concatenate([self.bounds[:-1], other.bounds + len(self.ids)]),
            np.concatenate([self.sentences, other.sentences + len(self.ids)]),
        )

    def rest(self, cut: int) -> "_Tokens":
        doc_idx = np.searchsorted(self.bounds, cut, "right") - 1
        sentence_starts = self.sentences[self.sentences > cut]
        return _Tokens(
            self.names[doc_idx:],
            self.ids[cut:],
            self.bounds[doc_idx:] - cut,
            sentence_starts - cut,
        )

    def cuts(self, packing: PackingConfig) -> np.ndarray:
        positions, penalties = find_allowed_cuts(
            np.maximum(self.bounds, 0), self.sentences, packing
        )
        return np.array(
            find_optimal_cuts(positions.tolist(), penalties.tolist(), packing.window)
        )

    def pieces(self, cuts: np.ndarray, first_sequence_id: int) -> pa.RecordBatch:
        """Return one row per document segment in the sequences delimited by ``cuts``."""
        offsets = _merged(cuts, self.bounds.clip(0, cuts[-1]))
        doc_idx, sequence_idx = (
            np.searchsorted(starts, offsets[:-1], "right") - 1
            for starts in (self.bounds, cuts)
        )
        id_buffers = [
            None,
            pa.py_buffer(offsets * self.ids.itemsize),
            pa.py_buffer(self.ids),
        ]
        return pa.record_batch(
            {
                "id": self.names.take(doc_idx),
                "start": offsets[:-1] - self.bounds[doc_idx],
                "length": np.diff(offsets),
                "doc_tokens": np.diff(self.bounds)[doc_idx],
                "sequence_id": first_sequence_id + sequence_idx,
                "offset": offsets[:-1] - cuts[sequence_idx],
                "ids": pa.Array.from_buffers(
                    pa.large_binary(), len(doc_idx), id_buffers
                ).cast(pa.binary()),
            }
        )


def _partition_by_range(df: DataFrame) -> DataFrame:
    """Range-partition rows by ``key``. Unlike ``repartitionByRange``, the bounds are deterministic across runs.

    Bounds come from a small sample selected by the ``draw`` hash, and each row's range is found by binary search.
    """
    num_partitions = shuffle_partitions(df.sparkSession)
    sample_modulus = (
        df.count() // min(num_partitions * _SAMPLES_PER_RANGE, _MOST_SAMPLES) + 1
    )
    sample = df.filter(col("draw") % sample_modulus == 0).select("key").distinct()
    bounds_sql = f"filter(keys, (key, at) -> (at + 1L) * {num_partitions} DIV size(keys) > at * {num_partitions}L DIV size(keys))"
    bounds = (
        sample.agg(sort_array(collect_list("key")).alias("keys"))
        .selectExpr(bounds_sql)
        .scalar()
    )
    bucketed = df.withColumns({"bounds": bounds, "range": lit(0)})
    for step in (2**bit for bit in reversed(range((num_partitions - 1).bit_length()))):
        bucketed = bucketed.withColumn(
            "range",
            expr(f"range + if(get(bounds, range + {step - 1}) < key, {step}, 0)"),
        )
    return bucketed.drop("bounds").repartitionById(
        num_partitions, least("range", lit(num_partitions - 1))
    )


def _pack_runs(
    rows: DataFrame, tokenizer_file: str | Path, packing: PackingConfig
) -> DataFrame:
    """Pack each ``run`` of consecutive rows independently. Sequence ids start at the ``number`` of its first row."""
    get_encoder = broadcast_with_worker_cache(
        rows.sparkSession, Path(tokenizer_file).read_text("utf-8"), Encoder
    )

    def pack_run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequence_id, carryover = 0, None
        for chunk in rebatch_by_size(batches):
            tokens = _Tokens.of(chunk, get_encoder(), packing.end_id)
            if carryover:
                tokens = carryover.followed_by(tokens)
            else:
                sequence_id = chunk["number"][0].as_py()
            committed_cuts = tokens.cuts(packing)[:-1]
            yield tokens.pieces(committed_cuts, sequence_id)
            sequence_id = sequence_id + len(committed_cuts) - 1
            carryover = tokens.rest(committed_cuts[-1])
            release_memory()
        yield carryover.pieces(np.array([0, len(carryover.ids)]), sequence_id)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            segments
            for _, run in group_batches_by_key(batches, "run")
            for segments in pack_run(run)
        )

    schema = f"id {rows.schema['id'].dataType.simpleString()}, {_PIECE_SCHEMA}"
    return rows.select("id", "text", "run", "number").mapInArrow(pack_partition, schema)


def pack_documents(
    documents: DataFrame,
    tokenizer_file: str | Path,
    order: Sequence[str | Column] = (),
    packing: PackingConfig = PackingConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return one row per document segment: the document id and ``start, length, doc_tokens, sequence_id, offset, ids``.

    Each document is encoded as its token ids followed by ``packing.end_id``. ``ids`` holds the segment's token ids as
    little-endian uint32. Sorting by ``sequence_id`` (which has gaps) and ``offset`` reconstructs all documents in
    ``order``. Without ``order`` there is no shuffle, and rows are packed in their existing order within each partition.

    A null or empty text yields only the end token, and a long text spans multiple sequences. Rows with null or
    duplicate ids are packed normally. Ties in ``order`` are broken by a hash of id and text. Other columns are ignored,
    and empty input produces no rows. With ``order``, the cuts depend only on the rows and the shuffle partition count.
    """
    columns = [col(id_column).alias("id"), text_or_empty(text_column).alias("text")]
    if order:
        row_hash = xxhash64(id_column, text_column)
        keyed = documents.select(
            *columns,
            struct(struct(*order), row_hash).alias("key"),
            row_hash.alias("draw"),
        )
        rows = _partition_by_range(keyed).sortWithinPartitions("key")
    else:
        rows = documents.select(*columns)
    runs = rows.withColumn("run", spark_partition_id()).withColumn(
        "number", expr("bigint(run) << 32")
    )
    return _pack_runs(runs, tokenizer_file, packing).withColumnRenamed("id", id_column)


def pack_as_stored(
    documents: DataFrame,
    tokenizer_file: str | Path,
    packing: PackingConfig = PackingConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Pack like ``pack_documents``, ordered by source Parquet file name and then by row index.

    No text is shuffled. Each file split is packed by the task that reads it, and its sequence ids start at an upper
    bound on the sequence count of all preceding rows. Input without file metadata is packed in its existing order.
    """
    try:
        metadata = documents.metadataColumn("_metadata")
    except AnalysisException:
        return pack_documents(
            documents, tokenizer_file, (), packing, id_column, text_column
        )
    path = metadata["file_path"]
    row_index = metadata["row_index"]
    location = (
        path.alias("file"),
        row_index.alias("row"),
        xxhash64(path, metadata["file_block_start"]).alias("run"),
    )
    rows = documents.select(
        col(id_column).alias("id"), text_or_empty(text_column).alias("text"), *location
    )

    file_stats = rows.groupBy("file").agg(
        expr("max(octet_length(text)) + 2L AS width"), expr("max(row) + 1 AS rows")
    )
    start = F.sum(expr("rows * width")).over(Window.orderBy("file")) - expr(
        "rows * width"
    )
    file_offsets = file_stats.select(
        digest("file").alias("file"), "width", start.alias("start")
    )
    if not fits_broadcast(file_offsets, len(documents.inputFiles())):
        return pack_documents(
            documents,
            tokenizer_file,
            [path, row_index],
            packing,
            id_column,
            text_column,
        )
    runs = lookup_join(
        rows.withColumn("file", digest("file")), file_offsets, ["file"], small=True
    )
    numbered = runs.withColumn("number", expr("start + row * width"))
    return _pack_runs(numbered, tokenizer_file, packing).withColumnRenamed(
        "id", id_column
    )
