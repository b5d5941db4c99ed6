"""Build a prefix trie of conversation turns to measure what a prefix cache could share between conversations.

A conversation may be a *fork*, which inherits its first turns from a base conversation. Its full text is never
materialized. Each stored turn is hashed once and assigned the rolling fingerprint of its conversation up to that turn.
A fork's prefix fingerprints are derived from the base's prefix and the fork's own suffix using the arithmetic in
``monoid``, and each prefix only references its last stored turn.

Prefixes with equal fingerprints form a node. Equality is verified by induction: they must all have the same parent and
reference stored turns with the same content digest. On a hash collision, the trie is rebuilt with a new seed.

There is no per-level iteration, and running sums within a conversation are computed in blocks, so task memory does not
depend on trie depth, node size or conversation length.
"""

import hashlib
from collections.abc import Iterator
from dataclasses import replace
from functools import partial, reduce
from itertools import groupby, islice
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    desc,
    expr,
    lead,
    length,
    lit,
    min_by,
    monotonically_increasing_id,
    octet_length,
    row_number,
    shiftright,
    sort_array,
    spark_partition_id,
    struct,
    when,
)

from cartcast.llm.columns import digest, text_or_empty
from cartcast.llm.monoid import Polynomial
from cartcast.operators.joins import fits_broadcast, lookup_join
from cartcast.operators.ordered import BLOCK_COLUMN, running_sums
from cartcast.sources.store import materialize

_FORKS_SCHEMA = "conv_id BIGINT, base_id BIGINT, base_turns BIGINT"
# A block holds at most 2**_BLOCK_BITS nodes of one conversation, or conversations of one node.
_BLOCK_BITS = 14
_DIGEST_BATCH_SIZE = 10_000
_ATTEMPTS = 16


class PrefixTrie(NamedTuple):
    """A conversation trie. ``ends`` maps each ``conv_id`` to its terminal ``node``. ``nodes`` has, per ``node``:

    - ``depth``, the ``parent`` node, and ``turn_conv_id, turn_place``: the stored turn on the incoming edge (1-based)
    - ``conv_id``, the minimum id of the ``n_convs`` conversations sharing the node, and ``parent_conv_id``, the parent's
    - ``n_children``, and ``n_leaves``: the number of leaves in its subtree, which includes the node itself
    - ``saved_bytes``: the UTF-8 bytes of text saved by deduplicating shared turns in its subtree
    """

    nodes: DataFrame
    ends: DataFrame


def _partition_turns(turns: DataFrame) -> DataFrame:
    """Range-partition and materialize turn metadata. Text is retained only where it is needed as a tie-breaker."""
    tied_keys = materialize(
        turns.groupBy("conv_id", "turn")
        .agg((count("*") > 1).alias("tied"))
        .filter("tied")
    )
    turn_metadata = lookup_join(
        turns, tied_keys, ["conv_id", "turn"], "left", fits_broadcast(tied_keys)
    ).select(
        "conv_id",
        "turn",
        when(col("tied"), struct("role", "text")).alias("tie"),
        digest(concat_ws(":", length("role"), "role", "text")).alias("content"),
        octet_length("text").cast("long").alias("bytes"),
        monotonically_increasing_id().alias("row"),
    )
    partitioned = materialize(turn_metadata).repartitionByRange(
        "conv_id", "turn", "tie", "row"
    )
    return materialize(partitioned.withColumn(BLOCK_COLUMN, spark_partition_id()))


def _fingerprint_turns(blocks: DataFrame, hashes: Polynomial) -> DataFrame:
    """Compute each stored turn's exclusive (``before``) and inclusive (``upto``) prefix fingerprints.

    ``place`` is the turn's position and ``turns`` is its conversation's length. Each block is fingerprinted
    independently, then combined with the preceding blocks.
    """
    block_window = Window.partitionBy("conv_id", BLOCK_COLUMN).orderBy(
        "turn", "tie", "row"
    )
    numbered = blocks.withColumn("place", row_number().over(block_window))
    local_hashes = numbered.withColumn(
        "term", hashes.shifted(hashes.single("content"), col("place") - 1)
    ).withColumns(
        {
            "before": hashes.summed(
                col("term"), block_window.rowsBetween(Window.unboundedPreceding, -1)
            ),
            "upto": hashes.summed(
                col("term"), block_window.rowsBetween(Window.unboundedPreceding, 0)
            ),
            "is_last": lead("row").over(block_window).isNull(),
        }
    )
    conv_window = Window.partitionBy("conv_id")
    preceding_blocks = conv_window.orderBy(BLOCK_COLUMN).rowsBetween(
        Window.unboundedPreceding, -1
    )
    block_offsets = (
        local_hashes.filter("is_last")
        .withColumn("start", coalesce(F.sum("place").over(preceding_blocks), lit(0)))
        .withColumn("term", hashes.shifted(col("upto"), col("start")))
        .withColumns(
            {
                "head": hashes.summed(col("term"), preceding_blocks),
                "turns": F.sum("place").over(conv_window),
            }
        )
        .select("conv_id", BLOCK_COLUMN, "start", "head", "turns")
    )
    prefix_hashes = (
        hashes.joined(col("head"), col("start"), col(name)).alias(name)
        for name in ("before", "upto")
    )
    return local_hashes.join(block_offsets, ["conv_id", BLOCK_COLUMN]).select(
        col("conv_id").alias("source"),
        expr("start + place AS place"),
        "turns",
        "content",
        "bytes",
        *prefix_hashes,
    )


def _join_fork_prefixes(stored_turns: DataFrame, forks: DataFrame) -> DataFrame:
    """Join each fork to the turns it inherits from its base (``borrowed``) and to its own turns that they replace.

    The join key includes the bit length of the turn position, so a long base is only read as far as a fork needs.
    """
    lookup_keys = forks.filter("base_turns > 0").selectExpr(
        "conv_id",
        "base_turns",
        "stack(2, base_id, true, conv_id, false) AS (source, borrowed)",
    )
    lookup_keys = lookup_keys.withColumn(
        "digits", expr("explode(sequence(1, length(bin(base_turns))))")
    )
    matched = lookup_join(
        stored_turns.withColumn("digits", length(F.bin("place"))),
        lookup_keys,
        ["source", "digits"],
    )
    return matched.filter("place <= base_turns")


def _build_prefixes(
    stored_turns: DataFrame, forks: DataFrame, hashes: Polynomial
) -> DataFrame:
    """Return ``node, parent`` and the stored turn for each conversation at each ``depth`` from 0 to its ``length``."""
    union_all = partial(
        reduce, partial(DataFrame.unionByName, allowMissingColumns=True)
    )
    fork_prefixes = materialize(_join_fork_prefixes(stored_turns, forks))
    own_turns = stored_turns.selectExpr("*", "source AS conv_id", "false AS borrowed")
    prefix_ends = fork_prefixes.filter("place = least(base_turns, turns)")
    splice_inputs = [
        forks.select("conv_id"),
        own_turns.filter("place = turns").select("conv_id", "turns"),
        prefix_ends.filter("borrowed").selectExpr(
            "conv_id", "place AS head_turns", "upto AS head"
        ),
        prefix_ends.filter("NOT borrowed").selectExpr(
            "conv_id", "place AS cut_turns", "upto AS cut"
        ),
    ]
    splice_points = (
        union_all(splice_inputs)
        .groupBy("conv_id")
        .agg(
            *(
                coalesce(F.max(name), lit(0)).alias(name)
                for name in ("turns", "head_turns", "cut_turns")
            ),
            *(
                coalesce(F.max(name), hashes.empty).alias(name)
                for name in ("head", "cut")
            ),
        )
    )
    splice_points = splice_points.withColumn(
        "length", expr("head_turns + turns - cut_turns")
    ).drop("turns")

    def build_node_key(fingerprint_column: str, depth: Column) -> Column:
        suffix = hashes.after(col(fingerprint_column), col("cut"), col("cut_turns"))
        spliced = hashes.joined(col("head"), col("head_turns"), suffix)
        return hashes.key(
            when(col("borrowed"), col(fingerprint_column)).otherwise(spliced), depth
        )

    edges = (
        lookup_join(
            own_turns.union(fork_prefixes.filter("borrowed").select(own_turns.columns)),
            splice_points,
            ["conv_id"],
        )
        .filter("borrowed OR place > cut_turns")
        .withColumn(
            "depth", expr("if(borrowed, place, place - cut_turns + head_turns)")
        )
        .withColumns(
            {
                "node": build_node_key("upto", col("depth")),
                "parent": build_node_key("before", col("depth") - 1),
            }
        )
        .select(
            "conv_id",
            "length",
            "depth",
            "node",
            "parent",
            "source",
            "place",
            "content",
            "bytes",
        )
    )
    roots = splice_points.selectExpr("conv_id", "length", "0L AS depth", "0L AS bytes")
    return union_all(
        [edges, roots.withColumn("node", hashes.key(hashes.empty, col("depth")))]
    )


def _verified_nodes(prefixes: DataFrame) -> DataFrame | None:
    """Materialize one row per node, or return None if prefixes with different parents or last turns collide."""
    nodes = prefixes.groupBy("node", "depth", "parent", "content", "bytes").agg(
        F.min("conv_id").alias("conv_id"),
        count("*").alias("n_convs"),
        min_by("source", "conv_id").alias("turn_conv_id"),
        min_by("place", "conv_id").alias("turn_place"),
        expr("min_by(length, conv_id) > depth AS goes_on"),
        expr("max(length) = depth AS is_leaf"),
    )
    nodes = materialize(nodes.drop("content"))
    return None if nodes.groupBy("node").count().filter("count > 1").count() else nodes


def _with_subtree_totals(nodes: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Add subtree aggregates without traversing the trie.

    Nodes with the same minimum ``conv_id`` form a *chain* at the end of that conversation's path. A node's subtree is
    the rest of its own chain plus the full chains of all other conversations that pass through the node.
    """
    metrics = {
        "leaves": col("is_leaf").cast("long"),
        "saved": expr("(n_convs - 1) * bytes"),
    }
    blocked_nodes = nodes.withColumn(BLOCK_COLUMN, -shiftright("depth", _BLOCK_BITS))
    own_chain_totals = running_sums(
        blocked_nodes, ["conv_id"], [desc("depth")], metrics
    )
    sum_exprs = (F.sum(metric).alias(name) for name, metric in metrics.items())
    chains = nodes.groupBy("conv_id").agg(F.min("depth").alias("top"), *sum_exprs)
    other_chain_totals = (
        lookup_join(prefixes.select("conv_id", "depth", "node"), chains, ["conv_id"])
        .filter("depth < top")
        .groupBy("node")
        .agg(
            expr("count_if(depth = top - 1) AS branches"),
            *(F.sum(name).alias(f"more_{name}") for name in metrics),
        )
    )
    parents = nodes.selectExpr("node AS parent", "conv_id AS parent_conv_id")
    return lookup_join(
        own_chain_totals.join(other_chain_totals, "node", "left"),
        parents,
        ["parent"],
        "left",
    ).selectExpr(
        *(
            "node",
            "parent",
            "depth",
            "turn_conv_id",
            "turn_place",
            "conv_id",
            "parent_conv_id",
            "n_convs",
        ),
        "bigint(goes_on) + coalesce(branches, 0) AS n_children",
        "leaves + coalesce(more_leaves, 0) AS n_leaves",
        "saved + coalesce(more_saved, 0) AS saved_bytes",
    )


def build_trie(
    turns: DataFrame,
    forks: DataFrame | None = None,
    hashes: Polynomial = Polynomial(),
    id_column: str = "conv_id",
    order_column: str = "turn",
    role_column: str = "role",
    text_column: str = "text",
) -> PrefixTrie:
    """Build the prefix trie of all conversations. Two turns are equal if their role and full text match.

    A ``conv_id, base_id, base_turns`` row in ``forks`` replaces that conversation's first ``base_turns`` turns with as
    many of the base's stored turns: all of them if the base has fewer, and none if it is null or missing. A
    conversation left with no turns ends at the root. If a conversation has several fork rows, the smallest is used.

    Turns are sorted by ``order_column``, nulls first, with ties broken by role and text. Duplicate rows count as
    separate turns, and a null role or text is treated as empty. Rows with a null conversation id are ignored, as are
    extra columns. With no conversations the trie has no nodes, not even a root.
    """
    normalized_turns = turns.select(
        col(id_column).cast("long").alias("conv_id"),
        array(order_column).alias("turn"),
        text_or_empty(role_column).alias("role"),
        text_or_empty(text_column).alias("text"),
    )
    forks = (
        turns.sparkSession.createDataFrame([], _FORKS_SCHEMA)
        if forks is None
        else forks
    )
    min_fork = expr(
        "min(struct(bigint(base_id) AS base_id, bigint(base_turns) AS base_turns)) AS fork"
    )
    forks = (
        forks.groupBy(expr("bigint(conv_id) AS conv_id"))
        .agg(min_fork)
        .dropna()
        .select("conv_id", "fork.*")
    )

    blocks = _partition_turns(normalized_turns.dropna(subset="conv_id"))
    for seed in range(hashes.seed, hashes.seed + _ATTEMPTS):
        seeded_hashes = replace(hashes, seed=seed)
        prefixes = materialize(
            _build_prefixes(
                materialize(_fingerprint_turns(blocks, seeded_hashes)),
                forks,
                seeded_hashes,
            )
        )
        if (nodes := _verified_nodes(prefixes)) is not None:
            ends = prefixes.filter("depth = length").select("conv_id", "node")
            return PrefixTrie(_with_subtree_totals(nodes, prefixes), ends)
    raise ValueError(
        f"different prefixes keep sharing a fingerprint of {hashes.lanes} lanes; take more"
    )


def digest_ends(ends: DataFrame) -> DataFrame:
    """Return ``node, ends_sha256``: the SHA-256 of the ascending, comma-separated decimal ids that end at each node.

    Ids are serialized in parallel in bounded chunks. A node's chunks are hashed incrementally, never held all at once.
    """

    def iter_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[bytes, str]]:
        chunks = (
            chunk
            for batch in batches
            for chunk in zip(batch["node"].to_pylist(), batch["ids"].to_pylist())
        )
        for node, node_chunks in groupby(chunks, itemgetter(0)):
            hasher = hashlib.sha256()
            for index, (_, ids) in enumerate(node_chunks):
                hasher.update(b"," + ids if index else ids)
            yield node, hasher.hexdigest()

    def digest_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        digests = iter_digests(batches)
        while batch_rows := list(islice(digests, _DIGEST_BATCH_SIZE)):
            yield pa.record_batch(
                list(map(pa.array, zip(*batch_rows))), names=["node", "ends_sha256"]
            )

    ids = (
        array_join(sort_array(collect_list("conv_id")).cast("array<string>"), ",")
        .cast("binary")
        .alias("ids")
    )
    chunks = ends.groupBy(
        "node", shiftright("conv_id", _BLOCK_BITS).alias(BLOCK_COLUMN)
    ).agg(ids)
    sorted_chunks = chunks.repartition("node").sortWithinPartitions(
        "node", BLOCK_COLUMN
    )
    return sorted_chunks.mapInArrow(digest_partition, "node BINARY, ends_sha256 STRING")


def trie_report(trie: PrefixTrie) -> DataFrame:
    """Return node statistics keyed by ``conv_id`` and ``depth``, with a digest of the conversations that end there."""
    return trie.nodes.join(digest_ends(trie.ends), "node", "left").selectExpr(
        *(
            "conv_id",
            "depth",
            "parent_conv_id",
            "n_convs",
            "n_children",
            "n_leaves",
            "saved_bytes",
        ),
        "coalesce(ends_sha256, sha2('', 256)) AS ends_sha256",
    )
