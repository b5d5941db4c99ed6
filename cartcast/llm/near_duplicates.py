"""Cluster near-duplicate documents by the weighted Jaccard similarity of their word shingles.

1. Exact duplicates are merged, and the remaining texts are assigned to LSH buckets by DartMinHash signature band.
2. Each text is compared with the leader of each of its buckets and joins the cluster of the highest-ranked match. This
   resolves a duplicate group of any size with about one comparison per member.
3. In buckets that still contain multiple clusters, all cross-cluster pairs are compared in tiles: first by signature,
   then exactly for the remaining candidates. No bucket is capped or skipped.
4. The final clusters are the connected components of all resulting edges.

Every edge is verified on the full texts. The band settings are derived from the threshold: a pair exactly at the
threshold shares a bucket with the probability given by the target recall, and more similar pairs do so more often.
"""

import math
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    ceil,
    coalesce,
    col,
    count,
    expr,
    greatest,
    length,
    lit,
    max_by,
    posexplode,
    struct,
    substring,
    xxhash64,
)

from cartcast.llm.batches import lengths_to_offsets, release_memory, iter_chunk_slices
from cartcast.llm.columns import digest, text_or_empty
from cartcast.llm.darts import hash_regions, compute_signatures
from cartcast.llm.tiles import (
    TILE_PAIR_KEYS,
    deduplicate_pair_mask,
    select_candidate_rows,
    tile_row_indices,
    to_meetings,
)
from cartcast.operators.components import connected_components, spanning_stars
from cartcast.operators.joins import fits_broadcast, lookup_join
from cartcast.sources.store import materialize

# Per-row overhead: even an empty text needs memory for its darts, roughly equivalent to this many bytes of text.
_BYTES_PER_DART_ROW = 2_000
_SIGNATURE_BATCH_BYTES = 2**20
# Prune a pair only if its signature agreement is this many standard deviations below that expected at the threshold.
_SCREEN_DEVIATIONS = 5
_SHARED_REGIONS_PER_BATCH = 4096
# Use the widest bands that fit the signature size, with a minimum width so that unrelated texts rarely collide.
_SIGNATURE_BYTES, _NARROWEST_BAND = 256, 4


@dataclass(frozen=True)
class SimilarityConfig:
    """Near-duplicate criteria, target recall for pairs exactly at the threshold, and average tile size."""

    threshold: float = 0.8
    shingle_words: int = 5
    recall: float = 0.99999
    tile_texts: int = 512
    tile_shingles: int = 500_000

    def __post_init__(self) -> None:
        if not 0.3 <= self.threshold <= 1 or not 0 < self.recall < 1:
            raise ValueError(
                "the threshold must be from 0.3 to 1, and the recall between 0 and 1"
            )
        if min(self.shingle_words, self.tile_texts, self.tile_shingles) < 1:
            raise ValueError("all sizes must be positive")

    def _bands_of(self, width: int) -> int:
        """Return the number of bands of this width needed to reach the target recall."""
        collision_prob = self.threshold**width
        return (
            math.ceil(math.log1p(-self.recall) / math.log1p(-collision_prob))
            if collision_prob < 1
            else 1
        )

    @cached_property
    def band_width(self) -> int:
        """Signature values per band. Wider bands produce fewer false positives, but more bands are needed."""
        widths = range(_NARROWEST_BAND, _SIGNATURE_BYTES + 1)
        return max(
            (
                width
                for width in widths
                if width * self._bands_of(width) <= _SIGNATURE_BYTES
            ),
            default=widths[0],
        )

    @property
    def bands(self) -> int:
        return self._bands_of(self.band_width)

    @property
    def coordinates(self) -> int:
        return self.bands * self.band_width

    def links(
        self, overlap: np.ndarray, left_weights: np.ndarray, right_weights: np.ndarray
    ) -> np.ndarray:
        return overlap / (left_weights + right_weights - overlap) >= self.threshold


def _compute_text_signatures(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return ``node, digest, weight, signature`` for each text, where ``weight`` is its shingle count."""

    @arrow_udf("weight BIGINT, signature BINARY")
    def compute_minhash(batch: pa.Array) -> pa.Array:
        weights = np.zeros(len(batch), np.int64)
        signatures = np.zeros((len(batch), config.coordinates), np.uint8)
        for chunk in iter_chunk_slices(
            batch, _SIGNATURE_BATCH_BYTES, _BYTES_PER_DART_ROW
        ):
            regions, weights[chunk] = hash_regions(batch[chunk], config.shingle_words)
            signatures[chunk] = compute_signatures(
                regions, weights[chunk], config.coordinates
            )
        release_memory()
        return pa.StructArray.from_arrays(
            [weights, pa.array(map(bytes, signatures), pa.binary())],
            ["weight", "signature"],
        )

    hashed = texts.select(
        "node", digest("text").alias("digest"), compute_minhash("text").alias("own")
    )
    return hashed.select("node", "digest", "own.*")


def _bucket_members(
    unique_signatures: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return ``group, band, node, weight, mates, reach, first_band`` for buckets with more than one text.

    ``reach`` is a text's total collision count across all bands. In a duplicate group, the original has the highest.
    """
    width = config.band_width
    band_keys = (
        xxhash64(lit(n), substring("signature", n * width + 1, width))
        for n in range(config.bands)
    )
    bucketed = unique_signatures.select(
        "node", "weight", posexplode(array(*band_keys)).alias("band", "group")
    )
    shared_buckets = materialize(
        bucketed.groupBy("group")
        .agg((count("*") - 1).alias("mates"))
        .filter("mates > 0")
    )
    members = lookup_join(
        bucketed, shared_buckets, ["group"], small=fits_broadcast(shared_buckets)
    )
    by_node = Window.partitionBy("node")
    return members.withColumns(
        {
            "reach": F.sum("mates").over(by_node),
            "first_band": F.min("band").over(by_node),
        }
    )


def _links_to_leaders(
    members: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return ``node, root, leader`` for texts that match a bucket leader, the member with the highest ``reach``."""

    @arrow_udf("boolean")
    def is_similar(batch: pa.Array, leaders: pa.Array) -> pa.Array:
        is_match = np.zeros(len(batch), bool)
        for chunk in iter_chunk_slices(batch):
            regions, weights = zip(
                *(
                    hash_regions(side[chunk], config.shingle_words)
                    for side in (batch, leaders)
                )
            )
            pairs = zip(
                *(
                    np.split(hashes, lengths_to_offsets(sizes)[1:-1])
                    for hashes, sizes in zip(regions, weights)
                )
            )
            overlap = np.array(
                [len(np.intersect1d(*pair, assume_unique=True)) for pair in pairs]
            )
            is_match[chunk] = config.links(overlap, *weights)
        return pa.array(is_match)

    leader = F.min(struct((-col("reach")).alias("rank"), "node", "weight")).alias(
        "leader"
    )
    with_leader = lookup_join(
        members, members.groupBy("group").agg(leader), ["group"]
    ).filter("node <> leader.node")
    # The weight ratio is an upper bound on the similarity.
    size_filter = (
        expr("least(weight, leader.weight) / greatest(weight, leader.weight)")
        >= config.threshold
    )
    pairs = (
        with_leader.filter(size_filter)
        .selectExpr("node", "leader.node AS root", "leader")
        .repartition("node")
        .distinct()
    )
    text_pairs = lookup_join(
        pairs.join(texts, "node"),
        texts.selectExpr("node AS root", "text AS leader_text"),
        ["root"],
    )
    return text_pairs.filter(is_similar("text", "leader_text")).select(
        "node", "root", "leader"
    )


def _candidate_pair_mask(tile_pair: pa.Table, config: SimilarityConfig) -> np.ndarray:
    """Return a mask of cross-cluster pairs with enough signature agreement and no collision in an earlier band."""
    low, high = tile_row_indices(tile_pair)
    signatures = np.frombuffer(b"".join(tile_pair["signature"].to_pylist()), np.uint8)
    bands = signatures.reshape(
        len(tile_pair), config.bands, config.band_width
    ).transpose(1, 2, 0)
    roots = tile_pair["root"].to_numpy()
    current_band = tile_pair["band"][0].as_py()
    is_candidate = roots[low, None] != roots[high]
    total_matches = np.zeros((len(low), len(high)), np.int16)
    for band, (left, right) in enumerate(
        zip(bands.take(low, axis=2), bands.take(high, axis=2))
    ):
        band_matches = (left[:, :, None] == right[:, None, :]).sum(
            axis=0, dtype=np.int16
        )
        total_matches += band_matches
        if band < current_band:
            is_candidate &= band_matches < config.band_width
    expected_matches = config.threshold * config.coordinates
    min_matches = expected_matches - _SCREEN_DEVIATIONS * math.sqrt(
        expected_matches * (1 - config.threshold)
    )
    return deduplicate_pair_mask(
        tile_pair, is_candidate & (total_matches >= min_matches)
    )


def _count_shared_regions(
    regions: np.ndarray, weights: np.ndarray, low: np.ndarray, high: np.ndarray
) -> np.ndarray:
    """Count the regions shared by each pair of ``low`` and ``high`` texts, using blocked incidence matrix products."""
    order = np.argsort(regions)
    regions = regions[order]
    text_indices = np.repeat(np.arange(len(weights)), weights)[order]
    is_repeat = np.concatenate([[False], regions[1:] == regions[:-1], [False]])
    is_shared = is_repeat[1:] | is_repeat[:-1]
    region_indices = np.cumsum(~is_repeat[:-1][is_shared]) - 1
    text_indices = text_indices[is_shared]
    splits = np.flatnonzero(np.diff(region_indices // _SHARED_REGIONS_PER_BATCH)) + 1
    overlap = np.zeros((len(low), len(high)))
    for rows, cols in zip(
        np.split(text_indices, splits),
        np.split(region_indices % _SHARED_REGIONS_PER_BATCH, splits),
    ):
        incidence = np.zeros((len(weights), cols.max(initial=0) + 1), np.float32)
        incidence[rows, cols] = 1
        overlap += incidence[low] @ incidence[high].T
    return overlap


def _tile_pairs_across_classes(
    members: DataFrame, roots: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Tile multi-cluster buckets. The largest cluster's tiles are numbered last and are not paired with each other."""
    load = greatest(col("weight"), lit(config.tile_shingles // config.tile_texts))
    clustered = (
        members.filter("mates > 1")
        .join(roots, "node", "left")
        .withColumn("root", coalesce("root", "node"))
    )
    layouts = (
        clustered.groupBy("group", "root")
        .agg(F.sum(load).alias("load"))
        .groupBy("group")
        .agg(
            F.max(struct("load", "root"))["root"].alias("main_root"),
            ceil(F.max("load") / config.tile_shingles).alias("main_tiles"),
            ceil((F.sum("load") - F.max("load")) / config.tile_shingles).alias(
                "other_tiles"
            ),
        )
        .filter("other_tiles > 0")
    )
    tiled = lookup_join(clustered, layouts, ["group"]).selectExpr(
        "group",
        "band",
        "node",
        "root",
        "if(root = main_root, other_tiles + pmod(hash(node), main_tiles), pmod(hash(node), other_tiles)) AS tile",
        "if(root = main_root, other_tiles, other_tiles + main_tiles) AS partners",
    )
    return to_meetings(tiled, expr("sequence(0, partners - 1)")).drop("partners")


def _links_across_classes(
    tile_pairs: DataFrame,
    signatures: DataFrame,
    texts: DataFrame,
    config: SimilarityConfig,
) -> DataFrame:
    def filter_candidates(tile_pair: pa.Table) -> pa.Table:
        return select_candidate_rows(tile_pair, _candidate_pair_mask(tile_pair, config))

    def verify_pairs(tile_pair: pa.Table) -> pa.Table:
        (low, high), nodes = tile_row_indices(tile_pair), tile_pair["node"].to_numpy()
        regions, weights = hash_regions(
            tile_pair["text"].combine_chunks(), config.shingle_words
        )
        overlap = _count_shared_regions(regions, weights, low, high)
        left, right = np.nonzero(
            deduplicate_pair_mask(
                tile_pair, config.links(overlap, weights[low, None], weights[high])
            )
        )
        return pa.table(
            list(spanning_stars(nodes[low[left]], nodes[high[right]])), ["node", "root"]
        )

    joined = tile_pairs.join(signatures.select("node", "signature"), "node")
    candidates = joined.groupBy(*TILE_PAIR_KEYS).applyInArrow(
        filter_candidates, tile_pairs.select(*TILE_PAIR_KEYS, "tile", "node").schema
    )
    return (
        candidates.join(texts, "node")
        .groupBy(*TILE_PAIR_KEYS)
        .applyInArrow(verify_pairs, "node BIGINT, root BIGINT")
    )


def duplicate_classes(
    documents: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's integer id, ``class_id`` (the smallest id in its cluster) and ``kept`` (the two are equal).

    The threshold is inclusive. Full texts are compared, ignoring case and whitespace; null, empty and blank texts form
    one cluster. A row with a null id matches nothing, has no cluster and is kept. Rows with the same id belong to the
    same cluster. Other columns are ignored, and empty input produces no rows.
    """
    texts = documents.select(
        col(id_column).cast("long").alias("node"),
        text_or_empty(text_column).alias("text"),
    )
    signatures = materialize(_compute_text_signatures(texts, config))
    deduped = (
        signatures.dropna(subset="node")
        .groupBy("digest", "weight", "signature")
        .agg(F.min("node").alias("node"))
    )
    deduped = materialize(deduped)
    members = materialize(_bucket_members(deduped, config))

    member_ids = members.filter("band = first_band").select("node")
    member_texts = materialize(
        lookup_join(
            texts, member_ids, ["node"], "left_semi", small=fits_broadcast(member_ids)
        ).distinct()
    )
    # Materialize the edges first: two Python operators in one stage would double the Python workers per executor.
    leader_edges = materialize(_links_to_leaders(members, member_texts, config))
    clusters = leader_edges.groupBy("node").agg(F.min("leader")["node"].alias("root"))
    tile_pairs = _tile_pairs_across_classes(members, clusters, config)
    exact_edges = lookup_join(
        signatures, deduped.selectExpr("digest", "node AS root"), ["digest"]
    ).select("node", "root")
    cross_cluster_edges = materialize(
        _links_across_classes(tile_pairs, deduped, member_texts, config)
    )
    roots = connected_components(
        leader_edges.drop("leader").union(cross_cluster_edges).union(exact_edges)
    )

    class_id = coalesce("root", "node")
    return lookup_join(signatures.select("node"), roots, ["node"], "left").select(
        col("node").alias(id_column),
        class_id.alias("class_id"),
        class_id.eqNullSafe(col("node")).alias("kept"),
    )


def drop_near_duplicates(
    documents: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return one unchanged row per cluster from ``duplicate_classes``, plus all rows with a null id.

    The row with the smallest id is kept. If several rows share that id, one with the longest text is kept.
    """
    clusters = (
        duplicate_classes(documents, config, id_column, text_column)
        .toDF("node", "class_id", "kept")
        .dropna()
    )
    duplicate_ids = materialize(
        clusters.groupBy("node", "kept")
        .count()
        .filter("NOT kept OR count > 1")
        .drop("count")
    )
    rows = documents.select(
        col(id_column).cast("long").alias("node"), struct("*").alias("row")
    )
    can_broadcast = fits_broadcast(duplicate_ids)
    deduped = lookup_join(rows, duplicate_ids, ["node"], "left_anti", can_broadcast)
    if not (tied_ids := duplicate_ids.filter("kept")).isEmpty():
        text = col("row")[text_column]
        longest = max_by("row", struct(length(text), text)).alias("row")
        deduped = deduped.union(
            lookup_join(rows, tied_ids, ["node"], "left_semi", can_broadcast)
            .groupBy("node")
            .agg(longest)
        )
    return deduped.select("row.*")
