"""Pairwise comparison of rows within groups that may be far too large for one task.

Each group is split into *tiles* of bounded size, and every *tile pair* to compare is a separate unit of work. Tile
pairs are distributed across all tasks, and each returns a few values per row instead of the row pairs themselves.
"""

from collections.abc import Iterator
from itertools import combinations_with_replacement, product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import explode, greatest, least

TILE_PAIR_KEYS = ["group", "low_tile", "high_tile"]


def to_meetings(rows: DataFrame, partners: Column) -> DataFrame:
    """Replicate each row of a ``group`` and ``tile`` to one tile pair per tile in the ``partners`` array."""
    pair_columns = {
        "low_tile": least("tile", "partner"),
        "high_tile": greatest("tile", "partner"),
    }
    return (
        rows.withColumn("partner", explode(partners))
        .withColumns(pair_columns)
        .drop("partner")
    )


def tile_row_indices(tile_pair: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices of the pair's low tile and high tile. A tile may be paired with itself."""
    tile_ids = tile_pair["tile"].to_numpy()
    low_indices, high_indices = (
        np.flatnonzero(tile_ids == tile_pair[side][0].as_py())
        for side in ("low_tile", "high_tile")
    )
    return low_indices, high_indices


def split_tile_pair(tile_pair: pa.Table, max_tile_rows: int) -> Iterator[pa.Table]:
    """Split a tile pair into pairs of tiles with at most ``max_tile_rows`` rows, covering each row pair exactly once."""
    low_chunks, high_chunks = (
        (
            np.split(side, range(max_tile_rows, len(side), max_tile_rows))
            if len(side)
            else []
        )
        for side in tile_row_indices(tile_pair)
    )
    is_self_pair = tile_pair["low_tile"][0] == tile_pair["high_tile"][0]
    payload = tile_pair.drop_columns(["tile", "low_tile", "high_tile"]).combine_chunks()
    for left, right in (
        combinations_with_replacement(low_chunks, 2)
        if is_self_pair
        else product(low_chunks, high_chunks)
    ):
        row_indices = left if left is right else np.concatenate([left, right])
        tile_ids = (np.arange(len(row_indices)) >= len(left)).astype(np.int8)
        tile_columns = {
            "tile": tile_ids,
            "low_tile": np.zeros_like(tile_ids),
            "high_tile": np.full_like(tile_ids, tile_ids[-1]),
        }
        yield pa.table(
            dict(zip(payload.column_names, payload.take(row_indices).columns))
            | tile_columns
        )


def deduplicate_pair_mask(tile_pair: pa.Table, pair_mask: np.ndarray) -> np.ndarray:
    """Keep only the strict upper triangle of the low-by-high row mask when a tile is paired with itself."""
    return (
        np.triu(pair_mask, 1)
        if tile_pair["low_tile"][0] == tile_pair["high_tile"][0]
        else pair_mask
    )


def select_candidate_rows(tile_pair: pa.Table, pair_mask: np.ndarray) -> pa.Table:
    """Return the tile pair keys, ``tile`` and ``node`` of the rows in any pair selected by ``pair_mask``."""
    low_indices, high_indices = tile_row_indices(tile_pair)
    row_indices = np.union1d(
        low_indices[pair_mask.any(axis=1)], high_indices[pair_mask.any(axis=0)]
    )
    return tile_pair.select([*TILE_PAIR_KEYS, "tile", "node"]).take(row_indices)
