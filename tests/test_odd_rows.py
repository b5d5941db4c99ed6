"""Test queries with no SQL equivalent on the example dataset, which has invalid, duplicate and future-dated rows."""

import numpy as np
import pytest

from cartcast.queries import quality, shopping
from tests.shop import index_rows_by_key, rows_of


def test_reach_is_exact_at_low_cardinality_and_ignores_duplicate_listings(spark, tiny):
    assert rows_of(shopping.approx_item_reach(spark, tiny.folder)) == [
        (101, 5, 2, 1),
        (102, 5, 2, 1),
        (201, 3, 2, 2),
    ]
    reach_df = shopping.approx_category_reach_ladder(spark, tiny.folder).filter(
        "category_id = 20"
    )
    assert rows_of(reach_df) == [
        (20, 2, 1, 1),
        *((20, days, 3, 2) for days in range(3, 11)),
    ]


def test_heavy_keys_count_valid_events_regardless_of_date(spark, tiny):
    categories_df = (
        quality.approx_heavy_keys(spark, tiny.folder)
        .filter("key_kind = 'category'")
        .drop("key_kind")
    )
    assert rows_of(categories_df) == [(10, 13, 18), (20, 3, 18), (30, 2, 18)]


def test_quantiles_ignore_missing_feature_values(spark, tiny):
    deciles = index_rows_by_key(
        quality.approx_feature_quantiles(spark, tiny.folder), "feature", "decile"
    )
    assert [deciles["u_total", decile]["quantile_value"] for decile in (1, 5, 9)] == [
        2,
        2,
        6,
    ]
    assert deciles["u_total", 1]["filled"] == 4
