"""Tests of the worked example's rollups and features against hand-computed values. Day numbers refer to December."""

from datetime import date, datetime

import pytest

from cartcast.operators.events import DAILY_KEY, PAIR_KEY, USER_CATEGORY_KEY
from cartcast.queries import features, rollups
from tests.shop import index_rows_by_key, rows_of


def to_compact_rows(df, *columns):
    """Return sorted rows with dates reduced to the day of month and timestamps to (day, hour)."""

    def to_compact_value(value):
        if isinstance(value, datetime):
            return value.day, value.hour
        return value.day if isinstance(value, date) else value

    return [tuple(map(to_compact_value, row)) for row in rows_of(df, *columns)]


def values(row, prefix, suffixes):
    return [row[prefix + suffix] for suffix in suffixes.split()]


def test_category_counts_include_unlisted_items_and_ignore_duplicate_listings(
    spark, tiny
):
    actual = to_compact_rows(
        rollups.category_daily_counts(spark, tiny.folder),
        "category_id",
        *DAILY_KEY,
        "cnt",
    )
    category_10_rows = [
        (8, 1, 1),
        (9, 1, 1),
        (13, 1, 1),
        (13, 4, 1),
        (14, 2, 1),
        (15, 1, 2),
        (15, 3, 1),
        (18, 1, 2),
        (18, 4, 1),
    ]
    assert actual == [
        *((10, *row) for row in category_10_rows),
        (20, 16, 1, 1),
        (20, 16, 4, 1),
        (20, 17, 4, 1),
    ]


def test_item_counts_include_all_users_once_per_listing(spark, tiny):
    assert to_compact_rows(
        rollups.item_daily_counts(spark, tiny.folder), "item_id", *DAILY_KEY, "cnt"
    ) == [
        *[
            (101, 8, 1, 1),
            (101, 9, 1, 1),
            (101, 13, 1, 1),
            (101, 13, 4, 1),
            (101, 18, 1, 1),
        ],
        *[(102, 15, 1, 4), (102, 15, 3, 2), (102, 18, 1, 2), (102, 18, 4, 2)],
        *[(201, 16, 1, 1), (201, 16, 4, 1), (201, 17, 4, 1)],
    ]


def test_pair_counts_include_full_history_for_candidates_only(spark, tiny):
    assert to_compact_rows(
        rollups.user_item_daily_counts(spark, tiny.folder), *PAIR_KEY, *DAILY_KEY, "cnt"
    ) == [
        *[(1, 101, 8, 1, 1), (1, 101, 9, 1, 1), (1, 101, 13, 4, 1), (1, 101, 18, 1, 1)],
        *[
            (1, 102, 15, 1, 4),
            (1, 102, 15, 3, 2),
            (2, 201, 17, 4, 1),
            (3, 201, 16, 1, 1),
            (3, 201, 16, 4, 1),
        ],
        *[(5, 102, 18, 1, 2), (5, 102, 18, 4, 2)],
    ]


def test_recent_counts_ignore_catalog(spark, tiny):
    assert to_compact_rows(
        rollups.recent_pair_counts(spark, tiny.folder), *PAIR_KEY, *DAILY_KEY, "cnt"
    ) == [
        *[
            (1, 101, 18, 1, 1),
            (1, 102, 15, 1, 2),
            (1, 102, 15, 3, 1),
            (1, 301, 18, 1, 2),
            (2, 103, 14, 2, 1),
        ],
        *[
            (2, 201, 17, 4, 1),
            (3, 201, 16, 1, 1),
            (3, 201, 16, 4, 1),
            (5, 102, 18, 1, 1),
            (5, 102, 18, 4, 1),
        ],
    ]


def test_first_and_last_timestamps_use_only_events_before_as_of_date(spark, tiny):
    def collect_timestamps(query, *columns):
        return to_compact_rows(
            query(spark, tiny.folder).filter("user_id IN (1, 4)"), *columns
        )

    assert collect_timestamps(
        rollups.user_item_first_last_times, *PAIR_KEY, "behavior", "first_ts", "last_ts"
    ) == [
        (1, 101, 1, (8, 9), (18, 20)),
        (1, 101, 4, (13, 12), (13, 12)),
        (1, 102, 1, (15, 8), (15, 8)),
        (1, 102, 3, (15, 9), (15, 9)),
    ]
    assert collect_timestamps(
        rollups.user_category_first_last_times,
        *USER_CATEGORY_KEY,
        "behavior",
        "first_ts",
        "last_ts",
    ) == [
        (1, 10, 1, (8, 9), (18, 20)),
        (1, 10, 3, (15, 9), (15, 9)),
        (1, 10, 4, (13, 12), (13, 12)),
    ]
    expected = [(1, 1, (18, 23)), (1, 3, (15, 9)), (1, 4, (13, 12)), (4, 1, (13, 23))]
    assert (
        collect_timestamps(rollups.user_last_time, "user_id", "behavior", "last_ts")
        == expected
    )


def test_sums_shares_and_decayed_counts(spark, tiny):
    category = index_rows_by_key(
        features.category_profile(spark, tiny.folder), "category_id"
    )[10]
    sums = values(
        category, "c_", "view_fav view_cart view_buy fav_cart fav_buy cart_buy total"
    )
    assert sums == [8, 8, 9, 2, 3, 3, 11]
    shares = values(
        category, "c_", "view_share fav_share cart_share fav_cart_share buy_share"
    )
    assert shares == [7 / 11, 1 / 11, 1 / 11, 2 / 11, 2 / 11]
    item = index_rows_by_key(features.item_features(spark, tiny.folder), "item_id")[102]
    assert values(item, "i_", "view_fav view_cart fav_buy cart_buy") == [6, 8, 2, 4]
    assert values(item, "i_d10_", "view fav cart buy total") == [1.8, 0, 0.4, 1, 3.2]
    user_category = index_rows_by_key(
        features.user_category_count_features(spark, tiny.folder), *USER_CATEGORY_KEY
    )[1, 10]
    assert values(user_category, "uc_d10_", "view cart buy") == pytest.approx(
        [1 / 11 + 2 / 5 + 1 / 2, 1 / 5, 1 / 7]
    )
    steep_decay_by_pair = index_rows_by_key(
        features.user_item_decayed_steep(spark, tiny.folder), *PAIR_KEY
    )
    assert values(steep_decay_by_pair[1, 102], "ui_d5_k2_", "view cart total") == [
        4 / 9,
        2 / 9,
        6 / 9,
    ]
    assert values(steep_decay_by_pair[1, 101], "ui_d5_k2_", "view buy") == [1 / 3, 0]


def test_category_decayed_features_accumulate_by_horizon(spark, tiny):
    horizons_df = features.category_decay_ladder(spark, tiny.folder).filter(
        "category_id = 20"
    )
    expected = [
        (1, 0, 0, 0),
        (2, 1 / 3, 1, 0),
        *((horizon, 7 / 12, 7 / 3, 0.3) for horizon in range(3, 11)),
    ]
    assert (
        rows_of(horizons_df, "horizon", "c_d_buy", "c_d_conv1", "c_d_view_share")
        == expected
    )


def test_recency_and_conversion(spark, tiny):
    user_category = index_rows_by_key(
        features.user_category_time_features(spark, tiny.folder), *USER_CATEGORY_KEY
    )[1, 10]
    assert values(
        user_category, "uc_", "view_hours fav_hours cart_hours buy_hours"
    ) == [4, None, 87, 132]
    assert rows_of(features.user_item_view_to_buy(spark, tiny.folder)) == [
        (1, 101, 123, 3),
        (5, 102, 0, 2),
    ]


def test_pair_activity_shares_and_relative_recency(spark, tiny):
    shares = index_rows_by_key(
        features.pair_activity_shares(spark, tiny.folder), *PAIR_KEY
    )[1, 102]
    decayed_category_views = 1 / 11 + 0.9
    actual = values(
        shares,
        "ui_d10_",
        "view_of_user view_of_user_category cart_of_user buy_of_user fav_of_user",
    )
    assert actual == pytest.approx(
        [0.8 / (decayed_category_views + 1), 0.8 / decayed_category_views, 2, 0, None]
    )
    recency = index_rows_by_key(
        features.relative_recency(spark, tiny.folder), *PAIR_KEY
    )[1, 102]
    assert values(
        recency, "ui_", "any_hours any_hours_rel view_hours_rel buy_hours_rel"
    ) == [87, 110, 111, None]
    assert values(
        recency, "uc_", "any_hours any_hours_rel cart_hours_rel buy_hours_rel"
    ) == [4, 27, 24, 24]


def test_exported_row_ids_combine_split_user_and_item(spark, tiny):
    actual = rows_of(features.export_training_matrix(spark, tiny.folder), "row_id")
    assert actual == [
        (f"train_{pair}",) for pair in ("1_101", "1_102", "2_201", "3_201", "4_101")
    ]
