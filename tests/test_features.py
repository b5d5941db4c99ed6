"""Test candidates and features on the example dataset against hand-computed values."""

from datetime import date, datetime
from fractions import Fraction

import pytest

from cartcast.analysis.funnels import views_before_first_buy
from cartcast.functions.decay import Decay
from cartcast.operators import families, features, rollups
from cartcast.operators.candidates import candidate_pairs, candidate_user_categories
from cartcast.operators.events import (
    ID_COLUMNS,
    PAIR_KEY,
    USER_CATEGORY_KEY,
    invalid_rows,
    log_to_activity,
    normalize_events,
)
from cartcast.operators.matrix import feature_matrix, feature_tables, feature_vectors
from cartcast.operators.ranks import (
    decayed_pair_scores,
    rank_feature_names,
    user_item_ranks,
)
from cartcast.operators.scope import CatalogScope
from tests.shop import (
    AS_OF,
    CATALOG,
    LOG,
    VALID_LOG,
    index_rows_by_key,
    make_event,
    create_df,
    rows_of,
)


@pytest.fixture(scope="module")
def log(spark):
    return create_df(spark, LOG, "behavior_log")


@pytest.fixture(scope="module")
def activity(log):
    """Activity including prediction-day events, which must not leak into any feature."""
    return log_to_activity(log)


@pytest.fixture(scope="module")
def scope(spark):
    return CatalogScope(create_df(spark, CATALOG, "item_catalog"))


@pytest.fixture(scope="module")
def matrix(activity, scope):
    return index_rows_by_key(feature_matrix(activity, scope, AS_OF), *PAIR_KEY)


def counts(row, prefix):
    return [row[prefix + behavior] for behavior in ("view", "fav", "cart", "buy")]


def test_candidates_are_catalog_items_with_events_in_previous_five_days(
    activity, scope, matrix
):
    expected_rows = [
        (1, 101, 10),
        (1, 102, 10),
        (2, 201, 20),
        (3, 201, 20),
        (5, 102, 10),
    ]
    assert rows_of(candidate_pairs(activity, scope, AS_OF)) == expected_rows
    assert (
        sorted(tuple(row[name] for name in ID_COLUMNS) for row in matrix.values())
        == expected_rows
    )


def test_candidate_categories_do_not_require_listed_item(activity, scope):
    assert rows_of(candidate_user_categories(activity, scope, AS_OF)) == [
        (1, 10),
        (2, 10),
        (2, 20),
        (3, 20),
        (5, 10),
    ]


def test_pair_uses_min_recent_category_and_full_history(spark, scope):
    recategorized_events = [
        make_event(1, 101, 1, category, f"2014-12-{day} 10")
        for category, day in ((10, 11), (40, 17), (20, 18))
    ]
    unlisted_category_events = [make_event(1, 101, 1, 5, "2014-12-18 11")]
    activity = log_to_activity(
        create_df(
            spark, recategorized_events + unlisted_category_events, "behavior_log"
        )
    )
    assert rows_of(
        features.user_item_features(activity, scope, AS_OF, ["ui_view"])
    ) == [(1, 101, 20, 3)]


def test_matrix_has_502_features(matrix):
    assert [len(grain.features) for grain in features.GRAINS] == [209, 24, 30, 209, 30]
    assert set(matrix[1, 101]) == {*ID_COLUMNS, *features.FEATURES}


def test_user_profile_excludes_last_day(matrix):
    assert counts(matrix[1, 101], "u_") == [4, 0, 1, 1]
    new_user_row = matrix[5, 102]
    assert counts(new_user_row, "u_") == [None] * 4 and new_user_row["u_conv1"] is None
    assert counts(new_user_row, "u_d1_") == [0.5, 0, 0, 0.5]


def test_listings_multiply_item_and_pair_counts_only(matrix):
    row = matrix[1, 102]
    assert (counts(row, "i_"), counts(row, "ui_")) == ([6, 0, 2, 2], [4, 0, 2, 0])
    assert (counts(row, "c_"), counts(row, "uc_")) == ([7, 1, 1, 2], [5, 0, 1, 1])


def test_single_listing_counts_each_event_once(activity, scope):
    items = index_rows_by_key(
        features.item_features(
            activity, CatalogScope(scope.catalog, single_listing=True), AS_OF
        ),
        "item_id",
    )
    assert (counts(items[101], "i_"), counts(items[102], "i_")) == (
        [4, 0, 0, 1],
        [3, 0, 1, 1],
    )


def test_conversion_rate_is_one_for_nonzero_over_zero_and_null_for_zero_over_zero(
    matrix,
):
    assert [matrix[2, 201][f"ui_conv{n}"] for n in (1, 2, 3)] == [1, None, 1]


def test_decay_covers_previous_ten_days_and_is_rounded_once(matrix):
    assert counts(matrix[1, 101], "ui_d10_") == [
        float(Fraction(1, 11) + Fraction(1, 2)),
        0,
        0,
        1 / 7,
    ]


def test_multi_horizon_features_are_zero_filled_but_null_without_recent_events(
    activity,
):
    feature_names = [
        "u_d5_view",
        "u_d6_view",
        "u_d6_conv3",
        "u_d5_view_share",
        "u_total",
    ]
    active_row = index_rows_by_key(
        features.user_features(activity, AS_OF, feature_names), "user_id"
    )[4]
    assert [active_row[name] for name in feature_names] == [0, 1 / 7, 0, 0, 1]
    inactive_row = index_rows_by_key(
        features.user_features(activity, date(2014, 12, 24), feature_names), "user_id"
    )[4]
    assert [inactive_row[name] for name in feature_names] == [None, None, None, None, 1]


@pytest.mark.parametrize(
    "decay", [Decay(6, 0.5), Decay(30, 1), Decay(12, 0.37)], ids=str
)
def test_decay_sums_are_exact_for_long_windows_and_fractional_coefficients(
    activity, decay
):
    weights = [
        1 / (1 + Fraction(str(decay.coefficient)) * age)
        for age in (11, 10, 6, 1)
        if age <= decay.days
    ]
    scaled_total = index_rows_by_key(
        decayed_pair_scores(activity, AS_OF, decay), *PAIR_KEY
    )[1, 101]["total_ticks"]
    assert Fraction(scaled_total) == sum(weights) * decay.scale
    family = families.multi_horizon_family("x_", AS_OF, decay).only(
        ["x_d1_view", "x_d4_cart_share"]
    )
    day1_weight, day4_weight = (1 / (1 + decay.coefficient * age) for age in (1, 4))
    expected_row = {
        "user_id": 1,
        "x_d1_view": 3 * day1_weight,
        "x_d4_cart_share": day4_weight / (3 * day1_weight + 3 * day4_weight),
    }
    assert index_rows_by_key(
        features.aggregate_by_user(activity, AS_OF, family), "user_id"
    )[1] == pytest.approx(expected_row, rel=1e-14)


def test_rejects_decay_that_cannot_be_summed_exactly():
    with pytest.raises(ValueError, match="exactly"):
        Decay(200, 1)


def test_recency_is_in_hours_to_midnight(activity, matrix):
    assert [
        matrix[1, 101][f"ui_{behavior}_hours"]
        for behavior in ("view", "fav", "cart", "buy")
    ] == [4, None, None, 132]
    assert (
        index_rows_by_key(
            features.user_recency(activity, AS_OF, date(2014, 12, 18)), "user_id"
        )[1]["u_any_hours"]
        == -23
    )


def test_recency_ignores_daylight_saving(spark):
    dst_gap_activity = log_to_activity(
        create_df(spark, [make_event(1, 1, 1, 1, "2014-03-09 02")], "behavior_log")
    )
    day = date(2014, 3, 10)
    assert rows_of(
        features.user_recency(dst_gap_activity, day, day), "u_view_hours"
    ) == [(22,)]


def test_conversion_requires_view_at_or_before_first_purchase(matrix):
    conversions = {
        pair: (row["uc_view_to_buy_hours"], row["uc_converter_views"])
        for pair, row in matrix.items()
    }
    assert (conversions[1, 101], conversions[5, 102]) == ((123, 5), (0, 1))
    assert conversions[2, 201] == conversions[3, 201] == (None, None)


def test_views_before_first_buy_excludes_purchase_hour(log, scope):
    assert rows_of(views_before_first_buy(normalize_events(log), scope, AS_OF)) == [
        (1, 10, datetime(2014, 12, 13, 12), 2, 1),
        (5, 10, datetime(2014, 12, 18, 1), 0, 0),
    ]


def test_ranks_include_unlisted_items_and_tie_on_equal_scores(activity):
    ranks = rows_of(
        user_item_ranks(activity, AS_OF).filter("user_id = 1"),
        "item_id",
        *rank_feature_names(),
    )
    assert ranks == [(101, 2.5, None), (102, 2.5, 1), (301, 1, None)]


def test_vectors_follow_manifest_order_and_preserve_nulls(activity, scope):
    manifest = ["c_buy", "u_total", "i_view", "c_view"]
    vectors = index_rows_by_key(
        feature_vectors(feature_tables(activity, scope, AS_OF, manifest), manifest),
        *PAIR_KEY,
    )
    assert (vectors[1, 101]["features"], vectors[5, 102]["features"]) == (
        [2, 6, 4, 7],
        [2, None, 6, 7],
    )


def test_rejects_unknown_feature(activity, scope):
    with pytest.raises(ValueError, match="u_d11_view"):
        feature_tables(activity, scope, AS_OF, ["u_view", "u_d11_view"])


def test_features_from_merged_rollups_equal_those_from_events(spark, scope, matrix):
    shards = [
        create_df(spark, rows, "behavior_log")
        for rows in (VALID_LOG[::2], VALID_LOG[::-2])
    ]
    partial_rollups = [
        rollups.rollup(features.collapse_old_dates(log_to_activity(shard), AS_OF))
        for shard in shards
    ]
    assert (
        index_rows_by_key(
            feature_matrix(rollups.merge_rollups(partial_rollups), scope, AS_OF),
            *PAIR_KEY,
        )
        == matrix
    )


def test_daily_counts_include_full_history_for_candidates_only(activity, scope):
    daily_rows = rows_of(
        rollups.user_category_daily_counts(activity, scope, AS_OF),
        *USER_CATEGORY_KEY,
        "event_date",
    )
    assert (1, 10, date(2014, 12, 8)) in daily_rows
    assert not [row for row in daily_rows if row[0] == 4]


def test_invalid_rows_report_first_validation_failure(log):
    reason_counts = rows_of(invalid_rows(log).groupBy("reason").count())
    assert reason_counts == [("bad_behavior", 2), ("bad_time", 4), ("missing_id", 3)]
