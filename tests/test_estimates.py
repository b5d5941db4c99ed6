"""Approximate queries match the exact results within their error bounds."""

import numpy as np
from pyspark.sql.functions import expr

from cartcast.analysis.sketches import budget_cutoffs, item_reach
from cartcast.operators.scope import CatalogScope
from cartcast.queries import quality, selection, shopping
from tests.compare import expected


def assert_within_tolerance(estimates, exact_values):
    error = abs(estimates - exact_values)
    assert (error <= np.maximum(0.05 * exact_values, 2)).mean() >= 0.99
    assert (error <= np.maximum(0.15 * exact_values, 5)).all()


def assert_cutoffs(cutoffs, scores):
    assert sorted(row.budget_percent for row in cutoffs) == [1, 2, 5, 10, 20, 50]
    for percent, pair_count, cutoff in cutoffs:
        budget = len(scores) * percent / 100
        tolerance = 0.001 * len(scores) + 1
        assert pair_count == len(scores) and cutoff in scores
        assert (scores > cutoff).sum() <= budget + tolerance and (
            scores >= cutoff
        ).sum() >= budget - tolerance


def test_item_reach(spark, medium_data):
    exact_sql = """SELECT item_id, count(*) AS events, count(DISTINCT user_id) AS users,
                      count(DISTINCT user_id) FILTER (behavior = 4) AS buyers FROM stated GROUP BY ALL"""
    exact_counts = expected(medium_data, "item_history", exact_sql).to_pandas()
    comparison = (
        shopping.approx_item_reach(spark, medium_data)
        .toPandas()
        .merge(exact_counts, how="outer")
    )
    assert (comparison.event_count == comparison.events).all()
    assert (comparison.buyer_estimate[comparison.buyers == 0] == 0).all()
    assert_within_tolerance(comparison.user_estimate, comparison.users)
    assert_within_tolerance(comparison.buyer_estimate, comparison.buyers)


def test_item_reach_of_a_very_popular_item(spark, tiny):
    activity = spark.range(600_000).selectExpr(
        "id % 200000 * 4294967311 AS user_id",
        "101L AS item_id",
        "10L AS category_id",
        "1 AS behavior",
        "1L AS cnt",
    )
    reach = item_reach(activity, CatalogScope(tiny.catalog)).toPandas()
    assert_within_tolerance(reach.user_estimate, 200_000)


def test_category_reach_by_horizon(spark, medium_data):
    exact_sql = """SELECT category_id, horizon_days, count(*) AS events, count(DISTINCT user_id) AS users
               FROM stated JOIN range(1, 11) AS h(horizon_days) ON age <= horizon_days GROUP BY ALL"""
    exact_counts = expected(medium_data, "category_history", exact_sql).to_pandas()
    comparison = (
        shopping.approx_category_reach_ladder(spark, medium_data)
        .toPandas()
        .merge(exact_counts, how="outer")
    )
    assert (comparison.event_count == comparison.events).all()
    assert_within_tolerance(comparison.user_estimate, comparison.users)


def test_budget_cutoffs(spark, medium_data):
    scores = expected(medium_data, "blended_scores")["score"].to_numpy()
    assert_cutoffs(
        selection.approx_budget_threshold(spark, medium_data).collect(), scores
    )


def test_budget_cutoffs_with_tied_scores_and_empty_input(spark):
    scores = spark.range(90_000).select(
        expr("if(id % 3 = 0, 4D, 1 + pmod(xxhash64(id), 40000) / 10000) AS score")
    )
    assert_cutoffs(
        budget_cutoffs(scores).collect(), scores.toArrow()["score"].to_numpy()
    )
    assert budget_cutoffs(scores.limit(0)).isEmpty()


def test_feature_quantiles(spark, medium_data):
    values_by_feature = (
        expected(medium_data, "slot_values").to_pandas().groupby("feature").value
    )
    deciles = (
        quality.approx_feature_quantiles(spark, medium_data)
        .toPandas()
        .sort_values("decile")
    )
    assert len(deciles) == 9 * values_by_feature.ngroups
    for feature, rows in deciles.groupby("feature"):
        non_null_values = values_by_feature.get_group(feature).dropna().to_numpy()
        assert (
            rows.filled == len(non_null_values)
        ).all() and rows.quantile_value.is_monotonic_increasing
        for decile, value in zip(rows.decile, rows.quantile_value):
            rank = len(non_null_values) * decile / 10
            tolerance = 0.01 * len(non_null_values) + 1
            assert value in non_null_values
            assert (non_null_values < value).sum() <= rank + tolerance and (
                non_null_values <= value
            ).sum() >= rank - tolerance


def test_heavy_hitters(spark, medium_data):
    events = expected(medium_data, "logged_events").to_pandas()
    report = quality.approx_heavy_keys(spark, medium_data).toPandas()
    assert (report.total_events == len(events)).all()
    for kind in ("user", "item", "category"):
        exact_counts = events[f"{kind}_id"].value_counts()
        estimates = report[report.key_kind == kind].set_index("key_id").event_estimate
        required_keys, allowed_keys = (
            set(exact_counts.index[exact_counts >= share * len(events)])
            for share in (0.005, 0.004)
        )
        assert required_keys and required_keys <= set(estimates.index) <= allowed_keys
        assert (
            abs(estimates - exact_counts[estimates.index]) <= 0.001 * len(events)
        ).all()
