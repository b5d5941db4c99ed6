"""Test evaluations, audits and shortlists against hand-computed values.

In the example dataset, model 0 scores (1, 101) and (5, 102) at 2, (2, 201) and (3, 201) at 1.5, and (1, 102), the
day's only purchase, at 1.
"""

import math
from datetime import date, datetime

import pytest

from cartcast.analysis import (
    audits,
    evaluation,
    funnels,
    monitoring,
    places,
    shortlists,
    tuning,
)
from cartcast.functions.decay import Decay
from cartcast.operators.events import log_to_activity, normalize_events
from cartcast.operators.scope import CatalogScope
from cartcast.plans.day import PredictionDay
from cartcast.sources.models import load_ensemble
from tests.shop import AS_OF, index_rows_by_key, make_event, create_df, rows_of

PAIRS_SCHEMA = "user_id BIGINT, item_id BIGINT"
SCORES_SCHEMA = f"{PAIRS_SCHEMA}, score DOUBLE"


@pytest.fixture
def day(tiny):
    return PredictionDay(tiny, AS_OF)


def events(spark, rows):
    return normalize_events(create_df(spark, rows, "behavior_log"))


def test_roc_auc_counts_ties_as_half(spark):
    rows = [
        (0, 2.0, 1),
        (0, 3.0, 1),
        (0, -1.0, 0),
        (0, 2.0, 0),
        (0, 2.0, 0),
        (0, 4.0, 0),
        (1, 0.0, 0),
    ]
    result_df = evaluation.roc_auc(
        create_df(spark, rows, "model INT, score DOUBLE, label INT"), ["model"]
    )
    assert rows_of(result_df) == [(0, 6, 2, 5 / 8), (1, 1, 0, None)]


def test_backtest_evaluates_each_day_against_its_own_purchases(day):
    model = load_ensemble(day.inputs, [0])
    days = [date(2014, 12, 18), AS_OF]
    result_df = evaluation.backtest_models(
        day.labelled_vectors(model.manifest, 2), model, days
    )
    assert rows_of(result_df) == [(days[0], 0, 5, 0, None), (AS_OF, 0, 5, 1, 0)]


def test_steeper_decay_ranks_recent_pair_above_purchased_pair(day):
    result_df = tuning.compare_decays(
        day.activity,
        day.scope,
        AS_OF,
        day.bought(),
        [Decay(5, 0), Decay(5, 3), Decay(1, 0)],
    )
    assert rows_of(result_df) == [(1, 0, 0.25, 0), (5, 0, 1, 1), (5, 3, 0.75, 1)]


def test_ablation_affects_pairs_boosted_by_removed_feature(day):
    model = load_ensemble(day.inputs, [0])
    result_df = tuning.ablation_importance(
        day.vectors(model.manifest), model, 0, gate=1.75
    )
    assert rows_of(result_df) == [("u_total", 2, 0, 0.2), ("ui_view_hours", 2, 2, 0.4)]


def test_feature_stats_and_drift_count_user_once_per_candidate(day):
    stats = index_rows_by_key(
        monitoring.feature_column_stats(day.tables(), day.candidates()), "feature"
    )
    assert list(stats["u_total"].values()) == ["u_total", 4, 1, 0, 2, 6, 4]
    assert list(stats["ui_cart"].values()) == ["ui_cart", 5, 0, 4, 0, 2, 0.4]
    [drift] = rows_of(
        monitoring.feature_drift(
            day.vectors(["u_total"], 2), ["u_total"], date(2014, 12, 18), AS_OF
        )
    )
    assert drift[1:] == pytest.approx((0, 0.2, 3.2, 4, 0.4))


def test_longer_windows_increase_candidate_count_and_recall(day):
    result_df = evaluation.candidate_recall_by_window(
        day.activity, day.scope, AS_OF, day.purchases(), longest=6
    )
    assert rows_of(result_df, "window_days", "candidates", "recall_rate") == list(
        zip(range(1, 7), [2, 3, 4, 5, 5, 6], [0, 0, 0, 1, 1, 1])
    )


def test_precision_and_recall_count_unscored_purchases_as_false_negatives(spark):
    scores_df = create_df(
        spark, [(1, 1, 3.0), (1, 2, 2.0), (1, 3, 2.0), (1, 4, 1.0)], SCORES_SCHEMA
    )
    purchases_df = create_df(spark, [(1, 2), (9, 9)], PAIRS_SCHEMA)
    result_df = evaluation.evaluate_selections(
        {"all": scores_df, "none": scores_df.limit(0)}, purchases_df
    )
    assert rows_of(result_df) == [
        ("all", 4, 2, 1, 1 / 4, 1 / 2, 1 / 3),
        ("none", 0, 2, 0, None, 0, 0),
    ]
    curve_df = (
        evaluation.precision_recall_curve(scores_df, purchases_df)
        .filter("threshold IN (1, 2, 3)")
        .drop("grid_no")
    )
    assert rows_of(curve_df) == [
        (1, 3, 1, 1 / 3, 1 / 2, 2 / 5),
        (2, 1, 0, 0, 0, 0),
        (3, 0, 0, None, 0, 0),
    ]


def test_gate_loss_counts_rejected_high_scores_and_accepted_low_scores(spark):
    rows = [(3.0, 3.0, 1), (2.5, 2.0, 0), (2.0, 2.5, 1), (1.0, 2.5, 1), (1.0, 1.0, 0)]
    result_df = tuning.cascade_gate_loss(
        create_df(spark, rows, "prefilter_score DOUBLE, score DOUBLE, label INT"),
        {8: 2},
    )
    assert rows_of(result_df) == [(8, 2, 2, 2, 1, 1, 2)]


def test_purchase_outcomes_identify_stage_that_dropped_each_purchase(spark, day):
    purchases_df = create_df(
        spark, [(1, 101), (1, 102), (2, 201), (4, 101), (6, 101)], PAIRS_SCHEMA
    )
    scores = [
        (1, 101, 3.0, 3.0),
        (1, 102, 2.0, 3.0),
        (2, 201, 3.0, 2.5),
        (3, 201, 3.0, 3.0),
    ]
    scores_df = create_df(
        spark, scores, f"{PAIRS_SCHEMA}, prefilter_score DOUBLE, score DOUBLE"
    )
    actual = rows_of(
        evaluation.purchase_outcomes(
            purchases_df, day.activity, scores_df, gate=2, threshold=2.5
        )
    )
    expected = [
        "selected",
        "stopped_at_gate",
        "below_threshold",
        "not_a_candidate",
        "never_touched",
    ]
    assert [row[-1] for row in actual] == expected and actual[3][2] == datetime(
        2014, 12, 13, 23
    )


def test_funnel_requires_ordered_steps_and_computes_median_for_even_count(spark, day):
    journeys = [(0, 1, 1), (0, 1, 2), (0, 0, 6), (1, 5, 10), (0, 5, 4), (3, 2, 4)]
    steps = [
        (user, *step)
        for user, hours in enumerate(journeys)
        for step in zip((1, 3, 4), hours)
    ]
    rows = [
        make_event(user, 101, behavior, 10, f"2014-12-10 {hour:02}")
        for user, behavior, hour in steps
    ]
    assert rows_of(funnels.category_ordered_funnel(events(spark, rows), day.scope)) == [
        (10, 6, 5, 4, 4)
    ]


def test_cart_stays_open_until_purchase_in_same_hour_or_later(spark, day):
    steps = [
        (1, 3, 10),
        (1, 4, 10),
        (2, 4, 9),
        (2, 3, 10),
        (2, 1, 10),
        (2, 1, 11),
        (3, 3, 8),
        (3, 4, 9),
        (3, 3, 12),
    ]
    rows = [
        make_event(user, 102, behavior, 10, f"2014-12-18 {hour:02}")
        for user, behavior, hour in steps
    ]
    result_df = shortlists.open_carts(events(spark, rows), day.scope, AS_OF)
    assert rows_of(result_df, "user_id", "open_hours", "views_since") == [
        (2, 14, 1),
        (3, 12, 0),
    ]


def test_audience_is_limited_to_top_100_by_score_then_user_id(spark, day):
    rows = [(user, 102, 2 + (user + 1) // 2 / 100) for user in range(151)] + [
        (1, 999, 5.0)
    ]
    audience_df = shortlists.item_audiences(
        create_df(spark, rows, SCORES_SCHEMA), day.scope
    )
    actual = rows_of(audience_df, "place", "user_id", "audience_size")
    assert len(actual) == 100 and actual[:2] + actual[-1:] == [
        (1, 149, 150),
        (2, 150, 150),
        (100, 52, 150),
    ]


def test_geo_proximity_is_longest_common_prefix_with_latest_valid_geohash(spark):
    locations = [
        (1, 1, "zzzzzzz"),
        (1, 2, "abcdefg"),
        (1, 3, "ABCDEFG"),
        (2, 1, "q000000"),
        (3, 1, "abc"),
    ]
    events_df = events(
        spark,
        [
            make_event(user, 1, 1, 1, f"2014-12-10 0{hour}", geohash=geohash)
            for user, hour, geohash in locations
        ],
    )
    catalog_df = create_df(
        spark,
        [(1, "abcd000", 1), (1, "abcd000", 1), (1, "ab00000", 1), (2, None, 1)],
        "item_catalog",
    )
    result_df = places.candidate_geo_proximity(
        create_df(spark, [(1, 1), (1, 2), (2, 1), (3, 1)], PAIRS_SCHEMA),
        events_df,
        catalog_df,
    )
    expected = [
        ("abcdefg", 2, 4),
        ("abcdefg", 0, None),
        ("q000000", 2, 0),
        (None, 2, None),
    ]
    assert [row[2:] for row in rows_of(result_df)] == expected


def test_reports_log_quality_and_catalog_coverage(day):
    assert rows_of(
        audits.log_quality_report(day.log, AS_OF)
        .filter("shard < 2")
        .drop("with_geohash")
    ) == [
        *[
            (0, "after_cutoff", 2, 0, 2),
            (0, "bad_behavior", 2, 0, 1),
            (0, "bad_time", 4, 0, 1),
        ],
        *[(0, "missing_id", 3, 0, 1), (0, "ok", 3, 0, 2), (1, "ok", 3, 1, 1)],
    ]
    coverage_df = audits.catalog_scope_report(day.activity, day.scope).filter(
        "day(event_date) IN (14, 18)"
    )
    assert [row[1:] for row in rows_of(coverage_df)] == [
        (2, 1, 1, 0, 0),
        (1, 4, 2, 2, 3),
        (4, 1, 1, 1, 2),
    ]


def test_catalog_audit_reports_conflicts_between_listings_and_events(spark):
    catalog_df = create_df(
        spark, [(1, "a", 10), (1, "b", 11), (1, "c", 11), (2, None, 20)], "item_catalog"
    )
    log_df = create_df(
        spark,
        [
            make_event(1, 1, 1, category, "2014-12-10 10")
            for category in (10, 10, 20, 99)
        ],
        "behavior_log",
    )
    result_df = audits.catalog_conflict_audit(
        log_to_activity(log_df), CatalogScope(catalog_df)
    )
    assert rows_of(result_df) == [(1, 3, 2, 3, 3, 1, 2, 6), (2, 1, 1, 0, 0, 0, 0, 0)]


def test_prediction_audit_reports_missing_duplicate_and_invalid_scores(spark):
    rows = [
        (0, 1, 1, 3.0),
        (0, 1, 1, 3.0),
        (0, 1, 2, 6.0),
        (1, 1, 1, 3.0),
        (1, 1, 2, math.nan),
    ]
    result_df = audits.prediction_file_audit(
        create_df(spark, rows, "model_predictions"), range(3)
    )
    assert rows_of(result_df) == [
        (0, 3, 0, 1, 0, 4, 4 / 3),
        (1, 2, 1, 0, 1, 3, 0),
        (2, 0, 0, 0, 2, None, None),
    ]


def test_detects_high_volume_view_only_accounts_as_crawlers(spark, day):
    hours = ["17 22", "17 23", "18 00", "18 00", "18 02"]
    views = [(101, hour) for hour in hours[:-1]] + [(999, hours[-1])]
    rows = [
        make_event(user, item, 1, 10, f"2014-12-{hour}")
        for user in (1, 2)
        for item, hour in views
    ]
    rows += [make_event(2, 101, 2, 10, "2014-12-01 00")]
    rows += [
        make_event(user, 999, 1, 10, "2014-12-01 00") for user in [3] * 4 + [4] * 5
    ]
    result_df = audits.detect_crawler_accounts(
        events(spark, rows), day.scope, AS_OF, min_views=5
    )
    assert rows_of(result_df) == [(1, 5, 2, 4, 3, 1), (4, 5, 1, 1, 1, 0)]
