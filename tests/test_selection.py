"""Test prediction blending and budget-based threshold selection."""

import bisect
import math
from fractions import Fraction

import pytest

from cartcast.operators.blending import blend, union_predictions
from cartcast.operators.selection import (
    ThresholdGrid,
    EmptySelectionError,
    find_best_threshold,
    threshold_curve,
)
from cartcast.plans.nightly import Cascade, blend_and_select
from cartcast.sources.text import write_pairs
from tests.shop import create_df, read_result_pairs, rows_of


def create_scores_df(spark, scores):
    rows = [(1, item, score) for item, score in enumerate(scores)]
    return create_df(spark, rows, "user_id BIGINT, item_id BIGINT, score DOUBLE")


@pytest.mark.parametrize(
    ("budget", "threshold", "selected"),
    [(3, 1.5, 3), (2, 1.5, 3), (10, 1.0, 4), (0, 2.5, 0), (Fraction(1, 4), 2.0, 1)],
)
def test_selects_lowest_threshold_closest_to_budget_without_splitting_ties(
    spark, budget, threshold, selected
):
    assert find_best_threshold(
        create_scores_df(spark, [2.5, 2.0, 2.0, 1.5, 0.9]), budget
    ) == (threshold, selected)


@pytest.mark.parametrize("grid", [ThresholdGrid(), ThresholdGrid(0, 1000, 100)])
def test_threshold_curve_handles_boundary_scores(spark, grid):
    thresholds = [
        numerator / grid.denominator for numerator in range(grid.first, grid.stop)
    ]
    adjacent_floats = [
        math.nextafter(value, direction)
        for value in thresholds
        for direction in (-math.inf, math.inf)
    ]
    scores = sorted([*thresholds, *adjacent_floats, -1e300, 1e300])
    curve = rows_of(
        threshold_curve(create_scores_df(spark, [*scores, None, math.nan]), 100, grid),
        "threshold",
        "selected",
    )
    assert curve == [
        (value, len(scores) - bisect.bisect_right(scores, value))
        for value in thresholds
    ]


def test_blend_treats_missing_predictions_as_zero_and_counts_duplicates_twice(spark):
    valid_rows = [(0, 1, 1, 2.0), (0, 1, 1, 2.0), (1, 1, 1, 1.0), (0, 1, 2, 3.0)]
    invalid_rows = [
        (1, 1, 2, math.nan),
        (1, 1, 2, math.inf),
        (1, 1, 2, None),
        (1, None, 2, 1.0),
        (2, 1, 2, 1.0),
    ]
    assert rows_of(
        blend(
            create_df(spark, valid_rows + invalid_rows, "model_predictions"), range(2)
        )
    ) == [(1, 1, 2.5), (1, 2, 1.5)]


def test_overwrites_previous_result_and_preserves_unrelated_files(spark, tmp_path):
    destinations = [tmp_path / "first", tmp_path / "second"]
    destinations[0].mkdir()
    (destinations[0] / "notes.txt").write_text("not ours")
    predictions_by_model = {
        0: create_scores_df(spark, [4.0, 2.0, 1.0]),
        1: create_scores_df(spark, [2.0, 2.0, 1.0]),
    }
    blend_and_select(
        predictions_by_model, destinations, Cascade(models=range(2), budget=2)
    )
    assert read_result_pairs(destinations[0]) == ["1\t0", "1\t1"]
    blend_and_select(
        union_predictions(predictions_by_model),
        destinations,
        Cascade(models=range(2), budget=1),
    )
    assert (
        read_result_pairs(destinations[0])
        == read_result_pairs(destinations[1])
        == ["1\t0"]
    )
    assert (destinations[0] / "notes.txt").read_text() == "not ours"


def test_failed_write_preserves_previous_result(spark, tmp_path):
    write_pairs(create_scores_df(spark, [1.0]), [tmp_path])
    failing_df = spark.range(2).selectExpr(
        "id AS user_id", "if(id = 0, id, raise_error('task lost')) AS item_id"
    )
    with pytest.raises(Exception, match="task lost"):
        write_pairs(failing_df, [tmp_path])
    assert read_result_pairs(tmp_path) == ["1\t0"]


def test_writes_nothing_when_models_are_missing_or_selection_is_empty(spark, tmp_path):
    with pytest.raises(ValueError, match=r"models \[1\]"):
        blend_and_select(
            {0: create_scores_df(spark, [9.0])}, [tmp_path], Cascade(models=range(2))
        )
    with pytest.raises(EmptySelectionError):
        blend_and_select(
            {0: create_scores_df(spark, [1.0])}, [tmp_path], Cascade(models=range(1))
        )
    assert not list(tmp_path.iterdir())
