"""Test co-purchases, connected components, random walks and greedy model selection against brute-force results."""

import random
from collections import Counter
from itertools import combinations, pairwise

import numpy as np
import pytest

from cartcast.analysis.baskets import bought_together_items
from cartcast.analysis.graphs import connected_groups, item_walk_popularity
from cartcast.analysis.tuning import choose_prefilter_models
from cartcast.operators.events import log_to_activity
from cartcast.operators.scope import CatalogScope
from cartcast.queries import evaluation, prediction_day, shopping
from tests.compare import expected
from tests.shop import make_event, create_df, rows_of, write_inputs


def run_bought_together_items(spark, baskets, **options):
    log = [
        make_event(user, item, 4, 1, "2014-12-01 10")
        for user, items in enumerate(baskets)
        for item in items
    ]
    catalog = [(item, None, 1) for item in set().union(*baskets)]
    scope = CatalogScope(create_df(spark, catalog * 2, "item_catalog"))
    return rows_of(
        bought_together_items(
            log_to_activity(create_df(spark, log + log[:9], "behavior_log")),
            scope,
            **options,
        )
    )


def test_co_purchases_match_brute_force_pair_counts(spark):
    rng = random.Random(3)
    baskets = [
        set(rng.sample(range(-5, 60), size))
        for size in [40, 40, 25, *rng.choices(range(1, 6), k=60)]
    ]
    item_counts = Counter(item for basket in baskets for item in basket)
    pair_counts = Counter(
        pair for basket in baskets for pair in combinations(sorted(basket), 2)
    )
    assert run_bought_together_items(spark, baskets, slice_items=4) == sorted(
        (
            a,
            b,
            count,
            item_counts[a],
            item_counts[b],
            count * len(baskets) / (item_counts[a] * item_counts[b]),
        )
        for (a, b), count in pair_counts.items()
        if count >= 2
    )


def test_large_basket_is_counted_without_pair_explosion(spark):
    assert run_bought_together_items(spark, [set(range(50_000)), {7, 9}, {9}]) == [
        (7, 9, 2, 2, 3, 1.0)
    ]


def test_connected_components_handle_long_chains_and_hubs_across_partitions(
    spark, as_if_large
):
    nodes = random.Random(5).sample(range(-(2**40), 2**40), 600)
    chain = nodes[:400]
    star = nodes[400:598]
    pair = nodes[598:]
    edges = [
        *pairwise(chain),
        *((max(star), leaf) for leaf in star),
        tuple(pair),
        tuple(pair[::-1]),
    ]
    components = connected_groups(
        create_df(spark, edges, "item_a BIGINT, item_b BIGINT").repartition(8)
    )
    expected_rows = [
        (node, min(component), len(component))
        for component in (chain, star, pair)
        for node in component
    ]
    assert rows_of(components) == sorted(expected_rows)


def reference_random_walk(data_dir, steps):
    weights_sql = "SELECT user_id, item_id, sum(1 / (1 + age)) AS weight FROM stated WHERE age <= 10 GROUP BY ALL"
    edges = expected(data_dir, "item_history", weights_sql).to_pandas()
    adjacency = edges.pivot(index="item_id", columns="user_id", values="weight").fillna(
        0
    )
    item_to_user = adjacency.div(adjacency.sum(axis=1), axis=0).to_numpy()
    user_to_item = (adjacency / adjacency.sum()).to_numpy().T
    scores = np.full(len(adjacency), 1 / len(adjacency))
    for _ in range(steps):
        scores = 0.15 / len(adjacency) + 0.85 * scores @ item_to_user @ user_to_item
    return pytest.approx(dict(zip(adjacency.index, scores)), rel=1e-10)


def test_random_walk_matches_dense_power_iteration(spark, small_data):
    assert dict(
        rows_of(shopping.item_walk_popularity(spark, small_data))
    ) == reference_random_walk(small_data, 20)


def test_random_walk_matches_reference_with_hub_user_and_hub_item(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("cartcast.analysis.graphs.HUB_LINKS", 0)
    edges = [
        edge for node in range(20) for edge in ((0, node), (node, 0), (node, node // 2))
    ]
    log = [
        make_event(user, item, 1, 1, f"2014-12-{10 + (user + item) % 9} 10")
        for user, item in edges
    ]
    data_dir = write_inputs(
        tmp_path, behavior_log=log, item_catalog=[(item, None, 1) for item in range(20)]
    )
    day = prediction_day(spark, data_dir)
    assert dict(
        rows_of(item_walk_popularity(day.activity, day.scope, day.as_of, steps=3))
    ) == reference_random_walk(data_dir, 3)


def test_greedy_model_selection_matches_brute_force(spark, medium_data):
    complete_pairs_sql = "SELECT * FROM stated QUALIFY count(*) OVER (PARTITION BY user_id, item_id) = 50"
    predictions = expected(
        medium_data, "usable_predictions", complete_pairs_sql
    ).to_pandas()
    scores = predictions.pivot_table(
        index=["user_id", "item_id"], columns="model_no", values="score"
    ).dropna()
    expected_models, expected_errors = [], []
    for _ in range(5):
        candidate_blends = {
            model: scores[[*expected_models, model]].mean(axis=1)
            for model in scores
            if model not in expected_models
        }
        mse, model = min(
            (((blend - scores.mean(axis=1)) ** 2).mean(), model)
            for model, blend in candidate_blends.items()
        )
        expected_models.append(model)
        expected_errors.append(mse)
    steps, models, errors = zip(
        *rows_of(evaluation.choose_prefilter_models(spark, medium_data))
    )
    assert (steps, list(models), errors) == (
        (1, 2, 3, 4, 5),
        expected_models,
        pytest.approx(expected_errors, rel=1e-10),
    )


def test_model_selection_breaks_ties_by_lowest_model_number_and_ignores_incomplete_pairs(
    spark,
):
    complete_rows = [
        (model, 1, 1, score) for model, score in enumerate([3.0, 1.0, 3.0, 1.0])
    ]
    incomplete_rows_with_duplicate = [(model, 1, 2, 9.0) for model in (0, 0, 1, 2)]
    predictions = create_df(
        spark, complete_rows + incomplete_rows_with_duplicate, "model_predictions"
    )
    assert rows_of(choose_prefilter_models(predictions, 2, range(4))) == [
        (1, 0, 1.0),
        (2, 1, 0.0),
    ]
    assert (
        rows_of(choose_prefilter_models(predictions.where("item_id = 2"), 2, range(4)))
        == []
    )
