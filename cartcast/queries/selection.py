"""Scoring and selection queries: cascade and single-model runs, individual cascade stages and ranked lists."""

from datetime import date, timedelta
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession

from cartcast.analysis import audits, explanations, shortlists, sketches
from cartcast.functions.time import midnight
from cartcast.operators import scoring, selection
from cartcast.operators.blending import blend
from cartcast.operators.scope import CatalogScope
from cartcast.plans import erasure, nightly, nights
from cartcast.plans.feature_store import FeatureStore, LogSource
from cartcast.plans.maintenance import StoredShop
from cartcast.plans.nightly import Cascade, CascadeStages, SingleModel
from cartcast.queries import PREDICTION_DAY, prediction_day
from cartcast.sources.inputs import Inputs
from cartcast.sources.models import Ensemble, load_ensemble
from cartcast.sources.store import materialize, create_scratch_folder
from cartcast.sources.text import read_pairs


def select_pairs_cascade(
    spark: SparkSession, data_dir: str, as_of: date = PREDICTION_DAY
) -> DataFrame:
    """Run the nightly pipeline: build features from the log, score in two stages and select about 38,000 pairs."""
    work_folder = create_scratch_folder(spark)
    return nights.select_pairs(
        Inputs(spark, data_dir), work_folder, [work_folder.path("result")], as_of
    )


def _initialize_shop(inputs: Inputs) -> tuple[StoredShop, Ensemble]:
    shop = StoredShop(create_scratch_folder(inputs.spark))
    ensemble = load_ensemble(inputs, Cascade.models)
    shop.take_in(inputs)
    return shop, ensemble


def _results(shop: StoredShop, run_date: date) -> list[str]:
    return [shop.folder.path(f"results/{run_date}")]


def _log_lines_closed_by(inputs: Inputs, cutoff_date: date) -> DataFrame:
    return inputs.table("log_lines").filter(f"closed_at <= {midnight(cutoff_date)}")


def advance_nightly_run(
    spark: SparkSession, data_dir: str, as_of: date = PREDICTION_DAY + timedelta(2)
) -> DataFrame:
    """Run the nightly pipeline incrementally from stored tables for two consecutive dates.

    Each run ingests the log files closed by its cutoff. The second also applies the catalog update.
    """
    inputs = Inputs(spark, data_dir)
    shop, ensemble = _initialize_shop(inputs)

    def run_for_date(run_date: date, catalog_update: DataFrame | None) -> DataFrame:
        deliveries = {
            "log_lines": _log_lines_closed_by(inputs, run_date),
            "catalog_lines": catalog_update,
        }
        selected = nights.run_night(
            shop, ensemble, _results(shop, run_date), run_date, **deliveries
        )
        return selected.selectExpr(f"DATE '{run_date}' AS as_of", "*")

    return run_for_date(as_of, None).union(
        run_for_date(as_of + timedelta(1), inputs.table("catalog_lines"))
    )


def rescore_past_night(
    spark: SparkSession, data_dir: str, as_of: date = PREDICTION_DAY
) -> DataFrame:
    """Rescore a nightly run three days later and report how its selection changes.

    Rescoring uses the second half of the ensemble, a lower prefilter threshold and a budget equal to the original
    selection's size. Log deliveries and catalog updates ingested since the original run do not affect the result.
    """
    inputs = Inputs(spark, data_dir)
    later_date = as_of + timedelta(3)
    shop, ensemble = _initialize_shop(inputs)
    original_selection = nights.run_night(shop, ensemble, _results(shop, as_of), as_of)
    deliveries = {
        "log_lines": _log_lines_closed_by(inputs, later_date),
        "catalog_lines": inputs.table("catalog_lines"),
    }
    nights.run_night(
        shop, ensemble, _results(shop, later_date), later_date, **deliveries
    )
    cascade = Cascade(
        prefilter=range(25, 30),
        models=range(25, 50),
        gate=1.5,
        budget=original_selection.count(),
    )
    return nights.rescore_night(shop, ensemble, _results(shop, as_of), as_of, cascade)


def events_missed_by_night(
    spark: SparkSession, data_dir: str, as_of: date = PREDICTION_DAY
) -> DataFrame:
    """Return the pairs whose pre-cutoff events arrived after the run was published, and whether each was selected."""
    inputs = Inputs(spark, data_dir)
    shop, ensemble = _initialize_shop(inputs)
    nights.run_night(shop, ensemble, _results(shop, as_of), as_of)
    shop.rollup.add_deliveries(inputs.table("log_lines"))
    return nights.find_late_event_changes(nights.Night(shop, as_of))


def erase_accounts(
    spark: SparkSession, data_dir: str, as_of: date = PREDICTION_DAY
) -> DataFrame:
    """Erase crawler accounts from a completed nightly run.

    Returns the corrected features, score and selection status of each remaining candidate.
    """
    day = prediction_day(spark, data_dir, as_of)
    report_features = ["i_total", "i_d10_total", "c_total", "c_d10_total"]
    shop, ensemble = _initialize_shop(day.inputs)
    shop.features(as_of).build([*ensemble.manifest, *report_features])
    nights.run_night(shop, ensemble, _results(shop, as_of), as_of)
    erasure.erase_accounts(
        shop,
        audits.detect_crawler_accounts(day.events, day.scope, as_of),
        _results(shop, as_of),
    )
    return erasure.candidate_report(nights.Night(shop, as_of), report_features)


def explain_selected_pairs(
    spark: SparkSession, data_dir: str, as_of: date = PREDICTION_DAY
) -> DataFrame:
    """Decompose the score of each pair the cascade selects into a baseline and per-feature contributions."""
    day = prediction_day(spark, data_dir, as_of)
    ensemble = load_ensemble(day.inputs, Cascade.models)
    vectors = materialize(day.vectors(ensemble.manifest))
    scores = materialize(nightly.cascade_scores(vectors, ensemble))
    return explanations.explain_scores(
        selection.select_by_budget(scores, Cascade.budget), vectors, ensemble
    )


def select_pairs_single_model(
    spark: SparkSession, data_dir: str, as_of: date = PREDICTION_DAY
) -> DataFrame:
    """Run the single-model pipeline: score the saved feature tables and select about 33,000 pairs."""
    inputs = Inputs(spark, data_dir)
    work_folder = create_scratch_folder(spark)
    model = load_ensemble(inputs, [SingleModel.model])
    features = FeatureStore(work_folder, as_of, LogSource(inputs))
    return nightly.select_with_one_model(features, model, [work_folder.path("result")])


def cascade_prefilter(
    spark: SparkSession, data_dir: str, as_of: date = PREDICTION_DAY
) -> DataFrame:
    """Run the first scoring stage: keep the candidates whose mean score over five models passes the threshold."""
    inputs = Inputs(spark, data_dir)
    features = FeatureStore(create_scratch_folder(spark), as_of, LogSource(inputs))
    return CascadeStages(
        features, load_ensemble(inputs, Cascade.prefilter)
    ).prefilter_scores()


def score_survivors_per_model(
    spark: SparkSession, data_dir: str, as_of: date = PREDICTION_DAY
) -> DataFrame:
    """Run the second scoring stage: score the candidates that passed the prefilter with each of the 50 models."""
    inputs = Inputs(spark, data_dir)
    features = FeatureStore(create_scratch_folder(spark), as_of, LogSource(inputs))
    return CascadeStages(features, load_ensemble(inputs, Cascade.models)).predictions()


def blend_and_select(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the final stage on delivered prediction files: blend the scores, select by budget and write the result."""
    return nightly.blend_and_select(
        Inputs(spark, data_dir).predictions,
        [create_scratch_folder(spark).path("result")],
    )


def write_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the final stage's result file and read it back as a downstream consumer would."""
    destination = create_scratch_folder(spark).path("result")
    nightly.blend_and_select(Inputs(spark, data_dir).predictions, [destination])
    return read_pairs(spark, destination)


def ensemble_scores(
    spark: SparkSession, data_dir: str, as_of: date = PREDICTION_DAY
) -> DataFrame:
    """Score every candidate with all 50 models, without prefiltering, and report the spread across models."""
    day = prediction_day(spark, data_dir, as_of)
    ensemble = load_ensemble(day.inputs, Cascade.models)
    return scoring.ensemble_spread(
        day.vectors(ensemble.manifest), ensemble, Cascade.prefilter
    )


def threshold_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the pairs with a blended score above each threshold, and report the count's distance from the budget."""
    return selection.threshold_curve(
        blend(Inputs(spark, data_dir).predictions), Cascade.budget
    )


def select_by_budget_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select about 20% of all blended pairs, so that the budget scales with the data."""
    return selection.select_by_budget(
        materialize(blend(Inputs(spark, data_dir).predictions)), Fraction(1, 5)
    )


def approx_budget_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate score cutoffs for given fractions of all blended pairs, without using the threshold grid."""
    return sketches.budget_cutoffs(blend(Inputs(spark, data_dir).predictions))


def top_items_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three items per user by blended score."""
    return shortlists.top_items_per_user(blend(Inputs(spark, data_dir).predictions))


def item_audiences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 most likely buyers per catalog item by blended score."""
    inputs = Inputs(spark, data_dir)
    return shortlists.item_audiences(
        blend(inputs.predictions), CatalogScope(inputs.catalog)
    )
