"""Purchase-intent jobs on Spark. Folders can be on any file system accessible to the cluster."""

import argparse
import inspect
import json
from collections.abc import Callable, Sequence
from dataclasses import fields, replace
from datetime import date
from fractions import Fraction
from pathlib import Path
from typing import Any, TypeVar

from pyspark.sql import DataFrame, SparkSession

from cartcast.learning import importing, training
from cartcast.operators.features import FeatureSettings
from cartcast.operators.labels import SHUFFLE_SEED
from cartcast.operators.scope import CatalogScope
from cartcast.operators.selection import Budget
from cartcast.plans import backfill as backfills
from cartcast.plans import erasure, maintenance, nights, reconciliation
from cartcast.plans import nightly as runs
from cartcast.plans.day import PredictionDay
from cartcast.plans.feature_store import FeatureSource, FeatureStore, LogSource
from cartcast.plans.ingest import CatalogDeliveries, EventStore
from cartcast.plans.shards import ShardRollups, ShardSource
from cartcast.queries import all_queries
from cartcast.session import build_session
from cartcast.sources.inputs import Inputs
from cartcast.sources.models import (
    Ensemble,
    load_ensemble,
    load_gate,
    load_manifest,
    save_ensemble,
)
from cartcast.sources.store import TableFolder, scratch_scope
from cartcast.streaming import blending, conversions, counts, deliveries, sessions
from cartcast.streaming.job import StreamJob

Settings = TypeVar("Settings")


def _budget(text: str) -> Budget:
    return Fraction(text) if "/" in text else int(text)


OPTIONS = {
    "input": {"help": "folder with the log, the catalogue and deliveries"},
    "models": {
        "help": "folder with the manifest and the models; by default the input folder"
    },
    "work": {
        "help": "folder with the stored rollup and catalogue, and each day's features and stages"
    },
    "features": {"help": "folder with the candidates and feature tables"},
    "shards": {"help": "folder with the shards' partial rollups"},
    "output": {"help": "folder for the job's tables"},
    "export": {"help": "folder with a training export"},
    "result": {"nargs": "+", "help": "folders that each get the result as pairs.tsv"},
    "predictions": {
        "nargs": "+",
        "help": "one table with a model_no column, or one table per model, in order",
    },
    "day": {"type": date.fromisoformat, "help": "the day to predict, as YYYY-MM-DD"},
    "first": {"type": date.fromisoformat, "help": "the first day"},
    "last": {"type": date.fromisoformat, "help": "the last day"},
    "budget": {
        "type": _budget,
        "help": "how many pairs to select, or a share such as 1/5",
    },
    "gate": {"type": float, "help": "the score that a candidate must exceed to go on"},
    "model": {"type": int, "help": "the number of one model"},
    "shard": {"type": int, "help": "the number of one shard"},
    "shard-count": {
        "type": int,
        "default": 0,
        "help": "fail unless shards 0 up to this number are all loaded",
    },
    "deliveries": {"help": "folder with the night's log_lines, catalog_lines or both"},
    "archived": {
        "nargs": "+",
        "default": (),
        "help": "patterns for merged log files that are gone but still count",
    },
    "replaces": {
        "nargs": "*",
        "default": ["*"],
        "help": "patterns for the merged files to withdraw; all by default",
    },
    "reopen": {
        "action": "store_true",
        "help": "run a closed night on the present data, not on what it had",
    },
    "edition": {
        "type": int,
        "help": "the number of one of the night's selections, as history lists them",
    },
    "accounts": {"help": "a Parquet table with a user_id column"},
    "prefilter": {
        "nargs": "+",
        "type": int,
        "help": "the numbers of the gating models; by default as recorded",
    },
    "ensemble": {
        "nargs": "+",
        "type": int,
        "help": "the numbers of the scoring models; by default as recorded",
    },
    "candidate-days": {
        "type": int,
        "help": "the window of candidates and ranks; 5 by default",
    },
    "decay-days": {
        "type": int,
        "help": "the window of decayed features; 10 by default",
    },
    "decay-coefficient": {
        "type": float,
        "help": "k in their weight 1 / (1 + k * age); 1 by default",
    },
    "rank-coefficient": {
        "type": float,
        "help": "k in the weight behind the ranks; 2 by default",
    },
    "seed": {
        "type": int,
        "default": SHUFFLE_SEED,
        "help": "the seed of shuffling and sampling",
    },
    "redo": {"action": "store_true", "help": "also rebuild finished days"},
    "every": {
        "help": "keep running, with a batch at this interval, such as '1 minute'"
    },
    "files-per-batch": {
        "type": int,
        "help": "work a backlog off in batches of at most this many files",
    },
    "retire": {
        "action": "store_true",
        "help": "remove the versions that this run writes once they are superseded",
    },
    "name": {"help": "which one to run"},
    "json": {
        "nargs": "+",
        "type": Path,
        "help": "local XGBoost JSON files, in model order",
    },
    "manifest": {
        "type": Path,
        "help": "a local file with one feature name per line, in input order",
    },
}

WINDOW_OPTIONS = "candidate-days decay-days decay-coefficient rank-coefficient"


class Run:
    """Parsed command-line options and the inputs, stores and settings built from them."""

    def __init__(self, spark: SparkSession, options: argparse.Namespace):
        self.spark = spark
        self.options = options

    def required(self, option: str) -> Any:
        value = getattr(self.options, option, None)
        if value is None:
            raise SystemExit(f"--{option} is required here")
        return value

    def choose(self, choices: dict[str, Callable]) -> Callable:
        if self.options.name not in choices:
            raise SystemExit(f"--name must be one of: {', '.join(sorted(choices))}")
        return choices[self.options.name]

    @property
    def inputs(self) -> Inputs:
        return Inputs(self.spark, self.required("input"))

    @property
    def feature_settings(self) -> FeatureSettings:
        return self.settings(
            FeatureSettings(), *(field.name for field in fields(FeatureSettings))
        )

    @property
    def day(self) -> PredictionDay:
        return PredictionDay(self.inputs, self.required("day"), self.feature_settings)

    @property
    def model_tables(self) -> Inputs:
        return (
            Inputs(self.spark, self.options.models)
            if self.options.models
            else self.inputs
        )

    def folder(self, option: str) -> TableFolder:
        return TableFolder(self.spark, self.required(option))

    def ensemble(self, model_numbers: Sequence[int]) -> Ensemble:
        return load_ensemble(self.model_tables, model_numbers)

    def settings(self, defaults: Settings, *names: str) -> Settings:
        overrides = {name: getattr(self.options, name, None) for name in names}
        return replace(
            defaults,
            **{name: value for name, value in overrides.items() if value is not None},
        )

    def cascade(self, *names: str) -> runs.Cascade:
        """Resolve cascade settings in order of precedence: command line, gate saved with the models, defaults."""
        gate = load_gate(TableFolder(self.spark, self.model_tables.folder))
        return self.settings(
            runs.Cascade() if gate is None else runs.Cascade(gate=gate), *names
        )

    def feature_store(self, source: FeatureSource | None = None) -> FeatureStore:
        source = source or (LogSource(self.inputs) if self.options.input else None)
        return FeatureStore(
            self.folder("features"), self.options.day, source, self.feature_settings
        )

    def shop(self) -> maintenance.StoredShop:
        """Return the stored tables after ingesting new data from the input folder, if one is given."""
        shop = maintenance.StoredShop(self.folder("work"))
        if self.options.input:
            shop.take_in(self.inputs, self.options.archived)
        return shop

    def night(self) -> nights.Night:
        return nights.Night(
            maintenance.StoredShop(self.folder("work")), self.required("day")
        )

    def report_changes(self, changes: DataFrame) -> None:
        """Show selection change counts by outcome, and write the pairs if an output folder is given."""
        if self.options.output:
            self.folder("output").write("changes", changes)
        changes.groupBy("outcome").count().orderBy("outcome").show()

    def delivered(self, name: str) -> DataFrame | None:
        folder = (
            Inputs(self.spark, self.options.deliveries)
            if self.options.deliveries
            else None
        )
        return folder.table(name) if folder and folder.has(name) else None


Job = Callable[[Run], None]
COMMANDS: dict[str, tuple[Job, list[str], list[str]]] = {}


def command(required: str, optional: str = "") -> Callable[[Job], Job]:
    def register(job: Job) -> Job:
        COMMANDS[job.__name__.replace("_", "-")] = (
            job,
            required.split(),
            optional.split(),
        )
        return job

    return register


@command(
    "work result day",
    f"input archived deliveries models budget gate reopen {WINDOW_OPTIONS}",
)
def nightly(run: Run) -> None:
    """Run the nightly pipeline: ingest new log files and deliveries, then write the result files. Rerun to resume."""
    options = run.options
    cascade = run.cascade("budget", "gate")
    settings = run.feature_settings
    models = run.ensemble(cascade.models)
    lines = map(run.delivered, ("log_lines", "catalog_lines"))
    nights.run_night(
        run.shop(),
        models,
        options.result,
        options.day,
        cascade,
        settings,
        *lines,
        options.reopen,
    )


@command("work result day", "models prefilter ensemble budget gate output")
def rescore(run: Run) -> None:
    """Rescore a published nightly run on its original data. Omitted options default to the run's recorded settings."""
    options = run.options
    shop = maintenance.StoredShop(run.folder("work"))
    recorded = nights.Night(shop, options.day).stages()
    saved_gate = load_gate(run.folder("models")) if options.models else None
    gate = recorded.cascade.gate if saved_gate is None else saved_gate
    cascade = replace(
        recorded.cascade, gate=gate, models=options.ensemble or recorded.cascade.models
    )
    cascade = run.settings(cascade, "prefilter", "budget", "gate")
    models = run.ensemble(cascade.all_models) if options.models else recorded.ensemble
    run.report_changes(
        nights.rescore_night(shop, models, options.result, options.day, cascade)
    )


@command("work result day edition", "output")
def restore(run: Run) -> None:
    """Roll back a rescored or reopened nightly run by republishing an earlier edition."""
    options = run.options
    shop = maintenance.StoredShop(run.folder("work"))
    run.report_changes(
        nights.restore_night(shop, options.result, options.day, options.edition)
    )


@command("work day", "output")
def missed(run: Run) -> None:
    """Summarize late-arriving and retracted events for a published nightly run, and optionally save them by pair."""
    pairs = nights.find_late_event_changes(run.night())
    if run.options.output:
        pairs = run.folder("output").save("missed", pairs)
    group_columns = ["was_selected", "is_recent"]
    pairs.groupBy(*group_columns).agg(
        {"*": "count", "gained": "sum", "lost": "sum"}
    ).orderBy(*group_columns).show()


@command("work")
def verify(run: Run) -> None:
    """Reconcile the rollup with its ledger and the totals with the rollup. Fail on any mismatch."""
    report = reconciliation.reconcile(maintenance.StoredShop(run.folder("work")))
    # Small enough to collect: one row per date or behaviour for each of seven tables.
    if (
        mismatches := report.filter(report.verdict != reconciliation.EQUAL)
        .orderBy(*report.columns)
        .collect()
    ):
        lines = (json.dumps(row.asDict(), default=str) for row in mismatches)
        raise SystemExit("\n".join(["the stored tables disagree:", *lines]))
    print("the stored tables agree")


@command("work", "day")
def history(run: Run) -> None:
    """Print the date and JSON record of each published nightly run, or with --day, each edition of that run."""
    if run.options.day:
        for edition_no, record in run.night().editions().items():
            print(edition_no, record.to_json())
        return
    shop = maintenance.StoredShop(run.folder("work"))
    for night in filter(
        nights.Night.is_published, (nights.Night(shop, day) for day in shop.days())
    ):
        print(night.as_of, night.record().to_json())


@command("input work", "replaces")
def replace_log(run: Run) -> None:
    """Replace merged log files with a corrected or re-sharded export. Delivered events are preserved."""
    maintenance.StoredShop(run.folder("work")).rollup.replace_log(
        run.inputs, run.options.replaces
    )


@command("work accounts", "result")
def erase(run: Run) -> None:
    """Erase accounts, correct all published nightly runs, and print old folders that may still contain erased rows."""
    shop = maintenance.StoredShop(run.folder("work"))
    accounts = run.spark.read.parquet(run.options.accounts)
    print(*erasure.erase_accounts(shop, accounts, run.options.result or ()), sep="\n")


@command("features result day", f"input models model budget gate {WINDOW_OPTIONS}")
def single_model(run: Run) -> None:
    """Score saved features with one model and write the result files."""
    settings = run.settings(runs.SingleModel(), "model", "budget", "gate")
    runs.select_with_one_model(
        run.feature_store(),
        run.ensemble([settings.model]),
        run.options.result,
        settings,
    )


@command("input shards day", "shard")
def load_shards(run: Run) -> None:
    """Aggregate one or all log shards into partial rollups and candidate keys."""
    ShardRollups(run.folder("shards")).load(
        run.inputs, run.options.day, run.options.shard
    )


@command("work features day", f"input archived {WINDOW_OPTIONS}")
def features(run: Run) -> None:
    """Build and save the candidates and all features."""
    run.feature_store(maintenance.ShopSource(run.shop())).build()


@command("input shards features day", f"shard-count {WINDOW_OPTIONS}")
def merge_shards(run: Run) -> None:
    """Build and save the candidates and all features from loaded shards. Only the catalogue is read from the input."""
    source = ShardSource(
        ShardRollups(run.folder("shards")), run.inputs, range(run.options.shard_count)
    )
    run.feature_store(source).build()


@command("features day", f"input models gate {WINDOW_OPTIONS}")
def prefilter(run: Run) -> None:
    """Run the first scoring stage: save the candidates that score above the gate threshold."""
    cascade = run.cascade("gate")
    runs.CascadeStages(
        run.feature_store(), run.ensemble(cascade.prefilter), cascade
    ).survivors()


@command("features day", f"input models model gate {WINDOW_OPTIONS}")
def score(run: Run) -> None:
    """Run the second scoring stage: save all models' predictions for prefiltered candidates, or replace one model's."""
    cascade = run.cascade("gate")
    stages = runs.CascadeStages(
        run.feature_store(), run.ensemble(cascade.models), cascade
    )
    if run.options.model is None:
        stages.predictions()
    else:
        stages.rescore(run.options.model)


@command("predictions result", "budget")
def blend(run: Run) -> None:
    """Run the final stage: blend predictions, select pairs within the budget and write the result files."""
    tables = [
        runs.read_predictions(run.spark, path) for path in run.options.predictions
    ]
    predictions = tables[0] if len(tables) == 1 else dict(enumerate(tables))
    runs.blend_and_select(
        predictions, run.options.result, run.settings(runs.Cascade(), "budget")
    )


@command("input output")
def ingest_log(run: Run) -> None:
    """Load delivered log files into an event table and a quarantine table."""
    EventStore(run.folder("output")).load(run.inputs.table("log_lines"))


@command("input output")
def ingest_catalog(run: Run) -> None:
    """Load delivered catalogue files into a listings table and a quarantine table."""
    CatalogDeliveries(run.folder("output")).load(run.inputs.table("catalog_lines"))


@command("input work", "archived")
def merge_deliveries(run: Run) -> None:
    """Merge delivered log files into the stored daily rollup."""
    run.shop().rollup.add_deliveries(run.inputs.table("log_lines"))


@command("input work", "archived")
def update_catalog(run: Run) -> None:
    """Apply a delivered update to the stored catalogue."""
    run.shop().catalog.update(run.inputs.table("catalog_lines"))


@command("work day", f"input archived {WINDOW_OPTIONS}")
def advance_totals(run: Run) -> None:
    """Add the days preceding this day's feature windows to the running totals, ahead of the nightly run."""
    run.shop().advance_totals(run.options.day, run.feature_settings)


@command("input output day")
def roll_candidates(run: Run) -> None:
    """Incrementally update the stored candidates from the previous day to this day."""
    maintenance.roll_candidates(run.inputs, run.folder("output"), run.options.day)


@command("input work day", "archived")
def restate_items(run: Run) -> None:
    """Correct the stored item features for late-arriving log lines."""
    maintenance.restate_items(
        run.shop(), run.inputs.table("log_lines"), run.options.day
    )


@command("input output first last", "redo")
def backfill(run: Run) -> None:
    """Backfill the candidates and pair features for a date range."""
    options = run.options
    backfills.backfill_pair_features(
        run.inputs, run.folder("output"), options.first, options.last, options.redo
    )


@command("input export day", f"models seed {WINDOW_OPTIONS}")
def export_training(run: Run) -> None:
    """Export a past day's labelled feature matrix in shuffled order."""
    backfills.export_training_matrix(
        run.day, load_manifest(run.model_tables), run.folder("export"), run.options.seed
    )


@command("export output", "seed")
def train(run: Run) -> None:
    """Train the cascade's 50 models on an export and save them with their manifest and gate threshold."""
    labelled, manifest = backfills.load_training_matrix(run.folder("export"))
    ensemble, gate = training.train_ensemble(labelled, manifest, seed=run.options.seed)
    save_ensemble(run.folder("output"), ensemble, gate)


@command("json output", "manifest")
def import_models(run: Run) -> None:
    """Import XGBoost JSON models into the model tables."""
    manifest = (
        run.options.manifest.read_text().split() if run.options.manifest else None
    )
    json_models = [json.loads(path.read_text()) for path in run.options.json]
    save_ensemble(
        run.folder("output"), importing.import_xgboost_ensemble(json_models, manifest)
    )


@command("name input output", "day models model every files-per-batch retire")
def stream(run: Run) -> None:
    """Run a streaming job until all available data is processed, or indefinitely. Rerun to resume."""
    inputs, folder = run.inputs, run.folder("output")

    def read_stream(name: str = "behavior_log") -> DataFrame:
        return inputs.stream(name, run.options.files_per_batch)

    def build_scope() -> CatalogScope:
        return CatalogScope(inputs.catalog)

    def build_rescore_job() -> StreamJob:
        model = run.ensemble([run.settings(runs.SingleModel(), "model").model])
        return deliveries.rescore_candidates(
            inputs, read_stream("log_lines"), model, run.day.as_of, folder
        )

    jobs = {
        "ingest": lambda: deliveries.ingest_deliveries(
            read_stream("log_lines"), folder
        ),
        "item-counts": lambda: counts.item_daily_counts(
            read_stream(), build_scope(), folder
        ),
        "category-counts": lambda: counts.category_sliding_counts(
            read_stream(), build_scope(), folder
        ),
        "candidates": lambda: counts.candidate_state(
            read_stream(), build_scope(), run.day.as_of, folder
        ),
        "conversions": lambda: conversions.cart_conversions(read_stream(), folder),
        "sessions": lambda: sessions.user_sessions(read_stream(), folder),
        "blend": lambda: blending.blend_predictions(
            read_stream("model_predictions"), folder
        ),
        "rescore": build_rescore_job,
    }
    run.choose(jobs)().start(run.options.every, run.options.retire).awaitTermination()


@command("name input", "day output")
def query(run: Run) -> None:
    """Run a predefined query and show its first rows, or save the result as a table."""
    query_fn = run.choose(all_queries())
    provided = {"as_of": run.options.day, "output": run.options.output}
    params = inspect.signature(query_fn).parameters
    kwargs = {
        name: value for name, value in provided.items() if value and name in params
    }
    result = query_fn(run.spark, run.options.input, **kwargs)
    if run.options.output:
        run.folder("output").write(run.options.name, result)
    else:
        result.show()


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser("cartcast", description=__doc__)
    parser.add_argument(
        "--master", help="a Spark master URL, unless spark-submit gives one"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (job, required, optional) in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__, allow_abbrev=False
        )
        subparser.set_defaults(job=job)
        for option in required + optional:
            subparser.add_argument(
                f"--{option}", required=option in required, **OPTIONS[option]
            )
    return parser


@scratch_scope()
def main(
    arguments: Sequence[str] | None = None, spark: SparkSession | None = None
) -> None:
    options = build_parser().parse_args(arguments)
    options.job(Run(spark or build_session(options.master), options))
