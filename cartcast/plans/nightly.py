"""The selection runs: the stages of the cascade, and the single-model run."""

import posixpath
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from cartcast.concurrency import run_concurrently
from cartcast.operators.blending import (
    ENSEMBLE_MODELS,
    blend,
    require_models,
    union_predictions,
)
from cartcast.operators.events import ID_COLUMNS, PAIR_KEY
from cartcast.operators.scoring import (
    unpivot_model_scores,
    cascade_prefilter,
    ensemble_mean,
    model_predictions,
    filter_by_score,
    score_models,
)
from cartcast.operators.selection import (
    Budget,
    ThresholdGrid,
    EmptySelectionError,
    find_best_threshold,
)
from cartcast.plans.feature_store import FeatureStore
from cartcast.sources.inputs import SCHEMAS
from cartcast.sources.layout import rebalance_by
from cartcast.sources.models import Ensemble
from cartcast.sources.store import (
    HIGH_COMPRESSION_CODEC,
    REWRITE_PREFIX,
    TableFolder,
    materialize,
)
from cartcast.sources.text import write_pairs

SURVIVORS = "survivors"
SCORES = "scores"
PREDICTIONS = "predictions"


@dataclass(frozen=True)
class Cascade:
    """Configuration for cascade scoring.

    A few models prefilter all candidates, the full ensemble scores those that pass (the survivors), and a score
    threshold is chosen to fit the budget.
    """

    prefilter: Sequence[int] = range(5)
    models: Sequence[int] = ENSEMBLE_MODELS
    gate: float = 2.0
    budget: Budget = 38_000
    grid: ThresholdGrid = ThresholdGrid(500, 2500, 500)

    @property
    def all_models(self) -> list[int]:
        return sorted({*self.prefilter, *self.models})


@dataclass(frozen=True)
class SingleModel:
    """Configuration for a single-model run. Candidates scoring above ``gate`` are thresholded to fit the budget."""

    model: int = 50
    gate: float = 1.3
    budget: Budget = 33_000
    grid: ThresholdGrid = ThresholdGrid(0, 1000, 100)


def cascade_scores(
    vectors: DataFrame, ensemble: Ensemble, cascade: Cascade = Cascade()
) -> DataFrame:
    """Prefilter the candidates and compute their blended scores in one pass, without persisting intermediate results."""
    prefiltered = cascade_prefilter(
        vectors, ensemble.only(cascade.prefilter), cascade.gate
    )
    return ensemble_mean(prefiltered, ensemble.only(cascade.models), PAIR_KEY)


def single_model_scores(
    vectors: DataFrame, ensemble: Ensemble, config: SingleModel = SingleModel()
) -> DataFrame:
    """Score the pairs with a single model and return those above ``config.gate``."""
    return filter_by_score(
        ensemble_mean(vectors, ensemble.only([config.model]), PAIR_KEY), config.gate
    )


class CascadeStages:
    """The two scoring stages. Each persists its output next to the feature tables and builds its dependencies on demand."""

    def __init__(
        self, features: FeatureStore, ensemble: Ensemble, cascade: Cascade = Cascade()
    ):
        self.features = features
        self.ensemble = ensemble
        self.cascade = cascade
        self._folder = features.folder
        self._prefilter = ensemble.only(cascade.prefilter)
        self._stamp = f"{features.stamp()};{self._prefilter.digest()};{cascade.gate}"

    @cached_property
    def scored_stamp(self) -> str:
        """Fingerprint of every input that the scores depend on."""
        return f"{self._stamp};{self.ensemble.only(self.cascade.models).digest()}"

    def _gated(self) -> DataFrame:
        return cascade_prefilter(
            self.features.vectors(self.ensemble.manifest),
            self._prefilter,
            self.cascade.gate,
        )

    def survivors(self) -> DataFrame:
        """Return the candidates that pass the prefilter, with their ids and manifest features but no scores."""
        return self._folder.ensure(
            SURVIVORS, lambda: self._gated().drop("score"), stamp=self._stamp
        )

    def prefilter_scores(self) -> DataFrame:
        """Run the prefilter stage and return the ids and prefilter score of each candidate that passes."""
        prefiltered = materialize(self._gated())
        self._folder.ensure(
            SURVIVORS, lambda: prefiltered.drop("score"), stamp=self._stamp
        )
        return prefiltered.selectExpr(*ID_COLUMNS, "score AS prefilter_score")

    def scores(self) -> DataFrame:
        """Return each survivor's per-model ``scores``, computed in one pass, and their mean as ``score``."""
        models = self.ensemble.only(self.cascade.models)
        stamp = self.scored_stamp
        return self._folder.ensure(
            SCORES,
            lambda: score_models(self.survivors(), models, PAIR_KEY),
            stamp=stamp,
        )

    def predictions(self) -> DataFrame:
        """Return the scores unpivoted to one row per model and survivor, stored with one partition per model.

        Each task has the same number of rows for every model, so they are written without a shuffle.
        """
        if self._folder.stamp(PREDICTIONS) != self.scored_stamp:
            df = unpivot_model_scores(self.scores(), self.cascade.models)
            self._folder.write(
                PREDICTIONS,
                df,
                "model_no",
                self.scored_stamp,
                gather=False,
                compression=HIGH_COMPRESSION_CODEC,
            )
        return self._folder.load(PREDICTIONS).select("model_no", *PAIR_KEY, "score")

    def rescore(self, model_no: int) -> DataFrame:
        """Overwrite one model's partition and return the predictions of all models that scored the current survivors."""
        df = model_predictions(self.survivors(), self.ensemble.only([model_no]))
        self._folder.write_partition(
            PREDICTIONS, df, "model_no", model_no, self.scored_stamp
        )
        survivor_stamps = _survivor_stamps_by_model(self._folder, PREDICTIONS)
        current_partitions = [
            partition
            for partition, stamp in survivor_stamps.items()
            if stamp == self._stamp
        ]
        return self._folder.load_partitions(PREDICTIONS, current_partitions).select(
            "model_no", *PAIR_KEY, "score"
        )


def _survivor_stamps_by_model(
    folder: TableFolder, table_name: str
) -> dict[str, str | None]:
    """Map each model's prediction partition to the stamp of its survivors, or to None if the write is incomplete."""
    return {
        partition: stamp and stamp.rpartition(";")[0]
        for partition, stamp in folder.partition_stamps(table_name).items()
    }


def read_predictions(spark: SparkSession, path: str) -> DataFrame:
    """Read a predictions table. If the scoring stage wrote it, validate that all models scored the same survivors."""
    parent, table_name = posixpath.split(path.rstrip("/"))
    folder = TableFolder(spark, parent or ".")
    if folder.files.names(path, f"{REWRITE_PREFIX}*"):
        survivor_stamps = set(_survivor_stamps_by_model(folder, table_name).values())
        if len(survivor_stamps) > 1 or None in survivor_stamps:
            raise ValueError(
                f"some predictions in {path} are unfinished or were made for other survivors"
            )
    return spark.read.schema(SCHEMAS["model_predictions"]).parquet(path)


def publish(
    scores: DataFrame,
    budget: Budget,
    grid: ThresholdGrid,
    destinations: Sequence[str],
    stamp: str | None = None,
) -> DataFrame:
    """Select pairs from stored scores and write them to each destination. Raises before writing if none are selected."""
    cutoff = find_best_threshold(scores, budget, grid)
    if not cutoff.selected:
        raise EmptySelectionError(
            f"no pair scores above the threshold {cutoff.threshold}"
        )
    selected = cutoff.apply(scores)
    write_pairs(
        rebalance_by(selected.select(*PAIR_KEY), *PAIR_KEY).sortWithinPartitions(
            *PAIR_KEY
        ),
        destinations,
        stamp,
    )
    return selected


def blend_and_select(
    predictions: DataFrame | Mapping[int, DataFrame],
    destinations: Sequence[str],
    cascade: Cascade = Cascade(),
) -> DataFrame:
    """Blend the predictions and publish the selection. Accepts one combined table or one table per model number."""
    combined = (
        union_predictions(predictions)
        if isinstance(predictions, Mapping)
        else predictions
    )
    _, scores = run_concurrently(
        combined.sparkSession,
        lambda: require_models(combined, cascade.models),
        lambda: materialize(blend(combined, cascade.models)),
    )
    return publish(scores, cascade.budget, cascade.grid, destinations)


def select_with_one_model(
    features: FeatureStore,
    ensemble: Ensemble,
    destinations: Sequence[str],
    config: SingleModel = SingleModel(),
) -> DataFrame:
    """Run the standalone pipeline: score the stored features with one model and write the result files."""
    vectors = features.vectors(ensemble.manifest)
    return publish(
        materialize(single_model_scores(vectors, ensemble, config)),
        config.budget,
        config.grid,
        destinations,
    )
