"""Point-in-time views of the inputs as of the start of a prediction day."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame

from cartcast.functions.time import days_before
from cartcast.operators.candidates import candidate_pairs
from cartcast.operators.events import (
    events_to_activity,
    log_to_activity,
    normalize_events,
)
from cartcast.operators.features import (
    FeatureSettings,
    FeatureNames,
    materialize_shared_history,
)
from cartcast.operators.labels import get_purchased_pairs, with_label
from cartcast.operators.matrix import (
    FeatureTables,
    assemble_matrix,
    feature_tables,
    feature_vectors,
    broadcast_categories_if_small,
)
from cartcast.operators.replay import AS_OF_COLUMN, replay
from cartcast.operators.scope import CatalogScope
from cartcast.sources.inputs import Inputs


class PredictionDay:
    """Views for ad hoc queries on a prediction day. Use ``FeatureStore`` to persist features for later jobs."""

    def __init__(
        self, inputs: Inputs, as_of: date, settings: FeatureSettings = FeatureSettings()
    ):
        self.inputs = inputs
        self.as_of = as_of
        self.settings = settings

    @cached_property
    def log(self) -> DataFrame:
        return self.inputs.log

    @cached_property
    def scope(self) -> CatalogScope:
        return CatalogScope(self.inputs.catalog)

    @cached_property
    def events(self) -> DataFrame:
        """All events before the prediction day."""
        return normalize_events(self.log, self.as_of)

    @cached_property
    def activity(self) -> DataFrame:
        return events_to_activity(self.events)

    def recent(self, days: int | None = None) -> DataFrame:
        """Return activity for the last ``days`` (default: the candidate window), pruning older files and row groups."""
        return log_to_activity(
            self.log, self.as_of, days or self.settings.candidate_days
        )

    def previous(self) -> PredictionDay:
        """Return the previous day, which is used for model training."""
        return PredictionDay(self.inputs, days_before(self.as_of, 1), self.settings)

    def candidates(self) -> DataFrame:
        return candidate_pairs(
            self.recent(), self.scope, self.as_of, self.settings.candidate_days
        )

    def tables(self, names: FeatureNames = None, days: int = 1) -> FeatureTables:
        """Build the day's feature tables. If ``days`` > 1, also include the preceding days, keyed by ``as_of``."""
        dates = [days_before(self.as_of, offset) for offset in range(days)]
        history = materialize_shared_history(
            self.activity, self.scope, min(dates), self.settings
        )
        activity = replay(history, dates) if days > 1 else history
        return feature_tables(activity, self.scope, self.as_of, names, self.settings)

    def matrix(self, names: FeatureNames = None) -> DataFrame:
        return assemble_matrix(
            broadcast_categories_if_small(
                self.tables(names), self.scope.categories.count
            )
        )

    def vectors(self, manifest: Sequence[str], days: int = 1) -> DataFrame:
        return feature_vectors(
            broadcast_categories_if_small(
                self.tables(manifest, days), self.scope.categories.count
            ),
            manifest,
        )

    def bought(self) -> DataFrame:
        """Return the pairs purchased on the prediction day."""
        return get_purchased_pairs(self.log, self.as_of).drop(AS_OF_COLUMN)

    def purchases(self) -> DataFrame:
        """Return the ground truth: pairs purchased on the prediction day whose item is in the catalogue."""
        return self.scope.with_listings(self.bought(), "left_semi")

    def labelled_vectors(self, manifest: Sequence[str], days: int = 1) -> DataFrame:
        return with_label(
            self.vectors(manifest, days),
            get_purchased_pairs(self.log, self.as_of, days),
        )
