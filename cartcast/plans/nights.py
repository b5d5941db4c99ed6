"""Nightly runs over a shared work folder, with a lineage record of each run's inputs.

A night is *open* until a later one ingests deliveries or is published. Rerunning an open night uses the latest data.
A *closed* night stays pinned to the data versions in its record, regardless of later changes to the stored tables, and
takes only the models and settings from the caller.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace
from datetime import date
from fractions import Fraction
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from cartcast.concurrency import run_concurrently
from cartcast.functions.time import days_before
from cartcast.operators.events import PAIR_KEY
from cartcast.operators.features import FeatureSettings
from cartcast.operators.selection import ThresholdGrid, EmptySelectionError
from cartcast.plans.maintenance import DataVersions, StoredShop
from cartcast.plans.nightly import Cascade, CascadeStages, publish
from cartcast.sources.inputs import Inputs
from cartcast.sources.models import Ensemble, ModelArchive, load_ensemble
from cartcast.sources.store import TableFolder
from cartcast.sources.versioned import VersionedTable

_CLOSED_NIGHTS_FILE = "closed_nights.json"


@dataclass(frozen=True)
class NightRecord:
    """Lineage of a published selection. ``models`` is the model archive key and ``result`` is the output files' stamp."""

    data: DataVersions
    settings: FeatureSettings
    cascade: Cascade
    models: str
    result: str
    destinations: Sequence[str]

    def to_json(self) -> str:
        cascade = self.cascade
        budget = (
            cascade.budget.as_integer_ratio()
            if isinstance(cascade.budget, Fraction)
            else cascade.budget
        )
        json_fields = {
            "prefilter": list(cascade.prefilter),
            "models": list(cascade.models),
            "budget": budget,
        }
        return json.dumps(asdict(self) | {"cascade": asdict(cascade) | json_fields})

    @classmethod
    def from_json(cls, text: str) -> NightRecord:
        payload = json.loads(text)
        cascade = payload["cascade"] | {
            "grid": ThresholdGrid(**payload["cascade"]["grid"])
        }
        if isinstance(cascade["budget"], list):
            cascade["budget"] = Fraction(*cascade["budget"])
        nested_fields = {
            "data": DataVersions(**payload["data"]),
            "settings": FeatureSettings(**payload["settings"]),
        }
        return cls(**payload | nested_fields | {"cascade": Cascade(**cascade)})


class Night:
    """One prediction day for a shop. Each published selection is stored as a version, stamped with its ``NightRecord``."""

    def __init__(self, shop: StoredShop, as_of: date):
        self.shop = shop
        self.as_of = as_of
        self.selections = VersionedTable(shop.day_folder(as_of).child("selection"))
        self.models = ModelArchive(shop.folder.child("models"))

    def is_published(self) -> bool:
        return bool(self.selections.versions())

    def record(self) -> NightRecord:
        if not self.is_published():
            raise FileNotFoundError(
                f"the night of {self.as_of} has not been published from {self.shop.folder.root}"
            )
        return NightRecord.from_json(self.selections.stamp())

    def editions(self) -> dict[int, NightRecord]:
        """Return the record of each retained selection, keyed by version. The last one is current."""
        return {
            version: NightRecord.from_json(self.selections.stamp(version))
            for version in self.selections.versions()
        }

    def _closed_through(self) -> str:
        return (
            self.shop.folder.files.read_note(self.shop.folder.path(_CLOSED_NIGHTS_FILE))
            or {}
        ).get("through", "")

    def is_closed(self) -> bool:
        return str(self.as_of) <= self._closed_through() and self.is_published()

    def close_earlier(self) -> None:
        """Close all earlier published nights. Days without a selection, such as a mistyped date, stay open."""
        earlier_days = (day for day in reversed(self.shop.days()) if day < self.as_of)
        last_published = next(
            (str(day) for day in earlier_days if Night(self.shop, day).is_published()),
            "",
        )
        if last_published > self._closed_through():
            self.shop.folder.files.write_note(
                self.shop.folder.path(_CLOSED_NIGHTS_FILE), {"through": last_published}
            )

    def stages(self) -> CascadeStages:
        """Return the stages (features, survivors and scores) that produced the published selection."""
        record = self.record()
        features = self.shop.features(self.as_of, record.settings, record.data)
        return CascadeStages(features, self.models.load(record.models), record.cascade)

    def select(
        self,
        data: DataVersions,
        ensemble: Ensemble,
        destinations: Sequence[str],
        cascade: Cascade,
        settings: FeatureSettings,
    ) -> DataFrame:
        """Score the given data versions, reusing up-to-date stage outputs, and publish the selection.

        The result files and the record are overwritten last, and only if they have changed.
        """
        ensemble = _validate_ensemble(ensemble, cascade, settings)
        stages = CascadeStages(
            self.shop.features(self.as_of, settings, data), ensemble, cascade
        )
        if stages.survivors().isEmpty():
            raise EmptySelectionError(f"no candidate passes the gate of {cascade.gate}")
        stages.predictions()
        result_stamp = hashlib.sha256(
            f"{stages.scored_stamp};{cascade.budget!r};{cascade.grid}".encode()
        ).hexdigest()
        selected = publish(
            stages.scores(), cascade.budget, cascade.grid, destinations, result_stamp
        )
        self.close_earlier()
        record = NightRecord(
            data,
            settings,
            cascade,
            self.models.keep(ensemble),
            result_stamp,
            list(map(str, destinations)),
        )
        if self.selections.stamp() != record.to_json():
            self.selections.replace(selected, record.to_json())
        return self.selections.newest()


def _validate_ensemble(
    ensemble: Ensemble, cascade: Cascade, settings: FeatureSettings
) -> Ensemble:
    """Return the models used by the cascade. Raises if a model is missing or the settings lack a required feature."""
    settings.choose(ensemble.manifest)
    return ensemble.only(cascade.all_models)


def run_night(
    shop: StoredShop,
    ensemble: Ensemble,
    destinations: Sequence[str],
    as_of: date,
    cascade: Cascade = Cascade(),
    settings: FeatureSettings = FeatureSettings(),
    log_lines: DataFrame | None = None,
    catalog_lines: DataFrame | None = None,
    reopen: bool = False,
) -> DataFrame:
    """Run one night: apply its deliveries to the stored tables, select pairs and write the result files.

    Each stage is persisted next to the day's features. A failure aborts the downstream stages, and a rerun resumes
    after the last completed stage that is still up to date.

    A closed night uses its recorded data versions unless ``reopen`` is set. Log lines passed to it are merged for
    future nights. A catalog update could revert later ones, so it must already be part of the night's catalog version.
    """
    ensemble = _validate_ensemble(ensemble, cascade, settings)
    night = Night(shop, as_of)
    is_closed = night.is_closed()
    if is_closed and catalog_lines is not None:
        if not shop.catalog.has_applied(catalog_lines, night.record().data.catalog):
            raise ValueError(
                f"the night of {as_of} is closed; give this catalogue update to the present one"
            )
        catalog_lines = None
    deliveries = (shop.rollup.add_deliveries, log_lines), (
        partial(shop.catalog.update, night=as_of),
        catalog_lines,
    )
    if ingest_steps := [
        partial(ingest, lines) for ingest, lines in deliveries if lines is not None
    ]:
        night.close_earlier()
        run_concurrently(shop.folder.spark, *ingest_steps)
    data = night.record().data if is_closed and not reopen else shop.versions()
    return night.select(data, ensemble, destinations, cascade, settings)


def select_pairs(
    inputs: Inputs,
    work_folder: TableFolder,
    destinations: Sequence[str],
    as_of: date,
    cascade: Cascade = Cascade(),
    ensemble: Ensemble | None = None,
    settings: FeatureSettings = FeatureSettings(),
) -> DataFrame:
    """Ingest an input folder into the stored tables in ``work_folder``, then run the nightly selection.

    ``ensemble`` defaults to the models in ``inputs``. The models are validated before any data is read.
    """
    ensemble = _validate_ensemble(
        ensemble or load_ensemble(inputs, cascade.all_models), cascade, settings
    )
    shop = StoredShop(work_folder)
    shop.take_in(inputs)
    return run_night(shop, ensemble, destinations, as_of, cascade, settings)


def selection_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Diff two selections, returning each pair with its old and new score, its ``outcome`` and the new ``threshold``."""
    outcome_sql = "CASE WHEN old_score IS NULL THEN 'added' WHEN new_score IS NULL THEN 'dropped' ELSE 'kept' END"
    diff = old.selectExpr(*PAIR_KEY, "score AS old_score").join(
        new.selectExpr(*PAIR_KEY, "score AS new_score"), PAIR_KEY, "full"
    )
    return diff.withColumns(
        {"outcome": expr(outcome_sql), "threshold": lit(new.first().threshold)}
    )


def rescore_night(
    shop: StoredShop,
    ensemble: Ensemble,
    destinations: Sequence[str],
    as_of: date,
    cascade: Cascade = Cascade(),
) -> DataFrame:
    """Rescore a published night on its recorded data versions, republish it and return the ``selection_changes``.

    The rollup, the catalog and other nights are not modified. On failure, this night's result is also left unchanged.
    """
    night = Night(shop, as_of)
    record = night.record()
    old_selection = night.selections.newest()
    return selection_changes(
        old_selection,
        night.select(record.data, ensemble, destinations, cascade, record.settings),
    )


def restore_night(
    shop: StoredShop, destinations: Sequence[str], as_of: date, edition: int
) -> DataFrame:
    """Republish one of a night's earlier ``editions`` as its latest version and return the ``selection_changes``.

    This rolls back a rescore or reopen. The edition is recomputed from its record rather than copied, so accounts
    erased in the meantime remain excluded.
    """
    night = Night(shop, as_of)
    editions = night.editions()
    if edition not in editions:
        raise ValueError(
            f"the night of {as_of} has no edition {edition}, only {list(editions)}"
        )
    record = editions[edition]
    old_selection = night.selections.newest()
    data = replace(record.data, rollup=shop.rollup.after_erasures(record.data.rollup))
    ensemble = night.models.load(record.models)
    return selection_changes(
        old_selection,
        night.select(data, ensemble, destinations, record.cascade, record.settings),
    )


def find_late_event_changes(night: Night) -> DataFrame:
    """Return the pairs whose history before a night has changed since it was published, to help decide whether to reopen it.

    Each row has the number of events ``gained`` and ``lost``, the ``last_date`` that changed, whether that date
    ``is_recent`` enough to affect the candidate set, and whether the pair ``was_selected``. Only the date partitions written
    since are read, and nothing is persisted. Erased accounts are excluded because an erasure already corrects the night.
    """
    rollup, record = night.shop.rollup, night.record()
    partitions = [
        name
        for name in rollup.changed_dates(record.data.rollup)
        if name < f"event_date={night.as_of}"
    ]
    changed = rollup.changes(record.data.rollup, partitions, net=True).filter(
        "cnt <> old_cnt"
    )
    pairs = changed.groupBy(*PAIR_KEY).agg(
        expr("sum(greatest(cnt - old_cnt, 0)) AS gained"),
        expr("sum(greatest(old_cnt - cnt, 0)) AS lost"),
        expr("max(event_date) AS last_date"),
    )
    return pairs.join(night.selections.newest(), PAIR_KEY, "left").selectExpr(
        *pairs.columns,
        f"last_date >= DATE '{days_before(night.as_of, record.settings.candidate_days)}' AS is_recent",
        "threshold IS NOT NULL AS was_selected",
    )
