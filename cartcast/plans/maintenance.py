"""Incremental maintenance of stored tables for new deliveries and prediction days. All jobs are safe to rerun."""

import json
from collections.abc import Collection
from dataclasses import dataclass
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from cartcast.concurrency import run_concurrently
from cartcast.functions.time import days_before
from cartcast.operators.candidates import apply_changes, candidate_changes
from cartcast.operators.catalog import (
    LISTING_COLUMNS,
    catalog_digest,
    rows_digest,
    upsert_listings,
)
from cartcast.operators.events import ID_COLUMNS, filter_before
from cartcast.operators.features import (
    GRAINS,
    ITEM,
    USER,
    USER_ITEM,
    FeatureSettings,
    Grain,
    FeatureNames,
)
from cartcast.operators.joins import fits_broadcast, lookup_join
from cartcast.operators.matrix import FeatureTables, get_required_grains
from cartcast.operators.rollups import MEASURE_COLUMNS
from cartcast.operators.scope import CatalogScope
from cartcast.plans.day import PredictionDay
from cartcast.plans.feature_store import FeatureSource, FeatureStore
from cartcast.plans.ingest import CatalogDeliveries
from cartcast.plans.stored_rollup import StoredRollup
from cartcast.plans.totals import RunningTotals
from cartcast.sources.inputs import Inputs
from cartcast.sources.store import TableFolder, materialize, scratch_scope
from cartcast.sources.text import LINE_KEY
from cartcast.sources.versioned import KeyedTable, VersionedTable


def _update_digest(lines: DataFrame) -> str:
    return rows_digest(lines.select(*LINE_KEY, "line_text").distinct())


class StoredCatalog:
    """The catalog with all updates applied. Each change writes a new version, so a failure leaves the previous one intact.

    Each version is stamped with its lineage: the digest of the base catalog, followed by the digests of its updates.
    """

    def __init__(self, folder: TableFolder):
        self._folder = folder
        self._views: dict[int, tuple[str, CatalogScope]] = {}
        self.deliveries = CatalogDeliveries(folder.child("catalog_deliveries"))
        self.table = VersionedTable(folder.child("catalog"))

    def _lineage(self, version: int | None = None) -> list[str]:
        return json.loads(self.table.stamp(version) or "[]")

    def start(self, inputs: Inputs) -> None:
        """Initialize from the input catalog unless it is already the base. A different catalog supersedes all updates."""
        digest = catalog_digest(inputs.catalog)
        if self._lineage()[:1] != [digest]:
            if inputs.is_text("item_catalog"):
                invalid_rows = inputs.with_evidence("item_catalog").filter(
                    "line_text IS NOT NULL"
                )
                self._folder.write(
                    "invalid_listings",
                    invalid_rows.select("file_name", "line_text", "status"),
                )
            self.table.replace(
                inputs.catalog.withColumn("origin", lit("kept")), json.dumps([digest])
            )

    @scratch_scope()
    def update(self, lines: DataFrame, night: date | None = None) -> None:
        """Upsert a catalog update. For a given ``night`` it is applied only once, so a rerun cannot revert later updates."""
        lineage = self._lineage()
        entry = f"{_update_digest(lines)}@{night or ''}"
        if night is None or entry not in lineage:
            listings = upsert_listings(self.table.newest(), self.deliveries.load(lines))
            self.table.replace(listings, json.dumps([*lineage, entry]))

    def has_applied(self, lines: DataFrame, version: int | None = None) -> bool:
        """Return whether ``version`` (the latest by default) includes this update."""
        return _update_digest(lines) in (
            entry.partition("@")[0] for entry in self._lineage(version)[1:]
        )

    def view(self, version: int) -> tuple[str, CatalogScope]:
        """Return the digest and scope of a version's listings."""
        if version not in self._views:
            listings = self.table.union([version]).select(*LISTING_COLUMNS)
            base_digest, *updates = self._lineage(version)
            self._views[version] = (
                catalog_digest(listings) if updates else base_digest
            ), CatalogScope(listings)
        return self._views[version]


@dataclass(frozen=True)
class DataVersions:
    """A point-in-time snapshot of a shop: its table versions and the rollup's log load and delivery counts."""

    rollup: int
    catalog: int
    log_loads: int
    deliveries: int


class StoredShop:
    """The rollup, running totals, catalog and daily features, stored in one folder shared by all nightly jobs."""

    def __init__(self, folder: TableFolder):
        self.folder = folder
        self.rollup = StoredRollup(folder)
        self.catalog = StoredCatalog(folder)
        self.totals = {
            grain: RunningTotals(folder.child("totals"), self.rollup, grain)
            for grain in GRAINS
        }

    def take_in(self, inputs: Inputs, archived: Collection[str] = ()) -> None:
        """Ingest new log files and the catalog from an input folder; see ``StoredRollup.add_log``."""
        run_concurrently(
            self.folder.spark,
            lambda: self.rollup.add_log(inputs, archived),
            lambda: self.catalog.start(inputs),
        )

    def versions(self) -> DataVersions:
        progress = self.rollup.settled()
        catalog_version = self.catalog.table.next_version() - 1
        return DataVersions(
            self.rollup.version(),
            catalog_version,
            progress.log_loads,
            progress.deliveries,
        )

    def day_folder(self, as_of: date) -> TableFolder:
        return self.folder.child(f"as_of={as_of}")

    def days(self) -> list[date]:
        """Return the prediction days that have a folder, in ascending order."""
        names = self.folder.files.names(self.folder.root, "as_of=????-??-??")
        return [date.fromisoformat(name.removeprefix("as_of=")) for name in names]

    def features(
        self,
        as_of: date,
        settings: FeatureSettings = FeatureSettings(),
        data: DataVersions | None = None,
    ) -> FeatureStore:
        """Return a day's feature store, pinned to ``data`` if given and otherwise using the latest versions at read time."""
        return FeatureStore(
            self.day_folder(as_of), as_of, ShopSource(self, data), settings
        )

    def advance_totals(
        self, as_of: date, settings: FeatureSettings = FeatureSettings()
    ) -> None:
        """Precompute all running totals for a night. This is optional, as the nightly run advances stale totals itself."""
        window_start = days_before(as_of, settings.longest_window)
        self.rollup.settled()
        run_concurrently(
            self.folder.spark,
            *(partial(totals.advance, window_start) for totals in self.totals.values()),
        )

    def all_totals(self) -> DataFrame:
        """Union the totals of every ``grain``, with nulls in the id columns that are not part of that grain."""
        tables = (
            totals.rows().withColumn("grain", lit(grain.name))
            for grain, totals in self.totals.items()
        )
        combined = reduce(
            partial(DataFrame.unionByName, allowMissingColumns=True), tables
        )
        return combined.select("grain", *ID_COLUMNS, "behavior", *MEASURE_COLUMNS)

    def refresh_totals(self) -> None:
        run_concurrently(
            self.folder.spark, *(totals.refresh for totals in self.totals.values())
        )

    def superseded(self) -> list[str]:
        """Return the rollup and totals folders that the current state no longer needs."""
        return self.rollup.superseded() + [
            path
            for totals in self.totals.values()
            for path in totals.table.superseded()
        ]


@dataclass(frozen=True)
class ShopSource(FeatureSource):
    """Feature source backed by a shop's tables at their latest or ``pinned`` versions. Erasures apply in both cases."""

    shop: StoredShop
    pinned: DataVersions | None = None

    def _data(self) -> DataVersions:
        return self.pinned or self.shop.versions()

    def _fingerprint(self, data: DataVersions, erasures: int) -> str:
        return f"{self.shop.folder.root}:{data.log_loads}:{erasures}:{self.shop.catalog.view(data.catalog)[0]}"

    def fingerprint(self) -> str:
        return self._fingerprint(self._data(), self.shop.rollup.settled().erasures)

    def carried_over(
        self, grain: Grain, fingerprint: str, table: KeyedTable
    ) -> DataFrame | None:
        """Return ``table`` without erased users if it is keyed by user and stale only due to erasures, otherwise None.

        A user's features do not depend on other users' events, so erasures only delete rows from such tables.
        """
        data, rollup = self._data(), self.shop.rollup
        prior_fingerprints = (
            self._fingerprint(data, erasures)
            for erasures in range(rollup.progress().erasures)
        )
        return (
            rollup.without_erased(table.read())
            if "user_id" in grain.keys and fingerprint in prior_fingerprints
            else None
        )

    def revision(self) -> int:
        return self._data().deliveries

    def _activity(
        self, data: DataVersions, grain: Grain, as_of: date, settings: FeatureSettings
    ) -> DataFrame:
        return self.shop.totals[grain].activity(
            as_of, settings.longest_window, data.rollup
        )

    def feature_tables(
        self, as_of: date, names: FeatureNames, settings: FeatureSettings
    ) -> FeatureTables:
        data = self._data()
        grains = get_required_grains(settings.choose(names))
        _, scope = self.shop.catalog.view(data.catalog)

        def build_table(grain: Grain) -> DataFrame:
            return grain.build(
                self._activity(data, grain, as_of, settings),
                scope,
                as_of,
                names,
                settings,
            )

        return dict(
            zip(
                grains,
                run_concurrently(
                    self.shop.folder.spark,
                    *(partial(build_table, grain) for grain in grains),
                ),
            )
        )

    def restated(
        self,
        grain: Grain,
        since: int,
        as_of: date,
        names: FeatureNames,
        settings: FeatureSettings,
    ) -> DataFrame:
        """Recompute features only for the keys affected by deliveries after revision ``since``.

        They are rebuilt from the running totals and the lookback window, so no event can be double-counted.
        """
        # One event can change the rank of every pair for that user.
        keys = USER.keys if grain is USER_ITEM else grain.keys
        data = self._data()
        deliveries = self.shop.rollup.deliveries
        new_events = filter_before(
            deliveries.events(
                [load_id for load_id in deliveries.loads() if load_id > since]
            ),
            as_of,
        )
        affected_keys = materialize(new_events.select(*keys).distinct())
        history = lookup_join(
            self._activity(data, grain, as_of, settings),
            affected_keys,
            keys,
            "semi",
            fits_broadcast(affected_keys),
        )
        return grain.build(
            history, self.shop.catalog.view(data.catalog)[1], as_of, names, settings
        )


def restate_items(shop: StoredShop, lines: DataFrame, as_of: date) -> DataFrame:
    """Merge late-arriving log lines and update the stored item features used to score the day.

    Returns the changed items with their new features and their ``old_total``.
    """
    features = shop.features(as_of)
    old_totals = features.table(ITEM).selectExpr("item_id", "i_total AS old_total")
    shop.rollup.add_deliveries(lines)
    features.table(ITEM)
    upserted = features.stored[ITEM].newest()
    changed = upserted.join(old_totals, "item_id", "left").filter(
        "NOT i_total <=> old_total"
    )
    return changed.select("item_id", "old_total", *upserted.columns[1:])


def roll_candidates(inputs: Inputs, folder: TableFolder, as_of: date) -> DataFrame:
    """Advance the stored candidates from the previous day to ``as_of`` and return the changes.

    Each day has one partition in ``candidates`` for its candidate set and one in ``changes`` for its changes.
    """
    day = PredictionDay(inputs, as_of)
    previous = day.previous()
    stamp = inputs.fingerprint("behavior_log", "item_catalog")
    old_name = f"candidates/as_of={previous.as_of}"
    old_df = (
        folder.load(old_name)
        if folder.has(old_name)
        else folder.save(old_name, previous.candidates(), stamp=stamp)
    )
    changes = folder.ensure(
        f"changes/as_of={as_of}",
        lambda: candidate_changes(old_df, day.candidates()),
        stamp=stamp,
    )
    folder.ensure(
        f"candidates/as_of={as_of}", lambda: apply_changes(changes), stamp=stamp
    )
    return changes
