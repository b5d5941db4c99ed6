"""Build and persist the candidates and feature tables for one prediction day."""

from abc import ABC, abstractmethod
from collections.abc import Collection, Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame

from cartcast.concurrency import run_concurrently
from cartcast.operators.events import ID_COLUMNS
from cartcast.operators.features import (
    CATEGORY,
    GRAINS,
    USER_ITEM,
    FeatureSettings,
    Grain,
    FeatureNames,
)
from cartcast.operators.matrix import (
    FeatureTables,
    assemble_matrix,
    feature_vectors,
    get_required_grains,
    select_features,
    broadcast_categories_if_small,
)
from cartcast.plans.day import PredictionDay
from cartcast.sources.inputs import Inputs
from cartcast.sources.store import TableFolder, scratch_scope
from cartcast.sources.versioned import KeyedTable

CANDIDATES = "candidates"


class FeatureSource(ABC):
    """A data source for building feature tables."""

    @abstractmethod
    def fingerprint(self) -> str:
        """Return an identifier that changes whenever the features need a full rebuild."""

    @abstractmethod
    def feature_tables(
        self, as_of: date, names: FeatureNames, settings: FeatureSettings
    ) -> FeatureTables:
        """Return lazily evaluated tables with the named features, or all features if ``names`` is None."""

    def revision(self) -> int:
        """Return a number that increases when events are added under the same fingerprint."""
        return 0

    def restated(
        self,
        grain: Grain,
        since_revision: int,
        as_of: date,
        names: FeatureNames,
        settings: FeatureSettings,
    ) -> DataFrame:
        """Return a grain's rows, including at least those changed by events added after ``since_revision``."""
        return self.feature_tables(as_of, names, settings)[grain]

    def carried_over(
        self, grain: Grain, fingerprint: str, table: KeyedTable
    ) -> DataFrame | None:
        """Derive a grain's current rows from ``table``, or return None if that is not possible.

        ``table`` was built at the current revision under the earlier ``fingerprint``.
        """
        return None


@dataclass(frozen=True)
class LogSource(FeatureSource):
    """Computes features directly from the log and the catalogue, for one-off jobs."""

    inputs: Inputs

    def fingerprint(self) -> str:
        return self.inputs.fingerprint("behavior_log", "item_catalog")

    def feature_tables(
        self, as_of: date, names: FeatureNames, settings: FeatureSettings
    ) -> FeatureTables:
        return PredictionDay(self.inputs, as_of, settings).tables(names)


class FeatureStore:
    """Stores the candidates and one feature table per grain in ``folder``, building them from ``source`` on demand.

    A table is reused if it is complete, contains the requested features and was built for the same day, settings and
    data, so a restart only rebuilds unfinished tables. If the only change to the source is new events, the affected
    rows are upserted. Without a ``source`` the store is read-only.
    """

    def __init__(
        self,
        folder: TableFolder,
        as_of: date,
        source: FeatureSource | None = None,
        settings: FeatureSettings = FeatureSettings(),
    ):
        self.folder = folder
        self.as_of = as_of
        self.settings = settings
        self.stored = {
            grain: KeyedTable(folder.child(f"{grain.name}_features"), grain.keys)
            for grain in GRAINS
        }
        self._source = source
        self._purpose = f"{as_of};{settings};"

    def stamp(self) -> str:
        """Return the stamp identifying the tables' day, settings and source data. It ends with the source revision."""
        if self._source:
            return (
                f"{self._purpose}{self._source.fingerprint()};{self._source.revision()}"
            )
        stored_stamp = self.folder.stamp(CANDIDATES)
        if not stored_stamp or not stored_stamp.startswith(self._purpose):
            raise FileNotFoundError(
                f"{self.folder.root} holds no features for {self.as_of} with {self.settings}"
            )
        return stored_stamp

    def _carried_over(self, grain: Grain, stamp_prefix: str) -> DataFrame | None:
        if not stamp_prefix.startswith(self._purpose):
            return None
        return self._source.carried_over(
            grain, stamp_prefix.removeprefix(self._purpose), self.stored[grain]
        )

    @scratch_scope()
    def _refresh(
        self, grains: Sequence[Grain], names: Collection[str], stamp: str
    ) -> None:
        def get_usable_stamp(grain: Grain) -> str:
            stored_stamp = self.stored[grain].stamp()
            return (
                stored_stamp
                if stored_stamp
                and set(grain.among(names)) <= set(self.stored[grain].columns())
                else ""
            )

        stale = {
            grain: stored_stamp.rpartition(";")
            for grain in grains
            if (stored_stamp := get_usable_stamp(grain)) != stamp
        }
        if stale and self._source is None:
            raise FileNotFoundError(
                f"{self.folder.root} lacks features of {[grain.name for grain in stale]}"
            )
        target_prefix, _, target_revision = stamp.rpartition(";")
        stored_revisions = {
            grain: int(revision)
            for grain, (prefix, _, revision) in stale.items()
            if prefix == target_prefix
        }
        upsert_since = {
            grain: revision
            for grain, revision in stored_revisions.items()
            if revision < int(target_revision)
        }
        derived = {
            grain: self._carried_over(grain, prefix)
            for grain, (prefix, _, revision) in stale.items()
            if revision == target_revision
        }
        replacements = {grain: df for grain, df in derived.items() if df is not None}
        if len(upsert_since) + len(replacements) < len(stale):
            replacements = {
                **self._source.feature_tables(self.as_of, names, self.settings),
                **replacements,
            }

        def write_table(grain: Grain) -> None:
            table = self.stored[grain]
            if grain in upsert_since:
                stored_features = grain.among(table.columns())
                updates = self._source.restated(
                    grain,
                    upsert_since[grain],
                    self.as_of,
                    stored_features,
                    self.settings,
                )
                table.upsert(updates, table.next_version(), stamp)
            else:
                table.replace(replacements[grain], stamp)

        run_concurrently(
            self.folder.spark, *(partial(write_table, grain) for grain in stale)
        )

    def build(self, names: FeatureNames = None) -> None:
        """Ensure the candidates and the tables for the named features (default: all) are stored and up to date."""
        names = self.settings.choose(names)
        stamp = self.stamp()
        self._refresh(get_required_grains(names), names, stamp)
        if self.folder.stamp(CANDIDATES) != stamp:
            self.folder.write(
                CANDIDATES,
                self.stored[USER_ITEM].read().select(*ID_COLUMNS),
                stamp=stamp,
            )

    def is_built(self) -> bool:
        """Return whether the last ``build`` used the current source data."""
        return self.folder.stamp(CANDIDATES) == self.stamp()

    def held(self) -> list[str]:
        """Return the names of the stored features that apply to these settings, including stale ones."""
        columns = {
            name
            for table in self.stored.values()
            if table.versions()
            for name in table.columns()
        }
        return [name for name in self.settings.choose() if name in columns]

    def table(self, grain: Grain) -> DataFrame:
        """Return one grain's up-to-date table with all its features, without refreshing the other grains."""
        self._refresh([grain], grain.features_under(self.settings), self.stamp())
        return self.stored[grain].read()

    def candidates(self) -> DataFrame:
        self.build(names=())
        return self.folder.load(CANDIDATES)

    def tables(self, names: FeatureNames = None) -> FeatureTables:
        """Return the stored tables projected to the named features. Unneeded columns and tables are not read."""
        names = self.settings.choose(names)
        self.build(names)
        tables = {
            grain: select_features(self.stored[grain].read(), grain, names)
            for grain in get_required_grains(names)
        }
        return broadcast_categories_if_small(tables, lambda: tables[CATEGORY].count())

    def matrix(self, names: FeatureNames = None) -> DataFrame:
        return assemble_matrix(self.tables(names))

    def vectors(self, manifest: Sequence[str]) -> DataFrame:
        return feature_vectors(self.tables(manifest), manifest)
