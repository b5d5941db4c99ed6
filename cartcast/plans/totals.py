"""Incremental running totals per grain, so that nightly runs avoid scanning the full history.

No feature needs daily granularity before its window. A run therefore reads a trailing window of days (the *ring*) from
the rollup, and only each grain's totals for earlier days. Each new run merges one more day into the totals, and a late
delivery merges in the delta for its dates. The totals are independent of the catalogue, so catalogue changes do not
invalidate them.

Earlier layers are retained, each stamped with its coverage, so a rerun of a past date can reuse its totals.
"""

import json
from collections.abc import Mapping
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from cartcast.functions.time import days_before
from cartcast.operators.features import USER_ITEM, Grain
from cartcast.operators.rollups import merge_rollups
from cartcast.plans.stored_rollup import StoredRollup
from cartcast.sources.store import TableFolder
from cartcast.sources.versioned import LayeredTable


class _Coverage(NamedTuple):
    """Rollup state covered by the totals: partition versions before ``ring_start``, and the number of removal operations."""

    ring_start: str
    removals: int
    partitions: dict[str, int]


def _changed_partitions(
    index: Mapping[str, int], other_index: Mapping[str, int]
) -> dict[str, int]:
    return {
        partition: version
        for partition, version in index.items()
        if other_index.get(partition) != version
    }


class RunningTotals:
    """One grain's counts and first/last event times per behaviour, over all days before the trailing window.

    Each delta is appended as a layer, so the cost is proportional to the change. Every ``compact_every``-th layer is
    compacted with all earlier layers.
    """

    def __init__(
        self,
        folder: TableFolder,
        rollup: StoredRollup,
        grain: Grain,
        compact_every: int = 16,
    ):
        self.table = LayeredTable(folder.child(grain.name))
        self.compact_every = compact_every
        self._rollup = rollup
        # Item grains need category_id: an event counts towards its item only if its category is also in the catalogue.
        self.keys = [
            *grain.keys,
            *(["category_id"] if "item_id" in grain.keys else []),
            "behavior",
        ]
        self._is_fine = grain is USER_ITEM

    def _merged(self, *dfs: DataFrame) -> DataFrame:
        return merge_rollups(dfs, self.keys, in_order=self._is_fine)

    def _held(self, version: int | None = None) -> _Coverage | None:
        stamp = self.table.stamp(version)
        return _Coverage(*json.loads(stamp)) if stamp else None

    def covered(self) -> dict[str, int] | None:
        """Return the version of each rollup partition included in the totals, or None if there are no totals."""
        stored = self._held()
        return stored and stored.partitions

    def _wanted(
        self, window_start: date, rollup_version: int | None = None
    ) -> _Coverage:
        progress = self._rollup.progress(rollup_version)
        index = self._rollup.table.index(rollup_version)
        partitions = {
            partition: version
            for partition, version in index.items()
            if partition < f"event_date={window_start}"
        }
        return _Coverage(
            str(window_start), progress.withdrawals + progress.erasures, partitions
        )

    def _leads_to(self, stored: _Coverage | None, target: _Coverage) -> bool:
        """Return whether ``target`` can be reached from ``stored`` by an additive update."""
        if stored is None or stored.removals != target.removals:
            return False
        stale_partitions = _changed_partitions(stored.partitions, target.partitions)
        is_earlier = all(
            version < target.partitions.get(partition, -1)
            for partition, version in stale_partitions.items()
        )
        return is_earlier and self._rollup.table.holds(stale_partitions)

    def _gains(self, stored: _Coverage, target: _Coverage) -> DataFrame:
        """Compute the delta from the ``stored`` coverage to ``target``.

        A changed partition contributes its new counts minus its old counts. Its time ranges can only have widened.
        """
        new_df = self._rollup.unshared(target.partitions, stored.partitions)
        old_df = self._rollup.unshared(stored.partitions, target.partitions)
        return self._merged(new_df, old_df.withColumn("cnt", -col("cnt"))).filter(
            "cnt > 0"
        )

    def _recalled(self, target: _Coverage) -> DataFrame | None:
        """Reconstruct the totals for ``target`` from the latest compatible version, if any, without writing."""
        for version in reversed(self.table.versions()):
            stored = self._held(version)
            if self._leads_to(stored, target) and self.table.can_read(version):
                totals = self.table.read(before=version + 1)
                return (
                    totals
                    if stored.partitions == target.partitions
                    else totals.unionByName(self._gains(stored, target))
                )
            if stored and stored.removals < target.removals:
                break
        return None

    def _only_lose_rows(self, stored: _Coverage | None, window_start: date) -> bool:
        """Return whether the totals are keyed by user and up to date except for erased accounts."""
        if stored is None or "user_id" not in self.keys:
            return False
        pre_erasure_coverages = (
            self._wanted(window_start, version)
            for version in self._rollup.before_erasures()
        )
        return stored._replace(ring_start=str(window_start)) in pre_erasure_coverages

    def advance(self, window_start: date) -> None:
        """Update the totals to cover the current rollup's partitions before ``window_start``."""
        stored = self._held()
        target = self._wanted(window_start)
        if stored and stored._replace(ring_start=target.ring_start) == target:
            return
        delta = self._gains(stored, target) if self._leads_to(stored, target) else None
        if delta is not None and len(self.table.layers()) < self.compact_every:
            self.table.append(delta, json.dumps(target))
        elif self._only_lose_rows(stored, window_start):
            self.table.replace(
                self._rollup.without_erased(self.rows()), json.dumps(target)
            )
        else:
            dfs = (
                [self._rollup.table.read_from(target.partitions)]
                if delta is None
                else [self.table.read(), delta]
            )
            self.table.replace(self._merged(*dfs), json.dumps(target))

    def refresh(self) -> None:
        """Sync any existing totals with the rollup without moving the trailing window."""
        if stored := self._held():
            self.advance(date.fromisoformat(stored.ring_start))

    def rows(self) -> DataFrame:
        """Return the totals with one row per key. A single layer is already unique by key."""
        totals = self.table.read()
        return self._merged(totals) if len(self.table.layers()) > 1 else totals

    def _before(self, window_start: date, rollup_version: int) -> DataFrame | None:
        """Return a rollup version's totals before ``window_start``, or None for a past version with no compatible totals."""
        target = self._wanted(window_start, rollup_version)
        if rollup_version != self._rollup.version():
            # Totals from before an erasure still include the erased accounts' events.
            has_all_erasures = (
                self._rollup.progress(rollup_version).erasures
                == self._rollup.progress().erasures
            )
            return self._recalled(target) if has_all_erasures else None
        if (
            not self._leads_to(self._held(), target)
            and (reconstructed := self._recalled(target)) is not None
        ):
            return reconstructed
        self.advance(window_start)
        return self.table.read()

    def activity(
        self, as_of: date, window_days: int, rollup_version: int | None = None
    ) -> DataFrame:
        """Return activity that gives this grain the same ``as_of`` features as the full current or given rollup version.

        Moving forward advances the stored totals. An earlier day or version builds on the totals stored at that time.
        """
        version = self._rollup.version() if rollup_version is None else rollup_version
        totals = self._before(days_before(as_of, window_days), version)
        if totals is None:
            return self._rollup.activity(version)
        dates = [
            f"event_date={days_before(as_of, offset + 1)}"
            for offset in range(window_days)
        ]
        dated_totals = totals.withColumn(
            "event_date", expr(f"DATE '{days_before(as_of, window_days + 1)}'")
        )
        return (
            self._rollup.table.read(dates, version)
            .drop("origin")
            .unionByName(dated_totals, allowMissingColumns=True)
        )
