"""Per-shard log loading: builds partial rollups and candidate keys for downstream jobs to merge."""

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from cartcast.concurrency import run_concurrently
from cartcast.operators.candidates import (
    CANDIDATE_DAYS,
    candidate_pairs,
    candidate_user_categories,
)
from cartcast.operators.catalog import catalog_digest
from cartcast.operators.events import (
    DAILY_KEY,
    ID_COLUMNS,
    PAIR_KEY,
    ROLLUP_KEY,
    USER_CATEGORY_KEY,
    filter_before,
    filter_trailing_window,
)
from cartcast.operators.features import (
    ITEM,
    USER,
    USER_ITEM,
    FeatureSettings,
    Grain,
    FeatureNames,
    user_features,
    user_item_features,
)
from cartcast.operators.matrix import FeatureTables, get_required_grains
from cartcast.operators.rollups import (
    MEASURE_COLUMNS,
    category_rollup,
    item_rollup,
    merge_rollups,
    rollup,
    rollup_with_rejects,
    storage_sort_order,
)
from cartcast.operators.scope import CatalogScope
from cartcast.plans.feature_store import FeatureSource
from cartcast.sources.inputs import Inputs
from cartcast.sources.store import HIGH_COMPRESSION_CODEC, TableFolder

SHARD_COLUMN = "shard"
# Up to this many shards, writing one file per task and shard is cheaper than repartitioning every table by shard.
_SMALL_SHARD_COUNT = 16

PARTIAL_GRAINS = {
    "user": ["user_id"],
    "recent_pair": PAIR_KEY,
    "category": ["category_id"],
    "user_category": USER_CATEGORY_KEY,
    "user_item": ID_COLUMNS,
}


def build_partial_tables(
    activity: DataFrame, scope: CatalogScope, as_of: date
) -> dict[str, DataFrame]:
    """Build each grain's daily rollup and both candidate sets, independently for each shard.

    ``activity`` is the finest-grained rollup: one row per shard and ``ROLLUP_KEY``.
    """

    def get_group_keys(grain: str) -> Sequence[str]:
        return [SHARD_COLUMN, *PARTIAL_GRAINS[grain], *DAILY_KEY]

    return {
        "user": rollup(activity, get_group_keys("user")),
        "recent_pair": rollup(
            filter_trailing_window(activity, as_of, CANDIDATE_DAYS),
            get_group_keys("recent_pair"),
        ),
        "category": category_rollup(activity, scope, get_group_keys("category")),
        "user_category": category_rollup(
            activity, scope, get_group_keys("user_category")
        ),
        "user_item": item_rollup(
            activity, scope, get_group_keys("user_item"), unique=True
        ),
        "candidate_pairs": candidate_pairs(activity, scope, as_of, per=[SHARD_COLUMN]),
        "candidate_user_categories": candidate_user_categories(
            activity, scope, as_of, per=[SHARD_COLUMN]
        ),
    }


def _stamp(inputs: Inputs, as_of: date) -> str:
    return f"{as_of};{catalog_digest(inputs.catalog)}"


class ShardRollups:
    """The partial tables in ``folder``, each partitioned by shard.

    A shard's load marker is invalidated before its tables are modified and rewritten once all writes finish. It records
    the prediction day and catalogue the shard was aggregated for, and the shards present in the log at load time.
    """

    def __init__(self, folder: TableFolder):
        self.folder = folder

    def _notes(self) -> dict[int, dict]:
        files = self.folder.files
        marker_dir = self.folder.path("loaded")
        markers = {
            int(name.removesuffix(".json")): files.read_note(f"{marker_dir}/{name}")
            for name in files.names(marker_dir)
        }
        return {shard: marker for shard, marker in markers.items() if marker}

    def _note(self, shards: Iterable[int], marker: dict) -> None:
        for shard in shards:
            self.folder.files.write_note(
                self.folder.path(f"loaded/{shard}.json"), marker
            )

    def require_all(
        self, inputs: Inputs, as_of: date, shards: Iterable[int] = ()
    ) -> None:
        """Raise unless ``shards`` and every shard seen by any load were loaded for this day and catalogue."""
        markers = self._notes()
        stamp = _stamp(inputs, as_of)
        expected = {*shards, *markers}.union(
            *(marker["shards"] for marker in markers.values())
        )
        missing = sorted(
            shard for shard in expected if markers.get(shard, {}).get("stamp") != stamp
        )
        if missing:
            raise ValueError(
                f"shards {missing} in {self.folder.root} are not loaded for {as_of} and this catalogue"
            )

    def load(self, inputs: Inputs, as_of: date, shard: int | None = None) -> None:
        """Aggregate and write all shards or, if ``shard`` is given, overwrite only that shard's partitions."""
        log = inputs.with_evidence("behavior_log")
        stamp, (activity, invalid), log_shards = run_concurrently(
            self.folder.spark,
            lambda: _stamp(inputs, as_of),
            lambda: rollup_with_rejects(
                log if shard is None else log.filter(col(SHARD_COLUMN) == shard),
                SHARD_COLUMN,
            ),
            lambda: sorted(
                shard_id
                for (shard_id,) in log.select(SHARD_COLUMN)
                .distinct()
                .dropna()
                .collect()
            ),
        )
        tables = build_partial_tables(
            filter_before(activity, as_of), CatalogScope(inputs.catalog), as_of
        )

        def write_table(name: str, df: DataFrame) -> None:
            if shard is None:
                sorted_df = df.sortWithinPartitions(
                    SHARD_COLUMN, *storage_sort_order(df.columns)
                )
                self.folder.write(
                    name,
                    sorted_df,
                    SHARD_COLUMN,
                    stamp,
                    gather=len(log_shards) > _SMALL_SHARD_COUNT,
                    compression=HIGH_COMPRESSION_CODEC,
                )
            else:
                self.folder.write_partition(name, df, SHARD_COLUMN, shard, stamp)

        target_shards = {*log_shards, *self._notes()} if shard is None else {shard}
        self._note(target_shards, {"stamp": None, "shards": log_shards})
        run_concurrently(
            self.folder.spark,
            *(
                partial(write_table, *table)
                for table in (tables | {"invalid_rows": invalid}).items()
            ),
        )
        self._note(target_shards, {"stamp": stamp, "shards": log_shards})

    def _all_grains(self, load_table: Callable[[str], DataFrame]) -> DataFrame:
        tables = (
            load_table(grain).withColumn("grain", lit(grain))
            for grain in PARTIAL_GRAINS
        )
        return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), tables)

    def partials(self) -> DataFrame:
        """Union the partial rollups of all grains. ID columns outside a row's ``grain`` are null."""
        return self._all_grains(self.folder.load).select(
            "grain", SHARD_COLUMN, *ROLLUP_KEY, *MEASURE_COLUMNS
        )

    def all_merged(self) -> DataFrame:
        """Union all grains as in ``partials``, aggregated across shards."""
        return self._all_grains(self.merged).select(
            "grain", *ROLLUP_KEY, *MEASURE_COLUMNS
        )

    def merged(self, grain: str) -> DataFrame:
        """Merge one grain's daily rollup across all shards loaded so far."""
        keys = [*PARTIAL_GRAINS[grain], *DAILY_KEY]
        return merge_rollups(
            [self.folder.load(grain)], keys, in_order="user_id" in keys
        )

    def candidate_pairs(self) -> DataFrame:
        return (
            self.folder.load("candidate_pairs")
            .groupBy(*PAIR_KEY)
            .agg(F.min("category_id").alias("category_id"))
        )

    def candidate_user_categories(self) -> DataFrame:
        return (
            self.folder.load("candidate_user_categories")
            .select(*USER_CATEGORY_KEY)
            .distinct()
        )


@dataclass(frozen=True)
class ShardSource(FeatureSource):
    """Builds features from all shards' partial rollups and the catalogue in ``inputs``, without rescanning the log.

    ``expected`` lists shards that are required even if no load has seen them in the log.
    """

    shards: ShardRollups
    inputs: Inputs
    expected: Sequence[int] = ()

    def fingerprint(self) -> str:
        folder = self.shards.folder
        marker_fingerprint = folder.files.fingerprint(folder.path("loaded"))
        return f"{marker_fingerprint}:{list(self.expected)}:{self.inputs.fingerprint('item_catalog')}"

    def feature_tables(
        self,
        as_of: date,
        names: FeatureNames,
        settings: FeatureSettings = FeatureSettings(),
    ) -> FeatureTables:
        if settings.candidate_days > CANDIDATE_DAYS:
            raise ValueError(f"the shards hold the pairs of only {CANDIDATE_DAYS} days")
        self.shards.require_all(self.inputs, as_of, self.expected)
        # The saved pair counts are already multiplied by the number of listings.
        scope = CatalogScope(self.inputs.catalog, single_listing=True)
        load_table = self.shards.folder.load

        def build_features(grain: Grain) -> DataFrame:
            if grain is USER:
                return user_features(load_table("user"), as_of, names, settings)
            if grain is USER_ITEM:
                return user_item_features(
                    load_table("user_item"),
                    scope,
                    as_of,
                    names,
                    settings,
                    load_table("recent_pair"),
                )
            return grain.build(
                load_table("user_item" if grain is ITEM else grain.name),
                scope,
                as_of,
                names,
                settings,
            )

        return {
            grain: build_features(grain)
            for grain in get_required_grains(settings.choose(names))
        }
