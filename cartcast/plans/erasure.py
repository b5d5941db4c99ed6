"""Erase accounts, such as crawlers or users who request deletion, from all data stored in a work folder."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame

from cartcast.operators.events import PAIR_KEY
from cartcast.operators.selection import EmptySelectionError
from cartcast.plans.maintenance import StoredShop
from cartcast.plans.nights import Night
from cartcast.sources.text import list_replaced_results, read_result_stamp


def _rebuild_night(night: Night, destinations: Sequence[str]) -> bool:
    """Rebuild a nightly run from its original inputs minus erased accounts. Return False if its data was purged."""
    shop, record = night.shop, night.record()
    data_version = replace(
        record.data, rollup=shop.rollup.after_erasures(record.data.rollup)
    )
    features = shop.features(night.as_of, record.settings, data_version)
    if not features.is_built() and not shop.rollup.table.can_read(data_version.rollup):
        return False
    features.build(features.held())
    active_destinations = [
        path
        for path in record.destinations
        if read_result_stamp(shop.folder.spark, path) == record.result
    ]
    all_destinations = sorted({*active_destinations, *map(str, destinations)})
    night.select(
        data_version,
        night.models.load(record.models),
        all_destinations,
        record.cascade,
        record.settings,
    )
    return True


def _superseded_paths(night: Night) -> list[str]:
    tables = [night.selections, *night.shop.features(night.as_of).stored.values()]
    spark = night.shop.folder.spark
    old_results = (
        path
        for destination in night.record().destinations
        for path in list_replaced_results(spark, destination)
    )
    return [*(path for table in tables for path in table.superseded()), *old_results]


def erase_accounts(
    shop: StoredShop, accounts: DataFrame, destinations: Sequence[str] = ()
) -> list[str]:
    """Rewrite stored tables and results as if these ``user_id`` values were never logged, and keep them excluded.

    This also changes other users' item and category features, so every published nightly run is rescored with its
    original data and models. Its result is replaced in every destination that still holds it, and the latest run's
    result is also written to ``destinations``. The source log is not modified. The call is idempotent and resumes an
    interrupted erasure. If a run would select nothing, ``EmptySelectionError`` is raised after the others are rebuilt.

    Output from earlier runs is not deleted. The returned folders may still contain the accounts' rows and must be
    removed by the caller; closed nightly runs can then be rescored from their stored features, but no longer rebuilt.
    """
    shop.rollup.erase(accounts)
    shop.refresh_totals()
    nights = [Night(shop, day) for day in shop.days()]
    stale_paths = []
    errors = []
    published = [night for night in nights if night.is_published()]
    for night in nights:
        try:
            if night in published and _rebuild_night(
                night, destinations if night is published[-1] else ()
            ):
                stale_paths += _superseded_paths(night)
            else:
                stale_paths.append(shop.day_folder(night.as_of).root)
        except EmptySelectionError as error:
            errors.append(f"{night.as_of}: {error}")
    if errors:
        raise EmptySelectionError("; ".join(errors))
    return [*shop.superseded(), *stale_paths]


def candidate_report(night: Night, feature_names: Sequence[str]) -> DataFrame:
    """Return a published run's candidates with the given features, their ``score`` and a ``selected`` flag.

    ``score`` is null for candidates dropped by the prefilter.
    """
    stages = night.stages()
    scored = stages.features.matrix(feature_names).join(
        stages.scores().select(*PAIR_KEY, "score"), PAIR_KEY, "left"
    )
    report = scored.join(
        night.selections.newest().select(*PAIR_KEY, "threshold"), PAIR_KEY, "left"
    )
    return report.selectExpr(
        *PAIR_KEY, *feature_names, "score", "threshold IS NOT NULL AS selected"
    )
