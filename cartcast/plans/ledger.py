"""Ingestion ledger for merged log files, used to distinguish archived files from rewritten ones.

Each merged file has one entry: its ``name`` and ``content`` (size and modification time), the ``origin`` that identifies
its rows in the rollup, the ``load`` that merged it, an ``archived`` flag, the load it was ``withdrawn_by``, if any, and
``days``: its event count and digest per date. Digests are additive, so the same events match regardless of their order
or how they are split across files.
"""

import fnmatch
from collections.abc import Collection, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, expr, lit, row_number, struct, when

from cartcast.operators.events import ROLLUP_KEY
from cartcast.sources.store import materialize

FILE_KEY = ["name", "content"]
ACTIVE_ENTRY_FILTER = "withdrawn_by IS NULL"

_FILE_SIZE_SQL = "substring_index(content, ':', 1) AS size"


class LedgerMismatchError(ValueError):
    """The log files are inconsistent with the ledger, so merging them could double-count events."""


class EventOverlap(NamedTuple):
    """Event counts for the new files, the old files, and the dates on which both have identical events."""

    new: int
    old: int
    repeated: int


def named(patterns: Collection[str]) -> Column:
    """Return a predicate that is true when an entry's name matches any of the glob patterns."""
    return (
        col("name").rlike(rf"\A(?:{'|'.join(map(fnmatch.translate, patterns))})")
        if patterns
        else lit(False)
    )


def digest_by(keys: Sequence[str]) -> Column:
    """Return an aggregate digest that depends on each key's total count, not on how it is split across rows."""
    return expr(f"sum(cnt * CAST(xxhash64({', '.join(keys)}) AS DECIMAL(19)))")


def daily_digests(activity: DataFrame) -> DataFrame:
    """Compute the ``events`` count and ``digest`` per ``origin`` and ``event_date``."""
    aggregates = F.sum("cnt").alias("events"), digest_by(ROLLUP_KEY).alias("digest")
    return activity.groupBy("origin", "event_date").agg(*aggregates)


def build_entries(files: DataFrame, activity: DataFrame, load_id: int) -> DataFrame:
    """Build ledger entries for ``files`` from their rollup, ``activity``, joining on ``origin``."""
    digests = daily_digests(activity)
    days = digests.groupBy("origin").agg(
        collect_list(struct("event_date", "events", "digest")).alias("days")
    )
    return files.join(days, "origin", "left").selectExpr(
        *FILE_KEY,
        "origin",
        f"{load_id} AS load",
        "false AS archived",
        "int(NULL) AS withdrawn_by",
        "days",
    )


def get_row_partitions(df: DataFrame) -> list[str]:
    """Return the distinct ``event_date=...`` partitions that the rows belong to."""
    return [
        partition
        for (partition,) in df.selectExpr("concat('event_date=', event_date)")
        .distinct()
        .collect()
    ]


def get_entry_partitions(entries: DataFrame) -> list[str]:
    """Return the partitions that contain events for the given ledger entries."""
    return get_row_partitions(entries.selectExpr("inline(days)"))


def overlap(new: DataFrame, old: DataFrame) -> EventOverlap:
    combined = new.selectExpr("inline(days)", "1 AS side").union(
        old.selectExpr("inline(days)", "-1 AS side")
    )
    daily = combined.groupBy("event_date").agg(
        expr("sum(if(side > 0, events, 0)) AS new"),
        expr("sum(if(side < 0, events, 0)) AS old"),
        expr("sum(side * digest) = 0 AS same"),
    )
    return EventOverlap(
        *(
            total or 0
            for total in daily.selectExpr(
                "sum(new)", "sum(old)", "sum(if(same, new, 0))"
            ).first()
        )
    )


def raise_on_changed_files(new_files: DataFrame, entries: DataFrame) -> None:
    """Raise if a new file has the same name as an active ledger entry."""
    if changed_file := new_files.join(
        entries.filter(ACTIVE_ENTRY_FILTER), "name", "left_semi"
    ).first():
        raise LedgerMismatchError(
            f"{changed_file.path} is not the file that was merged; replace that one by it, or restore it"
        )


def raise_on_resized_files(new_files: DataFrame, entries: DataFrame) -> None:
    """Raise if a new file has the same name as an active entry and no new file matches that entry's size.

    A file of the same size may be identical, which can only be determined by reading it.
    """
    with_size = entries.selectExpr("*", _FILE_SIZE_SQL)
    raise_on_changed_files(
        new_files,
        with_size.join(
            new_files.selectExpr(_FILE_SIZE_SQL).distinct(), "size", "left_anti"
        ),
    )


def _with_missing_flag(entries: DataFrame, files: DataFrame) -> DataFrame:
    """Add a ``missing`` column that flags active entries whose file is not in ``files``."""
    joined = entries.join(files.select(*FILE_KEY, "path"), FILE_KEY, "left")
    return joined.withColumn(
        "missing", expr(f"path IS NULL AND {ACTIVE_ENTRY_FILTER}")
    ).drop("path")


def _mark_withdrawn(entries: DataFrame, condition: Column, load_id: int) -> DataFrame:
    return entries.withColumn(
        "withdrawn_by", when(condition, load_id).otherwise(col("withdrawn_by"))
    ).drop("missing")


def _match_moved_files(missing: DataFrame, added: DataFrame) -> DataFrame:
    """Map each missing file's ``origin`` to that of an added ``successor`` with the same size and events.

    Identical files are matched one-to-one, so extra copies remain unmatched.
    """

    def number_duplicates(entries: DataFrame, alias: str) -> DataFrame:
        signatures = entries.selectExpr(
            f"origin AS {alias}", _FILE_SIZE_SQL, "xxhash64(sort_array(days)) AS events"
        )
        return signatures.withColumn(
            "copy",
            row_number().over(Window.partitionBy("size", "events").orderBy(alias)),
        )

    matched = number_duplicates(missing, "origin").join(
        number_duplicates(added, "successor"), ["size", "events", "copy"]
    )
    return matched.select("origin", "successor")


def _reconcile_moved_files(
    entries: DataFrame, files: DataFrame, added: DataFrame, load_id: int
) -> tuple[DataFrame, DataFrame]:
    """Withdraw entries for touched, restored or renamed files. Return the updated entries and the successor entries."""
    entries = _with_missing_flag(entries, files)
    moves = materialize(_match_moved_files(entries.filter("missing"), added))
    updated = _mark_withdrawn(
        entries.join(moves, "origin", "left"), col("successor").isNotNull(), load_id
    )
    entries = materialize(updated.drop("successor"))
    raise_on_changed_files(files.join(added, FILE_KEY, "left_semi"), entries)
    return entries, added.join(
        moves.selectExpr("successor AS origin"), "origin", "left_semi"
    )


def apply_file_additions(
    entries: DataFrame,
    files: DataFrame,
    added: DataFrame,
    archived_patterns: Collection[str],
    load_id: int,
) -> DataFrame:
    """Update the existing entries to account for the ``added`` ones, given the current log listing ``files``.

    A file with a new name or modification time supersedes its previous entry. A missing file is marked archived if it
    matches ``archived_patterns``. If the added files contain all events of the remaining missing files, they supersede
    them as a re-export. Any other mismatch raises, as do added files that mostly duplicate the retained events.
    """
    added = materialize(added)
    entries, moved = _reconcile_moved_files(entries, files, added, load_id)
    added = added.join(moved, "origin", "left_anti")
    is_archived = col("archived") | col("missing") & named(archived_patterns)
    entries = _with_missing_flag(entries, files).withColumn("archived", is_archived)
    is_missing_unarchived = expr("missing AND NOT archived")
    if example := entries.filter(is_missing_unarchived).select("name").first():
        counts = overlap(added, entries.filter(is_missing_unarchived))
        if counts.repeated < counts.old:
            raise LedgerMismatchError(
                f"merged files such as {example.name!r} are gone; declare them archived, or replace them"
            )
    entries = _mark_withdrawn(entries, is_missing_unarchived, load_id)
    counts = overlap(added, entries.filter(ACTIVE_ENTRY_FILTER).unionByName(moved))
    if 2 * counts.repeated > min(counts.new, counts.old):
        raise LedgerMismatchError(
            "the new files repeat whole days of the merged log; say which files they replace, if any"
        )
    return entries


def apply_file_replacements(
    entries: DataFrame,
    files: DataFrame,
    replaced_patterns: Collection[str],
    load_id: int,
) -> DataFrame:
    """Withdraw entries matching ``replaced_patterns``, unless their file is still in ``files``."""
    if unmatched := [
        pattern
        for pattern in replaced_patterns
        if entries.filter(named([pattern])).isEmpty()
    ]:
        raise LedgerMismatchError(
            f"no merged file is named like {', '.join(unmatched)}"
        )
    return _mark_withdrawn(
        _with_missing_flag(entries, files),
        col("missing") & named(replaced_patterns),
        load_id,
    )
