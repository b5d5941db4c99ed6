"""Reconcile a shop's stored tables to detect events that were lost, duplicated or altered in storage.

Merged log files are never reread and may no longer exist, so the rollup is checked against the ledger and the delivered
events, and each grain's totals against the rollup. Both sides are reduced to additive counts and digests that are
partially aggregated within tasks: the rollup is scanned about twice, and none of its rows are shuffled.
"""

from collections import defaultdict
from collections.abc import Iterator
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from cartcast.plans import ledger
from cartcast.plans.maintenance import StoredShop
from cartcast.plans.stored_rollup import DELIVERY_ORIGIN, StoredRollup

EQUAL = "equal"

_EXPECTED, _STORED = 1, -1
_RECONCILIATION_KEY = ["stored_table", "event_date", "behavior"]
_VERDICT_SQL = f"""
    CASE WHEN stored_events < expected_events THEN 'fewer' WHEN stored_events > expected_events THEN 'more'
         WHEN difference <> 0 THEN 'altered' ELSE '{EQUAL}' END"""


def _rollup_digests(rollup: StoredRollup) -> Iterator[DataFrame]:
    table_name = expr(
        f"if(origin = {DELIVERY_ORIGIN}, 'delivered_rollup', 'logged_rollup')"
    )
    for side, digests in (_EXPECTED, rollup.expected_digests()), (
        _STORED,
        ledger.daily_digests(rollup.table.read()),
    ):
        yield digests.withColumns(
            {
                "stored_table": table_name,
                "side": lit(side),
                "behavior": lit(None).cast("int"),
            }
        )


def _totals_digests(shop: StoredShop) -> Iterator[DataFrame]:
    """Yield the stored and expected digests of each grain's totals.

    Grains that cover the same rollup partition versions, usually all of them, share a single scan of the rollup.
    """
    event_count = F.sum("cnt").alias("events")
    digests_by_coverage = defaultdict(list)
    for grain, totals in shop.totals.items():
        coverage = totals.covered()
        table_name = f"{grain.name}_totals"
        digest = ledger.digest_by(totals.keys)
        if coverage is not None and shop.rollup.table.holds(coverage):
            digests_by_coverage[frozenset(coverage.items())].append(
                digest.alias(table_name)
            )
            stored = (
                totals.table.read()
                .groupBy("behavior")
                .agg(event_count, digest.alias("digest"))
            )
            yield stored.withColumns(
                {"stored_table": lit(table_name), "side": lit(_STORED)}
            )
    for coverage, digest_columns in digests_by_coverage.items():
        expected = (
            shop.rollup.table.read_from(dict(coverage))
            .groupBy("behavior")
            .agg(event_count, *digest_columns)
        )
        by_table = expected.unpivot(
            ["behavior", "events"], None, "stored_table", "digest"
        )
        yield by_table.withColumn("side", lit(_EXPECTED))


def reconcile(shop: StoredShop) -> DataFrame:
    """Return the ``expected_events``, ``stored_events`` and ``verdict`` for each group in each ``stored_table``.

    The rollup's logged and delivered events are each grouped by ``event_date``, and each grain's totals by ``behavior``.
    The verdict is ``equal``, ``fewer`` or ``more`` events than expected, or ``altered`` if the counts match but the keys
    differ. Times within a day are not compared. Totals whose source rollup versions have been deleted are skipped, as
    they are recomputed on next use. Any interrupted erasure is completed first.
    """
    shop.rollup.settled()
    digests = [*_rollup_digests(shop.rollup), *_totals_digests(shop)]
    grouped = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), digests
    ).groupBy(*_RECONCILIATION_KEY)
    comparison = grouped.agg(
        expr(f"sum(if(side = {_EXPECTED}, events, 0)) AS expected_events"),
        expr(f"sum(if(side = {_STORED}, events, 0)) AS stored_events"),
        expr("sum(side * digest) AS difference"),
    )
    return comparison.selectExpr(
        *_RECONCILIATION_KEY,
        "expected_events",
        "stored_events",
        f"{_VERDICT_SQL} AS verdict",
    )
