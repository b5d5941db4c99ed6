"""Iterative algorithms on item-item and user-item graphs."""

from contextlib import closing
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from cartcast.functions.decay import TEN_DAYS
from cartcast.functions.time import age_days
from cartcast.operators.components import connected_components
from cartcast.operators.events import PAIR_KEY, filter_trailing_window
from cartcast.operators.joins import lookup_join
from cartcast.operators.scope import CatalogScope
from cartcast.sources.layout import task_count
from cartcast.sources.store import materialize

# Nodes with fewer edges than this do not cause significant task skew.
HUB_LINKS = 100_000

_EDGES_PER_TASK = 500_000
_CHECKPOINT_INTERVAL = 2


def connected_groups(links: DataFrame) -> DataFrame:
    """Return ``item_id, group_id, group_size`` for the connected components of a two-column edge list.

    Each component is identified by its smallest item ID.
    """
    edges = connected_components(links)
    members = edges.union(edges.selectExpr("root AS node", "root").distinct())
    sizes = edges.groupBy("root").agg((count("*") + 1).alias("group_size"))
    return lookup_join(members, sizes, ["root"]).selectExpr(
        "node AS item_id", "root AS group_id", "group_size"
    )


class _PartitionedEdges:
    """Weighted edges partitioned once by ``source``, so that each iteration shuffles only node values.

    Hubs are the few high-degree nodes that would skew a partition. Their edges are not repartitioned and receive node
    values through a broadcast join.
    """

    def __init__(
        self,
        links: DataFrame,
        source: str,
        target: str,
        partitions: int,
        hub_threshold: int,
    ):
        self.source, self.target = source, target
        hubs = [
            row[source]
            for row in links.groupBy(source)
            .count()
            .filter(col("count") > hub_threshold)
            .collect()
        ]
        self._is_hub = col(source).isin(hubs)
        self._spread = links.filter(self._is_hub) if hubs else None
        self._placed = (
            links.filter(~self._is_hub)
            .repartition(partitions, source)
            .sortWithinPartitions(source)
            .persist()
        )
        self._placed.count()

    def send(self, nodes: DataFrame) -> DataFrame:
        """Propagate ``flow`` along edges. Return each target's weighted sum (``received``) and ``total`` weight."""
        flows = nodes.select(self.source, "flow")
        flows = flows if self._spread is None else materialize(flows)
        messages = self._placed.join(flows.hint("merge"), self.source)
        if self._spread is not None:
            messages = messages.union(
                lookup_join(
                    self._spread, flows.filter(self._is_hub), [self.source], small=True
                )
            )
        received = expr("sum(weight * flow) AS received")
        total = expr("sum(weight) AS total")
        return messages.groupBy(self.target).agg(received, total)

    def close(self) -> None:
        self._placed.unpersist()


def item_walk_popularity(
    activity: DataFrame,
    scope: CatalogScope,
    as_of: date,
    steps: int = 20,
    damping: float = 0.85,
) -> DataFrame:
    """Score recently active catalogue items with a PageRank-style random walk on the bipartite user-item graph.

    Each edge is weighted by its pair's time-decayed activity over the last ten days.
    """
    weight = expr(f"double(sum(cnt * {TEN_DAYS.ticks(age_days(as_of))})) AS weight")
    recent_activity = filter_trailing_window(activity, as_of, TEN_DAYS.days)
    edges = materialize(
        scope.aggregate_items(recent_activity, PAIR_KEY, weight).drop("listings")
    )
    edge_count, item_count = edges.selectExpr(
        "count(*)", "count(DISTINCT item_id)"
    ).first()
    uniform_prob = 1 / max(item_count, 1)
    partitions = task_count(edges.sparkSession, edge_count // _EDGES_PER_TASK)
    # A hub has more edges than the average partition, so there are fewer hubs than partitions.
    partition_args = partitions, max(edge_count // partitions, HUB_LINKS)

    def assign_popularity(items: DataFrame, popularity_expr: str) -> DataFrame:
        return items.selectExpr(
            "item_id",
            f"{popularity_expr} AS popularity",
            f"({popularity_expr}) / total AS flow",
        )

    with (
        closing(
            _PartitionedEdges(edges, "item_id", "user_id", *partition_args)
        ) as to_users,
        closing(
            _PartitionedEdges(edges, "user_id", "item_id", *partition_args)
        ) as to_items,
    ):
        items = assign_popularity(
            edges.groupBy("item_id").agg(F.sum("weight").alias("total")),
            f"{uniform_prob!r}D",
        )
        for step in range(1, steps + 1):
            users = to_users.send(items).selectExpr(
                "user_id", "received / total AS flow"
            )
            items = assign_popularity(
                to_items.send(users),
                f"{(1 - damping) * uniform_prob!r}D + {damping!r}D * received",
            )
            if step == steps or step % _CHECKPOINT_INTERVAL == 0:
                items = materialize(items)
    return items.drop("flow")
