"""Feature families: sets of aggregates over activity, and the feature expressions derived from them.

Families compose with ``+``, so all features of a grain are computed in a single ``groupBy``: one shuffle with map-side
aggregation, and no pivot or join. A key with no activity in a family's time window gets nulls for the whole family,
while a key that is only missing one behaviour gets 0.
"""

from __future__ import annotations

import re
from collections.abc import Collection, Sequence
from dataclasses import dataclass, field
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from cartcast.functions.behavior import (
    BEHAVIORS,
    BUY,
    VIEW,
    behavior_shares,
    behavior_sums,
    conversion_rates,
)
from cartcast.functions.decay import Decay
from cartcast.functions.time import age_days, dated_before, hours_between, midnight


@dataclass(frozen=True)
class FeatureFamily:
    """Named SQL expressions in three stages: per-row ``inputs``, per-key ``aggregates`` and derived ``features``."""

    aggregates: dict[str, str]
    features: dict[str, str]
    inputs: dict[str, str] = field(default_factory=dict)

    def __add__(self, other: FeatureFamily) -> FeatureFamily:
        return FeatureFamily(
            self.aggregates | other.aggregates,
            self.features | other.features,
            self.inputs | other.inputs,
        )

    def only(self, names: Collection[str] | None) -> FeatureFamily:
        """Keep only the features in ``names`` (all if None) and the aggregates they depend on."""
        if names is None:
            return self
        features = {name: sql for name, sql in self.features.items() if name in names}
        referenced = set(re.findall(r"\w+", " ".join(features.values())))
        return FeatureFamily(
            {name: sql for name, sql in self.aggregates.items() if name in referenced},
            features,
            self.inputs,
        )

    def prepare(self, activity: DataFrame) -> DataFrame:
        return activity.selectExpr("*", *_alias_expressions(self.inputs))

    def measures(self) -> list[Column]:
        return [expr(sql) for sql in _alias_expressions(self.aggregates)]

    def finish(self, aggregated: DataFrame, keys: Sequence[str]) -> DataFrame:
        return aggregated.selectExpr(*keys, *_alias_expressions(self.features))

    def by(self, activity: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Group ``activity`` by ``keys`` and compute this family's features, one row per key."""
        return self.finish(
            self.prepare(activity).groupBy(*keys).agg(*self.measures()), keys
        )


def _alias_expressions(expressions: dict[str, str]) -> list[str]:
    return [f"{sql} AS {name}" for name, sql in expressions.items()]


def _prefix_names(prefix: str, expressions: dict[str, str]) -> dict[str, str]:
    return {prefix + name: sql for name, sql in expressions.items()}


def _pivot_by_behavior(
    prefix: str, value_col: str, condition: str = ""
) -> tuple[dict[str, str], dict[str, str]]:
    """Return aggregates that sum ``value_col`` per behaviour, and the profile sums derived from them.

    A sum with no matching rows is 0 if the key has any non-null value, and null otherwise.
    """
    aggregates = {
        f"{prefix}_{name}": f"coalesce(sum(if(behavior = {code}{condition}, {value_col}, NULL)), 0 * max({value_col}))"
        for name, code in BEHAVIORS.items()
    }
    return aggregates, behavior_sums({name: f"{prefix}_{name}" for name in BEHAVIORS})


def profile_family(
    prefix: str, cutoff: date, weight_col: str | None = None
) -> FeatureFamily:
    """Define 19 features over all history before ``cutoff``: counts, their sums, conversion rates and shares.

    If given, ``weight_col`` is a column of the aggregated rows that the counts are multiplied by.
    """
    aggregates, sums = _pivot_by_behavior("events", "counted")
    counts = {
        name: f"{total} * {weight_col}" if weight_col else total
        for name, total in sums.items()
    }
    features = _prefix_names(
        prefix, counts | conversion_rates(sums) | behavior_shares(sums)
    )
    return FeatureFamily(
        aggregates, features, {"counted": f"if({dated_before(cutoff)}, cnt, NULL)"}
    )


def decayed_count_family(
    prefix: str, as_of: date, decay: Decay, weight_col: str | None = None
) -> FeatureFamily:
    """Define five features: the time-decayed count of each behaviour, and their total."""
    ticks_col = f"{prefix}ticks"
    aggregates, sums = _pivot_by_behavior(ticks_col, ticks_col)
    factor = f" * CAST({weight_col} AS DOUBLE)" if weight_col else ""
    features = {
        prefix + name: decay.weight(sums[name] + factor)
        for name in [*BEHAVIORS, "total"]
    }
    return FeatureFamily(
        aggregates, features, {ticks_col: f"cnt * {decay.ticks(age_days(as_of))}"}
    )


def multi_horizon_family(prefix: str, as_of: date, decay: Decay) -> FeatureFamily:
    """Define the 19 profile features on decayed counts for each horizon from one day to the full window.

    For a key with activity in the window, empty horizons and 0/0 ratios evaluate to 0.
    """
    aggregates, features = {}, {}
    for horizon in range(1, decay.days + 1):
        horizon_aggregates, sums = _pivot_by_behavior(
            f"ticks{horizon}", "ticks", f" AND age <= {horizon}"
        )
        counts = {name: decay.weight(total) for name, total in sums.items()}
        ratios = conversion_rates(sums, zero_fill=True) | behavior_shares(
            sums, zero_fill=True
        )
        aggregates |= horizon_aggregates
        features |= _prefix_names(f"{prefix}d{horizon}_", counts | ratios)
    return FeatureFamily(
        aggregates,
        features,
        {"age": age_days(as_of), "ticks": f"cnt * {decay.ticks(age_days(as_of))}"},
    )


def recency_family(prefix: str, reference_date: date) -> FeatureFamily:
    """Define the hours from each behaviour's last event to the start of ``reference_date``; null if there is none."""
    aggregates = {
        f"last_{name}": f"max(if(behavior = {code}, last_ts, NULL))"
        for name, code in BEHAVIORS.items()
    }
    features = {
        f"{prefix}{name}_hours": hours_between(f"last_{name}", midnight(reference_date))
        for name in BEHAVIORS
    }
    return FeatureFamily(aggregates, features)


def conversion_family(prefix: str, weight_col: str | None = None) -> FeatureFamily:
    """Define two features for converted keys: hours from first view to first buy, and total views.

    Total views include those after the purchase. Both features are null unless the key has a view and a buy, with the
    first buy at or after the first view.
    """
    aggregates = {
        "first_view": f"min(if(behavior = {VIEW}, first_ts, NULL))",
        "first_buy": f"min(if(behavior = {BUY}, first_ts, NULL))",
        "all_views": f"sum(if(behavior = {VIEW}, cnt, 0))",
    }
    expressions = {
        "view_to_buy_hours": hours_between("first_view", "first_buy"),
        "converter_views": f"all_views * {weight_col}" if weight_col else "all_views",
    }
    features = {
        prefix + name: f"if(first_buy >= first_view, {sql}, NULL)"
        for name, sql in expressions.items()
    }
    return FeatureFamily(aggregates, features)
