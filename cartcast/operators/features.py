"""Point-in-time feature tables for the five grains, as of the start of the prediction day ``as_of``.

Every function accepts activity for any date range and ignores events on or after ``as_of``. Pass ``names`` to compute
only a subset of the features.
"""

import re
from collections.abc import Callable, Collection, Sequence
from dataclasses import asdict, dataclass
from datetime import date
from functools import cache

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from cartcast.functions.behavior import BEHAVIORS
from cartcast.functions.decay import STEEP_FIVE_DAYS, TEN_DAYS, Decay
from cartcast.functions.time import dated_before, days_before, in_window
from cartcast.operators.candidates import CANDIDATE_DAYS
from cartcast.operators.events import (
    DAILY_KEY,
    ID_COLUMNS,
    PAIR_KEY,
    ROLLUP_KEY,
    USER_CATEGORY_KEY,
    filter_before,
    filter_trailing_window,
)
from cartcast.operators.families import (
    FeatureFamily,
    conversion_family,
    multi_horizon_family,
    decayed_count_family,
    profile_family,
    recency_family,
)
from cartcast.operators.ranks import rank_feature_names, user_item_ranks
from cartcast.operators.replay import day_keys
from cartcast.operators.rollups import rollup
from cartcast.operators.scope import KNOWN_LISTINGS, CatalogScope
from cartcast.sources.store import materialize

FeatureNames = Collection[str] | None

# Unlike all other features, the user profile excludes the day before the prediction day.
USER_PROFILE_LAG_DAYS = 1


@dataclass(frozen=True)
class FeatureSettings:
    """Window lengths and decay coefficients for a feature build. Ranks use the candidate window.

    Feature names include the window length, as in ``ui_d10_view``, so changing a window changes the names.
    """

    candidate_days: int = CANDIDATE_DAYS
    decay_days: int = TEN_DAYS.days
    decay_coefficient: float = TEN_DAYS.coefficient
    rank_coefficient: float = STEEP_FIVE_DAYS.coefficient

    def __str__(self) -> str:
        return ",".join(
            f"{name}={float(value)}" for name, value in asdict(self).items()
        )

    @property
    def decay(self) -> Decay:
        return Decay(self.decay_days, self.decay_coefficient)

    @property
    def rank_decay(self) -> Decay:
        return Decay(self.candidate_days, self.rank_coefficient)

    @property
    def longest_window(self) -> int:
        return max(self.decay_days, self.candidate_days)

    def choose(self, names: FeatureNames = None) -> Collection[str]:
        """Validate ``names`` against these settings and return them, or return all available features if None."""
        available = tuple(
            name for grain in GRAINS for name in grain.features_under(self)
        )
        _raise_on_unknown_features(set(names or ()) - set(available))
        return available if names is None else names


def user_profile(as_of: date) -> FeatureFamily:
    return profile_family("u_", days_before(as_of, USER_PROFILE_LAG_DAYS))


def _count_family(
    prefix: str, as_of: date, decay: Decay, weight_col: str | None = None
) -> FeatureFamily:
    return profile_family(prefix, as_of, weight_col) + decayed_count_family(
        f"{prefix}d{decay.days}_", as_of, decay, weight_col
    )


def pair_counts(as_of: date, decay: Decay = TEN_DAYS) -> FeatureFamily:
    return _count_family("ui_", as_of, decay, "listings")


def fast_decay_pair_counts(as_of: date) -> FeatureFamily:
    return decayed_count_family("ui_d5_k2_", as_of, STEEP_FIVE_DAYS, "listings")


def user_category_counts(as_of: date, decay: Decay = TEN_DAYS) -> FeatureFamily:
    return _count_family("uc_", as_of, decay)


def user_category_times(as_of: date) -> FeatureFamily:
    return recency_family("uc_", as_of) + conversion_family("uc_")


def _user_family(as_of: date, decay: Decay) -> FeatureFamily:
    return user_profile(as_of) + multi_horizon_family("u_", as_of, decay)


def _item_family(as_of: date, decay: Decay) -> FeatureFamily:
    return _count_family("i_", as_of, decay, "listings")


def _pair_family(as_of: date, decay: Decay) -> FeatureFamily:
    return pair_counts(as_of, decay) + recency_family("ui_", as_of)


def _category_family(as_of: date, decay: Decay) -> FeatureFamily:
    return profile_family("c_", as_of) + multi_horizon_family("c_", as_of, decay)


def _user_category_family(as_of: date, decay: Decay) -> FeatureFamily:
    return user_category_counts(as_of, decay) + user_category_times(as_of)


def aggregate_by_user(
    activity: DataFrame, as_of: date, family: FeatureFamily
) -> DataFrame:
    """Compute a family's features for every user, across all items."""
    return family.by(filter_before(activity, as_of), day_keys(activity, ["user_id"]))


def aggregate_by_category(
    activity: DataFrame, scope: CatalogScope, as_of: date, family: FeatureFamily
) -> DataFrame:
    """Compute a family's features for every catalogue category, across listed and unlisted items."""
    history = family.prepare(filter_before(activity, as_of))
    keys = day_keys(activity, ["category_id"])
    return family.finish(
        scope.aggregate_categories(history, keys, *family.measures()), keys
    )


def aggregate_by_item(
    activity: DataFrame, scope: CatalogScope, as_of: date, family: FeatureFamily
) -> DataFrame:
    """Compute a family's features for every catalogue item, across all users."""
    history = family.prepare(filter_before(activity, as_of))
    keys = day_keys(activity, ["item_id"])
    return family.finish(scope.aggregate_items(history, keys, *family.measures()), keys)


def recent_category_sql(as_of: date, days: int = CANDIDATE_DAYS) -> str:
    """Return a SQL aggregate that yields the category of a candidate pair, or null for a non-candidate."""
    return f"min(if({in_window(as_of, days)}, category_id, NULL)) AS category_id"


def aggregate_by_candidate(
    activity: DataFrame,
    scope: CatalogScope,
    as_of: date,
    family: FeatureFamily,
    days: int = CANDIDATE_DAYS,
) -> DataFrame:
    """Compute a family's features over each candidate pair's full history, with its user, item and category ids.

    The same aggregation identifies the candidates, which avoids a join to the candidate set.
    """
    history = family.prepare(filter_before(activity, as_of))
    keys = day_keys(activity, PAIR_KEY)
    pairs = scope.aggregate_items(
        history, keys, expr(recent_category_sql(as_of, days)), *family.measures()
    )
    return family.finish(
        pairs.filter("category_id IS NOT NULL"), day_keys(activity, ID_COLUMNS)
    )


def aggregate_by_user_category(
    activity: DataFrame,
    scope: CatalogScope,
    as_of: date,
    family: FeatureFamily,
    days: int = CANDIDATE_DAYS,
) -> DataFrame:
    """Compute a family's features over the full history of each candidate user-category pair."""
    history = family.prepare(filter_before(activity, as_of))
    keys = day_keys(activity, USER_CATEGORY_KEY)
    has_recent_activity = expr(f"bool_or({in_window(as_of, days)}) AS recent")
    aggregated = scope.aggregate_categories(
        history, keys, has_recent_activity, *family.measures()
    )
    return family.finish(aggregated.filter("recent"), keys)


def collapse_old_dates(
    activity: DataFrame, as_of: date, settings: FeatureSettings = FeatureSettings()
) -> DataFrame:
    """Clamp event dates older than the longest window to one date. Features for ``as_of`` or later are unaffected."""
    min_date = days_before(as_of, settings.longest_window + 1)
    return activity.withColumn(
        "event_date", expr(f"greatest(event_date, DATE '{min_date}')")
    )


def materialize_shared_history(
    activity: DataFrame,
    scope: CatalogScope,
    first_day: date,
    settings: FeatureSettings = FeatureSettings(),
) -> DataFrame:
    """Materialize a rollup shared by feature builds from ``first_day`` onward, so the log is read and parsed once.

    Only ranks distinguish between unlisted items, so their ids are not needed before the rank window.
    """
    before_rank_window = dated_before(days_before(first_day, settings.candidate_days))
    collapsed = collapse_old_dates(
        scope.forget_unlisted(activity, before_rank_window), first_day, settings
    )
    return materialize(
        rollup(
            collapsed,
            [
                name
                for name in (*ROLLUP_KEY, KNOWN_LISTINGS)
                if name in collapsed.columns
            ],
        )
    )


def _daily_window_counts(
    activity: DataFrame, as_of: date, keys: Sequence[str], settings: FeatureSettings
) -> DataFrame:
    """Pre-aggregate counts by key, day and behaviour for the multi-horizon sums, keeping shuffled rows narrow."""
    collapsed = collapse_old_dates(filter_before(activity, as_of), as_of, settings)
    return collapsed.groupBy(*keys, *DAILY_KEY).agg(F.sum("cnt").alias("cnt"))


def user_features(
    activity: DataFrame,
    as_of: date,
    names: FeatureNames = None,
    settings: FeatureSettings = FeatureSettings(),
    users: DataFrame | None = None,
) -> DataFrame:
    """Compute one row of features per user, restricted to ``users`` if given."""
    keys = day_keys(activity, ["user_id"])
    daily_counts = _daily_window_counts(activity, as_of, keys, settings).repartition(
        *keys
    )
    filtered_counts = (
        daily_counts
        if users is None
        else daily_counts.join(users.hint("merge"), keys, "left_semi")
    )
    return _user_family(as_of, settings.decay).only(names).by(filtered_counts, keys)


def _candidate_user_features(
    activity: DataFrame,
    scope: CatalogScope,
    as_of: date,
    names: FeatureNames,
    settings: FeatureSettings,
) -> DataFrame:
    """Compute features only for users with a candidate, since this is the widest table to build, store and join."""
    candidate_activity = scope.on_items(
        filter_trailing_window(activity, as_of, settings.candidate_days)
    )
    return user_features(
        activity,
        as_of,
        names,
        settings,
        candidate_activity.select(*day_keys(activity, ["user_id"])).distinct(),
    )


def item_features(
    activity: DataFrame,
    scope: CatalogScope,
    as_of: date,
    names: FeatureNames = None,
    settings: FeatureSettings = FeatureSettings(),
) -> DataFrame:
    return aggregate_by_item(
        activity, scope, as_of, _item_family(as_of, settings.decay).only(names)
    )


def category_features(
    activity: DataFrame,
    scope: CatalogScope,
    as_of: date,
    names: FeatureNames = None,
    settings: FeatureSettings = FeatureSettings(),
) -> DataFrame:
    keys = day_keys(activity, ["category_id"])
    daily_counts = scope.in_categories(
        _daily_window_counts(activity, as_of, keys, settings)
    )
    return (
        _category_family(as_of, settings.decay)
        .only(names)
        .by(daily_counts.repartition(*keys), keys)
    )


def _user_category_features(
    activity: DataFrame,
    scope: CatalogScope,
    as_of: date,
    names: FeatureNames,
    settings: FeatureSettings,
) -> DataFrame:
    family = _user_category_family(as_of, settings.decay).only(names)
    return aggregate_by_user_category(
        activity, scope, as_of, family, settings.candidate_days
    )


def user_item_features(
    activity: DataFrame,
    scope: CatalogScope,
    as_of: date,
    names: FeatureNames = None,
    settings: FeatureSettings = FeatureSettings(),
    all_items: DataFrame | None = None,
) -> DataFrame:
    """Return one row per candidate pair with its id columns, counts, recencies and ranks.

    Ranks also take unlisted items into account. If ``activity`` excludes them, pass the recent activity for all items
    as ``all_items``.
    """
    family = _pair_family(as_of, settings.decay).only(names)
    pairs = aggregate_by_candidate(
        activity, scope, as_of, family, settings.candidate_days
    )
    rank_cols = [
        name
        for name in rank_feature_names(settings.candidate_days)
        if names is None or name in names
    ]
    if not rank_cols:
        return pairs
    ranks = user_item_ranks(
        activity if all_items is None else all_items, as_of, settings.rank_decay, pairs
    )
    return ranks.selectExpr(*pairs.columns, *rank_cols)


def overall_recency_sql(prefix: str) -> str:
    """Return SQL for the hours since the last event of any behaviour: the least of the four ``prefix`` recencies."""
    return f"least({', '.join(f'{prefix}{name}_hours' for name in BEHAVIORS)}) AS {prefix}any_hours"


def user_recency(activity: DataFrame, as_of: date, reference_date: date) -> DataFrame:
    """Compute the hours from each user's last events to the start of ``reference_date``; negative for later events."""
    return aggregate_by_user(
        activity, as_of, recency_family("u_", reference_date)
    ).selectExpr("*", overall_recency_sql("u_"))


def unpivot_horizons(
    wide_df: DataFrame, key: str, prefix: str, num_horizons: int = TEN_DAYS.days
) -> DataFrame:
    """Unpivot multi-horizon features to one row per key and horizon: ``u_d3_buy`` becomes ``u_d_buy`` at horizon 3."""
    names = [
        name.removeprefix(f"{prefix}d1_")
        for name in wide_df.columns
        if name.startswith(f"{prefix}d1_")
    ]

    def horizon_struct_sql(horizon: int) -> str:
        fields = ", ".join(
            f"{prefix}d{horizon}_{name} AS {prefix}d_{name}" for name in names
        )
        return f"struct({horizon} AS horizon, {fields})"

    return wide_df.selectExpr(
        key,
        f"inline(array({', '.join(map(horizon_struct_sql, range(1, num_horizons + 1)))}))",
    )


@dataclass(frozen=True)
class Grain:
    """Definition of a feature table: its key columns, feature family and build function."""

    name: str
    prefix: str
    keys: Sequence[str]
    family: Callable[[date, Decay], FeatureFamily]
    build: Callable[
        [DataFrame, CatalogScope, date, FeatureNames, FeatureSettings], DataFrame
    ]

    @cache
    def features_under(self, settings: FeatureSettings) -> tuple[str, ...]:
        """Return this grain's sorted feature names for the given ``settings``."""
        family_features = self.family(date.max, settings.decay).features
        return tuple(
            self.among(
                [*family_features, *rank_feature_names(settings.rank_decay.days)]
            )
        )

    @property
    def features(self) -> tuple[str, ...]:
        return self.features_under(FeatureSettings())

    def among(self, names: Collection[str]) -> list[str]:
        """Return the sorted subset of ``names`` that belongs to this grain."""
        return sorted({name for name in names if name.startswith(self.prefix)})


USER = Grain("user", "u_", ("user_id",), _user_family, _candidate_user_features)
ITEM = Grain("item", "i_", ("item_id",), _item_family, item_features)
USER_ITEM = Grain("user_item", "ui_", tuple(PAIR_KEY), _pair_family, user_item_features)
CATEGORY = Grain(
    "category", "c_", ("category_id",), _category_family, category_features
)
USER_BY_CATEGORY = Grain(
    "user_category",
    "uc_",
    tuple(USER_CATEGORY_KEY),
    _user_category_family,
    _user_category_features,
)

GRAINS = (USER, ITEM, USER_ITEM, CATEGORY, USER_BY_CATEGORY)
FEATURES = tuple(name for grain in GRAINS for name in grain.features)

_WINDOW = re.compile(r"_d[1-9]\d*_")
_FEATURES_OF_ANY_WINDOW = {_WINDOW.sub("_d1_", name) for name in FEATURES}


def is_feature(name: str) -> bool:
    """Return whether ``name`` is a known feature, ignoring its window length."""
    return _WINDOW.sub("_d1_", name) in _FEATURES_OF_ANY_WINDOW


def _raise_on_unknown_features(unknown: Collection[str]) -> None:
    if unknown:
        raise ValueError(
            f"the manifest names unknown features: {', '.join(sorted(unknown))}"
        )


def validate_manifest(manifest: Collection[str]) -> None:
    _raise_on_unknown_features([name for name in manifest if not is_feature(name)])
