"""The feature matrix: one row per candidate pair with the features of all its grains."""

from collections.abc import Callable, Collection, Mapping, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from cartcast.concurrency import run_concurrently
from cartcast.functions.behavior import BEHAVIORS
from cartcast.operators.events import ID_COLUMNS
from cartcast.operators.features import (
    CATEGORY,
    FEATURES,
    GRAINS,
    ITEM,
    USER,
    USER_BY_CATEGORY,
    USER_ITEM,
    FeatureSettings,
    Grain,
    FeatureNames,
    overall_recency_sql,
    validate_manifest,
)
from cartcast.operators.joins import fits_broadcast, lookup_join
from cartcast.operators.replay import day_keys
from cartcast.operators.scope import CatalogScope

FeatureTables = Mapping[Grain, DataFrame]

# Join narrow tables first so that the wide ones are shuffled as few times as possible.
_JOIN_ORDER = (ITEM, USER_BY_CATEGORY, USER, CATEGORY)

_DECAYED_MEASURES = [*BEHAVIORS, "total"]
SHARE_INPUTS = [
    f"{prefix}d10_{name}"
    for prefix in ("ui_", "u_", "uc_")
    for name in _DECAYED_MEASURES
]
RECENCY_INPUTS = [
    f"{prefix}{name}_hours" for prefix in ("ui_", "uc_") for name in BEHAVIORS
]


def get_required_grains(names: Collection[str]) -> list[Grain]:
    """Return the grains needed for ``names``. The user-item grain is always included, as it defines the candidates."""
    validate_manifest(names)
    return [grain for grain in GRAINS if grain is USER_ITEM or grain.among(names)]


def feature_tables(
    activity: DataFrame,
    scope: CatalogScope,
    as_of: date,
    names: FeatureNames = None,
    settings: FeatureSettings = FeatureSettings(),
) -> FeatureTables:
    """Build the feature tables for ``names`` (all if None). They are wide, so their plans are built concurrently."""
    grains = get_required_grains(settings.choose(names))
    builders = (
        partial(grain.build, activity, scope, as_of, names, settings)
        for grain in grains
    )
    return dict(zip(grains, run_concurrently(activity.sparkSession, *builders)))


def broadcast_categories_if_small(
    tables: FeatureTables, count_categories: Callable[[], int]
) -> FeatureTables:
    """Broadcast the category table if it is small enough, to avoid shuffling the matrix by category."""
    if CATEGORY in tables and fits_broadcast(tables[CATEGORY], count_categories()):
        return {**tables, CATEGORY: broadcast(tables[CATEGORY])}
    return tables


def _id_columns(table: DataFrame, grain: Grain) -> list[str]:
    return day_keys(table, ID_COLUMNS if grain is USER_ITEM else grain.keys)


def select_features(
    table: DataFrame, grain: Grain, names: Collection[str]
) -> DataFrame:
    """Select a feature table's id columns and the features in ``names`` that belong to its grain."""
    return table.selectExpr(*_id_columns(table, grain), *grain.among(names))


def assemble_matrix(tables: FeatureTables) -> DataFrame:
    """Left-join the other feature tables to the user-item table. Unmatched rows get null features, never 0.

    Only tables with a broadcast hint are broadcast. Automatic broadcasting is unsafe here: Spark estimates an array's
    size as that of a single element, so it can mistake a large packed table for a small one.
    """
    matrix = tables[USER_ITEM]
    for grain in _JOIN_ORDER:
        if grain in tables:
            matrix = lookup_join(
                matrix.hint("merge"),
                tables[grain],
                _id_columns(tables[grain], grain),
                "left",
            )
    return matrix


def feature_matrix(
    activity: DataFrame, scope: CatalogScope, as_of: date, names: FeatureNames = None
) -> DataFrame:
    """Return each candidate's id columns and one column per feature in ``names`` (all 502 if None)."""
    return assemble_matrix(
        broadcast_categories_if_small(
            feature_tables(activity, scope, as_of, names), scope.categories.count
        )
    )


def vector(names: Sequence[str], element_type: str = "FLOAT") -> str:
    """Return SQL that packs the named features into an array, preserving nulls."""
    return f"CAST(array({', '.join(names)}) AS ARRAY<{element_type}>)"


def _assemble_packed(
    tables: FeatureTables, names: Collection[str], element_type: str
) -> DataFrame:
    """Assemble the matrix with one ``<prefix>features`` array column per grain.

    Features are packed before joining, so the joins shuffle a few compact columns rather than hundreds.
    """
    packed = {}
    for grain in get_required_grains(names):
        table = tables[grain]
        array_sql = vector(grain.among(names), element_type)
        packed[grain] = table.selectExpr(
            *_id_columns(table, grain), f"{array_sql} AS {grain.prefix}features"
        )
    return assemble_matrix(packed)


def _feature_array_sql(grain: Grain, names: Collection[str], element_type: str) -> str:
    """Return SQL for a grain's feature array, defaulting to an array of nulls for unmatched rows."""
    return f"coalesce({grain.prefix}features, array_repeat(CAST(NULL AS {element_type}), {len(grain.among(names))}))"


def build_packed_matrix(tables: FeatureTables) -> DataFrame:
    """Build the full matrix with one non-null array per grain, with elements ordered by feature name."""
    names = [
        name for grain, table in tables.items() for name in grain.among(table.columns)
    ]
    packed = _assemble_packed(tables, names, "DOUBLE")
    array_exprs = (
        f"{_feature_array_sql(grain, names, 'DOUBLE')} AS {grain.prefix}features"
        for grain in GRAINS
    )
    return packed.selectExpr(*_id_columns(packed, USER_ITEM), *array_exprs)


def feature_vectors(tables: FeatureTables, manifest: Sequence[str]) -> DataFrame:
    """Build the model input: each candidate's ids and ``features`` in manifest order, as nullable 32-bit floats."""
    packed = _assemble_packed(tables, manifest, "FLOAT")
    if tuple(manifest) == FEATURES:
        features_sql = f"concat({', '.join(_feature_array_sql(grain, manifest, 'FLOAT') for grain in GRAINS)})"
    else:
        element_exprs = {
            name: f"get({grain.prefix}features, {index})"
            for grain in GRAINS
            for index, name in enumerate(grain.among(manifest))
        }
        features_sql = vector([element_exprs[name] for name in manifest])
    return packed.selectExpr(
        *_id_columns(packed, USER_ITEM), f"{features_sql} AS features"
    )


def unpack_features(vectors: DataFrame, manifest: Sequence[str]) -> DataFrame:
    """Replace the ``features`` array with one named column per element."""
    other_cols = [name for name in vectors.columns if name != "features"]
    return vectors.selectExpr(
        *other_cols,
        *(f"get(features, {index}) AS {name}" for index, name in enumerate(manifest)),
    )


def pair_activity_shares(matrix: DataFrame) -> DataFrame:
    """Compute each pair's share of its user's and user-category's 10-day decayed counts. Requires ``SHARE_INPUTS``."""
    share_exprs = [
        f"try_divide(ui_d10_{name}, {grain.prefix}d10_{name}) AS ui_d10_{name}_of_{grain.name}"
        for grain in (USER, USER_BY_CATEGORY)
        for name in _DECAYED_MEASURES
    ]
    return matrix.selectExpr(*ID_COLUMNS, *share_exprs)


def relative_recency(matrix: DataFrame, user_recency: DataFrame) -> DataFrame:
    """Subtract the user's recencies from each pair's item and category recencies. Requires ``RECENCY_INPUTS``."""
    recencies = matrix.selectExpr(
        "*", overall_recency_sql("ui_"), overall_recency_sql("uc_")
    )
    relative_exprs = [
        f"{prefix}{name}_hours - u_{name}_hours AS {prefix}{name}_hours_rel"
        for prefix in ("ui_", "uc_")
        for name in [*BEHAVIORS, "any"]
    ]
    joined = lookup_join(recencies, user_recency, ["user_id"], "left")
    return joined.selectExpr(
        *ID_COLUMNS, "ui_any_hours", "uc_any_hours", *relative_exprs
    )
