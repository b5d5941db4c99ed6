"""Generate candidates from each user's interactions in the trailing window before the prediction date."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from cartcast.operators.events import (
    ID_COLUMNS,
    PAIR_KEY,
    USER_CATEGORY_KEY,
    filter_trailing_window,
)
from cartcast.operators.scope import CatalogScope

CANDIDATE_DAYS = 5


def candidate_pairs(
    activity: DataFrame,
    scope: CatalogScope,
    as_of: date,
    days: int = CANDIDATE_DAYS,
    per: Sequence[str] = (),
) -> DataFrame:
    """Return one row per user and catalogue item with activity in the window, with its minimum category id there.

    Already purchased pairs are included. ``per`` lists additional grouping keys, such as the shard.
    """
    recent = filter_trailing_window(activity, as_of, days)
    return scope.aggregate_items(
        recent, [*per, *PAIR_KEY], F.min("category_id").alias("category_id")
    ).select(*per, *ID_COLUMNS)


def candidate_user_categories(
    activity: DataFrame,
    scope: CatalogScope,
    as_of: date,
    days: int = CANDIDATE_DAYS,
    per: Sequence[str] = (),
) -> DataFrame:
    """Return one row per user and catalogue category with activity on any item in the window."""
    user_categories = (
        filter_trailing_window(activity, as_of, days)
        .select(*per, *USER_CATEGORY_KEY)
        .distinct()
    )
    return scope.in_categories(user_categories).select(*per, *USER_CATEGORY_KEY)


def candidate_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Diff two candidate sets, returning every pair with its old and new category and its change type (``outcome``)."""
    before = old.withColumnRenamed("category_id", "old_category_id")
    after = new.withColumnRenamed("category_id", "new_category_id")
    outcome = """CASE WHEN old_category_id IS NULL THEN 'added'
                      WHEN new_category_id IS NULL THEN 'expired'
                      WHEN old_category_id <> new_category_id THEN 'recategorized'
                      ELSE 'kept' END"""
    return before.join(after, PAIR_KEY, "full").withColumn("outcome", expr(outcome))


def apply_changes(changes: DataFrame) -> DataFrame:
    """Return the candidate set after applying the inserts, updates and deletes from ``candidate_changes``."""
    return changes.filter("outcome <> 'expired'").selectExpr(
        *PAIR_KEY, "new_category_id AS category_id"
    )
