"""Ground-truth daily purchases and the training rows labelled with them."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit

from cartcast.functions.behavior import BUY
from cartcast.operators.events import PAIR_KEY, filter_behavior, normalize_events
from cartcast.operators.ordered import seeded_shuffle
from cartcast.operators.replay import AS_OF_COLUMN, day_keys

SHUFFLE_SEED = 2023


def get_purchased_pairs(
    event_log: DataFrame, end_date: date, days: int = 1
) -> DataFrame:
    """Return the distinct user-item pairs purchased on each ``as_of`` day, including unlisted items.

    Covers the ``days`` days up to and including ``end_date``.
    """
    purchases = filter_behavior(
        normalize_events(event_log, end_date + timedelta(days=1), days), BUY
    )
    return purchases.selectExpr(f"event_date AS {AS_OF_COLUMN}", *PAIR_KEY).distinct()


def with_label(df: DataFrame, purchased_pairs: DataFrame) -> DataFrame:
    """Add ``label``: 1 if the row's pair is among the distinct ``purchased_pairs`` for its day, else 0."""
    keys = day_keys(df, PAIR_KEY)
    labelled = df.join(
        purchased_pairs.select(*keys, lit(1).alias("label")), keys, "left"
    )
    return labelled.withColumn("label", coalesce("label", lit(0)))


def row_id(split: str) -> str:
    return f"concat_ws('_', '{split}', string(user_id), string(item_id))"


def shuffle_training_rows(labelled: DataFrame, seed: int = SHUFFLE_SEED) -> DataFrame:
    """Shuffle rows deterministically and replace user and item ids with ``row_id`` so a model cannot memorize them."""
    other_cols = [name for name in labelled.columns if name not in PAIR_KEY]
    return seeded_shuffle(
        labelled.selectExpr(f"{row_id('train')} AS row_id", *other_cols),
        ["row_id"],
        seed,
        "shuffle_pos",
    )
