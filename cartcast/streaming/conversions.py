"""Match add-to-cart events to purchases within the next 24 hours, regardless of arrival order."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from cartcast.functions.behavior import BUY, CART
from cartcast.operators.events import PAIR_KEY, filter_behavior, normalize_events
from cartcast.sources.store import TableFolder
from cartcast.streaming.job import StreamJob, create_upsert_job

_CONVERSION_WINDOW_HOURS = 24


def build_hour_masks(events: DataFrame) -> DataFrame:
    """Build ``carts`` and ``buys`` bitmasks per pair and ``day``, where bit h marks an event h hours after midnight.

    Each purchase is also recorded in the previous day's mask, since it may convert that day's cart events. This keeps
    the state at two integers per pair and day regardless of event volume, and avoids a stream-stream join.
    """
    return (
        filter_behavior(events, CART, BUY)
        .withColumn(
            "days_back", expr(f"explode(if(behavior = {BUY}, array(0, 1), array(0)))")
        )
        .withColumn("bit", expr("shiftleft(1L, hour(ts) + 24 * days_back)"))
        .groupBy(*PAIR_KEY, expr("date_sub(event_date, days_back) AS day"))
        .agg(
            expr(f"bit_or(if(behavior = {CART}, bit, 0)) AS carts"),
            expr(f"bit_or(if(behavior = {BUY}, bit, 0)) AS buys"),
        )
    )


def match_carts_to_purchases(masks: DataFrame) -> DataFrame:
    """Return one row per pair and cart hour, with the earliest purchase 0 to 24 hours later, if any."""
    window_mask_expr = (
        f"shiftright(buys, hour) & {2 ** (_CONVERSION_WINDOW_HOURS + 1) - 1}"
    )
    lowest_set_bit_expr = (
        "if(in_reach = 0, NULL, bit_count((in_reach & -in_reach) - 1))"
    )
    return (
        masks.filter("carts <> 0")
        .selectExpr("*", "explode(sequence(0, 23)) AS hour")
        .filter("getbit(carts, hour) = 1")
        .withColumn(
            "cart_ts", expr("CAST(day AS TIMESTAMP_NTZ) + make_dt_interval(0, hour)")
        )
        .withColumn("in_reach", expr(window_mask_expr))
        .withColumn("hours_to_buy", expr(lowest_set_bit_expr))
        .selectExpr(
            *PAIR_KEY,
            "cart_ts",
            "cart_ts + make_dt_interval(0, hours_to_buy) AS buy_ts",
            "hours_to_buy",
        )
    )


def cart_conversions(log: DataFrame, folder: TableFolder) -> StreamJob:
    """Create a job that tracks cart conversions. A null ``buy_ts`` means abandoned, unless a late purchase arrives."""
    return create_upsert_job(
        match_carts_to_purchases(build_hour_masks(normalize_events(log))),
        folder,
        [*PAIR_KEY, "cart_ts"],
    )
