"""Order each person's events, and look up one person's history."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, count, row_number

from offerlens.functions.events import event_index
from offerlens.operators.skew import apply_with_skew_handling, explode_copies
from offerlens.schemas import COMPLETED, RECEIVED, TRANSACTION, VIEWED

EVENT_COLUMNS = ("time", "event", "id", "amount", "rewarded")

# Logical order of event types, used to break ties within the same hour.
_EVENT_TYPE_ORDER = (RECEIVED, VIEWED, TRANSACTION, COMPLETED)


def _tiebreak_order() -> list[Column]:
    return [
        asc_nulls_last(key)
        for key in (event_index(_EVENT_TYPE_ORDER), "event", "id", "amount", "rewarded")
    ]


def customer_timelines(
    events: DataFrame, hot_keys: Sequence[str] | None = None
) -> DataFrame:
    """Return every event with its consecutive, 1-based `position` in the person's history.

    Most histories need one shuffle and a window. Those of the people in `hot_keys` (detected by sampling
    by default) are numbered across many tasks to avoid skew; both paths produce the same result.
    """
    numbered = apply_with_skew_handling(
        events.select("person", *EVENT_COLUMNS),
        "person",
        _number_with_single_window,
        _number_with_hourly_offsets,
        hot_keys,
    )
    return numbered.select("person", "position", *EVENT_COLUMNS)


def _number_with_single_window(events: DataFrame) -> DataFrame:
    position = row_number().over(
        Window.partitionBy("person").orderBy("time", *_tiebreak_order())
    )
    return events.withColumn("position", position.cast("bigint"))


def _number_with_hourly_offsets(events: DataFrame) -> DataFrame:
    """Number the distinct events within each hour, then offset them by the event count of all earlier hours."""
    # Neither key is ever null, but filtering up front gives both join sides the same subplan, so they share a shuffle.
    valid_events = events.filter("person IS NOT NULL AND time IS NOT NULL")
    distinct_events = valid_events.groupBy("person", *EVENT_COLUMNS).agg(
        count("*").alias("copies")
    )
    running_count = F.sum("events").over(Window.partitionBy("person").orderBy("time"))
    hourly_offsets = (
        distinct_events.groupBy("person", "time")
        .agg(F.sum("copies").alias("events"))
        .select("person", "time", (running_count - col("events")).alias("earlier"))
    )
    running_count_in_hour = F.sum("copies").over(
        Window.partitionBy("person", "time").orderBy(*_tiebreak_order())
    )
    numbered = (
        distinct_events.withColumn("through", running_count_in_hour)
        .join(hourly_offsets, ["person", "time"])
        .selectExpr(
            "person",
            *EVENT_COLUMNS,
            "copies",
            "earlier + through - copies + 1 AS position"
        )
    )
    return explode_copies(numbered, ["person"], "position")


def customer_history(
    events: DataFrame, person_id: str, offer_id: str | None = None
) -> DataFrame:
    """Return one person's events in order, optionally filtered to one offer.

    Positions refer to the person's full history. The person filter is pushed down to the file scan.
    """
    history = _number_with_hourly_offsets(events.filter(col("person") == person_id))
    if offer_id is not None:
        history = history.filter(col("id") == offer_id)
    return history.select("person", "position", *EVENT_COLUMNS).orderBy("position")


def offer_history(
    offers: DataFrame, person_id: str, offer_id: str | None = None
) -> DataFrame:
    """Return one person's offer instances ordered by receipt time, optionally filtered to one offer."""
    history = offers.filter(col("person") == person_id)
    if offer_id is not None:
        history = history.filter(col("id") == offer_id)
    return history.orderBy("offer_received_time", "id_unique")
