"""Predicates and time expressions for flattened events."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, when

from offerlens.schemas import OFFER_EVENTS, TRANSACTION

HOURS_PER_DAY = 24

# The offer table uses hour 0 as a sentinel for "never", so events at hour 0 are shifted by half an hour.
HOUR_ZERO_REPLACEMENT = 0.5


def is_event(name: str) -> Column:
    """Return whether the event name equals `name`."""
    return col("event") == name


def is_purchase() -> Column:
    """Return whether the event is a transaction, with or without an amount."""
    return is_event(TRANSACTION)


def is_monetary_event() -> Column:
    """Return whether the event contributes to a customer's purchase count, spend or rewards."""
    return is_purchase() | col("amount").isNotNull() | col("rewarded").isNotNull()


def is_offer_event() -> Column:
    """Return whether the event is an offer receipt, view or completion with a non-null offer id."""
    return col("event").isin(*OFFER_EVENTS) & col("id").isNotNull()


def event_index(names: Sequence[str]) -> Column:
    """Return the zero-based index of the event name in `names`, or null if it is not listed."""
    when_clauses = " ".join(
        f"WHEN '{name}' THEN {index}" for index, name in enumerate(names)
    )
    return expr(f"CASE event {when_clauses} END")


def event_hour() -> Column:
    """Return the event hour as stored in the offer table, where 0 is reserved for "never"."""
    return when(col("time") == 0, HOUR_ZERO_REPLACEMENT).otherwise(col("time"))


def expiry_hour(received_col: str) -> Column:
    """The hour at which an offer received at hour `received` closes."""
    return col(received_col) + col("duration") * HOURS_PER_DAY


def cumulative_window(ordered_window: WindowSpec) -> WindowSpec:
    """Frame an ordered window from the start of the partition through the current row."""
    return ordered_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def funnel_event_counts(
    count_if: Callable[[Column], Column] = F.count_if,
) -> list[Column]:
    """Return aggregates that count the raw `received`, `viewed` and `completed` events, before attribution."""
    return [
        count_if(is_event(name)).alias(name.removeprefix("offer "))
        for name in OFFER_EVENTS
    ]
