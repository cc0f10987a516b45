"""Monitor each offer's activity in sliding windows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, when
from pyspark.sql.streaming import DataStreamWriter

from offerlens.functions.events import funnel_event_counts, is_event, is_offer_event
from offerlens.functions.numbers import money_sum
from offerlens.operators.cleaning import normalize_events
from offerlens.operators.skew import join_offer_terms
from offerlens.schemas import COMPLETED
from offerlens.sources.versioned import UpsertTable
from offerlens.streaming.job import StreamJob

ACTIVITY_SCHEMA = {
    "window_start": "int",
    "id": "string",
    "offer_type": "string",
    "received": "bigint",
    "viewed": "bigint",
    "completed": "bigint",
    "reward_recorded": "double",
}


def aggregate_offer_activity(
    events: DataFrame,
    portfolio: DataFrame,
    window_hours: int = 24,
    slide_hours: int = 6,
) -> DataFrame:
    """Aggregate funnel counts and paid rewards per portfolio offer and sliding window, in batch or streaming mode."""
    window = F.window(
        expr("timestamp_seconds(time * 3600L)"),
        f"{window_hours} hours",
        f"{slide_hours} hours",
    )
    return (
        join_offer_terms(
            events.filter(is_offer_event()), portfolio, "offer_type", how="inner"
        )
        .groupBy(window, "id", "offer_type")
        .agg(
            *funnel_event_counts(),
            money_sum(when(is_event(COMPLETED), col("rewarded"))).alias(
                "reward_recorded"
            ),
        )
        .withColumn("window_start", expr("int(unix_seconds(window.start) div 3600)"))
        .select(*ACTIVITY_SCHEMA)
    )


class OfferActivity(StreamJob):
    """Consumes the event stream and upserts the output of `aggregate_offer_activity` into a table."""

    def __init__(self, portfolio: DataFrame, folder: str):
        super().__init__(portfolio.sparkSession, folder)
        self._portfolio = portfolio
        self._windows = UpsertTable(
            self.spark, f"{folder}/windows", ACTIVITY_SCHEMA, ["window_start", "id"]
        )

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        activity_df = aggregate_offer_activity(
            normalize_events(stream), self._portfolio
        )
        return activity_df.writeStream.outputMode("update").foreachBatch(
            self._windows.write
        )

    def read(self) -> DataFrame:
        """Return the totals for every window and offer with at least one event."""
        return self._windows.read()
