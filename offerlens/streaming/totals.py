"""Maintain running totals of spend and paid rewards per person."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit
from pyspark.sql.streaming import DataStreamWriter

from offerlens.operators.cleaning import normalize_events
from offerlens.operators.customers import spend_aggregates
from offerlens.sources.versioned import UpsertTable
from offerlens.streaming.job import StreamJob

TOTALS_SCHEMA = {
    "person": "string",
    "events": "bigint",
    "transactions_num": "bigint",
    "total_amount": "double",
    "reward_recorded": "double",
    "last_hour": "int",
}


class CustomerTotals(StreamJob):
    """Consumes the event stream and maintains one row per person, upserting only the people in each batch.

    Profiles are joined at read time to avoid scanning the member table on every batch.
    """

    def __init__(self, profiles: DataFrame, folder: str):
        super().__init__(profiles.sparkSession, folder)
        self._members = profiles.select("person", lit(True).alias("has_profile"))
        self._totals = UpsertTable(
            self.spark, f"{folder}/totals", TOTALS_SCHEMA, ["person"]
        )

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        by_person = normalize_events(stream).groupBy("person")
        totals = by_person.agg(
            count("*").alias("events"),
            *spend_aggregates(),
            F.max("time").alias("last_hour"),
        )
        return totals.writeStream.outputMode("update").foreachBatch(self._totals.write)

    def read(self) -> DataFrame:
        """Return the totals for every person seen so far, with a `has_profile` membership flag."""
        totals = (
            self._totals.read()
            .join(self._members, "person", "left")
            .fillna({"has_profile": False})
        )
        return totals.select("person", "has_profile", *list(TOTALS_SCHEMA)[1:])
