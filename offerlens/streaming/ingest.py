"""Ingest the event feed into an event table and a quarantine."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, struct
from pyspark.sql.streaming import DataStreamWriter

from offerlens.functions.numbers import money_sum
from offerlens.operators.cleaning import normalize_events
from offerlens.schemas import LINES_SCHEMA
from offerlens.sources import json_lines
from offerlens.sources.json_lines import TRANSCRIPT_FEED
from offerlens.sources.versioned import AppendTable, drop_already_stored_lines
from offerlens.streaming.job import StreamJob


class EventIngest(StreamJob):
    """Consumes a stream of (line_id, file_name, line) and stores each line once, with its validation status.

    Lines are deduplicated on line_id, keeping the earliest delivery and breaking ties within a batch by
    file name. Lines with a null id are all kept. Events and quarantined lines are stored in the same
    table, so they are committed atomically.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        schema = {
            **LINES_SCHEMA,
            **TRANSCRIPT_FEED.columns,
            "reason": "string",
            "status": "string",
        }
        self._lines = AppendTable(
            spark, f"{folder}/lines", schema, sort_by=["status", "line_id"]
        )

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        return stream.select(*LINES_SCHEMA).writeStream.foreachBatch(self._take_in)

    def events(self) -> DataFrame:
        """Return the accepted events, flattened, with their line_id."""
        accepted_df = json_lines.get_accepted_lines(
            self._lines.batches(), TRANSCRIPT_FEED
        )
        return normalize_events(json_lines.to_transcript(accepted_df), "line_id")

    def quarantine(self) -> DataFrame:
        """Return the rejected lines with their rejection reason and raw text."""
        return json_lines.rejected_lines({TRANSCRIPT_FEED: self._lines.batches()})

    def read(self) -> DataFrame:
        """Return per-file ingestion stats: line counts by status, event time range and total amount."""
        return (
            self._lines.batches()
            .groupBy("file_name")
            .agg(
                count("*").alias("lines"),
                *[
                    count_if(col("status") == status).alias(status)
                    for status in ("accepted", "rejected", "blank")
                ],
                F.min("time").alias("first_hour"),
                F.max("time").alias("last_hour"),
                money_sum("amount").alias("amount"),
            )
        )

    def _take_in(self, lines: DataFrame, batch_id: int) -> None:
        unseen_df = drop_already_stored_lines(
            lines.filter("line_id IS NOT NULL"), self._lines.batches(last=batch_id - 1)
        )
        deduplicated_df = unseen_df.groupBy("line_id").agg(
            F.min(struct("file_name", "line")).alias("first")
        )
        new_lines = deduplicated_df.select("line_id", "first.*").unionByName(
            lines.filter("line_id IS NULL")
        )
        self._lines.write(json_lines.parse_lines(new_lines, TRANSCRIPT_FEED), batch_id)
