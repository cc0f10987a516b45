"""Incrementally update the offer table, handling late and out-of-order events."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from offerlens.operators.cleaning import normalize_events
from offerlens.operators.incremental import OfferStore
from offerlens.streaming.job import StreamJob


class OfferAttribution(StreamJob):
    """Consumes the event stream and updates the stored offer table on each micro-batch.

    History is stored in tables rather than per-key streaming state, where a hot key would overload one task.
    """

    def __init__(self, portfolio: DataFrame, folder: str):
        super().__init__(portfolio.sparkSession, folder)
        self._portfolio = portfolio
        self._store = OfferStore(self.spark, folder)

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        return normalize_events(stream).writeStream.foreachBatch(self._take_in)

    def read(self) -> DataFrame:
        """Return the offer table for all events processed so far."""
        return self._store.read(self._portfolio)

    def _take_in(self, events: DataFrame, batch_id: int) -> None:
        self._store.record_batch(events, batch_id)
        self._store.refresh()
