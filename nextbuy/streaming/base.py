"""Base classes for streaming jobs: checkpointing, triggers and result storage."""

from __future__ import annotations

from abc import ABC, abstractmethod
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from nextbuy.config import CUSTOMER_KEY
from nextbuy.sources import folders
from nextbuy.sources.keyed_table import KeyedTable


@dataclass(frozen=True)
class StreamJob(ABC):
    """A streaming job that stores its checkpoint and results in ``folder``.

    Reusing the folder with a different job type or different parameters raises an error.
    """

    spark: SparkSession
    folder: str

    def start(self, stream: DataFrame, every: str | None = None) -> StreamingQuery:
        """Process available data and stop, or trigger at an interval such as ``"1 minute"``."""
        parameters = {"job": type(self).__name__, **self._parameters()}
        folders.pin_folder_parameters(self.spark, self.folder, parameters)
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = self._writer(stream).option(
            "checkpointLocation", f"{self.folder}/progress"
        )
        return writer.trigger(**trigger).start()

    def run(self, stream: DataFrame, every: str | None = None) -> DataFrame:
        """Resume from the checkpoint, wait for the query to terminate and return the result."""
        self.start(stream, every).awaitTermination()
        return self.read()

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the result as of the last completed batch."""

    def _parameters(self) -> dict[str, object]:
        """Return the parameters that the stored results depend on."""
        return {}

    @abstractmethod
    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        """Apply the job's transformations and configure the sink."""


class UpsertJob(StreamJob):
    """A streaming aggregation whose changed rows are upserted into a stored table.

    Spark's state store holds the running totals and each batch emits their new values rather than
    deltas, so replaying a batch after a restart is idempotent. Aggregation runs before any join
    to avoid skew from high-volume customers. There is no watermark: late rows are always
    counted, and the state holds one row per key.
    """

    key = (CUSTOMER_KEY,)

    @property
    def table(self) -> KeyedTable:
        return KeyedTable(
            self.spark, f"{self.folder}/table", self.key, bucket_by=(CUSTOMER_KEY,)
        )

    def read(self) -> DataFrame:
        return self.table.read()

    @abstractmethod
    def _aggregate(self, stream: DataFrame) -> DataFrame:
        """Compute the running totals per key."""

    def _begin(self, totals: DataFrame) -> None:
        """Initialize the table before any events are processed; ``totals`` is empty."""
        self._apply(totals, "start")

    def _apply(self, totals: DataFrame, tag: str) -> None:
        """Upsert the rows for keys whose totals changed.

        Input partitioned by customer, like the table, produces one file per bucket.
        """
        self.table.upsert(totals, tag)

    def _applies_in_one_pass(self) -> bool:
        """Return whether ``_apply`` fully scans the next batch exactly once, needing no cache."""
        return False

    def _side_table(self, name: str) -> KeyedTable:
        """Return a keyed copy of a static input, so each batch can look up only its customers."""
        return KeyedTable(self.spark, f"{self.folder}/{name}")

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        totals = self._aggregate(stream)
        if not self.table.exists():
            self._begin(self.spark.createDataFrame([], totals.schema).limit(0))
        return totals.writeStream.outputMode("update").foreachBatch(self._store_batch)

    def _store_batch(self, totals: DataFrame, batch_id: int) -> None:
        tag = f"batch-{batch_id}"
        if self._applies_in_one_pass():
            # Each task should hold one bucket, so only sort by bucket if a second one appears.
            # The batch uses the query's cloned session, so the caller's config is unaffected.
            totals.sparkSession.conf.set(
                "spark.sql.maxConcurrentOutputFileWriters", "2"
            )
            self._apply(totals, tag)
            return
        # Cache and count to compute each state partition once, even if a join skips or rereads it.
        totals.persist()
        try:
            if totals.count():
                self._apply(totals, tag)
        finally:
            totals.unpersist()
