"""Streaming ingestion of branch CSV lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from nextbuy.sources.csv_lines import OUTCOME, LineStore, classify_lines
from nextbuy.streaming.base import StreamJob


class LineIngest(StreamJob):
    """Appends each line to the typed table or the quarantine, and reports per-file counts.

    Spark's file sink commits each batch to both atomically and exactly once.
    """

    @property
    def store(self) -> LineStore:
        return LineStore(self.spark, [f"{self.folder}/lines"])

    def read(self) -> DataFrame:
        return self.store.file_accounts()

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        writer = (
            classify_lines(stream).writeStream.format("parquet").partitionBy(OUTCOME)
        )
        return writer.option("path", *self.store.paths)
