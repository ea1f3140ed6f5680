"""Write a single named CSV file that preserves a template's header, field text and row order."""

from __future__ import annotations

import csv
import io
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, from_csv, when
from pyspark.sql.types import StructType

from nextbuy.config import CUSTOMER_KEY
from nextbuy.operators.ranking import with_rank
from nextbuy.sources import folders
from nextbuy.sources.csv_files import (
    DIALECT,
    ROW_POSITION,
    column_named,
    read_header,
    parse_value,
    row_position,
    scan_csv_text,
)
from nextbuy.sources.tables import Source
from nextbuy.workspace import materialize, new_scratch_folder


@dataclass(frozen=True)
class Template:
    """An output template: ``rows`` holds the raw values in columns ``names``, plus row position."""

    header: list[str]
    names: list[str]
    rows: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, source: Source) -> Template:
        """Read a template from ``source``. Files in a folder are ordered by name."""
        if source.is_csv:
            header = read_header(spark, source.path)
            rows = scan_csv_text(
                spark, source.path, columns=source.columns, with_place=True
            )
        else:
            source_df = spark.read.parquet(source.path)
            header = source_df.columns
            names = source.columns.names_for(source_df.columns)
            rows = source_df.select("*", row_position()).toDF(*names, ROW_POSITION)
        return cls(header, rows.drop(ROW_POSITION).columns, materialize(rows))

    def write_filled(self, results_df: DataFrame, path: str) -> None:
        """Fill the template from ``results_df``, joined by customer key, and overwrite ``path``.

        Rows are sorted and written in parallel. The part files are then concatenated as raw bytes
        into a single file, which is renamed to ``path`` once complete.
        """
        spark = results_df.sparkSession
        key_field = results_df.schema[CUSTOMER_KEY]
        join_key = parse_value(col(CUSTOMER_KEY).cast("string"), key_field.dataType)
        template_df = self.rows.withColumn("_key", join_key).drop(
            *results_df.drop(CUSTOMER_KEY).columns
        )
        filled_df = template_df.join(
            results_df.withColumnRenamed(CUSTOMER_KEY, "_key"), "_key", "left"
        )
        parts_dir = new_scratch_folder(spark, "lines")
        sorted_df = (
            materialize(filled_df)
            .orderBy(ROW_POSITION)
            .select(*map(column_named, self.names))
        )
        sorted_df.write.csv(
            parts_dir, **DIALECT | {"header": False}, compression="none", lineSep="\n"
        )
        folders.remove_at_exit(spark, parts_dir)

        header_buffer = io.StringIO()
        csv.writer(header_buffer, lineterminator="\n").writerow(self.header)
        folders.concatenate(spark, header_buffer.getvalue().encode(), parts_dir, path)

    def lines_of(self, path: str, schema: StructType) -> DataFrame:
        """Read an output file's lines, numbered from 1, parsing ``schema`` fields in data rows."""
        lines_df = self.rows.sparkSession.read.text(path).select(
            "value", row_position()
        )
        string_schema = ", ".join(f"field_{i} string" for i in range(len(self.names)))
        row = when(
            col("line_no") > 1, from_csv("value", string_schema, {"escape": '"'})
        )
        raw_columns = {
            name.lower(): row[f"field_{i}"] for i, name in enumerate(self.names)
        }
        parsed_columns = [
            parse_value(raw_columns[f.name], f.dataType).alias(f.name) for f in schema
        ]
        numbered_df = with_rank(lines_df, [ROW_POSITION], "line_no")
        return numbered_df.select(
            "line_no", col("value").alias("line_text"), *parsed_columns
        )
