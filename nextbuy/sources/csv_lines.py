"""Parsing, validation and quarantine of raw CSV lines from branch offices.

The input has one row per line (``file_name``, ``line_no``, ``line_text``). Lines are parsed
independently, so a malformed line cannot affect others and large files are processed in parallel.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    get,
    lit,
    posexplode,
    size,
    trim,
    when,
)
from pyspark.sql.types import StringType, StructField, StructType

from nextbuy.config import CUSTOMER_KEY
from nextbuy.functions import csv_fields
from nextbuy.functions.rows import alias_columns
from nextbuy.sources import folders
from nextbuy.sources.schemas import BRANCH_CSV_SCHEMA

OUTCOME = "outcome"
SKIPPED = "skipped"
ACCEPTED = "accepted"
REJECTED = "rejected"

_LOCATION_COLUMNS = ("file_name", "line_no")
_REJECTION_COLUMNS = ("line_text", "reason", "bad_column")


def classify_lines(
    lines_df: DataFrame, schema: StructType = BRANCH_CSV_SCHEMA
) -> DataFrame:
    """Assign each line an outcome, along with its typed values or rejection reason.

    Headers and blank lines are skipped. The reason is the first failed check out of ``quoting``,
    ``field_count`` and ``bad_value``; the last also reports the leftmost invalid column.
    """
    text, parts = col("line_text"), col("parts")
    raw_cols = {
        f"{name}_text": trim(get(parts, i)) for i, name in enumerate(schema.names)
    }
    typed_cols = {
        f.name: csv_fields.parse_number_strict(col(f"{f.name}_text"), f.dataType)
        for f in schema
    }
    parse_failures = [
        when(col(name).isNull() & ~csv_fields.is_missing(col(f"{name}_text")), name)
        for name in typed_cols
    ]
    reason = (
        when(parts.isNull(), "quoting")
        .when(size(parts) != len(schema), "field_count")
        .when(col("bad_column").isNotNull(), "bad_value")
    )
    outcome = (
        when((col("line_no") == 1) | csv_fields.is_blank(text), SKIPPED)
        .when(col("reason").isNull(), ACCEPTED)
        .otherwise(REJECTED)
    )
    classified_df = (
        lines_df.withColumn("parts", csv_fields.split_fields(text))
        .withColumns(raw_cols)
        .withColumns(typed_cols)
        .withColumn(
            "bad_column", when(size(parts) == len(schema), coalesce(*parse_failures))
        )
        .withColumn("reason", reason)
        .withColumn(OUTCOME, outcome)
    )
    return classified_df.select(
        *_LOCATION_COLUMNS,
        *alias_columns(
            {name: when(col(OUTCOME) == ACCEPTED, col(name)) for name in typed_cols}
        ),
        *alias_columns(
            {
                name: when(col(OUTCOME) == REJECTED, col(name))
                for name in _REJECTION_COLUMNS
            }
        ),
        OUTCOME,
    )


@dataclass(frozen=True)
class LineStore:
    """Parquet storage for the typed table and the quarantine, partitioned by outcome.

    A single write populates both, so each line is parsed once and the two stay consistent.
    """

    spark: SparkSession
    paths: Sequence[str]
    fields: StructType = field(default_factory=lambda: BRANCH_CSV_SCHEMA)

    @classmethod
    def load(
        cls, lines_df: DataFrame, folder: str, schema: StructType = BRANCH_CSV_SCHEMA
    ) -> LineStore:
        """Write the lines as a new version in ``folder``, so reruns do not duplicate rows."""
        spark = lines_df.sparkSession
        path = f"{folder}/{folders.next_version_name(spark, folder)}"
        classify_lines(lines_df, schema).write.partitionBy(OUTCOME).parquet(path)
        folders.mark_complete(spark, path)
        return cls.newest(spark, folder, schema)

    @classmethod
    def newest(
        cls, spark: SparkSession, folder: str, schema: StructType = BRANCH_CSV_SCHEMA
    ) -> LineStore:
        """Open the latest complete version in ``folder``."""
        path = folders.get_latest_complete_version(spark, folder)
        if path is None:
            raise FileNotFoundError(f"{folder} holds no complete load")
        return cls(spark, [path], schema)

    @classmethod
    def extend(
        cls, lines_df: DataFrame, folder: str, schema: StructType = BRANCH_CSV_SCHEMA
    ) -> LineStore:
        """Append lines with a new ``(file_name, line_no)`` and return a store over all versions."""
        spark = lines_df.sparkSession
        new_df = lines_df.distinct()
        if version_paths := folders.list_complete_versions(spark, folder):
            new_df = new_df.join(
                cls(spark, version_paths, schema)._read(),
                list(_LOCATION_COLUMNS),
                "left_anti",
            )
        if not version_paths or not new_df.isEmpty():
            version_paths += cls.load(new_df, folder, schema).paths
        return cls(spark, version_paths, schema)

    def typed_table(self) -> DataFrame:
        """Return the accepted lines as typed rows, with their source file and line number."""
        return (
            self._read()
            .filter(col(OUTCOME) == ACCEPTED)
            .select(*_LOCATION_COLUMNS, *self.fields.names)
        )

    def quarantine(self) -> DataFrame:
        """Return the rejected lines with their raw text and rejection reason."""
        return (
            self._read()
            .filter(col(OUTCOME) == REJECTED)
            .select(*_LOCATION_COLUMNS, *_REJECTION_COLUMNS)
        )

    def file_accounts(self, key_col: str = CUSTOMER_KEY) -> DataFrame:
        """Return per-file counts of lines by outcome and of accepted rows with a null key."""
        outcome = col(OUTCOME)
        counts = {
            "n_lines": count("*"),
            **{
                f"n_{name}": count_if(outcome == name)
                for name in (SKIPPED, ACCEPTED, REJECTED)
            },
            "n_null_keys": count_if((outcome == ACCEPTED) & col(key_col).isNull()),
        }
        return self._read().groupBy("file_name").agg(*alias_columns(counts))

    def _read(self) -> DataFrame:
        location_fields = StructType().add("file_name", "string").add("line_no", "long")
        string_fields = [
            StructField(name, StringType()) for name in (*_REJECTION_COLUMNS, OUTCOME)
        ]
        schema = StructType([*location_fields, *self.fields, *string_fields])
        return reduce(
            DataFrame.union, map(self.spark.read.schema(schema).parquet, self.paths)
        )


def infer_line_schemas(lines_df: DataFrame) -> DataFrame:
    """Infer the narrowest type that fits all values of each header column, per file.

    Only lines with valid quoting and the header's field count are used. Values are aggregated by
    file, field count and position first, so only the aggregates are joined to the headers.
    """
    is_header = col("line_no") == 1
    join_keys = ["file_name", "width", "position"]

    def explode_fields(df: DataFrame) -> DataFrame:
        text = col("line_text")
        return (
            df.filter(~csv_fields.is_blank(text))
            .select("file_name", csv_fields.split_fields(text).alias("parts"))
            .withColumn("width", size("parts"))
            .select(
                "file_name", "width", posexplode("parts").alias("position", "content")
            )
            .withColumn("content", trim("content"))
        )

    headers_df = lines_df.filter(is_header).withColumn(
        "line_text", csv_fields.strip_bom(col("line_text"))
    )
    type_names = lit(
        [data_type.simpleString() for data_type in csv_fields.INFERRED_TYPES]
    )
    column_stats_df = (
        explode_fields(lines_df.filter(~is_header))
        .withColumn("fit", csv_fields.infer_type_index(col("content")))
        .groupBy(*join_keys)
        .agg(
            F.max("fit").alias("widest_fit"),
            count("fit").alias("n_values"),
            count_if(col("fit").isNull()).alias("n_missing"),
        )
    )
    return (
        explode_fields(headers_df)
        .join(column_stats_df, join_keys, "left")
        .fillna(0, ["n_values", "n_missing"])
        .select(
            "file_name",
            (col("position") + 1).alias("column_no"),
            col("content").alias("column_name"),
            type_names[csv_fields.column_type(col("widest_fit"))].alias(
                "inferred_type"
            ),
            "n_values",
            "n_missing",
        )
    )
