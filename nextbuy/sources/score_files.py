"""Reading and validation of externally produced customer score files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct, when
from pyspark.sql.types import DataType

from nextbuy.config import CUSTOMER_KEY
from nextbuy.sources.csv_files import column_named, parse_value, scan_csv_text
from nextbuy.sources.tables import Source

REJECTION_REASON_COLUMN = "rejected_for"


def read_scores(
    spark: SparkSession,
    source: Source,
    key_col: str,
    score_col: str,
    label_col: str,
    key_type: DataType,
) -> DataFrame:
    """Read each row's typed key, ``score`` and ``label``, adding a rejection reason if invalid.

    The original row is preserved in the ``given`` struct. Column names are matched
    case-insensitively. Labels that are missing or not 0 or 1 become null.
    """
    raw_df = (
        scan_csv_text(spark, source.path)
        if source.is_csv
        else spark.read.parquet(source.path)
    )
    columns = {name.lower(): column_named(name) for name in raw_df.columns}
    missing = [name for name in (key_col, score_col) if name.lower() not in columns]
    if missing:
        raise ValueError(f"{source.path} lacks the columns {', '.join(missing)}")
    label_value = columns.get(label_col.lower(), lit(None)).try_cast("double")
    typed_df = raw_df.select(
        struct("*").alias("given"),
        parse_value(columns[key_col.lower()].cast("string"), key_type).alias(
            CUSTOMER_KEY
        ),
        columns[score_col.lower()].try_cast("double").alias("score"),
        when(label_value.isin(0, 1), label_value.cast("int")).alias("label"),
    )
    is_bad_score = col("score").isNull() | ~col("score").between(0, 1)
    reason = when(col(CUSTOMER_KEY).isNull(), "no_customer").when(
        is_bad_score, "bad_score"
    )
    return typed_df.withColumn(REJECTION_REASON_COLUMN, reason)
