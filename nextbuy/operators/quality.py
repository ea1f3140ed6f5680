"""Data quality checks for the input tables."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    count,
    count_if,
    expr,
    length,
    lit,
    struct,
    when,
)
from pyspark.sql.types import StringType, StructField

from nextbuy.config import CUSTOMER_KEY
from nextbuy.functions.aggregates import total
from nextbuy.functions.rows import create_literal_df, alias_columns, stack_rows
from nextbuy.operators.joins import union_all


class BadKeyError(ValueError):
    """Raised when a table that should have one row per customer has a null or duplicate key."""


def require_unique_keys(
    tables: Mapping[str, DataFrame], key: str = CUSTOMER_KEY
) -> None:
    """Raise ``BadKeyError`` on any null or duplicate key. All tables are validated in one job."""
    keys = union_all(
        df.select(lit(name).alias("table"), key) for name, df in tables.items()
    )
    key_counts = keys.groupBy("table", key).agg(count("*").alias("n_rows"))
    violations = key_counts.filter(F.col(key).isNull() | (F.col("n_rows") > 1))
    violation = violations.agg(F.min(struct("table", key, "n_rows"))).first()[0]
    if violation:
        table, value, n_rows = violation
        detail = f"a null {key}" if value is None else f"{key} {value}"
        raise BadKeyError(
            f"{table} must hold each customer once, but {n_rows} row(s) have {detail}"
        )


def table_checks(
    tables: Mapping[str, DataFrame],
    day_columns: Mapping[str, str],
    expected_days: tuple[int, int],
    register: str,
    key: str = CUSTOMER_KEY,
) -> DataFrame:
    """Count null keys, duplicate keys, duplicate rows and out-of-range days exactly, per table.

    Tables in ``day_columns`` are event logs; the others need unique, non-null keys for ``keys_ok``.
    ``n_without_profile`` counts customers missing from the reference table named by ``register``.
    """

    def count_by_customer(name: str, df: DataFrame) -> DataFrame:
        in_range = (
            F.col(day_columns[name]).between(*expected_days)
            if name in day_columns
            else True
        )
        row_counts = df.groupBy(*df.columns).agg(count("*").alias("_copies"))
        return row_counts.groupBy(key).agg(
            lit(name).alias("table_name"),
            F.sum("_copies").alias("rows"),
            count("*").alias("distinct_rows"),
            F.sum(when(lit(in_range), 0).otherwise(F.col("_copies"))).alias(
                "stray_days"
            ),
        )

    name = F.col("table_name")
    n_rows = F.col("rows")
    has_key = F.col(key).isNotNull()
    placeholder_df = create_literal_df(
        tables[register].sparkSession, ({"table_name": t} for t in tables)
    )
    customers = union_all(
        [*(count_by_customer(*table) for table in tables.items()), placeholder_df]
    )
    is_log = name.isin(*day_columns)
    counts = {
        "n_rows": total(n_rows),
        "n_null_keys": total(when(~has_key, n_rows)),
        "n_customers": count(key),
        "n_repeated_keys": count_if(has_key & (n_rows > 1)),
        "n_without_profile": count_if(has_key & ~F.col("registered")),
        "n_repeated_rows": total(n_rows - F.col("distinct_rows")),
        "n_stray_days": when(is_log, total("stray_days")),
    }
    # After aggregation, each customer has at most one row per table.
    registered = bool_or(name == register).over(Window.partitionBy(key))
    return (
        customers.withColumn("registered", registered)
        .groupBy("table_name")
        .agg(*alias_columns(counts))
        .withColumn(
            "keys_ok", is_log | (F.col("n_null_keys") + F.col("n_repeated_keys") == 0)
        )
    )


def column_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute row, null and exact distinct counts per column, plus character counts for strings.

    All tables are unpivoted and aggregated together, keyed by column index and typed value.
    """
    columns = [(table, field) for table, df in tables.items() for field in df.schema]
    types = list(
        dict.fromkeys([StringType(), *(field.dataType for _, field in columns)])
    )
    value_cols = [f"value_{i}" for i in range(len(types))]

    def build_cell(column_index: int, field: StructField) -> dict[str, object]:
        values = [
            F.col(field.name) if t == field.dataType else lit(None).cast(t)
            for t in types
        ]
        return {"number": column_index, **dict(zip(value_cols, values))}

    unpivoted = union_all(
        df.select(
            stack_rows(
                build_cell(i, f)
                for i, (table, f) in enumerate(columns)
                if table == name
            )
        )
        for name, df in tables.items()
    )
    is_null = expr(" AND ".join(f"{col} IS NULL" for col in value_cols))
    frequency = F.col("count")
    counts = {
        "n_rows": F.sum(frequency),
        "n_null": F.sum(when(is_null, frequency)),
        "n_distinct": count_if(~is_null),
        "n_chars": F.sum(length(value_cols[0]) * frequency),
    }
    profile = (
        unpivoted.groupBy("number", *value_cols)
        .count()
        .groupBy("number")
        .agg(*alias_columns(counts))
    )
    column_metadata = create_literal_df(
        unpivoted.sparkSession,
        (
            {
                "number": i,
                "table_name": table,
                "column_name": f.name,
                "text": f.dataType == types[0],
            }
            for i, (table, f) in enumerate(columns)
        ),
    )
    return (
        column_metadata.join(profile, "number", "left")
        .fillna(0, list(counts))
        .withColumn("n_chars", when(F.col("text"), F.col("n_chars")))
        .drop("number", "text")
    )
