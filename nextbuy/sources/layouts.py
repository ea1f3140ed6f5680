"""Parquet table layouts: customer tables bucketed by key and event logs partitioned by day.

Tables with the same bucket count join on the key without a shuffle, and day range filters use
partition pruning. Layout metadata is stored in the table directory, so no metastore is required.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from nextbuy.config import CUSTOMER_KEY
from nextbuy.sources import folders
from nextbuy.sources.csv_files import column_named

_LAYOUT_FILE = "_LAYOUT"


@dataclass(frozen=True)
class Layout:
    """A table's DDL schema and either its bucket count or its day partition column."""

    columns: str
    n_buckets: int | None = None
    day: str | None = None


def read_layout(spark: SparkSession, path: str) -> Layout | None:
    metadata = folders.is_folder(spark, path) and folders.read_json(
        spark, f"{path}/{_LAYOUT_FILE}"
    )
    return Layout(**metadata) if metadata else None


def write_bucketed(df: DataFrame, folder: str, n_buckets: int) -> None:
    """Write one sorted file per customer key bucket, overwriting any existing table."""
    writer = folders.create_overwrite_writer(
        df.repartition(n_buckets, CUSTOMER_KEY), folder, _LAYOUT_FILE
    )
    writer = writer.bucketBy(n_buckets, CUSTOMER_KEY).sortBy(CUSTOMER_KEY)
    with _temp_table_name(df.sparkSession) as name:
        writer.saveAsTable(
            name, "parquet", path=folders.qualify_path(df.sparkSession, folder)
        )
    _write_layout(df, folder, n_buckets=n_buckets)


def write_partitioned_by_day(df: DataFrame, folder: str, day_col: str) -> None:
    """Write one partition per day, overwriting any existing table. Spark splits skewed days."""
    writer = folders.create_overwrite_writer(
        df.hint("rebalance", day_col), folder, _LAYOUT_FILE, f"{day_col}="
    )
    writer.option("partitionOverwriteMode", "static").partitionBy(day_col).parquet(
        folder
    )
    _write_layout(df, folder, day=day_col)


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet file or directory, applying its layout metadata if present."""
    layout = read_layout(spark, path)
    if layout is None:
        return spark.read.parquet(path)
    if layout.day:
        # Spark would silently ignore files outside the partition directories.
        for name in folders.list_folder(spark, path):
            if not name.startswith(("_", ".", f"{layout.day}=")):
                raise ValueError(
                    f"{path} is laid out by {layout.day}, but holds {name!r}"
                )
        schema = StructType.fromDDL(layout.columns)
        return (
            spark.read.schema(schema)
            .parquet(path)
            .select(*map(column_named, schema.names))
        )
    with _temp_table_name(spark) as name:
        location = (
            folders.qualify_path(spark, path).replace("\\", "\\\\").replace("'", "\\'")
        )
        spark.sql(f"""CREATE TABLE {name} ({layout.columns}) USING parquet
            CLUSTERED BY ({CUSTOMER_KEY}) SORTED BY ({CUSTOMER_KEY}) INTO {layout.n_buckets} BUCKETS
            LOCATION '{location}'""")
        return spark.table(name)


def _write_layout(df: DataFrame, folder: str, **layout_kwargs: object) -> None:
    layout = Layout(df.schema.toNullable().toDDL(), **layout_kwargs)
    folders.write_json(df.sparkSession, f"{folder}/{_LAYOUT_FILE}", asdict(layout))


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique name for an external table and drop the table on exit.

    Bucketing requires a catalog table. Dropping an external table leaves its files intact.
    """
    name = f"nextbuy_{uuid.uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
