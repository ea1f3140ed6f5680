"""Input tables: files or folders named NAME.parquet or NAME.csv, unless a path is overridden."""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from nextbuy.config import CHANNEL_LOGS, CUSTOMER_KEY, EventLog, FlowConfig
from nextbuy.session import run_concurrently
from nextbuy.sources import layouts
from nextbuy.sources.column_maps import IDENTITY_COLUMN_MAP, ColumnMap
from nextbuy.sources.csv_files import column_named, scan_csv, stream_csv
from nextbuy.sources.folders import exists, read_first_bytes
from nextbuy.sources.schemas import (
    LOAD_DAY_COLUMN,
    OPTIONAL_COLUMNS,
    SCHEMAS,
    SOURCE_TABLES,
)

_PARQUET_MAGIC = b"PAR1"


@dataclass(frozen=True)
class Inputs:
    """Input locations: per-table ``paths`` (CSV or Parquet) and a default ``folder`` for the rest.

    For each table, ``columns`` maps canonical names to source column names or zero-based indices,
    and ``in_order`` lists names to assign by position to the first unmapped columns.
    """

    folder: str = "."
    paths: Mapping[str, str] = field(default_factory=dict)
    columns: Mapping[str, Mapping[str, str | int]] = field(default_factory=dict)
    in_order: Mapping[str, Sequence[str]] = field(default_factory=dict)

    @classmethod
    def of(cls, data_dir: DataDir) -> Inputs:
        return data_dir if isinstance(data_dir, Inputs) else cls(data_dir)

    def column_map(self, table: str) -> ColumnMap:
        return ColumnMap(self.columns.get(table, {}), self.in_order.get(table, ()))


# The location of a job's input tables.
DataDir = str | Inputs


class Source(NamedTuple):
    path: str
    is_csv: bool
    columns: ColumnMap = IDENTITY_COLUMN_MAP


def locate_table(spark: SparkSession, data_dir: DataDir, table: str) -> Source:
    """Resolve a table's path and format.

    Parquet takes precedence in the default folder. For an explicit path, the format is detected
    from the file content.
    """
    inputs = Inputs.of(data_dir)
    if path := inputs.paths.get(table):
        if not exists(spark, path):
            raise FileNotFoundError(f"{table} is not at {path}")
        magic = read_first_bytes(spark, path, len(_PARQUET_MAGIC))
        is_csv = magic != _PARQUET_MAGIC if magic else path.endswith(".csv")
        return Source(path, is_csv, inputs.column_map(table))
    for suffix in ("parquet", "csv"):
        if exists(spark, path := f"{inputs.folder}/{table}.{suffix}"):
            return Source(path, suffix == "csv", inputs.column_map(table))
    raise FileNotFoundError(
        f"{inputs.folder} has neither {table}.parquet nor {table}.csv"
    )


def get_common_bucket_count(
    spark: SparkSession, data_dir: DataDir, tables: Iterable[str]
) -> int | None:
    """Return the tables' shared bucket count, or None if any is unbucketed or the counts differ."""
    bucket_counts = set()
    for table in tables:
        layout = layouts.read_layout(spark, locate_table(spark, data_dir, table).path)
        if layout is None:
            return None
        bucket_counts.add(layout.n_buckets)
    return bucket_counts.pop() if len(bucket_counts) == 1 else None


def get_table_schema(table: str, text_keys: bool = False) -> StructType:
    """Return an input table's schema; with ``text_keys``, the customer key is a string."""
    string_key_field = StructField(CUSTOMER_KEY, StringType())
    fields = SCHEMAS.get(table, [])
    return StructType(
        [
            string_key_field if text_keys and f.name == CUSTOMER_KEY else f
            for f in fields
        ]
    )


def read_table(
    spark: SparkSession, data_dir: DataDir, table: str, text_keys: bool = False
) -> DataFrame:
    """Read an input table and validate that it has the required columns.

    Parquet takes precedence and keeps its stored types. CSV is parsed with the declared schema.
    """
    path, is_csv, column_map = locate_table(spark, data_dir, table)
    if is_csv:
        df = scan_csv(spark, path, get_table_schema(table, text_keys), column_map)
    else:
        df = layouts.read_parquet(spark, path)
        df = (
            df
            if column_map == IDENTITY_COLUMN_MAP
            else df.toDF(*column_map.names_for(df.columns))
        )
    _require_columns(table, df.columns)
    return df


def read_tables(
    spark: SparkSession,
    data_dir: DataDir,
    tables: Iterable[str],
    text_keys: bool = False,
) -> dict[str, DataFrame]:
    """List and open several input tables concurrently, returning them keyed by table name."""
    tables = list(tables)
    read = partial(read_table, spark, data_dir, text_keys=text_keys)
    return dict(zip(tables, run_concurrently(spark, read, tables)))


def read_logs(
    spark: SparkSession,
    data_dir: DataDir,
    logs: Mapping[str, EventLog],
    text_keys: bool = False,
) -> dict[str, DataFrame]:
    """Read several event logs, returning them under the same keys as ``logs``."""
    tables = read_tables(
        spark, data_dir, (log.table for log in logs.values()), text_keys
    )
    return {name: tables[log.table] for name, log in logs.items()}


def read_log(spark: SparkSession, data_dir: DataDir, config: FlowConfig) -> DataFrame:
    """Read the configured product's event log."""
    return read_table(spark, data_dir, config.log.table, config.text_keys)


def read_log_with_load_days(
    spark: SparkSession, data_dir: DataDir, config: FlowConfig
) -> DataFrame:
    """Read the configured product's event log, requiring the load day (arrival day) column."""
    events = read_log(spark, data_dir, config)
    if LOAD_DAY_COLUMN not in events.columns:
        raise ValueError(
            f"this job needs delivery days, but {config.log.table} has no {LOAD_DAY_COLUMN}"
        )
    return events


def stream_table(
    spark: SparkSession,
    data_dir: DataDir,
    table: str,
    text_keys: bool = False,
    files_per_batch: int = 1000,
) -> DataFrame:
    """Read a table as a file stream that includes both existing and newly arriving files.

    The table must exist, but may be an empty folder. All CSV files must have the same header.
    """
    path, is_csv, column_map = locate_table(spark, data_dir, table)
    schema = get_table_schema(table, text_keys)
    header = mapped_names = schema.names
    if read_first_bytes(spark, path, 1):
        header = (
            spark.read.csv(path, header=True) if is_csv else spark.read.parquet(path)
        ).columns
        mapped_names = column_map.names_for(header)
        _require_columns(table, [name.lower() for name in mapped_names])
    elif column_map != IDENTITY_COLUMN_MAP:
        raise ValueError(
            f"{table} needs a first file, in which to find its mapped columns"
        )
    # Use a glob because a plain streaming source path cannot point to a single file.
    path_glob = re.sub(r"([^/]+)/*$", r"{\1}", path)
    # The default maxFileAge would skip late files more than a week older than the newest file.
    reader = spark.readStream.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge="36500d"
    )
    if is_csv:
        return stream_csv(reader, path_glob, dict(zip(header, mapped_names)), schema)

    source_names = {
        name.lower(): source_name for name, source_name in zip(mapped_names, header)
    }
    source_schema = StructType(
        [StructField(source_names.get(f.name, f.name), f.dataType) for f in schema]
    )
    stream = reader.schema(source_schema).parquet(
        path if layouts.read_layout(spark, path) else path_glob
    )
    return stream.select(*map(column_named, source_schema.names)).toDF(*schema.names)


def load_csv_tables(
    spark: SparkSession,
    csv_dir: DataDir,
    output_dir: str,
    text_keys: bool = False,
    n_buckets: int | None = None,
) -> dict[str, DataFrame]:
    """Load the eight CSV extracts into typed tables, partitioned or bucketed for the pipeline."""
    inputs = Inputs.of(csv_dir)

    def load_table(table: str) -> DataFrame:
        path = inputs.paths.get(table, f"{inputs.folder}/{table}.csv")
        typed_df = scan_csv(
            spark, path, get_table_schema(table, text_keys), inputs.column_map(table)
        )
        _require_columns(table, typed_df.columns)
        return write_source_table(typed_df, output_dir, table, n_buckets)

    return dict(zip(SOURCE_TABLES, run_concurrently(spark, load_table, SOURCE_TABLES)))


def write_source_table(
    df: DataFrame, data_dir: str, table: str, n_buckets: int | None = None
) -> DataFrame:
    """Write a source table to ``data_dir``, overwriting any existing one, and read it back.

    Event logs are partitioned by day. Customer tables are bucketed into ``n_buckets``, by default
    one per shuffle partition, which matches the partitioning of aggregated event logs.
    """
    spark = df.sparkSession
    folder = f"{data_dir}/{table}.parquet"
    day_columns = {log.table: log.day for log in CHANNEL_LOGS.values()}
    if table in day_columns:
        layouts.write_partitioned_by_day(df, folder, day_columns[table])
    else:
        n_buckets = n_buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
        layouts.write_bucketed(df, folder, n_buckets)
    return read_table(spark, data_dir, table)


def _require_columns(table: str, columns: list[str]) -> None:
    declared = get_table_schema(table).names
    missing = [name for name in declared if name not in (*columns, *OPTIONAL_COLUMNS)]
    if missing:
        raise ValueError(f"{table} lacks the columns {', '.join(missing)}")
