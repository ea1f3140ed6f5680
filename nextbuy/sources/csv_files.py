"""Readers and writers for CSV files with a header row."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    lit,
    monotonically_increasing_id,
    raise_error,
    regexp_replace,
    struct,
    trim,
    when,
)
from pyspark.sql.types import (
    DataType,
    IntegralType,
    StringType,
    StructField,
    StructType,
)
from pyspark.sql.streaming import DataStreamReader

from nextbuy.config import CUSTOMER_KEY
from nextbuy.functions import csv_fields
from nextbuy.functions.rows import alias_columns
from nextbuy.sources.column_maps import IDENTITY_COLUMN_MAP, ColumnMap
from nextbuy.sources.folders import create_overwrite_writer

# RFC 4180: quotes are doubled, backslashes are literal and surrounding whitespace is preserved.
DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_STRICT_OPTIONS = {"enforceSchema": False, "mode": "FAILFAST"}

# Sort key column that restores the row order of the source files.
ROW_POSITION = "_place"

# Match complete fields followed by an unterminated quoted field. Quotes only open at field start.
_QUOTED = r'"(?:[^"]++|"")*+'
_ENDS_INSIDE_QUOTES = rf'\A(?:(?:{_QUOTED}"|(?!"))[^,]*+,)*+{_QUOTED}\z'


def scan_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    columns: ColumnMap = IDENTITY_COLUMN_MAP,
) -> DataFrame:
    """Read a CSV file or directory, converting missing-value tokens to null.

    Columns are resolved by case-insensitive header name or through ``columns``. Those in ``schema``
    take the declared name and type, and a value that cannot be cast fails the job. Other columns
    are kept, with types inferred from all their values in one extra pass.
    """
    declared = {field.name.lower(): field for field in schema or []}
    raw_df = _tokens_as_null(scan_csv_text(spark, path, schema, columns))
    raw_cols = {name: column_named(name) for name in raw_df.columns}
    undeclared = {
        name: col for name, col in raw_cols.items() if name.lower() not in declared
    }
    fields = declared | {
        field.name.lower(): field for field in _infer_fields(raw_df, undeclared)
    }
    return raw_df.select(
        *[_cast_field(col, fields[name.lower()]) for name, col in raw_cols.items()]
    )


def scan_csv_text(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    columns: ColumnMap = IDENTITY_COLUMN_MAP,
    with_place: bool = False,
) -> DataFrame:
    """Read a CSV file or directory as strings, adding ``ROW_POSITION`` if ``with_place`` is set.

    Spark cannot split a file across tasks if quoted values contain line breaks. Unless ``schema``
    rules out free text in every header column, the files are first scanned for multiline values,
    and only the files that contain them are read with one task per file.
    """
    # With positional mapping, header names may be duplicated or differ between files.
    options = DIALECT | _STRICT_OPTIONS | {"enforceSchema": columns.uses_positions}
    single_line_df = spark.read.csv(path, **options)
    names = columns.names_for(single_line_df.columns)

    def select_columns(df: DataFrame) -> DataFrame:
        renamed = [
            column_named(source).alias(name) for source, name in zip(df.columns, names)
        ]
        return df.select(*renamed, *[row_position()] * with_place)

    if not _may_hold_text(names, schema):
        return select_columns(single_line_df)
    file_path = F.col("_metadata.file_path")
    line = F.col("value")
    unterminated_df = spark.read.text(path).filter(
        line.contains('"') & line.rlike(_ENDS_INSIDE_QUOTES)
    )
    multiline_paths = [
        name for [name] in unterminated_df.select(file_path).distinct().collect()
    ]
    if not multiline_paths:
        return select_columns(single_line_df)
    multiline_df = spark.read.csv(path, multiLine=True, **options)
    single_line_df = spark.read.csv(path, multiline_df.schema, **options)
    names, is_multiline = columns.names_for(multiline_df.columns), file_path.isin(
        multiline_paths
    )
    return select_columns(multiline_df.filter(is_multiline)).union(
        select_columns(single_line_df.filter(~is_multiline))
    )


def read_header(spark: SparkSession, path: str) -> list[str]:
    """Return the CSV header names verbatim, including empty and duplicate names."""
    df = spark.read.csv(path, multiLine=True, **DIALECT | {"header": False})
    return [name or "" for name in df.first()]


def row_position() -> Column:
    file_path = F.col("_metadata.file_path")
    block_start = F.col("_metadata.file_block_start")
    return struct(
        file_path, block_start, monotonically_increasing_id().alias("row")
    ).alias(ROW_POSITION)


def stream_csv(
    reader: DataStreamReader,
    path: str,
    header_map: Mapping[str, str],
    schema: StructType,
) -> DataFrame:
    """Stream the columns of ``schema`` from CSV files, casting them as ``scan_csv`` does.

    ``header_map`` maps source column names to schema names. Future files cannot be checked for
    multiline values, so each file is read by a single task if any column may contain free text.
    """
    string_schema = StructType([StructField(name, StringType()) for name in header_map])
    multiline = _may_hold_text(list(header_map.values()), schema)
    raw_df = _tokens_as_null(
        reader.csv(
            path, string_schema, multiLine=multiline, **_STRICT_OPTIONS, **DIALECT
        )
    )
    raw_cols = {
        name.lower(): column_named(source) for source, name in header_map.items()
    }
    null_col = lit(None).cast("string")
    return raw_df.select(
        *[
            _cast_field(raw_cols.get(field.name.lower(), null_col), field)
            for field in schema
        ]
    )


def sink_csv(df: DataFrame, folder: str) -> None:
    """Write CSV part files with a header and nulls as empty fields, overwriting previous output."""
    create_overwrite_writer(df, folder).csv(folder, **DIALECT)


def publish_csv(df: DataFrame, folder: str) -> DataFrame:
    """Write ``df`` as CSV and read the written files back."""
    sink_csv(df, folder)
    return scan_csv(df.sparkSession, folder, df.schema)


def column_named(name: str) -> Column:
    """Reference a column by its literal name, escaping any dots and backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def parse_value(col: Column, data_type: DataType) -> Column:
    """Cast a string column to ``data_type``, returning null for invalid values."""
    if isinstance(data_type, IntegralType):
        # Tools that represent missing values as NaN export integers as "3.0".
        col = when(col.contains("."), regexp_replace(col, r"\.0*\z", "")).otherwise(col)
    return col.try_cast(data_type)


def _may_hold_text(header: Sequence[str], schema: StructType | None) -> bool:
    non_text_names = {
        f.name.lower()
        for f in schema or []
        if f.dataType != StringType() or f.name == CUSTOMER_KEY
    }
    return any(name.lower() not in non_text_names for name in header)


def _tokens_as_null(raw_df: DataFrame) -> DataFrame:
    raw_cols = {name: column_named(name) for name in raw_df.columns}
    return raw_df.select(
        *alias_columns(
            {n: when(~csv_fields.is_missing(c), c) for n, c in raw_cols.items()}
        )
    )


def _infer_fields(raw_df: DataFrame, raw_cols: dict[str, Column]) -> list[StructField]:
    if not raw_cols:
        return []
    widest_types = [
        F.max(csv_fields.infer_type_index(trim(col))) for col in raw_cols.values()
    ]
    type_indices = raw_df.agg(
        array(*map(csv_fields.column_type, widest_types))
    ).first()[0]
    return [
        StructField(name, csv_fields.INFERRED_TYPES[i])
        for name, i in zip(raw_cols, type_indices)
    ]


def _cast_field(col: Column, field: StructField) -> Column:
    if field.dataType == StringType():
        return col.alias(field.name)
    error_prefix = lit(
        f"CSV column {field.name} is {field.dataType.simpleString()} but holds: "
    )
    value = coalesce(
        parse_value(col, field.dataType), raise_error(concat(error_prefix, col))
    )
    return when(col.isNotNull(), value).alias(field.name)
