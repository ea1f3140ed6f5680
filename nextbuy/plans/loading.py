"""Jobs that validate, load and export source data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from nextbuy.config import CHANNEL_LOGS, DEFAULTS, FlowConfig
from nextbuy.functions.levels import nan_to_null
from nextbuy.functions.rows import alias_columns
from nextbuy.operators.quality import column_profile, table_checks
from nextbuy.operators.snapshots import filter_day_range
from nextbuy.session import run_concurrently
from nextbuy.sources.csv_files import publish_csv
from nextbuy.sources.csv_lines import LineStore, infer_line_schemas
from nextbuy.sources.schemas import SOURCE_TABLES
from nextbuy.sources.tables import (
    DataDir,
    load_csv_tables,
    read_log,
    read_table,
    read_tables,
    write_source_table,
)
from nextbuy.workspace import resolve_output_folder

_DAY_COLUMNS = {log.table: log.day for log in CHANNEL_LOGS.values()}


def load_csv_extracts(
    spark: SparkSession,
    data_dir: DataDir,
    config: FlowConfig = DEFAULTS,
    output: str | None = None,
    n_buckets: int | None = None,
) -> DataFrame:
    """Load the eight CSV extracts into typed tables and return their column profile.

    The tables use the same storage layout as ``write_partitioned_tables``.
    """
    output = resolve_output_folder(spark, output, "tables")
    return column_profile(
        load_csv_tables(spark, data_dir, output, config.text_keys, n_buckets)
    )


def write_partitioned_tables(
    spark: SparkSession,
    data_dir: DataDir,
    config: FlowConfig = DEFAULTS,
    output: str | None = None,
    n_buckets: int | None = None,
) -> DataFrame:
    """Copy the eight source tables into buckets and day partitions, and profile their columns.

    Downstream jobs that use ``output`` as their data directory can build the feature tables
    without shuffling a customer table, and read only the day partitions they need.
    """
    output = resolve_output_folder(spark, output, "tables")

    def copy_table(table_name: str) -> DataFrame:
        df = read_table(spark, data_dir, table_name, config.text_keys)
        return write_source_table(df, output, table_name, n_buckets)

    return column_profile(
        dict(zip(SOURCE_TABLES, run_concurrently(spark, copy_table, SOURCE_TABLES)))
    )


def validate_source_tables(
    spark: SparkSession, data_dir: DataDir, config: FlowConfig = DEFAULTS
) -> DataFrame:
    """Count null, duplicate and orphan keys, duplicate rows and out-of-range days per table."""
    tables = read_tables(spark, data_dir, SOURCE_TABLES, config.text_keys)
    observation_window = config.observation_start, config.scoring_cutoff
    return table_checks(
        tables, _DAY_COLUMNS, observation_window, register="cust_profiles"
    )


_TABLE_CHECKS_SQL = """
SELECT '{table}' AS table_name, count(*) AS n_rows, count(*) - count(cust_no) AS n_null_keys,
    count(DISTINCT cust_no) AS n_customers,
    count(DISTINCT cust_no) FILTER (n_own_rows > 1) AS n_repeated_keys,
    count(DISTINCT cust_no) FILTER (NOT has_profile) AS n_without_profile,
    count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {table})) AS n_repeated_rows,
    CASE WHEN {is_log} THEN count(*) - count(*) FILTER ({day} BETWEEN 9448 AND 9568) END
        AS n_stray_days,
    {is_log} OR count(*) = count(DISTINCT cust_no) AS keys_ok
FROM (
    SELECT *, count(*) OVER (PARTITION BY cust_no) AS n_own_rows,
        EXISTS (SELECT 1 FROM cust_profiles AS p WHERE p.cust_no = t.cust_no) AS has_profile
    FROM {table} AS t
)
"""

SOURCE_TABLE_CHECKS_SQL = "UNION ALL".join(
    _TABLE_CHECKS_SQL.format(
        table=table, is_log=table in _DAY_COLUMNS, day=_DAY_COLUMNS.get(table, "NULL")
    )
    for table in SOURCE_TABLES
)


def ingest_trust_csv(
    spark: SparkSession, data_dir: DataDir, output: str | None = None
) -> DataFrame:
    """Load raw branch CSV lines as typed transactions, quarantining malformed lines."""
    return _load_branch_lines(spark, data_dir, output).typed_table()


def quarantine_trust_csv(
    spark: SparkSession, data_dir: DataDir, output: str | None = None
) -> DataFrame:
    """Load raw branch CSV lines and return the rejected ones with file, line number and reason."""
    return _load_branch_lines(spark, data_dir, output).quarantine()


LINE_FIELDS_SQL = r"""
SELECT *, [
    CASE WHEN f NOT IN ('', 'NA', 'N/A', 'n/a', '#N/A', 'NaN', 'nan', 'NULL', 'null') THEN f END
    FOR f IN contents] AS texts
FROM (
    SELECT *, regexp_full_match(body, '("[^"]*"|[^",]*)(,("[^"]*"|[^",]*))*') AS well_quoted,
        [regexp_replace(replace(f, '"', ''), '^ +| +$', '', 'g')
            FOR f IN regexp_extract_all(body || ',', '("[^"]*"|[^",]*),', 1)] AS contents
    FROM (
        SELECT *, CASE WHEN line_no = 1 THEN regexp_replace(line_text, '^\x{FEFF}', '')
            ELSE line_text END AS body
        FROM trust_csv_lines
    )
    WHERE NOT regexp_full_match(body, ' *')
)
"""

LINE_NUMBERS_SQL = rf"""
SELECT *,
    [CASE WHEN regexp_full_match(t, '[+-]?[0-9]+') THEN try_cast(t AS BIGINT) END
        FOR t IN texts] AS wholes,
    [CASE WHEN regexp_full_match(t, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
        AND isfinite(try_cast(t AS DOUBLE)) THEN try_cast(t AS DOUBLE) END
        FOR t IN texts] AS decimals
FROM ({LINE_FIELDS_SQL})
"""

CLASSIFIED_LINES_SQL = f"""
SELECT file_name, line_no, line_text, wholes[1] AS cust_no, try_cast(wholes[2] AS INT) AS txn_dt,
    try_cast(wholes[3] AS INT) AS cust_risk_code, try_cast(wholes[4] AS INT) AS invest_type_code,
    decimals[5] AS wm_txn_amt,
    CASE WHEN NOT well_quoted OR len(texts) <> 5 THEN NULL
        WHEN texts[1] IS NOT NULL AND cust_no IS NULL THEN 'cust_no'
        WHEN texts[2] IS NOT NULL AND txn_dt IS NULL THEN 'txn_dt'
        WHEN texts[3] IS NOT NULL AND cust_risk_code IS NULL THEN 'cust_risk_code'
        WHEN texts[4] IS NOT NULL AND invest_type_code IS NULL THEN 'invest_type_code'
        WHEN texts[5] IS NOT NULL AND wm_txn_amt IS NULL THEN 'wm_txn_amt' END AS bad_column,
    CASE WHEN NOT well_quoted THEN 'quoting' WHEN len(texts) <> 5 THEN 'field_count'
        WHEN bad_column IS NOT NULL THEN 'bad_value' END AS reason
FROM ({LINE_NUMBERS_SQL})
WHERE line_no <> 1
"""

ACCEPTED_LINES_SQL = f"""
SELECT * EXCLUDE (line_text, reason, bad_column) FROM ({CLASSIFIED_LINES_SQL}) WHERE reason IS NULL
"""

REJECTED_LINES_SQL = f"""
SELECT file_name, line_no, line_text, reason, bad_column
FROM ({CLASSIFIED_LINES_SQL})
WHERE reason IS NOT NULL
"""


def infer_csv_schema(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Infer each branch file's column names and types from all of its lines."""
    return infer_line_schemas(read_table(spark, data_dir, "trust_csv_lines"))


INFERRED_CSV_SCHEMA_SQL = f"""
WITH fields AS (
    SELECT file_name, line_no, len(contents) AS width,
        generate_subscripts(contents, 1)::INT AS column_no, unnest(contents) AS content,
        unnest(texts) AS text, unnest(wholes) AS whole, unnest(decimals) AS number
    FROM ({LINE_NUMBERS_SQL})
    WHERE well_quoted
)
SELECT file_name, column_no, header.content AS column_name,
    CASE WHEN count(body.text) > 0 AND count(body.whole) = count(body.text) THEN 'bigint'
        WHEN count(body.number) = count(body.text) THEN 'double'
        ELSE 'string' END AS inferred_type,
    count(body.text) AS n_values, count(body.content) - count(body.text) AS n_missing
FROM (SELECT * FROM fields WHERE line_no = 1) AS header
LEFT JOIN (SELECT * FROM fields WHERE line_no <> 1) AS body USING (file_name, width, column_no)
GROUP BY file_name, column_no, column_name
"""


def export_lookback_window(
    spark: SparkSession,
    data_dir: DataDir,
    config: FlowConfig = DEFAULTS,
    output: str | None = None,
) -> DataFrame:
    """Export transactions in the training lookback window to CSV with readable column names."""
    log, cutoff = config.log, config.training_cutoff
    columns = {
        "customer_id": col(log.key),
        "txn_day": col(log.day),
        **{name: col(source_col) for name, source_col in log.codes.items()},
        **({"amount": nan_to_null(col(log.amount))} if log.amount else {}),
        "cutoff": cutoff,
    }
    events = read_log(spark, data_dir, config)
    lookback_events = filter_day_range(
        events, log.day, *config.windows.lookback(cutoff)
    )
    return publish_csv(
        lookback_events.select(*alias_columns(columns)),
        resolve_output_folder(spark, output, "window"),
    )


LOOKBACK_WINDOW_SQL = """
SELECT cust_no AS customer_id, txn_dt AS txn_day, cust_risk_code AS risk_code,
    invest_type_code AS invest_type, CASE WHEN NOT isnan(wm_txn_amt) THEN wm_txn_amt END AS amount,
    9537 AS cutoff
FROM trust_txns
WHERE txn_dt BETWEEN 9448 AND 9537
"""


def _load_branch_lines(
    spark: SparkSession, data_dir: DataDir, output: str | None
) -> LineStore:
    lines = read_table(spark, data_dir, "trust_csv_lines")
    return LineStore.load(lines, resolve_output_folder(spark, output, "branch-lines"))
