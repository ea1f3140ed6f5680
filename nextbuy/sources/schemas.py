"""Input table schemas. Columns ending in ``_dt`` are day numbers."""

from __future__ import annotations

from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

_INT = IntegerType()
_LONG = LongType()
_DOUBLE = DoubleType()
_TEXT = StringType()


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


CUSTOMER_TABLES = {
    "cust_profiles": _build_schema(
        cust_no=_LONG,
        age_band=_INT,
        children_cnt=_INT,
        cust_start_dt=_INT,
        edu_code=_INT,
        gender_code=_TEXT,
        income_range_code=_INT,
        work_mths=_INT,
    ),
    "recent_activity": _build_schema(
        cust_no=_LONG,
        cc_recent_dt=_INT,
        fx_recent_dt=_INT,
        ln_recent_dt=_INT,
        wm_recent_dt=_INT,
    ),
    "target_list": _build_schema(
        cust_no=_LONG, cc_ind=_INT, fx_ind=_INT, ln_ind=_INT, wm_ind=_INT
    ),
}

LOG_TABLES = {
    "trust_txns": _build_schema(
        cust_no=_LONG,
        txn_dt=_INT,
        cust_risk_code=_INT,
        invest_type_code=_INT,
        wm_txn_amt=_DOUBLE,
        load_dt=_INT,
    ),
    "card_approvals": _build_schema(cust_no=_LONG, txn_dt=_INT),
    "fx_trades": _build_schema(cust_no=_LONG, txn_dt=_INT, fx_txn_amt=_DOUBLE),
    "loan_applications": _build_schema(
        cust_no=_LONG, txn_dt=_INT, ln_amt=_DOUBLE, ln_use=_TEXT
    ),
    "web_visits": _build_schema(cust_no=_LONG, visit_dt=_INT, page_url=_TEXT),
}

SOURCE_TABLES = {**CUSTOMER_TABLES, **LOG_TABLES}

SCHEMAS = {
    **SOURCE_TABLES,
    "trust_csv_lines": _build_schema(file_name=_TEXT, line_no=_LONG, line_text=_TEXT),
}

# The day a row was delivered.
LOAD_DAY_COLUMN = "load_dt"

# An extract may omit these columns: the pipeline either passes them through or ignores them.
OPTIONAL_COLUMNS = (
    LOAD_DAY_COLUMN,
    "age_band",
    "edu_code",
    "income_range_code",
    "work_mths",
    "ln_use",
)

# Positional schema of a branch office CSV line.
BRANCH_CSV_SCHEMA = StructType(
    [f for f in LOG_TABLES["trust_txns"] if f.name != LOAD_DAY_COLUMN]
)
