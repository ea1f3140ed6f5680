"""A small bank dataset covering edge cases. All customers and text are synthetic test data."""

from __future__ import annotations

import datetime
import math
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from nextbuy.sources.schemas import SCHEMAS

POOLED_ACCOUNT = 7
UNKNOWN_TARGET = 900

# Days on both sides of every window boundary, and invalid day values.
EDGE_DAYS = [
    9447,
    9448,
    9477,
    9478,
    9479,
    9507,
    9508,
    9509,
    9537,
    9538,
    9539,
    9567,
    9568,
    9569,
]
INVALID_DAYS = [None, 0, -3, 99999]

AMOUNTS = [10.5, 2500.0, 1e-7, 1234567890.12, 0.0, -40.0, None, math.nan]
TEXTS = ["a", "A", "a ", " a", "", "null", "N/A", 'x,"y"', "b\\", "two\nlines", None]
TEXTS += ["\u00e9", "e\u0301", "基金"]

HEADER = "CUST_NO,TXN_DT,CUST_RISK_CODE,INVEST_TYPE_CODE,WM_TXN_AMT"

# Synthetic CSV lines, most deliberately malformed, mapped to the expected row or rejection reason.
LINES = {
    "007,9500,3,1,10.50": (7, 9500, 3, 1, 10.5),
    '"8"," 9500 ","","NA","-1e3"': (8, 9500, None, None, -1000.0),
    " +9 , -1,n/a ,#N/A,.5": (9, -1, None, None, 0.5),
    ",,,,": (None, None, None, None, None),
    "9223372036854775807,2147483647,0,0,5.": (
        9223372036854775807,
        2147483647,
        0,
        0,
        5.0,
    ),
    '1,9500,3,1,"10': ("quoting", None),
    '1,9500,3,1, "10"': ("quoting", None),
    '1,95"00': ("quoting", None),
    '"1""2",9500,3,1,10': ("quoting", None),
    "1;9500;3;1;10": ("field_count", None),
    "x,9500,3,1,10,": ("field_count", None),
    '"1,9500",3,1,10': ("field_count", None),
    "\t": ("field_count", None),
    '"a",' * 20_000: ("field_count", None),
    HEADER: ("bad_value", "cust_no"),
    "9223372036854775808,9500,3,1,10": ("bad_value", "cust_no"),
    "1,2147483648,3,1,x": ("bad_value", "txn_dt"),
    "1,\t9500,3,1,10": ("bad_value", "txn_dt"),
    "1,9500,3.0,1,10": ("bad_value", "cust_risk_code"),
    "1,9500,na,1,10": ("bad_value", "cust_risk_code"),
    "1,9500,3,２,10": ("bad_value", "invest_type_code"),
    '1,9500,3,1,"12,500.00"': ("bad_value", "wm_txn_amt"),
    "1,9500,3,1,1e999": ("bad_value", "wm_txn_amt"),
    "1,9500,3,1,Infinity": ("bad_value", "wm_txn_amt"),
    "1,9500,3,1,10d": ("bad_value", "wm_txn_amt"),
    "1,9500,3,1,10\r": ("bad_value", "wm_txn_amt"),
}

_ORDER_SCHEMA = pa.schema(
    {
        "o_custkey": pa.int64(),
        "o_orderdate": pa.timestamp("us"),
        "o_totalprice": pa.float64(),
    }
)


def make_csv_lines() -> list[tuple]:
    body = [*LINES, "", "   ", "007,9500,3,1,10.50"]
    return [
        ("mixed.csv", 1, "\ufeff" + HEADER),
        *[("mixed.csv", line_no, text) for line_no, text in enumerate(body, start=2)],
        ("header_only.csv", 1, '\ufeff"a"," b "'),
        ("no_header.csv", 2, "1,2,3,4,5"),
        ("blank_header.csv", 1, "\ufeff "),
        ("broken_header.csv", 1, 'a,"b'),
        ("narrow.csv", 1, "whole,decimal,text,"),
        ("narrow.csv", 2, "1,1,1,"),
        ("narrow.csv", 3, "-02,99999999999999999999,1x,NA"),
        ("narrow.csv", 4, "x,x"),
    ]


def tables(seed: int = 1) -> dict[str, list[tuple]]:
    """Generate rows for each table. Customers who bought often in the past tend to buy again."""
    rng = random.Random(seed)
    choice = rng.choice
    customers = range(1, 241)
    targets = [*customers[2::3], UNKNOWN_TARGET]

    def random_day() -> int | None:
        return choice(
            [rng.randint(9418, 9572)] * 6
            + [choice(EDGE_DAYS)] * 3
            + [choice(INVALID_DAYS)]
        )

    def make_events(n_rows: int, *columns: list) -> list[tuple]:
        customer_ids = [None, *customers[::3], 500]
        events = [
            (choice(customer_ids), random_day(), *map(choice, columns))
            for _ in range(n_rows)
        ]
        return [*events, *events[:5], (None,) * (2 + len(columns))]

    def make_txn(customer: int | None) -> tuple:
        codes = choice([1, 2, 3, 4, 9, None]), choice([1, 2, None])
        return (
            customer,
            random_day(),
            *codes,
            choice(AMOUNTS),
            choice([None, 9500, 9537, 9538, 9568, 9569]),
        )

    txns = [make_txn(c) for c in customers for _ in range(choice([0, 0, 1, 2, 15]))]
    txns += [make_txn(c) for c in [POOLED_ACCOUNT] * 500 + [None] * 9]
    txns += [*txns[:20], (501, None, None, None, None, None), (None,) * 6]
    start_days = [None, 0, 9540, 9172, 9171, 7712, 7711, 5887, 4062, 2237, 2236]
    genders = ["F", "M", "F", "M", "f", "M ", "", "Ｍ", None]
    codes = [1, 2, 3, None]
    last_days = [None, None, None, 0, -5, 9000, 9083, 9447, 9449, 9600]
    base_date = datetime.datetime(2000, 3, 31)
    times = [
        datetime.timedelta(0),
        datetime.timedelta(hours=23, minutes=59, seconds=59.9),
    ]
    order_customers = [None, *range(12)]
    day_offsets = [-90, -89, -60, -59, -30, -29, 0, 1, 30, 31, 32, -20_000]
    return {
        "cust_profiles": [
            (
                c,
                choice(codes),
                choice([0, 3, 4, 99, -1, None]),
                choice(start_days),
                choice(codes),
            )
            + (choice(genders), choice(codes), choice([0, 12, None]))
            for c in customers
            if c % 11
        ],
        "recent_activity": [
            (c, *(choice(last_days) for _ in range(4))) for c in customers if c % 13
        ],
        "target_list": [
            (c, *(choice([0, 0, 1, None]) for _ in range(4))) for c in targets
        ],
        "trust_txns": txns,
        "card_approvals": [*make_events(150), (502, None)],
        "fx_trades": make_events(400, AMOUNTS),
        "loan_applications": make_events(60, AMOUNTS, TEXTS),
        "web_visits": make_events(600, TEXTS),
        "trust_csv_lines": make_csv_lines(),
        "orders": [
            (
                choice(order_customers),
                base_date + datetime.timedelta(days) + choice(times),
                choice(AMOUNTS),
            )
            for days in day_offsets * 8
        ]
        + [(99, None, 1.0)],
    }


def make_arrow_table(name: str, rows: list[tuple]) -> pa.Table:
    schema = _ORDER_SCHEMA if name == "orders" else to_arrow_schema(SCHEMAS[name])
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def add_parquet_file(folder: Path | str, name: str, rows: list[tuple]) -> Path:
    """Atomically add a Parquet file to a table directory so streams never read a partial file."""
    table_dir = Path(folder) / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(name, rows), table_dir / "_incoming")
    return (table_dir / "_incoming").rename(
        table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet"
    )


def write(folder: Path, rows_by_table: dict[str, list[tuple]], n_files: int = 1) -> str:
    for name, rows in rows_by_table.items():
        for part in range(n_files):
            add_parquet_file(folder, name, rows[part::n_files])
    return str(folder)
