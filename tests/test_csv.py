"""Tests for CSV file I/O and raw line parsing. All malformed input is synthetic test data."""

from __future__ import annotations

import itertools
import math

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import count, count_distinct, spark_partition_id
from pyspark.sql.types import StringType, StructType

from nextbuy.functions.csv_fields import MISSING_TOKENS
from nextbuy.plans import loading
from nextbuy.sources.csv_files import publish_csv, scan_csv, sink_csv
from nextbuy.sources.csv_lines import LineStore
from nextbuy.sources.schemas import SOURCE_TABLES
from nextbuy.sources.tables import read_table
from tests import small_bank
from tests.support import SimulatedCrash, assert_rows_equal, rows, crash_before_commit


def write_csv_file(tmp_path, text: str, name: str = "input.csv") -> str:
    (tmp_path / name).write_bytes(text.encode())
    return str(tmp_path / name)


def test_parses_null_tokens_and_preserves_leading_zeros_in_string_keys(spark, tmp_path):
    path = write_csv_file(tmp_path, 'K,A,B\n007,1,NA\n008,,2.0\n"null","N/A",""\n')
    df = scan_csv(spark, path, StructType.fromDDL("k string, a int, b int"))
    assert df.dtypes == [("k", "string"), ("a", "int"), ("b", "int")]
    assert_rows_equal(df, [("007", 1, None), ("008", None, 2), (None, None, None)])


def test_infers_types_of_undeclared_columns(spark, tmp_path):
    df = scan_csv(
        spark, write_csv_file(tmp_path, "\ufeffa,b.c,d,e\r\n1,1,1,NA\r\nNA,2.5,x,\r\n")
    )
    assert df.dtypes == [
        ("a", "bigint"),
        ("b.c", "double"),
        ("d", "string"),
        ("e", "double"),
    ]
    assert_rows_equal(df, [(1, 1.0, "1", None), (None, 2.5, "x", None)])


def test_type_mismatch_fails_the_load(spark, tmp_path):
    df = scan_csv(
        spark, write_csv_file(tmp_path, "a\n1\n2.5\n"), StructType.fromDDL("a int")
    )
    with pytest.raises(PySparkException, match="CSV column a is int but holds: 2.5"):
        df.collect()


@pytest.mark.parametrize("line_breaks", ["\n\r", "\r", ""])
def test_special_characters_round_trip(spark, tmp_path, line_breaks):
    alphabet = ["a", " ", ",", '"', "\\", *line_breaks, "\t", "#", "é", "😀"]
    texts = [
        "".join(chars)
        for n in (1, 2, 3)
        for chars in itertools.product(alphabet, repeat=n)
    ]
    expected = [(n, text, text) for n, text in enumerate([*texts, "x" * 100_000])]
    df = spark.createDataFrame(
        [*expected, (None, None, None)], "n int, inner string, last string"
    )
    assert_rows_equal(
        publish_csv(df, str(tmp_path / "out")), [*expected, (None, None, None)]
    )


def test_large_file_without_multiline_fields_is_split_into_partitions(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    path = write_csv_file(tmp_path, "page\n" + '"a,""b"""\n' * 500)
    df = scan_csv(session, path, StructType.fromDDL("page string"))
    assert rows(df.groupBy("page").count()) == [('a,"b"', 500)]
    assert df.select(spark_partition_id()).distinct().count() > 1


def test_only_multiline_files_are_read_as_a_single_partition(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    write_csv_file(tmp_path, "n,page\n" + '1,/tv-55"\n' * 500, "stray quote.csv")
    write_csv_file(tmp_path, "n,page\n" + '2,"a"",\nb"\n' * 500, "line break.csv")
    df = scan_csv(session, str(tmp_path), StructType.fromDDL("n int, page string"))
    by_page = df.withColumn("task", spark_partition_id()).groupBy("page")
    is_split = count_distinct("task") > 1
    assert_rows_equal(
        by_page.agg(count("*"), is_split),
        [('/tv-55"', 500, True), ('a",\nb', 500, False)],
    )


def test_undeclared_column_supports_multiline_values(spark, tmp_path):
    write_csv_file(
        tmp_path, 'cust_no,txn_dt,note\n1,2,"call\nback"\n', "card_approvals.csv"
    )
    assert rows(read_table(spark, str(tmp_path), "card_approvals")) == [
        (1, 2, "call\nback")
    ]


def test_sink_overwrites_previous_output(spark, tmp_path):
    output_dir = tmp_path / "out"
    sink_csv(spark.range(100), str(output_dir))
    df = spark.createDataFrame([(1, None, 0.1 + 0.2)], "a int, b int, c double")
    sink_csv(df.coalesce(1), str(output_dir))
    (part_file,) = output_dir.glob("*.csv")
    assert part_file.read_text() == "a,b,c\n1,,0.30000000000000004\n"


def test_sink_does_not_overwrite_unrelated_files(spark, tmp_path):
    unrelated_file = write_csv_file(tmp_path, "keep me", "notes.txt")
    for target in (str(tmp_path), unrelated_file):
        with pytest.raises(FileExistsError, match="notes.txt"):
            sink_csv(spark.range(1), target)
    assert (tmp_path / "notes.txt").read_text() == "keep me"


def test_errors_name_missing_tables_and_columns(spark, tmp_path):
    write_csv_file(tmp_path, "cust_no\n1\n", "card_approvals.csv")
    with pytest.raises(ValueError, match="card_approvals lacks the columns txn_dt"):
        read_table(spark, str(tmp_path), "card_approvals")
    with pytest.raises(FileNotFoundError, match="fx_trades"):
        read_table(spark, str(tmp_path), "fx_trades")


def test_extracts_load_into_typed_tables_with_a_report(spark, bank, tmp_path):
    extracts_dir = str(tmp_path / "extracts")
    output_dir = str(tmp_path / "tables")
    for table in SOURCE_TABLES:
        sink_csv(read_table(spark, bank, table), f"{extracts_dir}/{table}.csv")
    report_df = loading.load_csv_extracts(spark, extracts_dir, output=output_dir)

    def normalize_missing(value):
        is_missing = value in MISSING_TOKENS or (
            isinstance(value, float) and math.isnan(value)
        )
        return None if is_missing else value

    expected = []
    for table, schema in SOURCE_TABLES.items():
        table_rows = [
            tuple(map(normalize_missing, row)) for row in small_bank.tables()[table]
        ]
        assert_rows_equal(read_table(spark, output_dir, table), table_rows)
        for field, column in zip(schema, zip(*table_rows)):
            values = [value for value in column if value is not None]
            n_chars = sum(map(len, values)) if field.dataType == StringType() else None
            n_null = len(column) - len(values)
            expected.append(
                (table, field.name, len(column), n_null, len(set(values)), n_chars)
            )
    assert_rows_equal(report_df, expected)


@pytest.fixture(scope="module")
def store(spark, bank, tmp_path_factory):
    lines_df = read_table(spark, bank, "trust_csv_lines")
    store_dir = str(tmp_path_factory.mktemp("lines"))
    LineStore.load(lines_df, store_dir)
    LineStore.load(lines_df, store_dir)
    with crash_before_commit(store_dir), pytest.raises(SimulatedCrash):
        LineStore.load(lines_df.limit(1), store_dir)
    return LineStore.newest(spark, store_dir)


def test_each_line_is_parsed_or_quarantined_as_expected(store):
    outcomes = {row[:2]: row[2:] for row in rows(store.typed_table())}
    outcomes |= {row[:2]: row[3:] for row in rows(store.quarantine())}
    for line_no, (text, expected) in enumerate(small_bank.LINES.items(), start=2):
        assert outcomes["mixed.csv", line_no] == expected, text[:80]


def test_line_counts_reconcile_after_rerun_and_crash(store):
    file_counts = store.file_accounts().collect()
    assert sum(row.n_lines for row in file_counts) == len(small_bank.make_csv_lines())
    assert all(
        row.n_lines == row.n_skipped + row.n_accepted + row.n_rejected
        for row in file_counts
    )


def test_single_nonconforming_value_widens_inferred_type(spark, bank):
    assert_rows_equal(
        loading.infer_csv_schema(spark, bank).filter("file_name <> 'mixed.csv'"),
        [
            ("header_only.csv", 1, "a", "double", 0, 0),
            ("header_only.csv", 2, "b", "double", 0, 0),
            ("narrow.csv", 1, "whole", "bigint", 2, 0),
            ("narrow.csv", 2, "decimal", "double", 2, 0),
            ("narrow.csv", 3, "text", "string", 2, 0),
            ("narrow.csv", 4, "", "double", 0, 2),
        ],
    )
