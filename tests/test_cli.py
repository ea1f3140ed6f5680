"""End-to-end CLI tests, from CSV extracts with string keys to the submission output."""

from __future__ import annotations

import pandas as pd
import pytest

from nextbuy import cli
from nextbuy.sources.schemas import CUSTOMER_TABLES
from tests import small_bank


def test_writes_submission_from_csv_extracts(spark, tmp_path):
    rows_by_table = small_bank.tables()
    for table in (*CUSTOMER_TABLES, "trust_txns"):
        extract = small_bank.make_arrow_table(table, rows_by_table[table]).to_pandas()
        extract["cust_no"] = extract.cust_no.map(
            "id-{:04.0f}".format, na_action="ignore"
        )
        extract = extract.drop(columns="load_dt", errors="ignore").rename(
            columns=str.upper
        )
        extract.to_csv(tmp_path / f"{table}.csv", index=False)
    output_dir = tmp_path / "submission"

    options = [
        "--output",
        str(output_dir),
        "--text-keys",
        "--n-trees",
        "2",
        "--lookback-days",
        "60",
    ]
    cli.main(["propensity_submission", str(tmp_path), *options])

    submission = pd.concat(map(pd.read_csv, output_dir.glob("*.csv")))
    assert list(submission.columns) == [
        "cust_no",
        "cc_ind",
        "fx_ind",
        "ln_ind",
        "wm_ind",
    ]
    assert sorted(submission.cust_no) == [
        f"id-{row[0]:04d}" for row in rows_by_table["target_list"]
    ]
    assert set(submission.wm_ind) == {0, 1}


def test_writes_and_prints_result(spark, bank, tmp_path, capsys):
    result_path = str(tmp_path / "labels")
    cli.main(
        ["forward_label", bank, "--training-cutoff", "9500", "--result", result_path]
    )
    assert "9500" in capsys.readouterr().out
    assert set(pd.read_parquet(result_path).cutoff) == {9500}


def test_table_option_overrides_input_path(spark, tmp_path):
    (tmp_path / "March extract").write_text("CUST_NO,TXN_DT\n1,9540\n2,9000\n")
    override = f"card_approvals={tmp_path}/March extract"
    result_path = str(tmp_path / "labels")
    options = ["--product", "cc", "--table", override, "--result", result_path]
    cli.main(["forward_label", "nowhere", *options])
    assert list(pd.read_parquet(result_path).cust_no) == [1]


def test_invalid_option_value_fails_fast(capsys):
    with pytest.raises(SystemExit):
        cli.main(["train_boosted_trees", "nowhere", "--row-share", "4"])
    assert "row_share must be from 0 to 1" in capsys.readouterr().err


def test_every_job_has_a_cli_command():
    parser = cli.COMMAND_LINE.build_parser()
    for name in cli.COMMAND_LINE.jobs():
        assert parser.parse_args([name, "data"]).job == name
