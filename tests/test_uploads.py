"""Test custom input column mappings and generation of the single upload file."""

from __future__ import annotations

import random
from itertools import chain

import pytest

from nextbuy import cli
from nextbuy.plans import snapshots, streams
from nextbuy.sources.column_maps import ColumnMap
from nextbuy.sources.tables import Inputs, Source
from nextbuy.sources.upload_file import Template
from tests import small_bank
from tests.support import assert_matches_sql, rows


def test_columns_are_resolved_by_name_position_and_order():
    columns = ColumnMap({"cust_no": "id", "b": 0}, in_order=["a", "b", "c"])
    assert columns.names_for(["x", "c", "ID", "a", "more"]) == [
        "b",
        "a",
        "cust_no",
        "c",
        "more",
    ]
    assert ColumnMap(in_order=["a"]).names_for(["CUST_NO", "x"]) == ["CUST_NO", "a"]


@pytest.mark.parametrize(
    ("columns", "complaint"),
    [
        (ColumnMap({"a": "z"}), "no column 'z' for a"),
        (ColumnMap({"a": 2}), "no column 2 for a"),
        (ColumnMap({"a": "x", "b": 0}), "no column 0 for b"),
        (ColumnMap({"y": "x"}), "would be y"),
        (ColumnMap(in_order=["a", "b", "c"]), "too few columns"),
    ],
)
def test_invalid_column_mapping_raises(columns, complaint):
    with pytest.raises(ValueError, match=complaint):
        columns.names_for(["x", "y"])


@pytest.mark.parametrize("suffix", ["csv", "parquet"])
def test_batch_and_streaming_jobs_read_mapped_columns(spark, bank, tmp_path, suffix):
    column_mapping = {"cust_no": "Client", "txn_dt": "Day"}
    extract_df = spark.read.parquet(f"{bank}/trust_txns.parquet").withColumnsRenamed(
        column_mapping
    )
    extract_df.write.save(f"{tmp_path}/trust_txns.{suffix}", suffix, header=True)
    inputs = Inputs(str(tmp_path), columns={"trust_txns": column_mapping})
    assert_matches_sql(
        snapshots.forward_label(spark, inputs), snapshots.FORWARD_LABEL_SQL, bank
    )
    streamed_df = streams.stream_lookback_features(spark, inputs)
    assert_matches_sql(streamed_df, streams.ACTIVE_FEATURES_SQL, bank)


def test_template_preserves_header_text_and_row_order_across_partitions(
    spark, tmp_path
):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "900")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    keys = random.Random(0).sample(range(1000), 400)
    notes = ["007", "1.50", "NA", '"a,""b"""', ""]

    def render_csv(get_prediction) -> str:
        lines = (f"{notes[key % 5]},{get_prediction(key)},{key:04d}\n" for key in keys)
        return '"a, b.c",Will buy,Id\n' + "".join(lines)

    (tmp_path / "list.csv").write_text(render_csv(lambda key: "?"))
    columns = ColumnMap({"cust_no": "id", "wm_ind": "will buy"})
    template = Template.read(session, Source(str(tmp_path / "list.csv"), True, columns))
    upload_path = tmp_path / "out" / "my upload.csv"
    for modulus in (2, 3):
        predictions_df = session.range(1000).selectExpr(
            "id AS cust_no", f"int(id % {modulus}) AS wm_ind"
        )
        template.write_filled(predictions_df, str(upload_path))
        assert upload_path.read_text() == render_csv(lambda key: key % modulus)
    assert [path.name for path in upload_path.parent.glob("[!.]*")] == [
        upload_path.name
    ]

    lines = sorted(
        rows(
            template.lines_of(str(upload_path), predictions_df.schema).drop("line_text")
        )
    )
    assert lines == [
        (1, None, None),
        *((n, key, key % 3) for n, key in enumerate(keys, start=2)),
    ]
    with pytest.raises(IsADirectoryError):
        template.write_filled(predictions_df, str(upload_path.parent))


def test_renamed_input_columns_produce_same_predictions(spark, bank, tmp_path):
    tables = small_bank.tables()
    for table in ("cust_profiles", "recent_activity", "target_list", "trust_txns"):
        extract = small_bank.make_arrow_table(table, tables[table][::-1])
        header = ["Client", *(name.upper() for name in extract.column_names[1:])]
        header = ["Client", *["Day"] * 4] if table == "recent_activity" else header
        extract_pdf = extract.to_pandas(integer_object_nulls=True)
        extract_pdf.to_csv(tmp_path / f"{table}.csv", index=False, header=header)
    common_args = ["--n-trees", "2", "--show", "0"]
    upload_path = tmp_path / "upload.csv"
    cli.main(
        ["propensity_submission", bank, "--output", f"{tmp_path}/plain", *common_args]
    )
    upload_args = [
        "--column",
        "cust_no=Client",
        "--file",
        str(upload_path),
        *common_args,
    ]
    cli.main(["upload_file", str(tmp_path), *upload_args])

    part_lines = (
        part.read_text().splitlines()[1:] for part in (tmp_path / "plain").glob("*.csv")
    )
    expected_lines = sorted(
        chain(*part_lines), key=lambda line: -int(line.split(",")[0])
    )
    assert upload_path.read_text().splitlines() == [
        "Client,CC_IND,FX_IND,LN_IND,WM_IND",
        *expected_lines,
    ]
    with pytest.raises(ValueError, match="lacks the columns cust_no"):
        cli.main(["upload_file", str(tmp_path), *common_args])
