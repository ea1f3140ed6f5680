from __future__ import annotations

import pandas as pd

from nextbuy.llm.__main__ import COMMAND_LINE


def test_corpus_job_applies_options_and_writes_result(spark, data_root, tmp_path):
    options = [
        "--sequence-length",
        "64",
        "--result",
        str(tmp_path / "pieces"),
        "--show",
        "0",
    ]
    COMMAND_LINE.main(["sequence_packing", f"{data_root}/sf0.001", *options])
    assert (
        pd.read_parquet(tmp_path / "pieces").groupby("sequence_id").length.sum().max()
        == 64
    )
