from __future__ import annotations

import pytest

from nextbuy.sources import folders
from nextbuy.workspace import (
    release,
    get_shared_folder,
    stored,
    materialize_with_cleanup,
)


@pytest.fixture
def new_tables(spark):
    """Return a function that counts the tables the test has added to the shared folder."""
    folder = get_shared_folder(spark)
    existing_tables = set(folders.list_folder(spark, folder))
    return lambda: len(set(folders.list_folder(spark, folder)) - existing_tables)


def test_release_deletes_table_and_keeps_derived_tables(spark, new_tables):
    source_df = stored(spark.range(5))
    derived_df = stored(source_df.filter("id > 1"))
    release(source_df)
    assert (new_tables(), derived_df.count()) == (1, 3)


def test_release_rejects_non_scratch_tables(spark, tmp_path):
    spark.range(5).write.parquet(f"{tmp_path}/mine")
    scratch_df = stored(spark.range(5))
    external_df = spark.read.parquet(f"{tmp_path}/mine")
    for non_scratch_df in (external_df, scratch_df.select("id")):
        with pytest.raises(ValueError, match="scratch table"):
            release(scratch_df, non_scratch_df)
    assert scratch_df.count() == external_df.count() == 5


def test_cleanup_deletes_intermediate_tables_and_keeps_input_and_result(
    spark, new_tables
):
    input_df = stored(spark.range(9))

    def compute():
        intermediate_df = materialize_with_cleanup(
            lambda: stored(stored(input_df).filter("id > 2"))
        )
        assert new_tables() == 2
        return stored(intermediate_df).filter("id < 5")

    result_df = materialize_with_cleanup(compute)
    assert (new_tables(), result_df.count(), input_df.count()) == (2, 2, 9)
