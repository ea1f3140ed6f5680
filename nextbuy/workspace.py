"""Materialize intermediate results in the cluster's shared storage to survive executor loss."""

from __future__ import annotations

import logging
import tempfile
import uuid
from collections.abc import Callable
from contextvars import ContextVar
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from nextbuy.sources.folders import remove_at_exit

logger = logging.getLogger(__name__)

_CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_FAST_ZSTD_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
}

# Cleanup callbacks per scratch table, and tables created in the active ``materialize_with_cleanup``.
_cleanup_callbacks: WeakKeyDictionary[DataFrame, Callable[[], None]] = (
    WeakKeyDictionary()
)
_intermediate_tables: ContextVar[list[DataFrame]] = ContextVar("made_on_the_way")


def get_shared_folder(spark: SparkSession) -> str:
    """Return this application's folder under ``spark.checkpoint.dir``.

    The setting is required except in local mode, which falls back to a temporary folder.
    """
    context = spark.sparkContext
    if context.getCheckpointDir() is None:
        folder = spark.conf.get(_CHECKPOINT_DIR_KEY, None)
        if not folder and context.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {_CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
            )
        context.setCheckpointDir(folder or tempfile.mkdtemp(prefix="nextbuy-"))
    return context.getCheckpointDir()


def new_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the shared folder."""
    return f"{get_shared_folder(spark)}/{purpose}-{uuid.uuid4().hex}"


def resolve_output_folder(
    spark: SparkSession, output_dir: str | None, purpose: str
) -> str:
    """Return ``output_dir`` if set; otherwise log and return a new scratch path."""
    folder = output_dir or new_scratch_folder(spark, purpose)
    if not output_dir:
        logger.warning("no folder was given for the %s; writing to %s", purpose, folder)
    return folder


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared folder and return the checkpointed DataFrame."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def stored(df: DataFrame) -> DataFrame:
    """Write ``df`` to a scratch Parquet table in the shared folder and read it back.

    Unlike a checkpoint, the table supports column pruning and predicate pushdown. Upstream shuffle
    files are deleted immediately; the table is deleted on ``release`` or at application exit.
    """
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_KEY)
    conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        return stored_by(df)
    finally:
        conf.set(_SHUFFLE_CLEANUP_KEY, previous_value)


def stored_by(df: DataFrame, *columns: str) -> DataFrame:
    """A scratch table with a folder per value of ``columns``; several threads may write at once."""
    spark = df.sparkSession
    folder = new_scratch_folder(spark, "table")
    df.write.options(**_FAST_ZSTD_OPTIONS).partitionBy(*columns).parquet(folder)
    table = spark.read.schema(df.schema).parquet(folder)
    _cleanup_callbacks[table] = remove_at_exit(spark, folder)
    _intermediate_tables.get([]).append(table)
    return table


def release(*tables: DataFrame) -> None:
    """Delete scratch tables returned by ``stored``. They must not be read afterwards.

    Raises ValueError for any other DataFrame or for a table that was already released.
    """
    if not all(table in _cleanup_callbacks for table in tables):
        raise ValueError(
            "only a scratch table of this run can be released, and only once"
        )
    for table in tables:
        _cleanup_callbacks.pop(table)()


def materialize_with_cleanup(compute: Callable[[], DataFrame]) -> DataFrame:
    """Store the result of ``compute`` and release the other tables it created in this thread."""
    created_tables = []
    token = _intermediate_tables.set(created_tables)
    try:
        result_df = compute()
        if not created_tables or result_df is not created_tables[-1]:
            stored(result_df)
    finally:
        _intermediate_tables.reset(token)
    *intermediates, result_table = created_tables
    release(*[table for table in intermediates if table in _cleanup_callbacks])
    _intermediate_tables.get([]).append(result_table)
    return result_table
