"""Upserts on plain Parquet, for jobs that keep one current row per key."""

from __future__ import annotations

import re
from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, xxhash64

from nextbuy.config import CUSTOMER_KEY
from nextbuy.sources import folders
from nextbuy.workspace import materialize

_BUCKET_COLUMN = "_bucket"
_MANIFEST_FILE = "_CONTENTS"


@dataclass(frozen=True)
class KeyedTable:
    """A versioned, single-writer table that is hash-bucketed by key.

    Upserts are copy-on-write: the affected buckets are merged with an anti join and a union, then
    written to a new numbered version whose manifest lists the current location of every bucket.
    A version becomes visible once marked complete, so an interrupted write leaves the previous
    snapshot intact. No files are overwritten or deleted.

    ``n_buckets`` defaults to the number of shuffle partitions. Set ``bucket_by`` to bucket on a
    subset of the key columns.
    """

    spark: SparkSession
    folder: str
    key: Sequence[str] = (CUSTOMER_KEY,)
    n_buckets: int | None = None
    bucket_by: Sequence[str] | None = None

    def exists(self) -> bool:
        return folders.get_latest_complete_version(self.spark, self.folder) is not None

    def is_empty(self) -> bool:
        return not (self.exists() and self._contents()["versions"])

    def record(self) -> dict:
        """Return the metadata record stored with the latest commit."""
        return self._contents()["record"] if self.exists() else {}

    def read(self) -> DataFrame:
        """Return the current row for every key."""
        manifest = self._contents()
        return self._read(manifest, manifest["versions"])

    def lookup(
        self, keys_df: DataFrame, attach: bool = False, prune: bool = True
    ) -> DataFrame:
        """Return the current rows for the keys in ``keys_df``, reading only the matching buckets.

        With ``attach=True``, left-join them to ``keys_df``, giving nulls for unmatched keys.
        With ``prune=False``, read all buckets and skip the pruning pass over ``keys_df``.
        """
        manifest = self._contents()
        buckets = self._touched(keys_df, manifest) if prune else manifest["versions"]
        existing_df = self._read(manifest, buckets)
        if attach:
            return keys_df.join(existing_df, list(self.key), "left")
        return existing_df.join(keys_df, list(self.key), "left_semi").select(
            existing_df.columns
        )

    def replace(self, df: DataFrame, tag: str, record: dict | None = None) -> None:
        """Replace all rows with ``df``, keeping the previous ``record`` if none is given."""
        manifest = {
            "columns": df.schema.toNullable().toDDL(),
            "n_buckets": self.n_buckets
            or int(self.spark.conf.get("spark.sql.shuffle.partitions")),
            "bucket_by": dict(df.select(*(self.bucket_by or self.key)).dtypes),
            "versions": {},
        }
        self._write(df, manifest, tag, record)

    def upsert(
        self, updates_df: DataFrame, tag: str, record: dict | None = None
    ) -> None:
        """Insert or replace rows by key. Keys in ``updates_df`` must be unique and non-null.

        ``updates_df`` is evaluated once. If it is empty and no ``record`` is given, a non-empty
        table gets no new version.
        """
        manifest = self.exists() and self._contents()
        if not manifest or not manifest["versions"]:
            self.replace(updates_df, tag, record)
            return
        updates_df = materialize(updates_df)
        affected_buckets = self._touched(updates_df, manifest)
        if not affected_buckets and record is None:
            return
        existing_df = self._read(manifest, affected_buckets)
        merged_df = existing_df.join(
            updates_df, list(self.key), "left_anti"
        ).unionByName(updates_df)
        self._write(merged_df.to(existing_df.schema), manifest, tag, record)

    def superseded_versions(self) -> list[str]:
        """Return version paths that new readers do not need; deleting them loses no live data."""
        latest_path = folders.get_latest_complete_version(self.spark, self.folder) or ""
        live_versions = self._contents()["versions"].values() if latest_path else ()
        names = (
            name
            for name in folders.list_folder(self.spark, self.folder)
            if name[0].isdigit()
        )
        paths = (f"{self.folder}/{name}" for name in names if name not in live_versions)
        return [path for path in paths if path < latest_path]

    def _contents(self) -> dict:
        latest_path = folders.get_latest_complete_version(self.spark, self.folder)
        manifest = latest_path and folders.read_json(
            self.spark, f"{latest_path}/{_MANIFEST_FILE}"
        )
        if not manifest:
            raise FileNotFoundError(f"{self.folder} holds no complete version")
        return manifest

    def _bucket(self, manifest: dict) -> Column:
        if column_types := manifest.get("bucket_by"):
            # Match Spark's shuffle hash, so each task writes one bucket when rows are grouped by key.
            # Streaming micro-batches rely on this because Spark ignores their rebalance hint.
            key_hash = F.hash(
                *[
                    col(name).try_cast(data_type)
                    for name, data_type in column_types.items()
                ]
            )
        else:
            # Legacy manifests have no "bucket_by" entry; keep the hash their rows were bucketed by.
            key_hash = xxhash64(*[col(name).cast("string") for name in self.key])
        return pmod(key_hash, lit(manifest["n_buckets"]))

    def _touched(self, df: DataFrame, manifest: dict) -> set[str]:
        bucket_rows = df.select(self._bucket(manifest)).distinct().collect()
        return {f"{_BUCKET_COLUMN}={bucket_id}" for [bucket_id] in bucket_rows}

    def _read(self, manifest: dict, buckets: Collection[str]) -> DataFrame:
        bucket_versions = manifest["versions"].items()
        paths = [
            f"{self.folder}/{version}/{name}"
            for name, version in bucket_versions
            if name in buckets
        ]
        return self.spark.read.schema(manifest["columns"]).parquet(*paths)

    def _write(
        self, df: DataFrame, manifest: dict, tag: str, record: dict | None
    ) -> None:
        if not re.fullmatch(r"[\w-]+", tag):
            raise ValueError(
                f"a tag may hold letters, digits, '_' and '-' only: {tag!r}"
            )
        record = self.record() if record is None else record
        version = f"{folders.next_version_name(self.spark, self.folder)}.{tag}"
        path = f"{self.folder}/{version}"
        bucketed_df = df.withColumn(_BUCKET_COLUMN, self._bucket(manifest)).hint(
            "rebalance", _BUCKET_COLUMN
        )
        bucketed_df.write.partitionBy(_BUCKET_COLUMN).parquet(path)
        written_buckets = (
            name
            for name in folders.list_folder(self.spark, path)
            if name.startswith(_BUCKET_COLUMN)
        )
        changes = {
            "versions": manifest["versions"] | dict.fromkeys(written_buckets, version),
            "record": record,
        }
        folders.write_json(self.spark, f"{path}/{_MANIFEST_FILE}", manifest | changes)
        folders.mark_complete(self.spark, path)
