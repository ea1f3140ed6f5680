"""Read and write web archives as seekable Zstandard bundles of WARC records.

An archive is a folder with ``bundles/*.warc.zst`` and an ``index`` table that maps each record id
to its bundle, frame and offset within that frame. Reading a record decompresses only one frame.

Tasks write uniquely named bundles and Spark commits the index, so bundles from failed task attempts
are never indexed or read. Executors access the folder through PyArrow, which supports shared file
systems, HDFS, S3, Google Cloud Storage and Azure storage. Any other location is rejected before
processing starts.
"""

from __future__ import annotations

import datetime
import uuid
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    floor,
    lit,
    md5,
    octet_length,
    regexp_replace,
    sha1,
    struct,
    to_json,
)
from pyspark.sql.pandas.types import from_arrow_schema

from nextbuy.llm.batches import disable_broadcast, deduplicate_by_key, slice_batches
from nextbuy.llm.seekable import SeekableReader, SeekableWriter
from nextbuy.llm.warc_records import RESPONSE, REVISIT, Record, parse, serialize
from nextbuy.operators.joins import semi_join
from nextbuy.sources import folders
from nextbuy.workspace import stored

_RECORD_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "record_type": pa.string(),
        "page_id": pa.int64(),
        "url": pa.string(),
        "payload_digest": pa.string(),
        "payload_bytes": pa.int64(),
        "original_id": pa.string(),
        "payload": pa.binary(),
    }
)
_INDEX_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "page_id": pa.int64(),
        "bundle": pa.string(),
        "frame": pa.int32(),
        "offset": pa.int64(),
    }
)

_RECORDS_PER_BUNDLE = 100_000
_FRAMES_PER_READ = 32

# Maps Hadoop URI schemes to their PyArrow equivalents.
_ARROW_SCHEMES = {
    "abfs": "abfs",
    "abfss": "abfss",
    "file": "file",
    "gs": "gs",
    "hdfs": "hdfs",
    "s3": "s3",
    "s3a": "s3",
    "s3n": "s3",
    "wasb": "abfs",
    "wasbs": "abfss",
}


def write_archive(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 1000,
    frame_bytes: int = 1 << 20,
    bundle_bytes: int = 1 << 30,
    captured_at: datetime.datetime | None = None,
) -> None:
    """Write ``pages`` (page_id, url, html) as a new archive version in ``folder``.

    Each row becomes one record with the UTF-8 html as its payload. Payloads of at least
    ``min_revisit_bytes`` are deduplicated by SHA-1: the row with the largest id becomes the response
    and the rest become revisit records. Records are timestamped ``captured_at`` (default: now).

    A null html becomes an empty payload, a null id sorts lowest, and a null or empty URL is read
    back as null. Exact duplicate rows produce duplicate records with the same record id. Other
    columns are ignored, and empty input produces an archive with no bundles.
    """
    spark = pages.sparkSession
    path = f"{folder}/{folders.next_version_name(spark, folder)}"
    captured_at_utc = (captured_at or datetime.datetime.now()).astimezone(datetime.UTC)
    write = partial(
        _write_bundles,
        uri=to_arrow_uri(folders.full_uri(spark, f"{path}/bundles")),
        captured_at=captured_at_utc.strftime("%Y-%m-%dT%H:%M:%SZ"),
        frame_bytes=frame_bytes,
        bundle_bytes=bundle_bytes,
    )
    index = _build_records(pages, min_revisit_bytes).mapInArrow(
        write, from_arrow_schema(_INDEX_SCHEMA)
    )
    index.write.parquet(f"{path}/index")
    folders.mark_complete(spark, path)


def read_archive(
    spark: SparkSession, folder: str, lookup_keys: DataFrame | None = None
) -> DataFrame:
    """Read the latest complete archive in ``folder`` as a DataFrame with the fields of ``Record``.

    If ``lookup_keys``, a DataFrame of ``record_id`` or ``page_id`` values, is given, only the
    frames that contain the matching records are read.
    """
    path = folders.get_latest_complete_version(spark, folder)
    if path is None:
        raise FileNotFoundError(f"{folder} holds no complete archive")
    index = spark.read.schema(from_arrow_schema(_INDEX_SCHEMA)).parquet(f"{path}/index")
    if lookup_keys is not None:
        index = index.join(lookup_keys, lookup_keys.columns, "left_semi")
    # Each row expands to a whole frame, so stop AQE from coalescing partitions that look small.
    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    frames = (
        index.groupBy("bundle", "frame")
        .agg(collect_list("offset").alias("offsets"))
        .repartition(n_partitions, "bundle", floor(col("frame") / _FRAMES_PER_READ))
        .sortWithinPartitions("bundle", "frame")
    )
    read = partial(
        _read_frames, uri=to_arrow_uri(folders.full_uri(spark, f"{path}/bundles"))
    )
    return frames.mapInArrow(read, from_arrow_schema(_RECORD_SCHEMA))


def build_payload_manifest(records: DataFrame) -> DataFrame:
    """Return each record's page id and type, with the size and SHA-1 of its stored payload.

    A revisit resolves to its response, whose page id is returned as ``refers_to``. Size and digest
    are null if that response is missing from ``records``.
    """
    payload_stats = stored(
        records.select(
            *["record_id", "original_id", "page_id", "record_type"],
            octet_length("payload").cast("bigint").alias("payload_bytes"),
            sha1("payload").alias("payload_digest"),
        )
    )
    responses = payload_stats.where(col("record_type") == RESPONSE)
    originals = responses.select(
        col("record_id").alias("original_id"),
        col("page_id").alias("refers_to"),
        "payload_bytes",
        "payload_digest",
    ).distinct()
    revisits = (
        payload_stats.where(col("record_type") == REVISIT)
        .drop("payload_bytes", "payload_digest")
        .join(originals, "original_id", "left")
    )
    manifest = responses.unionByName(revisits, allowMissingColumns=True)
    return manifest.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def restore_pages(records: DataFrame) -> DataFrame:
    """Return each record's ``page_id``, ``url`` and ``html``, shuffling only revisited payloads.

    A revisit gets the payload of its response, or null if that response is missing from ``records``.
    """
    records = stored(records)
    responses = records.where(col("record_type") == RESPONSE)
    revisits = records.where(col("record_type") == REVISIT).drop("payload")
    payloads = responses.select(col("record_id").alias("original_id"), "payload")
    revisited = semi_join(
        payloads, revisits.select("original_id").distinct(), "original_id"
    )
    originals = stored(deduplicate_by_key(revisited, "original_id"))
    restored = responses.unionByName(
        revisits.join(disable_broadcast(originals), "original_id", "left")
    )
    return restored.select(
        "page_id", "url", col("payload").cast("string").alias("html")
    )


def _build_records(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Build one ``Record`` per page, deduplicating by digest to avoid shuffling payloads by content."""
    payload = coalesce(col("html").cast("binary"), lit(b""))
    record_hash = md5(to_json(struct("page_id", "url", "payload_digest")))
    uuid_v3_format = r"^(.{8})(.{4}).(.{3}).(.{3})(.{12})$", "urn:uuid:$1-$2-3$3-8$4-$5"
    captures = pages.select(
        col("page_id").cast("bigint"),
        col("url").cast("string"),
        sha1(payload).alias("payload_digest"),
        octet_length(payload).cast("bigint").alias("payload_bytes"),
        payload.alias("payload"),
    ).withColumn("record_id", regexp_replace(record_hash, *uuid_v3_format))

    candidates = stored(
        captures.where(col("payload_bytes") >= min_revisit_bytes).drop("payload")
    )
    original_id = F.max(struct("page_id", "record_id"))["record_id"]
    originals = stored(
        candidates.groupBy("payload_digest")
        .agg(original_id.alias("original_id"), count("*").alias("n_copies"))
        .where(col("n_copies") > 1)
    )
    revisits = (
        candidates.join(originals, "payload_digest")
        .where(col("record_id") != col("original_id"))
        .withColumn("record_type", lit(REVISIT))
    )
    responses = captures.join(disable_broadcast(revisits), "record_id", "left_anti")
    responses = responses.withColumn("record_type", lit(RESPONSE))
    return responses.unionByName(revisits, allowMissingColumns=True).select(
        *Record._fields
    )


def to_arrow_uri(uri: str) -> str:
    """Convert a Hadoop URI to its PyArrow equivalent."""
    scheme, _, location = uri.partition(":")
    if scheme not in _ARROW_SCHEMES:
        raise ValueError(
            f"an archive cannot lie at {uri}; use {', '.join(_ARROW_SCHEMES)}"
        )
    return f"{_ARROW_SCHEMES[scheme]}:{location}"


def _write_bundles(
    batches: Iterable[pa.RecordBatch],
    uri: str,
    captured_at: str,
    frame_bytes: int,
    bundle_bytes: int,
) -> Iterator[pa.RecordBatch]:
    """Stream a partition's records into bundles, yielding index rows for each completed bundle."""
    records = (
        Record(**row)
        for batch in slice_batches(batches, ["payload"])
        for row in batch.to_pylist()
    )
    file_system, folder = FileSystem.from_uri(uri)
    for first_record in records:
        bundle, index = f"{uuid.uuid4().hex}.warc.zst", []
        file_system.create_dir(folder)
        with file_system.open_output_stream(
            f"{folder}/{bundle}", compression=None
        ) as sink:
            writer = SeekableWriter(sink, frame_bytes)
            for record in chain([first_record], records):
                position = writer.append(serialize(record, captured_at))
                index.append((record.record_id, record.page_id, bundle, *position))
                if sink.tell() >= bundle_bytes or len(index) >= _RECORDS_PER_BUNDLE:
                    break
            writer.finish()
        yield pa.record_batch(list(zip(*index)), _INDEX_SCHEMA)


def _read_frames(
    batches: Iterable[pa.RecordBatch], uri: str
) -> Iterator[pa.RecordBatch]:
    file_system, folder = FileSystem.from_uri(uri)
    frames = (
        row
        for batch in slice_batches(batches, ["offsets"])
        for row in batch.to_pylist()
    )
    for bundle, bundle_frames in groupby(frames, itemgetter("bundle")):
        with file_system.open_input_file(f"{folder}/{bundle}") as source:
            reader = SeekableReader(source)
            for frame_entry in bundle_frames:
                frame = reader.frame(frame_entry["frame"])
                records = [parse(frame, offset) for offset in frame_entry["offsets"]]
                yield pa.record_batch(list(zip(*records)), _RECORD_SCHEMA)
