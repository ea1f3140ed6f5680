"""Directory listing and marker file utilities for any Hadoop-compatible file system."""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Mapping
from contextlib import closing

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

_COMPLETE = "_COMPLETE"
_PARAMETERS = "_PARAMETERS"

# Name prefixes of the entries that Spark's file writers create in an output directory.
_WRITER_PREFIXES = ("part-", "_SUCCESS", "_temporary", ".spark-staging-")


class ParameterMismatchError(ValueError):
    """Raised when stored data was created with parameters that differ from the current job's."""


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.isDirectory(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, so it cannot be resolved against a different base."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def size_in_bytes(spark: SparkSession, folder: str) -> int:
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    return fs.getContentSummary(hadoop_path).getLength()


def full_uri(spark: SparkSession, path: str) -> str:
    """Return the path as a URI with scheme and host, for use outside the JVM."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def remove_at_exit(spark: SparkSession, own_folder: str) -> Callable[[], None]:
    """Register a temporary directory created by this run for deletion on application exit.

    Returns a callback that deletes it immediately.
    """
    fs, hadoop_path = _get_fs_and_path(spark, own_folder)
    fs.deleteOnExit(hadoop_path)

    def remove_now() -> None:
        if fs.delete(hadoop_path, True):
            fs.cancelDeleteOnExit(hadoop_path)

    return remove_now


def list_folder(spark: SparkSession, folder: str) -> list[str]:
    """Return a directory's sorted entry names, or an empty list if it does not exist."""
    if not exists(spark, folder):
        return []
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def read_first_bytes(spark: SparkSession, path: str, n_bytes: int) -> bytes | None:
    """Read up to ``n_bytes`` from a file, or from the first non-empty data file under a directory.

    Returns None if the directory tree contains no such file.
    """
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if fs.getFileStatus(hadoop_path).isFile():
        with closing(fs.open(hadoop_path)) as stream:
            return bytes(stream.readNBytes(n_bytes))
    visible_names = (
        name for name in list_folder(spark, path) if not name.startswith(("_", "."))
    )
    samples = (
        read_first_bytes(spark, f"{path}/{name}", n_bytes) for name in visible_names
    )
    return next(filter(None, samples), None)


def write_json(spark: SparkSession, path: str, content: object) -> None:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    with closing(fs.create(hadoop_path)) as stream:
        stream.write(json.dumps(content).encode())


def read_json(spark: SparkSession, path: str):
    """Parse a small JSON file; return None if missing or left empty by an interrupted write."""
    content = exists(spark, path) and read_first_bytes(spark, path, 2**31 - 1)
    return json.loads(content) if content else None


def concatenate(spark: SparkSession, head: bytes, parts: str, file: str) -> None:
    """Stream ``head`` and the part files in ``parts``, in order, into ``file``, overwriting it."""
    if is_folder(spark, file):
        raise IsADirectoryError(
            f"{file} is a folder, so it cannot be replaced by a file"
        )
    hadoop, (fs, target_path) = spark._jvm.org.apache.hadoop, _get_fs_and_path(
        spark, file
    )
    part_names = [
        name for name in list_folder(spark, parts) if name.startswith("part-")
    ]
    temp_path = hadoop.fs.Path(
        fs.makeQualified(target_path).getParent(), f"_{uuid.uuid4()}"
    )
    with closing(fs.create(temp_path, False)) as output_stream:
        output_stream.write(head)
        for name in sorted(part_names, key=lambda name: int(name.split("-")[1])):
            part_fs, part_path = _get_fs_and_path(spark, f"{parts}/{name}")
            with closing(part_fs.open(part_path)) as input_stream:
                input_stream.transferTo(output_stream)
    rename_enum = getattr(hadoop.fs, "Options$Rename")
    options = spark.sparkContext._gateway.new_array(rename_enum, 1)
    options[0] = rename_enum.OVERWRITE
    context = hadoop.fs.FileContext.getFileContext(fs.getUri(), fs.getConf())
    context.rename(temp_path, fs.makeQualified(target_path), options)


def require_matching_parameters(
    artifact_name: str, stored_params: Mapping, wanted: Mapping
) -> None:
    """Raise ``ParameterMismatchError`` if any parameter present in both mappings differs."""
    mismatches = [
        f"{name} {stored_params[name]!r}, not {value!r}"
        for name, value in wanted.items()
        if stored_params.get(name, value) != value
    ]
    if mismatches:
        raise ParameterMismatchError(
            f"{artifact_name} was made with {'; '.join(mismatches)}"
        )


def pin_folder_parameters(
    spark: SparkSession, folder: str, parameters: Mapping
) -> None:
    """Persist the parameters for ``folder`` on first use and validate later calls against them."""
    stored_params = read_json(spark, f"{folder}/{_PARAMETERS}")
    if stored_params is None:
        write_json(spark, f"{folder}/{_PARAMETERS}", parameters)
    else:
        require_matching_parameters(folder, stored_params, parameters)


def mark_complete(spark: SparkSession, folder: str) -> None:
    """Create the marker file indicating that ``folder`` has been fully written."""
    fs, hadoop_path = _get_fs_and_path(spark, f"{folder}/{_COMPLETE}")
    fs.create(hadoop_path).close()


def is_complete(spark: SparkSession, folder: str) -> bool:
    return exists(spark, f"{folder}/{_COMPLETE}")


def list_complete_versions(spark: SparkSession, folder: str) -> list[str]:
    """Return the paths of all complete versions in ``folder``, oldest first."""
    paths = (f"{folder}/{name}" for name in list_folder(spark, folder))
    return [path for path in paths if is_complete(spark, path)]


def get_latest_complete_version(spark: SparkSession, folder: str) -> str | None:
    """Return the path of the latest complete version in ``folder``, or None if there is none."""
    paths = (
        f"{folder}/{name}"
        for name in reversed(list_folder(spark, folder))
        if name[0] != "_"
    )
    return next((path for path in paths if is_complete(spark, path)), None)


def next_version_name(spark: SparkSession, folder: str) -> str:
    """Return a name that sorts after every version in ``folder``, including incomplete ones."""
    prefixes = [name.partition(".")[0] for name in list_folder(spark, folder)]
    return f"{max((int(prefix) for prefix in prefixes if prefix.isdigit()), default=0) + 1:010d}"


def create_overwrite_writer(
    df: DataFrame, folder: str, *extra_prefixes: str
) -> DataFrameWriter:
    """Return an overwrite-mode writer; raise if ``folder`` holds anything but previous output."""
    for name in list_folder(df.sparkSession, folder):
        if not name.startswith(_WRITER_PREFIXES + extra_prefixes):
            raise FileExistsError(
                f"{folder} holds {name!r}, so it is not an earlier output"
            )
    return df.write.mode("overwrite")
