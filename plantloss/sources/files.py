"""File operations missing from the DataFrame API, for any Hadoop-compatible file system."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

_temporary_folders: set[str] = set()


def join(folder: str, *parts: str) -> str:
    """Append path components to a path or URI."""
    return "/".join([str(folder).rstrip("/"), *parts])


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.isFile(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI, so that equivalent paths compare equal."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def list_names(spark: SparkSession, folder: str) -> Iterator[str]:
    """Yield the names of a directory's immediate children, a file's own name, or nothing for a missing path."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if fs.exists(hadoop_path):
        for status in fs.listStatus(hadoop_path):
            yield status.getPath().getName()


def get_subfolder_sizes(spark: SparkSession, folder: str) -> dict[str, int]:
    """Return the total Parquet file size in bytes per immediate subdirectory, omitting those with no Parquet files."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    sizes: Counter[str] = Counter()
    for subfolder in fs.listStatus(hadoop_path):
        if subfolder.isDirectory():
            for status in fs.listStatus(subfolder.getPath()):
                if status.getPath().getName().endswith(".parquet"):
                    sizes[subfolder.getPath().getName()] += status.getLen()
    return sizes


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read a small file into memory."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def write_bytes_atomically(spark: SparkSession, path: str, content: bytes) -> None:
    """Create a small file atomically by writing a temporary file and renaming it."""
    temp_path = f"{path}.draft"
    write_bytes(spark, temp_path, content)
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.rename(_resolve_hadoop_path(spark, temp_path)[1], hadoop_path):
        raise OSError(f"could not publish {path}")


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file, overwriting any existing one."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(content)
    finally:
        stream.close()


def make_temporary_folder(spark: SparkSession, parent: str, name: str) -> str:
    """Create a directory that is deleted on application exit. Raise ``FileExistsError`` if it already exists."""
    folder = join(parent, name)
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if fs.exists(hadoop_path):
        raise FileExistsError(folder)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    _temporary_folders.add(folder)
    return folder


def make_checkpoint(rows: DataFrame) -> tuple[DataFrame, str]:
    """Checkpoint a DataFrame and return it with its checkpoint directory, which is deleted on application exit."""
    checkpointed_df = rows.checkpoint()
    folder = (
        checkpointed_df._jdf.queryExecution().logical().rdd().getCheckpointFile().get()
    )
    fs, hadoop_path = _resolve_hadoop_path(rows.sparkSession, folder)
    fs.deleteOnExit(hadoop_path)
    _temporary_folders.add(folder)
    return checkpointed_df, folder


def remove_temporary_folder(spark: SparkSession, folder: str) -> None:
    """Delete a temporary directory immediately. Raise ``ValueError`` unless this application created it."""
    if folder not in _temporary_folders:
        raise ValueError(f"{folder} is not a temporary folder of this application")
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    fs.delete(hadoop_path, True)
    fs.cancelDeleteOnExit(hadoop_path)
    _temporary_folders.remove(folder)


def _resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
