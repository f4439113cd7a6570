"""Helpers for small control files on any Spark-supported file system: local, HDFS or object store.

These helpers never read or write table data.
"""

import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def join(base_path: str, *parts: str) -> str:
    """Join path components onto ``base_path``, which may be a URI."""
    return "/".join([str(base_path).rstrip("/"), *parts])


def resolve_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    file_system, hadoop_path = resolve_path(spark, path)
    return file_system.exists(hadoop_path)


def list_files(spark: SparkSession, path: str) -> list[str]:
    """List the non-hidden files directly in a directory, sorted, or ``path`` if it is a file."""
    file_system, hadoop_path = _resolve_existing_path(spark, path)
    file_paths = [
        status.getPath()
        for status in file_system.listStatus(hadoop_path)
        if status.isFile()
    ]
    return sorted(
        file.toString()
        for file in file_paths
        if not file.getName().startswith(("_", "."))
    )


def fingerprint(spark: SparkSession, path: str) -> tuple[int, int, int]:
    """Return the modification time, file count and size in bytes, for change detection."""
    file_system, hadoop_path = _resolve_existing_path(spark, path)
    summary = file_system.getContentSummary(hadoop_path)
    modified_at = file_system.getFileStatus(hadoop_path).getModificationTime()
    return modified_at, summary.getFileCount(), summary.getLength()


def read_parquet_column_names(spark: SparkSession, path: str) -> list[str] | None:
    """Read column names from the footer of the first Parquet file at or under ``path``, if any."""
    file_system, hadoop_path = _resolve_existing_path(spark, path)
    parquet = spark._jvm.org.apache.parquet.hadoop
    statuses = file_system.listFiles(hadoop_path, True)
    while statuses.hasNext():
        if not (status := statuses.next()).getPath().getName().startswith(("_", ".")):
            input_file = parquet.util.HadoopInputFile.fromStatus(
                status, file_system.getConf()
            )
            with closing(parquet.ParquetFileReader.open(input_file)) as reader:
                return [
                    field.getName()
                    for field in reader.getFileMetaData().getSchema().getFields()
                ]
    return None


def read_text(spark: SparkSession, path: str) -> str:
    """Read a UTF-8 file, stripping any byte order mark."""
    file_system, hadoop_path = _resolve_existing_path(spark, path)
    with closing(file_system.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode("utf-8-sig")


@contextmanager
def open_lines(spark: SparkSession, path: str) -> Iterator[Iterator[str]]:
    """Open a UTF-8 file and yield a lazy iterator over its lines."""
    file_system, hadoop_path = _resolve_existing_path(spark, path)
    java_io = spark._jvm.java.io
    stream_reader = java_io.InputStreamReader(file_system.open(hadoop_path), "UTF-8")
    with closing(java_io.BufferedReader(stream_reader)) as reader:
        yield iter(reader.readLine, None)


def create_text_atomically(spark: SparkSession, path: str, text: str) -> None:
    """Create a UTF-8 file atomically, raising ``FileExistsError`` if it already exists."""
    file_system, hadoop_path = resolve_path(spark, path)
    _, temp_path = resolve_path(
        spark, join(hadoop_path.getParent().toString(), f"_{uuid.uuid4().hex}")
    )
    with closing(file_system.create(temp_path, False)) as stream:
        stream.write(bytearray(text, "utf-8"))
    if file_system.exists(hadoop_path) or not file_system.rename(
        temp_path, hadoop_path
    ):
        raise FileExistsError(path)


def _resolve_existing_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    file_system, hadoop_path = resolve_path(spark, path)
    if not file_system.exists(hadoop_path):
        raise FileNotFoundError(path)
    return file_system, hadoop_path
