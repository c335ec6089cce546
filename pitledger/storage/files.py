"""Hadoop FileSystem helpers for file operations that the DataFrame API lacks."""

import re
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession

# Folders created by this process. Nothing outside them is ever deleted.
_OWNED_FOLDERS: set[str] = set()


def exists(spark: SparkSession, path: str) -> bool:
    """Check whether a file or folder exists at ``path``."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def find(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """List the paths under ``folder`` that match a glob, fetching them from the JVM in bulk."""
    fs, hadoop_path = _get_filesystem_and_path(
        spark, f"{escape_glob(folder)}/{pattern}"
    )
    if not (matches := fs.globStatus(hadoop_path)):
        return []
    paths = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(matches)
    return _to_scala_seq(spark, paths).mkString("\0").split("\0")


def list_input_files(df: DataFrame) -> DataFrame:
    """Return the ``url`` of each input file of ``df``, including empty files that Spark skips.

    The file list stays in the JVM, which avoids a Py4J call per file.
    """
    spark = df.sparkSession
    encoder = getattr(spark._jvm, "org.apache.spark.sql.Encoders").STRING()
    urls = spark._jsparkSession.createDataset(
        _to_scala_seq(spark, df._jdf.inputFiles()), encoder
    )
    return DataFrame(urls.toDF(), spark).toDF("url")


def size(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of the files at or under ``path``, or 0 if it is missing."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return (
        fs.getContentSummary(hadoop_path).getLength() if fs.exists(hadoop_path) else 0
    )


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark's readers treat ``path`` literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Add the scheme and host to ``path`` so that it resolves the same way outside Spark."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def to_arrow_url(qualified_path: str) -> str:
    """Convert a path from :func:`qualify_path` to a URL for PyArrow file systems on executors."""
    return quote(re.sub("^s3a:", "s3:", qualified_path), safe=":/@")


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(bytearray(content))
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str = "") -> None:
    """Write a small text file, such as a marker or metadata file."""
    write_bytes(spark, path, text.encode())


def read_text(spark: SparkSession, path: str) -> str:
    """Read a text file written by :func:`write_text`."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder and any missing parents."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    fs.mkdirs(hadoop_path)


def make_temporary_folder(spark: SparkSession, path: str) -> None:
    """Create a folder that is deleted on application exit. Do nothing if it already exists."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    if not fs.exists(hadoop_path):
        fs.mkdirs(hadoop_path)
        fs.deleteOnExit(hadoop_path)
        _OWNED_FOLDERS.add(qualify_path(spark, path))


def register_owned_path(spark: SparkSession, path: str) -> None:
    """Mark a folder that this process is about to create as owned. Existing paths are ignored."""
    if not exists(spark, path):
        _OWNED_FOLDERS.add(qualify_path(spark, path))


def remove_if_owned(spark: SparkSession, path: str) -> bool:
    """Delete a file or folder if this process owns it, and return whether it was owned."""
    segments = qualify_path(spark, path).split("/")
    if _OWNED_FOLDERS.isdisjoint(
        "/".join(segments[: depth + 1]) for depth in range(len(segments))
    ):
        return False
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    fs.delete(hadoop_path, True)
    _OWNED_FOLDERS.discard("/".join(segments))
    return True


def _to_scala_seq(spark: SparkSession, java_array):
    return getattr(spark._jvm, "scala.runtime.ScalaRunTime").genericWrapArray(
        java_array
    )


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
