"""Small file-system operations on any Hadoop-supported path (local, HDFS, object stores).

Used for markers and existence checks around dataset writes; data itself always goes through
Spark's readers and writers.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def is_dir(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p)) and bool(fs.getFileStatus(p).isDirectory())


def is_file(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p)) and bool(fs.getFileStatus(p).isFile())


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under a folder; empty when it does not exist."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p)]


def touch(spark: SparkSession, path: str, text: str = "") -> None:
    """Create (or replace) a small marker file."""
    fs, p = _fs(spark, path)
    out = fs.create(p, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def first_bytes(spark: SparkSession, path: str, n: int) -> bytes:
    """The first ``n`` bytes of a file; fewer if it is shorter."""
    fs, p = _fs(spark, path)
    stream = fs.open(p)
    try:
        return bytes(b for b in (stream.read() for _ in range(n)) if b >= 0)
    finally:
        stream.close()


def has_data(spark: SparkSession, path: str) -> bool:
    """Whether a folder tree holds a data file; names that start with ``_`` or ``.`` don't count."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return False
    hidden = lambda status: status.getPath().getName().startswith(("_", "."))
    folders = [p]
    while folders:
        found = [status for status in fs.listStatus(folders.pop()) if not hidden(status)]
        if any(status.isFile() for status in found):
            return True
        folders += [status.getPath() for status in found]
    return False
