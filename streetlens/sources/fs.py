"""Small file-system helpers over Hadoop's FileSystem API.

They work for any path Spark can read (local, HDFS, object stores), so jobs
can publish pointers and check folders without a machine-local assumption.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return hadoop_path.getFileSystem(conf), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_and_path(spark, path)
    return bool(fs.exists(p))


def is_file(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_and_path(spark, path)
    return bool(fs.exists(p)) and bool(fs.getFileStatus(p).isFile())


def parent_and_name(spark: SparkSession, path: str) -> tuple[str, str]:
    _, p = _fs_and_path(spark, path)
    return p.getParent().toString(), p.getName()


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly inside a folder (empty if missing)."""
    fs, p = _fs_and_path(spark, path)
    if not fs.exists(p):
        return []
    return [status.getPath().getName() for status in fs.listStatus(p)]


def write_new_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small text file atomically: a hidden temporary, then a rename
    to ``path``, which must not exist yet. Nothing is overwritten or deleted."""
    fs, p = _fs_and_path(spark, path)
    if fs.exists(p):
        raise FileExistsError(path)
    jvm = spark.sparkContext._jvm
    tmp = jvm.org.apache.hadoop.fs.Path(p.getParent(), "." + p.getName() + ".tmp")
    out = fs.create(tmp, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    if not fs.rename(tmp, p):
        raise OSError(f"could not publish {path}")


def read_text(spark: SparkSession, path: str) -> str | None:
    fs, p = _fs_and_path(spark, path)
    if not fs.exists(p):
        return None
    stream = fs.open(p)
    try:
        jvm = spark.sparkContext._jvm
        data = jvm.org.apache.commons.io.IOUtils.toByteArray(stream)
    finally:
        stream.close()
    return bytes(data).decode("utf-8")
