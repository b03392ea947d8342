"""Hadoop FileSystem access through the session's JVM, so every step works on any
Hadoop-compatible store (local files, HDFS, object stores) with the cluster's configuration."""

from __future__ import annotations

from urllib.parse import urlsplit

from pyspark.sql import SparkSession


def _hadoop(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(conf)
    return fs, fs.makeQualified(p)


def canonical(uri: str) -> str:
    """One spelling per location: ``file:/x`` and ``file:///x`` agree, no trailing slash."""
    parts = urlsplit(uri)
    path = parts.path.rstrip("/") or "/"
    if not parts.scheme:
        return path
    return f"{parts.scheme}://{parts.netloc}{path}"


def qualify(spark: SparkSession, path: str) -> str:
    """Fully qualified URI of ``path``, in canonical spelling."""
    _, q = _hadoop(spark, path)
    return canonical(q.toString())


def is_within(child: str, parent: str) -> bool:
    """``child`` equals ``parent`` or lies below it (URIs compared in canonical spelling)."""
    child, parent = canonical(child), canonical(parent)
    return child == parent or child.startswith(parent.rstrip("/") + "/")


def exists(spark: SparkSession, path: str) -> bool:
    fs, q = _hadoop(spark, path)
    return bool(fs.exists(q))


def rename(spark: SparkSession, src: str, dst: str) -> bool:
    fs, qs = _hadoop(spark, src)
    _, qd = _hadoop(spark, dst)
    return bool(fs.rename(qs, qd))


def make_folder(spark: SparkSession, path: str) -> bool:
    fs, q = _hadoop(spark, path)
    return bool(fs.mkdirs(q))


def replace(spark: SparkSession, src: str, dst: str) -> None:
    """Move ``src`` to ``dst``, over a file that is there."""
    jvm, sc = spark.sparkContext._jvm, spark.sparkContext
    _, qs = _hadoop(spark, src)
    _, qd = _hadoop(spark, dst)
    kind = getattr(jvm.org.apache.hadoop.fs, "Options$Rename")
    options = sc._gateway.new_array(kind, 1)
    options[0] = kind.OVERWRITE
    jvm.org.apache.hadoop.fs.FileContext.getFileContext(qd.toUri(), sc._jsc.hadoopConfiguration()).rename(qs, qd, options)


def delete(spark: SparkSession, path: str) -> bool:
    fs, q = _hadoop(spark, path)
    return bool(fs.delete(q, True))


def write_text(spark: SparkSession, path: str, text: str) -> None:
    fs, q = _hadoop(spark, path)
    out = fs.create(q, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_text(spark: SparkSession, path: str) -> str | None:
    fs, q = _hadoop(spark, path)
    if not fs.exists(q):
        return None
    jvm = spark.sparkContext._jvm
    stream = fs.open(q)
    try:
        data = jvm.org.apache.commons.io.IOUtils.toByteArray(stream)
    finally:
        stream.close()
    return bytes(data).decode("utf-8")


def list_names(spark: SparkSession, path: str) -> list[str]:
    fs, q = _hadoop(spark, path)
    if not fs.exists(q):
        return []
    return [s.getPath().getName() for s in fs.listStatus(q)]
