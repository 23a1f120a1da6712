"""Small file-system helpers on Hadoop's FileSystem, so paths may be local, HDFS or object stores."""

from __future__ import annotations

import re

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark._jsc.hadoopConfiguration()), jpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def is_dir(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


def list_names(spark: SparkSession, path: str, *, dirs_only: bool = False) -> list[str]:
    """Names directly under ``path``, sorted; empty when it does not exist."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    out = []
    for status in fs.listStatus(p):
        if dirs_only and not status.isDirectory():
            continue
        out.append(status.getPath().getName())
    return sorted(out)


def find(spark: SparkSession, path: str, pattern: str) -> list[str]:
    """Paths under ``path``, relative to it, that match a glob pattern, sorted."""
    fs, root = _fs(spark, path)
    literal = re.sub(r"([\\{}\[\]*?])", r"\\\1", path)
    found = fs.globStatus(spark._jvm.org.apache.hadoop.fs.Path(f"{literal}/{pattern}"))
    above = fs.makeQualified(root).toString() + "/"
    return sorted(status.getPath().toString().removeprefix(above) for status in found or ())


def mark(spark: SparkSession, path: str) -> None:
    """Create an empty file, which is there at once or not at all; one that exists is an error."""
    fs, p = _fs(spark, path)
    fs.create(p, False).close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Publish a small new text file: written to a side file of its own, then renamed into place.

    Files are never replaced; a path that already exists is an error.
    """
    import uuid

    fs, p = _fs(spark, path)
    if fs.exists(p):
        raise FileExistsError(path)
    jvm = spark._jvm
    tmp = jvm.org.apache.hadoop.fs.Path(f"{path}.{uuid.uuid4().hex}.tmp")
    out = fs.create(tmp, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    if not fs.rename(tmp, p):
        fs.delete(tmp, False)
        raise FileExistsError(path)


def read_text(spark: SparkSession, path: str) -> str | None:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return None
    jvm = spark._jvm
    stream = fs.open(p)
    try:
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()


def delete_own(spark: SparkSession, path: str) -> None:
    """Remove a folder this call created moments ago (a version whose write failed)."""
    fs, p = _fs(spark, path)
    if fs.exists(p):
        fs.delete(p, True)
