"""Session helpers: where jobs keep their tables, lenient rule evaluation, and listing many folders."""

from __future__ import annotations

import contextlib
import hashlib
import os
import re
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
# Tasks that look for files in the folders below an input or a table.
LISTING_TASKS = 64


def work_root(spark: SparkSession) -> str:
    """Shared folder for stored tables and stream checkpoints.

    The cluster names it in ``spark.checkpoint.dir``. Only a local-mode session
    without that setting gets a fresh temporary folder, as tests do.
    """
    root = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    if root:
        return root.rstrip("/")
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(f"{CHECKPOINT_DIR_KEY} must name a shared folder on a cluster")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="sluice-"))
    return sc.getCheckpointDir().rstrip("/")


def qualified(spark: SparkSession, path: str) -> str:
    """The full address of a path in its file system, the same from every working directory."""
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(jpath).toString()


def source_root(spark: SparkSession, source_dir: str, *, fresh: bool = False) -> str:
    """Folder holding the tables a job derives from ``source_dir``.

    The same source maps to the same folder, so reruns are incremental. With
    ``fresh`` the job gets a folder of its own, as a first run would.
    """
    digest = hashlib.sha1(qualified(spark, source_dir).encode()).hexdigest()[:12]
    base = re.sub(r"[^A-Za-z0-9._-]+", "_", os.path.basename(source_dir.rstrip("/"))) or "source"
    name = f"{base}-{digest}"
    if fresh:
        name += "-" + uuid.uuid4().hex[:12]
    return f"{work_root(spark)}/sluice/{name}"


@contextlib.contextmanager
def _setting(spark: SparkSession, key: str, value: str):
    before = spark.conf.get(key)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.set(key, before)


@contextlib.contextmanager
def lenient_sql(spark: SparkSession):
    """Build rule expressions with ANSI mode off.

    A rule such as ``to_date(updateTime, 'M/d/yyyy h:m:s a') > '2010-01-01'``
    must count a row it cannot parse as failing, not abort the job. Casts and
    parsers are fixed to their lenient form when the plan is analysed, so only
    the DataFrame built inside this block is affected.
    """
    with _setting(spark, "spark.sql.ansi.enabled", "false"):
        yield


@contextlib.contextmanager
def few_listing_tasks(spark: SparkSession):
    """List nested folders in at most ``LISTING_TASKS`` tasks.

    Spark starts a task for each folder otherwise, so finding the files of a feed
    with a folder for each takes longer than reading them. A stream lists while it
    runs, so it has to end inside this block.
    """
    with _setting(spark, "spark.sql.sources.parallelPartitionDiscovery.parallelism", str(LISTING_TASKS)):
        yield
