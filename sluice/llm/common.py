"""Helpers the text operators share: words, stored intermediate rows, joins with light tables, running totals."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import work_root

# Space, tab, line feed, vertical tab, form feed and carriage return separate words; nothing else does.
SPACES = r"[\x20\x09-\x0D]+"
NOT_SPACE = r"[^\x20\x09-\x0D]"

# A table of up to this many rows of a few numbers or digests (some 20 MB) may be broadcast.
BROADCAST_ROWS = 200_000


def read(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Input table ``name`` of a folder.

    Python workers on the driver's machine then find this package where the
    driver does; on a cluster it is sent along with ``--py-files``.
    """
    spark.sparkContext.environment.setdefault("PYTHONPATH", os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__)))))
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def words(text: Column) -> Column:
    """Words of a text as an array; null has none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACES), "")


def stored(df: DataFrame) -> DataFrame:
    """The rows, computed once and kept in the session's shared checkpoint folder, so losing executors loses nothing."""
    work_root(df.sparkSession)
    return df.checkpoint()


def join_light(rows: DataFrame, light: DataFrame, on, how: str = "inner", size: Column | int = 1) -> DataFrame:
    """Join with a stored table that is usually small.

    It is broadcast when a count proves it small, which spares the rows a
    shuffle; otherwise Spark shuffles both sides and splits skewed partitions.
    A row with an array counts as ``size`` rows.
    """
    held = light.agg(F.sum(size if isinstance(size, Column) else F.lit(size))).first()[0] or 0
    return rows.join(F.broadcast(light) if held <= BROADCAST_ROWS else light, on, how)


def whole(rows: DataFrame) -> Column:
    """All columns of a row as the struct ``doc``, so that their names can't clash with those of an operator."""
    return F.struct(*[F.col(f"`{c}`") for c in rows.columns]).alias("doc")


def range_parts(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Stored rows dealt into partitions by ranges of ``keys``, the partition's number in column ``part``."""
    return stored(rows.repartitionByRange(*keys).withColumn("part", F.spark_partition_id()))


def running_total(rows: DataFrame, group: str, order: list[str], value: str) -> DataFrame:
    """Adds ``total``: the sum of ``value`` up to and including each row, per group, in the given order.

    A group is spread over range partitions, and each partition starts from the
    sum of the group's earlier partitions, so no group meets in one task.
    """
    placed = range_parts(rows, [group, *order])
    sums = placed.groupBy(group, "part").agg(F.sum(value).alias("part_sum"))
    earlier = Window.partitionBy(group).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sums.select(F.col(group).alias("start_group"), F.col("part").alias("start_part"), F.coalesce(F.sum("part_sum").over(earlier), F.lit(0)).alias("start"))
    within = Window.partitionBy(group, "part").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    return (
        placed.withColumn("total", F.sum(value).over(within))
        .join(starts, F.col(group).eqNullSafe(F.col("start_group")) & (F.col("part") == F.col("start_part")))
        .withColumn("total", F.col("total") + F.col("start"))
        .drop("start_group", "start_part", "start", "part")
    )
