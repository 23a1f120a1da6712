"""How busy clusters were over time, from unevenly spaced samples in an event log."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.json import json_double
from ..operators import ordered
from . import eventlog


def samples(log: DataFrame) -> DataFrame:
    """Readings of both utilization and executors; details that are cut off or lack one are left out."""
    events = log.filter((F.col("event_type") == eventlog.CLUSTER_RESOURCES) & F.try_parse_json("details").isNotNull())
    return events.select(
        F.col("origin.update_id").alias("update_id"), "timestamp", "id",
        json_double("details", "cluster_resources.avg_task_slot_utilization").alias("utilization"),
        json_double("details", "cluster_resources.num_executors").alias("executors"),
    ).dropna(subset=["utilization", "executors"])


def _hour(at: Column) -> Column:
    """Start of the clock hour, without regard to time zones."""
    return at - F.make_dt_interval(F.lit(0), F.lit(0), F.minute(at), F.date_part(F.lit("SECOND"), at))


def hourly(readings: DataFrame) -> DataFrame:
    """Mean utilization and executors per update and clock hour, each reading weighted by the time until the next one.

    The last reading of an update holds for no time. The updates' readings are
    split over tasks, also those of a single update.
    """
    keys, order = ["update_id"], ["timestamp", "id"]
    held = ordered.with_neighbour(ordered.placed(ordered.ranges(readings, keys, order)), keys, order, ["timestamp"], "next").withColumn("until", F.col("next.timestamp"))
    hour = F.expr("interval 1 hour")
    pieces = held.filter("until > timestamp").withColumn("hour", F.explode(F.sequence(_hour(F.col("timestamp")), _hour(F.col("until")), hour)))
    length = F.least("until", F.col("hour") + hour) - F.greatest("timestamp", "hour")
    pieces = pieces.withColumn("seconds", length.cast("interval second").cast("decimal(18,6)").cast("double")).filter("seconds > 0")
    mean = lambda reading: (F.sum(F.col(reading) * F.col("seconds")) / F.sum("seconds")).alias(reading)
    return pieces.groupBy("update_id", "hour").agg(F.sum("seconds").alias("observed_seconds"), mean("utilization"), mean("executors"))


def log_utilization_hourly(spark: SparkSession, source_dir: str) -> DataFrame:
    return hourly(samples(eventlog.read_log(spark, source_dir)))


_READING = "TRY_CAST(json_extract_string(details, '$.cluster_resources.{}') AS DOUBLE)"

UTILIZATION_HOURLY_SQL = f"""
WITH s AS (SELECT origin.update_id AS update_id, timestamp AS t, id, {_READING.format("avg_task_slot_utilization")} AS u, {_READING.format("num_executors")} AS e
  FROM (SELECT * FROM event_log WHERE event_type = 'cluster_resources' AND json_valid(details))),
h AS (SELECT *, lead(t) OVER (PARTITION BY update_id ORDER BY t, id) AS until FROM s WHERE u IS NOT NULL AND e IS NOT NULL),
p AS (SELECT *, unnest(generate_series(date_trunc('hour', t), date_trunc('hour', until), INTERVAL 1 HOUR)) AS hour FROM h WHERE until > t),
w AS (SELECT *, date_diff('microsecond', greatest(t, hour), least(until, hour + INTERVAL 1 HOUR)) / 1e6 AS seconds FROM p)
SELECT update_id, hour, sum(seconds) AS observed_seconds, sum(u * seconds) / sum(seconds) AS utilization, sum(e * seconds) / sum(seconds) AS executors
FROM w WHERE seconds > 0 GROUP BY update_id, hour
"""
