"""What a table depends on, from the flow definitions of an event log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import work_root
from . import eventlog


def current_edges(log: DataFrame) -> DataFrame:
    """Different edges from ``upstream_dataset`` to ``dataset`` in the latest update of each pipeline; one network for all pipelines."""
    latest = eventlog.latest_update_per_pipeline(log).select(F.col("pipeline_id").alias("latest_of"), F.col("update_id").alias("latest_id"))
    of_latest = F.col("origin.pipeline_id").eqNullSafe(F.col("latest_of")) & F.col("origin.update_id").eqNullSafe(F.col("latest_id"))
    edges = eventlog.lineage_edges(log.join(latest, of_latest, "left_semi"))
    return edges.select(F.col("output_dataset").alias("dataset"), F.col("input_dataset").alias("upstream_dataset")).dropna().distinct()


def upstream(edges: DataFrame) -> DataFrame:
    """All pairs of a dataset and one that it depends on, at any ``distance``, counted in edges along the shortest way.

    Each round goes one edge further from the pairs found last and keeps what is
    new, so it ends on circles too. A dataset on a circle is upstream of itself.
    """
    work_root(edges.sparkSession)
    edges = edges.checkpoint()
    last = edges.withColumn("distance", F.lit(1))
    found = last
    step = edges.select(F.col("dataset").alias("upstream_dataset"), F.col("upstream_dataset").alias("next"))
    while not last.isEmpty():
        further = last.join(step, "upstream_dataset").select("dataset", F.col("next").alias("upstream_dataset"), (F.col("distance") + 1).alias("distance"))
        last = further.distinct().join(found, ["dataset", "upstream_dataset"], "left_anti").checkpoint()
        found = found.union(last)
    return found


def log_upstream_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    return upstream(current_edges(eventlog.read_log(spark, source_dir)))


UPSTREAM_TABLES_SQL = f"""
WITH RECURSIVE latest AS ({eventlog.LATEST_UPDATE_PER_WORKFLOW_SQL}),
current AS (SELECT e.* FROM event_log e SEMI JOIN latest l
  ON e.origin.pipeline_id IS NOT DISTINCT FROM l.pipeline_id AND e.origin.update_id IS NOT DISTINCT FROM l.update_id),
edges AS (SELECT DISTINCT output_dataset AS dataset, input_dataset AS upstream FROM ({eventlog.LINEAGE_EDGES_SQL.replace("FROM event_log", "FROM current")})
  WHERE output_dataset IS NOT NULL AND input_dataset IS NOT NULL),
ways AS (
  SELECT dataset, upstream, 1 AS distance FROM edges
  UNION
  SELECT w.dataset, e.upstream, w.distance + 1 FROM ways w JOIN edges e ON w.upstream = e.dataset
  WHERE w.distance < (SELECT count(DISTINCT dataset) FROM edges))
SELECT dataset, upstream AS upstream_dataset, min(distance) AS distance FROM ways GROUP BY dataset, upstream
"""
