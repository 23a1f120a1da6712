"""Streaming tables checked by rules, one micro-batch at a time.

Each micro-batch is cached once, counted in one aggregate, checked against
the fail rules and only then written. A batch holding a row that fails a
fail rule raises ``ExpectationFailed`` before anything of it is written; the
stream's checkpoint does not advance, so earlier batches stay published and
a rerun retries the same input.

Rule counts are stored per batch id next to the table. A replayed batch that
was committed is not written again, so totals never count a replay twice, and
an idle run (no new input) records nothing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators import quality as q
from ..session import few_listing_tasks
from ..sources import tables

BATCH_METRICS_SCHEMA = T.StructType(list(q.METRICS_SCHEMA.fields) + [T.StructField("batch_id", T.LongType())])


class _Failure:
    def __init__(self):
        self.error: BaseException | None = None


def run_foreach_batch(stream_df: DataFrame, checkpoint: str, handler, *, owns=()) -> None:
    """Run ``handler(batch_df, batch_id)`` over all available input, then stop.

    ``owns`` names the tables this stream writes by batch id; they are
    claimed for this stream's checkpoint on the first batch, so a second
    stream cannot write into them with batch ids of its own. An exception
    raised by the handler is re-raised here as itself.
    """
    failure = _Failure()
    claimed: list[bool] = []

    def call(batch_df: DataFrame, batch_id: int) -> None:
        try:
            if owns and not claimed:
                spark = batch_df.sparkSession
                owner = tables.stream_id(spark, checkpoint)
                for path in owns:
                    if tables.read_meta(spark, path) is not None and owner:
                        tables.claim(spark, path, owner)
                claimed.append(True)
            handler(batch_df, batch_id)
        except BaseException as exc:
            failure.error = exc
            raise

    writer = stream_df.writeStream.foreachBatch(call).option("checkpointLocation", checkpoint).trigger(availableNow=True)
    try:
        with few_listing_tasks(stream_df.sparkSession):
            query = writer.start()
            query.awaitTermination()
    except Exception:
        if failure.error is not None:
            raise failure.error from None
        raise
    if query.exception() is not None:
        if failure.error is not None:
            raise failure.error
        raise query.exception()


def check_batch(batch_df: DataFrame, rules: Sequence[q.Rule], dataset: str, batch_id: int):
    """Flag, count and guard one batch. Returns (flagged cached batch, metric rows)."""
    flagged = q.with_rule_flags(batch_df, rules).persist(StorageLevel.MEMORY_AND_DISK)
    counts = flagged.agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.count_if(q.flag(r.name)).alias(f"p{i}") for i, r in enumerate(rules)],
    ).collect()[0]
    rows = [
        {
            "dataset": dataset,
            "name": r.name,
            "passed_records": counts[f"p{i}"],
            "failed_records": counts["rows"] - counts[f"p{i}"],
            "batch_id": batch_id,
        }
        for i, r in enumerate(rules)
    ]
    try:
        q.fail_on_violations(rows, rules, dataset)
    except q.ExpectationFailed:
        flagged.unpersist()
        raise
    return flagged, rows


def run_checked_stream(
    stream_df: DataFrame,
    rules: Sequence[q.Rule],
    *,
    table: str,
    checkpoint: str,
    dataset: str,
    metrics_table: str,
    quarantine_table: str | None = None,
    comment: str | None = None,
) -> None:
    """Publish a stream into a ``batches`` table under rules with warn, drop and fail actions.

    With ``quarantine_table``, rows failing any rule go there with their
    ``failed_rules`` instead of being dropped, and fail rules do not stop the run.
    """
    rules = q.as_rules(rules)
    spark: SparkSession = stream_df.sparkSession
    data_cols = stream_df.columns
    tables.declare_batches(spark, table, stream_df.schema, comment)
    tables.declare_batches(spark, metrics_table, BATCH_METRICS_SCHEMA)
    if quarantine_table:
        q_schema = T.StructType(
            list(stream_df.schema.fields)
            + [T.StructField("failed_rules", T.ArrayType(T.StringType())), T.StructField("is_quarantined", T.BooleanType())]
        )
        tables.declare_batches(spark, quarantine_table, q_schema)
        evaluated = [q.Rule(r.name, r.constraint, q.WARN, r.tag) for r in rules]
    else:
        evaluated = rules

    def handle(batch_df: DataFrame, batch_id: int) -> None:
        flagged, rows = check_batch(batch_df, evaluated, dataset, batch_id)
        try:
            if quarantine_table:
                marked = flagged.withColumn("failed_rules", q.failed_rules_column(evaluated)).withColumn(
                    "is_quarantined", F.size("failed_rules") > 0
                )
                tables.write_batch(marked.filter(~F.col("is_quarantined")).select(*data_cols), table, batch_id)
                tables.write_batch(
                    marked.filter(F.col("is_quarantined")).select(*data_cols, "failed_rules", "is_quarantined"),
                    quarantine_table,
                    batch_id,
                )
            else:
                keep = F.lit(True)
                for r in evaluated:
                    if r.action == q.DROP:
                        keep = keep & q.flag(r.name)
                tables.write_batch(flagged.filter(keep).select(*data_cols), table, batch_id)
            metrics = batch_df.sparkSession.createDataFrame(rows, BATCH_METRICS_SCHEMA)
            tables.write_batch(metrics.coalesce(1), metrics_table, batch_id)
        finally:
            flagged.unpersist()

    run_foreach_batch(stream_df, checkpoint, handle, owns=[p for p in (table, metrics_table, quarantine_table) if p])


def count_stream(stream_df: DataFrame, rules: Sequence[q.Rule], *, checkpoint: str, dataset: str, metrics_table: str) -> None:
    """Count a stream's rows per rule, one record per rule and micro-batch, without storing the rows."""
    tables.declare_batches(stream_df.sparkSession, metrics_table, BATCH_METRICS_SCHEMA)

    def handle(batch_df: DataFrame, batch_id: int) -> None:
        counts = q.rule_metrics(batch_df, rules, dataset).withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        tables.write_batch(counts, metrics_table, batch_id)

    run_foreach_batch(stream_df, checkpoint, handle, owns=[metrics_table])


def cumulative_metrics(spark: SparkSession, metrics_table: str) -> DataFrame:
    """Passed and failed counts per dataset and rule, summed over every recorded batch."""
    per_batch = tables.read_snapshot(spark, metrics_table)
    return per_batch.groupBy("dataset", "name").agg(
        F.sum("passed_records").cast("bigint").alias("passed_records"),
        F.sum("failed_records").cast("bigint").alias("failed_records"),
    )
