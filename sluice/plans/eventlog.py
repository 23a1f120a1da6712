"""Reports over a pipeline event log.

The log has one row per event: ``id``, ``timestamp``, ``event_type``, an
``origin`` struct naming the pipeline, update, flow and dataset, and
``details``, JSON text whose top-level key is the event type. Paths into
``details`` that are missing, and NULL or malformed documents, read as NULL.

"Latest update" means the ``origin.update_id`` of the ``create_update``
event with the greatest timestamp (ties: greatest id). It is computed once
as a one-row scalar subquery, so scoping a report to it is a plain filter.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.json import EXPECTATION_ENTRY, json_array, json_bigint, json_double, json_text
from ..functions.casts import to_bigint
from ..operators import quality as q
from ..sources import tables
from .common import Layout, read_input

CREATE_UPDATE = "create_update"
FLOW_DEFINITION = "flow_definition"
FLOW_PROGRESS = "flow_progress"
AUTOSCALE = "autoscale"
CLUSTER_RESOURCES = "cluster_resources"
USER_ACTION = "user_action"

# Autoscale outcome statuses and the report column each one fills.
AUTOSCALE_COLUMNS = (
    ("RESIZING", "starting_num_executors"),
    ("SUCCEEDED", "succeeded_num_executors"),
    ("PARTIALLY_SUCCEEDED", "partially_succeeded_num_executors"),
    ("FAILED", "failed_num_executors"),
)


def read_log(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_input(spark, source_dir, "event_log")


def _of_type(log: DataFrame, event_type: str) -> DataFrame:
    return log.filter(F.col("event_type") == event_type)


def latest_update(log: DataFrame) -> DataFrame:
    """The newest create_update event: id, timestamp, update_id, pipeline_id (no row when there is none)."""
    return (
        _of_type(log, CREATE_UPDATE)
        .select("id", "timestamp", F.col("origin.update_id").alias("update_id"), F.col("origin.pipeline_id").alias("pipeline_id"))
        .orderBy(F.col("timestamp").desc(), F.col("id").desc())
        .limit(1)
    )


def latest_update_id(log: DataFrame) -> Column:
    return latest_update(log).select("update_id").scalar()


def in_latest_update(log: DataFrame, event_type: str) -> DataFrame:
    return _of_type(log, event_type).filter(F.col("origin.update_id") == latest_update_id(log))


def by_pipeline(log: DataFrame, pipeline_ids: DataFrame) -> DataFrame:
    """Every event of the pipelines listed in ``pipeline_ids`` (one column ``pipeline_id``)."""
    ids = pipeline_ids.select(F.col("pipeline_id").alias("__pid")).distinct()
    return log.join(ids, F.col("origin.pipeline_id") == F.col("__pid"), "left_semi")


def by_pipeline_name(log: DataFrame, pipeline_name: str) -> DataFrame:
    """Every event of the pipeline whose events carry ``pipeline_name``, selected by its id."""
    ids = log.filter(F.col("origin.pipeline_name") == pipeline_name).select(F.col("origin.pipeline_id").alias("pipeline_id"))
    return by_pipeline(log, ids)


def by_table(log: DataFrame, dataset: str) -> DataFrame:
    """Every event of the pipelines with a flow definition whose output is ``dataset``."""
    owners = _of_type(log, FLOW_DEFINITION).filter(json_text("details", "flow_definition.output_dataset") == dataset)
    return by_pipeline(log, owners.select(F.col("origin.pipeline_id").alias("pipeline_id")))


def lineage(log: DataFrame) -> DataFrame:
    """Output dataset and the JSON list of input datasets of each flow defined in the latest update."""
    return in_latest_update(log, FLOW_DEFINITION).select(
        json_text("details", "flow_definition.output_dataset").alias("output_dataset"),
        json_text("details", "flow_definition.input_datasets").alias("input_dataset"),
    )


def lineage_edges(log: DataFrame) -> DataFrame:
    """Distinct (pipeline, input dataset, output dataset) edges over all flow definitions."""
    flows = _of_type(log, FLOW_DEFINITION).select(
        F.col("origin.pipeline_id").alias("pipeline_id"),
        json_text("details", "flow_definition.output_dataset").alias("output_dataset"),
        F.from_json(json_text("details", "flow_definition.input_datasets"), "array<string>").alias("inputs"),
    )
    edges = flows.select("pipeline_id", F.explode("inputs").alias("input_dataset"), "output_dataset")
    return edges.distinct()


def autoscale(log: DataFrame) -> DataFrame:
    """Autoscale events of the latest update, the requested executors in the column of their status."""
    status = json_text("details", "autoscale.status")
    requested = json_double("details", "autoscale.requested_num_executors")
    return in_latest_update(log, AUTOSCALE).select(
        "timestamp", *[F.when(status == s, requested).alias(c) for s, c in AUTOSCALE_COLUMNS]
    )


def utilization(log: DataFrame) -> DataFrame:
    return in_latest_update(log, CLUSTER_RESOURCES).select(
        "timestamp", json_double("details", "cluster_resources.avg_task_slot_utilization").alias("utilization")
    )


def executors(log: DataFrame) -> DataFrame:
    return in_latest_update(log, CLUSTER_RESOURCES).select(
        "timestamp",
        json_double("details", "cluster_resources.num_executors").alias("current_executors"),
        json_double("details", "cluster_resources.latest_requested_num_executors").alias("latest_requested_num_executors"),
        json_double("details", "cluster_resources.optimal_num_executors").alias("optimal_num_executors"),
        json_text("details", "cluster_resources.state").alias("autoscaling_state"),
    )


def user_actions(log: DataFrame) -> DataFrame:
    return _of_type(log, USER_ACTION).select(
        "timestamp",
        json_text("details", "user_action.action").alias("action"),
        json_text("details", "user_action.user_name").alias("user_name"),
    )


def runtime_versions(log: DataFrame) -> DataFrame:
    return _of_type(log, CREATE_UPDATE).select(json_text("details", "create_update.runtime_version.dbr_version").alias("dbr_version"))


def expectation_entries(progress_events: DataFrame) -> DataFrame:
    """One row per entry of ``flow_progress.data_quality.expectations``, counts as 64-bit integers."""
    entries = progress_events.select(
        "id",
        "timestamp",
        F.col("origin.update_id").alias("update_id"),
        F.col("origin.pipeline_id").alias("pipeline_id"),
        F.explode(json_array("details", "flow_progress.data_quality.expectations", EXPECTATION_ENTRY)).alias("e"),
    )
    return entries.select(
        "id",
        "timestamp",
        "update_id",
        "pipeline_id",
        F.col("e.dataset").alias("dataset"),
        F.col("e.name").alias("expectation"),
        to_bigint("e.passed_records").alias("passed_records"),
        to_bigint("e.failed_records").alias("failed_records"),
    )


def _quality_sums(entries: DataFrame, keys) -> DataFrame:
    return entries.groupBy(*keys).agg(
        F.sum("passed_records").alias("passing_records"),
        F.sum("failed_records").alias("failing_records"),
    )


def data_quality(log: DataFrame) -> DataFrame:
    """Passed and failed records per dataset and expectation in the latest update."""
    entries = expectation_entries(in_latest_update(log, FLOW_PROGRESS))
    return _quality_sums(entries, ["dataset", "expectation"]).select("dataset", "expectation", "passing_records", "failing_records")


def quality_by_update(log: DataFrame) -> DataFrame:
    """Passed and failed records per update, dataset and expectation, over every update."""
    entries = expectation_entries(_of_type(log, FLOW_PROGRESS))
    sums = entries.groupBy("update_id", "dataset", "expectation").agg(
        F.max("pipeline_id").alias("pipeline_id"),
        F.sum("passed_records").alias("passing_records"),
        F.sum("failed_records").alias("failing_records"),
    )
    return sums.select("update_id", "pipeline_id", "dataset", "expectation", "passing_records", "failing_records")


def expectation_failure_rates(log: DataFrame) -> DataFrame:
    """Per dataset and expectation over every update: updates reporting it, record sums and failure rate."""
    entries = expectation_entries(_of_type(log, FLOW_PROGRESS))
    sums = entries.groupBy("dataset", "expectation").agg(
        F.countDistinct("update_id").alias("updates"),
        F.sum("passed_records").alias("passing_records"),
        F.sum("failed_records").alias("failing_records"),
    )
    total = F.col("passing_records") + F.col("failing_records")
    return sums.withColumn("failure_rate", F.when(total > 0, F.col("failing_records") / total))



def flow_rows_written(log: DataFrame) -> DataFrame:
    """Rows written and dropped and rule counts of each flow in each update; a sum without any count is NULL."""
    entries = json_array("details", "flow_progress.data_quality.expectations", EXPECTATION_ENTRY)

    def over_entries(count: str) -> Column:
        known = F.filter(F.transform(entries, lambda e: to_bigint(e[count])), lambda n: n.isNotNull())
        return F.when(F.size(known) > 0, F.aggregate(known, F.lit(0).cast("bigint"), lambda total, n: total + n))

    return _of_type(log, FLOW_PROGRESS).groupBy("origin.pipeline_id", "origin.update_id", "origin.flow_name").agg(
        F.sum(json_bigint("details", "flow_progress.metrics.num_output_rows")).alias("rows_written"),
        F.sum(json_bigint("details", "flow_progress.data_quality.dropped_records")).alias("dropped_records"),
        F.sum(over_entries("passed_records")).alias("passing_records"),
        F.sum(over_entries("failed_records")).alias("failing_records"),
    )


def event_counts(log: DataFrame) -> DataFrame:
    return log.groupBy(
        F.col("origin.pipeline_id").alias("pipeline_id"), F.col("origin.update_id").alias("update_id"), "event_type"
    ).agg(F.count(F.lit(1)).alias("events"))


def update_summary(log: DataFrame) -> DataFrame:
    """Per update with a create_update event: start, runtime version, event count, last event time.

    One aggregate pass: the earliest create_update event is the minimum of a
    struct that is NULL on every other event.
    """
    start = F.when(
        F.col("event_type") == CREATE_UPDATE,
        F.struct(
            F.col("timestamp").alias("ts"),
            F.col("id").alias("id"),
            F.col("origin.pipeline_id").alias("pipeline_id"),
            json_text("details", "create_update.runtime_version.dbr_version").alias("dbr_version"),
        ),
    )
    agg = log.groupBy(F.col("origin.update_id").alias("update_id")).agg(
        F.min(start).alias("start"), F.count(F.lit(1)).alias("events"), F.max("timestamp").alias("last_event_at")
    )
    return agg.filter(F.col("start").isNotNull()).select(
        "update_id",
        F.col("start.pipeline_id").alias("pipeline_id"),
        F.col("start.ts").alias("started_at"),
        F.col("start.dbr_version").alias("dbr_version"),
        "events",
        "last_event_at",
    )


def latest_update_per_pipeline(log: DataFrame) -> DataFrame:
    newest = _of_type(log, CREATE_UPDATE).groupBy(F.col("origin.pipeline_id").alias("pipeline_id")).agg(
        F.max(F.struct("timestamp", "id", F.col("origin.update_id").alias("update_id"))).alias("m")
    )
    return newest.select("pipeline_id", F.col("m.update_id").alias("update_id"), F.col("m.timestamp").alias("started_at"))


# ---- writing rule counts back into the log -------------------------------------------------


def metrics_events(
    metrics: DataFrame,
    *,
    pipeline_id: str,
    update_id: str,
    batch_id: int,
    at: Column,
    pipeline_name: str | None = None,
) -> DataFrame:
    """Events that record rule counts: one create_update for the update, one flow_progress per dataset.

    Event ids derive from the pipeline, update, batch and dataset, so
    appending the same batch again can be recognised and skipped.
    """
    spark = metrics.sparkSession

    def origin(dataset: Column) -> Column:
        return F.struct(
            F.lit(pipeline_id).alias("pipeline_id"),
            F.lit(pipeline_name).cast("string").alias("pipeline_name"),
            F.lit(update_id).alias("update_id"),
            dataset.alias("flow_name"),
            dataset.alias("dataset_name"),
        ).alias("origin")

    base = f"{pipeline_id}/{update_id}/{batch_id}"
    progress = metrics.groupBy("dataset").agg(
        F.collect_list(F.struct("name", "dataset", "passed_records", "failed_records")).alias("expectations")
    )
    progress = progress.select(
        F.concat(F.lit(base + "/"), F.col("dataset")).alias("id"),
        at.alias("timestamp"),
        F.lit(FLOW_PROGRESS).alias("event_type"),
        origin(F.col("dataset")),
        F.lit("METRICS").alias("level"),
        F.lit("Flow progress reported").alias("message"),
        F.lit(None).cast("string").alias("error"),
        F.to_json(F.struct(F.struct(F.struct(F.col("expectations").alias("expectations")).alias("data_quality")).alias(FLOW_PROGRESS))).alias("details"),
    )
    create = spark.range(1).select(
        F.lit(base).alias("id"),
        at.alias("timestamp"),
        F.lit(CREATE_UPDATE).alias("event_type"),
        origin(F.lit(None).cast("string")),
        F.lit("INFO").alias("level"),
        F.lit("Update created").alias("message"),
        F.lit(None).cast("string").alias("error"),
        F.to_json(F.struct(F.struct(F.lit("API_CALL").alias("cause")).alias(CREATE_UPDATE))).alias("details"),
    )
    return create.unionByName(progress)


def append_metrics(log_table: str, metrics: DataFrame, *, pipeline_id: str, update_id: str, batch_id: int) -> DataFrame:
    """Append rule counts as events to a stored event log; a batch already appended adds nothing."""
    at = next_time(tables.read_snapshot(metrics.sparkSession, log_table))
    return append_events(log_table, metrics_events(metrics, pipeline_id=pipeline_id, update_id=update_id, batch_id=batch_id, at=at))


def next_time(log: DataFrame) -> Column:
    """The present time, or a second after the log's newest event where that is later."""
    newest = log.select(F.max("timestamp")).scalar()
    return F.greatest(F.current_timestamp().cast(log.schema["timestamp"].dataType), newest + F.expr("INTERVAL 1 SECOND"))


def append_events(log_table: str, events: DataFrame) -> DataFrame:
    """Append the few events of one update to a stored event log, without those whose id it has; returns the log."""
    spark = events.sparkSession
    log = tables.read_snapshot(spark, log_table)
    events = events.select(*[F.col(f.name).cast(f.dataType) for f in log.schema.fields])
    # The new ids go to the log, not the log's ids to a shuffle: an update has one event per dataset and flow.
    known = log.select("id").join(F.broadcast(events.select("id")), "id", "left_semi")
    batch = events.join(known, "id", "left_anti").persist()
    try:
        if batch.limit(1).count():
            tables.write_batch(batch, log_table, next_batch(spark, log_table))
    finally:
        batch.unpersist()
    return tables.read_snapshot(spark, log_table)


def next_batch(spark: SparkSession, path: str) -> int:
    ids = tables.batch_ids(spark, path)
    return ids[-1] + 1 if ids else 0


def copy_log(spark: SparkSession, log: DataFrame, log_table: str) -> None:
    """Start a stored, appendable copy of an event log (batch 0); an existing copy is kept."""
    if tables.read_meta(spark, log_table) is None:
        tables.write_batch(log, log_table, 0)


REPORT_KEYS = ("update_id", "dataset", "expectation")
COMPACT_EVERY = 8


def _latest_per_group(rows: DataFrame) -> DataFrame:
    """Each report group's newest running sums: the row of the greatest batch id."""
    newest = rows.groupBy(*REPORT_KEYS).agg(
        F.max_by(F.struct("pipeline_id", "passing_records", "failing_records", "batch_id"), "batch_id").alias("r")
    )
    return newest.select(*REPORT_KEYS, "r.pipeline_id", "r.passing_records", "r.failing_records", "r.batch_id")


def _report_rows(spark: SparkSession, report_table: str) -> DataFrame | None:
    base, included = tables.compacted(spark, report_table)
    updates = report_table + "_updates"
    pending = tables.pending_batches(spark, updates, included)
    rows = tables.read_batches(spark, updates, pending) if pending else None
    if base is not None:
        rows = base if rows is None else base.unionByName(rows)
    return rows


def read_quality_report(spark: SparkSession, report_table: str) -> DataFrame:
    """The streamed per-update data-quality report: newest running sums of every group."""
    rows = _report_rows(spark, report_table)
    if rows is None:
        raise FileNotFoundError(f"no report at {report_table}")
    return _latest_per_group(rows).select("update_id", "pipeline_id", "dataset", "expectation", "passing_records", "failing_records")


def data_quality_stream(log_stream: DataFrame, report_table: str, checkpoint: str, *, compact_every: int = COMPACT_EVERY) -> None:
    """Keep the per-update data-quality report up to date from a stream of log rows.

    A streaming aggregation keeps one running sum per (update, dataset,
    expectation) in the state store. In update mode each micro-batch emits
    only the groups it changed, with their new sums; they are appended as a
    write-once batch, readers take each group's newest row, and after
    ``compact_every`` batches, and whenever their number has doubled since, the
    newest rows are written as a new version.
    The checkpoint makes a restart continue without loss or double counting.
    """
    entries = expectation_entries(_of_type(log_stream, FLOW_PROGRESS))
    sums = entries.groupBy(*REPORT_KEYS).agg(
        F.max("pipeline_id").alias("pipeline_id"),
        F.sum("passed_records").alias("passing_records"),
        F.sum("failed_records").alias("failing_records"),
    )
    updates = report_table + "_updates"

    def handle(batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        rows = batch_df.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        tables.declare_batches(spark, updates, rows.schema)
        owner = tables.stream_id(spark, checkpoint)
        if owner:
            tables.claim(spark, updates, owner)
        tables.write_batch(rows, updates, batch_id)
        if tables.summary_due(batch_id + 1, compact_every):
            ids = tables.batch_ids(spark, updates)
            tables.write_compacted(_latest_per_group(_report_rows(spark, report_table)), report_table, ids)

    query = (
        sums.writeStream.outputMode("update")
        .foreachBatch(handle)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


# ---- jobs over a source folder --------------------------------------------------------------

# Pipeline name and owned table the per-pipeline and per-table event reports look up.
CORE_PIPELINE_NAME = "core_orders_flow"
CORE_TABLE = "core_orders_flow.bronze_orders_0"


def log_by_workflow(spark: SparkSession, source_dir: str) -> DataFrame:
    return by_pipeline_name(read_log(spark, source_dir), CORE_PIPELINE_NAME)


def log_by_table(spark: SparkSession, source_dir: str) -> DataFrame:
    return by_table(read_log(spark, source_dir), CORE_TABLE)


def log_latest_update(spark: SparkSession, source_dir: str) -> DataFrame:
    return latest_update(read_log(spark, source_dir))


def log_lineage(spark: SparkSession, source_dir: str) -> DataFrame:
    return lineage(read_log(spark, source_dir))


def log_autoscale(spark: SparkSession, source_dir: str) -> DataFrame:
    return autoscale(read_log(spark, source_dir))


def log_utilization(spark: SparkSession, source_dir: str) -> DataFrame:
    return utilization(read_log(spark, source_dir))


def log_executors(spark: SparkSession, source_dir: str) -> DataFrame:
    return executors(read_log(spark, source_dir))


def log_user_actions(spark: SparkSession, source_dir: str) -> DataFrame:
    return user_actions(read_log(spark, source_dir))


def log_runtime_version(spark: SparkSession, source_dir: str) -> DataFrame:
    return runtime_versions(read_log(spark, source_dir))


def log_data_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    return data_quality(read_log(spark, source_dir))


def log_quality_by_update(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality_by_update(read_log(spark, source_dir))


def log_lineage_edges(spark: SparkSession, source_dir: str) -> DataFrame:
    return lineage_edges(read_log(spark, source_dir))


def log_event_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return event_counts(read_log(spark, source_dir))


def log_update_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return update_summary(read_log(spark, source_dir))


def log_latest_update_per_workflow(spark: SparkSession, source_dir: str) -> DataFrame:
    return latest_update_per_pipeline(read_log(spark, source_dir))


def log_expectation_failure_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    return expectation_failure_rates(read_log(spark, source_dir))


def log_expectation_entries(spark: SparkSession, source_dir: str) -> DataFrame:
    entries = expectation_entries(_of_type(read_log(spark, source_dir), FLOW_PROGRESS))
    return entries.select("id", "timestamp", "update_id", "dataset", "expectation", "passed_records", "failed_records")


# Rule tags whose counts over listings are written back into the log.
LISTINGS_METRIC_TAGS = ("validity", "maintained")


def log_append_metrics(
    spark: SparkSession,
    source_dir: str,
    *,
    pipeline_id: str = "listings_quality",
    update_id: str | None = None,
    batch_id: int = 1,
) -> DataFrame:
    """Check the listings rules, append their counts to a copy of the log, and read them back."""
    layout = Layout.for_source(spark, source_dir)
    log_table = layout.table("event_log")
    copy_log(spark, read_log(spark, source_dir), log_table)
    rules = q.rules_from_table(read_input(spark, source_dir, "quality_rules"), LISTINGS_METRIC_TAGS)
    metrics = spark.createDataFrame(q.rule_metrics(read_input(spark, source_dir, "listings"), rules, "listings").collect(), q.METRICS_SCHEMA)
    update_id = update_id or f"{pipeline_id}-{batch_id}"
    log = append_metrics(log_table, metrics, pipeline_id=pipeline_id, update_id=update_id, batch_id=batch_id)
    return data_quality(log)


def log_data_quality_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per-update data-quality report kept by a stream over the event-log table."""
    from ..sources.files import table_as_stream

    layout = Layout.for_source(spark, source_dir)
    report = layout.table("log_quality_report")
    progress = layout.checkpoint("log_quality_report")
    data_quality_stream(table_as_stream(spark, source_dir, "event_log", progress), report, progress)
    return read_quality_report(spark, report)


_VALID = "json_valid(details)"


def _j(path: str) -> str:
    return f"CASE WHEN {_VALID} THEN json_extract_string(details, '$.{path}') END"


LATEST_UPDATE_SQL = """
SELECT id, timestamp, origin.update_id AS update_id, origin.pipeline_id AS pipeline_id
FROM event_log WHERE event_type = 'create_update'
ORDER BY timestamp DESC, id DESC LIMIT 1
"""

_LATEST_ID = f"(SELECT update_id FROM ({LATEST_UPDATE_SQL}))"

BY_WORKFLOW_SQL = """
SELECT * FROM event_log WHERE origin.pipeline_id IN
  (SELECT origin.pipeline_id FROM event_log WHERE origin.pipeline_name = 'core_orders_flow')
"""

BY_TABLE_SQL = f"""
SELECT * FROM event_log WHERE origin.pipeline_id IN
  (SELECT origin.pipeline_id FROM event_log WHERE event_type = 'flow_definition'
     AND {_j('flow_definition.output_dataset')} = 'core_orders_flow.bronze_orders_0')
"""

LINEAGE_SQL = f"""
SELECT {_j('flow_definition.output_dataset')} AS output_dataset,
       CASE WHEN {_VALID} THEN CAST(json_extract(details, '$.flow_definition.input_datasets') AS VARCHAR) END AS input_dataset
FROM event_log WHERE event_type = 'flow_definition' AND origin.update_id = {_LATEST_ID}
"""

AUTOSCALE_SQL = f"""
SELECT timestamp,
  CASE WHEN {_j('autoscale.status')} = 'RESIZING' THEN TRY_CAST({_j('autoscale.requested_num_executors')} AS DOUBLE) END AS starting_num_executors,
  CASE WHEN {_j('autoscale.status')} = 'SUCCEEDED' THEN TRY_CAST({_j('autoscale.requested_num_executors')} AS DOUBLE) END AS succeeded_num_executors,
  CASE WHEN {_j('autoscale.status')} = 'PARTIALLY_SUCCEEDED' THEN TRY_CAST({_j('autoscale.requested_num_executors')} AS DOUBLE) END AS partially_succeeded_num_executors,
  CASE WHEN {_j('autoscale.status')} = 'FAILED' THEN TRY_CAST({_j('autoscale.requested_num_executors')} AS DOUBLE) END AS failed_num_executors
FROM event_log WHERE event_type = 'autoscale' AND origin.update_id = {_LATEST_ID}
"""

UTILIZATION_SQL = f"""
SELECT timestamp, TRY_CAST({_j('cluster_resources.avg_task_slot_utilization')} AS DOUBLE) AS utilization
FROM event_log WHERE event_type = 'cluster_resources' AND origin.update_id = {_LATEST_ID}
"""

EXECUTORS_SQL = f"""
SELECT timestamp,
  TRY_CAST({_j('cluster_resources.num_executors')} AS DOUBLE) AS current_executors,
  TRY_CAST({_j('cluster_resources.latest_requested_num_executors')} AS DOUBLE) AS latest_requested_num_executors,
  TRY_CAST({_j('cluster_resources.optimal_num_executors')} AS DOUBLE) AS optimal_num_executors,
  {_j('cluster_resources.state')} AS autoscaling_state
FROM event_log WHERE event_type = 'cluster_resources' AND origin.update_id = {_LATEST_ID}
"""

USER_ACTIONS_SQL = f"""
SELECT timestamp, {_j('user_action.action')} AS action, {_j('user_action.user_name')} AS user_name
FROM event_log WHERE event_type = 'user_action'
"""

RUNTIME_VERSION_SQL = f"SELECT {_j('create_update.runtime_version.dbr_version')} AS dbr_version FROM event_log WHERE event_type = 'create_update'"

EXPECTATION_ENTRIES_SQL = """
SELECT id, timestamp, origin.update_id AS update_id, origin.pipeline_id AS pipeline_id,
       json_extract_string(e, '$.dataset') AS dataset, json_extract_string(e, '$.name') AS expectation,
       TRY_CAST(json_extract_string(e, '$.passed_records') AS BIGINT) AS passed_records,
       TRY_CAST(json_extract_string(e, '$.failed_records') AS BIGINT) AS failed_records
FROM (
  SELECT id, timestamp, origin, unnest(CAST(json_extract(details, '$.flow_progress.data_quality.expectations') AS JSON[])) AS e
  FROM event_log
  WHERE event_type = 'flow_progress' AND json_valid(details)
    AND json_type(json_extract(details, '$.flow_progress.data_quality.expectations')) = 'ARRAY')
"""

EXPECTATION_ENTRY_ROWS_SQL = f"SELECT id, timestamp, update_id, dataset, expectation, passed_records, failed_records FROM ({EXPECTATION_ENTRIES_SQL})"

DATA_QUALITY_SQL = f"""
SELECT dataset, expectation, CAST(sum(passed_records) AS BIGINT) AS passing_records, CAST(sum(failed_records) AS BIGINT) AS failing_records
FROM ({EXPECTATION_ENTRIES_SQL}) WHERE update_id = {_LATEST_ID}
GROUP BY dataset, expectation
"""

QUALITY_BY_UPDATE_SQL = f"""
SELECT update_id, max(pipeline_id) AS pipeline_id, dataset, expectation,
       CAST(sum(passed_records) AS BIGINT) AS passing_records, CAST(sum(failed_records) AS BIGINT) AS failing_records
FROM ({EXPECTATION_ENTRIES_SQL})
GROUP BY update_id, dataset, expectation
"""

LINEAGE_EDGES_SQL = f"""
SELECT DISTINCT pipeline_id, input_dataset, output_dataset FROM (
  SELECT origin.pipeline_id AS pipeline_id, {_j('flow_definition.output_dataset')} AS output_dataset,
         unnest(CAST(json_extract(details, '$.flow_definition.input_datasets') AS VARCHAR[])) AS input_dataset
  FROM event_log WHERE event_type = 'flow_definition' AND json_valid(details)
    AND json_type(json_extract(details, '$.flow_definition.input_datasets')) = 'ARRAY')
"""

EVENT_COUNTS_SQL = """
SELECT origin.pipeline_id AS pipeline_id, origin.update_id AS update_id, event_type, count(*) AS events
FROM event_log GROUP BY 1, 2, 3
"""

UPDATE_SUMMARY_SQL = f"""
WITH starts AS (
  SELECT origin.update_id AS update_id, origin.pipeline_id AS pipeline_id, timestamp AS started_at,
         {_j('create_update.runtime_version.dbr_version')} AS dbr_version,
         row_number() OVER (PARTITION BY origin.update_id ORDER BY timestamp, id) AS rn
  FROM event_log WHERE event_type = 'create_update'),
totals AS (
  SELECT origin.update_id AS update_id, count(*) AS events, max(timestamp) AS last_event_at FROM event_log GROUP BY 1)
SELECT s.update_id, s.pipeline_id, s.started_at, s.dbr_version, t.events, t.last_event_at
FROM starts s JOIN totals t ON s.update_id IS NOT DISTINCT FROM t.update_id WHERE s.rn = 1
"""

LATEST_UPDATE_PER_WORKFLOW_SQL = """
SELECT pipeline_id, update_id, started_at FROM (
  SELECT origin.pipeline_id AS pipeline_id, origin.update_id AS update_id, timestamp AS started_at,
         row_number() OVER (PARTITION BY origin.pipeline_id ORDER BY timestamp DESC, id DESC) AS rn
  FROM event_log WHERE event_type = 'create_update')
WHERE rn = 1
"""


def _listings_metrics_sql() -> str:
    from .listings import RULE_METRICS_SQL

    return RULE_METRICS_SQL


APPEND_METRICS_SQL = f"""
SELECT 'listings' AS dataset, name AS expectation, passed_records AS passing_records, failed_records AS failing_records
FROM ({_listings_metrics_sql()}) WHERE tag IN ('validity', 'maintained')
"""

EXPECTATION_FAILURE_RATE_SQL = f"""
SELECT dataset, expectation, count(DISTINCT update_id) AS updates,
       CAST(sum(passed_records) AS BIGINT) AS passing_records, CAST(sum(failed_records) AS BIGINT) AS failing_records,
       CASE WHEN sum(passed_records) + sum(failed_records) > 0
            THEN CAST(sum(failed_records) AS DOUBLE) / (sum(passed_records) + sum(failed_records)) END AS failure_rate
FROM ({EXPECTATION_ENTRIES_SQL})
GROUP BY dataset, expectation
"""


def log_flow_rows_written(spark: SparkSession, source_dir: str) -> DataFrame:
    return flow_rows_written(read_log(spark, source_dir))


FLOW_ROWS_WRITTEN_SQL = """
WITH e AS (SELECT origin, CASE WHEN json_valid(details) THEN details END AS d FROM event_log WHERE event_type = 'flow_progress'),
q AS (SELECT *, CAST(json_extract(d, '$.flow_progress.data_quality.expectations') AS JSON[]) AS entries FROM e)
SELECT origin.pipeline_id, origin.update_id, origin.flow_name,
       CAST(sum(TRY_CAST(json_extract_string(d, '$.flow_progress.metrics.num_output_rows') AS BIGINT)) AS BIGINT) AS rows_written,
       CAST(sum(TRY_CAST(json_extract_string(d, '$.flow_progress.data_quality.dropped_records') AS BIGINT)) AS BIGINT) AS dropped_records,
       CAST(sum(list_sum(list_transform(entries, lambda x: TRY_CAST(json_extract_string(x, '$.passed_records') AS BIGINT)))) AS BIGINT) AS passing_records,
       CAST(sum(list_sum(list_transform(entries, lambda x: TRY_CAST(json_extract_string(x, '$.failed_records') AS BIGINT)))) AS BIGINT) AS failing_records
FROM q GROUP BY ALL
"""
