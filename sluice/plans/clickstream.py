"""Page clickstream: raw JSON lines → cleaned, rule-checked rows → referrer and page summaries.

Raw fields (all text): ``curr_title`` (page visited), ``prev_title``
(referrer), ``n`` (clicks from referrer to page) and ``type`` (link type).
Cleaning renames them and casts ``n`` to ``click_count`` (NULL when it is
not an integer in range). Two rules check the cleaned rows: a NULL page
title is only counted (warn); a click count that is not positive stops the
update (fail) before anything new is published.

An update runs three flows: files → raw table (append stream), raw table →
cleaned table (checked stream), cleaned table → summary (materialized view).
"""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.casts import to_int
from ..operators import quality as q
from ..sources import files, storage, tables
from ..streaming.checked import cumulative_metrics, run_checked_stream
from .common import Generations, Layout, publish, read_input, record_metrics

DATASET = "clickstream_prepared"
RULES = (
    q.Rule("valid_current_page_title", "current_page_title IS NOT NULL", q.WARN),
    q.Rule("valid_count", "click_count > 0", q.FAIL),
)
QUARANTINE_RULES = tuple(q.Rule(r.name, r.constraint, q.WARN) for r in RULES)
# Page whose referrers the summary lists, and how many rows it keeps.
PAGE = "Cedar_Engine"
K = 10
RAW_COMMENT = "Every line of the delivered JSON files, all fields as text."
PREPARED_COMMENT = "Clicks from one page to another, typed; each row has a positive count."


def prepare(raw: DataFrame) -> DataFrame:
    """Typed, renamed clickstream rows; text is not trimmed or re-cased."""
    return raw.select(
        F.col("curr_title").alias("current_page_title"),
        to_int("n").alias("click_count"),
        F.col("prev_title").alias("previous_page_title"),
    )


def top_referrers(prepared: DataFrame, page: str = PAGE, k: int = K) -> DataFrame:
    """The ``k`` rows of ``page`` with most clicks; ties by referrer, NULL first. Rows are not summed."""
    rows = prepared.filter(F.col("current_page_title") == page).select(
        F.col("previous_page_title").alias("referrer"), "click_count"
    )
    return rows.orderBy(F.col("click_count").desc(), F.col("referrer").asc_nulls_first()).limit(k)


def top_referrers_per_page(prepared: DataFrame, k: int = K) -> DataFrame:
    """Every page's ``k`` largest referrer rows with their rank.

    ``row_number() <= k`` lets Spark keep only the top ``k`` per page in each
    partition before the shuffle, so a very busy page moves at most ``k``
    rows per partition.
    """
    w = Window.partitionBy("current_page_title").orderBy(F.col("click_count").desc(), F.col("previous_page_title").asc_nulls_first())
    ranked = prepared.filter(F.col("current_page_title").isNotNull()).withColumn("rank", F.row_number().over(w))
    return ranked.filter(F.col("rank") <= k).select(
        "current_page_title", "rank", F.col("previous_page_title").alias("referrer"), "click_count"
    )


def page_totals(prepared: DataFrame) -> DataFrame:
    return prepared.groupBy("current_page_title").agg(
        F.sum("click_count").cast("bigint").alias("total_clicks"), F.count(F.lit(1)).alias("referrer_rows")
    )


def top_pages(prepared: DataFrame, k: int = K) -> DataFrame:
    totals = page_totals(prepared).select("current_page_title", "total_clicks")
    return totals.orderBy(F.col("total_clicks").desc(), F.col("current_page_title").asc_nulls_first()).limit(k)


def top_referrers_summed(prepared: DataFrame, page: str = PAGE, k: int = K) -> DataFrame:
    rows = prepared.filter(F.col("current_page_title") == page)
    totals = rows.groupBy(F.col("previous_page_title").alias("referrer")).agg(F.sum("click_count").cast("bigint").alias("total_clicks"))
    return totals.orderBy(F.col("total_clicks").desc(), F.col("referrer").asc_nulls_first()).limit(k)


def type_totals(raw: DataFrame) -> DataFrame:
    """Rows and clicks per link type and whether the referrer is external (``ext-`` prefix)."""
    external = F.coalesce(F.col("prev_title").startswith("ext-"), F.lit(False))
    return raw.groupBy("type", external.alias("external")).agg(
        F.count(F.lit(1)).alias("rows"), F.sum(to_int("n")).cast("bigint").alias("total_clicks")
    )


# ---- incremental update of the stored tables -----------------------------------------------------


SCHEMA_FILE = "schemas/clickstream_raw.json"


def ingest_raw_stream(raw_stream: DataFrame, layout: Layout, *, comment: str = RAW_COMMENT) -> str:
    """Append new raw rows to the raw table; returns its path."""
    path = layout.table("clickstream_raw")
    tables.append_stream(raw_stream, path, layout.checkpoint("clickstream_raw"), comment=comment)
    return path


def ingest_raw(spark: SparkSession, files_dir: str, layout: Layout, *, comment: str = RAW_COMMENT, max_files_per_trigger: int | None = None) -> str:
    """Append new JSON files to the raw table; the schema is inferred once and kept."""
    raw = files.read_files(
        spark, files_dir, files.JSON, schema_file=layout.file(SCHEMA_FILE), max_files_per_trigger=max_files_per_trigger
    )
    return ingest_raw_stream(raw, layout, comment=comment)


def stored_raw_schema(spark: SparkSession, layout: Layout) -> DataFrame:
    """The raw table's kept schema as rows of (column_name, data_type)."""
    text = storage.read_text(spark, layout.file(SCHEMA_FILE))
    if not text:
        raise FileNotFoundError("the raw clickstream table has no stored schema yet")
    schema = T.StructType.fromJson(json.loads(text))
    return spark.createDataFrame(files.schema_fields(schema), "column_name string, data_type string")


def refresh_prepared(spark: SparkSession, raw_stream: DataFrame, layout: Layout, clean: Callable[[DataFrame], DataFrame] = prepare) -> str:
    """Clean new raw rows into the prepared table under the two rules; ``clean`` declares the cleaning."""
    path = layout.table("clickstream_prepared")
    run_checked_stream(
        clean(raw_stream),
        RULES,
        table=path,
        checkpoint=layout.checkpoint("clickstream_prepared"),
        dataset=DATASET,
        metrics_table=layout.metrics(DATASET),
        comment=PREPARED_COMMENT,
    )
    return path


def _top_referrer_rows(rows: DataFrame, k: int) -> DataFrame:
    return rows.orderBy(F.col("click_count").desc(), F.col("referrer").asc_nulls_first()).limit(k)


def publish_top_referrers(spark: SparkSession, layout: Layout, page: str = PAGE, k: int = K) -> DataFrame:
    """Refresh the top-referrer summary from the rows the prepared table gained since the last refresh.

    The prepared table only grows, so the ``k`` largest rows of all rows are
    the ``k`` largest of (previous summary + new rows): a refresh reads the
    new batches only, and the whole table when the page or ``k`` changed.
    """
    prev, rows, ids = tables.incremental_source(spark, layout.table("clickstream_prepared"), layout.table("top_referrers"), {"page": page, "k": k})
    candidates = top_referrers(rows, page, k)
    if prev is not None:
        candidates = _top_referrer_rows(prev.unionByName(candidates), k)
    return tables.write_compacted(
        candidates.coalesce(1), layout.table("top_referrers"), ids, comment=f"Largest click counts that lead to {page}, by referrer.", params={"page": page, "k": k}
    )


def update(spark: SparkSession, files_dir: str, layout: Layout, page: str = PAGE, k: int = K) -> DataFrame:
    """One update: ingest new files, clean new rows, republish the summary; returns the summary."""
    raw = ingest_raw(spark, files_dir, layout)
    refresh_prepared(spark, tables.read_stream(spark, raw), layout)
    return publish_top_referrers(spark, layout, page, k)


def update_current(spark: SparkSession, files_dir: str, root: str, page: str = PAGE, k: int = K) -> DataFrame:
    """Incremental update of the current generation of the tables under ``root``."""
    return update(spark, files_dir, Generations(spark, root).current(), page, k)


def full_refresh(spark: SparkSession, files_dir: str, root: str, page: str = PAGE, k: int = K) -> DataFrame:
    """Rebuild raw, cleaned and summary tables from all files, ignoring stored progress and schema.

    The rebuild happens in a new generation; readers switch to it only after
    it has succeeded.
    """
    gens = Generations(spark, root)
    name, layout = gens.start_new()
    summary = update(spark, files_dir, layout, page, k)
    gens.switch_to(name)
    return summary


def current_tables(spark: SparkSession, root: str) -> Layout:
    return Generations(spark, root).current()


# ---- jobs over a source folder -----------------------------------------------------------------


def _checked(spark: SparkSession, source_dir: str, job: str) -> DataFrame:
    """The cleaned rows of the raw table, after the rules: stops when a click count is not positive."""
    checked = q.expect(prepare(read_input(spark, source_dir, "clickstream_raw")), RULES, DATASET)
    record_metrics(Layout.for_source(spark, source_dir), job, checked.metrics)
    return checked.output


def clickstream_prepared(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean the raw table as a stream into the stored, rule-checked prepared table."""
    layout = Layout.for_source(spark, source_dir)
    path = refresh_prepared(spark, files.table_as_stream(spark, source_dir, "clickstream_raw", layout.checkpoint("clickstream_prepared")), layout)
    return tables.read_snapshot(spark, path)


def clickstream_prepared_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rule counts of the prepared table, summed over its micro-batches."""
    return cumulative_metrics(spark, Layout.for_source(spark, source_dir).metrics(DATASET))


def clickstream_prepared_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean the raw stream; rows failing a rule go to a quarantine table instead of stopping the run."""
    layout = Layout.for_source(spark, source_dir)
    valid = layout.table("clickstream_prepared_valid")
    bad = layout.table("clickstream_prepared_quarantine")
    progress = layout.checkpoint("clickstream_prepared_quarantine")
    run_checked_stream(
        prepare(files.table_as_stream(spark, source_dir, "clickstream_raw", progress)),
        QUARANTINE_RULES,
        table=valid,
        checkpoint=progress,
        dataset=DATASET,
        metrics_table=layout.metrics("clickstream_prepared_quarantine"),
        quarantine_table=bad,
    )
    cols = ["current_page_title", "click_count", "previous_page_title"]
    passed = tables.read_snapshot(spark, valid).select(
        *cols, F.array().cast("array<string>").alias("failed_rules"), F.lit(False).alias("is_quarantined")
    )
    return passed.unionByName(tables.read_snapshot(spark, bad))


def clickstream_page_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Page totals in one pass: rule counts and sums in the same aggregate, checked before publishing."""
    layout = Layout.for_source(spark, source_dir)
    totals, metrics, release = q.expect_grouped(
        prepare(read_input(spark, source_dir, "clickstream_raw")),
        RULES,
        DATASET,
        ["current_page_title"],
        lambda keep: [
            F.sum(F.when(keep, F.col("click_count"))).cast("bigint").alias("total_clicks"),
            F.count_if(keep).alias("referrer_rows"),
        ],
    )
    try:
        record_metrics(layout, "clickstream_page_totals", metrics)
        return publish(layout, "clickstream_page_totals", totals, "Incoming clicks per page.")
    finally:
        release()


def clickstream_top_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    return top_pages(_checked(spark, source_dir, "clickstream_top_pages"))


def clickstream_top_referrers_summed(spark: SparkSession, source_dir: str) -> DataFrame:
    return top_referrers_summed(_checked(spark, source_dir, "clickstream_top_referrers_summed"))


def clickstream_top_referrers_per_page(spark: SparkSession, source_dir: str) -> DataFrame:
    ranked = top_referrers_per_page(_checked(spark, source_dir, "clickstream_top_referrers_per_page"))
    return publish(Layout.for_source(spark, source_dir), "clickstream_top_referrers_per_page", ranked, "Top referrer rows of every page.")


def clickstream_type_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    return type_totals(read_input(spark, source_dir, "clickstream_raw"))


_CLEAN = """
SELECT curr_title AS current_page_title, TRY_CAST(n AS INTEGER) AS click_count, prev_title AS previous_page_title
FROM clickstream_raw
"""

PREPARED_SQL = _CLEAN

TOP_REFERRERS_SQL = f"""
SELECT previous_page_title AS referrer, click_count FROM ({_CLEAN})
WHERE current_page_title = 'Cedar_Engine'
ORDER BY click_count DESC, referrer ASC NULLS FIRST LIMIT 10
"""

PAGE_TOTALS_SQL = f"""
SELECT current_page_title, CAST(sum(click_count) AS BIGINT) AS total_clicks, count(*) AS referrer_rows
FROM ({_CLEAN}) GROUP BY current_page_title
"""

TOP_PAGES_SQL = f"""
SELECT current_page_title, total_clicks FROM ({PAGE_TOTALS_SQL})
ORDER BY total_clicks DESC, current_page_title ASC NULLS FIRST LIMIT 10
"""

TOP_REFERRERS_SUMMED_SQL = f"""
SELECT previous_page_title AS referrer, CAST(sum(click_count) AS BIGINT) AS total_clicks
FROM ({_CLEAN}) WHERE current_page_title = 'Cedar_Engine'
GROUP BY previous_page_title ORDER BY total_clicks DESC, referrer ASC NULLS FIRST LIMIT 10
"""

TOP_REFERRERS_PER_PAGE_SQL = f"""
SELECT current_page_title, rank, referrer, click_count FROM (
  SELECT current_page_title, previous_page_title AS referrer, click_count,
         CAST(row_number() OVER (PARTITION BY current_page_title
              ORDER BY click_count DESC, previous_page_title ASC NULLS FIRST) AS INTEGER) AS rank
  FROM ({_CLEAN}) WHERE current_page_title IS NOT NULL)
WHERE rank <= 10
"""

TYPE_TOTALS_SQL = """
SELECT type, coalesce(starts_with(prev_title, 'ext-'), false) AS external, count(*) AS rows,
       CAST(sum(TRY_CAST(n AS INTEGER)) AS BIGINT) AS total_clicks
FROM clickstream_raw GROUP BY 1, 2
"""

QUARANTINE_SQL = f"""
SELECT current_page_title, click_count, previous_page_title, failed_rules, len(failed_rules) > 0 AS is_quarantined FROM (
  SELECT *, list_filter([
      CASE WHEN current_page_title IS NULL THEN 'valid_current_page_title' END,
      CASE WHEN NOT coalesce(click_count > 0, false) THEN 'valid_count' END], lambda x: x IS NOT NULL) AS failed_rules
  FROM ({_CLEAN}))
"""
