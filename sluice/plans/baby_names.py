"""Baby names: raw CSV rows → typed snake_case rows checked by rules → name totals.

Raw rows carry ``year``, ``first_name``, ``county``, ``sex`` and ``count`` as
text. Cleaning renames every column to snake_case and casts ``year`` and
``count`` to integers (NULL when the text is not an integer); names are
left exactly as delivered. Rules: a missing first name is only counted
(warn); a count that is not positive or a year after the clock's year stops
the update (fail).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.casts import to_int
from ..functions.names import snake_case_columns
from ..operators import quality as q
from ..sources import files, tables
from ..streaming.checked import run_checked_stream
from .common import Layout, publish, publish_quarantine, read_input, record_metrics

DATASET = "baby_names_silver"
# Year of the published top-names summary, and how many names it keeps.
YEAR = 2021
K = 10
# Clock year the quarantine and year-check jobs are pinned to.
PINNED_YEAR = 2024
CLEAN_COLUMNS = ("year", "first_name", "county", "sex", "count")


def clock_year(at: int | dt.date | None = None) -> Column:
    """The year rules compare against: the session clock, or a fixed year or date for reproducible runs."""
    if at is None:
        return F.year(F.current_date())
    if isinstance(at, dt.date):
        return F.lit(at.year)
    return F.lit(int(at))


def rules(year_bound: Column | None = None, *, fail: bool = True) -> list[q.Rule]:
    bound = clock_year() if year_bound is None else year_bound
    hard = q.FAIL if fail else q.WARN
    return [
        q.Rule("valid_first_name", "first_name IS NOT NULL", q.WARN),
        q.Rule("valid_count", "count > 0", hard),
        q.Rule("valid_year", F.col("year") <= bound, hard),
    ]


def clean(raw: DataFrame, *, keep_timestamp: bool = True) -> DataFrame:
    """Typed snake_case columns: year and count as int, text unchanged."""
    df = snake_case_columns(raw)
    cols = [to_int("year").alias("year"), "first_name", "county", "sex", to_int("count").alias("count")]
    if keep_timestamp and "ingestion_timestamp" in df.columns:
        cols.append("ingestion_timestamp")
    return df.select(*cols)


def top_names(silver: DataFrame, year: int = YEAR, k: int = K) -> DataFrame:
    """The ``k`` first names with the largest totals in ``year``; ties by name, NULL first."""
    totals = silver.filter(F.col("year") == year).groupBy("first_name").agg(F.sum("count").cast("bigint").alias("total_count"))
    return totals.orderBy(F.col("total_count").desc(), F.col("first_name").asc_nulls_first()).limit(k)


def top_names_by_year(silver: DataFrame, k: int = K) -> DataFrame:
    totals = silver.groupBy("year", "first_name").agg(F.sum("count").cast("bigint").alias("total_count"))
    w = Window.partitionBy("year").orderBy(F.col("total_count").desc(), F.col("first_name").asc_nulls_first())
    ranked = totals.withColumn("rank", F.row_number().over(w))
    return ranked.filter(F.col("rank") <= k).select("year", "rank", "first_name", "total_count")


def county_totals(silver: DataFrame) -> DataFrame:
    return silver.groupBy("year", "county", "sex").agg(
        F.sum("count").cast("bigint").alias("total_count"), F.count(F.lit(1)).alias("name_rows")
    )


# ---- incremental update of the stored tables -----------------------------------------------------


def ingest_raw(raw_stream: DataFrame, layout: Layout, *, at=None) -> str:
    """Append new raw rows, stamped with their ingestion time, to the raw table."""
    path = layout.table("baby_names_raw")
    stamped = files.stamp_ingestion_time(raw_stream, at)
    tables.append_stream(stamped, path, layout.checkpoint("baby_names_raw"), comment="Raw baby-name rows as delivered.")
    return path


def ingest_files(spark: SparkSession, files_dir: str, layout: Layout, *, at=None) -> str:
    raw = files.read_files(spark, files_dir, files.CSV, schema_file=layout.file("schemas/baby_names_raw.json"))
    return ingest_raw(raw, layout, at=at)


def refresh_silver(spark: SparkSession, layout: Layout, *, year_bound: Column | None = None) -> str:
    path = layout.table("baby_names_silver")
    run_checked_stream(
        clean(tables.read_stream(spark, layout.table("baby_names_raw"))),
        rules(year_bound),
        table=path,
        checkpoint=layout.checkpoint("baby_names_silver"),
        dataset=DATASET,
        metrics_table=layout.metrics(DATASET),
        comment="Baby names cleaned and typed.",
    )
    return path


def refresh_name_totals(spark: SparkSession, layout: Layout, year: int = YEAR) -> DataFrame:
    """Totals per first name in ``year``, updated from the rows the cleaned table gained since last time.

    Sums add up, so the new totals are the old totals plus the sums of the
    new rows; a refresh costs the new rows plus one row per name.
    """
    path = layout.table(f"name_totals_{year}")
    prev, rows, ids = tables.incremental_source(spark, layout.table("baby_names_silver"), path, {"year": year})
    sums = rows.filter(F.col("year") == year).groupBy("first_name").agg(F.sum("count").cast("bigint").alias("total_count"))
    if prev is not None:
        sums = prev.unionByName(sums).groupBy("first_name").agg(F.sum("total_count").cast("bigint").alias("total_count"))
    return tables.write_compacted(sums, path, ids, comment=f"Total count per first name in {year}.", params={"year": year})


def update(spark: SparkSession, files_dir: str, layout: Layout, *, year: int = YEAR, k: int = K, at=None, year_bound=None) -> DataFrame:
    """One update: ingest new files, clean and check new rows, refresh the name totals, republish the top names."""
    ingest_files(spark, files_dir, layout, at=at)
    refresh_silver(spark, layout, year_bound=year_bound)
    totals = refresh_name_totals(spark, layout, year)
    top = totals.orderBy(F.col("total_count").desc(), F.col("first_name").asc_nulls_first()).limit(k)
    return publish(layout, f"top_baby_names_{year}", top, f"Top first names of {year}.")


# ---- jobs over a source folder -----------------------------------------------------------------


def _raw(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_input(spark, source_dir, "baby_names_raw")


def _checked(spark: SparkSession, source_dir: str, job: str) -> DataFrame:
    checked = q.expect(clean(_raw(spark, source_dir)), rules(), DATASET)
    record_metrics(Layout.for_source(spark, source_dir), job, checked.metrics)
    return checked.output


def baby_names_silver(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream the raw table through ingestion stamping and the checked cleaning flow."""
    layout = Layout.for_source(spark, source_dir)
    ingest_raw(files.table_as_stream(spark, source_dir, "baby_names_raw", layout.checkpoint("baby_names_raw")).drop("source_file"), layout)
    return tables.read_snapshot(spark, refresh_silver(spark, layout))


def _checked_totals(spark: SparkSession, source_dir: str, keys, aggregates):
    return q.expect_grouped(clean(_raw(spark, source_dir)), rules(), DATASET, keys, aggregates)


def baby_names_top_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per year, the top names: totals and rule counts in one pass, checked before publishing."""
    layout = Layout.for_source(spark, source_dir)
    totals, metrics, release = _checked_totals(
        spark, source_dir, ["year", "first_name"], lambda keep: [F.sum(F.when(keep, F.col("count"))).cast("bigint").alias("total_count")]
    )
    try:
        record_metrics(layout, "baby_names_top_by_year", metrics)
        w = Window.partitionBy("year").orderBy(F.col("total_count").desc(), F.col("first_name").asc_nulls_first())
        ranked = totals.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= K)
        return publish(layout, "baby_names_top_by_year", ranked.select("year", "rank", "first_name", "total_count"), "Top first names of every year.")
    finally:
        release()


def baby_names_county_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Totals per year, county and sex in one pass, checked before publishing."""
    layout = Layout.for_source(spark, source_dir)
    totals, metrics, release = _checked_totals(
        spark,
        source_dir,
        ["year", "county", "sex"],
        lambda keep: [F.sum(F.when(keep, F.col("count"))).cast("bigint").alias("total_count"), F.count_if(keep).alias("name_rows")],
    )
    try:
        record_metrics(layout, "baby_names_county_totals", metrics)
        return publish(layout, "baby_names_county_totals", totals, "Name counts per year, county and sex.")
    finally:
        release()


def baby_names_snake_case(spark: SparkSession, source_dir: str) -> DataFrame:
    return snake_case_columns(_raw(spark, source_dir))


def baby_names_quarantine(spark: SparkSession, source_dir: str, year_bound: int = PINNED_YEAR) -> DataFrame:
    """Every cleaned row with the rules it fails; valid and quarantined rows stored apart."""
    layout = Layout.for_source(spark, source_dir)
    cleaned = clean(_raw(spark, source_dir), keep_timestamp=False)
    return publish_quarantine(layout, "baby_names_quarantine", cleaned, rules(F.lit(year_bound), fail=False), DATASET)


def baby_names_year_check(spark: SparkSession, source_dir: str, year_bound: int = PINNED_YEAR) -> DataFrame:
    rule = q.Rule("valid_year", F.col("year") <= F.lit(year_bound))
    metrics = q.rule_metrics(clean(_raw(spark, source_dir), keep_timestamp=False), [rule], DATASET)
    return metrics.select("name", "passed_records", "failed_records")


_CLEAN = """
SELECT TRY_CAST(year AS INTEGER) AS year, first_name, county, sex, TRY_CAST(count AS INTEGER) AS count
FROM baby_names_raw
"""

SILVER_SQL = _CLEAN

TOP_NAMES_SQL = f"""
SELECT first_name, CAST(sum(count) AS BIGINT) AS total_count FROM ({_CLEAN}) WHERE year = 2021
GROUP BY first_name ORDER BY total_count DESC, first_name ASC NULLS FIRST LIMIT 10
"""

TOP_BY_YEAR_SQL = f"""
SELECT year, rank, first_name, total_count FROM (
  SELECT year, first_name, total_count,
         CAST(row_number() OVER (PARTITION BY year ORDER BY total_count DESC, first_name ASC NULLS FIRST) AS INTEGER) AS rank
  FROM (SELECT year, first_name, CAST(sum(count) AS BIGINT) AS total_count FROM ({_CLEAN}) GROUP BY year, first_name))
WHERE rank <= 10
"""

COUNTY_TOTALS_SQL = f"""
SELECT year, county, sex, CAST(sum(count) AS BIGINT) AS total_count, count(*) AS name_rows
FROM ({_CLEAN}) GROUP BY year, county, sex
"""

SNAKE_CASE_SQL = "SELECT year, first_name, county, sex, count, source_file FROM baby_names_raw"

QUARANTINE_SQL = f"""
SELECT year, first_name, county, sex, count, failed_rules, len(failed_rules) > 0 AS is_quarantined FROM (
  SELECT *, list_filter([
      CASE WHEN first_name IS NULL THEN 'valid_first_name' END,
      CASE WHEN NOT coalesce(count > 0, false) THEN 'valid_count' END,
      CASE WHEN NOT coalesce(year <= {PINNED_YEAR}, false) THEN 'valid_year' END], lambda x: x IS NOT NULL) AS failed_rules
  FROM ({_CLEAN}))
"""

YEAR_CHECK_SQL = f"""
SELECT 'valid_year' AS name, count(*) FILTER (WHERE coalesce(year <= {PINNED_YEAR}, false)) AS passed_records,
       count(*) FILTER (WHERE NOT coalesce(year <= {PINNED_YEAR}, false)) AS failed_records
FROM ({_CLEAN})
"""
