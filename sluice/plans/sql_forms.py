"""The summaries written in Spark SQL over temporary views, for teams that keep their jobs in SQL.

Each function names its inputs as temporary views and runs one statement;
Catalyst plans it exactly like the DataFrame form in ``clickstream`` and
``baby_names``, and both forms return the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..session import lenient_sql
from ..sources import files, tables
from . import clickstream
from .common import Layout, publish

# Ten largest referrer rows of one page, from the cleaned clickstream view.
TOP_REFERRERS_STATEMENT = """
SELECT previous_page_title AS referrer, click_count
FROM clickstream_prepared
WHERE current_page_title = :page
ORDER BY click_count DESC, referrer ASC NULLS FIRST
LIMIT {k}
"""

# Cleaning of raw clickstream rows: renamed columns, click count as int.
PREPARE_STATEMENT = """
SELECT curr_title AS current_page_title, TRY_CAST(n AS INT) AS click_count, prev_title AS previous_page_title
FROM clickstream_raw
"""

# First names with the largest totals in one year, from the cleaned baby-names view.
TOP_NAMES_STATEMENT = """
SELECT first_name, CAST(SUM(count) AS BIGINT) AS total_count
FROM baby_names_silver
WHERE year = :year
GROUP BY first_name
ORDER BY total_count DESC, first_name ASC NULLS FIRST
LIMIT {k}
"""

# Clicks each page receives and sends on, from the cleaned clickstream view. Each row counts for the page it leads to
# and for the page it comes from, so one scan and one aggregate do.
PAGE_FLOW_STATEMENT = """
SELECT page_title, SUM(clicks_in) AS clicks_in, SUM(external_clicks_in) AS external_clicks_in, SUM(clicks_out) AS clicks_out
FROM (
  SELECT STACK(2,
    current_page_title, click_count, IF(previous_page_title LIKE 'ext-%', click_count, 0), 0,
    previous_page_title, 0, 0, click_count) AS (page_title, clicks_in, external_clicks_in, clicks_out)
  FROM clickstream_prepared)
WHERE page_title NOT LIKE 'ext-%'
GROUP BY page_title
"""


def prepare_sql(raw: DataFrame) -> DataFrame:
    raw.createOrReplaceTempView("clickstream_raw")
    with lenient_sql(raw.sparkSession):
        return raw.sparkSession.sql(PREPARE_STATEMENT)


def top_referrers_sql(prepared: DataFrame, page: str, k: int = 10) -> DataFrame:
    prepared.createOrReplaceTempView("clickstream_prepared")
    return prepared.sparkSession.sql(TOP_REFERRERS_STATEMENT.format(k=int(k)), args={"page": page})


def top_names_sql(silver: DataFrame, year: int, k: int = 10) -> DataFrame:
    silver.createOrReplaceTempView("baby_names_silver")
    return silver.sparkSession.sql(TOP_NAMES_STATEMENT.format(k=int(k)), args={"year": int(year)})


def page_flow_sql(prepared: DataFrame) -> DataFrame:
    prepared.createOrReplaceTempView("clickstream_prepared")
    return prepared.sparkSession.sql(PAGE_FLOW_STATEMENT)


def clickstream_page_flow(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clicks into and out of every page; both the cleaned table and the stored summary are declared in SQL."""
    layout = Layout.for_source(spark, source_dir)
    raw = files.table_as_stream(spark, source_dir, "clickstream_raw", layout.checkpoint("clickstream_prepared"))
    path = clickstream.refresh_prepared(spark, raw, layout, prepare_sql)
    return publish(layout, "clickstream_page_flow", page_flow_sql(tables.read_snapshot(spark, path)), "Clicks into and out of every page.")


PAGE_FLOW_SQL = f"""
WITH c AS ({clickstream.PREPARED_SQL}),
i AS (SELECT current_page_title AS page_title, sum(click_count) AS clicks_in,
        sum(click_count) FILTER (starts_with(previous_page_title, 'ext-')) AS external_clicks_in FROM c GROUP BY 1),
o AS (SELECT previous_page_title AS page_title, sum(click_count) AS clicks_out FROM c GROUP BY 1)
SELECT page_title, CAST(coalesce(clicks_in, 0) AS BIGINT) AS clicks_in,
       CAST(coalesce(external_clicks_in, 0) AS BIGINT) AS external_clicks_in, CAST(coalesce(clicks_out, 0) AS BIGINT) AS clicks_out
FROM i FULL JOIN o USING (page_title) WHERE page_title IS NOT NULL AND NOT starts_with(page_title, 'ext-')
"""
