"""Rule-checked page-view events: every action of an expectation on one table.

The three page rules live in the rule table under tag ``page_events``:
``valid_timestamp`` (after 2012-01-01), ``valid_current_page`` (page id and
title present) and ``valid_count`` (count above zero).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import quality as q
from ..streaming.checked import cumulative_metrics, run_checked_stream
from .common import Layout, publish, publish_quarantine, read_input, record_metrics, release_quarantined, valid_rows

DATASET = "page_events"
RULE_TAG = "page_events"
# Order in which quarantined rows list the rules they fail.
RULE_ORDER = ("valid_timestamp", "valid_current_page", "valid_count")

VALID_TIMESTAMP = q.Rule("valid_timestamp", "timestamp > '2012-01-01'")
VALID_CURRENT_PAGE = q.Rule("valid_current_page", "current_page_id IS NOT NULL AND current_page_title IS NOT NULL")
VALID_COUNT = q.Rule("valid_count", "count > 0")


def page_rules(spark: SparkSession, source_dir: str, action: str = q.WARN) -> list[q.Rule]:
    """The rules tagged ``page_events`` in the rule table, in quarantine order."""
    rules = q.rules_from_table(read_input(spark, source_dir, "quality_rules"), RULE_TAG, action)
    rank = {n: i for i, n in enumerate(RULE_ORDER)}
    return sorted(rules, key=lambda r: (rank.get(r.name, len(rank)), r.name))


def _events(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_input(spark, source_dir, "page_events")


def _check(spark: SparkSession, source_dir: str, rules, job: str) -> DataFrame:
    checked = q.expect(_events(spark, source_dir), rules, DATASET)
    record_metrics(Layout.for_source(spark, source_dir), job, checked.metrics)
    return checked.output


def expect_warn(spark: SparkSession, source_dir: str) -> DataFrame:
    """All page events unchanged; failures of the timestamp rule are counted."""
    return _check(spark, source_dir, [VALID_TIMESTAMP], "page_events_expect_warn")


def expect_drop(spark: SparkSession, source_dir: str) -> DataFrame:
    """Page events that have both a page id and a title; the dropped rows are counted."""
    rule = q.Rule(VALID_CURRENT_PAGE.name, VALID_CURRENT_PAGE.constraint, q.DROP)
    return _check(spark, source_dir, [rule], "page_events_expect_drop")


def expect_fail(spark: SparkSession, source_dir: str) -> DataFrame:
    """All page events, unless one has a count that is not positive: then the run stops."""
    rule = q.Rule(VALID_COUNT.name, VALID_COUNT.constraint, q.FAIL)
    return _check(spark, source_dir, [rule], "page_events_expect_fail")


def expect_all_warn(spark: SparkSession, source_dir: str) -> DataFrame:
    return _check(spark, source_dir, page_rules(spark, source_dir, q.WARN), "page_events_expect_all_warn")


def expect_all_drop(spark: SparkSession, source_dir: str) -> DataFrame:
    return _check(spark, source_dir, page_rules(spark, source_dir, q.DROP), "page_events_expect_all_drop")


def expect_all_fail(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stops the run, naming every violated page rule, unless all rows pass all of them."""
    return _check(spark, source_dir, page_rules(spark, source_dir, q.FAIL), "page_events_expect_all_fail")


def expect_mixed(spark: SparkSession, source_dir: str) -> DataFrame:
    """Warn on old timestamps and drop rows with bad counts, both evaluated on every input row."""
    rules = [VALID_TIMESTAMP, q.Rule(VALID_COUNT.name, VALID_COUNT.constraint, q.DROP)]
    return _check(spark, source_dir, rules, "page_events_expect_mixed")


def rule_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Passed and failed page events per page rule."""
    return q.rule_metrics(_events(spark, source_dir), page_rules(spark, source_dir), DATASET)


def quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every page event with the rules it fails; valid and quarantined rows are stored apart."""
    layout = Layout.for_source(spark, source_dir)
    return publish_quarantine(layout, "page_events_quarantine", _events(spark, source_dir), page_rules(spark, source_dir), DATASET)


def quarantine_release(spark: SparkSession, source_dir: str, withdrawn: str = VALID_TIMESTAMP.name) -> DataFrame:
    """The valid page events after one rule was withdrawn and the quarantined rows were judged again by the others."""
    layout, rules = Layout.for_source(spark, source_dir), page_rules(spark, source_dir)
    publish_quarantine(layout, "page_events_release", _events(spark, source_dir), rules, DATASET)
    release_quarantined(spark, layout, "page_events_release", [r for r in rules if r.name != withdrawn])
    return valid_rows(spark, layout, "page_events_release")


def daily_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Views and events per day and page over the rows passing all page rules, stored as a table."""
    layout = Layout.for_source(spark, source_dir)
    totals, metrics, release = q.expect_grouped(
        _events(spark, source_dir),
        page_rules(spark, source_dir, q.DROP),
        DATASET,
        [F.to_date("timestamp").alias("day"), "current_page_id", "current_page_title"],
        lambda keep: [F.sum(F.when(keep, F.col("count"))).cast("bigint").alias("views"), F.count_if(keep).alias("events")],
    )
    try:
        record_metrics(layout, "page_events_daily_totals", metrics)
        return publish(layout, "page_events_daily_totals", totals, "Daily views per page over rule-passing page events.")
    finally:
        release()


def stream_rule_metrics(spark: SparkSession, events_stream: DataFrame, rules, layout: Layout) -> DataFrame:
    """Pass a stream of page events into a stored table under warn rules; cumulative counts per rule.

    One count record is kept per micro-batch and rule, keyed by batch id, so
    the totals survive stops and restarts without loss or double counting.
    """
    warn = [q.Rule(r.name, r.constraint, q.WARN, r.tag) for r in rules]
    run_checked_stream(
        events_stream,
        warn,
        table=layout.table("page_events_checked"),
        checkpoint=layout.checkpoint("page_events_checked"),
        dataset=DATASET,
        metrics_table=layout.metrics("page_events_stream"),
    )
    return cumulative_metrics(spark, layout.metrics("page_events_stream")).select("dataset", "name", "passed_records", "failed_records")


def title_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Page ids seen with more than one title: a cross-row consistency check of id and title.

    One aggregate per id, keeping counts and the smallest and largest title
    instead of the titles themselves, so a page with very many titles is
    still one small row.
    """
    events = _events(spark, source_dir).filter(F.col("current_page_id").isNotNull() & F.col("current_page_title").isNotNull())
    per_id = events.groupBy("current_page_id").agg(
        F.countDistinct("current_page_title").alias("titles"),
        F.min("current_page_title").alias("first_title"),
        F.max("current_page_title").alias("last_title"),
        F.count(F.lit(1)).alias("events"),
    )
    return per_id.filter(F.col("titles") > 1)


def rule_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Passed and failed page events per calendar day and page rule, to watch quality over time.

    One aggregate by day counts every rule at once; rows without a timestamp
    form the day NULL.
    """
    rules = page_rules(spark, source_dir)
    flagged = q.with_rule_flags(_events(spark, source_dir), rules)
    per_day = flagged.groupBy(F.to_date("timestamp").alias("day")).agg(
        F.count(F.lit(1)).alias("__rows"), *[F.count_if(q.flag(r.name)).alias(f"__p{i}") for i, r in enumerate(rules)]
    )
    entries = [
        F.struct(
            F.lit(r.name).alias("name"),
            F.col(f"__p{i}").alias("passed_records"),
            (F.col("__rows") - F.col(f"__p{i}")).alias("failed_records"),
        )
        for i, r in enumerate(rules)
    ]
    return per_day.select("day", F.inline(F.array(*entries)))


_PASS = {
    "valid_timestamp": "coalesce(timestamp > TIMESTAMP '2012-01-01', false)",
    "valid_current_page": "coalesce(current_page_id IS NOT NULL AND current_page_title IS NOT NULL, false)",
    "valid_count": "coalesce(count > 0, false)",
}

RULE_METRICS_SQL = "\nUNION ALL\n".join(
    f"SELECT 'page_events' AS dataset, '{n}' AS name, count(*) FILTER (WHERE {c}) AS passed_records, "
    f"count(*) FILTER (WHERE NOT {c}) AS failed_records FROM page_events"
    for n, c in _PASS.items()
)

PASS_ALL_SQL = "SELECT timestamp, current_page_id, current_page_title, count FROM page_events WHERE " + " AND ".join(_PASS.values())

# All rows that pass the rules left once the timestamp rule is withdrawn.
QUARANTINE_RELEASE_SQL = f"""
SELECT timestamp, current_page_id, current_page_title, count, NOT {_PASS["valid_timestamp"]} AS released
FROM page_events WHERE {_PASS["valid_current_page"]} AND {_PASS["valid_count"]}
"""

PASS_COUNT_SQL = "SELECT timestamp, current_page_id, current_page_title, count FROM page_events WHERE " + _PASS["valid_count"]

PASS_PAGE_SQL = "SELECT timestamp, current_page_id, current_page_title, count FROM page_events WHERE " + _PASS["valid_current_page"]

ALL_ROWS_SQL = "SELECT timestamp, current_page_id, current_page_title, count FROM page_events"

QUARANTINE_SQL = f"""
SELECT timestamp, current_page_id, current_page_title, count, failed_rules, len(failed_rules) > 0 AS is_quarantined
FROM (
  SELECT *, list_filter([
      CASE WHEN NOT {_PASS['valid_timestamp']} THEN 'valid_timestamp' END,
      CASE WHEN NOT {_PASS['valid_current_page']} THEN 'valid_current_page' END,
      CASE WHEN NOT {_PASS['valid_count']} THEN 'valid_count' END], lambda x: x IS NOT NULL) AS failed_rules
  FROM page_events)
"""

DAILY_TOTALS_SQL = f"""
SELECT CAST(timestamp AS DATE) AS day, current_page_id, current_page_title,
       CAST(sum(count) AS BIGINT) AS views, count(*) AS events
FROM ({PASS_ALL_SQL})
GROUP BY 1, 2, 3
"""

RULE_TREND_SQL = "\nUNION ALL\n".join(
    f"SELECT CAST(timestamp AS DATE) AS day, '{n}' AS name, count(*) FILTER (WHERE {c}) AS passed_records, "
    f"count(*) FILTER (WHERE NOT {c}) AS failed_records FROM page_events GROUP BY 1"
    for n, c in _PASS.items()
)

TITLE_CONFLICTS_SQL = """
SELECT current_page_id, count(DISTINCT current_page_title) AS titles, min(current_page_title) AS first_title,
       max(current_page_title) AS last_title, count(*) AS events
FROM page_events WHERE current_page_id IS NOT NULL AND current_page_title IS NOT NULL
GROUP BY current_page_id HAVING count(DISTINCT current_page_title) > 1
"""
