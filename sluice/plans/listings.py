"""Business listings checked by reusable rules picked from the rule table by tag.

Tags: ``validity`` (website, location and state present), ``maintained``
(fresh update time, some social-media link) and ``format`` (secure website,
upper-case state).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import quality as q
from ..sources import files
from ..streaming.checked import count_stream, cumulative_metrics
from .common import Layout, publish_quarantine, read_input, record_metrics

DATASET = "listings"
# Columns of the per-listing flag report, one per rule, in report order.
FLAG_RULES = ("website_not_null", "location_not_null", "state_not_null", "fresh_data", "social_media_access")
FLAG_TAGS = ("validity", "maintained")
METRIC_TAGS = ("validity", "maintained", "format")


def _listings(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_input(spark, source_dir, "listings")


def _rules(spark: SparkSession, source_dir: str, tags, action: str = q.WARN) -> list[q.Rule]:
    return q.rules_from_table(read_input(spark, source_dir, "quality_rules"), tags, action)


def rule_flags(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per listing with a never-null pass flag per validity and maintenance rule."""
    by_name = {r.name: r for r in _rules(spark, source_dir, FLAG_TAGS)}
    missing = [n for n in FLAG_RULES if n not in by_name]
    if missing:
        raise ValueError(f"rule table lacks {missing}")
    rules = [by_name[n] for n in FLAG_RULES]
    flagged = q.with_rule_flags(_listings(spark, source_dir), rules)
    return flagged.select("listing_id", *[F.col("__ok_" + n).alias(n) for n in FLAG_RULES])


def rule_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Passed and failed listings per reusable rule, with the rule's tag."""
    rules = _rules(spark, source_dir, METRIC_TAGS)
    metrics = q.rule_metrics(_listings(spark, source_dir), rules, DATASET)
    tags = spark.createDataFrame([(r.name, r.tag) for r in rules], "name string, tag string")
    return metrics.join(F.broadcast(tags), "name").select("tag", "name", "passed_records", "failed_records")


def stream_rule_metrics(spark: SparkSession, listings_stream: DataFrame, rules: list[q.Rule], layout: Layout) -> DataFrame:
    """Count new listings of a stream per rule; returns the counts over all runs so far, with the rule's tag."""
    counts = layout.metrics("listings_stream")
    count_stream(listings_stream, rules, checkpoint=layout.checkpoint("listings_rule_metrics"), dataset=DATASET, metrics_table=counts)
    tags = spark.createDataFrame([(r.tag, r.name) for r in rules], "tag string, name string")
    number = lambda c: F.coalesce(c, F.lit(0).cast("bigint")).alias(c)
    return tags.join(cumulative_metrics(spark, counts), "name", "left").select("tag", "name", number("passed_records"), number("failed_records"))


def rule_metrics_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    """Passed and failed listings per reusable rule, kept up to date while listings arrive."""
    layout = Layout.for_source(spark, source_dir)
    listings = files.table_as_stream(spark, source_dir, "listings", layout.checkpoint("listings_rule_metrics"))
    return stream_rule_metrics(spark, listings, _rules(spark, source_dir, METRIC_TAGS), layout)


def format_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each listing with the format rules it fails; valid and quarantined listings stored apart."""
    rules = _rules(spark, source_dir, "format")
    layout = Layout.for_source(spark, source_dir)
    marked = publish_quarantine(layout, "listings_quarantine", _listings(spark, source_dir), rules, DATASET)
    return marked.select("listing_id", "failed_rules", "is_quarantined")


def validity_drop(spark: SparkSession, source_dir: str, tag: str = "validity") -> DataFrame:
    """Listings passing every rule carrying ``tag``; counts per selected rule are recorded."""
    rules = _rules(spark, source_dir, tag, q.DROP)
    checked = q.expect(_listings(spark, source_dir), rules, DATASET)
    record_metrics(Layout.for_source(spark, source_dir), f"listings_{tag}_drop", checked.metrics)
    return checked.output


_FRESH = "coalesce(CAST(try_strptime(updateTime, '%m/%d/%Y %I:%M:%S %p') AS DATE) > DATE '2010-01-01', false)"
_PASS = {
    "website_not_null": "Website IS NOT NULL",
    "location_not_null": "Location IS NOT NULL",
    "state_not_null": "State IS NOT NULL",
    "fresh_data": _FRESH,
    "social_media_access": "NOT (Facebook IS NULL AND Twitter IS NULL AND Youtube IS NULL)",
    "secure_website": "coalesce(Website LIKE 'https://%', false)",
    "state_upper_case": "coalesce(State = upper(State), false)",
}
_TAG = {
    "website_not_null": "validity",
    "location_not_null": "validity",
    "state_not_null": "validity",
    "fresh_data": "maintained",
    "social_media_access": "maintained",
    "secure_website": "format",
    "state_upper_case": "format",
}

RULE_FLAGS_SQL = "SELECT listing_id, " + ", ".join(f"{_PASS[n]} AS {n}" for n in FLAG_RULES) + " FROM listings"

RULE_METRICS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{_TAG[n]}' AS tag, '{n}' AS name, count(*) FILTER (WHERE {c}) AS passed_records, "
    f"count(*) FILTER (WHERE NOT ({c})) AS failed_records FROM listings"
    for n, c in _PASS.items()
)

FORMAT_QUARANTINE_SQL = f"""
SELECT listing_id, failed_rules, len(failed_rules) > 0 AS is_quarantined FROM (
  SELECT listing_id, list_filter([
     CASE WHEN NOT {_PASS['secure_website']} THEN 'secure_website' END,
     CASE WHEN NOT {_PASS['state_upper_case']} THEN 'state_upper_case' END], lambda x: x IS NOT NULL) AS failed_rules
  FROM listings)
"""

VALIDITY_DROP_SQL = "SELECT * FROM listings WHERE Website IS NOT NULL AND Location IS NOT NULL AND State IS NOT NULL"
