"""Every job over a source folder matches the SQL statement of its expected result, run by DuckDB over the same tables."""

from __future__ import annotations

import pytest

import compare
from sluice.plans import baby_names, lineage, page_events, utilization


@pytest.fixture(scope="module")
def con(sf001):
    return compare.duck(sf001)


def test_fail_rule_jobs_stop_on_the_given_tables(spark, sf001):
    from sluice.operators.quality import ExpectationFailed

    with pytest.raises(ExpectationFailed) as one:
        page_events.expect_fail(spark, sf001)
    assert set(one.value.failures) == {"valid_count"}
    with pytest.raises(ExpectationFailed) as all_three:
        page_events.expect_all_fail(spark, sf001)
    assert set(all_three.value.failures) == {"valid_timestamp", "valid_current_page", "valid_count"}


def test_silver_keeps_every_row_with_its_ingestion_time(spark, sf001, con):
    silver = baby_names.baby_names_silver(spark, sf001)
    assert silver.filter("ingestion_timestamp IS NULL").count() == 0
    got = compare.spark_rows(silver.drop("ingestion_timestamp"))
    assert got == compare.duck_rows(con, baby_names.SILVER_SQL)
