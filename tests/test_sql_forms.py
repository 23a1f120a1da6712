"""The SQL forms of the summaries return the same rows as the DataFrame forms."""

from __future__ import annotations

import compare
from sluice.plans import baby_names, clickstream, sql_forms
from sluice.plans.common import read_input


def test_clickstream_in_sql_equals_dataframes(spark, sf001):
    raw = read_input(spark, sf001, "clickstream_raw")
    assert compare.spark_rows(sql_forms.prepare_sql(raw)) == compare.spark_rows(clickstream.prepare(raw))
    prepared = clickstream.prepare(raw)
    for page in ("Cedar_Engine", "Main_Portal", "no such page"):
        assert compare.spark_rows(sql_forms.top_referrers_sql(prepared, page)) == compare.spark_rows(clickstream.top_referrers(prepared, page))


def test_top_names_in_sql_equals_dataframes(spark, sf001):
    silver = baby_names.clean(read_input(spark, sf001, "baby_names_raw"))
    for year in (2021, 2007):
        assert compare.spark_rows(sql_forms.top_names_sql(silver, year)) == compare.spark_rows(baby_names.top_names(silver, year))
