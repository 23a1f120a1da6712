"""Rule semantics: NULL fails, every rule sees every row, fail stops before output, quarantine splits input."""

from __future__ import annotations

import datetime as dt

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from sluice.operators import quality as q

PAGE_SCHEMA = "timestamp timestamp, current_page_id bigint, current_page_title string, count int"


def _pages(spark):
    # Page events made up for the test.
    rows = [
        (dt.datetime(2015, 1, 1), 1, "A", 5),
        (dt.datetime(2015, 1, 1), 1, "A", 5),  # exact repeat counts twice
        (dt.datetime(2011, 6, 1), 2, "B", 0),
        (None, None, "C", None),
        (dt.datetime(2020, 2, 2), 3, None, -1),
        (dt.datetime(2020, 2, 2), 4, "", 3),  # an empty title is present
    ]
    return spark.createDataFrame(rows, PAGE_SCHEMA)


RULES = [
    q.Rule("valid_timestamp", "timestamp > '2012-01-01'"),
    q.Rule("valid_current_page", "current_page_id IS NOT NULL AND current_page_title IS NOT NULL"),
    q.Rule("valid_count", "count > 0"),
]


def _metrics(df):
    return {r["name"]: (r["passed_records"], r["failed_records"]) for r in df.collect()}


def test_null_fails_and_counts_cover_all_rows(spark):
    m = _metrics(q.rule_metrics(_pages(spark), RULES, "page_events"))
    assert m == {"valid_timestamp": (4, 2), "valid_current_page": (4, 2), "valid_count": (3, 3)}
    for passed, failed in m.values():
        assert passed + failed == 6


def test_warn_keeps_rows_and_drop_removes_them(spark):
    df = _pages(spark)
    warned = q.expect(df, [RULES[0]], "page_events")
    assert warned.output.count() == 6
    dropped = q.expect(df, [q.Rule("valid_current_page", RULES[1].constraint, q.DROP)], "page_events")
    assert dropped.output.count() == 4
    assert _metrics(dropped.metrics)["valid_current_page"] == (4, 2)


def test_mixed_actions_evaluate_every_row(spark):
    rules = [RULES[0], q.Rule("valid_count", "count > 0", q.DROP)]
    checked = q.expect(_pages(spark), rules, "page_events")
    m = _metrics(checked.metrics)
    # The timestamp rule is counted on rows the count rule drops, too.
    assert m["valid_timestamp"] == (4, 2)
    assert checked.output.count() == 3
    assert q.expect(_pages(spark), list(reversed(rules)), "page_events").output.count() == 3


def test_fail_names_every_violated_rule(spark):
    with pytest.raises(q.ExpectationFailed) as err:
        q.expect(_pages(spark), [q.Rule(r.name, r.constraint, q.FAIL) for r in RULES], "page_events")
    assert set(err.value.failures) == {"valid_timestamp", "valid_current_page", "valid_count"}
    assert "valid_count" in str(err.value)


def test_fail_passes_clean_input_through(spark):
    clean = _pages(spark).filter("count > 0")
    out = q.expect(clean, [q.Rule("valid_count", "count > 0", q.FAIL)], "page_events").output
    assert out.count() == 3


def test_duplicate_rule_names_are_rejected():
    with pytest.raises(ValueError):
        q.as_rules([q.Rule("a", "x > 0"), q.Rule("a", "x > 1")])


def test_mapping_form_of_rules(spark):
    checked = q.expect(_pages(spark), {"valid_count": "count > 0"}, "page_events", action=q.DROP)
    assert checked.output.count() == 3


def test_quarantine_partitions_input_and_lists_rules_in_order(spark):
    marked = q.quarantine(_pages(spark), RULES)
    valid, bad = q.split_quarantine(marked)
    assert valid.count() + bad.count() == 6
    rows = {(r["current_page_title"], tuple(r["failed_rules"])) for r in marked.collect()}
    assert ("C", ("valid_timestamp", "valid_current_page", "valid_count")) in rows
    assert ("A", ()) in rows
    assert bad.filter(F.size("failed_rules") == 0).count() == 0


def test_unparseable_date_fails_the_rule_instead_of_the_job(spark):
    rule = q.Rule("fresh_data", "to_date(updateTime, 'M/d/yyyy h:m:s a') > '2010-01-01'")
    df = spark.createDataFrame(
        [("7/4/2015 3:05:09 PM",), ("1/1/2010 11:00:00 PM",), ("2013",), ("2016-03-02 10:00:00",), (None,)], "updateTime string"
    )
    flags = [r["__ok_fresh_data"] for r in q.with_rule_flags(df, [rule]).collect()]
    assert flags == [True, False, False, False, False]


def test_rules_from_table_selects_tag_exactly(spark):
    table = spark.createDataFrame(
        [("b", "x > 0", "validity"), ("a", "x > 1", "validity"), ("c", "x > 2", "Validity")], "name string, constraint string, tag string"
    )
    assert [r.name for r in q.rules_from_table(table, "validity")] == ["a", "b"]
    assert q.rules_from_table(table, "unknown") == []


def test_stream_guard_stops_on_failing_row(spark):
    df = spark.createDataFrame([(1,), (0,)], "count int")
    guarded = q.stream_guard(df, [q.Rule("valid_count", "count > 0", q.FAIL)], "d")
    with pytest.raises(Exception, match="valid_count"):
        guarded.collect()


values = st.one_of(st.none(), st.integers(-3, 3))


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(values, values), min_size=0, max_size=30))
def test_counts_cover_every_row_and_quarantine_partitions_input(spark, pairs):
    df = spark.createDataFrame(pairs, "a int, b int")
    rules = [q.Rule("a_positive", "a > 0"), q.Rule("b_present", "b IS NOT NULL"), q.Rule("a_below_b", "a < b")]
    metrics = {r["name"]: (r["passed_records"], r["failed_records"]) for r in q.rule_metrics(df, rules, "d").collect()}
    for passed, failed in metrics.values():
        assert passed + failed == len(pairs)
    # Brute force: a rule passes only when its condition is true.
    assert metrics["a_positive"][0] == sum(1 for a, _ in pairs if a is not None and a > 0)
    assert metrics["a_below_b"][0] == sum(1 for a, b in pairs if a is not None and b is not None and a < b)
    valid, bad = q.split_quarantine(q.quarantine(df, rules))
    assert sorted(map(tuple, valid.unionByName(bad.select("a", "b")).collect()), key=repr) == sorted(pairs, key=repr)


def test_rule_names_may_hold_dots(spark):
    rules = [q.Rule("orders.amount`s", "id > 1")]
    assert [tuple(r)[1:] for r in q.rule_metrics(spark.range(4), rules, "t").collect()] == [("orders.amount`s", 2, 2)]
