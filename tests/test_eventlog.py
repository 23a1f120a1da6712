"""Event-log reports on a small made-up log: unreadable details, unknown statuses, ties, and counts written back."""

from __future__ import annotations

import datetime as dt
import json

from sluice.operators import quality as q
from sluice.plans import eventlog
from sluice.sources import tables

SCHEMA = (
    "id string, timestamp timestamp, event_type string, "
    "origin struct<pipeline_id:string,pipeline_name:string,update_id:string,flow_name:string,dataset_name:string>, "
    "level string, message string, error string, details string"
)


def _t(minute: int) -> dt.datetime:
    return dt.datetime(2026, 3, 1, 12, minute)


def _event(i, minute, event_type, pipeline, update, details):
    text = details if isinstance(details, str) or details is None else json.dumps({event_type: details})
    return (f"e{i:03d}", _t(minute), event_type, (pipeline, f"name_{pipeline}", update, None, None), "INFO", "m", None, text)


# Made-up log: two pipelines with two updates each; u4 is the latest update.
ROWS = [
    _event(1, 0, "create_update", "p1", "u1", {"runtime_version": {"dbr_version": "16.1"}}),
    _event(2, 1, "create_update", "p2", "u2", {"runtime_version": {"dbr_version": "16.2"}}),
    _event(3, 2, "create_update", "p1", "u3", "{\"create_update\": {\"runtime_version\": "),
    _event(4, 3, "create_update", "p2", "u4", {"runtime_version": {"dbr_version": "16.4"}}),
    _event(5, 9, "user_action", "p1", "u3", {"action": "START", "user_name": "someone@example.test"}),
    _event(6, 4, "flow_definition", "p2", "u4", {"output_dataset": "p2.silver", "input_datasets": ["p2.bronze", "p2.ref"]}),
    _event(7, 4, "flow_definition", "p2", "u4", {"output_dataset": "p2.bronze", "input_datasets": []}),
    _event(8, 5, "flow_progress", "p2", "u4", {"data_quality": {"expectations": [
        {"name": "r1", "dataset": "p2.silver", "passed_records": 5, "failed_records": 1},
        {"name": "r2", "dataset": "p2.silver", "passed_records": 3000000000, "failed_records": None}]}}),
    _event(9, 6, "flow_progress", "p2", "u4", {"data_quality": {"expectations": [
        {"name": "r1", "dataset": "p2.silver", "passed_records": 7, "failed_records": 2}]}}),
    _event(10, 6, "flow_progress", "p2", "u4", {"metrics": {"num_output_rows": 3}}),
    _event(11, 7, "flow_progress", "p2", "u4", "{\"flow_progress\": {\"data_quality\": {\"expectations\": [{\"name\""),
    _event(12, 7, "autoscale", "p2", "u4", {"status": "RESIZING", "requested_num_executors": 4}),
    _event(13, 7, "autoscale", "p2", "u4", {"status": "SUCCEEDED", "requested_num_executors": 5}),
    _event(14, 7, "autoscale", "p2", "u4", {"status": "PARTIALLY_SUCCEEDED", "requested_num_executors": 6}),
    _event(15, 7, "autoscale", "p2", "u4", {"status": "FAILED", "requested_num_executors": 7}),
    _event(16, 7, "autoscale", "p2", "u4", {"status": "PENDING", "requested_num_executors": 8}),
    _event(17, 8, "cluster_resources", "p2", "u4", None),
    _event(18, 8, "cluster_resources", "p2", "u4", {"num_executors": 3, "avg_task_slot_utilization": 0.5, "state": "STABLE"}),
    _event(19, 8, "autoscale", "p1", "u1", {"status": "RESIZING", "requested_num_executors": 9}),
]


def _log(spark):
    return spark.createDataFrame(ROWS, SCHEMA)


def test_latest_update_and_its_scope(spark):
    log = _log(spark)
    assert [tuple(r) for r in eventlog.latest_update(log).collect()] == [("e004", _t(3), "u4", "p2")]
    auto = sorted((tuple(r)[1:] for r in eventlog.autoscale(log).collect()), key=repr)
    assert auto == sorted([(4.0, None, None, None), (None, 5.0, None, None), (None, None, 6.0, None), (None, None, None, 7.0), (None, None, None, None)], key=repr)
    util = sorted((r["utilization"] for r in eventlog.utilization(log).collect()), key=repr)
    assert util == sorted([None, 0.5], key=repr)


def test_data_quality_skips_unreadable_events_and_reads_64_bit_counts(spark):
    rows = {(r["dataset"], r["expectation"]): (r["passing_records"], r["failing_records"]) for r in eventlog.data_quality(_log(spark)).collect()}
    assert rows == {("p2.silver", "r1"): (12, 3), ("p2.silver", "r2"): (3000000000, None)}


def test_lineage_keeps_inputs_as_json_and_edges_split_them(spark):
    log = _log(spark)
    assert sorted(tuple(r) for r in eventlog.lineage(log).collect()) == [("p2.bronze", "[]"), ("p2.silver", '["p2.bronze","p2.ref"]')]
    edges = sorted(tuple(r) for r in eventlog.lineage_edges(log).collect())
    assert edges == [("p2", "p2.bronze", "p2.silver"), ("p2", "p2.ref", "p2.silver")]


def test_versions_and_user_actions_cover_every_update(spark):
    log = _log(spark)
    assert sorted((r["dbr_version"] for r in eventlog.runtime_versions(log).collect()), key=repr) == sorted(["16.1", "16.2", None, "16.4"], key=repr)
    assert [tuple(r) for r in eventlog.user_actions(log).collect()] == [(_t(9), "START", "someone@example.test")]
    summary = {r["update_id"]: (r["events"], r["dbr_version"]) for r in eventlog.update_summary(log).collect()}
    assert summary["u4"] == (14, "16.4") and summary["u3"] == (2, None)


def test_rule_counts_written_back_read_as_the_latest_update(spark, tmp_dir):
    log_table = f"{tmp_dir}/log"
    eventlog.copy_log(spark, _log(spark), log_table)
    listings = spark.createDataFrame([("https://a",), (None,), ("http://b",)], "Website string")
    rules = [q.Rule("website_not_null", "Website IS NOT NULL"), q.Rule("secure_website", "Website LIKE 'https://%'")]
    metrics = spark.createDataFrame(q.rule_metrics(listings, rules, "listings").collect(), q.METRICS_SCHEMA)
    first = eventlog.append_metrics(log_table, metrics, pipeline_id="checks", update_id="checks-1", batch_id=1)
    again = eventlog.append_metrics(log_table, metrics, pipeline_id="checks", update_id="checks-1", batch_id=1)
    assert first.count() == again.count() == len(ROWS) + 2
    report = {(r["dataset"], r["expectation"]): (r["passing_records"], r["failing_records"]) for r in eventlog.data_quality(tables.read_snapshot(spark, log_table)).collect()}
    assert report == {("listings", "website_not_null"): (2, 1), ("listings", "secure_website"): (1, 2)}
