"""Incremental runs: reruns add nothing, new files add only their rows, failures leave earlier output readable."""

from __future__ import annotations

import json
import os

import pytest
from pyspark.sql import functions as F

from sluice.operators import quality as q
from sluice.plans import clickstream
from sluice.plans.common import Layout
from sluice.sources import files, tables
from sluice.streaming.checked import cumulative_metrics

# Made-up clickstream lines for the tests.
FILE_1 = [
    {"curr_title": "Cedar_Engine", "prev_title": "Hadoop", "n": "30"},
    {"curr_title": "Cedar_Engine", "prev_title": "Hadoop", "n": "9"},
    {"curr_title": "Cedar_Engine", "n": "12"},
]
FILE_2 = [
    {"curr_title": "Scala", "prev_title": "Java", "n": "99", "type": "link"},
    {"prev_title": "Java", "n": "4", "type": "link"},
]


def _write_json(folder: str, name: str, records) -> None:
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w") as fh:
        for r in records:
            fh.write(json.dumps(r) + "\n")


def test_ingestion_is_incremental_and_keeps_its_schema(spark, tmp_dir):
    src = os.path.join(tmp_dir, "in")
    layout = Layout(os.path.join(tmp_dir, "out"))
    _write_json(src, "a.json", FILE_1)
    path = clickstream.ingest_raw(spark, src, layout)
    assert tables.read_snapshot(spark, path).count() == 3
    clickstream.ingest_raw(spark, src, layout)
    assert tables.read_snapshot(spark, path).count() == 3
    _write_json(src, "b.json", FILE_2 + [{"curr_title": "X", "n": "1", "extra": "new"}])
    clickstream.ingest_raw(spark, src, layout)
    raw = tables.read_snapshot(spark, path)
    assert raw.count() == 6
    # The schema found on the first run (no ``type``, no ``extra``) is kept.
    assert sorted(raw.columns) == ["curr_title", "n", "prev_title"]
    assert [r["data_type"] for r in clickstream.stored_raw_schema(spark, layout).collect()] == ["string"] * 3
    assert tables.table_comment(spark, path) == clickstream.RAW_COMMENT


def test_empty_folder_has_no_schema(spark, tmp_dir):
    os.makedirs(os.path.join(tmp_dir, "empty"))
    with pytest.raises(files.NoSchemaError):
        files.read_files(spark, os.path.join(tmp_dir, "empty"), files.JSON)


def test_update_publishes_top_referrers(spark, tmp_dir):
    src = os.path.join(tmp_dir, "in")
    _write_json(src, "a.json", FILE_1 + FILE_2)
    summary = clickstream.update(spark, src, Layout(os.path.join(tmp_dir, "out")))
    assert sorted(map(tuple, summary.collect()), key=repr) == sorted([("Hadoop", 30), (None, 12), ("Hadoop", 9)], key=repr)


def test_failing_rule_keeps_earlier_tables(spark, tmp_dir):
    src = os.path.join(tmp_dir, "in")
    layout = Layout(os.path.join(tmp_dir, "out"))
    _write_json(src, "a.json", FILE_1)
    first = clickstream.update(spark, src, layout).collect()
    _write_json(src, "b.json", [{"curr_title": "Cedar_Engine", "prev_title": "Bad", "n": "0"}])
    with pytest.raises(q.ExpectationFailed, match="valid_count"):
        clickstream.update(spark, src, layout)
    assert tables.read_snapshot(spark, layout.table("clickstream_prepared")).count() == 3
    assert sorted(map(tuple, tables.read_snapshot(spark, layout.table("top_referrers")).collect()), key=repr) == sorted(map(tuple, first), key=repr)


def test_rule_counts_are_kept_per_batch_and_not_doubled(spark, tmp_dir):
    src = os.path.join(tmp_dir, "in")
    layout = Layout(os.path.join(tmp_dir, "out"))
    _write_json(src, "a.json", FILE_1)
    clickstream.update(spark, src, layout)
    _write_json(src, "b.json", FILE_2)
    clickstream.update(spark, src, layout)
    clickstream.update(spark, src, layout)
    m = {r["name"]: (r["passed_records"], r["failed_records"]) for r in cumulative_metrics(spark, layout.metrics(clickstream.DATASET)).collect()}
    assert m == {"valid_current_page_title": (4, 1), "valid_count": (5, 0)}


def test_full_refresh_rebuilds_and_a_rerun_changes_nothing(spark, tmp_dir):
    src = os.path.join(tmp_dir, "in")
    root = os.path.join(tmp_dir, "out")
    _write_json(src, "a.json", FILE_1)
    clickstream.update_current(spark, src, root)
    clickstream.update_current(spark, src, root)
    rebuilt = clickstream.full_refresh(spark, src, root)
    assert rebuilt.count() == 3
    current = clickstream.current_tables(spark, root)
    assert tables.read_snapshot(spark, current.table("clickstream_raw")).count() == 3
    clickstream.update_current(spark, src, root)
    assert tables.read_snapshot(spark, current.table("clickstream_prepared")).count() == 3


def test_materialized_view_survives_a_failed_refresh(spark, tmp_dir):
    path = os.path.join(tmp_dir, "view")
    tables.materialize(spark.range(3), path)
    broken = spark.range(5).select(F.when(F.col("id") < 4, F.col("id")).otherwise(F.raise_error(F.lit("boom"))).alias("id"))
    with pytest.raises(Exception):
        tables.materialize(broken, path)
    assert tables.read_snapshot(spark, path).count() == 3


# A change feed made up for these tests, delivered as four CSV files.
FEED_HEADER = "userId,name,city,operation,sequenceNum\n"
FEED_FILES = [
    FEED_HEADER + '7,"Bo ""Bear""",Oslo,INSERT,20\n8,Kim,"Rome, IT",INSERT,21\n9,Uma,Nice,INSERT,22\n',
    FEED_HEADER + "8,Kim,Bari,UPDATE,25\n",
    FEED_HEADER + "9,,,DELETE,27\n7,\"Bo \"\"Bear\"\"\",Bonn,UPDATE,26\n",
    FEED_HEADER + "9,Uma,Metz,UPDATE,24\n10,Li,Graz,INSERT,23\n",
]
FEED_CURRENT = [(7, 'Bo "Bear"', "Bonn"), (8, "Kim", "Bari"), (10, "Li", "Graz")]
FEED_VERSIONS = 7


def test_batches_are_written_once_and_partial_folders_left_alone(spark, tmp_dir):
    path = os.path.join(tmp_dir, "t")
    tables.write_batch(spark.range(3), path, 0)
    tables.write_batch(spark.range(7), path, 0)  # a replay of a committed batch writes nothing
    os.makedirs(os.path.join(path, "batch=1"))  # a folder half-written by a crashed attempt
    with open(os.path.join(path, "batch=1", "part-0.parquet"), "wb") as fh:
        fh.write(b"not parquet")
    tables.write_batch(spark.range(2), path, 1)
    assert tables.batch_ids(spark, path) == [0, 1]
    assert tables.read_snapshot(spark, path).count() == 5
    assert os.path.exists(os.path.join(path, "batch=1", "part-0.parquet"))


def test_folders_share_listing_tasks(spark, tmp_dir):
    for i in range(100):
        _write_json(os.path.join(tmp_dir, f"day={i}"), "a.json", FILE_1[:1])
    spark.sparkContext.setJobGroup("listing", "listing")
    try:
        assert len(files.infer_schema(spark, tmp_dir, files.JSON)) == 3
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    tracker = spark.sparkContext.statusTracker()
    stages = [s for j in tracker.getJobIdsForGroup("listing") for s in tracker.getJobInfo(j).stageIds]
    assert stages and max(tracker.getStageInfo(s).numTasks for s in stages) <= 64


def test_streamed_quality_report_equals_the_batch_report(spark, sf001, tmp_dir):
    import compare
    from sluice.plans import eventlog

    log = spark.read.parquet(f"{sf001}/event_log.parquet")
    split = os.path.join(tmp_dir, "log")
    log.withColumn("part", F.pmod(F.xxhash64("id"), F.lit(8))).repartition("part").write.partitionBy("part").parquet(split)
    stream = spark.readStream.schema(log.schema).option("recursiveFileLookup", "true").option("maxFilesPerTrigger", "1").parquet(split)
    report = os.path.join(tmp_dir, "report")
    eventlog.data_quality_stream(stream, report, os.path.join(tmp_dir, "ck"), compact_every=2)
    want = compare.spark_rows(eventlog.quality_by_update(log))
    assert compare.spark_rows(eventlog.read_quality_report(spark, report)) == want
    eventlog.data_quality_stream(
        spark.readStream.schema(log.schema).option("recursiveFileLookup", "true").parquet(split), report, os.path.join(tmp_dir, "ck"), compact_every=2
    )
    assert compare.spark_rows(eventlog.read_quality_report(spark, report)) == want


def test_a_table_stored_as_a_folder_streams_like_a_single_file(spark, sf001, tmp_dir):
    src = spark.read.parquet(f"{sf001}/page_events.parquet")
    src.repartition(3).write.parquet(os.path.join(tmp_dir, "page_events.parquet"))
    folder_stream = files.table_as_stream(spark, tmp_dir, "page_events")
    file_stream = files.table_as_stream(spark, sf001, "page_events")
    counts = []
    for i, stream in enumerate((folder_stream, file_stream)):
        out = os.path.join(tmp_dir, f"out{i}")
        tables.append_stream(stream, out, os.path.join(tmp_dir, f"ck{i}"))
        counts.append(tables.read_snapshot(spark, out).count())
    assert counts == [src.count(), src.count()]


def test_a_replaced_table_stops_the_stream(spark, tmp_dir):
    table, progress = os.path.join(tmp_dir, "t.parquet"), os.path.join(tmp_dir, "progress")

    def run(folder: str, checkpoint: str) -> int:
        tables.append_stream(files.table_as_stream(spark, folder, "t", checkpoint), f"{checkpoint}-out", checkpoint)
        return tables.read_snapshot(spark, f"{checkpoint}-out").count()

    spark.range(3).write.parquet(table)
    assert run(tmp_dir, progress) == 3
    spark.range(2).write.mode("append").parquet(table)
    assert run(tmp_dir, progress) == run(tmp_dir, progress) == 5
    spark.range(9).write.mode("overwrite").parquet(table)
    with pytest.raises(files.SourceReplaced, match="full refresh"):
        run(tmp_dir, progress)
    # The same for a table that is one file.
    one, single = os.path.join(tmp_dir, "one file"), os.path.join(tmp_dir, "single")
    os.makedirs(one)
    for n in (4, 2):
        spark.range(n).toPandas().to_parquet(os.path.join(one, "t.parquet"))
        if n == 4:
            assert run(one, single) == run(one, single) == 4
    with pytest.raises(files.SourceReplaced, match="full refresh"):
        run(one, single)


@pytest.mark.parametrize("every", [1, 8])
def test_compactions_become_rarer(every):
    due = [n for n in range(1, 70 * every) if tables.summary_due(n, every)]
    assert due == [every * 2**k for k in range(7)]


def test_incremental_summaries_equal_a_full_recompute(spark, tmp_dir):
    from sluice.plans import baby_names

    src = os.path.join(tmp_dir, "clicks")
    layout = Layout(os.path.join(tmp_dir, "out"))
    # Made-up clickstream files delivered over three updates.
    deliveries = [FILE_1, FILE_2, [{"curr_title": "Cedar_Engine", "prev_title": f"p{i}", "n": str(i)} for i in range(1, 15)]]
    for i, lines in enumerate(deliveries):
        _write_json(src, f"{i}.json", lines)
        summary = clickstream.update(spark, src, layout, k=5)
    prepared = tables.read_snapshot(spark, layout.table("clickstream_prepared"))
    assert [tuple(r) for r in summary.collect()] == [tuple(r) for r in clickstream.top_referrers(prepared, k=5).collect()]
    # A different k is a different summary: it is rebuilt from the whole table.
    wider = clickstream.publish_top_referrers(spark, layout, k=20)
    assert wider.count() == 17

    names = os.path.join(tmp_dir, "names")
    os.makedirs(names)
    # Made-up baby-name rows, two deliveries.
    rows = ["year,first_name,county,sex,count\n2021,ADA,Kings,F,10\n2021,BO,Kings,M,12\n2020,BO,Kings,M,50\n",
            "year,first_name,county,sex,count\n2021,ADA,Queens,F,7\n2021,,Kings,M,5\n2021,Ada,Kings,F,1\n"]
    nlayout = Layout(os.path.join(tmp_dir, "names_out"))
    for i, text in enumerate(rows):
        with open(os.path.join(names, f"{i}.csv"), "w") as fh:
            fh.write(text)
        top = baby_names.update(spark, names, nlayout, year_bound=F.lit(2024))
    assert sorted(map(tuple, top.collect()), key=repr) == sorted([("ADA", 17), ("BO", 12), (None, 5), ("Ada", 1)], key=repr)


def test_a_second_stream_cannot_write_into_a_claimed_table(spark, tmp_dir):
    src = os.path.join(tmp_dir, "in")
    layout = Layout(os.path.join(tmp_dir, "out"))
    _write_json(src, "a.json", FILE_1)
    clickstream.update(spark, src, layout)
    clickstream.update(spark, src, layout)  # the same stream resuming is fine
    raw = tables.read_stream(spark, layout.table("clickstream_raw"))
    with pytest.raises(tables.OwnedByAnotherStream):
        from sluice.streaming.checked import run_checked_stream

        run_checked_stream(
            clickstream.prepare(raw),
            clickstream.RULES,
            table=layout.table("clickstream_prepared"),
            checkpoint=os.path.join(tmp_dir, "another_checkpoint"),
            dataset=clickstream.DATASET,
            metrics_table=layout.metrics(clickstream.DATASET),
        )


def test_an_append_table_refuses_a_second_checkpoint(spark, tmp_dir):
    src = os.path.join(tmp_dir, "in")
    layout = Layout(os.path.join(tmp_dir, "out"))
    _write_json(src, "a.json", FILE_1)
    path = clickstream.ingest_raw(spark, src, layout)
    clickstream.ingest_raw(spark, src, layout)
    stream = files.read_files(spark, src, files.JSON, schema_file=layout.file(clickstream.SCHEMA_FILE))
    with pytest.raises(tables.OwnedByAnotherStream):
        tables.append_stream(stream, path, os.path.join(tmp_dir, "another_checkpoint"))
    assert tables.read_snapshot(spark, path).count() == 3


def test_a_summary_stopped_before_its_commit_is_not_counted_twice(spark, tmp_dir, monkeypatch):
    source, summary = os.path.join(tmp_dir, "source"), os.path.join(tmp_dir, "sums")

    def refresh():
        prev, new, ids = tables.incremental_source(spark, source, summary, {})
        rows = new if prev is None else prev.unionByName(new)
        tables.write_compacted(rows.agg(F.sum("id").alias("id")), summary, ids)

    tables.write_batch(spark.range(1, 5), source, 0)
    refresh()
    tables.write_batch(spark.range(5, 6), source, 1)
    with monkeypatch.context() as m:
        m.setattr(tables, "write_meta", lambda *a, **k: (_ for _ in ()).throw(OSError("stopped")))
        with pytest.raises(OSError):
            refresh()
    assert tables.read_snapshot(spark, summary).first()[0] == 10
    refresh()
    assert tables.read_snapshot(spark, summary).first()[0] == 15
