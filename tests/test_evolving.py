"""Feeds whose fields change: widening on request, rescued fields and lines, rule counts over restarts."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from sluice.operators import quality as q
from sluice.plans import listings
from sluice.plans.common import Layout, publish_quarantine
from sluice.sources import tables


def _deliver(folder: str, name: str, *lines: str) -> None:
    os.makedirs(folder, exist_ok=True)
    with open(f"{folder}/{name}", "w", encoding="utf-8") as f:
        f.writelines(line + "\n" for line in lines)


def _rows(df) -> list[tuple]:
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_stream_counts_add_up_over_runs(spark, tmp_dir):
    rules = [q.Rule("positive", "n > 0", tag="validity"), q.Rule("a.b", "n < 3", tag="format")]
    layout = Layout(f"{tmp_dir}/out")

    def counts():
        stream = spark.readStream.schema("n int").parquet(f"{tmp_dir}/in")
        return _rows(listings.stream_rule_metrics(spark, stream, rules, layout))

    os.makedirs(f"{tmp_dir}/in")
    assert counts() == [("format", "a.b", 0, 0), ("validity", "positive", 0, 0)]
    for values, want in (((1, 0, None), [("format", "a.b", 2, 1), ("validity", "positive", 1, 2)]), ((5,), [("format", "a.b", 2, 2), ("validity", "positive", 2, 2)])):
        spark.createDataFrame([(v,) for v in values], "n int").write.mode("append").parquet(f"{tmp_dir}/in")
        assert counts() == want
        assert counts() == want


def test_quarantine_judges_its_input_once(spark, tmp_dir):
    seen = spark.sparkContext.accumulator(0)

    def note(batches):
        for batch in batches:
            seen.add(len(batch))
            yield batch

    rows = spark.createDataFrame([(1,), (0,), (None,)], "n int").mapInPandas(note, "n int")
    layout = Layout(f"{tmp_dir}/out")
    stored = publish_quarantine(layout, "numbers", rows, [q.Rule("positive", "n > 0")], "numbers")
    assert _rows(stored) == sorted([(1, [], False), (0, ["positive"], True), (None, ["positive"], True)], key=repr)
    assert _rows(tables.read_snapshot(spark, layout.metrics("numbers"))) == [("numbers", "positive", 1, 2)]
    assert seen.value == 3
    assert publish_quarantine(layout, "numbers", stored.select("n").filter(F.lit(False)), [q.Rule("positive", "n > 0")], "numbers").count() == 0
