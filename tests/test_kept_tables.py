"""Tables kept between runs: copies compared, redelivered rows withdrawn, quarantined rows released, counts moved."""

from __future__ import annotations

import os
import random
from collections import Counter

import pytest
from sluice.operators.quality import Rule
from sluice.plans import common
from sluice.sources import tables
from sluice.streaming import counts, redelivery, snapshots


class Stopped(Exception):
    pass


@pytest.fixture()
def stop_at_publishing(monkeypatch):
    """Lets a run stop right before it publishes, once."""

    def arm():
        def stopped(*args, **kwargs):
            monkeypatch.undo()
            raise Stopped

        monkeypatch.setattr(tables, "materialize", stopped)

    return arm


def test_history_from_full_copies(spark, tmp_dir, stop_at_publishing):
    copies = {10: {1: "a", 2: "b", 3: None}, 20: {1: "a", 2: "c", 3: None}, 30: {1: "a", 2: "b"}, 40: {1: "z", 2: "b", 3: None}}
    frame = lambda at: spark.createDataFrame(list(copies[at].items()), "k int, v string")
    for at in copies:
        if at == 30:
            stop_at_publishing()
            with pytest.raises(Stopped):
                snapshots.apply_snapshot(spark, frame(at), ["k"], at, tmp_dir)
            assert (2, "c", 20, None) in set(map(tuple, snapshots.history(spark, tmp_dir).collect()))
        for _ in range(2):
            snapshots.apply_snapshot(spark, frame(at), ["k"], at, tmp_dir)
    want = [(1, "a", 10, 40), (1, "z", 40, None), (2, "b", 10, 20), (2, "b", 30, None), (2, "c", 20, 30), (3, None, 10, 30), (3, None, 40, None)]
    assert sorted(map(tuple, snapshots.history(spark, tmp_dir).collect()), key=repr) == sorted(want, key=repr)
    with pytest.raises(ValueError, match="comes after"):
        snapshots.apply_snapshot(spark, frame(10), ["k"], 15, tmp_dir)


LINES = "a string, n string, source_file string"


def deliver(spark, folder: str, rows, schema: str) -> None:
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(folder)


def test_retries_count_once_whichever_file_comes_first(spark, tmp_dir, stop_at_publishing):
    files = {
        "f1": [("x", "1"), ("x", "1"), (None, "2")], "f1.retry": [("x", "1"), (None, "2"), ("late", "3")],
        "f2.retry": [("y", "1"), ("y", "2"), ("y", "2")], "f2": [("y", "2"), ("Y", "1")], "f3.retry": [("x", "1")], "f4": [("x", "1")],
    }
    row = lambda name: [(*r, name) for r in files[name]]
    source, table, progress = (os.path.join(tmp_dir, n) for n in ("in", "table", "progress"))
    for n, names in enumerate([["f1", "f2.retry", "f3.retry"], ["f1.retry", "f2"], ["f4"]]):
        deliver(spark, source, [r for name in names for r in row(name)], LINES)
        stream = spark.readStream.schema(LINES).parquet(source)
        if n == 1:
            before = Counter(map(tuple, redelivery.read(spark, table).collect()))
            assert before == Counter(row("f1") + row("f2.retry") + row("f3.retry"))
            stop_at_publishing()
            with pytest.raises(Stopped):
                redelivery.ingest(stream, table, progress)
            assert Counter(map(tuple, redelivery.read(spark, table).collect())) == before
        for _ in range(2):
            redelivery.ingest(stream, table, progress)
    want = row("f1") + [("late", "3", "f1.retry"), ("y", "1", "f2.retry")] + row("f2") + row("f3.retry") + row("f4")
    assert Counter(map(tuple, redelivery.read(spark, table).collect())) == Counter(want)


def test_released_rows_move_once_and_at_once(spark, tmp_dir, stop_at_publishing):
    layout = common.Layout(tmp_dir)
    rows = [(1, 1), (1, 1), (None, 1), (None, 1), (1, None), (None, None)]
    small, known = Rule("a_known", "a IS NOT NULL"), Rule("b_known", "b IS NOT NULL")
    common.publish_quarantine(layout, "t", spark.createDataFrame(rows, "a int, b int"), [small, known], "t")
    sides = lambda: (Counter(map(tuple, common.valid_rows(spark, layout, "t").collect())), Counter((r["a"], r["b"], *r["failed_rules"]) for r in common.quarantined_rows(spark, layout, "t").collect()))
    start = sides()
    assert start[0] == {(1, 1, False): 2}
    stop_at_publishing()
    with pytest.raises(Stopped):
        common.release_quarantined(spark, layout, "t", [known])
    assert sides() == start
    for _ in range(2):
        common.release_quarantined(spark, layout, "t", [known])
        assert sides() == ({(1, 1, False): 2, (None, 1, True): 2}, {(1, None, "b_known"): 1, (None, None, "b_known"): 1})
    common.release_quarantined(spark, layout, "t", [])
    assert sides()[0] == {(1, 1, False): 2, (None, 1, True): 2, (1, None, True): 1, (None, None, True): 1} and not sides()[1]
    # A new split starts anew.
    common.publish_quarantine(layout, "t", spark.createDataFrame(rows, "a int, b int"), [small, known], "t")
    assert sides() == start
CHANGES = "k int, city string, op string, seq long, source_file string"
