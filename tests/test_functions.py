"""Column-name and value helpers."""

from __future__ import annotations

import pytest

from sluice.functions import casts, json as js, names


def test_snake_case_names():
    assert names.snake_case("First Name") == "first_name"
    assert names.snake_case("  Count (total)  ") == "count_total"
    assert names.snake_case("already_snake") == "already_snake"
    assert names.snake_case("Größe-Ä") == "größe_ä"


def test_snake_case_columns_rejects_collisions(spark):
    df = spark.createDataFrame([(1, 2)], "`First Name` int, `first-name` int")
    with pytest.raises(ValueError, match="first_name"):
        names.snake_case_columns(df)
    ok = names.snake_case_columns(spark.createDataFrame([(1, "a")], "`Year` int, `First Name` string"))
    assert ok.columns == ["year", "first_name"]


def test_casts_give_null_on_bad_text(spark):
    df = spark.createDataFrame([("12",), ("x",), ("99999999999",), (None,), (" 7 ",)], "v string")
    got = [tuple(r) for r in df.select(casts.to_int("v"), casts.to_bigint("v"), casts.to_double("v")).collect()]
    assert got == [(12, 12, 12.0), (None, None, None), (None, 99999999999, 99999999999.0), (None, None, None), (7, 7, 7.0)]


def test_json_paths_read_null_on_missing_or_broken_documents(spark):
    df = spark.createDataFrame([('{"a": {"b": 2, "c": [1, 2]}}',), ('{"a": {"b": 2',), (None,)], "d string")
    got = [tuple(r) for r in df.select(js.json_text("d", "a.b"), js.json_double("d", "a.b"), js.json_text("d", "a.c"), js.json_text("d", "a.z")).collect()]
    assert got == [("2", 2.0, "[1,2]", None), (None, None, None, None), (None, None, None, None)]


def test_command_line_lists_and_runs_jobs(spark, sf001, tmp_dir, capsys):
    from sluice.__main__ import JOBS, main

    assert main(["--list"]) == 0
    assert "log_data_quality" in capsys.readouterr().out
    out = f"{tmp_dir}/result"
    assert main(["report_unique_pk", sf001, "--out", out]) == 0
    assert spark.read.parquet(out).count() == 1
    assert all(callable(f) for f in JOBS.values())
