"""Incremental ingestion of JSON and CSV files from a folder.

No schema has to be declared: on the first run the files present are read
once to infer one, with every scalar as text (JSON ``primitivesAsString``,
CSV columns from the header row). The schema is stored and every later run
reuses it, so fields first seen later are not added. An empty folder has no
schema and fails unless one is supplied.

Files are picked up recursively; the stream's checkpoint remembers which
files were read, so a rerun reads only new files and a restart after a stop
neither loses nor repeats one.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from ..session import few_listing_tasks
from . import storage

JSON = "json"
CSV = "csv"
# Spark ignores files older than a week by default; a delivered file counts whatever its date.
ANY_AGE = {"maxFileAge": "36500d"}


class NoSchemaError(ValueError):
    """The folder holds no file to infer a schema from, and none was supplied."""


def _reader_options(fmt: str) -> dict[str, str]:
    opts = {"recursiveFileLookup": "true"}
    if fmt == JSON:
        opts["primitivesAsString"] = "true"
    elif fmt == CSV:
        opts.update({"header": "true", "inferSchema": "false", "multiLine": "false", "escape": '"'})
    else:
        raise ValueError(f"unsupported file format {fmt!r}")
    return opts


def infer_schema(spark: SparkSession, path: str, fmt: str) -> T.StructType:
    """Infer a schema from the files under ``path``; all scalars come out as strings.

    Every record is read, so a field present in only some files is found.
    """
    opts = _reader_options(fmt)
    try:
        with few_listing_tasks(spark):
            df = spark.read.options(**opts).format(fmt).load(path)
    except AnalysisException as exc:
        raise NoSchemaError(f"no {fmt} files to infer a schema from under {path}") from exc
    schema = df.schema
    if not schema.fields or [f.name for f in schema.fields] == ["_corrupt_record"]:
        raise NoSchemaError(f"no {fmt} records to infer a schema from under {path}")
    return schema


def stored_schema(
    spark: SparkSession, path: str, fmt: str, schema_file: str, schema: T.StructType | None = None
) -> T.StructType:
    """The schema kept in ``schema_file``; inferred and stored on first use."""
    text = storage.read_text(spark, schema_file)
    if text:
        return T.StructType.fromJson(json.loads(text))
    if schema is None:
        schema = infer_schema(spark, path, fmt)
    storage.write_text(spark, schema_file, schema.json())
    return schema


def schema_fields(schema: T.StructType) -> list[tuple[str, str]]:
    """(column_name, data_type) for each field of a schema, as SQL type names."""
    return [(f.name, f.dataType.simpleString()) for f in schema.fields]


def stream_options(max_files_per_trigger: int | None = None) -> dict[str, str]:
    """Options every file stream is read with."""
    return ANY_AGE | ({"maxFilesPerTrigger": str(max_files_per_trigger)} if max_files_per_trigger else {})


def read_files(
    spark: SparkSession,
    path: str,
    fmt: str,
    *,
    schema: T.StructType | None = None,
    schema_file: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """A stream of the records in the JSON or CSV files under ``path``.

    A run reads all new files as one micro-batch, so that what it publishes
    appears as a whole or not at all; ``max_files_per_trigger`` splits it. A CSV
    file whose header differs from the stored schema stops the stream.
    """
    if schema_file is not None:
        schema = stored_schema(spark, path, fmt, schema_file, schema)
    elif schema is None:
        schema = infer_schema(spark, path, fmt)
    reader = spark.readStream.options(**_reader_options(fmt), **stream_options(max_files_per_trigger)).schema(schema)
    if fmt == CSV:
        reader = reader.option("enforceSchema", "false")
    with few_listing_tasks(spark):
        return reader.format(fmt).load(path)


class SourceReplaced(RuntimeError):
    """A file that a stream has read is gone or was written again, so what was derived from it no longer holds."""


def _check_source(spark: SparkSession, folder: str, options: dict[str, str], checkpoint: str) -> None:
    """Compare the files that a stream has read, which its checkpoint names, with those that are there now."""
    log = f"{checkpoint}/sources/0"
    if not storage.exists(spark, log):
        return
    entry = F.from_json("value", "path string, timestamp long")
    read = spark.read.text(log).filter(F.col("value").startswith("{")).select(entry.alias("e"))
    read = read.select(F.replace("e.path", F.lit("file:///"), F.lit("file:/")).alias("path"), "e.timestamp")
    there = spark.read.format("binaryFile").options(**options).load(folder)
    there = there.select(F.col("_metadata.file_path").alias("path"), F.unix_millis("modificationTime").alias("timestamp"))
    changed = read.join(there, ["path", "timestamp"], "left_anti").first()
    if changed:
        raise SourceReplaced(
            f"{changed['path']} was removed or replaced after it was read; run a full refresh: start again with new tables and checkpoints"
        )


def table_as_stream(
    spark: SparkSession, folder: str, table: str, checkpoint: str | None = None, *, max_files_per_trigger: int | None = None
) -> DataFrame:
    """A stream over the Parquet table ``folder/table.parquet``, a folder of part files or a single file.

    Such a table may only grow. With the ``checkpoint`` of the query that reads it,
    a file replaced or removed since the last run stops the run.
    """
    path = f"{folder}/{table}.parquet"
    schema = spark.read.parquet(path).schema
    options = {"recursiveFileLookup": "true"}
    if not storage.is_dir(spark, path):
        # A single file cannot be a stream source itself: watch its folder for that one name.
        path, options = folder, {"pathGlobFilter": f"{table}.parquet"}
    if checkpoint is not None:
        _check_source(spark, path, options, checkpoint)
    return spark.readStream.schema(schema).options(**options, **stream_options(max_files_per_trigger)).parquet(path)


def stamp_ingestion_time(df: DataFrame, at=None, column: str = "ingestion_timestamp") -> DataFrame:
    """Add the ingestion time: the micro-batch's clock, or a fixed time for reproducible runs."""
    value = F.current_timestamp() if at is None else F.lit(at).cast("timestamp")
    return df.withColumn(column, value)
