"""Stored tables: append-only streaming tables, checked streaming tables and materialized views.

Every table is a folder of Parquet files plus numbered metadata files under
``_meta`` (kind, schema, optional comment; the newest counts). Nothing is
ever overwritten or deleted in place. Three kinds exist:

* ``append``: written by Spark's file sink; its commit log makes each
  micro-batch visible exactly once, to snapshot and stream readers alike.
* ``batches``: written per micro-batch by a checked sink into ``batch=N``;
  a replayed batch that was committed is not written again, so replays never
  duplicate.
* ``versions``: a materialized view. A refresh writes a complete new version
  folder; readers take the newest one whose write finished (``_SUCCESS``),
  so a failed refresh leaves the previous result readable.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import few_listing_tasks
from . import storage
from .files import stream_options

APPEND = "append"
BATCHES = "batches"
VERSIONS = "versions"


def _meta_files(spark: SparkSession, path: str) -> list[str]:
    return [n for n in storage.list_names(spark, f"{path}/_meta") if n.startswith("m") and n.endswith(".json")]


def write_meta(spark: SparkSession, path: str, kind: str, schema: T.StructType, comment: str | None = None, **extra) -> None:
    """Record kind, schema and comment; a change is a new numbered file, the newest one counts."""
    old = read_meta(spark, path) or {}
    meta = {"kind": kind, "schema": json.loads(schema.json()), "comment": comment if comment is not None else old.get("comment")}
    meta.update(extra)
    if meta == old:
        return
    names = _meta_files(spark, path)
    nxt = int(names[-1][1:-5]) + 1 if names else 1
    storage.write_text(spark, f"{path}/_meta/m{nxt:08d}.json", json.dumps(meta, sort_keys=True))


def change_schema(spark: SparkSession, path: str, schema: T.StructType) -> None:
    """Give a stored table another schema; rows stored before have null in columns they lack."""
    meta = read_meta(spark, path)
    write_meta(spark, path, meta["kind"], schema, **{k: v for k, v in meta.items() if k not in ("kind", "schema", "comment")})


def read_meta(spark: SparkSession, path: str) -> dict | None:
    names = _meta_files(spark, path)
    text = storage.read_text(spark, f"{path}/_meta/{names[-1]}" if names else f"{path}/_table.json")
    return json.loads(text) if text else None


def table_schema(spark: SparkSession, path: str) -> T.StructType:
    meta = read_meta(spark, path)
    if meta is None:
        raise FileNotFoundError(f"no table at {path}")
    return T.StructType.fromJson(meta["schema"])


def table_comment(spark: SparkSession, path: str) -> str | None:
    meta = read_meta(spark, path)
    return meta.get("comment") if meta else None


def _batch_folders(spark: SparkSession, path: str) -> dict[int, str]:
    """Committed folder of each micro-batch: ``batch=N``, or ``batch=N.rK`` when a retry found a partial one."""
    chosen: dict[int, str] = {}
    for name in storage.find(spark, path, "batch=*/_SUCCESS"):
        folder = name.split("/", 1)[0]
        chosen.setdefault(int(folder[len("batch="):].split(".", 1)[0]), folder)
    return chosen


def batch_ids(spark: SparkSession, path: str) -> list[int]:
    """Committed micro-batch ids of a ``batches`` table, ascending."""
    return sorted(_batch_folders(spark, path))


def _versions(spark: SparkSession, path: str, *, finished: bool) -> list[str]:
    names = [n for n in storage.list_names(spark, path, dirs_only=True) if n.startswith("v") and n[1:].isdigit()]
    if finished:
        names = [n for n in names if storage.exists(spark, f"{path}/{n}/_SUCCESS")]
    return sorted(names)


def _read_folders(spark: SparkSession, schema: T.StructType, folders: list[str]) -> DataFrame:
    if not folders:
        return spark.createDataFrame([], schema)
    with few_listing_tasks(spark):
        return spark.read.schema(schema).parquet(*folders)


def read_snapshot(spark: SparkSession, path: str) -> DataFrame:
    """All committed rows of a stored table, as a batch DataFrame."""
    meta = read_meta(spark, path)
    if meta is None:
        raise FileNotFoundError(f"no table at {path}")
    schema = T.StructType.fromJson(meta["schema"])
    kind = meta["kind"]
    if kind == APPEND:
        if not storage.exists(spark, f"{path}/_spark_metadata"):
            return spark.createDataFrame([], schema)
        return spark.read.schema(schema).parquet(path)
    if kind == BATCHES:
        folders = _batch_folders(spark, path)
        return _read_folders(spark, schema, [f"{path}/{folders[i]}" for i in sorted(folders)])
    if kind == VERSIONS:
        version = current_version(spark, path)
        if version is None:
            return spark.createDataFrame([], schema)
        return spark.read.schema(schema).parquet(f"{path}/{version}")
    raise ValueError(f"unknown table kind {kind!r} at {path}")


def read_stream(spark: SparkSession, path: str, *, max_files_per_trigger: int | None = None) -> DataFrame:
    """New rows of an append table as a stream, through the writer's commit log."""
    meta = read_meta(spark, path)
    if meta is None or meta["kind"] != APPEND:
        raise ValueError(f"{path} is not an append table")
    reader = spark.readStream.schema(T.StructType.fromJson(meta["schema"]))
    reader = reader.options(**stream_options(max_files_per_trigger))
    return reader.parquet(path)


def append_stream(df: DataFrame, path: str, checkpoint: str, *, comment: str | None = None) -> None:
    """Append a streaming DataFrame to an append table and wait until all available input is in.

    Runs with ``availableNow``: everything present is processed, possibly in
    several micro-batches, then the query stops. A rerun resumes from the
    checkpoint, so it reads only what arrived since.
    """
    spark = df.sparkSession
    owner = (read_meta(spark, path) or {}).get("stream")
    if owner is not None and owner != stream_id(spark, checkpoint):
        # The file sink would take a new checkpoint's batch ids for batches it already has.
        raise OwnedByAnotherStream(f"{path} is fed by stream {owner}; write to a new table or rebuild it")
    write_meta(spark, path, APPEND, df.schema, comment, **({"stream": owner} if owner else {}))
    writer = df.writeStream.format("parquet").option("checkpointLocation", checkpoint).trigger(availableNow=True)
    with few_listing_tasks(spark):
        query = writer.start(path)
        query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    if owner is None and stream_id(spark, checkpoint):
        claim(spark, path, stream_id(spark, checkpoint))


def _batch_folder(spark: SparkSession, path: str, batch_id: int) -> tuple[str, bool]:
    """The committed folder of a micro-batch and True, or else the name that its next attempt takes and False."""
    name, retry = f"batch={batch_id}", 0
    while storage.exists(spark, f"{path}/{name}"):
        if storage.exists(spark, f"{path}/{name}/_SUCCESS"):
            return name, True
        retry += 1
        name = f"batch={batch_id}.r{retry}"
    return name, False


def has_batch(spark: SparkSession, path: str, batch_id: int) -> bool:
    return _batch_folder(spark, path, batch_id)[1]


def write_batch(df: DataFrame, path: str, batch_id: int, *, comment: str | None = None) -> None:
    """Write one micro-batch of a ``batches`` table, once, without looking at the other batches.

    A stream replays a failed batch with the same input, so a batch already
    committed is not written again. A folder left half-written by a crash is
    left alone and the retry writes beside it; readers take one committed
    folder per batch id.
    """
    spark = df.sparkSession
    if read_meta(spark, path) is None:
        write_meta(spark, path, BATCHES, df.schema, comment)
    folder, committed = _batch_folder(spark, path, batch_id)
    if not committed:
        df.write.mode("errorifexists").parquet(f"{path}/{folder}")


def write_batches(df: DataFrame, path: str, key: str, ids: dict[str, int]) -> Iterator[str]:
    """Write the rows of each value of ``key`` as a batch of its own, all in one job, then commit the batches one by one.

    ``ids`` gives each value its batch id, in the order of the commits. After each commit
    its value is yielded, so the caller can act on the table as it is then. Batches committed before
    are not written again; a job that stops leaves those committed so far.
    """
    spark = df.sparkSession
    declare_batches(spark, path, df.schema)
    folders, begun = _batch_folders(spark, path), set(storage.list_names(spark, path, dirs_only=True))
    attempt = lambda batch: next(n for n in (f"{batch}.r{k}" if k else str(batch) for k in count()) if f"batch={n}" not in begun)
    new = {value: attempt(batch) for value, batch in ids.items() if batch not in folders}
    if new:
        names = spark.createDataFrame(list(new.items()), "`__value` string, batch string")
        rows = df.join(F.broadcast(names), df[key] == F.col("__value")).drop("__value")
        rows.hint("rebalance", "batch").write.mode("append").partitionBy("batch").parquet(path)
    for value in ids:
        if value in new:
            storage.mark(spark, f"{path}/batch={new[value]}/_SUCCESS")
        yield value


def declare_batches(spark: SparkSession, path: str, schema: T.StructType, comment: str | None = None) -> None:
    if read_meta(spark, path) is None:
        write_meta(spark, path, BATCHES, schema, comment)


def materialize(df: DataFrame, path: str, *, comment: str | None = None, partition_by: str | None = None, **extra) -> DataFrame:
    """Store ``df`` as the new complete version of a materialized view and return the stored rows.

    ``partition_by`` names the last column; its values get folders of their own.
    The version counts once the table's metadata names it, together with
    ``extra``: a job that stops before that leaves the previous version valid.
    """
    spark = df.sparkSession
    existing = _versions(spark, path, finished=False)
    nxt = int(existing[-1][1:]) + 1 if existing else 1
    while storage.exists(spark, f"{path}/v{nxt:08d}"):
        nxt += 1
    target = f"{path}/v{nxt:08d}"
    try:
        df.write.mode("errorifexists").parquet(target, partitionBy=partition_by)
    except Exception:
        # The folder did not exist a moment ago, so whatever is there is this write's own leftover.
        storage.delete_own(spark, target)
        raise
    write_meta(spark, path, VERSIONS, df.schema, comment, version=f"v{nxt:08d}", **extra)
    return read_snapshot(spark, path)


def current_version(spark: SparkSession, path: str) -> str | None:
    """Folder name of the version of a materialized view that its metadata names, if any."""
    named = (read_meta(spark, path) or {}).get("version")
    if named:
        return named
    done = _versions(spark, path, finished=True)
    return done[-1] if done else None


def read_batches(spark: SparkSession, path: str, ids) -> DataFrame:
    """Rows of the given committed micro-batches of a ``batches`` table."""
    schema = table_schema(spark, path)
    folders = _batch_folders(spark, path) if ids else {}
    return _read_folders(spark, schema, [f"{path}/{folders[i]}" for i in ids])


# ---- a compacted table plus the batches appended since -----------------------------------------


def summary_due(batches: int, every: int) -> bool:
    """Whether to compact after so many batches: after ``every``, then each time their number has doubled.

    A batch thus costs the same however many came before, and all compactions
    together write about as much as the batches did.
    """
    times, rest = divmod(batches, every)
    return times > 0 and rest == 0 and times & (times - 1) == 0


def compacted(spark: SparkSession, path: str) -> tuple[DataFrame | None, set[int]]:
    """Newest finished version of a compacted table and the appended batch ids it holds."""
    if read_meta(spark, path) is None:
        return None, set()
    version = current_version(spark, path)
    if version is None:
        return None, set()
    return read_snapshot(spark, path), set((read_meta(spark, path) or {}).get("included", ()))


def pending_batches(spark: SparkSession, batches_path: str, included: set[int]) -> list[int]:
    """Committed batches of ``batches_path`` not yet folded into the compacted table."""
    if read_meta(spark, batches_path) is None:
        return []
    return [i for i in batch_ids(spark, batches_path) if i not in included]


def write_compacted(df: DataFrame, path: str, included, *, comment: str | None = None, **extra) -> DataFrame:
    """Store ``df`` as the new version of a compacted table holding the batches ``included``."""
    return materialize(df, path, comment=comment, included=sorted(included), **extra)


def incremental_source(spark: SparkSession, source: str, summary: str, params: dict) -> tuple[DataFrame | None, DataFrame, list[int]]:
    """What a summary kept up to date from an append-only ``batches`` table must read.

    Returns (previous summary or None, rows to fold in, batch ids the new
    summary will hold). With a previous summary built with the same
    ``params`` from batches the source still has, only the batches added
    since are read; otherwise the whole source is read and the previous
    summary is ignored.
    """
    ids = batch_ids(spark, source)
    prev, included = compacted(spark, summary)
    meta = read_meta(spark, summary) or {}
    if prev is not None and meta.get("params") == params and included <= set(ids):
        new = [i for i in ids if i not in included]
        rows = read_batches(spark, source, new) if new else spark.createDataFrame([], table_schema(spark, source))
        return prev, rows, ids
    return None, read_snapshot(spark, source), ids


class OwnedByAnotherStream(RuntimeError):
    """A table keyed by micro-batch id is fed by one stream only; another checkpoint would restart the ids."""


def stream_id(spark: SparkSession, checkpoint: str) -> str | None:
    """Id of the streaming query a checkpoint belongs to (stable across restarts)."""
    text = storage.read_text(spark, f"{checkpoint}/metadata")
    return json.loads(text).get("id") if text else None


def claim(spark: SparkSession, path: str, owner: str) -> None:
    """Record ``owner`` as the stream feeding ``path``; refuse a table fed by a different stream."""
    meta = read_meta(spark, path)
    if meta is None:
        raise FileNotFoundError(f"no table at {path}")
    current = meta.get("stream")
    if current is None:
        extra = {k: v for k, v in meta.items() if k not in ("kind", "schema", "comment")}
        extra["stream"] = owner
        write_meta(spark, path, meta["kind"], T.StructType.fromJson(meta["schema"]), meta.get("comment"), **extra)
    elif current != owner:
        raise OwnedByAnotherStream(f"{path} is fed by stream {current}, not {owner}: write to a new table or rebuild it")
