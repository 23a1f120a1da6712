"""Counts of current rows per value, kept from what a change feed really changes.

A key's row before and after each delivered file says which count falls and which
rises. Only keys with changes are looked at, and after a truncate also those that
it removes. The counts before and after each file are published as change rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators import cdc, ordered
from ..sources import tables
from . import cdc as stream_cdc
from .checked import run_foreach_batch

STATE, CHANGES, COUNTS = "state", "changes", "counts"


def moves(state: DataFrame | None, changes: DataFrame, spec: cdc.ChangeFeed, value: str, file_col: str) -> DataFrame:
    """Per file and value, by how much the number of current keys with that value changes.

    ``state`` is the SCD1 state before the first of the files, which apply in the
    order of their names. A key has at most one row here for each file, so its rows
    fit a window.
    """
    key, seq, winner = list(spec.keys), cdc.SEQ, "__winner"
    rank = F.struct(seq, cdc.DEL, *spec.payload(changes.columns))  # on equal sequence a delete wins, then the greatest payload
    new = cdc.classify(changes, spec).select(*key, F.col(file_col).alias("__file"), cdc.TRUNC, seq, rank.alias(winner))
    if state is not None:
        touched = new.filter(~F.col(cdc.TRUNC)).select(*key).distinct()
        voided = new.filter(cdc.TRUNC).select(F.max(seq)).scalar()
        old = state.select(*key, F.lit("").alias("__file"), cdc.TRUNC, seq, rank.alias(winner))
        marked = old.join(touched.withColumn("__touched", F.lit(True)), key, "left")
        new = new.union(marked.filter(F.col(cdc.TRUNC) | F.col("__touched") | F.coalesce(F.col(seq) <= voided, F.lit(False))).drop("__touched"))
    # The greatest truncate so far rises in few files. A row is void from the first file on in which it reaches the row's sequence.
    so_far = Window.orderBy("__file").rowsBetween(Window.unboundedPreceding, 0)
    truncates = new.filter(cdc.TRUNC).groupBy("__file").agg(F.max(seq).alias("__t")).withColumn("__t", F.max("__t").over(so_far))
    steps = truncates.groupBy("__t").agg(F.min("__file").alias("__void")).select(F.lit(0).alias("__one"), (-F.col("__t")).alias("valid_from"), F.lit(None).cast("bigint").alias("valid_to"), "__void")
    rows = new.filter(~F.col(cdc.TRUNC)).groupBy(*key, "__file").agg(F.max(winner).alias(winner))
    in_order = Window.partitionBy(*key).orderBy("__file")
    rows = rows.withColumn(winner, F.max(winner).over(in_order.rowsBetween(Window.unboundedPreceding, 0))).withColumn("__until", F.lead("__file").over(in_order))
    if not truncates.isEmpty():
        rows = rows.withColumns({"__one": F.lit(0), "__at": -F.col(f"{winner}.{seq}")})
        rows = ordered.as_of_join(rows, steps, ["__one"], "__at", ["__void"]).drop("__one", "__at", "known")
    else:
        rows = rows.withColumn("__void", F.lit(None).cast("string"))
    # Where a row holds: from its file up to the next one of its key, or up to the truncate.
    end = F.least("__until", "__void")
    held = rows.filter(~F.col(f"{winner}.{cdc.DEL}") & F.coalesce(F.col("__file") < F.col("__void"), F.lit(True)))
    ends = F.array(F.struct(F.col("__file").alias("file"), F.lit(1).alias("by")), F.struct(end.alias("file"), F.lit(-1).alias("by")))
    steps_of = held.select(F.col(f"{winner}.{value}").alias(value), F.inline(ends)).filter("file <> ''")
    return steps_of.groupBy(F.col("file").alias(file_col), value).agg(F.sum("by").alias("by")).filter("by <> 0")


def _with_totals(moved: DataFrame, counts: DataFrame | None, value: str, file_col: str, name: str) -> DataFrame:
    """``moves`` as the counts before and after each file. A value has one row for each file at most."""
    so_far = Window.partitionBy(value).orderBy(file_col).rowsBetween(Window.unboundedPreceding, 0)
    rows = moved.withColumn("__sum", F.sum("by").over(so_far))
    if counts is not None:
        start = counts.select(F.col(value).alias("__value"), F.col(name).alias("__start"))
        rows = rows.join(start, F.col(value).eqNullSafe(F.col("__value")), "left").withColumn("__sum", F.col("__sum") + F.coalesce("__start", F.lit(0)))
    return rows.select(file_col, value, (F.col("__sum") - F.col("by")).alias(f"{name}_before"), F.col("__sum").alias(f"{name}_after"))


def maintain(stream: DataFrame, spec: cdc.ChangeFeed, value: str, path: str, checkpoint: str, *, file_col: str = "source_file", name: str = "rows") -> None:
    """Take in the change files that are available; see ``read_counts`` and ``read_changes``.

    Files come in the order of their names, over any number of runs. Each step of a
    batch is written once and only after what it is computed from, so a run that was
    stopped goes on where it was.
    """
    spark = stream.sparkSession
    state, published, counts = f"{path}/{STATE}", f"{path}/{CHANGES}", f"{path}/{COUNTS}"
    tables.declare_batches(spark, stream_cdc.changes_path(state), stream.schema)

    def handle(batch: DataFrame, batch_id: int) -> None:
        meta = tables.read_meta(spark, counts) or {}
        old = tables.read_snapshot(spark, counts) if meta else None
        if batch_id > meta.get("through", -1):
            first, last = batch.agg(F.min(file_col), F.max(file_col)).first()
            if meta and first is not None and first <= meta["last_file"]:
                raise ValueError(f"change file {first} comes after {meta['last_file']}")
            if not tables.has_batch(spark, published, batch_id):
                before = stream_cdc.read_state(spark, state, spec, 1) if meta else None
                moved = moves(before, batch, spec, value, file_col)
                tables.write_batch(_with_totals(moved, old, value, file_col, name), published, batch_id)
            latest = tables.read_batches(spark, published, [batch_id]).groupBy(value).agg(F.max_by(f"{name}_after", file_col).alias(name))
            if old is not None:
                changed = latest.select(F.col(value).alias("__value"))
                latest = latest.union(old.join(changed, F.col(value).eqNullSafe(F.col("__value")), "left_anti"))
            tables.materialize(latest.filter(F.col(name) > 0), counts, through=batch_id, last_file=last or meta.get("last_file", ""))
        stream_cdc.append_changes(batch, spec, state, batch_id)

    run_foreach_batch(stream, checkpoint, handle, owns=[stream_cdc.changes_path(state)])


def read_counts(spark: SparkSession, path: str) -> DataFrame:
    """Current number of keys for each value that any has."""
    return tables.read_snapshot(spark, f"{path}/{COUNTS}")


def read_changes(spark: SparkSession, path: str) -> DataFrame:
    """The counts that each file changed, before and after it."""
    return tables.read_snapshot(spark, f"{path}/{CHANGES}")
