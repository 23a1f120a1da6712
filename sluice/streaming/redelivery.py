"""Rows of files that are sometimes delivered again, each delivered row counted once.

A retry file is named like the file whose rows it repeats, with a suffix. A row of
it counts only if that file lacks an equal row. Either file may come first, even in
an earlier run. So the rows as delivered are appended to one table, and the rows of
retry files that count so far are kept apart, as a small table that each run writes
anew: a row published in one run is withdrawn when the file it repeats arrives.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources import tables
from .checked import run_foreach_batch

SUFFIX = ".retry"


def _paths(path: str) -> tuple[str, str]:
    return f"{path}/delivered", f"{path}/retries"


def _unmatched(retries: DataFrame, delivered: DataFrame, file_col: str) -> DataFrame:
    """Rows of retry files without an equal row in the file that they repeat."""
    first = F.left(F.col(f"r.{file_col}"), F.length(f"r.{file_col}") - len(SUFFIX))
    match = first == F.col(f"d.{file_col}")
    for c in retries.columns:
        if c != file_col:
            match = match & F.col(f"r.{c}").eqNullSafe(F.col(f"d.{c}"))
    return retries.alias("r").join(delivered.alias("d"), match, "left_anti")


def ingest(stream: DataFrame, path: str, checkpoint: str, file_col: str = "source_file") -> None:
    """Take in all rows that are available, without those that a retry file repeats."""
    spark = stream.sparkSession
    delivered, kept = _paths(path)
    tables.declare_batches(spark, delivered, stream.schema)
    is_retry = F.col(file_col).endswith(SUFFIX)

    def handle(batch: DataFrame, batch_id: int) -> None:
        through = (tables.read_meta(spark, kept) or {}).get("through", -1)
        if batch_id <= through:
            return
        tables.write_batch(batch, delivered, batch_id)
        new = tables.read_batches(spark, delivered, [batch_id])
        retries = _unmatched(new.filter(is_retry), tables.read_snapshot(spark, delivered), file_col)
        if through >= 0:
            retries = retries.union(_unmatched(tables.read_snapshot(spark, kept), new, file_col))
        # The retries name the last batch they were compared with, which publishes both at once.
        tables.materialize(retries, kept, through=batch_id)

    run_foreach_batch(stream, checkpoint, handle, owns=[delivered])


def read(spark: SparkSession, path: str, file_col: str = "source_file") -> DataFrame:
    """The rows that count."""
    delivered, kept = _paths(path)
    through = (tables.read_meta(spark, kept) or {}).get("through")
    if through is None:
        return spark.createDataFrame([], tables.table_schema(spark, delivered))
    rows = tables.read_batches(spark, delivered, [i for i in tables.batch_ids(spark, delivered) if i <= through])
    return rows.filter(~F.coalesce(F.col(file_col).endswith(SUFFIX), F.lit(False))).union(tables.read_snapshot(spark, kept))
