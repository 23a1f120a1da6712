"""Version history of a table that is only delivered as full copies.

Two tables are kept: the open versions, which each copy replaces by a new version
of the table, and the closed ones, to which each copy adds those that it ends.
The open versions name the copy they stem from, and closed versions count up to
it, so both change in one step.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import work_root
from ..sources import tables

OPEN, CLOSED = "open", "closed"


def compare(open_versions: DataFrame, snapshot: DataFrame, keys: Sequence[str], at: int) -> DataFrame:
    """The versions that a full copy taken ``at`` leaves open (``valid_to`` null) or ends.

    A key whose other columns are unchanged keeps its version. A changed one gets a
    new version, and one missing from the copy has none.
    """
    payload = [c for c in snapshot.columns if c not in keys]
    old = open_versions.select(*keys, F.struct(*payload, "valid_from").alias("__old"))
    new = snapshot.select(*keys, F.struct(*payload).alias("__new"))
    same = F.col("__old").isNotNull() & F.col("__new").isNotNull()
    for c in payload:
        same = same & F.col(f"__old.{c}").eqNullSafe(F.col(f"__new.{c}"))
    version = lambda side, start, end: F.struct(*[F.col(f"{side}.{c}").alias(c) for c in payload], start.alias("valid_from"), end.cast("bigint").alias("valid_to"))
    left = F.when(F.col("__new").isNotNull(), version("__new", F.when(same, F.col("__old.valid_from")).otherwise(F.lit(at)), F.lit(None)))
    ended = F.when(F.col("__old").isNotNull() & ~same, version("__old", F.col("__old.valid_from"), F.lit(at)))
    return old.join(new, list(keys), "full_outer").select(*keys, F.inline(F.array_compact(F.array(left, ended))))


def apply_snapshot(spark: SparkSession, snapshot: DataFrame, keys: Sequence[str], at: int, path: str) -> None:
    """Bring the history in ``path`` up to the full copy ``snapshot``, taken ``at``.

    The copy has one row for each key. Copies come in the order of ``at``; one that
    was applied before changes nothing, and one that comes too late is an error.
    """
    closed, current = f"{path}/{CLOSED}", f"{path}/{OPEN}"
    taken = (tables.read_meta(spark, current) or {}).get("taken", [])
    if at in taken:
        return
    if taken and at < taken[-1]:
        raise ValueError(f"the copy taken at {at} comes after that of {taken[-1]}")
    before = tables.read_snapshot(spark, current) if taken else snapshot.limit(0).withColumns({"valid_from": F.lit(at).cast("bigint"), "valid_to": F.lit(None).cast("bigint")})
    work_root(spark)
    versions = compare(before, snapshot, keys, at).checkpoint()
    tables.write_batch(versions.filter("valid_to is not null"), closed, at)
    tables.materialize(versions.filter("valid_to is null"), current, taken=[*taken, at])


def history(spark: SparkSession, path: str) -> DataFrame:
    """All versions, ``valid_to`` null while open."""
    taken = tables.read_meta(spark, f"{path}/{OPEN}")["taken"]
    closed = tables.read_snapshot(spark, f"{path}/{CLOSED}").filter(F.col("valid_to") <= taken[-1])
    return tables.read_snapshot(spark, f"{path}/{OPEN}").union(closed)
