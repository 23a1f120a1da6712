"""Shared plumbing of the jobs: reading input tables, where outputs live, recording rule counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import quality as q
from ..session import source_root
from ..sources import storage, tables


def read_input(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Input table ``name`` of a source folder: ``name.parquet`` (one file or a folder of parts)."""
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


class Layout:
    """Where a job keeps the tables it derives from one source folder.

    ``tables/<name>`` hold published tables, ``checkpoints/<flow>`` the
    progress of each stream and ``expectations/<dataset>`` rule counts.
    """

    def __init__(self, root: str):
        self.root = root.rstrip("/")

    @classmethod
    def for_source(cls, spark: SparkSession, source_dir: str, *, fresh: bool = False) -> "Layout":
        return cls(source_root(spark, source_dir, fresh=fresh))

    def table(self, name: str) -> str:
        return f"{self.root}/tables/{name}"

    def checkpoint(self, flow: str) -> str:
        return f"{self.root}/checkpoints/{flow}"

    def metrics(self, dataset: str) -> str:
        return f"{self.root}/expectations/{dataset}"

    def file(self, name: str) -> str:
        return f"{self.root}/{name}"


def record_metrics(layout: Layout, dataset: str, metrics: DataFrame) -> DataFrame:
    """Store the rule counts of a batch run as the latest counts of ``dataset``."""
    return tables.materialize(metrics.coalesce(1), layout.metrics(dataset))


def publish(layout: Layout, name: str, df: DataFrame, comment: str | None = None) -> DataFrame:
    """Write ``df`` as the new complete version of table ``name`` and return the stored rows."""
    return tables.materialize(df, layout.table(name), comment=comment)


def publish_quarantine(layout: Layout, name: str, rows: DataFrame, rules: list[q.Rule], dataset: str) -> DataFrame:
    """Judge ``rows`` once and store them in table ``name``, valid and quarantined ones in folders of their own.

    The rule counts are taken from the stored rows, which are returned.
    """
    stored = tables.materialize(q.quarantine(rows, rules), layout.table(name), partition_by="is_quarantined")
    record_metrics(layout, name, q.quarantine_metrics(stored, rules, dataset))
    return stored


def _released(spark: SparkSession, layout: Layout, name: str) -> DataFrame | None:
    """The once quarantined rows of table ``name`` as last judged again; None if they never were."""
    path = layout.table(f"{name}_releases")
    split = tables.current_version(spark, layout.table(name))
    return tables.read_snapshot(spark, path) if (tables.read_meta(spark, path) or {}).get("split") == split else None


def valid_rows(spark: SparkSession, layout: Layout, name: str) -> DataFrame:
    """The valid side of a table split by ``publish_quarantine``; ``released`` marks rows that were quarantined before."""
    rows = tables.read_snapshot(spark, layout.table(name)).filter("not is_quarantined").withColumn("released", F.lit(False))
    again = _released(spark, layout, name)
    if again is not None:
        rows = rows.union(again.filter("not is_quarantined").withColumn("released", F.lit(True)))
    return rows.drop("failed_rules", "is_quarantined")


def quarantined_rows(spark: SparkSession, layout: Layout, name: str) -> DataFrame:
    """The quarantined side, each row with the rules that it still fails."""
    again = _released(spark, layout, name)
    return (tables.read_snapshot(spark, layout.table(name)) if again is None else again).filter("is_quarantined").drop("is_quarantined")


def release_quarantined(spark: SparkSession, layout: Layout, name: str, rules: list[q.Rule]) -> None:
    """Judge the quarantined rows again by ``rules`` and move those that pass to the valid side.

    All rows that were ever quarantined are written as one new version, which moves
    them in one step: a stop before it leaves both sides as they were. Rows released
    earlier stay released, and rows that were valid from the start are not touched.
    """
    again = _released(spark, layout, name)
    rows = q.quarantine(quarantined_rows(spark, layout, name).drop("failed_rules"), rules)
    if again is not None:
        if rows.filter("not is_quarantined").isEmpty() and rows.exceptAll(again.filter("is_quarantined")).isEmpty():
            return
        rows = rows.union(again.filter("not is_quarantined"))
    split = tables.current_version(spark, layout.table(name))
    tables.materialize(rows, layout.table(f"{name}_releases"), partition_by="is_quarantined", split=split)


class Generations:
    """Tables of a pipeline kept in generations, so a full refresh can rebuild beside the old ones.

    Readers use the newest generation holding a ``_COMMITTED`` marker.
    Incremental runs update that generation in place; a full refresh builds a
    new generation from scratch and marks it committed only once it has
    succeeded, so a failed rebuild leaves the previous tables readable.
    """

    MARKER = "_COMMITTED"

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _names(self) -> list[str]:
        return [n for n in storage.list_names(self.spark, self.root, dirs_only=True) if n.startswith("g") and n[1:].isdigit()]

    def current(self) -> Layout:
        committed = [n for n in self._names() if storage.exists(self.spark, f"{self.root}/{n}/{self.MARKER}")]
        if not committed:
            name = "g00000001"
            if not storage.exists(self.spark, f"{self.root}/{name}/{self.MARKER}"):
                storage.write_text(self.spark, f"{self.root}/{name}/{self.MARKER}", "")
            committed = [name]
        return Layout(f"{self.root}/{committed[-1]}")

    def start_new(self) -> tuple[str, Layout]:
        names = self._names()
        nxt = int(max(names)[1:]) + 1 if names else 1
        name = f"g{nxt:08d}"
        return name, Layout(f"{self.root}/{name}")

    def switch_to(self, name: str) -> None:
        storage.write_text(self.spark, f"{self.root}/{name}/{self.MARKER}", "")
