"""Row-level data-quality rules ("expectations") that warn, drop, fail or quarantine.

A rule has a unique name, a boolean condition and an action. A row passes a
rule only when the condition is TRUE: NULL counts as a failure, so that
passed + failed always equals the number of input rows. Every rule is evaluated
on every input row, whatever the other rules decide.

All counting happens in one aggregate over the input, which Spark computes
as per-partition partial counts and a single tiny final merge; the rows
themselves never leave the executors.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import lenient_sql

WARN = "warn"
DROP = "drop"
FAIL = "fail"
ACTIONS = (WARN, DROP, FAIL)

METRICS_SCHEMA = T.StructType(
    [
        T.StructField("dataset", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("passed_records", T.LongType()),
        T.StructField("failed_records", T.LongType()),
    ]
)


@dataclass(frozen=True)
class Rule:
    """A named condition over a row and what to do with rows that fail it."""

    name: str
    constraint: str | Column
    action: str = WARN
    tag: str | None = None

    def __post_init__(self):
        if self.action not in ACTIONS:
            raise ValueError(f"rule {self.name!r}: action must be one of {ACTIONS}, not {self.action!r}")

    def condition(self) -> Column:
        c = F.expr(self.constraint) if isinstance(self.constraint, str) else self.constraint
        return F.coalesce(c, F.lit(False))


class ExpectationFailed(Exception):
    """Raised before anything is written when a fail rule has failing rows."""

    def __init__(self, dataset: str, failures: Mapping[str, int]):
        self.dataset = dataset
        self.failures = dict(failures)
        listed = ", ".join(f"{n} ({c} failing rows)" for n, c in self.failures.items())
        super().__init__(f"update of {dataset!r} stopped: violated expectations: {listed}")


def as_rules(rules: Iterable[Rule] | Mapping[str, str | Column], action: str = WARN) -> list[Rule]:
    """Accept a list of rules or a ``{name: condition}`` mapping; reject repeated names."""
    if isinstance(rules, Mapping):
        out = [Rule(n, c, action) for n, c in rules.items()]
    else:
        out = list(rules)
    seen = set()
    for r in out:
        if r.name in seen:
            raise ValueError(f"two rules are named {r.name!r}")
        seen.add(r.name)
    return out


def rules_from_table(rules_df: DataFrame, tags: str | Sequence[str], action: str = WARN) -> list[Rule]:
    """Rules whose tag equals one of ``tags`` exactly, ordered by name.

    The table has columns ``name``, ``constraint`` and ``tag``. An unknown tag
    selects no rule.
    """
    tags = [tags] if isinstance(tags, str) else list(tags)
    rows = (
        rules_df.filter(F.col("tag").isin(tags))
        .select("name", "constraint", "tag")
        .orderBy("name")
        .collect()
    )
    return as_rules(Rule(r["name"], r["constraint"], action, r["tag"]) for r in rows)


def with_rule_flags(df: DataFrame, rules: Sequence[Rule], prefix: str = "__ok_") -> DataFrame:
    """Add one non-null boolean column per rule: ``prefix + name``."""
    with lenient_sql(df.sparkSession):
        return df.withColumns({prefix + r.name: r.condition() for r in rules})


def flag(name: str, prefix: str = "__ok_") -> Column:
    """The flag column of a rule; its name may hold dots or backticks."""
    return F.col("`" + (prefix + name).replace("`", "``") + "`")


def failed_rules_column(rules: Sequence[Rule], prefix: str = "__ok_") -> Column:
    """Names of the rules a flagged row fails, in rule order; empty when none."""
    if not rules:
        return F.array().cast("array<string>")
    return F.filter(
        F.array(*[F.when(~flag(r.name, prefix), F.lit(r.name)) for r in rules]),
        lambda x: x.isNotNull(),
    )


def rule_metrics(df: DataFrame, rules: Sequence[Rule], dataset: str) -> DataFrame:
    """One row per rule: dataset, name, passed_records, failed_records over all rows of ``df``."""
    rules = as_rules(rules)
    if not rules:
        return df.sparkSession.createDataFrame([], METRICS_SCHEMA)
    flagged = with_rule_flags(df.select(*[F.col(c) for c in df.columns]), rules)
    counts = flagged.agg(
        F.count(F.lit(1)).alias("__rows"),
        *[F.count_if(flag(r.name)).alias("__p" + str(i)) for i, r in enumerate(rules)],
    )
    entries = [
        F.struct(
            F.lit(dataset).alias("dataset"),
            F.lit(r.name).alias("name"),
            F.col("__p" + str(i)).alias("passed_records"),
            (F.col("__rows") - F.col("__p" + str(i))).alias("failed_records"),
        )
        for i, r in enumerate(rules)
    ]
    return counts.select(F.inline(F.array(*entries)))


@dataclass
class CheckedBatch:
    """Result of checking a batch input: rows to publish and the rule counts."""

    output: DataFrame
    metrics: DataFrame


def fail_on_violations(metrics_rows: Sequence, rules: Sequence[Rule], dataset: str) -> None:
    fail_names = {r.name for r in rules if r.action == FAIL}
    failures = {
        m["name"]: m["failed_records"]
        for m in metrics_rows
        if m["name"] in fail_names and m["failed_records"]
    }
    if failures:
        raise ExpectationFailed(dataset, failures)


def expect(df: DataFrame, rules: Iterable[Rule] | Mapping[str, str], dataset: str, action: str = WARN) -> CheckedBatch:
    """Check a batch DataFrame against rules with mixed actions.

    Counts are computed first, in one aggregate over every input row. If a
    fail rule has a failing row, ``ExpectationFailed`` names every violated
    fail rule and nothing is returned to write. Otherwise the output keeps the
    rows that pass every drop rule, columns unchanged.
    """
    rules = as_rules(rules, action)
    spark = df.sparkSession
    rows = rule_metrics(df, rules, dataset).collect() if rules else []
    fail_on_violations(rows, rules, dataset)
    metrics = spark.createDataFrame(rows, METRICS_SCHEMA)
    drop_rules = [r for r in rules if r.action == DROP]
    if not drop_rules:
        return CheckedBatch(df, metrics)
    with lenient_sql(spark):
        keep = F.lit(True)
        for r in drop_rules:
            keep = keep & r.condition()
        output = df.filter(keep)
    return CheckedBatch(output, metrics)


def expect_grouped(df: DataFrame, rules, dataset: str, keys, aggregates, action: str = WARN):
    """Check rules and aggregate in one pass over the input; for summaries built from checked rows.

    ``aggregates(keep)`` returns the aggregate columns, computed only over
    rows where ``keep`` (every drop rule passes) holds. The rule counts ride
    along as extra per-group counts whose sums are the exact counts over all
    input rows. The grouped result (one row per group) is cached, the counts
    are checked against the fail rules, and only then may the result be
    written. Returns (grouped output, metrics, release), where ``release()``
    frees the cache once the output has been written.
    """
    from pyspark import StorageLevel

    rules = as_rules(rules, action)
    spark = df.sparkSession
    flagged = with_rule_flags(df, rules)
    keep = F.lit(True)
    for r in rules:
        if r.action == DROP:
            keep = keep & flag(r.name)
    grouped = flagged.groupBy(*keys).agg(
        *aggregates(keep),
        F.count(F.lit(1)).alias("__rows"),
        F.count_if(keep).alias("__kept"),
        *[F.count_if(flag(r.name)).alias(f"__p{i}") for i, r in enumerate(rules)],
    ).persist(StorageLevel.MEMORY_AND_DISK)
    totals = grouped.agg(
        F.sum("__rows").alias("rows"), *[F.sum(f"__p{i}").alias(f"p{i}") for i in range(len(rules))]
    ).collect()[0]
    n = totals["rows"] or 0
    rows = [
        {"dataset": dataset, "name": r.name, "passed_records": totals[f"p{i}"] or 0, "failed_records": n - (totals[f"p{i}"] or 0)}
        for i, r in enumerate(rules)
    ]
    try:
        fail_on_violations(rows, rules, dataset)
    except ExpectationFailed:
        grouped.unpersist()
        raise
    out_cols = [c for c in grouped.columns if not c.startswith("__")]
    output = grouped.filter(F.col("__kept") > 0).select(*out_cols)
    return output, spark.createDataFrame(rows, METRICS_SCHEMA), grouped.unpersist


def quarantine(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Every input row plus ``failed_rules`` (names in rule order) and ``is_quarantined``."""
    rules = as_rules(rules)
    flagged = with_rule_flags(df, rules)
    out = flagged.withColumn("failed_rules", failed_rules_column(rules))
    out = out.withColumn("is_quarantined", F.size("failed_rules") > 0)
    return out.select(*df.columns, "failed_rules", "is_quarantined")


def quarantine_metrics(marked: DataFrame, rules: Sequence[Rule], dataset: str) -> DataFrame:
    """The counts of ``rule_metrics`` from rows that ``quarantine`` has marked, without judging them again."""
    passed = [Rule(r.name, ~F.array_contains("failed_rules", r.name)) for r in rules]
    return rule_metrics(marked.select("failed_rules"), passed, dataset)


def split_quarantine(quarantined: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Valid rows (without the rule columns) and quarantined rows (with them)."""
    data_cols = [c for c in quarantined.columns if c not in ("failed_rules", "is_quarantined")]
    valid = quarantined.filter(~F.col("is_quarantined")).select(*data_cols)
    bad = quarantined.filter(F.col("is_quarantined"))
    return valid, bad


def stream_guard(df: DataFrame, rules: Sequence[Rule], dataset: str) -> DataFrame:
    """Abort a streaming query on the first row failing a fail rule.

    The check sits in a filter, where the optimizer cannot prune it away; the
    failing micro-batch is then never committed.
    """
    fail_rules = [r for r in as_rules(rules) if r.action == FAIL]
    if not fail_rules:
        return df
    with lenient_sql(df.sparkSession):
        ok = F.lit(True)
        for r in fail_rules:
            ok = ok & F.when(r.condition(), F.lit(True)).otherwise(
                F.raise_error(F.lit(f"update of {dataset!r} stopped: violated expectation {r.name}"))
            )
        return df.filter(ok)
