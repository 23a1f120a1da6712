"""Cross-table validation of a published report: completeness against an expected key list, key uniqueness.

Both checks only need counts per key, so each side is first reduced to one
row per key (partial aggregation before the shuffle), and the pair count of
the completeness join is the product of the two per-key counts. No pair of
rows is ever produced, so a key repeated on both sides costs nothing extra.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import read_input


def _counts(df: DataFrame, key: str, name: str) -> DataFrame:
    return df.groupBy(key).agg(F.count(F.lit(1)).alias(name))


def completeness(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rule no_missing_records over validation_copy LEFT JOIN report_rows ON key."""
    expected = _counts(read_input(spark, source_dir, "validation_copy"), "key", "n_expected")
    reported = _counts(read_input(spark, source_dir, "report_rows"), "key", "n_reported")
    joined = expected.join(reported, "key", "left")
    return joined.agg(
        F.lit("no_missing_records").alias("name"),
        F.coalesce(F.sum(F.col("n_expected") * F.col("n_reported")), F.lit(0)).cast("bigint").alias("passed_records"),
        F.coalesce(F.sum(F.when(F.col("n_reported").isNull(), F.col("n_expected"))), F.lit(0)).cast("bigint").alias("failed_records"),
    )


def missing_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Expected keys absent from the report, with how often each is expected."""
    expected = _counts(read_input(spark, source_dir, "validation_copy"), "key", "copies")
    # Distinct first: the partial aggregate shrinks a key repeated in many report rows before the
    # shuffle, which matters because skew handling cannot split the right side of an anti join.
    reported = read_input(spark, source_dir, "report_rows").select("key").distinct()
    return expected.join(reported, "key", "left_anti")


def _pk_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    return _counts(read_input(spark, source_dir, "report_rows"), "pk", "num_entries")


def unique_pk(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rule unique_pk over groups of pk (NULL pk is one group): passes when a group has one row."""
    return _pk_groups(spark, source_dir).agg(
        F.lit("unique_pk").alias("name"),
        F.count_if(F.col("num_entries") == 1).alias("passed_records"),
        F.count_if(F.col("num_entries") != 1).alias("failed_records"),
    )


def duplicate_pks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Primary keys held by more than one report row."""
    return _pk_groups(spark, source_dir).filter(F.col("num_entries") > 1)


COMPLETENESS_SQL = """
SELECT 'no_missing_records' AS name,
       count(*) FILTER (WHERE r.key IS NOT NULL) AS passed_records,
       count(*) FILTER (WHERE r.key IS NULL) AS failed_records
FROM validation_copy v LEFT OUTER JOIN report_rows r ON v.key = r.key
"""

MISSING_KEYS_SQL = """
SELECT key, count(*) AS copies FROM validation_copy
WHERE key NOT IN (SELECT key FROM report_rows WHERE key IS NOT NULL)
GROUP BY key
"""

UNIQUE_PK_SQL = """
SELECT 'unique_pk' AS name, count(*) FILTER (WHERE num_entries = 1) AS passed_records,
       count(*) FILTER (WHERE num_entries <> 1) AS failed_records
FROM (SELECT pk, count(*) AS num_entries FROM report_rows GROUP BY pk)
"""

DUPLICATE_PKS_SQL = "SELECT pk, count(*) AS num_entries FROM report_rows GROUP BY pk HAVING count(*) > 1"
