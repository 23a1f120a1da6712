"""Exact duplicates by full content, safe when one text makes up much of the table.

Copies are combined in three steps: within each task, then within salted groups
of one digest, then across the salts. The full text is a grouping key in every
step, so two texts are only ever merged when they are equal.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import SPACES, read

# Parallel groups one text may be spread over before its winners are combined.
SALTS = 64


def normalised(text: Column) -> Column:
    """The text with every run of white space as one space; null is the empty text."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), SPACES, " ")


def text_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", salts: int = SALTS) -> DataFrame:
    """One row per different text: ``text_sha256``, ``keep_id`` (smallest id) and ``group_size``."""
    text = normalised(F.col(text_col))
    rows = docs.select(
        F.col(id_col).alias("id"), text.alias("text"), F.sha2(text, 256).alias("text_sha256"), (F.spark_partition_id() % salts).alias("salt")
    )
    # Spark combines equal rows inside each task before it shuffles them to their salted group.
    salted = rows.groupBy("text_sha256", "salt", "text").agg(F.min("id").alias("keep_id"), F.count("*").alias("group_size"))
    return (
        salted.groupBy("text_sha256", "text")
        .agg(F.min("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size"))
        .drop("text")
    )


def mark_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row with the id of the copy that stays.

    Returns the id, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.
    Null counts as the empty text. The smallest id of a group stays; null ids
    only if the group has no other. Rows repeating the kept id are all kept.
    """
    digests = docs.select(F.col(id_col), F.sha2(normalised(F.col(text_col)), 256).alias("text_sha256"))
    marked = digests.join(text_groups(docs, id_col, text_col), "text_sha256")
    return marked.select(
        id_col, "keep_id", "group_size", F.col(id_col).eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"
    )


def document_copies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document with the copy of its text that stays."""
    return mark_duplicates(read(spark, source_dir, "documents"))


# The same marking, stated in SQL over the documents table.
DOCUMENT_COPIES_SQL = r"""
WITH t AS (
    SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS norm FROM documents
)
SELECT doc_id, min(doc_id) OVER g AS keep_id, count(*) OVER g AS group_size,
       doc_id = min(doc_id) OVER g AS kept, sha256(norm) AS text_sha256
FROM t WINDOW g AS (PARTITION BY norm)
"""
