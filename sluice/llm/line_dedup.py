"""Boilerplate lines by how common they are within their own site.

A line is boilerplate where the pages holding it make up more than a given
share of the site's pages, so a footer of a small site is found as surely as
one of a large site, and a phrase common on the web but not on the site stays.
Where near duplicates are still to be removed, a group of them can count as one page,
so that they do not make their own lines boilerplate. Two pages may share a line
by chance, so a line must stand in three different texts, and sites with fewer
keep all lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from . import simhash
from .common import NOT_SPACE, join_light, read, stored

# Share of a site's pages above which a line is boilerplate.
MAX_SHARE = 0.1
# Different texts that must hold a line before its share says anything; sites with fewer keep all lines.
MIN_PAGES = 3


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n")


def _key(line: Column) -> Column:
    """128-bit digest of a line without the white space around it."""
    return F.unhex(F.md5(F.btrim(line, F.lit(" \t\r\x0b\x0c"))))


def boilerplate(
    pages: DataFrame, host: Column, text: Column, max_share: float = MAX_SHARE, min_pages: int = MIN_PAGES, near_copies_once: bool = False
) -> DataFrame:
    """Per host with any, the digests of its boilerplate lines: ``host``, ``common_lines``.

    Each page counts once for each line it holds; with ``near_copies_once`` each group
    of near duplicates does. At least ``min_pages`` texts or groups must hold it. A host has
    at most its average number of lines a text divided by ``max_share``
    boilerplate lines, so the array stays short however large the host is.
    """
    held = F.array_distinct(F.transform(F.filter(_lines(text), lambda x: x.rlike(NOT_SPACE)), _key))
    rows = pages.select(host.alias("host"), F.coalesce(text, F.lit("")).alias("text"), held.alias("held"))
    if near_copies_once:
        rows = stored(simhash.sql_grouped(rows.withColumn("id", F.lit(0)), "id", "text").select("host", F.col("root").alias("unit"), "held", F.lit(1).alias("n")))
        lines, units = rows.select("host", "unit", "n", F.explode("held").alias("line")).distinct(), rows.select("host", "unit", "n").distinct()
    else:
        units = stored(rows.groupBy("host", F.md5("text")).agg(F.first("held").alias("held"), F.count("*").alias("n")))
        lines = units.select("host", "n", F.explode("held").alias("line"))
    totals = units.groupBy("host").agg(F.sum("n").alias("host_pages"))
    counts = lines.groupBy("host", "line").agg(F.count("*").alias("texts"), F.sum("n").alias("pages"))
    frequent = counts.filter(F.col("texts") >= min_pages).withColumnRenamed("host", "line_host")
    return (
        frequent.join(totals, F.col("line_host").eqNullSafe(F.col("host")))
        .filter(F.col("pages") > max_share * F.col("host_pages"))
        .groupBy("host").agg(F.collect_list("line").alias("common_lines"))
    )


def drop_boilerplate(
    pages: DataFrame, host: Column, text_col: str = "text", max_share: float = MAX_SHARE, min_pages: int = MIN_PAGES, near_copies_once: bool = False
) -> DataFrame:
    """The pages with boilerplate lines taken out of their text, and ``lines_dropped``, their number.

    All other lines, blank ones included, stay in order. Pages without a host
    form a site of their own; a null text stays null. Input columns named
    ``lines_dropped`` are replaced.
    """
    common = stored(boilerplate(pages, host, F.col(text_col), max_share, min_pages, near_copies_once)).withColumnRenamed("host", "common_host")
    rows = pages.select(F.struct(*[F.col(f"`{c}`") for c in pages.columns]).alias("page"), host.alias("host"), F.col(text_col).alias("text"))
    lines = _lines(F.col("text"))
    clean = (
        join_light(rows, common, F.col("host").eqNullSafe(F.col("common_host")), "left", F.size("common_lines"))
        .withColumn("left_lines", F.when(F.col("common_lines").isNull(), lines).otherwise(
            F.filter(lines, lambda x: ~F.array_contains(F.col("common_lines"), _key(x)))))
    )
    kept = F.when(F.col("text").isNotNull(), F.array_join("left_lines", "\n"))
    dropped = F.size(lines) - F.size("left_lines")
    out = [kept.alias(c) if c == text_col else F.col(f"page.`{c}`").alias(c) for c in pages.columns if c != "lines_dropped"]
    return clean.select(*out, dropped.cast("long").alias("lines_dropped"))


# Tags that end a line of text, parts of a page that hold no text, and all other tags.
# A tag ends before the next "<", and a part that is never closed reaches to the end, so no character is read again and again.
LINE_TAGS = r"(?i)</?(?:p|br|div|li|ul|ol|h[1-6]|nav|footer|header|article|section|table|tr|title)\b[^<>]*+>"
HIDDEN_PARTS = r"(?is)<(script|style)\b.*?(?:</\1>|\z)|<!--.*?(?:-->|\z)"
OTHER_TAGS = r"<[^<>]*+>"


def page_lines(html: Column) -> Column:
    """The visible text of a page, one line per block element."""
    text = F.regexp_replace(F.regexp_replace(html, HIDDEN_PARTS, ""), LINE_TAGS, "\n")
    return F.regexp_replace(F.regexp_replace(text, OTHER_TAGS, ""), r"\n\s*\n", "\n")


def pages_without_boilerplate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Text of every web page without the lines that its site repeats: page_id, host, text, lines_dropped."""
    host = F.lower(F.regexp_extract("url", r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/:?#]+)", 1))
    pages = stored(read(spark, source_dir, "pages").select("page_id", host.alias("host"), page_lines(F.col("html")).alias("text")))
    return drop_boilerplate(pages, F.col("host"))
