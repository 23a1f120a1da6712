"""Text quality rules whose cutoffs are certified on labelled documents.

Each signal (share of repeated words, of symbols, ...) gets a cutoff per
stratum, here the language. Cutoffs are added one by one, in a fixed order from
lax to strict, as long as an exact binomial test on labelled good documents
shows that all cutoffs so far together reject no more than the allowed share of
them. A stratum's first failed test ends its sequence, so only the number of
strata divides the error. A rule that rejects no labelled good document needs
some 220 of them in each of four strata; with fewer, no cutoff is set and
documents stay.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from .common import NOT_SPACE, join_light, read, stored, whole, words

# Of all good documents of a stratum, at most this share may be rejected by all signals together ...
MAX_FALSE_REJECTION = 0.02
# ... with this probability of being wrong about any stratum.
ERROR = 0.05
# Words in a window that is looked for again in the same text, a power of two.
WINDOW = 8

# Signals, all larger in worse texts, and their cutoffs in the order in which they are added. What prose of any
# language lacks comes first; what some good texts have, or depends on the language, comes late.
CUTOFFS = (
    ("symbols_per_word", 1.0), ("exclamations", 1.0), ("symbols_per_word", 0.5), ("exclamations", 0.5), ("symbols_per_word", 0.2),
    ("duplicate_lines", 0.5), ("upper_case", 0.8), ("repeated_words", 0.2), ("long_words", 15.0),
    ("exclamations", 0.1), ("symbols_per_word", 0.1), ("duplicate_lines", 0.3), ("upper_case", 0.5), ("repeated_words", 0.1), ("long_words", 12.0),
    ("duplicate_lines", 0.2), ("upper_case", 0.3), ("long_words", 10.0),
)


def _repeated(hashes: Column) -> Column:
    """Words covered by windows that occur twice or more, given the hashes of all windows in order."""

    def covered(at: Column) -> Column:
        # Sorted by hash, equal windows are neighbours.
        twice = lambda x, i: (x["h"] == F.get(at, i - 1)["h"]) | (x["h"] == F.get(at, i + 1)["h"])
        places = F.sort_array(F.transform(F.filter(at, lambda x, i: F.coalesce(twice(x, i), F.lit(False))), lambda x: x["i"]))
        # Each window adds the words that the window before it does not cover.
        start = F.struct(F.lit(-WINDOW).alias("last"), F.lit(0).alias("covered"))
        step = lambda a, p: F.struct(p.alias("last"), (a["covered"] + F.least(F.lit(WINDOW), p - a["last"])).alias("covered"))
        return F.aggregate(places, start, step, lambda a: a["covered"])

    windows = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    return F.transform(F.array(windows), covered)[0]  # as an argument the array is sorted once, not for each element


def text_counts(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Adds the struct ``counts`` of whole-text counts; null is a text without words."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(NOT_SPACE))
    # Hashes of 1, 2, 4 and then 8 words in a row, each from two of the size before.
    pair = lambda hashes, step: F.slice(
        F.zip_with(hashes, F.slice(hashes, step + 1, F.size("word_list")), lambda a, b: F.xxhash64(a, b)), 1, F.greatest(F.size(hashes) - step, F.lit(0))
    )
    counted = (
        docs.withColumn("word_list", words(F.col(text_col)))
        .withColumn("window_1", F.transform("word_list", lambda w: F.xxhash64(w)))
        .withColumn("window_2", pair(F.col("window_1"), 1))
        .withColumn("window_4", pair(F.col("window_2"), 2))
        .withColumn("window_8", pair(F.col("window_4"), 4))
        .withColumn("line_list", lines)
    )
    counts = F.struct(
        F.size("word_list").cast("long").alias("n_words"),
        F.length(F.array_join("word_list", "")).cast("long").alias("word_chars"),
        F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        (F.size("line_list") - F.size(F.array_distinct("line_list"))).cast("long").alias("n_dup_lines"),
        F.when(F.size(F.array_distinct("window_8")) < F.size("window_8"), _repeated(F.col("window_8")))
        .otherwise(0).cast("long").alias("n_repeat_words"),
        F.size("line_list").cast("long").alias("n_lines"),
        F.regexp_count(text, F.lit(r"[A-Z]")).cast("long").alias("n_upper"),
        (F.length(text) - F.length(F.replace(text, F.lit("!!")))).cast("long").alias("n_shouts"),
    )
    return counted.withColumn("counts", counts).drop("word_list", "window_1", "window_2", "window_4", "window_8", "line_list")


def base_failed(counts: Column) -> Column:
    """Too short to judge, or mostly repeated passages."""
    return (counts["n_words"] < 20) | (100 * counts["n_repeat_words"] > 30 * counts["n_words"])


def signals(counts: Column) -> Column:
    """Map of signal name to value; a text without words has zero everywhere."""
    of = lambda n, d: F.coalesce(F.try_divide(counts[n], counts[d]), F.lit(0.0))
    return F.create_map(
        F.lit("symbols_per_word"), of("n_symbols", "n_words"),
        F.lit("repeated_words"), of("n_repeat_words", "n_words"),
        F.lit("duplicate_lines"), of("n_dup_lines", "n_lines"),
        F.lit("exclamations"), of("n_shouts", "n_words"),
        F.lit("upper_case"), of("n_upper", "word_chars"),
        F.lit("long_words"), of("word_chars", "n_words"),
    )


def binomial_tail(k: Column, n: Column, p: float) -> Column:
    """P(X <= k) of n draws with chance p, summed exactly in logarithms; 1 where k is not below the mean."""
    from math import log, log1p

    start = F.struct((n * log1p(-p)).alias("term"), F.exp(n * log1p(-p)).alias("total"))

    def add(a: Column, i: Column) -> Column:
        term = a["term"] + F.when(i > 0, F.log((n - i + 1) / i) + (log(p) - log1p(-p))).otherwise(0.0)
        return F.struct(term.alias("term"), (a["total"] + F.when(i > 0, F.exp(term)).otherwise(0.0)).alias("total"))

    return F.when(k < n * p, F.aggregate(F.sequence(F.lit(0).cast("long"), k), start, add, lambda a: a["total"])).otherwise(1.0)


def certified_cutoffs(labelled: DataFrame, max_false_rejection: float = MAX_FALSE_REJECTION, error: float = ERROR) -> DataFrame:
    """Cutoffs per stratum from rows of ``stratum``, ``signals`` and ``good`` (1 or 0; null labels are left out).

    Returns ``stratum`` and ``cutoffs``, a map from signal to cutoff. Among the
    certified cutoffs of a signal, the one that best tells bad from good is
    taken, the laxer one on a tie, and none where no bad document exceeds it.
    That only makes the certified rule laxer.
    """
    steps = F.array(*[F.struct(F.lit(i).alias("step"), F.lit(s).alias("signal"), F.lit(c).alias("cutoff")) for i, (s, c) in enumerate(CUTOFFS, 1)])
    exceeded = F.transform(steps, lambda g: F.element_at(F.col("signals"), g["signal"]) > g["cutoff"])
    good, bad = F.col("good") == 1, F.col("good") == 0
    over, rejected = F.get("exceeded", F.col("step") - 1), F.col("first_step").between(1, F.col("step"))
    tested = (
        labelled.filter(F.col("good").isNotNull()).select("stratum", "good", exceeded.alias("exceeded"))
        .withColumn("first_step", F.array_position("exceeded", True))
        .select("*", F.inline(steps))
        .groupBy("stratum", "step", "signal", "cutoff")
        .agg(
            F.count_if(good).alias("n_good"), F.count_if(good & over).alias("lost_good"), F.count_if(good & rejected).alias("rejected_good"),
            F.count_if(bad).alias("n_bad"), F.count_if(bad & over).alias("caught_bad"),
        )
    )
    strata = F.count("*").over(Window.partitionBy("step"))  # a row for each stratum
    gain = F.try_divide("caught_bad", "n_bad") - F.try_divide("lost_good", "n_good")
    # Later steps reject whatever earlier ones do, so the steps that pass are the first ones.
    return (
        tested.withColumn("strata", strata)
        .filter((binomial_tail(F.col("rejected_good"), F.col("n_good"), max_false_rejection) <= error / F.col("strata")) & (gain > 0))
        .groupBy("stratum", "signal").agg(F.max(F.struct(gain.alias("gain"), F.col("cutoff")))["cutoff"].alias("cutoff"))
        .groupBy("stratum").agg(F.map_from_entries(F.collect_list(F.struct("signal", "cutoff"))).alias("cutoffs"))
    )


def judge(counted: DataFrame, stratum: Column, cutoffs: DataFrame) -> DataFrame:
    """Adds ``base_failed`` and ``kept`` to rows with ``counts``; a stratum without cutoffs keeps what passes the base rules."""
    cuts = cutoffs.select(F.col("stratum").alias("cut_stratum"), "cutoffs")
    exceeded = F.exists(F.map_entries("cutoffs"), lambda e: F.element_at(signals(F.col("counts")), e["key"]) > e["value"])
    return (
        join_light(counted.withColumn("judged_stratum", stratum), cuts, F.col("judged_stratum").eqNullSafe(F.col("cut_stratum")), "left")
        .withColumn("base_failed", base_failed(F.col("counts")))
        .withColumn("kept", ~F.col("base_failed") & ~F.coalesce(exceeded, F.lit(False)))
        .drop("judged_stratum", "cut_stratum", "cutoffs")
    )


def learn_cutoffs(counted: DataFrame, labels: DataFrame) -> DataFrame:
    """Certified cutoffs per language from rows with ``doc_id``, ``lang`` and ``counts`` and the labels' ``quality``.

    Only documents that pass the base rules count, as cutoffs decide about no others.
    """
    good = labels.groupBy("doc_id").agg(F.min("quality").alias("good"))
    labelled = counted.filter(~base_failed(F.col("counts"))).select("doc_id", F.col("lang").alias("stratum"), signals(F.col("counts")).alias("signals")).join(good, "doc_id")
    return stored(certified_cutoffs(labelled))


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Counts and verdict for every document: doc_id, n_words, ..., base_failed, kept."""
    counted = stored(text_counts(read(spark, source_dir, "documents").select("doc_id", "lang", "text")).drop("text"))
    verdicts = judge(counted, F.col("lang"), learn_cutoffs(counted, read(spark, source_dir, "labels")))
    return verdicts.select("doc_id", *[f"counts.{c}" for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")], "base_failed", "kept")


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that pass the rules, with their columns as they were.

    ``docs`` has ``doc_id``, ``lang`` and ``text``; a null language is one of
    its own. Rows that repeat an id are judged one by one.
    """
    digest = F.xxhash64("lang", "text")
    counted = stored(text_counts(docs.select("doc_id", "lang", "text", digest.alias("digest"))).drop("text"))
    bad = judge(counted, F.col("lang"), learn_cutoffs(counted, labels)).filter("not kept")
    bad = stored(bad.select(F.col("doc_id").alias("bad_id"), F.col("digest").alias("bad_digest")).distinct())
    rows = docs.select(whole(docs), F.col("doc_id").alias("id"), digest.alias("digest"))
    return join_light(rows, bad, F.col("id").eqNullSafe(F.col("bad_id")) & (F.col("digest") == F.col("bad_digest")), "left_anti").select("doc.*")
