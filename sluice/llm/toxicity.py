"""Toxicity scores by weak supervision.

Many simple voters look at every text: small lexicons, and patterns of shouting.
None is right alone. A generative model estimates from their votes alone how
accurate each voter is and which voters depend on each other, and so how likely
each text is toxic. A linear classifier on word beginnings learns from these
posterior labels and also finds what no voter knows.
"""

from __future__ import annotations

import re

import numpy as np
import pandas as pd
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import read, stored

# Lexicon voters, and word beginnings shared out among them.
LEXICONS, STEMS = 12, 96
# A beginning is in a lexicon if it is in this share of the toxic training texts, and this share of texts with it is toxic.
MIN_SUPPORT, MIN_PRECISION = 0.005, 0.9
STEM_LENGTHS = (4, 5, 7)
# Documents that the lexicons (labelled ones) and the classifier (any) are fitted on, at most (about).
MAX_TRAINING = 20_000
FEATURES, FEATURE_LENGTHS = 2**17, (4, 7)
THRESHOLD = 0.3

SHOUTING = re.compile(r"\b[A-Z]{4,}\b[^a-z]*\b[A-Z]{4,}\b")
EXCLAIMING = re.compile(r"[!?]{2,}")


def word_starts(text: Column, lengths: tuple[int, ...] = FEATURE_LENGTHS) -> Column:
    """The distinct beginnings of a text's words in lower case, cut to each of the lengths; shorter words are whole."""
    letters = F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}]+"), "")
    return F.array_distinct(F.flatten(F.transform(F.array_distinct(letters), lambda w: F.array(*[F.substring(w, 1, n) for n in lengths]))))


def learn_lexicon(labelled: DataFrame) -> list[str]:
    """Word beginnings typical of toxic texts, the most reliable first, from rows of ``text`` and ``toxic``.

    Equal texts count once. Of beginnings that contain each other the shortest is taken.
    """
    texts = stored(labelled.groupBy(F.xxhash64("text").alias("digest")).agg(F.max("toxic").alias("toxic"), F.first("text").alias("text")))
    toxic = texts.filter("toxic = 1").count()
    stems = F.filter(word_starts(F.col("text"), STEM_LENGTHS), lambda w: F.length(w) >= min(STEM_LENGTHS))
    found = (
        texts.select("toxic", F.explode(stems).alias("stem")).groupBy("stem").agg(F.sum("toxic").alias("hits"), F.count("*").alias("texts"))
        .filter((F.col("hits") >= max(3, MIN_SUPPORT * toxic)) & (F.col("hits") >= MIN_PRECISION * F.col("texts")))
        .orderBy(F.desc("hits"), F.length("stem"), "stem").limit(4 * STEMS).collect()
    )
    stems = {r["stem"] for r in found}
    short = [r for r in found if not any(r["stem"][:n] in stems for n in range(1, len(r["stem"])))][:STEMS]
    return [r["stem"] for r in sorted(short, key=lambda r: (-round(r["hits"] / r["texts"], 1), -r["hits"]))]


def with_votes(docs: DataFrame, lexicon: list[str]) -> DataFrame:
    """Adds ``votes``: a bit for each voter that calls the text toxic, first the lexicons, then the patterns.

    Each lexicon holds as many beginnings, of like reliability; with few beginnings some are empty.
    """

    @F.pandas_udf("int")
    def votes(texts: pd.Series) -> pd.Series:
        import ahocorasick

        finder = ahocorasick.Automaton()
        for i, stem in enumerate(lexicon):
            finder.add_word(stem, (len(stem), 1 << i * LEXICONS // STEMS))
        finder.make_automaton()

        def vote(text: str | None) -> int:
            low = (text or "").lower()
            cast = 0
            for end, (n, bit) in finder.iter(low) if lexicon else ():
                if end < n or not low[end - n].isalpha():
                    cast |= bit
            return cast | bool(SHOUTING.search(text or "")) << LEXICONS | bool(EXCLAIMING.search(text or "")) << LEXICONS + 1

        return texts.map(vote).astype("int32")

    return docs.withColumn("votes", votes(F.col("text")))


def dependencies(single: np.ndarray, joint: np.ndarray, share: np.ndarray, least: float = 1e-3) -> list[tuple[int, int]]:
    """Pairs of voters that depend on each other within the classes: the strongest ones that form no circle.

    ``single[y, j]`` and ``joint[y, j, k]`` are the chances of a vote and of two
    votes together in class y, ``share[y]`` the classes' shares.
    """
    m = single.shape[1]
    strength = np.zeros((m, m))
    for y in range(2):
        a, b = single[y][:, None], single[y][None, :]
        for p, q in ((joint[y], a * b), (a - joint[y], a * (1 - b)), (b - joint[y], (1 - a) * b), (1 - a - b + joint[y], (1 - a) * (1 - b))):
            p = np.clip(p, 1e-12, 1)
            strength += share[y] * p * np.log(p / q)
    tree, edges = list(range(m)), []
    for j, k in sorted(((j, k) for j in range(m) for k in range(j)), key=lambda e: -strength[e]):
        if strength[j, k] > least and tree[j] != tree[k]:
            edges.append((j, k))
            tree = [tree[j] if t == tree[k] else t for t in tree]
    return edges


def fit_label_model(votes: np.ndarray, counts: np.ndarray, toxic_share: float, known: np.ndarray | None = None, rounds: int = 50) -> tuple[np.ndarray, np.ndarray, list[tuple[int, int]]]:
    """Posterior chance of toxicity for each vote pattern, each voter's vote chance by class, and the dependent pairs.

    ``votes`` has a row of 0 and 1 per pattern and ``counts`` its number of
    texts. Expectation maximisation; starts from what the lexicons say. Where
    ``known`` is 0 or 1 rather than -1, the texts' label is given.
    """
    v, n = votes.astype(float), counts.astype(float)
    fixed = lambda p: p if known is None else np.where(known < 0, p, known)
    posterior = fixed(np.where(votes[:, :LEXICONS].any(axis=1), 0.9, toxic_share / 10))
    share = np.array([1 - toxic_share, toxic_share])
    single, edges = np.zeros((2, v.shape[1])), []
    for _ in range(rounds):
        joint = np.zeros((2, v.shape[1], v.shape[1]))
        for y, weight in enumerate((n * (1 - posterior), n * posterior)):
            single[y] = (weight @ v + 0.5) / (weight.sum() + 1)
            joint[y] = ((v * weight[:, None]).T @ v + single[y][:, None] * single[y]) / (weight.sum() + 1)
        joint = np.clip(joint, 1e-9, np.minimum(single[:, :, None], single[:, None, :]) - 1e-9)
        edges = dependencies(single, joint, share)
        logs = []
        for y in range(2):
            chance = np.where(votes == 1, single[y], 1 - single[y])
            log = np.log(share[y]) + np.log(chance).sum(axis=1)
            for j, k in edges:
                a, b, both = single[y, j], single[y, k], joint[y, j, k]
                table = np.array([[1 - a - b + both, b - both], [a - both, both]])
                log += np.log(np.clip(table[votes[:, j], votes[:, k]], 1e-9, 1)) - np.log(chance[:, j] * chance[:, k])
            logs.append(log)
        likely = 1 / (1 + np.exp(np.clip(logs[0] - logs[1], -500, 500)))
        new = fixed(likely)
        if np.abs(new - posterior).max() < 1e-6:
            break
        posterior = new
    return likely, single, edges


def held_out(id_col: Column) -> Column:
    """The quarter of all documents whose labels are never used."""
    return F.crc32(F.coalesce(id_col.cast("string"), F.lit(""))) % 4 == 2


def sample(rows: DataFrame, size: int) -> DataFrame:
    """About ``size`` of the rows at most, by a hash of ``doc_id``: always the same ones."""
    part = min(1.0, size / max(1, rows.count()))
    return rows.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(part * 1_000_000))


def toxicity_scores(docs: DataFrame, labels: DataFrame, max_training: int = MAX_TRAINING) -> DataFrame:
    """``doc_id``, ``held_out``, ``score`` (0 to 1) and ``predicted`` for every row of ``doc_id`` and ``text``.

    ``labels`` has ``doc_id`` and ``toxic``. They choose the lexicons and anchor the
    label model; the classifier learns the model's posteriors, for texts with and
    without a label alike. Lexicons and classifier are fitted on fixed samples of
    about ``max_training`` documents each; votes are counted over all. A null text is empty. Without labels of both classes nothing can be
    learned and all scores are 0.
    """
    docs = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "text")
    usable = labels.filter("toxic is not null").filter(~held_out(F.col("doc_id"))).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    labelled = stored(docs.join(F.broadcast(stored(sample(usable, max_training))), "doc_id"))  # the sample is of bounded size
    toxic_share = labelled.agg(F.avg("toxic")).first()[0]
    if not toxic_share or toxic_share == 1:
        return docs.select("doc_id", "held_out", F.lit(0.0).alias("score"), F.lit(0).alias("predicted"))

    lexicon = learn_lexicon(labelled)
    # There are at most 2^14 vote patterns, whatever the number of texts.
    labelled = stored(with_votes(labelled, lexicon))
    seen = with_votes(docs, lexicon).select("votes", F.lit(-1).alias("toxic")).union(labelled.select("votes", "toxic"))
    patterns = seen.groupBy("votes", "toxic").agg(F.count("*").alias("n")).toPandas()
    bits = (patterns["votes"].to_numpy()[:, None] >> np.arange(LEXICONS + 2)) & 1
    posterior, _, _ = fit_label_model(bits, patterns["n"].to_numpy(), toxic_share, patterns["toxic"].to_numpy())
    likely = {int(v): float(p) for v, p in zip(patterns["votes"], posterior)}
    likely = docs.sparkSession.createDataFrame(list(likely.items()), "votes int, voted double")

    features = HashingTF(inputCol="starts", outputCol="features", numFeatures=FEATURES, binary=True)
    soft = F.explode(F.array(F.struct(F.lit(1.0).alias("label"), F.col("p").alias("weight")), F.struct(F.lit(0.0).alias("label"), (1 - F.col("p")).alias("weight"))))
    texts = with_votes(sample(docs.filter("not held_out"), max_training), lexicon)
    examples = texts.join(F.broadcast(likely), "votes").select("text", F.col("voted").alias("p")).select(word_starts(F.col("text")).alias("starts"), soft.alias("e"))
    examples = features.transform(examples.select("starts", "e.*").filter("weight > 0.001")).select("features", "label", "weight").persist()
    model = LogisticRegression(weightCol="weight", regParam=1e-4, maxIter=60, standardization=False).fit(examples)
    examples.unpersist()
    scored = model.transform(features.transform(docs.withColumn("starts", word_starts(F.col("text")))))
    score = vector_to_array("probability")[1]
    return scored.select("doc_id", "held_out", score.alias("score")).withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))


def document_toxicity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Toxicity score of every document."""
    return toxicity_scores(read(spark, source_dir, "documents"), read(spark, source_dir, "labels"))
