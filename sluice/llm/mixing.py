"""Mixing sources to target weights by weighted fair queueing.

Every source queues its documents in a shuffled order. A document's virtual
finish time is the number of tokens its source has queued up to it, divided by
the source's weight. Taking documents in order of finish time until the token
budget is spent serves all sources in proportion to their weights; a source
that runs out leaves its share to the others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .common import range_parts, read, running_total, stored, whole, words

# Times a source may be repeated before it has run out.
MAX_EPOCHS = 3
# Seed of the shuffled order.
SEED = 20
# Weights given to the sources in order of their names, again and again.
CYCLE = (5.0, 2.0, 1.0)


def cycled_weights(sources: DataFrame, cycle: tuple[float, ...] = CYCLE) -> DataFrame:
    """Adds ``weight`` to a table with one row per ``source``: by code point of the name, null last."""
    rank = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    return sources.withColumn("weight", F.element_at(F.array(*map(F.lit, cycle)), (rank % len(cycle) + 1).cast("int")))


def targets(sources: DataFrame, budget: float, max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """Adds ``target``, the tokens each source should give, to a stored table of ``source_size`` and ``weight``.

    A target is the weight times a common level, and ``max_epochs`` times the
    source's size at most. The level rises until the targets spend the budget.
    """
    limit, level = F.col("source_size") * float(max_epochs), 0.0
    while True:
        free = limit > F.col("weight") * level
        rest, weight = sources.agg(F.sum(F.when(free, 0.0).otherwise(limit)), F.sum(F.when(free, F.col("weight")).otherwise(0.0))).first()
        new = (budget - rest) / weight if weight else float("inf")
        if not new > level:
            break
        level = new
    return sources.withColumn("target", F.least(limit, F.col("weight") * level))


def mix(docs: DataFrame, weights=cycled_weights, share: float = 1.0, max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """How often the mix takes each document.

    ``docs`` has ``doc_id``, ``source`` and ``size`` (tokens); ``weights`` adds a
    ``weight`` to a table of sources. The budget is ``share`` of all tokens.
    Returns ``doc_id``, ``source``, ``size``, ``source_size``, ``target`` and
    ``copies``. A null source is a source of its own. Rows of one source that
    repeat an id are one document here, taken or left together. The same input
    gives the same mix.
    """
    units = stored(docs.groupBy("source", "doc_id").agg(F.sum("size").alias("size")).withColumn("place", F.xxhash64("doc_id", F.lit(SEED))))
    sizes = units.groupBy("source").agg(F.sum("size").alias("source_size"))
    budget = (units.agg(F.sum("size")).first()[0] or 0) * share
    sources = targets(stored(weights(sizes)), budget, max_epochs).withColumnRenamed("source", "name")
    queued = stored(running_total(units, "source", ["place", "doc_id"], "size").join(sources, F.col("source").eqNullSafe(F.col("name"))).drop("name"))

    # One entry for each time a document is queued, in one global order.
    finish = lambda epoch: (F.col("total") + epoch * F.col("source_size")) / F.col("weight")
    tick = lambda epoch: F.xxhash64("source", "doc_id", epoch)
    epochs = F.sequence(F.lit(0), F.lit(max_epochs - 1))
    entries = queued.select("size", F.explode(F.transform(epochs, lambda e: F.struct(finish(e).alias("finish"), tick(e).alias("tick")))).alias("e"))
    placed = range_parts(entries.filter("size > 0").select("size", "e.*"), ["finish", "tick"])

    # The budget ends in one range partition: the first entry there that exceeds it ends the mix.
    over_parts = Window.orderBy("part")
    sums = placed.groupBy("part").agg(F.sum("size").alias("n")).withColumn("upto", F.sum("n").over(over_parts))
    last = sums.filter(F.col("upto") > budget).orderBy("part").select("part", F.col("upto") - F.col("n")).first()
    taken = F.lit(True)
    if last:
        order = Window.orderBy("finish", "tick")
        end = (
            placed.filter(F.col("part") == last[0]).withColumn("upto", F.sum("size").over(order) + last[1])
            .filter(F.col("upto") > budget).orderBy("finish", "tick").select("finish", "tick").first()
        )
        taken = lambda e: (finish(e) < end[0]) | ((finish(e) == end[0]) & (tick(e) < end[1]))
    copies = F.size(F.filter(epochs, taken)) if last else F.lit(max_epochs)
    return queued.select("doc_id", "source", "size", "source_size", "target", copies.cast("long").alias("copies"))


def sized(docs: DataFrame) -> DataFrame:
    return docs.select("doc_id", "source", F.size(words(F.col("text"))).cast("long").alias("size"))


def mixed_documents(docs: DataFrame, weights=cycled_weights) -> DataFrame:
    """The documents as the mix takes them: left out, once, or as many rows as it repeats them."""
    plan = mix(sized(docs), weights).filter("copies > 0").select(F.col("doc_id").alias("mix_id"), F.col("source").alias("mix_source"), "copies")
    same = F.col("doc.doc_id").eqNullSafe(F.col("mix_id")) & F.col("doc.source").eqNullSafe(F.col("mix_source"))
    rows = docs.select(whole(docs)).join(plan, same)
    return rows.select("doc", F.explode(F.sequence(F.lit(1).cast("long"), "copies"))).select("doc.*")


def document_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Words the mix takes of every document, with the size and target of its source."""
    plan = mix(sized(read(spark, source_dir, "documents")))
    return plan.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
