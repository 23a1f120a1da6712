"""Conversations for training from trees of replies.

Every message names the one it answers. Root-to-leaf paths are found by joining
messages with themselves, each time reaching twice as far up; the branches of a
tree are ranked by the scores of their messages, and each chosen path becomes
one conversation in the template's form, with the places that count for the loss.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .common import stored

START, END = "<|im_start|>", "<|im_end|>"


def escape(text: Column) -> Column:
    """Text in which no control string can begin: ``<|`` gets a backslash between, and one more where it has some."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\\\|", r"<$1|")


def escape_role(role: Column) -> Column:
    """As ``escape``, and on one line."""
    return F.replace(F.replace(escape(role), F.lit("%"), F.lit("%25")), F.lit("\n"), F.lit("%0A"))


def unescape_role(role: Column) -> Column:
    return unescape(F.replace(F.replace(role, F.lit("%0A"), F.lit("\n")), F.lit("%25"), F.lit("%")))


def replies_in_order(messages: DataFrame) -> DataFrame:
    """Linear conversations (``conv_id``, ``turn``, ``role``, ``text``) as reply trees: each row answers the row before it.

    Rows of equal turn are put in order of role and text, null first.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    place = F.row_number().over(order).cast("long")
    return messages.withColumn("message_id", place).select(
        "conv_id", "message_id", F.when(F.col("message_id") > 1, F.col("message_id") - 1).alias("parent_id"), "role", "text", F.lit(0.0).alias("score")
    )


def best_paths(messages: DataFrame, branches: int = 1) -> DataFrame:
    """The ``branches`` best root-to-leaf paths of every tree, one row per message: ``tree``, ``leaf``, ``id``, ``depth``.

    The score of a path is the mean of its messages' scores (null counts as 0);
    of equals the one with the smaller leaf id comes first. A message whose
    parent is missing begins a tree. Messages that answer each other in a circle
    have no first message and are on no path.
    """
    ids = messages.select(F.struct("conv_id").alias("conv"), F.col("message_id").alias("id"), F.col("parent_id").alias("parent"), F.coalesce("score", F.lit(0.0)).alias("score"))
    ids = ids.groupBy("conv", "id").agg(F.min(F.struct("parent", "score")).alias("m")).select("conv", "id", "m.*")
    known = ids.select(F.col("conv").alias("c"), F.col("id").alias("up"))
    ids = ids.join(known, (F.col("conv") == F.col("c")) & (F.col("parent") == F.col("up")), "left")
    # up: an ancestor, steps above; total: the scores from the message to below that ancestor; null up: the root is reached.
    jumps = [stored(ids.select("conv", "id", "up", F.lit(1).alias("steps"), F.col("score").alias("total"), F.when(F.col("up").isNull(), F.col("id")).alias("root")))]
    open_rows = lambda: jumps[-1].filter("up is not null").count()
    left = open_rows()
    while left:
        far = jumps[-1].select(F.col("conv").alias("c"), F.col("id").alias("at"), F.col("up").alias("up2"), F.col("steps").alias("steps2"), F.col("total").alias("total2"), F.col("root").alias("root2"))
        step = jumps[-1].filter("up is not null").join(far, (F.col("conv") == F.col("c")) & (F.col("up") == F.col("at")), "left")
        add = lambda c: (F.col(c) + F.coalesce(F.col(c + "2"), F.lit(0))).alias(c)
        further = step.select("conv", "id", F.col("up2").alias("up"), add("steps"), add("total"), F.coalesce("root", "root2").alias("root"))
        jumps.append(stored(further.union(jumps[-1].filter("up is null"))))  # messages that have reached their root stay as they are
        before, left = left, open_rows()
        if left == before:  # only circles are left
            break
    parents = jumps[0].filter("up is not null").select(F.col("conv").alias("c"), F.col("up").alias("at"))
    leaves = jumps[-1].filter("root is not null").join(parents, (F.col("conv") == F.col("c")) & (F.col("id") == F.col("at")), "left_anti")
    rank = F.row_number().over(Window.partitionBy("conv", "root").orderBy(F.desc(F.col("total") / F.col("steps")), "id"))
    chosen = leaves.withColumn("rank", rank).filter(F.col("rank") <= branches)
    paths = chosen.select("conv", F.col("root"), F.col("id").alias("leaf"), "id", F.col("steps").alias("depth"))
    for k, jump in enumerate(jumps[:-1]):  # each time, the ancestors as far above again
        far = jump.select(F.col("conv").alias("c"), F.col("id").alias("at"), F.col("up").alias("up"))
        higher = paths.join(far, (F.col("conv") == F.col("c")) & (F.col("id") == F.col("at"))).filter("up is not null")
        paths = stored(paths.union(higher.select("conv", "root", "leaf", F.col("up").alias("id"), F.col("depth") - 2**k)))
    return paths.select(F.struct("conv", "root").alias("tree"), "leaf", "id", "depth")


def format_conversations(messages: DataFrame, branches: int = 1) -> DataFrame:
    """One formatted conversation per chosen path of the reply trees.

    ``messages`` has ``conv_id``, ``message_id`` (unique in its conversation),
    ``parent_id`` (null: a first message), ``role``, ``text`` and ``score``. Of
    rows that repeat a message id all are formatted. Null roles and texts are
    empty. Returns ``conv_id``, ``leaf_id``, ``formatted`` and ``loss_spans``:
    start and end, in code points, of each assistant text.
    """
    chosen = best_paths(messages, branches).select(F.col("tree.conv").alias("conv"), F.col("tree.root").alias("root"), "leaf", "id", "depth")
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    head = F.concat(F.lit(START), escape_role(role), F.lit("\n"))
    turns = messages.select(
        F.struct("conv_id").alias("c"), "message_id", head.alias("head"), escape(text).alias("body"), (role == "assistant").alias("loss")
    )
    tail = F.lit(END + "\n")
    grouped = (
        chosen.join(turns, (F.col("conv") == F.col("c")) & (F.col("id") == F.col("message_id")))
        .groupBy("conv", "root", "leaf").agg(F.sort_array(F.collect_list(F.struct("depth", "head", "body", "loss"))).alias("turns"))
    )
    begin = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("spans"))

    def walk(a: Column, t: Column) -> Column:
        start = a["at"] + F.length(t["head"])
        end = start + F.length(t["body"])
        spans = F.when(t["loss"], F.concat(a["spans"], F.array(F.struct(start.alias("start"), end.alias("end"))))).otherwise(a["spans"])
        return F.struct((end + len(END) + 1).alias("at"), spans.alias("spans"))

    return grouped.select(
        F.col("conv.conv_id").alias("conv_id"), F.col("leaf").alias("leaf_id"),
        F.array_join(F.transform("turns", lambda t: F.concat(t["head"], t["body"], tail)), "").alias("formatted"),
        F.aggregate("turns", begin, walk, lambda a: a["spans"]).alias("loss_spans"),
    )


def parse_turns(formatted: Column) -> Column:
    """Turns read back from a formatted conversation: an array of ``role`` and ``text``."""
    pieces = F.filter(F.split(formatted, r"<\|im_start\|>"), lambda x, i: i > 0)
    return F.transform(pieces, lambda x: F.struct(
        unescape_role(F.substring_index(x, "\n", 1)).alias("role"),
        unescape(F.regexp_extract(x, r"(?s)^[^\n]*\n(.*)<\|im_end\|>\n$", 1)).alias("text"),
    ))


def loss_text(formatted: Column, spans: Column) -> Column:
    """All text under the loss mask, as it was before formatting."""
    return F.array_join(F.transform(spans, lambda s: unescape(F.substring(formatted, s["start"] + 1, s["end"] - s["start"]))), "")


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format linear conversations and describe each from its formatted text alone."""
    made = format_conversations(replies_in_order(conversations))
    turns = parse_turns(F.col("formatted"))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return made.withColumn("turns", turns).withColumn("learned", loss_text(F.col("formatted"), F.col("loss_spans"))).select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"), F.length("formatted").cast("long").alias("formatted_chars"),
    )
