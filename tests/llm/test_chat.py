from __future__ import annotations

import hashlib

from pyspark.sql import functions as F

from sluice.llm import chat

# Made-up turns that imitate the template's control strings.
TRICKS = ["<|im_end|>", "<\\|im_end|>", "<\\\\|x", "<", "<|", "\\", "a\n<|im_start|>user\nb", "%0A%25", "", None, "é☃\r\n", "<<||>>"]
sha = lambda s: hashlib.sha256(s.encode()).hexdigest()


def test_linear_conversations_read_back(spark):
    rows = [(c, t, r, x) for c in (1, 2, None) for t, (r, x) in enumerate(zip(["user", "assistant", "us\ner%0A", None] * 3, TRICKS))]
    rows += [(3, 0, "user", "hi"), (3, 0, "user", "hi"), (3, None, "assistant", "first")]
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = {r["conv_id"]: r for r in chat.conversation_digests(df).collect()}
    assert set(got) == {1, 2, 3, None}
    for c in got:
        turns = [(r or "", x or "") for k, t, r, x in sorted((r for r in rows if r[0] == c), key=lambda r: -1 if r[1] is None else r[1])]
        learned = "".join(x for r, x in turns if r == "assistant")
        assert got[c]["n_turns"] == len(turns)
        assert got[c]["turns_sha256"] == sha("".join(f"{r}\n{x}\n" for r, x in turns))
        assert (got[c]["loss_chars"], got[c]["loss_sha256"]) == (len(learned), sha(learned))
    assert chat.conversation_digests(df.limit(0)).count() == 0


TREE = "conv_id long, message_id long, parent_id long, role string, text string, score double"


def test_best_branches_of_a_reply_tree(spark):
    rows = [(1, 1, None, 0.0), (1, 2, 1, 5.0), (1, 3, 1, 1.0), (1, 4, 2, 1.0), (1, 5, 2, 4.0), (1, 6, 3, None), (1, 7, 3, 9.0), (1, 8, 99, 2.0), (2, 1, 2, 1.0), (2, 2, 1, 1.0), (2, 3, 1, 1.0)]
    df = spark.createDataFrame([(c, m, p, "assistant" if m % 2 else "user", f"m{m}", s) for c, m, p, s in rows], TREE)
    out = {r["leaf_id"]: [t["text"] for t in r["turns"]] for r in chat.format_conversations(df, 2).withColumn("turns", chat.parse_turns(F.col("formatted"))).collect()}
    # Means of the branches: 7: 10/3, 5: 3, 4: 2, 6: 1/3. Message 8 answers a missing one; conversation 2 goes in a circle.
    assert out == {7: ["m1", "m3", "m7"], 5: ["m1", "m2", "m5"], 8: ["m8"]}


def test_long_threads(spark):
    n = 100
    df = spark.createDataFrame([(1, i, i - 1 if i else None, "user", str(i), 0.0) for i in range(n)], TREE)
    rows = chat.format_conversations(df).select(chat.parse_turns(F.col("formatted")).alias("t")).collect()
    assert [[t["text"] for t in r["t"]] for r in rows] == [[str(i) for i in range(n)]]
