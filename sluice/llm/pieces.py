"""SentencePiece BPE encoding in linear time, and decoding.

For every prefix of a word, the encoding of that prefix ends in exactly one
token. An automaton yields the vocabulary's tokens that end at each place; the
right one is that which the merge rules leave beside the last token of the
prefix before it. The ids are then read back from the end of the word.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .common import read

SPACE = "▁"  # stands for a space in pieces
MODEL = "piece_bpe_32k.model"
LETTER = "[A-Za-zÀ-ɏ]"
OTHER = f"[^A-Za-zÀ-ɏ{SPACE}]"
# Words a worker remembers the ids of (some 55 MB), then it starts afresh.
REMEMBERED = 300_000
# Longer words are not remembered: text without spaces is one long word, and hardly comes twice.
SHORT = 32
# Texts whose ids are in memory at once.
TEXTS = 200


class Pairs(dict):
    """Whether two tokens may stand side by side, by first id * number of ids + second id; a first id of -1 stands for none."""

    def __init__(self, encoder: PieceEncoder):
        self.encoder = encoder

    def __missing__(self, pair: int) -> bool:
        first, second = divmod(pair, len(self.encoder.text_of))
        self[pair] = fits = first < 0 or self.encoder.compatible(self.encoder.text_of[first], self.encoder.text_of[second])
        return fits


class PieceEncoder(dict):
    """Encodes like the library's BPE model of the same file; as a dict it maps words met before to their ids, as 32-bit numbers in bytes."""

    def __init__(self, model: bytes):
        import ahocorasick
        import sentencepiece

        self.library = sp = sentencepiece.SentencePieceProcessor(model_proto=model)
        ids = range(sp.get_piece_size())
        self.bytes = {int(sp.id_to_piece(i)[3:5], 16): i for i in ids if sp.is_byte(i)}
        self.text_of = [sp.id_to_piece(i) for i in ids]
        text = {i: self.text_of[i] for i in ids if not (sp.is_byte(i) or sp.is_control(i) or sp.is_unknown(i) or sp.is_unused(i))}
        self.scores = {p: sp.get_score(i) for i, p in text.items()}
        self.halves: dict[str, tuple[str, str]] = {}  # of each piece: what its last merge joined
        self.automaton = ahocorasick.Automaton()
        for i, piece in text.items():
            steps = self.merged(piece)
            if steps[-1] == [piece]:  # others are never the result of merging
                self.automaton.add_word(piece, (len(piece), i))
                if len(piece) > 1:
                    self.halves[piece] = tuple(steps[-2])
        self.automaton.make_automaton()
        self.pairs = Pairs(self)
        # No piece has a space after another character, so a text can be cut before each run of spaces.
        # Where none joins a Latin letter to another character either, it is also cut between those.
        if any(re.search(f"[^{SPACE}]{SPACE}", p) for p in self.scores):
            parts = "(?s).+"
        elif any(re.search(f"{LETTER}{OTHER}|{OTHER}{LETTER}", p) for p in self.scores):
            parts = f"{SPACE}*[^{SPACE}]+|{SPACE}+$"
        else:
            parts = f"{SPACE}*(?:{LETTER}+|{OTHER}+)|{SPACE}+$"
        self.cut = re.compile(parts)

    def merged(self, text: str) -> list[list[str]]:
        """All steps of merging by the rules: always the best-scored pair of neighbours, the first of equals."""
        steps = [list(text)]
        while True:
            parts = steps[-1]
            best = max(((self.scores[a + b], -i) for i, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in self.scores), default=None)
            if not best:
                return steps
            i = -best[1]
            steps.append([*parts[:i], parts[i] + parts[i + 1], *parts[i + 2 :]])

    def compatible(self, a: str, b: str) -> bool:
        """Whether merging leaves these two tokens side by side.

        Undoes the merges at the border from the last one on. In between, the
        two pieces at the border must never have been the best pair to merge.
        """
        if SPACE * 2 in a + b:  # runs of spaces have equal scores, whose order depends on the place
            return self.merged(a + b)[-1] == [a, b]
        following = (float("-inf"), 2)  # score of the merge that came after the present state; of equals the left one comes first
        while (self.scores.get(a + b, float("-inf")), 1) <= following:
            if len(a) == len(b) == 1:
                return True
            if len(b) == 1 or len(a) > 1 and self.scores[a] < self.scores[b]:
                following, a = (self.scores[a], 2), self.halves[a][1]
            else:
                following, b = (self.scores[b], 0), self.halves[b][0]
        return False

    def __missing__(self, word: str) -> bytes:
        last = [-1] * (len(word) + 1)  # by the prefix's last place: its last token; -1 before the word and after a character no piece holds
        size, pairs = len(self.text_of), self.pairs
        for end, (n, piece) in self.automaton.iter(word):
            if last[end] < 0 and pairs[last[end - n] * size + piece]:
                last[end] = piece
        ids, end = [], len(word) - 1
        while end >= 0:
            piece = last[end]
            if piece < 0:
                ids += [self.bytes[b] for b in reversed(word[end].encode())]
                end -= 1
            else:
                ids.append(piece)
                end -= len(self.text_of[piece])
        found = array("i", reversed(ids)).tobytes()
        if len(word) <= SHORT:
            self[word] = found
        return found

    def encode(self, text: str) -> np.ndarray:
        """All ids of a whole text, the end id last."""
        if len(self) > REMEMBERED:
            self.clear()
        if len(self.pairs) > REMEMBERED:
            self.pairs.clear()
        words = self.cut.findall(self.library.normalize(text))
        return np.frombuffer(b"".join([*map(self.__getitem__, words), array("i", [self.library.eos_id()]).tobytes()]), np.int32)


@lru_cache(maxsize=1)
def encoder(model: bytes) -> PieceEncoder:
    return PieceEncoder(model)


def model_bytes(folder: str | None = None) -> bytes:
    """The tokenizer model in a folder, by default the one named by TOKENIZER_DIR; tasks get it from here, not from their disk."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], MODEL), "rb") as f:
        return f.read()


def _encode_batches(batches: Iterator[pa.RecordBatch], model: bytes, text_col: str) -> Iterator[pa.RecordBatch]:
    enc = encoder(model)
    for batch in batches:
        for start in range(0, batch.num_rows, TEXTS):
            part = batch.slice(start, TEXTS)
            ids = [enc.encode(t or "") for t in part.column(text_col).to_pylist()]
            decoded = [enc.library.decode(i.tolist()) for i in ids]
            columns = [*part.columns, pa.array(ids, pa.list_(pa.int32())), pa.array(decoded, pa.string())]
            yield pa.RecordBatch.from_arrays(columns, [*part.schema.names, "ids", "decoded"])


def with_tokens(docs: DataFrame, model: bytes, text_col: str = "text") -> DataFrame:
    """Adds ``ids``, the token ids of the whole text with the end id last, and ``decoded``, the text they stand for.

    Null is encoded as the empty text. Columns of these names are replaced.
    """
    plain = docs.drop("ids", "decoded")
    schema = T.StructType([*plain.schema.fields, T.StructField("ids", T.ArrayType(T.IntegerType())), T.StructField("decoded", T.StringType())])
    return plain.mapInArrow(partial(_encode_batches, model=model, text_col=text_col), schema)


def token_digests(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Number of tokens of each document, with digests of its ids and of the decoded text."""
    return with_tokens(docs.select("doc_id", "text"), model_bytes()).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_tokens(spark: SparkSession, source_dir: str) -> DataFrame:
    """Token counts and digests of every document."""
    return token_digests(spark, read(spark, source_dir, "documents"))
