"""From raw documents to tokens: quality rules, boilerplate lines, near duplicates, source mix, SentencePiece.

Each stage takes all that the one before kept, and its result is written before
the next stage reads it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm import line_dedup, mixing, pieces, quality, simhash
from sluice.llm.common import read
from sluice.session import work_root

# Share of a source's texts above which a line is boilerplate. A source mixes many sites, so a line common on
# some of them is rarer in the source than it is on a site.
SOURCE_SHARE = 0.05


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules, whose cutoffs the labels certify."""
    return quality.keep_good(docs, read(spark, sf_dir, "labels"))


def site_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without the lines common in their source.

    Near duplicates are removed only later, so a group of them counts once here;
    otherwise the lines that they share would go from all of them.
    """
    clean = line_dedup.drop_boilerplate(docs, F.col("source"), max_share=SOURCE_SHARE, near_copies_once=True).drop("lines_dropped")
    return clean.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return simhash.keep_one_of_each(docs).select(docs.columns)


def source_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents in the target mix of sources; a document taken more than once has as many rows."""
    return mixing.mixed_documents(docs).select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document in the mix."""
    return pieces.with_tokens(docs.select("doc_id", "source", "text"), pieces.model_bytes()).select(
        "doc_id", "source", "ids", F.size("ids").cast("long").alias("n_tokens")
    )


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", site_lines),
    ("SimHash near-dedup", near_duplicates),
    ("mixing sources to target weights", source_mix),
    ("SentencePiece encoding and decoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents; each stage's result is kept as Parquet in a new folder of the shared work folder."""
    root = f"{work_root(spark)}/corpus-{uuid.uuid4().hex}"
    docs = read(spark, sf_dir, "documents")
    for n, (_, stage) in enumerate(STAGES, 1):
        stage(spark, docs, sf_dir).write.parquet(f"{root}/{n}")
        docs = spark.read.parquet(f"{root}/{n}")
    return docs
