"""Prepare a document corpus for training: filter, deduplicate, mix and tokenise.

Each stage takes the documents its predecessor kept, stored as Parquet, and works on
all of them. Stages: drop low-quality documents, remove lines that repeat across the
corpus, keep one of each group of near-duplicate documents, repeat or thin out sources
to their target weights, and encode the texts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedwarden.llm import bpe, line_dedup, mixing, near_duplicates, quality_model
from feedwarden.sources.tables import read_table
from feedwarden.storage import materialize


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    net = quality_model.train_on(docs, read_table(spark, sf_dir, "labels"))
    scored = quality_model.score(docs, net, keep_text=True)
    return scored.where(F.col("quality_score") >= quality_model.ACCEPT).select(docs.columns)


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one line of each group of equal or similar lines; all documents stay."""
    return line_dedup.remove_lines(docs, line_dedup.repeated_lines(docs))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return near_duplicates.without_near_duplicates(docs)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that each source reaches its target."""
    return mixing.repeat_documents(docs, mixing.mix_sources(docs))


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text by its tokens; ``exact`` says that they decode to the text."""
    both = bpe.decode(bpe.encode(docs, keep_text=True))
    exact = F.col("decoded") == F.coalesce("text", F.lit(""))
    return both.withColumns({"n_tokens": F.size("token_ids"), "exact": exact}).drop("text", "decoded")


STAGES = [
    ("quality classifier", keep_good_documents),
    ("line dedup", remove_repeated_lines),
    ("near-duplicate documents", keep_one_of_each_group),
    ("source mixing", mix_to_weights),
    ("tokens", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), "corpus-" + name.replace(" ", "-"))
    return docs
