"""Prepare a training corpus from raw documents, stage by stage.

Every stage takes ``(spark, docs, tables_dir)`` and returns the documents it
keeps; the last one returns the token ids of each piece of text and where they
lie in the training sequences.  ``run`` stores each stage's result, so that a later one can be
repeated without the earlier ones.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from autobattle.llm import jobs, mixing, near_duplicates, packing, quality, repeated_passages
from autobattle.session import materialize
from autobattle.sources.tables import read_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop the documents that the quality model rejects."""
    scored = quality.score_quality(docs, jobs.quality_model(spark, tables_dir), to="_score")
    return scored.where(F.col("_score") >= jobs.GOOD_SCORE).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return near_duplicates.drop_near_duplicates(docs)


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Leave each passage that several documents share in one of them."""
    docs = docs.select(docs.columns)
    cut = repeated_passages.remove_passages(docs, repeated_passages.repeated_passages(docs))
    return cut.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Take each source's documents as often as its weight asks for."""
    return mixing.mixed_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Tokenise the documents and pack them into training sequences."""
    return packing.packed_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("keep good documents", keep_good_documents),
    ("drop near duplicates", drop_near_duplicates),
    ("remove repeated passages", remove_repeated_passages),
    ("mix sources", mix_sources),
    ("pack sequences", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
