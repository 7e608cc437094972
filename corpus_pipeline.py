"""Preparation of a document corpus for training, from raw documents to packed sequences.

Run it with ``run(spark, folder)``; the folder holds the tables ``documents``
and ``labels``, and ``spark.checkpoint.dir`` names a folder all executors
share. Every stage's result is written there before the next one starts, so a
lost executor costs no finished stage. What a stage and its operators wrote is
removed when no later stage reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from supplyplan.llm import exact_duplicates, mixing, near_duplicates, queries, toxicity
from supplyplan.llm.scratch import Scratch, temporary_tables


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose worst passage the classifier finds acceptable."""
    score = toxicity.toxicity(F.col("text"), queries.toxicity_model(spark, sf_dir))
    return docs.filter(score < queries.TOXIC_FROM)


def without_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return exact_duplicates.drop_copies(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return near_duplicates.drop_near_copies(docs)


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeated or left out so that sources have their target shares."""
    return mixing.mix(docs)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The pieces of all documents with their token ids, placed in training sequences."""
    return queries.pack_tokens(docs)


STAGES = [("toxicity", without_toxic), ("exact copies", without_copies), ("near copies", without_near_copies),
          ("mixing", mixed), ("packing", packed)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages in turn over the documents of a folder."""
    scratch, before = Scratch(spark, "corpus"), None
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        step = name.replace(" ", "-")
        with temporary_tables():
            docs = scratch.write(stage(spark, docs, sf_dir), step)
        if before:
            scratch.drop(before)
        before = step
    return docs
