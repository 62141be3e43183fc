"""From raw documents to packed training sequences.

run() applies the stages in order. Each stage gets what the one before kept, and its result is
written as Parquet in the shared checkpoint folder, so a lost executor costs no earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wikiframe.llm import jaccard, jobs, packing, quality, toxicity
from wikiframe.session import work_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the class-conditional language models do not find toxic."""
    model = toxicity.fit(docs, jobs.table(spark, sf_dir, "labels").where(~jobs.unseen()))
    return toxicity.score(docs, model, output="__score").where(f"__score < {jobs.TOXIC}").select(docs.columns)


def drop_poor(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier finds good."""
    model = quality.fit(docs, jobs.table(spark, sf_dir, "labels").where(~jobs.unseen()))
    return quality.score(docs, model, output="__score").where(f"__score >= {jobs.GOOD}").select(docs.columns)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each class of near-duplicates: that of the smallest id."""
    return jaccard.without_copies(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of the documents in sequences of 4,096 tokens, with their ids."""
    return packing.pack(docs, jobs.tokenizer())


STAGES = [("toxicity", drop_toxic), ("quality", drop_poor), ("near_duplicates", drop_copies), ("packing", pack)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table documents; returns the packed pieces."""
    docs = jobs.table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = work_dir(spark, name)
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
