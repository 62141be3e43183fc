"""The corpus jobs over a folder of tables: documents, labels, embeddings and pages.

Each takes a session and the folder. Jobs that need a tokenizer read word_bpe_49k.json, and those
that compare two byte_bpe_50k.json and piece_bpe_32k.model, in the folder that TOKENIZER_DIR names,
or in `tokenizers`.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wikiframe.llm import alignment, bpe, fingerprint, jaccard, language_model, lengths, lines, nearest, packing, quality, render, toxicity

#: Documents whose id has this remainder modulo 3 never show their labels to a classifier.
UNSEEN = 1
TOXIC, GOOD = 0.7, 0.5


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer(folder: str | None = None, file: str = "word_bpe_49k.json") -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], file)


def unseen(key: str = "doc_id"):
    """Whether a document is held out from learning."""
    return F.crc32(F.col(key).cast("string")) % 3 == UNSEEN


def encoded_documents(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Token count and digests of the ids, and of the text decoded from them, for every document."""
    return bpe.with_digests(table(spark, folder, "documents"), tokenizer(tokenizers), keep=["doc_id"])


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """The class of near-duplicates of every document."""
    return jaccard.near_duplicates(table(spark, folder, "documents"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five vectors of the highest inner product with each whose id is divisible by 50, in steps of 1/256."""
    vectors = table(spark, folder, "embeddings").select(
        "vec_id", F.transform("embedding", lambda x: F.when(F.abs(x) < float("inf"), F.floor(F.lit(256) * x.cast("double"))).cast("double")).alias("vector"))
    found = nearest.top_k(vectors.where("vec_id % 50 = 0"), vectors, 5, "vector", "vec_id")
    return found.withColumn("score", F.col("score").cast("long"))


def scored_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Log-probability of every document under a model that has not read a seventh of them."""
    return language_model.score(table(spark, folder, "documents"), F.crc32(F.col("doc_id").cast("string")) % 7 == 2)


def packed_documents(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Every document in sequences of 4,096 tokens, related documents together."""
    return packing.pack(table(spark, folder, "documents"), tokenizer(tokenizers), with_ids=False)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, 1 if it reads well."""
    docs = table(spark, folder, "documents")
    model = quality.fit(docs, table(spark, folder, "labels").where(~unseen()))
    return _judged(quality.score(docs, model, keep=["doc_id"], output="score"), GOOD)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, 1 if it insults."""
    docs = table(spark, folder, "documents")
    model = toxicity.fit(docs, table(spark, folder, "labels").where(~unseen()))
    return _judged(toxicity.score(docs, model, keep=["doc_id"], output="score"), TOXIC)


def _judged(scores: DataFrame, threshold: float) -> DataFrame:
    return scores.select("doc_id", unseen().alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Visible text of every web page."""
    return render.with_text(table(spark, folder, "pages"), keep=["page_id", "url"])


def fingerprinted_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document and of an edited copy, and how alike they are."""
    return fingerprint.edited_pairs(table(spark, folder, "documents"))


def token_length_histogram(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """How many documents have each length in tokens, with totals for every context limit."""
    return lengths.token_lengths(table(spark, folder, "documents"), tokenizer(tokenizers))


def aligned_tokens(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Where the tokens of a byte-level and of a piece tokenizer end together in every document."""
    files = [tokenizer(tokenizers, file) for file in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    return alignment.aligned(table(spark, folder, "documents"), *files, keep=["doc_id"])


def documents_without_shared_lines(spark: SparkSession, folder: str) -> DataFrame:
    """What every document loses when lines that five or more share stay in the last of them only."""
    kept = lines.without_repeated_lines(table(spark, folder, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
