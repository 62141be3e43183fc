"""Token counts of a corpus: an exact histogram of encoded lengths with sums over its tail.

How many tokens does the corpus hold, how long is the median document, what remains when every
document is cut at a context limit? One row per length that occurs answers these for every limit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wikiframe.llm.bpe import with_lengths
from wikiframe.session import cut_lineage

#: Lengths summed together before the tail sums run over blocks of lengths.
BLOCK = 4096


def length_histogram(lengths: DataFrame, length: str = "n_tokens") -> DataFrame:
    """One row per length L with exact sums over all documents; rows without a length take no part.

    documents: documents of length L; documents_longer, tokens_longer: those longer than L;
    total_tokens: tokens of all documents; truncated_tokens: what is left when every document is
    cut to L tokens; share: part of the documents of length L or less, so the first row whose
    share reaches q holds the q-quantile.

    Documents are counted per length once, and these counts are written to the checkpoint folder
    before anything is ordered, so that no text is encoded twice. Tail sums run within blocks of
    lengths, and over the blocks' totals, so no task sees the whole histogram.
    """
    counted = cut_lineage(
        lengths.where(F.col(length).isNotNull()).groupBy(F.col(length).cast("long").alias("length")).agg(F.count("*").alias("documents"))
        .withColumn("tokens", F.col("length") * F.col("documents")).withColumn("block", F.floor(F.col("length") / BLOCK))
    )
    after = Window.orderBy(F.desc("block")).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.orderBy("block").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    blocks = (
        counted.groupBy("block").agg(F.sum("documents").alias("d"), F.sum("tokens").alias("t"))
        .select(
            "block", F.coalesce(F.sum("d").over(after), F.lit(0)).alias("d_after"), F.coalesce(F.sum("t").over(after), F.lit(0)).alias("t_after"),
            F.sum("d").over(everything).alias("all_documents"), F.sum("t").over(everything).alias("total_tokens"))
    )
    longer = Window.partitionBy("block").orderBy(F.desc("length")).rowsBetween(Window.unboundedPreceding, -1)
    sums = counted.join(blocks, "block").select(
        "length", "documents", "total_tokens", "all_documents",
        (F.coalesce(F.sum("documents").over(longer), F.lit(0)) + F.col("d_after")).alias("documents_longer"),
        (F.coalesce(F.sum("tokens").over(longer), F.lit(0)) + F.col("t_after")).alias("tokens_longer"),
    )
    return sums.select(
        "length", "documents", "documents_longer", "tokens_longer", "total_tokens",
        (F.col("total_tokens") - F.col("tokens_longer") + F.col("length") * F.col("documents_longer")).alias("truncated_tokens"),
        (1 - F.col("documents_longer") / F.col("all_documents")).alias("share"),
    )


def token_lengths(docs: DataFrame, tokenizer: str, text: str = "text") -> DataFrame:
    """The histogram of the texts' lengths in tokens; null and empty texts have length 0."""
    return length_histogram(with_lengths(docs, tokenizer, text, keep=[]))
