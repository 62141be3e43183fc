"""Learned reports: article quality, topic clusters and category suggestions.

Features come from the same parsed pages as every other report; models are
Spark ML pipelines trained on the executors.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import (
    IDF,
    HashingTF,
    IndexToString,
    Normalizer,
    StandardScaler,
    StringIndexer,
    VectorAssembler,
)
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.assessments import assessment_labels
from ..operators.history import editor_key
from ..operators.pages import PAGE_KEY, distinct_revisions
from ..session import cut_lineage, work_dir
from ..sources.tables import read_table
from .category_reports import members_of
from .link_reports import load_graph
from .page_reports import paragraphs_of, word_count

HOLDOUT_MODULUS = 5

QUALITY_FEATURES = [
    "text_bytes", "paragraphs", "words", "links", "categories", "external", "highlights",
    "revisions", "in_links", "editors", "minor_edits", "anon_edits", "history_days",
]


def article_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per article: size, structure, history and inbound-link features."""
    g = load_graph(spark, tables_dir, "text", "paragraphs", "category_links", "externalLinks", "highlights")
    arts = g.articles()
    base = arts.select(
        *PAGE_KEY,
        F.octet_length("text").cast("double").alias("text_bytes"),
        F.size("paragraphs").cast("double").alias("paragraphs"),
        word_count(F.col("paragraphs")).cast("double").alias("words"),
        F.aggregate("links", F.lit(0), lambda a, ls: a + F.size(ls)).cast("double").alias("links"),
        F.size("category_links").cast("double").alias("categories"),
        F.size("externalLinks").cast("double").alias("external"),
        F.size("highlights").cast("double").alias("highlights"),
    )
    revisions = distinct_revisions(read_table(spark, tables_dir, "page_revisions"))
    revs = revisions.groupBy(*PAGE_KEY).agg(
        F.count(F.lit(1)).cast("double").alias("revisions"),
        F.count_distinct(editor_key(F.col("contributor"))).cast("double").alias("editors"),
        F.count(F.when(F.col("minor"), 1)).cast("double").alias("minor_edits"),
        F.count("contributor.ip").cast("double").alias("anon_edits"),
        ((F.unix_micros(F.max("rev_ts")) - F.unix_micros(F.min("rev_ts"))) / 8.64e10).alias("history_days"),
    )
    edges = g.edges().where(F.col("src_page_id") != F.col("dst_page_id"))
    inbound = edges.groupBy("wiki_db", F.col("dst_page_id").alias("page_id")).agg(
        F.count(F.lit(1)).cast("double").alias("in_links")
    )
    return (
        base.join(revs, PAGE_KEY, "left")
        .join(inbound, PAGE_KEY, "left")
        .fillna(0.0, subset=["revisions", "in_links", "editors", "minor_edits", "anon_edits", "history_days"])
    )


def with_log_features(df: DataFrame) -> DataFrame:
    """log(1 + x) of every quality feature: sizes and counts are heavy-tailed."""
    return df.select("*", *[F.log1p(c).alias(f"log_{c}") for c in QUALITY_FEATURES])


def fit_quality_model(train: DataFrame) -> PipelineModel:
    """Fit features -> quality class; the returned model maps features to `predicted`.

    Multinomial logistic regression on standardised log features.
    """
    indexer = StringIndexer(inputCol="quality", outputCol="label").fit(train)
    learner = Pipeline(
        stages=[
            VectorAssembler(inputCols=[f"log_{c}" for c in QUALITY_FEATURES], outputCol="raw"),
            StandardScaler(inputCol="raw", outputCol="features"),
            LogisticRegression(maxIter=300, regParam=0.05, featuresCol="features", labelCol="label"),
        ]
    ).fit(indexer.transform(train))
    to_name = IndexToString(inputCol="prediction", outputCol="predicted", labels=indexer.labels)
    return PipelineModel(stages=[*learner.stages, to_name])


def quality_model(spark: SparkSession, tables_dir: str, model_path: str | None = None) -> DataFrame:
    """Predicted quality class of every article.

    Trained only on labelled pages whose page_id is not a multiple of
    HOLDOUT_MODULUS; those pages' labels are kept out for evaluation. The
    fitted pipeline is saved to `model_path` (a fresh folder under the
    checkpoint folder by default) for later scoring.
    """
    feats = cut_lineage(with_log_features(article_features(spark, tables_dir)))
    labels = assessment_labels(read_table(spark, tables_dir, "page_assessments")).select(*PAGE_KEY, "quality")
    train = (
        feats.join(labels, PAGE_KEY)
        .where(F.col("page_id") % HOLDOUT_MODULUS != 0)
    )
    model = fit_quality_model(train)
    model.write().save(model_path or work_dir(spark, "quality-model"))
    return model.transform(feats).select(*PAGE_KEY, "predicted")


def load_quality_model(path: str) -> PipelineModel:
    return PipelineModel.load(path)


# ---------------------------------------------------------------- topics

TOPIC_WORD = r"[\p{L}\p{M}\p{N}]{3,}"
#: Wikis whose topics are fitted at the same time.
FITTED_TOGETHER = 4


def topic_clusters(spark: SparkSession, tables_dir: str, max_topics: int = 8) -> DataFrame:
    """Articles of each wiki clustered into topics from their words and link targets.

    Each article becomes a TF-IDF vector over its lower-cased words and its
    link targets (prefixed, so a link and a word never collide), normalised
    to unit length; k-means then groups them per wiki. Columns: wiki_db,
    page_id, topic.
    """
    g = load_graph(spark, tables_dir, "paragraphs")
    arts = g.articles()
    words = arts.select(
        *PAGE_KEY,
        F.filter(
            F.regexp_extract_all(F.lower(F.array_join("paragraphs", " ")), F.lit(TOPIC_WORD), 0),
            lambda w: F.length(w) > 0,
        ).alias("words"),
        F.flatten(F.transform("links", lambda ls: F.transform(ls, lambda x: F.concat(F.lit("link:"), x["id"])))).alias(
            "targets"
        ),
    ).select(*PAGE_KEY, F.concat("words", "targets").alias("tokens"))
    # Words are hashed once: fitting goes through the articles many times.
    hashed = HashingTF(inputCol="tokens", outputCol="tf", numFeatures=1 << 16).transform(words)
    counted = cut_lineage(hashed.select(*PAGE_KEY, "tf"))
    sizes = counted.groupBy("wiki_db").count().orderBy("wiki_db").collect()

    def clustered(wiki: str, articles: int) -> DataFrame:
        docs = counted.where(F.col("wiki_db") == wiki)
        k = max(1, min(max_topics, articles // 4))
        if k == 1:
            return docs.select(*PAGE_KEY, F.lit(0).alias("topic"))
        stages = [
            IDF(inputCol="tf", outputCol="tfidf"),
            Normalizer(inputCol="tfidf", outputCol="features"),
            KMeans(k=k, seed=11, featuresCol="features", predictionCol="topic"),
        ]
        return Pipeline(stages=stages).fit(docs).transform(docs).select(*PAGE_KEY, F.col("topic").cast("int").alias("topic"))

    # The rounds of one wiki's clustering are short jobs that leave cores idle, so several wikis are fitted at a time.
    with ThreadPoolExecutor(FITTED_TOGETHER) as pool:
        parts = list(pool.map(lambda r: clustered(r["wiki_db"], r["count"]), sizes))
    return reduce(DataFrame.unionByName, parts) if parts else counted.select(*PAGE_KEY, F.lit(0).alias("topic"))


# ---------------------------------------------------------------- category suggestions


def category_suggestions(spark: SparkSession, tables_dir: str, k: int = 3) -> DataFrame:
    """Categories suggested for uncategorized articles from their link neighbours.

    Every categorized article linked from or linking to an uncategorized one
    votes for its own categories; a category's score is the share of such
    neighbours in it. Columns: wiki_db, page_id, rank, category, score,
    neighbours.
    """
    g = load_graph(spark, tables_dir, "category_links")
    members = members_of(g.pages.select(*PAGE_KEY, "ns", "category_links")).select("wiki_db", "category", "page_id")
    arts = g.articles().select(*PAGE_KEY)
    uncategorized = arts.join(members, PAGE_KEY, "left_anti")
    edges = g.edges().where(F.col("src_page_id") != F.col("dst_page_id"))
    und = edges.select("wiki_db", F.col("src_page_id").alias("page_id"), F.col("dst_page_id").alias("nb")).unionByName(
        edges.select("wiki_db", F.col("dst_page_id").alias("page_id"), F.col("src_page_id").alias("nb"))
    ).distinct()
    nbrs = und.join(uncategorized, PAGE_KEY, "left_semi")
    n_nb = nbrs.groupBy(*PAGE_KEY).agg(F.count(F.lit(1)).alias("neighbours"))
    votes = nbrs.join(
        members.select("wiki_db", F.col("page_id").alias("nb"), "category"), ["wiki_db", "nb"]
    ).groupBy(*PAGE_KEY, "category").agg(F.count(F.lit(1)).alias("v"))
    w = Window.partitionBy(*PAGE_KEY).orderBy(F.col("v").desc(), F.col("category").asc())
    return (
        votes.join(n_nb, PAGE_KEY)
        .withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= k)
        .select(*PAGE_KEY, "rank", "category", (F.col("v") / F.col("neighbours")).alias("score"), "neighbours")
    )
