"""Quality ratings cleaned into one canonical label per page."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .pages import PAGE_KEY

# Quality classes in tie-break order: on equal support the later one wins.
QUALITY_ORDER = ["List", "Stub", "Start", "C", "B", "GA", "A", "FA"]


def canonical_quality(quality) -> F.Column:
    """The canonical spelling of a rating, NULL when it is not a known class."""
    key = F.upper(F.regexp_replace(quality, r"(?U)^\s+|\s+$", ""))
    mapping = F.create_map(*[x for q in QUALITY_ORDER for x in (F.lit(q.upper()), F.lit(q))])
    return F.try_element_at(mapping, key)


def quality_rank(label) -> F.Column:
    mapping = F.create_map(*[x for i, q in enumerate(QUALITY_ORDER) for x in (F.lit(q), F.lit(i))])
    return F.element_at(mapping, label)


def assessment_labels(assessments: DataFrame) -> DataFrame:
    """Per page: the label held by most distinct projects, their count, last rating time."""
    valid = (
        assessments.dropDuplicates()
        .select(*PAGE_KEY, "project", "assessed_ts", canonical_quality(F.col("quality")).alias("q"))
        .where(F.col("q").isNotNull())
    )
    support = valid.groupBy(*PAGE_KEY, "q").agg(F.count_distinct("project").alias("n"))
    best = support.groupBy(*PAGE_KEY).agg(
        F.max_by("q", F.struct("n", quality_rank(F.col("q")))).alias("quality")
    )
    totals = valid.groupBy(*PAGE_KEY).agg(
        F.count_distinct("project").alias("projects"), F.max("assessed_ts").alias("last_assessed")
    )
    return best.join(totals, PAGE_KEY).select(*PAGE_KEY, "quality", "projects", "last_assessed")
