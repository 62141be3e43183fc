"""Costly steps keep all cores busy."""

from wikiframe.plans.page_reports import parsed_pages
from wikiframe.session import spread


def test_pages_are_parsed_by_several_tasks_for_each_core(spark, sf001):
    assert parsed_pages(spark, sf001, "type").rdd.getNumPartitions() == 4 * spark.sparkContext.defaultParallelism


def test_spread_keeps_small_partitions_apart(spark):
    rows = spark.range(100).selectExpr("id % 50 a", "id % 50 b").groupBy("a", "b").count()
    assert spread(rows, "b", "a").rdd.getNumPartitions() == 4 * spark.sparkContext.defaultParallelism
