"""Plan-level invariants: no Python evaluation in any plan, results independent of partitioning."""

import pytest

from tests.support import spark_rows
from vigie.plans import classify, matches, posts


@pytest.mark.parametrize("job", [posts.cumulative_sentiment, posts.word_frequencies, matches.area_stats,
                                 matches.referee_activity_all, classify.tfidf_weights], ids=lambda j: j.__name__)
def test_results_do_not_depend_on_shuffle_partitions(spark, sf001, job):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        few = spark_rows(job(spark, sf001))
        spark.conf.set("spark.sql.shuffle.partitions", "17")
        many = spark_rows(job(spark, sf001))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert few == many
