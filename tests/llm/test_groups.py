import numpy as np
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, spark_partition_id, when

from playstats.llm import groups
from tests.llm.support import reference_components
from tests.support import rows


def test_union_find_matches_reference_components():
    edges = np.random.default_rng(1).integers(500, size=(400, 2))
    union_find = groups.UnionFind(500)
    for edge_batch in np.array_split(edges, 7):
        union_find.link(*edge_batch.T)
    assert union_find.roots.tolist() == reference_components(500, edges)


def test_skewed_key_is_spread_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 40)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.adaptive.enabled", False)
    skewed = session.range(30_000).withColumn(
        "key", when(col("id") % 3 == 1, 1).otherwise(col("id"))
    )
    min_ids = skewed.groupBy("key").agg(F.min("id").alias("first"))
    joined = groups.salted_left_join(skewed, min_ids, "key", col("id"))
    for result in (joined, groups.with_group_minimum(skewed, "key", "id", "first")):
        partition_counts = rows(
            result.groupBy(spark_partition_id()).agg(
                count_if(col("first") == col("key"))
            )
        )
        assert (
            sum(count for _, count in partition_counts) == 30_000
            and max(count for _, count in partition_counts) < 2000
        )
