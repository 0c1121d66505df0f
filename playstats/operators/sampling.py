"""Weighted sampling with replacement."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    floor,
    lit,
    pmod,
    shiftrightunsigned,
    xxhash64,
)

from playstats.operators.ordered import with_running_sum
from playstats.operators.relational import explode_range

_NUM_BLOCKS = 4096


def weighted_sample(
    df: DataFrame, key: str, weight: Column, size: int, seed: int = 0
) -> DataFrame:
    """Sample exactly `size` items with replacement, with probability proportional to weight.

    Returns a 1-based `draw_no`, the sampled `key` and its probability as `weight`. Keys must be unique, and
    weights must be positive integers or decimals. The result is deterministic for a given input and seed.

    Uses inverse transform sampling: each item covers an interval of the cumulative distribution, and each draw
    is hashed to a point in [0, 1). That range is split into as many bins as there are items, which turns the
    range join into an equi-join with about two candidates per draw. Scans `df` three times.
    """
    weights = df.select(key, weight.alias("mass"))
    num_bins, total_weight = weights.agg(
        count("*"), F.sum("mass").cast("double")
    ).first()

    block = pmod(xxhash64(key), lit(_NUM_BLOCKS))
    intervals = with_running_sum(weights, [], key, block, "mass", "reach").select(
        key,
        (col("mass").cast("double") / total_weight).alias("weight"),
        ((col("reach") - col("mass")).cast("double") / total_weight).alias("low"),
        (col("reach").cast("double") / total_weight).alias("high"),
    )
    binned_intervals = explode_range(
        intervals,
        key,
        "cell",
        floor(col("low") * num_bins),
        floor(col("high") * num_bins),
    )

    uniform_value = (
        shiftrightunsigned(xxhash64(lit(seed).cast("bigint"), "id"), 11) / 2.0**53
    )
    draws = df.sparkSession.range(1, size + 1).select(
        col("id").alias("draw_no"), uniform_value.alias("point")
    )
    return (
        draws.withColumn("cell", floor(col("point") * num_bins))
        .join(binned_intervals.hint("merge"), "cell")
        .filter("low <= point and point < high")
        .select("draw_no", key, "weight")
    )
