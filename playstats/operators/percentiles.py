"""Exact percentiles of groups that are too large to sort in one task."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, lit, when

from playstats.functions.numbers import floor_div, truncating_div


def exact_percentiles(
    df: DataFrame,
    key_col: str,
    value_col: str,
    percentiles: Mapping[str, int],
    bin_width: int,
) -> DataFrame:
    """Compute nearest-rank `percentiles` of the integer `value_col` per `key_col`, with one column per percentile.

    A histogram locates the bin containing each rank, ceil(p * n / 100), so only that bin's distinct values
    (at most `bin_width`) are sorted. Keys and values must not be null. Scans `df` twice.
    """
    binned = df.select(
        key_col, value_col, floor_div(col(value_col), bin_width).alias("bin")
    )
    key_window = Window.partitionBy(key_col)
    target_rank = truncating_div(col("percent") * col("total") + 99, 100)
    target_bins = (
        binned.groupBy(key_col, "bin")
        .agg(count("*").alias("size"))
        .withColumn("total", F.sum("size").over(key_window))
        .withColumn(
            "below", F.sum("size").over(key_window.orderBy("bin")) - col("size")
        )
        .withColumn("percent", explode(lit(sorted(set(percentiles.values())))))
        .withColumn("place_in_bin", target_rank - col("below"))
        .filter(col("place_in_bin").between(1, col("size")))
    )
    candidates = (
        binned.groupBy(key_col, "bin", value_col)
        .agg(count("*").alias("copies"))
        .join(target_bins, [key_col, "bin"])
        .withColumn(
            "reached",
            F.sum("copies").over(
                Window.partitionBy(key_col, "percent").orderBy(value_col)
            ),
        )
        .filter(col("reached") >= col("place_in_bin"))
    )
    return candidates.groupBy(key_col).agg(
        *(
            F.min(when(col("percent") == percent, col(value_col))).alias(name)
            for name, percent in percentiles.items()
        )
    )
