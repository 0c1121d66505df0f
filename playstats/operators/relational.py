"""General-purpose relational helpers for DataFrames."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    coalesce,
    col,
    concat,
    explode,
    least,
    length,
    lit,
    row_number,
    rpad,
    sequence,
    substring,
)

from playstats.functions.text import is_null_or_empty

_RANGE_CHUNK_SIZE = 4096
_ROWS_PER_TASK = 200_000
_GENERATED_PREFIX = "gen:"


def with_column_computed_once(df: DataFrame, col_name: str, expr: Column) -> DataFrame:
    """Add a column like `withColumn`, but evaluate an expensive expression only once per row.

    Predicate pushdown inlines a projected expression into every filter on it. A generator prevents
    that, and exploding a single-element array leaves the row count unchanged.
    """
    return df.withColumn(col_name, explode(array(expr)))


def ascending(*col_names: str) -> list[Column]:
    """Return ascending, nulls-last sort expressions for breaking ties."""
    return [asc_nulls_last(name) for name in col_names]


def top_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    count: int,
    rank_col: str,
) -> DataFrame:
    """Return the first `count` rows of each group, numbered from 1 in `rank_col`.

    Each task limits every group to `count` rows before the shuffle, so a group of any size
    is safe as long as `count` is within `spark.sql.optimizer.windowGroupLimitThreshold` (1000).
    """
    ranked = df.withColumn(
        rank_col, row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked.filter(col(rank_col) <= count)


def first_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row of each group."""
    return top_per_group(df, keys, order_by, 1, "_rank").drop("_rank")


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join with null-safe equality, so null join keys match. Intended for inner and left-sided join types."""
    right_keys = {key: f"_right_{key}" for key in keys}
    join_conditions = [
        col(key).eqNullSafe(col(right_key)) for key, right_key in right_keys.items()
    ]
    return left.join(right.withColumnsRenamed(right_keys), join_conditions, how).drop(
        *right_keys.values()
    )


def shuffle_partitions(df: DataFrame) -> int:
    """Return the configured number of shuffle partitions, before adaptive query execution (AQE) coalesces any."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def repartition_for_output(df: DataFrame, keys: Sequence[str], work: int) -> DataFrame:
    """Repartition by `keys` into partitions that AQE cannot coalesce, sized for `work` downstream output rows.

    AQE sizes tasks by their input, which underestimates the cost when rows are reused or fan out.
    """
    target_partitions = max(
        df.sparkSession.sparkContext.defaultParallelism, work // _ROWS_PER_TASK
    )
    return df.repartition(min(target_partitions, shuffle_partitions(df)), *keys)


def explode_range(
    df: DataFrame, key: str, output_col: str, start: Column, end: Column
) -> DataFrame:
    """Explode each row into one row per integer from `start` to `end` inclusive. Requires `end >= start`.

    Long ranges are split into chunks that are exploded in parallel. `key` identifies an input row.
    Spark estimates the result to be as small as `df`, so joins with it need a hint that prevents a broadcast.
    """
    chunks = df.withColumn(
        "_start", explode(sequence(start, end, lit(_RANGE_CHUNK_SIZE)))
    )
    chunk_values = sequence(
        "_start", least(col("_start") + (_RANGE_CHUNK_SIZE - 1), end)
    )
    return (
        chunks.repartition(key, "_start")
        .withColumn(output_col, explode(chunk_values))
        .drop("_start")
    )


def fill_blank_ids(df: DataFrame, given: str, filled: str, digest: Column) -> DataFrame:
    """Copy ids from column `given` to `filled`, generating null or empty ones from a 64-character digest.

    A generated id never collides with an existing one. If it is a prefix of existing ids, it is padded to be
    longer than all of them. Only rows with blank ids and ids with the generated prefix enter that check.
    """
    generated_id = concat(lit(_GENERATED_PREFIX), digest)
    existing_prefixes = (
        df.filter(col(given).startswith(_GENERATED_PREFIX))
        .groupBy(substring(given, 1, len(_GENERATED_PREFIX) + 64).alias(filled))
        .agg(F.max(length(given)).alias("_longest"))
    )
    with_generated_ids = (
        df.filter(is_null_or_empty(col(given)))
        .withColumn(filled, generated_id)
        .join(existing_prefixes, filled, "left")
        .withColumn(filled, coalesce(rpad(filled, col("_longest") + 1, "+"), filled))
        .drop("_longest")
    )
    return (
        df.filter(col(given) != "")
        .withColumn(filled, col(given))
        .unionByName(with_generated_ids)
    )
