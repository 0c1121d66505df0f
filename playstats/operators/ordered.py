"""Skew-resistant ordered operations that avoid sending all rows of a key to one task.

A plain window function sorts each key in a single task, and a hot key such as a shared account or hit
track can hold a large share of the data. These operators range-partition the rows into blocks and process
them independently. Only one or two rows per block are combined to propagate values across block boundaries.
A `block` expression must be non-decreasing in the sort order, and key and order columns must not be null.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    first,
    greatest,
    lag,
    lead,
    lit,
    struct,
    when,
    zeroifnull,
)

from playstats.operators.relational import shuffle_partitions
from playstats.scratch import materialize

_BLOCKS_PER_TASK = 8
# Limits the size of the quantile summary used to compute block boundaries.
_MAX_BLOCKS = 2**14


def with_quantile_blocks(rows: DataFrame, position_col: str) -> DataFrame:
    """Add `block` by bucketing the numeric `position_col` at its quantiles. Scans `rows` once to estimate them.

    Each block holds a fraction of one task's share of the rows, even when the distribution is skewed.
    """
    num_blocks = min(_BLOCKS_PER_TASK * shuffle_partitions(rows), _MAX_BLOCKS)
    quantiles = rows.approxQuantile(
        position_col, [i / num_blocks for i in range(1, num_blocks)], 0.25 / num_blocks
    )
    splits = [-math.inf, *sorted({0.0, *quantiles}), math.inf]
    bucketed = Bucketizer(
        splits=splits, inputCol=position_col, outputCol="block"
    ).transform(rows)
    return bucketed.withColumn("block", col("block").cast("int"))


def preceding_rows(window: WindowSpec) -> WindowSpec:
    """Restrict an ordered window's frame to the rows before the current row."""
    return window.rowsBetween(Window.unboundedPreceding, -1)


@dataclass(frozen=True)
class BlockWindows:
    """Window specs for block-wise computations. Rows must be unique by `keys` and `order`.

    Call `cut`, then compute running values over `inside`. The last row of each block then holds the block's
    aggregate, so functions over `across` can combine whole blocks. `spread` propagates their results to all rows.
    """

    keys: Sequence[str]
    order: Sequence[str]

    @property
    def inside(self) -> WindowSpec:
        """The ordered window over the rows of one block."""
        return Window.partitionBy(*self.keys, "_block").orderBy(*self.order)

    @property
    def across(self) -> WindowSpec:
        """The ordered window over the last row of each of a key's blocks. Other rows stay partitioned by block."""
        return Window.partitionBy(*self.keys, "_apart").orderBy(*self.order)

    def cut(self, rows: DataFrame, block: Column) -> DataFrame:
        """Add the helper columns that the windows partition by."""
        return rows.withColumn("_block", block).withColumn(
            "_apart", lead("_block").over(self.inside)
        )

    def spread(self, rows: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
        """Add `columns`, copying their values from the last row of each block to every row in that block."""
        reverse_window = self.inside.orderBy(*map(desc, self.order)).rowsBetween(
            Window.unboundedPreceding, 0
        )
        last_row_values = {name: first(name).over(reverse_window) for name in columns}
        return (
            rows.withColumns(dict(columns))
            .withColumns(last_row_values)
            .drop("_block", "_apart")
        )


def with_previous(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], block: Column
) -> DataFrame:
    """Add `previous`, a struct of the `order` columns from the key's preceding row, or null for its first row.

    Rows must be unique by `keys` and `order`.
    """
    windows = BlockWindows(keys, order)
    lagged = lag(struct(*order))
    return (
        windows.cut(rows, block)
        .withColumn("previous", lagged.over(windows.inside))
        # Partition each block's first row with the blocks' last rows, so that lag finds its predecessor.
        .withColumn("_apart", when(col("previous").isNotNull(), col("_apart")))
        .withColumn("previous", coalesce("previous", lagged.over(windows.across)))
        .drop("_block", "_apart")
    )


def with_running_sum(
    rows: DataFrame,
    keys: Sequence[str],
    order: str,
    block: Column,
    value: str,
    name: str,
) -> DataFrame:
    """Add the running sum of non-null `value` per key, including rows tied on `order`.

    Scans `rows` twice and shuffles them once.
    """
    with_carry, local_sum = _aggregate_across_blocks(
        rows, keys, order, block, value, F.sum
    )
    return with_carry.withColumn(name, local_sum + zeroifnull("_carry")).drop(
        "_block", "_carry"
    )


def with_running_max(
    rows: DataFrame,
    keys: Sequence[str],
    order: str,
    block: Column,
    value: str,
    name: str,
) -> DataFrame:
    """Add the running maximum of `value` per key, including rows tied on `order`.

    Scans `rows` twice and shuffles them once.
    """
    with_carry, local_max = _aggregate_across_blocks(
        rows, keys, order, block, value, F.max
    )
    return with_carry.withColumn(name, greatest(local_max, "_carry")).drop(
        "_block", "_carry"
    )


def with_row_number(rows: DataFrame, order: str, block: Column, name: str) -> DataFrame:
    """Add a global 1-based row number by `block`, then the unique column `order`. The block count must be small."""
    return with_running_sum(
        rows.withColumn("_one", lit(1)), [], order, block, "_one", name
    ).drop("_one")


def _aggregate_across_blocks(
    rows: DataFrame,
    keys: Sequence[str],
    order: str,
    block: Column,
    value: str,
    agg_func: Callable[[str], Column],
) -> tuple[DataFrame, Column]:
    """Return the rows with `_carry`, the aggregate of all preceding blocks, and the within-block running aggregate."""
    bucketed = rows.withColumn("_block", block)
    preceding_blocks = preceding_rows(Window.partitionBy(*keys).orderBy("_block"))
    prefix_aggregates = (
        bucketed.groupBy(*keys, "_block")
        .agg(agg_func(value).alias("_total"))
        .select(
            *keys, "_block", agg_func("_total").over(preceding_blocks).alias("_carry")
        )
    )
    local_aggregate = agg_func(value).over(
        Window.partitionBy(*keys, "_block").orderBy(order)
    )
    return bucketed.join(prefix_aggregates, [*keys, "_block"]), local_aggregate


def join_as_of(
    rows: DataFrame, facts: DataFrame, key_col: str, time_col: str, block: Column
) -> DataFrame:
    """Add `fact`, the key's latest row of `facts` at or before the row's time, or null if there is none.

    Both inputs must have `key_col` and `time_col`, and `facts` must be unique by them. They may be null
    in `rows`. Facts are converted to validity intervals within the blocks that rows fall in, so the rows
    go through a single equi-join and are compared only with the facts of their own block.
    """
    fact_struct = struct(
        time_col, *(name for name in facts.columns if name not in (key_col, time_col))
    )
    bucketed_facts = facts.select(
        key_col, block.alias("_block"), fact_struct.alias("fact")
    )
    required_blocks = rows.select(key_col, block.alias("_block")).dropna()
    forward_filled = (
        bucketed_facts.unionByName(required_blocks, allowMissingColumns=True)
        .groupBy(key_col, "_block")
        .agg(F.max(col("fact")[time_col]).alias(time_col))
        .withColumn(
            time_col,
            F.max(time_col).over(
                preceding_rows(Window.partitionBy(key_col).orderBy("_block"))
            ),
        )
        .join(facts, [key_col, time_col])
        .select(key_col, "_block", fact_struct.alias("fact"))
    )
    valid_from = col("fact")[time_col]
    intervals = materialize(
        bucketed_facts.unionByName(forward_filled)
        .withColumn(
            "_until",
            lead(valid_from).over(
                Window.partitionBy(key_col, "_block").orderBy(valid_from)
            ),
        )
        .withColumnRenamed(key_col, "_key")
    )
    in_interval = (col(time_col) >= valid_from) & (
        col("_until").isNull() | (col(time_col) < col("_until"))
    )
    join_condition = (
        (col(key_col) == col("_key")) & (block == col("_block")) & in_interval
    )
    return rows.join(intervals, join_condition, "left").drop("_key", "_block", "_until")
