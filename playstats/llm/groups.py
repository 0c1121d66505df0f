"""Skew-tolerant operations on duplicate groups, where one group may hold a large fraction of all rows."""

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, pmod, xxhash64

from playstats.operators.graphs import connected_components
from playstats.operators.relational import shuffle_partitions
from playstats.scratch import materialize


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def _salt(df: DataFrame, salt_by: Column) -> Column:
    return pmod(xxhash64(salt_by), lit(shuffle_partitions(df)))


def salted_left_join(
    df: DataFrame, lookup: DataFrame, join_key: str, salt_by: Column
) -> DataFrame:
    """Left-join `lookup`, which has one row per `join_key`, salting to spread hot keys across all tasks.

    A lookup row is replicated only for the salts its key occurs with, so rare keys cost nothing extra.
    """
    salt_col = unique_column_name(df, "salt")
    salted = df.withColumn(salt_col, _salt(df, salt_by))
    salted_lookup = salted.select(join_key, salt_col).distinct().join(lookup, join_key)
    return salted.join(salted_lookup, [join_key, salt_col], "left").drop(salt_col)


def with_group_minimum(
    df: DataFrame, group_key: str, value_col: str, output_col: str
) -> DataFrame:
    """Add the minimum of `value_col` per `group_key` as `output_col`, along with the `salt` used in the join.

    Unlike a plain window, this pre-aggregates by salt, so only one row per salt of a hot key reaches a single task.
    """
    salted = df.withColumn("salt", _salt(df, col(value_col)))
    minima = salted.groupBy(group_key, "salt").agg(F.min(value_col).alias(output_col))
    minima = minima.withColumn(
        output_col, F.min(output_col).over(Window.partitionBy(group_key))
    )
    return salted.join(materialize(minima), [group_key, "salt"], "left")


def connected_component_labels(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return each `node` with the minimum `label` in its connected component as `smallest`."""
    members = nodes.select("node", "label").join(connected_components(edges), "node")
    min_labels = with_group_minimum(members, "component", "label", "smallest")
    return nodes.join(min_labels.select("node", "smallest"), "node", "left").select(
        "node", coalesce("smallest", "label").alias("smallest")
    )


class UnionFind:
    """Task-local union-find that reduces any number of edges to a spanning forest."""

    def __init__(self, size: int):
        self.roots = np.arange(size)

    def link(self, left: np.ndarray, right: np.ndarray) -> None:
        while (roots_differ := self.roots[left] != self.roots[right]).any():
            left = self.roots[left[roots_differ]]
            right = self.roots[right[roots_differ]]
            np.minimum.at(self.roots, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(
                grandparents := self.roots[self.roots], self.roots
            ):
                self.roots = grandparents
