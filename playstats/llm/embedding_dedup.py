"""Detect near-duplicate vectors with a pivot-permutation index.

A vector's signature is its nearest pivots, in order, and it is indexed in the inverted lists of the first
few. Two vectors in the same list are a candidate pair if their signatures share enough pivots, and
are linked if their cosine similarity, in double precision, reaches the threshold.

The pivots are random directions. Unlike pivots sampled from the data, they cannot concentrate in a large group
of duplicates, and the probability of finding a pair depends only on its angle, so recall can be estimated up front.

A large group of near duplicates would still put quadratically many pairs in a few lists. But vectors within half
the threshold angle of one centroid form a cluster (the `crowd` column) whose members are guaranteed to link,
so those links are counted without pairwise comparison.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    array_sort,
    arrow_udf,
    broadcast,
    ceil,
    coalesce,
    col,
    concat,
    exists,
    explode,
    first,
    forall,
    greatest,
    least,
    lit,
    lpad,
    pmod,
    sequence,
    struct,
    unhex,
    when,
    xxhash64,
    zeroifnull,
)

from playstats.llm.batches import (
    flatten_lists,
    build_list_array,
    lists_to_matrix,
    lengths_to_offsets,
)
from playstats.llm.groups import UnionFind, salted_left_join, connected_component_labels
from playstats.scratch import materialize, materialized

_LIST_KEYS = ["dimension", "pivot"]
_SUBLIST_KEYS = [*_LIST_KEYS, "second"]
_NO_PIVOT = _NO_CROWD = -1
_MAX_PIVOT_VALUES = 2**24
_SCORES_PER_BATCH = 2**21
_TRIAL_PAIRS = 2000
_MIN_CLUSTER_SIZE = 8


@dataclass(frozen=True)
class IndexSettings:
    """Settings for vector indexing, candidate generation and comparison."""

    threshold: float = 0.9
    # Pivots per signature, leading pivots a vector is indexed under, and pivots a candidate pair must share.
    described: int = 16
    filed: int = 7
    min_shared: int = 4
    # Target recall for pairs exactly at the threshold. More similar pairs have higher recall.
    recall: float = 0.99
    # Longer inverted lists are split, which changes the plan but not the result.
    block_rows: int = 1024
    # Distinct vectors sampled by hash to detect clusters. A cluster must contain several sampled vectors.
    crowd_sample: int = 4096

    def __post_init__(self) -> None:
        if not (
            0 < self.threshold <= 1
            and 2 <= self.min_shared <= self.filed <= self.described
        ):
            raise ValueError(
                "Expected 0 < threshold <= 1 and 2 <= min_shared <= filed <= described"
            )


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True).clip(
        np.finfo(float).tiny
    )


def _rescale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Cast to float64 and scale by powers of two, which preserves cosines and keeps squared values in range."""
    _, exponents = np.frexp(np.abs(vectors).max(axis=1, keepdims=True))
    return np.ldexp(vectors.astype(np.float64), -exponents)


@lru_cache(maxsize=2)
def _generate_pivots(dimension: int, count: int) -> np.ndarray:
    return _l2_normalize(
        np.random.default_rng(0).standard_normal((count, dimension))
    ).astype(np.float32)


def _find_nearest_pivots(vectors: np.ndarray, count: int, top_k: int) -> np.ndarray:
    """Return the indices of each vector's nearest pivots, nearest first."""
    pivots = _generate_pivots(vectors.shape[1], count)
    top_k = min(top_k, count)
    results = []
    for batch in np.array_split(
        vectors, min(len(vectors), len(vectors) * count // _SCORES_PER_BATCH + 1)
    ):
        neg_scores = -(_rescale_vectors(batch).astype(np.float32) @ pivots.T)
        nearest = np.argpartition(neg_scores, top_k - 1)[:, :top_k]
        order = np.take_along_axis(neg_scores, nearest, axis=1).argsort(kind="stable")
        results.append(np.take_along_axis(nearest, order, axis=1))
    return np.concatenate(results)


def choose_pivot_count(dimension: int, num_rows: int, settings: IndexSettings) -> int:
    """Pick a count that balances indexing and comparison cost, then halve it until trial pairs reach target recall."""
    anchors, noise = np.random.default_rng(1).standard_normal(
        (2, _TRIAL_PAIRS, dimension)
    )
    anchors = _l2_normalize(anchors)
    orthogonal = _l2_normalize(
        noise - (noise * anchors).sum(axis=1, keepdims=True) * anchors
    )
    neighbors = (
        settings.threshold * anchors + math.sqrt(1 - settings.threshold**2) * orthogonal
    )

    count = min(settings.filed * math.isqrt(num_rows), _MAX_PIVOT_VALUES // dimension)
    while count > settings.filed:
        left, right = (
            _find_nearest_pivots(side, count, settings.described)
            for side in (anchors, neighbors)
        )
        pivot_matches = left[:, :, None] == right[:, None, :]
        shares_list = pivot_matches[:, : settings.filed, : settings.filed].any(
            axis=(1, 2)
        )
        if (
            np.mean(
                shares_list & (pivot_matches.sum(axis=(1, 2)) >= settings.min_shared)
            )
            >= settings.recall
        ):
            return count
        count //= 2
    return settings.filed


def _find_cluster_centroids(sample: np.ndarray, threshold: float) -> np.ndarray:
    """Greedily cluster a sample, highest-degree vectors first, and return the normalized centroids."""
    unit_vectors = _l2_normalize(_rescale_vectors(sample)).astype(np.float32)
    centroids = []
    adjacency = np.concatenate(
        [
            batch @ unit_vectors.T >= threshold
            for batch in np.array_split(unit_vectors, 8)
        ]
    )
    is_unassigned = np.ones(len(unit_vectors), bool)
    for row in np.argsort(-adjacency.sum(axis=1), kind="stable"):
        if (
            np.count_nonzero(members := adjacency[row] & is_unassigned)
            >= _MIN_CLUSTER_SIZE
        ):
            centroids.append(unit_vectors[members].mean(axis=0, dtype=np.float64))
            is_unassigned &= ~members
    return _l2_normalize(np.reshape(centroids, (-1, sample.shape[1])))


def _group_by_dimension(
    vectors: pa.Array,
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (dimension, row indices, matrix of vectors) for each distinct dimension."""
    values, offsets = flatten_lists(vectors)
    for dimension in np.unique(np.diff(offsets)).tolist():
        rows = np.flatnonzero(np.diff(offsets) == dimension)
        yield dimension, rows, values[offsets[rows, None] + np.arange(dimension)]


def _assign_pivots_and_clusters(
    deduped: DataFrame, settings: IndexSettings
) -> DataFrame:
    """Add each vector's nearest `pivots` and, if it belongs to a cluster, the cluster ID as `crowd`."""
    sizes = deduped.groupBy("dimension").count().collect()
    pivot_counts = {
        dimension: choose_pivot_count(dimension, size, settings)
        for dimension, size in sizes
    }
    modulus = math.ceil(sum(size for _, size in sizes) / settings.crowd_sample)
    sample = (
        deduped.filter(xxhash64("node") % max(modulus, 1) == 0)
        .orderBy("node")
        .limit(settings.crowd_sample)
    )
    groups = _group_by_dimension(
        sample.select("vector").toArrow()["vector"].combine_chunks()
    )
    centroids = {
        dimension: _find_cluster_centroids(matrix, settings.threshold)
        for dimension, _, matrix in groups
    }
    # The margin prevents rounding errors from admitting a pair just below the threshold.
    cluster_threshold = math.cos(math.acos(settings.threshold) / 2) + 1e-9

    def compute_assignments(vectors: pa.Array) -> pa.Array:
        nearest = np.full((len(vectors), settings.described), _NO_PIVOT, np.int32)
        cluster_ids = np.full(len(vectors), _NO_CROWD, np.int32)
        for dimension, rows, matrix in _group_by_dimension(vectors):
            count = pivot_counts[dimension]
            nearest[rows, :count] = _find_nearest_pivots(
                matrix, count, settings.described
            )
            if len(centroids.get(dimension, ())):
                in_cluster = (
                    _l2_normalize(_rescale_vectors(matrix)) @ centroids[dimension].T
                    >= cluster_threshold
                )
                cluster_ids[rows] = np.where(
                    in_cluster.any(axis=1), in_cluster.argmax(axis=1), _NO_CROWD
                )
        has_pivot = nearest != _NO_PIVOT
        pivots = build_list_array(
            nearest[has_pivot], lengths_to_offsets(has_pivot.sum(axis=1))
        )
        return pa.StructArray.from_arrays(
            [pivots, pa.array(cluster_ids)], ["pivots", "crowd"]
        )

    assignments = arrow_udf(
        compute_assignments, "struct<pivots: array<int>, crowd: int>"
    )("vector")
    return deduped.withColumn("description", assignments).select(
        *deduped.columns, "description.*"
    )


def _build_inverted_lists(indexed: DataFrame, settings: IndexSettings) -> DataFrame:
    """Return one posting per vector and list. Split long lists by a `second` shared pivot if that saves comparisons."""
    postings = indexed.withColumn(
        "pivot", explode(F.slice("pivots", 1, settings.filed))
    )
    # Prefix filter: candidates share several more pivots, and the lowest cannot be among either vector's highest few.
    other_pivots = array_sort(array_remove("pivots", col("pivot")))
    secondary_pivots = F.slice(
        other_pivots, 1, F.size("pivots") - settings.min_shared + 1
    )

    long_lists = materialize(
        postings.groupBy(*_LIST_KEYS).count().filter(col("count") > settings.block_rows)
    )
    if long_lists.isEmpty():
        return postings.withColumn("second", lit(_NO_PIVOT))
    lists_to_split = (
        postings.join(long_lists.withColumnRenamed("count", "length"), _LIST_KEYS)
        .select(*_LIST_KEYS, "length", explode(secondary_pivots).alias("second"))
        .groupBy(*_SUBLIST_KEYS, "length")
        .count()
        .groupBy(*_LIST_KEYS, "length")
        .agg(F.sum(F.pow("count", 2)).alias("work"))
        .filter(2 * col("work") < F.pow("length", 2))
        .select(*_LIST_KEYS, lit(True).alias("divided"))
    )
    return postings.join(materialize(lists_to_split), _LIST_KEYS, "left").withColumn(
        "second",
        explode(
            when(col("divided"), secondary_pivots).otherwise(array(lit(_NO_PIVOT)))
        ),
    )


def _assign_tiles(postings: DataFrame, block_rows: int) -> DataFrame:
    """Hash-partition each list into blocks and replicate them to one tile per block pair, including self-pairs.

    The list's largest cluster gets dedicated blocks, which need not be compared with each other.
    """
    cluster = when(
        col("crowd") != _NO_CROWD, struct("count", col("crowd").alias("number"))
    )
    cluster_size = zeroifnull("largest.count")
    list_size = col("length")
    list_stats = (
        postings.groupBy(*_SUBLIST_KEYS, "crowd")
        .count()
        .groupBy(*_SUBLIST_KEYS)
        .agg(F.sum("count").alias("length"), F.max(cluster).alias("largest"))
        .filter(list_size > block_rows)
    )
    num_blocks = greatest(ceil((list_size - cluster_size) / block_rows), lit(1))
    cluster_blocks = ceil(cluster_size / block_rows)
    in_cluster = col("crowd") == col("largest.number")
    node_hash = xxhash64(lit("block"), "node")
    other_block = col("other")
    block = when(in_cluster, num_blocks + pmod(node_hash, cluster_blocks)).otherwise(
        pmod(node_hash, num_blocks)
    )
    other_blocks = sequence(
        lit(0), when(in_cluster, num_blocks).otherwise(num_blocks + cluster_blocks) - 1
    )
    tiled = postings.join(materialize(list_stats), _SUBLIST_KEYS, "left").withColumn(
        "other", explode(other_blocks)
    )
    return tiled.select(
        *_SUBLIST_KEYS,
        least(block, other_block).alias("low"),
        greatest(block, other_block).alias("high"),
        block.alias("block"),
        *("node", "copies", "crowd", "pivots", "vector"),
    )


def _count_shared_pivots(
    pivots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Count the pivots shared by each pair of `left` and `right` rows."""
    unique_pivots, pivot_indices = np.unique(pivots, return_inverse=True)
    # Build an indicator matrix of pivots by `right` rows. Summing it over a `left` row's pivots gives its counts.
    indicators = np.zeros(
        (len(unique_pivots), len(right)), np.min_scalar_type(pivots.shape[1])
    )
    indicators[pivot_indices[right], np.arange(len(right))[:, None]] = (
        pivots[right] != _NO_PIVOT
    )
    return sum(indicators[column] for column in pivot_indices[left].T)


def _filter_paired_rows(
    left: np.ndarray, right: np.ndarray, mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the `left` and `right` rows that have at least one pair in `mask`, and the corresponding submatrix."""
    rows, columns = mask.any(axis=1), mask.any(axis=0)
    return left[rows], right[columns], mask[rows].compress(columns, axis=1)


def _link_tile(tile: pa.Table, settings: IndexSettings) -> pa.Table:
    """Return the link count and tile-local component representative of each vector with links in this tile."""
    pivot, secondary_pivot, low, high = (
        tile[name][0].as_py() for name in ("pivot", "second", "low", "high")
    )
    left, right = (
        np.flatnonzero(tile["block"].to_numpy() == block) for block in (low, high)
    )
    pivots = lists_to_matrix(tile["pivots"])
    candidates = _count_shared_pivots(pivots, left, right) >= settings.min_shared
    cluster_ids = tile["crowd"].to_numpy()
    candidates &= (cluster_ids[left, None] != cluster_ids[right]) | (
        cluster_ids[right] == _NO_CROWD
    )
    if low == high:
        candidates = np.triu(candidates, 1)
    left, right, candidates = _filter_paired_rows(left, right, candidates)

    vectors = _rescale_vectors(lists_to_matrix(tile["vector"]))
    norms = np.linalg.norm(vectors, axis=1)
    is_similar = (
        vectors[left] @ vectors[right].T / np.outer(norms[left], norms[right])
        >= settings.threshold
    )
    left, right, is_linked = _filter_paired_rows(left, right, candidates & is_similar)

    # Deduplicate pairs that occur in several lists by counting them only in the lowest-numbered one.
    is_indexed = np.arange(pivots.shape[1]) < settings.filed
    is_lower = is_indexed & (pivots < pivot) | (pivots < secondary_pivot) & (
        pivots != pivot
    )
    is_linked &= (
        _count_shared_pivots(np.where(is_lower, pivots, _NO_PIVOT), left, right) == 0
    )
    rows, columns = np.nonzero(is_linked)
    left = left[rows]
    right = right[columns]
    copies = tile["copies"].to_numpy()

    union_find = UnionFind(len(tile))
    union_find.link(left, right)
    degrees = np.bincount(left, copies[right], len(tile)) + np.bincount(
        right, copies[left], len(tile)
    )
    edges = {
        "source": tile["node"],
        "target": tile["node"].take(union_find.roots),
        "links": degrees.astype(np.int64),
    }
    return pa.table(edges).filter(degrees > 0)


def _link_clusters(indexed: DataFrame) -> DataFrame:
    """Return the links within each cluster in the format of `_link_tile`, without pairwise comparison."""
    members = indexed.filter(col("crowd") != _NO_CROWD)
    clusters = members.groupBy("dimension", "crowd").agg(
        F.min("node").alias("target"), F.sum("copies").alias("size")
    )
    # Safe to broadcast: there are fewer clusters than sampled vectors.
    return members.join(broadcast(clusters), ["dimension", "crowd"]).select(
        col("node").alias("source"),
        "target",
        (col("size") - col("copies")).alias("links"),
    )


def find_near_duplicate_vectors(
    embeddings: DataFrame, settings: IndexSettings = IndexSettings()
) -> DataFrame:
    """Return the link count and connected component of each (`vec_id`, `embedding`) row in `embeddings`.

    `n_links` counts the other directly linked rows, `component_id` is the smallest reachable ID, and
    `kept` flags the rows with that ID. Vectors that are null, empty or zero, or that contain a null or
    non-finite value, have no links. Vectors of different dimensions never link to each other.
    Duplicate rows link to each other. A row with a null ID can link, but is never kept. Other
    columns are ignored, and empty input returns no rows.

    Exact duplicates are indexed once with their count. Tasks emit only link counts and a spanning
    forest, so the row count grows with the size of a component rather than its number of pairs.
    """
    vector = col("embedding")
    is_valid = forall(vector, lambda value: F.abs(value) < math.inf) & exists(
        vector, lambda value: value != 0
    )
    digest = unhex(
        concat(
            *(lpad(F.hex(xxhash64(lit(seed), vector)), 16, "0") for seed in range(2))
        )
    )
    hashed = embeddings.select(
        "vec_id", when(is_valid, digest).alias("node"), vector.alias("vector")
    )
    id_to_node = materialize(hashed.drop("vector"))

    groups = hashed.dropna(subset="node").groupBy(
        "node", F.size("vector").alias("dimension")
    )
    merged = groups.agg(
        first("vector").alias("vector"),
        F.count("*").alias("copies"),
        F.min("vec_id").alias("label"),
    )
    with materialized(merged) as deduped:
        indexed = materialize(_assign_pivots_and_clusters(deduped, settings))
    edges = materialize(
        _assign_tiles(_build_inverted_lists(indexed, settings), settings.block_rows)
        .groupBy(*_SUBLIST_KEYS, "low", "high")
        .applyInArrow(
            lambda tile: _link_tile(tile, settings),
            "source binary, target binary, links long",
        )
        .union(_link_clusters(indexed))
    )

    degrees = edges.groupBy(col("source").alias("node")).agg(
        F.sum("links").alias("links")
    )
    nodes = indexed.join(degrees, "node", "left").withColumn(
        "n_links", col("copies") - 1 + zeroifnull("links")
    )
    # A vector without duplicates or links is a singleton, so it can skip the connected components step.
    linked = materialize(
        nodes.filter(col("n_links") > 0).select("node", "label", "n_links")
    )
    components = connected_component_labels(
        linked, edges.select("source", "target")
    ).join(linked.drop("label"), "node")
    component_id = coalesce("smallest", "vec_id")
    return salted_left_join(id_to_node, components, "node", col("vec_id")).select(
        "vec_id",
        zeroifnull("n_links").alias("n_links"),
        component_id.alias("component_id"),
        (col("vec_id") == component_id).eqNullSafe(True).alias("kept"),
    )
