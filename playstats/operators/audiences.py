"""Audience similarity and co-occurrence of artists and tracks.

A self-join on listener is quadratic in that listener's item count, and a shared account may have
played most of the catalog. To handle this skew, groups above a size threshold (*hubs*) are excluded
from pair generation, regardless of how many there are. Each item instead stores an array of its
hubs, and shared hubs are counted exactly by intersecting those arrays.
"""

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_contains,
    array_intersect,
    array_sort,
    ceil,
    col,
    collect_list,
    concat,
    count_if,
    desc,
    explode,
    expr,
    greatest,
    isnotnull,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    sort_array,
    sqrt,
    stack,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from playstats.operators.events import with_play_date
from playstats.operators.relational import repartition_for_output, top_per_group
from playstats.scratch import IterationState, materialize
from playstats.shipping import ship_library

# A group is a hub if its item count exceeds this or the square root of the total membership count.
_HUB_SIZE_THRESHOLD = 10_000
# Larger groups and buckets are salted into slices of about this many items to spread the join across tasks.
_ITEMS_PER_SLICE = 128
# Hub arrays are compared by tiled matrix multiplication, with about this many items per tile side.
_ITEMS_PER_TILE = 1024


class _GroupMemberships:
    """Distinct (group, item) memberships, where a group is, for example, a listener or a basket."""

    def __init__(self, df: DataFrame, group_col: Column | str, item_col: str):
        self.members = materialize(
            df.select(group_col, item_col).toDF("group", "item").dropna().distinct()
        )
        size = col("count")
        is_hub = size > min(math.isqrt(self.members.count()), _HUB_SIZE_THRESHOLD)
        # Identify each hub by a struct that sorts by descending size.
        hub_key = when(
            is_hub,
            struct(
                (-size).alias("order"), monotonically_increasing_id().alias("number")
            ),
        )
        num_slices = ceil(size / _ITEMS_PER_SLICE).cast("int")
        self.sizes = materialize(
            self.members.groupBy("group")
            .count()
            .withColumns({"hub": hub_key, "slices": num_slices})
        )
        self._comparisons = (
            self.sizes.where("hub is null")
            .agg(zeroifnull(F.sum(size * size)))
            .first()[0]
        )

    def items(self, min_size: int, *extra_aggs: Column) -> DataFrame:
        """Return items in at least `min_size` groups, with `size` (group count), `hubs` (largest first) and `code`."""
        hubs = array_sort(collect_list("hub"))["number"].alias("hubs")
        items = (
            self.members.join(self.sizes, "group")
            .groupBy("item")
            .agg(F.count("*").alias("size"), hubs, *extra_aggs)
        )
        return materialize(
            items.where(col("size") >= min_size).withColumn(
                "code", monotonically_increasing_id()
            )
        )

    def relating(self, items: DataFrame, excluded_hubs: Column) -> DataFrame:
        """Return the memberships of `items` in multi-item groups, omitting each item's `excluded_hubs`."""
        is_non_hub = col("hub").isNull()
        return (
            self.members.join(self.sizes.where("count > 1"), "group")
            .join(items, "item")
            .where(is_non_hub | ~array_contains(excluded_hubs, col("hub.number")))
            .select(
                "group",
                "slices",
                is_non_hub.alias("ordinary"),
                "code",
                F.size("hubs").alias("hub_count"),
            )
        )

    def with_partners(self, df: DataFrame, join_keys: Sequence[str]) -> DataFrame:
        """Self-join `df` on `join_keys`, salted by slice, keeping pairs where `code < other_code`."""
        salted = df.withColumn("slice", pmod(F.hash("code"), "slices"))
        # Force a sort-merge join: Spark estimates size from the compressed files before the explode and would broadcast.
        replicated = df.select(
            *join_keys,
            explode(sequence(lit(0), col("slices") - 1)).alias("slice"),
            col("code").alias("other_code"),
            col("hub_count").alias("other_hub_count"),
        ).hint("merge")
        salted_keys = [*join_keys, "slice"]
        pairs = (
            repartition_for_output(salted, salted_keys, self._comparisons)
            .join(replicated, salted_keys)
            .where("code < other_code")
        )
        return pairs.withColumn(
            "hub_count", least("hub_count", "other_hub_count")
        ).drop("other_hub_count", "slice")


def _with_other_prefix(df: DataFrame) -> DataFrame:
    return df.toDF(*(f"other_{name}" for name in df.columns))


def _jaccard() -> Column:
    return col("shared") / (col("size") + col("other_size") - col("shared"))


def _count_shared_groups(
    occurrences: DataFrame, keys: Sequence[str], min_shared: int
) -> DataFrame:
    """Count `shared` non-hub groups per key, pruning keys that cannot reach `min_shared` even with their hubs."""
    counts = occurrences.groupBy(*keys).agg(
        count_if("ordinary").alias("shared"), F.max("hub_count").alias("most")
    )
    return counts.where(col("shared") + col("most") >= min_shared).drop("most")


def _with_shared_hubs(pair_counts: DataFrame, min_shared: int) -> DataFrame:
    """Intersect `hubs` with `other_hubs`, add the overlap to `shared`, and keep rows that reach `min_shared`."""
    intersected = pair_counts.withColumn(
        "hubs", array_intersect("hubs", "other_hubs")
    ).drop("other_hubs")
    return intersected.withColumn("shared", col("shared") + F.size("hubs")).where(
        col("shared") >= min_shared
    )


def find_similar_audiences(
    events: DataFrame, item_col: str, count: int = 5, min_shared: int = 2
) -> DataFrame:
    """Return the `count` items with the most similar audience for each value of `item_col`.

    The result is exact and has the columns `item`, `rank`, `other_item`, `shared` (listener count) and
    `jaccard`. Ties are broken by ascending `other_item`.
    """
    listeners = _GroupMemberships(events, "user_id", item_col)
    items = listeners.items(min_shared)

    def select_top_matches(candidates: DataFrame) -> DataFrame:
        scored = candidates.withColumn("jaccard", _jaccard())
        return top_per_group(
            scored, ["item"], [desc("jaccard"), "other_item"], count, "rank"
        )

    pair_cols = ("item", "size", "other_item", "other_size")
    cooccurrences = listeners.with_partners(
        materialize(listeners.relating(items, col("hubs"))), ["group"]
    )
    pair_counts = _count_shared_groups(
        cooccurrences, ["code", "other_code"], min_shared
    )
    listener_pairs = _with_shared_hubs(
        pair_counts.join(items, "code").join(_with_other_prefix(items), "other_code"),
        min_shared,
    )
    symmetric_pairs = listener_pairs.select(
        stack(lit(2), *pair_cols, *pair_cols[2:], *pair_cols[:2]).alias(*pair_cols),
        "shared",
    )
    hub_pairs = _find_hub_only_candidates(items, count, min_shared)
    candidates = (
        select_top_matches(symmetric_pairs)
        .select(*pair_cols, "shared")
        .unionByName(hub_pairs.select(*pair_cols, "shared"))
    )
    merged = candidates.groupBy(*pair_cols).agg(F.max("shared").alias("shared"))
    return select_top_matches(merged).select(
        "item", "rank", "other_item", "shared", "jaccard"
    )


def _find_hub_only_candidates(
    items: DataFrame, count: int, min_shared: int
) -> DataFrame:
    """Find the candidates that could rank in each item's top `count` based on shared hubs alone.

    Items with the same hubs and size have the same candidates, so they share one query (`kind`).
    Among items with the same hubs, a smaller audience always scores higher, so only the smallest
    `count` are candidates, plus one to allow for a self-match. Queries and candidates are cogrouped
    into tiles, each of which returns only the top candidates for its queries.
    """
    ship_library(items.sparkSession)
    eligible = items.where(F.size("hubs") >= min_shared)
    queries = materialize(
        eligible.groupBy("hubs", "size").agg(F.min("code").alias("kind"))
    )
    candidates = materialize(
        top_per_group(eligible, ["hubs"], ["size", "item"], count + 1, "rank")
    )
    block_counts = {
        "row": queries.count() // _ITEMS_PER_TILE + 1,
        "column": candidates.count() // _ITEMS_PER_TILE + 1,
    }

    def assign_tiles(
        df: DataFrame, key: str, hash_axis: str, replicate_axis: str
    ) -> DataFrame:
        bucketed = df.withColumn(
            hash_axis, pmod(F.hash(key), lit(block_counts[hash_axis]))
        )
        return bucketed.withColumn(
            replicate_axis,
            explode(sequence(lit(0), lit(block_counts[replicate_axis] - 1))),
        )

    tile_matches = (
        assign_tiles(queries, "kind", "row", "column")
        .groupBy(*block_counts)
        .cogroup(
            assign_tiles(candidates, "code", "column", "row").groupBy(*block_counts)
        )
        .applyInPandas(
            lambda query_pdf, candidate_pdf: _select_top_candidates(
                query_pdf, candidate_pdf, count + 1, min_shared
            ),
            "kind bigint, size bigint, other_item string, other_size bigint, shared bigint",
        )
    )
    top_matches = top_per_group(
        tile_matches, ["kind"], [_jaccard().desc(), "other_item"], count + 1, "rank"
    ).drop("size")
    return eligible.join(
        materialize(top_matches.join(queries, "kind")), ["hubs", "size"]
    ).where("item != other_item")


def _select_top_candidates(
    queries: pd.DataFrame, candidates: pd.DataFrame, count: int, min_shared: int
) -> pd.DataFrame:
    if queries.empty or candidates.empty:
        return pd.DataFrame()
    candidates, hubs = candidates.sort_values("item"), np.unique(
        np.concatenate(queries["hubs"].tolist())
    )
    query_matrix, candidate_matrix = (
        np.array([np.isin(hubs, item_hubs) for item_hubs in pdf["hubs"]], np.float32)
        for pdf in (queries, candidates)
    )
    shared = (query_matrix @ candidate_matrix.T).astype(np.int64)
    union_sizes = (
        queries["size"].to_numpy()[:, None] + candidates["size"].to_numpy() - shared
    )
    top_indices = np.argsort(
        -shared / union_sizes * (shared >= min_shared), kind="stable"
    )[:, :count]
    row_idx = np.arange(len(queries)).repeat(top_indices.shape[1])
    col_idx = top_indices.ravel()
    matches = {name: queries[name].to_numpy()[row_idx] for name in ("kind", "size")} | {
        "shared": shared[row_idx, col_idx]
    }
    matches |= {
        f"other_{name}": candidates[name].to_numpy()[col_idx]
        for name in ("item", "size")
    }
    return pd.DataFrame(matches)[matches["shared"] >= min_shared]


def find_frequent_artist_sets(
    plays: DataFrame, min_baskets: int = 20, max_size: int = 4
) -> DataFrame:
    """Find all sets of 2 to `max_size` artists that occur in at least `min_baskets` baskets, with exact counts.

    A basket contains the artists one listener played on one day. Itemsets are extended level by level, using
    only frequent itemsets in the same basket (AprioriTid; Agrawal and Srikant, 1994). Each artist is excluded
    from its `min_baskets - 1` largest hubs, so a frequent itemset is still generated from its smallest basket.
    """
    basket_key = concat(col("play_date").cast("string"), lit("/"), "user_id")
    baskets = _GroupMemberships(with_play_date(plays), basket_key, "artist_id")
    artists = baskets.items(min_baskets)

    # An itemset is stored as an ascending prefix of artist codes plus one greater code.
    state = IterationState()
    all_itemsets = None
    empty_prefix = lit([]).cast("array<bigint>")
    memberships = baskets.relating(artists, F.slice("hubs", 1, min_baskets - 1))
    occurrences = state.advance(memberships.withColumn("prefix", empty_prefix))
    frequent = artists.withColumn("prefix", empty_prefix)
    extension_cols = {
        "prefix": array_append("prefix", col("code")),
        "code": col("other_code"),
    }
    for size in range(2, max_size + 1):
        pairs = baskets.with_partners(occurrences, ["group", "prefix"])
        pair_counts = (
            _count_shared_groups(pairs, ["prefix", "code", "other_code"], min_baskets)
            .join(frequent.select("prefix", "code", "hubs"), ["prefix", "code"])
            .join(_with_other_prefix(artists.select("code", "hubs")), "other_code")
        )
        extended_itemsets = _with_shared_hubs(pair_counts, min_baskets).withColumns(
            extension_cols
        )
        frequent = materialize(
            extended_itemsets.select(
                "prefix", "code", "hubs", col("shared").alias("baskets")
            )
        )
        all_itemsets = (
            frequent if all_itemsets is None else all_itemsets.unionByName(frequent)
        )
        if size < max_size:
            next_occurrences = pairs.withColumns(extension_cols).drop("other_code")
            occurrences = state.advance(
                next_occurrences.join(frequent, ["prefix", "code"], "left_semi")
            )

    return (
        all_itemsets.select(
            array_append("prefix", col("code")).alias("codes"), "baskets"
        )
        .withColumn("code", explode("codes"))
        .join(artists, "code")
        .groupBy("codes", "baskets")
        .agg(sort_array(collect_list("item")).alias("artist_ids"))
        .select("artist_ids", F.size("artist_ids").alias("set_size"), "baskets")
        .withColumn(
            "support", col("baskets") / baskets.sizes.agg(F.count("*")).scalar()
        )
    )


def find_similar_tracks(
    events: DataFrame,
    min_jaccard: float = 0.4,
    min_listeners: int = 5,
    num_bands: int = 32,
) -> DataFrame:
    """Find pairs of tracks whose audiences have a Jaccard index of at least `min_jaccard`.

    Candidates match in an LSH band of two MinHash values (Broder, 1997) and are then verified exactly, so
    there are no false positives. With the defaults, the false negative rate at the threshold is 1 in 200.

    A track skips its hub-only bands if hubs can account for at most two thirds of any qualifying overlap.
    Even then, the false negative rate at the threshold is only 1 in 20. Tracks with a higher share of hubs
    keep all their bands. Large buckets are salted into slices for the join.
    """
    listeners = _GroupMemberships(events, "user_id", "track_id")
    members = listeners.members
    # The least significant bit of each hash flags whether the group is a hub.
    hashes = (
        xxhash64(xxhash64("group"), lit(seed)).bitwiseAND(-2)
        for seed in range(2 * num_bands)
    )
    minhashes = [F.min(value + isnotnull("hub").cast("int")) for value in hashes]
    tracks = listeners.items(min_listeners, array(*minhashes).alias("signature"))

    size = col("size")
    min_overlap = ceil(
        min_jaccard * greatest(size, (size + min_listeners) / (1 + min_jaccard)) - 1e-9
    )
    buckets = _assign_lsh_buckets(
        tracks, num_bands, spares_hubs=3 * F.size("hubs") <= 2 * min_overlap
    )
    candidates = _find_candidate_pairs(
        tracks.select("item", "size", "signature"), buckets, min_jaccard
    )
    return (
        materialize(candidates)
        .join(members, "item")
        .join(members.withColumnRenamed("item", "other_item"), ["other_item", "group"])
        .groupBy("item", "size", "other_item", "other_size")
        .agg(F.count("*").alias("shared"))
        .select("item", "other_item", "shared", _jaccard())
        .toDF("track_a", "track_b", "shared_listeners", "jaccard")
        .where(col("jaccard") >= min_jaccard)
    )


def _assign_lsh_buckets(
    tracks: DataFrame, num_bands: int, spares_hubs: Column
) -> DataFrame:
    """Return one row per track and non-singleton LSH `bucket`, with the bucket's number of `slices`."""
    first_hash, second_hash = (
        col("signature")[2 * col("band") + offset] for offset in range(2)
    )
    bucketed = (
        tracks.withColumn("band", explode(sequence(lit(0), lit(num_bands - 1))))
        .where(~spares_hubs | (first_hash.bitwiseAND(second_hash).bitwiseAND(1) == 0))
        .select("item", "size", xxhash64(first_hash, second_hash).alias("bucket"))
    )
    shared_buckets = bucketed.groupBy("bucket").count().where("count > 1")
    slice_counts = shared_buckets.select(
        "bucket", ceil(col("count") / _ITEMS_PER_SLICE).cast("int").alias("slices")
    )
    return bucketed.join(materialize(slice_counts), "bucket")


def _find_candidate_pairs(
    tracks: DataFrame, buckets: DataFrame, min_jaccard: float
) -> DataFrame:
    """Find track pairs that share a bucket, pruned by size ratio and full-signature similarity.

    Signatures estimate the Jaccard index, and a true match is very rarely underestimated by 3.5 standard errors.
    """
    num_hashes = F.size("signature")
    estimated_jaccard = (
        F.size(array_intersect("signature", "other_signature")) / num_hashes
    )
    salted = buckets.withColumn("slice", pmod(F.hash("item"), "slices"))
    replicated = _with_other_prefix(
        buckets.withColumn("slice", explode(sequence(lit(0), col("slices") - 1)))
    )
    return (
        salted.join(
            replicated,
            expr("bucket = other_bucket and slice = other_slice and item < other_item"),
        )
        .where(
            least("size", "other_size") / greatest("size", "other_size") >= min_jaccard
        )
        .select("item", "other_item")
        .distinct()
        .join(tracks, "item")
        .join(_with_other_prefix(tracks), "other_item")
        .where(
            estimated_jaccard
            >= min_jaccard - 3.5 * sqrt(min_jaccard * (1 - min_jaccard) / num_hashes)
        )
        .drop("signature", "other_signature")
    )
