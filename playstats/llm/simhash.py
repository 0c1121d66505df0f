"""Near-duplicate document detection with SimHash and meet-in-the-middle Hamming ball hashing.

Two fingerprints are within Hamming distance d if and only if some variant is within floor(d / 2) bit
flips of one (its inner ball) and ceil(d / 2) of the other (its outer ball). Each fingerprint therefore
emits its variants, and fingerprints that share a variant are verified and connected by an edge.

An outer ball has 2,081 variants for d = 3, too many to shuffle individually. Instead, variants are
sharded by bit prefix, and a single row (a stem) represents all variants of a fingerprint with the same
prefix. The receiving task enumerates them. Oversized shards are split by extending the prefix.
"""

from collections.abc import Iterable, Iterator
from functools import cache, reduce
from itertools import combinations, repeat
from math import ceil, comb, log2

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    coalesce,
    col,
    concat_ws,
    explode,
    format_string,
    isnull,
    lit,
    md5,
    shiftrightunsigned,
    struct,
    unhex,
)
from xxhash import xxh64_intdigest

from playstats.llm.batches import to_byte_strings, map_texts, split_text
from playstats.llm.groups import (
    UnionFind,
    salted_left_join,
    connected_component_labels,
    unique_column_name,
)
from playstats.operators.relational import top_per_group
from playstats.scratch import materialize

_FINGERPRINT_BITS = 64
_HASH_SEED = 42
_MIN_SHARD_BITS = 8
_SPLIT_BITS = 4
_VARIANTS_PER_BATCH = 2**18
# Per-stem overhead, measured in variants. Bounds the row count of shards whose stems have few variants each.
_STEM_COST = 16


def _iter_shingles(text: bytes, shingle_words: int) -> Iterator[Iterable[bytes]]:
    """Yield the shingles ending in each chunk of a text, to avoid holding all words of a large text in memory."""
    words, is_short = [], True
    for chunk in split_text(text):
        words = words[max(len(words) - shingle_words + 1, 0) :] + chunk.lower().split()
        is_short &= len(words) < shingle_words
        yield map(b" ".join, zip(*(words[offset:] for offset in range(shingle_words))))
    if words and is_short:
        yield [b" ".join(words)]


def compute_simhash(text: bytes, shingle_words: int) -> int:
    """Return the SimHash as a signed integer. A bit is set if it is set in more than half of the shingle hashes."""
    bit_counts = np.zeros(_FINGERPRINT_BITS, np.uint32)
    num_shingles = 0
    for shingles in _iter_shingles(text, shingle_words):
        hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(_HASH_SEED)), "<u8")
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, _FINGERPRINT_BITS)
            .sum(axis=0, dtype=np.uint32)
        )
        num_shingles += len(hashes)
    return int.from_bytes(
        np.packbits(bit_counts > num_shingles // 2).tobytes(), "little", signed=True
    )


def simhash_fingerprint(text: Column | str, shingle_words: int = 3) -> Column:
    """Return the 64-bit SimHash of the full text, using word shingles (including repeats) with A-Z lowercased.

    Words are split on ASCII whitespace. A text shorter than one shingle is treated as a single shingle.
    Null texts and texts without words have fingerprint 0.
    """

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(
            [compute_simhash(text, shingle_words) for text in to_byte_strings(texts)],
            pa.int64(),
        )

    return map_texts(compute_fingerprints, text, "long")


@cache
def _bit_flip_masks(first: int, stop: int, most: int) -> np.ndarray:
    """Return all masks with up to `most` bits set in [`first`, `stop`), counted from the MSB; empty if `most` < 0."""
    bits = [1 << (_FINGERPRINT_BITS - 1 - position) for position in range(first, stop)]
    masks = [
        sum(subset) for count in range(most + 1) for subset in combinations(bits, count)
    ]
    return np.array(masks, np.uint64).view(np.int64)


def _hamming_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.bitwise_count((left ^ right).view(np.uint64))


def _flipped_bit_count() -> Column:
    return bit_count(col("stem").bitwiseXOR(col("node")))


def _extend_stems(
    stems: DataFrame, prefix_bits: int, target_bits: int, radius: int
) -> DataFrame:
    """Extend stem prefixes from `prefix_bits` to `target_bits`, covering the same set of variants."""
    masks = array(
        *(
            lit(_bit_flip_masks(prefix_bits, target_bits, radius - flips))
            for flips in range(radius + 1)
        )
    )
    stem = col("stem").bitwiseXOR(col("flip"))
    return stems.withColumn("flip", explode(masks[_flipped_bit_count()])).select(
        shiftrightunsigned(stem, _FINGERPRINT_BITS - target_bits).alias("shard"),
        stem.alias("stem"),
        "node",
    )


def _link_shard(shard: pa.Table, prefix_bits: int, max_distance: int) -> pa.Table:
    """Enumerate one shard's variants and return edges that connect all colliding fingerprints.

    For each variant, one fingerprint with that variant in its inner ball is the representative. All others
    that emit the variant are within `max_distance` of it, so a star graph avoids an all-pairs comparison.
    """
    nodes = shard["node"].to_numpy()
    suffix_bits = _FINGERPRINT_BITS - prefix_bits
    prefix = np.uint64(
        shard["shard"][0].as_py() % 2**_FINGERPRINT_BITS << suffix_bits
    ).view(np.int64)
    stems = nodes & ((1 << suffix_bits) - 1) | prefix
    prefix_flips = _hamming_distances(stems, nodes)

    def iter_variants(radius: int):
        for flips in range(radius + 1):
            masks = _bit_flip_masks(prefix_bits, _FINGERPRINT_BITS, radius - flips)
            indices = np.flatnonzero(prefix_flips == flips)
            for node_indices in np.array_split(
                indices, len(indices) * len(masks) // _VARIANTS_PER_BATCH + 1
            ):
                yield (stems[node_indices, None] ^ masks).ravel(), node_indices.repeat(
                    len(masks)
                )

    inner_variants, inner_node_indices = map(
        np.concatenate, zip(*iter_variants(max_distance // 2))
    )
    inner_variants, first_indices = np.unique(inner_variants, return_index=True)
    variant_index = pd.Index(inner_variants)
    representatives = inner_node_indices[first_indices]
    union_find = UnionFind(len(nodes))
    for variants, node_indices in iter_variants(ceil(max_distance / 2)):
        matches = variant_index.get_indexer(variants)
        left = node_indices[matches >= 0]
        right = representatives[matches[matches >= 0]]
        verified = _hamming_distances(nodes[left], nodes[right]) <= max_distance
        union_find.link(left[verified], right[verified])
    is_non_root = nodes != nodes[union_find.roots]
    return pa.table(
        {"source": nodes[is_non_root], "target": nodes[union_find.roots][is_non_root]}
    )


def _link_shards(stems: DataFrame, prefix_bits: int, max_distance: int) -> DataFrame:
    shards = stems.select("shard", "node").groupBy("shard")
    return shards.applyInArrow(
        lambda shard: _link_shard(shard, prefix_bits, max_distance),
        "source long, target long",
    )


def link_fingerprints(
    nodes: DataFrame, max_distance: int = 3, max_shard_variants: int = 2**23
) -> DataFrame:
    """Return (`source`, `target`) edges connecting near duplicates among the distinct fingerprints in `node`.

    Two fingerprints are in the same connected component if and only if they are joined by steps of at most
    `max_distance` bits. No task holds more than `max_shard_variants` variants unless they are all identical.
    """
    radius = ceil(max_distance / 2)

    def count_variants(num_bits: int, max_flips: int) -> int:
        return sum(comb(num_bits, count) for count in range(max_flips + 1))

    num_shards = (
        2
        * max(nodes.count(), 1)
        * count_variants(_FINGERPRINT_BITS, radius)
        / max_shard_variants
    )
    prefix_bits, target_bits = 0, max(_MIN_SHARD_BITS, ceil(log2(num_shards)))
    stems = nodes.select("node", col("node").alias("stem"))
    edge_dfs = []
    while True:
        stems, prefix_bits = (
            _extend_stems(stems, prefix_bits, target_bits, radius),
            target_bits,
        )
        costs = lit(
            [
                count_variants(_FINGERPRINT_BITS - prefix_bits, radius - flips)
                + _STEM_COST
                for flips in range(radius + 1)
            ]
        )
        shard_loads = stems.groupBy("shard").agg(
            F.sum(costs[_flipped_bit_count()]).alias("load")
        )
        oversized_shards = materialize(
            shard_loads.where(col("load") > max_shard_variants).select("shard")
        )
        is_last = prefix_bits == _FINGERPRINT_BITS or oversized_shards.isEmpty()
        ready_stems = (
            stems if is_last else stems.join(oversized_shards, "shard", "left_anti")
        )
        edge_dfs.append(_link_shards(ready_stems, prefix_bits, max_distance))
        if is_last:
            return reduce(DataFrame.union, edge_dfs)
        stems = materialize(stems.join(oversized_shards, "shard", "left_semi"))
        target_bits = min(prefix_bits + _SPLIT_BITS, _FINGERPRINT_BITS)


def _min_label_per_group(
    fingerprints: DataFrame, label: Column, max_distance: int
) -> DataFrame:
    """Return each distinct fingerprint with the minimum label of its connected component as `smallest`."""
    nodes = materialize(fingerprints.groupBy("node").agg(F.min(label).alias("label")))
    return connected_component_labels(nodes, link_fingerprints(nodes, max_distance))


def find_near_duplicate_groups(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return each row's `doc_id`, `fingerprint` and `component_id` (the minimum id in its connected component).

    Fingerprints within Hamming distance `max_distance` are connected. Exact duplicates collapse to a single
    fingerprint, as do all null and empty texts. Duplicate rows are preserved. Rows with a null id are
    matched normally; a component containing only such rows has a null `component_id`. Other columns are
    ignored, and empty input returns no rows.
    """
    fingerprints = materialize(
        documents.select(
            "doc_id", simhash_fingerprint("text", shingle_words).alias("node")
        )
    )
    labeled = salted_left_join(
        fingerprints,
        _min_label_per_group(fingerprints, col("doc_id"), max_distance),
        "node",
        col("doc_id"),
    )
    return labeled.select(
        "doc_id",
        col("node").alias("fingerprint"),
        col("smallest").alias("component_id"),
    )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep exactly one unmodified row, with the smallest `doc_id`, per group from `find_near_duplicate_groups`.

    Null ids sort last. Rows are keyed by both id and text, so unrelated texts that share an id are all kept.
    Other columns pass through.
    """
    key_col = unique_column_name(documents, "row_key")
    digest = unhex(md5(concat_ws(":", format_string("%s", "doc_id"), "text")))
    keyed = documents.withColumn(key_col, coalesce(digest, lit(b"")))
    fingerprints = keyed.select(
        "doc_id", key_col, simhash_fingerprint("text", shingle_words).alias("node")
    )
    label = struct(isnull("doc_id").alias("unnamed"), "doc_id", key_col, "node")
    min_labels = _min_label_per_group(fingerprints, label, max_distance)
    retained_keys = materialize(
        min_labels.where("node = smallest.node").select(f"smallest.{key_col}")
    )
    rank_col = unique_column_name(documents, "copy")
    return (
        top_per_group(keyed, [key_col], ["doc_id"], 1, rank_col)
        .join(retained_keys, key_col, "left_semi")
        .drop(key_col, rank_col)
    )
