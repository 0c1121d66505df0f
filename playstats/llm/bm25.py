"""A BM25 inverted index with threshold search using block-max WAND.

Weights are normalized by each item's score against its own text. A score is therefore the fraction of an
item's BM25 weight matched by the query, so one threshold works for both short and long items.
"""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, explode, lit, log1p, size

from playstats.llm.batches import lengths_to_offsets, ragged_indices

# Floating-point sums depend on summation order. This tolerance keeps upper bounds from being underestimated.
_ROUNDING_TOLERANCE = 1e-6


def build_weighted_postings(
    items: DataFrame, k1: float = 1.2, b: float = 0.75
) -> DataFrame:
    """Compute the BM25 `weight` per `item` and `term` from the `terms` array. Each item's weights sum to 1."""
    num_items, mean_length = items.agg(count("*"), avg(size("terms"))).first()
    occurrences = items.select(
        "item", size("terms").alias("length"), explode("terms").alias("term")
    )
    postings = occurrences.groupBy("item", "length", "term").count()
    doc_frequencies = postings.groupBy("term").agg(count("*").alias("holders"))

    idf = log1p((num_items - col("holders") + 0.5) / (col("holders") + 0.5))
    length_norm = k1 * (1 - b + b * col("length") / lit(mean_length))
    weight = idf * col("count") * (k1 + 1) / (col("count") + length_norm)
    normalized_weight = weight / F.sum(weight).over(Window.partitionBy("item"))
    return postings.join(doc_frequencies, "term").select(
        "item", "term", normalized_weight.alias("weight")
    )


class BlockMaxIndex:
    """Posting lists over zero-based item ids, with the maximum weight per list and per block."""

    def __init__(
        self,
        terms: np.ndarray,
        items: np.ndarray,
        weights: np.ndarray,
        block_size: int = 16,
    ):
        order = np.lexsort((items, terms))
        self._items = items[order]
        self._weights = weights[order]
        vocabulary, lengths = np.unique(terms, return_counts=True)
        self._vocabulary = pd.Index(vocabulary)
        self._list_offsets = lengths_to_offsets(lengths)
        self._list_maxima = np.maximum.reduceat(self._weights, self._list_offsets[:-1])

        # Pack (list id, item id) into a composite key, so one binary search can advance cursors in many lists.
        self._no_item = int(items.max()) + 1
        list_ids, positions = ragged_indices(lengths)
        self._keys = self._key(list_ids, self._items)
        block_starts = np.flatnonzero(positions % block_size == 0)
        block_ends = np.append(block_starts[1:], len(positions))
        is_last_block = block_ends == self._list_offsets[list_ids[block_starts] + 1]
        self._block_maxima = np.maximum.reduceat(self._weights, block_starts)
        self._block_lasts = np.where(
            is_last_block, self._no_item - 1, self._items[block_ends - 1]
        )
        self._block_keys = self._key(list_ids[block_starts], self._block_lasts)

    def _key(self, list_ids: np.ndarray, items: np.ndarray) -> np.ndarray:
        return list_ids * self._no_item + items

    def lists_for(self, terms: np.ndarray) -> np.ndarray:
        """Return the posting list id of each term, or -1 for out-of-vocabulary terms."""
        return self._vocabulary.get_indexer(terms)

    def search(
        self, query_ids: np.ndarray, list_ids: np.ndarray, threshold: float
    ) -> list[tuple[int, int, float]]:
        """Return every (query, item, score) with a score of at least `threshold`.

        Query `query_ids[i]` contains the term of posting list `list_ids[i]`.

        Implements block-max WAND (Ding and Suel, 2011), vectorized across queries. Each query has one
        cursor per posting list. Its pivot is the first item at which the maximum weights of the lists
        with cursors at or before it sum to at least the threshold. If the block maxima at the pivot also
        reach the threshold, the pivot is scored; otherwise, the cursors skip to the nearest block boundary.
        """
        query_ids, list_ids = np.divmod(
            pd.unique(query_ids * len(self._vocabulary) + list_ids),
            len(self._vocabulary),
        )
        cursors = self._list_offsets[list_ids]
        results = []
        while len(cursors):
            order = np.argsort(query_ids * self._no_item + self._items[cursors])
            query_ids = query_ids[order]
            list_ids = list_ids[order]
            cursors = cursors[order]
            items = self._items[cursors]
            is_group_start = np.diff(query_ids, prepend=-1) > 0
            group_starts = np.flatnonzero(is_group_start)
            group_ids = np.cumsum(is_group_start) - 1

            maxima = self._list_maxima[list_ids]
            prefix_sums = np.cumsum(maxima)
            meets_threshold = (
                prefix_sums - (prefix_sums - maxima)[group_starts][group_ids]
                >= threshold - _ROUNDING_TOLERANCE
            )
            pivots = np.minimum.reduceat(
                np.where(meets_threshold, items, self._no_item), group_starts
            )
            has_pivot = pivots[group_ids] < self._no_item
            should_advance = has_pivot & (items <= pivots[group_ids])
            to_advance = np.flatnonzero(should_advance)
            group_ids = group_ids[should_advance]

            pivot_keys = self._key(list_ids[to_advance], pivots[group_ids])
            blocks = np.searchsorted(self._block_keys, pivot_keys)
            is_candidate = (
                np.bincount(group_ids, self._block_maxima[blocks], len(group_starts))
                >= threshold - _ROUNDING_TOLERANCE
            )
            should_score = is_candidate[group_ids]
            scores = np.bincount(
                group_ids[should_score],
                self._weights_at(pivot_keys[should_score]),
                len(group_starts),
            )
            hits = is_candidate & (scores >= threshold)
            results += zip(
                query_ids[group_starts[hits]].tolist(),
                pivots[hits].tolist(),
                scores[hits].tolist(),
            )

            targets = np.minimum.reduceat(
                np.where(should_advance, self._no_item, items), group_starts
            )
            np.minimum.at(targets, group_ids, self._block_lasts[blocks] + 1)
            targets[is_candidate] = pivots[is_candidate] + 1
            cursors[to_advance] = np.searchsorted(
                self._keys, self._key(list_ids[to_advance], targets[group_ids])
            )
            is_active = has_pivot & (cursors < self._list_offsets[list_ids + 1])
            query_ids = query_ids[is_active]
            list_ids = list_ids[is_active]
            cursors = cursors[is_active]
        return results

    def _weights_at(self, keys: np.ndarray) -> np.ndarray:
        positions = np.searchsorted(self._keys, keys).clip(max=len(self._keys) - 1)
        return np.where(self._keys[positions] == keys, self._weights[positions], 0)
