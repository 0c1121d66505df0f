"""Exact token counts, updated incrementally after edits without re-encoding entire documents.

Each document has a segment tree. A leaf covers the pre-tokens of a few words, and each node stores the
character and token counts of its subtree, so the root holds the totals. The leaves affected by an edit
are located by character offset. Only those leaves are re-encoded, and only their ancestors are updated.
Trees are ordinary columns, so they can be persisted with the texts and reused for any number of edits.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    size,
    sort_array,
    struct,
    transform,
    when,
    zeroifnull,
)

from playstats.llm.batches import (
    build_list_array,
    map_texts,
    lengths_to_offsets,
    sanitize_text,
)
from playstats.llm.chunk_table import ChunkTable
from playstats.llm.groups import unique_column_name

_TREE_SCHEMA = "struct<chars: array<int>, tokens: array<int>>"
_WORDS_PER_LEAF = 8


class TokenTree:
    """Segment tree of (characters, tokens) in heap order: node 1 is the root, and node n has children 2n and 2n + 1."""

    def __init__(self, sums: np.ndarray):
        self.sums = sums

    @classmethod
    def over(cls, leaves: np.ndarray) -> TokenTree:
        capacity = 1 << max(len(leaves) - 1, 0).bit_length()
        sums = np.zeros((2 * capacity, 2), np.int32)
        sums[capacity : capacity + len(leaves)] = leaves
        tree = cls(sums)
        tree._renew_above(0, capacity)
        return tree

    @property
    def leaves(self) -> np.ndarray:
        return self.sums[len(self.sums) // 2 :]

    def locate(self, position: int) -> tuple[int, int, int]:
        """Return the index, start offset and end offset of the leaf containing the character nearest `position`."""
        char_counts = self.sums[:, 0]
        capacity = len(self.leaves)
        position = min(max(position, 0), char_counts[1] - 1)
        node = 1
        start = 0
        while node < capacity:
            node *= 2
            if position >= start + char_counts[node]:
                start = start + int(char_counts[node])
                node = node + 1
        return node - capacity, start, start + int(char_counts[node])

    def replace(self, changes: list[tuple[int, int, np.ndarray]]) -> None:
        """Replace leaf ranges, given as (start, stop, new leaves) tuples in ascending order.

        Unused slots are zeroed. If a replacement exceeds its range, the tree is rebuilt from the stored leaves.
        """
        if all(len(leaves) <= stop - start for start, stop, leaves in changes):
            for start, stop, leaves in changes:
                self.leaves[start:stop] = 0
                self.leaves[start : start + len(leaves)] = leaves
                self._renew_above(start, stop)
            return
        parts, prev_stop = [], 0
        for start, stop, leaves in changes:
            parts += [self.leaves[prev_stop:start], leaves]
            prev_stop = stop
        leaves = np.concatenate([*parts, self.leaves[prev_stop:]])
        self.sums = TokenTree.over(leaves[leaves[:, 0] > 0]).sums

    def _renew_above(self, start: int, stop: int) -> None:
        start = start + len(self.leaves)
        stop = stop + len(self.leaves)
        while start > 1:
            start, stop = start // 2, (stop + 1) // 2
            self.sums[start:stop] = (
                self.sums[2 * start : 2 * stop : 2]
                + self.sums[2 * start + 1 : 2 * stop : 2]
            )


@dataclass
class _DirtyRegion:
    """A range of leaves invalidated by edits, and its character span in the edited text."""

    first_leaf: int
    stop_leaf: int
    start: int
    end: int


def _edit_text(
    text: str, tree: TokenTree, edits: Iterable[dict]
) -> tuple[str, list[_DirtyRegion]]:
    """Return the edited text and the regions that need re-encoding.

    A leaf boundary depends on the character on each side of it. Regions include the leaves containing
    the characters just before and after each edit, so the boundaries at both ends remain valid.
    """
    parts = []
    regions = []
    prev_end = 0
    length_delta = 0
    for edit in edits:
        start = min(max(edit["start"], prev_end), len(text))
        end = min(max(edit["end"], start), len(text))
        (first_leaf, region_start, _), (last_leaf, _, region_end) = tree.locate(
            start - 1
        ), tree.locate(end)
        if not regions or first_leaf >= regions[-1].stop_leaf:
            regions.append(
                _DirtyRegion(
                    first_leaf,
                    first_leaf,
                    region_start + length_delta,
                    region_start + length_delta,
                )
            )
        parts += [text[prev_end:start], edit["text"]]
        prev_end = end
        length_delta = length_delta + len(edit["text"]) - (end - start)
        regions[-1].stop_leaf, regions[-1].end = (
            last_leaf + 1,
            region_end + length_delta,
        )
    return "".join([*parts, text[prev_end:]]), regions


def _compute_leaf_counts(table: ChunkTable, texts: pa.Array) -> list[np.ndarray]:
    """Return the per-leaf character and token counts for each text."""
    words = table.segmenter.split(texts)
    word_sizes = np.column_stack(
        [pc.utf8_length(words.values), table.chunk_ids(words.values).value_lengths()]
    )
    sizes_by_text = np.split(word_sizes, words.offsets.to_numpy()[1:-1])
    return [
        np.add.reduceat(sizes, np.arange(0, len(sizes), _WORDS_PER_LEAF))
        for sizes in sizes_by_text
    ]


def _trees_to_arrow(trees: list[TokenTree]) -> pa.StructArray:
    sums = np.concatenate([tree.sums for tree in trees])
    offsets = lengths_to_offsets([len(tree.sums) for tree in trees])
    return pa.StructArray.from_arrays(
        [build_list_array(column.copy(), offsets) for column in sums.T],
        ["chars", "tokens"],
    )


def with_token_trees(documents: DataFrame, table: ChunkTable) -> DataFrame:
    """Add or replace the `token_tree` column, built from the full `text`. Null and empty texts have no tokens.

    All rows and columns are preserved, including duplicate rows. Empty input returns no rows.
    """

    def build_trees(texts: pa.Array) -> pa.Array:
        return _trees_to_arrow(
            [TokenTree.over(leaves) for leaves in _compute_leaf_counts(table, texts)]
        )

    return documents.withColumn(
        "token_tree", map_texts(build_trees, "text", _TREE_SCHEMA)
    )


def token_count() -> Column:
    """Return the token count from a row's `token_tree`, without adding special tokens."""
    return col("token_tree.tokens")[1]


def apply_edits(documents: DataFrame, edits: Column, table: ChunkTable) -> DataFrame:
    """Edit each `text`, update its `token_tree`, and report the re-encoded character count in `reencoded_chars`.

    `edits` is an array of (`start`, `end`, `text`) structs, each replacing the code points in [start, end)
    of the current text. Edits are applied in (start, end, text) order. Ranges are clamped to the document
    bounds and to the end of the previous edit. An edit with a null start or end is ignored, and one with
    a null text is a deletion. Rows without edits are unchanged; in all other rows, a null document text
    is treated as empty.
    """

    def edit_batch(
        texts: pa.Array, stored_trees: pa.Array, edit_lists: pa.Array
    ) -> pa.Array:
        row_indices = np.flatnonzero(texts.is_valid())
        trees = [
            TokenTree(
                np.column_stack([sums.values for sums in stored_trees[i].values()])
            )
            for i in row_indices
        ]
        edited = [
            _edit_text(texts[i].as_py(), tree, edit_lists[i].as_py())
            for i, tree in zip(row_indices, trees)
        ]
        dirty_texts = [
            text[region.start : region.end]
            for text, regions in edited
            for region in regions
        ]
        leaves = iter(_compute_leaf_counts(table, pa.array(dirty_texts, pa.string())))
        for tree, (_, regions) in zip(trees, edited):
            tree.replace(
                [
                    (region.first_leaf, region.stop_leaf, next(leaves))
                    for region in regions
                ]
            )
        results = {
            "text": pa.array([text for text, _ in edited], pa.string()),
            "tree": _trees_to_arrow(trees) if trees else stored_trees[:0],
            "chars": pa.array(
                [
                    sum(region.end - region.start for region in regions)
                    for _, regions in edited
                ],
                pa.int64(),
            ),
        }
        result_indices = pa.array(
            np.cumsum(texts.is_valid()) - 1, mask=np.asarray(texts.is_null())
        )
        return pa.StructArray.from_arrays(list(results.values()), list(results)).take(
            result_indices
        )

    def normalize_edit(edit: Column) -> Column:
        start, end = (edit[name].cast("long").alias(name) for name in ("start", "end"))
        return struct(start, end, sanitize_text(edit["text"]).alias("text"))

    edits_col = unique_column_name(documents, "edits")
    result_col = unique_column_name(documents, "edited")
    valid_edits = F.filter(
        edits, lambda edit: edit["start"].isNotNull() & edit["end"].isNotNull()
    )
    # Only serialize the text and tree to Python for rows that have edits.
    inputs = (
        when(size(edits_col) > 0, column)
        for column in (sanitize_text("text"), col("token_tree"))
    )
    edited = arrow_udf(
        edit_batch, f"struct<text: string, tree: {_TREE_SCHEMA}, chars: long>"
    )(*inputs, edits_col)
    updated_columns = {
        "text": coalesce(f"{result_col}.text", "text"),
        "token_tree": coalesce(f"{result_col}.tree", "token_tree"),
        "reencoded_chars": zeroifnull(f"{result_col}.chars"),
    }
    documents = documents.withColumn(
        edits_col, sort_array(transform(valid_edits, normalize_edit))
    )
    return (
        documents.withColumn(result_col, edited)
        .withColumns(updated_columns)
        .drop(edits_col, result_col)
    )
