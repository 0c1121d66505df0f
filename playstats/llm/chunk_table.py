"""Tokenization using a lookup table of distinct chunks.

A chunk is a span of text whose boundaries no token crosses, typically a word with its leading
whitespace. Chunks repeat heavily in a corpus, so each distinct chunk is tokenized once and its token
ids are joined back to every occurrence.

Spark finds the chunks that occur in multiple document batches and tokenizes them into a lookup table,
which is broadcast to avoid shuffling the texts and skew from hot keys. Chunks missing from the table
are tokenized once per batch. If the shared chunks exceed the table's size limit, the least frequent
are also tokenized per batch, which is slower but gives the same result.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from typing import Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, lit, log2, octet_length, pmod

from playstats.llm.batches import build_list_array, map_texts, slices, sanitize_text
from playstats.scratch import materialized

ID_LIST_TYPE = pa.list_(pa.int32())


class Segmenter(Protocol):
    """A tokenizer that can split texts into chunks without changing their tokenization."""

    def split(self, texts: pa.Array) -> pa.ListArray:
        """Split each text into chunks."""

    def segment(self, chunks: pa.Array) -> pa.ListArray:
        """Return the token ids of each chunk."""


def split_into_chunks(
    data: np.ndarray, offsets: np.ndarray, split_mask: np.ndarray
) -> pa.ListArray:
    """Split each text of a `byte_view` into chunks, starting at its first byte and at each byte set in `split_mask`."""
    is_boundary = np.append(split_mask, True)
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    chunks = pa.LargeStringArray.from_buffers(
        len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(data)
    )
    return build_list_array(chunks, np.searchsorted(boundaries, offsets))


def _find_shared_chunks(documents: DataFrame, segmenter: Segmenter) -> DataFrame:
    """Return each `chunk` found in multiple batches, with a `rank` (about 4,000 levels) that rises with batch count."""

    def extract_distinct_chunks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in slices(batch[0]):
                yield pa.record_batch(
                    {"chunk": segmenter.split(texts).values.unique().cast(pa.string())}
                )

    counts = (
        documents.select(sanitize_text("text"))
        .mapInArrow(extract_distinct_chunks, "chunk string")
        .groupBy("chunk")
        .count()
    )
    rank = 16 * floor(8 * log2("count")) + pmod(F.hash("chunk"), lit(16))
    return counts.filter("count > 1").select("chunk", rank.alias("rank"))


@dataclass(frozen=True)
class ChunkTable:
    """A segmenter with precomputed token ids for a corpus's shared chunks. It can also encode unseen text."""

    segmenter: Segmenter
    entries: Broadcast[pa.Table]

    @classmethod
    def build(
        cls, documents: DataFrame, segmenter: Segmenter, table_bytes: int = 8 * 2**20
    ) -> ChunkTable:
        """Build the lookup table from the most frequent shared chunks in `text`, up to `table_bytes` of chunk text."""
        with materialized(_find_shared_chunks(documents, segmenter)) as shared:
            sizes = sorted(
                shared.groupBy("rank").agg(F.sum(octet_length("chunk"))).collect(),
                reverse=True,
            )
            cutoff = np.count_nonzero(
                np.cumsum([size for _, size in sizes]) <= table_bytes
            )
            selected = (
                shared.filter(col("rank") > sizes[cutoff]["rank"])
                if cutoff < len(sizes)
                else shared
            )
            entries = selected.select(
                "chunk",
                map_texts(segmenter.segment, "chunk", "array<int>").alias("ids"),
            ).toArrow()
        entries = entries.cast(
            pa.schema({"chunk": pa.large_string(), "ids": ID_LIST_TYPE})
        ).combine_chunks()
        return cls(segmenter, documents.sparkSession.sparkContext.broadcast(entries))

    def chunk_ids(self, chunks: pa.Array) -> pa.ListArray:
        """Return the token ids of each chunk, in input order. Runs on executors."""
        entries = self.entries.value
        encoded = chunks.dictionary_encode()
        positions = pc.index_in(entries["chunk"], value_set=encoded.dictionary)
        hit_indices = positions.drop_null().to_numpy()
        miss_indices = np.delete(np.arange(len(encoded.dictionary)), hit_indices)
        cached_ids = entries["ids"].filter(positions.is_valid()).combine_chunks()
        ids = pa.concat_arrays(
            [cached_ids, self.segmenter.segment(encoded.dictionary.take(miss_indices))]
        )
        return ids.take(
            np.concatenate([hit_indices, miss_indices]).argsort()[
                encoded.indices.to_numpy()
            ]
        )

    def text_ids(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text. Runs on executors."""
        chunks = self.segmenter.split(texts)
        ids = self.chunk_ids(chunks.values)
        return pa.ListArray.from_arrays(ids.offsets.take(chunks.offsets), ids.values)

    def encode(self, text: Column | str) -> Column:
        """Encode the full text as token ids, without BOS or EOS tokens. Null or empty text gives an empty array."""
        return map_texts(self.text_ids, text, "array<int>")
