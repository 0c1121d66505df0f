"""SentencePiece encoding and decoding, using a lookup table of distinct marker-prefixed words.

SentencePiece represents whitespace with the marker "▁". If no piece has a marker after a non-marker
character, no piece can cross a word boundary, so words can be segmented independently.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import lru_cache, partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col
from sentencepiece import SentencePieceProcessor

from playstats.llm.batches import (
    to_byte_strings,
    byte_view,
    flatten_lists,
    map_texts,
    split_text,
)
from playstats.llm.chunk_table import ID_LIST_TYPE, ChunkTable, split_into_chunks
from playstats.llm.groups import unique_column_name

_SPACE_MARKER = "▁"
_CROSS_WORD_PIECE_PATTERN = re.compile(f"[^{_SPACE_MARKER}]{_SPACE_MARKER}")
# Protobuf fields that, when appended to a model, disable its character map, leading marker and
# whitespace trimming. Words split from normalised text must not be normalised again.
_IDENTITY_NORMALIZER_SPEC = b"\x1a\x06" + b"\x12\x00" + b"\x18\x00" + b"\x20\x00"
# Long texts are normalised and decoded in parts. SentencePiece treats the start of its input specially, so every
# part after the first gets this prefix. No normalisation rule merges two printable ASCII characters.
_DUMMY_PREFIX = "a"
_SPLIT_PATTERN = rb"[!-~](?=[ -~])"
_IDS_AT_ONCE = 2**16


@lru_cache(maxsize=4)
def _load_processor(model: bytes) -> SentencePieceProcessor:
    return SentencePieceProcessor(model_proto=model)


def _normalize_text(processor: SentencePieceProcessor, text: bytes) -> bytes:
    first, *rest = split_text(text, _SPLIT_PATTERN)
    normalize = processor.normalize
    prefix = _DUMMY_PREFIX.encode()
    return b"".join(
        [
            normalize(first),
            *(
                normalize(prefix + part).removeprefix(normalize(prefix))
                for part in rest
            ),
        ]
    )


def _decode_ids(processor: SentencePieceProcessor, ids: np.ndarray) -> str:
    """Decode `ids` in batches, never splitting before a byte piece, which may continue a multi-byte character."""
    parts, start, stop = [], 0, 0
    while stop < len(ids):
        stop += _IDS_AT_ONCE
        while stop < len(ids) and processor.is_byte(int(ids[stop])):
            stop += 1
        prefix_ids = processor.encode(_DUMMY_PREFIX) if parts else []
        if text := processor.decode(prefix_ids + ids[start:stop].tolist()):
            parts.append(
                text.removeprefix(processor.decode(prefix_ids)) if prefix_ids else text
            )
            start = stop
    return "".join(parts)


@dataclass(frozen=True)
class SentencePieceModel:
    """The contents of a `.model` file, serialised to executors with the tasks."""

    content: bytes

    @classmethod
    def load(cls, path: str | Path) -> SentencePieceModel:
        """Load a model. Raise ValueError if any piece spans words, as per-word encoding would give different ids."""
        content = Path(path).read_bytes()
        processor = _load_processor(content)
        for piece in map(processor.id_to_piece, range(processor.get_piece_size())):
            if _CROSS_WORD_PIECE_PATTERN.search(piece):
                raise ValueError(
                    f"The piece {piece!r} of {path} crosses a white space marker"
                )
        return cls(content)

    def split(self, texts: pa.Array) -> pa.ListArray:
        """Normalise each text and split before each run of markers. Runs stay intact, as one may be a single piece."""
        normalize = partial(_normalize_text, _load_processor(self.content))
        data, offsets = byte_view(
            pa.array(map(normalize, to_byte_strings(texts)), pa.large_string())
        )
        first_byte, second_byte, third_byte = _SPACE_MARKER.encode()
        markers = np.flatnonzero(data == first_byte)
        markers = markers[
            (data[markers + 1] == second_byte) & (data[markers + 2] == third_byte)
        ]
        is_boundary = np.zeros(len(data), bool)
        is_boundary[markers[np.diff(markers, prepend=-4) > 3]] = True
        return split_into_chunks(data, offsets, is_boundary)

    def segment(self, chunks: pa.Array) -> pa.ListArray:
        processor = _load_processor(self.content + _IDENTITY_NORMALIZER_SPEC)
        return pa.array(
            processor.encode(chunks.to_pylist(), num_threads=1), ID_LIST_TYPE
        )

    def decode(self, ids: Column | str) -> Column:
        """Decode token id lists to text. Null lists are treated as empty; out-of-vocabulary ids raise an error."""
        return arrow_udf(lambda id_lists: self.decode_lists(id_lists), "string")(ids)

    def decode_lists(self, id_lists: pa.Array) -> pa.Array:
        (ids, offsets), processor = flatten_lists(id_lists), _load_processor(
            self.content
        )
        return pa.array(
            [
                _decode_ids(processor, row_ids)
                for row_ids in np.split(ids, offsets[1:-1])
            ],
            pa.string(),
        )


def with_piece_ids(documents: DataFrame, model: SentencePieceModel) -> DataFrame:
    """Add or replace `ids` with the token ids of each full `text`, matching the SentencePiece library exactly.

    No BOS or EOS ids are added, so null and empty texts yield empty lists. All rows and columns are preserved,
    including duplicate rows, and empty input returns an empty DataFrame.
    """
    return documents.withColumn(
        "ids", ChunkTable.build(documents, model).encode("text")
    )


def with_round_trip(documents: DataFrame, model: SentencePieceModel) -> DataFrame:
    """Add `ids` as `with_piece_ids` does, and decode them into a `decoded` column in the same pass."""
    table = ChunkTable.build(documents, model)
    temp_col = unique_column_name(documents, "round_trip")

    def encode_and_decode(texts: pa.Array) -> pa.Array:
        ids = table.text_ids(texts)
        return pa.StructArray.from_arrays(
            [ids, model.decode_lists(ids)], ["ids", "decoded"]
        )

    round_trip = map_texts(
        encode_and_decode, "text", "struct<ids: array<int>, decoded: string>"
    )
    output_cols = {name: col(temp_col)[name] for name in ("ids", "decoded")}
    return (
        documents.withColumn(temp_col, round_trip)
        .withColumns(output_cols)
        .drop(temp_col)
    )
