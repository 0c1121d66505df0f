"""Bit-packed binary storage for token ids, using the minimum bit width for the vocabulary.

File layout (all integers are little-endian):

    blocks          token ids of whole documents, LSB first, each block padded to a multiple of eight ids
    block offsets   per block, plus an end sentinel: int64 byte offset, int64 index of its first document
    document starts per document, plus an end sentinel: int64 token offset within the file
    document ids    one int64 per document, then a null mask of one byte per document (1 if the id is null)
    footer          int64 bits per id, block count and document count, then the magic bytes "PKTOKEN1"

Eight w-bit ids occupy exactly w bytes, so packing and unpacking are vectorised over eight NumPy columns,
and any id can be fetched with a single small read.
"""

import struct
from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, xxhash64

from playstats.llm import file_sets
from playstats.llm.batches import (
    flatten_lists,
    build_list_array,
    lengths_to_offsets,
    runs,
)

_MAGIC = b"PKTOKEN1"
_FOOTER = struct.Struct("<qqq8s")
_MANIFEST_SCHEMA = "name string, documents long, ids long"
_IDS_PER_GROUP = 8


def bits_per_id(vocabulary_size: int) -> int:
    return max((vocabulary_size - 1).bit_length(), 1)


def _iter_bit_layout(width: int) -> Iterator[tuple[int, int, int]]:
    """Yield (id slot, byte index, bit shift) for every byte that each id in a group overlaps.

    The shift is the byte's bit offset relative to the id. It is negative if the byte starts in an earlier id.
    """
    for slot in range(_IDS_PER_GROUP):
        for byte in range(slot * width // 8, ((slot + 1) * width + 7) // 8):
            yield slot, byte, 8 * byte - slot * width


def pack(ids: np.ndarray, width: int) -> bytes:
    groups = np.pad(ids.astype(np.uint32), (0, -len(ids) % _IDS_PER_GROUP)).reshape(
        -1, _IDS_PER_GROUP
    )
    packed = np.zeros((len(groups), width), np.uint8)
    for slot, byte, shift in _iter_bit_layout(width):
        packed[:, byte] |= (
            groups[:, slot] >> shift if shift >= 0 else groups[:, slot] << -shift
        ).astype(np.uint8)
    return packed.tobytes()


def unpack(content: bytes, width: int) -> np.ndarray:
    """Unpack complete groups of eight ids, including any padding."""
    packed = np.frombuffer(content, np.uint8).reshape(-1, width)
    groups = np.zeros((len(packed), _IDS_PER_GROUP), np.uint32)
    for slot, byte, shift in _iter_bit_layout(width):
        column = packed[:, byte].astype(np.uint32)
        groups[:, slot] |= column << shift if shift >= 0 else column >> -shift
    return (groups.ravel() & np.uint32((1 << width) - 1)).view(np.int32)


class PackedFile:
    """Random-access reader for an open packed token file. Only the index is held in memory."""

    def __init__(self, file: pa.NativeFile):
        self._file = file
        index_end = file.size() - _FOOTER.size
        if index_end < 0 or not (
            footer := file.read_at(_FOOTER.size, index_end)
        ).endswith(_MAGIC):
            raise ValueError("This is no complete file of packed token ids")
        self.width, num_blocks, num_docs, _ = _FOOTER.unpack(footer)
        bounds = lengths_to_offsets(
            [16 * (num_blocks + 1), 8 * (num_docs + 1), 8 * num_docs, num_docs]
        )
        index = np.frombuffer(
            file.read_at(bounds[-1], index_end - bounds[-1]), np.uint8
        )
        block_table, starts, doc_ids, null_mask = np.split(index, bounds[1:-1])
        self._block_bytes, self._block_documents = (
            block_table.view("<i8").reshape(-1, 2).T
        )
        self.starts = starts.view("<i8")
        self._block_starts = self.starts[self._block_documents]
        self.doc_ids = pa.array(doc_ids.view("<i8"), mask=null_mask.view(bool))

    def ids(self, start: int, stop: int) -> np.ndarray:
        """Read the token ids at positions [start, stop), which may span documents and blocks."""
        if not 0 <= start <= stop <= self.starts[-1]:
            raise IndexError(
                f"The file has {self.starts[-1]} ids, so none from {start} until {stop}"
            )
        parts = [np.empty(0, np.int32)]
        while start < stop:
            block = np.searchsorted(self._block_starts, start, "right") - 1
            length = min(stop, self._block_starts[block + 1]) - start
            group, skipped = divmod(start - self._block_starts[block], _IDS_PER_GROUP)
            size = -(-(skipped + length) // _IDS_PER_GROUP) * self.width
            content = self._file.read_at(
                size, self._block_bytes[block] + group * self.width
            )
            parts.append(unpack(content, self.width)[skipped : skipped + length])
            start += length
        return np.concatenate(parts)

    def documents(self, start: int, stop: int) -> pa.ListArray:
        """Read one list of token ids for each document in the index range [start, stop)."""
        offsets = self.starts[start : stop + 1]
        return build_list_array(self.ids(offsets[0], offsets[-1]), offsets - offsets[0])


def _write_file(
    file: pa.NativeFile,
    blocks: Iterator[pa.RecordBatch],
    vocabulary_size: int,
    max_ids: int,
) -> dict:
    """Write blocks until exhausted or the soft limit `max_ids` is reached. Return the document and id counts."""
    width, block_table, doc_ids, lengths, ids_written = (
        bits_per_id(vocabulary_size),
        [(0, 0)],
        [],
        [],
        0,
    )
    for block in blocks:
        ids, offsets = flatten_lists(block["ids"])
        if len(ids) and not 0 <= ids.min() <= ids.max() < vocabulary_size:
            raise ValueError(
                f"Ids from {ids.min()} to {ids.max()} do not fit a vocabulary of {vocabulary_size}"
            )
        block_table.append(
            (
                block_table[-1][0] + file.write(pack(ids, width)),
                block_table[-1][1] + len(block),
            )
        )
        doc_ids += block["doc_id"].to_pylist()
        lengths.append(np.diff(offsets))
        ids_written += len(ids)
        if ids_written + len(doc_ids) >= max_ids:
            break
    for section in (
        block_table,
        lengths_to_offsets(np.concatenate(lengths)),
        [doc_id or 0 for doc_id in doc_ids],
    ):
        file.write(np.array(section, "<i8").tobytes())
    file.write(bytes(doc_id is None for doc_id in doc_ids))
    file.write(_FOOTER.pack(width, len(lengths), len(doc_ids), _MAGIC))
    return {"documents": len(doc_ids), "ids": ids_written}


def write_packed(
    documents: DataFrame,
    content: Column,
    folder: str,
    vocabulary_size: int,
    encode: Callable[[pa.Array], pa.ListArray] = lambda ids: ids,
    end_id: int | None = None,
    block_ids: int = 2**16,
    file_ids: int = 2**27,
) -> None:
    """Write each row's token ids, followed by `end_id` if set, to files in a new `folder`, sorted by `doc_id`.

    `content` is a list of token ids, or a smaller value, such as text, that `encode` converts to one after the
    sort. Rows with a null `doc_id` sort last, and ties are broken by a hash of the content.
    Duplicate rows are preserved, and null lists are treated as empty. A null or out-of-vocabulary token id
    fails the job. Blocks and files roll over at document boundaries, after about `block_ids` and `file_ids` ids.
    Other columns are ignored, and empty input produces a folder with no token files.
    """

    def encode_blocks(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        ids, offsets = flatten_lists(encode(batch["content"]))
        if end_id is not None:
            ids, offsets = np.insert(ids, offsets[1:], end_id), offsets + np.arange(
                len(offsets)
            )
        encoded = pa.record_batch(
            {"doc_id": batch["doc_id"], "ids": build_list_array(ids, offsets)}
        )
        return (encoded[start:stop] for start, stop in runs(offsets, block_ids))

    def write_partition(
        folder_uri: str, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        blocks = chain.from_iterable(map(encode_blocks, batches))
        for file_index, first_block in enumerate(blocks):
            name = file_sets.new_file_name(file_index, ".tokens")
            with file_sets.create_file(folder_uri, name) as file:
                counts = _write_file(
                    file, chain([first_block], blocks), vocabulary_size, file_ids
                )
            yield pa.RecordBatch.from_pylist([{"name": name} | counts])

    content_df = documents.select(col("doc_id").cast("long"), content.alias("content"))
    sorted_df = content_df.orderBy(asc_nulls_last("doc_id"), xxhash64("content"))
    file_sets.write_files(sorted_df, folder, write_partition, _MANIFEST_SCHEMA)


def list_packed_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return each file's `uri`, its `documents` and `ids` counts, and its global token offset `start`."""
    running_total = F.sum("ids").over(Window.orderBy("name"))
    return file_sets.read_manifest(spark, folder, _MANIFEST_SCHEMA).withColumn(
        "start", running_total - col("ids")
    )


def _ids_to_bytes(id_lists: pa.ListArray) -> pa.Array:
    ids, offsets = flatten_lists(id_lists)
    return pa.array(
        [part.tobytes() for part in np.split(ids.astype("<u4"), offsets[1:-1])],
        pa.binary(),
    )


def read_packed(
    spark: SparkSession, folder: str, as_bytes: bool = False, batch_ids: int = 2**20
) -> DataFrame:
    """Read the `doc_id`, global token offset `start` and token `ids` of every document in `folder`.

    `ids` is an array or, with `as_bytes`, a little-endian uint32 buffer that a data loader can view as a tensor.
    """

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            with file_sets.open_file(entry["uri"]) as file:
                reader = PackedFile(file)
                for start, stop in runs(reader.starts, batch_ids):
                    offsets, ids = entry["start"] + reader.starts[
                        start:stop
                    ], reader.documents(start, stop)
                    ids = _ids_to_bytes(ids) if as_bytes else ids
                    yield pa.record_batch(
                        {
                            "doc_id": reader.doc_ids[start:stop],
                            "start": offsets,
                            "ids": ids,
                        }
                    )

    files = file_sets.repartition_by_file(list_packed_files(spark, folder))
    return files.mapInArrow(
        read_partition,
        f"doc_id long, start long, ids {'binary' if as_bytes else 'array<int>'}",
    )
