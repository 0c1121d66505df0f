import shutil
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col

from playstats.llm import file_sets, packed_tokens
from tests.llm.support import table, with_conflicting_columns
from tests.support import rows

ENCODED_SCHEMA = "doc_id long, tokens array<int>"


def write(spark, output_dir, records, vocabulary_size: int = 1000, **options) -> None:
    documents = with_conflicting_columns(table(spark, ENCODED_SCHEMA, records))
    packed_tokens.write_packed(
        documents, col("tokens"), str(output_dir), vocabulary_size, **options
    )


@pytest.mark.parametrize(
    "size, width", [(1, 1), (2, 1), (3, 2), (32_000, 15), (65_536, 16), (65_537, 17)]
)
def test_bits_per_id_returns_minimum_width(size, width):
    assert packed_tokens.bits_per_id(size) == width


def test_packing_is_little_endian_for_all_widths():
    for width in range(1, 32):
        ids = np.append(
            np.random.default_rng(width).integers(2**width, size=20), 2**width - 1
        )
        packed = packed_tokens.pack(ids, width)
        bits = sum(int(value) << index * width for index, value in enumerate(ids))
        assert packed == bits.to_bytes(3 * width, "little")
        assert packed_tokens.unpack(packed, width).tolist() == [*ids, 0, 0, 0]


def test_round_trip_orders_documents_across_blocks_and_files(spark, tmp_path):
    rng = np.random.default_rng(1)
    ordered = [
        (doc_id, rng.integers(1000, size=doc_id % 23).tolist())
        for doc_id in range(-5, 300)
    ]
    ordered += [
        (300, [1]),
        (300, [1]),
        (301, [7] * 5000),
        (302, []),
        (2**62, [999]),
        (None, [3, 4]),
    ]
    shuffled = [
        (doc_id, ids or None)
        for doc_id, ids in (ordered[index] for index in rng.permutation(len(ordered)))
    ]
    write(spark, tmp_path / "with space", shuffled, block_ids=50, file_ids=700)

    offsets = accumulate((len(ids) for _, ids in ordered), initial=0)
    expected = [
        (doc_id, offset, ids) for (doc_id, ids), offset in zip(ordered, offsets)
    ]
    assert (
        rows(
            packed_tokens.read_packed(
                spark, str(tmp_path / "with space"), batch_ids=100
            )
        )
        == expected
    )
    assert len(list(tmp_path.glob("*/*.tokens"))) > 3


def test_rows_with_duplicate_doc_ids_are_ordered_deterministically_and_each_get_end_id(
    spark, tmp_path
):
    records = [(1, [token_id]) for token_id in range(20)] + [(1, None)]
    for name, input_records in (("forward", records), ("backward", records[::-1])):
        write(spark, tmp_path / name, input_records, end_id=999)
    forward, backward = (
        rows(packed_tokens.read_packed(spark, str(path))) for path in tmp_path.iterdir()
    )
    assert forward == backward and sorted(ids for *_, ids in forward) == [
        [*(ids or []), 999] for _, ids in records
    ]


def test_packed_file_supports_random_access(spark, tmp_path):
    ids = np.random.default_rng(2).integers(1000, size=40_000)
    write(
        spark,
        tmp_path,
        enumerate(part.tolist() for part in np.array_split(ids, 37)),
        block_ids=3000,
    )
    [(uri,)] = rows(packed_tokens.list_packed_files(spark, str(tmp_path)), "uri")
    with file_sets.open_file(uri) as file:
        packed = packed_tokens.PackedFile(file)
        assert packed.width == 10 and file.size() < 1.03 * len(ids) * 10 / 8
        for start, stop in [
            (0, 0),
            (0, 1),
            (3243, 3247),
            (7, 9),
            (12_345, 23_456),
            (39_999, 40_000),
        ]:
            assert packed.ids(start, stop).tolist() == ids[start:stop].tolist()
        with pytest.raises(IndexError):
            packed.ids(0, 40_001)
        with pytest.raises(ValueError, match="complete"):
            packed_tokens.PackedFile(pa.BufferReader(file.read_at(file.size() - 1, 0)))


def test_read_ignores_orphaned_files_and_write_rejects_existing_output(spark, tmp_path):
    write(spark, tmp_path, [(1, [5, 6])])
    shutil.copy(
        next(tmp_path.glob("*.tokens")), tmp_path / "part-0000000-00000-lost.tokens"
    )
    with pytest.raises(FileExistsError):
        write(spark, tmp_path, [(2, [7])])
    assert rows(packed_tokens.read_packed(spark, str(tmp_path))) == [(1, 0, [5, 6])]


@pytest.mark.parametrize("bad_id", [-1, 1000])
def test_out_of_vocabulary_id_fails_the_job(spark, tmp_path, bad_id):
    with pytest.raises(PySparkException, match="do not fit"):
        write(spark, tmp_path, [(1, [bad_id])])
