"""Tests that chunk tables produce exactly the same token IDs as the reference tokenizer libraries."""

import json

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from playstats.llm.chunk_table import ChunkTable
from playstats.llm.corpus import resolve_tokenizer_path
from playstats.llm.sentence_pieces import (
    SentencePieceModel,
    with_piece_ids,
    with_round_trip,
)
from playstats.llm.word_tokenizer import WordTokenizer
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_prose,
    values,
    with_conflicting_columns,
)
from tests.support import rows

SENTENCEPIECE_MODEL = "piece_bpe_32k.model"
TRICKY_TEXTS = st.lists(
    st.text(st.sampled_from(" \n\t▁'sthe1.é́  \u0085") | st.characters(codec="utf-8"))
)


def segment_in_chunks(segmenter, texts: list[str]) -> list[list[int]]:
    chunks_per_text = segmenter.split(pa.array(texts, pa.string()))
    return [
        segmenter.segment(chunks.values).flatten().to_pylist()
        for chunks in chunks_per_text
    ]


@pytest.mark.parametrize(
    "name", [SENTENCEPIECE_MODEL, "byte_bpe_50k.json", "word_bpe_49k.json"]
)
def test_chunking_preserves_token_ids(name):
    path = resolve_tokenizer_path(name)
    if name == SENTENCEPIECE_MODEL:
        segmenter, encode = (
            SentencePieceModel.load(path),
            SentencePieceProcessor(model_file=str(path)).encode,
        )
    else:
        segmenter, tokenizer = WordTokenizer.load(path), Tokenizer.from_file(str(path))

        def encode(text: str) -> list[int]:
            return tokenizer.encode(text, add_special_tokens=False).ids

    @settings(max_examples=300, deadline=None, derandomize=True, database=None)
    @given(TRICKY_TEXTS)
    def check(texts):
        assert segment_in_chunks(segmenter, texts) == list(map(encode, texts))

    check()


def test_encode_and_decode_match_sentencepiece(spark):
    model = SentencePieceModel.load(resolve_tokenizer_path(SENTENCEPIECE_MODEL))
    processor = SentencePieceProcessor(str(resolve_tokenizer_path(SENTENCEPIECE_MODEL)))
    texts = [*EDGE_CASE_TEXTS * 3, generate_prose(1, 200_000)]
    encoded = with_piece_ids(
        with_conflicting_columns(make_documents(spark, texts)), model
    )
    expected = processor.encode([text or "" for text in texts])
    assert values(encoded, "ids") == expected
    assert values(encoded, model.decode("ids")) == [
        processor.decode(ids) for ids in expected
    ]
    assert rows(with_round_trip(encoded, model)) == rows(
        encoded.withColumn("decoded", model.decode("ids"))
    )
    assert values(encoded.limit(1), model.decode(lit(None).cast("array<int>"))) == [""]


def test_chunk_table_stores_distinct_shared_words_within_size_limit_without_changing_ids(
    spark,
):
    model = SentencePieceModel.load(resolve_tokenizer_path(SENTENCEPIECE_MODEL))
    documents = make_documents(
        spark, [generate_prose(seed, 300) + f" only{seed}" for seed in range(6)]
    ).repartition(6)
    tables = {
        size: ChunkTable.build(documents, model, size) for size in (0, 200, 10**6)
    }
    cached_words = {
        size: chunk_table.entries.value["chunk"].to_pylist()
        for size, chunk_table in tables.items()
    }
    assert all(
        len("".join(words).encode()) <= size and len(set(words)) == len(words)
        for size, words in cached_words.items()
    )
    assert (
        0 < len(cached_words[200]) < len(cached_words[10**6])
        and "▁th" in cached_words[10**6]
        and "▁only1" not in cached_words[10**6]
    )
    uncached_result, *cached_results = (
        values(documents, chunk_table.encode("text")) for chunk_table in tables.values()
    )
    assert cached_results == [uncached_result] * 2


def test_rejects_models_with_cross_word_dependencies(tmp_path):
    piece = "of▁the".encode()
    field = b"\n" + bytes([len(piece)]) + piece
    (tmp_path / "crossing").write_bytes(
        resolve_tokenizer_path(SENTENCEPIECE_MODEL).read_bytes()
        + b"\n"
        + bytes([len(field)])
        + field
    )
    with pytest.raises(ValueError, match="crosses"):
        SentencePieceModel.load(tmp_path / "crossing")

    config = json.loads(
        resolve_tokenizer_path("byte_bpe_50k.json").read_text(encoding="utf-8")
    )
    (tmp_path / "marking").write_text(
        json.dumps(config | {"normalizer": {"type": "Prepend", "prepend": "_"}})
    )
    with pytest.raises(ValueError, match="neighbouring"):
        WordTokenizer.load(tmp_path / "marking")
