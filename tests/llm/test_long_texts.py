"""Tests that processing long texts in chunks bounds task memory without changing the results."""

import tracemalloc

import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from playstats.llm import batches, decontamination, quality, sentence_pieces, simhash
from playstats.llm.corpus import resolve_tokenizer_path
from playstats.llm.queries import SENTENCEPIECE_MODEL_FILE
from tests.llm.support import EDGE_CASE_TEXTS, generate_prose

TEXTS = st.text(
    st.sampled_from("  \n\n\r\t\x0b.aab́ﬁ漢") | st.characters(codec="utf-8")
)
TEXT_FUNCTIONS = {
    "words_fingerprint": lambda text: simhash.compute_simhash(text, 1),
    "shingles_fingerprint": lambda text: simhash.compute_simhash(text, 3),
    "features": quality.text_features,
    "word_hashes": lambda text: [
        array.tobytes()
        for array in decontamination.hash_words(pa.array([b"", text, b"x"]))
    ],
}


@pytest.mark.parametrize("name", TEXT_FUNCTIONS)
@settings(max_examples=150, deadline=None, derandomize=True, database=None)
@given(text=TEXTS, size=st.integers(1, 12))
@example(text="\r\n".join(filter(None, EDGE_CASE_TEXTS * 2)), size=5)
def test_chunk_size_does_not_affect_results(name, text, size):
    expected = TEXT_FUNCTIONS[name](text.encode())
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(batches, "STRETCH_BYTES", size)
        assert TEXT_FUNCTIONS[name](text.encode()) == expected


# The second case appends a protobuf field that makes the model trim whitespace.
@pytest.mark.parametrize("appended", [b"", b"\x1a\x02\x20\x01"])
def test_chunked_encoding_and_decoding_match_sentencepiece(appended, monkeypatch):
    model = sentence_pieces.SentencePieceModel(
        resolve_tokenizer_path(SENTENCEPIECE_MODEL_FILE).read_bytes() + appended
    )
    reference = SentencePieceProcessor(model_proto=model.content)
    edge_case_ids = st.lists(
        st.sampled_from([0, 1, 2, reference.piece_to_id("▁")]) | st.integers(0, 300)
    )

    @settings(max_examples=400, deadline=None, derandomize=True, database=None)
    @given(TEXTS, edge_case_ids, st.integers(1, 6))
    def assert_matches_reference(text, prefix_ids, size):
        monkeypatch.setattr(batches, "STRETCH_BYTES", size)
        monkeypatch.setattr(sentence_pieces, "_IDS_AT_ONCE", size)
        ids = model.segment(model.split(pa.array([text])).values).flatten().to_pylist()
        assert ids == reference.encode(text)
        sequences = [ids, prefix_ids + ids]
        decoded = model.decode_lists(pa.array(sequences, pa.list_(pa.int32())))
        assert decoded.to_pylist() == [
            reference.decode(sequence) or "" for sequence in sequences
        ]

    assert_matches_reference()


@pytest.mark.parametrize("name", ["shingles_fingerprint", "features", "word_hashes"])
def test_peak_memory_is_a_small_multiple_of_text_size(name, monkeypatch):
    monkeypatch.setattr(batches, "STRETCH_BYTES", 2**13)
    monkeypatch.setattr(decontamination, "_BYTES_AT_ONCE", 2**13)
    text = generate_prose(1, 2000).encode() * 50
    TEXT_FUNCTIONS[name](b"warm up")
    tracemalloc.start()
    try:
        TEXT_FUNCTIONS[name](text)
        _, peak = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak < 6 * len(text)
