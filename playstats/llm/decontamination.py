"""Detect benchmark contamination in training documents.

Benchmark items are stored in a BM25 index of word bigrams. Each passage of each document is used
as a query that retrieves all items above a score threshold. A candidate is confirmed as a leak if its
question and answer overlap enough with the passage. Matching ignores case, punctuation and whitespace.
The documents are never shuffled.
"""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    ceil,
    col,
    concat,
    lit,
    pmod,
    size,
    sort_array,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_type

from playstats.llm.batches import (
    to_byte_strings,
    flatten_lists,
    build_list_array,
    map_texts,
    lengths_to_offsets,
    ragged_indices,
    runs,
    split_text,
)
from playstats.llm.bm25 import BlockMaxIndex, build_weighted_postings
from playstats.llm.groups import unique_column_name
from playstats.scratch import IterationState, materialize

_LEAK_METRICS = ("score", "question_overlap", "answer_overlap")
_LEAK_LIST_TYPE = pa.list_(
    pa.struct(
        {"item_id": pa.int64(), "passage_start": pa.int64()}
        | dict.fromkeys(_LEAK_METRICS, "f8")
    )
)

# Character classes: word characters, and scripts without spaces, where each character counts as a word.
_IN_WORD, _ALONE = 1, 2
_CHARACTER_CLASS_PATTERNS = {
    _IN_WORD: r"[\p{L}\p{M}\p{N}]+",
    _ALONE: r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}]+",
}
# Odd multipliers for hashing the characters of a word and the words of an n-gram.
_CHARACTER_HASH_BASE = 0x9E3779B97F4A7C15
_WORD_HASH_BASE = 0x2545F4914F6CDD1D
_NGRAM_SIZE = 3
_BYTES_AT_ONCE = 2**20
_WORDS_PER_BATCH = 2**17


@dataclass(frozen=True)
class LeakSettings:
    """Leak detection settings. Overlap is the fraction of words covered by trigrams that occur in the passage."""

    # Minimum fraction of an item's BM25 weight that a passage must match to retrieve it.
    min_score: float = 0.3
    min_question_overlap: float = 0.6
    min_answer_overlap: float = 0.5
    # A question of at least `min_words` words that reaches this overlap is a leak even without its answer.
    whole_question_overlap: float = 0.9
    # Shorter items match by chance, so they are not indexed.
    min_words: int = 8
    # Words between passage starts. A passage spans two strides; for longer items, the stride doubles until they fit.
    stride_words: int = 64
    # Maximum item words per broadcast index. A larger benchmark takes one pass over the documents per index.
    index_words: int = 1_000_000


@cache
def _build_character_class_table() -> np.ndarray:
    char_classes = np.zeros(sys.maxunicode + 1, np.uint8)
    characters = (
        np.arange(len(char_classes), dtype="<u4")
        .tobytes()
        .decode("utf-32-le", "surrogatepass")
    )
    for char_class, pattern in _CHARACTER_CLASS_PATTERNS.items():
        for match in regex.finditer(pattern, characters):
            char_classes[match.start() : match.end()] = char_class
    return char_classes


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a 64-bit hash of every case-folded word, and each text's offset into the hashes."""
    chunks_by_text = [list(split_text(text)) for text in to_byte_strings(texts)]
    chunks = list(chain.from_iterable(chunks_by_text))
    batch_ranges = runs(lengths_to_offsets(list(map(len, chunks))), _BYTES_AT_ONCE)
    hashes, counts = map(
        np.concatenate,
        zip(*(_hash_parts(chunks[start:stop]) for start, stop in batch_ranges)),
    )
    return (
        hashes,
        lengths_to_offsets(counts)[lengths_to_offsets(list(map(len, chunks_by_text)))],
    )


def _hash_parts(chunks: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return the word hashes of the text chunks, and the word count of each chunk."""
    normalized = [
        f" {unicodedata.normalize('NFKC', chunk.decode()).casefold()}"
        for chunk in chunks
    ]
    codes = np.frombuffer("".join(normalized).encode("utf-32-le"), "<u4")
    classes = _build_character_class_table().take(codes)
    starts = (
        np.flatnonzero(
            (classes[1:] == _ALONE)
            | (classes[1:] == _IN_WORD) & (classes[:-1] != _IN_WORD)
        )
        + 1
    )

    # Polynomial hash over the whole text. Dividing by the power at each word's start makes it position-independent.
    powers, inverses = (
        np.full(len(codes), pow(_CHARACTER_HASH_BASE, sign, 2**64), np.uint64).cumprod()
        for sign in (1, -1)
    )
    hashes = (
        np.add.reduceat(powers * (codes * (classes > 0)), starts) * inverses[starts]
    )
    hashes ^= hashes >> np.uint64(32)
    return hashes.view(np.int64), np.diff(
        np.searchsorted(starts, lengths_to_offsets(list(map(len, normalized))))
    )


def _hash_ngrams(words: np.ndarray, ngram_size: int) -> np.ndarray:
    """Hash each n-gram of `ngram_size` consecutive words."""
    hashes = words[: max(len(words) - ngram_size + 1, 0)]
    for offset in range(1, ngram_size):
        hashes = hashes * _WORD_HASH_BASE + words[offset : offset + len(hashes)]
    return hashes


def _ngram_overlap(part: np.ndarray, passage: np.ndarray) -> float:
    """Return the fraction of a question's or answer's words covered by n-grams in the passage, or 1 if it has none."""
    ngram_size = min(_NGRAM_SIZE, len(part))
    if not ngram_size:
        return 1.0
    passage_ngrams = set(_hash_ngrams(passage, ngram_size).tolist())
    is_match = [
        ngram in passage_ngrams for ngram in _hash_ngrams(part, ngram_size).tolist()
    ]
    return np.count_nonzero(np.convolve(is_match, np.ones(ngram_size))) / len(part)


def _iter_passage_batches(
    offsets: np.ndarray, stride: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the text index and the start and stop word offsets of every passage, in batches of bounded size."""
    rows, passage_indices = ragged_indices(-(-np.diff(offsets) // stride))
    starts = offsets[rows] + passage_indices * stride
    stops = np.minimum(starts + 2 * stride + 1, offsets[rows + 1])
    for start, stop in runs(np.append(starts, offsets[-1]), _WORDS_PER_BATCH):
        yield rows[start:stop], starts[start:stop], stops[start:stop]


def _build_passage_queries(
    index: BlockMaxIndex, words: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return passage and posting list indices for each indexed term occurrence, which falls in one or two passages."""
    posting_lists = index.lists_for(_hash_ngrams(words[starts[0] : stops[-1]], 2))
    positions = starts[0] + np.flatnonzero(posting_lists >= 0)
    last_passages = np.searchsorted(starts, positions, "right") - 1
    passages = np.concatenate([last_passages, last_passages - 1])
    positions = np.tile(positions, 2)
    in_bounds = (passages >= 0) & (positions + 1 < stops[passages])
    return passages[in_bounds], posting_lists[positions[in_bounds] - starts[0]]


class _ItemIndex:
    """Search index over one shard of the benchmark items, queried on the executors.

    Items are bucketed by length, and each bucket has its own index and passage length. Sizing all passages
    for the longest item would let a short item match words scattered across a document.
    """

    def __init__(self, items: pa.Table, postings: pa.Table, settings: LeakSettings):
        items = items.sort_by("item")
        self._settings = settings
        self._item_ids = items["item_id"].to_pylist()
        self._question_words = items["question_words"].to_numpy()
        self._words, self._offsets = flatten_lists(items["words"].combine_chunks())

        terms = postings["term"].to_numpy()
        weights = postings["weight"].to_numpy()
        item_indices = np.searchsorted(
            items["item"].to_numpy(), postings["item"].to_numpy()
        )
        stride_shifts = (
            np.ceil(np.log2(np.diff(self._offsets) / settings.stride_words))
            .clip(0)
            .astype(int)
        )
        strides = settings.stride_words << stride_shifts[item_indices]
        self._indexes = {
            stride: BlockMaxIndex(
                *(
                    column[strides == stride]
                    for column in (terms, item_indices, weights)
                )
            )
            for stride in np.unique(strides).tolist()
        }

    def leaks(self, texts: pa.Array) -> pa.Array:
        """Return the first leak of each benchmark item in each text."""
        words, offsets = hash_words(texts)
        leaks_by_row = [{} for _ in range(len(texts))]
        for row, passage, item, score in self._retrieve(words, offsets):
            if item not in leaks_by_row[row] and (
                overlaps := self._verify(item, words[passage])
            ):
                location = {
                    "item_id": self._item_ids[item],
                    "passage_start": passage.start - offsets[row],
                }
                leaks_by_row[row][item] = location | dict(
                    zip(_LEAK_METRICS, (round(score, 6), *overlaps))
                )
        return pa.array(
            [list(leaks.values()) for leaks in leaks_by_row], _LEAK_LIST_TYPE
        )

    def _retrieve(
        self, words: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple[int, slice, int, float]]:
        """Yield (text index, passage, item, score) for hits that reach the threshold, in passage order per item."""
        for stride, index in self._indexes.items():
            for rows, starts, stops in _iter_passage_batches(offsets, stride):
                hits = index.search(
                    *_build_passage_queries(index, words, starts, stops),
                    self._settings.min_score,
                )
                for passage, item, score in sorted(hits):
                    yield rows[passage], slice(
                        starts[passage], stops[passage]
                    ), item, score

    def _verify(self, item: int, passage: np.ndarray) -> tuple[float, float] | None:
        words = self._words[self._offsets[item] : self._offsets[item + 1]]
        settings = self._settings
        question_len = self._question_words[item]
        question = _ngram_overlap(words[:question_len], passage)
        answer = _ngram_overlap(words[question_len:], passage)
        matches_both = (
            question >= settings.min_question_overlap
            and answer >= settings.min_answer_overlap
        )
        matches_question = (
            question >= settings.whole_question_overlap
            and question_len >= settings.min_words
        )
        return (question, answer) if matches_both or matches_question else None


def _tokenize_items(
    benchmark: DataFrame, question: str, answer: str | None
) -> DataFrame:
    """Return one row per distinct `item`, with its `item_id`, `words`, bigram `terms` and `question_words` count."""

    def hash_bigrams(word_lists: pa.Array) -> pa.Array:
        words, offsets = flatten_lists(word_lists)
        return pa.array(
            [_hash_ngrams(item, 2) for item in np.split(words, offsets[1:-1])],
            pa.list_(pa.int64()),
        )

    def tokenize(column: str) -> Column:
        return map_texts(
            lambda texts: build_list_array(*hash_words(texts)), column, "array<long>"
        )

    question_tokens = tokenize(question)
    return (
        benchmark.select(
            col("item_id").cast("long"),
            (
                concat(question_tokens, tokenize(answer)) if answer else question_tokens
            ).alias("words"),
            (
                size(question_tokens) if answer else ceil(size(question_tokens) * 2 / 3)
            ).alias("question_words"),
        )
        .distinct()
        .withColumn("item", xxhash64("item_id", "words", "question_words"))
        .withColumn("terms", arrow_udf(hash_bigrams, "array<long>")("words"))
    )


def _build_item_indexes(
    items: DataFrame, settings: LeakSettings
) -> Iterator[_ItemIndex]:
    """Shard the items into indexes of bounded size, with BM25 weights computed across all shards."""
    items = materialize(items).where(size("words") >= max(settings.min_words, 2))
    num_shards, word_count = 1, size("words")
    while True:
        shard = pmod("item", lit(num_shards))
        shard_stats = (
            items.groupBy(shard).agg(F.sum(word_count), F.max(word_count)).collect()
        )
        if all(
            total_words <= max(settings.index_words, max_words)
            for _, total_words, max_words in shard_stats
        ):
            break
        num_shards *= 2
    postings = build_weighted_postings(items)
    for shard_id, _, _ in sorted(shard_stats):
        shard_tables = (
            df.where(shard == shard_id).toArrow()
            for df in (items.drop("terms"), postings)
        )
        yield _ItemIndex(*shard_tables, settings)


def with_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    question: str = "text",
    answer: str | None = None,
    settings: LeakSettings = LeakSettings(),
    name: str = "leaks",
) -> DataFrame:
    """Add or replace the column `name` with the `benchmark` items leaked in each `text`, sorted by `item_id`.

    Each leak records the first matching passage (`passage_start`, in words), its `score` and both
    overlaps. `question` and `answer` name benchmark columns. Without `answer`, each item is treated as a
    completion task: the first two thirds of its words are the question, and the rest is the answer.

    Null texts, empty texts and an empty benchmark produce no leaks. Duplicate items count once, and a
    null answer matches any passage. All rows and other columns of `documents` are preserved.
    Texts are searched in full, without truncation.
    """
    leaks_type = from_arrow_type(_LEAK_LIST_TYPE)
    state = IterationState()
    documents = documents.withColumn(name, array().cast(leaks_type))
    for iteration, index in enumerate(
        _build_item_indexes(_tokenize_items(benchmark, question, answer), settings)
    ):
        index_bc = documents.sparkSession.sparkContext.broadcast(index)
        shard_leaks = map_texts(
            lambda texts, index_bc=index_bc: index_bc.value.leaks(texts),
            "text",
            leaks_type,
        )
        documents = state.advance(documents) if iteration else documents
        documents = documents.withColumn(name, sort_array(concat(name, shard_leaks)))
    return documents


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    question: str = "text",
    answer: str | None = None,
    settings: LeakSettings = LeakSettings(),
) -> DataFrame:
    """Drop the documents in which `with_leaks` finds a leak, and return the rest unchanged."""
    leaks = unique_column_name(documents, "leaks")
    return (
        with_leaks(documents, benchmark, question, answer, settings, leaks)
        .where(size(leaks) == 0)
        .drop(leaks)
    )
