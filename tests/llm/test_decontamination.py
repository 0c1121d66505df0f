import math
from collections import Counter

import numpy as np
import pytest

from playstats.llm import bm25
from playstats.llm.decontamination import LeakSettings, drop_contaminated, with_leaks
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_prose,
    table,
    values,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, rows

ITEM_SCHEMA = "item_id long, text string"


def find_leaked_item_ids(documents, benchmark, **options) -> list[list]:
    return values(with_leaks(documents, benchmark, **options), "leaks.item_id")


def test_posting_weights_are_bm25_scores_normalized_per_item(spark):
    items = [[1, 1, 2], [2, 3], [2, 4, 4, 4, 5, 6, 7]]
    expected = []
    for item, terms in enumerate(items):
        weights = {}
        for term, term_freq in Counter(terms).items():
            doc_freq = sum(term in item_terms for item_terms in items)
            idf = math.log(1 + (3 - doc_freq + 0.5) / (doc_freq + 0.5))
            weights[term] = (
                idf
                * term_freq
                * 2.2
                / (term_freq + 1.2 * (0.25 + 0.75 * len(terms) / 4))
            )
        expected += [
            (item, term, weight / sum(weights.values()))
            for term, weight in weights.items()
        ]
    postings = bm25.build_weighted_postings(
        table(spark, "item long, terms array<long>", enumerate(items))
    )
    assert_same_rows(rows(postings), expected)


@pytest.mark.parametrize("block_size", [1, 4, 1000])
@pytest.mark.parametrize("threshold", [0.05, 0.3, 0.6])
def test_block_max_wand_matches_exhaustive_scoring(block_size, threshold):
    rng = np.random.default_rng(block_size)
    weights = rng.exponential(size=(300, 80)) * (
        rng.random((300, 80)) < 1 / np.arange(1, 81) ** 0.7
    )
    weights /= weights.sum(axis=1, keepdims=True)
    items, terms = np.nonzero(weights)
    index = bm25.BlockMaxIndex(terms, items, weights[items, terms], block_size)

    query_mask = rng.random((200, 80)) < 0.2
    queries, query_terms = np.nonzero(query_mask)
    matches = index.search(
        np.tile(queries, 2), index.lists_for(np.tile(query_terms, 2)), threshold
    )
    scores = query_mask @ weights.T
    assert_same_rows(
        matches,
        [(*pair, scores[*pair]) for pair in np.argwhere(scores >= threshold).tolist()],
    )
    assert matches


def test_detects_leaks_regardless_of_position_formatting_or_small_edits(spark):
    items = [
        generate_prose(1000 + i, word_count)
        for i, word_count in enumerate([10, 30, 60, 300])
    ] + ["Größe " + generate_prose(9, 8)]
    items += ["天地玄黄宇宙洪荒日月盈昃辰宿列张"]
    contaminated = [
        f"{generate_prose(offset, offset)} {items[offset % 4]} {generate_prose(-offset, 50)}"
        for offset in range(0, 700, 7)
    ]
    words = items[2].split()
    words[10], words[35] = "changed", "twice"
    variants = [
        items[4].upper(),
        "“" + items[1].replace(" ", " —\n") + "”",
        " ".join(words),
        f"说{items[5]}了",
    ]
    texts = [
        *contaminated,
        *variants,
        generate_prose(5, 100_000) + " " + items[0] + " " + items[3] * 2,
    ]
    leaked_ids = find_leaked_item_ids(
        make_documents(spark, texts), table(spark, ITEM_SCHEMA, enumerate(items))
    )
    assert leaked_ids == [
        *([offset % 4] for offset in range(0, 700, 7)),
        [4],
        [1],
        [2],
        [5],
        [0, 3],
    ]


def test_candidates_are_verified_by_question_and_answer_overlap(spark):
    question = generate_prose(1, 30).split()
    answer = generate_prose(2, 30).split()
    benchmark = table(
        spark,
        "item_id long, q string, a string",
        [(1, " ".join(question), " ".join(answer))],
    )
    bigrams = [
        f"{first} {second} filler"
        for words in (question, answer)
        for first, second in zip(words[:20], words[1:])
    ]
    texts = [question[:22] + answer[:20], question, question[:22], answer, bigrams]
    leaked_ids = find_leaked_item_ids(
        make_documents(spark, map(" ".join, texts)), benchmark, question="q", answer="a"
    )
    assert leaked_ids == [[1], [1], [], [], []]


def test_item_split_across_documents_is_not_a_leak(spark):
    words = generate_prose(1, 40).split()
    documents = make_documents(
        spark, [" ".join(words[:20]), " ".join(words[20:])]
    ).coalesce(1)
    assert find_leaked_item_ids(
        documents, table(spark, ITEM_SCHEMA, [(1, " ".join(words))])
    ) == [[], []]


def test_long_item_does_not_cause_false_positive_for_scattered_short_item(spark):
    short_item = generate_prose(1, 30)
    long_item = generate_prose(2, 3000)
    words = short_item.split()
    scattered = " ".join(
        " ".join(words[start : start + 3]) + " filler" * 200
        for start in range(0, 30, 3)
    )
    documents = make_documents(
        spark, [scattered, f"{generate_prose(3, 5000)} {long_item} {short_item}"]
    )
    assert find_leaked_item_ids(
        documents, table(spark, ITEM_SCHEMA, [(1, short_item), (2, long_item)])
    ) == [[], [1, 2]]


def test_detects_leaks_across_chunk_boundaries(spark):
    items = [generate_prose(1, 60), generate_prose(2, 200)]
    texts = [
        "x " * (2**17 - len(item.split()) // 2) + item + " x" * 500 for item in items
    ]
    documents = make_documents(spark, texts).repartitionByRange(2, "doc_id")
    assert find_leaked_item_ids(
        documents, table(spark, ITEM_SCHEMA, enumerate(items))
    ) == [[0], [1]]


def test_sharded_index_finds_same_leaks_as_single_index(spark):
    items = [generate_prose(seed, 20) for seed in range(12)]
    documents = make_documents(spark, [" ".join(items[start::5]) for start in range(6)])
    benchmark = table(spark, ITEM_SCHEMA, enumerate(items))
    sharded = with_leaks(documents, benchmark, settings=LeakSettings(index_words=150))
    assert values(sharded, "leaks") == values(with_leaks(documents, benchmark), "leaks")


@pytest.mark.parametrize(
    "items",
    [[], [(1, None), (2, ""), (3, "two words")], [(None, generate_prose(1, 20))] * 2],
)
def test_drop_contaminated_preserves_edge_case_rows(spark, items):
    documents = with_conflicting_columns(
        make_documents(spark, [generate_prose(1, 20), *EDGE_CASE_TEXTS])
    )
    documents = documents.union(documents)
    expected = documents.filter("doc_id > 0") if len(items) == 2 else documents
    assert rows(
        drop_contaminated(
            documents, with_conflicting_columns(table(spark, ITEM_SCHEMA, items))
        )
    ) == rows(expected)
