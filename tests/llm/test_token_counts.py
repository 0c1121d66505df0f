import random

import numpy as np
import pytest
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from playstats.llm import token_counts
from playstats.llm.chunk_table import ChunkTable
from playstats.llm.corpus import resolve_tokenizer_path
from playstats.llm.word_tokenizer import WordTokenizer
from playstats.scratch import materialize
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_prose,
    table,
    values,
    with_conflicting_columns,
)
from tests.support import rows

EDIT_SCHEMA = "doc_id long, changes array<struct<start: long, end: long, text: string>>"
INSERTS = [
    "",
    " ",
    "  ",
    "\n",
    "'s",
    "x",
    " word",
    "word ",
    "😀",
    "́",
    " ",
    "12",
    generate_prose(3, 100),
]


def build_token_trees(documents, tokenizer_name: str = "byte_bpe_50k.json"):
    chunk_table = ChunkTable.build(
        documents, WordTokenizer.load(resolve_tokenizer_path(tokenizer_name))
    )
    return token_counts.with_token_trees(documents, chunk_table), chunk_table


def apply_test_edits(documents, chunk_table: ChunkTable, edits: list):
    joined = documents.join(
        table(documents.sparkSession, EDIT_SCHEMA, enumerate(edits)), "doc_id", "left"
    )
    return materialize(
        token_counts.apply_edits(joined, col("changes"), chunk_table).drop("changes")
    )


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_incremental_counts_match_full_encoding_after_repeated_edits(spark, name):
    rng = random.Random(1)
    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_path(name)))
    texts = [*EDGE_CASE_TEXTS * 5, *(generate_prose(seed, seed) for seed in range(150))]
    documents, chunk_table = build_token_trees(make_documents(spark, texts), name)
    for _ in range(5):
        edits = []
        for doc_id, text in enumerate(text or "" for text in texts):
            starts = sorted(
                {rng.randint(0, len(text)) for _ in range(rng.randint(1, 6))}
            )
            max_ends = [*starts[1:], len(text)]
            ends = (
                min(start + rng.choice([0, 1, 2, 90]), max_end)
                for start, max_end in zip(starts, max_ends)
            )
            edits.append(
                [(start, end, rng.choice(INSERTS)) for start, end in zip(starts, ends)]
            )
            for start, end, replacement in reversed(edits[-1]):
                text = text[:start] + replacement + text[end:]
            texts[doc_id] = text
        documents = apply_test_edits(documents, chunk_table, edits)
        assert values(documents, "text") == texts
        expected = [
            len(tokenizer.encode(text, add_special_tokens=False)) for text in texts
        ]
        assert values(documents, token_counts.token_count()) == expected


def test_small_edit_to_long_text_reencodes_locally_and_updates_one_tree_path(spark):
    documents, chunk_table = build_token_trees(
        make_documents(spark, [generate_prose(1, 50_000)])
    )
    edited = apply_test_edits(documents, chunk_table, [[(100_000, 100_001, "QQQ")]])
    [before_tree], [after_tree] = (
        values(df, "token_tree") for df in (documents, edited)
    )
    assert 0 < values(edited, "reencoded_chars")[0] < 200
    assert (
        0 < np.count_nonzero(np.subtract(before_tree.chars, after_tree.chars)) <= 2 * 14
    )


def test_apply_edits_handles_edge_cases(spark):
    cases = [
        ("abcdef", None, "abcdef"),
        (None, [], None),
        (None, [(0, 0, "new")], "new"),
        ("abcdef", [(None, 2, "x"), None, (1, None, "x")], "abcdef"),
        ("abcdef", [(4, 99, None), (-5, 1, "X")], "Xbcd"),
        ("abcdef", [(1, 4, "X"), (2, 5, "Y"), (3, 1, "Z")], "aXYZf"),
        ("abcdef", [(3, 3, "2"), (3, 3, "1"), (3, 3, "1")], "abc112def"),
        ("abcdef", [(0, 6, "")], ""),
    ]
    texts, edits, expected = map(list, zip(*cases))
    documents, chunk_table = build_token_trees(
        with_conflicting_columns(make_documents(spark, texts))
    )
    edited = apply_test_edits(documents, chunk_table, edits)
    assert values(edited, "text") == expected
    assert rows(edited.select("edits", "edited").distinct()) == [("edits", "edited")]
    assert [count > 0 for count in values(edited, token_counts.token_count())] == list(
        map(bool, expected)
    )
