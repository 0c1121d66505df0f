import random
import re
from itertools import combinations

import pytest
from pyspark.sql.functions import lit, xxhash64
from xxhash import xxh64_intdigest

from playstats.llm import simhash
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_prose,
    reference_components,
    table,
    values,
    with_conflicting_columns,
)
from tests.support import rows


def plain_fingerprint(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [" ".join(words[start : start + 3]) for start in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def hamming_distance(left: int, right: int) -> int:
    return ((left ^ right) % 2**64).bit_count()


def test_fingerprints_match_reference_implementation(spark):
    texts = [*EDGE_CASE_TEXTS, "a tie of four", "a a a a a b", generate_prose(1, 5000)]
    actual = values(make_documents(spark, texts), simhash.simhash_fingerprint("text"))
    assert [value % 2**64 for value in actual] == list(map(plain_fingerprint, texts))
    assert actual[5] == spark.range(1).select(xxhash64(lit("two words"))).first()[0]


@pytest.mark.parametrize(
    "max_distance, shard_variants",
    [(3, 2**23), (3, 20_000), (0, 2**23), (1, 2**23), (4, 2**23)],
)
def test_connected_components_match_brute_force(spark, max_distance, shard_variants):
    rng = random.Random(max_distance)

    def flip_random_bits(centre: int, bits: range) -> int:
        flipped = centre ^ sum(1 << bit for bit in rng.sample(bits, rng.randint(0, 5)))
        return (flipped + 2**63) % 2**64 - 2**63

    centres = [0, 2**64 - 1, 2**63, *(rng.getrandbits(64) for _ in range(60))]
    fingerprints = {
        flip_random_bits(centre, bits)
        for centre in centres
        for bits in (range(64), range(52, 64), range(8)) * 2
    }
    fingerprints = sorted(
        fingerprints | {flip_random_bits(centres[3], range(64)) for _ in range(200)}
    )
    nodes = table(spark, "node long", zip(fingerprints))
    edges = rows(simhash.link_fingerprints(nodes, max_distance, shard_variants))

    reference_edges = [
        pair
        for pair in combinations(fingerprints, 2)
        if hamming_distance(*pair) <= max_distance
    ]
    actual, expected = (
        reference_components(
            len(fingerprints), [map(fingerprints.index, pair) for pair in pairs]
        )
        for pairs in (edges, reference_edges)
    )
    assert actual == expected


@pytest.fixture
def copies(spark):
    long_text = generate_prose(2, 20_000)
    records = [
        (5, long_text),
        (3, long_text.upper() + " more"),
        (None, long_text),
        (7, "same"),
        (7, "same"),
        (7, "unrelated"),
    ]
    records += [(9, None), (8, " "), (None, "no id"), (None, "no id")]
    records += [(doc_id, "flood") for doc_id in range(10, 400)]
    return with_conflicting_columns(table(spark, "doc_id long, text string", records))


def test_component_id_is_min_doc_id_in_group(copies):
    assert rows(
        simhash.find_near_duplicate_groups(copies), "doc_id", "component_id"
    ) == [
        *[(3, 3), (5, 3), (7, 7), (7, 7), (7, 7), (8, 8), (9, 8)],
        *((doc_id, 10) for doc_id in range(10, 400)),
        *[(None, 3), (None, None), (None, None)],
    ]


def test_deduplication_keeps_one_row_per_group(copies):
    deduplicated = simhash.drop_near_duplicates(copies)
    assert deduplicated.columns == copies.columns and set(rows(deduplicated)) <= set(
        rows(copies)
    )
    suffixes = [
        (doc_id, text[-5:]) for doc_id, text in rows(deduplicated, "doc_id", "text")
    ]
    assert suffixes == [
        (3, " more"),
        (7, "same"),
        (7, "lated"),
        (8, " "),
        (10, "flood"),
        (None, "no id"),
    ]
