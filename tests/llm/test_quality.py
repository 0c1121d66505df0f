import math

import numpy as np
import pytest
from pyspark.sql.functions import col

from playstats.llm import quality
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_prose,
    table,
    values,
    with_conflicting_columns,
)
from tests.support import rows

LABEL_SCHEMA = "doc_id long, quality int"


def generate_noisy_prose(seed: int, noise_ratio: float = 1.0) -> str:
    """Generate prose with the given fraction of its words corrupted."""
    words = generate_prose(seed, 120).split()
    num_noisy = round(noise_ratio * len(words))
    return " ".join(
        [*(f"{word.upper()}###" for word in words[:num_noisy]), *words[num_noisy:]]
    )


def test_ranker_learns_full_ranking_from_adjacent_pairs(spark):
    noise_ratios = [doc_id % 10 / 10 for doc_id in range(200)]
    documents = make_documents(
        spark,
        [generate_noisy_prose(seed, ratio) for seed, ratio in enumerate(noise_ratios)],
    )
    pairs = [(doc_id, doc_id + 1) for doc_id in range(150) if doc_id % 10 < 9] + [
        (0, None),
        (0, 999),
    ]
    ranker = quality.fit_ranker(
        documents, table(spark, "winner long, loser long", pairs)
    )
    held_out_strengths = np.array(
        values(documents, ranker.strength("text"))[150:]
    ).reshape(-1, 10)
    assert (np.diff(held_out_strengths) < 0).all()


def test_strength_difference_matches_preference_log_odds(spark):
    documents = make_documents(spark, [generate_prose(1, 50), generate_noisy_prose(2)])
    preferences = table(spark, "winner long, loser long", [(0, 1)] * 3 + [(1, 0)])
    ranker = quality.fit_ranker(documents, preferences, penalty=1e-9)
    clean_strength, noisy_strength = values(documents, ranker.strength("text"))
    assert clean_strength - noisy_strength == pytest.approx(math.log(3), abs=1e-4)


@pytest.mark.parametrize(
    "share, kept", [(0, 100), (0.25, 75), (0.5, 60), (0.7, 30), (1, 0)]
)
def test_quantile_threshold_does_not_split_ties(spark, share, kept):
    strengths = [*range(40), *[45] * 30, *range(50, 80)]
    scored = table(spark, "doc_id long, strength double", enumerate(strengths))
    threshold = quality.choose_threshold(scored, reject_share=share)
    assert (
        scored.filter(
            quality.win_probability(col("strength"), threshold) >= 0.5
        ).count()
        == kept
    )


def test_drops_noisy_documents_and_preserves_unlabelled_prose(spark):
    texts = [
        generate_noisy_prose(seed) if seed % 5 == 0 else generate_prose(seed, 20 + seed)
        for seed in range(150)
    ]
    documents = with_conflicting_columns(
        make_documents(
            spark, [*texts, generate_prose(1, 30) + " " + generate_noisy_prose(2) * 50]
        )
    )
    labels = [(doc_id, int(doc_id % 5 > 0)) for doc_id in range(100)] * 2 + [
        (None, 0),
        (101, None),
        (500, 1),
    ]
    filtered = quality.drop_low_quality(documents, table(spark, LABEL_SCHEMA, labels))
    assert rows(filtered) == rows(documents.filter("doc_id % 5 > 0"))


@pytest.mark.parametrize("labels", [[], [(0, 1), (1, 1)], [(900, 0), (901, 1)]])
def test_keeps_all_documents_when_there_are_no_preferences(spark, labels):
    assert quality.drop_low_quality(
        make_documents(spark, EDGE_CASE_TEXTS), table(spark, LABEL_SCHEMA, labels)
    ).count() == len(EDGE_CASE_TEXTS)


def test_training_sample_is_bounded(spark):
    labels = table(spark, LABEL_SCHEMA, [(doc_id, doc_id % 2) for doc_id in range(500)])
    pairs = rows(quality.preferences_from_labels(labels, max_labelled=20, opponents=3))
    assert (
        len(set(pairs)) == 30
        and len({doc_id for pair in pairs for doc_id in pair}) == 20
    )
    assert {(winner % 2, loser % 2) for winner, loser in pairs} == {(1, 0)}


def test_features_are_finite_for_edge_case_texts():
    assert np.isfinite(
        [quality.text_features((text or "").encode()) for text in EDGE_CASE_TEXTS]
    ).all()
