"""Tests for secret scanning and masking. All keys, tokens and passwords here are fake."""

import math
import random
import re
import string
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from playstats.llm import secret_scan
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_prose,
    values,
    with_conflicting_columns,
)
from tests.support import rows


def random_string(alphabet: str, length: int, seed: int = 0) -> str:
    return "".join(random.Random(seed).choices(alphabet, k=length))


BASE64 = random_string(string.ascii_letters + string.digits, 44)
HEX = random_string("0123456789abcdef", 32)
ACCESS_KEY = "AKIA" + "TEST" * 4


def reference_peak_entropy(text: str, window_size: int) -> float:
    window_counts = (
        Counter(text[start : start + window_size]).values()
        for start in range(len(text) - window_size + 1)
    )
    return max(
        -sum(count / window_size * math.log2(count / window_size) for count in counts)
        for counts in window_counts
    )


def reference_spans(text: str) -> list[tuple]:
    assignment_pattern = r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    matches = [
        ("assign", match)
        for match in re.finditer(assignment_pattern, text, re.I | re.A)
        if len(match[2]) >= 6
    ]
    matches += [
        ("access", match)
        for match in re.finditer("AKIA[A-Z0-9]+", text)
        if len(match[0]) >= 20
    ]
    matches += [
        ("hex", match)
        for match in re.finditer("[0-9a-f]+", text)
        if len(match[0]) >= 24
    ]
    for char_class in secret_scan.CHARACTER_CLASSES:
        for match in re.finditer(
            f"[{re.escape(char_class.alphabet)}]{{{char_class.window},}}", text
        ):
            is_allowlisted = any(
                re.search(pattern, match[0]) for pattern in secret_scan.ALLOW_LIST
            )
            if (
                not is_allowlisted
                and round(reference_peak_entropy(match[0], char_class.window), 9)
                >= char_class.min_bits
            ):
                matches.append((char_class.kind, match))
    return sorted(
        ((kind, *match.span(match.re.groups)) for kind, match in matches),
        key=lambda span: span[1],
    )


def scan_spans(spark, texts, **settings) -> list[list[tuple]]:
    spans_per_doc = values(
        make_documents(spark, texts), secret_scan.find_secret_spans("text", **settings)
    )
    return [
        [(span.kind, span.start, span.end) for span in spans] for spans in spans_per_doc
    ]


def test_spans_match_reference_implementation(spark):
    fragments = [
        "token",
        "API_KEY",
        "PassWd",
        "ſecret",
        "=",
        ": ",
        '"',
        " ",
        "\n",
        "😀",
        "abc",
        "abcdef",
        "AKIA",
        "0",
    ]
    fragments += [BASE64, HEX, HEX[:23], HEX.upper(), ACCESS_KEY, ACCESS_KEY[:-1]]
    texts = [
        *EDGE_CASE_TEXTS,
        "token: token : abcdefg",
        *(random_string(fragments, 25, seed) for seed in range(300)),
    ]
    assert scan_spans(spark, texts) == [reference_spans(text or "") for text in texts]


def test_incremental_entropy_matches_brute_force(spark):
    texts = [
        random_string("abcdefgh"[: seed % 8 + 1], 12 + seed, seed) for seed in range(60)
    ]
    actual = values(
        make_documents(spark, [*texts, "abc"]),
        secret_scan.max_window_entropy(col("text"), "abcdefgh", 12),
    )
    assert (
        actual[:-1]
        == pytest.approx([reference_peak_entropy(text, 12) for text in texts], abs=1e-9)
        and actual[-1] is None
    )


def test_detects_high_entropy_substring_in_low_entropy_text(spark):
    texts = [
        "z" * prefix_length + BASE64 + "z" * 100 for prefix_length in range(200, 280, 7)
    ] + [BASE64 * 50_000]
    assert scan_spans(spark, [*texts, "z" * 600]) == [
        *([("entropy_base64", 0, len(text))] for text in texts),
        [],
    ]


def test_allow_list_suppresses_false_positives_but_not_pattern_matches(spark):
    false_positives = [
        "31415926535897932384626",
        "QuickBrownFoxJumpsOverLazyDog",
        string.ascii_letters,
        f"{BASE64}EXAMPLE",
    ]
    false_positives += ["org/wiki/jumpy-fox_v2/quiz-2025"]
    assert scan_spans(spark, [*false_positives, generate_prose(1, 3000)]) == [[]] * 6
    assert all(scan_spans(spark, false_positives, allow_list=[]))
    assert scan_spans(spark, [HEX], allow_list=["."]) == [[("hex", 0, 32)]]


def test_masking_redacts_only_secret_values(spark):
    cases = {
        f'😀 token = "{HEX}" and {ACCESS_KEY}﻿.': '😀 token = "[SECRET]" and [SECRET]﻿.',
        f"{BASE64} password:{ACCESS_KEY}{HEX}.x": "[SECRET] password:[SECRET]",
        f"é {HEX} " * 3000: "é [SECRET] " * 3000,
    } | {text: text for text in EDGE_CASE_TEXTS}
    documents = with_conflicting_columns(make_documents(spark, cases)).withColumn(
        "n_chars", F.length("text").cast("long")
    )
    masked = secret_scan.mask_secrets(documents)
    assert (
        values(masked, "text") == list(cases.values())
        and masked.dtypes == documents.dtypes
    )
    assert masked.where("n_chars != length(text)").isEmpty()
    assert rows(masked.drop("text", "n_chars")) == rows(
        documents.drop("text", "n_chars")
    )


def test_physical_plan_has_no_python_udf_or_shuffle(spark):
    masked = secret_scan.mask_secrets(spark.range(3).selectExpr("string(id) as text"))
    assert not re.search(
        "Python|Arrow|Pandas|Exchange",
        masked._jdf.queryExecution().executedPlan().toString(),
    )
