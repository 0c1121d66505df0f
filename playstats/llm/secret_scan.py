"""Detect and mask credentials using only built-in Spark functions, without a shuffle.

Regex patterns detect secrets with a known format. Other secrets are detected by entropy: a sliding window
with incrementally updated character counts scans each run of characters from a class. The run is reported
if the Shannon entropy of any window reaches the class's threshold and no allow-list entry matches.
The allow-list never suppresses pattern matches.

A span has a `kind`, a `start` and an `end` (zero-based code point offsets, end exclusive). It covers only
the secret: for an assignment, the value but not the key name, unless whole matches are requested.
"""

import codecs
import math
import re
import string
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    array_max,
    array_repeat,
    call_function,
    coalesce,
    col,
    concat,
    decode,
    element_at,
    encode,
    exists,
    get,
    greatest,
    instr,
    least,
    lit,
    log2,
    regexp_extract,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from playstats.llm.batches import sanitize_text
from playstats.llm.groups import unique_column_name
from playstats.operators.relational import with_column_computed_once

MASK = "[SECRET]"
_WINDOWS_PER_BATCH = 256


@dataclass(frozen=True)
class SecretPattern:
    """Regex detection rule using leftmost, non-overlapping matches.

    The secret is capture group `value_group`, which must end the match and have at least `min_value` characters.
    """

    kind: str
    regex: str
    value_group: int = 0
    min_value: int = 1


@dataclass(frozen=True)
class CharacterClass:
    """Entropy rule that flags a run of an ASCII `alphabet` if any `window` reaches `min_bits` per character."""

    kind: str
    alphabet: str
    window: int
    min_bits: float


SECRET_PATTERNS = (
    SecretPattern(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    SecretPattern("access", "AKIA[A-Z0-9]{16,}"),
    SecretPattern("hex", "[0-9a-f]{24,}"),
)

CHARACTER_CLASSES = (
    CharacterClass("entropy_hex", string.hexdigits, 20, 3.0),
    CharacterClass("entropy_base32", string.ascii_uppercase + "234567", 24, 3.9),
    CharacterClass(
        "entropy_base64", string.ascii_letters + string.digits + "+/_-", 24, 4.1
    ),
)

# Known high-entropy false positives. A run is ignored if it contains a match.
ALLOW_LIST = (
    r"^[0-9]+$",  # numbers
    r"^[0-9A-Fa-f]{8}(-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}$",  # UUIDs
    r"^[A-Z/_-]+$",  # uppercase words and constants
    r"^(?:[A-Za-z][a-z]{2,}+|[/_+-](?:[A-Za-z]{1,2}+|v?[0-9]{1,8}+)(?=[/_+-]|$)|[/_+-])++[0-9]{0,4}$",  # names, paths
    r"(?i)example|sample|placeholder|changeme|xxxxxx",  # placeholders
    r"(?i)abcdefgh|01234567|12345678",  # sequential characters
)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Bind `value` so it is evaluated once, however often `body` and its nested lambdas reference it."""
    return transform(array(value), body)[0]


def _prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan. Doubling the stride at each step costs O(n log n) instead of O(n^2)."""

    def scan_step(acc: Column, step: Column) -> Column:
        stride = call_function("shiftleft", lit(1), step)
        return transform(
            acc,
            lambda x, i: when(i >= stride, combine(acc[i - stride], x)).otherwise(x),
        )

    def scan(initial: Column) -> Column:
        return aggregate(
            sequence(lit(0), log2(size(initial) + 1).cast("int")), initial, scan_step
        )

    return _let(values, scan)


def _find_regex_spans(
    text: Column,
    regex: str,
    rank: int,
    kind: str,
    secret_length: Callable[[Column], Column],
) -> Column:
    """Return a span for the last `secret_length` characters of each `regex` match, skipping null lengths."""

    def locate_matches(matches: Column, lengths: Column) -> Column:
        deltas = zip_with(
            split(text, regex),
            matches,
            lambda gap, match: F.length(gap) + F.length(match),
        )
        ends = _prefix_scan(F.slice(deltas, 1, size(matches)), lambda acc, x: acc + x)

        def build_span(end: Column, i: Column) -> Column:
            return struct(
                (end - lengths[i]).alias("start"),
                lit(rank).alias("rank"),
                lit(kind).alias("kind"),
                end.alias("end"),
            )

        spans = F.filter(
            transform(ends, build_span), lambda span: span["start"].isNotNull()
        )
        return when(array_max(lengths).isNotNull(), spans).otherwise(array())

    return _let(
        regexp_extract_all(text, lit(regex), 0),
        lambda matches: _let(
            transform(matches, secret_length),
            lambda lengths: locate_matches(matches, lengths),
        ),
    )


def max_window_entropy(run: Column, alphabet: str, window: int) -> Column:
    """Return the maximum Shannon entropy, in bits per character, of any `window` consecutive characters of `run`.

    Entropy is log2(window) - sum(count * log2(count)) / window. Each step updates only the counts and sum
    terms of the two characters that enter and leave the window.
    `run` must contain only characters from `alphabet`. Returns null if it is shorter than the window.
    """

    def entropy_term(count: Column) -> Column:
        return count * log2(greatest(count, lit(1)))

    def slide_window(state: Column, step: Column) -> Column:
        counts = state["counts"]
        entering = step["entering"]
        leaving = step["leaving"]
        removed = when(
            leaving >= 0,
            entropy_term(counts[leaving]) - entropy_term(counts[leaving] - 1),
        ).otherwise(0.0)
        base_count = counts[entering] - (entering == leaving).cast("int")
        total = (
            state["total"]
            - removed
            + entropy_term(base_count + 1)
            - entropy_term(base_count)
        )
        new_counts = transform(
            counts,
            lambda count, i: count
            + (i == entering).cast("int")
            - (i == leaving).cast("int"),
        )
        min_total = when(step["is_full"], least(state["least"], total))
        return struct(
            new_counts.alias("counts"), total.alias("total"), min_total.alias("least")
        )

    def build_steps(symbols: Column) -> Column:
        return transform(
            symbols,
            lambda symbol, i: struct(
                symbol.alias("entering"),
                when(i >= window, symbols[i - window]).otherwise(-1).alias("leaving"),
                (i >= window - 1).alias("is_full"),
            ),
        )

    symbols = transform(
        split(run, ""), lambda character: instr(lit(alphabet), character) - 1
    )
    initial = struct(
        array_repeat(lit(0), len(alphabet)).alias("counts"),
        lit(0.0).alias("total"),
        lit(None).cast("double").alias("least"),
    )
    return aggregate(
        _let(symbols, build_steps),
        initial,
        slide_window,
        lambda state: math.log2(window) - state["least"] / window,
    )


def _find_pattern_spans(
    text: Column, rank: int, pattern: SecretPattern, whole_matches: bool
) -> Column:
    def span_length(match: Column) -> Column:
        length = F.length(regexp_extract(match, pattern.regex, pattern.value_group))
        return when(
            length >= pattern.min_value, F.length(match) if whole_matches else length
        )

    return _find_regex_spans(text, pattern.regex, rank, pattern.kind, span_length)


def _find_entropy_spans(
    text: Column, rank: int, char_class: CharacterClass, allow_list: Sequence[str]
) -> Column:
    def has_high_entropy(run: Column) -> Column:
        # Overlapping chunks bound memory use on very long runs, and the scan stops at the first high-entropy chunk.
        def check_chunk(start: Column) -> Column:
            chunk = run.substr(
                start, lit(_WINDOWS_PER_BATCH + char_class.window - 1)
            ).cast("string")
            upper_bound = log2(size(array_distinct(split(chunk, ""))))
            max_entropy = max_window_entropy(
                chunk, char_class.alphabet, char_class.window
            )
            return (F.round(upper_bound, 9) >= char_class.min_bits) & (
                F.round(max_entropy, 9) >= char_class.min_bits
            )

        return exists(
            sequence(lit(1), F.length(run), lit(_WINDOWS_PER_BATCH)), check_chunk
        )

    def span_length(run: Column) -> Column:
        is_allowed = (
            run.rlike("|".join(f"(?:{entry})" for entry in allow_list))
            if allow_list
            else lit(False)
        )
        return when(
            ~is_allowed & _let(run.cast("binary"), has_high_entropy), F.length(run)
        )

    char_re = f"[{re.escape(char_class.alphabet)}]"
    return _find_regex_spans(
        text,
        f"(?<!{char_re}){char_re}{{{char_class.window},}}",
        rank,
        char_class.kind,
        span_length,
    )


def find_secret_spans(
    text: Column | str,
    patterns: Sequence[SecretPattern] = SECRET_PATTERNS,
    classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allow_list: Sequence[str] = ALLOW_LIST,
    whole_matches: bool = False,
) -> Column:
    """Return all secret spans in `text`, sorted by start offset and then by the order of `patterns` and `classes`.

    Each kind is scanned independently, so spans of different kinds may overlap. Null text yields no spans.
    With `whole_matches`, a span covers the full pattern match, including the key name in an assignment.
    """

    def find_spans(sanitized: Column) -> Column:
        pattern_spans = [
            _find_pattern_spans(sanitized, rank, rule, whole_matches)
            for rank, rule in enumerate(patterns)
        ]
        entropy_spans = [
            _find_entropy_spans(sanitized, rank, rule, allow_list)
            for rank, rule in enumerate(classes, len(patterns))
        ]
        return transform(
            sort_array(concat(*pattern_spans, *entropy_spans)),
            lambda span: span.dropFields("rank"),
        )

    return _let(sanitize_text(text), find_spans)


def build_masking_edits(spans: Column, mask: str = MASK) -> Column:
    """Build edits (`start`, `end`, `text`) that replace sorted `spans` with `mask`, merging any that overlap or touch."""

    def merge(ranges: Column, max_ends: Column) -> Column:
        starts = F.filter(
            ranges["start"], lambda start, i: (i == 0) | (start > get(max_ends, i - 1))
        )
        ends = F.filter(
            max_ends,
            lambda end, i: (i == size(max_ends) - 1)
            | (get(ranges, i + 1)["start"] > end),
        )
        return zip_with(
            starts,
            ends,
            lambda start, end: struct(
                start.alias("start"), end.alias("end"), lit(mask).alias("text")
            ),
        )

    return _let(
        spans,
        lambda ranges: _let(
            _prefix_scan(ranges["end"], greatest),
            lambda max_ends: merge(ranges, max_ends),
        ),
    )


def _apply_edits(text: Column, edits: Column) -> Column:
    """Apply sorted edits to `text`. UTF-32 allows O(1) code point lookup, whereas UTF-8 needs a scan per edit."""

    def splice(utf32: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            part = utf32.substr(4 * start + 1, 4 * (end - start))
            return decode(concat(lit(codecs.BOM_UTF32_BE), part), "UTF-32")

        def build_segment(edit: Column, i: Column) -> Column:
            return concat(
                slice_text(coalesce(get(edits, i - 1)["end"], lit(0)), edit["start"]),
                edit["text"],
            )

        suffix = slice_text(element_at(edits, -1)["end"], F.length(text))
        return concat(array_join(transform(edits, build_segment), ""), suffix)

    return _let(encode(text, "UTF-32"), splice)


def mask_secrets(
    documents: DataFrame, spans: Column | None = None, mask: str = MASK
) -> DataFrame:
    """Replace the secrets in each row's `text` with `mask`. `spans` defaults to the result of `find_secret_spans`.

    Key names in assignments are preserved, and adjacent or overlapping secrets share one mask. `n_chars`, if
    present, is recomputed for masked rows. Rows without secrets, including null texts, are unchanged.
    Duplicate rows, other columns and empty DataFrames pass through, and texts are scanned without truncation.
    """
    edits_col = unique_column_name(documents, "edits")
    edits_df = with_column_computed_once(
        documents,
        edits_col,
        build_masking_edits(
            find_secret_spans("text") if spans is None else spans, mask
        ),
    )
    is_clean = size(edits_col) == 0
    text = when(is_clean, col("text")).otherwise(
        _apply_edits(sanitize_text("text"), col(edits_col))
    )
    masked_df = edits_df.withColumn("text", text)
    if "n_chars" in documents.columns:
        masked_df = masked_df.withColumn(
            "n_chars", when(is_clean, col("n_chars")).otherwise(F.length("text"))
        )
    return masked_df.drop(edits_col)
