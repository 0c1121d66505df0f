"""Completion and skip rates, rounded deterministically regardless of row order and partitioning."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, rint, signum, try_divide, try_mod, when

from playstats.functions.numbers import finite_or_null, truncating_div

# A full listen covers at least 80% of the track; an early skip occurs within the first 30 seconds.
FULL_LISTEN_PERCENT = 80
EARLY_SKIP_MS = 30_000

# Multiplier that splits a double into high and low parts whose small multiples are exact (Dekker, 1971).
_VELTKAMP_SPLITTER = 2.0**27 + 1


def completion_rate(played_ms: Column, duration_ms: Column) -> Column:
    """Return the unclamped fraction of the track played, to three decimal places, or 0 if the duration is 0."""
    return when(duration_ms == 0, 0.0).otherwise(
        round_binary(try_divide(played_ms, duration_ms))
    )


def round_binary(value: Column) -> Column:
    """Round a double's exact binary value to three decimal places, ties to even, to match event producers.

    `F.round` and `F.bround` round the decimal representation instead, so they treat 0.0045 as a tie
    even though its stored value is slightly smaller. This function computes the exact rounding error
    of `value * 1000` and uses it to resolve apparent ties.
    """
    scaled = value * 1000
    high = value * _VELTKAMP_SPLITTER - (value * _VELTKAMP_SPLITTER - value)
    error = (high * 1000 - scaled) + (value - high) * 1000
    is_apparent_tie = F.abs(scaled - rint(scaled)) == 0.5
    thousandths = rint(scaled + when(is_apparent_tie, signum(error) / 2).otherwise(0.0))
    return thousandths / 1000 + 0.0


def rounded_ratio(total: Column, count: Column) -> Column:
    """Divide integer `total` by `count` to three decimal places, ties away from zero. Null if `count` is 0."""
    return _round_mean(total * 2000, count)


def rate_sum_aggregates(rate: Column) -> dict[str, Column]:
    """Return the partial aggregates that `mean_rate` needs for an exact mean. They are additive across groups.

    Summing doubles depends on row order, and summing decimals is slow. Each rate's decimal representation
    is therefore split into integers: its thousandths and, for the rare rate with more than three decimal
    places, the next two groups of nine digits. NaN and infinite values are treated as null.
    """
    rate = finite_or_null(rate)
    thousandths = rint(rate * 1000)
    scaled_rate = when(
        thousandths / 1000 != rate, rate.try_cast("decimal(31, 21)") * Decimal(10**21)
    )
    return {
        "rate_count": F.count(rate),
        "rate_thousandths": F.sum(
            coalesce(truncating_div(scaled_rate, 10**18).cast("double"), thousandths)
        ),
        "rate_places_4_to_12": F.sum(
            truncating_div(scaled_rate % 10**18, 10**9).cast("double")
        ),
        "rate_places_13_to_21": F.sum((scaled_rate % 10**9).cast("double")),
    }


def mean_rate() -> Column:
    """Compute the mean from the `rate_sum_aggregates` columns, to three decimal places, ties away from zero."""
    thousandths = col("rate_thousandths")
    middle, low = (
        col(name).cast("decimal(24, 0)")
        for name in ("rate_places_4_to_12", "rate_places_13_to_21")
    )
    scaled_sum = middle * 10**9 + low + thousandths.try_cast("decimal(17, 0)") * 10**18
    half_thousandths = coalesce(
        truncating_div(scaled_sum, 10**18 // 2).cast("double"), thousandths * 2
    )
    return _round_mean(half_thousandths, col("rate_count"))


def _round_mean(half_thousandths: Column, count: Column) -> Column:
    """Round the mean to three decimal places. Tie detection is exact, as doubles hold integers below 2^53 exactly."""
    shifted = half_thousandths + signum(half_thousandths) * count
    thousandths = try_divide(shifted - try_mod(shifted, count * 2), count * 2)
    return thousandths / 1000 + 0.0


def is_full_listen(played_ms: Column, duration_ms: Column) -> Column:
    """Return whether enough of the track was played to count as a full listen rather than a skip."""
    return (
        played_ms.cast("bigint") * 100
        >= duration_ms.cast("bigint") * FULL_LISTEN_PERCENT
    )


def listen_depth(played_ms: Column, duration_ms: Column) -> Column:
    """Classify a play as `full`, `early_skip` or `mid_skip`; null unless it has a played time and positive duration."""
    label = (
        when(is_full_listen(played_ms, duration_ms), "full")
        .when(played_ms <= EARLY_SKIP_MS, "early_skip")
        .otherwise("mid_skip")
    )
    return when(played_ms.isNotNull() & (duration_ms > 0), label)
