import random
import uuid
from datetime import datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal, localcontext

from pyspark.sql.functions import array, col

from playstats.functions import numbers, rates, text, times
from tests.support import make_timestamp, create_df, rows


def evaluate_expression(spark, schema: str, inputs: list[tuple], expression) -> list:
    """Evaluate the expression on each input row and return the results in order."""
    return [
        row[0] for row in create_df(spark, schema, inputs).select(expression).collect()
    ]


def compute_completion_rates(spark, inputs: list[tuple]) -> list:
    rate = rates.completion_rate(col("played"), col("duration"))
    return evaluate_expression(spark, "played int, duration int", inputs, rate)


def exact_mean(values) -> float:
    with localcontext(prec=60):
        mean = sum(Decimal(repr(value)) for value in values) / len(values)
        return float(mean.quantize(Decimal("0.001"), ROUND_HALF_UP))


def test_completion_rate_matches_producer_rounding(spark):
    inputs = [
        (played, duration)
        for duration in (174_000, 200_000, 16_000)
        for played in range(-500, 210_000, 100)
    ]
    inputs += [(2**31 - 1, 1), (-(2**31), 3), (1, 2**31 - 1), (-(2**31), -1)]
    actual = compute_completion_rates(spark, inputs)
    assert actual == [round(played / duration, 3) for played, duration in inputs]


def test_completion_rate_handles_zeros_and_nulls(spark):
    inputs = [
        (5000, 0),
        (None, 0),
        (None, 10),
        (10, None),
        (300_000, 200_000),
        (-1, 200_000),
    ]
    actual = compute_completion_rates(spark, inputs)
    assert list(map(repr, actual)) == ["0.0", "0.0", "None", "None", "1.5", "0.0"]


def test_rounded_ratio_rounds_half_away_from_zero(spark):
    inputs = [
        (total, count)
        for count in (1, 3, 16, 80, 400, 2000)
        for total in range(-count, count + 1)
    ]
    inputs += [(10**9 + 500_000, 10**9), (10**9 + 499_999, 10**9)]
    ratio = rates.rounded_ratio(col("total"), col("count"))
    expected = [
        float((Decimal(total) / count).quantize(Decimal("0.001"), ROUND_HALF_UP))
        for total, count in inputs
    ]
    assert evaluate_expression(
        spark, "total bigint, count bigint", [*inputs, (0, 0)], ratio
    ) == [*expected, None]


def test_mean_rate_matches_exact_decimal_mean(spark):
    rng = random.Random(1)
    sample_rates = [
        0.001,
        0.002,
        0.5,
        0.301,
        -0.25,
        0.1235,
        -0.0005,
        1e-7,
        1 / 3,
        0.29999999999999993,
        2147483.647,
        12.00049,
    ]
    groups = [[value] for value in [*sample_rates, 0.0014999999999999998]]
    groups += [rng.choices(sample_rates, k=rng.randint(2, 6)) for _ in range(1500)]
    inputs = [
        (group_id, value) for group_id, values in enumerate(groups) for value in values
    ]
    inputs += [
        (0, float("nan")),
        (1, float("inf")),
        (2, None),
        (len(groups), float("-inf")),
    ]

    agg_exprs = (
        expr.alias(name)
        for name, expr in rates.rate_sum_aggregates(col("rate")).items()
    )
    totals_df = (
        create_df(spark, "number int, rate double", inputs)
        .groupBy("number")
        .agg(*agg_exprs)
    )
    assert rows(totals_df.select("number", rates.mean_rate())) == list(
        enumerate([*map(exact_mean, groups), None])
    )


def test_extreme_rates_do_not_overflow(spark):
    agg_exprs = (
        expr.alias(name)
        for name, expr in rates.rate_sum_aggregates(col("rate")).items()
    )
    [(mean,)] = rows(
        create_df(spark, "rate double", [(3e30,), (0.1235,), (0.5,)])
        .agg(*agg_exprs)
        .select(rates.mean_rate())
    )
    assert abs(mean / 1e30 - 1) < 1e-12


def test_listen_depth(spark):
    cases = {
        (160_000, 200_000): "full",
        (159_999, 200_000): "mid_skip",
        (30_001, 200_000): "mid_skip",
        (30_000, 200_000): "early_skip",
        (-5, 200_000): "early_skip",
        (20_000, 20_000): "full",
        (2**31 - 1, 2**31 - 1): "full",
        (10, 0): None,
        (10, -1): None,
        (None, 10): None,
        (10, None): None,
    }
    depth = rates.listen_depth(col("played"), col("duration"))
    assert evaluate_expression(
        spark, "played int, duration int", list(cases), depth
    ) == list(cases.values())


def test_parse_event_time_accepts_only_complete_iso_timestamps(spark):
    valid = {
        "2025-03-18T10:00:00": make_timestamp("10:00:00"),
        "2025-03-18 10:00:00.5Z": make_timestamp("10:00:00.5"),
        "2025-03-18T10:00:00.123456+05:30": make_timestamp("04:30:00.123456"),
        "2025-03-17T23:00:00-02:00": make_timestamp("01:00:00"),
        "2024-02-29T00:00:00Z": datetime(2024, 2, 29),
        "1969-12-31T23:59:59Z": datetime(1969, 12, 31, 23, 59, 59),
    }
    invalid = [
        None,
        "",
        "now",
        "2025-03-18",
        "2025-03-18T10:00",
        "1742292000",
        "2025-3-18T10:00:00",
    ]
    invalid += [
        "2025-02-29T00:00:00",
        "2025-03-18T24:00:00",
        "2025-03-18T10:00:61",
        "2025-03-18T10:00:00.1234567",
    ]
    invalid += [
        " 2025-03-18T10:00:00",
        "2025-03-18T10:00:00\n",
        "2025-03-18T10:00:00 UTC",
        "2025-03-18T10:00:00+0530",
    ]
    inputs = [(value,) for value in [*valid, *invalid]]
    actual = evaluate_expression(
        spark, "text string", inputs, times.parse_event_time(col("text"))
    )
    assert actual == [*valid.values(), *[None] * len(invalid)]


def test_format_iso_timestamp_always_includes_microseconds_and_offset(spark):
    actual = evaluate_expression(
        spark,
        "time timestamp_ntz",
        [(make_timestamp("01:02:03"),), (None,)],
        times.format_iso_timestamp(col("time")),
    )
    assert actual == ["2025-03-18T01:02:03.000000+00:00", None]


def test_time_buckets_and_floor_division_round_down(spark):
    timestamps = [
        (datetime(1969, 12, 31, 23, 59, 59),),
        (datetime(1970, 1, 1),),
        (datetime(1970, 1, 1, 0, 5),),
    ]
    bucket_index = times.time_bucket_index(col("time"), timedelta(minutes=5))
    assert evaluate_expression(
        spark, "time timestamp_ntz", timestamps, bucket_index
    ) == [-1, 0, 1]
    values = [-7, -6, 0, 5, 2**62 + 1]
    actual = evaluate_expression(
        spark,
        "value bigint",
        [(value,) for value in values],
        numbers.floor_div(col("value"), 3),
    )
    assert actual == [value // 3 for value in values]


def test_time_ranges_split_at_boundaries_without_gaps_or_overlaps(spark):
    conditions = array(
        *times.time_range_conditions(
            col("time"), [make_timestamp("01:00:00"), make_timestamp("02:00:00")]
        )
    )
    actual = evaluate_expression(
        spark,
        "time timestamp_ntz",
        [(make_timestamp(f"0{hour}:00:00"),) for hour in range(3)],
        conditions,
    )
    assert actual == [[True, False, False], [False, True, False], [False, False, True]]


def test_stable_uuids_distinguish_similar_rows(spark):
    inputs = [
        ("ab", "c"),
        ("a", "bc"),
        ("", None),
        (None, ""),
        (None, None),
        ("null", None),
        ("ab", "c"),
    ]
    actual = evaluate_expression(
        spark, "one string, two string", inputs, text.stable_uuid("one", "two")
    )
    assert actual[0] == actual[-1] and len(set(actual)) == len(inputs) - 1
    assert {uuid.UUID(value).version for value in actual} == {8}


def test_invalid_utf8_decodes_to_replacement_characters(spark):
    inputs = [("é".encode(),), (b"a\xffb",), (None,)]
    assert evaluate_expression(
        spark, "data binary", inputs, text.decode_utf8(col("data"))
    ) == ["é", "a�b", None]
