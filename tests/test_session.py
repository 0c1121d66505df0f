from threading import Barrier

import pytest

from playstats.session import run_concurrently, temporary_settings
from playstats.streaming.job import state_settings


def test_state_defaults_respect_session_config_and_are_reverted(spark):
    configured_key = "spark.sql.shuffle.partitions"
    unset_key = "spark.sql.streaming.join.stateFormatVersion"
    original_value = spark.conf.get(configured_key)
    with temporary_settings(spark, state_settings(spark, partitions=None)):
        assert (spark.conf.get(configured_key), spark.conf.get(unset_key)) == (
            original_value,
            "3",
        )
    with temporary_settings(spark, state_settings(spark, partitions=99)):
        assert spark.conf.get(configured_key) == "99"
    assert (spark.conf.get(configured_key), spark.conf.get(unset_key, None)) == (
        original_value,
        None,
    )


def test_actions_run_concurrently_in_callers_scheduler_pool(spark):
    barrier = Barrier(2, timeout=30)
    sc = spark.sparkContext

    def get_count_and_pool(num_rows: int) -> tuple:
        barrier.wait()
        return spark.range(num_rows).count(), sc.getLocalProperty(
            "spark.scheduler.pool"
        )

    sc.setLocalProperty("spark.scheduler.pool", "nightly")
    try:
        assert run_concurrently(spark, get_count_and_pool, [5, 2]) == [
            (5, "nightly"),
            (2, "nightly"),
        ]
    finally:
        sc.setLocalProperty("spark.scheduler.pool", None)


def test_error_is_raised_only_after_other_actions_complete(spark):
    completed_counts = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark,
            lambda divisor: completed_counts.append(spark.range(6 // divisor).count()),
            [0, 2],
        )
    assert completed_counts == [3]
