"""Data quality and delivery audits for events, from the player to the warehouse."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from playstats import verification
from playstats.operators import delivery, payloads, quality
from playstats.plans.workspace import Workspace
from playstats.schemas import SKIP_TOPIC
from playstats.streaming import queries
from playstats.streaming.supervision import run


def event_quality_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the play history for required values, uniqueness, accepted values, ranges and valid catalog ids.

    Returns one row per check with the number of failing events. An event can fail multiple checks.
    """
    workspace = Workspace(spark, data_dir)
    return quality.quality_report(workspace.events(), workspace.catalog())


def rollup_quality_checks(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    destination: str | None = None,
) -> DataFrame:
    """Stream the play topic into the three rollup tables, then run quality checks on their full contents.

    Returns one row per table and check. Existing rows are kept, so duplicates caused by a lost checkpoint are
    detected. The `verify` command runs the same checks on any warehouse.
    """
    workspace = Workspace(spark, data_dir, work_dir, destination)
    run(workspace.stream_job(), queries.WINDOW_ROLLUPS)
    return verification.run_rollup_checks(workspace.warehouse)


def rejection_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per hour which keys cause play messages to be quarantined, to identify the faulty producer release.

    A message is counted once for each missing or unexpected key. Each row identifies its first message.
    """
    return quality.rejection_causes(
        payloads.validate_events(Workspace(spark, data_dir).messages())
    )


def completion_rate_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find events whose reported completion rate or skip flag is inconsistent with the time played.

    Rollups use both as reported. `fresh_rate` is the rate the producer should have computed. A play should be
    flagged as skipped if and only if it stops before 80%.
    """
    return quality.find_rate_mismatches(Workspace(spark, data_dir).events()).select(
        "event_id",
        "played_ms",
        "duration_ms",
        "skipped",
        "sent_rate",
        "fresh_rate",
        "rate_differs",
        "skip_differs",
    )


def artist_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Choose a canonical name for each artist id with multiple spellings, which split its rollup groups.

    Returns one row per such id and spelling. `canonical_name` is the most frequent; ties go to the first in
    sort order.
    """
    return quality.artist_name_variants(Workspace(spark, data_dir).events())


def topic_partition_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report volume, offset gaps and key skew for every topic partition.

    Missing offsets suggest lost messages. A large `top_key_messages` suggests a hot key, where one listener
    skews the topic.
    """
    return delivery.partition_health(Workspace(spark, data_dir).table("topic_messages"))


def user_ordering_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each listener's messages are keyed by that listener, share a partition and arrive in order.

    Returns one row per message key. A message is out of order if an earlier one with the same key and
    partition has a later event time.
    """
    return delivery.check_key_ordering(Workspace(spark, data_dir).messages())


def topic_raw_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find play topic events that the raw loader lost, duplicated or has not yet ingested.

    Returns the ids whose record counts differ, labeled `pending`, `lost`, `short` or `doubled`. Ids found
    only in the raw table are past the topic's retention and are not errors.
    """
    workspace = Workspace(spark, data_dir)
    return delivery.reconcile_raw(workspace.messages(), workspace.raw())


def skip_topic_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the skip topic contains exactly the skipped events from the play topic.

    Returns the ids whose record counts differ, labeled `lost`, `orphan` or `uneven`. Empty if the topics match.
    """
    workspace = Workspace(spark, data_dir)
    return delivery.reconcile_skips(
        workspace.messages(), workspace.messages(SKIP_TOPIC)
    )


def late_event_audit(
    spark: SparkSession,
    data_dir: str,
    delays_minutes: Sequence[int] = (0, 1, 2, 5, 10, 30, 60),
    batch: timedelta = timedelta(seconds=30),
) -> DataFrame:
    """Estimate how many late events are dropped with the two-minute watermark and with alternative delays.

    An event is `behind` if it is older than its batch's watermark, and `dropped` if its window has also closed.
    """
    return delivery.estimate_watermark_losses(
        Workspace(spark, data_dir).messages(), delays_minutes, batch
    )


def landing_delay_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report hourly percentiles of ingestion latency from the player to the raw table.

    Percentiles are exact and in microseconds. Negative or very large latencies caused by clock skew are not
    filtered out.
    """
    return delivery.ingestion_latency_percentiles(Workspace(spark, data_dir).raw())
