"""Listener and session analytics."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from playstats.operators import listeners, sessions, sketches
from playstats.operators.rollups import DEVICE_KEYS
from playstats.operators.sessions import SESSION_GAP
from playstats.plans.workspace import Workspace
from playstats.sources import tables


def user_sessions(
    spark: SparkSession, data_dir: str, gap: timedelta = SESSION_GAP
) -> DataFrame:
    """Sessionize each listener's plays using an inactivity gap (thirty minutes by default).

    Plays exactly `gap` apart belong to the same session. A session ends `gap` after the start of its last play.
    """
    return sessions.sessions(Workspace(spark, data_dir).plays(), gap)


def session_position_skips(
    spark: SparkSession, data_dir: str, gap: timedelta = SESSION_GAP
) -> DataFrame:
    """Compute the skip rate by session position and skip streak.

    Returns one row per session position and number of consecutive skips immediately before it.
    """
    return sessions.skips_by_position(Workspace(spark, data_dir).plays(), gap)


def listener_profiles(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Build the listener profile mart: play volume, variety, favourite artist and primary device.

    Plays without an event time count towards volume and favourites, but not towards `active_days`.
    """
    workspace = Workspace(spark, data_dir, work_dir)
    workspace.warehouse.replace(
        tables.LISTENER_PROFILES, listeners.listener_profiles(workspace.plays())
    )
    return workspace.stored(tables.LISTENER_PROFILES)


def active_listeners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact counts of daily active, rolling seven-day active and new listeners.

    Returns one row per day with plays. The rolling window covers that day and the six preceding calendar days.
    """
    return listeners.active_listeners(Workspace(spark, data_dir).plays())


def retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily listener retention by cohort.

    Cohorts are defined by first play date. Days on which a cohort has no plays are omitted.
    """
    return listeners.retention_cohorts(Workspace(spark, data_dir).plays())


def peak_concurrent_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly peak concurrency, measured at play start times, for capacity planning.

    A play is active for `played_ms` from its event time and may extend into later hours.
    """
    return listeners.peak_concurrency(Workspace(spark, data_dir).plays())


def shared_account_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts with concurrent plays in different countries, since account sharing distorts listener counts.

    Returns listeners who started a play while another was active in a different country. Duplicates count once.
    """
    return sessions.cross_country_overlaps(Workspace(spark, data_dir).plays())


def listener_sketch_rollup(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Store daily listener sketches per artist and merge them to estimate distinct listeners over longer periods.

    Distinct counts are not additive across days, but sketches are mergeable. `grain` is `day`, `week` or `all`.
    """
    workspace = Workspace(spark, data_dir, work_dir)
    workspace.warehouse.replace(
        tables.LISTENER_SKETCHES, sketches.daily_listener_sketches(workspace.plays())
    )
    return sketches.audience_estimates(workspace.stored(tables.LISTENER_SKETCHES))


def approx_played_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of listening time per device and country.

    Each quantile is an observed `played_ms` value with a rank error of at most about 0.1%.
    """
    return sketches.played_quantiles(Workspace(spark, data_dir).events(), DEVICE_KEYS)
