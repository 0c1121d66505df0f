"""Transform stored chart service responses into track records."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    desc,
    explode,
    from_json,
    lit,
    lower,
    nullif,
    posexplode,
    struct,
    when,
)

from playstats.functions.numbers import truncating_div
from playstats.functions.times import (
    epoch_micros,
    timedelta_to_micros,
    time_bucket_index,
)
from playstats.operators.ordered import join_as_of
from playstats.operators.payloads import with_parsed_json
from playstats.operators.relational import first_per_group, with_column_computed_once
from playstats.scratch import materialize

# Defaults for fields missing from a chart entry.
FALLBACK_ID_PREFIX = "lfm:"
UNKNOWN_NAME = "Unknown"
DEFAULT_DURATION_SECONDS = 210

# Keep elements as strings until after the explode, so one malformed element cannot invalidate the whole array.
_RESPONSE_FIELDS = {"tracks": "struct<track array<string>>"}
_TRACK_SCHEMA = "mbid string, name string, duration string, playcount string, artist struct<mbid string, name string>"

# The as-of join compares a play with the fetches in one time block. Use the widest block within the fetch limit.
_BLOCK_WIDTHS = tuple(timedelta(seconds=seconds) for seconds in (300, 60, 10, 1))
_FETCHES_PER_BLOCK = 16


def _id_or_fallback(item: Column) -> Column:
    fallback = concat_ws("", lit(FALLBACK_ID_PREFIX), lower(item["name"]))
    return coalesce(nullif(item["mbid"], lit("")), fallback)


def _parse_int_or_default(text: Column, default: int) -> Column:
    return when(text.rlike(r"\A[0-9]{1,15}\z"), text.try_cast("bigint")).otherwise(
        default
    )


def parse_chart_entries(responses: DataFrame) -> DataFrame:
    """Parse responses into one row per track with a 1-based `position`. Malformed and error responses yield no rows.

    A missing or malformed field falls back to its default without affecting other fields.
    """
    elements = with_parsed_json(responses, "body", _RESPONSE_FIELDS).select(
        "response_id",
        "fetched_at",
        posexplode("document.tracks.track").alias("index", "element"),
    )
    track = col("track")
    return with_column_computed_once(
        elements, "track", from_json("element", _TRACK_SCHEMA)
    ).select(
        "response_id",
        (col("index") + 1).alias("position"),
        "fetched_at",
        _id_or_fallback(track).alias("track_id"),
        coalesce(track["name"], lit(UNKNOWN_NAME)).alias("track_name"),
        _id_or_fallback(track["artist"]).alias("artist_id"),
        coalesce(track["artist"]["name"], lit(UNKNOWN_NAME)).alias("artist_name"),
        (
            _parse_int_or_default(track["duration"], DEFAULT_DURATION_SECONDS) * 1000
        ).alias("duration_ms"),
        _parse_int_or_default(track["playcount"], 0).alias("popularity"),
    )


def get_latest_response(responses: DataFrame) -> DataFrame:
    """Return the most recently fetched response."""
    latest_id = responses.agg(
        F.max(struct("fetched_at", "response_id"))["response_id"]
    ).scalar()
    return responses.filter(col("response_id") == latest_id)


def merge_chart_tracks(existing_tracks: DataFrame, entries: DataFrame) -> DataFrame:
    """Upsert `entries` into `existing_tracks`, keeping the latest values per track and artist.

    Rows retain their source response and position, so loads are idempotent and order-independent.
    """
    updates = entries.withColumns(
        {"first_seen": col("fetched_at"), "last_seen": col("fetched_at")}
    )
    value_cols = ("position", "track_name", "artist_name", "duration_ms", "popularity")
    latest = F.max(
        struct(
            "last_seen",
            "response_id",
            (-col("position")).alias("prominence"),
            *value_cols,
        )
    )
    return (
        existing_tracks.unionByName(updates.drop("fetched_at"))
        .groupBy("track_id", "artist_id")
        .agg(F.min("first_seen").alias("first_seen"), latest.alias("latest"))
        .select("track_id", "artist_id", "first_seen", "latest.*")
        .drop("prominence")
    )


def find_id_collisions(entries: DataFrame, events: DataFrame) -> DataFrame:
    """Find track ids that the chart lists under multiple artists, and count the affected plays."""
    collisions = (
        entries.filter(col("artist_name") != UNKNOWN_NAME)
        .groupBy("track_id", "artist_name")
        .count()
        .groupBy("track_id")
        .agg(
            count("*").alias("artist_count"),
            F.min("artist_name").alias("first_artist"),
            F.max("artist_name").alias("last_artist"),
            F.sum("count").alias("entry_count"),
        )
        .filter(col("artist_count") > 1)
        .withColumn("is_fallback", col("track_id").startswith(FALLBACK_ID_PREFIX))
    )
    play_counts = events.groupBy("track_id").agg(count("*").alias("affected_plays"))
    return collisions.join(play_counts, "track_id", "left").fillna(
        {"affected_plays": 0}
    )


def with_chart_standing(plays: DataFrame, entries: DataFrame) -> DataFrame:
    """Enrich each play with its track's latest chart entry as of the play's start time."""
    standings = first_per_group(
        entries, ["track_id", "fetched_at"], [desc("response_id"), "position"]
    )
    chart_history = materialize(
        standings.select(
            "track_id", col("fetched_at").alias("event_time"), "position", "popularity"
        )
    )
    block = time_bucket_index(col("event_time"), _choose_block_width(chart_history))
    return join_as_of(plays, chart_history, "track_id", "event_time", block).select(
        *plays.columns,
        col("fact.event_time").alias("chart_fetched_at"),
        col("fact.position").alias("chart_position"),
        col("fact.popularity").alias("chart_popularity"),
    )


def _choose_block_width(chart_history: DataFrame) -> timedelta:
    min_oversized_micros = (
        chart_history.select(epoch_micros(col("event_time")).alias("time"))
        .distinct()
        .withColumn(
            "length",
            explode(lit([timedelta_to_micros(width) for width in _BLOCK_WIDTHS])),
        )
        .groupBy("length", truncating_div(col("time"), col("length")))
        .count()
        .agg(F.min(when(col("count") > _FETCHES_PER_BLOCK, col("length"))))
        .first()[0]
    )
    valid_widths = (
        width
        for width in _BLOCK_WIDTHS
        if min_oversized_micros is None
        or timedelta_to_micros(width) < min_oversized_micros
    )
    return next(valid_widths, _BLOCK_WIDTHS[-1])
