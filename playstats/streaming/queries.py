"""Streaming query definitions. Each public function starts one query within a `StreamJob`."""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    explode,
    expr,
    greatest,
    lit,
    percentile_approx,
    pmod,
    sequence,
    session_window,
    sha2,
    unhex,
)
from pyspark.sql.streaming import StreamingQuery

from playstats.functions.text import decode_utf8
from playstats.functions.times import (
    epoch_micros,
    timedelta_to_micros,
    format_interval,
    parse_event_time,
    time_bucket_index,
    utc_now,
)
from playstats.operators import listeners, raw, rollups
from playstats.operators.events import filter_skipped
from playstats.operators.facts import invalid_play_reason
from playstats.operators.payloads import decode_events, decode_plays, encode_events
from playstats.operators.publishing import (
    enrich_listens,
    events_from_listens,
    route_events,
)
from playstats.operators.relational import first_per_group, shuffle_partitions
from playstats.operators.sessions import SESSION_GAP
from playstats.schemas import EVENT_FIELDS, PLAY_TOPIC, SKIP_TOPIC
from playstats.scratch import materialized
from playstats.sources import tables
from playstats.sources.topics import BROKER_SCHEME, Topics, open_topics
from playstats.streaming.job import StreamJob, batch_name


def published_events(
    job: StreamJob, listens: DataFrame, catalog: DataFrame
) -> StreamingQuery:
    """Publish a stream of player reports to the job's topics: exactly once to a folder, at least once to a broker.

    A batch resent to a broker keeps its event ids, so `unique_events` can deduplicate it.
    """
    messages = route_events(
        events_from_listens(listens, catalog, _catalog_buckets(job, catalog)),
        "listen_id",
    )
    return _publish(job, job.topics, messages, "published_events")


def _catalog_buckets(job: StreamJob, catalog: DataFrame) -> int | None:
    """Return the catalog's bucket count for a live job, or None for a backlog job, which joins it only once."""
    return (
        None
        if job.settings.interval is None
        else job.settings.state_partitions or shuffle_partitions(catalog)
    )


def _publish(
    job: StreamJob, topics: Topics, messages: DataFrame, name: str
) -> StreamingQuery:
    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        topics.publish(batch_df, batch_name(batch_df, batch_id))

    return job.start(messages.writeStream.foreachBatch(write_batch), name)


def raw_landing(job: StreamJob) -> StreamingQuery:
    """Land the full payload of every play message in the raw table."""
    return job.append(
        raw.land_messages(job.messages(tables.RAW_PLAY_EVENTS)), tables.RAW_PLAY_EVENTS
    )


def parsed_landing(job: StreamJob) -> StreamingQuery:
    """Land the full payload of every play message as a VARIANT, whose fields can be queried by path."""
    table = tables.PARSED_PLAY_EVENTS
    payloads = job.messages(table).select(
        decode_utf8(col("msg_value")).alias("raw_data"), utc_now().alias("consumed_at")
    )
    return job.append(raw.parse_payloads_as_variant(payloads), table)


def typed_events(job: StreamJob) -> StreamingQuery:
    """Decode the play topic into the job's typed table, which is the source for its downstream queries.

    In a backlog job this blocks until the query finishes, so queries started afterwards see the whole backlog.
    """
    table = tables.TYPED_EVENTS
    query = job.start(
        job.typed.stream_into(table, decode_plays(job.messages(table))), str(table)
    )
    if job.settings.interval is None:
        query.awaitTermination()
    return query


def _start_rollup(
    job: StreamJob, table: tables.Table, rollup: rollups.Rollup, topic: str = PLAY_TOPIC
) -> StreamingQuery:
    plays = job.watermarked(job.plays(table, topic, rollup.fields))
    return job.append_closed(
        rollup.tally(plays, job.settings.window), table, finish=rollup.combine
    )


def artist_plays(job: StreamJob) -> StreamingQuery:
    """Append each closed window of the artist rollup."""
    return _start_rollup(job, tables.AGG_ARTIST_PLAYS, rollups.BY_ARTIST)


def track_plays(job: StreamJob) -> StreamingQuery:
    """Append each closed window of the track rollup."""
    return _start_rollup(job, tables.AGG_TRACK_PLAYS, rollups.BY_TRACK)


def device_stats(job: StreamJob) -> StreamingQuery:
    """Append each closed window of the device rollup."""
    return _start_rollup(job, tables.AGG_DEVICE_STATS, rollups.BY_DEVICE)


WINDOW_ROLLUPS = (artist_plays, track_plays, device_stats)


def track_skips(job: StreamJob) -> StreamingQuery:
    """Append each closed window of the skip topic's rollup by track."""
    return _start_rollup(job, tables.TRACK_SKIPS, rollups.SKIPS_BY_TRACK, SKIP_TOPIC)


def approx_artist_listeners(job: StreamJob) -> StreamingQuery:
    """Append approximate distinct listener counts per closed window and artist, using one bounded state row each."""
    table = tables.APPROX_ARTIST_LISTENERS
    plays = job.watermarked(job.plays(table, fields=[*rollups.ARTIST_KEYS, "user_id"]))
    return job.append_closed(
        rollups.approx_artist_listeners(plays, job.settings.window), table
    )


def top_tracks(job: StreamJob, count: int = 10) -> StreamingQuery:
    """Append the top `count` tracks per window. A window closes within one batch, so it can be ranked there."""
    plays = job.watermarked(job.plays(tables.TOP_TRACKS, fields=rollups.TRACK_KEYS))
    play_counts = rollups.track_play_counts(plays, job.settings.window)
    return job.append_closed(
        play_counts,
        tables.TOP_TRACKS,
        finish=partial(rollups.top_tracks_per_window, count=count),
    )


def sliding_skip_rates(job: StreamJob, windows: int = 3) -> StreamingQuery:
    """Append each track's skip rate over the last `windows` windows, sliding by one window at a time."""
    plays = job.watermarked(
        job.plays(tables.SLIDING_SKIP_RATES, fields=["track_id", "skipped"])
    )
    slide = job.settings.window
    return job.append_closed(
        rollups.sliding_skip_rates(plays, windows * slide, slide),
        tables.SLIDING_SKIP_RATES,
    )


def user_sessions(job: StreamJob, gap: timedelta = SESSION_GAP) -> StreamingQuery:
    """Append each listener's session when it closes after `gap` of inactivity."""
    plays = job.plays(tables.USER_SESSIONS, fields=["user_id", "skipped"]).filter(
        col("user_id").isNotNull()
    )
    sessions = (
        job.watermarked(plays)
        .groupBy("user_id", session_window("event_time", format_interval(gap)))
        .agg(F.count("*").alias("play_count"), count_if("skipped").alias("skip_count"))
        .withColumns(
            {
                "session_start": col("session_window.start"),
                "session_end": col("session_window.end"),
            }
        )
    )
    return job.append_closed(sessions, tables.USER_SESSIONS)


def listener_totals(job: StreamJob) -> StreamingQuery:
    """Upsert running totals per listener. There is no watermark, so late events are never dropped."""
    plays = job.plays(
        tables.LISTENER_TOTALS, fields=["user_id", "track_id", "played_ms", "skipped"]
    )
    return job.upsert(listeners.listener_totals(plays), tables.LISTENER_TOTALS)


def unique_events(job: StreamJob) -> StreamingQuery:
    """Deduplicate by event id, appending the first message and retaining ids for at least the allowed lateness.

    Spark's built-in deduplication drops all rows behind the watermark, even those that are not duplicates.
    To keep late events, each batch is instead anti-joined with the recent ids stored by the previous batch.
    """
    table = tables.UNIQUE_EVENTS
    state_table = tables.RECENT_EVENT_IDS
    event_time_us = epoch_micros(col("event_time"))

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        recent_ids = job.warehouse.read(
            state_table, col("after_batch") == batch_name(batch_df, batch_id - 1)
        ).drop("after_batch")
        deduplicated = first_per_group(
            batch_df, ["event_id"], ["logged_at", "partition_id", "msg_offset"]
        )
        with materialized(
            deduplicated.join(recent_ids, "event_id", "left_anti")
        ) as new_events:
            job.append_batch(table, new_events, batch_id)
            # Track event-time progress with a quantile, so that a few bad timestamps do not evict ids early.
            if (
                progress_us := new_events.agg(
                    percentile_approx(event_time_us, 0.9)
                ).first()[0]
            ) is not None:
                recent_ids = recent_ids.filter(
                    col("seen_us")
                    >= progress_us - timedelta_to_micros(job.settings.lateness)
                )
                recent_ids = recent_ids.union(
                    new_events.select(
                        "event_id", greatest(event_time_us, lit(progress_us))
                    )
                )
            # Alternate between two load ids, so a retry reads the same state as its first attempt.
            job.append_batch(
                state_table,
                recent_ids.withColumn(
                    "after_batch", lit(batch_name(batch_df, batch_id))
                ),
                batch_id % 2,
            )

    job.warehouse.create(state_table)
    plays = (
        job.plays(table).filter(invalid_play_reason().isNull()).select(*table.columns)
    )
    return job.write_batches(plays.writeStream, table, write_batch)


def set_aside_messages(job: StreamJob) -> StreamingQuery:
    """Quarantine the invalid messages that `unique_events` filters out, with the rejection reason."""
    table = tables.SET_ASIDE_MESSAGES
    plays = decode_plays(job.messages(table), fields=["event_id"]).withColumn(
        "reason", invalid_play_reason()
    )
    return job.append(plays.filter(col("reason").isNotNull()), table)


def skip_copies(
    job: StreamJob, tolerance: timedelta = timedelta(minutes=2), lanes: int = 4
) -> StreamingQuery:
    """Append each pair of play and skip messages that share an event id and were logged within `tolerance`.

    State holds a digest of each payload rather than the payload. The join key includes a log-time bucket,
    so a hot id is spread across tasks and compared only with messages close in time. Plays within a
    bucket are also salted with `lanes` salt values, and each skip is replicated for every salt.
    """
    bucket_width = 10 * tolerance

    def read_join_side(topic: str, prefix: str) -> DataFrame:
        events = decode_events(
            job.messages(tables.SKIP_COPIES, topic), fields=["event_id"]
        )
        return job.watermarked(events, "logged_at").select(
            col("event_id").alias(f"{prefix}_id"),
            col("partition_id").alias(f"{prefix}_partition"),
            col("msg_offset").alias(f"{prefix}_offset"),
            col("logged_at").alias(f"{prefix}_time"),
            unhex(sha2("msg_value", 256)).alias(f"{prefix}_digest"),
        )

    play_time = col("play_time")
    skip_time = col("skip_time")
    earliest = skip_time - lit(tolerance)
    latest = skip_time + lit(tolerance)
    candidate_buckets = sequence(
        time_bucket_index(earliest, bucket_width),
        time_bucket_index(latest, bucket_width),
    )
    plays = read_join_side(PLAY_TOPIC, "play").withColumn(
        "play_slot", time_bucket_index(play_time, bucket_width)
    )
    skips = read_join_side(SKIP_TOPIC, "skip").withColumn(
        "skip_slot", explode(candidate_buckets)
    )
    plays = plays.withColumn("play_lane", pmod(F.hash("play_offset"), lit(lanes)))
    skips = skips.withColumn("skip_lane", explode(lit(list(range(lanes)))))
    join_keys_match = expr(
        "play_id = skip_id and play_slot = skip_slot and play_lane = skip_lane"
    )
    pairs = plays.join(
        skips, join_keys_match & play_time.between(earliest, latest)
    ).withColumns(
        {
            "event_id": col("play_id"),
            "logged_at": play_time,
            "lag_us": epoch_micros(skip_time) - epoch_micros(play_time),
            "same_payload": col("play_digest") == col("skip_digest"),
        }
    )
    return job.append(job.in_true_time(pairs), tables.SKIP_COPIES)


def enriched_listens(
    job: StreamJob, listens: DataFrame, catalog: DataFrame
) -> StreamingQuery:
    """Append a stream of player reports enriched with track metadata as of the query's start."""
    return job.append(
        enrich_listens(listens, catalog, _catalog_buckets(job, catalog)),
        tables.ENRICHED_LISTENS,
    )


def skip_events(job: StreamJob, events: DataFrame, destination: str) -> StreamingQuery:
    """Write a stream's skipped events to a broker's skip topic or, exactly once, to a folder."""
    skips = filter_skipped(events).select(*EVENT_FIELDS)
    if not destination.startswith(BROKER_SCHEME):
        return job.start(
            skips.writeStream.format("parquet").option("path", destination),
            "skip_events",
        )
    event_time_us = epoch_micros(parse_event_time(col("event_ts")))
    messages = encode_events(skips, keep_rate=True).withColumns(
        {"topic": lit(SKIP_TOPIC), "sequence": event_time_us}
    )
    return _publish(
        job, open_topics(events.sparkSession, destination), messages, "skip_events"
    )
