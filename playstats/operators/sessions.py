"""Sessionization and sequence analysis of each listener's plays.

To avoid sorting a listener's full history, plays are partitioned into time blocks. Only one or two
rows per block are sorted across the history, regardless of how many plays the listener has.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    count_if,
    desc,
    expr,
    greatest,
    lag,
    least,
    lit,
    row_number,
    struct,
    when,
    zeroifnull,
)

from playstats.functions.numbers import floor_div
from playstats.functions.times import (
    epoch_micros,
    from_epoch_micros,
    timedelta_to_micros,
)
from playstats.operators.ordered import (
    BlockWindows,
    preceding_rows,
    with_quantile_blocks,
    with_previous,
)
from playstats.operators.relational import top_per_group
from playstats.operators.rollups import with_skip_rate
from playstats.scratch import materialize

SESSION_GAP = timedelta(minutes=30)


def _with_event_micros(plays: DataFrame) -> DataFrame:
    """Drop plays with a null `user_id` or `event_time`, and add the event time in epoch microseconds as `time`."""
    return plays.dropna(subset=["user_id", "event_time"]).withColumn(
        "time", epoch_micros(col("event_time"))
    )


def sessions(plays: DataFrame, gap: timedelta = SESSION_GAP) -> DataFrame:
    """Group each listener's plays into sessions in which consecutive plays start at most `gap` apart.

    A session ends `gap` after its last play starts. A time block of length `gap` cannot contain a session
    boundary, so each block is pre-aggregated to one row before the shuffle.
    """
    user_window = Window.partitionBy("user_id").orderBy("first")
    time_since_previous = col("first") - lag("last").over(user_window)
    return (
        _with_event_micros(plays)
        .groupBy("user_id", floor_div(col("time"), timedelta_to_micros(gap)))
        .agg(
            F.min("time").alias("first"),
            F.max("time").alias("last"),
            F.count("*").alias("plays"),
            count_if("skipped").alias("skips"),
        )
        .withColumn("after_break", time_since_previous > timedelta_to_micros(gap))
        .withColumn("session", count_if("after_break").over(user_window))
        .groupBy("user_id", "session")
        .agg(
            from_epoch_micros(F.min("first")).alias("session_start"),
            from_epoch_micros(F.max("last") + timedelta_to_micros(gap)).alias(
                "session_end"
            ),
            F.sum("plays").alias("play_count"),
            F.sum("skips").alias("skip_count"),
        )
        .drop("session")
    )


def skips_by_position(plays: DataFrame, gap: timedelta = SESSION_GAP) -> DataFrame:
    """Compute the skip rate by position in the session and by number of consecutive preceding skips.

    Rows are deduplicated by listener and time; a play counts as skipped if any duplicate is. Each play gets a
    row number in the listener's history. Position is measured from the last play of the previous session, and
    consecutive skips from the later of that play and the last non-skipped play.
    """
    block_windows = BlockWindows(["user_id"], ["time"])
    preceding_in_block = preceding_rows(block_windows.inside)
    preceding_blocks = preceding_rows(block_windows.across)
    index, offset = col("index"), col("offset")

    def is_new_session(time_col: str, window: WindowSpec) -> Column:
        return col(time_col) - lag("time").over(window) > timedelta_to_micros(gap)

    deduplicated = (
        with_quantile_blocks(_with_event_micros(plays), "time")
        .groupBy("user_id", "block", "time")
        .agg((count_if("skipped") > 0).alias("skipped"))
    )
    numbered = (
        block_windows.cut(deduplicated, col("block"))
        # Compute row numbers within each block.
        .withColumns(
            {
                "index": row_number().over(block_windows.inside),
                "opened": F.min("time").over(block_windows.inside),
            }
        )
        .withColumn(
            "last_break", when(is_new_session("time", block_windows.inside), index - 1)
        )
        .withColumn("last_break", F.max("last_break").over(block_windows.inside))
        .withColumn("heard", when(~col("skipped"), index))
        .withColumn("last_heard", F.max("heard").over(preceding_in_block))
        # Offset by the play count of all preceding blocks to get row numbers in the listener's full history.
        .withColumn("offset", zeroifnull(F.sum(index).over(preceding_blocks)))
        .withColumn(
            "opening_break",
            when(is_new_session("opened", block_windows.across), offset),
        )
    )
    last_session_boundary = coalesce(offset + col("last_break"), "opening_break")
    cross_block_cols = {
        "offset": offset,
        "earlier_break": coalesce(
            "opening_break", F.max(last_session_boundary).over(preceding_blocks), lit(0)
        ),
        "earlier_heard": F.max(offset + coalesce("heard", "last_heard")).over(
            preceding_blocks
        ),
    }
    session_offset = coalesce(offset + col("last_break"), "earlier_break")
    skip_streak_offset = greatest(
        offset + col("last_heard"), "earlier_heard", session_offset
    )
    position = offset + index - session_offset
    prior_skips = offset + index - skip_streak_offset - 1
    return with_skip_rate(
        block_windows.spread(numbered, cross_block_cols)
        .groupBy(position.alias("session_position"), prior_skips.alias("prior_skips"))
        .agg(F.count("*").alias("play_count"), count_if("skipped").alias("skip_count"))
    )


def transitions(plays: DataFrame, gap: timedelta = SESSION_GAP) -> DataFrame:
    """Return edges between different tracks played consecutively in a session, with their count as `weight`.

    Duplicate rows count once, and ties on event time are broken by track id.
    """
    plays_with_blocks = with_quantile_blocks(
        _with_event_micros(plays.filter(col("track_id").isNotNull())), "time"
    )
    deduplicated = plays_with_blocks.select(
        "user_id", "block", "time", "track_id"
    ).distinct()
    return (
        with_previous(deduplicated, ["user_id"], ["time", "track_id"], col("block"))
        .filter(col("time") - col("previous.time") <= timedelta_to_micros(gap))
        .select(
            col("previous.track_id").alias("source"), col("track_id").alias("target")
        )
        .filter("source != target")
        .groupBy("source", "target")
        .agg(F.count("*").alias("weight"))
    )


def top_next_tracks(edges: DataFrame, count: int = 5) -> DataFrame:
    """Return the most frequent next tracks for each track, with their transition probabilities."""
    edges = materialize(edges)
    totals = edges.groupBy("source").agg(F.sum("weight").alias("total"))
    top_edges = top_per_group(
        edges, ["source"], [desc("weight"), "target"], count, "next_rank"
    )
    return top_edges.join(totals, "source").select(
        col("source").alias("from_track_id"),
        "next_rank",
        col("target").alias("to_track_id"),
        col("weight").alias("transitions"),
        (col("weight") / col("total")).alias("probability"),
    )


def cross_country_overlaps(plays: DataFrame) -> DataFrame:
    """Find listeners who start a play while another of their plays is in progress in a different country.

    Avoids a self-join by tracking two running maxima: `reach`, the end time and country of the latest-ending
    play so far, and `shared`, the latest end of an overlap between two countries. Both are computed within
    blocks and then merged across blocks using the same rule.
    """
    block_windows = BlockWindows(["user_id"], ["time", "country", "end"])
    intervals = (
        with_quantile_blocks(
            _with_event_micros(
                plays.filter(col("country").isNotNull() & (col("played_ms") > 0))
            ),
            "time",
        )
        .select(
            "user_id",
            "block",
            "time",
            "country",
            expr("time + played_ms * 1000L").alias("end"),
        )
        .distinct()
        .withColumn("reach", struct("end", "country"))
    )
    cumulative_window = block_windows.inside.orderBy("time")
    preceding_blocks = preceding_rows(block_windows.across)
    running_maxima = (
        block_windows.cut(intervals, col("block"))
        .withColumn(
            "shared",
            _cross_country_overlap_end(
                col("reach"), F.max("reach").over(preceding_rows(block_windows.inside))
            ),
        )
        .withColumns(
            {name: F.max(name).over(cumulative_window) for name in ("reach", "shared")}
        )
        .withColumn("earlier_reach", F.max("reach").over(preceding_blocks))
    )
    overlap_end = greatest(
        "shared", _cross_country_overlap_end(col("reach"), col("earlier_reach"))
    )
    cross_block_cols = {
        "earlier_reach": col("earlier_reach"),
        "earlier_shared": F.max(overlap_end).over(preceding_blocks),
    }
    is_overlapping = greatest(overlap_end, "earlier_shared") > col("time")
    return (
        block_windows.spread(running_maxima, cross_block_cols)
        .groupBy("user_id")
        .agg(
            F.count("*").alias("play_count"),
            count_if(is_overlapping).alias("overlapping_plays"),
            count_distinct("country").alias("countries"),
            from_epoch_micros(F.min(when(is_overlapping, col("time")))).alias(
                "first_overlap_at"
            ),
        )
        .filter(col("overlapping_plays") > 0)
    )


def _cross_country_overlap_end(left: Column, right: Column) -> Column:
    """Return the earlier end time of two plays if their countries differ, otherwise null."""
    return when(left["country"] != right["country"], least(left["end"], right["end"]))
