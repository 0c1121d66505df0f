"""Chart, trend and similarity queries for tracks and artists."""

from pyspark.sql import DataFrame, SparkSession

from playstats.operators import audiences, graphs, payouts, rankings, sessions, sketches
from playstats.plans.workspace import Workspace


def daily_track_chart(spark: SparkSession, data_dir: str, size: int = 50) -> DataFrame:
    """Return each day's top tracks with their day-over-day rank change.

    Tracks are ranked by play count, with ties broken by ID. `previous_rank` is null for tracks that were not on
    the previous day's chart.
    """
    return rankings.daily_track_chart(Workspace(spark, data_dir).plays(), size)


def country_top_artists(
    spark: SparkSession, data_dir: str, size: int = 10
) -> DataFrame:
    """Return each country's top artists by listener count, with their lift over the global baseline.

    A `lift` of 2 means that the artist's share of plays in that country is twice their global share.
    """
    return rankings.country_top_artists(Workspace(spark, data_dir).events(), size)


def artist_payout_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare artists' revenue shares under pro-rata (per billable play) and user-centric payout models.

    A billable play lasts more than 30 seconds. Duplicate events are counted once.
    """
    return payouts.payout_shares(Workspace(spark, data_dir).events())


def trending_tracks(
    spark: SparkSession, data_dir: str, min_plays: int = 5, factor: int = 3
) -> DataFrame:
    """Detect hours in which a track's play count spikes above its trailing 24-hour average.

    `surge` is the hourly play count divided by the mean of the preceding 24 hours, or null if that mean is zero.
    """
    return rankings.trending_tracks(
        Workspace(spark, data_dir).plays(), min_plays, factor
    )


def approx_heavy_tracks(
    spark: SparkSession, data_dir: str, share: float = 0.01
) -> DataFrame:
    """Find each day's heavy-hitter tracks using sketches whose size is independent of the catalog size.

    Includes every track with at least `share` of a day's plays, and no track with less than `0.8 * share`.
    """
    return sketches.heavy_tracks(
        Workspace(spark, data_dir).plays(), share, error=share / 10
    )


def track_dropoff_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each track's drop-off curve: the share of plays that reach each 10% of its duration.

    Returns ten rows per track. Each play is measured against its own `duration_ms`.
    """
    return rankings.dropoff_curves(Workspace(spark, data_dir).events())


def track_transitions(spark: SparkSession, data_dir: str, count: int = 5) -> DataFrame:
    """Return the most frequent next tracks for each track, for autoplay.

    A transition is two consecutive plays of different tracks within a session. `probability` is its share of the
    source track's outgoing transitions.
    """
    return sessions.top_next_tracks(
        sessions.transitions(Workspace(spark, data_dir).plays()), count
    )


def track_flow_rank(
    spark: SparkSession, data_dir: str, iterations: int = 20
) -> DataFrame:
    """Rank tracks by centrality in the transition graph rather than by play count.

    `score` is the track's PageRank over the transitions defined in `track_transitions`. The scores sum to 1.
    """
    transitions_df = sessions.transitions(Workspace(spark, data_dir).plays())
    return graphs.page_rank(transitions_df, iterations).withColumnRenamed(
        "node", "track_id"
    )


def artist_audience_overlap(
    spark: SparkSession, data_dir: str, count: int = 5
) -> DataFrame:
    """For each artist, find the artists with the highest audience overlap.

    The result is exact. Overlap is the Jaccard index of the audiences, which must share at least two listeners.
    """
    overlap_df = audiences.find_similar_audiences(
        Workspace(spark, data_dir).events(), "artist_id", count
    )
    return overlap_df.toDF(
        "artist_id", "overlap_rank", "other_artist_id", "shared_listeners", "jaccard"
    )


def approx_similar_tracks(
    spark: SparkSession, data_dir: str, min_jaccard: float = 0.4
) -> DataFrame:
    """Find tracks with similar audiences, allowing some false negatives to avoid an all-pairs comparison.

    Both tracks in a pair have at least five listeners. The metrics for each returned pair are exact.
    """
    return audiences.find_similar_tracks(
        Workspace(spark, data_dir).events(), min_jaccard
    )


def frequent_artist_sets(
    spark: SparkSession, data_dir: str, min_baskets: int = 20, max_size: int = 4
) -> DataFrame:
    """Mine frequent itemsets of artists played on the same day, to seed mixes.

    A basket is one listener's artists on one day. `support` is the fraction of baskets that contain the itemset.
    """
    return audiences.find_frequent_artist_sets(
        Workspace(spark, data_dir).plays(), min_baskets, max_size
    )
