"""Recommendations of tracks that a listener has not played yet."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, lit, log1p, pmod

from playstats.operators.codes import DictionaryEncoder, encode_tracks
from playstats.operators.graphs import to_undirected
from playstats.operators.ordered import with_row_number
from playstats.operators.relational import explode_range, top_per_group
from playstats.operators.sessions import transitions
from playstats.scratch import materialize

# Added to each track's transition count to down-weight edges observed only once or twice.
_SHRINKAGE = 5


def find_related_tracks(plays: DataFrame, count: int) -> DataFrame:
    """Build the item-item model: each track's `count` strongest edges to tracks played directly before or after it."""
    edges = materialize(to_undirected(transitions(plays)))
    totals = edges.groupBy("source").agg(F.sum("weight").alias("total")).hint("merge")
    top_edges = top_per_group(
        edges, ["source"], [desc("weight"), "target"], count, "rank"
    ).join(totals, "source")
    return top_edges.select(
        "source",
        "target",
        (col("weight") / (col("total") + _SHRINKAGE)).alias("strength"),
    )


def recommend(
    plays: DataFrame, count: int = 10, links: int = 20, popularity_weight: float = 0.5
) -> DataFrame:
    """Return the top `count` unplayed tracks for each listener, or fewer if no more exist.

    Each played track adds to the scores of its related tracks, weighted by its log play count. Popular
    tracks are also scored: as many as the listener has played plus `count`, so that enough unplayed
    candidates always remain. The cost is linear in the size of the listening history.

    Join hints force shuffle joins. Spark estimates each side from its compressed file size, before any
    fan-out, and would otherwise collect every listener-track pair on the driver for a broadcast.
    """
    encoder, plays = encode_tracks(plays.dropna(subset=["user_id"]))
    interactions = materialize(
        plays.groupBy("user_id", "track_id").agg(log1p(F.count("*")).alias("liking"))
    )
    listeners = materialize(
        interactions.groupBy("user_id").agg(
            F.count("*").alias("tracks"), F.sum("liking").alias("total")
        )
    )

    related_candidates = (
        interactions.join(listeners.hint("shuffle_hash"), "user_id")
        .join(
            materialize(find_related_tracks(plays, links)).hint("merge"),
            col("track_id") == col("source"),
        )
        .select(
            "user_id",
            col("target").alias("track_id"),
            expr("liking / total * strength").alias("vote"),
        )
    )
    popular_candidates = (
        explode_range(listeners, "user_id", "place", lit(1), col("tracks") + count)
        .join(
            materialize(_rank_by_popularity(interactions, encoder)).hint("merge"),
            "place",
        )
        .select("user_id", "track_id", (popularity_weight * col("share")).alias("vote"))
    )
    exclusions = interactions.select("user_id", "track_id", lit(True).alias("veto"))
    scores = (
        related_candidates.unionByName(popular_candidates)
        .unionByName(exclusions, allowMissingColumns=True)
        .groupBy("user_id", "track_id")
        .agg(F.sum("vote").alias("score"), F.count("veto").alias("vetoes"))
        .filter(col("vetoes") == 0)
    )
    top_tracks = top_per_group(
        scores, ["user_id"], [desc("score"), "track_id"], count, "rec_rank"
    )
    return encoder.decode(
        top_tracks.select("user_id", "rec_rank", "track_id", "score"), "track_id"
    )


def _rank_by_popularity(
    interactions: DataFrame, encoder: DictionaryEncoder
) -> DataFrame:
    """Return each track's `share` of all listener-track pairs and its 1-based rank by that share as `place`."""
    listener_counts = interactions.groupBy("track_id").agg(
        F.count("*").alias("listeners")
    )
    tracks = materialize(
        encoder.decode(listener_counts.withColumn("code", col("track_id")), "track_id")
    )
    # Most tracks tie at low listener counts, so salt each count with a hash to reduce skew.
    bucket = -col("listeners") * 256 + pmod(F.hash("track_id"), lit(256))
    share = col("listeners") / interactions.agg(F.count("*")).scalar()
    ranked = with_row_number(tracks, "code", bucket, "place")
    return ranked.select("place", col("code").alias("track_id"), share.alias("share"))
