"""Models trained on the play history. `cut` is the cutoff between the training and prediction periods."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from playstats.functions.times import timestamp_literal
from playstats.models import (
    churn,
    communities,
    embeddings,
    forecast,
    neighbours,
    recommendations,
    segments,
    skips,
)
from playstats.plans.workspace import Workspace
from playstats.sources import tables


def skip_prediction(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    cut: datetime = datetime(2025, 3, 14),
) -> DataFrame:
    """Train and save a skip probability model, then score plays from the cutoff onwards.

    Features are limited to listener, track, artist and device, which are known when a play starts.
    """
    workspace = Workspace(spark, data_dir)
    model_dir = model_dir or workspace.folder("skip_model")
    before_cutoff = col("event_time") < timestamp_literal(cut)
    skips.train(workspace.plays().filter(before_cutoff), model_dir)
    scored = skips.score(workspace.plays().filter(~before_cutoff), model_dir)
    return scored.select(
        "event_id", "user_id", "track_id", "event_time", "skipped", "skip_probability"
    )


def track_recommendations(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    cut: datetime = datetime(2025, 3, 14),
    links: int = 20,
) -> DataFrame:
    """Train a recommender on the play history and store ten unplayed tracks for each listener.

    Candidates are tracks that co-occur with the listener's tracks in other listeners' plays, with popular tracks
    as a fallback. The model keeps the top `links` neighbours per track.
    """
    workspace = Workspace(spark, data_dir, work_dir)
    history = workspace.plays().filter(col("event_time") < timestamp_literal(cut))
    workspace.warehouse.replace(
        tables.TRACK_RECOMMENDATIONS, recommendations.recommend(history, links=links)
    )
    return workspace.stored(tables.TRACK_RECOMMENDATIONS)


def listener_segments(spark: SparkSession, data_dir: str, count: int = 5) -> DataFrame:
    """Cluster listeners into segments by play volume, skip rate, mobile usage and variety.

    Returns each listener's four features and `segment`, a zero-based cluster label with no meaningful order.
    """
    return segments.segment_listeners(Workspace(spark, data_dir).events(), count)


def listener_churn(
    spark: SparkSession,
    data_dir: str,
    cut: datetime = datetime(2025, 3, 13),
    horizon_days: int = 4,
) -> DataFrame:
    """Predict which listeners will have no plays within the churn horizon (four days by default).

    Returns every listener with a play before `cut`. `churned` is the ground-truth label for evaluation.
    """
    return churn.predict_churn(Workspace(spark, data_dir).plays(), cut, horizon_days)


def play_volume_forecast(
    spark: SparkSession,
    data_dir: str,
    start: datetime = datetime(2025, 3, 3),
    cut: datetime = datetime(2025, 3, 15),
    hours: int = 48,
) -> DataFrame:
    """Forecast hourly plays per device from a history that contains one-off release spikes.

    Returns one row per known device and hour from `cut` onwards, with actual and forecast play counts.
    """
    return forecast.forecast_plays(
        Workspace(spark, data_dir).plays(), start, cut, hours
    )


def artist_communities(
    spark: SparkSession, data_dir: str, links: int = 10
) -> DataFrame:
    """Detect artist communities from listener overlap, for use as catalog genres.

    Returns one row per artist. Each community is labelled with the id of its artist with the most listeners.
    Each artist is linked to its `links` nearest neighbours by audience similarity.
    """
    return communities.detect_artist_communities(
        Workspace(spark, data_dir).events(), links
    )


def track_embeddings(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    count: int = 10,
    blocks: int = 4,
) -> DataFrame:
    """Train track embeddings on play sequences, store them and return each track's nearest neighbours.

    Neighbours are ranked by cosine similarity. A track never played next to another has no embedding.
    `blocks` is the number of parallel training tasks.
    """
    workspace = Workspace(spark, data_dir, work_dir)
    workspace.warehouse.replace(
        tables.TRACK_VECTORS, embeddings.track_vectors(workspace.plays(), blocks=blocks)
    )
    return neighbours.find_nearest_neighbours(
        workspace.stored(tables.TRACK_VECTORS), count
    )
