"""Artist community detection from shared listeners, as a proxy for the genres the catalog lacks."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_distinct, struct

from playstats.operators.audiences import find_similar_audiences
from playstats.operators.graphs import label_communities, to_undirected
from playstats.scratch import materialize


def detect_artist_communities(events: DataFrame, num_neighbours: int = 10) -> DataFrame:
    """Assign each artist a `community_id`, the id of the artist with the most listeners in that community.

    Communities are detected on a graph connecting each artist to those with the most similar audiences.
    An artist who shares fewer than two listeners with every other artist forms a singleton community.
    """
    similar_artists = find_similar_audiences(events, "artist_id", num_neighbours)
    edges = to_undirected(
        similar_artists.select("item", "other_item", "jaccard").toDF(
            "source", "target", "weight"
        )
    )
    artists = materialize(
        events.filter(col("artist_id").isNotNull())
        .groupBy("artist_id")
        .agg(count_distinct("user_id").alias("listeners"))
        .join(
            label_communities(edges).withColumnRenamed("node", "artist_id"),
            "artist_id",
            "left",
        )
        .withColumn("label", coalesce("label", "artist_id"))
    )
    communities = artists.groupBy("label").agg(
        F.min(struct(-col("listeners"), "artist_id"))["artist_id"].alias(
            "community_id"
        ),
        count("*").alias("community_size"),
    )
    return artists.join(materialize(communities), "label").select(
        "artist_id", "community_id", "community_size", "listeners"
    )
