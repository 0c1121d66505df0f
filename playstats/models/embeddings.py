"""Track embeddings trained on play sequences."""

from pyspark.ml.feature import Normalizer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, log1p, pmod

from playstats.operators.codes import encode_tracks
from playstats.operators.graphs import to_undirected
from playstats.operators.ordered import with_row_number
from playstats.operators.sessions import transitions
from playstats.scratch import materialize


def track_vectors(
    plays: DataFrame,
    dimensions: int = 24,
    iterations: int = 6,
    seed: int = 0,
    blocks: int = 4,
) -> DataFrame:
    """Return a unit-length `vector` for each track played directly before or after another within a session.

    Implicit-feedback ALS factorises the co-occurrence matrix of consecutively played tracks. Unlike Spark's
    Word2Vec, it never collects all vectors on one node. Each track is also used as its own context, so that
    direct neighbours get similar embeddings, as well as tracks that only share neighbours.

    `blocks` sets the ALS parallelism; use about one block per million co-occurring track pairs.
    ALS seeds each block separately, so the vectors depend on `blocks` and `seed`, but not on the cluster.
    """
    encoder, plays = encode_tracks(plays)
    edges = materialize(to_undirected(transitions(plays)))
    nodes = edges.groupBy(col("source").alias("code")).agg(
        F.max("weight").alias("weight")
    )
    tracks = materialize(
        encoder.decode(nodes.withColumn("track_id", col("code")), "track_id")
    )
    numbered = with_row_number(
        tracks, "track_id", pmod(F.hash("track_id"), lit(4096)), "id"
    )
    track_index = materialize(
        numbered.select("track_id", "code", col("id").cast("int"), "weight")
    )
    if edges.isEmpty():
        return track_index.select(
            "track_id", lit(None).cast("array<float>").alias("vector")
        )

    for join_key, als_column in (("source", "user"), ("target", "item")):
        edges = edges.join(
            track_index.select("code", "id")
            .toDF(join_key, als_column)
            .hint("shuffle_hash"),
            join_key,
        )
    interactions = edges.select("user", "item", "weight").union(
        track_index.select("id", "id", "weight")
    )
    als = ALS(
        rank=dimensions,
        maxIter=iterations,
        implicitPrefs=True,
        alpha=20.0,
        regParam=0.1,
        seed=seed,
    )
    model = als.setNumBlocks(blocks).fit(
        interactions.withColumn("rating", log1p("weight"))
    )

    factors = model.itemFactors.join(track_index, "id").withColumn(
        "features", array_to_vector("features")
    )
    normalised = Normalizer(inputCol="features", outputCol="unit").transform(factors)
    return normalised.select(
        "track_id", vector_to_array("unit", "float32").alias("vector")
    )
