"""Approximate nearest neighbour search over unit vectors, in roughly O(n log n).

All tracks start in one cell. Oversized cells are split recursively by sampling some of their tracks as
centroids and reassigning each track to the nearest centroids within its current cells. Each cell is then
processed in one task, where a matrix product finds the top matches, and the results are merged per track.
There are many cell assignments and matches per track, so they store its dictionary code, not its id or vector.
"""

import itertools

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from playstats.operators.codes import DictionaryEncoder
from playstats.operators.relational import repartition_for_output, top_per_group
from playstats.scratch import IterationState, materialize
from playstats.shipping import ship_library

# Target number of tracks from an oversized cell to compare with its centroids in one matrix product.
_TRACKS_PER_SLICE = 4096
# Noise below the vectors' precision, used to distribute identical tracks evenly across identical centroids.
_TIE_BREAK_NOISE = 1e-7
_MATCH_SCHEMA = "code bigint, neighbour bigint, similarity double"


def find_nearest_neighbours(
    vectors: DataFrame,
    count: int = 10,
    cell_tracks: int = 1500,
    overlap: int = 6,
    branches: int = 512,
) -> DataFrame:
    """Return the `count` tracks with the highest cosine `similarity` to each track's `vector`.

    Each track is assigned to `overlap` cells of about `cell_tracks` tracks, and a neighbour is missed only if it
    shares none of them. Cells over twice that size are split recursively among up to `branches` centroids.
    """
    assignments = assign_overlapping_cells(vectors, cell_tracks, overlap, branches)
    matches = (
        repartition_for_output(
            assignments.select("cell", "code", "vector"),
            ["cell"],
            work=assignments.count() * count,
        )
        .groupBy("cell")
        .applyInPandas(
            lambda cell_pdf: _find_top_matches(cell_pdf, count), _MATCH_SCHEMA
        )
        # Each track has few matches, so one shuffle covers deduplication, ranking and the track id lookup.
        .repartition("code")
        .groupBy("code", "neighbour")
        .agg(F.max("similarity").alias("similarity"))
    )
    id_lookup = materialize(assignments.select("code", "track_id").distinct()).hint(
        "shuffle_hash"
    )
    return (
        top_per_group(
            matches,
            ["code"],
            [desc("similarity"), "neighbour"],
            count,
            "neighbour_rank",
        )
        .join(id_lookup, "code")
        .join(id_lookup.toDF("neighbour", "neighbour_id"), "neighbour")
        .select("track_id", "neighbour_rank", "neighbour_id", "similarity")
    )


def assign_overlapping_cells(
    vectors: DataFrame, cell_tracks: int, overlap: int, branches: int
) -> DataFrame:
    """Return one row per track `code` and assigned `cell`, with at most twice `cell_tracks` tracks per cell."""
    if min(branches, cell_tracks) < 2 * overlap:
        raise ValueError(
            "Cells shrink only if branches and cell_tracks are at least twice the overlap"
        )
    ship_library(vectors.sparkSession)
    tracks = DictionaryEncoder(vectors.select("track_id", "vector"), "track_id").table
    state = IterationState()
    assignments = state.advance(
        tracks.selectExpr("code", "0L as cell", "0d as closeness")
    )

    def join_tracks(df: DataFrame) -> DataFrame:
        return df.join(tracks.hint("shuffle_hash"), "code")

    for level in itertools.count():
        oversized_cells = materialize(
            assignments.groupBy("cell").count().where(col("count") > 2 * cell_tracks)
        )
        if oversized_cells.isEmpty():
            return join_tracks(assignments)
        members = join_tracks(assignments.join(oversized_cells, "cell")).withColumn(
            "slices", ceil(col("count") / _TRACKS_PER_SLICE)
        )
        centroid_candidates = members.withColumn(
            "child", xxhash64("track_id", "cell", lit(level))
        ).drop("track_id", "vector")
        centroids = (
            top_per_group(centroid_candidates, ["cell"], ["child"], branches, "rank")
            .where(col("rank") <= ceil(overlap * col("count") / cell_tracks))
            .transform(join_tracks)
            .withColumn("slice", explode(sequence(lit(0), col("slices") - 1)))
            .select("cell", "slice", "vector", "child")
        )
        reassigned = (
            members.withColumn("slice", pmod(xxhash64("track_id"), "slices"))
            .select("code", "track_id", "vector", "cell", "slice")
            .groupBy("cell", "slice")
            .cogroup(materialize(centroids).groupBy("cell", "slice"))
            .applyInPandas(
                lambda tracks_pdf, centroids_pdf: _assign_to_nearest_centroids(
                    tracks_pdf, centroids_pdf, overlap
                ),
                assignments.schema,
            )
        )
        candidate_cells = reassigned.unionByName(
            assignments.join(oversized_cells, "cell", "left_anti")
        ).repartition("code")
        nearest_cells = top_per_group(
            candidate_cells, ["code"], [desc("closeness"), "cell"], overlap, "rank"
        )
        assignments = state.advance(nearest_cells.drop("rank"))


def _assign_to_nearest_centroids(
    tracks_pdf: pd.DataFrame, centroids_pdf: pd.DataFrame, overlap: int
) -> pd.DataFrame:
    cell_ids = centroids_pdf["child"].to_numpy()
    noise = (
        np.outer(
            pd.util.hash_array(tracks_pdf["track_id"].to_numpy()),
            cell_ids.view(np.uint64),
        )
        / 2.0**64
    )
    similarities = (
        np.stack(tracks_pdf["vector"]).astype(float)
        @ np.stack(centroids_pdf["vector"]).T
        + _TIE_BREAK_NOISE * noise
    )
    k = min(overlap, len(cell_ids))
    top_indices = np.argpartition(-similarities, k - 1)[:, :k]
    repeated_codes = tracks_pdf[["code"]].iloc[np.arange(len(tracks_pdf)).repeat(k)]
    return repeated_codes.assign(
        cell=cell_ids[top_indices.ravel()],
        closeness=np.take_along_axis(similarities, top_indices, axis=1).ravel(),
    )


def _find_top_matches(cell_pdf: pd.DataFrame, count: int) -> pd.DataFrame:
    # Sort so that ties between equally similar tracks are broken independently of shuffle order.
    cell_pdf = cell_pdf.sort_values("code")
    codes = cell_pdf["code"].to_numpy()
    vectors = np.stack(cell_pdf["vector"])
    similarities = vectors @ vectors.T
    np.fill_diagonal(similarities, -np.inf)
    k = min(count, len(codes) - 1)
    top_indices = np.argpartition(-similarities, k)[:, :k]
    return pd.DataFrame(
        {
            "code": codes.repeat(k),
            "neighbour": codes[top_indices.ravel()],
            "similarity": np.take_along_axis(similarities, top_indices, axis=1).ravel(),
        }
    )
