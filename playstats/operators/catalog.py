"""Select, clean and compare track catalogs."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    desc,
    explode,
    greatest,
    lag,
    lead,
    lit,
    lower,
    max_by,
    monotonically_increasing_id,
    nullif,
    struct,
    trim,
    unhex,
    when,
    zeroifnull,
)

from playstats.functions.text import hash_columns, first_non_empty
from playstats.operators.graphs import connected_components
from playstats.operators.relational import fill_blank_ids, first_per_group
from playstats.schemas import CATALOG_ENTRY, TRACK, TRACK_DETAILS
from playstats.scratch import materialize

# Source field names for each attribute, in order of preference.
FIELD_ALIASES = {
    "listed_id": ("track_id", "id"),
    "track_name": ("track_name", "name"),
    "artist_id": ("artist_id", "primary_artist_id"),
    "artist_name": ("artist_name", "primary_artist_name", "artist"),
}

# Default values for missing track details.
DETAIL_DEFAULTS = {
    "track_name": "Unknown Track",
    "artist_name": "Unknown Artist",
    "duration_ms": 210_000,
}


class Snapshot(NamedTuple):
    """One catalog export. A lower `root_rank` takes priority, and names sort from oldest to newest."""

    root_rank: int
    name: str


def get_latest_snapshots(entries: DataFrame, count: int = 1) -> list[Snapshot | None]:
    """Return the highest-priority root's latest `count` snapshots by name, newest first, padded with None."""
    snapshot_keys = entries.select("root_rank", "snapshot_name").distinct()
    snapshots = [
        Snapshot(*row)
        for row in snapshot_keys.orderBy("root_rank", desc("snapshot_name")).take(count)
    ]
    snapshots = [
        snapshot
        for snapshot in snapshots
        if snapshot.root_rank == snapshots[0].root_rank
    ]
    return snapshots + [None] * (count - len(snapshots))


def get_latest_snapshot_per_root(entries: DataFrame, count: int) -> list[Snapshot]:
    """Return the latest snapshot for each of the `count` highest-priority roots."""
    latest = entries.groupBy("root_rank").agg(F.max("snapshot_name"))
    return [Snapshot(*row) for row in latest.orderBy("root_rank").take(count)]


def get_snapshot_entries(entries: DataFrame, snapshot: Snapshot | None) -> DataFrame:
    """Return the entries of `snapshot`, or an empty DataFrame if it is None."""
    if snapshot is None:
        return entries.limit(0)
    return entries.filter(
        (col("root_rank") == snapshot.root_rank)
        & (col("snapshot_name") == snapshot.name)
    )


def conform_entries(entries: DataFrame) -> DataFrame:
    """Standardize field names and fill in defaults. `listed_id` is null for entries without an id."""
    return entries.select(
        "entry_id",
        "root_rank",
        "snapshot_name",
        *(
            first_non_empty(*aliases).alias(name)
            for name, aliases in FIELD_ALIASES.items()
        ),
        nullif("duration_ms", lit(0)).alias("duration_ms"),
        "popularity",
    ).fillna(DETAIL_DEFAULTS)


def with_track_ids(conformed: DataFrame) -> DataFrame:
    """Add `track_id` from `listed_id`, falling back to a hash of the track details that is stable across snapshots."""
    return fill_blank_ids(
        conformed,
        given="listed_id",
        filled="track_id",
        digest=hash_columns(*TRACK_DETAILS),
    )


def get_snapshot_tracks(entries: DataFrame) -> DataFrame:
    """Return one conformed row per snapshot and listed id, keeping the first entry among duplicates."""
    tracks = (
        conform_entries(entries)
        .withColumnRenamed("listed_id", "track_id")
        .filter(col("track_id").isNotNull())
    )
    return first_per_group(
        tracks, ["root_rank", "snapshot_name", "track_id"], ["entry_id"]
    )


def unique_tracks(tracks: DataFrame) -> DataFrame:
    """Deduplicate a single catalog by `track_id`, keeping the first entry."""
    return first_per_group(tracks, ["track_id"], ["entry_id"])


def get_current_catalog(entries: DataFrame) -> DataFrame:
    """Return the tracks in the highest-priority root's latest snapshot, deduplicated by `track_id`."""
    return get_snapshot_tracks(
        get_snapshot_entries(entries, *get_latest_snapshots(entries))
    ).select(*TRACK)


def effective_popularity() -> Column:
    """Return popularity clamped to at least 1 so every track can be sampled, as a decimal so sums do not overflow."""
    return greatest("popularity", lit(1)).cast("decimal(19, 0)")


def with_weights(tracks: DataFrame) -> DataFrame:
    """Add `weight`, each track's share of the total popularity."""
    total = tracks.agg(F.sum(effective_popularity()).cast("double")).scalar()
    return tracks.withColumn("weight", effective_popularity().cast("double") / total)


def first_non_empty_catalog(*catalogs: DataFrame) -> DataFrame:
    """Return the first non-empty catalog, falling back to the last. Catalogs after the match are never evaluated."""
    return next(
        (catalog for catalog in catalogs[:-1] if not catalog.isEmpty()), catalogs[-1]
    )


def as_snapshot(tracks: DataFrame, name: str) -> DataFrame:
    """Convert a track list, such as a chart, to the catalog entry schema so it can be used as a snapshot."""
    column_exprs = {column: col(column) for column in TRACK} | {
        "entry_id": monotonically_increasing_id(),
        "root_rank": lit(0),
        "snapshot_name": lit(name),
    }
    return tracks.select(
        *(
            column_exprs.get(column, lit(None)).try_cast(dtype).alias(column)
            for column, dtype in CATALOG_ENTRY.items()
        )
    )


def diff_snapshots(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the tracks that were `added` or `removed`, or whose details `changed`, between two catalogs."""
    sides = {"old": old, "new": new}
    before, after = (
        df.select("track_id", struct(*TRACK_DETAILS).alias(side))
        for side, df in sides.items()
    )
    change_kind = (
        when(col("old").isNull(), "added")
        .when(col("new").isNull(), "removed")
        .otherwise("changed")
    )
    detail_cols = (
        col(side)[name].alias(f"{side}_{name}")
        for name in TRACK_DETAILS
        for side in sides
    )
    changes = before.join(after, "track_id", "full").filter(
        ~col("old").eqNullSafe(col("new"))
    )
    return changes.select("track_id", change_kind.alias("change_kind"), *detail_cols)


def build_track_history(entries: DataFrame) -> DataFrame:
    """Build the SCD Type 2 track history for the highest-priority root.

    Each row covers consecutive snapshots in which a track is unchanged. `valid_from` is the first
    of those snapshots and `valid_to` is the snapshot after the last, or null if there is none.
    Each window partition contains at most one row per snapshot.
    """
    snapshots = entries.select("root_rank", "snapshot_name").distinct()
    next_snapshot = lead("snapshot_name").over(
        Window.partitionBy("root_rank").orderBy("snapshot_name")
    )
    snapshot_sequence = materialize(
        snapshots.withColumn("next_snapshot", next_snapshot)
    )
    primary_entries = entries.filter(
        col("root_rank") == snapshot_sequence.agg(F.min("root_rank")).scalar()
    )

    track_window = Window.partitionBy("track_id").orderBy("snapshot_name")
    details = struct(*TRACK_DETAILS)
    is_consecutive = (
        lag("next_snapshot").over(track_window).eqNullSafe(col("snapshot_name"))
    )
    is_unchanged = lag(details).over(track_window).eqNullSafe(details)
    return (
        get_snapshot_tracks(primary_entries)
        .join(snapshot_sequence, ["root_rank", "snapshot_name"])
        .withColumn("opens", ~(is_consecutive & is_unchanged))
        .withColumn(
            "valid_from",
            F.max(when(col("opens"), col("snapshot_name"))).over(track_window),
        )
        .groupBy("track_id", "valid_from", *TRACK_DETAILS)
        .agg(max_by("next_snapshot", "snapshot_name").alias("valid_to"))
    )


def compare_popularity_to_plays(catalog: DataFrame, events: DataFrame) -> DataFrame:
    """Return each track's share of plays, its share of catalog popularity, and their ratio `lift`."""
    track_plays = events.filter(col("track_id").isNotNull())
    play_counts = track_plays.groupBy("track_id").agg(F.count("*").alias("play_count"))
    play_share = coalesce(
        col("play_count") / track_plays.agg(F.count("*")).scalar(), lit(0.0)
    )
    return (
        with_weights(catalog)
        .join(play_counts, "track_id", "full")
        .select(
            "track_id",
            col("weight").isNotNull().alias("in_catalog"),
            "weight",
            zeroifnull("play_count").alias("play_count"),
            play_share.alias("play_share"),
        )
        .withColumn("lift", col("play_share") / col("weight"))
    )


def resolve_track_identities(entries: DataFrame) -> DataFrame:
    """Cluster ids that refer to the same track, using each cluster's smallest id as its canonical id.

    Ids are linked if they appear in the same entry, or if their entries match on title and artist after
    trimming and lowercasing. Ids matched by name are linked to the smallest of them rather than pairwise.
    """
    title, artist = (
        lower(trim(first_non_empty(*FIELD_ALIASES[name])))
        for name in ("track_name", "artist_name")
    )
    id_pairs = materialize(
        entries.select(
            first_non_empty("track_id", "id").alias("source"),
            first_non_empty("id", "track_id").alias("target"),
            when(
                title.isNotNull() & artist.isNotNull(),
                unhex(hash_columns(title, artist)),
            ).alias("name_key"),
        )
        .filter(col("source").isNotNull())
        .distinct()
    )
    named_ids = id_pairs.filter(col("name_key").isNotNull()).drop("target")
    id_bounds = named_ids.groupBy("name_key").agg(
        F.min("source").alias("target"), F.max("source").alias("greatest")
    )
    name_edges = named_ids.join(
        materialize(id_bounds.filter("target < greatest")), "name_key"
    )
    edges = id_pairs.select("source", "target").unionByName(
        name_edges.select("source", "target")
    )

    members = connected_components(edges).withColumnRenamed("node", "track_id")
    clusters = members.groupBy("component").agg(
        F.min("track_id").alias("canonical_id"), F.count("*").alias("cluster_size")
    )
    ids = id_pairs.select(
        explode(array("source", "target")).alias("track_id")
    ).distinct()
    return ids.join(
        members.join(materialize(clusters), "component"), "track_id", "left"
    ).select(
        "track_id",
        coalesce("canonical_id", "track_id").alias("canonical_id"),
        coalesce("cluster_size", lit(1)).alias("cluster_size"),
    )
