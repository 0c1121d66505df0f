"""A directory of input tables, each stored as a Parquet file or directory named `<table>.parquet`."""

from pyspark.sql import DataFrame, SparkSession

from playstats import schemas
from playstats.locations import Location
from playstats.session import configure_session
from playstats.sources.parquet import read_parquet, stream_parquet
from playstats.sources.topics import FolderTopics

INPUT_TABLES = {
    "play_events": schemas.PLAY_EVENT,
    "topic_messages": schemas.MESSAGE,
    "raw_events": schemas.RAW_EVENT,
    "listens": schemas.LISTEN,
    "catalog_entries": schemas.CATALOG_ENTRY,
    "chart_responses": schemas.CHART_RESPONSE,
    "fallback_tracks": schemas.TRACK,
}


class Dataset:
    """Reads the input tables with their declared schemas. Configures the Spark session on initialization."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = configure_session(spark)
        self._folder = Location(spark, str(path))

    def _location(self, name: str) -> Location:
        return self._folder / f"{name}.parquet"

    def table(self, name: str) -> DataFrame:
        return read_parquet(self._location(name), INPUT_TABLES[name])

    def stream(self, name: str) -> DataFrame:
        return stream_parquet(self._location(name), INPUT_TABLES[name])

    def topics(self) -> FolderTopics:
        """Return a broker-like interface to the stored message log."""
        return FolderTopics(self.spark, self._location("topic_messages").path)
