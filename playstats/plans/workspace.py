"""Inputs and outputs for a single plan run."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from playstats.operators.catalog import get_current_catalog
from playstats.operators.events import with_event_time
from playstats.schemas import PLAY_TOPIC
from playstats.scratch import create_temp_dir
from playstats.sources.base_warehouse import Warehouse
from playstats.sources.dataset import Dataset
from playstats.sources.folder_warehouse import FolderWarehouse
from playstats.sources.tables import Table
from playstats.sources.topics import Topics
from playstats.sources.warehouse import open_warehouse
from playstats.streaming.job import BACKLOG, StreamJob, StreamSettings


class Workspace(Dataset):
    """A dataset with a working directory for plan output.

    Tables are written to the warehouse at `destination`, which defaults to one inside the working directory.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        work_dir: str | None = None,
        destination: str | None = None,
    ):
        super().__init__(spark, data_dir)
        self._work_dir = work_dir
        self._destination = destination

    def folder(self, name: str) -> str:
        """Return a path under the run's working directory."""
        self._work_dir = self._work_dir or create_temp_dir(self.spark, "run")
        return f"{self._work_dir}/{name}"

    @cached_property
    def own_warehouse(self) -> FolderWarehouse:
        return FolderWarehouse(self.spark, self.folder("warehouse"))

    @cached_property
    def warehouse(self) -> Warehouse:
        return (
            open_warehouse(self.spark, self._destination)
            if self._destination
            else self.own_warehouse
        )

    def stored(self, table: Table) -> DataFrame:
        """Read a warehouse table without `loaded_at`, which varies between runs."""
        return self.warehouse.read(table).drop("loaded_at")

    def stream_job(
        self, topics: Topics | None = None, settings: StreamSettings = BACKLOG
    ) -> StreamJob:
        """Create a streaming job that writes to the warehouse. Reads the dataset's full message log by default."""
        return StreamJob(
            topics or self.topics(),
            self.warehouse,
            self.folder("checkpoints"),
            settings,
        )

    def events(self) -> DataFrame:
        """Read the play events as stored."""
        return self.table("play_events")

    def plays(self) -> DataFrame:
        """Read the play events and add an `event_time` column."""
        return with_event_time(self.events())

    def messages(self, topic: str = PLAY_TOPIC) -> DataFrame:
        """Read all stored messages for a topic."""
        return self.topics().read(topic)

    def raw(self) -> DataFrame:
        """Read the ingested payloads from the raw table."""
        return self.table("raw_events")

    def chart_responses(self) -> DataFrame:
        """Read the stored chart service responses."""
        return self.table("chart_responses")

    def catalog(self) -> DataFrame:
        """Return the tracks in the latest snapshot from the highest-priority root."""
        return get_current_catalog(self.table("catalog_entries"))
