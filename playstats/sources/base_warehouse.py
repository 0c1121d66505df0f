"""Storage-independent warehouse interface."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping
from contextlib import ExitStack
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from playstats.functions.times import in_time_range
from playstats.operators.relational import join_null_safe
from playstats.scratch import materialized
from playstats.sources.tables import Table

TableData = Mapping[Table, DataFrame]


class Warehouse(ABC):
    """A collection of named tables organized into layers. Each table supports one writer at a time.

    Every write creates its table if needed, accepts a DataFrame derived from that same table, and
    leaves the table unchanged if evaluating the DataFrame fails. The default implementations rewrite
    the whole table; subclasses override them where a more efficient write is possible.
    """

    @abstractmethod
    def create_layer(self, layer: str) -> None:
        """Create the layer if it does not exist."""

    @abstractmethod
    def exists(self, table: Table) -> bool:
        """Return whether the table exists."""

    @abstractmethod
    def create(self, table: Table) -> None:
        """Create an empty table if it does not exist."""

    @abstractmethod
    def read(self, table: Table, where: Column | None = None) -> DataFrame:
        """Read the table. The `where` filter may also reference the table's partition column."""

    @abstractmethod
    def append(self, table: Table, df: DataFrame, load_id: str | None = None) -> None:
        """Append rows to an appendable table. Retrying with the same `load_id` replaces that load's rows."""

    @abstractmethod
    def replace(self, table: Table, df: DataFrame) -> None:
        """Overwrite the whole table with `df`."""

    def replace_splits(self, table: Table, df: DataFrame) -> None:
        """Overwrite the partitions (e.g. days) present in `df`, leaving all others unchanged."""
        unchanged_df = self.read(table, ~table.split.among(table.with_split(df)))
        self.replace(table, unchanged_df.union(table.conform(df)))

    def replace_windows(
        self, table: Table, df: DataFrame, start: datetime, end: datetime
    ) -> None:
        """Replace all rows whose `window_start` is in `[start, end)` with `df`."""
        unchanged_df = self.read(table, ~in_time_range(col("window_start"), start, end))
        self.replace(table, unchanged_df.union(table.conform(df)))

    def upsert(self, table: Table, df: DataFrame, where: Column | None = None) -> None:
        """Insert or update rows, which must be unique on the table's key. Key matching is null-safe.

        `where` is a hint to narrow the scan. Every existing row to be updated must satisfy it.
        """
        unchanged_df = join_null_safe(
            self.read(table), df.select(*table.key), table.key, "left_anti"
        )
        self.replace(table, unchanged_df.union(table.conform(df)))

    def upsert_splits(self, table: Table, df: DataFrame, where: Column) -> None:
        """Like `upsert`, but `df` must update every existing row in the partitions matching `where`, and no others.

        `where` may only reference the partition column. Inserted and updated rows may belong to any partition.
        `df` should come from `Table.clustered`.
        """
        self.upsert(table, df, where)

    def distribute(self, df: DataFrame, conditions: Mapping[Table, Column]) -> None:
        """Overwrite each table with its matching rows, evaluating `df` once. Conditions must be mutually exclusive."""
        with materialized(df) as materialized_df:
            for table, condition in conditions.items():
                self.replace(table, materialized_df.filter(condition))

    def replace_if_sound(
        self, table_data: TableData, validate: Callable[[TableData], None]
    ) -> None:
        """Overwrite multiple tables, but only after all are staged and `validate` returns without raising."""
        with ExitStack() as stack:
            staged = {
                table: stack.enter_context(materialized(table.conform(df)))
                for table, df in table_data.items()
            }
            validate(staged)
            for table, df in staged.items():
                self.replace(table, df)

    def compact(self, table: Table, quiet: timedelta) -> None:
        """Compact small files in daily partitions with no writes for the `quiet` period. The data is unchanged.

        This is a no-op for backends that handle compaction themselves.
        """
