"""A warehouse backed by any Spark data source, configured by format and options."""

from collections.abc import Mapping

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession

from playstats.schemas import to_ddl
from playstats.scratch import materialized
from playstats.sources.base_warehouse import Warehouse
from playstats.sources.tables import Table


class ConnectorWarehouse(Warehouse):
    """A `Warehouse` that substitutes `{layer}` and `{table}` into data source options, e.g. `dbtable={table}`.

    Spark cannot delete rows from an arbitrary data source, so appends have at-least-once semantics:
    retrying a load writes duplicates, which `verify` reports. A backfill removes them unless the
    source has a `path` option.
    """

    def __init__(
        self, spark: SparkSession, source_format: str, options: Mapping[str, str]
    ):
        if not any("{table}" in value for value in options.values()):
            raise ValueError(
                "Some option must contain {table}, or all tables would go to one place"
            )
        self._spark = spark
        self._format = source_format
        self._options = options

    def create_layer(self, layer: str) -> None:
        """Do nothing, since layers are managed by the destination."""

    def exists(self, table: Table) -> bool:
        """Return whether the table can be opened, since data sources have no standard table-not-found error."""
        try:
            self.read(table)
        except (Py4JJavaError, PySparkException):
            return False
        return True

    def create(self, table: Table) -> None:
        if not self.exists(table):
            self.append(table, self._spark.createDataFrame([], to_ddl(table.columns)))

    def read(self, table: Table, where: Column | None = None) -> DataFrame:
        df = (
            self._spark.read.format(self._format)
            .options(**self._options_for(table))
            .load()
        )
        return table.filtered(table.conform(df), where)

    def append(self, table: Table, df: DataFrame, load_id: str | None = None) -> None:
        self._write(table, df, "append")

    def replace(self, table: Table, df: DataFrame) -> None:
        """Overwrite the table. Rejects sources with a `path`, since Spark would also delete unrelated files there."""
        if "path" in map(str.lower, self._options):
            raise ValueError(
                f"{table} at a connector's path only takes appends; use <folder>?format={self._format}"
            )
        with materialized(table.conform(df)) as materialized_df:
            self._write(table, materialized_df, "overwrite")

    def _write(self, table: Table, df: DataFrame, mode: str) -> None:
        table.conform(df).write.format(self._format).options(
            **self._options_for(table)
        ).mode(mode).save()

    def _options_for(self, table: Table) -> dict[str, str]:
        return {
            name: value.replace("{layer}", table.layer).replace("{table}", table.name)
            for name, value in self._options.items()
        }
