"""Open a warehouse by address, initialize it and query it."""

import re
from urllib.parse import parse_qsl

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import try_parse_json

from playstats.session import configure_session
from playstats.sources.base_warehouse import Warehouse
from playstats.sources.connector_warehouse import ConnectorWarehouse
from playstats.sources.database_warehouse import DatabaseWarehouse
from playstats.sources.folder_warehouse import FolderWarehouse
from playstats.sources.tables import ALL_TABLES, CORE_TABLES, LAYERS

_CONNECTOR_SCHEME = "connector:"
_TEXT_OR_QUALIFIED_NAME = re.compile(
    r"""'(?:[^'\\]|\\.)*'|"(?:[^"\\]|\\.)*"|--.*|\w+(?:\.\w+)?"""
)


def open_warehouse(spark: SparkSession, address: str) -> Warehouse:
    """Open the warehouse at the given address.

    - `jdbc:...` is a SQL database.
    - `connector:<format>?<options>` is any Spark data source.
    - Anything else is a directory of files: Parquet unless overridden, as in `<path>?format=orc&compression=zlib`.
    """
    if address.startswith("jdbc:"):
        return DatabaseWarehouse(spark, address)
    base_address, _, query_string = address.partition("?")
    options = dict(parse_qsl(query_string))
    if base_address.startswith(_CONNECTOR_SCHEME):
        return ConnectorWarehouse(
            spark, base_address.removeprefix(_CONNECTOR_SCHEME), options
        )
    return FolderWarehouse(
        spark, base_address, options.pop("format", "parquet"), options
    )


def initialize_warehouse(warehouse: Warehouse) -> None:
    """Create the four layers and the core tables if they do not already exist."""
    for layer in LAYERS:
        warehouse.create_layer(layer)
    for table in CORE_TABLES:
        warehouse.create(table)


class WarehouseReader:
    """Spark SQL interface to the warehouse at an address. Accepts any session and configures it on construction."""

    def __init__(self, spark: SparkSession, address: str):
        self._spark = configure_session(spark)
        self._warehouse = open_warehouse(spark, address)

    def sql(self, query: str) -> DataFrame:
        """Run a query against the current table data. Reference tables as `<layer>.<table>` or by unqualified name.

        Tables are registered as temporary views, so no metastore is needed or modified. `raw_data` is exposed
        as a variant, so `raw_data:client.network::string` extracts a nested payload field.
        """
        tables_by_name = {
            name: table for table in ALL_TABLES for name in (table.name, str(table))
        }

        def resolve_table_reference(token: re.Match) -> str:
            table = tables_by_name.get(token[0].lower())
            if not (table and self._warehouse.exists(table)):
                return token[0]
            df = self._warehouse.read(table)
            if table.columns.get("raw_data") == "string":
                df = df.withColumn("raw_data", try_parse_json("raw_data"))
            df.createOrReplaceTempView(table.name)
            return table.name

        return self._spark.sql(
            _TEXT_OR_QUALIFIED_NAME.sub(resolve_table_reference, query)
        )
