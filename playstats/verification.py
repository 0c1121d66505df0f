"""Data quality checks for warehouse tables, to run after a load or alongside the live jobs."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from playstats.operators import quality
from playstats.sources.base_warehouse import Warehouse
from playstats.sources.tables import CORE_TABLES, ROLLUP_TABLES, Table


def table_counts(warehouse: Warehouse) -> DataFrame:
    """Return each core table's row count and the number of rows with a load timestamp."""

    def count_rows(table: Table) -> DataFrame:
        load_time_column = (
            "loaded_at" if "loaded_at" in table.columns else "consumed_at"
        )
        return warehouse.read(table).agg(
            lit(table.layer).alias("layer"),
            lit(table.name).alias("table_name"),
            count("*").alias("row_count"),
            count(load_time_column).alias("stamped_rows"),
        )

    return reduce(DataFrame.unionByName, map(count_rows, CORE_TABLES))


def window_totals(warehouse: Warehouse) -> DataFrame:
    """Return the row count, total plays and sum of listener counts per rollup table and window."""

    def read_rollup(table: Table) -> DataFrame:
        listener_column = (
            "unique_listeners"
            if "unique_listeners" in table.columns
            else "unique_users"
        )
        table_name = lit(table.name).alias("table_name")
        return warehouse.read(table).select(
            table_name,
            "window_start",
            "play_count",
            col(listener_column).alias("listeners"),
        )

    return (
        reduce(DataFrame.unionByName, map(read_rollup, ROLLUP_TABLES))
        .groupBy("table_name", "window_start")
        .agg(
            count("*").alias("row_count"),
            F.sum("play_count").alias("play_count"),
            F.sum("listeners").alias("listener_sum"),
        )
    )


def run_rollup_checks(warehouse: Warehouse) -> DataFrame:
    """Return the checked and failed row counts for each rollup table and check."""
    rollup_dfs = {table.name: warehouse.read(table) for table in ROLLUP_TABLES}
    reports = [
        quality.rollup_report(rollup_dfs[table.name], table.key).select(
            lit(table.name).alias("table_name"), "*"
        )
        for table in ROLLUP_TABLES
    ]
    return reduce(
        DataFrame.unionByName, [*reports, quality.window_total_report(rollup_dfs)]
    )
