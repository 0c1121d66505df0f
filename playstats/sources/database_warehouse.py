"""A warehouse backed by an external SQL database over JDBC. Layers map to database schemas."""

import logging
import uuid
from collections.abc import Iterator, Sequence
from contextlib import closing, contextmanager
from datetime import UTC, datetime
from threading import Lock

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, monotonically_increasing_id, pmod

from playstats.sources.base_warehouse import Warehouse
from playstats.sources.tables import Table

logger = logging.getLogger(__name__)

# Maps Spark types to standard SQL types. Strings are omitted because they have no portable SQL type.
_SQL_TYPES = {
    "int": "INTEGER",
    "bigint": "BIGINT",
    "double": "DOUBLE PRECISION",
    "boolean": "BOOLEAN",
    "date": "DATE",
    "timestamp_ntz": "TIMESTAMP",
}
_PAYLOAD_COLUMNS = ("raw_data", "raw_text", "payload")
# Added to every table: the ID of the load that wrote each row, and a shard number for parallel reads.
_LOAD_METADATA_COLUMNS = {"load_id": "VARCHAR(100)", "load_shard": "INTEGER"}
_NUM_SHARDS = 1024


class DatabaseWarehouse(Warehouse):
    """A JDBC `Warehouse`. Binary, array and variant columns are not supported.

    Executors write to a staging table in parallel, then a single transaction merges its rows into the
    target table. Credentials must be in the URL, and the JDBC driver JAR must be on Spark's classpath.
    """

    def __init__(self, spark: SparkSession, url: str, max_connections: int = 16):
        self._spark = spark
        self._url = url
        self._options = {
            "url": url,
            "numPartitions": str(max_connections),
            "preferTimestampNTZ": "true",
        }
        # Prevents concurrent loads of different tables from racing to create the same layer.
        self._creating = Lock()

    def create_layer(self, layer: str) -> None:
        with self._creating, self._transaction() as connection:
            catalog = connection.getMetaData()
            if not catalog.getSchemas(
                None, _normalize_identifier(catalog, layer)
            ).next():
                connection.createStatement().execute(f"CREATE SCHEMA {layer}")

    def exists(self, table: Table) -> bool:
        with self._transaction() as connection:
            return _has_table(connection, table.layer, table.name)

    def create(self, table: Table) -> None:
        if not self.exists(table):
            self.create_layer(table.layer)
            columns_ddl = ", ".join(
                f"{name} {sql_type}"
                for name, sql_type in self._sql_columns(table).items()
            )
            with self._transaction() as connection:
                connection.createStatement().execute(
                    f"CREATE TABLE {table} ({columns_ddl})"
                )
            try:
                with self._transaction() as connection:
                    connection.createStatement().execute(
                        f"CREATE INDEX {table.name}_by_load ON {table} (load_id)"
                    )
            except Py4JJavaError as error:
                # Columnar databases do not support or need indexes.
                logger.warning(
                    "%s gets no index on load_id: %s", table, error.java_exception
                )

    def read(self, table: Table, where: Column | None = None) -> DataFrame:
        partition_options = {
            "partitionColumn": "load_shard",
            "lowerBound": 0,
            "upperBound": _NUM_SHARDS,
        }
        df = (
            self._spark.read.format("jdbc")
            .options(**self._options, **partition_options, dbtable=str(table))
            .load()
        )
        return table.filtered(
            table.conform(df.toDF(*(name.lower() for name in df.columns))), where
        )

    def append(self, table: Table, df: DataFrame, load_id: str | None = None) -> None:
        load_id = load_id or uuid.uuid4().hex
        self._load(
            table, df, where=f"load_id = {_text_literal(load_id)}", load_id=load_id
        )

    def replace(self, table: Table, df: DataFrame) -> None:
        self._load(table, df)

    def replace_splits(self, table: Table, df: DataFrame) -> None:
        if not table.split or table.split.name not in table.columns:
            raise ValueError(f"{table} must be split by one of its columns")
        self._load(table, df, [table.split.name])

    def replace_windows(
        self, table: Table, df: DataFrame, start: datetime, end: datetime
    ) -> None:
        self._load(
            table,
            df,
            where=f"window_start >= {_time_literal(start)} AND window_start < {_time_literal(end)}",
        )

    def upsert(self, table: Table, df: DataFrame, where: Column | None = None) -> None:
        if not table.key:
            raise ValueError(f"{table} needs a key")
        self._load(table, df, table.key)

    def _load(
        self,
        table: Table,
        df: DataFrame,
        merge_keys: Sequence[str] = (),
        where: str = "",
        load_id: str | None = None,
    ) -> None:
        """Load `df`, replacing rows that match on `merge_keys`, rows that satisfy `where`, or by default all rows."""
        staging_name = f"{table.name}_{uuid.uuid4().hex[:12]}"
        staging = f"{table.layer}.{staging_name}"
        staging_df = (
            table.conform(df)
            .withColumn("load_id", lit(load_id or uuid.uuid4().hex))
            .withColumn("load_row", monotonically_increasing_id())
            .withColumn("load_shard", pmod(F.hash("load_row"), lit(_NUM_SHARDS)))
        )
        self.create(table)
        try:
            staging_df.write.format("jdbc").options(
                **self._options, dbtable=staging
            ).save()
            with self._transaction() as connection:
                self._move(connection, staging, table, merge_keys, where)
        finally:
            with self._transaction() as connection:
                if _has_table(connection, table.layer, staging_name):
                    connection.createStatement().execute(f"DROP TABLE {staging}")

    def _move(
        self,
        connection: JavaObject,
        staging: str,
        table: Table,
        merge_keys: Sequence[str],
        where: str,
    ) -> None:
        statement = connection.createStatement()
        sql_types = self._sql_columns(table)
        quote = connection.getMetaData().getIdentifierQuoteString()

        def staging_col(name: str) -> str:
            return f"fresh.{quote}{name}{quote}"

        def null_safe_equals(name: str) -> str:
            both_null = f"{staging_col(name)} IS NULL AND {table}.{name} IS NULL"
            return f"(CAST({staging_col(name)} AS {sql_types[name]}) = {table}.{name} OR {both_null})"

        # Check for duplicates: Spark retries a task if its executor is lost just after committing.
        duplicates = statement.executeQuery(
            f"SELECT COUNT(*) - COUNT(DISTINCT {staging_col('load_row')}) FROM {staging} fresh"
        )
        if duplicates.next() and duplicates.getLong(1):
            raise OSError(
                f"A retried task staged rows for {table} twice; repeat the load"
            )
        if merge_condition := " AND ".join(map(null_safe_equals, merge_keys)):
            where = f"EXISTS (SELECT 1 FROM {staging} fresh WHERE {merge_condition})"
        if merge_condition and table.appendable:
            # Preserve the original `load_id` on updated rows so that retrying that load still replaces them.
            match_clause = f"FROM {table} WHERE {merge_condition}"
            set_clause = (
                f"{quote}load_id{quote} = (SELECT MAX({table}.load_id) {match_clause})"
            )
            statement.execute(
                f"UPDATE {staging} fresh SET {set_clause} WHERE EXISTS (SELECT 1 {match_clause})"
            )
        statement.execute(
            f"DELETE FROM {table} WHERE {where}" if where else f"DELETE FROM {table}"
        )
        statement.execute(
            f"INSERT INTO {table} SELECT {', '.join(map(staging_col, sql_types))} FROM {staging} fresh"
        )

    def _sql_columns(self, table: Table) -> dict[str, str]:
        """Map the table's columns to SQL types, using Spark's JDBC dialect for strings.

        CLOB values cannot be compared, so only payload columns use that type.
        """
        jvm_sql = self._spark._jvm.org.apache.spark.sql
        jdbc_type = jvm_sql.jdbc.JdbcDialects.get(self._url).getJDBCType(
            jvm_sql.types.DataTypes.StringType
        )
        text_type = (
            jdbc_type.get().databaseTypeDefinition()
            if jdbc_type.isDefined()
            else "TEXT"
        )
        types = _SQL_TYPES | {
            "string": "VARCHAR(32000)" if text_type == "CLOB" else text_type
        }
        if unsupported := set(table.columns.values()) - set(types):
            raise ValueError(
                f"{table} needs a folder warehouse for its {', '.join(sorted(unsupported))} columns"
            )
        schema = {
            name: text_type if name in _PAYLOAD_COLUMNS else types[dtype]
            for name, dtype in table.columns.items()
        }
        return schema | _LOAD_METADATA_COLUMNS

    @contextmanager
    def _transaction(self) -> Iterator[JavaObject]:
        with closing(
            self._spark._jvm.java.sql.DriverManager.getConnection(self._url)
        ) as connection:
            connection.setAutoCommit(False)
            try:
                yield connection
                connection.commit()
            except BaseException:
                connection.rollback()
                raise


def _text_literal(text: str) -> str:
    return "'" + text.replace("'", "''") + "'"


def _time_literal(timestamp: datetime) -> str:
    """Format a datetime as a JDBC timestamp escape in UTC, without a time zone."""
    return f"{{ts '{timestamp.astimezone(UTC) if timestamp.tzinfo else timestamp:%Y-%m-%d %H:%M:%S.%f}'}}"


def _has_table(connection: JavaObject, schema: str, name: str) -> bool:
    catalog = connection.getMetaData()
    return catalog.getTables(
        None,
        _normalize_identifier(catalog, schema),
        _normalize_identifier(catalog, name),
        None,
    ).next()


def _normalize_identifier(catalog: JavaObject, name: str) -> str:
    """Convert an unquoted identifier to the case used by the database catalog."""
    return name.upper() if catalog.storesUpperCaseIdentifiers() else name
