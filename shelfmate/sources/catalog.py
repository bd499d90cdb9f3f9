"""Helpers for databases in the session catalog, such as a Hive metastore."""

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, count, count_if, inline, lit, struct
from pyspark.sql.types import StructType

from shelfmate.session import CONCURRENT_WRITERS_CONF, preferring
from shelfmate.sources import filesystem
from shelfmate.sources.scratch import Sized, materialize, new_folder
from shelfmate.sources.warehouse import Warehouse

PREVIEW_ROWS = 20
COLUMN_REPORT_SCHEMA = (
    "table_name string, column_name string, column_position int, "
    "row_count bigint, null_count bigint"
)


def quote_identifier(*parts: str) -> str:
    return ".".join("`" + part.replace("`", "``") + "`" for part in parts)


class CatalogWarehouse(Warehouse):
    """A warehouse backed by managed tables in a catalog database, accessed by name.

    The catalog drops a table before overwriting it, so new data is first materialized to a
    scratch table. The old data can then only be lost if the final copy fails.
    """

    def __init__(self, spark: SparkSession, name: str) -> None:
        super().__init__(spark, unquote(spark.catalog.getDatabase(name).locationUri))
        self.name = name

    def has(self, name: str) -> bool:
        return self.spark.catalog.tableExists(quote_identifier(self.name, name))

    def table_names(self) -> list[str]:
        return list_tables(self.spark, self.name)

    def overwrite(
        self, name: str, df: DataFrame, partition_by: str | None = None
    ) -> DataFrame:
        self._forget(name)
        df = materialize(df).frame if self.has(name) else df
        with preferring(self.spark, CONCURRENT_WRITERS_CONF):
            df.write.saveAsTable(
                quote_identifier(self.name, name), "parquet", "overwrite", partition_by
            )
        return self.read(name)

    def overwrite_sized(self, name: str, df: DataFrame) -> Sized:
        self.overwrite(name, df)
        return self.read_sized(name)

    def append(self, name: str, df: DataFrame, order: str) -> None:
        self.overwrite(name, self.read(name).unionByName(df))

    def replace_partitions(
        self,
        name: str,
        df: DataFrame,
        partition_column: str,
        partition_values: Sequence[int],
    ) -> None:
        self._forget(name)
        df = materialize(df).frame
        table = quote_identifier(self.name, name)
        for value in partition_values:
            partition_df = df.filter(col(partition_column) == value).drop(
                partition_column
            )
            target = (
                f"{table} PARTITION ({quote_identifier(partition_column)} = {value:d})"
            )
            self.spark.sql(
                f"INSERT OVERWRITE {target} SELECT * FROM {{part}}", part=partition_df
            )

    def _open(self, name: str, schema: StructType | str | None) -> DataFrame:
        return self.spark.table(quote_identifier(self.name, name))


def open_warehouse(spark: SparkSession, location: str) -> Warehouse:
    """Open ``location`` as a directory if it contains a slash, otherwise as a catalog database."""
    return (
        Warehouse(spark, location)
        if "/" in location
        else CatalogWarehouse(spark, location)
    )


@contextmanager
def temporary_database(spark: SparkSession) -> Iterator[str]:
    """Create an empty database and drop it on exit. External table files are not deleted."""
    database = f"shelfmate_{uuid.uuid4().hex}"
    location = new_folder(spark).replace("\\", "\\\\").replace("'", "\\'")
    spark.sql(f"CREATE DATABASE {database} LOCATION '{location}'")
    try:
        yield database
    finally:
        spark.sql(f"DROP DATABASE {database} CASCADE")


def register_external_table(
    spark: SparkSession, database: str, name: str, path: str
) -> None:
    """Register Parquet files as an external (unmanaged) table without copying them."""
    qualified_path = filesystem.qualify_path(spark, path)
    spark.catalog.createTable(
        quote_identifier(database, name), path=qualified_path, source="parquet"
    )


def publish_table(df: DataFrame, table: str, path: str | None = None) -> DataFrame:
    """Overwrite a catalog table for SQL users: external if ``path`` is given, otherwise managed."""
    df.write.saveAsTable(table, mode="overwrite", **({"path": path} if path else {}))
    return df.sparkSession.table(table)


def create_views(warehouse: Warehouse, database: str) -> None:
    """Create a view per warehouse table. Views own no files and always reflect the latest run."""
    for name in warehouse.table_names():
        quoted_path = quote_identifier(
            filesystem.qualify_path(warehouse.spark, warehouse.path(name))
        )
        view = quote_identifier(database, name)
        warehouse.spark.sql(
            f"CREATE OR REPLACE VIEW {view} AS SELECT * FROM parquet.{quoted_path}"
        )


def list_tables(spark: SparkSession, database: str) -> list[str]:
    """Return the sorted table names in a database, excluding temporary views."""
    tables = spark.sql(f"SHOW TABLES IN {quote_identifier(database)}").collect()
    return sorted(table.tableName for table in tables if not table.isTemporary)


def preview_table(
    spark: SparkSession, database: str, name: str, num_rows: int = PREVIEW_ROWS
) -> DataFrame:
    return spark.table(quote_identifier(database, name)).limit(num_rows)


def inspect_database(spark: SparkSession, database: str) -> DataFrame:
    """Return row and null counts per table and column, scanning each table once."""
    reports = [
        _profile_table(spark.table(quote_identifier(database, name)), name)
        for name in list_tables(spark, database)
    ]
    return (
        reduce(DataFrame.union, reports)
        if reports
        else spark.createDataFrame([], COLUMN_REPORT_SCHEMA)
    )


def _profile_table(df: DataFrame, name: str) -> DataFrame:
    column_stats = [
        struct(
            lit(name).alias("table_name"),
            lit(column).alias("column_name"),
            lit(position).alias("column_position"),
            count("*").alias("row_count"),
            count_if(col(quote_identifier(column)).isNull()).alias("null_count"),
        )
        for position, column in enumerate(df.columns, start=1)
    ]
    return df.agg(array(*column_stats).alias("columns")).select(inline("columns"))
