"""Batch job tables, stored as plain Parquet directories under one root."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from shelfmate.session import CONCURRENT_WRITERS_CONF, preferring
from shelfmate.sources import filesystem
from shelfmate.sources.scratch import (
    Sized,
    compute_table_stats,
    parquet_writer,
    write_with_stats,
)


class IncompleteTableError(RuntimeError):
    """Raised when a table is missing or the job that wrote it did not finish."""


class Warehouse:
    """Named tables at ``<root>/<name>``, compatible with any Parquet reader.

    Only one job writes to a root at a time, so an instance caches the schemas and stats of the
    tables it writes instead of running Spark jobs to recompute them.

    An existing table is never overwritten in place. The new version is staged in ``_spare/<name>``
    and swapped in once the write succeeds, so a failure leaves the last good version readable.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root.rstrip("/")
        self._written: dict[str, DataFrame] = {}
        self._measured: dict[str, Sized] = {}

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def has(self, name: str) -> bool:
        return filesystem.is_complete(self.spark, self._current(name))

    def table_names(self) -> list[str]:
        """List the fully written tables that contain data files."""
        return [
            name
            for name in filesystem.list_names(self.spark, self.root)
            if self.has(name)
            and filesystem.list_names(self.spark, self.path(name)) != ["_SUCCESS"]
        ]

    def read(self, name: str, schema: str | None = None) -> DataFrame:
        """Read a fully written table. Partitioned tables need ``schema``, as they may have no files."""
        if name in self._written:
            return self._written[name]
        if not self.has(name):
            raise IncompleteTableError(
                f"table {name} is missing or unfinished in {self.root}"
            )
        return self._open(name, schema)

    def read_sized(self, name: str) -> Sized:
        if name not in self._measured:
            self._measured[name] = compute_table_stats(self.read(name))
        return self._measured[name]

    def overwrite(
        self, name: str, df: DataFrame, partition_by: str | None = None
    ) -> DataFrame:
        """Overwrite a table and return a DataFrame backed by the written files."""
        with self._replacing(name) as path:
            if partition_by:
                self._write_partitions(path, df, partition_by, overwrite_mode="static")
            else:
                parquet_writer(df).save(path)
        self._written[name] = self._open(name, df.schema)
        return self._written[name]

    def overwrite_sized(self, name: str, df: DataFrame) -> Sized:
        """Overwrite a lookup table, collecting its size stats during the write."""
        with self._replacing(name) as path:
            table = write_with_stats(df, path)
        table = replace(table, frame=self._open(name, df.schema))
        self._written[name], self._measured[name] = table.frame, table
        return table

    def append(self, name: str, df: DataFrame, order: str) -> None:
        """Append rows sorted by ``order``, so an interrupted append leaves a contiguous prefix."""
        self._forget(name)
        self._finish_swap(name)
        staging = filesystem.OwnedFolder(self.spark, self.path("_spare"))
        try:
            parquet_writer(df.orderBy(order)).save(staging.path)
            files = filesystem.list_names(self.spark, staging.path)
            # File names start with the partition number and otherwise have the same length.
            for file in sorted(
                (file for file in files if file.startswith("part-")), key=len
            ):
                filesystem.rename(
                    self.spark, f"{staging.path}/{file}", f"{self.path(name)}/{file}"
                )
        finally:
            staging.remove()

    def replace_partitions(
        self, name: str, df: DataFrame, partition_col: str, values: Sequence[int]
    ) -> None:
        """Overwrite the partitions for ``values`` with ``df``, leaving the others unchanged."""
        self._forget(name)
        self._finish_swap(name)
        partition_dirs = [
            f"{self.path(name)}/{partition_col}={value}" for value in values
        ]
        files_before = [
            filesystem.list_names(self.spark, partition_dir)
            for partition_dir in partition_dirs
        ]
        self._write_partitions(
            self.path(name), df, partition_col, overwrite_mode="dynamic"
        )
        # Dynamic overwrite skips partitions with no new rows, so clear their stale data explicitly.
        for partition_dir, files in zip(partition_dirs, files_before):
            if files and files == filesystem.list_names(self.spark, partition_dir):
                parquet_writer(df.drop(partition_col).limit(0)).save(partition_dir)

    def _open(self, name: str, schema: StructType | str | None) -> DataFrame:
        reader = self.spark.read.schema(schema) if schema else self.spark.read
        return reader.parquet(self._current(name))

    @contextmanager
    def _replacing(self, name: str) -> Iterator[str]:
        """Yield an output path whose contents become the table when the block succeeds."""
        self._forget(name)
        self._finish_swap(name)
        if not self.has(name):
            yield self.path(name)
            return
        yield self.path(f"_spare/{name}")
        filesystem.rename(
            self.spark, self.path(name), self.path(f"_spare/{name}.leaving")
        )
        self._finish_swap(name)

    def _current(self, name: str) -> str:
        """Return the table's current path, which is the staging path midway through a swap."""
        path = self.path(name)
        staging_path = self.path(f"_spare/{name}")
        swap_in_progress = filesystem.exists(self.spark, f"{staging_path}.leaving")
        return (
            staging_path
            if swap_in_progress and not filesystem.exists(self.spark, path)
            else path
        )

    def _finish_swap(self, name: str) -> None:
        staging_path = self.path(f"_spare/{name}")
        if filesystem.exists(self.spark, f"{staging_path}.leaving"):
            if self._current(name) == staging_path:
                filesystem.rename(self.spark, staging_path, self.path(name))
            filesystem.rename(self.spark, f"{staging_path}.leaving", staging_path)

    def _write_partitions(
        self, path: str, df: DataFrame, partition_col: str, overwrite_mode: str
    ) -> None:
        writer = parquet_writer(df).option("partitionOverwriteMode", overwrite_mode)
        with preferring(self.spark, CONCURRENT_WRITERS_CONF):
            writer.partitionBy(partition_col).save(path)

    def _forget(self, name: str) -> None:
        self._written.pop(name, None)
        self._measured.pop(name, None)
