"""Merge-on-read tables on plain Parquet, updated in atomic batches.

Spark cannot overwrite a directory it is reading, and rewriting a large table for a small batch is
wasteful. Every write therefore goes to a new directory, and an upsert writes only a patch: the
changed keys and their current rows. A batch commits by publishing a small manifest that lists the
current directories of all tables. Nothing is visible before then, so a failed batch has no effect.

Large layers are partitioned by a hash of the lookup columns, so a lookup scans only the partitions
that contain its keys.
"""

import json
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import pmod, xxhash64
from pyspark.sql.types import StructType

from shelfmate.session import run_concurrently
from shelfmate.sources import filesystem
from shelfmate.sources.scratch import (
    Sized,
    compute_table_stats,
    parquet_writer,
    write_and_count,
    write_with_stats,
)
from shelfmate.sources.warehouse import IncompleteTableError

BUCKET_ROWS_CONF = "spark.shelfmate.bucketRows"
DEFAULT_BUCKET_ROWS = 1_000_000
MAX_BUCKETS = 1 << 16

# A new patch is compacted with the previous one unless that has at least this many times as many
# keys. This keeps the patch count low and limits write amplification between full rewrites.
PATCH_GROWTH_FACTOR = 8


@dataclass(frozen=True)
class Table:
    """A table's name and upsert key.

    Keys are matched on the columns of the same names, unless ``found_in`` lists other column sets.
    The columns in ``within`` are part of the key whenever the stored table has them.
    """

    name: str
    key: tuple[str, ...]
    found_in: tuple[tuple[str, ...], ...] = ()
    looked_up_by: tuple[str, ...] = ()
    within: tuple[str, ...] = ()

    def scope(self, df: DataFrame) -> list[str]:
        return [name for name in self.within if name in df.columns]

    def without(self, df: DataFrame, keys: Sized) -> DataFrame:
        """Anti-join ``df`` against ``keys``, preserving column order."""
        columns, scope_cols = df.columns, self.scope(df)
        lookup_df = keys.as_lookup().select(*scope_cols, *self.key)
        for key_cols in self.found_in or [self.key]:
            df = df.join(
                lookup_df.toDF(*scope_cols, *key_cols),
                [*scope_cols, *key_cols],
                "left_anti",
            )
        return df.select(columns)

    def bucket(self, num_buckets: int) -> Column:
        return pmod(xxhash64(*self.looked_up_by), num_buckets)


class _Layer(NamedTuple):
    """Metadata for a base or patch directory. A patch also stores the keys it replaces."""

    folder: str
    rows: int
    buckets: int = 1
    keys: int = 0
    key_bytes: int = 0
    key_schema: str | None = None


class _TableState(NamedTuple):
    schema: str
    layers: Sequence[_Layer]


class LiveTables:
    """The live tables under one root directory. Supports one writer at a time.

    ``properties`` is a small dictionary persisted with every commit.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root.rstrip("/")
        self._made: dict[str, filesystem.OwnedFolder] = {}
        self._states: list[filesystem.OwnedFile] = []
        self._load()

    def has(self, table: Table) -> bool:
        return table in self._pending or table.name in self._tables

    def last_batch(self, stream_name: str) -> int:
        """Return the stream's last committed batch ID, or -1 if there is none."""
        return self._streams.get(stream_name, -1)

    def most_rows(self, table: Table) -> int:
        """Return an upper bound on the row count, exact if no row was ever replaced."""
        return sum(layer.rows for layer in self._stored(table).layers)

    def read(self, table: Table) -> DataFrame:
        """Read the current table, including uncommitted writes from the open batch."""
        return self._combine(table, self._stored(table))

    def look_up(self, table: Table, keys: Sized) -> DataFrame:
        """Semi-join the table with ``keys`` on the key columns present in ``keys``."""
        state, bucket_ids = self._stored(table), None
        if any(layer.buckets > 1 for layer in state.layers):
            buckets_df = keys.frame.select(table.bucket(MAX_BUCKETS)).distinct()
            bucket_ids = [bucket for (bucket,) in buckets_df.collect()]
        df = self._combine(table, state, bucket_ids)
        join_keys = [name for name in table.key if name in keys.frame.columns]
        return df.join(keys.as_lookup(), join_keys, "left_semi").select(df.columns)

    def unused_folders(self) -> list[str]:
        """List unreferenced directories. Those from earlier processes are not deleted automatically."""
        names = [
            f"{table}/{folder}"
            for table in self._tables
            for folder in filesystem.list_names(self.spark, f"{self.root}/{table}")
        ]
        return [
            f"{self.root}/{name}"
            for name in names
            if name not in self._folders_in_use()
        ]

    @contextmanager
    def batch(
        self, stream_name: str | None = None, batch_id: int = 0
    ) -> Iterator[None]:
        """Commit all writes in the block atomically on exit, or roll them back on failure."""
        previous_folders = self._folders_in_use()
        try:
            yield
            for table, df in list(self._pending.items()):
                self.overwrite(table, df)
            self._commit(
                {**self._streams, stream_name: batch_id}
                if stream_name
                else self._streams
            )
        except BaseException:
            self._load()
            raise
        # Retain the previous batch's files for in-flight readers.
        for name in self._made.keys() - previous_folders - self._folders_in_use():
            self._made.pop(name).remove()
        while len(self._states) > 2:
            self._states.pop(0).remove()

    def overwrite(self, table: Table, df: DataFrame, expected_rows: int = 0) -> None:
        """Overwrite the table. It is written twice if ``expected_rows`` yields too few buckets."""
        schema = df.schema.toNullable().toDDL()
        self._tables[table.name] = _TableState(
            schema, [self._write(table, expected_rows, df)]
        )
        self._pending.pop(table, None)

    def overwrite_later(self, table: Table, df: DataFrame) -> None:
        """Defer an overwrite until the table is next accessed or the batch commits.

        Rows replaced by an upsert in the meantime are never written.
        """
        self._pending[table] = df

    def upsert(self, table: Table, df: DataFrame, keys: Sized) -> None:
        """Replace all rows matching ``keys`` with ``df``, deleting keys that have no new rows.

        The table is fully compacted once its patches are as large as its base.
        """
        if not self.has(table):
            self.overwrite(table, df)
            return
        if not keys.rows:
            return
        if (pending_df := self._pending.get(table)) is not None:
            df = df.to(pending_df.schema.toNullable())
            self.overwrite(table, df.union(table.without(pending_df, keys)))
            return
        schema, (base, *patches) = self._stored(table)
        df = df.to(StructType.fromDDL(schema))
        if (
            keys.rows + sum(max(patch.rows, patch.keys) for patch in patches)
            >= base.rows
        ):
            self.overwrite(table, table.without(self.read(table), keys).union(df))
            return
        keys_df = keys.frame.select(*table.scope(df), *table.key)
        key_count = keys.rows
        to_compact = []
        while patches and patches[-1].keys < PATCH_GROWTH_FACTOR * key_count:
            to_compact.insert(0, patches.pop())
            keys_df = keys_df.union(self._keys(to_compact[0]).frame)
            key_count = key_count + to_compact[0].keys
        if to_compact:
            compacted_df = self._combine(table, _TableState(schema, to_compact))
            df = table.without(compacted_df, keys).union(df)
            keys_df = keys_df.distinct()
        patches.append(self._write(table, keys.rows, df, keys_df))
        self._tables[table.name] = _TableState(schema, [base, *patches])

    def _stored(self, table: Table) -> _TableState:
        if not self.has(table):
            raise IncompleteTableError(
                f"table {table.name} is not stored in {self.root}"
            )
        if table in self._pending:
            self.overwrite(table, self._pending[table])
        return self._tables[table.name]

    def _combine(
        self, table: Table, state: _TableState, bucket_ids: list[int] | None = None
    ) -> DataFrame:
        df = self._open(state.layers[0], "rows", state.schema, bucket_ids)
        for patch in state.layers[1:]:
            patch_df = self._open(patch, "rows", state.schema, bucket_ids)
            df = table.without(df, self._keys(patch, bucket_ids)).union(patch_df)
        return df

    def _keys(self, patch: _Layer, bucket_ids: list[int] | None = None) -> Sized:
        keys_df = self._open(patch, "keys", patch.key_schema, bucket_ids)
        return Sized(keys_df, patch.keys, patch.key_bytes)

    def _open(
        self, layer: _Layer, subdir: str, schema: str, bucket_ids: list[int] | None
    ) -> DataFrame:
        folder = f"{self.root}/{layer.folder}/{subdir}"
        paths = [folder]
        if bucket_ids is not None and layer.buckets > 1:
            # Prune by path instead of with a filter to avoid listing every partition's files.
            partitions = {f"bucket={bucket % layer.buckets}" for bucket in bucket_ids}
            partitions &= set(filesystem.list_names(self.spark, folder))
            paths = [f"{folder}/{partition}" for partition in sorted(partitions)]
        return (
            self.spark.read.schema(schema)
            .option("recursiveFileLookup", True)
            .parquet(*paths)
        )

    def _write(
        self,
        table: Table,
        expected_rows: int,
        df: DataFrame,
        keys_df: DataFrame | None = None,
    ) -> _Layer:
        if (num_buckets := self._buckets(table, expected_rows)) > 1:
            layer = self._write_buckets(table, num_buckets, df, keys_df)
        else:
            layer = self._write_plain(table, df, keys_df)
        if (
            num_buckets := self._buckets(table, max(layer.rows, layer.keys))
        ) <= layer.buckets:
            return layer
        written_df = self._open(layer, "rows", df.schema.toNullable().toDDL(), None)
        keys_df = self._keys(layer).frame if layer.keys else None
        rebucketed_layer = self._write_buckets(table, num_buckets, written_df, keys_df)
        self._made.pop(layer.folder).remove()
        return rebucketed_layer

    def _buckets(self, table: Table, row_count: int) -> int:
        """Return the number of buckets for ``row_count`` rows, always a power of two."""
        rows_per_bucket = int(
            self.spark.conf.get(BUCKET_ROWS_CONF, str(DEFAULT_BUCKET_ROWS))
        )
        return (
            min(MAX_BUCKETS, 1 << (row_count // rows_per_bucket).bit_length())
            if table.looked_up_by
            else 1
        )

    def _write_plain(
        self, table: Table, df: DataFrame, keys_df: DataFrame | None
    ) -> _Layer:
        name, path = self._new_folder(table)
        if keys_df is None:
            return _Layer(name, write_and_count(df, f"{path}/rows"))
        row_count, key_stats = run_concurrently(
            self.spark,
            lambda: write_and_count(df, f"{path}/rows"),
            lambda: write_with_stats(keys_df, f"{path}/keys"),
        )
        return _Layer(
            name,
            row_count,
            1,
            key_stats.rows,
            key_stats.bytes,
            key_stats.frame.schema.toDDL(),
        )

    def _write_buckets(
        self, table: Table, num_buckets: int, df: DataFrame, keys_df: DataFrame | None
    ) -> _Layer:
        name, path = self._new_folder(table)

        def write(subdir: str, source_df: DataFrame) -> DataFrame:
            bucketed_df = source_df.withColumn(
                "bucket", table.bucket(num_buckets)
            ).hint("rebalance", "bucket")
            sorted_df = bucketed_df.sortWithinPartitions("bucket", *table.looked_up_by)
            parquet_writer(sorted_df).partitionBy("bucket").save(f"{path}/{subdir}")
            return self._open(
                _Layer(name, 0), subdir, source_df.schema.toNullable().toDDL(), None
            )

        if keys_df is None:
            return _Layer(name, write("rows", df).count(), num_buckets)
        row_count, key_stats = run_concurrently(
            self.spark,
            lambda: write("rows", df).count(),
            lambda: compute_table_stats(write("keys", keys_df)),
        )
        return _Layer(
            name,
            row_count,
            num_buckets,
            key_stats.rows,
            key_stats.bytes,
            key_stats.frame.schema.toDDL(),
        )

    def _new_folder(self, table: Table) -> tuple[str, str]:
        folder = filesystem.OwnedFolder(self.spark, f"{self.root}/{table.name}")
        name = folder.path.removeprefix(f"{self.root}/")
        self._made[name] = folder
        return name, folder.path

    def _folders_in_use(self) -> set[str]:
        return {
            layer.folder for state in self._tables.values() for layer in state.layers
        }

    def _state_path(self, version: int) -> str:
        return f"{self.root}/_batches/{version:012}.json"

    def _latest_number(self) -> int:
        names = filesystem.list_names(self.spark, f"{self.root}/_batches")
        return max(
            (int(name[:-5]) for name in names if name.endswith(".json")), default=0
        )

    def _commit(self, stream_batch_ids: dict[str, int]) -> None:
        if (latest_version := self._latest_number()) != self._number:
            raise FileExistsError(
                f"another writer has stored {self._state_path(latest_version)}"
            )
        manifest = {
            "tables": self._tables,
            "streams": stream_batch_ids,
            "properties": self.properties,
        }
        path = self._state_path(latest_version + 1)
        self._states.append(
            filesystem.publish_text(self.spark, path, json.dumps(manifest))
        )
        self._number, self._streams = latest_version + 1, stream_batch_ids

    def _load(self) -> None:
        self._number = self._latest_number()
        manifest = {"tables": {}, "streams": {}, "properties": {}}
        if self._number:
            manifest = json.loads(
                filesystem.read_text(self.spark, self._state_path(self._number))
            )
        self._tables = {
            name: _TableState(schema, [_Layer(*layer) for layer in layers])
            for name, (schema, layers) in manifest["tables"].items()
        }
        self._pending: dict[Table, DataFrame] = {}
        self._streams: dict[str, int] = manifest["streams"]
        self.properties: dict[str, Any] = manifest["properties"]
