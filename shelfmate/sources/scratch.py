"""Intermediate tables in the cluster's shared checkpoint directory.

Materializing a DataFrame truncates its lineage, protects it from executor loss, and measures its
size. That size determines whether it can be broadcast and how many tasks should process it.
"""

import math
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass, field, replace
from functools import cache
from typing import Any

from pyspark.sql import Column, DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql.functions import count, expr
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    NumericType,
    StringType,
    StructField,
    StructType,
)

from shelfmate.session import SKEW_JOIN_CONF, is_local, set_conf_defaults
from shelfmate.sources.filesystem import OwnedFolder

BROADCAST_BYTES_CONF = "spark.shelfmate.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 64 << 20

MIN_ROWS_PER_TASK = 25_000
MAX_ROWS_PER_TASK = 5_000_000
MAX_TASKS = 200_000

# Columns with too many distinct values to benefit from dictionary encoding.
HIGH_CARDINALITY_COLUMNS = (
    "uid",
    "numeric_uid",
    "member",
    "similarity",
    "vector_pairs",
)

_WORD_BYTES = 8
_active_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


@dataclass(frozen=True)
class Sized:
    """A file-backed DataFrame with its row count and in-memory size in bytes."""

    frame: DataFrame
    rows: int
    bytes: int
    figures: dict[str, Any] = field(default_factory=dict)

    def as_lookup(self) -> DataFrame:
        """Return the DataFrame with a hint for use as the lookup side of a join.

        Use a broadcast join if the measured size allows, so hot keys on the other side cause no
        skew. Otherwise use a sort-merge join; because this side is a plain scan, AQE can split
        skewed partitions. Deduplicate the other side before a semi join, not after: Spark pushes
        a broadcast join below the deduplication automatically.
        """
        if self.fits_broadcast():
            return self.frame.hint("broadcast")
        set_conf_defaults(self.frame.sparkSession, SKEW_JOIN_CONF)
        return self.frame.hint("merge")

    def remeasured(self) -> "Sized":
        """Recompute stats after ``narrow`` if the upper bound exceeds the broadcast threshold."""
        return self if self.fits_broadcast() else compute_table_stats(self.frame)

    def narrow(self, transform: Callable[[DataFrame], DataFrame]) -> "Sized":
        """Apply a filter, projection or rename, keeping the existing stats as upper bounds."""
        return replace(self, frame=transform(self.frame))

    def distinct(self, *columns: str) -> "Sized":
        return self.narrow(lambda rows: rows.select(*columns).distinct())

    def spread(self, *keys: str, fan_out: float) -> DataFrame:
        """Repartition by ``keys`` before a step that emits about ``fan_out`` rows per input row.

        Spark sizes tasks by their input, so the step would otherwise have too little parallelism.
        """
        num_partitions = task_count(self.frame.sparkSession, self.rows * fan_out)
        return self.frame.repartition(num_partitions, *keys)

    def fits_broadcast(self) -> bool:
        conf = self.frame.sparkSession.conf
        return self.bytes <= int(
            conf.get(BROADCAST_BYTES_CONF, str(DEFAULT_BROADCAST_BYTES))
        )


def task_count(spark: SparkSession, rows: float) -> int:
    """Return a task count for ``rows`` rows that utilizes the cluster and keeps tasks small."""
    parallelism = min(
        spark.sparkContext.defaultParallelism, math.ceil(rows / MIN_ROWS_PER_TASK)
    )
    return min(MAX_TASKS, max(1, parallelism, math.ceil(rows / MAX_ROWS_PER_TASK)))


def materialize(frame: DataFrame, **metrics: Column) -> Sized:
    """Write a DataFrame to a scratch table, computing the ``metrics`` aggregates during the write."""
    return write_with_stats(frame, new_folder(frame.sparkSession), **metrics)


def write_with_stats(frame: DataFrame, path: str, **metrics: Column) -> Sized:
    """Overwrite a Parquet directory and read it back with the stats observed during the write."""
    observation = Observation()
    parquet_writer(
        frame.observe(observation, *_build_metric_columns(frame, metrics))
    ).save(path)
    return _sized_from_metrics(
        frame.sparkSession.read.schema(frame.schema).parquet(path), observation.get
    )


def write_and_count(frame: DataFrame, path: str) -> int:
    """Overwrite a Parquet directory and return the number of rows written."""
    observation = Observation()
    parquet_writer(frame.observe(observation, expr("count(*) AS rows"))).save(path)
    return observation.get["rows"]


def parquet_writer(frame: DataFrame) -> DataFrameWriter:
    """Return an overwrite-mode writer with dictionary encoding off for high-cardinality columns."""
    options = {
        f"parquet.enable.dictionary#{name}": False for name in HIGH_CARDINALITY_COLUMNS
    }
    return frame.write.format("parquet").mode("overwrite").options(**options)


def compute_table_stats(table: DataFrame, **metrics: Column) -> Sized:
    """Compute the row count, size and extra ``metrics`` of an already materialized table."""
    return _sized_from_metrics(
        table, table.agg(*_build_metric_columns(table, metrics)).first().asDict()
    )


def total_bytes(columns: Iterable[StructField]) -> Column:
    """Return an aggregate expression estimating the total in-memory size of ``columns``."""
    row_bytes = " + ".join(
        _bytes_sql(f"`{column.name}`", column.dataType) for column in columns
    )
    return expr(f"coalesce(sum({_WORD_BYTES}L + {row_bytes}), 0)")


def new_folder(spark: SparkSession) -> str:
    """Return a unique path, cleaned up when the enclosing ``scratch_scope`` or application ends."""
    parent = _active_scope.get() or _application_folder(spark, shared_folder(spark))
    return f"{parent}/{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch tables created inside the block on exit."""
    folder = OwnedFolder(spark, shared_folder(spark))
    token = _active_scope.set(folder.path)
    try:
        yield
    finally:
        _active_scope.reset(token)
        folder.remove()


def shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may go without one."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    return f"file:{tempfile.gettempdir()}"


@cache
def _application_folder(spark: SparkSession, parent: str) -> str:
    folder = OwnedFolder(spark, parent)
    folder.remove_on_exit()
    return folder.path


def _sized_from_metrics(frame: DataFrame, metric_values: dict[str, Any]) -> Sized:
    metrics = dict(metric_values)
    return Sized(frame, metrics.pop("rows"), metrics.pop("bytes"), metrics)


def _build_metric_columns(frame: DataFrame, metrics: dict[str, Column]) -> list[Column]:
    metrics = {"rows": count("*"), "bytes": total_bytes(frame.schema), **metrics}
    return [metric.alias(name) for name, metric in metrics.items()]


def _bytes_sql(value: str, kind: DataType) -> str:
    """Build a SQL expression for a value's in-memory size in bytes, including padding."""
    if isinstance(kind, (StringType, BinaryType)):
        size_expr = f"octet_length({value})"
    elif isinstance(kind, StructType):
        size_expr = " + ".join(
            _bytes_sql(f"{value}.`{subfield.name}`", subfield.dataType)
            for subfield in kind
        )
    elif isinstance(kind, ArrayType) and isinstance(kind.elementType, NumericType):
        size_expr = f"{_WORD_BYTES} * array_size({value})"
    elif isinstance(kind, ArrayType):
        size_expr = f"aggregate({value}, 0L, (n, item) -> n + {_bytes_sql('item', kind.elementType)})"
    else:
        return str(_WORD_BYTES)
    return f"({2 * _WORD_BYTES} + coalesce({size_expr}, 0))"
