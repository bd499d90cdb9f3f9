"""Size-balanced sharding by range partitioning on sampled splitters, using only the DataFrame API.

Records are ordered by a sort key and start in a single range. Each oversized range is split at the
quantiles of a size-weighted sample of its keys, until exact counts show that none is oversized. The
resulting small ranges are assigned in order to shards, and within a shard to tasks of bounded size.
Records of a skewed key that alone exceeds the range limit first get a tiebreaker, so that they can
be split too.
"""

import math
from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count_if,
    explode_outer,
    expr,
    floor,
    get,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    octet_length,
    row_number,
    shiftrightunsigned,
    sort_array,
    struct,
    when,
    xxhash64,
)

from shelfmate.llm.corpus import among, unique_column_names, without
from shelfmate.sources.scratch import Sized, materialize

# Bytes per record for the length prefix that precedes its text.
RECORD_OVERHEAD = 8

RANGES_PER_SHARD = 64
TASK_BYTES = 256 << 20
# Every task holds all splitters; there are at most about twice this many.
MAX_RANGES = 1 << 18

# One pass splits a range into at most MAX_PIECES subranges, which also bounds its sample size.
MAX_PIECES = 128
SAMPLES_PER_PIECE = 32


def record_size() -> Column:
    """Return the UTF-8 byte length of a document's text (0 if null) plus the record overhead."""
    return coalesce(octet_length("text"), lit(0)).cast("bigint") + RECORD_OVERHEAD


def content_sort_key(seed: int = 0) -> Column:
    """Return a pseudorandom sort key that keeps identical texts adjacent and breaks ties by id."""
    return struct(xxhash64(lit(seed), "text").alias("text"), col("doc_id").alias("id"))


def shard_documents(docs: DataFrame, n_shards: int, seed: int = 0) -> DataFrame:
    """Add ``shard`` and ``slot``, ordering by ``content_sort_key`` and balancing by record size."""
    return assign_shards(docs, n_shards, content_sort_key(seed), record_size())


def assign_shards(
    records: DataFrame, n_shards: int, key: Column, size: Column
) -> DataFrame:
    """Add ``shard`` (zero-based, in ``key`` order) and ``slot`` (consecutive from 0 per shard).

    A shard's size differs from the mean by at most 1/64 of the mean plus the largest record.
    Records with equal keys stay together, and count as one record in that bound, as long as they
    fit in one range (at most 1/64 of the mean). Larger groups, including duplicate rows, are split
    in read order. Null keys sort first, and a size that is null or below 1 counts as 1. Some shards
    are empty if there are too few records.
    """
    if n_shards < 1:
        raise ValueError("there must be at least one shard")
    range_col, sort_col, weight_col, task_col, pos_col = unique_column_names(
        records, "part", "sort_key", "weight", "task", "place"
    )
    sort_key = struct(key.alias("value"), lit(0).cast("bigint").alias("tie"))
    records = records.withColumns(
        {sort_col: sort_key, weight_col: greatest(size, lit(1))}
    )
    key_stats = materialize(
        records.select(col(sort_col).alias("key"), col(weight_col).alias("size"))
        .groupBy("key")
        .agg(F.sum("size").alias("size"), F.count("*").alias("rows")),
        total=F.sum("size"),
        largest_tie=F.max(when(col("rows") > 1, col("size"))),
    )
    total_size = key_stats.figures["total"] or 1
    n_ranges = min(
        MAX_RANGES, max(n_shards * RANGES_PER_SHARD, math.ceil(total_size / TASK_BYTES))
    )
    size_limit = total_size / n_ranges
    key_sizes = key_stats.frame
    if (key_stats.figures["largest_tie"] or 0) > size_limit:
        records, key_sizes = _split_skewed_keys(
            records, sort_col, weight_col, key_sizes, size_limit
        )
    splitters, range_stats = _find_balanced_splitters(key_sizes, total_size, size_limit)

    tasks_per_shard = math.ceil(min(total_size / TASK_BYTES, MAX_RANGES) / n_shards)
    assignments = materialize(
        _assign_ranges_to_shards(
            range_stats.frame, total_size, n_shards, tasks_per_shard
        )
    )
    lookup = assignments.as_lookup().toDF(range_col, task_col, pos_col)
    assigned = _with_range_index(
        records.drop(weight_col), sort_col, splitters, range_col
    ).join(lookup, range_col)
    partitioned = assigned.repartitionById(n_shards * tasks_per_shard, task_col)
    offset = (
        row_number().over(Window.partitionBy(task_col, range_col).orderBy(sort_col)) - 1
    )
    shard_cols = {
        "shard": col(pos_col)["shard"],
        "slot": col(pos_col)["first_slot"] + offset,
    }
    return partitioned.withColumns(shard_cols).drop(
        range_col, sort_col, task_col, pos_col
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write Parquet partitioned by shard, with consecutive slots per file. ``path`` must be new."""
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )


def _split_skewed_keys(
    records: DataFrame,
    sort_col: str,
    weight_col: str,
    keys: DataFrame,
    size_limit: float,
) -> tuple[DataFrame, DataFrame]:
    """Add a tiebreaker to duplicate keys over ``size_limit``. Return the updated records and keys.

    The affected records are materialized so that a retried task sees the same tiebreakers.
    """
    is_skewed = (col("rows") > 1) & (col("size") > size_limit)
    key = col(sort_col)
    skewed_keys = materialize(keys.filter(is_skewed).select("key"))
    salted_key = key.withField("tie", monotonically_increasing_id())
    salted = materialize(
        among(records, key, skewed_keys).withColumn(sort_col, salted_key)
    ).frame
    return (
        without(records, key, skewed_keys).union(salted),
        keys.filter(~is_skewed).union(salted.select(sort_col, weight_col, lit(1))),
    )


def _find_balanced_splitters(
    keys: DataFrame, total_size: int, size_limit: float
) -> tuple[Sized, Sized]:
    """Split ranges until each fits ``size_limit``, excluding its largest key.

    Return the splitters and the per-range size statistics.
    """
    # The largest key cannot be split and must not inflate the subrange size for the other keys.
    splittable = col("load") - col("largest")
    is_oversized = splittable > size_limit
    pending = keys.withColumns({"part": lit(0), "divisible": lit(total_size)})
    previous = keys.select("key").limit(0)
    for attempt in count():
        splitters = materialize(
            previous.union(_sampled_quantiles(pending, size_limit, attempt))
        )
        indexed_keys = _with_range_index(keys, "key", splitters, "part")
        stats = materialize(
            indexed_keys.groupBy("part").agg(
                F.sum("size").alias("load"),
                F.max("size").alias("largest"),
                F.sum("rows").alias("rows"),
            ),
            overfull=count_if(is_oversized),
        )
        if not stats.figures["overfull"]:
            return splitters, stats
        to_split = (
            stats.as_lookup()
            .filter(is_oversized)
            .select("part", splittable.alias("divisible"))
        )
        previous = splitters.frame
        pending = indexed_keys.join(to_split, "part")


def _sampled_quantiles(keys: DataFrame, size_limit: float, seed: int) -> DataFrame:
    """Return keys that split each ``part`` into equal subranges, targeting half of ``size_limit``.

    Keys are sampled with probability proportional to size, then inverse-probability weighted.
    """
    target_size = greatest(lit(size_limit / 2), col("divisible") / MAX_PIECES)
    stride = target_size / SAMPLES_PER_PIECE
    uniform = shiftrightunsigned(xxhash64(lit(seed), "key"), 11) / float(1 << 53)
    sample = keys.filter(uniform * stride < col("size"))
    weight = greatest(col("size"), stride)
    cumulative = F.sum(weight).over(Window.partitionBy("part").orderBy("key"))
    is_boundary = floor(cumulative / target_size) > floor(
        (cumulative - weight) / target_size
    )
    return sample.withColumn("crosses", is_boundary).filter("crosses").select("key")


def _with_range_index(
    df: DataFrame, key_col: str, splitters: Sized, range_col: str
) -> DataFrame:
    """Add ``range_col``, the number of splitters less than the key, using binary search."""
    sorted_splitters = splitters.frame.agg(sort_array(collect_list("key"))).scalar()
    df = df.withColumn(range_col, lit(0))
    for power in reversed(range(splitters.rows.bit_length())):
        candidate = col(range_col) + (1 << power)
        is_below_key = get(sorted_splitters, candidate - 1) < col(key_col)
        df = df.withColumn(
            range_col, when(is_below_key, candidate).otherwise(col(range_col))
        )
    # The planner traces join keys back through projections, which would triple the expression at
    # every step. A generator acts as an optimization barrier.
    return df.withColumn(range_col, explode_outer(array(range_col)))


def _assign_ranges_to_shards(
    stats: DataFrame, total_size: int, n_shards: int, tasks_per_shard: int
) -> DataFrame:
    """Assign each range to a task and shard by its midpoint, and compute its first slot.

    There are few ranges, so the unpartitioned window is safe.
    """
    n_tasks = n_shards * tasks_per_shard
    midpoint = F.sum("load").over(Window.orderBy("part")) - col("load") / 2
    first_slot = F.sum("rows").over(Window.partitionBy("shard").orderBy("part")) - col(
        "rows"
    )
    return (
        stats.withColumn(
            "task", least(floor(midpoint / total_size * n_tasks), lit(n_tasks - 1))
        )
        .withColumn("shard", expr(f"int(task div {tasks_per_shard})"))
        .withColumn("first_slot", first_slot)
        .selectExpr("part", "int(task) AS task", "struct(shard, first_slot) AS place")
    )
