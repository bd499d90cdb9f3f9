"""Mix sources to target weights using a low-discrepancy schedule of fixed-size word blocks.

Each source's documents are reshuffled every epoch and concatenated until they reach the source's
target word count. The resulting stream is split into blocks. The schedule has one slot per block:
the slot's point in a golden-ratio sequence is mapped through the cumulative weights to select a
source, and a source's n-th slot receives its n-th block. As a result, the weights hold for any
contiguous range of slots as well as for the schedule as a whole.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import cycle

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    sqrt,
    struct,
    xxhash64,
)

from shelfmate.llm.corpus import number_duplicates, running_total, unique_column_names
from shelfmate.llm.texts import Texts, make_text_udf
from shelfmate.sources.scratch import materialize, task_count

Weights = Mapping[str | None, float]

BLOCK_WORDS = 1024

# Planning builds one row per source on the driver and broadcasts it, so larger mixes are rejected.
MAX_SOURCES = 200_000

_NUM_STEP_CANDIDATES = 64

# Composite key that uniquely identifies an input row.
_ROW_KEY = ("source", "doc_id", "version", "copy")


@dataclass(frozen=True)
class MixPlan:
    """Sampling plan for a data mix.

    ``documents`` holds each input row's ``doc_id``, ``source`` and ``size`` in words, along with
    its source's ``source_size`` and ``target``.

    ``schedule`` has one row per document span within a block: ``words`` words of ``doc_id`` from
    ``source``, starting at ``first_word``, are placed at word ``offset`` of ``slot`` in the given
    ``epoch``. All indices are zero-based.

    In both tables, ``version`` (a hash of the text) distinguishes texts that share an id, and
    ``copy`` distinguishes duplicate rows.
    """

    documents: DataFrame
    schedule: DataFrame


def plan_mix(
    docs: DataFrame,
    weights: Weights | Callable[[list[str | None]], Weights],
    share: float = 1.0,
    max_epochs: float = 3,
    block_words: int = BLOCK_WORDS,
    seed: int = 0,
) -> MixPlan:
    """Build a deterministic plan for a mix of ``share`` times the corpus word count.

    ``weights`` maps sources to weights, or is a function that builds that mapping from the sorted
    sources. Null is a separate source and sorts last. Each source is capped at ``max_epochs``
    epochs, and any shortfall is redistributed to the others by weight. Targets are met to the exact
    word, so a source's last block may be partial. Unweighted sources and texts with no words are
    not sampled. Duplicate rows are counted separately.
    """
    spark = docs.sparkSession
    word_count = make_text_udf(_count_words, "bigint")("text").alias("size")
    doc_sizes = materialize(docs.select(_entry().alias("entry"), word_count)).frame
    duplicate_keys = materialize(
        doc_sizes.groupBy("entry").count().filter("count > 1").select("entry")
    )
    numbered = number_duplicates(
        doc_sizes, col("entry"), duplicate_keys, "copy"
    ).select("entry.*", "copy", "size")
    source_sizes, doc_counts = _measure_sources(
        doc_sizes.select("entry.source", "size")
    )
    weights = weights(list(source_sizes)) if callable(weights) else weights
    targets = capped_targets(
        source_sizes, weights, Fraction(share) * sum(source_sizes.values()), max_epochs
    )
    block_counts = [
        math.ceil(Fraction(math.floor(targets[source]), block_words))
        for source in source_sizes
    ]
    streams = _build_stream_table(
        spark, source_sizes, doc_counts, targets, block_counts
    )

    documents = numbered.join(broadcast(streams), col("source").eqNullSafe(col("name")))
    spans = _split_into_blocks(documents, block_words, seed)
    schedule = spans.join(
        _assign_slots(streams, sum(block_counts), len(source_sizes)),
        ["stream", "block"],
    )
    return MixPlan(
        documents.select(*_ROW_KEY, "size", "source_size", "target"),
        schedule.select("slot", "offset", *_ROW_KEY, "epoch", "first_word", "words"),
    )


def with_sampled_word_counts(plan: MixPlan) -> DataFrame:
    """Return ``plan.documents`` with ``taken``, the words sampled per row across all epochs."""
    spans = plan.schedule.select(*_ROW_KEY, "words")
    return (
        plan.documents.unionByName(spans, allowMissingColumns=True)
        .groupBy(*_ROW_KEY)
        .agg(
            F.sum("size").alias("size"),
            F.max("source_size").alias("source_size"),
            F.max("target").alias("target"),
            coalesce(F.sum("words"), lit(0)).alias("taken"),
        )
    )


def apply_mix(docs: DataFrame, plan: MixPlan) -> DataFrame:
    """Emit each row once per epoch that samples from it, with its full text and all columns."""
    key_col, epochs_col, copy_col = unique_column_names(docs, "row", "times", "copy")
    plan_key = struct("source", "doc_id", "version")
    duplicate_keys = materialize(
        plan.documents.filter("copy = 1").select(plan_key.alias("entry"))
    )

    def build_join_key(entry: Column, copy_number_col: str) -> Column:
        return struct(col("doc_id"), xxhash64(entry, copy_number_col).alias("rest"))

    per_row = plan.schedule.groupBy(build_join_key(plan_key, "copy").alias("row"))
    epoch_counts = materialize(per_row.agg((F.max("epoch") + 1).alias("times")))
    sampled = number_duplicates(docs, _entry(), duplicate_keys, copy_col).join(
        epoch_counts.as_lookup().toDF(key_col, epochs_col),
        build_join_key(_entry(), copy_col) == col(key_col),
    )
    return sampled.withColumn(copy_col, explode(sequence(lit(1), epochs_col))).drop(
        key_col, epochs_col, copy_col
    )


def cyclic_weights(pattern: Sequence[float]) -> Callable[[list[str | None]], Weights]:
    """Return a function that assigns weights by cycling ``pattern`` over the sorted sources."""
    return lambda sources: dict(zip(sources, cycle(pattern)))


def capped_targets(
    source_sizes: Mapping[str | None, int],
    weights: Weights,
    budget: Fraction,
    max_epochs: float,
) -> dict[str | None, Fraction]:
    """Allocate the budget by weight, starting with the sources that hit their epoch cap first."""
    active_weights = {
        name: Fraction(weights[name])
        for name in source_sizes
        if weights.get(name, 0) > 0
    }
    targets = dict.fromkeys(source_sizes, Fraction(0))
    remaining_weight = sum(active_weights.values())
    for name in sorted(
        active_weights, key=lambda name: source_sizes[name] / active_weights[name]
    ):
        uncapped_target = budget * active_weights[name] / remaining_weight
        targets[name] = min(uncapped_target, Fraction(max_epochs) * source_sizes[name])
        budget -= targets[name]
        remaining_weight -= active_weights[name]
    return targets


def golden_ratio_step(num_slots: int) -> int:
    """Return a golden-ratio step that visits every point modulo ``num_slots`` exactly once.

    Among the coprime candidates near the ideal step, choose the one with the smallest sum of
    continued fraction coefficients, since it spreads the points most evenly.
    """

    def continued_fraction_sum(step: int) -> float:
        dividend, total = num_slots, 0
        while step:
            total, dividend, step = total + dividend // step, step, dividend % step
        return total if dividend == 1 else math.inf

    ideal_step = (math.isqrt(5 * num_slots * num_slots) - num_slots) // 2
    candidates = range(
        max(1, ideal_step - _NUM_STEP_CANDIDATES), ideal_step + _NUM_STEP_CANDIDATES
    )
    return min(
        candidates,
        key=lambda step: (continued_fraction_sum(step), abs(step - ideal_step)),
    )


def _entry() -> Column:
    source = col("source").cast("string").alias("source")
    return struct(source, col("doc_id"), xxhash64("text").alias("version"))


def _count_words(texts: Texts) -> pa.Array:
    return pa.array(np.diff(texts.words().offsets))


def _measure_sources(doc_sizes: DataFrame) -> tuple[dict[str | None, int], list[int]]:
    """Return the word count and document count of each source, sorted by source."""
    totals = doc_sizes.groupBy("source").agg(F.sum("size"), count("*"))
    rows = totals.orderBy(asc_nulls_last("source")).limit(MAX_SOURCES + 1).collect()
    if len(rows) > MAX_SOURCES:
        raise ValueError(f"a mix can have at most {MAX_SOURCES} sources")
    return {source: num_words for source, num_words, _ in rows}, [
        num_docs for _, _, num_docs in rows
    ]


def _build_stream_table(
    spark: SparkSession,
    source_sizes: Mapping[str | None, int],
    doc_counts: list[int],
    targets: Mapping[str | None, Fraction],
    block_counts: list[int],
) -> DataFrame:
    """Build one row per source, assigning it one point per block starting at ``first_point``."""
    int_columns = {
        "stream": range(len(source_sizes)),
        "source_size": source_sizes.values(),
        "documents": doc_counts,
        "length": map(math.floor, targets.values()),
        "blocks": block_counts,
        "first_point": np.cumsum([0, *block_counts])[:-1],
    }
    columns = {
        name: pa.array(list(values), pa.int64()) for name, values in int_columns.items()
    }
    columns["name"] = pa.array(list(source_sizes), pa.string())
    columns["target"] = pa.array(map(float, targets.values()), pa.float64())
    return spark.createDataFrame(pa.table(columns))


def _assign_slots(streams: DataFrame, num_slots: int, num_sources: int) -> DataFrame:
    """Assign each ``slot`` to a ``stream``, with its rank within that stream as ``block``."""
    spark = streams.sparkSession
    # Match points to sources with a binned range join, using roughly one bin per source.
    bin_size = num_slots // max(1, num_sources) + 1
    bins = f"sequence(first_point div {bin_size}, (first_point + blocks - 1) div {bin_size})"
    binned_streams = streams.filter("blocks > 0").withColumn(
        "cell", explode(expr(bins))
    )
    modulus = max(1, num_slots)
    point = f"bigint(CAST(id AS decimal(19, 0)) * {golden_ratio_step(modulus)} % {modulus}) AS point"
    assigned = (
        spark.range(num_slots, numPartitions=task_count(spark, num_slots))
        .selectExpr("id AS slot", point, f"id div {math.isqrt(modulus)} AS stretch")
        .withColumn("cell", expr(f"point div {bin_size}"))
        .join(broadcast(binned_streams), "cell")
        .filter("point >= first_point AND point < first_point + blocks")
        .select("stream", "stretch", "slot")
    )
    ranked = running_total(assigned, ["stream"], ["stretch", "slot"], lit(1), "block")
    return ranked.drop("stretch")


def _split_into_blocks(documents: DataFrame, block_words: int, seed: int) -> DataFrame:
    """Return the document spans that make up each ``block`` of each ``stream``."""
    epochs = expr("sequence(0, int((length - 1) div source_size))")
    shuffled = (
        documents.filter("size > 0 AND length > 0")
        .withColumn("epoch", explode(epochs))
        .withColumn("draw", xxhash64(lit(seed), "epoch", *_ROW_KEY))
        .withColumn("stretch", pmod("draw", ceil(sqrt("documents"))))
    )
    sort_cols = ["stretch", "draw", *_ROW_KEY]
    with_offsets = (
        running_total(shuffled, ["stream", "epoch"], sort_cols, col("size"), "before")
        .withColumn("start", expr("epoch * source_size + before"))
        .withColumn("stop", expr("least(start + size, length)"))
        .filter("start < stop")
    )
    blocks = expr(f"sequence(start div {block_words}, (stop - 1) div {block_words})")
    span_start = f"greatest(start, block * {block_words})"
    return with_offsets.withColumn("block", explode(blocks)).selectExpr(
        "stream",
        "block",
        *_ROW_KEY,
        "epoch",
        f"{span_start} - block * {block_words} AS offset",
        f"{span_start} - start AS first_word",
        f"least(stop, (block + 1) * {block_words}) - {span_start} AS words",
    )
