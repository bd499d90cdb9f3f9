"""Interpolated modified Kneser-Ney language model over byte n-grams (Chen and Goodman, 1998).

Spark computes the n-gram counts, the continuation counts, and the counts of counts used to estimate
the three discounts per order. No pruning is applied. The model is a table of shards, each holding a
sorted array of hashes and a parallel array of values: a discounted probability per n-gram and an
interpolation weight per context. A separate model is fitted per ``scope``, such as a language.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    element_at,
    explode,
    expr,
    least,
    lit,
    try_divide,
    when,
)

from shelfmate.llm import arrays
from shelfmate.llm.counting import TokenValues, context_shard, count_tokens, shard_count
from shelfmate.llm.texts import last_bytes_mask
from shelfmate.sources.scratch import Sized, materialize

ORDER = 5
MAX_ORDER = 7
SYMBOLS = 256

# Discounts for counts of 1, 2 and 3+, used when there are too few n-grams to estimate them.
FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)

# The top byte of a key holds the n-gram order. Context keys also set this flag in that byte.
_CONTEXT_FLAG = 0x80
_SCORED_SCHEMA = (
    "scope bigint, token bigint, count bigint, log10 double, backoff_log10 double"
)


@dataclass(frozen=True)
class Model:
    """A fitted model. ``table`` has one row of ``hashes`` and ``values`` per scope and shard."""

    order: int
    shards: int
    table: DataFrame


def count_ngrams(docs: DataFrame, scope: Column, order: int = ORDER) -> Sized:
    """Return the ``count`` of each byte n-gram (``token``) per ``scope``."""
    if not 1 <= order <= MAX_ORDER:
        raise ValueError(f"the order must be from 1 to {MAX_ORDER}")
    partial_counts = count_tokens(docs, lambda texts: texts.byte_grams(order), scope)
    return materialize(
        partial_counts.groupBy("scope", "token").agg(F.sum("count").alias("count"))
    )


def fit_model(ngrams: Sized, order: int = ORDER) -> Model:
    """Fit a model to the output of ``count_ngrams``, which must use the same ``order``."""
    counts = materialize(_with_continuation_counts(ngrams.frame, order))
    num_shards = shard_count(counts)
    discount = element_at("discounts", least(col("count"), lit(3)).cast("int"))
    # Every shard needs the unigrams and bigrams (at most 256 * 257 entries), so replicate them.
    shard_ids = when(col("n") > 2, array(context_shard(num_shards)))
    table = (
        counts.frame.join(
            materialize(_estimate_discounts(counts.frame)).as_lookup(), ["scope", "n"]
        )
        .select("scope", "n", "token", "count", discount.alias("discount"))
        .withColumn(
            "shard",
            explode(shard_ids.otherwise(expr(f"sequence(0, {num_shards - 1})"))),
        )
        .groupBy("scope", "shard")
        .applyInArrow(
            _pack_shard, "scope bigint, shard int, hashes binary, values binary"
        )
    )
    return Model(order, num_shards, table)


def byte_probabilities(model: Model, ngrams: Sized, scope: Column) -> TokenValues:
    """Compute the ``log10`` probability of the last byte of each counted n-gram.

    ``backoff_log10`` is the same probability without the highest order. It depends only on
    continuation counts, so duplicate texts do not affect it. The n-grams may differ from the
    training n-grams. An unseen scope falls back to a uniform distribution over bytes.
    """
    order = model.order

    def score_ngrams(queries: pa.Table, shard: pa.Table) -> pa.Table:
        hashes, values = (
            b"".join(shard[name].to_pylist()) for name in ("hashes", "values")
        )
        index = arrays.SortedHashes.of(np.frombuffer(hashes, np.uint64))
        tokens = queries["token"].to_numpy().view(np.uint64)
        *_, backoff_probs, probs = _interpolate(
            index, np.frombuffer(values), tokens, order
        )
        scored = queries.drop_columns("shard").append_column(
            "log10", pa.array(np.log10(probs))
        )
        return scored.append_column("backoff_log10", pa.array(np.log10(backoff_probs)))

    table = (
        ngrams.frame.withColumn("shard", context_shard(model.shards))
        .groupBy("scope", "shard")
        .cogroup(model.table.groupBy("scope", "shard"))
        .applyInArrow(score_ngrams, _SCORED_SCHEMA)
    )
    return TokenValues(lambda texts: texts.byte_grams(order), scope, materialize(table))


def _with_continuation_counts(ngrams: DataFrame, order: int) -> DataFrame:
    """Append continuation counts (distinct preceding bytes) for each order ``n`` below ``order``."""
    extended_suffix = expr("token & (shiftleft(1L, 8 * n + 8) - 1) AS token")
    suffix = expr("token & (shiftleft(1L, 8 * n) - 1) AS token")
    continuations = (
        ngrams.withColumn("n", explode(lit(list(range(1, order))).cast("array<int>")))
        .select("scope", "n", extended_suffix)
        .distinct()
        .groupBy("scope", "n", suffix)
        .count()
    )
    return ngrams.withColumn("n", lit(order)).unionByName(continuations)


def _estimate_discounts(counts: DataFrame) -> DataFrame:
    count_of_counts = [count_if(col("count") == k) for k in range(5)]
    scale = try_divide(count_of_counts[1], count_of_counts[1] + 2 * count_of_counts[2])

    def estimate_discount(k: int) -> Column:
        estimate = k - (k + 1) * scale * try_divide(
            count_of_counts[k + 1], count_of_counts[k]
        )
        is_valid = (estimate > 0) & (estimate < k)
        return when(is_valid, estimate).otherwise(FALLBACK_DISCOUNTS[k - 1])

    return counts.groupBy("scope", "n").agg(
        array(*map(estimate_discount, (1, 2, 3))).alias("discounts")
    )


def _pack_shard(shard: pa.Table) -> pa.Table:
    orders, tokens = (
        shard[name].to_numpy().astype(np.uint64) for name in ("n", "token")
    )
    ngram_keys = orders << 56 | tokens
    sort_idx = np.argsort(ngram_keys)
    ngram_keys = ngram_keys[sort_idx]
    counts = shard["count"].to_numpy()[sort_idx]
    discounts = shard["discount"].to_numpy()[sort_idx]
    contexts = _context_keys(ngram_keys)
    offsets = arrays.run_offsets(arrays.changes(contexts))
    totals = arrays.segment_sums(counts, offsets)
    probs = (counts - discounts) / np.repeat(totals, np.diff(offsets))
    weights = arrays.segment_sums(discounts, offsets) / totals

    hashes = arrays.mix64(np.concatenate((ngram_keys, contexts[offsets[:-1]])))
    sort_idx = np.argsort(hashes)
    packed = shard.select(["scope", "shard"])[:1]
    packed = packed.append_column("hashes", pa.array([hashes[sort_idx].tobytes()]))
    return packed.append_column(
        "values", pa.array([np.append(probs, weights)[sort_idx].tobytes()])
    )


def _interpolate(
    index: arrays.SortedHashes, values: np.ndarray, tokens: np.ndarray, order: int
) -> list[np.ndarray]:
    """Return the interpolated probabilities per order, starting with the uniform distribution."""
    probs = np.append(values, 0.0)
    weights = np.append(values, 1.0)
    probs_by_order = [np.full(len(tokens), 1 / SYMBOLS)]
    for n in range(1, order + 1):
        ngram_keys = tokens & last_bytes_mask(n) | n << 56
        weight = weights[index.find(arrays.mix64(_context_keys(ngram_keys)))]
        probs_by_order.append(
            probs[index.find(arrays.mix64(ngram_keys))] + weight * probs_by_order[-1]
        )
    return probs_by_order


def _context_keys(ngram_keys: np.ndarray) -> np.ndarray:
    return (ngram_keys >> 56 | _CONTEXT_FLAG) << 56 | (
        ngram_keys & last_bytes_mask(7)
    ) >> 8
