"""Count the tokens in a corpus and sum per-token values over each document.

A language model is represented as a lookup table with a value for every distinct token, here a word
or a byte n-gram. That table grows with the corpus, so only its most frequent entries are broadcast,
up to a fixed limit. They cover nearly all occurrences and every hot key. The remaining tokens are
looked up with a shuffle join, so the sums always include every token.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    floor,
    log2,
    monotonically_increasing_id,
    pmod,
    shiftright,
    struct,
    xxhash64,
)

from shelfmate.llm import arrays
from shelfmate.llm.texts import Texts, Tokens, chunks, last_bytes_mask, make_text_udf
from shelfmate.sources.scratch import Sized, materialize, task_count

Tokenizer = Callable[[Texts], Tokens]

BROADCAST_TOKENS_CONF = "spark.shelfmate.broadcastTokens"
DEFAULT_BROADCAST_TOKENS = 1 << 20

GRAMS_PER_SHARD = 1 << 19
_MAX_BUFFERED_COUNTS = 1 << 21


@dataclass(frozen=True)
class TokenValues:
    """A lookup table of ``scope``, ``token``, its corpus ``count``, and additional value columns.

    A document's tokens are looked up under its ``scope``, a bigint such as a hash of its language.
    """

    tokenize: Tokenizer
    scope: Column
    table: Sized

    @property
    def names(self) -> list[str]:
        return [
            name
            for name in self.table.frame.columns
            if name not in ("scope", "token", "count")
        ]


def count_tokens(docs: DataFrame, tokenize: Tokenizer, scope: Column) -> DataFrame:
    """Return partial counts as ``scope``, ``token`` and ``count``, for the caller to aggregate."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scopes = batch["scope"].to_numpy()
            for scope_id in np.unique(scopes):
                for tokens, counts in _partial_token_counts(
                    batch["text"].filter(scopes == scope_id), tokenize
                ):
                    yield pa.record_batch(
                        [np.full(len(tokens), scope_id), tokens.view(np.int64), counts],
                        ["scope", "token", "count"],
                    )

    scoped_docs = docs.select(scope.cast("bigint").alias("scope"), "text")
    return scoped_docs.mapInArrow(
        count_partition, "scope bigint, token bigint, count bigint"
    )


def sum_token_values(
    docs: DataFrame, keep_cols: Sequence[Column | str], **lookups: TokenValues
) -> DataFrame:
    """Return each row's ``keep_cols`` and, per lookup, a struct of its sums and ``tokens`` count."""
    sum_cols, rare_tables = [], {}
    for name, lookup in lookups.items():
        is_frequent = _broadcast_token_filter(lookup.table)
        frequent_tokens = lookup.table.frame
        if is_frequent is not None:
            frequent_tokens, rare_tables[name] = frequent_tokens.filter(
                is_frequent
            ), frequent_tokens.filter(~is_frequent)
        sum_cols.append(_sum_frequent_tokens(lookup, frequent_tokens).alias(name))
    partial_sums = materialize(
        docs.select(*keep_cols, *sum_cols, monotonically_increasing_id().alias("row"))
    )

    totals = partial_sums.frame
    for name, table in rare_tables.items():
        value_cols = lookups[name].names
        rare_sums = (
            partial_sums.frame.select(
                "row", f"{name}.scope", explode(f"{name}.rare").alias("token")
            )
            .join(table.hint("merge"), ["scope", "token"])
            .groupBy("row")
            .agg(
                struct(*(F.sum(column).alias(column) for column in value_cols)).alias(
                    "rest"
                )
            )
        )
        combined = col(name)
        for column in value_cols:
            combined = combined.withField(
                column, expr(f"{name}.{column} + coalesce(rest.{column}, 0)")
            )
        totals = (
            totals.join(rare_sums, "row", "left")
            .withColumn(name, combined)
            .drop("rest")
        )
    output_cols = {name: col(name).dropFields("scope", "rare") for name in lookups}
    return totals.withColumns(output_cols).drop("row")


def shard_count(ngrams: Sized) -> int:
    """Return the number of task-sized shards for a table of byte n-grams."""
    spark = ngrams.frame.sparkSession
    return max(task_count(spark, ngrams.rows), math.ceil(ngrams.rows / GRAMS_PER_SHARD))


def context_shard(num_shards: int) -> Column:
    """Return the shard of the byte n-gram in ``token`` by hashing the two bytes before its last.

    This co-locates an n-gram with all of its backoff n-grams except the bigram and unigram.
    """
    context = shiftright("token", 8).bitwiseAND(last_bytes_mask(2))
    return pmod(xxhash64(context), num_shards).cast("int")


def _partial_token_counts(
    column: pa.Array, tokenize: Tokenizer
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    buffer = []
    for row_range, texts in chunks(column):
        buffer.append(np.unique(tokenize(texts).values, return_counts=True))
        if (
            row_range.stop == len(column)
            or sum(len(chunk_tokens) for chunk_tokens, _ in buffer)
            >= _MAX_BUFFERED_COUNTS
        ):
            tokens, counts = map(np.concatenate, zip(*buffer))
            order = np.argsort(tokens, kind="stable")
            offsets = arrays.run_offsets(arrays.changes(tokens[order]))
            yield tokens[order[offsets[:-1]]], arrays.segment_sums(
                counts[order], offsets
            )
            buffer = []


def _broadcast_token_filter(table: Sized) -> Column | None:
    """Return a filter for the most frequent tokens within the broadcast limit; None if all fit."""
    conf = table.frame.sparkSession.conf
    capacity = int(conf.get(BROADCAST_TOKENS_CONF, str(DEFAULT_BROADCAST_TOKENS)))
    if table.rows <= capacity:
        return None
    # Four buckets per doubling of the count, so at most 256 rows are collected to the driver.
    frequency_bucket = floor(4 * log2("count"))
    for bucket, num_tokens in sorted(
        table.frame.groupBy(frequency_bucket).count().collect(), reverse=True
    ):
        capacity -= num_tokens
        if capacity < 0:
            return frequency_bucket > bucket
    return None


def _sum_frequent_tokens(lookup: TokenValues, frequent_tokens: DataFrame) -> Column:
    """Sum the values of ``frequent_tokens`` per document, and list the other tokens in ``rare``."""
    value_cols = lookup.names
    tokenize = lookup.tokenize
    entries = frequent_tokens.select("scope", "token", *value_cols).toArrow()
    scopes, tokens, *values = (column.to_numpy() for column in entries.columns)
    keys = arrays.mix64(tokens.view(np.uint64) + arrays.mix64(scopes))
    order = np.argsort(keys)
    broadcast_lookup = frequent_tokens.sparkSession.sparkContext.broadcast(
        (
            *arrays.SortedHashes.of(keys[order]),
            [np.append(value[order], 0.0) for value in values],
        )
    )

    def compute_sums(texts: Texts, scope: pa.Array) -> pa.Array:
        *index, columns = broadcast_lookup.value
        index = arrays.SortedHashes(*index)
        doc_tokens = tokenize(texts)
        lengths = np.diff(doc_tokens.offsets)
        salts = np.repeat(arrays.mix64(scope.to_numpy()), lengths)
        positions = index.find(arrays.mix64(doc_tokens.values + salts))
        missing = np.flatnonzero(positions == index.absent)
        rare_tokens = doc_tokens.values[missing].view(np.int64), np.searchsorted(
            missing, doc_tokens.offsets
        )
        totals = (
            arrays.segment_sums(column[positions], doc_tokens.offsets)
            for column in columns
        )
        return arrays.to_struct_array(
            tokens=lengths,
            scope=scope,
            rare=arrays.to_list_array(*rare_tokens),
            **dict(zip(value_cols, totals)),
        )

    value_fields = "".join(f", {name}: double" for name in value_cols)
    schema = f"struct<tokens: bigint, scope: bigint, rare: array<bigint>{value_fields}>"
    return make_text_udf(compute_sums, schema)("text", lookup.scope.cast("bigint"))
