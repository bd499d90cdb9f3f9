"""Detect and remove documents that contain exact or near-exact copies of benchmark items.

Texts are normalized to case-folded alphanumeric characters before matching. Items are split into
passages and sliding windows, so that excerpts are detected too. Both are indexed in batches of
bounded size, and each batch is broadcast for one pass over the documents. Documents are never
shuffled.
"""

import math
from bisect import bisect_right
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, get, inline, size, sort_array, transform

from shelfmate.llm import arrays
from shelfmate.llm.qgram_search import Normalized, PassageIndex
from shelfmate.llm.texts import Texts, make_text_udf
from shelfmate.operators.ordering import add_row_numbers
from shelfmate.sources.scratch import materialize

# Each chunk is scanned many times, so keep it small enough to fit in the CPU cache.
_CHUNK_BYTES = 1 << 18


@dataclass(frozen=True)
class MatchConfig:
    """Matching parameters for benchmark leak detection.

    Each item is split into equal-length passages of one to two times ``passage_chars`` characters,
    plus overlapping passages that span the boundaries. A passage is leaked if a document contains
    it with at most ``error_rate`` edits per character. An item that matches within that rate always
    has at least one matching passage.

    A passage is partially leaked if a sliding window that starts inside it matches within the same
    rate. Windows are ``passage_chars`` long and start every ``stride_chars``. With the defaults, an
    excerpt is always detected if it has 72 verbatim characters, or 87 with up to 8 edits.
    """

    error_rate: float = 0.1
    passage_chars: int = 80
    # Shorter items, including null and empty ones, are skipped because they could match by chance.
    least_item_chars: int = 20
    q: int = 8
    passages_per_pass: int = 20_000
    stride_chars: int = 8

    def __post_init__(self) -> None:
        if not 1 <= self.q <= self.least_item_chars <= self.passage_chars:
            raise ValueError(
                "q, least_item_chars and passage_chars must be positive and ascending"
            )
        if not 0 <= self.error_rate * self.q < 1:
            raise ValueError("at this error rate a match need not share any q-gram")
        if self.stride_chars < 1:
            raise ValueError("stride_chars must be positive")


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Add a ``leaks`` column: a sorted array with one entry per leaked passage, empty if none.

    Each entry holds the ``item_id`` from ``benchmark``, the ``passage`` index within that item, the
    minimum edit distance (``edits``), and the match's ``end`` character offset in the document.
    For a partially leaked passage, these describe its best-matching window. The result for a row
    depends only on its text. Benchmark items are deduplicated.
    """
    for batch_idx, leaks in enumerate(_build_search_columns(benchmark, config)):
        if batch_idx:
            docs = materialize(docs).frame
            leaks = concat("leaks", leaks)
        docs = docs.withColumn("leaks", sort_array(leaks))
    return docs.withColumn("leaks", _best_leak_per_passage(col("leaks")))


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return the rows that have no benchmark leaks, preserving all columns."""
    for batch_idx, leaks in enumerate(_build_search_columns(benchmark, config)):
        docs = (materialize(docs).frame if batch_idx else docs).filter(size(leaks) == 0)
    return docs


def split_passages(item: str, config: MatchConfig) -> list[tuple[int, bool, str]]:
    """Split an item into passages and sliding windows, as (passage index, is_window, text)."""
    if len(item) < config.least_item_chars:
        return []
    width = config.passage_chars
    num_halves = 2 * max(1, len(item) // width)
    bounds = [i * len(item) // num_halves for i in range(num_halves + 1)]
    passages = [
        (i, False, item[bounds[i] : bounds[i + 2]]) for i in range(num_halves - 1)
    ]
    if len(item) > width:
        for start in (
            *range(0, len(item) - width, config.stride_chars),
            len(item) - width,
        ):
            passage_idx = bisect_right(bounds, start, hi=num_halves - 1) - 1
            passages.append((passage_idx, True, item[start : start + width]))
    return passages


def _best_leak_per_passage(sorted_leaks: Column) -> Column:
    def is_first(leak: Column, i: Column) -> Column:
        prev = get(sorted_leaks, i - 1)
        return ~(
            leak.item_id.eqNullSafe(prev.item_id)
            & leak.passage.eqNullSafe(prev.passage)
        )

    return transform(
        F.filter(sorted_leaks, is_first), lambda leak: leak.dropFields("partial")
    )


def _build_search_columns(
    benchmark: DataFrame, config: MatchConfig
) -> Iterator[Column]:
    """Build expressions that find leaks in ``text``, one per passage batch and at least one."""

    def split_items(items: Texts) -> pa.Array:
        passages = [
            split_passages(item, config) for item in Normalized.of(items).each()
        ]
        passage_type = pa.struct(
            {"passage": pa.int32(), "partial": pa.bool_(), "chars": pa.string()}
        )
        return pa.array(passages, pa.list_(passage_type))

    schema = "array<struct<passage: int, partial: boolean, chars: string>>"
    passage_cols = inline(make_text_udf(split_items, schema)("text"))
    passages = materialize(benchmark.select("item_id", passage_cols).distinct())
    batches = [passages.frame]
    if passages.rows > config.passages_per_pass:
        numbered = add_row_numbers(
            passages.frame, passages.frame.columns, "number"
        ).frame
        batches = [
            numbered.filter(f"number div {config.passages_per_pass} = {batch_idx}")
            for batch_idx in range(math.ceil(passages.rows / config.passages_per_pass))
        ]
    return (_build_search_column(batch, config) for batch in batches)


def _build_search_column(passages: DataFrame, config: MatchConfig) -> Column:
    batch = passages.toArrow()
    index = PassageIndex.of(batch["chars"].to_pylist(), config.q, config.error_rate)
    metadata = {
        name: batch[name].combine_chunks() for name in ("item_id", "passage", "partial")
    }
    broadcast_index = passages.sparkSession.sparkContext.broadcast(
        (tuple(index), metadata)
    )

    def search_texts(texts: Texts) -> pa.Array:
        index_fields, columns = broadcast_index.value
        text_indices, passage_indices, edits, end = PassageIndex(*index_fields).search(
            texts
        )
        match_metadata = {
            name: column.take(passage_indices) for name, column in columns.items()
        }
        leaks = arrays.to_struct_array(**match_metadata, edits=edits, end=end)
        return arrays.to_list_array(
            leaks, np.searchsorted(text_indices, np.arange(len(texts.offsets)))
        )

    id_type = passages.schema["item_id"].dataType.simpleString()
    leak_schema = f"item_id: {id_type}, passage: int, partial: boolean, edits: bigint, end: bigint"
    return make_text_udf(search_texts, f"array<struct<{leak_schema}>>", _CHUNK_BYTES)(
        "text"
    )
