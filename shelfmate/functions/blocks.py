"""Arrow/NumPy conversions for task input (bounded profile blocks) and output (rankings)."""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CELLS_PER_STEP = 250_000

Batches = Iterator[pa.RecordBatch]


class Block(NamedTuple):
    """Book labels sorted bytewise by book id, and a matrix with one profile per row."""

    ids: pa.Array
    profiles: np.ndarray

    @classmethod
    def of(cls, table: pa.Table) -> "Block":
        table = table.sort_by("book_id")
        values = (
            table["profile"].combine_chunks().flatten().to_numpy().astype(np.float64)
        )
        return cls(table["label"].combine_chunks(), values.reshape(len(table), -1))

    def strips(self, width: int) -> Iterator["Block"]:
        """Yield chunks sized so that comparing one with ``width`` profiles fits in CPU cache."""
        chunk_size = max(1, CELLS_PER_STEP // width)
        for start in range(0, len(self.ids), chunk_size):
            yield Block(
                self.ids[start : start + chunk_size],
                self.profiles[start : start + chunk_size],
            )


# Takes two blocks and their partition id, and returns output columns keyed by name.
Kernel = Callable[[Block, Block, int], dict]


def make_tile_udf(
    kernel: Kernel, partition_column: str | None
) -> Callable[[Batches], Batches]:
    """Wrap a kernel in an Arrow UDF that Spark calls with the rows of one tile."""

    def process_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tile = pa.Table.from_batches(batches)
        sides = tile.filter(tile["is_left"]), tile.filter(pc.invert(tile["is_left"]))
        if not all(len(side) for side in sides):
            return
        left, right = map(Block.of, sides)
        partition_id = tile["part"][0].as_py()
        for chunk in left.strips(len(right.ids)):
            result = pa.record_batch(kernel(chunk, right, partition_id))
            if partition_column:
                partition_ids = pa.array(np.full(len(result), partition_id, np.int32))
                result = result.add_column(0, partition_column, partition_ids)
            yield result

    return process_tile


def build_rankings(
    query_indices: np.ndarray,
    book_indices: np.ndarray,
    similarity: np.ndarray,
    num_queries: int,
    book_ids: pa.Array,
    k: int,
) -> pa.ListArray:
    """Return the top ``k`` entries per query. Input must be sorted by query, then by rank.

    ``query_indices`` is zero-based, and ``book_indices`` indexes into ``book_ids``.
    """
    in_top_k = (
        np.arange(len(query_indices)) - np.searchsorted(query_indices, query_indices)
        < k
    )
    fields = [
        pa.array(-similarity[in_top_k], pa.float64()),
        book_ids.take(book_indices[in_top_k]),
    ]
    entries = pa.StructArray.from_arrays(fields, ["negated", "book_id"])
    offsets = np.searchsorted(query_indices[in_top_k], np.arange(num_queries + 1))
    return pa.ListArray.from_arrays(offsets.astype(np.int32), entries)
