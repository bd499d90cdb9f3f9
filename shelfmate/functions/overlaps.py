"""Kernels that compute exact set overlaps within a tile by multiplying indicator matrices.

Spark assigns sets to tiles (see ``operators.coreaders`` and ``operators.similar_users``).
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shelfmate.functions.blocks import Batches, Block
from shelfmate.functions.scoring import (
    rank_top_k_cells,
    top_k_indices,
    self_pair_indices,
)

# Accumulate matrix products in chunks of this many set members, regardless of the total.
MEMBERS_PER_STEP = 1024


def make_coreader_tile_udf(
    block_size: int, k: int | None, min_similarity: float
) -> Callable[[Batches], Batches]:
    """Build an Arrow UDF that compares two blocks of at most ``block_size`` books each.

    Input rows are streamed in any order: one header row listing the ``books`` of both blocks, one
    row per heavy reader with their book indices (``places``) in both blocks, and one row per index
    pair with its co-occurrence count (``shared``) among the remaining readers. The UDF returns
    pairs with Jaccard similarity above ``min_similarity``, at most ``k`` per book if ``k`` is set.
    """

    def process_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coreader_counts = np.zeros((block_size, block_size))
        for batch in batches:
            for header_row in np.flatnonzero(pc.is_valid(batch["books"])):
                books, other_books = (
                    batch[name][header_row].values for name in ("books", "other_books")
                )
            pairs = batch.filter(pc.is_valid(batch["shared"]))
            pair_indices = tuple(
                pairs[name].to_numpy() for name in ("place", "other_place")
            )
            coreader_counts[pair_indices] += pairs["shared"].to_numpy()
            heavy_readers = batch.filter(pc.is_valid(batch["places"]))
            for start in range(0, len(heavy_readers), MEMBERS_PER_STEP):
                chunk = heavy_readers.slice(start, MEMBERS_PER_STEP)
                coreader_counts += _indicator_matrix(
                    chunk["places"], block_size
                ).T @ _indicator_matrix(chunk["other_places"], block_size)

        id_order = pc.sort_indices(other_books.field("book_id")).to_numpy()
        coreader_counts, other_books = coreader_counts[
            : len(books), id_order
        ], other_books.take(id_order)
        similarity = _jaccard(
            coreader_counts, books.field("readers"), other_books.field("readers")
        )
        id_blocks = [
            Block(block.field("book_id"), None) for block in (books, other_books)
        ]
        similarity[self_pair_indices(*id_blocks)] = 0
        similarity[similarity <= min_similarity] = 0
        rows, columns = (
            top_k_indices(similarity, None, k) if k else np.nonzero(similarity)
        )
        yield pa.record_batch(
            {
                "book_id": id_blocks[0].ids.take(rows),
                "neighbor_id": id_blocks[1].ids.take(columns),
                "shared_readers": coreader_counts[rows, columns].astype(np.int64),
                "similarity": similarity[rows, columns],
            }
        )

    return process_tile


def top_similar_sets(tile: pa.Table, k: int) -> pa.Table:
    """Return each query set's ``k`` most similar candidates above its ``floor`` threshold.

    All sets in a tile share one book; ``rest`` lists each set's books that come after it.
    """
    queries = tile.filter(tile["is_asking"])
    candidates = tile.filter(pc.invert(tile["is_asking"])).sort_by("set_id")
    if not len(candidates):
        queries, candidates = queries.slice(0, 0), queries
    suffixes = [side["rest"].combine_chunks() for side in (queries, candidates)]
    common_books = np.intersect1d(*(suffix.flatten() for suffix in suffixes))
    intersection_sizes = np.ones((len(queries), len(candidates)))
    for start in range(0, len(common_books), MEMBERS_PER_STEP):
        members = pa.array(common_books[start : start + MEMBERS_PER_STEP])
        left, right = (
            _indicator_matrix(suffix, len(members), members) for suffix in suffixes
        )
        intersection_sizes += left @ right.T

    similarity = _jaccard(intersection_sizes, queries["size"], candidates["size"])
    id_blocks = [
        Block(side["set_id"].combine_chunks(), None) for side in (queries, candidates)
    ]
    similarity[self_pair_indices(*id_blocks)] = 0
    similarity[similarity <= queries["floor"].to_numpy()[:, None]] = 0
    return pa.table(rank_top_k_cells(similarity, None, k, *id_blocks))


def _indicator_matrix(
    lists: pa.ListArray, width: int, vocabulary: pa.Array | None = None
) -> np.ndarray:
    """Multi-hot encode each list as a row, by value or by index in ``vocabulary`` if given."""
    rows = np.repeat(np.arange(len(lists)), lists.value_lengths())
    columns = lists.flatten()
    if vocabulary is not None:
        columns = pc.index_in(columns, vocabulary).fill_null(width)
    indicators = np.zeros((len(lists), width + 1), np.float32)
    indicators[rows, columns.to_numpy()] = 1
    return indicators[:, :width]


def _jaccard(
    intersection_sizes: np.ndarray, left_sizes: pa.Array, right_sizes: pa.Array
) -> np.ndarray:
    return intersection_sizes / (
        left_sizes.to_numpy()[:, None] + right_sizes.to_numpy() - intersection_sizes
    )
