"""Sum the neighbor similarities of each user's books, one bounded bucket of users at a time.

A native Spark aggregation would put every (user, book) pair of a partition into one hash table and
then sort it, which is several times slower.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shelfmate.functions.blocks import build_rankings


def top_books_by_total_similarity(table: pa.Table, k: int, decimals: int) -> pa.Table:
    """Return the top ``k`` unseen books per ``uid`` by total similarity, as ``ranked``.

    ``table`` holds distinct (uid, book_id) pairs with the book's ``ranked`` neighbors, or null.
    Totals are compared to ``decimals`` places, and ties go to the smaller id.
    """
    user_ids = table["uid"].unique()
    ranked = table["ranked"].combine_chunks()
    neighbors = ranked.flatten()
    book_ids = pa.concat_arrays(
        [neighbors.field("book_id").unique(), table["book_id"].unique()]
    )
    book_ids = book_ids.unique().sort()

    # Encode each (user, book) pair as one integer key that sorts by user index, then by book.
    user_offsets = _index_in(table["uid"], user_ids) * len(book_ids)
    candidate_keys = np.repeat(
        user_offsets, ranked.value_lengths().fill_null(0).to_numpy()
    )
    candidate_keys += _index_in(neighbors.field("book_id"), book_ids)
    keys, inverse = np.unique(candidate_keys, return_inverse=True)
    totals = np.bincount(inverse, -neighbors.field("negated").to_numpy()).astype(
        np.float64
    )
    is_unseen = ~np.isin(
        keys, user_offsets + _index_in(table["book_id"], book_ids), assume_unique=True
    )
    (user_idx, book_idx), totals = (
        np.divmod(keys[is_unseen], len(book_ids)),
        totals[is_unseen],
    )

    order = np.lexsort((-np.floor(totals * 10**decimals + 0.5), user_idx))
    top_books = build_rankings(
        user_idx, book_idx[order], totals[order], len(user_ids), book_ids, k
    )
    return pa.table({"uid": user_ids, "ranked": top_books})


def _index_in(values: pa.Array | pa.ChunkedArray, value_set: pa.Array) -> np.ndarray:
    return pc.index_in(values, value_set).to_numpy().astype(np.int64)
