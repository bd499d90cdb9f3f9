"""Kernels that combine the full histories of a block of users with all book vectors.

User vectors are much larger than user histories, so they are only materialized in these functions.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shelfmate.functions.blocks import CELLS_PER_STEP
from shelfmate.functions.metrics import Cosine
from shelfmate.functions.scoring import top_k_indices


class Histories(NamedTuple):
    """Interactions with known books, as indices into ``uids`` and ``books``, sorted by ``user``."""

    uids: pa.Array
    books: pa.Table
    user: np.ndarray
    book: np.ndarray

    @classmethod
    def of(cls, table: pa.Table) -> "Histories":
        """Build from book rows (flagged ``is_book``) and distinct (uid, book_id) interactions."""
        books = table.filter(table["is_book"]).sort_by("book_id")
        interactions = table.select(["uid", "book_id"]).filter(
            pc.invert(table["is_book"])
        )
        uids = (
            interactions["uid"]
            .combine_chunks()
            .dictionary_encode(null_encoding="encode")
        )
        user_indices = uids.indices.to_numpy().astype(np.intp)
        nullable_indices = pc.index_in(
            interactions["book_id"], value_set=books["book_id"].combine_chunks()
        )
        book_indices = nullable_indices.fill_null(-1).to_numpy().astype(np.intp)
        order = np.lexsort((book_indices, user_indices))
        matched_rows = order[book_indices[order] >= 0]
        return cls(
            uids.dictionary,
            books,
            user_indices[matched_rows],
            book_indices[matched_rows],
        )

    def vectors(self, column: str, rank: int) -> np.ndarray:
        return (
            self.books[column].combine_chunks().flatten().to_numpy().reshape(-1, rank)
        )

    def per_user(self, book_vectors: np.ndarray) -> np.ndarray:
        return _sum_vectors_by_target(
            book_vectors, self.book, self.user, len(self.uids)
        )

    def per_book(self, user_vectors: np.ndarray) -> np.ndarray:
        return _sum_vectors_by_target(
            user_vectors, self.user, self.book, len(self.books)
        )


def sum_reader_vectors(table: pa.Table, rank: int) -> pa.Table:
    """Return each book's reader ``count`` and the sums of its readers' ``vector`` and ``weight``.

    A reader's weight is the square root of their book count, and their vector is the sum of their
    book vectors divided by that weight. Books with no readers are omitted.
    """
    histories = Histories.of(table)
    weights = np.sqrt(np.bincount(histories.user, minlength=len(histories.uids)))[
        :, None
    ]
    vectors = histories.per_book(
        histories.per_user(histories.vectors("vector", rank)) / weights.clip(min=1)
    )
    offsets = np.arange(len(vectors) + 1, dtype=np.int32) * rank
    sums = {
        "book_id": histories.books["book_id"],
        "vector": pa.ListArray.from_arrays(offsets, vectors.ravel()),
        "weight": histories.per_book(weights).ravel(),
        "count": np.bincount(histories.book, minlength=len(histories.books)),
    }
    return pa.table(sums).filter(pc.field("count") > 0)


def top_unseen_books(table: pa.Table, rank: int, k: int) -> pa.Table:
    """Return up to ``k`` unseen ``books`` per user, ranked by score. Scores must be positive.

    A user vector is the sum of the ``leads`` vectors of the books in the user's history. A book's
    score is the dot product of its ``draws`` vector and the user vector.
    """
    histories = Histories.of(table)
    user_vectors = histories.per_user(histories.vectors("leads", rank))
    book_vectors = histories.vectors("draws", rank)
    top_k_chunks = [np.empty((2, 0), np.intp)]
    if len(book_vectors):
        chunk_size = max(1, CELLS_PER_STEP // len(book_vectors))
        book_vectors_t = np.ascontiguousarray(book_vectors.T)
        for start in range(0, len(user_vectors), chunk_size):
            scores = user_vectors[start : start + chunk_size] @ book_vectors_t
            seen = slice(*np.searchsorted(histories.user, [start, start + chunk_size]))
            scores[histories.user[seen] - start, histories.book[seen]] = 0
            user_indices, book_indices = top_k_indices(scores, Cosine.rank_decimals, k)
            top_k_chunks.append(np.stack([user_indices + start, book_indices]))
    user_indices, book_indices = np.hstack(top_k_chunks)
    offsets = np.searchsorted(user_indices, np.arange(len(user_vectors) + 1)).astype(
        np.int32
    )
    book_ids = histories.books["book_id"].combine_chunks().take(book_indices)
    return pa.table(
        {"uid": histories.uids, "books": pa.ListArray.from_arrays(offsets, book_ids)}
    )


def _sum_vectors_by_target(
    vectors: np.ndarray, sources: np.ndarray, targets: np.ndarray, num_targets: int
) -> np.ndarray:
    """Sum the source vectors for each target, one dimension at a time."""
    sums = np.empty((num_targets, vectors.shape[1]))
    for dim, component in enumerate(np.ascontiguousarray(vectors.T)):
        sums[:, dim] = np.bincount(targets, component[sources], num_targets)
    return sums
