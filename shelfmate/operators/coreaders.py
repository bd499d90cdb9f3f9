"""Book-to-book Jaccard similarity over reader sets.

For regular users, book pairs are generated directly and partially aggregated before the shuffle.
For bulk readers such as crawlers, that would be quadratic in the catalog size. Their books are
instead partitioned into blocks, and each bulk reader emits one row per pair of blocks (a tile) they
have read from. Each tile is counted by matrix multiplication and returns only the requested pairs.
Counts are exact and task memory is bounded for any number of bulk readers.
"""

import math
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count, expr, lit, xxhash64

from shelfmate.functions.overlaps import make_coreader_tile_udf
from shelfmate.operators.ordering import add_row_numbers, rank_neighbors
from shelfmate.operators.rankings import pack
from shelfmate.operators.similarity import symmetrize_pairs
from shelfmate.session import run_concurrently
from shelfmate.sources.scratch import Sized, materialize, task_count

# Users with more books than this are bulk readers. Affects performance only, not results.
BULK_BOOKS = 128
MAX_BLOCK = 1024

_TILE_KEY = ["block", "other_block"]
_SCORED_SCHEMA = (
    "book_id string, neighbor_id string, shared_readers bigint, similarity double"
)


class Coreaders:
    """Exact nearest neighbors by shared readers, with no cap on the number of books per user."""

    def __init__(self, behavior: DataFrame) -> None:
        reads = materialize(behavior.select("uid", "book_id").distinct()).frame
        bulk_counts = reads.groupBy("uid").count().filter(f"count > {BULK_BOOKS}")
        bulk_readers = materialize(
            bulk_counts.select("uid", xxhash64("uid").alias("bulk_reader"))
        )
        reads = reads.join(bulk_readers.as_lookup(), "uid", "left")
        regular_reads = reads.filter("bulk_reader IS NULL")

        def materialize_books() -> tuple[Sized, _Blocks | None]:
            min_reader = F.min("bulk_reader").alias("bulk_reader")
            books = materialize(
                reads.groupBy("book_id").agg(count("*").alias("readers"), min_reader)
            )
            return books, _Blocks.of(books.frame, reads) if bulk_readers.rows else None

        (self._books, self._blocks), self._pairs = run_concurrently(
            behavior.sparkSession,
            materialize_books,
            lambda: _count_shared_readers(regular_reads),
        )

    def neighbors(self, depth: int, book_filter: Sized | None = None) -> DataFrame:
        """Return ``neighbor_id``, ``shared_readers`` and ``similarity`` per book and ``rank``."""
        scored = self._scored(depth, min_index=0)
        if book_filter:
            scored = scored.join(book_filter.as_lookup(), "book_id", "left_semi")
        return rank_neighbors(scored, depth, keep=["shared_readers"])

    def ranking(self, depth: int, book_filter: Sized | None) -> DataFrame:
        return pack(self.neighbors(depth, book_filter), ["book_id"])

    def close_pairs(self, max_distance: float) -> DataFrame:
        """Return all ordered book pairs with a Jaccard ``distance`` below ``max_distance``."""
        scored = self._scored(None, min_index=float(1 - Fraction(str(max_distance))))
        return scored.selectExpr(
            "book_id AS book1_id",
            "neighbor_id AS book2_id",
            "1 - similarity AS distance",
        )

    def _scored(self, depth: int | None, min_index: float) -> DataFrame:
        """Return pairs above ``min_index``; those outside a book's top ``depth`` may be pruned."""
        pairs = symmetrize_pairs(self._pairs, "book_id", "neighbor_id")
        if self._blocks:
            pairs, tile_scores = self._blocks.score(pairs, depth, min_index)
        reader_counts = self._books.as_lookup().select("book_id", "readers")
        scored = (
            pairs.join(reader_counts, "book_id")
            .join(reader_counts.toDF("neighbor_id", "other_readers"), "neighbor_id")
            .withColumn(
                "similarity", expr("shared / (readers + other_readers - shared)")
            )
            .selectExpr(
                "book_id", "neighbor_id", "shared AS shared_readers", "similarity"
            )
            .filter(col("similarity") > min_index)
        )
        return scored.union(tile_scores) if self._blocks else scored


@dataclass(frozen=True)
class _Blocks:
    """Bulk readers' books, each assigned an offset (``place``) in a ``block`` of ``side`` books."""

    side: int
    books: Sized
    # One row per bulk reader and block pair, with the offsets of their books in each block.
    meetings: DataFrame
    tiles: Sized

    @classmethod
    def of(cls, books: DataFrame, reads: DataFrame) -> "_Blocks":
        # Sort by bulk reader so that readers with little overlap share few tiles.
        bulk_books = books.filter("bulk_reader IS NOT NULL")
        numbered = add_row_numbers(bulk_books, ["bulk_reader", "book_id"], "number")
        cores = books.sparkSession.sparkContext.defaultParallelism
        block_size = min(MAX_BLOCK, math.ceil(numbered.rows / math.sqrt(cores)))
        position = (
            f"number div {block_size} AS block",
            f"int(number % {block_size}) AS place",
        )
        block_index = numbered.narrow(
            lambda df: df.selectExpr("book_id", *position, "readers")
        )
        reader_blocks = materialize(
            reads.filter("bulk_reader IS NOT NULL")
            .join(block_index.as_lookup(), "book_id")
            .groupBy("uid", "block")
            .agg(collect_list("place").alias("places"))
        )
        block_pairs = reader_blocks.spread("uid", "block", fan_out=numbered.rows).join(
            reader_blocks.as_lookup().toDF("uid", "other_block", "other_places"), "uid"
        )
        tiles = materialize(block_pairs.select(_TILE_KEY).distinct())
        return cls(block_size, block_index, block_pairs.drop("uid"), tiles)

    def score(
        self, pairs: DataFrame, depth: int | None, min_index: float
    ) -> tuple[DataFrame, DataFrame]:
        """Return the regular readers' ``pairs`` outside all tiles, and the tiles' scored pairs."""
        positions = self.books.as_lookup().drop("readers")
        indexed_pairs = (
            pairs.join(positions, "book_id", "left")
            .join(
                positions.toDF("neighbor_id", "other_block", "other_place"),
                "neighbor_id",
                "left",
            )
            .join(
                self.tiles.as_lookup().withColumn("in_tile", lit(True)),
                _TILE_KEY,
                "left",
            )
        )
        books_by_block = self.books.frame.groupBy("block").agg(
            expr("sort_array(collect_list(struct(place, book_id, readers))) AS books")
        )
        headers = self.tiles.frame.join(books_by_block, "block")
        headers = headers.join(
            books_by_block.toDF("other_block", "other_books"), "other_block"
        )
        tile_pairs = indexed_pairs.filter("in_tile").select(
            *_TILE_KEY, "place", "other_place", "shared"
        )
        scored = (
            headers.unionByName(self.meetings, allowMissingColumns=True)
            .unionByName(tile_pairs, allowMissingColumns=True)
            .repartition(
                task_count(pairs.sparkSession, self.tiles.rows * self.side**2),
                *_TILE_KEY,
            )
            .groupBy(_TILE_KEY)
            .applyInArrow(
                make_coreader_tile_udf(self.side, depth, min_index), _SCORED_SCHEMA
            )
        )
        return indexed_pairs.filter("in_tile IS NULL").select(pairs.columns), scored


def _count_shared_readers(reads: DataFrame) -> DataFrame:
    """Count the ``shared`` readers of each book pair with ``book_id`` < ``neighbor_id``."""
    baskets = reads.groupBy("uid").agg(collect_list("book_id").alias("books"))
    baskets = materialize(
        baskets.filter("size(books) > 1").select("books"),
        pairs=expr("avg(pow(size(books), 2))"),
    )
    return materialize(
        baskets.spread(fan_out=baskets.figures["pairs"] or 1)
        .selectExpr("explode(books) AS book_id", "books")
        .selectExpr("book_id", "explode(books) AS neighbor_id")
        .filter("book_id < neighbor_id")
        .groupBy("book_id", "neighbor_id")
        .agg(count("*").alias("shared"))
    ).frame
