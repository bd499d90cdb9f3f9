"""Nearest-neighbor queries for books and users, and analysis of the resulting graph."""

from pyspark.sql import DataFrame, SparkSession

from shelfmate.functions.measures import LEGACY_EXTRAS, MEASURES
from shelfmate.functions.metrics import Cosine, MaskMatch
from shelfmate.operators import features, graph
from shelfmate.operators.cleaning import clean
from shelfmate.operators.coreaders import Coreaders
from shelfmate.operators.farthest import farthest_neighbors
from shelfmate.operators.neighbors import nearest
from shelfmate.operators.rankings import unpack
from shelfmate.operators.shelves import liked_books
from shelfmate.operators.similar_users import similar_users
from shelfmate.operators.tiles import Profiles
from shelfmate.queries import common, sql

CENTRALITY_STEPS = 20

_NEIGHBOR_COLUMNS = "book_id, rank, neighbor_id, similarity"


def top_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each book's fifty nearest neighbors, for "more like this" recommendations."""
    return common.neighbor_links(common.behavior(spark, data_dir), 50)


TOP_NEIGHBORS_SQL = (
    f"{sql.with_pairs()} SELECT {_NEIGHBOR_COLUMNS} FROM ({sql.ranked(50)})"
)


def top_neighbors_farthest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each book's ten farthest neighbors within the distance threshold."""
    return farthest_neighbors(
        features.mask_counts(common.behavior(spark, data_dir)), 10
    )


FARTHEST_NEIGHBORS_SQL = f"""{sql.with_pairs()}
    SELECT book_id, rank, neighbor_id, max_distance AS distance
    FROM ({sql.ranked(10, order="max_distance")})"""


def seven_measure_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each legacy book's ten nearest neighbors using all seven legacy measures."""
    measures = MEASURES + LEGACY_EXTRAS
    behavior = clean(common.read_raw_legacy_behavior(spark, data_dir), measures)
    profiles = Profiles.store(features.book_profiles(behavior, measures))
    return unpack(nearest(profiles, profiles, 10, MaskMatch.exact(len(measures))))


_SEVEN_MEASURES = f"""
    SELECT *, coalesce(interaction_count, 0) AS taps, coalesce(comment_likes, 0) AS applause
    FROM ({sql.LEGACY_BEHAVIOR})"""
SEVEN_MEASURE_NEIGHBORS_SQL = f"""{sql.with_pairs(_SEVEN_MEASURES, f"{sql.VECTOR_COLUMNS}, taps, applause")}
    SELECT {_NEIGHBOR_COLUMNS} FROM ({sql.ranked(10)})"""


def cosine_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each book's ten nearest neighbors by cosine similarity of measure magnitudes."""
    profiles = Profiles.of(
        features.magnitude_profiles(common.behavior(spark, data_dir))
    )
    return unpack(nearest(profiles, profiles, 10, Cosine()))


_LOG_MEANS = ", ".join(
    f"avg(ln(1 + greatest({name}::DOUBLE, 0))) AS {name}" for name in MEASURES
)
_MAX_SCALED_MEASURES = ", ".join(
    f"coalesce({name} / nullif(max({name}) OVER (), 0), 0)" for name in MEASURES
)
COSINE_NEIGHBORS_SQL = f"""
    WITH means AS (SELECT book_id, {_LOG_MEANS} FROM ({sql.CURRENT_BEHAVIOR}) GROUP BY book_id),
    shapes AS (SELECT book_id, [{_MAX_SCALED_MEASURES}] AS shape FROM means QUALIFY list_sum(shape) > 0),
    pairs AS (
        SELECT a.book_id AS book1_id, b.book_id AS book2_id,
            list_cosine_similarity(a.shape, b.shape) AS similarity
        FROM shapes a JOIN shapes b ON a.book_id <> b.book_id WHERE similarity > 0)
    SELECT {_NEIGHBOR_COLUMNS} FROM ({sql.ranked(10, order="round(similarity, 9)")})"""


def coreader_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each book's ten nearest neighbors by Jaccard similarity of their reader sets."""
    return Coreaders(common.behavior(spark, data_dir)).neighbors(10)


WITH_COREADERS = f"""{sql.with_pairs()},
    reads AS (
        SELECT uid, book_id, count(*) OVER (PARTITION BY book_id) AS readers
        FROM kept GROUP BY uid, book_id),
    coreaders AS (
        SELECT a.book_id AS book1_id, b.book_id AS book2_id, count(*) AS shared_readers,
            count(*) / (min(a.readers) + min(b.readers) - count(*)) AS similarity
        FROM reads a JOIN reads b ON a.uid = b.uid AND a.book_id <> b.book_id GROUP BY ALL)"""
COREADER_NEIGHBORS_SQL = f"""{WITH_COREADERS}
    SELECT book_id, rank, neighbor_id, shared_readers, similarity
    FROM ({sql.ranked(10, "coreaders")})"""


def similar_users_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return up to ten approximate nearest neighbors per user, based on shared favorites."""
    likes = liked_books(common.behavior(spark, data_dir))
    return similar_users(likes, count=10, min_index=0.2)


def similar_book_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster books by the connected components of the mutual 10-nearest-neighbor graph."""
    behavior = common.behavior(spark, data_dir)
    books = behavior.select("book_id").distinct()
    return graph.find_clusters(books, common.neighbor_links(behavior, 10))


BOOK_CLUSTERS_SQL = f"""{sql.with_pairs()},
    links AS MATERIALIZED ({sql.ranked(10)}),
    joined AS MATERIALIZED (
        SELECT book_id, neighbor_id FROM links INTERSECT SELECT neighbor_id, book_id FROM links),
    chains(book_id, other_id) AS (
        SELECT book_id, book_id FROM members
        UNION SELECT c.book_id, j.neighbor_id FROM chains c JOIN joined j ON j.book_id = c.other_id)
    SELECT book_id, min(other_id) AS cluster_id, count(*) AS cluster_size
    FROM chains GROUP BY ALL"""


def book_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each book's PageRank in the 10-nearest-neighbor graph."""
    behavior = common.behavior(spark, data_dir)
    books = behavior.select("book_id").distinct()
    return graph.compute_pagerank(
        books, common.neighbor_links(behavior, 10), CENTRALITY_STEPS
    )
