"""Exact and MinHash queries for similar book pairs, with diagnostic reports."""

from pyspark.sql import DataFrame, SparkSession

from shelfmate.operators import coreaders, match_reports, minhash, similarity
from shelfmate.operators.features import book_profiles, mask_profiles
from shelfmate.operators.feeds import extract_upserts
from shelfmate.operators.tiles import Profiles
from shelfmate.plans import stages
from shelfmate.queries import common, sql
from shelfmate.session import run_concurrently
from shelfmate.settings import GROUPED, GROUPED_EXACT, UNGROUPED
from shelfmate.sources.scratch import new_folder

COMPARED_TABLE_COUNTS = (2, 3, 16)


def group_similarity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return each user group's similar pairs, using that group's saved MinHash model."""
    warehouse = common.store_pairs(common.read_raw_behavior(spark, data_dir), GROUPED)
    return stages.read_decoded_pairs(warehouse, GROUPED).drop("block_rank")


def global_similarity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return similar legacy book pairs by numeric id, using one saved MinHash model."""
    warehouse = common.store_pairs(
        common.read_raw_legacy_behavior(spark, data_dir), UNGROUPED
    )
    return stages.stored_pairs(warehouse, UNGROUPED).drop("block_rank")


def similarity_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return each user group's similar pairs, using exact search."""
    warehouse = common.store_pairs(
        common.read_raw_behavior(spark, data_dir), GROUPED_EXACT
    )
    return stages.read_decoded_pairs(warehouse, GROUPED_EXACT).drop(
        "vector_pairs", "block_rank"
    )


GROUP_PAIRS = """
    SELECT a.group_id, book1_id, book2_id, similarity FROM pairs
    JOIN members a ON a.book_id = book1_id
    JOIN members b ON b.book_id = book2_id AND b.group_id = a.group_id"""
GROUP_PAIRS_SQL = sql.with_pairs() + GROUP_PAIRS


def book_pairs_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all matching book pairs: the exact result that a MinHash search approximates."""
    profiles = common.profiles(common.behavior(spark, data_dir))
    return similarity.similar_pairs_with_distance_range(profiles).select(
        "book1_id",
        "book2_id",
        "vector_pairs",
        "min_distance",
        "max_distance",
        "similarity",
    )


EXACT_PAIRS_SQL = f"{sql.with_pairs()} SELECT * FROM pairs"


def book_pairs_by_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each book pair's similarity into counts of matching vector pairs by distance."""
    return similarity.pairs_by_distance(
        common.profiles(common.behavior(spark, data_dir))
    )


MATCHES_BY_DISTANCE_SQL = f"""{sql.with_pairs()}
    SELECT book1_id, book2_id, (420 - jaccard) / 420 AS distance,
        sum(weight)::BIGINT AS vector_pairs
    FROM matches GROUP BY ALL"""


def book_similarity_by_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute similar pairs without deduplicating vectors, so frequent behavior has more weight."""
    profiles = Profiles.store(mask_profiles(common.behavior(spark, data_dir)))
    pairs = similarity.similar_pairs(profiles, profiles)
    return pairs.withColumnRenamed("vector_pairs", "row_pairs")


PAIRS_BY_ROWS_SQL = f"""{sql.with_pairs(evidence="ALL")}
    SELECT book1_id, book2_id, vector_pairs AS row_pairs, similarity FROM pairs"""


def match_new_books(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match books first seen in the change feed to known books using a saved MinHash model."""
    behavior = common.behavior(spark, data_dir)
    upserted_profiles = book_profiles(extract_upserts(common.changes(spark, data_dir)))
    unseen_profiles = upserted_profiles.join(
        behavior.select("book_id").distinct(), "book_id", "left_anti"
    )
    new_profiles, known_profiles, rule = run_concurrently(
        spark,
        lambda: Profiles.store(unseen_profiles),
        lambda: common.profiles(behavior),
        lambda: stages.match_rule(spark, UNGROUPED, new_folder(spark)),
    )
    pairs = similarity.similar_pairs(new_profiles, known_profiles, rule)
    return pairs.withColumnsRenamed(
        {"book1_id": "new_book_id", "book2_id": "known_book_id"}
    )


def distance_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count vector pairs and book pairs at each Jaccard distance."""
    return match_reports.distance_histogram(
        common.profiles(common.behavior(spark, data_dir))
    )


DISTANCE_HISTOGRAM_SQL = f"""{sql.with_pairs()}
    SELECT ((420 - jaccard) // 7)::INT AS distance_60ths, sum(weight)::BIGINT AS vector_pairs,
        count(DISTINCT (book1_id, book2_id)) AS book_pairs, 5 * jaccard > 420 AS admitted
    FROM compared GROUP BY jaccard"""


def minhash_recall_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report MinHash search recall for different numbers of hash tables."""
    num_hash_tables = max(COMPARED_TABLE_COUNTS)
    profiles, signatures = run_concurrently(
        spark,
        lambda: common.profiles(common.behavior(spark, data_dir)),
        lambda: minhash.mask_signatures(
            spark, minhash.create_model(spark, num_hash_tables, GROUPED.seed)
        ),
    )
    return match_reports.recall_report(profiles, signatures, COMPARED_TABLE_COUNTS)


def coreader_pairs_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find book pairs with high reader overlap, such as the volumes of a series."""
    behavior = common.behavior(spark, data_dir)
    return coreaders.Coreaders(behavior).close_pairs(GROUPED.max_distance)
