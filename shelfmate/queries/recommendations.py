"""Queries that build and evaluate recommendation lists."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from shelfmate.operators import graph, lists, reports, shelves
from shelfmate.operators.cleaning import clean
from shelfmate.operators.coreaders import Coreaders
from shelfmate.operators.neighbors import ranking_from_profiles
from shelfmate.operators.picks import recommend_per_seed
from shelfmate.operators.rankings import Ranking, lazy_ranking, unpack
from shelfmate.plans import direct, evaluation, stages
from shelfmate.plans.recovery_drill import simulate_failure_and_resume
from shelfmate.plans.runs import run_stages
from shelfmate.queries import common, sql
from shelfmate.queries.neighbors import WITH_COREADERS
from shelfmate.session import run_concurrently
from shelfmate.settings import (
    GLOBAL_EXACT,
    GROUPED,
    GROUPED_EXACT,
    UNGROUPED,
    UNGROUPED_EXACT,
)
from shelfmate.sources import catalog
from shelfmate.sources.inputs import read_behavior, read_legacy_behavior
from shelfmate.sources.scratch import materialize, compute_table_stats, new_folder

_GROUPED_RECOMMENDATIONS = sql.picks(10, sql.NOT_LIKED_IN_GROUP)


def recommend_grouped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the grouped pipeline with exact similarity, recommending ten books per liked book."""
    source = common.table_path(data_dir, "user_behavior")
    return run_stages(spark, source, new_folder(spark), settings=GROUPED_EXACT)


def restart_after_failure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return grouped recommendations from a run resumed after a failure while writing pairs."""
    source = common.table_path(data_dir, "user_behavior")
    return simulate_failure_and_resume(spark, source, new_folder(spark), GROUPED_EXACT)


def recommend_in_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build grouped recommendations from a catalog table and publish them to the catalog."""
    input_path = common.table_path(data_dir, "user_behavior")
    output_dir = new_folder(spark)
    with catalog.temporary_database(spark) as database:
        catalog.register_external_table(spark, database, "behavior", input_path)
        recommendations = run_stages(
            spark, f"{database}.behavior", output_dir, settings=GROUPED_EXACT
        )
        return catalog.publish_table(
            recommendations, f"{database}.recommendations", new_folder(spark)
        )


def recommend_without_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build grouped recommendations directly from book profiles, for large book catalogs."""
    return direct.recommend(common.read_raw_behavior(spark, data_dir), GROUPED_EXACT)


GROUPED_LISTS_SQL = sql.with_pairs() + sql.lists(_GROUPED_RECOMMENDATIONS)


def run_stages_by_table_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize a database's stage tables after a run on current data overwrites a legacy run."""
    readers = {"legacy_behavior": read_legacy_behavior, "user_behavior": read_behavior}
    with catalog.temporary_database(spark) as database:
        for name, reader in readers.items():
            catalog.register_external_table(
                spark, database, name, common.table_path(data_dir, name)
            )
            run_stages(
                spark, f"{database}.{name}", database, None, GROUPED_EXACT, reader
            )
        return materialize(
            stages.summarize(catalog.CatalogWarehouse(spark, database), GROUPED_EXACT)
        ).frame


STAGE_TABLE_COUNTS_SQL = f"""{sql.with_pairs()},
    picked AS (
        SELECT DISTINCT uid, group_id, book_id FROM ({_GROUPED_RECOMMENDATIONS}) JOIN users USING (uid))
    SELECT *,
        (SELECT sum(weight)::BIGINT FROM weights WHERE book_id = l.book_id) AS vectors,
        (SELECT count(*) FROM pairs p WHERE book1_id = l.book_id AND {sql.IN_GROUP}) AS neighbors,
        (SELECT count(*) FROM picked WHERE group_id = l.group_id AND book_id = l.book_id)
            AS recommended_to
    FROM (SELECT group_id, book_id, count(*) AS behavior_rows FROM kept GROUP BY ALL) l"""


def run_all_stages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the grouped pipeline with two MinHash tables and return the stored recommendations."""
    source = common.table_path(data_dir, "user_behavior")
    return run_stages(spark, source, new_folder(spark), new_folder(spark), GROUPED)


def recommend_global(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the ungrouped, exact pipeline on legacy data, recommending fifty books per liked book."""
    source = common.table_path(data_dir, "legacy_behavior")
    return run_stages(
        spark, source, new_folder(spark), None, UNGROUPED_EXACT, read_legacy_behavior
    )


LEGACY_LISTS_SQL = sql.with_pairs(sql.LEGACY_BEHAVIOR) + sql.lists(sql.picks(50))


def run_global_stages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the ungrouped pipeline on legacy data with three MinHash tables."""
    source = common.table_path(data_dir, "legacy_behavior")
    output_dir = new_folder(spark)
    model_dir = new_folder(spark)
    return run_stages(
        spark, source, output_dir, model_dir, UNGROUPED, read_legacy_behavior
    )


def liked_books(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's liked books, which are the seeds for all recommendations."""
    return shelves.liked_books(common.behavior(spark, data_dir))


LIKES_SQL = (
    f"SELECT DISTINCT uid, book_id FROM ({sql.CURRENT_BEHAVIOR}) WHERE is_favorited = 1"
)


def recommendation_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the seed book of each grouped recommendation, for "because you liked" explanations."""
    return direct.picks(
        common.read_raw_behavior(spark, data_dir), GROUPED_EXACT
    ).reasons()


RECOMMENDATION_REASONS_SQL = sql.with_pairs() + _GROUPED_RECOMMENDATIONS


def recommend_including_liked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build grouped recommendations that may include already liked books, for rereading."""
    settings = replace(GROUPED_EXACT, exclude_liked=False)
    return direct.recommend(common.read_raw_behavior(spark, data_dir), settings)


LISTS_INCLUDING_LIKED_SQL = sql.with_pairs() + sql.lists(sql.picks(10, sql.IN_GROUP))


def recommend_farthest_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend each liked book's ten farthest in-group matches, keeping duplicates and likes."""
    settings = replace(GROUPED_EXACT, farthest_first=True)
    return direct.recommend(common.read_raw_behavior(spark, data_dir), settings)


FARTHEST_MATCH_LISTS_SQL = sql.with_pairs() + sql.farthest_lists(10, sql.IN_GROUP)


def recommend_global_farthest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the ungrouped pipeline on legacy data, ranking matches by descending distance."""
    source = common.table_path(data_dir, "legacy_behavior")
    settings = replace(UNGROUPED_EXACT, farthest_first=True)
    return run_stages(
        spark, source, new_folder(spark), None, settings, read_legacy_behavior
    )


FARTHEST_LEGACY_LISTS_SQL = sql.with_pairs(sql.LEGACY_BEHAVIOR) + sql.farthest_lists(50)


def recommend_top_scored(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's top ten books by similarity summed over their liked books."""
    behavior = common.behavior(spark, data_dir)
    neighbors = common.nearest_books(behavior, 50)
    scored = lists.top_scored_books(shelves.select_likes(behavior), neighbors, 10)
    return unpack(scored).toDF("uid", "rank", "book_id", "score")


TOP_SCORED_SQL = f"""{sql.with_pairs()},
    scores AS (
        SELECT uid, neighbor_id AS book_id, sum(similarity) AS score
        FROM likes JOIN ({sql.ranked(50)}) USING (book_id) GROUP BY uid, neighbor_id)
    SELECT uid,
        row_number() OVER (PARTITION BY uid ORDER BY round(score, 9) DESC, book_id)::INT AS rank,
        book_id, score
    FROM scores ANTI JOIN likes USING (uid, book_id) QUALIFY rank <= 10"""


def recommend_with_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend similar books to every user, falling back to popular books for empty lists."""
    raw_behavior = common.read_raw_behavior(spark, data_dir)
    similarity_lists = direct.picks(raw_behavior, GLOBAL_EXACT).lists()
    return lists.with_popular_fallback(similarity_lists, clean(raw_behavior), 10)


LISTS_WITH_FALLBACK_SQL = f"""{sql.with_pairs()},
    by_similarity AS ({sql.lists(sql.picks(10))}),
    fans AS (SELECT book_id AS book2_id, count(*) AS n FROM likes GROUP BY book_id)
    SELECT *, 'similar' AS source FROM by_similarity WHERE len(recommended_books) > 0
    UNION ALL
    SELECT uid,
        coalesce((SELECT list(book2_id ORDER BY n DESC, book2_id)[1:10]
                  FROM fans p WHERE {sql.NOT_LIKED}), []),
        'popular'
    FROM by_similarity l WHERE len(recommended_books) = 0"""


def recommend_available_unread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend available books the user has not interacted with, adding titles for display."""
    behavior = common.behavior(spark, data_dir)
    available_books = common.books(spark, data_dir).filter("is_available")
    available_titles = compute_table_stats(available_books.select("book_id", "title"))

    def rank_available_books() -> Ranking:
        profiles = common.profiles(behavior)
        candidates = profiles.among(
            available_titles.narrow(lambda books: books.drop("title"))
        )
        return ranking_from_profiles(profiles, candidates)

    recommendations = recommend_per_seed(
        shelves.history_from_interactions(behavior),
        lazy_ranking(rank_available_books),
        10,
    )
    with_titles = recommendations.list_entries().join(
        available_titles.as_lookup(), "book_id"
    )
    return with_titles.select("uid", "book_id", "rank", "similarity", "title")


_AVAILABLE_UNREAD = """
    p.book2_id IN (SELECT book_id FROM books WHERE is_available)
    AND NOT EXISTS (FROM kept o WHERE o.uid = l.uid AND o.book_id = p.book2_id)"""
AVAILABLE_UNREAD_SQL = f"""{sql.with_pairs()}
    SELECT uid, book_id,
        row_number() OVER (PARTITION BY uid ORDER BY max(similarity) DESC, book_id)::INT AS rank,
        max(similarity) AS similarity, title
    FROM ({sql.picks(10, _AVAILABLE_UNREAD)}) JOIN books USING (book_id)
    GROUP BY uid, book_id, title"""


def recommend_from_coreaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend books to every user by co-readership instead of behavior vector similarity."""
    behavior = common.behavior(spark, data_dir)
    return lists.recommend_for_all_users(
        behavior, lazy_ranking(lambda: Coreaders(behavior).ranking), 10
    )


COREADER_LISTS_SQL = WITH_COREADERS + sql.lists(sql.picks(10, pairs="coreaders"))


def recommend_multi_hop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the books within three hops of each user's liked books in the neighbor graph."""
    behavior = common.behavior(spark, data_dir)
    paths = graph.shortest_paths(common.neighbor_links(behavior, 10), max_hops=3)
    return lists.find_reachable_books(shelves.select_likes(behavior), paths, max_hops=3)


WITHIN_THREE_HOPS_SQL = f"""{sql.with_pairs()},
    links AS MATERIALIZED ({sql.ranked(10)}),
    walks(uid, book_id, hops) AS (
        SELECT uid, book_id, 0 FROM likes
        UNION
        SELECT uid, neighbor_id, hops + 1 FROM walks JOIN links USING (book_id) WHERE hops < 3)
    SELECT uid, book_id, min(hops) AS hops FROM walks GROUP BY ALL HAVING min(hops) > 0"""


def recommendation_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare how often each book is recommended within groups with how often it is liked."""
    raw_behavior = common.read_raw_behavior(spark, data_dir)
    return reports.book_exposure(
        clean(raw_behavior), direct.picks(raw_behavior, GROUPED_EXACT).lists()
    )


EXPOSURE_SQL = f"""{sql.with_pairs()},
    picked AS ({_GROUPED_RECOMMENDATIONS})
    SELECT book_id, (SELECT count(*) FROM likes WHERE book_id = b.book_id) AS liked_by,
        count(DISTINCT uid) AS recommended_to,
        count(DISTINCT uid) / (SELECT count(*) FROM users) AS user_share
    FROM (SELECT DISTINCT book_id FROM kept) b LEFT JOIN picked USING (book_id) GROUP BY book_id"""


def grouped_vs_global_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the overlap between grouped and global recommendations for each user group."""
    raw_behavior = common.read_raw_behavior(spark, data_dir)
    profiles = common.profiles(clean(raw_behavior)).frame
    global_lists, grouped_lists = run_concurrently(
        spark,
        lambda: direct.picks(raw_behavior, GLOBAL_EXACT, profiles).lists(),
        lambda: direct.picks(raw_behavior, GROUPED_EXACT, profiles).lists(),
    )
    all_user_lists = global_lists.union(lists.empty_lists(clean(raw_behavior)))
    return reports.list_overlap(all_user_lists, grouped_lists, GROUPED.groups)


LIST_OVERLAP_SQL = f"""{sql.with_pairs()},
    either AS (
        FROM (SELECT DISTINCT uid, book_id, 1 AS globally FROM ({sql.picks(10)}))
        FULL JOIN (SELECT DISTINCT uid, book_id, 1 AS grouped FROM ({_GROUPED_RECOMMENDATIONS}))
        USING (uid, book_id))
    SELECT group_id, count(globally) AS global_picks, count(grouped) AS grouped_picks,
        count(globally + grouped) AS shared_picks
    FROM users LEFT JOIN either USING (uid) GROUP BY group_id"""


def evaluate_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision and recall at depths 10 and 50 against users' subsequent likes."""
    behavior = common.behavior(spark, data_dir)
    changes = common.changes(spark, data_dir)
    return evaluation.evaluate(behavior, changes, depths=(10, 50))


_SCORES_BY_DEPTH = " UNION ALL ".join(f"""
    SELECT {depth} AS k, count(*) AS picks, count(t.uid) AS hits
    FROM (SELECT DISTINCT uid, book_id FROM ({sql.picks(depth)}) SEMI JOIN wanted USING (uid))
    LEFT JOIN wanted t USING (uid, book_id)""" for depth in (10, 50))
LIST_QUALITY_SQL = f"""{sql.with_pairs()},
    wanted AS (
        SELECT DISTINCT uid, book_id FROM ({sql.UPSERTS})
        SEMI JOIN users USING (uid) ANTI JOIN likes USING (uid, book_id) WHERE is_favorited = 1)
    SELECT k, totals.*, picks, hits,
        hits / nullif(picks, 0) AS pick_precision, hits / nullif(targets, 0) AS target_recall
    FROM ({_SCORES_BY_DEPTH}),
        (SELECT count(DISTINCT uid) AS users, count(*) AS targets FROM wanted) totals"""


def tune_recommender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a grid search, reporting recommendation quality, pair counts and the selected settings."""
    behavior = common.behavior(spark, data_dir)
    changes = common.changes(spark, data_dir)
    return evaluation.tune(behavior, changes, evaluation.ParameterGrid())
