"""Queries that incrementally update stored tables from a batch of changes."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from shelfmate.operators import ids
from shelfmate.operators.feeds import apply_changes
from shelfmate.operators.lists import list_changes
from shelfmate.operators.neighbors import neighbor_summary
from shelfmate.plans import direct, incremental, intake, stages
from shelfmate.plans.runs import run_stages
from shelfmate.queries import common, sql
from shelfmate.queries.pairs import GROUP_PAIRS, GROUP_PAIRS_SQL
from shelfmate.queries.recommendations import LEGACY_LISTS_SQL
from shelfmate.session import run_concurrently
from shelfmate.settings import GLOBAL_EXACT, GROUPED_EXACT, UNGROUPED_EXACT
from shelfmate.sources.live_tables import LiveTables, Table


def _load_and_apply_changes(
    spark: SparkSession, data_dir: str, *derived_tables: Table
) -> LiveTables:
    tables = common.load_behavior(spark, data_dir, *derived_tables)
    with tables.batch():
        incremental.apply_changes(tables, common.changes(spark, data_dir))
    return tables


def upsert_behavior(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the changes into the stored behavior table and return the result."""
    return incremental.current_behavior(_load_and_apply_changes(spark, data_dir))


CHANGED_BEHAVIOR_SQL = sql.CHANGED_BEHAVIOR


def extend_id_mappings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign numeric IDs to new users and books in the changes and return both stored mappings."""
    warehouse = common.new_warehouse(spark)
    mappings = {"user": intake.USER_IDS, "book": intake.BOOK_IDS}
    intake.store_id_mappings(common.behavior(spark, data_dir), warehouse)
    existing_counts = {
        kind: warehouse.read_sized(mapping.table).rows
        for kind, mapping in mappings.items()
    }
    intake.extend_id_mappings(common.changes(spark, data_dir), warehouse)
    users, books = (
        warehouse.read(mapping.table).select(
            lit(kind).alias("kind"),
            col(mapping.column).alias("original_id"),
            col(mapping.stored_number).alias("numeric_id"),
            (col(mapping.stored_number) >= existing_counts[kind]).alias("is_new"),
        )
        for kind, mapping in mappings.items()
    )
    return users.union(books)


EXTENDED_MAPPINGS_SQL = " UNION ALL ".join(
    f"""(
    WITH known AS ({sql.id_mapping(sql.CURRENT_BEHAVIOR, column)}),
    unseen AS (
        SELECT DISTINCT change_id, {column} FROM ({sql.UPSERTS}) ANTI JOIN known USING ({column}))
    SELECT '{kind}' AS kind, {column} AS original_id, number AS numeric_id, false AS is_new
    FROM known
    UNION ALL SELECT '{kind}', {column}, number + (SELECT count(*) FROM known), true
    FROM ({sql.id_mapping("FROM unseen", column)}))"""
    for kind, column in (("user", "uid"), ("book", "book_id"))
)


def incremental_book_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the changes and return the vectors added to or removed from the feature table."""
    tables = common.load_behavior(spark, data_dir, incremental.VECTORS)
    with tables.batch():
        return incremental.apply_changes(tables, common.changes(spark, data_dir))


VECTOR_CHANGES_SQL = f"""
    WITH earlier AS ({sql.vectors(sql.CURRENT_BEHAVIOR)}), later AS ({sql.vectors(sql.CHANGED_BEHAVIOR)})
    SELECT *, 'added' AS status FROM (FROM later EXCEPT FROM earlier)
    UNION ALL SELECT *, 'removed' FROM (FROM earlier EXCEPT FROM later)"""


def incremental_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute the pairs of changed books and return the updated pair table."""
    return _load_and_apply_changes(spark, data_dir, incremental.PAIRS).read(
        incremental.PAIRS
    )


CHANGED_PAIRS_SQL = f"""{sql.with_pairs(sql.CHANGED_BEHAVIOR)}
    SELECT book1_id, book2_id, vector_pairs, similarity FROM pairs"""


def incremental_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the recommendations of affected users and return all stored lists."""
    tables = _load_and_apply_changes(
        spark, data_dir, incremental.PAIRS, incremental.LISTS
    )
    return tables.read(incremental.LISTS)


CHANGED_LISTS_SQL = sql.with_pairs(sql.CHANGED_BEHAVIOR) + sql.lists(sql.picks(10))


def incremental_grouped_recommendations(
    spark: SparkSession, data_dir: str, groups: int = 10, depth: int = 10
) -> DataFrame:
    """Merge changes into all tables of a completed grouped run and return its recommendations."""
    settings = replace(GROUPED_EXACT, groups=groups, depth=depth)
    warehouse = common.new_warehouse(spark)
    run_stages(
        spark,
        common.table_path(data_dir, "user_behavior"),
        warehouse,
        settings=settings,
    )
    tables = common.new_live_tables(spark)
    with tables.batch():
        incremental.adopt_run(tables, warehouse, settings)
        incremental.apply_changes(tables, common.changes(spark, data_dir))
    return tables.read(incremental.LISTS)


CHANGED_GROUPED_LISTS_SQL = sql.with_pairs(sql.CHANGED_BEHAVIOR) + sql.lists(
    sql.picks(10, sql.NOT_LIKED_IN_GROUP)
)


def export_list_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the diff between the recommendations before and after the changes."""
    behavior = common.behavior(spark, data_dir)
    warehouse = common.new_warehouse(spark)

    def write_recommendations(table_name: str, behavior_df: DataFrame) -> DataFrame:
        return warehouse.overwrite(
            table_name, direct.recommend(behavior_df, GLOBAL_EXACT)
        )

    old_lists, new_lists = run_concurrently(
        spark,
        lambda: write_recommendations("old_lists", behavior),
        lambda: write_recommendations(
            "new_lists", apply_changes(behavior, common.changes(spark, data_dir))
        ),
    )
    return warehouse.overwrite(stages.LIST_CHANGES, list_changes(old_lists, new_lists))


_LIST_ENTRIES = f"""
    SELECT uid, book_id,
        row_number() OVER (PARTITION BY uid ORDER BY max(similarity) DESC, book_id)::INT AS rank
    FROM ({sql.picks(10)}) GROUP BY uid, book_id"""
LIST_CHANGES_SQL = f"""
    WITH earlier AS ({sql.with_pairs()} {_LIST_ENTRIES}),
    later AS ({sql.with_pairs(sql.CHANGED_BEHAVIOR)} {_LIST_ENTRIES})
    SELECT uid, book_id,
        if(a.rank IS NULL, 'added', if(b.rank IS NULL, 'removed', 'moved')) AS status,
        a.rank AS old_rank, b.rank AS new_rank
    FROM earlier a FULL JOIN later b USING (uid, book_id)
    WHERE a.rank IS DISTINCT FROM b.rank"""


def rebuild_one_group(spark: SparkSession, data_dir: str, group: int = 3) -> DataFrame:
    """Rebuild one group with the changes applied, then summarize the pairs by group and book."""
    behavior = common.behavior(spark, data_dir)
    warehouse, updated_behavior = run_concurrently(
        spark,
        lambda: common.store_pairs(behavior, GROUPED_EXACT),
        lambda: apply_changes(behavior, common.changes(spark, data_dir)),
    )
    stages.rebuild_group(updated_behavior, warehouse, GROUPED_EXACT, group)
    summary = neighbor_summary(
        stages.stored_pairs(warehouse, GROUPED_EXACT), ["group_id"]
    )
    return ids.decode(summary, warehouse.read_sized(intake.BOOK_IDS.table), "book_id")


REBUILT_GROUP_SQL = f"""
    SELECT group_id, book1_id AS book_id, count(*) AS neighbors, avg(similarity) AS mean_similarity
    FROM (FROM ({GROUP_PAIRS_SQL}) WHERE group_id <> 3
          UNION ALL FROM ({sql.with_pairs(sql.CHANGED_BEHAVIOR)} {GROUP_PAIRS}) WHERE group_id = 3)
    GROUP BY ALL"""


def merge_result_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the current recommendations into the stored legacy ones and return the result."""
    legacy_lists, current_lists = run_concurrently(
        spark,
        lambda: direct.recommend(
            common.read_raw_legacy_behavior(spark, data_dir), UNGROUPED_EXACT
        ),
        lambda: direct.recommend(
            common.read_raw_behavior(spark, data_dir), GLOBAL_EXACT
        ),
    )
    tables = common.new_live_tables(spark)
    for source, lists in (("legacy", legacy_lists), ("current", current_lists)):
        with tables.batch():
            incremental.upsert_lists(tables, lists.withColumn("source", lit(source)))
    return tables.read(incremental.LISTS)


MERGED_LISTS_SQL = f"""
    SELECT * FROM (
        SELECT *, 'current' AS source FROM ({sql.with_pairs()} {sql.lists(sql.picks(10))})
        UNION ALL SELECT *, 'legacy' FROM ({LEGACY_LISTS_SQL}))
    QUALIFY row_number() OVER (PARTITION BY uid ORDER BY source = 'legacy') = 1"""
