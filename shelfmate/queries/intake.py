"""Ingestion queries: profile, clean, validate and reconcile the input sources."""

from pyspark.sql import DataFrame, SparkSession

from shelfmate.operators import cleaning, feeds, reports
from shelfmate.plans import intake
from shelfmate.queries import common, sql
from shelfmate.sources import catalog

BEHAVIOR_TABLES = ("user_behavior", "legacy_behavior")


def inspect_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the columns of both behavior tables from the Spark catalog, with row and null counts."""
    with catalog.temporary_database(spark) as database:
        for name in BEHAVIOR_TABLES:
            catalog.register_external_table(
                spark, database, name, common.table_path(data_dir, name)
            )
        return catalog.inspect_database(spark, database)


COLUMN_COUNTS_SQL = " UNION ALL ".join(
    f"""
    SELECT table_name, column_name, ordinal_position::INT AS column_position,
        row_count, row_count - filled AS null_count
    FROM (SELECT count(*) AS row_count FROM {name}),
        (UNPIVOT (SELECT count(COLUMNS(*)) FROM {name})
         ON COLUMNS(*) INTO NAME column_name VALUE filled)
    JOIN information_schema.columns USING (column_name) WHERE table_name = '{name}'"""
    for name in BEHAVIOR_TABLES
)


def clean_behavior(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the behavior rows that have both ids, with invalid measures set to 0."""
    return common.new_warehouse(spark).overwrite(
        intake.BEHAVIOR_TABLE, common.behavior(spark, data_dir)
    )


CLEAN_BEHAVIOR_SQL = f"SELECT {sql.BEHAVIOR_COLUMNS} FROM ({sql.CURRENT_BEHAVIOR})"


def validate_behavior(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid rows and return them with the failure reason and invalid measures."""
    raw = common.read_raw_behavior(spark, data_dir)
    quarantined = intake.quarantine_invalid_rows(raw, common.new_warehouse(spark))
    return quarantined.select("uid", "book_id", "reason", "bad_measures")


_INVALID_MEASURE_NAMES = ", ".join(
    f"if(isfinite({name}::DOUBLE), NULL, '{name}')"
    for name in sql.VECTOR_COLUMNS.split(", ")
)
INVALID_ROWS_SQL = f"""
    SELECT uid, book_id,
        CASE WHEN uid IS NULL THEN 'null_uid' WHEN book_id IS NULL THEN 'null_book_id'
            WHEN bad_measures <> '' THEN 'bad_measure' WHEN {sql.mask()} = 0 THEN 'all_zero'
        END AS reason, bad_measures
    FROM (SELECT *, concat_ws(',', {_INVALID_MEASURE_NAMES}) AS bad_measures FROM user_behavior)
    WHERE reason IS NOT NULL"""


def union_behavior_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the cleaned current and legacy behavior tables under a common schema."""
    return cleaning.union_sources(
        common.behavior(spark, data_dir), common.legacy(spark, data_dir)
    )


BOTH_SOURCES_SQL = f"""
    SELECT 'legacy' AS source, {sql.BEHAVIOR_COLUMNS}, interaction_count, comment_likes
    FROM ({sql.LEGACY_BEHAVIOR})
    UNION ALL SELECT 'current', {sql.BEHAVIOR_COLUMNS}, NULL, NULL FROM ({sql.CURRENT_BEHAVIOR})"""


def reconcile_behavior_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether the current and legacy tables match for each user and book."""
    return cleaning.reconcile(
        common.behavior(spark, data_dir), common.legacy(spark, data_dir)
    )


_VECTOR_SETS = f"""
    SELECT uid, book_id, count(*) AS n, list_sort(list(DISTINCT [{sql.VECTOR_COLUMNS}])) AS vectors"""
SOURCE_AGREEMENT_SQL = f"""
    SELECT uid, book_id, coalesce(c.n, 0) AS current_rows, coalesce(l.n, 0) AS legacy_rows,
        CASE WHEN l.n IS NULL THEN 'only_current' WHEN c.n IS NULL THEN 'only_legacy'
            WHEN c.vectors = l.vectors THEN 'same' ELSE 'different' END AS status
    FROM ({_VECTOR_SETS} FROM ({sql.CURRENT_BEHAVIOR}) GROUP BY ALL) c
    FULL JOIN ({_VECTOR_SETS} FROM ({sql.LEGACY_BEHAVIOR}) GROUP BY ALL) l USING (uid, book_id)"""


def behavior_from_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the raw event log into a behavior table, then write and return it."""
    totals = feeds.behavior_from_events(common.events(spark, data_dir))
    return common.new_warehouse(spark).overwrite(intake.BEHAVIOR_TABLE, totals)


EVENT_TOTALS_SQL = sql.EVENT_TOTALS


def book_engagement_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each book's row count with approximate reader count and reading time percentiles."""
    return reports.book_engagement(common.behavior(spark, data_dir))
