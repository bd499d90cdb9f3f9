"""Shared query helpers: input readers, scratch output locations and common preprocessing."""

from pyspark.sql import DataFrame, SparkSession

from shelfmate.operators.cleaning import clean
from shelfmate.operators.features import book_profiles
from shelfmate.operators.groups import with_user_group
from shelfmate.operators.neighbors import nearest
from shelfmate.operators.rankings import unpack
from shelfmate.operators.tiles import Profiles
from shelfmate.plans import incremental, stages
from shelfmate.settings import GROUPED, Settings
from shelfmate.sources import inputs
from shelfmate.sources.live_tables import LiveTables, Table
from shelfmate.sources.scratch import new_folder
from shelfmate.sources.warehouse import Warehouse


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_raw_behavior(spark: SparkSession, data_dir: str) -> DataFrame:
    return inputs.read_behavior(spark, table_path(data_dir, "user_behavior"))


def read_raw_legacy_behavior(spark: SparkSession, data_dir: str) -> DataFrame:
    return inputs.read_legacy_behavior(spark, table_path(data_dir, "legacy_behavior"))


def behavior(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean(read_raw_behavior(spark, data_dir))


def grouped_behavior(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_user_group(behavior(spark, data_dir), GROUPED.groups)


def legacy(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean(read_raw_legacy_behavior(spark, data_dir))


def changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return inputs.read_changes(spark, table_path(data_dir, "behavior_changes"))


def events(spark: SparkSession, data_dir: str) -> DataFrame:
    return inputs.read_events(spark, table_path(data_dir, "reading_events"))


def books(spark: SparkSession, data_dir: str) -> DataFrame:
    return inputs.read_books(spark, table_path(data_dir, "books"))


def profiles(behavior_df: DataFrame) -> Profiles:
    return Profiles.store(book_profiles(behavior_df))


def new_warehouse(spark: SparkSession) -> Warehouse:
    return Warehouse(spark, new_folder(spark))


def new_live_tables(spark: SparkSession) -> LiveTables:
    return LiveTables(spark, new_folder(spark))


def nearest_books(behavior_df: DataFrame, top_k: int) -> DataFrame:
    stored_profiles = profiles(behavior_df)
    return nearest(stored_profiles, stored_profiles, top_k)


def neighbor_links(behavior_df: DataFrame, top_k: int) -> DataFrame:
    return unpack(nearest_books(behavior_df, top_k))


def store_pairs(behavior_df: DataFrame, settings: Settings) -> Warehouse:
    """Run the feature and similarity stages in a new warehouse and return it."""
    warehouse = new_warehouse(behavior_df.sparkSession)
    stages.prepare_features(behavior_df, warehouse, settings)
    stages.find_similar_books(warehouse, settings, warehouse.path("models"))
    return warehouse


def load_behavior(
    spark: SparkSession, data_dir: str, *derived_tables: Table
) -> LiveTables:
    """Create live tables populated with the behavior table and the given derived tables."""
    tables = new_live_tables(spark)
    with tables.batch():
        incremental.load(tables, read_raw_behavior(spark, data_dir), derived_tables)
    return tables
