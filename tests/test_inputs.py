"""Tests for input reading, schema validation, quarantine and the catalog."""

import pytest
from pyspark.sql.functions import lit

from shelfmate.operators.cleaning import clean
from shelfmate.plans import intake
from shelfmate.queries import common
from shelfmate.sources import catalog, inputs
from shelfmate.sources.warehouse import Warehouse
from tests.compare import assert_same_rows, final_plan, collect_rows


@pytest.fixture
def raw(spark, odd_dir):
    return common.read_raw_behavior(spark, odd_dir)


def test_schema_error_lists_missing_columns(raw):
    with pytest.raises(inputs.SchemaValidationError, match="rating, share_count"):
        inputs.conform_to_schema(
            raw.drop("rating", "share_count"), inputs.BEHAVIOR_SCHEMA
        )


def test_rejects_string_typed_measure(raw):
    with pytest.raises(inputs.SchemaValidationError, match="rating must be numeric"):
        inputs.conform_to_schema(
            raw.withColumn("rating", lit("4")), inputs.BEHAVIOR_SCHEMA
        )


def test_numeric_type_coercion_is_lossless(spark):
    df = spark.sql(
        "SELECT 7 AS UID, 8 AS book_id, 0.25 AS total_reading_duration, true AS is_favorited, "
        "4F AS rating, 0.5D AS share_count, 1Y AS total_comments, 'x' AS extra"
    )
    cleaned_df = clean(inputs.conform_to_schema(df, inputs.BEHAVIOR_SCHEMA))
    assert collect_rows(cleaned_df) == [("7", "8", 0.25, 1, 4, 0.5, 1)]


def test_cleaning_is_idempotent(raw):
    assert_same_rows(collect_rows(clean(clean(raw))), collect_rows(clean(raw)))


def test_scan_uses_column_pruning_and_predicate_pushdown(raw):
    plan = final_plan(clean(raw).select("uid").distinct())
    assert "ReadSchema: struct<uid:string,book_id:string>" in plan
    assert "PushedFilters: [IsNotNull(uid), IsNotNull(book_id)]" in plan


def test_union_of_valid_and_quarantined_rows_equals_input(spark, raw, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    quarantined_df = intake.quarantine_invalid_rows(raw, warehouse).select(raw.columns)
    combined_df = quarantined_df.union(warehouse.read(intake.VALID_BEHAVIOR_TABLE))
    assert sorted(map(repr, collect_rows(combined_df))) == sorted(
        map(repr, collect_rows(raw))
    )


def test_database_lists_and_previews_only_its_own_tables(spark, raw, odd_dir):
    raw.createOrReplaceTempView("unrelated_view")
    with catalog.temporary_database(spark) as database:
        assert catalog.inspect_database(spark, database).count() == 0
        table_path = common.table_path(odd_dir, "user_behavior")
        catalog.register_external_table(spark, database, "behavior", table_path)
        assert catalog.list_tables(spark, database) == ["behavior"]
        assert catalog.preview_table(spark, database, "behavior").count() == 20
    assert not spark.catalog.databaseExists(database)
    assert raw.count() > 20
