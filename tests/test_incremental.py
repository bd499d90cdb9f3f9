"""Tests that incremental change batches produce the same tables as a full rebuild."""

import pytest
from pyspark.sql import DataFrameReader

from shelfmate.operators.feeds import apply_changes
from shelfmate.plans import incremental, stages
from shelfmate.queries import common, sql, streams, updates
from shelfmate.settings import Settings
from shelfmate.sources.live_tables import BUCKET_ROWS_CONF, LiveTables
from tests import samples
from tests.compare import assert_matches_sql, assert_same_rows, collect_rows
from tests.samples import change, row


def apply_change_batch(tables, changes):
    with tables.batch():
        incremental.apply_changes(
            tables, samples.frame(tables.spark, "behavior_changes", changes)
        )


def assert_all_tables_current(tables, data_dir):
    for stored_df, expected_sql in [
        (incremental.current_behavior(tables), updates.CHANGED_BEHAVIOR_SQL),
        (
            tables.read(incremental.VECTORS).drop("behavior_rows"),
            sql.vectors(sql.CHANGED_BEHAVIOR),
        ),
        (tables.read(incremental.NEIGHBORS), streams.CHANGED_NEIGHBORS_SQL),
        (tables.read(incremental.PAIRS), updates.CHANGED_PAIRS_SQL),
        (tables.read(incremental.LISTS), updates.CHANGED_LISTS_SQL),
    ]:
        assert_matches_sql(stored_df, data_dir, expected_sql)


def test_out_of_order_batches_of_any_size_match_full_rebuild(spark, odd_dir):
    changes = samples.read_table(odd_dir, "behavior_changes")
    tables = common.load_behavior(spark, odd_dir, *incremental.DERIVED_TABLES)
    for batch in (changes[:-4], changes[-4:]):
        apply_change_batch(tables, batch)
    assert_all_tables_current(tables, odd_dir)

    unchanged_tables = (
        incremental.BEHAVIOR,
        incremental.VECTORS,
        incremental.PAIRS,
        incremental.LISTS,
    )
    files_before = [
        sorted(tables.read(table).inputFiles()) for table in unchanged_tables
    ]
    apply_change_batch(tables, changes)
    assert [
        sorted(tables.read(table).inputFiles()) for table in unchanged_tables
    ] == files_before


def test_bootstrapped_tables_match_rebuild_with_same_settings(spark, odd_dir):
    settings = Settings(groups=3, hash_tables=2, depth=2)
    behavior_df = common.behavior(spark, odd_dir)
    initial_run = common.store_pairs(behavior_df, settings)
    tables = common.new_live_tables(spark)
    stages.recommend(initial_run, settings)
    with tables.batch():
        incremental.adopt_run(tables, initial_run, settings, initial_run.path("models"))
    changes = samples.read_table(odd_dir, "behavior_changes")
    # The last change adds a book to the user's group without introducing a new vector.
    last_change = change(10_000, 0, row("only a group changes", "new to most", 4, 1))
    changes += [change(10_001, 0, row("u2", "new to most", 4, 1)), last_change]
    for batch in (changes[:-1], changes[-1:]):
        apply_change_batch(LiveTables(spark, tables.root), batch)

    updated_df = apply_changes(
        behavior_df, samples.frame(spark, "behavior_changes", changes)
    )
    rebuild = common.store_pairs(updated_df, settings)
    tables = LiveTables(spark, tables.root)
    expected_pairs_df = stages.read_decoded_pairs(rebuild, settings).drop("block_rank")
    assert_same_rows(
        collect_rows(tables.read(incremental.PAIRS)), collect_rows(expected_pairs_df)
    )
    assert_same_rows(
        collect_rows(tables.read(incremental.LISTS)),
        collect_rows(stages.recommend(rebuild, settings)),
    )
    for table in incremental.ID_MAPPINGS:
        index_by_id = dict(collect_rows(tables.read(table)))
        assert sorted(index_by_id.values()) == list(range(len(index_by_id)))
        assert (
            dict(collect_rows(initial_run.read(table.name))).items()
            < index_by_id.items()
        )
        assert dict(collect_rows(rebuild.read(table.name))).keys() <= index_by_id.keys()


def test_pairs_updated_in_bootstrap_batch_are_written_once(spark, tmp_path):
    settings = Settings(groups=2, hash_tables=None, depth=2)
    rows = [row(f"u{i // 3}", f"b{i % 11}", i % 3, i % 2, 0, 0, i) for i in range(60)]
    changes = [
        change(1, 1, row("new", "b0", 5)),
        change(2, 1, row("u0", "b1"), op="delete"),
    ]
    behavior_df = samples.frame(spark, "user_behavior", rows)
    changes = samples.frame(spark, "behavior_changes", changes)
    initial_run = common.store_pairs(behavior_df, settings)
    tables = LiveTables(spark, str(tmp_path))
    stages.recommend(initial_run, settings)
    with tables.batch():
        incremental.adopt_run(tables, initial_run, settings)
        incremental.apply_changes(tables, changes)

    rebuild = common.store_pairs(apply_changes(behavior_df, changes), settings)
    expected_pairs = collect_rows(
        stages.read_decoded_pairs(rebuild, settings).drop("block_rank")
    )
    assert_same_rows(
        collect_rows(LiveTables(spark, tables.root).read(incremental.PAIRS)),
        expected_pairs,
    )
    written_df = spark.read.parquet(f"{tmp_path}/{incremental.PAIRS.name}/*/rows")
    assert written_df.count() == len(expected_pairs)


def test_small_batch_skips_most_files(spark, tmp_path, conf, monkeypatch):
    conf({BUCKET_ROWS_CONF: 10})
    behavior = [
        row(f"u{i // 2}", f"b{i % 7}", i % 3, i % 11, 0, 0, i) for i in range(700)
    ]
    changes = [
        change(i, 1, record | {"total_reading_duration": 0.5})
        for i, record in enumerate(behavior)
    ]
    data_dir = samples.write_tables(
        tmp_path, {"user_behavior": behavior, "behavior_changes": changes[100:110]}
    )
    tables = common.load_behavior(spark, data_dir, *incremental.DERIVED_TABLES)
    large_tables = incremental.BEHAVIOR, incremental.VECTORS
    stored_files = {
        file for table in large_tables for file in tables.read(table).inputFiles()
    }

    opened_files = set()
    original_parquet = DataFrameReader.parquet

    def spy_parquet(reader, *paths):
        df = original_parquet(reader, *paths)
        opened_files.update(df.inputFiles())
        return df

    with monkeypatch.context() as patch:
        patch.setattr(DataFrameReader, "parquet", spy_parquet)
        apply_change_batch(tables, changes[100:110])
    assert 0 < len(opened_files & stored_files) < len(stored_files) / 8
    assert_all_tables_current(tables, data_dir)


def test_upserts_recommendations_only_for_affected_users(spark, tmp_path, monkeypatch):
    favorite_by_user = {"ann": "a", "bob": "b", "cy": "c", "di": "c"}
    behavior = [row(uid, book, 0, 1) for uid, book in favorite_by_user.items()]
    changes = [
        change(1, 1, row("eve", "a", 0, 1)),
        change(2, 1, row("di", "c"), op="delete"),
    ]
    input_tables = {"user_behavior": behavior, "behavior_changes": changes}
    data_dir = samples.write_tables(tmp_path, input_tables)
    tables = common.load_behavior(spark, data_dir, *incremental.DERIVED_TABLES)
    original_upsert, upserted_keys = tables.upsert, {}

    def spy_upsert(table, rows, keys):
        upserted_keys[table] = sorted(collect_rows(keys.frame.select(*table.key)))
        original_upsert(table, rows, keys)

    monkeypatch.setattr(tables, "upsert", spy_upsert)
    apply_change_batch(tables, changes)
    assert upserted_keys[incremental.LISTS] == [("di",), ("eve",)]
    assert_all_tables_current(tables, data_dir)


def test_late_changes_do_not_override_newer_upserts_or_deletes(spark, tmp_path):
    tables = LiveTables(spark, str(tmp_path))
    behavior_df = samples.frame(
        spark, "user_behavior", [row("u", book, 1) for book in "aabcc"]
    )
    with tables.batch():
        incremental.load(tables, behavior_df)
    apply_change_batch(
        tables,
        [change(1, 9, row("u", "a", 2)), change(2, 9, row("u", "b"), op="delete")],
    )
    apply_change_batch(
        tables, [change(3, 5, row("u", "a", 3)), change(4, 5, row("u", "b", 3))]
    )
    stored_df = incremental.current_behavior(tables).select(
        "book_id", "rating", "change_id"
    )
    assert sorted(collect_rows(stored_df)) == [
        ("a", 2, 1),
        ("c", 1, None),
        ("c", 1, None),
    ]
    with pytest.raises(ValueError, match="already"):
        incremental.load(tables, behavior_df)


def test_upserting_recommendations_is_idempotent(spark, tmp_path):
    tables = LiveTables(spark, str(tmp_path))
    old_rows = [("ann", ["a"]), ("bob", ["b"])]
    new_rows = [("bob", []), ("cy", ["c"])]
    for rows in (old_rows, new_rows, new_rows):
        with tables.batch():
            batch_df = spark.createDataFrame(
                rows, "uid string, recommended_books array<string>"
            )
            incremental.upsert_lists(tables, batch_df)
    assert sorted(collect_rows(tables.read(incremental.LISTS))) == [
        old_rows[0],
        *new_rows,
    ]
