"""Tests for batch runs: output tables, failure handling, restarts and the CLI."""

from dataclasses import replace

import pytest

from shelfmate import cli
from shelfmate.operators.feeds import apply_changes
from shelfmate.operators.neighbors import ranking_from_pairs
from shelfmate.plans import incremental, stages
from shelfmate.plans.recovery_drill import FailingWarehouse
from shelfmate.plans.runs import StageError, run_stages
from shelfmate.queries import common, recommendations, streams, updates
from shelfmate.settings import GROUPED_EXACT, Settings
from shelfmate.sources import catalog
from shelfmate.sources.live_tables import LiveTables
from shelfmate.sources.warehouse import IncompleteTableError, Warehouse
from shelfmate.streaming import jobs
from tests import brute_force, samples
from tests.compare import assert_matches_sql, final_plan, collect_rows, run_sql


@pytest.fixture
def source(odd_dir):
    return common.table_path(odd_dir, "user_behavior")


def list_parquet_files(directory):
    return {str(path.relative_to(directory)) for path in directory.rglob("*.parquet")}


def test_restart_keeps_completed_output_and_recomputes_incomplete_output(
    spark, source, odd_dir, tmp_path
):
    options = {"settings": GROUPED_EXACT, "run_id": "march", "groups_per_write": 4}
    with pytest.raises(StageError, match="stage 'similarity' failed"):
        run_stages(spark, source, FailingWarehouse(spark, str(tmp_path)), **options)
    assert not (tmp_path / stages.LISTS).exists()
    with pytest.raises(IncompleteTableError, match="pairs of group 5"):
        stages.recommend(Warehouse(spark, str(tmp_path)), GROUPED_EXACT)

    files_before = list_parquet_files(tmp_path)
    uncommitted_files = {
        name
        for name in files_before
        if any(f"group_id={g}/" in name for g in (5, 6, 7, 8))
    }
    lists_df = run_stages(spark, source, str(tmp_path), **options)
    assert (
        uncommitted_files
        and files_before - list_parquet_files(tmp_path) == uncommitted_files
    )
    assert_matches_sql(lists_df, odd_dir, recommendations.GROUPED_LISTS_SQL)

    committed_files = list_parquet_files(tmp_path)
    run_stages(spark, source, str(tmp_path), **options)
    assert list_parquet_files(tmp_path) == committed_files


def test_changed_settings_recompute_output_in_same_location(
    spark, source, odd_dir, tmp_path
):
    run_stages(spark, source, str(tmp_path), settings=GROUPED_EXACT, run_id="march")
    settings = replace(GROUPED_EXACT, groups=3, depth=4, max_distance=0.5)
    lists_df = run_stages(
        spark, source, str(tmp_path), settings=settings, run_id="march"
    )

    rows = brute_force.clean(samples.read_table(odd_dir, "user_behavior"))
    similarities = brute_force.similarities(rows, min_index=0.5)
    assert dict(collect_rows(lists_df)) == brute_force.lists(
        rows, similarities, depth=4, groups=3
    )
    warehouse = Warehouse(spark, str(tmp_path))
    assert warehouse.read(stages.GROUPED_BEHAVIOR).count() == len(rows)
    pairs_df = stages.stored_pairs(warehouse, settings)
    assert {row.group_id for row in pairs_df.collect()} == {1, 2, 3}
    assert "PartitionFilters: [isnotnull(group_id" in final_plan(
        pairs_df.filter("group_id = 2")
    )
    top_neighbors_df = ranking_from_pairs(
        stages.read_decoded_pairs(warehouse, settings), settings.scope
    )(5, None)
    plan = final_plan(top_neighbors_df)
    assert "LessThanOrEqual(block_rank,5)" in plan and "Window" not in plan


def test_rebuild_group_overwrites_only_its_partition(
    spark, odd_dir, empty_dir, tmp_path
):
    warehouse = Warehouse(spark, str(tmp_path))
    stages.prepare_features(
        common.read_raw_behavior(spark, odd_dir), warehouse, GROUPED_EXACT
    )
    stages.find_similar_books(warehouse, GROUPED_EXACT)
    files_before = list_parquet_files(tmp_path / stages.GROUP_PAIRS)
    stages.rebuild_group(
        common.read_raw_behavior(spark, empty_dir), warehouse, GROUPED_EXACT, 3
    )
    changed_files = files_before ^ list_parquet_files(tmp_path / stages.GROUP_PAIRS)
    assert {name.split("/")[0] for name in changed_files} == {"group_id=3"}
    assert (
        stages.stored_pairs(warehouse, GROUPED_EXACT).filter("group_id = 3").count()
        == 0
    )


@pytest.mark.parametrize("by_name", [False, True], ids=["folder", "database"])
def test_rebuilt_group_matches_full_recompute(
    spark, source, odd_dir, tmp_path, by_name
):
    updated_path = str(tmp_path / "fresh")
    live_path = str(tmp_path / "live")
    updated_df = apply_changes(
        common.behavior(spark, odd_dir), common.changes(spark, odd_dir)
    )
    updated_df.write.parquet(updated_path)
    with catalog.temporary_database(spark) as database:
        run_location = database if by_name else str(tmp_path / "run")
        for command in (
            ["features", "--source", source, "--output", run_location],
            ["similarity", "--output", run_location],
            [
                "rebuild-group",
                "--group",
                "3",
                "--source",
                updated_path,
                "--output",
                run_location,
            ],
            ["recommend", "--output", run_location],
            ["adopt-run", "--run", run_location, "--output", live_path],
        ):
            assert cli.main([*command, "--hash-tables", "0"]) == 0

    def filter_to_rebuilt_group(rows):
        return {
            uid: books for uid, books in rows if brute_force.get_user_group(uid) == 3
        }

    expected = filter_to_rebuilt_group(
        run_sql(odd_dir, updates.CHANGED_GROUPED_LISTS_SQL)[1]
    )
    assert (
        filter_to_rebuilt_group(
            collect_rows(LiveTables(spark, live_path).read(incremental.LISTS))
        )
        == expected
    )


def test_run_with_many_hash_tables_finds_farthest_matches(
    spark, source, odd_dir, tmp_path
):
    path_args = [
        "--source",
        source,
        "--output",
        str(tmp_path),
        "--models",
        str(tmp_path / "models"),
    ]
    assert (
        cli.main(["run", *path_args, "--farthest-first", "--hash-tables", "128"]) == 0
    )
    lists_df = Warehouse(spark, str(tmp_path)).read(stages.LISTS)
    assert_matches_sql(lists_df, odd_dir, recommendations.FARTHEST_MATCH_LISTS_SQL)


def test_publish_overwrites_existing_table(spark):
    with catalog.temporary_database(spark) as database:
        for count in (5, 2):
            assert (
                catalog.publish_table(spark.range(count), f"{database}.lists").count()
                == count
            )


def test_exports_list_changes_between_directory_and_database(spark, tmp_path):
    schema = "uid string, recommended_books array<string>"
    old_rows = [("ann", ["a", "b", "c"]), ("bob", ["a"])]
    new_rows = [("ann", ["a", "c", "d"]), ("cy", [])]
    with catalog.temporary_database(spark) as database:
        for location, rows in ((str(tmp_path), old_rows), (database, new_rows)):
            warehouse = catalog.open_warehouse(spark, location)
            warehouse.overwrite(stages.LISTS, spark.createDataFrame(rows, schema))
        assert (
            cli.main(["export-changes", "--run", str(tmp_path), "--output", database])
            == 0
        )
        assert sorted(
            collect_rows(spark.table(f"{database}.{stages.LIST_CHANGES}"))
        ) == [
            ("ann", "b", "removed", 2, None),
            ("ann", "c", "moved", 3, 2),
            ("ann", "d", "added", None, 3),
            ("bob", "a", "removed", 1, None),
        ]


@pytest.mark.parametrize("wrong", [{"groups": 0}, {"depth": 0}, {"max_distance": 1.5}])
def test_rejects_invalid_settings(wrong):
    with pytest.raises(ValueError, match=next(iter(wrong))):
        Settings(**wrong)


def test_stage_failure_logs_stage_name_and_sets_exit_code(
    spark, odd_dir, tmp_path, caplog
):
    books_path = common.table_path(odd_dir, "books")
    path_args = ["--source", books_path, "--output", str(tmp_path)]
    assert cli.main(["run", *path_args, "--hash-tables", "0"]) == 1
    assert "stage 'features' failed: missing columns: uid" in caplog.text
    assert not list_parquet_files(tmp_path)


def test_hashed_run_fails_fast_without_model_path(spark, source, tmp_path, caplog):
    assert cli.main(["run", "--source", source, "--output", str(tmp_path)]) == 1
    assert "location for its models" in caplog.text
    assert not list(tmp_path.iterdir())


def test_stages_run_individually_on_catalog_tables(spark, odd_dir, tmp_path, capsys):
    common_args = ["--output", str(tmp_path), "--groups", "0", "--hash-tables", "0"]
    commands = [
        ["features", "--source", "legacy", "--legacy", *common_args],
        ["similarity", *common_args],
        ["recommend", "--publish", "lists", "--views", *common_args],
        ["inspect-database"],
    ]
    with catalog.temporary_database(spark) as database:
        legacy_path = common.table_path(odd_dir, "legacy_behavior")
        catalog.register_external_table(spark, database, "legacy", legacy_path)
        exit_codes = [
            cli.main(["--database", database, *command]) for command in commands
        ]
        spark.catalog.setCurrentDatabase("default")
        assert exit_codes == [0, 0, 0, 0]
        for name in ("lists", stages.LISTS):
            lists_df = spark.table(f"{database}.{name}")
            assert_matches_sql(lists_df, odd_dir, recommendations.LEGACY_LISTS_SQL)
        assert {stages.FEATURES, stages.PAIRS} < set(
            catalog.list_tables(spark, database)
        )
    assert "lists\trecommended_books\t2" in capsys.readouterr().out


@pytest.mark.parametrize("command", ["apply-changes", "follow-changes"])
def test_cli_applies_changes_to_live_tables(spark, source, odd_dir, tmp_path, command):
    changes_path = common.table_path(odd_dir, "behavior_changes")
    assert cli.main(["load", "--source", source, "--output", str(tmp_path)]) == 0
    assert cli.main([command, "--source", changes_path, "--output", str(tmp_path)]) == 0
    behavior_df = incremental.current_behavior(LiveTables(spark, str(tmp_path)))
    assert_matches_sql(behavior_df, odd_dir, updates.CHANGED_BEHAVIOR_SQL)


def test_cli_processes_event_streams(spark, source, odd_dir, tmp_path):
    events_path = common.table_path(odd_dir, "reading_events")
    output_path = str(tmp_path)
    ungrouped_args = ["--groups", "0", "--hash-tables", "0"]
    with catalog.temporary_database(spark) as database:
        for command in (
            ["follow-events", "--source", events_path, "--derive", "lists"],
            ["publish-live", f"{database}.lists"],
            ["follow-trends", "--source", events_path],
            ["features", "--source", source, *ungrouped_args],
            ["similarity", *ungrouped_args],
            ["answer-favorites", "--source", events_path],
        ):
            assert cli.main([*command, "--output", output_path]) == 0
        assert_matches_sql(
            spark.table(f"{database}.lists"), odd_dir, streams.EVENT_LISTS_SQL
        )
    trending_df = LiveTables(spark, output_path).read(jobs.TRENDING)
    assert_matches_sql(trending_df, odd_dir, streams.TRENDING_BOOKS_SQL)
    recommendations_df = LiveTables(spark, output_path).read(
        jobs.FAVORITE_RECOMMENDATIONS
    )
    assert_matches_sql(
        recommendations_df, odd_dir, streams.FAVORITE_RECOMMENDATIONS_SQL
    )


def test_validation_prints_rejection_reasons(spark, source, tmp_path, capsys):
    assert cli.main(["validate", "--source", source, "--output", str(tmp_path)]) == 0
    stdout = capsys.readouterr().out
    assert all(reason in stdout for reason in ("null_uid", "bad_measure", "all_zero"))


def test_cli_runs_query_by_name(spark, odd_dir, tmp_path):
    assert (
        cli.main(["query", "liked_books", odd_dir, "--save", str(tmp_path / "likes")])
        == 0
    )
    saved_df = spark.read.parquet(str(tmp_path / "likes"))
    assert_matches_sql(saved_df, odd_dir, recommendations.LIKES_SQL)


def test_direct_run_writes_expected_lists_without_storing_pairs(
    spark, source, odd_dir, tmp_path
):
    settings_args = ["--groups", "3", "--depth", "4", "--max-distance", "0.5"]
    assert (
        cli.main(
            [
                "run-direct",
                "--source",
                source,
                "--output",
                str(tmp_path),
                *settings_args,
            ]
        )
        == 0
    )
    warehouse = Warehouse(spark, str(tmp_path))
    assert warehouse.table_names() == [stages.LISTS]
    rows = brute_force.clean(samples.read_table(odd_dir, "user_behavior"))
    expected = brute_force.lists(
        rows, brute_force.similarities(rows, 0.5), depth=4, groups=3
    )
    assert dict(collect_rows(warehouse.read(stages.LISTS))) == expected
