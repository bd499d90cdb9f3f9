"""Tests for scratch tables, the warehouse and live tables."""

import os
import random
from types import SimpleNamespace

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit, raise_error, when, xxhash64

from shelfmate.session import SKEW_JOIN_CONF, preferring
from shelfmate.sources import catalog, filesystem, scratch
from shelfmate.sources.live_tables import BUCKET_ROWS_CONF, LiveTables, Table
from shelfmate.sources.warehouse import IncompleteTableError, Warehouse
from tests.compare import final_plan, collect_rows

NUMBERS_TABLE = Table("numbers", ("id",), looked_up_by=("id",))
OTHERS_TABLE = Table("others", ("id",))


def test_scratch_tables_use_checkpoint_dir_and_are_deleted_on_scope_exit(spark):
    with scratch.scratch_scope(spark):
        materialized = scratch.materialize(spark.range(10), top=F.max("id"))
        path = materialized.frame.inputFiles()[0].removeprefix("file://")
        assert (materialized.rows, materialized.figures) == (10, {"top": 9})
        assert scratch.shared_folder(spark).removeprefix("file:") in path
        assert os.path.exists(path)
    assert not os.path.exists(path)


def test_cluster_requires_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.shared_folder(cluster_session)


def test_broadcast_threshold_uses_in_memory_size_not_disk_size(spark, conf):
    table = scratch.materialize(
        spark.range(1000).withColumn("text", array(lit("x" * 1000)))
    )
    assert 10**6 < table.bytes < 2 * 10**6
    assert "BroadcastHashJoin" in final_plan(
        spark.range(5).join(table.as_lookup(), "id")
    )
    conf({scratch.BROADCAST_BYTES_CONF: 10**6})
    assert "Broadcast" not in final_plan(spark.range(5).join(table.as_lookup(), "id"))


def test_uses_skew_join_when_lookup_is_too_large_to_broadcast(spark, conf):
    conf(
        {
            scratch.BROADCAST_BYTES_CONF: 0,
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
            "spark.sql.shuffle.partitions": 32,
        }
    )
    skewed_key = when(col("id") % 3 == 0, 0).otherwise(col("id")).alias("key")
    facts = spark.range(60_000, numPartitions=8).select(skewed_key, xxhash64("id"))
    counts = scratch.materialize(facts.groupBy("key").count())
    assert "SortMergeJoin(skew=true)" in final_plan(
        facts.join(counts.as_lookup(), "key", "left")
    )


def test_read_fails_without_success_marker(spark, tmp_path):
    Warehouse(spark, str(tmp_path)).overwrite("numbers", spark.range(3))
    assert Warehouse(spark, str(tmp_path)).read("numbers").count() == 3
    (tmp_path / "numbers" / "_SUCCESS").unlink()
    with pytest.raises(IncompleteTableError):
        Warehouse(spark, str(tmp_path)).read("numbers")


def test_skew_join_conf_is_applied_to_caller_provided_session(spark):
    session = spark.newSession()
    session.conf.set(scratch.BROADCAST_BYTES_CONF, 0)
    scratch.compute_table_stats(session.range(3)).as_lookup()
    assert {name: session.conf.get(name) for name in SKEW_JOIN_CONF} == SKEW_JOIN_CONF


@pytest.fixture(params=["folder", "database"])
def location(request, spark, tmp_path):
    with catalog.temporary_database(spark) as database:
        yield database if request.param == "database" else str(tmp_path)


@pytest.fixture
def renames_fail_after(monkeypatch):
    def inject_failure(count):
        original_rename = filesystem.rename
        calls = iter(range(count + 1))

        def failing_rename(*args):
            if next(calls, None) == count:
                raise OSError("made-up outage")
            original_rename(*args)

        monkeypatch.setattr(filesystem, "rename", failing_rename)

    return inject_failure


def test_failed_overwrite_preserves_previous_table(spark, location):
    warehouse = catalog.open_warehouse(spark, location)
    for count in (5, 4, 3):
        assert warehouse.overwrite("numbers", spark.range(count)).count() == count
    with pytest.raises(Exception, match="lost"):
        warehouse.overwrite(
            "numbers", spark.range(5).filter(raise_error("lost").isNull())
        )
    assert catalog.open_warehouse(spark, location).read("numbers").count() == 3
    assert warehouse.table_names() == ["numbers"]


@pytest.mark.parametrize(("renames", "rows"), [(0, 1), (1, 2), (2, 2)])
def test_interrupted_swap_leaves_complete_table(
    spark, tmp_path, renames_fail_after, renames, rows
):
    warehouse = Warehouse(spark, str(tmp_path))
    warehouse.overwrite("numbers", spark.range(1))
    renames_fail_after(renames)
    with pytest.raises(OSError, match="outage"):
        warehouse.overwrite("numbers", spark.range(2))
    assert Warehouse(spark, str(tmp_path)).read("numbers").count() == rows
    assert warehouse.overwrite("numbers", spark.range(3)).count() == 3


def test_interrupted_append_leaves_no_id_gaps(
    spark, tmp_path, conf, renames_fail_after
):
    conf({"spark.sql.adaptive.coalescePartitions.enabled": False})
    warehouse = Warehouse(spark, str(tmp_path))
    warehouse.overwrite("numbers", spark.range(10))
    renames_fail_after(3)
    with pytest.raises(OSError, match="outage"):
        warehouse.append("numbers", spark.range(10, 100).repartition(5), "id")
    ids = sorted(row_id for (row_id,) in collect_rows(warehouse.read("numbers")))
    assert 10 < len(ids) < 100 and ids == list(range(len(ids)))


def test_replace_partitions_clears_partitions_without_new_rows(spark, location):
    warehouse = catalog.open_warehouse(spark, location)
    df = spark.range(3).selectExpr("id", "int(id) AS part")
    warehouse.overwrite("t", df, partition_by="part")
    warehouse.replace_partitions(
        "t", spark.sql("SELECT 9L AS id, 1 AS part"), "part", [1, 2]
    )
    assert sorted(collect_rows(warehouse.read("t", "id bigint, part int"))) == [
        (0, 0),
        (9, 1),
    ]


@pytest.mark.parametrize("bucket_rows", [8, 1000])
def test_upserts_match_reference_dict_and_limit_directory_count(
    spark, tmp_path, conf, bucket_rows
):
    conf({BUCKET_ROWS_CONF: bucket_rows})
    rng = random.Random(1)
    tables = LiveTables(spark, str(tmp_path))
    expected = dict.fromkeys(range(40), 0)
    with tables.batch():
        tables.overwrite(NUMBERS_TABLE, spark.range(40).withColumn("value", lit(0)))
    for value in range(1, 7):
        keys = rng.sample(range(50), 6)
        changed_keys_df = spark.range(50, numPartitions=1).filter(col("id").isin(keys))
        updates_df = changed_keys_df.filter(col("id").isin(keys[:4])).withColumn(
            "value", lit(value)
        )
        with tables.batch():
            tables.upsert(
                NUMBERS_TABLE, updates_df, scratch.compute_table_stats(changed_keys_df)
            )
        expected = {
            key: old_value for key, old_value in expected.items() if key not in keys
        }
        expected |= dict.fromkeys(keys[:4], value)
        reopened = LiveTables(spark, str(tmp_path))
        assert sorted(collect_rows(reopened.read(NUMBERS_TABLE))) == sorted(
            expected.items()
        )
        matched_rows = collect_rows(
            reopened.look_up(NUMBERS_TABLE, scratch.Sized(spark.range(12), 12, 100))
        )
        assert sorted(matched_rows) == sorted(
            item for item in expected.items() if item[0] < 12
        )
    assert len(os.listdir(tmp_path / NUMBERS_TABLE.name)) <= 3
    assert len(os.listdir(tmp_path / "_batches")) == 2


def test_small_upsert_does_not_rewrite_larger_deltas(spark, tmp_path):
    tables = LiveTables(spark, str(tmp_path))
    for value, count in enumerate((1000, 200, 10, 1)):
        files_before = set(tables.read(NUMBERS_TABLE).inputFiles()) if value else set()
        updates_df = spark.range(count).withColumn("value", lit(value))
        with tables.batch():
            tables.upsert(
                NUMBERS_TABLE, updates_df, scratch.compute_table_stats(updates_df)
            )
        assert files_before < set(tables.read(NUMBERS_TABLE).inputFiles())
    counts = collect_rows(tables.read(NUMBERS_TABLE).groupBy("value").count())
    assert dict(counts) == {0: 800, 1: 190, 2: 9, 3: 1}


def test_small_upsert_does_not_rewrite_table(spark, tmp_path):
    tables = LiveTables(spark, str(tmp_path))
    with tables.batch():
        tables.overwrite(NUMBERS_TABLE, spark.range(1000))
    files_before = tables.read(NUMBERS_TABLE).inputFiles()
    with tables.batch():
        tables.upsert(
            NUMBERS_TABLE, spark.range(1), scratch.compute_table_stats(spark.range(2))
        )
    assert set(files_before) < set(tables.read(NUMBERS_TABLE).inputFiles())
    assert tables.read(NUMBERS_TABLE).count() == 999


def test_upsert_replaces_pairs_matching_either_key_column(spark, tmp_path):
    tables = LiveTables(spark, str(tmp_path))
    pairs = Table("pairs", ("id",), (("a",), ("b",)))
    with tables.batch():
        tables.overwrite(
            pairs, spark.range(9).selectExpr("id div 3 AS a", "id % 3 AS b")
        )
    for a_id, b_id in ((0, 1), (1, 7)):
        key_df = spark.range(a_id, a_id + 1)
        with tables.batch():
            tables.upsert(
                pairs,
                key_df.selectExpr("id AS a", f"{b_id} AS b"),
                scratch.compute_table_stats(key_df),
            )
    assert sorted(collect_rows(tables.read(pairs))) == [(1, 7), (2, 2)]


def test_unused_directories_from_previous_writers_are_listed_but_not_deleted(
    spark, tmp_path
):
    for count in (1, 2, 3):
        tables = LiveTables(spark, str(tmp_path))
        with tables.batch():
            tables.overwrite(NUMBERS_TABLE, spark.range(count))
    row_counts = [
        spark.read.parquet(f"{path}/rows").count() for path in tables.unused_folders()
    ]
    assert sorted(row_counts) == [1, 2]


def test_conf_defaults_are_temporary_and_do_not_override_session_conf(spark, conf):
    explicit_key = "spark.shelfmate.test.chosen"
    unset_key = "spark.shelfmate.test.open"
    conf({explicit_key: "own"})
    with preferring(spark, {explicit_key: "preferred", unset_key: "preferred"}):
        assert (spark.conf.get(explicit_key), spark.conf.get(unset_key)) == (
            "own",
            "preferred",
        )
    assert (spark.conf.get(explicit_key), spark.conf.get(unset_key, None)) == (
        "own",
        None,
    )


def test_failed_batch_rolls_back_all_tables(spark, tmp_path):
    tables = LiveTables(spark, str(tmp_path))
    with tables.batch("feed", 0):
        tables.overwrite(NUMBERS_TABLE, spark.range(3))
    with pytest.raises(Exception, match="lost"), tables.batch("feed", 1):
        tables.overwrite(NUMBERS_TABLE, spark.range(5))
        tables.overwrite(
            OTHERS_TABLE, spark.range(5).filter(raise_error("lost").isNull())
        )
    for reader in (tables, LiveTables(spark, str(tmp_path))):
        assert reader.read(NUMBERS_TABLE).count() == 3 and not reader.has(OTHERS_TABLE)
        assert reader.last_batch("feed") == 0


def test_conflicting_writer_is_rejected(spark, tmp_path):
    first_writer = LiveTables(spark, str(tmp_path))
    second_writer = LiveTables(spark, str(tmp_path))
    with first_writer.batch():
        first_writer.overwrite(NUMBERS_TABLE, spark.range(1))
    with pytest.raises(FileExistsError), second_writer.batch():
        second_writer.overwrite(NUMBERS_TABLE, spark.range(2))
    assert second_writer.read(NUMBERS_TABLE).count() == 1


@pytest.mark.parametrize(("expected_rows", "writes"), [(100, 1), (30, 2), (0, 2)])
def test_large_table_with_known_row_count_is_written_once(
    spark, tmp_path, conf, monkeypatch, expected_rows, writes
):
    conf({BUCKET_ROWS_CONF: 20})
    original_save = DataFrameWriter.save
    saved_dirs = []

    def save_spy(writer, path):
        saved_dirs.append(os.path.basename(path))
        original_save(writer, path)

    monkeypatch.setattr(DataFrameWriter, "save", save_spy)
    tables = LiveTables(spark, str(tmp_path))
    with tables.batch():
        tables.overwrite(NUMBERS_TABLE, spark.range(100), expected_rows)
    assert saved_dirs == ["rows"] * writes
    assert len(list(tmp_path.glob("numbers/*/rows/bucket=*"))) == 8
    with tables.batch():
        tables.upsert(
            NUMBERS_TABLE,
            spark.range(100, 120),
            scratch.compute_table_stats(spark.range(90, 120)),
        )
    assert sorted(saved_dirs[writes:]) == ["keys", "rows"]
    matched_df = tables.look_up(
        NUMBERS_TABLE, scratch.compute_table_stats(spark.range(88, 102))
    )
    assert sorted(collect_rows(matched_df)) == [(88,), (89,), (100,), (101,)]


def test_deferred_overwrite_commits_or_rolls_back_with_batch(spark, tmp_path):
    tables = LiveTables(spark, str(tmp_path))
    with tables.batch():
        tables.overwrite_later(NUMBERS_TABLE, spark.range(3))
        tables.overwrite_later(OTHERS_TABLE, spark.range(4))
        assert tables.read(OTHERS_TABLE).count() == 4
    with pytest.raises(OSError, match="outage"), tables.batch():
        tables.overwrite_later(NUMBERS_TABLE, spark.range(5))
        raise OSError("made-up outage")
    assert (
        tables.read(NUMBERS_TABLE).count()
        == LiveTables(spark, tables.root).read(NUMBERS_TABLE).count()
        == 3
    )
