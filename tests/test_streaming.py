"""Tests for streaming jobs with out-of-order micro-batches, crash recovery and batch replay."""

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from shelfmate.operators.similarity import similar_pairs
from shelfmate.plans import incremental
from shelfmate.queries import common, sql, streams
from shelfmate.session import ROCKSDB_STATE_STORE_CONF
from shelfmate.sources import filesystem
from shelfmate.sources.live_tables import LiveTables
from shelfmate.sources.warehouse import Warehouse
from shelfmate.streaming import jobs
from shelfmate.streaming.feeds import read_parquet_stream
from tests import samples
from tests.compare import assert_matches_sql

BEFORE_COMMIT = (filesystem, "publish_text", False)
AFTER_COMMIT = (filesystem, "publish_text", True)


@pytest.fixture(autouse=True)
def state_as_on_a_cluster(conf):
    conf(
        ROCKSDB_STATE_STORE_CONF
        | {"spark.sql.streaming.stateStore.unloadOnCommit": "true"}
    )


@pytest.fixture
def root(tmp_path):
    return str(tmp_path / "tables")


@pytest.fixture
def deliver(spark, odd_dir, tmp_path, monkeypatch):
    """Stream a table to a job as two files, crash the second micro-batch, then restart the job."""

    def run(table_name, start_query, crash):
        rows = samples.read_table(odd_dir, table_name)
        source_dir = tmp_path / "feed"
        source_dir.mkdir()
        target, func_name, call_original = crash
        original_func = getattr(target, func_name)

        def process_available():
            start_query(
                read_parquet_stream(
                    spark, str(source_dir), samples.TABLE_SCHEMAS[table_name]
                )
            ).awaitTermination()

        def simulate_crash(*args):
            if call_original:
                original_func(*args)
            raise RuntimeError("made-up crash")

        split_index = len(rows) * 2 // 3
        pq.write_table(
            samples.to_arrow(table_name, rows[:split_index]),
            source_dir / "first.parquet",
        )
        process_available()
        pq.write_table(
            samples.to_arrow(table_name, rows[split_index:]),
            source_dir / "second.parquet",
        )
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="crash"
        ):
            patch.setattr(target, func_name, simulate_crash)
            process_available()
        process_available()

    return run


def test_event_stream_updates_behavior_pairs_and_lists(spark, odd_dir, root, deliver):
    def start_query(events):
        derived_tables = incremental.PAIRS, incremental.LISTS
        return jobs.follow_events(events, LiveTables(spark, root), derived_tables)

    deliver("reading_events", start_query, AFTER_COMMIT)
    tables = LiveTables(spark, root)
    totals = incremental.current_behavior(tables).drop("change_id")
    assert_matches_sql(totals, odd_dir, streams.EVENT_TOTALS_SQL)
    assert_matches_sql(tables.read(incremental.LISTS), odd_dir, streams.EVENT_LISTS_SQL)
    pairs_sql = "SELECT book1_id, book2_id, vector_pairs, similarity FROM pairs"
    pairs_sql = f"{sql.with_pairs(sql.EVENT_TOTALS)} {pairs_sql}"
    assert_matches_sql(tables.read(incremental.PAIRS), odd_dir, pairs_sql)


def test_change_stream_updates_behavior_and_neighbors(spark, odd_dir, deliver):
    root = common.load_behavior(spark, odd_dir, incremental.NEIGHBORS).root

    def start_query(changes):
        return jobs.follow_changes(changes, LiveTables(spark, root))

    deliver("behavior_changes", start_query, BEFORE_COMMIT)
    tables = LiveTables(spark, root)
    assert_matches_sql(
        incremental.current_behavior(tables), odd_dir, streams.CHANGED_BEHAVIOR_SQL
    )
    assert_matches_sql(
        tables.read(incremental.NEIGHBORS), odd_dir, streams.CHANGED_NEIGHBORS_SQL
    )


def test_incremental_batches_match_full_rebuild_and_limit_file_count(
    spark, odd_dir, tmp_path
):
    changes = samples.read_table(odd_dir, "behavior_changes")
    for batch_id in range(10):
        table = samples.to_arrow("behavior_changes", changes[batch_id::10])
        pq.write_table(table, tmp_path / f"{batch_id}.parquet")
    stream_df = read_parquet_stream(
        spark,
        str(tmp_path),
        samples.TABLE_SCHEMAS["behavior_changes"],
        files_per_batch=1,
    )
    tables = common.load_behavior(spark, odd_dir, incremental.VECTORS)
    jobs.follow_changes(stream_df, tables).awaitTermination()

    assert tables.last_batch("changes") == 9
    assert_matches_sql(
        incremental.current_behavior(tables), odd_dir, streams.CHANGED_BEHAVIOR_SQL
    )
    vectors = tables.read(incremental.VECTORS).drop("behavior_rows")
    assert_matches_sql(vectors, odd_dir, sql.vectors(sql.CHANGED_BEHAVIOR))
    for subdir in ("_batches", incremental.BEHAVIOR.name, incremental.VECTORS.name):
        assert len(filesystem.list_names(spark, f"{tables.root}/{subdir}")) <= 4


@pytest.mark.parametrize(
    "crash", [BEFORE_COMMIT, AFTER_COMMIT], ids=["before", "after"]
)
def test_trending_books(spark, odd_dir, root, deliver, crash):
    def start_query(events):
        return jobs.follow_trends(events, LiveTables(spark, root))

    deliver("reading_events", start_query, crash)
    trending = LiveTables(spark, root).read(jobs.TRENDING)
    assert_matches_sql(trending, odd_dir, streams.TRENDING_BOOKS_SQL)


def test_new_features_are_appended_exactly_once(spark, odd_dir, root, deliver):
    def start_query(changes):
        behavior = common.read_raw_behavior(spark, odd_dir)
        return jobs.collect_new_features(changes, behavior, LiveTables(spark, root))

    deliver("behavior_changes", start_query, AFTER_COMMIT)
    new_features = (
        LiveTables(spark, root).read(jobs.SEEN_FEATURES).filter("batch_id >= 0")
    )
    assert_matches_sql(new_features.drop("batch_id"), odd_dir, streams.NEW_VECTORS_SQL)


def test_favorite_recommendations_are_written_exactly_once(
    spark, odd_dir, root, deliver
):
    behavior = common.behavior(spark, odd_dir)
    profiles = common.profiles(behavior)
    pairs = Warehouse(spark, root).overwrite("pairs", similar_pairs(profiles, profiles))

    def start_query(events):
        return jobs.answer_favorites(events, behavior, pairs, LiveTables(spark, root))

    deliver("reading_events", start_query, BEFORE_COMMIT)
    recommendations = LiveTables(spark, root).read(jobs.FAVORITE_RECOMMENDATIONS)
    assert_matches_sql(recommendations, odd_dir, streams.FAVORITE_RECOMMENDATIONS_SQL)
