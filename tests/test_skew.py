"""Tests for query plans and shuffles under skew: one user, book or duplicated row is a third of the data."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import input_file_name

from shelfmate.operators import features, feeds, groups, ids, lists, shelves
from shelfmate.operators.neighbors import nearest
from shelfmate.operators.similarity import similar_pairs
from shelfmate.operators.tiles import (
    MAX_BLOCK,
    MAX_TILE_CELLS,
    Profiles,
    plan_tile_grids,
)
from shelfmate.plans import direct
from shelfmate.settings import GROUPED_EXACT
from shelfmate.sources.scratch import BROADCAST_BYTES_CONF, materialize
from tests import brute_force
from tests.compare import final_plan, collect_rows

ROW_COUNT = 30_000
BOOK_COUNT = 60


@pytest.fixture(scope="module")
def skewed(spark):
    """Generate behavior data where one user has a third of the rows and another third duplicate one row."""
    source_df = spark.range(ROW_COUNT, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id) AS n"
    )
    behavior_df = source_df.selectExpr(
        "if(n % 3 = 1, 'shared account', string(n % 2000)) AS uid",
        f"string(pmod(hash(n), {BOOK_COUNT})) AS book_id",
        "double(pmod(hash(n, 1), 3)) AS total_reading_duration",
        f"int(pmod(hash(n, 2), 3) = 0 AND pmod(hash(n), {BOOK_COUNT}) > 4) AS is_favorited",
        "double(pmod(hash(n, 3), 2)) AS rating",
        "bigint(pmod(hash(n, 4), 40) = 0) AS share_count",
        "bigint(pmod(hash(n, 5), 40) = 0) AS total_comments",
    )
    return materialize(behavior_df).frame


@pytest.fixture
def no_broadcasts(conf):
    conf({BROADCAST_BYTES_CONF: -1, "spark.sql.autoBroadcastJoinThreshold": -1})


def get_max_group_size(df, *keys):
    return df.groupBy(*keys).count().agg(F.max("count")).first()[0]


def test_recommendations_are_exact_without_cross_join_or_single_partition(
    skewed, no_broadcasts
):
    lists_df = direct.recommend(skewed, GROUPED_EXACT)
    rows = skewed.toArrow().to_pylist()
    assert dict(collect_rows(lists_df)) == brute_force.lists(
        rows, brute_force.similarities(rows), 10, 10
    )
    plan = final_plan(lists_df)
    assert not any(
        node in plan for node in ("Broadcast", "Cartesian", "SinglePartition")
    )


def test_splitting_heavy_users_bounds_group_sizes(skewed, monkeypatch):
    monkeypatch.setattr(shelves, "BUCKET_ENTRIES", 5000)
    user_rows = shelves.UserRows.split(skewed.select("uid", "book_id"))
    assert {row.uid for row in user_rows.heavy.frame.collect()} == {
        "shared account",
        "0",
    }
    assert user_rows.heavy.rows <= 2 * BOOK_COUNT
    assert (
        get_max_group_size(user_rows.ordinary, "uid") <= shelves.MAX_SMALL_HISTORY_SIZE
    )
    assert (
        get_max_group_size(user_rows.in_buckets(fan_out=10), *shelves.BUCKET_COLUMNS)
        * 10
        <= 5000
    )


def test_scoring_ordinary_users_requires_one_shuffle(skewed):
    profiles = Profiles.store(features.book_profiles(skewed))
    likes_df = shelves.select_likes(skewed).filter("uid NOT IN ('shared account', '0')")
    plan = final_plan(
        lists.top_scored_books(likes_df, nearest(profiles, profiles, 20), 10)
    )
    assert plan.count("ShuffleQueryStage") == 1


def test_pairs_are_not_shuffled(skewed):
    profiles = Profiles.store(features.book_profiles(skewed))
    downstream_plan, _ = final_plan(similar_pairs(profiles, profiles)).split(
        "FlatMapGroupsInArrow"
    )
    assert "Exchange" not in downstream_plan


def test_round_robin_assignment_balances_range_partitions(skewed, conf):
    conf({"spark.sql.adaptive.coalescePartitions.enabled": False})
    assigned_df = groups.assign_rows_round_robin(skewed, 10, seed=0).withColumn(
        "file", input_file_name()
    )
    assert get_max_group_size(assigned_df, "file") < ROW_COUNT / 5


def test_encodes_all_rows_with_broadcast_disabled(skewed, no_broadcasts):
    encoded_df = ids.encode(
        skewed, ids.id_mapping(skewed, "uid", "number"), "uid", "number"
    )
    counts = [
        count for _, count in sorted(collect_rows(encoded_df.groupBy("number").count()))
    ]
    assert sum(counts) == ROW_COUNT and counts == sorted(counts, reverse=True)


def test_repeated_events_are_deduplicated_before_shuffle(skewed):
    duplicates_df = skewed.filter("uid = '0'").select("uid")
    assert (
        feeds.deduplicate_within_batches(duplicates_df).count()
        <= 8
        < ROW_COUNT / 3
        <= duplicates_df.count()
    )


@pytest.mark.parametrize("books", [1, 6000, 3_000_000])
def test_tile_size_is_bounded_for_any_book_count(books):
    (grid,), num_tasks = plan_tile_grids({0: books}, {0: books}, cores=4000)
    left_size = books / grid["height"]
    right_size = books / grid["width"]
    assert (
        max(left_size, right_size) <= MAX_BLOCK
        and left_size * right_size <= MAX_TILE_CELLS
    )
    assert 1 <= num_tasks <= grid["height"] * grid["width"]
