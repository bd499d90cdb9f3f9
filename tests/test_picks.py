"""Tests for selecting recommendations for ordinary and heavy users."""

import pytest
from pyspark.sql.functions import ceil, col, format_string, lit

from shelfmate.operators.lists import recommend_for_all_users
from shelfmate.operators.neighbors import ranking_from_pairs
from shelfmate.operators.picks import recommend_per_seed
from shelfmate.operators.shelves import MAX_SMALL_HISTORY_SIZE, history_from_likes
from shelfmate.queries import recommendations
from shelfmate.sources.scratch import BROADCAST_BYTES_CONF
from tests.compare import assert_matches_sql, final_plan, collect_rows
from tests.samples import frame, row
from tests.test_specifications import SQL_SPECIFICATIONS

BOOK_COUNT = 400


def book(number):
    return f"{number:03}"


@pytest.fixture
def ranking(spark):
    """Return a ranking in which book 000 has every other book as a neighbor, ordered by ID."""
    pairs_df = spark.range(1, BOOK_COUNT).select(
        lit(book(0)).alias("book1_id"),
        format_string("%03d", "id").alias("book2_id"),
        (1 / ceil(col("id") / 3)).alias("similarity"),
    )
    return ranking_from_pairs(pairs_df)


def create_behavior_for_first_books(spark, like_counts):
    rows = [
        row(str(count), book(i), 0, 1) for count in like_counts for i in range(count)
    ]
    return frame(spark, "user_behavior", [*rows, row("0", book(0))])


def test_recommends_top_unliked_books_for_any_history_size(spark, ranking):
    like_counts = [
        1,
        MAX_SMALL_HISTORY_SIZE,
        MAX_SMALL_HISTORY_SIZE + 1,
        MAX_SMALL_HISTORY_SIZE + 2,
        60,
        350,
        BOOK_COUNT - 3,
        BOOK_COUNT,
    ]
    actual = dict(
        collect_rows(
            recommend_for_all_users(
                create_behavior_for_first_books(spark, like_counts), ranking, 10
            )
        )
    )
    expected = {
        str(count): [book(i) for i in range(count, BOOK_COUNT)][:10]
        for count in like_counts
    }
    assert actual == {"0": [], **expected}


def test_ordinary_users_require_one_shuffle(spark, ranking):
    plan = final_plan(
        recommend_per_seed(
            history_from_likes(create_behavior_for_first_books(spark, [1, 5])),
            ranking,
            10,
        ).lists()
    )
    assert plan.count("ShuffleQueryStage") == 1
    assert "Python" not in plan and "Arrow" not in plan


@pytest.mark.parametrize(
    "query",
    [
        recommendations.recommend_grouped,
        recommendations.recommend_top_scored,
        recommendations.recommend_available_unread,
    ],
    ids=lambda query: query.__name__,
)
def test_results_match_sql_with_broadcast_disabled(spark, odd_dir, conf, query):
    conf({BROADCAST_BYTES_CONF: -1, "spark.sql.autoBroadcastJoinThreshold": -1})
    assert_matches_sql(query(spark, odd_dir), odd_dir, SQL_SPECIFICATIONS[query])
