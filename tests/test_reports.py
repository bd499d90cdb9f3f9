"""Tests for reports with approximate or hash-dependent metrics."""

import math
from collections import defaultdict

import numpy as np
import pytest

from shelfmate.operators import match_reports
from shelfmate.operators.reports import get_held_out_likes
from shelfmate.operators.similarity import EXACT_MATCH
from shelfmate.operators.tiles import Profiles
from shelfmate.plans import stages
from shelfmate.plans.evaluation import QUALITY_TOLERANCE, ParameterGrid, tune
from shelfmate.queries import common, intake, pairs, recommendations
from shelfmate.settings import Settings
from tests import brute_force
from tests.compare import collect_rows, run_sql
from tests.samples import read_table


@pytest.mark.parametrize("folder", ["medium_dir", "odd_dir", "empty_dir"])
def test_engagement_estimates_are_within_error_bounds(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    rows_by_book = defaultdict(list)
    for row in brute_force.clean(read_table(data_dir, "user_behavior")):
        rows_by_book[row["book_id"]].append(row)
    report = collect_rows(intake.book_engagement_approx(spark, data_dir))
    assert sorted(row[0] for row in report) == sorted(rows_by_book)
    for book, row_count, approx_readers, *quantiles in report:
        rows = rows_by_book[book]
        exact_readers = len({row["uid"] for row in rows})
        assert row_count == len(rows)
        assert abs(approx_readers - exact_readers) <= max(2, 0.1 * exact_readers)
        durations = sorted(
            value for row in rows if (value := row["total_reading_duration"]) > 0
        )
        for probability, estimate in zip((0.5, 0.95), quantiles):
            min_rank = max(1, math.floor((probability - 0.01) * len(durations)))
            max_rank = math.ceil((probability + 0.01) * len(durations))
            assert estimate in (durations[min_rank - 1 : max_rank] or [None])


def test_tuning_matches_sql_for_exact_trials_and_selects_cheapest_eligible_trial(
    spark, odd_dir
):
    trials = recommendations.tune_recommender(spark, odd_dir).collect()
    trials_by_settings = {tuple(trial[:4]): trial for trial in trials}
    assert len(trials) == len(trials_by_settings) == 24

    for k, _, _, picks, hits, *_ in run_sql(odd_dir, recommendations.LIST_QUALITY_SQL)[
        1
    ]:
        trial = trials_by_settings[1, None, 0.8, k]
        assert (trial.picks, trial.hits) == (picks, hits)
    for num_groups, sql in ((1, pairs.EXACT_PAIRS_SQL), (10, pairs.GROUP_PAIRS_SQL)):
        pair_counts = [
            trials_by_settings[num_groups, hash_tables, 0.8, 10].stored_pairs
            for hash_tables in (2, 3, None)
        ]
        assert pair_counts == sorted(pair_counts) and pair_counts[-1] == len(
            run_sql(odd_dir, sql)[1]
        )

    (chosen_trial,) = [trial for trial in trials if trial.is_chosen]
    quality_threshold = QUALITY_TOLERANCE * max(trial.quality for trial in trials)
    assert chosen_trial.quality >= quality_threshold
    eligible_trials = [trial for trial in trials if trial.quality >= quality_threshold]
    assert chosen_trial.stored_pairs == min(
        trial.stored_pairs for trial in eligible_trials
    )


def test_tuning_returns_no_trials_for_empty_input(spark, empty_dir):
    assert recommendations.tune_recommender(spark, empty_dir).count() == 0


def test_hashed_grouped_trial_matches_run_with_same_settings(spark, small_dir):
    behavior_df = common.behavior(spark, small_dir)
    changes_df = common.changes(spark, small_dir)
    param_grid = ParameterGrid(
        groups=(2, 4), hash_tables=(1, 3), max_distances=(0.8,), depths=(10,)
    )
    (trial,) = (
        tune(behavior_df, changes_df, param_grid)
        .filter("groups = 4 AND hash_tables = 1")
        .collect()
    )

    settings = Settings(groups=4, hash_tables=1)
    warehouse = common.store_pairs(behavior_df, settings)
    lists_by_user = dict(collect_rows(stages.recommend(warehouse, settings)))
    held_out_likes = set(
        collect_rows(get_held_out_likes(behavior_df, changes_df).frame)
    )
    predictions = {
        (uid, book) for uid, _ in held_out_likes for book in lists_by_user[uid]
    }
    assert trial.stored_pairs == stages.stored_pairs(warehouse, settings).count()
    assert (trial.picks, trial.hits) == (
        len(predictions),
        len(predictions & held_out_likes),
    )


def test_bigint_count_overflow_does_not_affect_other_metrics(spark):
    books_df = spark.range(20).selectExpr(
        "string(id) AS book_id", "array_repeat(200000000L, 31) AS profile"
    )
    profiles = Profiles.store(books_df)
    histogram = match_reports.distance_histogram(profiles).collect()
    assert len(histogram) == len(np.unique(EXACT_MATCH.index))
    assert {(row.vector_pairs, row.book_pairs) for row in histogram} == {
        (None, 20 * 19)
    }

    only_equal_masks = np.arange(31)[:, None]
    (report,) = match_reports.recall_report(profiles, only_equal_masks, [1]).collect()
    assert report.true_matches is None
    assert report.recall == pytest.approx(31 / EXACT_MATCH.admitted.sum())
