"""Tests for ML models: baseline comparisons on held-out changes and invariants on edge cases."""

from collections import Counter, defaultdict
from statistics import fmean

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import lit

from shelfmate.learning import favorites, ratings, tastes
from shelfmate.queries import common, predictions
from shelfmate.sources import scratch
from tests import brute_force
from tests.compare import collect_rows
from tests.samples import read_table, write_tables
from tests.samples import row as behavior_row


@pytest.fixture(params=["medium_dir", "odd_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def past(data_dir):
    return brute_force.clean(read_table(data_dir, "user_behavior"))


@pytest.fixture
def later(data_dir, past):
    """Return held-out upserts whose (uid, book_id) key is not in ``past``, oldest first."""
    training_keys = {(row["uid"], row["book_id"]) for row in past}
    rows = brute_force.upserts(read_table(data_dir, "behavior_changes"))
    rows = [row for row in rows if (row["uid"], row["book_id"]) not in training_keys]
    return sorted(rows, key=lambda row: (row["changed_at"], row["change_id"]))


def compute_book_means(rows, value_fn):
    """Return the mean value per book, defaulting to the global mean for unknown books."""
    values_by_book = defaultdict(list)
    for row in rows:
        values_by_book[row["book_id"]].append(value_fn(row))
    global_mean = fmean(map(value_fn, rows))
    return defaultdict(
        lambda: global_mean,
        {book: fmean(values) for book, values in values_by_book.items()},
    )


def filter_valid_ratings(rows):
    return [row for row in rows if 1 <= row["rating"] <= 5]


def area_under_roc(scores, labels):
    ranks = pd.Series(scores).rank()[list(labels)]
    num_positives = sum(labels)
    return (
        (ranks.sum() - num_positives * (num_positives + 1) / 2)
        / num_positives
        / (len(labels) - num_positives)
    )


def test_model_recommendations_beat_popularity_baseline(
    spark, data_dir, medium_dir, past, later
):
    seen_by_user = brute_force.collect_sets_by_key(
        past, lambda row: row["uid"], lambda row: row["book_id"]
    )
    held_out_by_user = brute_force.collect_sets_by_key(
        later, lambda row: row["uid"], lambda row: row["book_id"]
    )
    reader_counts = Counter(book for books in seen_by_user.values() for book in books)
    popular_books = sorted(reader_counts, key=lambda book: (-reader_counts[book], book))
    result = collect_rows(predictions.recommend_learned(spark, data_dir))
    assert sorted(row[0] for row in result) == sorted(seen_by_user)

    model_hits = baseline_hits = 0
    for uid, books, target_count, hits in result:
        unseen = [book for book in popular_books if book not in seen_by_user[uid]]
        targets = held_out_by_user.get(uid, frozenset()).intersection(unseen)
        assert (
            len(set(books).intersection(unseen)) == len(books) == min(10, len(unseen))
        )
        assert (target_count, hits) == (len(targets), len(targets.intersection(books)))
        model_hits += hits > 0
        baseline_hits += not targets.isdisjoint(unseen[:10])
    assert data_dir != medium_dir or model_hits >= 1.1 * baseline_hits


def test_full_rank_factors_reconstruct_transition_matrix(spark, tmp_path):
    interactions = np.random.default_rng(0).random((60, 40)) < 0.1
    interactions[0] = interactions[:, 0] = True
    keys = [(str(user), f"{book:02}") for user, book in zip(*np.nonzero(interactions))]
    tastes.train(
        spark.createDataFrame(keys, ["uid", "book_id"]),
        str(tmp_path),
        rank=40,
        passes=2,
    )
    factor_rows = sorted(
        collect_rows(spark.read.parquet(str(tmp_path / tastes.BOOK_FACTORS)))
    )
    *_, source_factors, target_factors = map(np.array, zip(*factor_rows))
    cooccurrence = (
        interactions / np.sqrt(interactions.sum(axis=1, keepdims=True))
    ).T @ interactions
    assert source_factors @ target_factors.T == pytest.approx(
        cooccurrence / cooccurrence.sum(axis=1, keepdims=True), abs=1e-5
    )


def generate_random_histories(spark):
    """Generate interactions for 600 users and 90 books; one user has every book, one all but three."""
    interactions = np.random.default_rng(1).random((600, 90)) < 0.06
    interactions[0] = interactions[1, 3:] = interactions[:, 5] = True
    keys = [(str(user), f"{book:02}") for user, book in zip(*np.nonzero(interactions))]
    return tastes.distinct_interactions(spark.createDataFrame(keys, ["uid", "book_id"]))


def test_per_user_vectors_and_rankings_are_not_materialized(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(scratch, "shared_folder", lambda _: str(tmp_path / "scratch"))
    interactions_df = generate_random_histories(spark)
    model_path = str(tmp_path / "model")
    tastes.train(interactions_df, model_path)
    assert tastes.recommend(interactions_df, model_path).count() == 600
    stored_dfs = [
        spark.read.parquet(str(marker.parent)) for marker in tmp_path.rglob("_SUCCESS")
    ]
    large_table_schemas = [
        df.schema.simpleString() for df in stored_dfs if df.count() > 90
    ]
    assert large_table_schemas and not any(
        "double" in schema for schema in large_table_schemas
    )


def test_block_and_join_strategies_return_same_recommendations(
    spark, tmp_path, conf, monkeypatch
):
    interactions_df = generate_random_histories(spark)
    inference_df = interactions_df.union(
        spark.createDataFrame([("new", "unknown"), ("7", "unknown")])
    )

    def train_and_recommend(model_name):
        tastes.train(interactions_df, str(tmp_path / model_name))
        return sorted(
            collect_rows(tastes.recommend(inference_df, str(tmp_path / model_name)))
        )

    monkeypatch.setattr(tastes, "BLOCK_ROWS", 700)
    block_result = train_and_recommend("blocks")
    conf({scratch.BROADCAST_BYTES_CONF: 0})
    assert len(block_result) == 601 and block_result == train_and_recommend("joins")


def test_predicted_ratings_beat_book_mean_baseline(
    spark, data_dir, medium_dir, past, later
):
    true_ratings = {
        (row["uid"], row["book_id"]): row["rating"]
        for row in filter_valid_ratings(later)
    }
    result = collect_rows(predictions.predict_ratings(spark, data_dir))
    assert sorted((row[:2], row[2]) for row in result) == sorted(true_ratings.items())
    assert all(1 <= predicted <= 5 for *_, predicted in result)
    if data_dir == medium_dir:
        book_means = compute_book_means(
            filter_valid_ratings(past), lambda row: row["rating"]
        )
        model_mse = fmean(
            (predicted - rating) ** 2 for _, _, rating, predicted in result
        )
        assert model_mse < fmean(
            (book_means[book] - rating) ** 2 for _, book, rating, _ in result
        )


def test_predicted_favorites_beat_favorite_rate_baseline(
    spark, data_dir, medium_dir, past, later
):
    expected = [
        (r["change_id"], r["uid"], r["book_id"], r["is_favorited"] == 1) for r in later
    ]
    result = collect_rows(predictions.predict_favorites(spark, data_dir))
    assert sorted(row[:4] for row in result) == sorted(expected)
    assert all(0 <= probability <= 1 for *_, probability in result)
    if data_dir == medium_dir:
        favorite_rates = compute_book_means(past, lambda row: row["is_favorited"] == 1)
        _, _, books, labels, probabilities = zip(*result)
        baseline_auc = area_under_roc([favorite_rates[book] for book in books], labels)
        assert area_under_roc(probabilities, labels) > baseline_auc


def test_favorite_label_does_not_leak_into_features(spark, odd_dir, tmp_path):
    behavior_df = common.behavior(spark, odd_dir)
    favorites.train(behavior_df, str(tmp_path))
    favorited, unfavorited = (
        favorites.predict(
            behavior_df.withColumn("is_favorited", lit(label)), str(tmp_path)
        )
        for label in (1, 0)
    )
    favorited, unfavorited = (
        collect_rows(scored_df.drop("is_favorited"))
        for scored_df in (favorited, unfavorited)
    )
    assert sorted(favorited) == sorted(unfavorited)


def test_models_trained_on_empty_input_predict_defaults(
    spark, odd_dir, empty_dir, tmp_path
):
    empty_df = common.behavior(spark, empty_dir)
    behavior_df = common.behavior(spark, odd_dir)
    for model, default in ((ratings, 3.0), (favorites, 0.5)):
        model_path = str(tmp_path / model.__name__)
        model.train(empty_df, model_path)
        assert {
            row[-1] for row in collect_rows(model.predict(behavior_df, model_path))
        } == {default}


@pytest.mark.parametrize("kinds", [1, 3])
def test_one_cluster_per_profile_when_fewer_profiles_than_clusters(
    spark, tmp_path, kinds
):
    rows = [behavior_row(str(uid), "book", *[1] * (uid % kinds)) for uid in range(12)]
    data_dir = write_tables(tmp_path, {"user_behavior": rows})
    result = collect_rows(predictions.learn_user_groups(spark, data_dir))
    assert (
        list(Counter(group for *_, group in result).values()) == [12 // kinds] * kinds
    )


def test_user_groups_have_low_within_cluster_variance(spark, data_dir, past):
    nonzero_flags = defaultdict(list)
    for row in past:
        nonzero_flags[row["uid"]].append(
            [row[name] != 0 for name in brute_force.MEASURES]
        )
    result = collect_rows(predictions.learn_user_groups(spark, data_dir))
    expected = [
        (uid, np.mean(flags, axis=0).tolist()) for uid, flags in nonzero_flags.items()
    ]
    assert sorted(row[:2] for row in result) == sorted(expected)
    if not result:
        return

    profiles = np.array([row[1] for row in result])
    groups = np.array([row[2] for row in result])
    assert set(groups) <= set(range(1, 11))
    assert len({(*p, g) for p, g in zip(profiles, groups)}) == len(
        {tuple(p) for p in profiles}
    )
    centroids = {group: profiles[groups == group].mean(axis=0) for group in set(groups)}
    assigned_sq_dist = ((profiles - [centroids[group] for group in groups]) ** 2).sum(
        axis=1
    )
    nearest_sq_dist = np.min(
        [((profiles - centroid) ** 2).sum(axis=1) for centroid in centroids.values()],
        axis=0,
    )
    assert np.mean(assigned_sq_dist <= nearest_sq_dist) >= 0.95
    assert (
        assigned_sq_dist.sum() <= 0.55 * ((profiles - profiles.mean(axis=0)) ** 2).sum()
    )
