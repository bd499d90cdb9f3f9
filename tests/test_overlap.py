"""Tests for Jaccard similarity based on shared readers and shared favorites."""

import random
from collections import defaultdict
from itertools import permutations

import numpy as np
import pyarrow as pa
import pytest

from shelfmate.operators import coreaders, similar_users
from shelfmate.queries import neighbors, pairs, recommendations
from tests import brute_force, samples
from tests.compare import assert_matches_sql, collect_rows
from tests.test_specifications import SQL_SPECIFICATIONS


@pytest.fixture(scope="module")
def clubs_dir(tmp_path_factory):
    """Write synthetic data for reading clubs whose members like large, overlapping sets of books."""
    rng, rows = random.Random(3), []
    for club in range(12):
        books = rng.sample(range(300), rng.choice([12, 30, 80]))
        for member in range(rng.choice([3, 8, 25])):
            liked_books = [book for book in books if rng.random() < 0.7] + rng.sample(
                range(300), 3
            )
            rows += [
                samples.row(f"{club}.{member}", str(book), 0, 1) for book in liked_books
            ]
    return samples.write_tables(
        tmp_path_factory.mktemp("clubs"), {"user_behavior": rows}
    )


@pytest.fixture(params=["small_dir", "odd_dir", "clubs_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def close_pairs(sets):
    similarities = {
        (a, b): brute_force.jaccard(sets[a], sets[b]) for a, b in permutations(sets, 2)
    }
    return {
        pair: float(score)
        for pair, score in similarities.items()
        if score > brute_force.MIN_JACCARD_INDEX
    }


@pytest.mark.parametrize(
    ("query", "bulk_books", "block"),
    [
        (neighbors.coreader_neighbors, 2, 1024),
        (neighbors.coreader_neighbors, 30, 5),
        (recommendations.recommend_from_coreaders, 30, 20),
    ],
)
def test_bulk_readers_are_fully_counted(
    spark, odd_dir, monkeypatch, query, bulk_books, block
):
    monkeypatch.setattr(coreaders, "BULK_BOOKS", bulk_books)
    monkeypatch.setattr(coreaders, "MAX_BLOCK", block)
    assert_matches_sql(query(spark, odd_dir), odd_dir, SQL_SPECIFICATIONS[query])


def matrix_to_dataframe(spark, interactions):
    """Convert a user-book matrix to (uid, book_id) rows, zero-padding IDs so they sort numerically."""
    uid, book_id = ([f"{i:05}" for i in axis] for axis in np.nonzero(interactions))
    return spark.createDataFrame(pa.table({"uid": uid, "book_id": book_id}))


def compute_jaccard_matrix(matrix):
    """Return the pairwise Jaccard similarity of the rows, with the diagonal set to zero."""
    intersections = matrix.astype(np.float32) @ matrix.T.astype(np.float32)
    sizes = matrix.sum(axis=1)
    np.fill_diagonal(intersections, 0)
    return intersections / (sizes[:, None] + sizes - intersections)


def test_many_bulk_readers_do_not_cause_pair_explosion(spark):
    rng, num_books = np.random.default_rng(1), 1500
    interactions = (
        rng.random((1300, num_books)) < np.repeat([0.5, 0.002], [300, 1000])[:, None]
    )
    search = coreaders.Coreaders(matrix_to_dataframe(spark, interactions))
    assert (
        search._scored(10, min_index=0).count() + search._pairs.count()
        < num_books**2 / 20
    )

    jaccard_matrix = compute_jaccard_matrix(interactions.T)
    expected = np.argsort(-jaccard_matrix, axis=1, kind="stable")[:, :10]
    actual = sorted(collect_rows(search.neighbors(10)))
    assert [int(neighbor) for _, _, neighbor, *_ in actual] == expected.ravel().tolist()
    assert all(
        score == jaccard_matrix[int(book), int(neighbor)]
        for book, _, neighbor, _, score in actual
    )


@pytest.mark.parametrize(
    "sizes", [[20] * 8000, [1, 2, 3, 5, 6, 7, 9, 14, 30, 200] * 150], ids=len
)
def test_similar_users_returns_exact_top_ten_for_skewed_likes(
    spark, monkeypatch, sizes
):
    monkeypatch.setattr(similar_users, "SETS_PER_BLOCK", len(sizes) // 10)
    rng = np.random.default_rng(1)
    popularity = 1 / np.arange(1, 3101)
    # Taking the smallest scaled exponential draws gives a popularity-weighted sample without replacement.
    ranks = (rng.exponential(size=(len(sizes), 3100)) / popularity).argsort().argsort()
    interactions = ranks < np.array(sizes)[:, None]
    jaccard_matrix = compute_jaccard_matrix(interactions)
    top_scores = np.partition(jaccard_matrix, -10)[:, -10:]

    actual = collect_rows(
        similar_users.similar_users(
            matrix_to_dataframe(spark, interactions), count=10, min_index=0.2
        )
    )
    assert all(
        score == jaccard_matrix[int(uid), int(neighbor)]
        for uid, _, neighbor, score in actual
    )
    assert len({(uid, neighbor) for uid, _, neighbor, _ in actual}) == len(actual)
    assert sum(score for *_, score in actual) == pytest.approx(
        top_scores[top_scores > 0.2].sum(), rel=1e-9
    )


def test_coreader_pair_distances_match_brute_force(spark, data_dir, monkeypatch):
    monkeypatch.setattr(coreaders, "BULK_BOOKS", 40)
    monkeypatch.setattr(coreaders, "MAX_BLOCK", 30)
    rows = brute_force.clean(samples.read_table(data_dir, "user_behavior"))
    readers_by_book = brute_force.collect_sets_by_key(
        rows, lambda row: row["book_id"], lambda row: row["uid"]
    )
    exact_scores = close_pairs(readers_by_book)
    result = collect_rows(pairs.coreader_pairs_approx(spark, data_dir))
    distances = {(a, b): distance for a, b, distance in result}
    assert len(result) == len(distances) == len(exact_scores)
    assert all(
        distances[a, b] == distances[b, a] == pytest.approx(1 - exact_scores[a, b])
        for a, b in distances
    )
    assert all(pair in distances for pair, score in exact_scores.items() if score == 1)


def test_similar_users_match_brute_force_top_ten(spark, data_dir):
    rows = brute_force.clean(samples.read_table(data_dir, "user_behavior"))
    exact_scores = close_pairs(brute_force.likes(rows))
    scores_by_user = defaultdict(list)
    actual = defaultdict(list)
    for (uid, _), score in exact_scores.items():
        scores_by_user[uid].append(score)
    result = collect_rows(neighbors.similar_users_approx(spark, data_dir))
    for uid, rank, neighbor, similarity in sorted(result):
        actual[uid].append((-similarity, neighbor))
        assert (
            similarity == exact_scores[uid, neighbor] and rank == len(actual[uid]) <= 10
        )
    assert all(entries == sorted(set(entries)) for entries in actual.values())
    total_similarity = -sum(
        negated_score for entries in actual.values() for negated_score, _ in entries
    )
    assert total_similarity == pytest.approx(
        sum(sum(sorted(scores)[-10:]) for scores in scores_by_user.values())
    )
