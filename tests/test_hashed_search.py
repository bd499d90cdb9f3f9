"""Tests that the MinHash search meets its recall bounds and returns no false positives."""

from fractions import Fraction

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col

from shelfmate.operators import features, minhash
from shelfmate.operators.similarity import EXACT_MATCH, similar_pairs
from shelfmate.plans import stages
from shelfmate.queries import common, pairs, recommendations
from shelfmate.queries.features import minhash_signatures
from shelfmate.settings import Settings
from tests import brute_force
from tests.compare import assert_same_rows, collect_rows
from tests.samples import read_table


@pytest.fixture(params=["small_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def read_clean_rows(data_dir, table_name="user_behavior"):
    return brute_force.clean(read_table(data_dir, table_name))


def assert_consistent_with_ground_truth(rows, ground_truth, min_recall):
    """Check (*key, count, similarity) rows against each key's exact match counts by Jaccard index."""
    actual = {row[:-2]: row[-2:] for row in rows}
    assert len(rows) == len(actual) >= min_recall * len(ground_truth) > 0
    assert actual.keys() <= ground_truth.keys()
    for key, jaccard_counts in ground_truth.items():
        count, similarity = actual.get(key, (0, None))
        assert jaccard_counts[Fraction(1)] <= count <= jaccard_counts.total()
        assert not count or float(min(jaccard_counts)) <= similarity <= float(
            max(jaccard_counts)
        )
    return actual


def test_search_matches_approx_similarity_join(spark, odd_dir):
    behavior_df = common.behavior(spark, odd_dir)
    model = minhash.create_model(spark, tables=2, seed=5)
    vectors_df = features.assemble_for_ml(features.book_vectors(behavior_df)).filter(
        "mask > 0"
    )
    joined_df = model.approxSimilarityJoin(vectors_df, vectors_df, 0.8, "distance")
    expected_df = (
        joined_df.filter("datasetA.book_id != datasetB.book_id")
        .groupBy(col("datasetA.book_id").alias("a"), col("datasetB.book_id").alias("b"))
        .agg(F.count("*"), avg(1 - col("distance")))
    )
    profiles = common.profiles(behavior_df)
    match = EXACT_MATCH.found_by(minhash.mask_signatures(spark, model))
    assert_same_rows(
        collect_rows(similar_pairs(profiles, profiles, match)),
        collect_rows(expected_df),
    )


def test_group_pairs_are_consistent_with_ground_truth(spark, data_dir):
    rows = read_clean_rows(data_dir)
    books_by_group = brute_force.group_books(rows)
    ground_truth = {
        (group, *pair): jaccard_counts
        for pair, jaccard_counts in brute_force.matches(rows).items()
        for group, books in books_by_group.items()
        if books.issuperset(pair)
    }
    actual = assert_consistent_with_ground_truth(
        collect_rows(pairs.group_similarity_job(spark, data_dir)), ground_truth, 0.7
    )
    assert all(
        actual[group, b, a] == values for (group, a, b), values in actual.items()
    )


def test_global_pairs_are_consistent_with_ground_truth(spark, data_dir):
    rows = read_clean_rows(data_dir, "legacy_behavior")
    books = [row["book_id"] for row in rows]
    encode_id = sorted(set(books), key=lambda book: (-books.count(book), book)).index
    ground_truth = {
        (encode_id(a), encode_id(b)): counts
        for (a, b), counts in brute_force.matches(rows).items()
    }
    actual = assert_consistent_with_ground_truth(
        collect_rows(pairs.global_similarity_job(spark, data_dir)), ground_truth, 0.7
    )
    assert all(actual[b, a] == values for (a, b), values in actual.items())


def test_new_books_match_only_existing_books(spark, data_dir):
    rows = read_clean_rows(data_dir)
    existing_ids = {row["book_id"] for row in rows}
    upserts = brute_force.upserts(read_table(data_dir, "behavior_changes"))
    all_matches = brute_force.matches(
        rows + [row for row in upserts if row["book_id"] not in existing_ids]
    )
    ground_truth = {
        (a, b): counts
        for (a, b), counts in all_matches.items()
        if a not in existing_ids and b in existing_ids
    }
    assert_consistent_with_ground_truth(
        collect_rows(pairs.match_new_books(spark, data_dir)), ground_truth, 0.6
    )


@pytest.mark.parametrize(
    ("query", "table", "depth", "groups"),
    [
        (recommendations.run_all_stages, "user_behavior", 10, 10),
        (recommendations.run_global_stages, "legacy_behavior", 50, 1),
    ],
)
def test_minhash_recommendations_approximate_exact_results(
    spark, data_dir, query, table, depth, groups
):
    rows = read_clean_rows(data_dir, table)
    similarity = brute_force.similarities(rows)
    likes_by_user = brute_force.likes(rows)
    books_by_group = brute_force.group_books(rows, groups)
    actual = dict(collect_rows(query(spark, data_dir)))
    exact = brute_force.lists(rows, similarity, depth, groups)

    def compute_max_seed_similarities(books_by_user):
        return [
            max(float(similarity.get((seed, book), 0)) for seed in likes_by_user[uid])
            for uid, books in books_by_user.items()
            for book in books
        ]

    assert actual.keys() == exact.keys()
    for uid, books in actual.items():
        seeds = likes_by_user.get(uid, frozenset())
        assert len(set(books)) == len(books) <= depth * len(seeds)
        assert (
            set(books)
            <= books_by_group[brute_force.get_user_group(uid, groups)] - seeds
        )
    actual_scores = compute_max_seed_similarities(actual)
    exact_scores = compute_max_seed_similarities(exact)
    assert min(actual_scores) > 0
    assert len(actual_scores) >= 0.65 * len(exact_scores)
    assert sum(actual_scores) / len(actual_scores) >= 0.85 * sum(exact_scores) / len(
        exact_scores
    )


def test_recall_increases_with_more_hash_tables(spark, data_dir):
    ground_truth = brute_force.matches(read_clean_rows(data_dir)).values()
    total_matches = sum(counts.total() for counts in ground_truth)
    guaranteed_matches = sum(counts[Fraction(1)] for counts in ground_truth)
    report = sorted(collect_rows(pairs.minhash_recall_report(spark, data_dir)))
    assert [row[:3] for row in report] == [
        (num_tables, total_matches, guaranteed_matches) for num_tables in (2, 3, 16)
    ]
    match_counts = [guaranteed_matches, *(row[3] for row in report), total_matches]
    assert match_counts == sorted(match_counts)
    assert [row[4] for row in report] == [row[3] / total_matches for row in report]
    assert report[-1][4] >= 0.9


def test_signatures_are_min_hashes_of_nonzero_measures(spark, odd_dir):
    rows = collect_rows(minhash_signatures(spark, odd_dir))
    masks_df = features.assemble(common.behavior(spark, odd_dir)).filter("mask > 0")
    assert_same_rows(
        [row[:2] for row in rows],
        collect_rows(masks_df.select("book_id", "mask").distinct()),
    )
    hashes_by_mask = {mask: hashes for _, mask, hashes in rows}
    single_bit_hashes = [hashes_by_mask[1 << bit] for bit in range(5)]
    assert [len(set(table_hashes)) for table_hashes in zip(*single_bit_hashes)] == [
        5,
        5,
        5,
    ]
    for _, mask, hashes in rows:
        active_hashes = [single_bit_hashes[bit] for bit in range(5) if mask >> bit & 1]
        assert hashes == [min(table_hashes) for table_hashes in zip(*active_hashes)]


def test_saved_models_are_reused_after_seed_change(spark, odd_dir):
    warehouse = common.store_pairs(
        common.read_raw_behavior(spark, odd_dir), Settings(groups=2, seed=1)
    )
    initial_pairs = sorted(
        collect_rows(stages.stored_pairs(warehouse, Settings(groups=2)))
    )
    new_settings = Settings(groups=2, seed=99)
    stages.find_similar_books(warehouse, new_settings, warehouse.path("models"))
    assert (
        sorted(collect_rows(stages.stored_pairs(warehouse, new_settings)))
        == initial_pairs
    )
    stages.find_similar_books(warehouse, new_settings, warehouse.path("new_models"))
    assert (
        sorted(collect_rows(stages.stored_pairs(warehouse, new_settings)))
        != initial_pairs
    )


def test_recreates_incomplete_model_and_rejects_table_count_mismatch(spark, tmp_path):
    (tmp_path / "model" / "metadata").mkdir(parents=True)
    model_uri = (tmp_path / "model").as_uri()
    assert (
        minhash.load_or_create_model(
            spark, model_uri, tables=3, seed=0
        ).getNumHashTables()
        == 3
    )
    with pytest.raises(ValueError, match="3 tables, not 2"):
        minhash.load_or_create_model(spark, model_uri, tables=2, seed=0)


def test_model_does_not_overwrite_directory_with_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep")
    with pytest.raises(ValueError, match="other than a model"):
        minhash.load_or_create_model(spark, str(tmp_path), tables=3, seed=0)
    assert (tmp_path / "notes.txt").exists()


def test_empty_input_returns_no_pairs(spark, empty_dir):
    for query in (
        minhash_signatures,
        pairs.match_new_books,
        recommendations.run_global_stages,
    ):
        assert query(spark, empty_dir).count() == 0
    report = sorted(collect_rows(pairs.minhash_recall_report(spark, empty_dir)))
    assert report == [(num_tables, 0, 0, 0, None) for num_tables in (2, 3, 16)]
