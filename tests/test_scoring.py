"""Tests for the vectorized scoring functions used inside tasks. No Spark session is required."""

from collections import Counter
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfmate.functions.blocks import Block
from shelfmate.functions.metrics import Cosine, MaskMatch
from shelfmate.functions.scoring import best_neighbors, top_k_indices, pairs_by_rank
from shelfmate.functions.tallies import top_books_by_total_similarity

EXACT_MATCH = MaskMatch.exact()
BOOK_ID_STRATEGY = st.sampled_from(["", "10", "9", "A", "a", "é"])
hypothesis_settings = settings(max_examples=150, deadline=None, database=None)


def profiles(*book_weights):
    return np.array(
        [[weights.get(mask, 0) for mask in range(1, 32)] for weights in book_weights],
        np.float64,
    )


def build_weights_strategy(max_weight):
    return st.dictionaries(
        st.integers(1, 31), st.integers(1, max_weight), min_size=1, max_size=8
    )


def compute_reference_score(a, b):
    mask_pairs = [
        (a[x] * b[y], Fraction((x & y).bit_count(), (x | y).bit_count()))
        for x in a
        for y in b
    ]
    mask_pairs = [
        (count, jaccard) for count, jaccard in mask_pairs if jaccard > Fraction(1, 5)
    ]
    match_count = sum(count for count, _ in mask_pairs)
    return match_count, float(
        sum(count * jaccard for count, jaccard in mask_pairs) / (match_count or 1)
    )


@pytest.mark.parametrize(
    ("a", "b", "index"),
    [
        (0b10011, 0b10011, 1),
        (0b10011, 0b10101, 0.5),
        (0b01100, 0b10101, 0.25),
        (0b00111, 0b11100, 0),
    ],
)
def test_distance_threshold_is_exclusive(a, b, index):
    assert EXACT_MATCH.similarity(profiles({a: 1}), profiles({b: 1})) == index


def test_distance_threshold_is_configurable():
    half_overlap_profiles = profiles({0b011: 1}), profiles({0b001: 1})
    assert MaskMatch.exact(max_distance=0.5).similarity(*half_overlap_profiles) == 0
    assert MaskMatch.exact(max_distance=0.51).similarity(*half_overlap_profiles) == 0.5


@hypothesis_settings
@given(
    st.lists(
        st.one_of(build_weights_strategy(50), build_weights_strategy(3 * 10**8)),
        min_size=1,
        max_size=4,
    )
)
def test_counts_and_means_are_exact_for_large_weights(books):
    match_counts, similarity = EXACT_MATCH.compare(profiles(*books), profiles(*books))
    for i, a in enumerate(books):
        for j, b in enumerate(books):
            assert (match_counts[i, j], similarity[i, j]) == compute_reference_score(
                a, b
            )


@hypothesis_settings
@given(st.lists(build_weights_strategy(2), min_size=1, max_size=12), st.integers(1, 5))
def test_best_neighbors_break_ties_by_id(books, depth):
    block = Block(pa.array(range(len(books))), profiles(*books))
    actual = pa.table(best_neighbors(EXACT_MATCH, depth, block, block)).to_pylist()
    expected = []
    for i, a in enumerate(books):
        candidates = sorted(
            (-compute_reference_score(a, b)[1], j)
            for j, b in enumerate(books)
            if j != i
        )
        ranked = [
            {"negated": negated_score, "book_id": j}
            for negated_score, j in candidates[:depth]
            if negated_score
        ]
        expected.append({"book_id": i, "ranked": ranked})
    assert actual == expected


@hypothesis_settings
@given(
    build_weights_strategy(9),
    st.lists(build_weights_strategy(9), min_size=1, max_size=5),
    st.booleans(),
)
def test_bounding_box_pruning_has_no_false_negatives(book, candidates, use_cosine):
    def l2_normalize(rows):
        return rows / np.linalg.norm(rows, axis=1, keepdims=True)

    left = profiles(book)
    right = profiles(*candidates)
    metric, left, right = (
        (Cosine(), l2_normalize(left), l2_normalize(right))
        if use_cosine
        else (EXACT_MATCH, left, right)
    )
    max_similarity = metric.similarity(left, right).max(keepdims=True)
    bounding_box = l2_normalize(right).min(axis=0, keepdims=True), l2_normalize(
        right
    ).max(axis=0, keepdims=True)
    assert max_similarity == 0 or metric.may_reach(
        left, max_similarity - 1e-8, *bounding_box
    )


@hypothesis_settings
@given(st.lists(build_weights_strategy(2), min_size=1, max_size=12))
def test_pairs_are_sorted_by_rank(books):
    block = Block(pa.array(range(len(books))), profiles(*books))
    expected = []
    for i, a in enumerate(books):
        pairs = [
            (i, j, *compute_reference_score(a, b))
            for j, b in enumerate(books)
            if j != i
        ]
        sorted_pairs = sorted(
            (pair for pair in pairs if pair[2]), key=lambda pair: -pair[3]
        )
        expected += [(*pair, rank) for rank, pair in enumerate(sorted_pairs, start=1)]
    actual = pa.table(pairs_by_rank(EXACT_MATCH, block, block)).to_pylist()
    assert [tuple(row.values()) for row in actual] == sorted(
        expected, key=lambda pair: pair[-1]
    )


def test_similarity_is_exact_when_match_count_overflows_bigint():
    a, b = {3: 7 * 10**9, 1: 1}, {1: 9 * 10**9, 3: 5}
    block = Block(pa.array(["a", "b"]), profiles(a, b))
    pair = pa.table(pairs_by_rank(EXACT_MATCH, block, block)).to_pylist()[0]
    assert (pair["vector_pairs"], pair["similarity"]) == (
        None,
        compute_reference_score(a, b)[1],
    )


@hypothesis_settings
@given(
    st.sets(st.tuples(st.sampled_from("uvw"), BOOK_ID_STRATEGY), min_size=1),
    st.dictionaries(
        BOOK_ID_STRATEGY,
        st.dictionaries(BOOK_ID_STRATEGY, st.sampled_from([0.1, 0.2, 0.3, 1.0])),
    ),
)
def test_top_books_exclude_user_history_and_break_ties_after_rounding(
    history, similarities
):
    def get_neighbors(book):
        return (
            [(-score, neighbor) for neighbor, score in similarities[book].items()]
            if book in similarities
            else None
        )

    users, books = zip(*history)
    entry_type = pa.struct({"negated": pa.float64(), "book_id": pa.string()})
    ranked = pa.array(map(get_neighbors, books), pa.list_(entry_type))
    actual = top_books_by_total_similarity(
        pa.table({"uid": users, "book_id": books, "ranked": ranked}), 3, 9
    )
    assert sorted(actual["uid"].to_pylist()) == sorted(set(users))
    for row in actual.to_pylist():
        user_books = {book for uid, book in history if uid == row["uid"]}
        totals = sum(
            (Counter(similarities.get(book, {})) for book in user_books), Counter()
        )
        expected = sorted(
            (-round(totals[book], 9), book) for book in totals.keys() - user_books
        )[:3]
        assert [
            (round(entry["negated"], 9), entry["book_id"]) for entry in row["ranked"]
        ] == expected


def test_rejects_too_many_measures():
    with pytest.raises(ValueError, match="measures"):
        MaskMatch.exact(width=11)


@pytest.mark.parametrize("decimals", [None, 2])
@pytest.mark.parametrize("width", [3, 100, 1003])
def test_top_k_indices_match_full_sort(width, decimals):
    scores = np.random.default_rng(width).normal(size=(30, width)).round(2) / 10
    scores -= np.linspace(0, 0.4, 30)[:, None]
    sort_keys = scores if decimals is None else np.floor(scores * 10**decimals + 0.5)
    rows, columns = top_k_indices(scores, decimals, 10)
    for i, order in enumerate(np.argsort(-sort_keys, kind="stable")):
        assert list(columns[rows == i]) == list(order[scores[i, order] > 0][:10])
