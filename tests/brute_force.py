"""Pure-Python reference implementations using all-pairs comparison and exact fractions."""

import hashlib
import math
from collections import Counter, defaultdict
from fractions import Fraction
from functools import cache
from itertools import permutations

from shelfmate.functions.measures import MEASURES

MIN_JACCARD_INDEX = Fraction(1, 5)


def clean(rows):
    def finite_or_zero(value):
        return value if value is not None and math.isfinite(value) else 0

    normalized_rows = [
        {"total_comments": row.get("comment_count"), **row} for row in rows
    ]
    return [
        {**row, **{name: finite_or_zero(row.get(name)) for name in MEASURES}}
        for row in normalized_rows
        if row["uid"] is not None and row["book_id"] is not None
    ]


def upserts(changes):
    return list(
        {
            row["change_id"]: row for row in clean(changes) if row["op"] != "delete"
        }.values()
    )


def get_user_group(uid, groups=10):
    return 1 + int(hashlib.md5(uid.encode()).hexdigest()[:8], 16) % groups


@cache
def jaccard(a, b):
    return Fraction(len(a & b), len(a | b) or 1)


def collect_sets_by_key(rows, key_fn, value_fn):
    sets_by_key = defaultdict(set)
    for row in rows:
        sets_by_key[key_fn(row)].add(value_fn(row))
    return {key: frozenset(values) for key, values in sets_by_key.items()}


def likes(rows):
    liked_rows = [row for row in rows if row["is_favorited"] == 1]
    return collect_sets_by_key(
        liked_rows, lambda row: row["uid"], lambda row: row["book_id"]
    )


def group_books(rows, groups=10):
    return collect_sets_by_key(
        rows, lambda row: get_user_group(row["uid"], groups), lambda row: row["book_id"]
    )


def matches(rows, min_index=MIN_JACCARD_INDEX):
    """Count matching vector pairs by Jaccard index for each ordered pair of books."""
    vectors = collect_sets_by_key(
        rows, lambda row: row["book_id"], lambda row: tuple(map(row.get, MEASURES))
    )
    pattern_counts = {
        book: Counter(
            frozenset(i for i, value in enumerate(vector) if value)
            for vector in book_vectors
        )
        for book, book_vectors in vectors.items()
    }
    match_counts = defaultdict(Counter)
    for a, b in permutations(pattern_counts, 2):
        for pattern_a, count_a in pattern_counts[a].items():
            for pattern_b, count_b in pattern_counts[b].items():
                if jaccard(pattern_a, pattern_b) > min_index:
                    match_counts[a, b][jaccard(pattern_a, pattern_b)] += (
                        count_a * count_b
                    )
    return dict(match_counts)


def similarities(rows, min_index=MIN_JACCARD_INDEX):
    return {
        pair: sum(score * count for score, count in score_counts.items())
        / score_counts.total()
        for pair, score_counts in matches(rows, min_index).items()
    }


def rankings(similarity):
    neighbors = defaultdict(list)
    for a, b in sorted(similarity, key=lambda pair: (-similarity[pair], pair[1])):
        neighbors[a].append(b)
    return neighbors


def lists(rows, similarity, depth, groups=1):
    likes_by_user = likes(rows)
    books_by_group = group_books(rows, groups)
    neighbors = rankings(similarity)
    recommendations = {}
    for uid in {row["uid"] for row in rows}:
        seeds, best_scores = likes_by_user.get(uid, frozenset()), defaultdict(Fraction)
        candidates = books_by_group[get_user_group(uid, groups)] - seeds
        for seed in seeds:
            for book in [book for book in neighbors[seed] if book in candidates][
                :depth
            ]:
                best_scores[book] = max(best_scores[book], similarity[seed, book])
        recommendations[uid] = sorted(
            best_scores, key=lambda book: (-best_scores[book], book)
        )
    return recommendations
