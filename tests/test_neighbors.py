"""Tests for large-catalog code paths (forced on small inputs) and the neighbor graph."""

import random

import pytest

from shelfmate.operators import graph, neighbors, region_search, tiles
from shelfmate.queries import neighbors as neighbor_queries
from shelfmate.queries import pairs, recommendations
from shelfmate.sources.scratch import BROADCAST_BYTES_CONF
from tests import brute_force
from tests.compare import assert_matches_sql, assert_same_rows, final_plan, collect_rows
from tests.samples import read_table
from tests.test_specifications import SQL_SPECIFICATIONS


def named(query):
    return query.__name__


@pytest.mark.parametrize(
    "query",
    [
        pairs.book_pairs_exact,
        pairs.similarity_by_group,
        pairs.distance_histogram,
        neighbor_queries.top_neighbors,
        neighbor_queries.cosine_neighbors,
        recommendations.recommend_grouped,
    ],
    ids=named,
)
def test_pairs_do_not_depend_on_tile_size(spark, odd_dir, monkeypatch, query):
    monkeypatch.setattr(tiles, "MAX_BLOCK", 25)
    assert_matches_sql(query(spark, odd_dir), odd_dir, SQL_SPECIFICATIONS[query])


@pytest.mark.parametrize(
    "query",
    [
        neighbor_queries.cosine_neighbors,
        neighbor_queries.seven_measure_neighbors,
        recommendations.recommendation_reasons,
    ],
    ids=named,
)
def test_region_search_is_exact(spark, medium_dir, monkeypatch, conf, query):
    monkeypatch.setattr(neighbors, "MOST_SCANNED", 10)
    monkeypatch.setattr(region_search, "REGION_BOOKS", 24)
    conf({BROADCAST_BYTES_CONF: 0})
    assert_matches_sql(query(spark, medium_dir), medium_dir, SQL_SPECIFICATIONS[query])


def test_ranking_stored_pairs_limits_rows_before_shuffle(spark):
    columns = "id % 3 AS book1_id", "id AS book2_id", "id / 500 AS similarity"
    pairs_df = spark.range(500).selectExpr(*columns)
    plan = final_plan(neighbors.ranking_from_pairs(pairs_df)(10, None))
    assert "10, Partial" in plan and "SinglePartition" not in plan


def test_connected_components_handles_long_chains_and_hubs(spark):
    nodes = random.Random(0).sample(range(1000), 300)
    chain = nodes[:200]
    hub = nodes[200]
    spokes = nodes[201:]
    edges = [*zip(chain, chain[1:]), *((hub, spoke) for spoke in spokes)]
    edges = spark.createDataFrame(
        [(max(edge), min(edge)) for edge in edges], "high int, low int"
    )
    components = chain, nodes[200:]
    expected = {
        node: min(component)
        for component in components
        for node in component
        if node != min(component)
    }
    assert dict(collect_rows(graph.connected_components(edges).frame)) == expected


@pytest.mark.parametrize("folder", ["odd_dir", "empty_dir"])
def test_centrality_matches_pagerank_power_iteration(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    rows = brute_force.clean(read_table(data_dir, "user_behavior"))
    ranked_neighbors = brute_force.rankings(brute_force.similarities(rows))
    books = sorted({row["book_id"] for row in rows})
    scores = {book: 1 / len(books) for book in books}
    for _ in range(20):
        contributions = dict.fromkeys(books, 0.0)
        for book in books:
            targets = ranked_neighbors[book][:10] or books
            for target in targets:
                contributions[target] += scores[book] / len(targets)
        scores = {
            book: 0.15 / len(books) + 0.85 * contributions[book] for book in books
        }
    assert_same_rows(
        collect_rows(neighbor_queries.book_centrality(spark, data_dir)), scores.items()
    )
