"""Tests for ID indexing, group assignment and feature vectors."""

from collections import Counter

import pytest
from pyspark.ml.feature import StringIndexer, VectorAssembler
from pyspark.sql.functions import desc, lit

from shelfmate.functions.measures import MEASURES
from shelfmate.operators import features, groups, ids
from shelfmate.operators.ordering import add_row_numbers
from shelfmate.plans import intake
from shelfmate.queries import common
from shelfmate.queries.features import (
    assign_user_groups_balanced,
    shuffle_rows_into_groups,
)
from shelfmate.sources.scratch import compute_table_stats
from shelfmate.sources.warehouse import Warehouse
from tests.compare import assert_same_rows, collect_rows


@pytest.fixture(autouse=True)
def many_partitions(conf):
    conf({"spark.sql.adaptive.coalescePartitions.enabled": False})


def compute_round_robin_sizes(count):
    return Counter(i % 10 + 1 for i in range(1, count + 1))


def test_rows_are_numbered_across_partitions(spark):
    numbered_df = add_row_numbers(
        spark.range(5000), [desc("id")], "number", start=7
    ).frame
    assert len(numbered_df.inputFiles()) == 8
    assert dict(collect_rows(numbered_df)) == {
        value: 5006 - value for value in range(5000)
    }


def test_ids_are_indexed_by_frequency_then_lexicographically(spark):
    df = spark.sql("VALUES 'c', 'b', 'a', '10', '9', 'c' AS t(uid)")
    indexed_df = ids.index_ids(df, "uid", "number").frame.orderBy("number")
    assert [row.uid for row in indexed_df.collect()] == ["c", "10", "9", "a", "b"]


def test_indices_match_string_indexer(spark, small_dir):
    behavior_df = common.behavior(spark, small_dir)
    labels = (
        StringIndexer(inputCol="book_id", outputCol="number").fit(behavior_df).labels
    )
    indexed_df = ids.index_ids(behavior_df, "book_id", "number").frame.orderBy("number")
    assert [row.book_id for row in indexed_df.collect()] == labels


def test_vectors_match_vector_assembler(spark, odd_dir):
    assembled_df = features.assemble_for_ml(common.behavior(spark, odd_dir))
    assembler = VectorAssembler(inputCols=list(MEASURES), outputCol="theirs")
    rows = assembler.transform(assembled_df).collect()
    assert rows and all(row.features == row.theirs for row in rows)


def test_decoding_drops_unmapped_indices(spark):
    mapping = compute_table_stats(spark.sql("VALUES ('a', 0L), ('b', 1L)"))
    pairs_df = spark.sql("VALUES (0L, 1L), (1L, 2L), (2L, 0L) AS t(one, other)")
    assert collect_rows(ids.decode(pairs_df, mapping, "one", "other")) == [("a", "b")]


def test_extending_id_mappings_is_idempotent(spark, odd_dir, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))

    def read_mappings():
        mappings = intake.USER_IDS, intake.BOOK_IDS
        return [
            sorted(collect_rows(warehouse.read(mapping.table))) for mapping in mappings
        ]

    intake.store_id_mappings(common.behavior(spark, odd_dir), warehouse)
    initial = read_mappings()
    intake.extend_id_mappings(common.changes(spark, odd_dir), warehouse)
    extended = read_mappings()
    intake.extend_id_mappings(common.changes(spark, odd_dir), warehouse)
    assert read_mappings() == extended
    assert all(set(before) < set(after) for before, after in zip(initial, extended))


def test_balanced_groups_depend_only_on_seed_and_users(spark, odd_dir):
    behavior_df = common.behavior(spark, odd_dir)
    assignments = dict(collect_rows(assign_user_groups_balanced(spark, odd_dir)))
    assert assignments.keys() == {row.uid for row in behavior_df.collect()}
    assert Counter(assignments.values()) == compute_round_robin_sizes(len(assignments))
    duplicated_df = behavior_df.union(behavior_df).repartition(5)
    assert (
        dict(collect_rows(groups.assign_users_round_robin(duplicated_df, 10, seed=42)))
        == assignments
    )
    assert (
        dict(collect_rows(groups.assign_users_round_robin(behavior_df, 10, seed=1)))
        != assignments
    )


def test_row_assignment_preserves_rows_and_balances_groups(spark, odd_dir, empty_dir):
    assigned_rows = collect_rows(shuffle_rows_into_groups(spark, odd_dir))
    assert_same_rows(
        [row[:-1] for row in assigned_rows],
        collect_rows(common.behavior(spark, odd_dir)),
    )
    assert Counter(row[-1] for row in assigned_rows) == compute_round_robin_sizes(
        len(assigned_rows)
    )
    assert shuffle_rows_into_groups(spark, empty_dir).count() == 0


def test_duplicate_rows_are_distributed_evenly(spark):
    assigned_df = groups.assign_rows_round_robin(
        spark.range(1003).select(lit("same").alias("uid")), 10, seed=0
    )
    assert len(assigned_df.inputFiles()) == 8
    assert dict(
        collect_rows(assigned_df.groupBy("group_id").count())
    ) == compute_round_robin_sizes(1003)
