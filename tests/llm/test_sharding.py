import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col

from shelfmate.llm import queries, sharding
from shelfmate.sources.scratch import BROADCAST_BYTES_CONF
from tests.compare import final_plan
from tests.llm import samples
from tests.llm.samples import collect_by_doc_id, documents, records


def estimate_row_bytes(text):
    return len((text or "").encode()) + 8


def assert_shards_balanced(rows, sizes, num_shards):
    slots_by_shard = defaultdict(list)
    loads = [0] * num_shards
    for row, size in zip(rows, sizes):
        slots_by_shard[row["shard"]].append(row["slot"])
        loads[row["shard"]] += size
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    mean = sum(sizes) / num_shards
    assert all(
        abs(load - mean) <= mean / sharding.RANGES_PER_SHARD + max(sizes)
        for load in loads
    )


def test_skewed_text_is_split_across_shards(spark):
    texts = [
        *samples.generate_texts(2_000, length=10),
        *["the same text " * 10] * 1_000,
    ]
    sharded_df = sharding.shard_documents(documents(spark, texts), 12)
    rows = records(sharded_df)
    assert sorted(row["doc_id"] for row in rows) == list(range(len(texts)))
    assert_shards_balanced(rows, [estimate_row_bytes(row["text"]) for row in rows], 12)
    assert collect_by_doc_id(sharded_df) == collect_by_doc_id(
        sharding.shard_documents(documents(spark, texts, 5), 12)
    )
    plan = final_plan(sharded_df)
    assert not any(
        node in plan for node in ("Python", "Arrow", "NestedLoop", "Cartesian")
    )


@pytest.mark.parametrize("broadcast_bytes", [0, 1 << 20])
def test_heavily_duplicated_rows_are_split_across_shards(spark, conf, broadcast_bytes):
    conf({BROADCAST_BYTES_CONF: broadcast_bytes})
    input_rows = [
        *enumerate(samples.generate_texts(2_000, length=10)),
        *[(None, "the same " * 20)] * 1_000,
    ]
    sharded_df = sharding.shard_documents(documents(spark, input_rows), 12)
    rows = records(sharded_df)
    assert Counter((row["doc_id"], row["text"]) for row in rows) == Counter(input_rows)
    assert_shards_balanced(rows, [estimate_row_bytes(row["text"]) for row in rows], 12)
    assert not any(
        node in final_plan(sharded_df) for node in ("Python", "Arrow", "NestedLoop")
    )


def test_shards_and_slots_follow_sort_key_order(spark):
    df = spark.range(500).selectExpr(
        "nullif(id, 0) AS id", "nullif(id % 7, 3) AS weight"
    )
    actual = records(sharding.assign_shards(df, 4, -col("id"), col("weight")))
    ordered = sorted(actual, key=lambda row: (row["shard"], row["slot"]))
    assert [row["id"] for row in ordered] == [None, *range(499, 0, -1)]


def test_parquet_round_trip_preserves_edge_case_rows(spark, tmp_path):
    rows = [
        *enumerate(samples.EDGE_CASE_TEXTS),
        (None, None),
        (None, None),
        (3, "one"),
        (3, "other"),
    ]
    docs = samples.with_conflicting_columns(documents(spark, rows))
    sharding.write_shards(sharding.shard_documents(docs, 24), str(tmp_path / "shards"))
    actual = records(spark.read.parquet(str(tmp_path / "shards")))
    assert sorted(repr((row["doc_id"], row["text"])) for row in actual) == sorted(
        map(repr, rows)
    )
    assert {(row["key"], row["part"], row["place"]) for row in actual} == {("own",) * 3}
    assert_shards_balanced(
        actual, [estimate_row_bytes(row["text"]) for row in actual], 24
    )


def test_handles_empty_input_and_rejects_zero_shards(spark):
    assert sharding.shard_documents(documents(spark, []), 3).collect() == []
    with pytest.raises(ValueError, match="at least one"):
        sharding.shard_documents(documents(spark, []), 0)


def test_query_reports_sizes_and_checksums(spark, medium_dir):
    actual = collect_by_doc_id(queries.document_shards(spark, medium_dir))
    for doc in samples.read_parquet_rows(medium_dir, "documents"):
        row = actual[doc["doc_id"]]
        assert row["size"] == estimate_row_bytes(doc["text"])
        assert row["text_crc32"] == zlib.crc32(doc["text"].encode())
    assert_shards_balanced(
        actual.values(), [row["size"] for row in actual.values()], queries.SHARDS
    )
