import math
from collections import Counter, defaultdict
from fractions import Fraction

import pytest

from shelfmate.llm import mixing, queries
from tests.compare import collect_rows
from tests.llm import samples
from tests.llm.samples import collect_by_doc_id, documents, records, words

WEIGHTS = mixing.cyclic_weights((5, 2, 1))


def compute_capped_targets(sizes):
    """Cap each source's weighted target at three times its size, redistributing the excess."""
    weights, capped = WEIGHTS(sorted(sizes, key=lambda name: (name is None, name))), {}
    while True:
        remaining = Fraction(sum(sizes.values()) - sum(capped.values()))
        total_weight = sum(
            weight for name, weight in weights.items() if name not in capped
        )
        shares = {
            name: remaining * weights[name] / total_weight
            for name in sizes
            if name not in capped
        }
        newly_capped = {
            name: 3 * sizes[name] for name in shares if shares[name] > 3 * sizes[name]
        }
        if not newly_capped:
            return capped | shares
        capped |= newly_capped


def assert_meets_targets(rows, actual):
    sizes, sampled_words = Counter(), Counter()
    for doc_id, text, source in rows:
        sizes[source] += len(words(text))
        sampled_words[source] += actual[doc_id]["taken"]
    targets = compute_capped_targets(sizes)
    assert sampled_words == Counter(
        {source: math.floor(target) for source, target in targets.items()}
    )
    for doc_id, text, source in rows:
        row = actual[doc_id]
        assert (row["size"], row["source_size"]) == (len(words(text)), sizes[source])
        assert (
            row["target"] == float(targets[source]) and row["taken"] <= 3 * row["size"]
        )


@pytest.fixture(scope="module")
def rows():
    texts = [*samples.generate_texts(150), *samples.EDGE_CASE_TEXTS, "long " * 4_000]
    sources = ["hot", "hot", "hot", "Z", "é", None]
    rows = [
        (doc_id, text, sources[doc_id % len(sources)])
        for doc_id, text in enumerate(texts)
    ]
    return [*rows, (1000, "just three words", "A"), (1001, None, "")]


@pytest.fixture(scope="module")
def docs(spark, rows):
    df = documents(
        spark, [(doc_id, text, None, source) for doc_id, text, source in rows]
    )
    return samples.with_conflicting_columns(df)


@pytest.fixture(scope="module")
def mix(docs):
    return mixing.plan_mix(docs, WEIGHTS, block_words=16)


def test_sources_meet_capped_targets(rows, mix):
    assert_meets_targets(rows, collect_by_doc_id(mixing.with_sampled_word_counts(mix)))


def test_schedule_fills_blocks_and_interleaves_sources_proportionally(mix):
    slots = defaultdict(list)
    for segment in sorted(
        records(mix.schedule), key=lambda segment: (segment["slot"], segment["offset"])
    ):
        assert segment["offset"] == sum(
            previous["words"] for previous in slots[segment["slot"]]
        )
        slots[segment["slot"]].append(segment)
    assert list(slots) == list(range(len(slots)))
    partial_block_sources = [
        segments[0]["source"]
        for segments in slots.values()
        if sum(s["words"] for s in segments) != 16
    ]
    assert len(partial_block_sources) == len(set(partial_block_sources))

    sources = [segments[0]["source"] for segments in slots.values()]
    totals = Counter(sources)
    running_counts = Counter()
    for prefix_length, source in enumerate(sources, start=1):
        running_counts[source] += 1
        assert all(
            abs(running_counts[name] - prefix_length * totals[name] / len(slots)) < 4
            for name in totals
        )


def test_plan_depends_on_seed_but_not_partitioning(docs, mix):
    def collect_schedule(plan):
        return sorted(collect_rows(plan.schedule))

    assert collect_schedule(
        mixing.plan_mix(docs.repartition(7), WEIGHTS, block_words=16)
    ) == collect_schedule(mix)
    assert collect_schedule(
        mixing.plan_mix(docs, WEIGHTS, block_words=16, seed=1)
    ) != collect_schedule(mix)


def test_mixed_documents_repeat_once_per_epoch(docs, mix):
    mixed_df = mixing.apply_mix(docs, mix)
    assert mixed_df.columns == docs.columns
    sampled_rows = [
        row for row in records(mixing.with_sampled_word_counts(mix)) if row["taken"]
    ]
    expected = {
        row["doc_id"]: math.ceil(row["taken"] / row["size"]) for row in sampled_rows
    }
    assert Counter(row["doc_id"] for row in records(mixed_df)) == expected


def test_handles_duplicate_rows_null_ids_and_missing_weights(spark):
    rows = [
        (1, "a b", None, "x"),
        (1, "a b", None, "x"),
        (None, "c", None, "x"),
        (2, "d e f g h"),
    ]
    mix = mixing.plan_mix(documents(spark, rows), {"x": 1, "absent": 9})
    actual = collect_rows(
        mixing.with_sampled_word_counts(mix).select("doc_id", "size", "taken")
    )
    assert Counter(actual) == {(1, 2, 4): 2, (None, 1, 2): 1, (2, 5, 0): 1}


def test_rows_with_same_id_are_sampled_individually(spark):
    duplicate_rows = [(1, "the same", None, "x")] * 200
    null_id_rows = [(None, f"text {i}", None, "y") for i in range(200)]
    docs = samples.with_conflicting_columns(
        documents(spark, [*duplicate_rows, *null_id_rows])
    )
    mixed_df = mixing.apply_mix(
        docs, mixing.plan_mix(docs, {"x": 1, "y": 3}, share=0.5)
    )
    actual = records(mixed_df)
    assert mixed_df.columns == docs.columns
    assert Counter(row["source"] for row in actual) == {"x": 50, "y": 150}
    assert len({row["text"] for row in actual}) == 151


def test_empty_input_returns_no_rows(spark):
    assert (
        mixing.with_sampled_word_counts(
            mixing.plan_mix(documents(spark, []), WEIGHTS)
        ).collect()
        == []
    )


@pytest.mark.parametrize("slots", [1, 2, 6, 89, 1024, 30_030, 10**13])
def test_golden_ratio_step_is_coprime_with_slot_count(slots):
    assert math.gcd(mixing.golden_ratio_step(slots), slots) == 1


def test_query_meets_source_targets(spark, small_dir):
    input_docs = samples.read_parquet_rows(small_dir, "documents")
    rows = [(doc["doc_id"], doc["text"], doc["source"]) for doc in input_docs]
    assert_meets_targets(rows, collect_by_doc_id(queries.source_mix(spark, small_dir)))
