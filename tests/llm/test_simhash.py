import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
import xxhash

from shelfmate.llm import queries, simhash
from shelfmate.llm.bit_trie import ROOT, BitTrie
from shelfmate.sources.scratch import materialize
from tests.compare import collect_rows
from tests.llm import samples
from tests.llm.samples import (
    collect_by_doc_id,
    documents,
    lower,
    generate_text,
    records,
    words,
)


def compute_reference_simhash(text):
    tokens = words(lower(text))
    shingles = [tokens[i : i + 3] for i in range(max(len(tokens) - 2, bool(tokens)))]
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    return sum(
        (2 * sum(h >> bit & 1 for h in hashes) > len(hashes)) << bit
        for bit in range(64)
    )


def close_pairs(keys, max_distance):
    return {
        (a, b)
        for a, b in combinations(sorted(set(keys)), 2)
        if (a ^ b).bit_count() <= max_distance
    }


def groups(keys, edges):
    components = {key: frozenset([key]) for key in keys}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components.update(dict.fromkeys(merged, merged))
    return components


def generate_clustered_keys(seed):
    rng = random.Random(seed)
    keys = [0, 2**63, 2**64 - 1, *(rng.getrandbits(64) for _ in range(30))]
    for _ in range(600):
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 4)))
        keys.append(rng.choice(keys) ^ flip_mask)
    return sorted(set(keys))


@pytest.mark.parametrize("budget", [0, 1, 2, 5])
def test_trie_yields_each_pair_within_hamming_distance_once(budget):
    keys = generate_clustered_keys(budget)
    pair_batches = BitTrie.of(np.array(keys, np.uint64)).close_keys(
        [ROOT], [ROOT], budget
    )
    actual = [
        (keys[a], keys[b]) for pairs in pair_batches for a, b in zip(*pairs) if a != b
    ]
    assert sorted(actual) == sorted(close_pairs(keys, budget))


@pytest.mark.parametrize("subtree_keys", [20, 200, 10_000])
def test_connected_components_are_independent_of_subtree_size(spark, subtree_keys):
    keys = generate_clustered_keys(9)
    signed_rows = [(key - 2**64 * (key >> 63),) for key in keys]
    df = materialize(spark.createDataFrame(signed_rows, "fingerprint bigint"))
    edges = collect_rows(simhash.link_fingerprints(df, 2, subtree_keys))
    actual = groups(keys, [(src % 2**64, dst % 2**64) for src, dst in edges])
    assert actual == groups(keys, close_pairs(keys, 2))


def test_edge_case_fingerprints_match_reference(spark):
    texts = [
        *samples.EDGE_CASE_TEXTS,
        "a b c d",
        generate_text(random.Random(0), 20_000),
    ]
    actual = collect_by_doc_id(simhash.near_duplicate_groups(documents(spark, texts)))
    for doc_id, text in enumerate(texts):
        assert actual[doc_id]["fingerprint"] % 2**64 == compute_reference_simhash(text)
    assert [actual[doc_id]["component_id"] for doc_id in range(4)] == [0, 0, 0, 3]


def test_keeps_one_document_per_near_duplicate_group(spark):
    long_text = generate_text(random.Random(1), 5_000)
    rows = [
        (4, long_text),
        (2, f"{long_text} more"),
        (None, long_text.upper()),
        (None, "alone"),
        (4, "own text"),
    ]
    docs = samples.with_conflicting_columns(documents(spark, [*rows, rows[0]]))
    deduped_df = simhash.drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    actual = [(row["doc_id"], row["text"]) for row in records(deduped_df)]
    assert sorted(actual, key=repr) == sorted([rows[1], *rows[3:]], key=repr)


def test_breaks_ties_on_min_doc_id_deterministically(spark):
    rows = [
        *[(1, "repeated row", "en", source) for source in "abc" * 100],
        *[
            (1, "one id, two spellings"),
            (1, "ONE id, two spellings"),
            (2, "one id, two spellings"),
        ],
        *[(None, "no id at all"), (None, "no id at all"), (None, "No id at all")],
        *[(3, None), (3, None), (3, "")],
    ]
    actual, actual_reordered = (
        sorted(
            records(
                simhash.drop_near_duplicates(samples.with_conflicting_columns(docs))
            ),
            key=repr,
        )
        for docs in (documents(spark, rows), documents(spark, rows[::-1], 5))
    )
    assert actual == actual_reordered
    assert Counter((row["doc_id"], lower(row["text"])) for row in actual) == Counter(
        [
            (1, "repeated row"),
            (1, "one id, two spellings"),
            (None, "no id at all"),
            (3, ""),
        ]
    )


def test_empty_input_returns_no_rows(spark):
    assert records(simhash.near_duplicate_groups(documents(spark, []))) == []


def test_query_matches_brute_force(spark, small_dir):
    docs = samples.read_parquet_rows(small_dir, "documents")
    fingerprints = {
        doc["doc_id"]: compute_reference_simhash(doc["text"]) for doc in docs
    }
    components = groups(fingerprints.values(), close_pairs(fingerprints.values(), 2))
    expected = [
        (
            doc_id,
            f"{key:016x}",
            min(
                other_id
                for other_id in fingerprints
                if fingerprints[other_id] in components[key]
            ),
        )
        for doc_id, key in fingerprints.items()
    ]
    assert sorted(collect_rows(queries.near_duplicates(spark, small_dir))) == sorted(
        expected
    )
