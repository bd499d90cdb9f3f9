"""Near-duplicate detection using SimHash fingerprints and a self-join on their binary trie.

Fingerprints are deduplicated first, so any number of exact duplicates becomes a single key. The
trie of distinct fingerprints is partitioned into subtrees of bounded size, splitting deeper where
keys are dense. Traversing node pairs in the top levels finds the subtree pairs within the maximum
Hamming distance, and a task continues the traversal below each pair. Tasks return a spanning forest
rather than every edge.
"""

import math
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    isnull,
    min_by,
    pmod,
    struct,
    xxhash64,
)

from shelfmate.llm import arrays
from shelfmate.llm.bit_trie import ROOT, BitTrie
from shelfmate.llm.components import components, union_roots
from shelfmate.llm.corpus import among, document_key, deduplicate_by_key, without
from shelfmate.llm.texts import Texts, make_text_udf
from shelfmate.sources.scratch import MAX_TASKS, Sized, materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
HASH_SEED = 42

# Subtree size affects only how the work is partitioned, not the results.
MIN_SUBTREE_KEYS = 1 << 10
MAX_SUBTREE_KEYS = 1 << 19
SAMPLES_PER_SUBTREE = 32


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the 64-bit SimHash: each bit is set if it is set in over half of the shingle hashes.

    Shingles are word n-grams, ASCII-lowercased, joined by spaces and hashed with XXH64. A text with
    too few words forms a single shingle, and a text with no words has fingerprint zero.
    """

    def compute_simhash(texts: Texts) -> pa.Array:
        return pa.array(_majority_bits(*_shingle_hashes(texts.lower(), shingle_words)))

    return make_text_udf(compute_simhash, "bigint")(text)


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for each row.

    Documents are linked if their fingerprints are within Hamming distance ``max_distance``, and
    ``component_id`` is the minimum id in the connected component. Texts with no words and rows with
    a null id are linked like any other. A component with only null ids has a null ``component_id``.
    """
    return _assign_duplicate_groups(docs, shingle_words, max_distance).drop(
        "document", "root"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per group, with all columns: the one with the minimum id, nulls last.

    Ties on id are broken by content, and exact duplicate rows are reduced to one.
    """
    redundant = _find_redundant_documents(
        _assign_duplicate_groups(docs, shingle_words, max_distance)
    )
    unique = without(
        docs, document_key(), redundant.narrow(lambda df: df.select("document"))
    )
    if not redundant.figures["repeated"]:
        return unique
    dup_keys = materialize(redundant.frame.filter("stays").select("document"))
    return unique.union(
        deduplicate_by_key(among(docs, document_key(), dup_keys), document_key())
    )


def link_fingerprints(
    keys: Sized, max_distance: int, subtree_size: int | None = None
) -> DataFrame:
    """Return enough edges to connect all distinct fingerprints within ``max_distance``."""
    sc = keys.frame.sparkSession.sparkContext
    keys_per_core = math.ceil(keys.rows / sc.defaultParallelism)
    subtree_size = subtree_size or min(
        MAX_SUBTREE_KEYS, max(MIN_SUBTREE_KEYS, keys_per_core)
    )
    prefixes, prefix_masks = _subtree_roots(keys.frame, subtree_size)
    # Like range partition bounds, this broadcast has one entry per task-sized group of keys.
    roots_broadcast = sc.broadcast((prefixes, prefix_masks))

    @arrow_udf("bigint")
    def find_subtree(values: pa.Array) -> pa.Array:
        unsigned = values.to_numpy().view(np.uint64)
        return pa.array(
            np.searchsorted(roots_broadcast.value[0], unsigned, side="right") - 1
        )

    @arrow_udf("array<bigint>")
    def find_candidate_subtrees(subtrees: pa.Array) -> pa.Array:
        trie = BitTrie.of(*roots_broadcast.value)
        leaves = trie.leaves()[subtrees.to_numpy()]
        searches = (trie.close_keys([leaf], [ROOT], max_distance) for leaf in leaves)
        return pa.array(
            [np.concatenate([matches for _, matches in search]) for search in searches]
        )

    def join_subtrees(pair: pa.Table) -> pa.Table:
        return _spanning_links(pair["keys"].combine_chunks(), max_distance)

    subtrees = materialize(
        keys.frame.withColumn("subtree", find_subtree("fingerprint"))
        .groupBy("subtree")
        .agg(collect_list("fingerprint").alias("keys"))
    )
    return (
        subtrees.frame.withColumn(
            "partner", explode(find_candidate_subtrees("subtree"))
        )
        .selectExpr(
            "least(subtree, partner) AS low",
            "greatest(subtree, partner) AS high",
            "keys",
        )
        .repartition(min(MAX_TASKS, 2 * len(prefixes)), "low", "high")
        .groupBy("low", "high")
        .applyInArrow(join_subtrees, "one bigint, other bigint")
    )


def _assign_duplicate_groups(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Assign each row its group, ``document`` key and group ``root`` (null for singletons)."""
    simhash = fingerprint(col("text"), shingle_words).alias("fingerprint")
    hashed = materialize(
        docs.select("doc_id", document_key().alias("document"), simhash)
    ).frame
    distinct = materialize(
        hashed.groupBy("fingerprint").agg(
            F.min("doc_id").alias("least"), count("*").alias("rows")
        )
    )
    roots = components(link_fingerprints(distinct, max_distance))
    # Omit singleton groups to keep the final lookup table small.
    duplicates = materialize(
        distinct.frame.join(
            roots.as_lookup().toDF("fingerprint", "root"), "fingerprint", "left"
        )
        .filter("rows > 1 OR root IS NOT NULL")
        .select("fingerprint", "least", coalesce("root", "fingerprint").alias("root"))
    ).frame
    component_ids = materialize(
        duplicates.groupBy("root").agg(F.min("least").alias("name"))
    )
    assignments = materialize(
        duplicates.join(component_ids.as_lookup(), "root").drop("least")
    )
    component_id = coalesce("name", "doc_id").alias("component_id")
    joined = hashed.join(assignments.as_lookup(), "fingerprint", "left")
    return joined.select("doc_id", "fingerprint", component_id, "document", "root")


def _find_redundant_documents(grouped: DataFrame) -> Sized:
    """Return each ``document`` key with rows to drop; ``stays`` is true if one row is retained."""
    members = materialize(
        grouped.filter("root IS NOT NULL").groupBy("root", "document").count()
    )
    canonical = min_by("document", struct(isnull("document.id"), "document")).alias(
        "first"
    )
    canonical_docs = materialize(members.frame.groupBy("root").agg(canonical))
    return materialize(
        members.frame.join(canonical_docs.as_lookup(), "root")
        .filter("count > 1 OR document != first")
        .selectExpr("document", "document = first AS stays"),
        repeated=count_if("stays"),
    )


def _subtree_roots(keys: DataFrame, subtree_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return sorted prefixes that partition the key space, and their bit masks.

    Each prefix covers at most ``subtree_size`` keys, as estimated from a sample.
    """
    stride = max(1, subtree_size // SAMPLES_PER_SUBTREE)
    sampled_keys = keys.filter(pmod(xxhash64("fingerprint"), stride) == 0).select(
        "fingerprint"
    )
    sample = np.sort(sampled_keys.toArrow()["fingerprint"].to_numpy().view(np.uint64))

    def split(
        node_keys: np.ndarray, prefix: int, suffix_bits: int
    ) -> list[tuple[int, int]]:
        if len(node_keys) * stride <= subtree_size:
            return [(prefix, (1 << 64) - (1 << suffix_bits))]
        right_prefix = prefix | 1 << (suffix_bits - 1)
        left, right = np.split(
            node_keys, [np.searchsorted(node_keys, np.uint64(right_prefix))]
        )
        return split(left, prefix, suffix_bits - 1) + split(
            right, right_prefix, suffix_bits - 1
        )

    prefixes, masks = zip(*split(sample, 0, 64))
    return np.array(prefixes, np.uint64), np.array(masks, np.uint64)


def _spanning_links(subtrees: pa.ListArray, max_distance: int) -> pa.Table:
    """Self-join one subtree, or join two, and return a spanning forest of the matches.

    With two subtrees, each is a child of the combined trie's root.
    """
    keys = np.sort(subtrees.flatten().to_numpy().view(np.uint64))
    trie = BitTrie.of(keys)
    left, right = (
        (ROOT, ROOT) if len(subtrees) == 1 else (trie.child[ROOT], trie.child[ROOT] + 1)
    )
    roots = np.arange(len(keys))
    for pairs in trie.close_keys([left], [right], max_distance):
        roots = union_roots(roots, *pairs)
    non_roots = np.flatnonzero(roots != np.arange(len(keys)))
    signed_keys = keys.view(np.int64)
    return pa.table(
        {"one": signed_keys[non_roots], "other": signed_keys[roots[non_roots]]}
    )


def _shingle_hashes(texts: Texts, width: int) -> tuple[np.ndarray, np.ndarray]:
    words = texts.words()
    lengths = words.ends - words.starts
    joined_words = np.insert(
        texts.data[texts.in_word()], np.cumsum(lengths), ord(" ")
    ).tobytes()
    byte_offsets = arrays.lengths_to_offsets(lengths + 1)
    n_words = np.diff(words.offsets)
    n_shingles = np.maximum(n_words - width + 1, n_words > 0)
    start_words = arrays.concat_ranges(words.offsets[:-1], n_shingles)
    end_words = start_words + np.repeat(np.minimum(n_words, width), n_shingles)
    bounds = zip(
        byte_offsets[start_words].tolist(), (byte_offsets[end_words] - 1).tolist()
    )
    shingles = [joined_words[start:end] for start, end in bounds]
    hashes = map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED))
    return np.fromiter(hashes, np.uint64, len(shingles)), arrays.lengths_to_offsets(
        n_shingles
    )


def _majority_bits(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    majority = np.zeros(len(offsets) - 1, np.uint64)
    for bit in range(64):
        votes = arrays.segment_sums((hashes >> bit) & 1, offsets).view(np.int64)
        majority |= (2 * votes > np.diff(offsets)).astype(np.uint64) << bit
    return majority.view(np.int64)
