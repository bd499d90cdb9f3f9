"""Prediction by partial matching (PPM): byte code lengths under a pretrained context trie.

Each byte is encoded in the longest context where it was observed. Every longer observed context
incurs an escape, and its symbols are excluded from the shorter contexts. Escape probabilities use
Howard and Vitter's method D, which discounts each symbol in a context by half a count. After an
escape from the root, all unseen symbols are equally likely. End of text is also a symbol.

The trie grows with the corpus, so it is never collected in one place. Its depth-two subtrees are
sharded across tasks, and only the top two levels (at most 256 * 256 counts) are sent to every task.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from shelfmate.llm import arrays
from shelfmate.llm.counting import TokenValues, context_shard, count_tokens, shard_count
from shelfmate.llm.texts import Texts, Tokens, last_bytes_mask
from shelfmate.sources.scratch import materialize

ORDER = 4
MAX_ORDER = 6
SYMBOLS = 256

Counts = tuple[np.ndarray, np.ndarray]


class TrieLevel(NamedTuple):
    """The nodes at one depth of the trie. A node's parent is its context without the oldest byte.

    Every array ends with a sentinel entry for missing keys.
    """

    # One entry per (context, symbol) pair, in ascending order.
    grams: np.ndarray
    counts: np.ndarray
    # Per node: context, total count, distinct symbol count, and those symbols' total in the parent.
    contexts: np.ndarray
    totals: np.ndarray
    symbols: np.ndarray
    in_parent: np.ndarray


def byte_probabilities(
    docs: DataFrame, is_training: Column, order: int = ORDER
) -> TokenValues:
    """Compute the ``log10`` probability of each byte in every context where it occurs in ``docs``.

    The model is trained on the rows where ``is_training`` is true. ASCII letters are lowercased.
    """
    if not 1 <= order <= MAX_ORDER:
        raise ValueError(f"the order must be from 1 to {MAX_ORDER}")

    def tokenize(texts: Texts) -> Tokens:
        return texts.lower().byte_grams(order + 1)

    ngrams = materialize(
        count_tokens(docs, tokenize, is_training.eqNullSafe(True))
        .groupBy("token")
        .agg(F.sum("count").alias("count"), expr("sum(count * scope) AS trained"))
    )
    bigram = col("token").bitwiseAND(last_bytes_mask(2)).alias("token")
    bigram_counts = _extract_counts(
        ngrams.frame.groupBy(bigram).agg(F.sum("trained").alias("trained")).toArrow()
    )

    def score_shard(shard: pa.Table) -> pa.Table:
        subtree_counts = _extract_counts(shard)
        log_probs = log_probabilities(
            build_trie(bigram_counts, subtree_counts, order), subtree_counts[0]
        )
        return shard.select(["token", "count"]).append_column(
            "log10", pa.array(log_probs)
        )

    scored = (
        ngrams.frame.withColumn("shard", context_shard(shard_count(ngrams)))
        .groupBy("shard")
        .applyInArrow(score_shard, "token bigint, count bigint, log10 double")
    )
    global_scope = lit(0).cast("bigint")
    return TokenValues(
        tokenize, global_scope, materialize(scored.withColumn("scope", global_scope))
    )


def build_trie(
    bigram_counts: Counts, subtree_counts: Counts, order: int
) -> list[TrieLevel]:
    """Build the trie levels, root first, from all bigrams and the subtrees' longest n-grams."""
    levels = []
    for depth in range(order + 1):
        tokens, weights = bigram_counts if depth < 2 else subtree_counts
        observed = np.flatnonzero(weights)
        ngrams, inverse = np.unique(
            tokens[observed] & last_bytes_mask(depth + 1), return_inverse=True
        )
        counts = np.bincount(inverse, weights[observed], len(ngrams))
        node_offsets = arrays.run_offsets(arrays.changes(ngrams >> 8))
        parent_counts = counts
        if levels:
            parent_counts = levels[-1].counts[
                _find_sorted_indices(levels[-1].grams, ngrams & last_bytes_mask(depth))
            ]
        levels.append(
            TrieLevel(
                grams=np.append(ngrams, arrays.ALL_BITS),
                counts=np.append(counts, 0),
                contexts=np.append(ngrams[node_offsets[:-1]] >> 8, arrays.ALL_BITS),
                totals=np.append(arrays.segment_sums(counts, node_offsets), 0),
                symbols=np.append(np.diff(node_offsets), 0),
                in_parent=np.append(
                    arrays.segment_sums(parent_counts, node_offsets), 0
                ),
            )
        )
    return levels


def log_probabilities(trie: list[TrieLevel], ngrams: np.ndarray) -> np.ndarray:
    """Return the log10 probability of each n-gram's last byte, backing off toward the root."""
    log_probs = np.zeros(len(ngrams))
    pending = np.arange(len(ngrams))
    excluded_count = excluded_symbols = np.zeros(len(ngrams))
    for depth, level in reversed(list(enumerate(trie))):
        suffixes = ngrams[pending] & last_bytes_mask(depth + 1)
        node = _find_sorted_indices(level.contexts, suffixes >> 8)
        count = level.counts[_find_sorted_indices(level.grams, suffixes)]
        total = level.totals[node] - excluded_count
        numerator = np.where(
            count > 0, count - 0.5, 0.5 * (level.symbols[node] - excluded_symbols)
        )
        # Unseen or fully excluded contexts are skipped without an escape penalty.
        log_probs[pending] += np.log10(
            np.divide(numerator, total, np.ones(len(suffixes)), where=total > 0)
        )
        pending = pending[count == 0]
        node = node[count == 0]
        excluded_count = level.in_parent[node]
        excluded_symbols = level.symbols[node]
    log_probs[pending] -= np.log10(SYMBOLS - excluded_symbols)
    return log_probs


def _extract_counts(table: pa.Table) -> Counts:
    return table["token"].to_numpy().view(np.uint64), table["trained"].to_numpy()


def _find_sorted_indices(sorted_keys: np.ndarray, queries: np.ndarray) -> np.ndarray:
    indices = np.searchsorted(sorted_keys, queries)
    return np.where(sorted_keys[indices] == queries, indices, len(sorted_keys) - 1)
