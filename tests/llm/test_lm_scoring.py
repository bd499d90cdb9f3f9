import math
import zlib
from collections import Counter, defaultdict
from statistics import median

import pytest
from pyspark.sql.functions import col, expr, lit

from shelfmate.llm import queries
from shelfmate.llm.counting import BROADCAST_TOKENS_CONF
from shelfmate.llm.lm_scoring import score_documents
from shelfmate.sources import scratch
from tests.llm import samples
from tests.llm.samples import collect_by_doc_id, documents, lower, records, words


def context_byte_pairs(text, order):
    padded = b"\xff" * order + lower(text).encode() + b"\xff"
    return [(padded[i - order : i], padded[i]) for i in range(order, len(padded))]


def ppm_scorer(training_texts, order):
    trie = defaultdict(Counter)
    for text in training_texts:
        for context, symbol in context_byte_pairs(text, order):
            for backoff in range(order + 1):
                trie[context[backoff:]][symbol] += 1

    def compute_probability(context, symbol):
        escape_prob, excluded = 1.0, set()
        for backoff in range(order + 1):
            counts = {
                s: n for s, n in trie[context[backoff:]].items() if s not in excluded
            }
            if symbol in counts:
                return escape_prob * (counts[symbol] - 0.5) / sum(counts.values())
            if counts:
                escape_prob *= len(counts) / 2 / sum(counts.values())
            excluded |= set(counts)
        return escape_prob / (256 - len(excluded))

    probabilities = [
        compute_probability(b"  ka lo"[-order:], symbol) for symbol in range(256)
    ]
    assert sum(probabilities) == pytest.approx(1)
    return lambda text: sum(
        math.log10(compute_probability(*pair))
        for pair in context_byte_pairs(text, order)
    )


def tokens(text):
    return [*words(lower(text)), None]


@pytest.mark.parametrize("order, broadcast_tokens", [(4, 1 << 20), (6, 30), (1, 0)])
def test_scores_match_reference_models_across_broadcast_limits(
    spark, conf, monkeypatch, order, broadcast_tokens
):
    conf({BROADCAST_TOKENS_CONF: broadcast_tokens})
    monkeypatch.setattr(scratch, "MIN_ROWS_PER_TASK", 500)
    texts = [
        *samples.generate_texts(30),
        *samples.EDGE_CASE_TEXTS,
        *samples.EDGE_CASE_TEXTS[::-1],
        "¿unseen bytes?",
    ]
    training_texts = texts[1::2]
    docs = samples.with_conflicting_columns(documents(spark, texts))
    actual = collect_by_doc_id(score_documents(docs, expr("doc_id % 2 = 1"), order))

    scorer = ppm_scorer(training_texts, order)
    counts = Counter(t for x in training_texts for t in tokens(x))
    smoothed_total = counts.total() + 0.5 * (len(counts) + 1)
    for doc_id, text in enumerate(texts):
        row, token_counts = actual[doc_id], [counts[token] for token in tokens(text)]
        assert (row["n_tokens"], row["n_known"]) == (
            len(token_counts),
            sum(map(bool, token_counts)),
        )
        assert (row["training"], row["train_tokens"]) == (
            doc_id % 2 == 1,
            counts.total(),
        )
        assert row["base_score"] == pytest.approx(
            sum(math.log10((n + 0.5) / smoothed_total) for n in token_counts)
        )
        assert row["score"] == pytest.approx(scorer(text), rel=1e-9)


def test_byte_distribution_is_uniform_without_training_rows(spark):
    docs = documents(spark, [(None, "abc"), (1, "abc"), (1, "abc")])
    actual = records(score_documents(docs, col("doc_id") > 5))
    assert [(row["training"], row["base_score"]) for row in actual] == [(False, 0)] * 3
    assert [row["bits_per_byte"] for row in actual] == pytest.approx([8] * 3)


def test_empty_input_returns_no_rows(spark):
    assert score_documents(documents(spark, []), lit(True)).collect() == []


def test_held_out_documents_have_low_bits_per_byte(spark, medium_dir):
    actual = records(queries.language_model_scores(spark, medium_dir))
    for row in actual:
        assert row["held_out"] == (zlib.crc32(str(row["doc_id"]).encode()) % 5 == 1)
    assert median(row["bits_per_byte"] for row in actual if row["held_out"]) < 2.6
