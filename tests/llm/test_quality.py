import math
import random
from collections import Counter, defaultdict

import pytest

from shelfmate.llm import kneser_ney, quality, queries
from shelfmate.llm.counting import BROADCAST_TOKENS_CONF
from shelfmate.sources import scratch
from tests.llm import samples
from tests.llm.samples import collect_by_doc_id, documents, records, words


def extract_ngrams(text, order):
    padded = b"\xff" * (order - 1) + (text or "").encode() + b"\xff"
    return [padded[i : i + order] for i in range(len(padded) - order + 1)]


def fit_reference_kneser_ney(texts, order):
    counts, levels = (
        Counter(ngram for text in texts for ngram in extract_ngrams(text, order)),
        [],
    )
    for _ in range(order):
        count_of_counts, discounts, contexts = (
            Counter(counts.values()),
            [0],
            defaultdict(dict),
        )
        for k, fallback in enumerate(kneser_ney.FALLBACK_DISCOUNTS, start=1):
            scale = count_of_counts[1] / (
                count_of_counts[1] + 2 * count_of_counts[2] or 1
            )
            estimate = (
                k - (k + 1) * scale * count_of_counts[k + 1] / count_of_counts[k]
                if count_of_counts[k]
                else 0
            )
            discounts.append(estimate if 0 < estimate < k else fallback)
        for ngram, count in counts.items():
            contexts[ngram[:-1]][ngram[-1]] = count
        levels.insert(0, (contexts, discounts))
        counts = Counter(ngram[1:] for ngram in counts)

    def compute_probability(ngram):
        prob = 1 / 256
        for n, (contexts, discounts) in enumerate(levels, start=1):
            if symbol_counts := contexts.get(ngram[-n:-1]):
                count = symbol_counts.get(ngram[-1], 0)
                discount_mass = sum(
                    discounts[min(c, 3)] for c in symbol_counts.values()
                )
                prob = (count - discounts[min(count, 3)] + discount_mass * prob) / sum(
                    symbol_counts.values()
                )
        return prob

    completions = [(b" lo ka" + bytes([symbol]))[-order:] for symbol in range(256)]
    assert sum(map(compute_probability, completions)) == pytest.approx(1)
    return lambda text: sum(
        math.log10(compute_probability(ngram)) for ngram in extract_ngrams(text, order)
    )


def compute_reference_metrics(text):
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    windows = [tuple(tokens[start : start + 8]) for start in range(len(tokens) - 7)]
    counts = Counter(windows)
    repeated_positions = {
        start + i
        for start, window in enumerate(windows)
        if counts[window] > 1
        for i in range(8)
    }
    return {
        "n_words": len(tokens),
        "word_chars": sum(map(len, tokens)),
        "n_symbols": sum(char in "#*$%&|<>" for char in text or ""),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
        "base_failed": len(tokens) < 20
        or 100 * len(repeated_positions) > 30 * len(tokens),
    }


@pytest.mark.parametrize(
    "order, learned, broadcast", [(5, None, 1 << 20), (3, 20, 50), (1, 1, 50)]
)
def test_metrics_and_perplexities_match_reference(
    spark, conf, monkeypatch, order, learned, broadcast
):
    conf({BROADCAST_TOKENS_CONF: broadcast})
    monkeypatch.setattr(scratch, "MIN_ROWS_PER_TASK", 500)
    texts = samples.generate_texts(30)
    texts += [
        *samples.EDGE_CASE_TEXTS,
        f"{texts[0]}\n<a> #1\n \n \n<a> #1\n{texts[0][:70]}",
    ]
    rows = [
        (doc_id, text, ("en", None, "")[doc_id % 3])
        for doc_id, text in enumerate(texts)
    ]
    docs = samples.with_conflicting_columns(documents(spark, rows))
    training_df = learned and documents(spark, rows[:learned])
    actual = collect_by_doc_id(
        quality.assess_quality(docs, order=order, training=training_df)
    )

    scorers = [
        fit_reference_kneser_ney(texts[lang_idx:learned:3], order)
        for lang_idx in range(3)
    ]
    for doc_id, text in enumerate(texts):
        row = actual[doc_id]
        assert compute_reference_metrics(text).items() <= row.items()
        assert row["log_perplexity"] * -(row["n_terms"] + 1) == pytest.approx(
            scorers[doc_id % 3](text)
        )
        assert row["upper"] is None and row["kept"] != row["base_failed"]


def test_thresholds_are_per_language_and_robust_to_duplicates(spark):
    rng = random.Random(3)
    clean_texts = samples.generate_texts(100, length=100)

    def generate_gibberish():
        return " ".join("".join(rng.choices("bcfgjpqwxyz", k=9)) for _ in range(100))

    # Synthetic low-quality texts: random letters, a three-word vocabulary, and a single word.
    rows = [
        (generate_gibberish(), "en"),
        (" ".join(rng.choices(["ka", "lo", "mi"], k=100)), "en"),
        ("ka", "en"),
    ]
    rows += [(text, "en") for text in [*clean_texts, *[clean_texts[0]] * 50]]
    # A third of the language's distinct texts are near-duplicates.
    rows += [(f"{clean_texts[1]} {i}", "en") for i in range(50)]
    rows += [(generate_gibberish(), "xx") for _ in range(40)]
    rows_with_ids = [(doc_id, *row) for doc_id, row in enumerate(rows)]
    rows_with_ids += [
        (None, *rows[0]),
        (None, *rows[5]),
        (0, *rows[5]),
        rows_with_ids[6],
    ]
    docs = samples.with_conflicting_columns(documents(spark, rows_with_ids))
    filtered_df = quality.drop_low_quality(docs)
    assert filtered_df.columns == docs.columns
    expected = Counter(row for row in rows_with_ids if row[1:] not in rows[:3])
    assert (
        Counter(
            (row["doc_id"], row["text"], row["lang"]) for row in records(filtered_df)
        )
        == expected
    )


def test_empty_input_returns_no_rows(spark):
    assert records(quality.assess_quality(documents(spark, []))) == []


def test_predictions_agree_with_unseen_labels(spark, medium_dir):
    actual = collect_by_doc_id(queries.quality_verdicts(spark, medium_dir))
    confusion_matrix = Counter(
        (label["quality"], actual[label["doc_id"]]["kept"])
        for label in samples.read_parquet_rows(medium_dir, "labels")
        if not actual[label["doc_id"]]["base_failed"]
    )
    assert confusion_matrix[1, False] <= 0.01 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] <= 0.1 * confusion_matrix[0, False]
