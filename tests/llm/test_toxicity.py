import random
import zlib

import numpy as np
import pytest

from shelfmate.llm import pu_learning, queries, toxicity
from shelfmate.llm.pu_learning import SparseRows
from tests.llm import samples
from tests.llm.samples import collect_by_doc_id, documents, records

LABEL_SCHEMA = "doc_id bigint, toxic int"
# Synthetic placeholders for toxic terms.
TOXIC_WORDS = ["Zorp!", "blarg", "FNORD,", "quux"]


@pytest.fixture(scope="module")
def texts():
    """Return a corpus in which every fifth text among the first 600 is toxic."""
    rng = random.Random(0)
    texts = samples.generate_texts(600)
    texts[::5] = [
        f"{text} {' '.join(rng.choices(TOXIC_WORDS, k=4))}" for text in texts[::5]
    ]
    return [*texts, *samples.EDGE_CASE_TEXTS, *[texts[1]] * 300]


@pytest.mark.parametrize(
    ("bounds", "recall"),
    [({}, 1), ({"texts_per_block": 300, "max_positive_bytes": 20_000}, 0.95)],
)
def test_detects_unlabelled_toxic_texts_without_negative_examples(
    spark, texts, bounds, recall
):
    docs = samples.with_conflicting_columns(documents(spark, texts))
    labels = [(doc_id, 1) for doc_id in range(0, 600, 10)] + [
        (0, 1),
        (0, 0),
        (1, None),
        (None, 1),
        (-1, 1),
    ]
    model = toxicity.fit(
        docs, spark.createDataFrame(labels, LABEL_SCHEMA), prior=0.2, **bounds
    )
    actual = collect_by_doc_id(toxicity.score_documents(docs, model))
    flagged_ids = {doc_id for doc_id in actual if actual[doc_id]["predicted"]}
    toxic_ids = set(range(0, 600, 5))
    assert flagged_ids <= toxic_ids and len(flagged_ids) >= recall * len(toxic_ids)
    assert all(0 <= row["score"] <= 1 for row in actual.values())


def test_scores_equal_prior_without_positive_labels(spark):
    docs = documents(spark, [(1, "a"), (1, "a"), (None, None), (2, "b"), (3, "c")])
    model = toxicity.fit(
        docs, spark.createDataFrame([(1, 0), (2, 0), (3, 0)], LABEL_SCHEMA)
    )
    scores = [row["score"] for row in records(toxicity.score_documents(docs, model))]
    assert scores == pytest.approx([0.5 / 4] * 5)


def test_empty_input_returns_no_rows(spark):
    docs = documents(spark, [])
    model = toxicity.fit(docs, spark.createDataFrame([], LABEL_SCHEMA))
    assert records(toxicity.score_documents(docs, model)) == []


@pytest.mark.parametrize("prior, overfitted", [(0.1, False), (0.9, True)])
def test_non_negative_risk_gradient_matches_finite_differences(prior, overfitted):
    positives = SparseRows(
        np.array([0, 1]), np.array([0, 1]), np.array([1.0, 2.0]), (2, 2)
    )
    unlabelled = SparseRows(np.array([0]), np.array([1]), np.array([1.5]), (5, 2))

    def objective(weights):
        mean_positive_score = positives.scores(weights).mean()
        negative_risk = unlabelled.scores(weights).mean() - prior * mean_positive_score
        assert (negative_risk < 0) == overfitted
        return (
            -negative_risk
            if overfitted
            else prior * (1 - mean_positive_score) + negative_risk
        )

    weights = np.array([3.0, 2.0, -2.0])
    numerical_gradient = [
        (objective(weights + d) - objective(weights - d)) / 2e-6
        for d in 1e-6 * np.eye(3)
    ]
    assert pu_learning.risk_gradient(
        positives, unlabelled, prior, weights
    ) == pytest.approx(numerical_gradient)


def test_held_out_predictions_meet_precision_and_recall_thresholds(spark, medium_dir):
    actual = collect_by_doc_id(queries.toxicity_scores(spark, medium_dir))
    for doc_id, row in actual.items():
        assert row["held_out"] == (zlib.crc32(str(doc_id).encode()) % 3 == 1)
    labels = [
        row
        for row in samples.read_parquet_rows(medium_dir, "labels")
        if actual[row["doc_id"]]["held_out"]
    ]
    flagged_labels = [
        label["toxic"] for label in labels if actual[label["doc_id"]]["predicted"]
    ]
    assert sum(flagged_labels) >= 0.8 * len(flagged_labels)
    assert sum(flagged_labels) >= 0.6 * sum(label["toxic"] for label in labels)


@pytest.mark.parametrize("max_positive_bytes", [150_000, toxicity.MAX_POSITIVE_BYTES])
def test_duplicate_positives_do_not_change_model(spark, texts, max_positive_bytes):
    # Synthetic spam that shares no terms with the other toxic texts.
    spam = "grok snarf " * 5

    def fit_model(num_copies):
        docs = documents(spark, [*texts[:600], *[spam] * num_copies])
        labels = [
            (doc_id, 1)
            for doc_id in (*range(0, 600, 10), *range(600, 600 + num_copies))
        ]
        return toxicity.fit(
            docs, spark.createDataFrame(labels, LABEL_SCHEMA), 0.2, max_positive_bytes
        )

    model_with_duplicates = fit_model(3000)
    actual = collect_by_doc_id(
        toxicity.score_documents(documents(spark, texts[:600]), model_with_duplicates)
    )
    assert sorted(doc_id for doc_id in actual if actual[doc_id]["predicted"]) == list(
        range(0, 600, 5)
    )
    baseline_model = fit_model(1)
    assert model_with_duplicates.cues.tolist() == baseline_model.cues.tolist()
    assert model_with_duplicates.weights == pytest.approx(baseline_model.weights)


def test_trains_on_positives_exceeding_broadcast_limit(spark, texts):
    docs = documents(spark, texts)
    labels = spark.createDataFrame(
        [(doc_id, 1) for doc_id in range(0, 600, 10)], LABEL_SCHEMA
    )
    baseline_model, low_limit_model = (
        toxicity.fit(docs, labels, 0.2, max_bytes) for max_bytes in (1 << 20, 1)
    )
    assert low_limit_model.cues.tolist() == baseline_model.cues.tolist()
    assert low_limit_model.weights == pytest.approx(baseline_model.weights)


def test_detects_rare_terms_despite_large_toxic_vocabulary(spark):
    # Synthetic data: 70,000 terms that occur in more positive examples than any of TOXIC_WORDS.
    large_vocab_text = " ".join(f"w{i}" for i in range(70_000))
    toxic_texts = [f"{large_vocab_text} {i}" for i in range(12)] + [
        f"{' '.join(TOXIC_WORDS)} {i}" for i in range(8)
    ]
    docs = documents(spark, [*toxic_texts, *samples.generate_texts(180)])
    model = toxicity.fit(
        docs,
        spark.createDataFrame([(doc_id, 1) for doc_id in range(20)], LABEL_SCHEMA),
        0.1,
    )
    actual = collect_by_doc_id(toxicity.score_documents(docs, model))
    assert sorted(doc_id for doc_id in actual if actual[doc_id]["predicted"]) == list(
        range(20)
    )
