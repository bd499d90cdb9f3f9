"""Toxicity scoring, trained on confirmed toxic documents and an unlabelled corpus.

Moderators confirm toxic texts but rarely label harmless ones, so no document is used as a negative
example. The features are cues: terms and stems that are significantly more common in the positives
than in the whole corpus. The deduplicated corpus is hash-partitioned into blocks, a task fits a
positive-unlabelled (PU) classifier on each block, and the classifier weights are averaged.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, log, pmod, when, xxhash64

from shelfmate.llm import arrays, pu_learning
from shelfmate.llm.corpus import among, without
from shelfmate.llm.counting import count_tokens
from shelfmate.llm.pu_learning import SparseRows
from shelfmate.llm.texts import Texts, Tokens, make_text_udf
from shelfmate.sources.scratch import materialize, compute_table_stats

THRESHOLD = 0.7

MAX_POSITIVE_BYTES = 64 << 20
TEXTS_PER_BLOCK = 50_000
PENALTY = 1e-5
STEM_BYTES = 6

# Critical value of the G-test at p = 0.005.
_SIGNIFICANCE_THRESHOLD = 7.88
# Minimum factor by which a cue must raise the odds of toxicity. In a large corpus, common terms can
# be statistically significant but uninformative, and would make the feature vectors dense.
_MIN_ODDS_RATIO = 4
# Length normalization baseline: one cue occurrence has value 1 in texts of up to this many tokens.
_TYPICAL_TOKEN_COUNT = 200


@dataclass(frozen=True)
class Model:
    """Cue term hashes in ascending order, and one weight per cue followed by the bias."""

    cues: np.ndarray
    weights: np.ndarray


def fit(
    docs: DataFrame,
    labels: DataFrame,
    prior: float | None = None,
    max_positive_bytes: int = MAX_POSITIVE_BYTES,
    texts_per_block: int = TEXTS_PER_BLOCK,
) -> Model:
    """Train on documents with ``toxic`` = 1 in ``labels`` as positives and all texts as unlabelled.

    ``prior`` is the fraction of distinct texts that are toxic. If omitted, it is estimated from the
    labelled texts, which is the only use of 0 labels. Null labels are ignored, and conflicting
    labels resolve to 1. Duplicate texts count once throughout. Every positive is used for feature
    selection and to train its own block's classifier. Positives are also broadcast to the other
    blocks, hash-sampled down to about ``max_positive_bytes`` if their features exceed that size.
    If there are no positives, the model scores every text with the prior.
    """
    if prior is not None and not 0 < prior < 1:
        raise ValueError("the prior must lie between 0 and 1")
    labels = labels.select(
        "doc_id", (col("toxic").cast("int") == 1).alias("toxic")
    ).dropna()
    doc_hashes = materialize(
        docs.select("doc_id", xxhash64("text").alias("content"))
    ).frame
    labelled = (
        doc_hashes.join(labels, "doc_id")
        .groupBy("content")
        .agg(F.max("toxic").alias("toxic"))
    )
    prior = prior or _estimate_toxic_prior(labelled)
    toxic_hashes = materialize(labelled.filter("toxic"))
    deduped, num_texts = _distinct_texts(docs, doc_hashes)
    corpus = deduped.join(toxic_hashes.as_lookup(), "content", "left").fillna(
        {"toxic": False}
    )
    cues = _select_cue_terms(corpus, toxic_hashes.rows, num_texts, prior)
    if not len(cues):
        return Model(cues, np.array([math.log(prior / (1 - prior))]))

    train_df = materialize(
        corpus.select("content", "toxic", _feature_column(cues).alias("features"))
    ).frame
    sample_modulus = math.ceil(
        compute_table_stats(train_df.filter("toxic")).bytes / max_positive_bytes
    )
    train_df = train_df.withColumn(
        "sent", col("toxic") & (pmod(xxhash64("content"), sample_modulus) == 0)
    )
    positives_bc = docs.sparkSession.sparkContext.broadcast(
        train_df.filter("sent").toArrow()
    )

    def fit_block(block: pa.Table) -> pa.Table:
        local_positives = block.filter(
            pc.field("toxic") & ~pc.field("sent")
        ).drop_columns("block")
        positives = pa.concat_tables(
            [positives_bc.value, local_positives.cast(positives_bc.value.schema)]
        )
        matrices = _build_feature_matrix(positives, len(cues)), _build_feature_matrix(
            block, len(cues)
        )
        weights = pu_learning.fit(*matrices, prior, PENALTY)
        block_sizes = np.full(len(weights), len(block))
        return pa.table(
            {"place": np.arange(len(weights)), "weight": weights, "texts": block_sizes}
        )

    num_blocks = math.ceil(num_texts / texts_per_block)
    avg_weights = (
        train_df.withColumn("block", pmod("content", num_blocks).cast("int"))
        .repartitionById(num_blocks, "block")
        .groupBy("block")
        .applyInArrow(fit_block, "place bigint, weight double, texts bigint")
        .groupBy("place")
        .agg(expr("sum(weight * texts) / sum(texts) AS weight"))
    )
    return Model(cues, avg_weights.toArrow().sort_by("place")["weight"].to_numpy())


def score_documents(
    docs: DataFrame, model: Model, threshold: float = THRESHOLD
) -> DataFrame:
    """Add a ``score`` in [0, 1] and a ``predicted`` label that is 1 when ``score >= threshold``.

    Scores depend only on the text. A text without cues, such as an empty one, gets the model's
    lowest score.
    """
    index = arrays.SortedHashes.of(model.cues)
    weights = model.weights

    def score_chunk(texts: Texts) -> pa.Array:
        return pa.array(_compute_cue_weights(texts, index).scores(weights))

    scored = docs.withColumn("score", make_text_udf(score_chunk, "double")("text"))
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def _distinct_texts(docs: DataFrame, doc_hashes: DataFrame) -> tuple[DataFrame, int]:
    """Return the distinct texts with their hashes, and their count. Only duplicates are grouped."""
    hash_counts = materialize(doc_hashes.groupBy("content").count())
    dup_hashes = materialize(hash_counts.frame.filter("count > 1").select("content"))
    texts = docs.select("text")
    text_hash = xxhash64("text")
    deduped = without(texts, text_hash, dup_hashes).union(
        among(texts, text_hash, dup_hashes).distinct()
    )
    return deduped.withColumn("content", text_hash), hash_counts.rows


def _select_cue_terms(
    texts: DataFrame, num_positives: int, num_texts: int, prior: float
) -> np.ndarray:
    """Return sorted hashes of the terms significantly overrepresented in the positive texts."""
    min_lift = _MIN_ODDS_RATIO / (1 - prior + _MIN_ODDS_RATIO * prior)
    terms = (
        count_tokens(texts, _distinct_terms, col("toxic"))
        .groupBy("token")
        .agg(
            expr("sum(count * scope) AS seen"),
            expr(f"sum(count) / {max(1, num_texts)} * {num_positives} AS expected"),
        )
        .filter(f"seen >= 2 AND seen >= {min_lift}D * expected")
    )

    def g_test_term(observed: Column, expected: Column) -> Column:
        return when(
            (observed > 0) & (expected > 0), 2 * observed * log(observed / expected)
        ).otherwise(0)

    observed = col("seen")
    expected = col("expected")
    g_stat = g_test_term(observed, expected) + g_test_term(
        num_positives - observed, num_positives - expected
    )
    cues = terms.filter(g_stat >= _SIGNIFICANCE_THRESHOLD)
    return np.sort(cues.select("token").toArrow()["token"].to_numpy().view(np.uint64))


def _estimate_toxic_prior(labels: DataFrame) -> float:
    """Estimate the toxic fraction, with a pseudocount of 0.5 per class so it is never 0 or 1."""
    return labels.selectExpr("(count_if(toxic) + 0.5D) / (count(*) + 1)").first()[0]


def _terms_and_stems(texts: Texts) -> Tokens:
    """Return two tokens per term: the full term and a prefix stem shared by its inflected forms."""
    terms = texts.lower().terms()
    stems = terms._replace(ends=np.minimum(terms.ends, terms.starts + STEM_BYTES))
    token_pairs = np.column_stack(
        (terms.tokens().values, arrays.mix64(stems.tokens().values))
    )
    return Tokens(token_pairs.ravel(), 2 * terms.offsets)


def _distinct_terms(texts: Texts) -> Tokens:
    terms = _terms_and_stems(texts)
    keys = terms.per_text()
    order = np.argsort(keys)
    unique_idx = np.sort(order[arrays.changes(keys[order])])
    return Tokens(terms.values[unique_idx], np.searchsorted(unique_idx, terms.offsets))


def _compute_cue_weights(texts: Texts, index: arrays.SortedHashes) -> SparseRows:
    """Compute each cue's sublinear term frequency, normalized by the square root of text length."""
    terms = _terms_and_stems(texts)
    cue_idx = index.find(terms.values)
    hits = np.flatnonzero(cue_idx != index.absent)
    flat_idx = (
        np.searchsorted(terms.offsets, hits, side="right") - 1
    ) * index.absent + cue_idx[hits]
    flat_idx, counts = np.unique(flat_idx, return_counts=True)
    rows, columns = np.divmod(flat_idx, max(1, index.absent))
    relative_lengths = np.maximum(np.diff(terms.offsets) / _TYPICAL_TOKEN_COUNT, 1)
    values = (1 + np.log(counts)) / np.sqrt(relative_lengths[rows])
    return SparseRows(rows, columns, values, (len(relative_lengths), index.absent))


def _feature_column(cues: np.ndarray) -> Column:
    index = arrays.SortedHashes.of(cues)

    def extract_features(texts: Texts) -> pa.Array:
        rows, columns, values, (num_rows, _) = _compute_cue_weights(texts, index)
        entries = arrays.to_struct_array(
            cue=columns.astype(np.int32), value=values.astype(np.float32)
        )
        return arrays.to_list_array(
            entries, np.searchsorted(rows, np.arange(num_rows + 1))
        )

    return make_text_udf(extract_features, "array<struct<cue: int, value: float>>")(
        "text"
    )


def _build_feature_matrix(texts: pa.Table, num_features: int) -> SparseRows:
    features = texts.sort_by("content")["features"].combine_chunks()
    columns, values = (field.to_numpy() for field in features.flatten().flatten())
    rows = features.value_parent_indices().to_numpy()
    return SparseRows(rows, columns, values, (len(texts), num_features))
