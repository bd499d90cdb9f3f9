"""Score documents with a byte-level PPM model and a word unigram baseline."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, expr, lit, log10

from shelfmate.llm import ppm
from shelfmate.llm.counting import TokenValues, sum_token_values, count_tokens
from shelfmate.llm.texts import Texts, Tokens
from shelfmate.sources.scratch import materialize

# Additive smoothing for the baseline, applied to every token and to one out-of-vocabulary token.
SMOOTHING = 0.5
END_TOKEN = 0


def score_documents(
    docs: DataFrame, is_training: Column, order: int = ppm.ORDER
) -> DataFrame:
    """Score every row using models trained on the rows where ``is_training`` is true.

    Each output row contains ``doc_id``, the ``training`` flag (null is treated as false), and:

    - ``score``: the log10 probability of the text and its end marker under PPM with contexts of up
      to ``order`` bytes, also reported as a code length in ``bits_per_byte``.
    - ``base_score``: the log10 probability of the words and one end token under the baseline.
    - ``n_tokens``, ``n_known``: the row's baseline token count, and how many were seen in training.
    - ``train_tokens``: the total number of baseline tokens in the training set.

    Both models lowercase ASCII letters. An empty text consists of the end marker only. Duplicate
    rows each count in training and scoring. With no training rows, each byte has probability 1/256.
    """
    is_training = is_training.eqNullSafe(True)
    word_probs, train_tokens = _word_probabilities(docs, is_training)
    totals = sum_token_values(
        docs,
        ["doc_id", is_training.alias("training")],
        words=word_probs,
        code=ppm.byte_probabilities(docs, is_training, order),
    )
    return totals.selectExpr(
        "doc_id",
        "training",
        "words.tokens AS n_tokens",
        "bigint(words.known) AS n_known",
        f"{train_tokens}L AS train_tokens",
        "words.log10 AS base_score",
        "code.log10 AS score",
        "-code.log10 * log2(10) / code.tokens AS bits_per_byte",
    )


def _word_probabilities(
    docs: DataFrame, is_training: Column
) -> tuple[TokenValues, int]:
    """Return each word's unigram score, keyed by 64-bit hash, and the training token count."""
    vocabulary = materialize(
        count_tokens(docs, _tokenize_with_end_token, is_training)
        .groupBy("token")
        .agg(F.sum("count").alias("count"), expr("sum(count * scope) AS trained")),
        tokens=coalesce(F.sum("trained"), lit(0)),
        distinct=count_if(col("trained") > 0),
    )
    train_tokens = vocabulary.figures["tokens"]
    vocab_size = vocabulary.figures["distinct"]
    probability = (col("trained") + SMOOTHING) / (
        train_tokens + SMOOTHING * (vocab_size + 1)
    )
    global_scope = lit(0).cast("bigint")
    value_cols = {
        "scope": global_scope,
        "log10": log10(probability),
        "known": (col("trained") > 0).cast("double"),
    }
    table = vocabulary.narrow(lambda df: df.withColumns(value_cols).drop("trained"))
    return TokenValues(_tokenize_with_end_token, global_scope, table), train_tokens


def _tokenize_with_end_token(texts: Texts) -> Tokens:
    values, offsets = texts.lower().words().tokens()
    return Tokens(
        np.insert(values, offsets[1:], END_TOKEN), offsets + np.arange(len(offsets))
    )
