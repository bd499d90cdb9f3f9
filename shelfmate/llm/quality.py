"""Quality filtering with length and repetition heuristics, then per-language perplexity bands.

A Kneser-Ney model for each language scores every document by perplexity per term, where a term is a
run of letters and digits. Markup, symbols and gibberish lower the probability without adding terms,
so they fall above the language's band; repetitive text falls below it. The band is centred on the
median of the language's distinct texts, and is wider for short texts, whose perplexity varies more.

The model memorizes heavily duplicated texts, which would push them below the band and other texts
above it. Its lower orders are unaffected by duplicates, so a document is rejected only if they also
mark it as an outlier in the same direction.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    exp,
    expr,
    floor,
    greatest,
    least,
    log,
    percentile,
    struct,
    xxhash64,
)

from shelfmate.llm import arrays, kneser_ney
from shelfmate.llm.corpus import without
from shelfmate.llm.counting import sum_token_values
from shelfmate.llm.texts import Texts, Tokens, make_text_udf
from shelfmate.sources.scratch import materialize

MIN_WORDS = 20
REPEAT_WINDOW = 8
MAX_REPEAT_PERCENT = 30
SYMBOLS = b"#*$%&|<>"

MEASURES = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_terms",
)

# The third quartile of the standard normal distribution.
_NORMAL_Q3 = 0.6745


@dataclass(frozen=True)
class PerplexityBands:
    """Thresholds on how far a document's log perplexity may deviate from its language's median."""

    # Measured in robust standard deviations.
    below: float = 5.0
    above: float = 5.0
    confirming: float = 2.0
    # Minimum deviation as a fraction of the median, so near-duplicates cannot narrow the band.
    least_deviation: float = 0.03
    # A language gets a band only if at least this many distinct texts pass the heuristics.
    least_texts: int = 30


def assess_quality(
    docs: DataFrame,
    bands: PerplexityBands = PerplexityBands(),
    order: int = kneser_ney.ORDER,
    training: DataFrame | None = None,
) -> DataFrame:
    """Return each row's ``doc_id``, ``lang``, text metrics, perplexity, bounds and filter result.

    - ``n_words``, ``n_terms``, ``word_chars``: counts of words, terms and code points in words.
    - ``n_symbols``: number of characters that are in ``SYMBOLS``.
    - ``n_dup_lines``: number of non-blank lines that duplicate an earlier line.
    - ``n_repeat_words``: number of words in 8-word windows that occur more than once in the text.
    - ``base_failed``: the text has under 20 words (including empty text) or over 30% are repeated.
    - ``log_perplexity``, ``lower``, ``upper``: base-10 logs. The bounds are null without a band.
    - ``kept``: the row is neither ``base_failed`` nor a confirmed perplexity outlier.

    The models are trained on ``training`` if given, otherwise on all of ``docs``. A null ``lang``
    is treated as a separate language. Duplicate texts get the same result and count once towards
    the bands.
    """
    return _assess_quality(docs, bands, order, training).drop("content")


def drop_low_quality(
    docs: DataFrame,
    bands: PerplexityBands = PerplexityBands(),
    order: int = kneser_ney.ORDER,
    training: DataFrame | None = None,
) -> DataFrame:
    """Return the rows that pass ``assess_quality``, with all their columns."""
    rejected = _assess_quality(docs, bands, order, training).filter("NOT kept")
    rejected_keys = materialize(
        rejected.select(struct("doc_id", "content").alias("key"))
    )
    return without(docs, struct("doc_id", _content_hash()), rejected_keys)


def _assess_quality(
    docs: DataFrame, bands: PerplexityBands, order: int, training: DataFrame | None
) -> DataFrame:
    lang_key = xxhash64("lang")
    ngrams = kneser_ney.count_ngrams(docs, lang_key, order)
    train_ngrams = (
        ngrams
        if training is None
        else kneser_ney.count_ngrams(training, lang_key, order)
    )
    model = kneser_ney.fit_model(train_ngrams, order)
    schema = f"struct<{', '.join(f'{name}: bigint' for name in MEASURES)}>"
    metrics = sum_token_values(
        docs,
        [
            "doc_id",
            "lang",
            _content_hash(),
            make_text_udf(_compute_text_measures, schema)("text").alias("measures"),
        ],
        model=kneser_ney.byte_probabilities(model, ngrams, lang_key),
    ).selectExpr("doc_id", "lang", "content", "measures.*", "model")
    failed_sql = f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words"
    scored = metrics.withColumns(
        {
            "base_failed": expr(failed_sql),
            "log_perplexity": expr("-model.log10 / (n_terms + 1)"),
            "backoff": expr("-model.backoff_log10 / (n_terms + 1)"),
            "language": lang_key,
        }
    )

    lang_stats = materialize(
        _compute_language_stats(scored.filter("NOT base_failed"), bands)
    )
    length_factor = "sqrt(greatest(1, usual_terms / (n_terms + 1)))"

    def threshold(stats: str, deviations: float) -> Column:
        return expr(
            f"{stats}.median + {deviations}D * {stats}.deviation * {length_factor}"
        )

    lower = threshold("norm", -bands.below)
    upper = threshold("norm", bands.above)
    perplexity = col("log_perplexity")
    backoff = col("backoff")
    too_low = (perplexity < lower) & (
        backoff < threshold("backoff_norm", -bands.confirming)
    )
    too_high = (perplexity > upper) & (
        backoff > threshold("backoff_norm", bands.confirming)
    )
    passes_filters = ~(col("base_failed") | too_low | too_high).eqNullSafe(True)
    with_stats = scored.join(lang_stats.as_lookup(), "language", "left")
    assessed = with_stats.withColumns(
        {"lower": lower, "upper": upper, "kept": passes_filters}
    )
    return assessed.drop("model", "backoff", *lang_stats.frame.columns)


def _compute_language_stats(scored: DataFrame, bands: PerplexityBands) -> DataFrame:
    """Compute each language's median length and both perplexities' ``median`` and ``deviation``."""

    def approx_quantiles(value: Column, *probabilities: float) -> list[Column]:
        # Bucket in 0.1% steps so a language of any size has only a few thousand distinct values.
        buckets = percentile(floor(1000 * log(value)), list(probabilities))
        return [exp(buckets[i] / 1000) for i in range(len(probabilities))]

    def robust_stats(name: str) -> Column:
        q1, median, q3 = approx_quantiles(col(name), 0.25, 0.5, 0.75)
        # Junk or near-duplicates can skew one quartile, so use the one closer to the median.
        robust_std = least(median - q1, q3 - median) / _NORMAL_Q3
        deviation = greatest(robust_std, bands.least_deviation * median)
        return struct(median.alias("median"), deviation.alias("deviation"))

    return (
        scored.groupBy("language", "content")
        .agg(
            *(
                F.min(name).alias(name)
                for name in ("log_perplexity", "backoff", "n_terms")
            )
        )
        .groupBy("language")
        .agg(
            robust_stats("log_perplexity").alias("norm"),
            robust_stats("backoff").alias("backoff_norm"),
            approx_quantiles(col("n_terms") + 1, 0.5)[0].alias("usual_terms"),
            count("*").alias("texts"),
        )
        .filter(col("texts") >= bands.least_texts)
    )


def _content_hash() -> Column:
    return xxhash64(xxhash64("lang"), "text").alias("content")


def _compute_text_measures(texts: Texts) -> pa.Array:
    words = texts.words()
    is_char_start = texts.data & 0xC0 != 0x80
    is_symbol = np.isin(np.arange(256), list(SYMBOLS))
    return arrays.to_struct_array(
        n_words=np.diff(words.offsets),
        word_chars=arrays.segment_sums(texts.in_word() & is_char_start, texts.offsets),
        n_symbols=arrays.segment_sums(is_symbol[texts.data], texts.offsets),
        n_dup_lines=pa.array(map(_count_duplicate_lines, texts.each()), pa.int64()),
        n_repeat_words=_count_repeated_words(words.tokens()),
        n_terms=np.diff(texts.terms().offsets),
    )


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _count_repeated_words(words: Tokens) -> np.ndarray:
    starts, windows = words.windows(REPEAT_WINDOW)
    hashes = windows.per_text()
    sorted_hashes = np.sort(hashes)
    duplicates = arrays.SortedHashes.of(
        np.unique(sorted_hashes[~arrays.changes(sorted_hashes)])
    )
    starts = starts[duplicates.find(hashes) != duplicates.absent]
    is_repeated = arrays.range_coverage_mask(
        starts, starts + REPEAT_WINDOW, len(words.values)
    )
    return arrays.segment_sums(is_repeated, words.offsets)
