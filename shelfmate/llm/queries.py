"""Predefined queries that each apply one corpus operator to a full table in a data directory.

Every query returns one row per input row.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    lit,
    lower,
    lpad,
    regexp_replace,
    sha2,
    size,
    trim,
)

from shelfmate.llm import (
    decontamination,
    line_dedup,
    lm_scoring,
    mixing,
    quality,
    sharding,
    simhash,
    substring_dedup,
    toxicity,
    url_filter,
)
from shelfmate.llm.corpus import read_table

URL_RULES = (
    ("allow", "com/"),
    ("block", "example.com/en/"),
    ("allow", "www.example.com/en/"),
    ("block", "net/es/"),
    ("block", "net/fr/"),
)

# Assigned cyclically to the sources, sorted by code point.
SOURCE_WEIGHTS = (5, 2, 1)

SHARDS = 24


def held_out(n_folds: int) -> Column:
    """Return whether a document is in the holdout fold, one of ``n_folds`` hashed by ``doc_id``."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(1)


def url_verdicts(
    spark: SparkSession, data_dir: str, redirects: DataFrame | None = None
) -> DataFrame:
    """Return each page's deciding rule and verdict, propagating blocks to its aliases."""
    rules = url_filter.build_rule_table(spark, URL_RULES)
    classified = url_filter.classify_pages(
        read_table(spark, data_dir, "pages"), rules, redirects
    )
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "blocked_alias"
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, leaked items and minimum edit distance."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.find_leaks(
        docs.select("doc_id", "text"), benchmark
    ).selectExpr(
        "doc_id",
        "size(leaks) > 0 AS contaminated",
        "bigint(size(array_distinct(leaks.item_id))) AS n_items",
        "array_join(array_distinct(leaks.item_id), ',') AS items",
        "array_min(leaks.edits) AS fewest_edits",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document for a corpus-sized source mix."""
    docs = read_table(spark, data_dir, "documents")
    mix = mixing.plan_mix(docs, mixing.cyclic_weights(SOURCE_WEIGHTS))
    columns = "doc_id", "size", "source_size", "target", "taken", "source"
    return mixing.with_sampled_word_counts(mix).select(*columns)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under models trained on 80% of the corpus."""
    scored = lm_scoring.score_documents(
        read_table(spark, data_dir, "documents"), ~held_out(5)
    )
    return scored.selectExpr(
        "doc_id", "NOT training AS held_out", "* EXCEPT (doc_id, training)"
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a slot in one of 24 shards of roughly equal byte size."""
    records = read_table(spark, data_dir, "documents").select(
        "doc_id",
        sharding.record_size().alias("size"),
        crc32(coalesce("text", lit(""))).alias("text_crc32"),
        sharding.content_sort_key().alias("key"),
    )
    sharded = sharding.assign_shards(records, SHARDS, col("key"), col("size"))
    # Adding a shard recomputes all boundaries, so a row's shard after resizing is unknown.
    strategy = "'bytes' AS law"
    new_shard = "int(NULL) AS grown_shard"
    return sharded.selectExpr(
        "doc_id", "size", "text_crc32", strategy, "shard", "slot", new_shard
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words in passages seen in earlier documents, and hash the rest."""
    deduped = substring_dedup.remove_duplicate_substrings(
        read_table(spark, data_dir, "documents")
    )
    # The pattern skips single spaces, which avoids most replacements.
    text = regexp_replace(
        coalesce("text", lit("")), r"[ \x09-\x0D]{2,}|[\x09-\x0D]", " "
    )
    digest = sha2(trim(text), 256).alias("kept_sha256")
    return deduped.select("doc_id", "n_words", "n_removed", digest)


SUBSTRING_DEDUP_SQL = r"""
WITH texts AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), words AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
), windows AS (
    SELECT doc_id, place, word, string_agg(word, ' ') OVER onward AS passage,
        count(*) OVER onward = 13 AS whole
    FROM words
    WINDOW onward AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING)
), repeats AS (
    SELECT *, whole AND doc_id > min(doc_id) OVER (PARTITION BY passage) AS repeated FROM windows
), marked AS (
    SELECT *,
        bool_or(repeated) OVER (PARTITION BY doc_id ORDER BY place ROWS 12 PRECEDING) AS removed
    FROM repeats
)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM documents LEFT JOIN marked USING (doc_id)
GROUP BY doc_id
"""


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's metrics and whether it passes the heuristic and perplexity filters."""
    return quality.assess_quality(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "log_perplexity",
        "lower",
        "upper",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained on two thirds of the labels."""
    docs = read_table(spark, data_dir, "documents")
    model = toxicity.fit(
        docs, read_table(spark, data_dir, "labels").filter(~held_out(3))
    )
    scored = toxicity.score_documents(docs, model)
    return scored.select("doc_id", held_out(3).alias("held_out"), "score", "predicted")


def duplicate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document after removing lines within one edit of an earlier line."""
    deduped = line_dedup.remove_duplicate_lines(
        read_table(spark, data_dir, "documents")
    )
    n_removed = size("removed_lines").cast("bigint").alias("n_removed")
    return deduped.select("doc_id", "n_lines", n_removed, "text")


LINE_DEDUP_SQL = r"""
WITH lines AS (
    SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS number
    FROM (SELECT doc_id, string_split(text, chr(10)) AS parts FROM documents)
), worded AS (
    SELECT *, row_number() OVER (ORDER BY doc_id, number) AS place
    FROM lines WHERE regexp_matches(line, '[^\x20\x09-\x0D]')
), firsts AS (
    SELECT line, min(place) AS place FROM worded GROUP BY line
), halves AS (
    -- Lines within one edit agree in the first or the second half of the longer one's size.
    SELECT *, unnest([left(line, size // 2), right(line, size - size // 2)]) AS half
    FROM (SELECT *, unnest([length(line), length(line) + 1]) AS size FROM firsts)
), edits AS (
    SELECT late.place, late.line, early.line AS other, size, unnest(range(size)) AS head
    FROM halves late JOIN halves early USING (size, half) WHERE early.place < late.place
), staying AS (
    SELECT place FROM firsts
    EXCEPT SELECT place FROM edits
    WHERE left(line, head) = left(other, head)
        AND right(line, size - head - 1) = right(other, size - head - 1)
), removed AS (
    SELECT doc_id, number, true AS gone FROM worded ANTI JOIN staying USING (place)
)
SELECT doc_id, count(line) AS n_lines, count(gone) AS n_removed,
    coalesce(string_agg(line, chr(10) ORDER BY number) FILTER (gone IS NULL),
        if(n_lines > 0, '', NULL)) AS text
FROM documents LEFT JOIN lines USING (doc_id) LEFT JOIN removed USING (doc_id, number)
GROUP BY doc_id
"""


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the minimum id in its connected component.

    Documents are linked if their fingerprints are within Hamming distance 2.
    """
    groups = simhash.near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))
