"""Exact substring deduplication across documents, using fixed-size blocks as anchors.

1. **Anchor.** Split each document into non-overlapping blocks of half the minimum match length, so
   every duplicate contains a whole block of its earlier copy. Index the blocks, and probe the index
   with every rolling window of the same length.
2. **Extend.** Expand each hit, on both the probe and block sides, to all full-length windows that
   contain it. Group these extensions by fingerprint and mark all but the earliest document's as
   duplicates. The cost is thus linear in the number of documents sharing a passage, not quadratic.
3. **Remove.** Merge overlapping duplicates into maximal spans and remove them.

Each input chunk emits a distinct key once and resolves its other occurrences locally. This limits
skew: however common a passage is, a bucket receives at most one record per key from each chunk.
"""

import math
from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, flatten, octet_length, when, xxhash64

from shelfmate.llm import arrays, packed
from shelfmate.llm.texts import Texts, Tokens, chunks, rolling_hashes, make_text_udf
from shelfmate.session import preferring
from shelfmate.sources.scratch import Sized, materialize, task_count

MIN_WORDS = 13

# Approximate input text size per shuffle bucket, and per chunk for map-side key deduplication.
BUCKET_TEXT_BYTES = 8 << 20
CHUNK_BYTES = 2 << 20

# Positions are encoded compactly as a chunk id and a word offset within that chunk.
# Each chunk sends its document index to the same bucket that receives its matched positions.
_POSITION_FIELDS = [("chunk", "<u8"), ("word", "<i4")]
_PROBE = packed.RecordType(
    "probe", [*_POSITION_FIELDS, ("is_block", "?"), ("key", "<u4")]
)
_EXTENSION = packed.RecordType(
    "extension",
    [*_POSITION_FIELDS, ("doc_id", "<i8"), ("key", "<u8"), ("check", "<u4")],
)
_FOUND = packed.RecordType("found", _POSITION_FIELDS)
# ``version`` is a content hash that distinguishes different texts with the same id.
_DOCUMENT = packed.RecordType(
    "document", [*_POSITION_FIELDS, ("doc_id", "<i8"), ("version", "<i8")]
)
_RUNS_SCHEMA = "doc_id bigint, version bigint, runs array<struct<start: int, end: int>>"

_SHUFFLE_CONF = {
    # A step's shuffle files are no longer needed once its result is materialized.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # A retried task may receive its rows in a different order and form different chunks, so Spark
    # must not mix its output with that of the first attempt.
    "spark.sql.shuffle.orderIndependentChecksum.enableFullRetryOnMismatch": "true",
}


class _ChunkLookups(NamedTuple):
    """A chunk's local matches (``found``) and the ``records`` to shuffle, keyed by ``hashes``."""

    found: np.ndarray
    hashes: np.ndarray
    records: dict[str, np.ndarray]


def remove_duplicate_substrings(
    docs: DataFrame, min_words: int = MIN_WORDS
) -> DataFrame:
    """Remove spans of at least ``min_words`` words that also occur in a document with a smaller id.

    Returns, per input row, ``doc_id``, ``n_words``, ``n_removed``, the maximal removed ``spans`` as
    zero-based word ranges, and the ``text`` without those spans and their trailing whitespace.
    Words must match byte for byte, as determined by fingerprints of over 96 bits. Matching uses the
    original input, not the deduplicated text. Repetition within a document, or across rows with the
    same id, is preserved. Rows with a null id are excluded from matching. Null text stays null.
    """
    if min_words < 1:
        raise ValueError("a repeat has at least one word")
    spark = docs.sparkSession
    block = (min_words + 1) // 2
    rows = docs.select(
        F.col("doc_id").cast("bigint"), xxhash64("text").alias("version"), "text"
    )
    valid_docs = rows.filter("doc_id IS NOT NULL")
    total_bytes = valid_docs.agg(F.sum(octet_length("text"))).first()[0] or 0
    num_buckets = max(
        task_count(spark, total_bytes), math.ceil(total_bytes / BUCKET_TEXT_BYTES)
    )

    with preferring(spark, _SHUFFLE_CONF):
        # Hits at most ``reach`` apart have contiguous extensions, so they can be stored as one run.
        probe = partial(_build_probes, block=block)
        reach = min_words - block + 1
        hits = _find_matching_runs(
            valid_docs, num_buckets, probe, _PROBE, _match_probes, reach
        )
        candidates = valid_docs.join(hits.as_lookup(), ["doc_id", "version"])
        extend = partial(_build_extensions, block=block, width=min_words)
        duplicates = _find_matching_runs(
            candidates, num_buckets, extend, _EXTENSION, _mark_later_duplicates, reach=1
        )

    spans_type = "array<struct<start: bigint, end: bigint>>"
    schema = (
        f"struct<n_words: bigint, n_removed: bigint, spans: {spans_type}, text: binary>"
    )
    dedup_result = make_text_udf(partial(_remove_runs, width=min_words), schema)(
        "text", "runs"
    )
    deduped_text = when(F.col("cut.n_removed") > 0, F.col("cut.text").cast("string"))
    return (
        rows.join(duplicates.as_lookup(), ["doc_id", "version"], "left")
        .withColumn("cut", dedup_result)
        .withColumn("text", deduped_text.otherwise(F.col("text")))
        .select("doc_id", "cut.n_words", "cut.n_removed", "cut.spans", "text")
    )


def _find_matching_runs(
    docs: DataFrame,
    num_buckets: int,
    build_lookups: Callable[[pa.RecordBatch, Tokens], _ChunkLookups],
    kind: packed.RecordType,
    match_records: Callable[[np.ndarray], np.ndarray],
    reach: int,
) -> Sized:
    """Return each document's ``runs`` of word positions matched within a chunk or shuffle bucket.

    Positions at most ``reach`` apart are merged into one run.
    """
    shuffle = packed.Shuffle.of((kind, _FOUND, _DOCUMENT), num_buckets)

    def emit_lookups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice, texts in chunks(batch["text"], CHUNK_BYTES):
                rows = batch[row_slice]
                words = texts.words().tokens()
                local_matches, hashes, records = build_lookups(rows, words)
                chunk_id, doc_index = _build_chunk_index(rows, words)
                send = partial(shuffle.send, sender=chunk_id, chunk=chunk_id)
                packed_tables = (
                    send(kind, hashes=hashes >> 32, **records),
                    send(
                        _FOUND,
                        hashes=np.full(len(local_matches), chunk_id),
                        word=local_matches,
                    ),
                    send(
                        _DOCUMENT,
                        hashes=np.full(len(doc_index["word"]), chunk_id),
                        **doc_index,
                    ),
                )
                yield from pa.concat_tables(packed_tables).to_batches()

    def match_bucket(bucket: pa.Table) -> pa.Table:
        records, passthrough = kind.unpack(bucket)
        matches = records[match_records(records)]
        bucket_id = bucket["bucket"][0].as_py()
        positions = {"chunk": matches["chunk"], "word": matches["word"]}
        packed_matches = shuffle.send(_FOUND, bucket_id, matches["chunk"], **positions)
        return pa.concat_tables(
            [passthrough.cast(packed_matches.schema), packed_matches]
        )

    matched = shuffle.deliver(
        docs.mapInArrow(emit_lookups, packed.PACKED_SCHEMA), match_bucket
    )
    runs = shuffle.deliver(matched, lambda bucket: _runs(bucket, reach), _RUNS_SCHEMA)
    merged_runs = flatten(collect_set("runs")).alias("runs")
    return materialize(runs.groupBy("doc_id", "version").agg(merged_runs))


def _build_chunk_index(
    rows: pa.RecordBatch, words: Tokens
) -> tuple[np.uint64, dict[str, np.ndarray]]:
    """Return a content-derived chunk id and an index of where each non-empty document starts."""
    non_empty = np.flatnonzero(np.diff(words.offsets))
    doc_ids, versions = (
        rows[name].to_numpy()[non_empty] for name in ("doc_id", "version")
    )
    chunk_id = arrays.mix64(
        arrays.mix64(doc_ids) + arrays.mix64(versions + non_empty)
    ).sum()
    return chunk_id, {
        "word": words.offsets[non_empty],
        "doc_id": doc_ids,
        "version": versions,
    }


def _build_probes(rows: pa.RecordBatch, words: Tokens, block: int) -> _ChunkLookups:
    """Build probes from all block-length windows. Windows repeated in the chunk are local hits."""
    starts, windows = words.windows(block)
    hashes = arrays.mix64(windows.values)
    is_block = arrays.concat_ranges(0, np.diff(windows.offsets)) % block == 0

    sorted_hashes = np.sort(hashes)
    dup_index = arrays.SortedHashes.of(
        np.unique(sorted_hashes[~arrays.changes(sorted_hashes)])
    )
    groups = dup_index.find(hashes)
    emit_mask = groups == dup_index.absent
    duplicates = np.flatnonzero(groups != dup_index.absent)
    # Emit one representative per duplicate group so that other chunks can still match it.
    representatives = duplicates[np.unique(groups[duplicates], return_index=True)[1]]
    is_block[representatives] = (
        np.bincount(groups[duplicates], is_block[duplicates]) > 0
    )
    emit_mask[representatives] = True
    records = {
        "word": starts[emit_mask],
        "is_block": is_block[emit_mask],
        "key": hashes[emit_mask],
    }
    return _ChunkLookups(starts[duplicates], hashes[emit_mask], records)


def _match_probes(records: np.ndarray) -> np.ndarray:
    """Return a mask of probes that match a block other than themselves, and of the matched blocks.

    Short keys cause a few false positives, which the extension step discards.
    """
    keys = records["key"].astype(np.uint64) << 32
    index = arrays.SortedHashes.of(np.unique(keys[records["is_block"]]))
    block_idx = index.find(keys)
    return (block_idx != index.absent) & (np.bincount(block_idx)[block_idx] > 1)


def _build_extensions(
    rows: pa.RecordBatch, words: Tokens, block: int, width: int
) -> _ChunkLookups:
    """Build the full-length windows around each hit, deduplicated per document.

    Windows that also occur in an earlier document of the same chunk are marked as local duplicates.
    """
    text_idx, run_starts, run_ends = _run_bounds(rows["runs"], words.offsets)
    run_starts = np.maximum(run_starts - (width - block), words.offsets[text_idx])
    run_ends = np.maximum(
        np.minimum(run_ends, words.offsets[text_idx + 1] - width + 1), run_starts
    )
    starts = np.flatnonzero(
        arrays.range_coverage_mask(run_starts, run_ends, len(words.values))
    )
    keys = rolling_hashes(words.values, width)[starts]
    checksums = arrays.mix64(rolling_hashes(arrays.mix64(words.values), width)[starts])
    text_idx = np.searchsorted(words.offsets, starts, side="right") - 1
    doc_ids = rows["doc_id"].to_numpy()[text_idx]

    order = np.lexsort((doc_ids, checksums, keys))
    order = order[arrays.changes(keys[order], checksums[order], text_idx[order])]
    is_duplicate = _exceeds_first_id(
        doc_ids[order], arrays.changes(keys[order], checksums[order])
    )
    # Restore text order, in which ids and positions compress much better.
    dup_idx = np.sort(order[is_duplicate])
    emit_idx = np.sort(order[~is_duplicate])
    columns = {"word": starts, "doc_id": doc_ids, "key": keys, "check": checksums}
    return _ChunkLookups(
        starts[dup_idx],
        checksums[emit_idx],
        {name: col[emit_idx] for name, col in columns.items()},
    )


def _mark_later_duplicates(records: np.ndarray) -> np.ndarray:
    order = np.lexsort((records["doc_id"], records["check"], records["key"]))
    is_group_start = arrays.changes(records["key"][order], records["check"][order])
    is_duplicate = np.empty(len(records), bool)
    is_duplicate[order] = _exceeds_first_id(records["doc_id"][order], is_group_start)
    return is_duplicate


def _runs(bucket: pa.Table, reach: int) -> pa.Table:
    """Convert a bucket's chunk-relative match positions into runs per document."""
    matches, remaining = _FOUND.unpack(bucket)
    documents, _ = _DOCUMENT.unpack(remaining)
    chunk_ids = np.unique(documents["chunk"])

    def encode_positions(records: np.ndarray) -> np.ndarray:
        return np.searchsorted(chunk_ids, records["chunk"]) << 32 | records["word"]

    doc_starts, doc_rows = np.unique(encode_positions(documents), return_index=True)
    positions = np.sort(encode_positions(matches))
    doc_idx = np.searchsorted(doc_starts, positions, side="right") - 1
    word_idx = (positions - doc_starts[doc_idx]).astype(np.int32)
    is_first = arrays.changes(doc_idx)
    bounds = arrays.run_offsets(is_first | (np.diff(word_idx, prepend=0) > reach))
    runs = arrays.to_struct_array(
        start=word_idx[bounds[:-1]], end=word_idx[bounds[1:] - 1] + 1
    )
    keys = {
        name: documents[name][doc_rows[doc_idx[is_first]]]
        for name in ("doc_id", "version")
    }
    runs_per_doc = arrays.to_list_array(runs, arrays.run_offsets(is_first[bounds[:-1]]))
    return pa.table(keys | {"runs": runs_per_doc})


def _remove_runs(texts: Texts, runs: pa.ListArray, width: int) -> pa.Array:
    words = texts.words()
    tokens = words.tokens()
    _, run_starts, run_ends = _run_bounds(runs, words.offsets)
    starts, windows = tokens.windows(width)
    # Each duplicate is reported once per document, so look up its other occurrences there.
    keys = windows.per_text()
    is_reported = arrays.range_coverage_mask(run_starts, run_ends, len(tokens.values))[
        starts
    ]
    dup_index = arrays.SortedHashes.of(np.unique(keys[is_reported]))
    starts = starts[dup_index.find(keys) != dup_index.absent]

    text_idx = np.searchsorted(words.offsets, starts, side="right") - 1
    bounds = arrays.run_offsets(
        arrays.changes(text_idx) | (np.diff(starts, prepend=0) > width)
    )
    text_idx = text_idx[bounds[:-1]]
    run_starts = starts[bounds[:-1]]
    run_ends = starts[bounds[1:] - 1] + width
    span_offsets = np.searchsorted(text_idx, np.arange(len(texts.offsets)))
    spans = arrays.to_struct_array(
        start=run_starts - words.offsets[text_idx],
        end=run_ends - words.offsets[text_idx],
    )

    byte_starts = words.starts[run_starts]
    byte_ends = np.minimum(
        np.append(words.starts, len(texts.data))[run_ends], texts.offsets[text_idx + 1]
    )
    deduped_data = np.delete(
        texts.data, arrays.concat_ranges(byte_starts, byte_ends - byte_starts)
    )
    offsets = (
        texts.offsets - arrays.lengths_to_offsets(byte_ends - byte_starts)[span_offsets]
    )
    return arrays.to_struct_array(
        n_words=np.diff(words.offsets),
        n_removed=arrays.segment_sums(run_ends - run_starts, span_offsets),
        spans=arrays.to_list_array(spans, span_offsets),
        text=pa.array(Texts(deduped_data, offsets).each(), pa.binary()),
    )


def _run_bounds(runs: pa.ListArray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return each run's text index and its chunk-relative start and end word offsets."""
    text_idx = np.repeat(
        np.arange(len(runs)), runs.value_lengths().fill_null(0).to_numpy()
    )
    starts, ends = (
        bound.to_numpy() + offsets[text_idx] for bound in runs.flatten().flatten()
    )
    return text_idx, starts, ends


def _exceeds_first_id(doc_ids: np.ndarray, is_group_start: np.ndarray) -> np.ndarray:
    """Return a mask of ids that are greater than the first id in their group."""
    return doc_ids > doc_ids[is_group_start][np.cumsum(is_group_start) - 1]
