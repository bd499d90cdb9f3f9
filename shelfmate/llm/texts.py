"""Executor-side tokenization of Arrow text columns into flat arrays of bytes, words and n-grams.

A word is a run of bytes other than the six ASCII whitespace characters. Text is processed in chunks
of bounded size, so memory usage scales with the longest text rather than the batch size.
"""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from shelfmate.llm import arrays

CHUNK_BYTES = 1 << 20

# Sentinel that pads both ends of each text in its byte n-grams. It never occurs in valid UTF-8.
BOUNDARY = 0xFF

_SPACE, _TAB, _CARRIAGE_RETURN = b" \t\r"


class Tokens(NamedTuple):
    """The 64-bit tokens of a batch of texts."""

    values: np.ndarray
    offsets: np.ndarray

    def windows(self, width: int) -> tuple[np.ndarray, "Tokens"]:
        """Return the start and hash of every sliding window of ``width`` tokens in each text."""
        counts = np.maximum(np.diff(self.offsets) - width + 1, 0)
        starts = arrays.concat_ranges(self.offsets[:-1], counts)
        return starts, Tokens(
            rolling_hashes(self.values, width)[starts],
            arrays.lengths_to_offsets(counts),
        )

    def per_text(self) -> np.ndarray:
        """Return the tokens salted per text, so equal tokens in different texts do not match."""
        salts = arrays.mix64(np.arange(len(self.offsets) - 1))
        return self.values + np.repeat(salts, np.diff(self.offsets))


class WordSpans(NamedTuple):
    """The byte ranges of the words in a batch of texts."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    def tokens(self) -> Tokens:
        """Hash each word in eight-byte blocks."""
        blocks = _sliding_64bit_view(np.append(self.data, np.zeros(8, np.uint8)), "<u8")

        def hash_blocks(starts: np.ndarray, remaining_bytes: np.ndarray) -> np.ndarray:
            unused_bits = (8 * np.maximum(8 - remaining_bytes, 0)).view(np.uint64)
            return arrays.mix64(
                (blocks[starts] << unused_bits) + arrays.mix64(remaining_bytes)
            )

        lengths = self.ends - self.starts
        hashes = hash_blocks(self.starts, lengths)
        long_idx = np.flatnonzero(lengths > 8)
        tail_counts = (lengths[long_idx] - 1) // 8
        word_idx = np.repeat(long_idx, tail_counts)
        offsets = 8 * arrays.concat_ranges(1, tail_counts)
        tail_hashes = hash_blocks(
            self.starts[word_idx] + offsets, lengths[word_idx] - offsets
        )
        hashes[long_idx] += arrays.segment_sums(
            tail_hashes, arrays.lengths_to_offsets(tail_counts)
        )
        return Tokens(hashes, self.offsets)


class Texts(NamedTuple):
    """The UTF-8 bytes of a batch of texts."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> "Texts":
        column = column.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64)[column.offset :][: len(column) + 1]
        data = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
        return cls(data, offsets - offsets[0])

    def each(self) -> list[bytes]:
        data = self.data.tobytes()
        offsets = self.offsets.tolist()
        return [data[start:end] for start, end in zip(offsets, offsets[1:])]

    def lower(self) -> "Texts":
        """Return a copy with ASCII letters lowercased."""
        is_upper = (self.data >= ord("A")) & (self.data <= ord("Z"))
        return Texts(
            self.data + is_upper.view(np.uint8) * (ord("a") - ord("A")), self.offsets
        )

    def in_word(self) -> np.ndarray:
        return (self.data != _SPACE) & (
            (self.data < _TAB) | (self.data > _CARRIAGE_RETURN)
        )

    def in_term(self) -> np.ndarray:
        """Return a mask of bytes that are ASCII alphanumeric or part of a non-ASCII character."""
        lowered = self.data | (ord("a") - ord("A"))
        is_letter = (lowered >= ord("a")) & (lowered <= ord("z"))
        return (
            is_letter
            | (self.data > 0x7F)
            | ((self.data >= ord("0")) & (self.data <= ord("9")))
        )

    def words(self) -> WordSpans:
        return self._runs(self.in_word())

    def terms(self) -> WordSpans:
        """Tokenize like ``words``, but also split on ASCII punctuation."""
        return self._runs(self.in_term())

    def byte_grams(self, width: int) -> Tokens:
        """Return the n-gram ending at each byte and end-of-text marker as a big-endian integer."""
        terminated = np.insert(self.data, self.offsets[1:], BOUNDARY)
        padded = np.concatenate((np.full(8, BOUNDARY, np.uint8), terminated))
        ngrams = _sliding_64bit_view(padded, ">u8")[1:].astype(np.uint64)
        offsets = self.offsets + np.arange(len(self.offsets))
        for prefix_len in range(1, width):
            positions = offsets[:-1] + prefix_len - 1
            ngrams[positions[positions < offsets[1:]]] |= ~np.uint64(
                last_bytes_mask(prefix_len)
            )
        return Tokens(ngrams & np.uint64(last_bytes_mask(width)), offsets)

    def _runs(self, in_token: np.ndarray) -> WordSpans:
        is_continuation = np.zeros(len(in_token) + 1, bool)
        is_continuation[1:-1] = in_token[1:] & in_token[:-1]
        is_continuation[self.offsets] = False
        starts = np.flatnonzero(in_token & ~is_continuation[:-1])
        ends = np.flatnonzero(in_token & ~is_continuation[1:]) + 1
        return WordSpans(self.data, starts, ends, np.searchsorted(starts, self.offsets))


def last_bytes_mask(count: int) -> int:
    """Return a bitmask that selects the last ``count`` bytes of a byte n-gram."""
    return (1 << 8 * count) - 1


def rolling_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """Compute a polynomial hash of each sliding window of ``width`` values."""
    num_windows = max(0, len(values) - width + 1)
    hashes = np.zeros(num_windows, np.uint64)
    for offset in range(width):
        hashes += values[offset : offset + num_windows]
        hashes *= arrays.GOLDEN_GAMMA
    return hashes


def chunks(
    column: pa.Array, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[tuple[slice, Texts]]:
    """Yield ``(row_slice, texts)`` chunks of about ``chunk_bytes``, split on row boundaries."""
    lengths = pc.binary_length(column).fill_null(0).to_numpy() + 1
    bounds = arrays.run_offsets(
        arrays.changes(arrays.lengths_to_offsets(lengths)[:-1] // chunk_bytes)
    ).tolist()
    for start, end in zip(bounds, bounds[1:]):
        yield slice(start, end), Texts.of(column[start:end])


def make_text_udf(
    chunk_fn: Callable[..., pa.Array], result_type: str, chunk_bytes: int = CHUNK_BYTES
) -> Callable[..., Column]:
    """Build an Arrow UDF that runs ``chunk_fn`` on chunks of a text column and any other inputs."""

    def apply_to_chunks(*columns: pa.Array) -> pa.Array:
        text_column, *extra_columns = columns
        return pa.concat_arrays(
            chunk_fn(texts, *(column[row_slice] for column in extra_columns))
            for row_slice, texts in chunks(text_column, chunk_bytes)
        )

    return arrow_udf(apply_to_chunks, result_type)


def _sliding_64bit_view(data: np.ndarray, dtype: str) -> np.ndarray:
    """Return a zero-copy view of the eight bytes starting at each offset as a 64-bit integer."""
    return np.ndarray(len(data) - 7, dtype, data, strides=(1,))
