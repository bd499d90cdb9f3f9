"""Approximate passage search within an edit budget, using q-gram filtering and banded alignment.

A passage of m characters has m - q + 1 q-grams, and one edit changes at most q of them. A match
with k edits therefore shares at least m - q + 1 - kq q-grams (the q-gram lemma), which lie on k + 1
adjacent diagonals. Shared q-grams are counted in diagonal bands that overlap by more than that, so
every match falls entirely within some band and the filter has no false negatives. Only bands that
reach the threshold are aligned.
"""

import unicodedata
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

from shelfmate.llm import arrays
from shelfmate.llm.texts import Texts, rolling_hashes

# Hits and bands are processed in batches of these sizes to bound memory per task.
HITS_PER_STEP = 1 << 21
BANDS_PER_STEP = 1 << 13

_SPACE = ord(" ")
_ROWS_BETWEEN_PRUNING = 8


class Normalized(NamedTuple):
    """A batch of texts as normalized code points, each with its position in the original text."""

    codes: np.ndarray
    offsets: np.ndarray
    origins: np.ndarray

    @classmethod
    def of(cls, texts: Texts) -> "Normalized":
        """Case-fold the texts and collapse each run of non-alphanumeric characters to one space."""
        strings = [text.decode(errors="replace") for text in texts.each()]
        offsets = arrays.lengths_to_offsets([len(text) for text in strings])
        raw_codes = code_points("".join(strings))
        lookup = np.zeros(raw_codes.max(initial=0) + 1, np.uint32)
        lookup[raw_codes] = 1
        for code in np.flatnonzero(lookup).tolist():
            is_alphanumeric = unicodedata.category(chr(code))[0] in "LMN"
            lookup[code] = ord(chr(code).casefold()[0]) if is_alphanumeric else _SPACE
        codes = lookup[raw_codes]
        follows_alphanumeric = np.append(False, codes != _SPACE)
        follows_alphanumeric[offsets] = False
        kept = np.flatnonzero((codes != _SPACE) | follows_alphanumeric[:-1])
        new_offsets = np.searchsorted(kept, offsets)
        return cls(
            codes[kept],
            new_offsets,
            kept - np.repeat(offsets[:-1], np.diff(new_offsets)),
        )

    def each(self) -> list[str]:
        text = self.codes.tobytes().decode("utf-32-le")
        offsets = self.offsets.tolist()
        return [text[start:end].rstrip(" ") for start, end in zip(offsets, offsets[1:])]


class PassageIndex(NamedTuple):
    """An inverted q-gram index over passages, with an edit budget for each passage."""

    q: int
    codes: np.ndarray
    offsets: np.ndarray
    budgets: np.ndarray
    # Distinct q-gram hashes, each with a posting list of (passage, position) occurrences.
    hashes: np.ndarray
    directory: np.ndarray
    occurrences: np.ndarray
    passage: np.ndarray
    place: np.ndarray

    @classmethod
    def of(cls, passages: Sequence[str], q: int, error_rate: float) -> "PassageIndex":
        """Build the index. Each passage must have at least ``q`` characters.

        Edit budgets are capped so that every match shares at least one q-gram with its passage.
        """
        lengths = np.array([len(passage) for passage in passages], np.int64)
        codes = code_points("".join(passages))
        offsets = arrays.lengths_to_offsets(lengths)
        budgets = np.minimum(
            (lengths * error_rate + 1e-9).astype(np.int64), lengths // q - 1
        )
        pos = arrays.concat_ranges(0, lengths - q + 1)
        passage = np.repeat(np.arange(len(lengths)), lengths - q + 1)
        qgrams = rolling_hashes(codes, q)[offsets[passage] + pos]
        order = np.argsort(qgrams)
        occurrences = arrays.run_offsets(arrays.changes(qgrams[order]))
        distinct = arrays.SortedHashes.of(qgrams[order[occurrences[:-1]]])
        return cls(
            q,
            codes,
            offsets,
            budgets,
            *distinct,
            occurrences,
            passage[order],
            pos[order]
        )

    @property
    def step(self) -> int:
        """The stride between bands, in diagonals. Each band is two strides wide."""
        return int(self.budgets.max(initial=0)) + 1

    def search(self, texts: Texts) -> tuple[np.ndarray, ...]:
        """Find the best match of each passage in each text.

        Return parallel arrays of text index, passage index, edit distance and end position.
        """
        batch = Normalized.of(texts)
        # Pad between texts by more than any edit budget so that no match spans two texts.
        codes = np.insert(batch.codes, np.repeat(batch.offsets, self.step), 0)
        starts = batch.offsets + self.step * np.arange(1, len(batch.offsets) + 1)
        matches = [np.zeros((3, 0), np.int64)]
        for passage, diagonal in self.promising_bands(codes):
            for chunk_start in range(0, len(passage), BANDS_PER_STEP):
                chunk = slice(chunk_start, chunk_start + BANDS_PER_STEP)
                matches += self.align(codes, passage[chunk], diagonal[chunk])
        passage, edits, end = np.concatenate(matches, axis=1)
        text = np.searchsorted(starts[:-1], end - self.budgets[passage]) - 1
        best = np.lexsort((end, edits, passage, text))
        best = best[arrays.changes(text[best], passage[best])]
        text = text[best]
        passage = passage[best]
        edits = edits[best]
        end = end[best]
        last_pos = (
            np.minimum(
                end - starts[text] + batch.offsets[text], batch.offsets[text + 1]
            )
            - 1
        )
        return text, passage, edits, batch.origins[last_pos] + 1

    def promising_bands(
        self, codes: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the passage index and first diagonal of bands that meet the q-gram threshold."""
        index = arrays.SortedHashes(self.hashes, self.directory)
        qgram_ids = index.find(rolling_hashes(codes, self.q))
        shared_pos = np.flatnonzero(qgram_ids != index.absent)
        posting_starts = self.occurrences[qgram_ids[shared_pos]]
        counts = self.occurrences[qgram_ids[shared_pos] + 1] - posting_starts
        lengths, step = np.diff(self.offsets), self.step
        min_hits = lengths - self.q + 1 - self.budgets * self.q
        max_span = int(lengths.max(initial=0)) + 2 * step
        n_bins = (len(codes) + max_span) // step + 2

        is_chunk_start = arrays.changes(
            arrays.lengths_to_offsets(counts)[:-1] // HITS_PER_STEP
        )
        chunk_offsets = arrays.run_offsets(is_chunk_start).tolist()
        for start, end in zip(chunk_offsets, chunk_offsets[1:]):
            chunk = slice(
                start, np.searchsorted(shared_pos, shared_pos[end - 1] + max_span)
            )
            hits = arrays.concat_ranges(posting_starts[chunk], counts[chunk])
            diagonals = (
                np.repeat(shared_pos[chunk] + max_span, counts[chunk])
                - self.place[hits]
            )
            bins = self.passage[hits] * n_bins + diagonals // step
            bins, hit_counts = np.unique(bins, return_counts=True)
            # A band spans two adjacent bins. Bands whose first bin is empty are handled separately.
            is_adjacent = np.diff(bins) == 1
            threshold = min_hits[bins // n_bins]
            starts_band = (
                hit_counts + np.append(hit_counts[1:] * is_adjacent, 0) >= threshold
            )
            ends_band = (hit_counts >= threshold) & ~np.append(False, is_adjacent)
            passage, band = np.divmod(
                np.append(bins[starts_band], bins[ends_band] - 1), n_bins
            )
            yield passage, band * step - max_span

    def align(
        self, codes: np.ndarray, passage: np.ndarray, diagonal: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield passage index, edit distance and end position for bands that match within budget.

        The edit distance tables of all bands are computed together, one passage character at a
        time, and store only the cells inside their band.
        """
        band_offsets = np.arange(2 * self.step, dtype=np.int32)[:, None]
        costs = np.zeros((len(band_offsets), len(passage)), np.int32)
        lengths, row = np.diff(self.offsets), 0
        while len(passage):
            text_codes = codes.take(diagonal + row + band_offsets, mode="clip")
            next_costs = costs + (text_codes != self.codes[self.offsets[passage] + row])
            np.minimum(next_costs[:-1], costs[1:] + 1, out=next_costs[:-1])
            costs = np.minimum.accumulate(next_costs - band_offsets) + band_offsets
            row += 1
            finished = lengths[passage] == row
            if finished.any() or row % _ROWS_BETWEEN_PRUNING == 0:
                edits = costs.min(axis=0)
                within_budget = edits <= self.budgets[passage]
                matched = within_budget & finished
                active = within_budget & ~finished
                end = diagonal[matched] + row + costs[:, matched].argmin(axis=0)
                yield np.array([passage[matched], edits[matched], end])
                passage = passage[active]
                diagonal = diagonal[active]
                costs = costs[:, active]


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)
