import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfmate.llm import arrays, packed
from shelfmate.llm.texts import Texts, chunks
from tests.llm.samples import words

columns = st.lists(st.none() | st.text("aB \n\té\x00", max_size=40), max_size=8)


def split(values, offsets):
    return [values[start:end].tolist() for start, end in zip(offsets, offsets[1:])]


@given(columns)
@settings(deadline=None)
def test_words_map_one_to_one_to_hashes(column):
    tokens = Texts.of(pa.array(["skipped", *column], pa.string())[1:]).words().tokens()
    assert np.diff(tokens.offsets).tolist() == [len(words(text)) for text in column]
    all_words = [word for text in column for word in words(text)]
    hashes = tokens.values.tolist()
    assert len(set(zip(all_words, hashes))) == len(set(all_words)) == len(set(hashes))


@given(columns, st.integers(1, 7))
@settings(deadline=None)
def test_byte_ngrams_do_not_cross_text_boundaries(column, width):
    padded = [
        b"\xff" * (width - 1) + (text or "").encode() + b"\xff" for text in column
    ]
    expected = [
        [int.from_bytes(text[i : i + width]) for i in range(len(text) - width + 1)]
        for text in padded
    ]
    assert split(*Texts.of(pa.array(column, pa.string())).byte_grams(width)) == expected


@given(columns, st.integers(1, 50))
@settings(deadline=None)
def test_chunks_cover_all_rows_in_order(column, size):
    actual = [
        text
        for _, chunk in chunks(pa.array(column, pa.string()), size)
        for text in chunk.each()
    ]
    assert actual == [(text or "").encode() for text in column]


@given(st.sets(st.integers(0, 200)), st.lists(st.integers(0, 200)))
@settings(deadline=None)
def test_sorted_hashes_lookup_returns_position_or_absent(indexed_keys, lookup_keys):
    sorted_hashes = np.sort(arrays.mix64(np.array(list(indexed_keys), np.int64)))
    index = arrays.SortedHashes.of(sorted_hashes)
    hashes = arrays.mix64(np.array(lookup_keys, np.int64))
    positions = {value: i for i, value in enumerate(sorted_hashes.tolist())}
    assert index.find(hashes).tolist() == [
        positions.get(h, index.absent) for h in hashes.tolist()
    ]


@given(st.lists(st.tuples(st.integers(-(2**63), 2**63 - 1), st.integers(0, 70_000))))
@settings(deadline=None)
def test_packed_records_round_trip_in_bucket_order(rows):
    record_type = packed.RecordType("own", [("value", "<i8")])
    other_type = packed.RecordType("other", [("flag", "?")])
    values, buckets = np.array(rows, np.int64).reshape(-1, 2).T
    columns = {"value": values, "flag": True, "target": 0}
    packed_tables = record_type.pack(buckets, columns), other_type.pack(
        np.array([3]), columns
    )
    records, remainder = record_type.unpack(pa.concat_tables(packed_tables))
    assert records["value"].tolist() == [
        value for value, _ in sorted(rows, key=lambda row: row[1])
    ]
    assert remainder == packed_tables[1]
