import random
from itertools import groupby

import duckdb
import pytest

from shelfmate.llm import packed, queries, substring_dedup
from shelfmate.llm.substring_dedup import remove_duplicate_substrings
from tests.compare import assert_same_rows, collect_rows
from tests.llm import samples
from tests.llm.samples import (
    collect_by_doc_id,
    documents,
    generate_text,
    records,
    words,
)


def deduplicate_brute_force(rows, width):
    def extract_windows(text):
        tokens = words(text)
        return [
            tuple(tokens[start : start + width])
            for start in range(len(tokens) - width + 1)
        ]

    min_doc_ids = {}
    for doc_id, text in rows:
        for window in extract_windows(text) if doc_id is not None else []:
            min_doc_ids[window] = min(doc_id, min_doc_ids.get(window, doc_id))
    for doc_id, text in rows:
        removal_mask = [False] * len(words(text))
        for start, window in enumerate(extract_windows(text)):
            if doc_id is not None and min_doc_ids[window] < doc_id:
                removal_mask[start : start + width] = [True] * width
        runs = [
            [i for i, _ in run]
            for is_removed, run in groupby(enumerate(removal_mask), lambda x: x[1])
            if is_removed
        ]
        remaining_words = [
            word
            for word, is_removed in zip(words(text), removal_mask)
            if not is_removed
        ]
        yield doc_id, len(removal_mask), sum(removal_mask), [
            (run[0], run[-1] + 1) for run in runs
        ], remaining_words


def assert_equals_brute_force(spark, rows, width, partitions):
    docs = samples.with_conflicting_columns(documents(spark, rows, partitions))
    actual = [
        (
            doc_id,
            n_words,
            n_removed,
            [tuple(span.values()) for span in spans],
            words(text),
        )
        for doc_id, n_words, n_removed, spans, text in collect_rows(
            remove_duplicate_substrings(docs, width)
        )
    ]
    assert_same_rows(actual, list(deduplicate_brute_force(rows, width)))


@pytest.mark.parametrize(("partitions", "fan_out"), [(1, 4096), (16, 4096), (9, 3)])
def test_matches_brute_force_across_passage_offsets_and_lengths(
    spark, monkeypatch, partitions, fan_out
):
    monkeypatch.setattr(packed, "MAX_FAN_OUT", fan_out)
    monkeypatch.setattr(substring_dedup, "BUCKET_TEXT_BYTES", 20_000)
    rng = random.Random(partitions)
    texts = [
        generate_text(rng, 20_000),
        *samples.generate_texts(30),
        *samples.EDGE_CASE_TEXTS * 2,
    ]
    for _ in range(150):
        source_words = words(rng.choice(texts))
        start = rng.randint(0, 20)
        passage = rng.choice([" ", "\n", " \t "]).join(
            source_words[start : start + rng.randint(11, 16)]
        )
        texts.append(
            f"{generate_text(rng, rng.randint(0, 8))} {passage} {generate_text(rng, 2)} {passage}"
        )
    rng.shuffle(texts)
    rows = list(enumerate([*texts, *[texts[0]] * 50], start=-20))
    longest_text = max(texts, key=lambda text: len(text or ""))
    rows += [
        (None, longest_text),
        (5_000, longest_text),
        (5_000, longest_text),
        (5_000, generate_text(rng, 40)),
    ]
    assert_equals_brute_force(spark, rows, 13, partitions)


@pytest.mark.parametrize("width", [1, 4, 9])
def test_matches_brute_force_with_two_word_vocabulary(spark, width):
    rng = random.Random(width)
    texts = [" ".join(rng.choices("ab", k=rng.randint(0, 25))) for _ in range(40)]
    assert_equals_brute_force(spark, list(enumerate(texts)), width, partitions=8)


def test_preserves_whitespace_in_remaining_text(spark):
    actual = collect_by_doc_id(
        remove_duplicate_substrings(
            documents(spark, ["a b c", " x\n\na\tb c  y z\n", None]), 3
        )
    )
    assert [actual[doc_id]["text"] for doc_id in range(3)] == [
        "a b c",
        " x\n\ny z\n",
        None,
    ]


def test_empty_input_returns_no_rows(spark):
    assert records(remove_duplicate_substrings(documents(spark, []))) == []


def test_query_matches_reference_sql(spark, medium_dir):
    table = duckdb.read_parquet(f"{medium_dir}/documents.parquet")
    expected = table.query("documents", queries.SUBSTRING_DEDUP_SQL).fetchall()
    assert_same_rows(
        collect_rows(queries.repeated_passages(spark, medium_dir)), expected
    )
