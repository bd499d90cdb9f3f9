import random

import duckdb
import pytest

from shelfmate.llm import queries
from shelfmate.llm.line_dedup import remove_duplicate_lines
from tests.compare import assert_same_rows, collect_rows
from tests.llm import samples
from tests.llm.samples import (
    collect_by_doc_id,
    documents,
    edit_distances,
    apply_random_edits,
    generate_text,
    records,
    words,
)


def brute_force_dedup(texts, max_edits):
    seen_lines = set()
    for text in texts:
        lines, removed = [] if text is None else text.split("\n"), []
        for line_idx, line in enumerate(lines):
            if words(line):
                candidates = (
                    other
                    for other in seen_lines
                    if abs(len(other) - len(line)) <= max_edits
                )
                distances = (edit_distances(line, other)[-1] for other in candidates)
                if line in seen_lines or any(
                    distance <= max_edits for distance in distances
                ):
                    removed.append(line_idx)
                seen_lines.add(line)
        deduped_text = "\n".join(
            line for line_idx, line in enumerate(lines) if line_idx not in removed
        )
        yield {
            "text": text and deduped_text,
            "n_lines": len(lines),
            "removed_lines": removed,
        }


@pytest.mark.parametrize("edits", [1, 2])
def test_removed_lines_match_brute_force(spark, edits):
    rng = random.Random(edits)
    lines = ["".join(rng.choices("abé🙂 ", k=rng.randint(1, 30))) for _ in range(80)]
    for _ in range(300):
        lines.append(
            apply_random_edits(rng, rng.choice(lines), rng.randint(0, 4), "abé🙂 ")
        )
    rng.shuffle(lines)
    texts = [
        "\n".join([*lines[start : start + 5], "a common footer"])
        for start in range(0, len(lines), 5)
    ]
    texts += samples.EDGE_CASE_TEXTS
    docs = samples.with_conflicting_columns(documents(spark, texts))
    result = remove_duplicate_lines(docs, edits)
    assert result.columns == [*docs.columns, "n_lines", "removed_lines"]
    actual = collect_by_doc_id(result)
    for doc_id, expected in enumerate(brute_force_dedup(texts, edits)):
        assert {name: actual[doc_id][name] for name in expected} == expected


def test_handles_long_lines_null_ids_and_duplicate_rows(spark):
    long_line = generate_text(random.Random(0), 30_000)
    rows = [
        (None, long_line),
        (1, f"{long_line[:90_000]}é{long_line[90_000:]}\nown line"),
        (2, f"é{long_line}é"),
        (3, "twice the same row"),
        (3, "twice the same row"),
    ]
    actual = records(remove_duplicate_lines(documents(spark, rows)))
    removed = sorted((row["doc_id"] or 0, row["removed_lines"]) for row in actual)
    assert removed == [(0, []), (1, [0]), (2, []), (3, []), (3, [])]


def test_empty_input_returns_no_rows(spark):
    assert records(remove_duplicate_lines(documents(spark, []))) == []


def test_query_matches_reference_sql(spark, medium_dir):
    table = duckdb.read_parquet(f"{medium_dir}/documents.parquet")
    expected = table.query("documents", queries.LINE_DEDUP_SQL).fetchall()
    assert_same_rows(collect_rows(queries.duplicate_lines(spark, medium_dir)), expected)
