import random

import pyarrow as pa
import pytest

from shelfmate.llm import qgram_search, queries
from shelfmate.llm.decontamination import MatchConfig, drop_contaminated, find_leaks
from shelfmate.llm.qgram_search import PassageIndex
from shelfmate.llm.texts import Texts
from tests.llm import samples
from tests.llm.samples import (
    collect_by_doc_id,
    documents,
    edit_distances,
    apply_random_edits,
    generate_text,
)

ITEMS_SCHEMA = "item_id bigint, text string"


@pytest.mark.parametrize("hits_per_step", [50, 1 << 20])
@pytest.mark.parametrize("seed", range(4))
def test_qgram_search_matches_brute_force_alignment(monkeypatch, seed, hits_per_step):
    monkeypatch.setattr(qgram_search, "HITS_PER_STEP", hits_per_step)
    rng = random.Random(seed)

    def generate_string(min_length, max_length):
        return "".join(rng.choices("abc", k=rng.randint(min_length, max_length)))

    passages = [generate_string(3, 45) for _ in range(12)] + ["a" * 30]
    texts = [
        generate_string(0, 9)
        + apply_random_edits(rng, rng.choice(passages), rng.randint(0, 12))
        + generate_string(0, 3)
        for _ in range(50)
    ]
    texts += ["", passages[0][:-1], passages[0][-1:], "a" * 200]
    index = PassageIndex.of(passages, q=3, error_rate=0.2)
    expected = []
    for text_idx, text in enumerate(texts):
        for passage_idx, passage in enumerate(passages):
            distances = edit_distances(passage, text, anywhere=True)
            if min(distances) <= index.budgets[passage_idx]:
                expected.append(
                    (
                        text_idx,
                        passage_idx,
                        min(distances),
                        distances.index(min(distances)),
                    )
                )
    assert list(zip(*index.search(Texts.of(pa.array(texts))))) == expected


@pytest.mark.parametrize("passages_per_pass", [4, 1000])
def test_detects_edited_and_partial_benchmark_items(spark, passages_per_pass):
    rng = random.Random(1)
    short_item = generate_text(rng, 15)
    long_item = generate_text(rng, 80)
    items = [
        (1, short_item),
        (1, short_item),
        (2, long_item),
        (3, "one"),
        (4, ""),
        (5, None),
        (None, "ü" * 30),
    ]
    expected_leaks = {
        f"{generate_text(rng, 20_000)} {short_item}": {1},
        f"«{short_item.upper().replace(' ', ',\n')}»": {1},
        f"{generate_text(rng, 30)} {apply_random_edits(rng, long_item, len(long_item) // 11, 'qxz')}": {
            2
        },
        f"{long_item[150:330]} {generate_text(rng, 30)} {short_item}": {1, 2},
        "Ü" * 29: {None},
    }
    texts = [
        *expected_leaks,
        long_item[:40],
        *samples.EDGE_CASE_TEXTS,
        *samples.generate_texts(20),
    ]
    docs = samples.with_conflicting_columns(documents(spark, texts))
    benchmark = spark.createDataFrame(items, ITEMS_SCHEMA)
    config = MatchConfig(passages_per_pass=passages_per_pass)

    actual = collect_by_doc_id(find_leaks(docs, benchmark, config))
    for doc_id, text in enumerate(texts):
        assert {
            leak["item_id"] for leak in actual[doc_id]["leaks"]
        } == expected_leaks.get(text, set())
    assert actual[0]["leaks"] == [
        {"item_id": 1, "passage": 0, "edits": 0, "end": len(texts[0])}
    ]
    clean_df = drop_contaminated(docs, benchmark, config)
    assert clean_df.columns == docs.columns
    assert sorted(collect_by_doc_id(clean_df)) == list(
        range(len(expected_leaks), len(texts))
    )


def test_handles_empty_inputs_and_duplicate_rows(spark):
    item = generate_text(random.Random(2), 20)
    benchmark = spark.createDataFrame([(1, item)], ITEMS_SCHEMA)
    docs = documents(spark, [(None, item), (1, item), (1, item), (1, "other")])
    assert drop_contaminated(docs, benchmark).count() == 1
    assert drop_contaminated(docs, benchmark.limit(0)).count() == 4
    assert find_leaks(docs.limit(0), benchmark).collect() == []


def test_rejects_error_rate_above_qgram_lemma_bound():
    with pytest.raises(ValueError, match="q-gram"):
        MatchConfig(error_rate=0.2)


def test_query_flags_exactly_the_contaminated_documents(spark, medium_dir):
    items = [
        item["text"].casefold()
        for item in samples.read_parquet_rows(medium_dir, "benchmark")
    ]
    actual = collect_by_doc_id(queries.benchmark_leaks(spark, medium_dir))
    for doc in samples.read_parquet_rows(medium_dir, "documents"):
        text = doc["text"].casefold()
        assert actual[doc["doc_id"]]["contaminated"] == any(
            item in text for item in items
        )


@pytest.mark.parametrize(("length", "edits"), [(72, 0), (87, 8)])
def test_detects_short_excerpts_at_every_offset(spark, length, edits):
    rng = random.Random(3)
    items = [
        "".join(rng.choices("abcdefghij", k=size)) for size in (87, 100, 159, 239, 403)
    ]
    # Synthetic data: excerpts with random edits, padded with unrelated characters.
    excerpts = [
        (
            item_id,
            f"{'y' * 20}{apply_random_edits(rng, item[start : start + length], edits, 'qxz')}{'y' * 20}",
        )
        for item_id, item in enumerate(items)
        for start in range(len(item) - length + 1)
    ]
    docs = documents(spark, [text for _, text in excerpts])
    leaks_df = find_leaks(
        docs, spark.createDataFrame(list(enumerate(items)), ITEMS_SCHEMA)
    )
    actual = collect_by_doc_id(leaks_df.filter("size(leaks) > 0"))
    assert len(actual) == len(excerpts)
    for doc_id, (item_id, _) in enumerate(excerpts):
        assert {leak["item_id"] for leak in actual[doc_id]["leaks"]} == {item_id}
        assert len({leak["passage"] for leak in actual[doc_id]["leaks"]}) == len(
            actual[doc_id]["leaks"]
        )
