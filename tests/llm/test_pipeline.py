import random
from collections import Counter

import corpus_pipeline
from tests.llm import samples
from tests.llm.samples import documents, generate_text, records, words

ITEM_SCHEMA = "item_id bigint, text string"


def test_pipeline_applies_every_stage(spark, tmp_path):
    item = generate_text(random.Random(7), 30)
    clean_texts = samples.generate_texts(240, length=100)
    # Synthetic noise, a duplicate, a benchmark leak, and texts that are too short or repetitive.
    rejected_texts = [
        clean_texts[0].replace(" ", "#$%& @! "),
        clean_texts[1],
        f"{clean_texts[2]} {item}",
        *samples.EDGE_CASE_TEXTS,
    ]
    rows = [
        (doc_id, text, "en", "abc"[doc_id % 3])
        for doc_id, text in enumerate([*clean_texts, *rejected_texts])
    ]
    docs = samples.with_conflicting_columns(
        documents(spark, [*rows, (None, None, None, None)])
    )
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(0, item), (1, clean_texts[3])], ITEM_SCHEMA).write.parquet(
        str(tmp_path / "benchmark.parquet")
    )

    result = corpus_pipeline.run(spark, str(tmp_path))
    actual = records(result)
    assert result.columns == docs.columns
    assert {row["doc_id"] for row in actual if row["source"] == "a"} == set(
        range(0, 240, 3)
    ) - {3}
    assert all(row["text"] == clean_texts[row["doc_id"]] for row in actual)
    word_counts = Counter()
    for row in actual:
        word_counts[row["source"]] += len(words(row["text"]))
    assert [
        round(8 * word_counts[source] / word_counts.total(), 1) for source in "abc"
    ] == [5, 2, 1]
    assert {row["shard"] for row in actual} == set(range(24))
    assert len({(row["shard"], row["slot"]) for row in actual}) == len(actual)


def test_empty_input_returns_no_rows(spark, tmp_path):
    documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([], ITEM_SCHEMA).write.parquet(
        str(tmp_path / "benchmark.parquet")
    )
    assert records(corpus_pipeline.run(spark, str(tmp_path))) == []
