"""Small synthetic corpora and shared helpers for the tests."""

import random
import re
import string

import pyarrow as pa
import pyarrow.parquet as pq

DOCUMENT_SCHEMA = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("text", pa.string()),
        ("lang", pa.string()),
        ("source", pa.string()),
    ]
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two WORDS",
    "ÉCOLE no break \x1c\x85 ünï 日本語 🙂",
    "nul\x00byte and\r\nline\n\nends\n",
    "x" * 5_000,
    "again " * 300,
]

# Names that operators use for their intermediate and output columns.
CONFLICTING_COLUMN_NAMES = (
    "count key part place sort_key shard slot size score row scope token document listed lines "
    "numbers leaks content fingerprint entry times copy version runs name epoch task weight a.b"
).split()


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower(text):
    return (text or "").translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    )


def generate_text(rng, length):
    syllables = "ka lo mi ren tu sha ve dor in ol".split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(length)
    )


def generate_texts(count, length=60, seed=0):
    rng = random.Random(seed)
    return [
        generate_text(rng, rng.randint(length // 2, 2 * length)) for _ in range(count)
    ]


def documents(spark, rows, partitions=3):
    """Build a documents DataFrame from texts (indexed as doc_id) or tuples of leading columns."""
    rows = [
        row if isinstance(row, tuple) else (doc_id, row)
        for doc_id, row in enumerate(rows)
    ]
    table = pa.Table.from_pylist(
        [dict(zip(DOCUMENT_SCHEMA.names, row)) for row in rows], DOCUMENT_SCHEMA
    )
    return spark.createDataFrame(table).repartition(partitions)


def with_conflicting_columns(docs):
    return docs.selectExpr(
        "*", *(f"'own' AS `{name}`" for name in CONFLICTING_COLUMN_NAMES)
    )


def records(df):
    return df.toArrow().to_pylist()


def collect_by_doc_id(df):
    rows = records(df)
    assert len({row["doc_id"] for row in rows}) == len(rows)
    return {row["doc_id"]: row for row in rows}


def read_parquet_rows(data_dir, table_name):
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def edit_distances(pattern, text, anywhere=False):
    """Return the Levenshtein distance from ``pattern`` to each prefix of ``text``.

    If ``anywhere`` is set, use the best-matching suffix of each prefix (semi-global alignment).
    """
    costs = [0] * (len(text) + 1) if anywhere else list(range(len(text) + 1))
    for i, pattern_char in enumerate(pattern, start=1):
        next_costs = [i]
        for j, text_char in enumerate(text):
            next_costs.append(
                min(
                    costs[j] + (pattern_char != text_char),
                    costs[j + 1] + 1,
                    next_costs[j] + 1,
                )
            )
        costs = next_costs
    return costs


def apply_random_edits(rng, text, num_edits, alphabet="abc"):
    """Corrupt a text with random insertions, deletions and substitutions."""
    for _ in range(num_edits):
        pos = rng.randint(0, len(text))
        text = (
            text[:pos] + rng.choice(["", *alphabet]) + text[pos + rng.randint(0, 1) :]
        )
    return text
