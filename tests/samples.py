"""Small synthetic input tables for tests. Many rows contain deliberately dirty data."""

import math
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from shelfmate.functions.measures import LEGACY_EXTRAS, MEASURES
from shelfmate.sources import inputs

TABLE_SCHEMAS = {
    "user_behavior": inputs.BEHAVIOR_SCHEMA,
    "legacy_behavior": inputs.LEGACY_BEHAVIOR_SCHEMA,
    "behavior_changes": inputs.CHANGES_SCHEMA,
    "reading_events": inputs.EVENTS_SCHEMA,
    "books": inputs.BOOKS_SCHEMA,
}
START_TIME = datetime(2025, 3, 1, tzinfo=UTC)

# The last two IDs sort differently by UTF-8 bytes than by UTF-16 code units.
EDGE_CASE_IDS = [
    "",
    " ",
    "9",
    "10",
    "a",
    "A",
    "a ",
    "é",
    "é",
    "it's",
    '"\\',
    "Ａ",
    "\U0001f4da",
]
BOOK_IDS = [f"b{i}" for i in range(60)] + EDGE_CASE_IDS + ["x" * 300]
USER_IDS = [f"u{i}" for i in range(70)] + EDGE_CASE_IDS
MEASURE_VALUES = {
    "rating": [0.0] * 6
    + [None, -0.0, math.nan, math.inf, -1.0, 10.0, 1.0, 3.5, 4.0, 5.0],
    "is_favorited": [0] * 6 + [1] * 4 + [None, 2, -1],
    "total_comments": [0] * 7 + [None, 1, 2, 2**40],
    "share_count": [0] * 7 + [None, 1, -3],
    "total_reading_duration": [
        0.0,
        -0.0,
        None,
        math.nan,
        -math.inf,
        -5.0,
        1e18,
        30.0,
        61.5,
        900.0,
    ],
}


def row(uid, book_id, *vector):
    """Build a behavior row from values in ``MEASURES`` order; omitted measures default to 0."""
    return {
        "uid": uid,
        "book_id": book_id,
        **dict(zip(MEASURES, [*vector, 0, 0, 0, 0, 0])),
    }


def change(change_id, offset_minutes, behavior_row, op="upsert"):
    changed_at = START_TIME + timedelta(minutes=offset_minutes)
    return {"change_id": change_id, "changed_at": changed_at, "op": op, **behavior_row}


def to_arrow(table_name, rows):
    return pa.Table.from_pylist(rows, to_arrow_schema(TABLE_SCHEMAS[table_name]))


def frame(spark, table_name, rows):
    return spark.createDataFrame(to_arrow(table_name, rows))


def write_tables(data_dir, tables):
    for name in TABLE_SCHEMAS:
        pq.write_table(
            to_arrow(name, tables.get(name, [])), Path(data_dir, f"{name}.parquet")
        )
    return str(data_dir)


def read_table(data_dir, table_name):
    return pq.read_table(Path(data_dir, f"{table_name}.parquet")).to_pylist()


def generate_edge_case_tables(seed=0):
    """Generate all five tables with key skew, crawlers, duplicates, late rows and invalid values."""
    rng = random.Random(seed)

    def sample_key(users=USER_IDS, books=BOOK_IDS):
        book = "b0" if rng.random() < 0.3 else rng.choice([*books, None])
        return {"uid": rng.choice([*users, None]), "book_id": book}

    def sample_measures():
        return {name: rng.choice(values) for name, values in MEASURE_VALUES.items()}

    def sample_timestamp():
        return START_TIME + timedelta(hours=7 * rng.randrange(12))

    def add_duplicates_and_shuffle(rows):
        rows = rows + rng.sample(rows, len(rows) // 10)
        return rng.sample(rows, len(rows))

    behavior = [sample_key() | sample_measures() for _ in range(400)]
    behavior += [
        row("crawler", book, 0, int(book == "b3"), 0, 0, 1) for book in BOOK_IDS
    ]
    behavior += [row("collector", book, 0, 1) for book in BOOK_IDS[4:]]
    behavior += [row("likes all", book, 4, 1) for book in BOOK_IDS]
    behavior += [
        row("u1", "all zero"),
        row("only zero", "all zero"),
        row("no book", None, 0, 1),
    ]

    legacy = []
    shared_rows = rng.sample(behavior, 250)
    for record in shared_rows + [
        sample_key([*USER_IDS, "gone"]) | sample_measures() for _ in range(80)
    ]:
        extras = {name: rng.choice([0, 0, 3, None]) for name in LEGACY_EXTRAS}
        legacy.append({**record, "comment_count": record["total_comments"], **extras})

    new_users = [*USER_IDS, "n1", "n2", "n3"]
    new_books = [*BOOK_IDS, *["new1", "new2", "new3"] * 3]
    changes = [
        {
            "changed_at": sample_timestamp(),
            "op": rng.choice(["upsert"] * 4 + ["delete", "DELETE"]),
        }
        | sample_key(new_users, new_books)
        | sample_measures()
        for _ in range(220)
    ]
    # Delete all rows for one user and one book.
    changed_keys = [
        {"uid": record["uid"], "book_id": record["book_id"]} for record in changes
    ]
    changes += [
        {"changed_at": START_TIME + timedelta(days=9), "op": "delete"} | record
        for record in behavior + changed_keys
        if record["uid"] == "only zero" or record["book_id"] == "b7"
    ]

    event_types = [
        "read",
        "favorite",
        "favorite",
        "unfavorite",
        "rate",
        "share",
        "comment",
    ] * 2
    events = [
        sample_key()
        | {
            "event_time": None if rng.random() < 0.03 else sample_timestamp(),
            "event_type": rng.choice(
                [*event_types, "preview", "Favorite", " read", None]
            ),
            "amount": rng.choice(
                [None, math.nan, math.inf, -2.0, 0.0, 1.0, 4.5, 5.0, 120.0]
            ),
        }
        for _ in range(600)
    ]
    events += [
        {
            "uid": "collector",
            "book_id": "b5",
            "event_type": "favorite",
            "event_time": START_TIME,
        }
    ]

    books = [
        {
            "book_id": book,
            "title": rng.choice([f"Title {book}", " padded ", None]),
            "is_available": rng.choice([True] * 6 + [False, None]),
        }
        for book in [*BOOK_IDS[:10], *BOOK_IDS[13:], "untouched"]
    ]
    return {
        "user_behavior": add_duplicates_and_shuffle(behavior),
        "legacy_behavior": add_duplicates_and_shuffle(legacy),
        "behavior_changes": add_duplicates_and_shuffle(
            [{"change_id": i} | c for i, c in enumerate(changes)]
        ),
        "reading_events": add_duplicates_and_shuffle(
            [{"event_id": i} | e for i, e in enumerate(events)]
        ),
        "books": books,
    }
