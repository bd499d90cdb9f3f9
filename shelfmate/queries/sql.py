"""Common table expressions shared by the DuckDB reference queries.

They define the expected results and favor readability over scalability.
"""

VECTOR_COLUMNS = (
    "rating, is_favorited, total_comments, share_count, total_reading_duration"
)
BEHAVIOR_COLUMNS = "uid, book_id, total_reading_duration, is_favorited, rating, share_count, total_comments"
VECTOR_AS_DOUBLES = ", ".join(
    f"{name}::DOUBLE + 0 AS {name}" for name in VECTOR_COLUMNS.split(", ")
)
USER_GROUP = "(1 + ('0x' || md5(uid)[1:8])::BIGINT % 10)::INT"


def mask(vector_columns: str = VECTOR_COLUMNS) -> str:
    names = vector_columns.split(", ")
    return " + ".join(
        f"({name} <> 0)::INT * {1 << bit}" for bit, name in enumerate(names)
    )


def clean(table: str) -> str:
    return f"""
        SELECT * REPLACE (
            if(isfinite(rating), rating, 0) AS rating,
            coalesce(is_favorited, 0) AS is_favorited,
            coalesce(total_comments, 0) AS total_comments,
            coalesce(share_count, 0) AS share_count,
            if(isfinite(total_reading_duration), total_reading_duration, 0)
                AS total_reading_duration)
        FROM {table} WHERE uid IS NOT NULL AND book_id IS NOT NULL"""


CURRENT_BEHAVIOR = clean("user_behavior")
LEGACY_BEHAVIOR = clean(
    "(SELECT *, comment_count AS total_comments FROM legacy_behavior)"
)
CHANGES = clean("behavior_changes")
UPSERTS = f"SELECT * FROM ({CHANGES}) WHERE op <> 'delete'"

CHANGED_BEHAVIOR = f"""
    WITH winners AS (
        SELECT * FROM ({CHANGES})
        QUALIFY row_number() OVER (
            PARTITION BY uid, book_id ORDER BY changed_at DESC, change_id DESC) = 1)
    SELECT {BEHAVIOR_COLUMNS}, NULL::BIGINT AS change_id
    FROM ({CURRENT_BEHAVIOR}) ANTI JOIN winners USING (uid, book_id)
    UNION ALL
    SELECT {BEHAVIOR_COLUMNS}, change_id FROM winners WHERE op <> 'delete'"""

EVENT_TOTALS = """
    SELECT uid, book_id,
        coalesce(sum(amount) FILTER (event_type = 'read' AND isfinite(amount) AND amount > 0), 0)
            AS total_reading_duration,
        coalesce(last((event_type = 'favorite')::INT ORDER BY event_time, event_id)
            FILTER (event_type IN ('favorite', 'unfavorite')), 0) AS is_favorited,
        coalesce(last(amount ORDER BY event_time, event_id)
            FILTER (event_type = 'rate' AND amount BETWEEN 1 AND 5), 0) AS rating,
        count(*) FILTER (event_type = 'share') AS share_count,
        count(*) FILTER (event_type = 'comment') AS total_comments
    FROM (SELECT DISTINCT ON (event_id) * FROM reading_events)
    WHERE uid IS NOT NULL AND book_id IS NOT NULL AND event_time IS NOT NULL
        AND event_type IN ('read', 'favorite', 'unfavorite', 'rate', 'share', 'comment')
    GROUP BY uid, book_id"""


def id_mapping(source_sql: str, column: str) -> str:
    return f"""
        SELECT {column}, row_number() OVER (ORDER BY count(*) DESC, {column}) - 1 AS number,
            count(*) AS row_count
        FROM ({source_sql}) GROUP BY {column}"""


def vectors(source_sql: str) -> str:
    return f"SELECT DISTINCT book_id, {VECTOR_AS_DOUBLES} FROM ({source_sql})"


def with_pairs(
    source_sql: str = CURRENT_BEHAVIOR,
    vector_columns: str = VECTOR_COLUMNS,
    evidence: str = "DISTINCT",
) -> str:
    """Build a WITH clause for kept, users, likes, members, weights, compared, matches and pairs.

    Jaccard indexes are scaled by 420, which makes them exact integers for up to seven measures.
    """
    return f"""
    WITH RECURSIVE kept AS (SELECT *, {USER_GROUP} AS group_id FROM ({source_sql})),
    users AS (SELECT DISTINCT uid, group_id FROM kept),
    likes AS (SELECT DISTINCT uid, group_id, book_id FROM kept WHERE is_favorited = 1),
    members AS (SELECT DISTINCT group_id, book_id FROM kept),
    weights AS (
        SELECT book_id, {mask(vector_columns)} AS mask, count(*) AS weight
        FROM (SELECT {evidence} book_id, {vector_columns} FROM kept) GROUP BY ALL),
    compared AS (
        SELECT a.book_id AS book1_id, b.book_id AS book2_id, a.weight * b.weight AS weight,
            420 * bit_count(a.mask & b.mask)::INT // bit_count(a.mask | b.mask) AS jaccard
        FROM weights a JOIN weights b ON a.book_id <> b.book_id WHERE a.mask > 0 AND b.mask > 0),
    matches AS (SELECT * FROM compared WHERE 5 * jaccard > 420),
    pairs AS (
        SELECT book1_id, book2_id, sum(weight)::BIGINT AS vector_pairs,
            (420 - max(jaccard)) / 420 AS min_distance, (420 - min(jaccard)) / 420 AS max_distance,
            sum(weight * jaccard)::DOUBLE / (420 * sum(weight))::DOUBLE AS similarity
        FROM matches GROUP BY ALL)"""


def ranked(depth: int, pairs: str = "pairs", order: str = "similarity") -> str:
    return f"""
        SELECT book1_id AS book_id, book2_id AS neighbor_id, * EXCLUDE (book1_id, book2_id),
            row_number() OVER (PARTITION BY book1_id ORDER BY {order} DESC, book2_id)::INT AS rank
        FROM {pairs} QUALIFY rank <= {depth}"""


NOT_LIKED = "NOT EXISTS (FROM likes o WHERE o.uid = l.uid AND o.book_id = p.book2_id)"
IN_GROUP = (
    "EXISTS (FROM members m WHERE m.group_id = l.group_id AND m.book_id = p.book2_id)"
)
NOT_LIKED_IN_GROUP = f"{NOT_LIKED} AND {IN_GROUP}"


def picks(depth: int, candidate_filter: str = NOT_LIKED, pairs: str = "pairs") -> str:
    return f"""
        SELECT l.uid, l.book_id AS liked_book_id,
            row_number() OVER (
                PARTITION BY l.uid, l.book_id ORDER BY p.similarity DESC, p.book2_id)::INT AS rank,
            p.book2_id AS book_id, p.similarity
        FROM likes l JOIN {pairs} p ON p.book1_id = l.book_id
        WHERE {candidate_filter} QUALIFY rank <= {depth}"""


def lists(recommendations_sql: str) -> str:
    return f"""
        SELECT uid, coalesce(books, []) AS recommended_books
        FROM users LEFT JOIN (
            SELECT uid, list(book_id ORDER BY best DESC, book_id) AS books
            FROM (SELECT uid, book_id, max(similarity) AS best FROM ({recommendations_sql}) GROUP BY ALL)
            GROUP BY uid) USING (uid)"""


def farthest_lists(depth: int, candidate_filter: str = "true") -> str:
    return f""",
    farthest AS (
        SELECT l.group_id, l.book_id, p.book2_id, p.weight, row_number() OVER (
            PARTITION BY l.group_id, l.book_id ORDER BY p.jaccard, p.book2_id) AS place
        FROM members l JOIN matches p ON p.book1_id = l.book_id
        WHERE {candidate_filter} QUALIFY place <= {depth}),
    entries AS (
        FROM (SELECT *, unnest(range(least(weight, {depth}))) FROM farthest)
        QUALIFY row_number() OVER (PARTITION BY group_id, book_id ORDER BY place) <= {depth})
    SELECT uid, coalesce(books, []) AS recommended_books
    FROM users LEFT JOIN (
        SELECT uid, list(book2_id ORDER BY book2_id) AS books
        FROM likes JOIN entries USING (group_id, book_id) GROUP BY uid) USING (uid)"""
