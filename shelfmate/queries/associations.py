"""Book association queries: reading sequences and association rules over liked books."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession

from shelfmate.operators import associations
from shelfmate.operators.shelves import liked_books
from shelfmate.queries import common, sql


def read_next_books(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten books that readers most often start directly after each book."""
    return associations.next_books(common.events(spark, data_dir), depth=10)


NEXT_BOOKS_SQL = """
    WITH starts AS (
        FROM reading_events
        WHERE event_type = 'read' AND uid IS NOT NULL AND book_id IS NOT NULL
            AND event_time IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY uid, book_id ORDER BY event_time, event_id) = 1),
    steps AS (
        SELECT book_id,
            lead(book_id) OVER (PARTITION BY uid ORDER BY event_time, event_id) AS next_book_id
        FROM starts QUALIFY next_book_id IS NOT NULL)
    SELECT book_id,
        row_number() OVER (PARTITION BY book_id ORDER BY users DESC, next_book_id)::INT AS rank,
        next_book_id, users, users / sum(users) OVER (PARTITION BY book_id) AS share
    FROM (SELECT *, count(*) AS users FROM steps GROUP BY ALL) QUALIFY rank <= 10"""


def liked_together_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine association rules from liked books, with a minimum support of five users and 0.1%."""
    likes = liked_books(common.behavior(spark, data_dir))
    return associations.rules(likes, min_users=5, min_share=Fraction(1, 1000))


LIKED_TOGETHER_SQL = f"""
    WITH RECURSIVE likes AS (
        SELECT DISTINCT uid, book_id FROM ({sql.CURRENT_BEHAVIOR}) WHERE is_favorited = 1),
    everyone AS (SELECT count(DISTINCT uid) AS n FROM likes),
    supporters(uid, books) AS (
        SELECT DISTINCT uid, []::VARCHAR[] FROM likes
        UNION ALL
        SELECT uid, list_append(books, book_id) FROM supporters JOIN likes USING (uid), everyone
        WHERE coalesce(book_id > books[-1], true)
        QUALIFY count(*) OVER (PARTITION BY books, book_id) >= greatest(5, n / 1000)),
    frequent AS (
        SELECT books, count(*) AS users FROM supporters WHERE len(books) > 0 GROUP BY books)
    SELECT given.books AS given_books, book_id, whole.users,
        whole.users / given.users AS confidence, confidence * n / single.users AS lift
    FROM (SELECT *, unnest(books) AS book_id FROM frequent) whole
    JOIN frequent given ON given.books = list_filter(whole.books, lambda book: book <> book_id)
    JOIN frequent single ON single.books = [book_id], everyone"""
