"""Column expressions over the behavior measures of a (user, book) row."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import col, expr

# Measures in feature vector order. Measure i maps to bit i of the presence mask.
MEASURES = (
    "rating",
    "is_favorited",
    "total_comments",
    "share_count",
    "total_reading_duration",
)
# Measures that exist only in the legacy schema.
LEGACY_EXTRAS = ("interaction_count", "comment_likes")

LOWEST_RATING = 1.0
HIGHEST_RATING = 5.0


def is_finite(column: str) -> Column:
    """Check whether a value is finite. Null, NaN and infinite values evaluate to false."""
    return expr(f"coalesce({_finite_sql(column)}, false)")


def finite_or_zero(column: str) -> Column:
    return expr(f"if({_finite_sql(column)}, `{column}`, 0)")


def positive_or_null(column: str) -> Column:
    """Return the value if it is finite and positive, otherwise null."""
    return expr(f"if({_finite_sql(column)} AND `{column}` > 0, `{column}`, NULL)")


def is_valid_rating(column: str = "rating") -> Column:
    return col(column).between(LOWEST_RATING, HIGHEST_RATING)


def is_like() -> Column:
    """Check whether ``is_favorited`` is exactly 1. Null, 2 and -1 do not count as likes."""
    return expr("is_favorited <=> 1")


def vector_columns(measures: Sequence[str] = MEASURES) -> list[Column]:
    """Cast the measures to double. Adding zero normalizes -0.0 to 0.0."""
    return [expr(f"double(`{name}`) + 0 AS `{name}`") for name in measures]


def presence_mask(measures: Sequence[str] = MEASURES) -> Column:
    """Encode the non-zero measures as a bitmask, which is all that Jaccard similarity needs."""
    bits = (f"if(`{name}` != 0, {1 << bit}, 0)" for bit, name in enumerate(measures))
    return expr(" + ".join(bits))


def mask_bits(mask_column: str, width: int) -> Column:
    """Unpack a bitmask into an array of ``width`` zeros and ones."""
    bits = (f"double(getbit(`{mask_column}`, {bit}))" for bit in range(width))
    return expr(f"array({', '.join(bits)})")


def _finite_sql(column: str) -> str:
    # Spark orders NaN above infinity, so this comparison also rejects NaN.
    return f"abs(double(`{column}`)) < double('inf')"
