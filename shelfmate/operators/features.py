"""Build feature vectors from behavior rows and aggregate them into one compact profile per book.

Jaccard similarity depends only on a vector's mask, and five measures allow 31 non-empty masks. A
book's profile (its vector count per mask) can therefore summarize any number of rows.
"""

from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    lit,
    log1p,
    map_from_entries,
    posexplode,
    sequence,
    sqrt,
    struct,
    transform,
    try_divide,
    try_element_at,
)

from shelfmate.functions.measures import MEASURES, presence_mask, vector_columns
from shelfmate.sources.scratch import Sized, materialize


def assemble(behavior: DataFrame, measures: Sequence[str] = MEASURES) -> DataFrame:
    """Add each row's ``features`` array and its ``mask``."""
    return behavior.withColumns(
        {"features": array(*vector_columns(measures)), "mask": presence_mask(measures)}
    )


def assemble_for_ml(df: DataFrame, measures: Sequence[str] = MEASURES) -> DataFrame:
    """Add ``features`` as a Spark ML vector for use with estimators."""
    return assemble(df, measures).withColumn("features", array_to_vector("features"))


def book_vectors(behavior: DataFrame, measures: Sequence[str] = MEASURES) -> DataFrame:
    """Return each book's distinct vectors, with one column per measure."""
    return behavior.select("book_id", *vector_columns(measures)).distinct()


def vector_counts(behavior: DataFrame) -> DataFrame:
    """Count the ``behavior_rows`` for each book and distinct vector."""
    vectors = behavior.select("book_id", *vector_columns())
    return vectors.groupBy(*vectors.columns).agg(count("*").alias("behavior_rows"))


def mask_weights(behavior: DataFrame) -> DataFrame:
    """Count the ``behavior_rows`` and distinct ``vectors`` per book and mask."""
    return (
        vector_counts(behavior)
        .groupBy("book_id", presence_mask().alias("mask"))
        .agg(F.sum("behavior_rows").alias("behavior_rows"), count("*").alias("vectors"))
    )


def mask_counts(df: DataFrame, measures: Sequence[str] = MEASURES) -> DataFrame:
    """Return the row count per book and non-empty mask as ``weight``."""
    masks = df.select("book_id", presence_mask(measures).alias("mask"))
    return (
        masks.filter("mask > 0")
        .groupBy("book_id", "mask")
        .agg(count("*").alias("weight"))
    )


def pack_profiles(counts: DataFrame, width: int = len(MEASURES)) -> DataFrame:
    """Pack mask counts into one ``profile`` array per book, with mask m's weight at index m - 1."""
    weights = map_from_entries(collect_list(struct("mask", "weight")))
    profile = transform(
        sequence(lit(1), lit((1 << width) - 1)),
        lambda mask: coalesce(try_element_at("weights", mask), lit(0)),
    )
    per_book = counts.groupBy("book_id").agg(weights.alias("weights"))
    return per_book.select("book_id", profile.alias("profile"))


def unpack_profiles(profiles: DataFrame) -> DataFrame:
    """Explode profiles back into mask counts, preserving the other columns."""
    other_cols = [name for name in profiles.columns if name != "profile"]
    exploded = profiles.select(
        *other_cols, posexplode("profile").alias("place", "weight")
    )
    return exploded.filter("weight > 0").select(
        *other_cols, (col("place") + 1).alias("mask"), "weight"
    )


def mask_profiles(df: DataFrame, measures: Sequence[str] = MEASURES) -> DataFrame:
    """Build one profile per book, counting each input row once.

    Books with only all-zero vectors match nothing and get no profile.
    """
    return pack_profiles(mask_counts(df, measures), len(measures))


def book_profiles(behavior: DataFrame, measures: Sequence[str] = MEASURES) -> DataFrame:
    """Build each book's profile from its distinct vectors."""
    return mask_profiles(book_vectors(behavior, measures), measures)


def replicate_per_group(per_book: DataFrame, grouped_behavior: DataFrame) -> DataFrame:
    """Replicate each book's row for every group whose users interacted with the book."""
    return (
        grouped_behavior.select("group_id", "book_id")
        .distinct()
        .join(per_book, "book_id")
    )


def group_vectors(grouped_behavior: DataFrame) -> DataFrame:
    """Return, for each group, all vectors of the books that its users interacted with."""
    group_books = grouped_behavior.select("group_id", "book_id").distinct()
    groups = group_books.groupBy("book_id").agg(
        collect_list("group_id").alias("groups")
    )
    vectors = book_vectors(grouped_behavior).join(
        materialize(groups).as_lookup(), "book_id"
    )
    return vectors.select(explode("groups").alias("group_id"), "book_id", *MEASURES)


def magnitude_profiles(behavior: DataFrame) -> Sized:
    """Build an L2-normalized ``profile`` of each book's typical measure magnitudes.

    Each component is the mean of ln(1 + value) over the book's rows, scaled by the maximum of that
    mean across books. Negative values are clipped to 0, and all-zero books are dropped.
    """
    log_means = [avg(log1p(greatest(name, lit(0)))).alias(name) for name in MEASURES]
    means = materialize(
        behavior.groupBy("book_id").agg(*log_means),
        **{name: F.max(name) for name in MEASURES}
    )
    scaled = [col(name) / (means.figures[name] or 1.0) for name in MEASURES]
    norm = sqrt(sum(value * value for value in scaled))
    profile = array(*[try_divide(value, norm) for value in scaled]).alias("profile")
    return means.narrow(lambda books: books.filter(norm > 0).select("book_id", profile))
