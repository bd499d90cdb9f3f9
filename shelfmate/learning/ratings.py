"""Predict ratings as the global mean plus a book bias and a user bias.

The biases are fitted by alternating least squares and shrunk toward zero where ratings are sparse.
Every step is a sum per book or user, so hot keys are partially aggregated before the shuffle.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    greatest,
    least,
    lit,
    struct,
    zeroifnull,
)

from shelfmate.functions.measures import HIGHEST_RATING, LOWEST_RATING, is_valid_rating
from shelfmate.operators.cleaning import KEY_COLUMNS
from shelfmate.sources.scratch import Sized, materialize
from shelfmate.sources.warehouse import Warehouse

OVERALL = "overall"
BIAS_TABLES = {"book_id": "book_bias", "uid": "user_bias"}
# Pseudo-count: each bias is fitted with this many extra ratings that have zero residual.
SHRINKAGE = 3
NUM_ITERATIONS = 2


def train(behavior: DataFrame, path: str) -> None:
    model = Warehouse(behavior.sparkSession, path)
    avg_ratings = (
        behavior.filter(is_valid_rating())
        .groupBy(*KEY_COLUMNS)
        .agg(avg("rating").alias("rating"))
    )
    ratings = materialize(avg_ratings, mean=avg("rating"))
    global_mean = ratings.figures["mean"] or (LOWEST_RATING + HIGHEST_RATING) / 2

    def fit_biases(column: str, fixed_biases: Sized | None) -> DataFrame:
        df = ratings.frame
        residual = col("rating") - global_mean
        if fixed_biases:
            df = df.join(fixed_biases.as_lookup(), fixed_biases.frame.columns[0])
            residual -= col("bias")
        return df.groupBy(column).agg(
            (F.sum(residual) / (count("*") + SHRINKAGE)).alias("bias")
        )

    biases = None
    for _ in range(NUM_ITERATIONS - 1):
        for column in BIAS_TABLES:
            biases = materialize(fit_biases(column, biases))
    for column, table in BIAS_TABLES.items():
        biases = model.overwrite_sized(table, fit_biases(column, biases))
    model.overwrite(
        OVERALL, model.spark.sql("SELECT :mean AS mean", {"mean": float(global_mean)})
    )


def predict(keys: DataFrame, path: str) -> DataFrame:
    """Add a ``predicted_rating`` to (uid, book_id) rows; unknown ids get zero bias."""
    model = Warehouse(keys.sparkSession, path)
    df = keys
    rating = lit(model.read(OVERALL, "mean double").first()["mean"])
    for column, table in BIAS_TABLES.items():
        df = df.join(
            model.read_sized(table).as_lookup().toDF(column, table), column, "left"
        )
        rating += zeroifnull(table)
    clamped = least(greatest(rating, lit(LOWEST_RATING)), lit(HIGHEST_RATING))
    return df.select(*keys.columns, clamped.alias("predicted_rating"))


def get_latest_ratings(upserts: DataFrame) -> DataFrame:
    """Return the latest valid rating for each key, as ``actual_rating``."""
    latest = F.max(struct("changed_at", "change_id", "rating"))["rating"]
    return (
        upserts.filter(is_valid_rating())
        .groupBy(*KEY_COLUMNS)
        .agg(latest.alias("actual_rating"))
    )
