"""Predict the probability that a user likes a book from their other interactions with it.

The logistic regression uses the book's like rate, the user's like rate, and the four other measures
as features. It is trained on all rows without resampling. To match inference on new keys, both
rates are leave-one-out: they exclude the example's own (uid, book_id) key.
"""

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import (
    GeneralizedLinearRegression,
    GeneralizedLinearRegressionModel,
)
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, expr, lit

from shelfmate.functions.measures import MEASURES, is_like
from shelfmate.operators.cleaning import KEY_COLUMNS
from shelfmate.session import run_concurrently
from shelfmate.sources.scratch import materialize
from shelfmate.sources.warehouse import Warehouse

OVERALL = "overall"
REGRESSION = "regression"
LIKE_COUNT_TABLES = {"book_id": "book_likes", "uid": "user_likes"}
OTHER_MEASURES = [name for name in MEASURES if name != "is_favorited"]
# Pseudo-count: each like rate is smoothed with this many extra keys at the global like rate.
SMOOTHING = 8
REGULARIZATION = 1e-4
TOLERANCE = 1e-2


def train(behavior: DataFrame, path: str) -> None:
    model = Warehouse(behavior.sparkSession, path)
    likes_per_key = materialize(
        behavior.groupBy(*KEY_COLUMNS).agg(avg(is_like().cast("int")).alias("liked")),
        share=expr("(zeroifnull(sum(liked)) + 1) / (count(*) + 2)"),
    )
    global_rate = likes_per_key.figures["share"]

    def write_like_counts(column: str) -> None:
        counts = expr(
            f"struct(sum(liked) AS likes, count(*) AS keys) AS {LIKE_COUNT_TABLES[column]}"
        )
        model.overwrite_sized(
            LIKE_COUNT_TABLES[column], likes_per_key.frame.groupBy(column).agg(counts)
        )

    single_row = model.spark.range(1, numPartitions=1)
    run_concurrently(
        model.spark,
        lambda: write_like_counts("book_id"),
        lambda: write_like_counts("uid"),
        lambda: model.overwrite(
            OVERALL, single_row.select(lit(global_rate).alias("share"))
        ),
    )

    features = _assemble_features(
        _feature_expressions(global_rate, own_likes="liked", own_keys=1)
    )
    rows = _with_counts(
        behavior.join(likes_per_key.as_lookup(), list(KEY_COLUMNS)), model
    )
    examples = rows.select(is_like().cast("double").alias("label"), features)
    # One neutral example keeps the fit defined when the labels are all negative or all positive.
    neutral_example = single_row.select(
        lit(0.5), _assemble_features(["0D"] * len(_feature_expressions(global_rate)))
    )
    examples = materialize(examples.union(neutral_example)).frame
    regression = GeneralizedLinearRegression(
        family="binomial",
        predictionCol="probability",
        regParam=REGULARIZATION,
        tol=TOLERANCE,
    )
    regression.fit(examples).write().overwrite().save(model.path(REGRESSION))


def predict(rows: DataFrame, path: str) -> DataFrame:
    """Add the ``probability`` of a like to cleaned rows, ignoring their ``is_favorited``."""
    model = Warehouse(rows.sparkSession, path)
    global_rate, rows_with_counts, regression = run_concurrently(
        model.spark,
        lambda: model.read(OVERALL, "share double").first()["share"],
        lambda: _with_counts(rows, model),
        lambda: GeneralizedLinearRegressionModel.load(model.path(REGRESSION)),
    )
    scored = regression.transform(
        rows_with_counts.select(
            *rows.columns, _assemble_features(_feature_expressions(global_rate))
        )
    )
    return scored.drop("features")


def _with_counts(rows: DataFrame, model: Warehouse) -> DataFrame:
    for column, table in LIKE_COUNT_TABLES.items():
        rows = rows.join(model.read_sized(table).as_lookup(), column, "left")
    return rows


def _feature_expressions(
    global_rate: float, own_likes: str = "0", own_keys: int = 0
) -> list[str]:
    """Build SQL for the book and user like log-odds, and each measure's presence and magnitude."""
    features = []
    for table in LIKE_COUNT_TABLES.values():
        like_count = (
            f"(zeroifnull({table}.likes) - {own_likes} + {SMOOTHING * global_rate}D)"
        )
        key_count = f"(zeroifnull({table}.keys) - {own_keys} + {SMOOTHING})"
        features.append(f"ln({like_count} / ({key_count} - {like_count}))")
    for name in OTHER_MEASURES:
        features += [f"double({name} != 0)", f"log1p(greatest({name}, 0))"]
    return features


def _assemble_features(features: list[str]) -> Column:
    return array_to_vector(expr(f"array({', '.join(features)})")).alias("features")
