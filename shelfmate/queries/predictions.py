"""Models trained on the behavior table, with the change feed as a holdout set where applicable."""

from pyspark.sql import DataFrame, SparkSession

from shelfmate.functions.measures import is_like
from shelfmate.learning import favorites, ratings, segments, tastes
from shelfmate.operators.feeds import extract_upserts, filter_new_keys
from shelfmate.queries import common
from shelfmate.session import run_concurrently
from shelfmate.settings import GROUPED
from shelfmate.sources.scratch import new_folder


def recommend_learned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten unseen books per user with a preference model and count holdout hits."""
    interactions = tastes.distinct_interactions(common.behavior(spark, data_dir))
    model_path = new_folder(spark)
    _, holdout = run_concurrently(
        spark,
        lambda: tastes.train(interactions, model_path),
        lambda: tastes.holdout_interactions(
            interactions, extract_upserts(common.changes(spark, data_dir))
        ),
    )
    return tastes.with_hits(tastes.recommend(interactions, model_path), holdout)


def predict_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return predicted and actual ratings for user-book pairs first seen in the change feed."""
    behavior = common.behavior(spark, data_dir)
    model_path = new_folder(spark)
    latest_ratings = ratings.get_latest_ratings(
        extract_upserts(common.changes(spark, data_dir))
    )
    _, holdout = run_concurrently(
        spark,
        lambda: ratings.train(behavior, model_path),
        lambda: filter_new_keys(latest_ratings, behavior),
    )
    return ratings.predict(holdout, model_path)


def predict_favorites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the predicted like probability and actual label for each upsert with a new key."""
    behavior = common.behavior(spark, data_dir)
    model_path = new_folder(spark)
    upserts = extract_upserts(common.changes(spark, data_dir)).distinct()
    _, holdout = run_concurrently(
        spark,
        lambda: favorites.train(behavior, model_path),
        lambda: filter_new_keys(upserts, behavior),
    )
    predictions = favorites.predict(holdout, model_path)
    return predictions.select(
        "change_id", "uid", "book_id", is_like().alias("liked"), "probability"
    )


def learn_user_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster users by behavior, then write and return each user's profile and group."""
    behavior = common.behavior(spark, data_dir)
    warehouse = common.new_warehouse(spark)
    model_path = new_folder(spark)
    return segments.train_user_groups(
        behavior, warehouse, model_path, GROUPED.groups, GROUPED.seed
    )
