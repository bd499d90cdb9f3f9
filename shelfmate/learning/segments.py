"""Cluster users into groups by running k-means on their behavior profiles."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, count, count_if, lit

from shelfmate.functions.measures import MEASURES
from shelfmate.sources.scratch import materialize
from shelfmate.sources.warehouse import Warehouse

USER_GROUPS = "learned_user_groups"
CENTERS = "group_centers"
MAX_ITERATIONS = 100
TOLERANCE = 1e-3


def build_user_profiles(behavior: DataFrame) -> DataFrame:
    """Build each user's ``profile``: the fraction of their rows where each measure is non-zero."""
    nonzero_rates = [count_if(col(name) != 0) / count("*") for name in MEASURES]
    return behavior.groupBy("uid").agg(array(*nonzero_rates).alias("profile"))


def train(profiles: DataFrame, path: str, num_groups: int, seed: int) -> None:
    """Fit on distinct profiles weighted by user count, as there are far fewer of them than users."""
    profile_counts = materialize(profiles.groupBy("profile").count()).frame
    kmeans = KMeans(
        k=num_groups,
        seed=seed,
        weightCol="count",
        maxIter=MAX_ITERATIONS,
        tol=TOLERANCE,
    )
    # The default solver fails when there are fewer distinct profiles than groups.
    kmeans.setSolver("row")
    kmeans.fit(_with_features(profile_counts)).write().overwrite().save(
        f"{path}/{CENTERS}"
    )


def assign_groups(profiles: DataFrame, path: str) -> DataFrame:
    """Add the 1-based ``group_id`` of the nearest saved cluster center."""
    predictions = KMeansModel.load(f"{path}/{CENTERS}").transform(
        _with_features(profiles)
    )
    return predictions.select(
        *profiles.columns, (col("prediction") + 1).alias("group_id")
    )


def train_user_groups(
    behavior: DataFrame, warehouse: Warehouse, path: str, num_groups: int, seed: int
) -> DataFrame:
    """Train and save a model unless there are no users, and write each user's profile and group."""
    profiles = materialize(build_user_profiles(behavior))
    if not profiles.rows:
        return warehouse.overwrite(
            USER_GROUPS, profiles.frame.withColumn("group_id", lit(1))
        )
    train(profiles.frame, path, num_groups, seed)
    return warehouse.overwrite(USER_GROUPS, assign_groups(profiles.frame, path))


def _with_features(profiles: DataFrame) -> DataFrame:
    return profiles.withColumn("features", array_to_vector("profile"))
