"""Create and persist MinHash models, and compute signatures for LSH search.

A vector's signature depends only on its mask. Hashing the 31 masks once therefore determines which
vector pairs would share a bucket, and the search can run on profiles with the same result as a
bucket join over all vectors.
"""

import numpy as np
from pyspark.ml.feature import MinHashLSH, MinHashLSHModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import transform

from shelfmate.functions.measures import MEASURES, mask_bits
from shelfmate.sources import filesystem


def create_model(spark: SparkSession, tables: int, seed: int) -> MinHashLSHModel:
    """Create a MinHash model. Fitting only samples hash functions, so it needs no behavior data."""
    estimator = MinHashLSH(
        inputCol="features", outputCol="hashes", numHashTables=tables, seed=seed
    )
    return estimator.fit(_with_vector(_all_masks(spark), "features"))


def load_or_create_model(
    spark: SparkSession, path: str, tables: int, seed: int
) -> MinHashLSHModel:
    """Load the model at ``path``, first creating and saving it if it is missing or incomplete."""
    if not filesystem.is_complete(spark, f"{path}/data"):
        if set(filesystem.list_names(spark, path)) - {"data", "metadata"}:
            raise ValueError(f"{path} holds something other than a model")
        create_model(spark, tables, seed).write().overwrite().save(path)
    model = MinHashLSHModel.load(path)
    if model.getNumHashTables() != tables:
        raise ValueError(
            f"the model at {path} has {model.getNumHashTables()} tables, not {tables}"
        )
    return model


def with_signatures(df: DataFrame, model: MinHashLSHModel) -> DataFrame:
    """Add ``hashes``, one value per hash table, to rows with a non-empty ``mask``."""
    hashed = model.transform(_with_vector(df, model.getInputCol()))
    hashes = transform(
        model.getOutputCol(), lambda vec: vector_to_array(vec)[0].cast("long")
    )
    return hashed.select(*df.columns, hashes.alias("hashes"))


def mask_signatures(spark: SparkSession, model: MinHashLSHModel) -> np.ndarray:
    """Return the signatures of all masks, with mask m in row m - 1 and a column per hash table."""
    sorted_rows = sorted(with_signatures(_all_masks(spark), model).collect())
    return np.array([row.hashes for row in sorted_rows])


def _all_masks(spark: SparkSession) -> DataFrame:
    masks = ", ".join(str(mask) for mask in range(1, 1 << len(MEASURES)))
    return spark.sql(f"VALUES {masks} AS masks(mask)")


def _with_vector(df: DataFrame, output_col: str) -> DataFrame:
    return df.withColumn(output_col, array_to_vector(mask_bits("mask", len(MEASURES))))
