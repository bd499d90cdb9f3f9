"""Batched matrix operations on a column of fixed-length vectors."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf


def weighted_products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each batch's Gram matrix of ``vector``, weighted by ``weight``, as (cell, value)."""
    for batch in batches:
        vectors = _to_matrix(batch["vector"])
        gram = (vectors.T * batch["weight"].to_numpy()) @ vectors
        yield pa.record_batch({"cell": np.arange(gram.size), "value": gram.ravel()})


def times(vector_column: str, matrix: np.ndarray) -> Column:
    """Multiply each row's vector by a small matrix."""

    @arrow_udf("array<double>")
    def product(vectors: pa.Array) -> pa.Array:
        values = (_to_matrix(vectors) @ matrix).ravel()
        offsets = np.arange(len(vectors) + 1, dtype=np.int32) * matrix.shape[1]
        return pa.ListArray.from_arrays(offsets, values)

    return product(vector_column)


def _to_matrix(vectors: pa.ListArray) -> np.ndarray:
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)
