"""Literal columns built from small Python collections.

Each collection is sent as one JSON string, which Catalyst constant-folds into a literal. Building
it element by element would cost one JVM call per element.
"""

import json

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import element_at, from_json, lit


def typed_literal(value: list, data_type: str) -> Column:
    return from_json(lit(json.dumps(value)), data_type)


def mask_lookup_array(
    mask: Column, selected: np.ndarray, **matrices: np.ndarray
) -> Column:
    """Look up the row for ``mask`` in mask-by-mask matrices and return it as an array of structs.

    Each ``selected`` cell yields a struct with ``other_mask`` and one integer field per matrix.
    """

    def build_entry(i: int, j: int) -> dict[str, int]:
        return {"other_mask": j + 1} | {
            name: int(matrix[i, j]) for name, matrix in matrices.items()
        }

    rows = [
        [build_entry(i, j) for j in np.flatnonzero(row).tolist()]
        for i, row in enumerate(selected)
    ]
    fields = ", ".join(f"{name}: int" for name in ("other_mask", *matrices))
    return element_at(typed_literal(rows, f"array<array<struct<{fields}>>>"), mask)
