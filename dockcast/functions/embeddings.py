"""Validation of embedding vectors produced by an external model."""

from pyspark.sql import Column
from pyspark.sql import functions as F

PRECOMPUTED_DIMENSION = 64


def vector_validation_error(
    vector_col: str = "embedding", dimension: int = PRECOMPUTED_DIMENSION
) -> Column:
    """Return an error code if a vector is invalid for cosine similarity, else null. Unit length is not required."""
    # array_contains returns true if the array contains NaN, and otherwise null if it contains a null element.
    return F.expr(
        f"""CASE WHEN {vector_col} IS NULL THEN 'null_vector'
                 WHEN size({vector_col}) != {dimension:d} THEN 'wrong_size'
                 WHEN array_contains({vector_col}, float('NaN')) IS NOT FALSE
                   OR array_max({vector_col}) = float('Infinity')
                   OR array_min({vector_col}) = float('-Infinity') THEN 'bad_element'
                 WHEN array_max({vector_col}) = 0 AND array_min({vector_col}) = 0 THEN 'zero_vector' END"""
    )


def is_valid_vector(
    vector_col: str = "embedding", dimension: int = PRECOMPUTED_DIMENSION
) -> Column:
    """Return whether a vector has ``dimension`` finite elements that are not all zero."""
    return F.isnull(vector_validation_error(vector_col, dimension))
