"""Vectors as arrays: dense/sparse layouts with higher-order SQL functions (JVM-side)."""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def as_array(vec: Column | str) -> Column:
    """An ML vector column as ``array<double>``."""
    return vector_to_array(_c(vec), "float64")


def as_vector(arr: Column | str) -> Column:
    """An ``array<double>`` column as an ML dense vector."""
    return array_to_vector(_c(arr))


def sparse_indices(dense: Column | str) -> Column:
    """Ascending 0-based positions of the non-zero entries."""
    d = _c(dense)
    return F.filter(F.sequence(F.lit(0), F.size(d) - 1), lambda i: F.element_at(d, i + 1) != 0)


def sparse_values(dense: Column | str, indices: Column) -> Column:
    """The entries at ``indices``."""
    d = _c(dense)
    return F.transform(indices, lambda i: F.element_at(d, i + 1))


def dense_from_sparse(size: Column, indices: Column, values: Column) -> Column:
    """Rebuild the dense array of length ``size`` from (indices, values); other slots are 0."""
    return F.transform(
        F.sequence(F.lit(0), size - 1),
        lambda j: F.when(F.array_contains(indices, j),
                         F.element_at(values, F.array_position(indices, j).cast("int")))
        .otherwise(F.lit(0.0)),
    )
