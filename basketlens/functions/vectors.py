"""Linear algebra on ``array<double>`` columns."""

from __future__ import annotations

import math
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def constant(elements: Iterable[float]) -> Column:
    """Create a literal vector column."""
    return F.expr(f"array({', '.join(f'{float(x)!r}D' for x in elements)})").cast(
        "array<double>"
    )


def dot(left: Column | str, right: Column | str) -> Column:
    """Compute the dot product of two vectors."""
    products = F.zip_with(left, right, lambda a, b: a * b)
    return F.aggregate(products, F.lit(0.0), lambda total, product: total + product)


def norm(vector: Column | str) -> Column:
    """Compute the Euclidean (L2) norm."""
    return F.sqrt(F.aggregate(vector, F.lit(0.0), _add_square))


def normalize(vector: Column) -> Column:
    """Scale the vector to unit length. A zero vector is returned unchanged."""

    def scale(squared_norm: Column) -> Column:
        scaled = F.transform(vector, lambda x: x / F.sqrt(squared_norm))
        return F.when(squared_norm > 0, scaled).otherwise(vector)

    return F.aggregate(vector, F.lit(0.0), _add_square, scale)


def subtract(left: Column | str, right: Column | str) -> Column:
    """Subtract ``right`` from ``left`` element-wise."""
    return F.zip_with(left, right, lambda a, b: a - b)


def is_valid(vector: Column | str, dimensions: int) -> Column:
    """Check whether the vector has exactly ``dimensions`` elements, all of them finite."""
    return (F.size(vector) == dimensions) & F.forall(
        vector, lambda x: F.abs(x) < math.inf
    )


def _add_square(total: Column, x: Column) -> Column:
    return total + x * x
