"""Project word vectors to two dimensions for visual review by domain experts."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlens.functions import vectors
from basketlens.operators.word_vectors import compute_mean_vector


def with_pca_coordinates(words: DataFrame) -> DataFrame:
    """Add ``x`` and ``y`` by projecting each centred ``vector`` onto the top two principal axes.

    Only the mean and the d x d scatter matrix are collected to the driver (d = vector dimension).
    """
    mean = compute_mean_vector(words)
    centred = words.withColumn(
        "centred", vectors.subtract("vector", vectors.constant(mean))
    )
    principal_axes = []
    if mean:
        exploded = centred.select(
            "centred", F.posexplode("centred").alias("row", "component")
        )
        product_sums = (
            F.expr(f"sum(component * centred[{col_index}])")
            for col_index in range(len(mean))
        )
        scatter_matrix = [
            sums
            for _, *sums in sorted(exploded.groupBy("row").agg(*product_sums).collect())
        ]
        principal_axes = np.linalg.eigh(scatter_matrix).eigenvectors.T[::-1]
    projections = [
        vectors.dot("centred", vectors.constant(axis)) for axis in principal_axes[:2]
    ]
    return centred.withColumns(
        dict(zip("xy", [*projections, F.lit(0.0), F.lit(0.0)]))
    ).drop("centred")
