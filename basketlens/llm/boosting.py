"""Gradient-boosted trees, trained with MLlib and evaluated as a native column expression.

The expression can score array elements in place, which avoids an explode and the shuffle needed
to regroup the results.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Matches a split or leaf in MLlib's tree debug string, which lists nodes depth-first.
_NODE_PATTERN = re.compile(r"If \(feature (\d+) <= (\S+)\)|Predict: (\S+)")


class Split(NamedTuple):
    feature: int
    limit: float
    at_most: Split | float
    above: Split | float


@dataclass(frozen=True)
class Ensemble:
    """A tree ensemble whose predictions sum to the log odds of the positive class."""

    trees: tuple[Split | float, ...] = ()

    @classmethod
    def fit(
        cls, train_df: DataFrame, num_trees: int, max_depth: int, step_size: float = 0.3
    ) -> Ensemble:
        """Train ``num_trees`` trees on a non-empty DataFrame of ``features`` (array) and ``label``."""
        vectorized_df = train_df.select(
            array_to_vector(F.col("features")).alias("features"),
            F.col("label").cast("double"),
        )
        model = GBTClassifier(
            maxIter=num_trees, maxDepth=max_depth, stepSize=step_size, seed=0
        ).fit(vectorized_df)
        # MLlib's margin is half the log odds.
        weighted_trees = zip(model.trees, model.treeWeights)
        return cls(
            tuple(
                _parse_tree(_NODE_PATTERN.finditer(tree.toDebugString), 2 * w)
                for tree, w in weighted_trees
            )
        )

    def probability(self, features: Column) -> Column:
        """Return the positive-class probability for a feature array column or lambda variable."""

        def predict(node: Split | float) -> Column:
            if not isinstance(node, Split):
                return F.lit(node)
            condition = features[node.feature] <= node.limit
            return F.when(condition, predict(node.at_most)).otherwise(
                predict(node.above)
            )

        return 1 / (1 + F.exp(-sum(map(predict, self.trees), F.lit(0.0))))


def _parse_tree(nodes: Iterator[re.Match], weight: float) -> Split | float:
    feature, threshold, prediction = next(nodes).groups()
    if prediction is not None:
        return weight * float(prediction)
    return Split(
        int(feature),
        float(threshold),
        _parse_tree(nodes, weight),
        _parse_tree(nodes, weight),
    )
