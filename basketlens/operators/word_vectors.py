"""Train word embeddings from word co-occurrences in baskets.

Skip-gram's dot products converge to the pointwise mutual information (PMI) of a word and its
context (Levy and Goldberg, 2014), which depends only on co-occurrence counts. The baskets are
therefore aggregated in a single scan, and MLlib's ALS fits the vectors to those counts. The same
method is used at any scale: words, counts and vectors all stay on the executors.
"""

from __future__ import annotations

import math

from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketlens.config import Embedding
from basketlens.functions import vectors
from basketlens.sources.scratch import materialize

_ID_BUCKETS = 1009
# Smaller ALS blocks do not justify the overhead of a separate task.
_PAIRS_PER_BLOCK = 18_000
# A task holds a whole block in memory, using 12 bytes per pair while sorting.
_MAX_PAIRS_PER_BLOCK = 5_000_000
# Regularization shrinks weak factors to zero, so those capturing preference differences dominate.
_SHRINKAGE = 0.3
# Sentinel context shared by all words, so that words with no co-occurrences still get a vector.
_ANY_BASKET = -1


def vocabulary(words: DataFrame, min_count: int) -> DataFrame:
    """Return words occurring at least ``min_count`` times, with ``occurrences`` and an ``id``."""
    word_counts = words.groupBy("word").agg(F.count("*").alias("occurrences"))
    # IDs only need to be unique and small, so each hash bucket is numbered independently.
    bucket = F.pmod(F.hash("word"), _ID_BUCKETS)
    row_number = F.row_number().over(Window.partitionBy(bucket).orderBy("word"))
    frequent_words = word_counts.filter(F.col("occurrences") >= min_count)
    return frequent_words.withColumn("id", row_number * _ID_BUCKETS + bucket)


def count_cooccurrences(baskets: DataFrame, window: int) -> DataFrame:
    """Compute weighted co-occurrence counts per ``word_key`` and ``context_key`` (word hashes).

    Adjacent words have weight 1, and the weight decays linearly with distance in both directions.
    """
    pair_weights = (
        baskets.select(
            F.transform("words", lambda word: F.xxhash64(word)).alias("keys")
        )
        .select("keys", F.posexplode_outer("keys").alias("place", "here"))
        .withColumn("distance", F.explode(F.sequence(F.lit(1), F.lit(window))))
        .selectExpr("here", "get(keys, place + distance) AS there", "distance")
        .filter("there IS NOT NULL")
        .groupBy(
            F.least("here", "there").alias("a"), F.greatest("here", "there").alias("b")
        )
        .agg((F.sum(window + 1 - F.col("distance")) / window).alias("weight"))
    )
    symmetric_pairs = "array_distinct(array((a AS x, b AS y), (b AS x, a AS y)))"
    return pair_weights.selectExpr(
        f"inline({symmetric_pairs}) AS (word_key, context_key)",
        "IF(a = b, 2, 1) * weight AS weight",
    )


def attractions(words: DataFrame, cooccurrences: DataFrame, window: int) -> DataFrame:
    """Compute the PMI (``attraction``) of each co-occurring ``word`` and ``context`` ID pair."""
    for side in ("word", "context"):
        id_lookup = words.selectExpr(
            f"xxhash64(word) AS {side}_key",
            f"id AS {side}",
            f"occurrences AS {side}_occurrences",
        )
        cooccurrences = cooccurrences.join(id_lookup, f"{side}_key")
    # Each occurrence contributes a total weight of window + 1 across its contexts.
    marginal_product = F.expr(
        f"double(word_occurrences) * context_occurrences * {window + 1}"
    )
    pmi = F.log(
        F.col("weight") * words.select(F.sum("occurrences")).scalar() / marginal_product
    )
    observed_pairs = cooccurrences.select("word", "context", pmi.alias("attraction"))
    return observed_pairs.union(words.select("id", F.lit(_ANY_BASKET), F.lit(1.0)))


def train(
    words: DataFrame, pairs: DataFrame, embedding: Embedding, seed: int
) -> DataFrame:
    """Fit ALS to :func:`attractions` and return ``word``, ``occurrences`` and a unit ``vector``.

    Contexts with positive PMI are positive implicit feedback and all others are negative, with a
    confidence that increases with the absolute PMI.
    """
    if not (num_pairs := pairs.count()):
        return words.selectExpr("word", "occurrences", "array(0D) AS vector")
    als = ALS(
        userCol="word",
        itemCol="context",
        ratingCol="attraction",
        implicitPrefs=True,
        rank=embedding.dimensions,
        maxIter=embedding.passes,
        regParam=_SHRINKAGE,
        seed=seed,
    )
    num_blocks = _choose_num_blocks(
        num_pairs, pairs.sparkSession.sparkContext.defaultParallelism
    )
    factors = als.setNumBlocks(num_blocks).fit(pairs).userFactors
    unit_vector = vectors.normalize(F.col("features").cast("array<double>")).alias(
        "vector"
    )
    word_vectors = materialize(
        words.join(factors, "id").select("word", "occurrences", unit_vector)
    )
    # Subtract the mean vector, which carries no word-specific information (Mu and Viswanath, 2018).
    centred = vectors.subtract(
        "vector", vectors.constant(compute_mean_vector(word_vectors))
    )
    normalized = F.when(
        vectors.norm(centred) > 1e-9, vectors.normalize(centred)
    ).otherwise(F.col("vector"))
    return word_vectors.withColumn("vector", normalized)


def compute_mean_vector(words: DataFrame) -> list[float]:
    """Return the element-wise mean of the ``vector`` column, or an empty list for empty input."""
    component_means = words.select(F.posexplode("vector")).groupBy("pos").avg("col")
    return [mean for _, mean in sorted(component_means.collect())]


def _choose_num_blocks(pairs: int, cores: int) -> int:
    """Choose the fewest ALS blocks that keep the cores busy and fit in task memory.

    Every block sends vectors to every other block twice per iteration, so the shuffle cost grows
    quadratically with the number of blocks.
    """
    task_waves = math.ceil(pairs / (cores * _MAX_PAIRS_PER_BLOCK))
    return min(1 + pairs // _PAIRS_PER_BLOCK, task_waves * cores)
