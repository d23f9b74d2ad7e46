"""Propagate buyers' ratings to unrated brand families over the bipartite shopper-brand graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlens.keys import SHOPPER_KEY
from basketlens.operators.skew import lookup_join
from basketlens.operators.values import VALUE_DECIMALS
from basketlens.sources.scratch import materialize


def propagate_ratings(
    sales: DataFrame,
    item_brands: DataFrame,
    amplitudes: DataFrame,
    iterations: int = 10,
) -> DataFrame:
    """Return each purchased brand family's ``amplitude``, using a propagated value if unrated.

    Unrated brand families are initialized to 0. Each iteration scores every shopper as the mean of
    their brand families, then every unrated brand family as the mean of its shoppers. Rated brand
    families contribute a constant, so only edges to unrated ones are processed in the loop.
    Both means use map-side aggregation, so a card with very many purchases does not cause skew.
    """
    shopper_brands = (
        lookup_join(sales, item_brands, ["item_id"])
        .select(*SHOPPER_KEY, "brand_family")
        .distinct()
    )
    ratings = amplitudes.selectExpr("brand_family", "double(amplitude) AS rating")
    edges = materialize(lookup_join(shopper_brands, ratings, ["brand_family"], "left"))
    brands = edges.groupBy("brand_family", "rating").agg(F.count("*").alias("shoppers"))
    unrated_edges = edges.filter("rating IS NULL").drop("rating")
    rated_contribs = materialize(
        edges.groupBy(*SHOPPER_KEY)
        .agg(
            *map(
                F.expr,
                ["count(*) AS links", "count(rating) AS rated", "sum(rating) AS value"],
            )
        )
        .filter("rated < links")
        .drop("rated")
    )
    brand_scores = materialize(
        unrated_edges.selectExpr("brand_family", "0D AS value").distinct()
    )
    for _ in range(iterations):
        unrated_contribs = lookup_join(
            unrated_edges, brand_scores, ["brand_family"]
        ).select(*SHOPPER_KEY, "value")
        contribs = rated_contribs.unionByName(
            unrated_contribs, allowMissingColumns=True
        )
        shopper_scores = contribs.groupBy(*SHOPPER_KEY).agg(
            F.expr("sum(value) / max(links) AS taste")
        )
        by_brand = lookup_join(unrated_edges, shopper_scores, SHOPPER_KEY).groupBy(
            "brand_family"
        )
        brand_scores = materialize(by_brand.agg(F.avg("taste").alias("value")))
    return brands.join(brand_scores, "brand_family", "left").select(
        "brand_family",
        "shoppers",
        F.isnotnull("rating").alias("rated"),
        F.round(F.coalesce("rating", "value"), VALUE_DECIMALS).alias("amplitude"),
    )
