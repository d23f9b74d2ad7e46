"""Exact co-purchase counts for brand families, without a pair explosion on large tickets.

Three optimizations keep the work proportional to the output:

* Brand families on too few tickets cannot be in a frequent pair and are pruned up front.
* A frequent pair has at least one ticket outside the ``min_tickets - 1`` largest. Those tickets are
  excluded from pair generation and tracked in a bitmask per brand family, so that their counts can
  be added to pairs found elsewhere.
* Any other large ticket is split into segments, with one row per segment pair to spread the work
  across tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlens.operators.skew import lookup_join
from basketlens.sources.scratch import materialize

BRANDS_PER_SEGMENT = 256
_MASK_BITS = 63


def compute_brand_copurchase(
    sales: DataFrame,
    item_brands: DataFrame,
    min_tickets: int = 5,
    segment_brands: int = BRANDS_PER_SEGMENT,
) -> DataFrame:
    """Return brand family pairs that co-occur on at least ``min_tickets`` tickets, with lift."""
    ticket_brands = materialize(
        lookup_join(sales, item_brands, ["item_id"])
        .select("ticket_id", "brand_family")
        .distinct()
    )
    ticket_sizes = materialize(
        ticket_brands.groupBy("ticket_id").agg(F.count("*").alias("brands"))
    )
    large_tickets = materialize(ticket_sizes.filter(F.col("brands") > segment_brands))
    largest_tickets = large_tickets.orderBy(F.desc("brands")).take(
        min(min_tickets - 1, _MASK_BITS)
    )
    deferred_ids = [row.ticket_id for row in largest_tickets]

    brands = materialize(
        _find_frequent_brands(ticket_brands, min_tickets, deferred_ids)
    )
    indexed = lookup_join(
        ticket_brands.filter(~F.col("ticket_id").isin(*deferred_ids)),
        brands,
        ["brand_family"],
    )
    pairs = _count_pairs(
        lookup_join(indexed, large_tickets, ["ticket_id"], "left"), segment_brands
    )
    for side in ("a", "b"):
        brand_lookup = brands.select(
            F.col("id").alias(f"{side}_id"), F.struct("*").alias(side)
        )
        pairs = pairs.join(brand_lookup, f"{side}_id")
    return (
        pairs.withColumn(
            "tickets", F.expr("count + bit_count(a.set_aside & b.set_aside)")
        )
        .filter(F.col("tickets") >= min_tickets)
        .withColumn("all_tickets", ticket_sizes.select(F.count("*")).scalar())
        .selectExpr(
            "least(a.brand_family, b.brand_family) AS brand_a",
            "greatest(a.brand_family, b.brand_family) AS brand_b",
            "tickets",
            "(tickets / a.reach) / (b.reach / all_tickets) AS lift",
        )
    )


def _find_frequent_brands(
    ticket_brands: DataFrame, min_tickets: int, deferred_ids: list[int]
) -> DataFrame:
    """Return frequent brand families with an ``id``, ticket count and deferred-ticket bitmask."""
    bits = (
        F.when(F.col("ticket_id") == ticket_id, 1 << bit)
        for bit, ticket_id in enumerate(deferred_ids)
    )
    mask = F.bit_or(F.coalesce(*bits, F.lit(0)))
    return (
        ticket_brands.groupBy("brand_family")
        .agg(F.count("*").alias("reach"), mask.alias("set_aside"))
        .filter(F.col("reach") >= min_tickets)
        .withColumn("id", F.monotonically_increasing_id())
    )


def _count_pairs(ticket_brands: DataFrame, segment_brands: int) -> DataFrame:
    """Count tickets per pair of ids. ``brands`` is the size of a large ticket, otherwise null.

    Each id is replicated to every tile (``low``, ``high``) that includes its segment. A regular
    ticket is a single tile. Pairs stream into the partial aggregation and are never materialized.
    """
    tiles = (
        ticket_brands.withColumn(
            "segments", F.expr(f"nvl(ceil(brands / {segment_brands}), 1)")
        )
        .withColumn("own", F.expr("pmod(hash(id), segments)"))
        .withColumn("other", F.expr("explode(sequence(0, segments - 1))"))
        .selectExpr(
            "ticket_id",
            "id",
            "own",
            "least(own, other) AS low",
            "greatest(own, other) AS high",
        )
        .groupBy("ticket_id", "low", "high")
        .agg(
            F.expr("collect_list(IF(own = low, id, NULL)) AS low_ids"),
            F.expr("collect_list(IF(own = high, id, NULL)) AS high_ids"),
        )
    )
    return (
        tiles.withColumn("x", F.explode("low_ids"))
        .withColumn("y", F.explode("high_ids"))
        .filter("low < high OR x < y")
        .groupBy(F.least("x", "y").alias("a_id"), F.greatest("x", "y").alias("b_id"))
        .count()
    )
