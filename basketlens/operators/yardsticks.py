"""Baseline statistics for scoring purchases: item price, item quantity and brand rarity."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from basketlens.functions.sketches import distinct_sketch
from basketlens.keys import CITY_ITEM_KEY
from basketlens.operators.skew import lookup_join, estimate_task_count


def filter_non_null_city(sales: DataFrame) -> DataFrame:
    """Drop sales lines with a null city, which cannot be compared with a city baseline."""
    return sales.filter("city_code IS NOT NULL")


def item_city_stats(sales: DataFrame) -> DataFrame:
    """Compute max price, distinct ticket and card counts, and quantity sold per city and item."""
    return _aggregate_item_city_stats(sales, F.count_distinct)


def compute_item_city_stats_repartitioned(
    sales: DataFrame, num_partitions: int
) -> DataFrame:
    """Compute item statistics per city, repartitioning by ticket and by card to handle skew.

    Tickets and cards rarely repeat within an item, so partial aggregation before the shuffle
    would hold two entries in memory for nearly every row of a file split.
    """

    def repartition_and_group(column: str) -> GroupedData:
        return (
            filter_non_null_city(sales)
            .repartition(num_partitions, *CITY_ITEM_KEY, column)
            .groupBy(*CITY_ITEM_KEY)
        )

    sales_stats = repartition_and_group("ticket_id").agg(
        F.max("price").alias("max_price"),
        F.count_distinct("ticket_id").alias("tickets_num"),
        F.sum("sales_qty").alias("total_num"),
    )
    card_counts = repartition_and_group("member_card").agg(
        F.count_distinct("member_card").alias("member_card_num")
    )
    return with_avg_quantity_and_weight(
        sales_stats.join(card_counts, list(CITY_ITEM_KEY))
    )


def compute_item_city_stats_approx(sales: DataFrame) -> DataFrame:
    """Compute item statistics per city with HLL distinct counts to avoid shuffling every ticket."""
    return _aggregate_item_city_stats(
        sales, lambda column: F.hll_sketch_estimate(distinct_sketch(column))
    )


def with_avg_quantity_and_weight(stats: DataFrame) -> DataFrame:
    """Add the average quantity per ticket and a weight logarithmic in the number of buyers."""
    return stats.withColumns(
        {
            "unit_quantity": F.expr("double(total_num) / tickets_num"),
            "disc_weight": F.expr("log10(member_card_num + 1)"),
        }
    )


def compute_brand_family_weights(
    sales: DataFrame, item_brands: DataFrame, num_partitions: int | None = None
) -> DataFrame:
    """Compute each brand family's distinct ticket count and inverse log-frequency weight.

    Brand families rarely repeat within a ticket, so partial aggregation before the shuffle would
    hold nearly all input rows in memory. Rows are therefore repartitioned first. By default
    ``num_partitions`` is estimated from the row count; passing it saves a scan.
    """
    valid_sales = filter_non_null_city(sales)
    brand_tickets = lookup_join(valid_sales, item_brands, ["item_id"]).select(
        "brand_family", "ticket_id"
    )
    repartitioned = brand_tickets.repartition(
        num_partitions or estimate_task_count(valid_sales), *brand_tickets.columns
    )
    ticket_counts = repartitioned.groupBy("brand_family").agg(
        F.count_distinct("ticket_id").alias("ticket_num")
    )
    return ticket_counts.withColumn("weight", F.expr("1 / log10(ticket_num + 1)"))


def _aggregate_item_city_stats(
    sales: DataFrame, count_distinct: Callable[[str], Column]
) -> DataFrame:
    return with_avg_quantity_and_weight(
        filter_non_null_city(sales)
        .groupBy(*CITY_ITEM_KEY)
        .agg(
            F.max("price").alias("max_price"),
            count_distinct("ticket_id").alias("tickets_num"),
            count_distinct("member_card").alias("member_card_num"),
            F.sum("sales_qty").alias("total_num"),
        )
    )
