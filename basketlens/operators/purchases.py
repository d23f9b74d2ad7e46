"""Prepare sales lines for metric calculation by adding deduplication flags and item statistics.

Both steps need lines co-located by item, so they share one shuffle, and the large table of
statistics per city and item is never built or joined. The few hot items that are too large for one
task, such as carrier bags, take a separate path: their statistics are aggregated and their lines
are repartitioned by ticket.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from basketlens.keys import CITY_ITEM_KEY, CITY_SHOPPER_KEY, SHOPPER_KEY
from basketlens.operators import yardsticks
from basketlens.operators.skew import lookup_join, get_shuffle_partitions
from basketlens.sources.scratch import materialize

# Columns of the cleaned sales needed to compute shopper values and item statistics.
LINE_COLUMNS = (
    *CITY_SHOPPER_KEY,
    "ticket_id",
    "item_id",
    "dept_code",
    "family_code",
    "sales_qty",
    "price",
)

# Two windows use these columns in this order so that they share one sort.
_CITY_TICKET_KEY = ("ticket_id", "item_id", "city_code")
_QUANTITY_DEDUP_KEY = (*SHOPPER_KEY, "dept_code", "thousandths")

_PURCHASE_COLUMNS = (
    *CITY_SHOPPER_KEY,
    "ticket_id",
    "item_id",
    "family_code",
    "thousandths / 1000 AS quantity",
    "price",
    "max_price",
    "unit_quantity",
    "disc_weight",
    "portions_per_unit",
    "once_for_finest",
    "once_for_pleasure",
    # When max_price is 0 no line is discounted, so price is left out of the deduplication key.
    "IF(max_price = 0, once_per_quantity, once_per_price) AS once_for_discount",
)


def purchases(
    sales: DataFrame,
    hot_items: list[int],
    own_city: bool = False,
    item_columns: DataFrame | None = None,
    partitions: tuple[int, int] | None = None,
) -> DataFrame:
    """Return sales lines with a non-null city, enriched with item statistics computed from them.

    ``once_for_discount``, ``once_for_finest`` and ``once_for_pleasure`` flag one line in each group
    of duplicates for that metric. ``portions_per_unit`` is the reciprocal of the typical quantity:
    for the line's city if ``own_city`` is set, otherwise summed over all cities selling the item.
    ``item_columns`` holds extra columns to join, with one row per ``item_id``. ``partitions``
    gives the partition counts for regular and hot lines; see ``skew.plan_partitions``.
    """
    num_partitions, num_hot_partitions = (
        partitions or (get_shuffle_partitions(sales),) * 2
    )
    lines = yardsticks.filter_non_null_city(sales).selectExpr(*LINE_COLUMNS)
    is_hot = F.col("item_id").isin(*hot_items)
    flagged = _mark_first_occurrences(
        lines.filter(~is_hot).repartition(num_partitions, "item_id"), own_city
    )
    regular_df = _with_partition_local_stats(flagged, own_city).selectExpr(
        *_PURCHASE_COLUMNS
    )
    if item_columns is not None:
        # Use the same partition count on both sides, or Spark might reshuffle the lines.
        regular_df = regular_df.join(
            item_columns.repartition(num_partitions, "item_id"), "item_id", "left"
        )
    if not hot_items:
        return regular_df
    hot_lines = materialize(lines.filter(is_hot))
    hot_stats = materialize(
        yardsticks.compute_item_city_stats_repartitioned(hot_lines, num_hot_partitions)
    )
    hot_df = _build_purchases_from_stats(
        hot_lines, hot_stats, own_city, num_hot_partitions
    )
    if item_columns is not None:
        hot_df = lookup_join(hot_df, item_columns.filter(is_hot), ["item_id"], "left")
    return regular_df.unionByName(hot_df)


def _build_purchases_from_stats(
    lines: DataFrame, stats: DataFrame, own_city: bool, num_partitions: int
) -> DataFrame:
    """Build purchase rows from arbitrarily skewed lines by joining precomputed item statistics."""
    # Deduplicate after the shuffle; doing it before would hold a whole file split in one task.
    deduplicated = lines.repartition(
        num_partitions, "ticket_id", "item_id", *SHOPPER_KEY
    ).distinct()
    flagged = _mark_first_occurrences(deduplicated, own_city)
    stats = _with_portions(stats, own_city, once_per_city=F.lit(True))
    return lookup_join(flagged, stats, CITY_ITEM_KEY).selectExpr(*_PURCHASE_COLUMNS)


def _mark_first_occurrences(lines: DataFrame, own_city: bool) -> DataFrame:
    """Flag one line in each group of duplicates within a shopper, ticket and item.

    The finest metric deduplicates on that key alone. The pleasure metric adds department, quantity
    and family to the key; the discount metric adds city, department, quantity and price.
    """
    pleasure_cols = [
        "dept_code",
        "thousandths",
        "family_code",
        *(["city_code"] if own_city else []),
    ]
    purchase_window = Window.partitionBy("ticket_id", "item_id", *SHOPPER_KEY).orderBy(
        *pleasure_cols
    )
    price_window = Window.partitionBy(*_CITY_TICKET_KEY, *_QUANTITY_DEDUP_KEY).orderBy(
        "price"
    )
    return (
        # Integer thousandths are as exact as decimal quantities, and far faster to sort and sum.
        lines.withColumn(
            "thousandths", F.expr("bigint(rint(double(sales_qty) * 1000))")
        )
        .withColumn("once_for_finest", _is_first(purchase_window))
        .withColumn("once_for_pleasure", _is_first_in_rank(purchase_window))
        .withColumn("once_per_quantity", _is_first(price_window))
        .withColumn("once_per_price", _is_first_in_rank(price_window))
    )


def _with_partition_local_stats(flagged: DataFrame, own_city: bool) -> DataFrame:
    """Add the ``yardsticks.item_city_stats`` columns to each line without a shuffle.

    Cards and tickets are numbered in one pass, and the maximum of each is its distinct count.
    """
    ticket_window = Window.partitionBy(*_CITY_TICKET_KEY).orderBy(
        *_QUANTITY_DEDUP_KEY, "price"
    )
    city_item_window = Window.partitionBy("item_id", "city_code")
    running_window = city_item_window.orderBy("member_card").rowsBetween(
        Window.unboundedPreceding, 0
    )
    running_counts = {
        "card_number": F.dense_rank().over(running_window),
        "ticket_number": F.count_if("once_per_ticket").over(running_window),
    }
    stats = {
        "max_price": F.max("price").over(city_item_window),
        "tickets_num": F.max("ticket_number").over(city_item_window),
        "member_card_num": F.max("card_number").over(city_item_window),
        "total_num": F.sum("thousandths").over(city_item_window) / 1000,
    }
    return (
        flagged.withColumn("once_per_ticket", _is_first(ticket_window))
        .withColumns(running_counts)
        .withColumns(stats)
        .transform(yardsticks.with_avg_quantity_and_weight)
        .transform(
            _with_portions, own_city, F.expr("once_per_ticket AND ticket_number = 1")
        )
    )


def _with_portions(rows: DataFrame, own_city: bool, once_per_city: Column) -> DataFrame:
    portions = 1 / F.col("unit_quantity")
    if not own_city:
        portions = F.sum(F.when(once_per_city, portions)).over(
            Window.partitionBy("item_id")
        )
    return rows.withColumn("portions_per_unit", portions)


def _is_first(window: WindowSpec) -> Column:
    return F.row_number().over(window) == 1


def _is_first_in_rank(window: WindowSpec) -> Column:
    return F.row_number().over(window) == F.rank().over(window)
