"""Reports on label assignment and purchase behaviour by segment.

``labels`` is the label table. ``shoppers`` has one row per card and store, as returned by
:func:`basketlens.operators.segments.get_shopper_labels`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketlens.config import SegmentRules
from basketlens.functions.numbers import fraction_sort_key, share_of_group
from basketlens.functions.text import ends_in_digit
from basketlens.keys import SHOPPER_KEY
from basketlens.operators.segments import (
    FLAGS,
    LABELS,
    OTHERS_LABEL,
    label_or_others,
    with_shopper_label,
)
from basketlens.operators.skew import lookup_join, estimate_task_count
from basketlens.sources.scratch import materialize


def find_unlabelled_shoppers(
    sales: DataFrame, labels: DataFrame, rules: SegmentRules
) -> DataFrame:
    """Return shoppers who have purchases but no label, with the reason none was assigned."""
    buyers = sales.groupBy(*SHOPPER_KEY).agg(
        F.count_distinct("ticket_id").alias("tickets"),
        F.sum("sales_amt").alias("sales_amt"),
        F.count("city_code").alias("city_lines"),
    )
    # The join sorts both sides, so count the buyers to bound the number of rows per task.
    buyers = materialize(buyers)
    num_partitions = estimate_task_count(buyers)
    by_shopper = labels.repartition(num_partitions, *SHOPPER_KEY).groupBy(*SHOPPER_KEY)
    label_status = by_shopper.agg(
        F.bool_or(F.isnotnull("label")).alias("labelled"),
        F.bool_or(F.greatest(*FLAGS)).alias("flagged"),
    )
    reason = (
        F.when(F.col("city_lines") == 0, "no_city")
        .when(
            F.lit(rules.digit_cards_only) & ~ends_in_digit("member_card"), "card_tail"
        )
        .when(F.isnull("flagged"), "excluded_store")
        .when(F.col("flagged"), "outscored")
        .otherwise("no_flag")
    )
    return (
        buyers.repartition(num_partitions, *SHOPPER_KEY)
        .join(label_status, list(SHOPPER_KEY), "left")
        .filter("labelled IS NOT TRUE")
        .select(*SHOPPER_KEY, reason.alias("reason"), "tickets", "sales_amt")
    )


def profile_labels(sales: DataFrame, shoppers: DataFrame) -> DataFrame:
    """Aggregate shopper count, ticket count, spend and discount usage per label."""
    discount_expr = "nvl(coupon_disc, 0) + nvl(promo_disc, 0) + nvl(mpsp_disc, 0)"
    buyers = sales.groupBy(*SHOPPER_KEY).agg(
        F.count_distinct("ticket_id").alias("tickets"),
        F.expr("sum(nvl(sales_amt, 0))").alias("sales_amt"),
        F.expr(f"sum({discount_expr})").alias("discount_amt"),
    )
    amount_aggs = (
        F.sum(c).cast("decimal(22,2)").alias(c) for c in ("sales_amt", "discount_amt")
    )
    return (
        with_shopper_label(buyers, shoppers)
        .groupBy("label")
        .agg(
            F.count("*").alias("shoppers"),
            F.sum("tickets").alias("tickets"),
            *amount_aggs,
        )
        .selectExpr(
            "*",
            "double(sales_amt) / tickets AS amt_per_ticket",
            "try_divide(double(discount_amt), double(sales_amt + discount_amt)) AS discount_share",
        )
    )


def compute_store_mix(shoppers: DataFrame, store_formats: DataFrame) -> DataFrame:
    """Compute each label's share of a store's shoppers and its ratio to the chain-wide share."""
    counts = materialize(
        shoppers.groupBy("store_code", "label").agg(F.count("*").alias("shoppers"))
    )
    label_total = F.sum("shoppers").over(Window.partitionBy("label"))
    chain_share = label_total / counts.select(F.sum("shoppers")).scalar()
    return (
        counts.join(store_formats, "store_code", "left")
        .select("store_code", "label", "store_format", "shoppers")
        .withColumn("share", share_of_group("shoppers", "store_code"))
        .withColumn("chain_index", F.col("share") / chain_share)
    )


def count_flag_overlap(labels: DataFrame) -> DataFrame:
    """Count rows by flag combination and assigned label."""
    counts = labels.groupBy(*FLAGS, label_or_others()).agg(
        F.count("*").alias("member_rows")
    )
    return counts.withColumn(
        "share", F.col("member_rows") / labels.select(F.count("*")).scalar()
    )


def count_label_transitions(
    earlier_shoppers: DataFrame, later_shoppers: DataFrame
) -> DataFrame:
    """Count shoppers per label transition, using ``absent`` for those missing from one side."""
    from_labels = earlier_shoppers.selectExpr(*SHOPPER_KEY, "label AS from_label")
    to_labels = later_shoppers.selectExpr(*SHOPPER_KEY, "label AS to_label")
    return (
        from_labels.join(to_labels, list(SHOPPER_KEY), "full")
        .fillna("absent", ["from_label", "to_label"])
        .groupBy("from_label", "to_label")
        .agg(F.count("*").alias("shoppers"))
        .withColumn("share", share_of_group("shoppers", "from_label"))
    )


def compute_label_agreement(shopper_runs: DataFrame) -> DataFrame:
    """Return each shopper's most frequent label and the share of runs that assigned it.

    Ties are broken by label precedence.
    """
    label_names = [*LABELS, OTHERS_LABEL]
    votes = F.array(*(F.count_if(F.col("label") == label) for label in label_names))
    shopper_votes = shopper_runs.groupBy(*SHOPPER_KEY).agg(
        F.count("*").alias("runs"), votes.alias("votes")
    )
    max_votes = F.array_max("votes")
    return shopper_votes.select(
        *SHOPPER_KEY,
        _argmax_name("votes", label_names).alias("label"),
        "runs",
        max_votes.alias("agreeing_runs"),
        F.size(F.array_remove("votes", 0)).alias("labels_seen"),
        (max_votes / F.col("runs")).alias("stability"),
    )


def get_primary_labels(labels: DataFrame) -> DataFrame:
    """Return the label with the most tickets for each card, breaking ties by label precedence."""
    ticket_aggs = (
        F.sum(F.when(F.col("label") == label, F.col("ticket_num"))) for label in LABELS
    )
    card_totals = labels.groupBy("member_card").agg(
        F.count_distinct("store_code").cast("int").alias("stores"),
        F.array(*ticket_aggs).alias("label_tickets"),
        F.sum("ticket_num").alias("all_tickets"),
    )
    return card_totals.select(
        "member_card",
        "stores",
        F.size(F.array_compact("label_tickets")).alias("label_count"),
        _argmax_name("label_tickets", LABELS).alias("main_label"),
        (F.array_max("label_tickets") / F.col("all_tickets")).alias("ticket_share"),
    )


def find_top_brands_by_lift(
    sales: DataFrame,
    item_brands: DataFrame,
    shoppers: DataFrame,
    top_n: int = 20,
    min_buyers: int = 5,
) -> DataFrame:
    """Return each label's top brand families, ranked by lift relative to all shoppers."""
    shopper_brands = (
        lookup_join(sales, item_brands, ["item_id"])
        .select(*SHOPPER_KEY, "brand_family")
        .distinct()
    )
    lift_window = Window.partitionBy("label").orderBy(
        fraction_sort_key(F.col("buyers"), F.col("all_buyers")).desc(),
        F.desc("buyers"),
        "brand_family",
    )
    top_brands = (
        lookup_join(shopper_brands, shoppers, SHOPPER_KEY)
        .groupBy("label", "brand_family")
        .agg(F.count("*").alias("buyers"))
        .withColumn(
            "all_buyers", F.sum("buyers").over(Window.partitionBy("brand_family"))
        )
        .filter(F.col("buyers") >= min_buyers)
        .withColumn("position", F.row_number().over(lift_window))
        .filter(F.col("position") <= top_n)
    )
    label_counts = shoppers.groupBy("label").agg(F.count("*").alias("label_shoppers"))
    baseline_rate = F.col("all_buyers") / shoppers.select(F.count("*")).scalar()
    lift = F.expr("buyers / label_shoppers") / baseline_rate
    return top_brands.join(label_counts, "label").select(
        "label", "position", "brand_family", "buyers", lift.alias("lift")
    )


def summarize_shopping_hours(sales: DataFrame, shoppers: DataFrame) -> DataFrame:
    """Aggregate tickets and sales by label, day of week and hour."""
    visits = (
        sales.filter("trxn_time IS NOT NULL")
        .groupBy(
            *SHOPPER_KEY,
            "ticket_id",
            "day_of_week",
            F.hour("trxn_time").alias("hour_of_day"),
        )
        .agg(F.sum("sales_amt").alias("sales_amt"))
    )
    return (
        with_shopper_label(visits, shoppers)
        .groupBy("label", "day_of_week", "hour_of_day")
        .agg(
            F.count_distinct("ticket_id").alias("tickets"),
            F.sum("sales_amt").cast("decimal(22,2)").alias("sales_amt"),
        )
        .withColumn("ticket_share", share_of_group("tickets", "label"))
    )


def _argmax_name(array_col: str, names: Sequence[str]) -> Column:
    """Return the name at the index of the array's first maximum, or null for an all-null array."""
    max_position = F.array_position(array_col, F.array_max(array_col)).cast("int")
    return F.get(F.lit(list(names)), max_position - 1)
