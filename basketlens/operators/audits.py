"""Data quality checks for input issues that would distort values and labels."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlens.keys import CITY_ITEM_KEY
from basketlens.operators.ranking import compute_exact_quantiles
from basketlens.operators.sales import aggregate_totals
from basketlens.operators.skew import lookup_join
from basketlens.operators.values import VALUE_DECIMALS
from basketlens.operators.yardsticks import filter_non_null_city
from basketlens.sources.scratch import materialize


def find_master_data_gaps(
    lines: DataFrame,
    items: DataFrame,
    families: DataFrame,
    departments: DataFrame,
    stores: DataFrame,
) -> DataFrame:
    """Find codes on POS lines that are missing from master data or map to multiple parents."""
    unpivot_expr = """stack(
        4,
        'item', string(item_id), family_code,
        'family', family_code, NULL,
        'dept', dept_code, NULL,
        'store', store_code, city_code
    ) AS (kind, code, parent)"""
    usage_aggs = (
        F.sum("lines").alias("lines"),
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
    )
    codes = (
        lines.selectExpr(
            unpivot_expr,
            "1 AS lines",
            "trxn_date AS first_date",
            "trxn_date AS last_date",
        )
        .filter("code IS NOT NULL")
        .groupBy("kind", "code", "parent")
        .agg(*usage_aggs)
        .groupBy("kind", "code")
        .agg(*usage_aggs, F.count("parent").alias("parents"))
    )
    master_tables = (
        items.selectExpr("'item' AS kind", "string(item_id) AS code"),
        families.selectExpr("'family' AS kind", "family_code AS code"),
        departments.selectExpr("'dept' AS kind", "dept_cd AS code"),
        stores.selectExpr("'store' AS kind", "store_code AS code"),
    )
    master_codes = (
        reduce(DataFrame.unionByName, master_tables)
        .distinct()
        .withColumn("listed", F.lit(True))
    )
    problems_expr = """explode(array(
        IF(listed IS NULL, 'unknown_' || kind, NULL),
        IF(parents > 1 AND kind = 'item', 'item_in_several_families', NULL),
        IF(parents > 1 AND kind = 'store', 'store_in_several_cities', NULL)
    )) AS problem"""
    return (
        codes.join(master_codes, ["kind", "code"], "left")
        .selectExpr(problems_expr, "code", "lines", "first_date", "last_date")
        .filter("problem IS NOT NULL")
    )


def compute_score_coverage(
    sales: DataFrame,
    item_brands: DataFrame,
    families: DataFrame,
    amplitudes: DataFrame,
    name_scores: DataFrame,
) -> DataFrame:
    """Compute brand and family score coverage per department, as line counts and shares."""
    scored_items = lookup_join(
        item_brands,
        amplitudes.filter("amplitude IS NOT NULL"),
        ["brand_family"],
        "left_semi",
    ).selectExpr("item_id", "true AS brand_scored")
    scored_families = families.join(
        name_scores.filter("score IS NOT NULL"), "family_chn_name", "left_semi"
    ).selectExpr("family_code", "true AS family_scored")
    return (
        sales.groupBy("dept_code", "item_id", "family_code")
        .count()
        .transform(lookup_join, scored_items.distinct(), ["item_id"], "left")
        .transform(lookup_join, scored_families.distinct(), ["family_code"], "left")
        .groupBy("dept_code")
        .agg(
            F.sum("count").alias("lines"),
            F.expr("sum(IF(brand_scored, count, 0))").alias("brand_lines"),
            F.expr("sum(IF(family_scored, count, 0))").alias("family_lines"),
        )
        .withColumn("brand_share", F.expr("brand_lines / lines"))
        .withColumn("family_share", F.expr("family_lines / lines"))
    )


def find_max_price_outliers(sales: DataFrame, bargain_cutoff: float) -> DataFrame:
    """Find items whose max price in a city is so high that their median counts as a bargain."""
    priced_sales = filter_non_null_city(sales).filter("price IS NOT NULL")
    outliers = materialize(
        compute_exact_quantiles(
            priced_sales, CITY_ITEM_KEY, "price", parts=2, steps=[1, 2]
        )
        .groupBy(*CITY_ITEM_KEY, F.col("n").alias("lines"))
        .agg(
            F.max("quantile").alias("max_price"),
            F.min("quantile").alias("median_price"),
        )
        .withColumn(
            "median_amplitude",
            F.round(1 - F.try_divide("median_price", "max_price"), VALUE_DECIMALS),
        )
        .filter((F.col("max_price") > 0) & (F.col("median_amplitude") > bargain_cutoff))
    )
    card_counts = (
        lookup_join(priced_sales, outliers, CITY_ITEM_KEY, "left_semi")
        .groupBy(*CITY_ITEM_KEY)
        .agg(F.count_distinct("member_card").alias("cards"))
    )
    return outliers.join(card_counts, list(CITY_ITEM_KEY)).select(
        *CITY_ITEM_KEY,
        "lines",
        "cards",
        "max_price",
        "median_price",
        "median_amplitude",
    )


def reconcile_visits(lines: DataFrame, dashboard_feed: DataFrame) -> DataFrame:
    """Count visits (card, store, day) found in both feeds or in only one, per store and month."""
    pos_visits = lines.selectExpr(
        "member_card", "store_code", "trxn_date AS day", "true AS till"
    )
    dashboard_visits = dashboard_feed.selectExpr(
        "card_account AS member_card",
        "store_code",
        "ticket_date AS day",
        "false AS till",
    )
    return (
        pos_visits.unionByName(dashboard_visits)
        .filter(
            "member_card IS NOT NULL AND store_code IS NOT NULL AND day IS NOT NULL"
        )
        .groupBy("member_card", "store_code", "day")
        .agg(
            F.expr("bool_or(till) AS at_till"), F.expr("bool_or(NOT till) AS reported")
        )
        .groupBy("store_code", F.trunc("day", "month").alias("month_start"))
        .agg(
            F.expr("count_if(at_till AND reported) AS in_both"),
            F.expr("count_if(NOT reported) AS till_only"),
            F.expr("count_if(NOT at_till) AS dashboard_only"),
        )
    )


def summarize_resent_tickets(lines: DataFrame, sales: DataFrame) -> DataFrame:
    """Summarize member sales that arrived after their ticket's first load, per store."""
    ticket_key = ("store_code", "ticket_id")
    first_loads = lines.groupBy(*ticket_key).agg(F.min("load_time").alias("first_load"))
    return (
        lookup_join(
            aggregate_totals(sales, *ticket_key, "load_time"), first_loads, ticket_key
        )
        .withColumn("again", F.expr("load_time > first_load"))
        .groupBy("store_code")
        .agg(
            F.expr("sum(lines) AS lines"),
            F.expr("count(DISTINCT IF(again, ticket_id, NULL)) AS resent_tickets"),
            F.expr("sum(IF(again, lines, 0)) AS resent_lines"),
            F.expr(
                "CAST(sum(IF(again, sales_amt, NULL)) AS decimal(22,2)) AS resent_amt"
            ),
        )
        .withColumn("resent_share", F.expr("resent_lines / lines"))
    )


def find_shared_cards(
    sales: DataFrame, min_stores: int = 5, min_daily_tickets: int = 10
) -> DataFrame:
    """Find cards used in too many stores, or too often in one day, to belong to one household."""
    ticket_line_counts = materialize(
        sales.groupBy("member_card", "store_code", "trxn_date", "ticket_id").count()
    )
    card_totals = ticket_line_counts.groupBy("member_card").agg(
        F.count_distinct("store_code").alias("stores"),
        F.count_distinct("ticket_id").alias("tickets"),
        F.sum("count").alias("lines"),
    )
    daily_peaks = (
        ticket_line_counts.groupBy("member_card", "trxn_date")
        .agg(F.count_distinct("ticket_id").alias("day_tickets"))
        .groupBy("member_card")
        .agg(F.max("day_tickets").alias("peak_day_tickets"))
    )
    return (
        card_totals.join(daily_peaks, "member_card")
        .filter(
            (F.col("stores") >= min_stores)
            | (F.col("peak_day_tickets") >= min_daily_tickets)
        )
        .select("member_card", "stores", "tickets", "peak_day_tickets", "lines")
        .withColumn(
            "line_share",
            F.col("lines") / ticket_line_counts.select(F.sum("count")).scalar(),
        )
    )
