"""Suggest anchor pairs for the finest axis based on actual brand prices."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlens.functions.numbers import fraction_sort_key


def find_price_extremes(
    sales: DataFrame, item_detail: DataFrame, min_lines: int
) -> DataFrame:
    """Return each family's lowest- and highest-priced brand families with enough sales lines."""
    join_keys = ["item_id", "family_code"]
    totals = [
        F.sum(column).alias(column) for column in ("lines", "sales_amt", "sales_qty")
    ]
    brands = item_detail.filter("brand_family IS NOT NULL").select(
        *join_keys, "brand_family"
    )
    candidates = (
        sales.filter("sales_amt IS NOT NULL")
        .withColumn("lines", F.lit(1))
        .groupBy(*join_keys)
        .agg(*totals)
        .join(brands, join_keys)
        .groupBy("family_code", "brand_family")
        .agg(*totals)
        .filter(F.col("lines") >= min_lines)
        .withColumn("price", F.expr("double(sales_amt) / double(sales_qty)"))
    )
    amount_cents = F.col("sales_amt") * 100
    qty_thousandths = F.col("sales_qty") * 1000
    price_asc = fraction_sort_key(amount_cents, qty_thousandths)
    price_desc = fraction_sort_key(-amount_cents, qty_thousandths)
    brand_price = F.struct("brand_family", "price", price_asc.alias("exact_price"))
    extremes = candidates.groupBy("family_code").agg(
        F.count("*").alias("candidates"),
        F.min_by(brand_price, F.struct(price_asc, "brand_family")).alias("low"),
        F.min_by(brand_price, F.struct(price_desc, "brand_family")).alias("high"),
    )
    return extremes.filter("low.exact_price != high.exact_price").selectExpr(
        "family_code",
        "candidates",
        "low.brand_family AS low_word",
        "low.price AS low_price",
        "high.brand_family AS high_word",
        "high.price AS high_price",
    )
