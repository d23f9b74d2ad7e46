"""Validate and clean raw point-of-sale lines to produce member sales."""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketlens.config import SalesRules
from basketlens.functions.dates import time_of_day, in_date_range
from basketlens.operators.skew import lookup_join
from basketlens.periods import DateRange

KEPT = "kept"

ITEM_TEXTS = ("item_brand", "itmebrand", "itmldesc")
CLEAN_COLUMNS = (
    "ticket_id",
    "store_code",
    "territory_code",
    "city_code",
    "trxn_time",
    "month_key",
    "day_of_week",
    "time_of_day",
    "item_id",
    "sub_id",
    "dept_code",
    "family_code",
    "member_card",
    "selling_price",
    "sales_qty",
    "coupon_disc",
    "promo_disc",
    "mpsp_disc",
    "ext_amt",
    "sales_amt",
    *ITEM_TEXTS,
    "price",
    "date_key",
)


def clean_member_sales(
    lines: DataFrame, rules: SalesRules, date_range: DateRange = DateRange()
) -> DataFrame:
    """Filter to valid lines in the date range and add unit price paid, weekday and time of day.

    Supports batch and streaming input. The result is the cleaned fact table without the item text
    columns, which most jobs do not need.
    """
    is_valid = reduce(operator.and_, _validation_checks(rules, date_range).values())
    return lines.filter(is_valid).withColumns(
        {
            "day_of_week": F.dayofweek("trxn_time"),
            "time_of_day": time_of_day("trxn_time"),
            "price": F.expr("try_divide(double(sales_amt), double(sales_qty))"),
        }
    )


def with_item_columns(sales: DataFrame, items: DataFrame, *columns: str) -> DataFrame:
    """Add or replace ``columns`` with values from the item master; unmatched items get nulls."""
    return lookup_join(
        sales.drop(*columns), items.select("item_id", *columns), ["item_id"], "left"
    )


def with_outcome(
    lines: DataFrame, rules: SalesRules, date_range: DateRange
) -> DataFrame:
    """Add ``outcome``: the rejection reason of the first failed validation check, or ``kept``."""
    rejection_reasons = (
        F.when(~condition.eqNullSafe(True), reason)
        for reason, condition in _validation_checks(rules, date_range).items()
    )
    return lines.withColumn("outcome", F.coalesce(*rejection_reasons, F.lit(KEPT)))


def aggregate_totals(lines: DataFrame, *keys: Column | str) -> DataFrame:
    """Count ``lines`` and sum ``sales_amt`` per group."""
    return lines.groupBy(*keys).agg(
        F.count("*").alias("lines"), F.sum("sales_amt").alias("sales_amt")
    )


def _validation_checks(rules: SalesRules, date_range: DateRange) -> dict[str, Column]:
    """Return the conditions a line must pass, keyed by rejection reason. A null result fails."""
    checks = {
        "outside_window": in_date_range("trxn_date", date_range),
        "no_account": F.isnotnull("member_account"),
        "no_card": F.isnotnull("member_card"),
        "department": _is_not_in("dept_code", rules.excluded_departments),
        "bulk": F.isnull("bp_flag"),
        "quantity": F.col("sales_qty") > 0,
        "pos_group": _is_not_in("pos_group", rules.excluded_pos_groups),
    }
    if rules.cities:
        checks["city"] = F.col("city_code").isin(*rules.cities)
    if rules.year is not None:
        checks["year"] = F.col("year_key") == str(rules.year)
    return checks


def _is_not_in(column: str, excluded: tuple) -> Column:
    return F.isnotnull(column) & ~F.col(column).isin(*excluded)
