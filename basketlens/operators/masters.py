"""Master data for departments, product families, items and stores."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Shorter codes are category headings; longer codes are sub-families.
FAMILY_CODE_LENGTH = 4


def get_latest_departments(history: DataFrame) -> DataFrame:
    """Return the latest snapshot per department code, breaking ties by highest ID, then names."""
    snapshot = F.struct("date_key", "dept_id", "dept_nm_lcl", "dept_nm_en", "div_id")
    latest = history.groupBy("dept_cd").agg(F.max(snapshot).alias("newest"))
    return latest.select(
        "newest.dept_id",
        "dept_cd",
        "newest.dept_nm_lcl",
        "newest.dept_nm_en",
        "newest.div_id",
    )


def families(family_source: DataFrame, strict: bool = False) -> DataFrame:
    """Return each family's combined code with its English and Chinese names.

    If ``strict`` is set, exclude category headings and sub-families.
    """
    family_df = family_source.select(
        F.concat("mstdpcd", "mstmscd").alias("family_code"),
        F.col("mstedesc").alias("family_name"),
        F.col("mstldesc").alias("family_chn_name"),
    )
    return (
        family_df.filter(F.length("family_code") == FAMILY_CODE_LENGTH)
        if strict
        else family_df
    )


def items(item_master: DataFrame) -> DataFrame:
    """Map the item master to the fact table's column names and derive ``family_code``."""
    return item_master.select(
        F.col("itmitmid").alias("item_id"),
        F.col("itmlbrand").alias("item_brand"),
        "itmebrand",
        "itmldesc",
        F.substring(F.concat("itmdpcd", "itmitmcd"), 1, FAMILY_CODE_LENGTH).alias(
            "family_code"
        ),
    )


def store_formats(store_master: DataFrame) -> DataFrame:
    """Return the format of each store in the store master."""
    return store_master.selectExpr(
        "stostocd AS store_code", "stoformat AS store_format"
    )
