"""Brand families: an item's brand, listed or induced from its description, within its family.

Descriptions usually begin with the brand. Items in the same family whose descriptions share a
two-character prefix (``head``) are assumed to have the same brand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlens.functions.text import common_prefix
from basketlens.operators.skew import lookup_join

PREFIX_LENGTH = 2
BRAND_GROUP_KEY = ("family_code", "head")


def sold_items(sales: DataFrame, items: DataFrame) -> DataFrame:
    """Return sold items that have a description, once per family they were sold under."""
    item_families = (
        sales.filter("family_code IS NOT NULL")
        .selectExpr("item_id", "family_code")
        .distinct()
    )
    return item_families.join(_with_prefix(items).drop("family_code"), "item_id")


def filter_described_items(items: DataFrame) -> DataFrame:
    """Return items that have a family and a description, whether or not they were sold."""
    return _with_prefix(items).filter("family_code IS NOT NULL")


def item_detail(described_items: DataFrame, families: DataFrame) -> DataFrame:
    """Join items to each of their family's names and add the induced brand and brand family.

    The induced brand is the description prefix, plus the third character if the whole group shares
    it. It is the fallback when the listed brand is null or empty.
    """
    groups = described_items.groupBy(*BRAND_GROUP_KEY).agg(
        F.expr("min(third) = max(third) AS agreed")
    )
    names = families.selectExpr("family_code", "family_chn_name").distinct()
    joined = lookup_join(
        lookup_join(described_items, groups, BRAND_GROUP_KEY),
        names,
        ["family_code"],
        "left",
    )
    return joined.selectExpr(
        "*", "IF(agreed, head || third, head) AS induced_brand"
    ).selectExpr(
        "item_id",
        "item_brand",
        "itmldesc",
        "family_code",
        "family_chn_name",
        "induced_brand",
        "item_brand || '_' || family_chn_name AS listed_brand_family",
        "nvl(nullif(item_brand, ''), induced_brand) || '_' || family_chn_name AS brand_family",
    )


def get_item_brand_families(detail: DataFrame) -> DataFrame:
    """Return the distinct pairs of ``item_id`` and non-null ``brand_family``."""
    return (
        detail.filter("brand_family IS NOT NULL")
        .select("item_id", "brand_family")
        .distinct()
    )


def find_longest_brand_prefixes(
    described_items: DataFrame, max_length: int = 11
) -> DataFrame:
    """Find the longest common description prefix per family and ``head``, up to ``max_length``.

    A prefix shared by the lexicographic min and max is shared by every description between them.
    """
    prefix = F.substring("itmldesc", 1, max_length)
    groups = described_items.groupBy(*BRAND_GROUP_KEY).agg(
        F.count("*").alias("items"),
        F.min(prefix).alias("first"),
        F.max(prefix).alias("last"),
    )
    brand = common_prefix(F.col("first"), F.col("last"))
    return groups.select(*BRAND_GROUP_KEY, "items", brand.alias("induced_brand"))


def compute_induction_accuracy(detail: DataFrame) -> DataFrame:
    """Compute how often induced brands match listed brands exactly or by prefix, per family."""
    listed = F.col("item_brand")
    induced = F.col("induced_brand")
    is_exact_match = induced == listed
    is_prefix_match = (induced != "") & (
        listed.startswith(induced) | induced.startswith(listed)
    )
    return (
        detail.filter(listed != "")
        .select("item_id", "family_code", listed, induced)
        .distinct()
        .groupBy("family_code")
        .agg(
            F.count("*").alias("items"),
            F.count_if(is_exact_match).alias("exact_items"),
            F.count_if(is_prefix_match & ~is_exact_match).alias("prefix_items"),
            F.count_if(~is_prefix_match).alias("wrong_items"),
        )
        .withColumn("accuracy", F.expr("exact_items / items"))
    )


def _with_prefix(items: DataFrame) -> DataFrame:
    """Extract the prefix early so that brand-only jobs never shuffle full descriptions."""
    return items.filter("itmldesc IS NOT NULL").selectExpr(
        "item_id",
        "item_brand",
        "itmldesc",
        "family_code",
        f"left(itmldesc, {PREFIX_LENGTH}) AS head",
        f"substring(itmldesc, {PREFIX_LENGTH + 1}, 1) AS third",
    )
