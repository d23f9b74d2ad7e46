"""Merge the names of a family's imported and domestic variants, and of all cuts of a meat."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlens.config import NameRules
from basketlens.functions.text import suffixes
from basketlens.operators.skew import lookup_join
from basketlens.sources.scratch import materialize


def merge_family_names(
    sales: DataFrame, families: DataFrame, departments: DataFrame, rules: NameRules
) -> DataFrame:
    """Return ``new_family_name`` for each sold family, per family name and department name.

    A name that ends in a meat maps to that meat. Otherwise, a name that ends in the suffix of an
    imported family in its department maps to ``department|suffix``, using the longest match. Other
    names are unchanged. Bracketed remarks are ignored when comparing names.
    """
    family_departments = sales.selectExpr(
        "family_code", "dept_code AS dept_cd"
    ).distinct()
    sold_families = materialize(
        family_departments.join(families, "family_code")
        .join(departments, "dept_cd")
        .select("family_code", "family_chn_name", "dept_nm_lcl")
        .distinct()
        .withColumn(
            "cleaned_name",
            F.regexp_replace("family_chn_name", rules.remark_pattern, ""),
        )
    )
    name = F.col("cleaned_name")
    matched = (
        sold_families.withColumn("ending", F.explode_outer(suffixes(name)))
        .join(
            _extract_import_groups(sold_families, rules),
            ["dept_nm_lcl", "ending"],
            "left",
        )
        .groupBy(*sold_families.columns)
        .agg(F.max_by("import_group", F.length("import_group")).alias("import_group"))
    )
    meat_cases = (F.when(name.endswith(meat), meat) for meat in rules.meats)
    merged_name = F.coalesce(*meat_cases, "import_group", "family_chn_name")
    return matched.select(*sold_families.columns, merged_name.alias("new_family_name"))


def with_merged_names(detail: DataFrame, merged_names: DataFrame) -> DataFrame:
    """Left join ``new_family_name`` to item detail by family, repeating a row for each match."""
    names = merged_names.select("family_code", "new_family_name")
    return lookup_join(detail, names, ["family_code"], "left").select(
        *detail.columns, "new_family_name"
    )


def _extract_import_groups(sold_families: DataFrame, rules: NameRules) -> DataFrame:
    """Extract the family name suffixes that follow the import marker, per department name."""
    suffix = F.split_part("cleaned_name", F.lit(rules.import_marker), F.lit(2))
    return (
        sold_families.filter(F.col("cleaned_name").contains(rules.import_marker))
        .select("dept_nm_lcl", suffix.alias("ending"))
        .filter(~F.col("ending").isin(*rules.general_endings))
        .distinct()
        .withColumn("import_group", F.concat("dept_nm_lcl", F.lit("|"), "ending"))
    )
