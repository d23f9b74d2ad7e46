"""The context passed to every job: Spark session, configuration, inputs and output location."""

from __future__ import annotations

from dataclasses import replace
from functools import cached_property
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.config import Config
from basketlens.operators import masters, sales
from basketlens.periods import Period
from basketlens.sources import catalog
from basketlens.sources.files import Location
from basketlens.sources.inputs import InputReader
from basketlens.sources.scratch import create_scratch_folder
from basketlens.sources.small_tables import collect_small_table
from basketlens.sources.tables import Table


class Run:
    """A run context that binds a configuration to a Spark session."""

    def __init__(
        self, spark: SparkSession, config: Config, inputs: InputReader | None = None
    ):
        if config.database and not (
            config.session_catalog or catalog.is_persistent(spark)
        ):
            raise ValueError(
                f"tables published in {config.database} would vanish with this session: "
                "set spark.sql.catalogImplementation=hive, or allow it with session_catalog"
            )
        self.spark = spark
        self.config = config
        self.inputs = inputs or InputReader(spark, config)
        self.output = (
            Location(spark, config.output)
            if config.output
            else create_scratch_folder(spark)
        )

    def with_settings(self, **overrides: Any) -> Run:
        """Return a run with the same inputs and output, overriding rules, window or periods."""
        return Run(
            self.spark,
            replace(self.config, output=self.output.uri, **overrides),
            self.inputs,
        )

    def table(self, name: str) -> Table:
        """Return a handle to the named output table, which may not exist yet."""
        database = self.config.database
        return Table(self.output / name, f"{database}.{name}" if database else None)

    def sales_among(self, lines: DataFrame, *item_columns: str) -> DataFrame:
        """Filter till lines to valid member sales using the run's rules and window."""
        if self.config.sales.listed_families:
            item_columns += ("family_code",)
        valid_sales = sales.clean_member_sales(
            lines, self.config.sales, self.config.window
        )
        return (
            sales.with_item_columns(valid_sales, self.items, *item_columns)
            if item_columns
            else valid_sales
        )

    def clean_sales_among(self, lines: DataFrame, *extra_columns: str) -> DataFrame:
        """Return member sales in the clean fact table schema, with item brands and description."""
        enriched_sales = self.sales_among(lines, *sales.ITEM_TEXTS)
        return enriched_sales.selectExpr(*sales.CLEAN_COLUMNS, *extra_columns)

    @cached_property
    def sales(self) -> DataFrame:
        return self.sales_among(self.inputs["till_lines"])

    @cached_property
    def families(self) -> DataFrame:
        return masters.families(
            self.inputs["family_source"], self.config.strict_families
        )

    @cached_property
    def departments(self) -> DataFrame:
        return masters.get_latest_departments(self.inputs["dept_history"])

    @cached_property
    def items(self) -> DataFrame:
        return masters.items(self.inputs["item_master"])

    @cached_property
    def store_formats(self) -> DataFrame:
        return masters.store_formats(self.inputs["store_master"])

    @cached_property
    def rated_amplitudes(self) -> DataFrame:
        """The buyers' brand ratings, with columns matching the learned amplitudes."""
        ratings = self.inputs["brand_ratings"]
        return ratings.selectExpr("brand_family", "double(rating) AS amplitude")

    @cached_property
    def rated_names(self) -> DataFrame:
        """The buyers' family ratings, with columns matching the learned scores."""
        ratings = self.inputs["family_ratings"]
        return ratings.selectExpr("family_chn_name", "double(rating) AS score")

    @cached_property
    def periods(self) -> tuple[Period, ...]:
        """The configured periods, falling back to the ``report_periods`` input."""
        if self.config.periods:
            return self.config.periods
        rows = collect_small_table(self.inputs["report_periods"], "report periods")
        return tuple(Period(*row) for row in sorted(rows))

    def anchor_pairs(self, axis: str) -> list[tuple[str, str]]:
        """Return the (low, high) anchor word pairs that define the axis."""
        pairs = self.inputs["anchor_pairs"].filter(F.col("axis") == axis)
        return sorted(
            (row.low_word, row.high_word)
            for row in collect_small_table(pairs, "anchor pairs")
        )
