"""The labelling pipeline computed directly from the inputs, for analyses without stored tables."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame

from basketlens.config import Embedding
from basketlens.operators import axes, baskets, brands, grades, segments, values
from basketlens.periods import DateRange
from basketlens.plans.run import Run
from basketlens.sources.scratch import materialize


class DerivedTables:
    """Lazily computed pipeline tables, using amplitudes and family scores from the buyers' ratings.

    Sales are never materialized: each consumer scans only the columns it needs from the till lines.
    Reused results that are much smaller than the sales are materialized once.
    """

    def __init__(self, run: Run):
        self.run = run
        self.config = run.config

    def for_window(self, window: DateRange) -> DerivedTables:
        """Return a new instance that derives all tables from the sales in ``window``."""
        return DerivedTables(self.run.with_settings(window=window))

    @cached_property
    def item_lines(self) -> DataFrame:
        """Line counts per item and family, used to find sold items and hot keys in one scan."""
        return materialize(self.run.sales.groupBy("item_id", "family_code").count())

    @cached_property
    def sold_items(self) -> DataFrame:
        return brands.sold_items(self.item_lines, self.run.items)

    @cached_property
    def item_detail(self) -> DataFrame:
        return brands.item_detail(self.sold_items, self.run.families)

    @cached_property
    def item_brands(self) -> DataFrame:
        return materialize(brands.get_item_brand_families(self.item_detail))

    @cached_property
    def training_extract(self) -> DataFrame:
        return baskets.training_extract(
            self.run.sales, self.item_detail, self.config.training
        )

    def basket_words(self, embedding: Embedding) -> DataFrame:
        return baskets.basket_words(self.training_extract, embedding)

    @cached_property
    def family_scores(self) -> DataFrame:
        return axes.family_scores(self.run.families, self.run.rated_names)

    @cached_property
    def values(self) -> DataFrame:
        return values.compute_customer_values(
            self.run.sales,
            brands.get_item_brand_families(self.item_detail),
            self.run.rated_amplitudes,
            self.family_scores,
            self.config.values.pleasure_in_own_city,
            self.item_lines,
        )

    @cached_property
    def graded_values(self) -> DataFrame:
        return materialize(
            grades.filter_graded_population(self.values, self.config.segments)
        )

    @cached_property
    def flagged(self) -> DataFrame:
        return segments.assign_segments(self.graded_values, self.config.segments)

    @cached_property
    def labels(self) -> DataFrame:
        return segments.build_label_table(self.flagged)

    @cached_property
    def shoppers(self) -> DataFrame:
        return segments.get_shopper_labels(self.labels)
