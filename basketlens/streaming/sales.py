"""Streaming jobs that maintain the clean sales fact table and sales aggregates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from basketlens.keys import SHOPPER_KEY
from basketlens.operators import sales, segments
from basketlens.operators.skew import lookup_join
from basketlens.sources.scratch import materialize
from basketlens.streaming.live_table import StreamingTable, StreamingUpsertTable

_TICKET_KEY = ("store_code", "ticket_id")
_AMOUNT_TYPES = {"lines": "long", "priced_lines": "long", "sales_amt": "decimal(22,2)"}


class CleanSales(StreamingTable):
    """The clean sales fact table. It is append-only, so it uses Spark's exactly-once file sink."""

    name = "clean_sales"

    def read(self) -> DataFrame:
        return self.run.spark.read.parquet((self.folder / "table").uri)

    def _writer(self, source_df: DataFrame) -> DataStreamWriter:
        clean_df = self.run.clean_sales_among(source_df)
        return clean_df.writeStream.format("parquet").option(
            "path", (self.folder / "table").uri
        )


class StoreSales(StreamingUpsertTable):
    """Daily member sales per territory and store, counting only each ticket's earliest delivery.

    Files can arrive out of ``load_time`` order. A ledger stores the totals of every delivery,
    so one that was already counted can be retracted when an earlier one arrives late.
    """

    name = "store_sales"
    keys = ("territory_code", "store_code", "trxn_date")

    def changes(self, source_df: DataFrame) -> DataFrame:
        # Invalid lines add nothing to the totals, but still determine a ticket's earliest delivery.
        validated_df = sales.with_outcome(
            source_df, self.run.config.sales, self.run.config.window
        )
        is_valid = F.col("outcome") == sales.KEPT
        amount = F.when(is_valid, F.col("sales_amt"))
        return validated_df.select(
            *self.keys,
            "ticket_id",
            "load_time",
            is_valid.cast("long").alias("lines"),
            amount.isNotNull().cast("long").alias("priced_lines"),
            amount.alias("sales_amt"),
        )

    def changed_rows(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        delivery_key = (*self.keys, "ticket_id", "load_time", "arrival")
        agg_exprs = _build_sum_columns(*_AMOUNT_TYPES)
        ledger = self.keyed_table("deliveries", delivery_key, sort_by="ticket_id")
        tagged_df = batch_df.withColumn("arrival", F.lit(batch_id).cast("long"))
        new_deliveries_df = materialize(
            tagged_df.groupBy(*delivery_key).agg(*agg_exprs)
        )
        ledger.upsert(new_deliveries_df, batch_id)
        # Ticket IDs mostly increase over time, so a range filter lets the scan skip old files.
        id_range = new_deliveries_df.select(
            F.min("ticket_id"), F.max("ticket_id")
        ).first()
        candidates_df = ledger.read().filter(F.col("ticket_id").between(*id_range))
        history_df = candidates_df.join(
            new_deliveries_df, list(_TICKET_KEY), "left_semi"
        )
        return self.table.merged(
            _build_changelog(history_df, batch_id), batch_id, agg_exprs
        )

    def read(self) -> DataFrame:
        daily_df = self.table.read().filter("lines > 0")
        return daily_df.selectExpr(
            *self.keys, "lines", "IF(priced_lines > 0, sales_amt, NULL) AS sales_amt"
        )


class LabelSales(StreamingUpsertTable):
    """Weekly sales per store and segment, using the labels stored at processing time."""

    name = "label_sales"
    keys = ("week_start", "store_code", "label")

    def changes(self, source_df: DataFrame) -> DataFrame:
        week_start = F.date_sub("trxn_date", F.weekday("trxn_date"))
        sales_df = self.run.sales_among(source_df)
        return sales_df.select(
            *SHOPPER_KEY, week_start.alias("week_start"), "sales_amt"
        )

    def changed_rows(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        shoppers_df = self.shoppers()
        weekly_df = segments.with_shopper_label(
            sales.aggregate_totals(batch_df, *SHOPPER_KEY, "week_start"), shoppers_df
        )
        return self.table.merged(
            weekly_df, batch_id, _build_sum_columns("lines", "sales_amt")
        )


def _build_sum_columns(*col_names: str) -> list[Column]:
    return [F.sum(name).cast(_AMOUNT_TYPES[name]).alias(name) for name in col_names]


def _build_changelog(deliveries_df: DataFrame, batch_id: int) -> DataFrame:
    """Return newly counted deliveries, plus retractions (negated amounts) for superseded ones."""
    is_prior_batch = F.col("arrival") < batch_id
    earliest_df = deliveries_df.groupBy(*_TICKET_KEY).agg(
        F.min("load_time").alias("earliest_now"),
        F.min(F.when(is_prior_batch, F.col("load_time"))).alias("earliest_before"),
    )
    is_counted = F.expr("load_time = earliest_now")
    was_counted = is_prior_batch & F.expr("load_time = earliest_before")
    sign = is_counted.cast("int") - was_counted.cast("int")
    return (
        lookup_join(deliveries_df, earliest_df, _TICKET_KEY)
        .filter(sign != 0)
        .withColumns({name: F.col(name) * sign for name in _AMOUNT_TYPES})
    )
