"""Streaming job that maintains ticket counts per shopper."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlens.keys import CITY_SHOPPER_KEY
from basketlens.operators import yardsticks
from basketlens.streaming.live_table import StreamingUpsertTable


class MemberTickets(StreamingUpsertTable):
    """Ticket count and first and last visit dates per card, city and store.

    The deduplication state holds one row per distinct ticket and one per distinct visit date
    for each key, so only new tickets and dates are emitted.
    """

    name = "member_tickets"
    keys = CITY_SHOPPER_KEY

    def changes(self, source_df: DataFrame) -> DataFrame:
        sales_df = yardsticks.filter_non_null_city(self.run.sales_among(source_df))
        unpivot_expr = "stack(2, ticket_id, NULL, NULL, trxn_date) AS (ticket, day)"
        deduplicated_df = sales_df.selectExpr(
            *CITY_SHOPPER_KEY, unpivot_expr
        ).dropDuplicates()
        visit_exprs = (
            "int(ticket IS NOT NULL) AS ticket_num",
            "day AS first_date",
            "day AS last_date",
        )
        return deduplicated_df.selectExpr(*CITY_SHOPPER_KEY, *visit_exprs)

    def changed_rows(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        agg_exprs = [
            F.sum("ticket_num").cast("int").alias("ticket_num"),
            F.min("first_date").alias("first_date"),
            F.max("last_date").alias("last_date"),
        ]
        return self.table.merged(batch_df, batch_id, agg_exprs)
