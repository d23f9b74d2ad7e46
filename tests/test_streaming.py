"""Streaming tables must match their batch definitions regardless of input batching or restarts."""

from __future__ import annotations

import re
from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime
from math import log

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from basketlens import Config, DateRange, Run
from basketlens.config import Source
from basketlens.queries.sql import definition
from basketlens.sources.tables import Table
from basketlens.streaming import STREAMING_TABLES
from basketlens.streaming.live_table import STATE_STORE_SETTINGS
from basketlens.streaming.sales import StoreSales
from basketlens.streaming.shoppers import MemberTickets
from tests.compare import run_sql
from tests.rows import append_input_file, line, collect_tuples

CASES = {
    "clean_sales": ("clean_sales", Config.window),
    "store_sales": ("daily_store_sales", DateRange()),
    "member_tickets": ("member_visits", DateRange()),
    "item_city_stats": ("item_city_stats", Config.window),
    "item_detail": ("item_detail", Config.window),
    "discount_value": ("discount_value", Config.window),
    "label_sales": ("weekly_label_sales", DateRange(start=date(2019, 1, 1))),
    "dashboard_mix": ("dashboard_mix", Config.window),
}


def inject_crash_before_commit(table_cls):
    """Return a subclass whose query fails after writing a batch but before Spark commits it."""

    class CrashingTable(table_cls):
        def apply(self, changes_df, batch_id):
            super().apply(changes_df, batch_id)
            raise RuntimeError("power cut")

    return CrashingTable


@pytest.fixture(scope="module")
def interrupted(spark, odd_chain, tmp_path_factory):
    """Build each streaming table from three out-of-order files, with a restart and a crash."""
    labels_df = spark.createDataFrame(run_sql(definition("customer_labels"), odd_chain))

    def run_with_interruptions(name, folder):
        table_cls, (_, window) = STREAMING_TABLES[name], CASES[name]
        source = table_cls.source
        source_overrides = {source: Source(str(folder / f"{source}.parquet"))}
        run = Run(
            spark,
            Config(
                odd_chain, source_overrides, output=str(folder / "out"), window=window
            ),
        )
        run.table("customer_labels").write(labels_df)
        rows = pq.read_table(f"{odd_chain}/{source}.parquet")
        first_batch, second_batch, third_batch = (rows[start::3] for start in range(3))

        append_input_file(folder, source, first_batch)
        table_cls(run).catch_up()
        append_input_file(folder, source, second_batch)
        if name != "clean_sales":
            with pytest.raises(StreamingQueryException, match="power cut"):
                inject_crash_before_commit(table_cls)(run).catch_up()
        append_input_file(folder, source, third_batch)
        return table_cls(run, maxFilesPerTrigger="1").catch_up().toArrow()

    with ThreadPoolExecutor(4) as pool:
        yield {
            name: pool.submit(
                run_with_interruptions, name, tmp_path_factory.mktemp(name)
            )
            for name in STREAMING_TABLES
        }


@pytest.fixture
def arrive(spark, tmp_path):
    def append_and_create_table(table_cls, *lines):
        append_input_file(tmp_path, "till_lines", lines)
        return table_cls(
            Run(spark, Config(str(tmp_path), output=str(tmp_path / "out")))
        )

    return append_and_create_table


def test_duplicate_with_earlier_load_time_retracts_counted_record(arrive):
    redelivered = line(load_time=datetime(2018, 3, 9), trxn_date=date(2018, 3, 6))
    assert collect_tuples(
        arrive(StoreSales, redelivered).catch_up(), "lines", "sales_amt"
    ) == [(1, 10)]
    original = line(sales_amt=None)
    daily_sales_df = arrive(StoreSales, original, original).catch_up()
    assert collect_tuples(daily_sales_df, "trxn_date", "lines", "sales_amt") == [
        (date(2018, 3, 5), 2, None)
    ]


def test_query_started_on_empty_folder_ingests_new_files(spark, tmp_path):
    (tmp_path / "till_lines.parquet").mkdir()
    streaming_table = MemberTickets(Run(spark, Config(str(tmp_path))))
    query = streaming_table.start(processingTime="100 milliseconds")
    try:
        for ticket_id, expected_count in [(1, 1), (1, 1), (2, 2)]:
            append_input_file(tmp_path, "till_lines", [line(ticket_id=ticket_id)])
            query.processAllAvailable()
            assert collect_tuples(streaming_table.read(), "ticket_num") == [
                (expected_count,)
            ]
    finally:
        query.stop()


def test_uses_rocksdb_state_store_and_leaves_session_config_unchanged(spark, arrive):
    query = arrive(MemberTickets, line()).start(availableNow=True)
    query.awaitTermination()
    assert "rocksdbPutCount" in query.recentProgress[0].stateOperators[0].customMetrics
    assert all(spark.conf.get(key, None) is None for key in STATE_STORE_SETTINGS)
