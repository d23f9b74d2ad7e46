"""Compute the customer value table in batches of cities, so a failure loses only one batch."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlens.operators.purchases import LINE_COLUMNS
from basketlens.operators.yardsticks import filter_non_null_city
from basketlens.plans import jobs
from basketlens.plans.journal import RunJournal
from basketlens.plans.run import Run
from basketlens.sources import schemas
from basketlens.sources.small_tables import create_literal_df, collect_small_table


def write_values_in_batches(run: Run, resume: bool = False) -> DataFrame:
    """Write the customer value table, partitioned by ``batch_id``.

    Batches are independent: each derives brand weights and baseline quantities from its own
    cities. The clean sales are partitioned by batch first, so each batch scans only its own lines.
    """
    journal = RunJournal(run, "value_batches", resume)
    journal.step("split_by_batch", partial(_partition_by_batch, run))
    batch_ids = run.table("city_batches").read().select("batch_id").distinct()
    for (batch_id,) in sorted(collect_small_table(batch_ids, "batches")):
        journal.step(f"batch_{batch_id}", partial(overwrite_batch, run, batch_id))
    return run.table("customer_value").read()


def overwrite_batch(run: Run, batch_id: int) -> None:
    """Compute one batch and overwrite its partition in the customer value table."""
    lines = run.table("batched_lines").read().filter(F.col("batch_id") == batch_id)
    batch_values = jobs.values_of(run, lines).withColumn("batch_id", F.lit(batch_id))
    run.table("customer_value").write_partitions(batch_values, "batch_id", [batch_id])


def _partition_by_batch(run: Run) -> None:
    """Assign cities to batches, partition the lines by batch and truncate the value table."""
    lines = filter_non_null_city(jobs.read_clean_sales(run)).select(*LINE_COLUMNS)
    cities = sorted(collect_small_table(lines.select("city_code").distinct(), "cities"))
    batch_size = run.config.values.cities_per_batch
    city_batches = create_literal_df(
        run.spark,
        [(city, index // batch_size) for index, (city,) in enumerate(cities)],
        "city_code string, batch_id int",
    )
    batched_lines = lines.join(
        run.table("city_batches").write(city_batches), "city_code"
    )
    run.table("batched_lines").write(batched_lines, partition_by="batch_id")
    empty_values = create_literal_df(
        run.spark, [], f"{schemas.CUSTOMER_VALUE.toDDL()}, batch_id int"
    )
    run.table("customer_value").write(empty_values, partition_by="batch_id")
