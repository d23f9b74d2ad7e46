"""Incremental loads of the clean fact table, and quarantine of the lines dropped by cleaning."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlens.functions.numbers import checksum
from basketlens.operators import sales
from basketlens.operators.skew import lookup_join
from basketlens.plans.run import Run
from basketlens.session import prefer_hash_joins
from basketlens.sources.scratch import materialize

# Columns stored by incremental loads, besides the clean columns and the ``load`` partition column.
_LOAD_COLUMNS = ("trxn_date", "load_time")


class RowCountMismatchError(RuntimeError):
    """Raised when the valid and quarantined row counts do not sum to the input row count."""


def load_new_lines(run: Run, source_lines: DataFrame | None = None) -> int:
    """Incrementally load new lines into the clean sales table and return the latest load ID.

    ``source_lines`` defaults to the full input. A *delivery* is the set of lines sharing a
    ``load_time``, and a control table stores a checksum for each. Only new or changed deliveries
    are cleaned, including late-arriving ones. Each load writes its own partition, so existing
    files are never rewritten, and rerunning or restarting a load is idempotent.
    """
    lines = run.inputs["till_lines"] if source_lines is None else source_lines
    sales_table = run.table("clean_sales")
    control_table = run.table("sales_deliveries")
    rules = repr((run.config.window, run.config.sales))
    deliveries = materialize(
        lines.groupBy("load_time").agg(
            checksum("ticket_id", "item_id").alias("checksum")
        )
    )
    metadata = sales_table.notes() if sales_table.exists() else {}
    if "load" not in metadata:
        # Clear the control table first, so a failed load cannot leave it listing unloaded data.
        control_table.write(deliveries.limit(0))
        load_id = 0
        initial_rows = run.clean_sales_among(lines, *_LOAD_COLUMNS)
        rows = initial_rows.withColumn("load", F.lit(load_id))
        with prefer_hash_joins(run.spark):
            sales_table.write(rows, "load", {"load": load_id, "rules": rules})
    else:
        if metadata["rules"] != rules:
            raise ValueError(
                f"the earlier loads were cleaned by other rules: {metadata['rules']}"
            )
        changed_deliveries = materialize(deliveries.subtract(control_table.read()))
        if changed_deliveries.isEmpty():
            sales_table.publish()
            return metadata["load"]
        load_id = metadata["load"] + 1
        rows = _find_missing_rows(
            run, lines, changed_deliveries, sales_table.read()
        ).withColumn("load", F.lit(load_id))
        with prefer_hash_joins(run.spark):
            sales_table.write_partitions(
                rows, "load", [load_id], {"load": load_id, "rules": rules}
            )
    control_table.write(deliveries)
    return load_id


def compute_growth_since_load(run: Run, load_id: int) -> DataFrame:
    """Return line counts as of ``load_id`` and now, plus current sales, per business day."""
    sales_by_day = run.table("clean_sales").read().groupBy("trxn_date")
    return sales_by_day.agg(
        F.count_if(F.col("load") <= load_id).alias("lines_before"),
        F.count("*").alias("lines_after"),
        F.sum("sales_amt").alias("sales_amt"),
    )


def quarantine_dropped_lines(run: Run) -> DataFrame:
    """Quarantine each dropped line with its reason, and return totals per store and outcome."""
    lines = run.inputs["till_lines"]
    classified_lines = sales.with_outcome(lines, run.config.sales, run.config.window)
    dropped_lines = run.table("sales_quarantine").write(
        classified_lines.filter(F.col("outcome") != sales.KEPT)
    )
    valid_lines = run.sales.withColumn("outcome", F.lit(sales.KEPT)).select(
        *dropped_lines.columns
    )
    totals = sales.aggregate_totals(
        dropped_lines.unionByName(valid_lines), "store_code", "outcome"
    )
    saved_totals = run.table("sales_outcomes").write(totals)
    (output_count,) = saved_totals.select(F.zeroifnull(F.sum("lines"))).first()
    if output_count != (input_count := lines.count()):
        raise RowCountMismatchError(
            f"{input_count} lines came in, but {output_count} are accounted for"
        )
    return saved_totals


def _find_missing_rows(
    run: Run, lines: DataFrame, changed_deliveries: DataFrame, target: DataFrame
) -> DataFrame:
    """Return the changed deliveries' clean rows minus those in ``target`` (multiset difference)."""
    existing_rows = _filter_by_deliveries(target, changed_deliveries)
    updated_deliveries = materialize(existing_rows.select("load_time").distinct())
    new_lines = _filter_by_deliveries(
        lines, changed_deliveries.join(updated_deliveries, "load_time", "left_anti")
    )
    new_rows = run.clean_sales_among(new_lines, *_LOAD_COLUMNS)
    if updated_deliveries.isEmpty():
        return new_rows
    # The item master may have changed since the earlier load, so compare on till columns only.
    item_columns = [
        *sales.ITEM_TEXTS,
        *(["family_code"] if run.config.sales.listed_families else []),
    ]
    till_columns = [column for column in new_rows.columns if column not in item_columns]
    reprocessed_rows = run.sales_among(
        _filter_by_deliveries(lines, updated_deliveries)
    ).select(*till_columns)
    missing_rows = reprocessed_rows.exceptAll(existing_rows.select(*till_columns))
    return new_rows.unionByName(
        sales.with_item_columns(missing_rows, run.items, *item_columns)
    )


def _filter_by_deliveries(lines: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Filter lines to the given deliveries, using a ``load_time`` range to enable file skipping."""
    bounds = deliveries.selectExpr(
        "string(min(load_time))", "string(max(load_time))"
    ).first()
    min_time, max_time = (F.lit(bound).cast("timestamp_ntz") for bound in bounds)
    lines_in_range = lines.filter(F.col("load_time").between(min_time, max_time))
    return lookup_join(lines_in_range, deliveries, ["load_time"], "left_semi")
