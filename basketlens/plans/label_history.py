"""Versioned label history across sales windows. Inactive shoppers retain their last label."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlens.functions.numbers import checksum
from basketlens.keys import SHOPPER_KEY
from basketlens.periods import DateRange
from basketlens.plans.run import Run
from basketlens.sources.scratch import materialize
from basketlens.sources.tables import BatchLog


def merge_labels(run: Run, labels: DataFrame, window: DateRange) -> DataFrame:
    """Upsert one window's labels into the label history and return the result.

    Each merge writes a new version, and the previous version stays current until the write
    completes. Merging the same labels again is a no-op. Corrected labels for the latest window
    supersede that window's earlier merge.

    Raises:
        ValueError: if the labels correct a window that later merges depend on.
    """
    versions = _versions(run)
    new_labels = materialize(labels.select(*SHOPPER_KEY, "label").distinct())
    window_key = f"{window.start}/{window.end}"
    labels_checksum = str(new_labels.agg(checksum(*new_labels.columns)).first()[0])
    batch_metadata = {
        batch_id: versions.batch(batch_id).notes() for batch_id in versions.batch_ids()
    }
    other_window_batches = [
        batch_id
        for batch_id, metadata in batch_metadata.items()
        if metadata["window"] != window_key
    ]
    if same_window_batches := batch_metadata.keys() - other_window_batches:
        if batch_metadata[max(same_window_batches)]["checksum"] == labels_checksum:
            return read_current_labels(run)
        if max(same_window_batches) != max(batch_metadata):
            raise ValueError(
                f"{window_key} was merged with other labels, and later windows after it"
            )
    previous_labels = (
        versions.batch(max(other_window_batches)).read()
        if other_window_batches
        else new_labels.filter(F.lit(False))
    )
    metadata = {"window": window_key, "checksum": labels_checksum}
    return versions.write(
        max(batch_metadata, default=-1) + 1,
        _merge_label_versions(previous_labels, new_labels),
        metadata,
    )


def read_current_labels(run: Run) -> DataFrame:
    """Read each shopper's ``label``, ``previous_label`` and ``action`` from the latest merge."""
    versions = _versions(run)
    return versions.read(versions.batch_ids()[-1:]).drop("batch_id")


def _versions(run: Run) -> BatchLog:
    return BatchLog(run.output / "label_history")


def _merge_label_versions(
    previous_labels: DataFrame, new_labels: DataFrame
) -> DataFrame:
    existing = previous_labels.selectExpr(
        *SHOPPER_KEY, "label AS previous_label", "true AS stored"
    )
    joined = existing.join(
        new_labels.withColumn("seen", F.lit(True)), list(SHOPPER_KEY), "full"
    )
    return joined.selectExpr(
        *SHOPPER_KEY,
        "IF(seen, label, previous_label) AS label",
        "previous_label",
        """CASE
            WHEN stored IS NULL THEN 'inserted'
            WHEN seen IS NULL THEN 'kept'
            WHEN label <=> previous_label THEN 'unchanged'
            ELSE 'updated'
        END AS action""",
    )
