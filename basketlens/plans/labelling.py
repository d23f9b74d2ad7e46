"""Entry points for the full labelling run, the nightly incremental run and dashboard refreshes."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import partial, reduce
from itertools import groupby, starmap

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlens.concurrency import run_concurrently
from basketlens.keys import CITY_SHOPPER_KEY
from basketlens.periods import Period
from basketlens.plans import jobs
from basketlens.plans.journal import RunJournal
from basketlens.plans.run import Run
from basketlens.session import prefer_hash_joins

Job = Callable[[Run], DataFrame]

JOBS: Mapping[str, Job] = {
    "dept_snapshot": jobs.dept_snapshot,
    "family_master": jobs.family_master,
    "clean_sales": jobs.clean_sales,
    "item_detail": jobs.item_detail,
    "item_detail_named": jobs.item_detail_named,
    "training_extract": jobs.training_extract,
    "finest_amplitude": jobs.finest_amplitude,
    "pleasure_score": jobs.pleasure_score,
    "customer_value": jobs.customer_value,
    "customer_labels": jobs.customer_labels,
    "dashboard_mix": jobs.dashboard_mix,
}
_TRAINING_JOBS = ("training_extract", "finest_amplitude", "pleasure_score")
_NIGHTLY_JOBS = (
    "family_master",
    "clean_sales",
    "item_detail",
    "customer_value",
    "customer_labels",
)
# Consecutive jobs in JOBS that do not read each other's tables and can run concurrently.
_INDEPENDENT_JOB_GROUPS = (
    {"dept_snapshot", "family_master", "clean_sales"},
    {"item_detail_named", "training_extract"},
    {"finest_amplitude", "pleasure_score"},
)


def get_jobs(run: Run) -> dict[str, Job]:
    """Return the run's jobs in execution order, skipping training if scores are set manually."""
    skipped = _TRAINING_JOBS if run.config.values.hand_set_scores else ()
    return {name: job for name, job in JOBS.items() if name not in skipped}


def label(
    run: Run,
    resume: bool = False,
    steps: Mapping[str, Job] | None = None,
    journal_name: str = "labelling",
) -> RunJournal:
    """Run the pipeline from raw tables to stored labels and dashboard, or only the given steps.

    The run stops at the first failed job. With ``resume``, it continues from where the previous
    run stopped; otherwise it overwrites all outputs.
    """
    journal = RunJournal(run, journal_name, resume)
    steps = steps or get_jobs(run)
    for _, names in groupby(
        steps,
        lambda name: next(
            (group for group in _INDEPENDENT_JOB_GROUPS if name in group), name
        ),
    ):
        run_concurrently(
            run.spark,
            *(partial(journal.step, n, partial(steps[n], run)) for n in names),
        )
    return journal


def relabel(run: Run) -> DataFrame:
    """Run the nightly pipeline: load new sales lines incrementally and recompute all labels.

    Uses stored or manually set scores without retraining. Returns the labels with their values
    and a ``label_change`` of ``new``, ``same`` or ``changed`` relative to the previous labels.
    """
    run = run.with_settings(incremental_sales=True)
    labels_table = run.table("customer_labels")
    previous_labels = labels_table.read() if labels_table.exists() else None
    label(
        run,
        steps={name: JOBS[name] for name in _NIGHTLY_JOBS},
        journal_name="relabelling",
    )
    current_labels = read_labels_with_values(run)
    previous_lookup = (
        current_labels.limit(0) if previous_labels is None else previous_labels
    ).selectExpr(*CITY_SHOPPER_KEY, "struct(label) AS earlier")
    change_type = F.expr(
        "IF(earlier IS NULL, 'new', IF(label <=> earlier.label, 'same', 'changed'))"
    )
    joined = current_labels.join(previous_lookup, list(CITY_SHOPPER_KEY), "left")
    return joined.select(*current_labels.columns, change_type.alias("label_change"))


def progress(run: Run, journal: RunJournal) -> DataFrame:
    """Return each completed job's position, successful attempt number and output row count."""
    attempts = journal.finished()

    def summarize_job(position: int, name: str) -> DataFrame:
        output_df = run.table(name).read()
        return output_df.select(
            F.lit(name).alias("job"),
            F.lit(position).alias("position"),
            F.lit(attempts[name]).alias("attempt"),
            F.count("*").alias("row_count"),
        )

    completed_jobs = [
        (position, name)
        for position, name in enumerate(get_jobs(run), 1)
        if name in attempts
    ]
    return reduce(DataFrame.unionByName, starmap(summarize_job, completed_jobs))


def read_labels_with_values(run: Run) -> DataFrame:
    """Read the stored labels joined to their underlying finest, discount and pleasure values."""
    values_df = run.table("customer_value").read()
    metrics_df = values_df.select(*CITY_SHOPPER_KEY, "value_f", "value_d", "value_p")
    return metrics_df.join(run.table("customer_labels").read(), list(CITY_SHOPPER_KEY))


def refresh_dashboard(run: Run, periods: Sequence[Period]) -> DataFrame:
    """Rebuild the dashboard partitions for the given periods using the stored labels.

    The refresh is idempotent and leaves other partitions unchanged.
    """
    table = run.table("dashboard_mix")
    if not periods:
        return table.read()
    dashboard_df = jobs.build_dashboard(run.with_settings(periods=tuple(periods)))
    with prefer_hash_joins(run.spark):
        return table.write_partitions(
            dashboard_df, "period_type", [period.name for period in periods]
        )
