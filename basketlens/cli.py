"""Command-line interface. Run with ``python -m basketlens COMMAND ...`` or ``spark-submit``."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Callable, Sequence
from datetime import date

from basketlens.config import load_config
from basketlens.periods import get_standard_periods
from basketlens.plans import (
    jobs,
    label_history,
    labelling,
    reports,
    sales_loads,
    value_batches,
)
from basketlens.plans.run import Run
from basketlens.session import build_session
from basketlens.sources.catalog import HIVE_CATALOG
from basketlens.streaming import STREAMING_TABLES


def main(argv: Sequence[str] | None = None) -> None:
    """Run a single command, exiting with a non-zero status on failure."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("basketlens").setLevel(logging.INFO)
    config = load_config(args.config)
    if config.output is None:
        raise SystemExit(f"{args.config} names no output folder")
    settings = HIVE_CATALOG if config.database and not config.session_catalog else {}
    args.action(Run(build_session(settings=settings), config), args)


def _run(run: Run, args: argparse.Namespace) -> None:
    """Run the full pipeline from the raw tables to the label and dashboard tables."""
    labelling.label(run, resume=args.resume)


def _relabel(run: Run, args: argparse.Namespace) -> None:
    """Load new sales lines, relabel without retraining, and write the label changes."""
    run.table("label_changes").write(
        labelling.relabel(run).filter("label_change != 'same'")
    )


def _run_jobs(run: Run, args: argparse.Namespace) -> None:
    """Rerun individual jobs using the stored outputs of upstream jobs."""
    for name in args.names:
        labelling.JOBS[name](run)


def _write_reports(run: Run, args: argparse.Namespace) -> None:
    """Write reports from the stored labels."""
    for name in args.names:
        reports.write_report(run, name)


def _refresh_dashboard(run: Run, args: argparse.Namespace) -> None:
    """Refresh dashboard periods from the stored labels."""
    periods = {
        p.name: p
        for p in (get_standard_periods(args.as_of) if args.as_of else run.periods)
    }
    if unknown := set(args.periods) - periods.keys():
        raise SystemExit(f"unknown periods: {', '.join(sorted(unknown))}")
    labelling.refresh_dashboard(
        run, [periods[name] for name in set(args.periods or periods)]
    )


def _build_values_in_batches(run: Run, args: argparse.Namespace) -> None:
    """Build the value table in batches of cities."""
    value_batches.write_values_in_batches(run, resume=args.resume)


def _merge_labels(run: Run, args: argparse.Namespace) -> None:
    """Merge the stored labels for the configured window into the label history."""
    label_history.merge_labels(run, jobs.read_labels(run), run.config.window)


def _quarantine(run: Run, args: argparse.Namespace) -> None:
    """Write the sales lines rejected during cleaning, with their rejection reasons."""
    sales_loads.quarantine_dropped_lines(run)


def _run_stream(run: Run, args: argparse.Namespace) -> None:
    """Update a streaming table once, or at a fixed interval until stopped."""
    trigger = {"processingTime": args.every} if args.every else {"availableNow": True}
    table = STREAMING_TABLES[args.table](run, maxBytesPerTrigger=str(args.batch_bytes))
    table.start(**trigger).awaitTermination()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="basketlens", description="Label loyalty-card holders."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(name: str, action: Callable) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        subparser.add_argument("config", help="TOML file with the run's configuration")
        subparser.set_defaults(action=action)
        return subparser

    for name, action in (
        ("run", _run),
        ("values-in-batches", _build_values_in_batches),
    ):
        add_command(name, action).add_argument(
            "--resume",
            action="store_true",
            help="go on from where the last run stopped",
        )
    add_command("relabel", _relabel)
    add_command("job", _run_jobs).add_argument(
        "names", nargs="+", choices=labelling.JOBS
    )
    add_command("report", _write_reports).add_argument(
        "names", nargs="+", choices=reports.REPORTS
    )
    refresh_parser = add_command("refresh-dashboard", _refresh_dashboard)
    refresh_parser.add_argument(
        "--periods", nargs="+", default=[], help="names; by default all"
    )
    refresh_parser.add_argument(
        "--as-of",
        type=date.fromisoformat,
        help="use the standard periods as seen on this day",
    )
    add_command("merge-labels", _merge_labels)
    add_command("quarantine", _quarantine)
    stream = add_command("stream", _run_stream)
    stream.add_argument("table", choices=STREAMING_TABLES)
    stream.add_argument("--every", help="time between batches, such as '5 minutes'")
    stream.add_argument(
        "--batch-bytes", type=int, default=1 << 36, help="most input per batch"
    )
    return parser
