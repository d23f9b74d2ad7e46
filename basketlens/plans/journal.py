"""A durable journal of completed steps, used to resume an interrupted run."""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import replace

from basketlens.plans.run import Run
from basketlens.sources.files import Location
from basketlens.sources.scratch import scratch_scope

log = logging.getLogger(__name__)


class StepFailedError(RuntimeError):
    """Raised when a step fails, with the original exception chained as the cause."""

    def __init__(self, step: str, cause: Exception):
        super().__init__(f"{step} failed: {cause}")
        self.step = step


class RunJournal:
    """Track a run attempt using ``_journal/<name>/run-N/attempt-N/<step>.done`` marker files.

    The journal is append-only. A new run takes the next run number; ``resume`` continues the
    latest run instead, if there is one, and raises ``ValueError`` if the settings have changed.
    """

    def __init__(self, run: Run, name: str, resume: bool = False):
        journal_dir = run.output / "_journal" / name
        latest_run = _get_latest_number(journal_dir, "run", "settings")
        self._folder = (
            journal_dir
            / f"run-{latest_run if resume and latest_run else latest_run + 1}"
        )
        # Inputs may be moved or repaired between attempts, so compare settings without locations.
        settings = repr(replace(run.config, input_root=None, sources={}, output=None))
        settings_file = self._folder / "settings"
        if not settings_file.exists():
            settings_file.create(settings)
        elif settings_file.read_text() != settings:
            raise ValueError(
                f"the run to resume had other settings, see {settings_file.uri}"
            )
        self.attempt = _get_latest_number(self._folder, "attempt", "started") + 1
        self._entry("started").create()

    def finished(self) -> dict[str, int]:
        """Return a mapping from each completed step to the attempt that completed it."""
        entries = (path.split("/") for path in self._folder.glob("attempt-*/*.done"))
        return {
            filename.removesuffix(".done"): _parse_number_suffix(attempt)
            for attempt, filename in entries
        }

    def step(self, name: str, action: Callable[[], object]) -> None:
        """Run a step unless it has already completed. ``action`` must write its own results."""
        if name in self.finished():
            log.info("%s is already finished", name)
            return
        log.info("%s starts", name)
        try:
            with scratch_scope():
                action()
        except Exception as exc:
            raise StepFailedError(name, exc) from exc
        self._entry(f"{name}.done").create()

    def _entry(self, name: str) -> Location:
        return self._folder / f"attempt-{self.attempt}/{name}"


def _get_latest_number(folder: Location, prefix: str, filename: str) -> int:
    dir_names = (path.split("/")[0] for path in folder.glob(f"{prefix}-*/{filename}"))
    return max(map(_parse_number_suffix, dir_names), default=0)


def _parse_number_suffix(name: str) -> int:
    return int(name.rpartition("-")[2])
