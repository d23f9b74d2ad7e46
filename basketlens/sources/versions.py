"""Helpers for ``version=N`` folders, which allow replacing an output without deleting data."""

from __future__ import annotations

from basketlens.sources.files import Location


def get_next_version_path(folder: Location) -> Location:
    """Return the next version's path, numbered after all existing versions, committed or not."""
    return (
        folder
        / f"version={max(map(parse_path_number, folder.glob('version=*')), default=0) + 1}"
    )


def get_latest_version_number(folder: Location, marker: str) -> int:
    """Return the highest version number that has the marker file, or 0 if there is none."""
    return max(map(parse_path_number, folder.glob(f"version=*/{marker}")), default=0)


def get_latest_version_path(folder: Location) -> Location:
    """Return the latest version path with a ``_SUCCESS`` marker, falling back to ``folder``."""
    version = get_latest_version_number(folder, "_SUCCESS")
    return folder / f"version={version}" if version else folder


def parse_path_number(path: str) -> int:
    """Parse ``N`` from a path that starts with ``name=N``."""
    return int(path.partition("/")[0].partition("=")[2])
