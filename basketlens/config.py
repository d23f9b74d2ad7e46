"""Run configuration: table locations, date ranges and business rules."""

from __future__ import annotations

import math
import tomllib
from collections.abc import Mapping
from dataclasses import dataclass, field, fields, is_dataclass, replace
from datetime import date
from pathlib import Path
from typing import Any

from basketlens.periods import DateRange, Period


@dataclass(frozen=True)
class Source:
    """Location, format and reader options for one input.

    ``format`` is any Spark data source, or ``"table"`` if ``location`` names a catalog table.
    Connectors configured entirely through ``options`` do not need a location.
    """

    location: str | None = None
    format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)


@dataclass(frozen=True)
class SalesRules:
    """Rules for selecting card holders' personal purchases and assigning product families.

    ``cities`` and ``year`` (of the POS timestamp) are additional filters. ``listed_families``
    derives the family from the item's codes in the item list instead of from the sales line.
    """

    excluded_departments: tuple[str, ...] = ("22",)
    excluded_pos_groups: tuple[int, ...] = (9,)
    cities: tuple[str, ...] = ()
    year: int | None = None
    listed_families: bool = False


@dataclass(frozen=True)
class NameRules:
    """Rules for matching product family variants by their local-language names."""

    # Matches from an opening parenthesis (half or full width) or pipe to the line's last closing one.
    remark_pattern: str = r"[(（|][^\n]*[)）|]"
    # The "imported" marker, and suffixes after it that are too generic to merge on: water, food, tea.
    import_marker: str = "进口"
    general_endings: tuple[str, ...] = ("水", "食品", "茶")
    # Pork, chicken, mutton and beef.
    meats: tuple[str, ...] = ("猪肉", "鸡肉", "羊肉", "牛肉")


@dataclass(frozen=True)
class Embedding:
    """Word embedding hyperparameters for one taste axis.

    Tokens are the values of ``word_column`` with ``dropped_characters`` removed.
    """

    axis: str
    word_column: str
    dropped_characters: str
    dimensions: int
    min_count: int
    window: int = 5
    passes: int = 50


@dataclass(frozen=True)
class TrainingRules:
    """Basket filters and training settings for the word embeddings."""

    territories: tuple[str, ...] = ("T1", "T2", "T3", "T4", "T5", "T6", "T7")
    fixed_stores: tuple[str, ...] = ("114",)
    all_stores: bool = False
    digit_cards_only: bool = True
    piece_words: int = 10_000
    seed: int = 1
    skip_missing_anchors: bool = False
    finest: Embedding = Embedding(
        "finest", "brand_family", "'\",", dimensions=32, min_count=15
    )
    pleasure: Embedding = Embedding(
        "pleasure", "family_chn_name", "'\",，", dimensions=8, min_count=5
    )


@dataclass(frozen=True)
class ValueRules:
    """Settings for computing the three shopper values.

    ``hand_set_scores`` reads brand amplitudes and family scores from the buyers' ratings, which
    skips training. ``pleasure_in_own_city`` compares a quantity with the baseline for its own
    city rather than with that of every city selling the item.
    """

    hand_set_scores: bool = False
    pleasure_in_own_city: bool = False
    cities_per_batch: int = 10


@dataclass(frozen=True)
class Ellipse:
    """The smart segment's region in the (finest score, discount score) plane."""

    centre: tuple[float, float] = (1.0, 0.05)
    radii: tuple[float, float] = (0.25, 0.6)
    angle: float = math.pi / 4


@dataclass(frozen=True)
class Line:
    """The quick segment's boundary: the maximum discount score for a given pleasure score."""

    intercept: float = 0.75
    slope: float = -1.7


@dataclass(frozen=True)
class Jitter:
    """Half-widths of the uniform noise added to the smart and quick scores; off by default."""

    smart: float = 0.0
    quick: float = 0.0
    seed: int = 1


@dataclass(frozen=True)
class SegmentRules:
    """Grading eligibility filters and thresholds for the five segments.

    The bargain and finest cutoffs apply to raw values or, with ``quantile_cutoffs``, specify a
    quantile of the chain-wide values. The pleasure cutoff applies to the score.
    """

    excluded_stores: tuple[str, ...] = ("353",)
    excluded_store_prefixes: tuple[str, ...] = ("9",)
    digit_cards_only: bool = True
    grades: int = 10
    bargain_cutoff: float = 0.75
    finest_cutoff: float = 0.75
    pleasure_cutoff: float = 0.75
    quantile_cutoffs: bool = False
    ellipse: Ellipse = Ellipse()
    line: Line = Line()
    jitter: Jitter = Jitter()


@dataclass(frozen=True)
class Config:
    """Configuration for a pipeline run.

    Attributes:
        input_root: Directory with one ``<name>.parquet`` file or directory per input.
        sources: Location and format overrides, keyed by input name.
        output: Directory for output tables and models. Defaults to a scratch directory
            that exists for the lifetime of the Spark application.
        database: Catalog database to which the output tables are also published.
        session_catalog: Allow that database to be in a session-scoped catalog.
        window: Business date range of the sales to label.
        periods: Dashboard periods. If empty, they are read from the ``report_periods`` input.
        unnamed_group_shares: Also compute shares where brand, territory or store format is null.
        incremental_sales: Load only new lines into the stored clean sales.
        strict_families: Exclude headings and sub-families from the family list.
    """

    input_root: str | None = None
    sources: Mapping[str, Source] = field(default_factory=dict)
    output: str | None = None
    database: str | None = None
    session_catalog: bool = False
    window: DateRange = DateRange(date(2018, 1, 1), date(2019, 1, 1))
    periods: tuple[Period, ...] = ()
    unnamed_group_shares: bool = False
    incremental_sales: bool = False
    strict_families: bool = False
    sales: SalesRules = SalesRules()
    names: NameRules = NameRules()
    training: TrainingRules = TrainingRules()
    values: ValueRules = ValueRules()
    segments: SegmentRules = SegmentRules()


def load_config(path: str | Path) -> Config:
    """Read a TOML file whose keys and sections mirror :class:`Config`."""
    settings = tomllib.loads(Path(path).read_text(encoding="utf-8"))
    if "window" in settings:
        # An omitted bound is open-ended rather than inherited from the default window.
        settings["window"] = {"start": None, "end": None, **settings["window"]}
    settings["periods"] = [Period(**period) for period in settings.get("periods", [])]
    settings["sources"] = {
        name: Source(**source) for name, source in settings.get("sources", {}).items()
    }
    return _apply_overrides(Config(), settings)


def _apply_overrides(defaults: Any, overrides: Mapping[str, Any]) -> Any:
    unknown = overrides.keys() - {setting.name for setting in fields(defaults)}
    if unknown:
        raise ValueError(
            f"{type(defaults).__name__} has no setting {', '.join(sorted(unknown))}"
        )
    changes = {}
    for name, value in overrides.items():
        if is_dataclass(getattr(defaults, name)):
            value = _apply_overrides(getattr(defaults, name), value)
        changes[name] = tuple(value) if isinstance(value, list) else value
    return replace(defaults, **changes)
