"""Lifestyle labels for loyalty-card holders, computed from point-of-sale (POS) data with Spark."""

from basketlens.config import Config, load_config
from basketlens.periods import DateRange, Period
from basketlens.plans.run import Run
from basketlens.session import build_session

__all__ = ["Config", "DateRange", "Period", "Run", "build_session", "load_config"]
