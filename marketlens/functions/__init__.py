"""Column-level helpers shared by every job: exact rounding, safe ratios, calendar keys."""

from marketlens.functions.dates import (
    date_attribute,
    date_key,
    in_period,
    month_end_shift_targets,
    shift_back,
    year_month,
)
from marketlens.functions.rounding import exact_round, money, ratio

__all__ = [
    "date_attribute",
    "date_key",
    "exact_round",
    "in_period",
    "money",
    "month_end_shift_targets",
    "ratio",
    "shift_back",
    "year_month",
]
