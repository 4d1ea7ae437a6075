"""Column-level building blocks: every function returns a Spark ``Column``."""

from plantwatch.functions.parsing import (
    parse_date,
    parse_declared,
    parse_event_time,
    parse_number,
)
from plantwatch.functions.paths import UNS_LEVELS, component_key, path_level, uns_columns
from plantwatch.functions.stats import guarded_zscore, near_zero, pearson
from plantwatch.functions.units import to_celsius

__all__ = [
    "UNS_LEVELS",
    "component_key",
    "guarded_zscore",
    "near_zero",
    "parse_date",
    "parse_declared",
    "parse_event_time",
    "parse_number",
    "path_level",
    "pearson",
    "to_celsius",
    "uns_columns",
]
