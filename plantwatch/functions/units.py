"""Unit standardisation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def to_celsius(value: Column | str, unit: Column | str) -> Column:
    """Degrees in Celsius: C unchanged, F converted, any other unit NULL."""
    v = F.col(value) if isinstance(value, str) else value
    u = F.col(unit) if isinstance(unit, str) else unit
    return F.when(u == "C", v).when(u == "F", (v - 32) * 5 / 9)
