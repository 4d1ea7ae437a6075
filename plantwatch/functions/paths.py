"""Asset-path helpers: hierarchy levels and the hashed component key."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The five levels of an asset path enterprise/site/area/machine/component.
UNS_LEVELS = ("enterprise", "site", "area", "machine", "component")


def path_level(path: Column | str, index: int) -> Column:
    """Segment ``index`` (0-based) of a ``/``-separated path; NULL when missing."""
    p = F.col(path) if isinstance(path, str) else path
    return F.get(F.split(p, "/"), index)


def uns_columns(path: Column | str = "Path") -> dict[str, Column]:
    """``uns_enterprise`` ... ``uns_component`` from the path, untrimmed, case kept."""
    p = F.col(path) if isinstance(path, str) else path
    parts = F.split(p, "/")
    return {f"uns_{lv}": F.get(parts, i) for i, lv in enumerate(UNS_LEVELS)}


def component_key(path: Column | str = "Path") -> Column:
    """Lower-case hex SHA-256 of the exact path text (UTF-8)."""
    p = F.col(path) if isinstance(path, str) else path
    return F.sha2(p, 256)
