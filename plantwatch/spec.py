"""Declarative feed specs.

Each landed feed (four component registries, four reading feeds) is described by
one JSON file in ``plantwatch/specs``: its landed columns and their declared
types, parse formats, the ordered row rules that decide quarantine, monitor-only
expectations, derived columns (Spark SQL expressions), keys, freshness and
retention limits, and governance tags. The jobs read everything from here, so a
new feed needs a new spec rather than new code.
"""

from __future__ import annotations

import json
from dataclasses import dataclass, field
from functools import lru_cache
from importlib import resources

REGISTRY_FEEDS = ("power", "speed", "temp", "vibration")
READING_FEEDS = ("power", "speed", "temp", "vibration")


@dataclass(frozen=True)
class Column:
    name: str
    type: str
    source_type: str | None = None
    nullable: bool = True
    formats: tuple[str, ...] = ()
    timezone: str = "UTC"
    pattern: str | None = None
    contains: str | None = None
    tags: dict = field(default_factory=dict, hash=False, compare=False)

    @property
    def landed_type(self) -> str:
        """Type the raw layer gives the column: the source type when declared."""
        return self.source_type or self.type


@dataclass(frozen=True)
class Rule:
    """One ordered row rule: a flag column, a check and the quarantine message."""

    flag: str
    check: str
    column: str
    message: str
    expectation: str | None = None
    values: tuple[str, ...] = ()
    min: float | None = None
    max: float | None = None


@dataclass(frozen=True)
class Expectation:
    name: str
    check: str
    column: str


@dataclass(frozen=True)
class Derived:
    name: str
    type: str
    expression: str
    tags: dict = field(default_factory=dict, hash=False, compare=False)


@dataclass(frozen=True)
class Measurement:
    """A number column of a feed that the measurement fact carries, with its unit."""

    name: str
    column: str
    unit: str | None = None


@dataclass(frozen=True)
class FeedSpec:
    name: str
    feed: str
    kind: str
    description: str
    columns: tuple[Column, ...]
    rules: tuple[Rule, ...]
    expectations: tuple[Expectation, ...]
    derived: tuple[Derived, ...]
    primary_key: tuple[str, ...]
    natural_key: tuple[str, ...]
    csv_header: bool
    csv_delimiter: str
    freshness_minutes: int
    retention_days: int
    table_tags: dict = field(default_factory=dict, hash=False, compare=False)
    measurements: tuple[Measurement, ...] = ()
    registry: str | None = None

    @property
    def column_names(self) -> list[str]:
        return [c.name for c in self.columns]

    def column(self, name: str) -> Column:
        for c in self.columns:
            if c.name == name:
                return c
        raise KeyError(f"{self.name} declares no column {name!r}")

    @property
    def required_columns(self) -> list[str]:
        return [c.name for c in self.columns if not c.nullable]

    def all_expectations(self) -> list[Expectation]:
        """Monitor-only expectations plus those attached to quarantine rules."""
        out = list(self.expectations)
        out += [Expectation(r.expectation, r.check, r.column) for r in self.rules if r.expectation]
        return out


def _column(d: dict) -> Column:
    parse = d.get("parse", {})
    return Column(
        name=d["name"],
        type=d["type"],
        source_type=d.get("source_type"),
        nullable=d.get("nullable", True),
        formats=tuple(parse.get("formats", ())),
        timezone=parse.get("timezone", "UTC"),
        pattern=d.get("pattern"),
        contains=d.get("contains"),
        tags=dict(d.get("tags", {})),
    )


def _rule(d: dict) -> Rule:
    return Rule(
        flag=d["flag"],
        check=d["check"],
        column=d["column"],
        message=d["message"],
        expectation=d.get("expectation"),
        values=tuple(d.get("values", ())),
        min=d.get("min"),
        max=d.get("max"),
    )


def spec_from_dict(d: dict) -> FeedSpec:
    csv = d.get("csv", {})
    return FeedSpec(
        name=d["name"],
        feed=d["feed"],
        kind=d["kind"],
        description=d.get("description", ""),
        columns=tuple(_column(c) for c in d["columns"]),
        rules=tuple(_rule(r) for r in d.get("rules", ())),
        expectations=tuple(Expectation(e["name"], e["check"], e["column"]) for e in d.get("expectations", ())),
        derived=tuple(Derived(x["name"], x["type"], x["expression"], dict(x.get("tags", {}))) for x in d.get("derived", ())),
        primary_key=tuple(d.get("primary_key", ())),
        natural_key=tuple(d.get("natural_key", ())),
        # A spec without CSV options reads a header line and tab-separated cells.
        csv_header=csv.get("header", True),
        csv_delimiter=csv.get("delimiter", "\t"),
        freshness_minutes=int(d.get("freshness_minutes", 1440)),
        retention_days=int(d.get("retention_days", 365)),
        table_tags=dict(d.get("table_tags", {})),
        measurements=tuple(Measurement(m["name"], m["column"], m.get("unit")) for m in d.get("measurements", ())),
        registry=d.get("registry"),
    )


@lru_cache(maxsize=None)
def load_spec(name: str) -> FeedSpec:
    """Load a bundled spec by table name, e.g. ``speed_readings``."""
    text = resources.files("plantwatch.specs").joinpath(f"{name}.json").read_text(encoding="utf-8")
    return spec_from_dict(json.loads(text))


def registry_spec(feed: str) -> FeedSpec:
    return load_spec(f"{feed}_components")


def readings_spec(feed: str) -> FeedSpec:
    return load_spec(f"{feed}_readings")


def all_specs() -> list[FeedSpec]:
    """The eight bundled feeds, registries first, in feed order."""
    return [registry_spec(f) for f in REGISTRY_FEEDS] + [readings_spec(f) for f in READING_FEEDS]
