"""Typing, row rules, quarantine and expectation counts, all driven by feed specs.

A feed's rules are evaluated in one projection: each rule yields a boolean flag
column (NULL when the rule does not apply, e.g. a range check on a missing
value), ``_quarantine_reason`` lists the messages of the false flags in rule
order, and ``_is_valid`` is true when no flag is false. Valid and quarantined
rows are complementary filters of the same frame, so together they are the input.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plantwatch.functions.parsing import parse_date, parse_declared, parse_event_time, parse_number
from plantwatch.spec import Column as ColumnSpec
from plantwatch.spec import Expectation, FeedSpec, Rule
from plantwatch.sources.tables import LINEAGE_COLUMNS

REASON_COL = "_quarantine_reason"
VALID_COL = "_is_valid"
#: The formats that ``parse_event_time`` reads in one go.
EVENT_TIME_FORMATS = ("dd/MM/yyyy HH:mm", "iso")
RESCUED_COL = "_rescued_data"
DELIVERED_COL = "_delivered"


def parse_as(c: Column, type_name: str) -> Column:
    """Landed text to a declared type; values that do not fit become NULL."""
    if type_name == "timestamp":
        return parse_event_time(c)
    if type_name == "date":
        return parse_date(c)
    if type_name == "double":
        return parse_number(c)
    if type_name == "string":
        return c
    raise ValueError(f"unsupported declared type {type_name!r}")


def parse_cell(c: ColumnSpec) -> Column:
    """A landed cell in its declared type, read by the declared formats and time zone."""
    if c.type == "timestamp" and c.formats and (c.formats, c.timezone) != (EVENT_TIME_FORMATS, "UTC"):
        return parse_declared(c.name, c.formats, c.timezone)
    return parse_as(F.col(c.name), c.type)


def typed(df: DataFrame, spec: FeedSpec) -> DataFrame:
    """Apply the declared types in place (one projection) and add derived columns."""
    casts = {c.name: parse_cell(c) for c in spec.columns if c.type != "string"}
    out = df.withColumns(casts) if casts else df
    if spec.derived:
        out = out.withColumns({d.name: F.expr(d.expression).cast(d.type) for d in spec.derived})
    return out


def check_column(check: str, value: Column, *, values=(), lo=None, hi=None, pattern=None, text=None) -> Column:
    """The outcome of one check on a typed value; NULL means "does not apply"."""
    if check in ("not_null", "parsed", "numeric"):
        return value.isNotNull()
    if check == "in":
        return F.coalesce(value.isin(list(values)), F.lit(False))
    if check == "between":
        # NULL for a NULL value (comparisons with NULL are NULL), false for NaN. No
        # CASE around it, so the parsed value is a common subexpression of the flag.
        return (value >= F.lit(lo)) & (value <= F.lit(hi)) & ~F.isnan(value)
    if check == "regex":
        return F.when(value.isNotNull(), value.rlike(pattern))
    if check == "contains":
        return F.when(value.isNotNull(), value.contains(text))
    raise ValueError(f"unknown check {check!r}")


def rule_flag(rule: Rule) -> Column:
    return check_column(rule.check, F.col(rule.column), values=rule.values, lo=rule.min, hi=rule.max)


def quality_flags(df: DataFrame, rules: tuple[Rule, ...] | list[Rule]) -> DataFrame:
    """Add one flag per rule, the ordered reasons and ``_is_valid`` in one projection."""
    flags = {r.flag: rule_flag(r) for r in rules}
    out = df.withColumns(flags)
    reasons = F.array_compact(F.array(*[F.when(F.col(r.flag) == F.lit(False), F.lit(r.message)) for r in rules]))
    valid = F.lit(True)
    for r in rules:
        valid = valid & F.coalesce(F.col(r.flag), F.lit(True))
    return out.withColumns({REASON_COL: reasons, VALID_COL: valid})


def validate(df: DataFrame, spec: FeedSpec) -> DataFrame:
    """Typed, derived, flagged rows of a reading feed; one row per input row."""
    return quality_flags(typed(df, spec), spec.rules)


def validated_columns(spec: FeedSpec, lineage: tuple[str, ...] = ("_ingest_date", "_source_file")) -> list[str]:
    """Columns a bronze reading table promotes: declared, derived, flags, diagnostics, lineage."""
    return (spec.column_names + [d.name for d in spec.derived] + [r.flag for r in spec.rules]
            + [REASON_COL, VALID_COL] + list(lineage))


def validation_result(df: DataFrame, spec: FeedSpec, lineage: tuple[str, ...] = ("_ingest_date", "_source_file")) -> DataFrame:
    """The validated reading rows with only promoted columns (new landed columns stay behind)."""
    return validate(df, spec).select(*validated_columns(spec, lineage))


def with_delivered_text(df: DataFrame, spec: FeedSpec) -> DataFrame:
    """Raw rows that carry their declared cells, as delivered, through typing and validation."""
    return df.withColumn(DELIVERED_COL, F.struct(*[F.col(c).cast("string").alias(c) for c in spec.column_names]))


def rescued_text(spec: FeedSpec) -> Column:
    """JSON of the cells whose delivered text did not fit their type, by column; NULL when all did."""
    failed = F.array_compact(F.array(*[
        F.when((F.col(f"{DELIVERED_COL}.{c.name}") != "") & F.col(c.name).isNull(),
               F.struct(F.lit(c.name).alias("k"), F.col(f"{DELIVERED_COL}.{c.name}").alias("v")))
        for c in spec.columns if c.type != "string"]))
    return F.when(F.size(failed) > 0, F.to_json(F.map_from_entries(failed)))


def split_validated(raw: DataFrame, spec: FeedSpec, lineage: tuple[str, ...] = LINEAGE_COLUMNS) -> tuple[DataFrame, DataFrame]:
    """Valid and quarantined rows of a reading feed; the latter keep the text of cells that did not parse."""
    flagged = validate(with_delivered_text(raw, spec), spec)
    columns = [c for c in validated_columns(spec, lineage) if c != VALID_COL]
    return (valid_rows(flagged).select(*columns),
            quarantined_rows(flagged).withColumn(RESCUED_COL, rescued_text(spec)).select(*columns, RESCUED_COL))


@contextmanager
def validated_once(raw: DataFrame, spec: FeedSpec, lineage: tuple[str, ...] = LINEAGE_COLUMNS,
                   by: tuple[str, ...] = ()) -> Iterator[tuple[DataFrame, DataFrame, DataFrame]]:
    """Valid rows, quarantined rows (as ``split_validated`` gives them) and expectation counts, to be written in the block.

    The validated rows are kept until then, so that the source is read and each cell parsed once, not once per table.
    """
    flagged = validate(with_delivered_text(raw, spec), spec)
    rescued = F.when(~F.col(VALID_COL), rescued_text(spec)).alias(RESCUED_COL)
    kept = flagged.select(*validated_columns(spec, lineage), rescued).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        yield (valid_rows(kept).drop(VALID_COL, RESCUED_COL), quarantined_rows(kept).drop(VALID_COL),
               counted_expectations(kept, spec, by=by))
    finally:
        kept.unpersist()


def revalidated(quarantined: DataFrame, spec: FeedSpec) -> DataFrame:
    """Stored quarantined rows validated anew: cells that did not parse are read again from their delivered text."""
    texts = F.from_json(RESCUED_COL, "map<string,string>")
    cells = [c for c in spec.columns if c.type != "string"]
    out = quarantined.withColumns({
        "_parsed": F.struct(*[c.name for c in cells]),
        DELIVERED_COL: F.struct(*[F.try_element_at(texts, F.lit(c.name)).alias(c.name) for c in cells])})
    out = out.withColumns({c.name: F.col(f"{DELIVERED_COL}.{c.name}") for c in cells})
    out = out.withColumns({c.name: F.coalesce(F.col(f"_parsed.{c.name}"), parse_cell(c)) for c in cells})
    if spec.derived:
        out = out.withColumns({d.name: F.expr(d.expression).cast(d.type) for d in spec.derived})
    return quality_flags(out, spec.rules).withColumn(RESCUED_COL, rescued_text(spec))


def rejected_cells(raw: DataFrame, spec: FeedSpec) -> DataFrame:
    """A row for each failed rule of each quarantined reading, with the tested cell exactly as delivered."""
    flagged = quarantined_rows(validate(with_delivered_text(raw, spec), spec))
    failures = F.array_compact(F.array(*[
        F.when(F.col(r.flag) == F.lit(False), F.struct(
            F.lit(r.message).alias("reason"), F.lit(r.column).alias("column_name"),
            F.col(f"{DELIVERED_COL}.{r.column}").alias("delivered_text"))) for r in spec.rules]))
    return flagged.select(F.lit(spec.feed).alias("feed"), "UID", "sensor_id", F.explode(failures).alias("f"),
                          "_ingest_date", "_source_file").select(
        "feed", "UID", "sensor_id", "f.*", "_ingest_date", "_source_file")


def valid_rows(flagged: DataFrame) -> DataFrame:
    return flagged.where(F.col(VALID_COL))


def quarantined_rows(flagged: DataFrame) -> DataFrame:
    return flagged.where(~F.col(VALID_COL))


def bronze_registry(df: DataFrame, spec: FeedSpec, lineage: tuple[str, ...] = LINEAGE_COLUMNS) -> DataFrame:
    """Typed registry rows: parsed installation date and the derived path levels. No row is dropped."""
    out = typed(df, spec)
    return out.select(*spec.column_names, *[d.name for d in spec.derived], *[c for c in lineage if c in out.columns])


def expectation_predicate(e: Expectation, spec: FeedSpec) -> Column:
    """Outcome of an expectation on typed rows; a NULL outcome counts as a failure."""
    rule = next((r for r in spec.rules if r.expectation == e.name), None)
    if rule is not None:
        outcome = rule_flag(rule)
    else:
        outcome = check_column(e.check, F.col(e.column))
    return F.coalesce(outcome, F.lit(False))


def expectation_counts(df: DataFrame, spec: FeedSpec, table_name: str | None = None, by: tuple[str, ...] = ()) -> DataFrame:
    """Rows passing and failing each named expectation, measured before any filtering, per value of ``by``."""
    return counted_expectations(typed(df, spec), spec, table_name, by)


def counted_expectations(t: DataFrame, spec: FeedSpec, table_name: str | None = None, by: tuple[str, ...] = ()) -> DataFrame:
    """``expectation_counts`` of rows that are typed already.

    One aggregate (a single scan, partial counts per task) then a small
    unpivot to one row per expectation.
    """
    exps = spec.all_expectations()
    agg = t.groupBy(*by).agg(F.count(F.lit(1)).alias("_rows"),
                *[F.count_if(expectation_predicate(e, spec)).alias(f"_p{i}") for i, e in enumerate(exps)])
    stacked = F.explode(F.array(*[
        F.struct(F.lit(e.name).alias("expectation"), F.col(f"_p{i}").alias("passed")) for i, e in enumerate(exps)
    ])).alias("s")
    return agg.select(F.lit(table_name or spec.name).alias("table_name"), "_rows", stacked, *by).select(
        *by, "table_name",
        F.col("s.expectation").alias("expectation"),
        F.col("s.passed").cast("bigint").alias("passed"),
        (F.col("_rows") - F.col("s.passed")).cast("bigint").alias("failed"),
    )


def declared_rules(spec: FeedSpec) -> list[Rule]:
    """The spec's row rules, or rules derived from its column declarations when it has none."""
    if spec.rules:
        return list(spec.rules)
    rules = []
    for c in spec.columns:
        if not c.nullable:
            check = "parsed" if c.type != "string" else "not_null"
            word = "parse failed" if check == "parsed" else "is null"
            rules.append(Rule(flag=f"_q_{c.name.lower()}_ok", check=check, column=c.name, message=f"{c.name} {word}"))
        if c.pattern:
            rules.append(Rule(flag=f"_q_{c.name.lower()}_pattern", check="regex", column=c.name,
                              message=f"{c.name} does not match {c.pattern}", values=(c.pattern,)))
        if c.contains:
            rules.append(Rule(flag=f"_q_{c.name.lower()}_contains", check="contains", column=c.name,
                              message=f"{c.name} lacks {c.contains}", values=(c.contains,)))
    return rules


def _declared_flag(rule: Rule) -> Column:
    if rule.check == "regex":
        return check_column("regex", F.col(rule.column), pattern=rule.values[0])
    if rule.check == "contains":
        return check_column("contains", F.col(rule.column), text=rule.values[0])
    return rule_flag(rule)


def rule_failure_counts(df: DataFrame, spec: FeedSpec) -> DataFrame:
    """Per rule of the spec: its message and the rows failing it, plus the table's row count."""
    rules = declared_rules(spec)
    t = typed(df, spec)
    agg = t.agg(F.count(F.lit(1)).alias("rows"),
                *[F.count_if(_declared_flag(r) == F.lit(False)).alias(f"_f{i}") for i, r in enumerate(rules)])
    stacked = F.explode(F.array(*[
        F.struct(F.lit(r.flag).alias("rule"), F.lit(r.message).alias("message"), F.col(f"_f{i}").alias("failed"))
        for i, r in enumerate(rules)])).alias("s")
    return agg.select(F.lit(spec.name).alias("table_name"), "rows", stacked).select(
        "table_name", "s.rule", "s.message", F.col("s.failed").cast("bigint").alias("failed"),
        F.col("rows").cast("bigint").alias("rows"))


def derived_values(df: DataFrame, spec: FeedSpec) -> DataFrame:
    """Each row's derived column values as (table_name, UID, _source_file, column, value) rows."""
    t = typed(df, spec)
    pairs = F.explode(F.array(*[
        F.struct(F.lit(d.name).alias("column"), F.col(d.name).cast("string").alias("value")) for d in spec.derived
    ])).alias("d")
    return t.select(F.lit(spec.name).alias("table_name"), "UID", "_source_file", pairs).select(
        "table_name", "UID", "_source_file", "d.column", "d.value")
