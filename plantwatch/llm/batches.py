"""Adding Python-computed columns to a DataFrame, one bounded Arrow batch at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

#: Characters of input text that one call works on, give or take one row.
BATCH_BYTES = 16 << 20
#: Bytes of the batches in which Spark sends rows to Python, give or take one row.
SENT_BYTES = 6 << 20


def in_small_batches(df: DataFrame) -> DataFrame:
    """The frame, whose rows go to Python in batches bounded by their size, not just their number.

    This is a setting of the session; without it, 10,000 long texts would make one batch.
    """
    df.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", SENT_BYTES)
    return df


def utf8(column: str) -> Column:
    """The column's text as UTF-8 bytes; null counts as empty."""
    return F.coalesce(F.col(column).cast("string"), F.lit("")).cast("binary")


def text(column: str) -> Column:
    """The column's text; null counts as empty."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def slices(batch: pa.RecordBatch, most: int = BATCH_BYTES) -> Iterator[pa.RecordBatch]:
    """The batch in pieces of about equal row counts and at most about `most` bytes on average."""
    pieces = max(1, min(batch.num_rows, -(-batch.nbytes // most)))
    step = -(-batch.num_rows // pieces) or 1
    for start in range(0, batch.num_rows, step):
        yield batch.slice(start, step)


def released(results: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The batches; what Arrow keeps of each for later use goes back to the system, as other workers share the memory."""
    for batch in results:
        yield batch
        del batch
        pa.default_memory_pool().release_unused()


def extend(
    df: DataFrame,
    inputs: list[Column],
    results: str,
    compute: Callable[..., list],
    keep: Iterable[str] | None = None,
) -> DataFrame:
    """Adds the columns of the schema string `results` to those that `keep` names (default: all).

    `compute` gets one Arrow array for each of `inputs` and returns one list or array for each result.
    A kept column whose name equals a result's gives way to the result. No rows are moved.
    """
    added = T.StructType.fromDDL(results)
    taken = {name.lower() for name in added.names}
    kept = [name for name in (df.columns if keep is None else keep) if name.lower() not in taken]
    source = df.select(*(F.col(f"`{name}`") for name in kept), *(c.alias(f"__input_{i}") for i, c in enumerate(inputs)))
    schema = T.StructType([*source.schema.fields[: len(kept)], *added.fields])
    arrow = to_arrow_schema(schema)
    width = len(kept)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in slices(whole):
                made = compute(*batch.columns[width:])
                columns = [c.cast(f.type) for c, f in zip(batch.columns[:width], arrow, strict=False)]
                columns += [
                    x.cast(f.type) if isinstance(x, pa.Array) else pa.array(x, f.type)
                    for x, f in zip(made, list(arrow)[width:], strict=True)
                ]
                yield pa.RecordBatch.from_arrays(columns, schema=arrow)

    return in_small_batches(source).mapInArrow(lambda batches: released(run(batches)), schema)


def chosen(df: DataFrame, column: str, choose: Callable[[pa.Array], np.ndarray]) -> DataFrame:
    """The rows whose text `choose` marks as true, with null as an empty text. Each row goes to Python once."""
    place = df.columns.index(column)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in slices(whole):
                yield batch.filter(pa.array(choose(batch.column(place).cast(pa.string()).fill_null(""))))

    return in_small_batches(df).mapInArrow(lambda batches: released(run(batches)), df.schema)
