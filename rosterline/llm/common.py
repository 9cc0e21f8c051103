"""Helpers that several corpus operators share."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: A word of a text is a run of anything but these characters.
SPACE = r"[\x20\x09-\x0D]+"


def slices(batches: Iterator[pa.RecordBatch], rows: int = 256) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches into short ones, so that few texts at a time become Python objects.

    At the end, the memory of the batches goes back to the system. Spark keeps its Python workers for later tasks,
    and what they hold would be missing there.
    """
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)
    batch = None
    pa.default_memory_pool().release_unused()


def even_slices(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches into parts of about ``size`` bytes, of one row at least."""
    for batch in batches:
        rows = max(1, batch.num_rows * size // max(1, batch.nbytes))
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)
    batch = None
    pa.default_memory_pool().release_unused()


def word_count(text: Column) -> Column:
    """Number of words in a text; 0 for null."""
    body = F.regexp_replace(text, r"^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$", "")
    return F.when(F.length(body) > 0, F.size(F.split(body, SPACE))).otherwise(0).cast("long")


def running_start(
    rows: DataFrame, groups: Sequence[str], cell: str, order: Sequence[str], value: str, name: str
) -> DataFrame:
    """Add ``name``: the sum of ``value`` over all earlier rows of the same group.

    Rows are ordered by ``cell``, then by ``order``. Sums per cell are added up first and each cell
    is then numbered on its own, so even one huge group is spread over as many tasks as it has
    cells. ``groups`` and ``cell`` must not be null.
    """
    totals = rows.groupBy(*groups, cell).agg(F.sum(value).alias("_total"))
    before = Window.partitionBy(*groups).orderBy(cell).rowsBetween(Window.unboundedPreceding, -1)
    bases = totals.select(*groups, cell, F.coalesce(F.sum("_total").over(before), F.lit(0)).alias("_base"))
    inside = Window.partitionBy(*groups, cell).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (
        rows.join(bases, [*groups, cell])
        .withColumn(name, F.col("_base") + F.coalesce(F.sum(value).over(inside), F.lit(0)))
        .drop("_base")
    )
