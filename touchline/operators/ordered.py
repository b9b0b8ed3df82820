"""Results that depend on a group's rows in order, for groups of any size.

A window over a whole group sorts it in one task, and one shared browser or one busy person can hold a large share of all rows.
``in_ranges`` deals rows to tasks by ranges of (group, order), works out in order what depends on earlier rows of the same range, and
writes all of it with the number of the range. So rows move between machines once. What earlier ranges pass on is looked up
afterwards: only a group that a border cuts has any, so that table has fewer rows than there are ranges.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchline.sources.sinks import materialize

RANGE = "_range"


def _continued(group: str, step: Callable) -> Callable:
    """A task over rows in order of ``group``. ``step`` gets each batch, the place in it at which each row's group begins (-1: in an earlier
    batch) and what the step before returned; it returns a batch and what the next one needs."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = passed = None
        for batch in batches:
            if batch.num_rows:
                keys = batch.column(group)
                codes = keys.dictionary_encode(null_encoding="encode").indices.to_numpy()
                begins = np.maximum.accumulate(np.where(np.diff(codes, prepend=-1) != 0, np.arange(len(codes)), 0))
                if last is not None and last.as_py() == keys[0].as_py():
                    begins[begins == 0] = -1
                done, passed = step(batch, begins, passed)
                last = keys[-1]
                yield done

    return run


def _number(time: str) -> Callable:
    """Adds ``_number``, from 1 within a group, and ``_previous``, the time of the row before."""

    def step(batch: pa.RecordBatch, begins: np.ndarray, passed):
        times, at = batch.column(time), np.arange(batch.num_rows)
        count, before = passed or (0, pa.nulls(1, times.type))
        numbers = at + 1 + np.where(begins < 0, count, -begins)
        previous = pc.if_else(pa.array(begins == at), pa.scalar(None, times.type), pa.concat_arrays([before, times.slice(0, len(times) - 1)]))
        done = pa.RecordBatch.from_arrays([*batch.columns, pa.array(numbers, pa.int64()), previous], names=[*batch.schema.names, "_number", "_previous"])
        return done, (int(numbers[-1]), times.slice(len(times) - 1))

    return step


def _fill(value: str) -> Callable:
    """Replaces a NULL ``value`` by the last one before it in the group."""

    def step(batch: pa.RecordBatch, begins: np.ndarray, passed):
        values, at = batch.column(value), np.arange(1, batch.num_rows + 1)
        # Place 0 is what the batch before passes on.
        known = np.maximum.accumulate(np.where(values.is_valid().to_numpy(zero_copy_only=False), at, 0))
        found = pa.concat_arrays([pa.nulls(1, values.type) if passed is None else passed, values]).take(pa.array(known, mask=known <= begins))
        columns = [found if name == value else column for name, column in zip(batch.schema.names, batch.columns, strict=True)]
        return pa.RecordBatch.from_arrays(columns, names=batch.schema.names), found.slice(len(found) - 1)

    return step


def in_ranges(df: DataFrame, group: str, order: list[str], write: bool = True, fill: str | None = None, dealt: bool = False, without: str = "") -> DataFrame:
    """``df`` with the number of each row's range, written once.

    Rows also get their ``_number`` within group and range and ``_previous``, the first ``order`` column of the row before; with ``fill``,
    NULLs in that column are replaced by the last value before them instead. ``dealt`` says that ``df`` lies in ranges of the group and
    the first ``order`` column already. The column ``without`` serves to order rows and isn't written. Without ``write`` all rows are one range, and nothing runs.
    """
    if not write:
        whole, df = Window.partitionBy(group).orderBy(*order), df.withColumn(RANGE, F.lit(0))
        if fill:
            return df.withColumn(fill, F.last(fill, ignorenulls=True).over(whole.rowsBetween(Window.unboundedPreceding, 0)))
        return df.withColumn("_number", F.row_number().over(whole).cast("bigint")).withColumn("_previous", F.lag(order[0]).over(whole))
    rows = (df if dealt else df.repartitionByRange(group, *order)).sortWithinPartitions(group, *order).withColumn(RANGE, F.spark_partition_id()).drop(without)
    schema = rows.schema if fill else rows.select("*", F.lit(0).cast("bigint").alias("_number"), F.col(order[0]).alias("_previous")).schema
    return materialize(rows.mapInArrow(_continued(group, _fill(fill) if fill else _number(order[0])), schema), "ranges")


def _passed_on(ranges: DataFrame, group: str, *columns) -> DataFrame:
    """``columns`` over the earlier ranges of a group, for the ranges that have earlier ones."""
    first = F.min(RANGE).over(Window.partitionBy(group))
    return F.broadcast(ranges.select(group, RANGE, *columns, first.alias("_first")).where(F.col(RANGE) > F.col("_first")).drop("_first"))


def numbered(df: DataFrame, group: str, time: str, write: bool = False) -> DataFrame:
    """Rows of ``in_ranges``, ordered by ``time`` first, with ``_number`` (from 1) and ``_previous`` counted over their whole group.

    With ``write``, what earlier ranges pass on is worked out once, for results that are read several times.
    """
    ranges = df.groupBy(group, RANGE).agg(F.count(F.lit(1)).alias("_n"), F.max(time).alias("_last"))
    over = Window.partitionBy(group).orderBy(RANGE)
    before = F.sum("_n").over(over.rowsBetween(Window.unboundedPreceding, -1)).alias("_before")
    earlier = _passed_on(ranges, group, before, F.lag("_last").over(over).alias("_carried"))
    if write:
        earlier = F.broadcast(materialize(earlier, "passed-on"))
    return (
        df.join(earlier, [group, RANGE], "left")
        .withColumn("_previous", F.coalesce("_previous", F.when(F.col("_number") == 1, F.col("_carried"))))
        .withColumn("_number", F.col("_number") + F.coalesce("_before", F.lit(0)))
        .drop("_before", "_carried", RANGE)
    )


def carried_forward(df: DataFrame, group: str, order: list[str], value: str) -> DataFrame:
    """Rows of ``in_ranges``, filled with ``value``, in which a NULL that is left is replaced by the last value of the group's earlier ranges."""
    has = F.col(value).isNotNull()
    ranges = df.groupBy(group, RANGE).agg(F.max_by(value, F.when(has, F.struct(*order))).alias("_last"))
    over = Window.partitionBy(group).orderBy(RANGE).rowsBetween(Window.unboundedPreceding, -1)
    earlier = _passed_on(ranges, group, F.last("_last", ignorenulls=True).over(over).alias("_carried"))
    return df.join(earlier, [group, RANGE], "left").withColumn(value, F.coalesce(value, "_carried")).drop("_carried", RANGE)
