"""Ordered computations that stay balanced when one group is huge.

A window ``partitionBy(g).orderBy(o)`` sends every row of a group to one task,
so a single account or class holding a third of the rows would run in one task.
When a size check shows that the largest group fits one task, the helpers use
that plain window.  Otherwise they range-partition on ``(g, o)``: Spark samples the sort key
and cuts it into ``n`` balanced, ordered slices, so a large group spans many
tasks.  Each task scans its slice in order (Arrow batches through pandas), and
a small per-slice summary (at most one row per slice and group) carries running
totals and last values across slice borders.

``prefix_sums``      inclusive running sums per group in a total order.
``previous_values``  the previous row's values per group in a total order.
"""

from __future__ import annotations

from typing import Iterator

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StructField, StructType

from riskwise.session import cut_lineage, shuffle_partitions

ROWS_PER_TASK_CONF = "riskwise.rowsPerTask"
DEFAULT_ROWS_PER_TASK = 1_000_000


def rows_per_task(spark) -> int:
    """Largest group one task may hold; larger groups take the sliced path."""
    return int(spark.conf.get(ROWS_PER_TASK_CONF, str(DEFAULT_ROWS_PER_TASK)))


def largest_group(df: DataFrame, group_cols: list[str]) -> int:
    """Rows in the largest group (a partially aggregated count)."""
    if not group_cols:
        return df.count()
    row = df.groupBy(*group_cols).agg(F.count(F.lit(1)).alias("_n")).agg(F.max("_n")).first()
    return int(row[0] or 0)


def _fits_one_task(df: DataFrame, group_cols: list[str]) -> bool:
    return largest_group(df, group_cols) <= rows_per_task(df.sparkSession)

_PID = "_slice"
_SEQ = "_seq"
_FIRST = "_first_in_slice"


def _sort_column(spec: Column | str) -> Column:
    return F.col(spec) if isinstance(spec, str) else spec


def _slices(df: DataFrame, group_cols: list[str], order: list[Column | str],
            num_partitions: int | None) -> DataFrame:
    n = num_partitions or shuffle_partitions(df.sparkSession)
    keys = [F.col(g) for g in group_cols] + [_sort_column(o) for o in order]
    return df.repartitionByRange(n, *keys).sortWithinPartitions(*keys)


def _group_change(pdf: pd.DataFrame, group_cols: list[str], carry_key) -> pd.Series:
    """True where a row starts a new group within the batch (given the
    previous batch's last key)."""
    if not group_cols:
        start = pd.Series(False, index=pdf.index)
        if carry_key is None:
            start.iloc[0] = True
        return start
    keys = pdf[group_cols]
    prev = keys.shift(1)
    if carry_key is not None:
        for i, g in enumerate(group_cols):
            prev.iloc[0, i] = carry_key[i]
    same = pd.Series(True, index=pdf.index)
    for g in group_cols:
        a, b = keys[g], prev[g]
        same &= (a == b) | (a.isna() & b.isna())
    if carry_key is None:
        same.iloc[0] = False
    return ~same


def _scan_slice(group_cols: list[str], sum_cols: list[str], lag_cols: list[str],
                local_names: dict[str, str]):
    """Per-slice scan: running sums and previous values inside the slice."""

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pid = TaskContext.get().partitionId()
        carry_key = None
        carry_sums = {c: 0 for c in sum_cols}
        carry_last = {c: None for c in lag_cols}
        seq0 = 0
        for pdf in batches:
            if pdf.empty:
                continue
            pdf = pdf.reset_index(drop=True)
            start = _group_change(pdf, group_cols, carry_key)
            seg = start.cumsum()
            first_seg_continues = not bool(start.iloc[0])
            for c in sum_cols:
                vals = pdf[c].fillna(0)
                run = vals.groupby(seg).cumsum()
                if first_seg_continues:
                    run = run + (seg == seg.iloc[0]) * carry_sums[c]
                pdf[local_names[c]] = run
            for c in lag_cols:
                col = pdf[c]
                if pd.api.types.is_integer_dtype(col.dtype):
                    col = col.astype("Int64")
                prev = col.groupby(seg).shift(1).where(~start)
                if first_seg_continues and carry_last[c] is not None:
                    prev.iloc[0] = carry_last[c]
                pdf[local_names[c]] = prev
            pdf[_PID] = pid
            pdf[_SEQ] = range(seq0, seq0 + len(pdf))
            pdf[_FIRST] = False
            if carry_key is None:
                pdf.loc[0, _FIRST] = True
            seq0 += len(pdf)
            last = pdf.iloc[-1]
            carry_key = tuple(last[g] for g in group_cols)
            for c in sum_cols:
                carry_sums[c] = last[local_names[c]]
            for c in lag_cols:
                carry_last[c] = None if pd.isna(last[c]) else last[c]
            yield pdf

    return scan


def _scan(df: DataFrame, group_cols: list[str], order: list[Column | str],
          sum_cols: list[str], lag_cols: list[str], local_names: dict[str, str],
          num_partitions: int | None) -> DataFrame:
    ranged = _slices(df, group_cols, order, num_partitions)
    fields = list(ranged.schema.fields)
    by_name = {f.name: f for f in fields}
    for c in sum_cols:
        fields.append(StructField(local_names[c], by_name[c].dataType))
    for c in lag_cols:
        fields.append(StructField(local_names[c], by_name[c].dataType))
    fields += [StructField(_PID, LongType()), StructField(_SEQ, LongType()),
               StructField(_FIRST, BooleanType())]
    return ranged.mapInPandas(_scan_slice(group_cols, sum_cols, lag_cols, local_names),
                              StructType(fields))


def prefix_sums(df: DataFrame, group_cols: list[str], order: list[Column | str],
                sums: dict[str, str], num_partitions: int | None = None,
                small_groups: bool = False) -> DataFrame:
    """Add inclusive running sums ``sums[c]`` of each column ``c`` per group.

    ``order`` must be a total order within a group (append a unique id when
    values can tie).  The result keeps every input column.  With
    ``small_groups`` the per-slice summary, bounded by slices + groups rows,
    is broadcast.
    """
    if _fits_one_task(df, group_cols):
        # every group fits one task: a plain running-sum window
        w = Window.partitionBy(*group_cols).orderBy(*[_sort_column(o) for o in order]) \
            .rowsBetween(Window.unboundedPreceding, 0)
        return df.select(*df.columns, *[F.sum(F.coalesce(F.col(c), F.lit(0))).over(w).alias(name)
                                        for c, name in sums.items()])
    local = {c: f"_local_{c}" for c in sums}
    # stored once: the per-slice totals and the rows must see the same slices
    scanned = cut_lineage(_scan(df, group_cols, order, list(sums), [], local, num_partitions))
    totals = (scanned.groupBy(_PID, *group_cols)
              .agg(*[F.max_by(F.col(local[c]), F.col(_SEQ)).alias(f"_tot_{c}") for c in sums]))
    before = Window.partitionBy(*group_cols).orderBy(_PID).rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = totals.select(
        _PID, *group_cols,
        *[F.coalesce(F.sum(f"_tot_{c}").over(before), F.lit(0)).alias(f"_off_{c}") for c in sums])
    if small_groups:
        offsets = F.broadcast(offsets)
    joined = scanned.join(offsets, on=[_PID, *group_cols], how="left") if group_cols else \
        scanned.join(offsets, on=[_PID], how="left")
    out = joined.select(
        *df.columns,
        *[(F.col(local[c]) + F.col(f"_off_{c}")).alias(name) for c, name in sums.items()])
    return out


def previous_values(df: DataFrame, group_cols: list[str], order: list[Column | str],
                    values: dict[str, str], num_partitions: int | None = None) -> DataFrame:
    """Add ``values[c]`` = column ``c`` of the previous row of the same group in
    ``order`` (NULL on a group's first row).  ``order`` must be total."""
    if _fits_one_task(df, group_cols):
        # every group fits one task: a plain lag window
        w = Window.partitionBy(*group_cols).orderBy(*[_sort_column(o) for o in order])
        return df.select(*df.columns, *[F.lag(c).over(w).alias(name) for c, name in values.items()])
    local = {c: f"_prev_{c}" for c in values}
    scanned = cut_lineage(_scan(df, group_cols, order, [], list(values), local, num_partitions))
    # last row of every non-empty slice: at most one row per slice
    last = (scanned.groupBy(_PID)
            .agg(F.max_by(F.struct(*[F.col(g) for g in group_cols],
                                   *[F.col(c) for c in values]), F.col(_SEQ)).alias("_last")))
    prev_slice = Window.orderBy(_PID)
    carried = F.broadcast(last.select(
        F.col(_PID), F.lag("_last").over(prev_slice).alias("_carry")))
    joined = scanned.join(carried, on=_PID, how="left")
    same_group = F.lit(True)
    for g in group_cols:
        same_group = same_group & F.col(f"_carry.{g}").eqNullSafe(F.col(g))
    take_carry = F.col(_FIRST) & F.col("_carry").isNotNull() & same_group
    return joined.select(
        *df.columns,
        *[F.when(take_carry, F.col(f"_carry.{c}")).otherwise(F.col(local[c])).alias(name)
          for c, name in values.items()])
