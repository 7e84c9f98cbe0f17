"""How much an account, a device or an address bought just before each purchase.

The purchases of an account, device or address form a line, ordered by time.  Lines are
dealt out to tasks, and each task finds where every span begins by binary search, so the
work is the same for every purchase, however many fall into a span.

A line with too many purchases for one task is summed in slices (``prefix_sums``): a count
over the last hour is the difference of two running counts, up to the purchase and up to
just before the hour began.  Every purchase therefore puts marks on the line, at its own
time and one span earlier, and running sums are read off at the marks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskwise.functions.ip import ip_to_integer
from riskwise.operators.geo import ip_integer_sql
from riskwise.operators.ordering import prefix_sums, rows_per_task
from riskwise.plans.preparation import PURCHASES_CTE_SQL
from riskwise.session import cut_lineage

#: Whose purchases are counted, and by which column.
LINES = {"account": "user_id", "device": "device_id", "address": "_address"}
#: Spans before a purchase, in hours.
SPANS = {"1h": 1, "24h": 24, "7d": 168}
VELOCITY_COLUMNS = [f"{line}_{what}_{span}" for line in LINES for what in ("purchases", "value") for span in SPANS]
HOUR = 3_600_000_000


def recent_velocity(purchases: DataFrame) -> DataFrame:
    """``txn_id`` and, for account, device and address and each span, the number of
    purchases and their total value from one span before the purchase up to it, both ends
    and the purchase itself included.

    Later purchases change nothing.  Purchases without a time are not counted and have
    nulls, as have those without a device or address in its columns.  A null value adds 0.
    Values are summed in millionths, so that no rounding builds up along a line."""
    # stored, as the sizes of the lines, the lines and the result read them
    rows = cut_lineage(purchases.withColumn("_address", ip_to_integer("ip_address")).select(
        "txn_id", F.expr("timestampdiff(MICROSECOND, TIMESTAMP_NTZ'1970-01-01 00:00:00', purchase_time)").alias("_at"),
        F.expr("coalesce(cast(round(purchase_value * 1000000) AS bigint), 0)").alias("_value"),
        *LINES.values()), "timed_purchases")
    timed = rows.where("_at IS NOT NULL").select("txn_id", "_at", "_value", F.explode(F.array(*[
        F.struct(F.lit(line).alias("line"), F.col(column).cast("string").alias("owner"))
        for line, column in LINES.items()])).alias("_of")).where("_of.owner IS NOT NULL").select(
        "txn_id", "_of.*", "_at", "_value")
    most = rows_per_task(rows.sparkSession)
    if rows.count() <= most:
        read = _whole_lines(timed)
    else:
        # at most one for every ``most`` rows
        long = F.broadcast(cut_lineage(timed.groupBy("line", "owner").count().where(F.col("count") > most)
                                       .select("line", "owner"), "long_lines"))
        read = _whole_lines(timed.join(long, ["line", "owner"], "left_anti"))
        if not long.isEmpty():
            read = read.unionByName(_sliced_lines(timed.join(long, ["line", "owner"], "left_semi")))
    # dealt out before the lines become columns, as most of those are empty until then
    wide = read.repartition("txn_id").groupBy("txn_id").agg(*[
        F.max(F.when(F.col("line") == line, F.col(f"{what}_{span}"))).alias(f"{line}_{what}_{span}")
        for line in LINES for what in ("purchases", "value") for span in SPANS])
    return rows.select("txn_id").join(wide, "txn_id", "left").select("txn_id", *[
        (F.col(name) / 1e6).alias(name) if "_value_" in name else F.col(name) for name in VELOCITY_COLUMNS])


def _whole_lines(timed: DataFrame) -> DataFrame:
    """(txn_id, line, purchases and value of each span), each line in one task."""
    def totals(rows: pa.Table) -> pa.RecordBatch:
        at, value = (rows.column(c).to_numpy() for c in ("_at", "_value"))
        # one time axis for all lines: pauses longer than any span, and those between lines, count as just longer
        longest = max(SPANS.values()) * HOUR + 1
        pause = np.minimum(np.diff(at, prepend=at[0]), longest)
        pause[_begins(rows)] = longest
        axis = np.cumsum(pause)
        end = np.searchsorted(axis, axis, "right")
        running = np.append(0, np.cumsum(value))
        found = {"txn_id": rows.column("txn_id"), "line": rows.column("line")}
        for span, hours in SPANS.items():
            begin = np.searchsorted(axis, axis - hours * HOUR, "left")
            found |= {f"purchases_{span}": end - begin, f"value_{span}": running[end] - running[begin]}
        return pa.table(found).combine_chunks()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # the last line of a batch may go on in the next one
        waiting: list[pa.Table] = []
        for batch in batches:
            if not batch.num_rows:
                continue
            rows = pa.Table.from_batches([batch])
            last = waiting[-1].slice(waiting[-1].num_rows - 1) if waiting else rows.slice(0, 0)
            begins = _begins(pa.concat_tables([last, rows])) - last.num_rows
            begins = begins[begins >= (0 if waiting else 1)]
            if len(begins):
                yield from totals(pa.concat_tables([*waiting, rows.slice(0, begins[-1])])).to_batches()
                waiting, rows = [], rows.slice(begins[-1])
            waiting.append(rows)
        if waiting:
            yield from totals(pa.concat_tables(waiting)).to_batches()

    columns = ", ".join(f"purchases_{span} long, value_{span} long" for span in SPANS)
    return (timed.repartition("line", "owner").sortWithinPartitions("line", "owner", "_at")
            .mapInArrow(run, f"txn_id long, line string, {columns}"))


def _begins(rows: pa.Table) -> np.ndarray:
    """Where a line begins in ordered rows, but for the first."""
    n = max(rows.num_rows - 1, 0)
    other = [pc.not_equal(rows.column(c).slice(1), rows.column(c).slice(0, n)).to_numpy() for c in ("line", "owner")]
    return np.flatnonzero(other[0] | other[1]) + 1


def _sliced_lines(timed: DataFrame) -> DataFrame:
    """The same for lines of any length."""
    # marks before a span stand ahead of purchases of the same time, the mark at the purchase behind them
    marks = ", ".join(f"named_struct('mark', '{span}', 'at', _at - {hours * HOUR}, 'turn', 0, 'n', 0L, 'value', 0L)"
                      for span, hours in SPANS.items())
    events = timed.select("txn_id", "line", "owner", F.expr(f"""inline(array({marks},
        named_struct('mark', '', 'at', _at, 'turn', 1, 'n', 1L, 'value', _value),
        named_struct('mark', 'now', 'at', _at, 'turn', 2, 'n', 0L, 'value', 0L)))"""))
    summed = prefix_sums(events, ["line", "owner"], ["at", "turn", "txn_id", "mark"], {"n": "_n", "value": "_sum"})

    def at(mark: str, total: str):
        return F.max(F.when(F.col("mark") == mark, F.col(total)))

    return summed.where("mark <> ''").groupBy("txn_id", "line").agg(*[
        (at("now", total) - at(span, total)).alias(f"{what}_{span}")
        for span in SPANS for what, total in (("purchases", "_n"), ("value", "_sum"))])


def _velocity_sql() -> str:
    columns = []
    for line, column in LINES.items():
        for what, total in (("purchases", "count(*)"), ("value", "sum(coalesce(purchase_value, 0))")):
            columns += [f"""CASE WHEN purchase_time IS NOT NULL AND {column} IS NOT NULL THEN {total} OVER (
  PARTITION BY {column} ORDER BY purchase_time RANGE BETWEEN INTERVAL {hours} HOUR PRECEDING AND CURRENT ROW)
  END AS {line}_{what}_{span}""" for span, hours in SPANS.items()]
    return f"""WITH {PURCHASES_CTE_SQL}, q AS (SELECT *, {ip_integer_sql()} AS _address FROM p)
SELECT txn_id, {', '.join(columns)} FROM q"""


# Reference SQL: the same counts and sums as sliding windows.
RECENT_VELOCITY_SQL = _velocity_sql()
