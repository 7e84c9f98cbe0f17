"""Right-closed binning with labels, as a CASE expression.

Spark's Bucketizer is left-closed; these bands are ``(a, b]`` as the reports
define them, and values outside every band give NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def right_closed_band(x: Column, lower: float, bands: list[tuple[float | None, str]],
                      include_lowest: bool = False) -> Column:
    """Label ``x`` by the first band ``(previous upper, upper]`` holding it.

    ``lower`` is the lower edge of the first band; ``None`` as an upper bound
    means unbounded.  With ``include_lowest`` the first band also holds ``lower``.
    """
    expr = None
    prev = lower
    for i, (upper, label) in enumerate(bands):
        cond = (x >= prev) if (i == 0 and include_lowest) else (x > prev)
        if upper is not None:
            cond = cond & (x <= upper)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
        prev = upper
    return expr


def band_table_rows(bands: list[tuple[float | None, str]]) -> list[tuple[str, int]]:
    """(label, order) pairs of a band list, for reports that list empty bands."""
    return [(label, i) for i, (_, label) in enumerate(bands)]
