"""Helpers for writing wide projections as SQL expression text.

A projection over dozens of columns written as Column objects costs one
round trip to the JVM per operator; the same projection as SQL text is parsed
JVM-side in one call (``selectExpr``), which keeps plan construction cheap.
"""

from __future__ import annotations

import math


def ident(name: str) -> str:
    """A column name as a quoted SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def literal(value) -> str:
    """A Python value as a SQL literal."""
    if value is None:
        return "NULL"
    if isinstance(value, bool):
        return "true" if value else "false"
    if isinstance(value, int):
        return str(value)
    if isinstance(value, float):
        if math.isnan(value):
            return "CAST('NaN' AS DOUBLE)"
        if math.isinf(value):
            return "CAST('Infinity' AS DOUBLE)" if value > 0 else "CAST('-Infinity' AS DOUBLE)"
        return repr(value) + "D"
    return "'" + str(value).replace("\\", "\\\\").replace("'", "\\'") + "'"


def stack(pairs: list[tuple[str, str]], names: tuple[str, str]) -> str:
    """``stack`` expression turning (label, expression) pairs into rows."""
    body = ", ".join(f"{literal(k)}, {e}" for k, e in pairs)
    return f"stack({len(pairs)}, {body}) AS ({ident(names[0])}, {ident(names[1])})"
