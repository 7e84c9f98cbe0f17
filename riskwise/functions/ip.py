"""IPv4 text to the 32-bit integer used for country lookup, as native Spark
expressions (no Python in the hot path)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from riskwise.functions.sql import ident, literal

MAX_IPV4 = 4294967295

# Java regexes; ``\z`` anchors at the very end so a trailing newline never matches.
_DOTTED_QUAD = r"^[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\z"
_DECIMAL_NUMBER = r"^[0-9]+(\.[0-9]+)?\z"


def ip_to_integer_sql(column: str) -> str:
    """The parser below as Spark SQL text over the column ``column``."""
    s = f"trim({ident(column)})"
    octets = [f"CAST(element_at(split({s}, '\\\\.'), {i}) AS BIGINT)" for i in range(1, 5)]
    in_range = " AND ".join(f"{o} <= 255" for o in octets)
    quad = f"{octets[0]} * 16777216 + {octets[1]} * 65536 + {octets[2]} * 256 + {octets[3]}"
    number = f"try_cast(regexp_extract({s}, '^([0-9]+)', 1) AS BIGINT)"
    value = (f"CASE WHEN {s} RLIKE {literal(_DOTTED_QUAD)} THEN CASE WHEN {in_range} THEN {quad} END "
             f"WHEN {s} RLIKE {literal(_DECIMAL_NUMBER)} THEN {number} END")
    return f"CAST(CASE WHEN ({value}) <= {MAX_IPV4} THEN ({value}) END AS BIGINT)"


def ip_to_integer(ip: Column | str) -> Column:
    """Map IP address text to a long, or NULL when it is not an IPv4 address.

    Leading and trailing spaces are ignored.  A dotted quad ``a.b.c.d`` whose
    groups have one to three digits and are at most 255 gives
    ``a*2^24 + b*2^16 + c*2^8 + d``.  A plain decimal number, optionally with a
    fractional part, gives its value rounded down.  Anything else, or a result
    above 2^32 - 1, gives NULL.
    """
    if isinstance(ip, str):
        # one SQL expression: planned in a single call
        return F.expr(ip_to_integer_sql(ip))
    return _column_form(ip)


def _column_form(ip: Column) -> Column:
    s = F.trim(ip)
    parts = F.split(s, r"\.")
    octets = [F.element_at(parts, i).cast("bigint") for i in range(1, 5)]
    quad_ok = F.lit(True)
    for o in octets:
        quad_ok = quad_ok & (o <= 255)
    quad_value = octets[0] * 16777216 + octets[1] * 65536 + octets[2] * 256 + octets[3]
    number_value = F.regexp_extract(s, r"^([0-9]+)", 1).try_cast("bigint")
    value = (F.when(s.rlike(_DOTTED_QUAD), F.when(quad_ok, quad_value))
             .when(s.rlike(_DECIMAL_NUMBER), number_value))
    return F.when(value <= MAX_IPV4, value).cast("bigint")
