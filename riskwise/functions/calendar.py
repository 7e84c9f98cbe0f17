"""Calendar, time-flag, sign-up and cyclical features of a purchase timestamp.

All functions return Column expressions, so a whole feature family is one
projection inside a single whole-stage-codegen span.  Timestamps are zone-free
(TIMESTAMP_NTZ) and are read as stored.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from riskwise.functions.bands import right_closed_band


def _c(x: Column | str) -> Column:
    return F.col(x) if isinstance(x, str) else x


def calendar_columns(ts: Column | str) -> dict[str, Column]:
    """hour, Monday-0 weekday, weekday name, month, year, day of month, ISO week."""
    t = _c(ts)
    return {
        "hour_of_day": F.hour(t).cast("int"),
        "day_of_week": F.weekday(t).cast("int"),
        "day_of_week_name": F.date_format(t, "EEEE"),
        "month": F.month(t).cast("int"),
        "year": F.year(t).cast("int"),
        "day_of_month": F.dayofmonth(t).cast("int"),
        "week_of_year": F.weekofyear(t).cast("int"),
    }


def eda_time_columns(ts: Column | str) -> dict[str, Column]:
    """Exploratory time parts; here the weekday is the English day name."""
    t = _c(ts)
    return {
        "hour_of_day": F.hour(t).cast("int"),
        "day_of_week": F.date_format(t, "EEEE"),
        "day_of_month": F.dayofmonth(t).cast("int"),
        "month": F.month(t).cast("int"),
        "year": F.year(t).cast("int"),
    }


def _flag(cond: Column) -> Column:
    return F.when(cond, 1).otherwise(0).cast("int")


def time_flag_columns(ts: Column | str) -> dict[str, Column]:
    """Weekend (Saturday, Sunday), business hours (9 to 17) and night (22 to 6)."""
    t = _c(ts)
    hour, weekday = F.hour(t), F.weekday(t)
    return {
        "is_weekend": _flag(weekday.isin(5, 6)),
        "is_business_hours": _flag(hour.between(9, 17)),
        "is_night_hours": _flag((hour >= 22) | (hour <= 6)),
    }


# Hour bands of the day, right-closed except the first: (upper hour, label).
TIME_OF_DAY_BANDS = [(6, "Night"), (12, "Morning"), (18, "Afternoon"), (24, "Evening")]


def time_of_day(ts: Column | str) -> Column:
    return right_closed_band(F.hour(_c(ts)), 0, TIME_OF_DAY_BANDS, include_lowest=True)


def elapsed_seconds(start: Column | str, end: Column | str) -> Column:
    """end - start in seconds, exact to the microsecond; NULL if either is NULL."""
    micros = F.timestamp_diff("MICROSECOND", _c(start), _c(end))
    return micros / F.lit(1_000_000.0)


def signup_age_columns(signup: Column | str, purchase: Column | str) -> dict[str, Column]:
    seconds = elapsed_seconds(signup, purchase)
    minutes = seconds / 60
    hours = minutes / 60
    return {
        "time_since_signup_seconds": seconds,
        "time_since_signup_minutes": minutes,
        "time_since_signup_hours": hours,
        "time_since_signup_days": hours / 24,
    }


# Sign-up age bands in hours: (upper bound, label); the first band includes 0.
SIGNUP_BANDS = [(1, "Immediate"), (24, "Same Day"), (168, "Same Week"), (None, "Long Term")]


def signup_band(hours: Column) -> Column:
    return right_closed_band(hours, 0, SIGNUP_BANDS, include_lowest=True)


def signup_flag_columns(hours: Column) -> dict[str, Column]:
    """Within an hour / within 24 elapsed hours; negative ages count as within."""
    return {
        "is_immediate_transaction": _flag(hours <= 1),
        "is_same_day_transaction": _flag(hours <= 24),
    }


# Periods of the cyclical encodings: (output prefix, calendar column, period).
CYCLES = [("hour", "hour_of_day", 24), ("day_of_week", "day_of_week", 7), ("month", "month", 12),
          ("day_of_month", "day_of_month", 31), ("week_of_year", "week_of_year", 53)]


def cyclical_columns(parts: dict[str, Column]) -> dict[str, Column]:
    """sin and cos of 2*pi*x/p for each calendar part x with period p."""
    out: dict[str, Column] = {}
    for prefix, part, period in CYCLES:
        angle = F.lit(2 * math.pi) * parts[part] / period
        out[f"{prefix}_sin"] = F.sin(angle)
        out[f"{prefix}_cos"] = F.cos(angle)
    return out


# Reference SQL (DuckDB) of the row-wise features over distinct purchases.
_ROWS_SQL = "WITH t AS (SELECT DISTINCT txn_id, signup_time, purchase_time FROM fraud_txn) "

CALENDAR_PARTS_SQL = _ROWS_SQL + """
SELECT txn_id, CAST(hour(purchase_time) AS INT) AS hour_of_day,
       CAST(isodow(purchase_time) - 1 AS INT) AS day_of_week,
       dayname(purchase_time) AS day_of_week_name, CAST(month(purchase_time) AS INT) AS month,
       CAST(year(purchase_time) AS INT) AS year, CAST(day(purchase_time) AS INT) AS day_of_month,
       CAST(weekofyear(purchase_time) AS INT) AS week_of_year
FROM t"""

TIME_FLAGS_SQL = _ROWS_SQL + """
SELECT txn_id,
       CASE WHEN isodow(purchase_time) IN (6, 7) THEN 1 ELSE 0 END AS is_weekend,
       CASE WHEN hour(purchase_time) BETWEEN 9 AND 17 THEN 1 ELSE 0 END AS is_business_hours,
       CASE WHEN hour(purchase_time) >= 22 OR hour(purchase_time) <= 6 THEN 1 ELSE 0 END
         AS is_night_hours
FROM t"""

TIME_OF_DAY_BAND_SQL = _ROWS_SQL + """
SELECT txn_id, CASE WHEN hour(purchase_time) <= 6 THEN 'Night'
                    WHEN hour(purchase_time) <= 12 THEN 'Morning'
                    WHEN hour(purchase_time) <= 18 THEN 'Afternoon'
                    WHEN hour(purchase_time) <= 24 THEN 'Evening' END AS time_of_day
FROM t"""

_SECONDS_SQL = "(date_diff('microsecond', signup_time, purchase_time) / 1000000.0)"

SIGNUP_AGE_SQL = _ROWS_SQL + f"""
SELECT txn_id, {_SECONDS_SQL} AS time_since_signup_seconds,
       {_SECONDS_SQL} / 60 AS time_since_signup_minutes,
       {_SECONDS_SQL} / 60 / 60 AS time_since_signup_hours,
       {_SECONDS_SQL} / 60 / 60 / 24 AS time_since_signup_days
FROM t"""

SIGNUP_BAND_SQL = _ROWS_SQL + f"""
SELECT txn_id, CASE WHEN h >= 0 AND h <= 1 THEN 'Immediate' WHEN h > 1 AND h <= 24 THEN 'Same Day'
                    WHEN h > 24 AND h <= 168 THEN 'Same Week' WHEN h > 168 THEN 'Long Term' END
         AS time_since_signup_category
FROM (SELECT txn_id, {_SECONDS_SQL} / 60 / 60 AS h FROM t)"""

SIGNUP_FLAGS_SQL = _ROWS_SQL + f"""
SELECT txn_id, CASE WHEN h <= 1 THEN 1 ELSE 0 END AS is_immediate_transaction,
       CASE WHEN h <= 24 THEN 1 ELSE 0 END AS is_same_day_transaction
FROM (SELECT txn_id, {_SECONDS_SQL} / 60 / 60 AS h FROM t)"""

CYCLICAL_ENCODING_SQL = _ROWS_SQL + """
SELECT txn_id,
  sin(2 * pi() * hour(purchase_time) / 24) AS hour_sin, cos(2 * pi() * hour(purchase_time) / 24) AS hour_cos,
  sin(2 * pi() * (isodow(purchase_time) - 1) / 7) AS day_of_week_sin,
  cos(2 * pi() * (isodow(purchase_time) - 1) / 7) AS day_of_week_cos,
  sin(2 * pi() * month(purchase_time) / 12) AS month_sin, cos(2 * pi() * month(purchase_time) / 12) AS month_cos,
  sin(2 * pi() * day(purchase_time) / 31) AS day_of_month_sin,
  cos(2 * pi() * day(purchase_time) / 31) AS day_of_month_cos,
  sin(2 * pi() * weekofyear(purchase_time) / 53) AS week_of_year_sin,
  cos(2 * pi() * weekofyear(purchase_time) / 53) AS week_of_year_cos
FROM t"""

EDA_TIME_PARTS_SQL = _ROWS_SQL + """
SELECT txn_id, CAST(hour(purchase_time) AS INT) AS hour_of_day, dayname(purchase_time) AS day_of_week,
       CAST(day(purchase_time) AS INT) AS day_of_month, CAST(month(purchase_time) AS INT) AS month,
       CAST(year(purchase_time) AS INT) AS year
FROM t"""
