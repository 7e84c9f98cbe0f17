"""Missing values, duplicates and types of raw tables.

Fitted statistics (medians, modes) are tiny and are gathered once as literals
before the transform, the way an MLlib estimator's ``fit`` returns its state;
the transform itself is a single projection.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType, TimestampNTZType, TimestampType

from riskwise.functions.sql import ident, literal
from riskwise.operators.quantiles import exact_medians

MISSING_STRATEGIES = ("drop", "impute")


def drop_missing(df: DataFrame) -> DataFrame:
    """Rows with no NULL in any column.  Empty strings are values."""
    return df.na.drop(how="any")


def fit_medians(df: DataFrame, columns: list[str]) -> dict[str, float | None]:
    """Exact median of each column's non-null values."""
    return exact_medians(df, columns)


def impute_median(df: DataFrame, columns: list[str] | None = None,
                  medians: dict[str, float | None] | None = None) -> DataFrame:
    """Fill NULLs of numeric columns with their exact median; the filled
    columns become double.  ``medians`` reuses fitted values."""
    if columns is None:
        columns = [f.name for f in df.schema.fields if isinstance(f.dataType, NumericType)]
    medians = medians if medians is not None else fit_medians(df, columns)
    filled = set(columns)
    exprs = [f"coalesce(CAST({ident(c)} AS DOUBLE), CAST({literal(medians[c])} AS DOUBLE)) AS {ident(c)}"
             if c in filled else ident(c) for c in df.columns]
    return df.selectExpr(*exprs)


def fit_modes(df: DataFrame, columns: list[str]) -> dict[str, object]:
    """Most frequent non-null value of each column; ties go to the smallest
    value (binary string order, earliest time).

    Values of every column are stacked into one long (column, value) table so
    one partially aggregated count serves all columns; the winner per column
    is taken with two small aggregates, never with a per-column collect.
    """
    if not columns:
        return {}
    types = {f.name: f.dataType for f in df.schema.fields}
    times = {c for c in columns if isinstance(types[c], (TimestampNTZType, TimestampType))}
    # one stacked pass: text in _s, timestamps in _t, anything else as text of a double
    cells = []
    for c in columns:
        if c in times:
            cells.append(f"{literal(c)}, CAST(NULL AS STRING), CAST({ident(c)} AS TIMESTAMP_NTZ)")
        elif isinstance(types[c], StringType):
            cells.append(f"{literal(c)}, {ident(c)}, CAST(NULL AS TIMESTAMP_NTZ)")
        else:
            cells.append(f"{literal(c)}, CAST(CAST({ident(c)} AS DOUBLE) AS STRING), "
                         "CAST(NULL AS TIMESTAMP_NTZ)")
    long = df.selectExpr(f"stack({len(columns)}, {', '.join(cells)}) AS (_col, _s, _t)") \
        .where("_s IS NOT NULL OR _t IS NOT NULL")
    counts = long.groupBy("_col", "_s", "_t").agg(F.count(F.lit(1)).alias("_n"))
    top = counts.groupBy("_col").agg(F.max("_n").alias("_top"))
    best = (counts.join(F.broadcast(top), "_col")
            .where(F.col("_n") == F.col("_top"))
            .groupBy("_col").agg(F.min(F.struct("_s", "_t")).alias("_mode")))
    modes: dict[str, object] = {c: None for c in columns}
    for r in best.collect():
        c = r["_col"]
        v = r["_mode"]["_t"] if c in times else r["_mode"]["_s"]
        if c not in times and not isinstance(types[c], StringType) and v is not None:
            v = float(v)
        modes[c] = v
    return modes


def impute_mode(df: DataFrame, columns: list[str] | None = None,
                modes: dict[str, object] | None = None) -> DataFrame:
    """Fill NULLs of (by default) the text columns with their mode."""
    if columns is None:
        columns = [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]
    modes = modes if modes is not None else fit_modes(df, columns)
    types = {f.name: f.dataType for f in df.schema.fields}
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(modes[c]).cast(types[c]))
                           for c in columns})


def handle_missing_values(df: DataFrame, strategy: str = "drop",
                          numeric: list[str] | None = None,
                          categorical: list[str] | None = None) -> DataFrame:
    """``drop`` removes incomplete rows; ``impute`` fills medians and modes."""
    if strategy == "drop":
        return drop_missing(df)
    if strategy == "impute":
        return impute_mode(impute_median(df, numeric), categorical)
    raise ValueError(f"unknown missing-value strategy {strategy!r}; use one of {MISSING_STRATEGIES}")


def dedupe_rows(df: DataFrame, id_col: str) -> DataFrame:
    """One row per group of rows equal in every column but ``id_col`` (NULLs
    equal), carrying the group's smallest id.  One hash shuffle on the data
    columns, with map-side partial aggregation collapsing local repeats."""
    data_cols = [c for c in df.columns if c != id_col]
    return df.groupBy(*data_cols).agg(F.min(id_col).alias(id_col)).select(*df.columns)


def _strict_cast(c: str, to: str, what: str) -> Column:
    parsed = F.col(c).try_cast(to)
    bad = F.col(c).isNotNull() & parsed.isNull()
    return F.when(bad, F.raise_error(F.concat(F.lit(f"cannot parse {what} from "),
                                              F.col(c).cast("string")))).otherwise(parsed)


# Target types of the purchase columns when they arrive as text.
PURCHASE_TEXT_TYPES = {
    "txn_id": "bigint", "user_id": "bigint", "signup_time": "timestamp_ntz",
    "purchase_time": "timestamp_ntz", "purchase_value": "double", "device_id": "string",
    "source": "string", "browser": "string", "sex": "string", "age": "int",
    "ip_address": "string", "class": "int",
}


def coerce_types(df: DataFrame, types: dict[str, str] | None = None) -> DataFrame:
    """Cast the columns present to their types.  A non-null value that does not
    parse fails the job instead of turning into NULL, whatever the session's
    ANSI setting."""
    types = types or PURCHASE_TEXT_TYPES
    return df.withColumns({c: _strict_cast(c, t, t) for c, t in types.items()
                           if c in df.columns})


def numeric_matrix(df: DataFrame, label: str, id_col: str) -> DataFrame:
    """Numeric model matrix: numeric columns other than the id and label that
    hold at least one value, NULLs filled with exact medians, rows still
    incomplete dropped."""
    candidates = [f.name for f in df.schema.fields
                  if isinstance(f.dataType, NumericType) and f.name not in (label, id_col)]
    filled_counts = df.agg(*[F.count(c).alias(c) for c in candidates]).first()
    features = [c for c in candidates if filled_counts[c] > 0]
    out = impute_median(df.select(id_col, *features, label), features)
    return out.na.drop(how="any", subset=features)


def missing_counts(df: DataFrame) -> Column:
    """Per-row count of NULL cells."""
    return sum((F.col(c).isNull().cast("int") for c in df.columns), F.lit(0))
