"""Column selection, renaming, casting and row filters.

Positions follow the caller's convention: ``base=1`` for one-based positions
(as in R), ``base=0`` for zero-based ones.  All operators are projections or
filters, so the optimizer prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, IntegralType, LongType, IntegerType, ShortType, ByteType


def _names(df: DataFrame, names_or_positions: Sequence, base: int) -> list[str]:
    cols = df.columns
    return [cols[c - base] if isinstance(c, int) else c for c in names_or_positions]


def select_columns(df: DataFrame, names_or_positions: Sequence, base: int = 0) -> DataFrame:
    return df.select(*_names(df, names_or_positions, base))


def drop_columns(df: DataFrame, names_or_positions: Sequence, base: int = 0) -> DataFrame:
    return df.drop(*_names(df, names_or_positions, base))


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    return df.withColumnsRenamed(dict(mapping))


def cast_columns(df: DataFrame, types: Mapping[str, str | DataType]) -> DataFrame:
    """Cast columns; text cast to an integer type goes through double and
    truncates toward zero ("28.5" becomes 28).  Unparseable text becomes NULL."""
    out = {}
    for c, t in types.items():
        target = F.col(c).try_cast("double").cast(t) if _is_integral(t) else F.col(c).try_cast(t)
        out[c] = target
    return df.withColumns(out)


def _is_integral(t) -> bool:
    if isinstance(t, DataType):
        return isinstance(t, (IntegralType, LongType, IntegerType, ShortType, ByteType))
    return str(t).lower() in ("int", "integer", "bigint", "long", "smallint", "short", "tinyint", "byte")


def drop_incomplete(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Keep rows with no NULL (or NaN) among ``cols`` (all columns by default)."""
    return df.dropna(subset=list(cols) if cols else None)


def filter_nonempty(df: DataFrame, col: str) -> DataFrame:
    """Drop rows whose ``col`` is NULL or the empty string."""
    return df.where(F.col(col).isNotNull() & (F.col(col).cast("string") != ""))


# Outcomes of a scored row: correct or wrong, and the four confusion cells.
OUTCOMES = ("correct", "wrong", "tp", "tn", "fp", "fn")


def outcome(label: str = "label", prediction: str = "prediction", positive: int = 1) -> Column:
    y, p = F.col(label) == positive, F.col(prediction) == positive
    return (F.when(y & p, "tp").when(~y & ~p, "tn").when(~y & p, "fp").when(y & ~p, "fn"))


def filter_outcome(scored: DataFrame, kind: str, label: str = "label", prediction: str = "prediction",
                   positive: int = 1) -> DataFrame:
    """Rows that are correct, wrong, or in one confusion cell (class ``positive`` positive)."""
    if kind not in OUTCOMES:
        raise ValueError(f"kind must be one of {OUTCOMES}")
    o = outcome(label, prediction, positive)
    if kind == "correct":
        return scored.where(o.isin("tp", "tn"))
    if kind == "wrong":
        return scored.where(o.isin("fp", "fn"))
    return scored.where(o == kind)


def fill_constant(df: DataFrame, value=0) -> DataFrame:
    """Replace every missing number with ``value``."""
    return df.fillna(value)


def parse_decimal_comma(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Read text with a single decimal comma ("7,25") or point as double; else NULL."""
    from tablelearn.sources.text import decimal_or_null

    return df.withColumns({c: decimal_or_null(F.col(c).cast("string"))[0] for c in cols})


def encode_strict(col: str, mapping: Mapping) -> Column:
    """Dictionary coding that fails the job on an unknown value."""
    expr = None
    for level, code in mapping.items():
        cond = F.col(col) == F.lit(level)
        expr = F.when(cond, F.lit(code)) if expr is None else expr.when(cond, F.lit(code))
    return expr.otherwise(F.raise_error(F.concat(F.lit(f"unknown value in {col}: "),
                                                 F.coalesce(F.col(col).cast("string"), F.lit("NULL")))))


def decode_levels(df: DataFrame, col: str, levels: DataFrame, out: str | None = None) -> DataFrame:
    """Codes back to their levels with a level table (column_name, level, code)."""
    out = out or col
    table = levels.where(F.col("column_name") == col).select(
        F.col("code").alias(f"_code_{col}"), F.col("level").alias(f"_level_{col}"))
    joined = df.join(table, F.col(col) == F.col(f"_code_{col}"), "left")
    return joined.withColumn(out, F.col(f"_level_{col}")).drop(f"_code_{col}", f"_level_{col}")
