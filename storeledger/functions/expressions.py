"""Column expressions shared by the jobs; all are Spark built-ins, so they stay
inside whole-stage code generation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_to_null(c: str | Column) -> Column:
    """Strip blanks at both ends; an all-blank or empty value becomes NULL."""
    return F.nullif(F.trim(col(c)), F.lit(""))


def concat_skip_null(*parts: str | Column) -> Column:
    """Concatenate, treating NULL parts as empty; NULL when every part is NULL/empty."""
    return F.nullif(F.concat_ws("", *[col(p) for p in parts]), F.lit(""))


def shop_number_stripped(code: str | Column) -> Column:
    """Shop number read the legacy way: strip every leading '0' and '1' character.

    '00010123' and '00010023' both give 23; a code of only 0s and 1s gives NULL.
    """
    return F.ltrim(col(code), F.lit("01")).try_cast("int")


def shop_number_sliced(code: str | Column) -> Column:
    """Shop number as characters 5-8 of the shop code, read as an integer."""
    return F.substring(col(code), 5, 4).try_cast("int")


def year_month(d: str | Column) -> Column:
    """yyyymm of a date or timestamp, as int."""
    return (F.year(col(d)) * 100 + F.month(col(d))).cast("int")


def line_revenue(units: str | Column = "units", price: str | Column = "unit_price") -> Column:
    """units x unit price; NULL when either is NULL, so sums skip it."""
    return col(units) * col(price)


def whole_seconds(start: str | Column, end: str | Column) -> Column:
    """Whole seconds from start to end, truncated."""
    return F.timestamp_diff("SECOND", col(start), col(end))


# Shop type codes of the point-of-sale system and their labels; anything else is 'Otros'.
SHOP_TYPE_LABELS = {"F": "Franquicia", "D": "Deposito", "N": "Normal", "A": "Almacen"}


def shop_type_label(kind: str | Column) -> Column:
    expr = None
    for code, label in SHOP_TYPE_LABELS.items():
        cond = col(kind) == F.lit(code)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit("Otros"))


def error_code(text: str | Column) -> Column:
    """'ERR-nnnnn' when the text starts with it followed by ':', else 'OTHER'."""
    return F.when(col(text).rlike(r"^ERR-[0-9]{5}:"), F.substring(col(text), 1, 9)).otherwise(F.lit("OTHER"))


def like_contains(c: str | Column, pattern: str) -> Column:
    """LIKE '%PATTERN%' with the pattern upper-cased; '_' and '%' stay wildcards."""
    escaped = pattern.upper().replace("\\", "\\\\")
    return col(c).like(f"%{escaped}%")
