"""Lossless casts, rounding of numeric codes and monetary amounts, sums and shares.

Amounts are rounded by their decimal representation, half away from zero: 1.005 becomes 101 cents,
even though the nearest double is slightly less than 1.005.
"""

from pyspark.sql import Column, Window
from pyspark.sql import functions as F

DOUBLE_SAFE_TYPES = ("tinyint", "smallint", "int", "float", "double")


def is_numeric_type(data_type: str) -> bool:
    """Return whether a SQL type name denotes a numeric type."""
    return data_type in (*DOUBLE_SAFE_TYPES, "bigint") or data_type.startswith(
        "decimal"
    )


def exact_cast_sql(value: str, source: str, target: str) -> str:
    """Return SQL that casts ``value`` to ``target`` and raises if a numeric cast is lossy."""
    cast = f"CAST({value} AS {target})"
    is_lossless = source == target or (
        source in DOUBLE_SAFE_TYPES and target == "double"
    )
    if is_lossless or not (is_numeric_type(source) and is_numeric_type(target)):
        return cast
    error_sql = (
        f"raise_error(concat(to_json(struct({value})), ' does not fit in a {target}'))"
    )
    return f"if(try_cast({cast} AS {source}) <=> {value}, {cast}, {error_sql})"


def round_to_integer_sql(value: str) -> str:
    """Return SQL that rounds ``value`` to the nearest integer, half away from zero.

    Twice the fractional part truncates to -1, 0 or 1, which is the adjustment a plain cast
    needs. Unlike ``round``, this avoids allocating a decimal object per value.
    """
    truncated = f"CAST({value} AS BIGINT)"
    return f"({truncated} + CAST((({value}) - {truncated}) * 2 AS BIGINT))"


def cents_as_double_sql(amount: str) -> str:
    """Return SQL that converts an amount to whole cents, as a double to avoid overflow.

    The slower decimal rounding is only used for amounts near a half-cent boundary.
    """
    nearest = f"rint(({amount}) * 100)"
    near_half = f"abs(({amount}) * 100 - {nearest}) > 0.49D"
    return f"if({near_half}, rint(round({amount}, 2) * 100), {nearest})"


def cents_sql(amount: str) -> str:
    """Return SQL that converts an amount to integer cents."""
    return f"CAST({cents_as_double_sql(amount)} AS BIGINT)"


def cents(amount: str) -> Column:
    """Convert an amount to integer cents."""
    return F.expr(cents_sql(amount))


def cents_as_double(amount: str) -> Column:
    """Convert an amount to whole cents as a double, for overflow-safe comparisons."""
    return F.expr(cents_as_double_sql(amount))


def sum_or_zero(value: Column | str) -> Column:
    """Sum a group's values, returning 0 if it has no non-null values."""
    return F.zeroifnull(F.sum(value))


def money_sum(amount: Column | str) -> Column:
    """Sum a group's amounts and round to the cent, treating nulls as 0."""
    return F.round(sum_or_zero(amount), 2)


def share_of(count_col: str, *group_cols: str) -> Column:
    """Return an aggregated row's share of its group total."""
    return F.col(count_col) / F.sum(count_col).over(Window.partitionBy(*group_cols))
