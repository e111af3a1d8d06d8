"""Shared aggregate and ratio expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def total(amount: Column | str) -> Column:
    """Return the exact sum of a group's amounts, or 0 if there are none."""
    return F.coalesce(F.sum(amount), F.lit(0)).cast("decimal(28,2)")


def sum_if(condition: Column, count: Column) -> Column:
    """Sum `count` over the rows matching the condition, returning 0 if none match."""
    return F.coalesce(F.sum(F.when(condition, count)), F.lit(0))


def integer_divide(dividend: Column, divisor: Column) -> Column:
    """Perform integer division, avoiding floating-point precision loss."""
    return F.call_function("div", dividend, divisor)


def percent(part: Column, whole: Column) -> Column:
    """Return 100 * part / whole rounded half up to one decimal; null unless `whole` is positive."""
    return F.when(whole > 0, integer_divide(part * 2000 + whole, whole * 2) / 10)


def latest_non_null(value_expr: str, order_expr: str) -> Column:
    """Return a group's latest non-null value by `order_expr`, as a struct of `order` and `value`.

    Both arguments are column names or SQL expressions. Ties resolve to the greatest value. A plain
    `max` allows partial aggregation before the shuffle and is unaffected by row order or duplicates.
    """
    struct_expr = f"struct({order_expr} AS `order`, {value_expr} AS value)"
    return F.expr(f"max({struct_expr}) FILTER (WHERE {value_expr} IS NOT NULL)")
