"""Aggregate expressions shared by reports. They return 0 instead of null for empty input."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, coalesce, lit, when

MONEY_TYPE = "decimal(20,2)"


def total(column: Column | str) -> Column:
    return coalesce(F.sum(column), lit(0))


def sum_money(amount: Column | str) -> Column:
    return total(amount).cast(MONEY_TYPE)


def percent(numerator: Column, denominator: Column) -> Column:
    """Return the percentage rounded half up to two decimals using exact arithmetic, or 0 if ``denominator`` is 0."""
    numerator = numerator.cast("decimal(20,0)")
    denominator = denominator.cast("decimal(20,0)")
    basis_points = when(
        denominator > 0,
        call_function("div", numerator * 20_000 + denominator, denominator * 2),
    )
    return (coalesce(basis_points, lit(0)).cast("decimal(10,0)") / 100).cast(
        "decimal(5,2)"
    )
