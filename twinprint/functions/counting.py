"""Arithmetic column expressions shared by the reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, shiftright, try_divide, when


def as_column(column_or_name: Column | str) -> Column:
    return col(column_or_name) if isinstance(column_or_name, str) else column_or_name


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator / denominator``, or 0 if the denominator is 0 or either input is null."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def unordered_pair_count(count: Column) -> Column:
    """Return the number of unordered pairs among ``count`` items."""
    return shiftright(count.cast("long") * (count - 1), 1)


def total(amount: Column | str, where: Column | None = None) -> Column:
    """Sum ``amount`` over the rows matching ``where``, returning 0 if there are none."""
    filtered_amount = amount if where is None else when(where, as_column(amount))
    return coalesce(F.sum(filtered_amount), lit(0))
