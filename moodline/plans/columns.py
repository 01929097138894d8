"""Helpers to avoid re-evaluating expensive column expressions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_once(rows: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column like `withColumn`, but evaluate it only once per row regardless of downstream use.

    Catalyst pushes a filter below a projection by inlining the projected expression, so a parsed column
    that is both filtered on and selected is parsed once per reference. Wrapping it in a generator prevents
    this, because filters on a generator's output cannot be pushed below it. Predicate pushdown on other
    columns and column pruning still reach the scan.
    """
    return rows.withColumn(name, F.explode_outer(F.array(expr)))
