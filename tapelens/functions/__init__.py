"""Reusable Spark SQL expressions.

The helpers take and return SQL strings for use with ``selectExpr``, ``where`` and ``exprs``.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def exprs(*expressions: str) -> list[Column]:
    """Convert SQL expression strings to Columns for methods such as ``agg`` and ``groupBy``."""
    return [F.expr(expression) for expression in expressions]
