"""Optimization barriers that prevent repeated evaluation of an expression."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def optimization_barrier(expr: Column) -> Column:
    """Return the same value, but prevent the optimizer from inlining it in later expressions.

    Spark pushes a filter below a projection by inlining the projected expression at every
    reference in the predicate, which would parse a line repeatedly. It never inlines the output
    of a generator. Use this as a top-level expression in ``select`` or ``withColumn``.
    """
    return F.explode(F.array(expr))
