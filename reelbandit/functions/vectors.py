"""Array-valued linear algebra as Spark higher-order functions.

Small dense vectors (a 6-wide context, a 10-wide joint feature) stay inside
Catalyst as ``array<double>`` columns; these helpers compute dot products,
quadratic forms and element-wise sums without leaving the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def dot(a: Column, b: Column) -> Column:
    """Inner product of two equal-length arrays."""
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda acc, v: acc + v)


def quad_form(x: Column, m: Column, d: int) -> Column:
    """``x^T M x`` for ``M`` stored row-major as a ``d*d`` array."""
    return F.aggregate(
        F.sequence(F.lit(0), F.lit(d * d - 1)), F.lit(0.0),
        lambda acc, k: acc + F.element_at(x, F.floor(k / d).cast("int") + 1)
        * F.element_at(m, k + 1) * F.element_at(x, (k % d) + 1),
    )


def array_sum(arr: Column) -> Column:
    return F.aggregate(arr, F.lit(0.0), lambda acc, v: acc + v)


def sigmoid(c: Column) -> Column:
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-c))
