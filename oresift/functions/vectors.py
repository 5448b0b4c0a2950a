"""Vector arithmetic on fixed-length array columns. Short arrays are unrolled to stay in whole-stage codegen."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MAX_UNROLL_LENGTH = 16


def _sum_elementwise(template: str, left: str, right: str, length: int) -> Column:
    """Sum a SQL template over two array columns in index order, with ``{0}`` and ``{1}`` as the paired elements."""
    if length <= _MAX_UNROLL_LENGTH:
        return F.expr(
            " + ".join(
                template.format(f"{left}[{i}]", f"{right}[{i}]") for i in range(length)
            )
        )
    return F.expr(
        f"aggregate(zip_with({left}, {right}, (x, y) -> {template.format('x', 'y')}), 0D, (sum, z) -> sum + z)"
    )


def dot(left: str, right: str, length: int) -> Column:
    """Compute the dot product of two array columns."""
    return _sum_elementwise("{0} * {1}", left, right, length)


def distance(left: str, right: str, length: int) -> Column:
    """Compute the Euclidean distance between two array columns."""
    return F.sqrt(_sum_elementwise("({0} - {1}) * ({0} - {1})", left, right, length))
