"""Arithmetic column expressions for scores and predictions."""

from pyspark.sql import Column
from pyspark.sql.functions import aggregate, expr, floor, greatest, least, lit, zip_with

from reelsift.kernels.scores import SCORE_SCALE

# Unrolled sums benefit from whole-stage codegen, but longer ones generate a method too large for the JIT.
_MAX_UNROLLED_TERMS = 24


def round_score(score: Column) -> Column:
    """Round half up to nine decimal places, avoiding the cost of decimal arithmetic."""
    return floor(score * SCORE_SCALE + 0.5) / SCORE_SCALE


def clip(value: Column, low: float, high: float) -> Column:
    """Clip a non-null value to the range [`low`, `high`]."""
    return least(greatest(value, lit(low)), lit(high))


def dot_product(left: str, right: str, length: int) -> Column:
    """Return the double-precision dot product of two array columns, or null if either is null."""
    if length > _MAX_UNROLLED_TERMS:
        products = zip_with(left, right, lambda a, b: a.cast("double") * b)
        return aggregate(products, lit(0.0), lambda acc, x: acc + x)
    return expr(
        " + ".join(f"double({left}[{i}]) * {right}[{i}]" for i in range(length)) or "0d"
    )
