"""Arithmetic that is robust to floating-point rounding error."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import call_function, col, floor, nullifzero


def quantize_score(score: Column | str, decimals: int) -> Column:
    """Quantize a non-negative score to integer units of ``10 ** -decimals``, rounding half up.

    Rankings compare quantized scores so that sums differing only in summation order tie.
    """
    value = col(score) if isinstance(score, str) else score
    return floor(value * 10**decimals + 0.5)


def rounded_ratio(numerator: Column, denominator: Column) -> Column:
    """Divide two integers, rounding half up to two decimals. Return null on division by zero."""
    scaled_numerator = numerator.cast("decimal(30, 0)") * 200 + denominator
    return call_function("div", scaled_numerator, nullifzero(denominator) * 2) / 100
