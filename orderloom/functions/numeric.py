"""Truncation and rounding for reported metrics.

All calculations use decimal arithmetic, so results do not depend on the order in which partitions are aggregated.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    bround,
    call_function,
    nullifzero,
    try_divide,
    when,
    zeroifnull,
)


def truncate_or_zero(amount: Column | str) -> Column:
    """Truncate an amount toward zero; null becomes 0."""
    return zeroifnull(amount).cast("long")


def integer_divide(dividend: Column | str, divisor: Column | str) -> Column:
    """Return the exact quotient truncated toward zero, or 0 if the divisor is 0."""
    return zeroifnull(call_function("div", dividend, nullifzero(divisor)))


def _divide_half_even(
    dividend: Column | str, divisor: Column | str, decimals: int
) -> Column:
    """Divide two integers and round half-even, using 19 decimal places so that exact ties are detected."""
    dividend, divisor = (
        zeroifnull(value).cast("decimal(19,0)") for value in (dividend, divisor)
    )
    return bround(try_divide(dividend, divisor), decimals)


def ratio(dividend: Column | str, divisor: Column | str, decimals: int = 2) -> Column:
    """Return the ratio of two integers, rounded half-even, or 0 if the divisor is 0."""
    return zeroifnull(_divide_half_even(dividend, divisor, decimals).cast("double"))


def rounded_quotient(dividend: Column | str, divisor: Column | str) -> Column:
    """Divide two integers and round half-even to the nearest integer."""
    return truncate_or_zero(_divide_half_even(dividend, divisor, 0))


def pct_or_null(part: Column | str, base: Column | str, decimals: int = 1) -> Column:
    """Return `part` as a percentage of `base`, rounded half-even, or null if `base` is 0."""
    return (_divide_half_even(part, base, decimals + 2) * 100).cast("double")


def pct(part: Column | str, base: Column | str, decimals: int = 1) -> Column:
    """Return `part` as a percentage of `base`, rounded half-even, or 0 if `base` is 0."""
    return zeroifnull(pct_or_null(part, base, decimals))


def pct_of_positive(part: Column | str, base: Column) -> Column:
    """Return `part` as a percentage of `base`, or null if `base` is not positive."""
    return when(base > 0, pct_or_null(part, base))


def integer_pct(part: Column | str, base: Column | str) -> Column:
    """Return `part` as an integer percentage of `base`, or 0 if `base` is 0."""
    return pct(part, base, 0).cast("int")


def bucket_index(value: Column, boundaries: Sequence[int]) -> Column:
    """Return the bucket index of `value` given ascending, inclusive lower `boundaries`; 0 below the first."""
    bucket = when(value < boundaries[0], 0)
    for index, upper_bound in enumerate(boundaries[1:], 1):
        bucket = bucket.when(value < upper_bound, index)
    return bucket.when(value.isNotNull(), len(boundaries))
