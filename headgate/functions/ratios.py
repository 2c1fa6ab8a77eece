"""Rate and percentage expressions that guard against division by zero."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def rate(numerator: Column | str, denominator: Column | str) -> Column:
    """Return `numerator / denominator`, or 0 if the denominator is 0 or either input is null."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def percent(count: Column, total: Column, decimals: int) -> Column:
    """Return `100 * count / total` rounded half up to `decimals` places, or null if `total` is 0.

    Rounding uses integer arithmetic because floating-point error could round ties in either direction.
    """
    scale = 10**decimals
    return F.when(
        total > 0,
        F.call_function("div", count * (200 * scale) + total, total * 2) / scale,
    )
