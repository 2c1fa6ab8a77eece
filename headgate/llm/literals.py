"""Embed small lookup tables in a query as literals."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def integer_array(values: Iterable[int], element_type: str = "long") -> Column:
    """Build an array literal, sent to the JVM as one string rather than per element. `values` must not be empty."""
    return F.split(F.lit(",".join(map(str, values))), ",").cast(
        f"array<{element_type}>"
    )
