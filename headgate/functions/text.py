"""String expression helpers."""

from collections.abc import Mapping
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F


def quoted(name: str) -> str:
    """Quote a column name so that Spark treats dots, spaces and backticks literally."""
    return "`" + name.replace("`", "``") + "`"


def is_blank(text: Column) -> Column:
    """Check whether a string is empty or contains only spaces. Return null for null input."""
    return F.trim(text) == ""


def normalized_email(email: Column) -> Column:
    """Trim an email address and lowercase its ASCII letters. Return null if it has no '@'."""
    return F.when(
        email.contains("@"),
        F.translate(F.trim(email), ascii_uppercase, ascii_lowercase),
    )


def join_matching_names(conditions: Mapping[str, Column]) -> Column:
    """Return the comma-separated names of the true conditions, in order, or '' if none is true."""
    return F.concat_ws(
        ",", *[F.when(condition, name) for name, condition in conditions.items()]
    )
