"""Hourly bucketing of landed rows, with gap filling for hours that have no data."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from headgate.functions.timestamps import EPOCH, HOUR, floor_to, timestamp_ntz_literal
from headgate.operators.keys import skew_safe_join


def landing_hour() -> Column:
    """Truncate `landed_at` to the hour."""
    return floor_to(F.col("landed_at"), HOUR).alias("landing_hour")


@dataclass(frozen=True)
class Period:
    """A range of consecutive hours, aligned to hour boundaries."""

    start: datetime
    hours: int

    def __post_init__(self) -> None:
        if self.start != self.start.replace(minute=0, second=0, microsecond=0):
            raise ValueError(f"{self.start} is not the start of an hour")

    @classmethod
    def covering(cls, hourly_df: DataFrame) -> Self:
        """Return the period from the first through the last `landing_hour`, or an empty period if there is none."""
        min_hour, max_hour = hourly_df.agg(
            F.min("landing_hour"), F.max("landing_hour")
        ).first()
        return (
            cls(EPOCH, 0)
            if min_hour is None
            else cls(min_hour, (max_hour - min_hour) // HOUR + 1)
        )

    @property
    def end(self) -> datetime:
        return self.start + self.hours * HOUR

    @property
    def last_start(self) -> datetime:
        return self.end - HOUR

    def contains(self, timestamp: Column) -> Column:
        return (timestamp >= timestamp_ntz_literal(self.start)) & (
            timestamp < timestamp_ntz_literal(self.end)
        )

    def fill(self, hourly_df: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
        """Return one row per hour and `group_cols` group, zero-filling numeric columns for missing hours."""
        groups = (
            hourly_df.select(*group_cols).distinct()
            if group_cols
            else hourly_df.sparkSession.range(1, numPartitions=1)
        )
        time_spine = (
            groups.select(
                *group_cols,
                F.explode(F.sequence(F.lit(0), F.lit(self.hours))).alias("index"),
            )
            .filter(F.col("index") < self.hours)
            .select(
                *group_cols,
                (
                    timestamp_ntz_literal(self.start) + F.lit(HOUR) * F.col("index")
                ).alias("landing_hour"),
            )
        )
        return skew_safe_join(
            time_spine, hourly_df, [*group_cols, "landing_hour"], "left"
        ).fillna(0)
