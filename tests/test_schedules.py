"""Tests for missed-run detection for a tenant with many schedules and runs."""

from datetime import datetime, timedelta
from itertools import groupby
from random import Random

import pytest
from pyspark.sql import functions as F

from headgate.functions.timestamps import DAY, HOUR
from headgate.operators.runs import find_missed_runs, with_nearby_starts
from tests.support import make_df, sort_rows, collect_sorted

SCHEDULE_SCHEMA = (
    "schedule_id bigint, tenant_id bigint, chain string, period_hours bigint, "
    "first_due timestamp_ntz, last_due timestamp_ntz"
)
RUN_START_SCHEMA = "tenant_id bigint, chain string, started_at timestamp_ntz"
STEP = timedelta(minutes=10)


def brute_force_missed_slots(schedules, start_times, until):
    for schedule_id, tenant_id, chain, period_hours, first_due, last_due in schedules:
        slots = [
            first_due + slot * period_hours * HOUR
            for slot in range((until - first_due) // HOUR // period_hours)
        ]
        slots = [due for due in slots if due <= (last_due or until)]
        slot_has_run = {
            due: any(due <= start < due + period_hours * HOUR for start in start_times)
            for due in slots
        }
        for has_run, group in groupby(slot_has_run, slot_has_run.get):
            if not has_run:
                missed_slots = list(group)
                yield schedule_id, tenant_id, chain, missed_slots[0], missed_slots[
                    -1
                ], len(missed_slots)


@pytest.mark.parametrize(
    "origin",
    [datetime(2024, 1, 1), datetime(1969, 12, 25)],
    ids=["recent", "around 1970"],
)
def test_missed_runs_match_brute_force(spark, as_on_a_cluster, origin):
    rng, until = Random(0), origin + 14 * DAY
    start_times = [origin + rng.randrange(2100) * STEP for _ in range(400)]
    schedules = []
    for schedule_id in range(80):
        first_due = origin + rng.randrange(-200, 2100) * STEP
        last_due = rng.choice(
            [
                None,
                first_due - STEP,
                *(first_due + rng.randrange(limit) * STEP for limit in (10, 99, 900)),
            ]
        )
        schedules.append(
            (
                schedule_id,
                1,
                "customers",
                rng.choice([1, 1, 2, 6, 2**62]),
                first_due,
                last_due,
            )
        )
    runs_df = make_df(
        spark, [(1, "customers", start) for start in start_times], RUN_START_SCHEMA
    )
    expected = sort_rows(brute_force_missed_slots(schedules, start_times, until))
    assert (
        expected
        and collect_sorted(
            find_missed_runs(make_df(spark, schedules, SCHEDULE_SCHEMA), runs_df, until)
        )
        == expected
    )


def test_schedules_join_only_to_runs_in_nearby_time_bins(spark):
    origin, num_days = datetime(2024, 1, 1), 100
    schedules_df = make_df(
        spark,
        [(day, 1, "customers", 1, origin + day * DAY, None) for day in range(num_days)],
        SCHEDULE_SCHEMA,
    )
    runs_df = make_df(
        spark,
        [
            (1, "customers", origin + step * STEP)
            for step in range(num_days * DAY // STEP)
        ],
        RUN_START_SCHEMA,
    )
    match_counts = (
        with_nearby_starts(schedules_df, F.lit(24), runs_df)
        .groupBy("schedule_id")
        .count()
        .collect()
    )
    # Each schedule matches at most 2 starts per hour x 2 bins x 32 hours, out of 14,400 runs.
    assert (
        len(match_counts) == num_days and max(count for _, count in match_counts) <= 128
    )
