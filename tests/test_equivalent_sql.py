"""Test that each job with an equivalent SQL query returns the same rows as that query."""

import re

import pytest

from headgate.equivalent_sql import get_equivalent_sql
from headgate.jobs import JOBS
from tests.support import assert_matches_sql

pytestmark = pytest.mark.parametrize(
    "job",
    [job for job in JOBS if get_equivalent_sql(job)],
    ids=lambda job: job.__name__,
)


def test_matches_sql_on_sample_tables(spark, sample_source, job):
    assert_matches_sql(job(spark, sample_source), job, sample_source)


def test_matches_sql_on_edge_case_tables(
    spark, awkward_source, as_on_a_cluster, written_plans, job
):
    assert_matches_sql(job(spark, awkward_source), job, awkward_source)
    assert not re.search(
        r"Cartesian|NestedLoop|EvalPython|InPandas|InArrow", "".join(written_plans)
    )


def test_matches_sql_on_empty_tables(spark, empty_source, job):
    assert_matches_sql(job(spark, empty_source), job, empty_source)
