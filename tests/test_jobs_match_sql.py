"""Tests that every job with an equivalent SQL statement returns the same rows as that statement."""

import pytest

from gridflow.cli import discover_jobs
from gridflow.plans.sql import load_statements
from gridflow.schemas import INPUT_SCHEMAS
from tests.builders import write_tables
from tests.compare import assert_same_rows, physical_plan, run_sql

JOBS = discover_jobs()
SQL_STATEMENTS = load_statements()


@pytest.mark.parametrize(
    "dataset", ["rough_data", pytest.param("small_data", marks=pytest.mark.exhaustive)]
)
@pytest.mark.parametrize("name", SQL_STATEMENTS)
def test_job_matches_reference_sql(spark, request, name, dataset):
    data_dir = request.getfixturevalue(dataset)
    result = JOBS[name](spark, data_dir)

    assert_same_rows(result.toArrow(), run_sql(data_dir, SQL_STATEMENTS[name]))
    plan = physical_plan(result)
    assert "CartesianProduct" not in plan
    assert "NestedLoopJoin" not in plan


@pytest.mark.exhaustive
@pytest.mark.parametrize("name", JOBS)
def test_job_handles_empty_tables(spark, tmp_path, name):
    data_dir = write_tables(tmp_path, **dict.fromkeys(INPUT_SCHEMAS, []))
    result = JOBS[name](spark, data_dir).toArrow()

    if name in SQL_STATEMENTS:
        assert_same_rows(result, run_sql(data_dir, SQL_STATEMENTS[name]))
    else:
        assert result.num_rows == 0
