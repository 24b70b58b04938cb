"""Capture executed query plans from the Spark session's SQL status store."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


@contextmanager
def executed_plans(spark: SparkSession) -> Iterator[list[str]]:
    """Yield a list that is populated on exit with the plan of each query run in the ``with`` block."""
    status_store = spark._jsparkSession.sharedState().statusStore()

    def iter_executions_reversed() -> Iterator:
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        executions = status_store.executionsList().reverseIterator()
        while executions.hasNext():
            yield executions.next()

    last_execution_id = next(
        (execution.executionId() for execution in iter_executions_reversed()), -1
    )
    plans: list[str] = []
    yield plans
    for execution in iter_executions_reversed():
        if execution.executionId() <= last_execution_id:
            break
        plan_tree = execution.physicalPlanDescription().partition("\n\n")[0]
        plans.insert(0, plan_tree.partition("== Initial Plan ==")[0])
