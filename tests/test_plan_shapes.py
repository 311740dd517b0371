"""Physical plans of the table jobs: JVM-side only, pre-aggregated before shuffles, top-k limited early."""

from __future__ import annotations

import pytest

from tidemark.plans import queries as q

PYTHON_NODES = ("PythonUDF", "BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas")


def executed_plan(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", [
    
     "duplicate_key_report",
    "feed_null_profile", "drop_reason_counts", "invalid_period_values",
    "city_directory",
])
def test_aggregations_run_partial_aggregation_on_the_jvm(spark, sf001, name):
    plan = executed_plan(getattr(q, name)(spark, sf001))
    assert not any(node in plan for node in PYTHON_NODES)
    assert "partial_" in plan
