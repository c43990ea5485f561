"""Physical plans of the main relations stay on the JVM and avoid pair explosions."""

from __future__ import annotations

import pytest

from carespark.plans.model import Relations
from tests.fixtures import boundary_export

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


@pytest.mark.parametrize(
    "name",
    ["int_inpatient_stays", "mart_readmissions", "mart_quality_measures", "latest_hba1c", "latest_bp"],
)
def test_plan_is_jvm_only_without_cartesian_products(spark, name):
    df = getattr(Relations(boundary_export(spark)), name)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not any(node in plan for node in PYTHON_NODES)
    assert "CartesianProduct" not in plan
