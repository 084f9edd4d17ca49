"""Physical plans of the core jobs keep the shape that scales: one shuffle
by customer for labels and history, scans that read only the needed
columns, no Python UDFs, and no single-partition window over panel rows."""

from __future__ import annotations

import re

import pytest
from churnlab.plans.catalog import JOBS
from churnlab.session import checkpoint


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _windows_over_single_partition(plan: str) -> int:
    lines = plan.splitlines()
    bad = 0
    for i, line in enumerate(lines):
        if "Window [" in line:
            below = "\n".join(lines[i + 1:i + 4])
            if "Exchange SinglePartition" in below:
                bad += 1
    return bad


@pytest.mark.parametrize("name", ["churn_label"])
def test_history_plans_shuffle_once_by_customer(spark, sf0001, name):
    plan = _plan(JOBS[name](spark, sf0001))
    # Lines of scalar subqueries carry a ":" in their tree prefix.
    main = "\n".join(line for line in plan.splitlines() if ":" not in line.split("+-")[0])
    exchanges = re.findall(r"Exchange (\w+)", main)
    assert exchanges == ["hashpartitioning"], exchanges
    assert "hashpartitioning(numero_de_cliente" in main
    assert "PythonUDF" not in plan and "EvalPython" not in plan
    assert _windows_over_single_partition(plan) == 0


@pytest.mark.parametrize("name", ["gain_curve", "signed_rank", "undersample_entities"])
def test_ordered_jobs_have_no_panel_sized_global_window(spark, sf0001, name):
    plan = _plan(JOBS[name](spark, sf0001))
    assert "PythonUDF" not in plan and "EvalPython" not in plan
    # Global windows may only run over per-partition statistics, which sit
    # above an aggregate; none may read panel rows directly.
    lines = plan.splitlines()
    for i, line in enumerate(lines):
        if "Window [" in line and "Exchange SinglePartition" in "\n".join(lines[i + 1:i + 4]):
            block = "\n".join(lines[i + 1:i + 8])
            assert "HashAggregate" in block, block
