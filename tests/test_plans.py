"""Plan checks: data-sized work stays in the JVM and is never gathered into one partition."""

from __future__ import annotations

import os

import pytest

from tablelearn.plans import passengers, run_reports


def physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [
    run_reports.threshold_counts, run_reports.roc_auc, run_reports.pr_auc, run_reports.roc_curve,
    run_reports.pr_curve, run_reports.confusion_report, run_reports.metrics_by_sailing,
    passengers.numeric_summary, passengers.complete_core_rows, passengers.level_counts,
], ids=lambda f: f.__name__)
def test_no_python_and_no_single_partition(spark, root, job):
    plan = physical_plan(job(spark, os.path.join(root, "sf0.001")))
    assert "SinglePartition" not in plan
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_curation_is_partially_aggregated(spark, root):
    plan = physical_plan(passengers.curated(spark, os.path.join(root, "sf0.001")))
    assert "partial_max" in plan


def test_scans_read_only_needed_columns(spark, root):
    # the curated view keeps every column, yet a job using few of them reads only those
    plan = physical_plan(passengers.split_sizes(spark, os.path.join(root, "sf0.001")))
    schema = plan.split("ReadSchema")[1].split("\n")[0]
    assert "ticket" not in schema and "name" not in schema and "cabin" not in schema


def test_running_totals_sort_single_buckets(spark):
    from tablelearn.operators.running import running_totals

    table = spark.range(1000).selectExpr("id % 2 AS g", "id AS x", "1L AS v")
    total = running_totals(table, ["g"], "x", ["v"])
    plan = total._jdf.queryExecution().executedPlan().toString()
    assert "_bucket" in plan.split("Window", 1)[1].split("hashpartitioning(", 1)[1].split(")", 1)[0]
    assert {(r.g, r.x): r.cum_v for r in total.collect()} == {(i % 2, i): 500 - i // 2 for i in range(1000)}


def test_encoding_does_not_move_passengers_to_their_levels(spark, root):
    coded = passengers.encode_full_numeric(spark, os.path.join(root, "sf0.001"))
    plan = coded._jdf.queryExecution().sparkPlan().toString()
    assert plan.count("BroadcastHashJoin") == 3 and "SortMergeJoin" not in plan
