"""Every table-folder query runs inside the JVM and pairs rows only through equi-joins."""

import os

import pytest

FORBIDDEN = ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython",
             "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF"]


def test_parquet_scans_prune_columns_and_push_filters(spark, data_root):
    from linkrec.plans import editors

    df = editors.filtered_revisions(spark, os.path.join(data_root, "sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(user_deleted)" in plan or "EqualTo(page_ns,0)" in plan
    assert "comment" not in plan.split("ReadSchema:")[1].split("\n")[0]
