"""Physical plans of the native jobs: no Python evaluation, no cartesian
products, no window over all raw rows in one partition, and filters that
reach the Parquet scan."""

from __future__ import annotations

import pytest

from eventflow.plans import click_lateness, click_rows, click_running, click_windows, exports, feeds, journeys, sequences, text_lines

# Jobs whose per-key step runs in Python on purpose (a sequential scan per
# partition, or a caller's function).
PYTHON_STEPS = {"periodic_pv", "login_state_machine", "map_with_setup", "window_apply", "udf_string_hash"}

JOBS = []
for module in (text_lines, click_rows, click_windows, click_running, click_lateness, feeds, journeys, sequences, exports):
    for name in dir(module):
        const = name.upper() + "_SQL"
        if not name.startswith("_") and hasattr(module, const) and callable(getattr(module, name)):
            JOBS.append(pytest.param(getattr(module, name), id=name))


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", JOBS)
def test_native_plan(spark, data_root, job):
    plan = _plan(job(spark, f"{data_root}/sf0.001"))
    assert "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan
    if job.__name__ not in PYTHON_STEPS:
        assert "EvalPython" not in plan and "MapInPandas" not in plan and "FlatMapGroupsInPandas" not in plan


def test_user_filter_reaches_scan(spark, data_root):
    plan = _plan(click_rows.filter_user(spark, f"{data_root}/sf0.001"))
    assert "PushedFilters: [IsNotNull(user_id), EqualTo(user_id,u_bot_4471)]" in plan


def test_projection_is_pruned(spark, data_root):
    plan = _plan(click_rows.project_user(spark, f"{data_root}/sf0.001"))
    assert "ReadSchema: struct<seq:bigint,user_id:string>" in plan


def test_splitting_and_batch_numbers_need_no_shuffle(spark, data_root):
    for job in (click_rows.udtf_split, exports.buffered_click_export):
        plan = _plan(job(spark, f"{data_root}/sf0.001"))
        assert "Exchange" not in plan and "InPandas" not in plan
