"""Physical plans: Python only where a job needs it, and no cross products anywhere."""

from __future__ import annotations

import pytest

from reelhouse.plans import registry

# Jobs whose work includes Python in tasks: the page tokenizer and the
# ranking of unrated movies.
PYTHON_JOBS = {
    "page_nodes",
    "page_tag_counts",
    "first_ad_block",
    "search_form_inputs",
    "result_links",
    "search_results",
    "site_visibility",
    "stream_page_nodes",
    "recommend_for_active_users",
}

PYTHON_NODES = ("ArrowEvalPython", "BatchEvalPython", "MapInArrow", "MapInPandas", "PythonMapInArrow")
PRODUCT_NODES = ("CartesianProduct", "BroadcastNestedLoopJoin")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", sorted(registry.JOBS))
def test_python_only_where_needed_and_no_products(spark, small_dir, job):
    plan = _plan(registry.JOBS[job](spark, small_dir))
    if job not in PYTHON_JOBS:
        assert not any(node in plan for node in PYTHON_NODES), plan
    assert not any(node in plan for node in PRODUCT_NODES), plan


def test_scans_prune_columns_and_push_filters(spark, small_dir):
    plan = _plan(registry.JOBS["genre_rating_count"](spark, small_dir))
    assert "ReadSchema: struct<movie_id:bigint>" in plan
    assert "ReadSchema: struct<movie_id:bigint,genres:string>" in plan
    assert "PushedFilters: [IsNotNull(genres)" in plan


def test_activity_scans_the_log_twice(spark, small_dir):
    """Once to find the top movies, once for their rows."""
    df = registry.JOBS["user_activity"](spark, small_dir)
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves().mkString("\n")
    assert leaves.count("loaded_at#") == 2, leaves
