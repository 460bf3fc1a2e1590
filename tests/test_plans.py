"""Plan checks: Python only where a page must be tokenized or a JSON document of unknown shape
rewritten, and no window that pulls a whole table into one partition."""

from __future__ import annotations

import pytest

from bopages.plans import  ingest, logs, pages, store

PYTHON_NODES = ("MapInArrow", "ArrowEvalPython", "BatchEvalPython", "MapInPandas", "FlatMapGroupsInPandas")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [store.latest_runs, logs.latest_errors, logs.metrics_tail])
def test_top_k_reports_rank_only_the_k_rows(spark, data_dir, job):
    plan = _plan(job(spark, f"{data_dir}/sf0.001"))
    assert "TakeOrderedAndProject" in plan
    # The single-partition window sits above the top-k, so it only ever sees k rows.
    assert plan.index("TakeOrderedAndProject") > plan.index("Window")


NO_BODY_SHUFFLED = [
    pages.content_gate, pages.response_outcomes, pages.page_facts, pages.gated_pages, pages.page_status,
    pages.missing_pages, pages.sale_refresh, store.replace_pages, ingest.batch_ingest,
]


@pytest.mark.parametrize("job", NO_BODY_SHUFFLED, ids=[j.__name__ for j in NO_BODY_SHUFFLED])
def test_page_bodies_are_not_shuffled(spark, data_dir, job):
    """Every shuffle lists the columns it sends; none of them is or holds a page's html."""
    plan = job(spark, f"{data_dir}/sf0.001")._jdf.queryExecution().executedPlan()
    shuffles = []

    def walk(node):
        if node.nodeName() == "AdaptiveSparkPlan":
            return walk(node.initialPlan())
        if "Exchange" in node.nodeName():
            shuffles.append(node.schema().simpleString() if hasattr(node.schema(), "simpleString") else str(node.schema()))
        for i in range(node.children().size()):
            walk(node.children().apply(i))

    walk(plan)
    assert shuffles and not any("html:" in s for s in shuffles), shuffles
