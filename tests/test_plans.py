"""Every job plans without Python evaluation and without Cartesian products."""

from __future__ import annotations

import pytest

from plaza.jobs import JOBS

FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"]
# Jobs that train a model run Spark ML stages, whose plans hold model UDFs by design.
LEARNED = {"sentiment_classifier", "star_rating_prediction", "business_recommendations"}


@pytest.mark.parametrize("name", sorted(set(JOBS) - LEARNED))
def test_plan_is_jvm_only(spark, data_root, name):
    df = JOBS[name](spark, f"{data_root}/sf0.001")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not [w for w in FORBIDDEN if w in plan], plan


def test_case_sensitive_place_filter_reaches_the_scan(spark, data_root):
    from plaza.plans import reviews
    df = reviews.user_avg_rating_in_place(spark, f"{data_root}/sf0.001")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "StringContains(full_address,Palo Alto)" in plan


def test_scan_reads_only_needed_columns(spark, data_root):
    from plaza.plans import reviews
    df = reviews.top_reviewers(spark, f"{data_root}/sf0.001")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<user_id:string,stars:double>" in plan
