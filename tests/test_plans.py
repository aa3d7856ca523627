import pytest

from vitrine import queries as Q

PLAN_CHECKED = [Q.yoy_category_growth, Q.seller_scorecard, Q.clean_order_items, Q.cohort_retention]


@pytest.mark.parametrize("query", PLAN_CHECKED)
def test_plans_stay_in_the_jvm_and_avoid_cartesian_products(spark, tiny, query):
    plan = query(spark, tiny)._jdf.queryExecution().executedPlan().toString()
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan
