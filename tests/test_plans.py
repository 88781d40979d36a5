"""Plan checks: the report and aggregate queries stay distributed and JVM-side.

No cartesian product or nested-loop join, no exchange into a single partition
(a window or sort over the whole input), and no Python evaluation on the
sales paths.
"""
import pytest

from adega import jobs

SALES_QUERIES = ["sales_by_user", "monthly_sales_by_region", "top_products_by_region", "payment_method_mix",
                 "hot_customer_share", "approx_distinct_buyers", "ticket_percentiles", "late_arrivals",
                 "foreign_key_orphans", "comments_by_user", "feed_entry_dedup", "redelivered_files"]
TEXT_QUERIES = ["sentiment_by_user", "sentiment_trend_by_source"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", SALES_QUERIES + TEXT_QUERIES)
def test_plan_is_distributed(spark, sf0001, name):
    plan = _plan(getattr(jobs, name)(spark, sf0001))
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "SinglePartition"):
        assert bad not in plan, f"{name}: {bad}"
    if name in SALES_QUERIES:
        assert "EvalPython" not in plan, name
