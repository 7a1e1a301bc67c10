import inspect

import pytest

from hotjoin.plans import feed_jobs, join_queries, key_queries, record_jobs, table_queries

MODULES = [join_queries, key_queries, table_queries, feed_jobs, record_jobs]


def named_queries():
    out = []
    for mod in MODULES:
        for name, fn in inspect.getmembers(mod, inspect.isfunction):
            if fn.__module__ != mod.__name__ or name.startswith("_"):
                continue
            sig = inspect.signature(fn)
            params = list(sig.parameters)
            if params[:2] == ["spark", "folder"] and sig.return_annotation in ("DataFrame", "'DataFrame'"):
                out.append((f"{mod.__name__.rsplit('.', 1)[-1]}.{name}", fn))
    return out


QUERIES = named_queries()


def test_every_module_offers_queries():
    assert len(QUERIES) >= 59


@pytest.mark.parametrize("name,fn", QUERIES, ids=[q[0] for q in QUERIES])
def test_no_cross_products(spark, sf0001, name, fn):
    plan = fn(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan, name
    assert "BroadcastNestedLoopJoin" not in plan, name


def test_hot_branch_filters_reach_the_scan(spark, sf001):
    plan = join_queries.skew_join(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [In(cust_id" in plan
    assert "PushedFilters: [Not(In(cust_id" in plan or "Not(In(cust_id" in plan


def test_top_per_day_limits_before_the_shuffle(spark, sf001):
    plan = key_queries.top_keys_per_day(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan


def test_counts_aggregate_partially(spark, sf001):
    plan = key_queries.key_counts(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "partial_count" in plan


def test_spend_by_country_joins_per_key_summaries(spark, sf001):
    plan = join_queries.spend_by_country(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    # The purchases side is aggregated per key before it meets the shoppers.
    join_at = plan.find("Join")
    assert join_at > 0 and "partial_count" in plan[join_at:]
