"""Plan shape and partition-count independence of the main jobs."""

from __future__ import annotations

import os

import pytest

from tablekit.plans import billing, chat, machines, shop, tickets

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def root(data_dir):
    return os.path.join(data_dir, "sf0.01")


def _jobs(spark, root):
    return {
        "ticket_daily_sla": lambda: tickets.ticket_daily_sla(spark, root, publish=False),
        "ticket_backlog": lambda: tickets.ticket_backlog(spark, root),
        "chat_conversations": lambda: chat.chat_conversations(spark, root, publish=False),
        "billing_usd": lambda: billing.billing_usd(spark, root, publish=False),
        "shop_clean_exact": lambda: shop.shop_clean_exact(spark, root),
        "machine_top_hours": lambda: machines.machine_top_hours(spark, root),
        "billing_by_category": lambda: billing.billing_by_category(spark, root),
        "billing_drill_rollup": lambda: billing.billing_drill_rollup(spark, root),
    }


@pytest.mark.parametrize("name", ["ticket_daily_sla", "ticket_backlog", "chat_conversations", "billing_usd",
                                  "shop_clean_exact", "machine_top_hours"])
def test_no_cartesian_product_and_no_python(spark, root, name):
    plan = _plan(_jobs(spark, root)[name]())
    assert "CartesianProduct" not in plan
    assert not any(node in plan for node in PYTHON_NODES)


def test_filters_reach_the_scan(spark, root):
    plan = _plan(machines.machine_alarm_maintenance(spark, root))
    assert "PushedFilters: [IsNotNull(date), GreaterThanOrEqual(date" in plan
    scan = _plan(machines.machine_treatments(spark, root))
    assert "ReadSchema: struct<machine_id:string,num_treatments:bigint>" in scan


@pytest.mark.parametrize("name", ["ticket_daily_sla", "chat_conversations", "shop_clean_exact",
                                  "billing_by_category", "billing_drill_rollup", "machine_top_hours"])
def test_result_does_not_depend_on_partition_count(spark, root, name):
    results = []
    old = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        for parts in ("3", "13"):
            spark.conf.set("spark.sql.shuffle.partitions", parts)
            results.append(sorted(map(str, _jobs(spark, root)[name]().collect())))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    assert results[0] == results[1]
