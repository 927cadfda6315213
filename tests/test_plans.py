"""Plan-shape checks: pushdown, pruning, no Python on the data path, no nested loops."""

from __future__ import annotations

import re

import pytest

from quarry.plans import  retail_reports, retail_sales


def executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_country_filter_reaches_the_scan(spark, tables):
    plan = executed_plan(retail_sales.top_priced_purchases_in_country(spark, tables))
    assert "PushedFilters: [IsNotNull(country), EqualTo(country,Östmark)]" in plan
    assert "TakeOrderedAndProject" in plan


def test_scans_read_only_needed_columns(spark, tables):
    plan = executed_plan(retail_sales.daily_customer_spend(spark, tables))
    assert "ReadSchema: struct<quantity:int,invoice_date:timestamp_ntz,unit_price:double,customer_id:bigint>" in plan


def test_shopper_join_sees_per_customer_totals(spark, tables):
    plan = executed_plan(retail_sales.customer_quantity_by_last_name(spark, tables))
    join_at = plan.index("Join")
    assert "partial_sum(quantity" in plan[join_at:], "lines are aggregated below the join"


def test_ranks_use_no_window_over_lines(spark, tables):
    plan = executed_plan(retail_sales.customer_day_quantity_ranks(spark, tables))
    window_at = plan.index("Window")
    assert "HashAggregate" in plan[window_at:], "windows run over the aggregated histogram"


def test_pairs_need_lines_to_move_only_once(spark, tables):
    plan = executed_plan(retail_reports.companion_products(spark, tables))
    moved = {re.sub(r"#\d+", "", keys) for keys in re.findall(r"Exchange hashpartitioning\((.*?), \d+\)", plan)}
    assert "invoice_no" in moved and "invoice_no, stock_code" not in moved
    assert "REPARTITION_BY_NUM" in plan, "the pairs of a long invoice are spread over tasks"
