"""Physical plans: column pruning and filter pushdown reach the scans, and Python runs only in grouped kernels."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from stockshift.plans import inventory_queries


def plan_text(df) -> str:
    spark = df.sparkSession
    return spark._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_recency_reads_only_the_columns_it_needs(spark, small):
    text = plan_text(inventory_queries.sales_recency(spark, small))
    schemas = re.findall(r"ReadSchema: (struct<[^\n]*>)", text)
    assert schemas and all("quantity" not in s and "revenue" not in s for s in schemas)


def test_plan_filter_reaches_the_request_scan(spark, small):
    from stockshift.operators import planning
    from stockshift.plans.common import load

    t = load(spark, small)
    rows = planning.request_plan_pricing(t.requests, t.lanes).filter("plan_name = 'legacy_tool'")
    text = plan_text(rows)
    assert re.search(r"PushedFilters: \[[^\]]*EqualTo\(plan_name,legacy_tool\)", text)


def operator_frames(spark, small):
    """The operators' own frames, before anything is written and read back."""
    from stockshift.operators import analysis, lanes, planning
    from stockshift.plans.common import load

    t = load(spark, small)
    classified = analysis.analyze(t.inventory, t.sales)
    return {
        "classified": classified,
        "excess": analysis.excess_inventory(classified),
        "summary": analysis.imbalance_summary(classified),
        "audit": lanes.lane_audit(t.lanes),
        "costs": planning.request_plan_pricing(t.requests, t.lanes),
    }


def test_no_python_outside_the_planning_kernels(spark, small):
    for name, df in operator_frames(spark, small).items():
        assert "Python" not in plan_text(df) and "Pandas" not in plan_text(df), name


def test_sales_are_shuffled_once_for_stock_cover(spark, small):
    frames = operator_frames(spark, small)
    for name in ("classified", "excess"):
        scans = re.findall(r"ReadSchema: (struct<date:[^\n]*>)", plan_text(frames[name]))
        # One scan feeds the daily figures; another one, if any, only finds the latest date.
        assert sorted(s.count(":") for s in scans) in ([5], [1, 5]), (name, scans)
        assert all("revenue" not in s for s in scans)


def test_more_sales_lines_are_dealt_to_more_tasks(spark):
    from stockshift.operators import analysis

    lines = spark.range(95).select((F.col("id") % 7).alias("store_id"), (F.col("id") % 5).alias("product_id"))
    assert analysis.by_pair(lines, task_lines=10).rdd.getNumPartitions() == 10
