"""End-to-end runs on the smallest table folder: outputs are written and consistent with each other."""

from __future__ import annotations

import pyspark.sql.functions as F
import pytest

from stockshift.operators import evaluation
from stockshift.plans import jobs
from stockshift.plans.common import read_output, result_path


def test_all_methods_run_publishes_a_consecutive_work_list(spark, small):
    work = jobs.rebalance_all_methods_job(spark, small, population=10, generations=5).toPandas()
    work = work.sort_values("priority")
    assert list(work["priority"]) == list(range(1, len(work) + 1))
    scores = spark.read.parquet(result_path(spark, small, "rebalance_all", "scores")).toPandas()
    assert scores["is_best"].sum() == 1
    winner = scores.loc[scores["is_best"], "plan_name"].iloc[0]
    assert set(work["plan_name"]) <= {winner}
    assert (work["transport_cost"].diff().dropna() <= 0).all()
    for method in ("greedy", "genetic"):
        impact = spark.read.parquet(result_path(spark, small, "rebalance_all", "impact", method))
        assert impact.count() == 26


def test_a_stopped_run_is_replaced_under_its_id_and_others_stay(spark, small, monkeypatch):
    whole = sorted(jobs.rebalance_greedy_job(spark, small, run_id="monday").collect())
    measured = evaluation.plan_impact
    monkeypatch.setattr(evaluation, "plan_impact", lambda *_: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        jobs.rebalance_greedy_job(spark, small, run_id="tuesday")
    assert sorted(read_output(spark, small, "monday", "prioritized_plan").select(*jobs.GREEDY_JOB_COLUMNS).collect()) == whole
    monkeypatch.setattr(evaluation, "plan_impact", measured)
    assert sorted(jobs.rebalance_greedy_job(spark, small, run_id="tuesday").collect()) == whole
    assert read_output(spark, small, "tuesday", "plans").count() == len(whole)
    record = spark.read.json(result_path(spark, small, "tuesday", "record")).first()
    assert record.transfers == len(whole) and record.run_at


def test_weekly_replan_compares_two_published_runs(spark, small):
    changes = jobs.weekly_replan_job(spark, small, "last_week", "this_week").toPandas()
    key = ["product_id", "from_store_id", "to_store_id"]
    plans = [read_output(spark, small, run, "plans").toPandas().set_index(key)["units"] for run in ("last_week", "this_week")]
    assert len(changes) == len(set(plans[0].index) | set(plans[1].index)) > 0
    for row in changes.itertuples():
        before, now = (int(plan.get(tuple(row)[1:4], 0)) for plan in plans)
        expected = "added" if not before else "dropped" if not now else "same" if before == now else "changed"
        assert (row.previous_units, row.current_units, row.change) == (before, now, expected)
