"""Physical plans stay on the JVM and keep work distributed."""

from __future__ import annotations

import pytest

from tessera.plans import draws, quiz


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_grading_combines_copies_before_shuffling(spark, data_root):
    plan = _plan(quiz.grade_responses(spark, f"{data_root}/sf0.001"))
    assert "SinglePartition" not in plan and "REPARTITION_BY_COL" not in plan
    for part in plan.split("Exchange hashpartitioning")[1:]:
        below = part.split("\n", 1)[1].split("\n", 2)[:2]
        assert any("partial" in line or "HashAggregate" in line or "SortAggregate" in line for line in below)


def test_scans_read_only_needed_columns(spark, data_root):
    df = draws.remaining_stock(spark, f"{data_root}/sf0.001")
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "art_name" not in text


def test_filters_reach_the_parquet_scan(spark, data_root):
    folder = f"{data_root}/sf0.001"
    lookup = _plan(draws.lookup_prize(spark, folder))
    assert "PushedFilters: [IsNotNull(name), EqualTo(name,Bug Hunter Trophy)]" in lookup
    eligible = _plan(draws.eligible_candidates(spark, folder))
    assert "PushedFilters: [IsNull(prize_id)]" in eligible
    report = _plan(draws.winner_report(spark, folder))
    assert "art_name" not in report
