"""Positions over many partitions, top-k, and per-group top-k."""

from __future__ import annotations

import random

from geoheat.operators.ranking import hot_order, top_k, top_k_per_group, with_positions


def _cells(spark, n=3000, seed=3):
    rng = random.Random(seed)
    rows = [(rng.randint(-20, 20), rng.randint(0, 10), rng.randint(1, 31), float(rng.randint(0, 40)))
            for _ in range(n)]
    rows = list({r[:3]: r for r in rows}.values())   # unique cells; many tied scores
    return rows, spark.createDataFrame(rows, "x INT, y INT, z INT, z_score DOUBLE").repartition(9)


def _py_order(rows):
    return sorted(rows, key=lambda r: (-r[3], -r[0], r[1], -r[2]))


def test_positions_are_dense_and_ordered(spark):
    rows, df = _cells(spark)
    got = {(r.x, r.y, r.z): r.rank for r in with_positions(df, hot_order(), "rank").collect()}
    want = {r[:3]: i + 1 for i, r in enumerate(_py_order(rows))}
    assert got == want


def test_top_k(spark):
    rows, df = _cells(spark)
    got = [(r.rank, r.x, r.y, r.z) for r in top_k(df, hot_order(), 25).orderBy("rank").collect()]
    assert got == [(i + 1, *r[:3]) for i, r in enumerate(_py_order(rows)[:25])]


def test_top_k_per_group(spark):
    rows, df = _cells(spark)
    ranked = top_k_per_group(df, ["y"], hot_order(), 3).collect()
    for y in range(11):
        want = [r[:3] for r in _py_order([r for r in rows if r[1] == y])[:3]]
        got = [(r.x, r.y, r.z) for r in sorted((r for r in ranked if r.y == y), key=lambda r: r.rank)]
        assert got == want


def test_top_k_plans_as_take_ordered(spark):
    _, df = _cells(spark)
    plan = top_k(df, hot_order(), 5)._jdf.queryExecution().executedPlan().toString()
    assert "TakeOrderedAndProject" in plan


def test_bounded_and_distributed_positions_agree(spark):
    rows, df = _cells(spark)
    bounded = {(r.x, r.y, r.z): r.rank for r in with_positions(df, hot_order(), "rank", max_rows=len(rows)).collect()}
    spread = {(r.x, r.y, r.z): r.rank for r in with_positions(df, hot_order(), "rank").collect()}
    assert bounded == spread
