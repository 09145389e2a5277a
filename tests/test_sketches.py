"""Frequent items: every item at the support level is found and counts are exact."""

from __future__ import annotations

import random

from geoheat.operators.sketches import frequent_items


def test_frequent_items_guarantees(spark):
    rng = random.Random(5)
    values = ["hot"] * 3000 + ["a"] * 120 + ["b"] * 95 + ["c"] * 85 + [None] * 200
    values += [f"u{i}" for i in range(6500)]
    rng.shuffle(values)
    n = len(values)
    df = spark.createDataFrame([(v,) for v in values], "v STRING").repartition(7)
    got = {r.item: r.approx_rows for r in frequent_items(df, "v").collect()}
    exact = {v: values.count(v) for v in ("hot", "a", "b", "c")}
    assert "hot" in got and "a" in got            # at least 1% of all rows
    assert "c" not in got                          # below 1%
    assert got == {k: exact[k] for k in got}
    assert None not in got
