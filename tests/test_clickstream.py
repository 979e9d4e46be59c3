"""Clickstream jobs against their reference SQL on the test tables."""

from __future__ import annotations

import pytest

from eventlens.plans import clickstream as C
from eventlens.plans import clickstream_sql as S
from eventlens.sources.tables import task_count

from .conftest import duck, rows_of_spark, rows_of_sql

APPROX = [
    (C.hourly_unique_visitors_approx, S.HOURLY_UNIQUE_VISITORS_EXACT_SQL),
    (C.daily_distinct_items_approx, S.DAILY_DISTINCT_ITEMS_EXACT_SQL),
]


@pytest.mark.parametrize("job,sql", APPROX, ids=[j.__name__ for j, _ in APPROX])
def test_approximate_counts_within_bound(spark, sf01, job, sql):
    got = dict(rows_of_spark(job(spark, sf01)))
    want = dict(rows_of_sql(duck(sf01), sql))
    assert got.keys() == want.keys()
    for k, exact in want.items():
        if exact < 100:
            assert got[k] == exact, k
        else:
            assert abs(got[k] - exact) <= 0.05 * exact, k


def test_grouping_tasks_grow_with_the_table(spark, tmp_path, monkeypatch):
    rows = [(n % 7, n % 3, n % 2 or None, "pv", 60 * (n % 50)) for n in range(300)]
    table = spark.createDataFrame(rows, "user_id long, item_id long, category_id int, behavior string, ts long")
    table.write.parquet(f"{tmp_path}/user_behavior.parquet")
    assert task_count(spark, str(tmp_path), "user_behavior", rows=2) == 150
    monkeypatch.setattr(C, "task_count", lambda *_: 37)
    for job in (C.duplicate_click_rows, C.user_click_sessions):
        assert job(spark, str(tmp_path)).rdd.getNumPartitions() == 37
    plan = C.category_funnel(spark, str(tmp_path))._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(category_id" in plan and ", 37), REPARTITION_BY_NUM" in plan
    visitors = {(c, u) for u, _, c, _, _ in rows if c}
    assert [tuple(r) for r in C.category_funnel(spark, str(tmp_path)).collect()] == [(1, len(visitors), 0, 0, 0, 0.0)]
