"""Rolling windows from stored summaries against exact answers."""

from __future__ import annotations

import datetime as dt
from bisect import bisect_left, bisect_right
from collections import defaultdict

import pytest

from salesflow.operators import rolling
from salesflow.plans import report_jobs
from tests.conftest import duck_over

FACTS = """SELECT o.created_at, d.user_id, d.total FROM car_orders o
           JOIN order_detail d ON d.order_id = o.id WHERE o.created_at IS NOT NULL"""


def check(rows, facts, lengths):
    by_day = defaultdict(list)
    for day, user, total in facts:
        by_day[day].append((user, total))
    expected = {}
    for w in lengths:
        for end in (min(by_day) + dt.timedelta(n) for n in range((max(by_day) - min(by_day)).days + 1)):
            found = [f for n in range(w) for f in by_day.get(end - dt.timedelta(n), ())]
            if found:
                expected[w, end] = found
    assert {(r.window_days, r.window_end) for r in rows} == set(expected)
    for r in rows:
        found = expected[r.window_days, r.window_end]
        assert r.n_facts == len(found)
        buyers = len({u for u, _ in found})
        assert abs(r.buyers_est - buyers) <= 0.05 * buyers
        totals = sorted(t for _, t in found)
        for value, share in ((r.p50_total, 0.5), (r.p90_total, 0.9)):
            low, high = bisect_left(totals, value) + 1, bisect_right(totals, value)
            assert low <= high
            slack = 1 + 0.01 * len(totals)
            assert low - slack <= share * len(totals) <= high + slack


@pytest.mark.parametrize("scale", ["sf0.001", "odd", "sf0.01"])
def test_windows_equal_exact_answers(spark, data_dir, scale):
    folder = f"{data_dir}/{scale}"
    check(report_jobs.rolling_buyers(spark, folder).collect(),
          duck_over(folder).execute(FACTS).fetchall(), (7, 28, 91))


def test_a_rebuilt_day_replaces_its_own_summary(spark, scratch_dir):
    d1, d2, d4 = (dt.date(2026, 10, n) for n in (1, 2, 4))
    schema = "created_at date, user_id long, total long"
    rows = [(d1, 1, 10), (d1, 2, 20), (d2, 1, 30), (d4, 3, None), (None, 9, 9)]
    rolling.store_summaries(spark.createDataFrame(rows, schema), scratch_dir)
    again = [(d1, 1, 10), (d1, 5, 70), (d1, 6, 80)]
    rolling.store_summaries(spark.createDataFrame(again, schema), scratch_dir)
    got = rolling.rolling_windows(rolling.read_summaries(spark, scratch_dir), [1, 3]).collect()
    found = {(r.window_days, r.window_end.day): (r.n_facts, round(r.buyers_est), r.p90_total)
             for r in got}
    assert found == {(1, 1): (3, 3, 80), (1, 2): (1, 1, 30), (1, 4): (1, 1, None), (3, 1): (3, 3, 80),
                     (3, 2): (4, 3, 80), (3, 3): (4, 3, 80), (3, 4): (2, 2, 30)}
