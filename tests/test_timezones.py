"""Reports that cut time into UTC days, hours or weeks give the same answer
whatever the session time zone is."""

from __future__ import annotations

from collections import Counter

import pytest

from salesflow.plans import change_jobs, report_jobs, stream_jobs
from tests.conftest import rows_of

JOBS = [change_jobs.late_detail_orders, change_jobs.detail_lag_percentiles,
        change_jobs.inventory_versions, report_jobs.buyer_cohorts,
        stream_jobs.hourly_sales_stream]


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_same_answer_in_another_session_zone(spark, data_dir, job):
    root = f"{data_dir}/sf0.001"
    utc = Counter(rows_of(job(spark, root)))
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        other = Counter(rows_of(job(spark, root)))
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert other == utc
