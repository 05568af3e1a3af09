"""Physical plans: filters and projections reach the scans, reports stay in
the JVM, top-k is a per-task limit and day reads are partition-pruned."""

from __future__ import annotations

import datetime as dt


from salesflow.operators import serving
from salesflow.plans.batch import product_view_for
from salesflow.plans.serving_jobs import day_speed_rows
from salesflow.sources.tables import read_table
from salesflow.streaming.speed import read_daily



def formatted(df) -> str:
    from contextlib import redirect_stdout
    from io import StringIO
    buf = StringIO()
    with redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_day_filter_and_order_range_reach_the_scans(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    t = {n: read_table(spark, root, n) for n in ("car_orders", "order_detail", "products",
                                                  "inventory")}
    view = product_view_for(t["car_orders"], t["order_detail"], t["products"], t["inventory"],
                            "2026-10-14", "2026-10-14")
    text = formatted(view)
    assert "GreaterThanOrEqual(created_at,2026-10-14)" in text
    assert "GreaterThanOrEqual(order_id," in text
    assert "ReadSchema: struct<order_id:bigint,total:bigint>" in text
    assert "PythonUDF" not in text and "ArrowEvalPython" not in text


def test_facts_are_summed_before_the_stock_join(spark, data_dir):
    rows = day_speed_rows(spark, f"{data_dir}/sf0.001")
    text = formatted(rows)
    agg = text.index("HashAggregate")
    join = text.index("Join")
    # In the tree printout the join with stock is above (printed before) the
    # partial aggregation of the facts.
    assert join < agg


def test_top_makes_is_a_per_task_top_k(spark, data_dir):
    rows = day_speed_rows(spark, f"{data_dir}/sf0.001")
    top = serving.top_makes(rows, 10)
    top.collect()
    assert "TakeOrderedAndProject" in formatted(top)


def test_day_read_of_the_speed_view_is_partition_pruned(spark, scratch_dir):
    day = dt.date(2026, 10, 14)
    df = spark.createDataFrame([(1, day, 0), (2, day + dt.timedelta(days=1), 1)],
                               "product_id bigint, view_date date, batch_id long")
    df.write.partitionBy("view_date", "batch_id").parquet(f"{scratch_dir}/view")
    got = read_daily(spark, f"{scratch_dir}/view", day)
    assert "PartitionFilters: [isnotnull(view_date" in formatted(got)
    assert [r.product_id for r in got.collect()] == [1]


def test_daily_top_k_is_cut_before_the_shuffle(spark, data_dir):
    from salesflow.plans import report_jobs
    df = report_jobs.top_products_by_day(spark, f"{data_dir}/sf0.001")
    df.collect()
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in text and "Partial" in text
