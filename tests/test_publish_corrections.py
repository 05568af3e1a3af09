"""Corrections of the published views against views built anew from the corrected tables."""

from __future__ import annotations

from collections import Counter
from pathlib import Path

import pytest

from salesflow.plans import batch_jobs, corrections
from salesflow.plans.batch import product_view_for, user_view_for, write_view
from salesflow.schemas import SOURCE_TABLES
from salesflow.sources.tables import read_table
from tests.conftest import duck_over, rows_of, sql_rows


def figures(con):
    _, rows = sql_rows(con, batch_jobs.BACKFILL_PRODUCT_SALES_SQL)
    return {(r[7], r[0]): (r[4], r[5]) for r in rows}


def over(root, lake):
    con = duck_over(root)
    for t in ("car_orders", "order_detail"):
        con.execute(f"CREATE OR REPLACE VIEW {t} AS SELECT * FROM read_parquet('{lake}/{t}.parquet/*.parquet')")
    return con


def files(view):
    return {p.parent.name: p.name for p in Path(view).rglob("part-*")}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_a_stopped_run_is_completed_by_the_next(spark, data_dir, scratch_dir, scale, monkeypatch):
    root, serving = f"{data_dir}/{scale}", f"{scratch_dir}/serving"
    t = {n: read_table(spark, root, n) for n in SOURCE_TABLES}
    records = read_table(spark, root, "cdc_records")
    sales = t["car_orders"], t["order_detail"]
    write_view(product_view_for(*sales, t["products"], t["inventory"]), f"{serving}/product_view")
    write_view(user_view_for(*sales, t["users"], t["user_detail"]), f"{serving}/user_view")

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as m:
        m.setattr(corrections, "user_view", stop)
        with pytest.raises(RuntimeError):
            corrections.publish_corrections(spark, t, records, f"{scratch_dir}/one", serving)
    listed = corrections.publish_corrections(spark, t, records, f"{scratch_dir}/two", serving)

    fixed = over(root, f"{scratch_dir}/two")
    old, new = figures(duck_over(root)), figures(fixed)
    expected = Counter()
    for key in old.keys() | new.keys():
        a, b = old.get(key), new.get(key)
        if a != b:
            kind = "insert" if a is None else "delete" if b is None else "update"
            (s0, r0), (s1, r1) = a or (None, None), b or (None, None)
            expected[(*key, kind, s0, s1, r0, r1)] += 1
    assert Counter(rows_of(listed)) == expected and expected

    for name, sql in (("product_view", batch_jobs.BACKFILL_PRODUCT_SALES_SQL),
                      ("user_view", batch_jobs.BACKFILL_USER_SALES_SQL)):
        columns, rows = sql_rows(fixed, sql)
        assert Counter(rows_of(spark.read.parquet(f"{serving}/{name}").select(*columns))) == Counter(rows)

    before = files(serving + "/product_view")
    now = t | {n: read_table(spark, f"{scratch_dir}/two", n) for n in ("car_orders", "order_detail")}
    assert corrections.publish_corrections(spark, now, records, f"{scratch_dir}/three", serving).count() == 0
    assert files(serving + "/product_view") == before
