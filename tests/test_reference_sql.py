"""Every report with a reference SQL statement returns exactly its rows, on
the smallest scale and on the table copy with nulls, repeats and odd keys."""

from __future__ import annotations

from collections import Counter

import pytest

from salesflow.plans import batch_jobs, change_jobs, report_jobs, serving_jobs, stream_jobs
from tests.conftest import duck_over, rows_of, sql_rows

CASES = [
    (batch_jobs.daily_product_sales, batch_jobs.DAILY_PRODUCT_SALES_SQL),
    (batch_jobs.daily_user_sales, batch_jobs.DAILY_USER_SALES_SQL),
    (batch_jobs.backfill_product_sales, batch_jobs.BACKFILL_PRODUCT_SALES_SQL),
    (batch_jobs.backfill_user_sales, batch_jobs.BACKFILL_USER_SALES_SQL),
    (batch_jobs.rebuild_report_day, batch_jobs.DAILY_PRODUCT_SALES_SQL),
    (batch_jobs.batch_day_run, batch_jobs.BATCH_DAY_RUN_SQL),
    (batch_jobs.high_water_marks, batch_jobs.HIGH_WATER_MARKS_SQL),
    (batch_jobs.shard_high_water_marks, batch_jobs.SHARD_HIGH_WATER_MARKS_SQL),
    (batch_jobs.product_sales_by_load_day, batch_jobs.PRODUCT_SALES_BY_LOAD_DAY_SQL),
    (batch_jobs.ingest_inventory, batch_jobs.INGEST_INVENTORY_SQL),
    (batch_jobs.ingest_products, batch_jobs.INGEST_PRODUCTS_SQL),
    (batch_jobs.ingest_users, batch_jobs.INGEST_USERS_SQL),
    (batch_jobs.ingest_user_detail, batch_jobs.INGEST_USER_DETAIL_SQL),
    (batch_jobs.ingest_car_orders, batch_jobs.INGEST_CAR_ORDERS_SQL),
    (batch_jobs.ingest_order_detail, batch_jobs.INGEST_ORDER_DETAIL_SQL),
    (serving_jobs.speed_rows_day, serving_jobs.SPEED_ROWS_DAY_SQL),
    (serving_jobs.sales_kpis, serving_jobs.SALES_KPIS_SQL),
    (serving_jobs.sold_by_make, serving_jobs.SOLD_BY_MAKE_SQL),
    (serving_jobs.top_makes, serving_jobs.TOP_MAKES_SQL),
    (serving_jobs.payment_mix, serving_jobs.PAYMENT_MIX_SQL),
    (serving_jobs.inventory_status, serving_jobs.INVENTORY_STATUS_SQL),
    (serving_jobs.lowest_stock, serving_jobs.LOWEST_STOCK_SQL),
    (serving_jobs.facet_values, serving_jobs.FACET_VALUES_SQL),
    (serving_jobs.facet_filter, serving_jobs.FACET_FILTER_SQL),
    (report_jobs.daily_kpis_series, report_jobs.DAILY_KPIS_SERIES_SQL),
    (report_jobs.make_category_revenue, report_jobs.MAKE_CATEGORY_REVENUE_SQL),
    (report_jobs.user_lifetime_totals, report_jobs.USER_LIFETIME_TOTALS_SQL),
    (report_jobs.top_buyers, report_jobs.TOP_BUYERS_SQL),
    (report_jobs.payment_mix_orders, report_jobs.PAYMENT_MIX_ORDERS_SQL),
    (report_jobs.unsold_products, report_jobs.UNSOLD_PRODUCTS_SQL),
    (report_jobs.buyer_cohorts, report_jobs.BUYER_COHORTS_SQL),
    (report_jobs.late_committed_orders, report_jobs.LATE_COMMITTED_ORDERS_SQL),
    (report_jobs.country_daily_revenue, report_jobs.COUNTRY_DAILY_REVENUE_SQL),
    (report_jobs.top_products_by_day, report_jobs.TOP_PRODUCTS_BY_DAY_SQL),
    (report_jobs.constraint_audit, report_jobs.CONSTRAINT_AUDIT_SQL),
    (report_jobs.orphan_sales, report_jobs.ORPHAN_SALES_SQL),
    (report_jobs.duplicate_user_accounts, report_jobs.DUPLICATE_USER_ACCOUNTS_SQL),
    (report_jobs.sales_cube, report_jobs.SALES_CUBE_SQL),
    (stream_jobs.merged_product_sales, stream_jobs.MERGED_PRODUCT_SALES_SQL),
    (change_jobs.cdc_unwrap, change_jobs.CDC_UNWRAP_SQL),
    (change_jobs.cdc_quarantine, change_jobs.CDC_QUARANTINE_SQL),
    (change_jobs.unmatched_stream_records, change_jobs.UNMATCHED_STREAM_RECORDS_SQL),
    (change_jobs.late_detail_orders, change_jobs.LATE_DETAIL_ORDERS_SQL),
    (change_jobs.merge_inventory_changes, change_jobs.MERGE_INVENTORY_CHANGES_SQL),
    (change_jobs.merge_product_changes, change_jobs.MERGE_PRODUCT_CHANGES_SQL),
    (change_jobs.merge_user_changes, change_jobs.MERGE_USER_CHANGES_SQL),
    (change_jobs.inventory_versions, change_jobs.INVENTORY_VERSIONS_SQL),
    (change_jobs.order_stock_asof, change_jobs.ORDER_STOCK_ASOF_SQL),
    (change_jobs.stock_level_balance, change_jobs.STOCK_LEVEL_BALANCE_SQL),
    (change_jobs.sales_revisions, change_jobs.SALES_REVISIONS_SQL),
    (stream_jobs.decode_order_events, stream_jobs.DECODE_ORDER_EVENTS_SQL),
    (stream_jobs.decode_detail_events, stream_jobs.DECODE_DETAIL_EVENTS_SQL),
    (stream_jobs.cdc_dedup, stream_jobs.CDC_DEDUP_SQL),
    (stream_jobs.cdc_upsert_orders, stream_jobs.CDC_UPSERT_ORDERS_SQL),
    (stream_jobs.cdc_upsert_order_detail, stream_jobs.CDC_UPSERT_ORDER_DETAIL_SQL),
    (stream_jobs.corrected_speed_view, stream_jobs.CORRECTED_SPEED_VIEW_SQL),
    (stream_jobs.sold_out_alerts, stream_jobs.SOLD_OUT_ALERTS_SQL),
    (stream_jobs.stream_join_bounded, stream_jobs.STREAM_JOIN_BOUNDED_SQL),
    (stream_jobs.hourly_sales_stream, stream_jobs.HOURLY_SALES_STREAM_SQL),
    (stream_jobs.speed_layer_stream, stream_jobs.SPEED_LAYER_STREAM_SQL),
    (stream_jobs.speed_batch_reconcile, stream_jobs.SPEED_BATCH_RECONCILE_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, data_dir, scale, job, sql):
    folder = f"{data_dir}/{scale}"
    got = job(spark, folder)
    cols, expected = sql_rows(duck_over(folder), sql)
    assert got.columns == cols
    assert Counter(rows_of(got)) == Counter(expected)
