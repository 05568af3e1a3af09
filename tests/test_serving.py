"""Dashboard widgets on hand-made speed rows."""

from __future__ import annotations

from salesflow.operators import serving

COLS = "product_id bigint, make string, model string, category string, payment string, " \
       "sold bigint, revenue bigint, inv_quantity bigint"


def rows(spark, data):
    return spark.createDataFrame(data, COLS)


def test_kpis_are_zero_when_nothing_is_kept(spark):
    r = rows(spark, [(1, "A", "m1", "SUV", "cash", 2, 10, 5)])
    kept = serving.filter_facets(r, models=["nope"])
    assert serving.sales_kpis(kept).first().asDict() == {"total_revenue": 0, "total_sold": 0}
    both = serving.filter_facets(r, models=["m1"], categories=["SUV"])
    assert serving.sales_kpis(both).first().asDict() == {"total_revenue": 10, "total_sold": 2}


def test_facets_never_match_null(spark):
    r = rows(spark, [(1, "A", None, "SUV", "cash", 1, 1, 5), (2, "A", "m", None, "cash", 1, 1, 5)])
    assert serving.filter_facets(r, models=["m"]).count() == 1
    assert serving.filter_facets(r, categories=["SUV"]).count() == 1
    assert serving.filter_facets(r).count() == 2


def test_top_makes_breaks_ties_by_make(spark):
    data = [(i, f"M{i:02d}", "m", "c", "cash", 5, 1, 9) for i in range(11)]
    data.append((99, None, "m", "c", "cash", 100, 1, 9))
    top = serving.top_makes(rows(spark, data), 10).orderBy("rank").collect()
    assert [r.make for r in top] == [f"M{i:02d}" for i in range(10)]
    assert [r.rank for r in top] == list(range(1, 11))


def test_payment_mix_counts_rows_and_sums_to_one(spark):
    data = [(1, "A", "m", "c", "cash", 1, 1, 1), (2, "A", "m", "c", "cash", 3, 1, 1),
            (3, "A", "m", "c", "CASH", 1, 1, 1), (4, "A", "m", "c", None, 1, 1, 1)]
    mix = {r.payment: (r.n_rows, r.share) for r in serving.payment_mix(rows(spark, data)).collect()}
    assert mix == {"cash": (2, 2 / 3), "CASH": (1, 1 / 3)}


def test_inventory_status_and_lowest_stock_order(spark):
    data = [(1, "A", "m", "c", "cash", 3, 1, 10), (1, "A", "m", "c", "card", 4, 1, 10),
            (1, "A", "m", "c", "cash", 1, 1, 8), (2, "B", "m", "c", "cash", 20, 1, 10),
            (3, None, "m", "c", "cash", 1, 1, 10), (4, "C", "m", "c", "cash", None, 1, 3)]
    status = serving.inventory_status(rows(spark, data))
    got = {(r.product_id, r.inv_quantity): (r.sold, r.left_over) for r in status.collect()}
    assert got == {(1, 10): (7, 3), (1, 8): (1, 7), (2, 10): (20, -10), (4, 3): (0, 3)}
    ranked = serving.lowest_stock(status).orderBy("rank").collect()
    assert [(r.rank, r.product_id, r.left_over) for r in ranked] == [
        (1, 2, -10), (2, 1, 3), (3, 4, 3), (4, 1, 7)]


def test_facet_values_lists_categories_of_chosen_models(spark):
    data = [(1, "A", "m1", "SUV", "cash", 1, 1, 1), (2, "A", "m2", "Van", "cash", 1, 1, 1),
            (3, "A", None, None, "cash", 1, 1, 1)]
    vals = {(r.facet, r.value) for r in serving.facet_values(rows(spark, data), ["m1"]).collect()}
    assert vals == {("model", "m1"), ("model", "m2"), ("model", None), ("category", "SUV")}


def test_listing_is_in_product_order(spark):
    data = [(3, "A", "m", "c", "cash", 1, 1, 1), (1, "A", "m", "c", "cash", 1, 1, 1),
            (2, "A", "m", "c", "cash", 1, 1, 1)]
    assert [r.product_id for r in serving.listing(rows(spark, data)).collect()] == [1, 2, 3]
