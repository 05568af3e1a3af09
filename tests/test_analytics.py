"""Approximate and iterative reports against exact brute-force answers."""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import Counter, defaultdict

import pytest

from salesflow.functions.scalar import email_norm, text_norm
from salesflow.operators import analytics, changes
from salesflow.operators.ranking import global_rank
from salesflow.plans import change_jobs, report_jobs
from salesflow.sources.tables import read_table
from tests.conftest import duck_over


@pytest.fixture(scope="module")
def folder(data_dir):
    return f"{data_dir}/sf0.01"


def rank_ok(values, q, got, tolerance):
    """``got`` lies at a rank within ``tolerance * n`` of the exact q-rank."""
    values = sorted(values)
    n = len(values)
    target = q * n
    lo, hi = target - tolerance * n - 1, target + tolerance * n + 1
    ranks = [i for i, v in enumerate(values, start=1) if v == got]
    return any(lo <= r <= hi for r in ranks) or (
        values[max(0, math.floor(lo))] <= got <= values[min(n - 1, math.ceil(hi))])


def test_approx_distinct_buyers_within_five_percent(spark, folder):
    got = {r.report_date: (r.n_facts, r.buyers_est) for r in
           report_jobs.approx_distinct_buyers_daily(spark, folder).collect()}
    exact = duck_over(folder).execute("""
        SELECT o.created_at, COUNT(*), COUNT(DISTINCT d.user_id)
        FROM car_orders o JOIN order_detail d ON d.order_id = o.id
        WHERE o.created_at IS NOT NULL GROUP BY 1""").fetchall()
    assert set(got) == {r[0] for r in exact}
    for day, n, buyers in exact:
        assert got[day][0] == n
        assert abs(got[day][1] - buyers) <= 0.05 * buyers


def test_heavy_hitters_rule(spark, folder):
    got = {r.product_id: r.rows_est for r in report_jobs.approx_top_products(spark, folder).collect()}
    counts = Counter(r.product_id for r in read_table(spark, folder, "car_orders")
                     .select("product_id").collect())
    total = sum(counts.values())
    for p, c in counts.items():
        if c >= 0.01 * total:
            assert p in got
        if c < 0.005 * total:
            assert p not in got
    for p, est in got.items():
        assert abs(est - counts[p]) <= 0.005 * total


def test_order_total_quantiles_rank_error(spark, folder):
    rows = duck_over(folder).execute("""
        SELECT p.category, d.total FROM car_orders o JOIN order_detail d ON d.order_id = o.id
        JOIN products p ON o.product_id = p.id""").fetchall()
    groups = defaultdict(list)
    for cat, total in rows:
        groups[cat].append(total)
    got = report_jobs.order_total_quantiles(spark, folder).collect()
    assert {r.category for r in got} == set(groups)
    for r in got:
        vals = groups[r.category]
        assert r.n_facts == len(vals)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert rank_ok(vals, q, v, 0.01)


def test_detail_lag_percentiles(spark, folder):
    records = read_table(spark, folder, "cdc_records")
    pairs = changes.pair_events(changes.usable_orders(records), changes.usable_details(records))
    lags = defaultdict(list)
    for r in pairs.select("order_ts", "detail_ts").collect():
        lags[r.order_ts.astimezone(dt.timezone.utc).date()].append(
            (r.detail_ts - r.order_ts).total_seconds())
    got = change_jobs.detail_lag_percentiles(spark, folder).collect()
    assert {r.day for r in got} == set(lags)
    for r in got:
        vals = lags[r.day]
        assert r.n_pairs == len(vals)
        assert r.max_lag_s == pytest.approx(max(vals))
        assert rank_ok(vals, 0.5, r.p50_lag_s, 0.01) and rank_ok(vals, 0.95, r.p95_lag_s, 0.01)


def test_global_rank_is_a_dense_numbering(spark):
    random.seed(7)
    data = [(random.randint(0, 50), i) for i in range(2000)]
    df = spark.createDataFrame(data, "k int, i int")
    ranked = global_rank(df, ["k", "i"], "rank", partitions=7).collect()
    assert sorted((r.k, r.i, r.rank) for r in ranked) == [
        (k, i, n) for n, (k, i) in enumerate(sorted(data), start=1)]


def test_late_committed_orders_across_shards(spark):
    random.seed(3)
    block = 1000
    rows = []
    for shard in range(3):
        day = dt.date(2026, 8, 3)
        for j in range(1, 400):
            day += dt.timedelta(days=random.random() < 0.1)
            late = random.random() < 0.05
            created = None if random.random() < 0.02 else day - dt.timedelta(days=5 * late)
            rows.append((shard * block + j, created))
    df = spark.createDataFrame(rows, "id bigint, created_at date")
    got = {r.id: (r.running_max_day, r.days_late) for r in
           analytics.late_committed(df, block).collect()}
    expected = {}
    best = {}
    for i, created in sorted(rows):
        shard = i // block
        prev = best.get(shard)
        if created is not None:
            if prev is not None and created < prev:
                expected[i] = (prev, (prev - created).days)
            best[shard] = created if prev is None else max(prev, created)
    assert got == expected


def test_identity_clusters_match_union_find(spark, folder):
    users = read_table(spark, folder, "users")
    details = read_table(spark, folder, "user_detail")
    got = {r.user_id: (r.cluster_id, r.cluster_size) for r in
           report_jobs.user_identity_clusters(spark, folder).collect()}
    ids = [r.id for r in users.select("id").collect()]
    parent = {i: i for i in ids}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)

    keys = defaultdict(list)
    for r in users.select("id", email_norm("email").alias("e")).collect():
        if r.e is not None:
            keys[("e", r.e)].append(r.id)
    known = set(ids)
    for r in details.select("user_id", text_norm("address").alias("a"),
                            text_norm("postcode").alias("p")).collect():
        if r.user_id in known and r.a is not None and r.p is not None:
            keys[("a", r.a, r.p)].append(r.user_id)
    for members in keys.values():
        for m in members[1:]:
            union(members[0], m)
    sizes = Counter(find(i) for i in ids)
    assert got == {i: (find(i), sizes[find(i)]) for i in ids}


def test_components_on_a_long_chain(spark):
    from salesflow.operators.components import connected_components
    n = 60
    nodes = spark.range(1, n + 1).withColumnRenamed("id", "user_id")
    # A path 1 - 2 - ... - 60 through shared identities, plus an isolated node.
    edges = spark.createDataFrame(
        [(i, f"k{i}") for i in range(1, n)] + [(i + 1, f"k{i}") for i in range(1, n)],
        "user_id bigint, ident string")
    extra = spark.createDataFrame([(n + 1,)], "user_id bigint")
    got = {r.user_id: (r.cluster_id, r.cluster_size)
           for r in connected_components(nodes.unionByName(extra), edges).collect()}
    assert got == {**{i: (1, n) for i in range(1, n + 1)}, n + 1: (n + 1, 1)}


def test_next_within_spans_partitions(spark):
    from salesflow.operators.ranking import next_within
    random.seed(11)
    # One hot key with most rows, a few small keys, NULL values in between.
    rows = [(1, t, None if t % 17 == 0 else t * 10) for t in range(300)]
    rows += [(k, t, t) for k in range(2, 6) for t in range(random.randint(1, 5))]
    df = spark.createDataFrame(rows, "k int, t int, v int")
    got = {(r.k, r.t): r.nxt for r in next_within(df, "k", ["t"], "v", "nxt", 5).collect()}
    expected = {}
    by_key = defaultdict(list)
    for k, t, v in sorted(rows):
        by_key[k].append((t, v))
    for k, items in by_key.items():
        for i, (t, _) in enumerate(items):
            expected[(k, t)] = items[i + 1][1] if i + 1 < len(items) else None
    assert got == expected


def test_forecast_uses_the_past_only_and_beats_the_plain_mean(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    rows = report_jobs.reorder_forecast(spark, root).collect()
    con = duck_over(root)
    known = {p: (mean, sold) for p, mean, sold in con.execute("""
        SELECT p.id, COALESCE(SUM(o.quantity) FILTER (o.created_at <= DATE '2026-10-25'), 0) * 14.0
                 / (SELECT DATE '2026-10-25' - MIN(created_at) + 1 FROM car_orders),
               COALESCE(SUM(o.quantity) FILTER (o.created_at BETWEEN DATE '2026-10-26'
                                                AND DATE '2026-11-08'), 0)
        FROM products p LEFT JOIN car_orders o ON o.product_id = p.id GROUP BY p.id""").fetchall()}
    assert sorted(r.product_id for r in rows) == sorted(known)
    assert all(r.forecast_units >= 0 for r in rows)
    error = sum(abs(r.forecast_units - float(known[r.product_id][1])) for r in rows)
    assert error <= sum(abs(float(mean) - float(sold)) for mean, sold in known.values())


def test_forecast_counts_no_units_without_a_quantity(spark):
    from salesflow.operators.analytics import demand_forecast
    from salesflow.schemas import CAR_ORDERS, INVENTORY, PRODUCTS
    day = dt.date(2026, 10, 25)
    orders = spark.createDataFrame([(1, 7, None, day), (2, 7, None, day), (3, 8, 2, day)], CAR_ORDERS)
    products = spark.createDataFrame([(i, None, None, None, None, 1, None) for i in (7, 8)], PRODUCTS)
    stock = spark.createDataFrame([(1, 50)], INVENTORY)
    got = demand_forecast(orders, products, stock, day, 14).collect()
    assert {r.product_id: r.forecast_units for r in got} == {7: 0.0, 8: 28.0}


def test_running_total_spans_partitions(spark):
    from salesflow.operators.ranking import running_total
    rows = [("a", i, i % 3) for i in range(60)] + [("b", i, 5) for i in range(3)]
    df = spark.createDataFrame(rows, "k string, t int, v int").repartition(3)
    got = {(r.k, r.t): r.before for r in running_total(df, "k", ["t"], "v", "before", 5).collect()}
    assert got == {(k, t): sum(v for x, u, v in rows if x == k and u < t) for k, t, _ in rows}
