"""Uploaded CSV files against a brute-force reading with Python's csv module,
plus hand-made files with CRLF endings, quoted commas and line breaks."""

from __future__ import annotations

import csv
import datetime as dt
import io
import re

import pyarrow as pa
import pyarrow.parquet as pq

from salesflow.functions.csvtext import record_batches, split_records
from salesflow.operators import uploads
from salesflow.schemas import ORDER_UPLOADS, UPLOAD_TYPES
from salesflow.sources.tables import read_table


def brute_records(body: str):
    recs = [r for r in csv.reader(io.StringIO(body, newline="")) if r]
    return [c.strip() for c in recs[0]], recs[1:]


def convert(value: str, kind: str):
    if value == "":
        return None, True
    if kind == "int":
        return (int(value), True) if re.fullmatch(r"-?[0-9]+", value) else (None, False)
    if kind == "date":
        try:
            return dt.date.fromisoformat(value), bool(re.fullmatch(r"\d{4}-\d{2}-\d{2}", value))
        except ValueError:
            return None, False
    return value, True


def brute_parse(files):
    out = {}
    for f in files:
        header, recs = brute_records(f["body"])
        for n, fields in enumerate(recs, start=1):
            ok = len(fields) == len(header)
            typed = {}
            for name, kind in UPLOAD_TYPES.items():
                v = fields[header.index(name)] if name in header and \
                    header.index(name) < len(fields) else ""
                typed[name], good = convert(v, kind)
                ok = ok and good
            out[(f["file_id"], n)] = (ok, typed)
    return out


def test_split_keeps_quoted_breaks_and_skips_empty_lines():
    body = 'order_id,user_id,total,payment\r\n1,2,3,"card\r\nsplit"\r\n\r\n4,5,6,"a, b"\r\n'
    recs = split_records(body)
    assert [r["raw_text"] for r in recs] == [
        "order_id,user_id,total,payment", '1,2,3,"card\r\nsplit"', '4,5,6,"a, b"']
    assert recs[1]["fields"] == ["1", "2", "3", "card\r\nsplit"]


def test_records_leave_in_small_batches():
    schema = pa.schema([("file_id", pa.int64()), ("header", pa.list_(pa.string())),
                        ("record_no", pa.int64()), ("fields", pa.list_(pa.string()))])
    bodies = ["quantity \n" + "7\n" * 25, "", "quantity\n", None, "quantity\n1\n2\n"]
    files = pa.RecordBatch.from_pydict({"file_id": range(5), "body": bodies})
    batches = list(record_batches([files], schema, limit=10))
    assert [b.num_rows for b in batches] == [10, 10, 7]
    rows = [r for b in batches for r in b.to_pylist()]
    assert [(r["file_id"], r["record_no"]) for r in rows] == [
        *((0, n) for n in range(1, 26)), (4, 1), (4, 2)]
    assert {tuple(r["header"]) for r in rows} == {("quantity",)}


def test_parse_matches_brute_force(spark, data_dir):
    folder = f"{data_dir}/odd"
    files = pq.read_table(f"{folder}/order_uploads.parquet").to_pylist()
    expected = brute_parse(files)
    parsed = uploads.parse_uploads(read_table(spark, folder, "order_uploads")).collect()
    assert {(r.file_id, r.record_no) for r in parsed} == set(expected)
    for r in parsed:
        ok, typed = expected[(r.file_id, r.record_no)]
        assert r.ok == ok
        if ok:
            assert {k: r[k] for k in typed} == typed


def test_paired_load_matches_brute_force(spark, data_dir):
    folder = f"{data_dir}/odd"
    files = pq.read_table(f"{folder}/order_uploads.parquet").to_pylist()
    parsed = brute_parse(files)
    order_base = max(r["id"] for r in pq.read_table(f"{folder}/car_orders.parquet",
                                                    columns=["id"]).to_pylist())
    detail_base = max(r["id"] for r in pq.read_table(f"{folder}/order_detail.parquet",
                                                     columns=["id"]).to_pylist())
    by_id = {f["file_id"]: f for f in files}
    pairs = []
    for f in files:
        if f["kind"] != "orders":
            continue
        mate = by_id.get(f["file_id"] + 1)
        suffix = f["file_name"][len("orders"):]
        if not mate or mate["kind"] != "order_details" or \
                mate["file_name"][len("order_details"):] != suffix:
            continue
        n = 1
        while (f["file_id"], n) in parsed and (mate["file_id"], n) in parsed:
            (ok_o, o), (ok_d, d) = parsed[(f["file_id"], n)], parsed[(mate["file_id"], n)]
            if ok_o and ok_d:
                pairs.append(((f["uploaded_at"], f["file_id"], n), o, d))
            n += 1
    pairs.sort(key=lambda p: p[0])
    expected = [(order_base + k, detail_base + k, o["product_id"], o["quantity"], o["created_at"],
                 d["order_id"], d["user_id"], d["total"], d["payment"])
                for k, (_, o, d) in enumerate(pairs, start=1)]
    got = uploads.paired_orders(uploads.parse_uploads(read_table(spark, folder, "order_uploads")),
                                read_table(spark, folder, "car_orders"),
                                read_table(spark, folder, "order_detail"))
    assert sorted(tuple(r) for r in got.collect()) == expected


def test_stock_rows_and_quarantine_on_made_up_files(spark):
    t = dt.datetime(2026, 8, 2, tzinfo=dt.timezone.utc)
    files = [
        (1, "stock_b.csv", "stock", t + dt.timedelta(hours=1), "quantity \r\n7\r\n\r\nx\r\n9\r\n"),
        (2, "stock_a.csv", "stock", t, "quantity\n\n5\n"),
        (3, "orders_x.csv", "orders", t, "product_id,quantity,created_at\n1,2\n1,,2026-10-01\n"),
    ]
    df = spark.createDataFrame(files, ORDER_UPLOADS)
    parsed = uploads.parse_uploads(df)
    bad = sorted(tuple(r) for r in uploads.quarantined(parsed).collect())
    assert bad == [(1, 2, "x"), (3, 1, "1,2")]
    inv = spark.createDataFrame([(40,), (41,)], "id bigint")
    rows = sorted(tuple(r) for r in uploads.stock_rows(parsed, inv).collect())
    assert rows == [(42, 5, 2), (43, 7, 1), (44, 9, 1)]
