"""Erasure of deleted accounts.  All names, addresses and events are made up for the test."""

from __future__ import annotations

import datetime as dt
import json

from salesflow.plans.erasure import erase_accounts
from salesflow.schemas import CHANGE_ENVELOPES, ORDER_DETAIL, USER_DETAIL, USERS, USERS_TOPIC
from salesflow.sources.tables import read_table

DAY = dt.date(2026, 10, 1)


def image(i, **more):
    return {"id": i, "username": f"u{i}", "firstname": "Ä😀", "lastname": "L", "email": None} | more


def event(i, op, ts, before=None, after=None, topic=USERS_TOPIC):
    return (topic, json.dumps({"id": i}), json.dumps(
        {"before": before, "after": after, "source": {"username": "db", "x": [1, 2.5]}, "op": op,
         "ts_ms": ts}))


def test_only_deleted_accounts_lose_their_data(spark, scratch_dir):
    events = [event(1, "r", 1, after=image(1)), event(1, "r", 1, after=image(1)),
              event(1, "d", 2, before=image(1)), (USERS_TOPIC, '{"id":1}', None),
              (USERS_TOPIC, '{"id":1}', "{broken"), (USERS_TOPIC, '{"id":2}', "{broken"),
              event(2, "d", 1, before=image(2)), event(2, "c", 3, after=image(2)),
              event(3, "d", 1, before={"id": 3}), event(1, "u", 9, after={"id": 1}, topic="other"),
              (USERS_TOPIC, "{}", "text")]
    tables = {
        "users": spark.createDataFrame([(i, f"u{i}", "A", "B", "same@x") for i in (1, 2, 4)], USERS),
        "user_detail": spark.createDataFrame(
            [(n, u, "a", "c", "p", "DE") for n, u in enumerate((1, 1, 2, 3, None))], USER_DETAIL),
        "order_detail": spark.createDataFrame([(n, n, u, 5, "cash") for n, u in enumerate((1, 1, 2))],
                                              ORDER_DETAIL),
        "change_envelopes": spark.createDataFrame(events, CHANGE_ENVELOPES)}
    view = f"{scratch_dir}/user_view"
    spark.createDataFrame([(u, "A B", "DE", 1, 5, d) for u, d in
                           ((1, DAY), (2, DAY), (2, DAY + dt.timedelta(1)))],
                          "user_id long, full_name string, country string, purchased long, "
                          "revenue long, report_date date").write.partitionBy("report_date").parquet(view)
    got = erase_accounts(spark, tables, f"{scratch_dir}/one", view)
    assert got.columns == ["user_id", "accounts_removed", "profiles_removed", "events_redacted",
                           "orders_kept"]
    assert {tuple(r) for r in got.collect()} == {(1, 1, 2, 4, 2), (3, 0, 1, 0, 0)}

    written = {t: read_table(spark, f"{scratch_dir}/one", t)
               for t in ("users", "user_detail", "change_envelopes")}
    assert {r.id for r in written["users"].collect()} == {2, 4}
    assert {r.user_id for r in written["user_detail"].collect()} == {2, None}

    def read(rows):
        return sorted((t, k, e if e is None or e[0] != "{" or e == "{broken" else
                       json.dumps(json.loads(e), sort_keys=True)) for t, k, e in rows
                      if e is not None) + [sum(e is None for _, _, e in rows)]

    def expected(row):
        topic, key, text = row
        if topic != USERS_TOPIC or key != '{"id":1}' and key != '{"id": 1}' or text is None:
            return row
        if text == "{broken":
            return topic, key, None
        doc = json.loads(text)
        for side in ("before", "after"):
            if doc[side]:
                doc[side] |= dict.fromkeys(("username", "firstname", "lastname", "email"))
        return topic, key, json.dumps(doc)

    assert read([tuple(r) for r in written["change_envelopes"].collect()]) == read(
        [expected(r) for r in events])
    assert {(r.user_id, r.full_name, r.revenue, r.report_date) for r in spark.read.parquet(view).collect()} \
        == {(1, None, 5, DAY), (2, "A B", 5, DAY), (2, "A B", 5, DAY + dt.timedelta(1))}

    again = erase_accounts(spark, tables | written, f"{scratch_dir}/two", view)
    assert {tuple(r) for r in again.collect()} == {(1, 0, 0, 0, 2), (3, 0, 0, 0, 0)}
