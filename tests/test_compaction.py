"""Packed days have few files and the rows they had; readers see every row once."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest

from salesflow.streaming import compaction, speed
from tests.conftest import rows_of

DAYS = [dt.date(2026, 11, n) for n in (1, 2, 3)]
AT = dt.datetime(2026, 11, 1, 9)


def write_batch(spark, path, batch_id, day):
    """Rows of one micro-batch, one of them twice, in several files."""
    rows = [(n % 5, "A", None, "c", "cash", n, None if n % 2 else 10, 7, AT, day, batch_id)
            for n in [0, *range(30)]]
    spark.createDataFrame(rows, speed.VIEW_SCHEMA).repartition(6).write.mode("append").partitionBy(
        "view_date", "batch_id").parquet(path)


def test_packing_keeps_rows_and_survives_a_stop(spark, scratch_dir, monkeypatch):
    path = f"{scratch_dir}/view"
    assert compaction.pack_days(spark, path, DAYS[1]) == [] and speed.read_view(spark, path).count() == 0
    for batch_id, day in enumerate([DAYS[0], DAYS[0], DAYS[1], DAYS[2]]):
        write_batch(spark, path, batch_id, day)
    before = Counter(rows_of(speed.read_view(spark, path)))
    files = {r.view_date: r.n_files for r in compaction.day_files(spark, path).collect()}
    assert min(files.values()) > 2

    # Stopped after the data were written, before the days were noted.
    monkeypatch.setattr(compaction, "sorted", lambda *_, **__: 1 / 0, raising=False)
    with pytest.raises(ZeroDivisionError):
        compaction.pack_days(spark, path, DAYS[1], rows_per_file=40)
    monkeypatch.undo()
    assert Counter(rows_of(speed.read_view(spark, path))) == before

    begun = speed.read_view(spark, path)
    assert compaction.pack_days(spark, path, DAYS[1], rows_per_file=40) == DAYS[:2]
    assert compaction.pack_days(spark, path, DAYS[1]) == []
    assert Counter(rows_of(begun)) == Counter(rows_of(speed.read_view(spark, path))) == before
    packed = {r.view_date: r for r in compaction.day_files(spark, path).collect()}
    assert packed[DAYS[0]].n_files <= 2 and packed[DAYS[1]].n_files == 1
    assert packed[DAYS[2]].n_files == files[DAYS[2]]
    assert (packed[DAYS[1]].n_rows, packed[DAYS[1]].revenue) == (31, 160)
    for day in DAYS:
        assert speed.read_daily(spark, path, day).count() == packed[day].n_rows
    # A day that is closed later joins the packed ones.
    assert compaction.pack_days(spark, path, DAYS[2]) == DAYS[2:]
    assert Counter(rows_of(speed.read_view(spark, path))) == before
