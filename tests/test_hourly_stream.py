"""Hourly revenue over a stream that arrives in several parts."""

from __future__ import annotations

import datetime as dt

from tillroll.schemas import SOURCE_FIELDS, struct_from_fields
from tillroll.streaming import jobs
from tillroll.streaming.sinks import land_files

START = dt.datetime(2024, 5, 1, 10, tzinfo=dt.timezone.utc)


def items(spark, rows):
    """Order items from (id, hours after START, price)."""
    names = [name for name, _ in SOURCE_FIELDS["order_items"]]
    full = [dict.fromkeys(names) | {"id": i, "created_at": None if h is None else START + dt.timedelta(hours=h), "sale_price": p}
            for i, h, p in rows]
    return spark.createDataFrame([tuple(r[n] for n in names) for r in full], struct_from_fields(SOURCE_FIELDS["order_items"]))


def test_each_window_is_written_once_when_it_is_final(spark, tmp_path):
    landing, work = f"{tmp_path}/landing", f"{tmp_path}/work"
    parts = [[(1, 0, 10.0), (1, 0, 99.0), (2, 0.5, 5.25), (3, 1.5, 1.0), (None, 0, 7.0), (4, None, 7.0), (5, 0, None)],
             [(1, 0, 10.0), (6, 1.75, 2.0), (7, 60, 4.0)], [(8, 60.5, 6.0), (7, 60, 4.0)]]
    final = []
    for number, rows in enumerate(parts):
        land_files(items(spark, rows), landing, f"part{number}")
        final.append(jobs.add_hourly_revenue(spark, landing, work).count())
    everything = items(spark, [row for rows in parts for row in rows])
    jobs.close_windows(spark, everything, landing)
    found = jobs.add_hourly_revenue(spark, landing, work)
    hours = {(r.hour, r.lines): float(r.revenue) for r in found.selectExpr(
        f"cast((unix_timestamp(window_start) - {int(START.timestamp())}) / 3600 as int) as hour", "lines", "revenue").collect()}
    assert final == [0, 2, 2] and found.count() == 3
    assert hours.keys() == {(0, 2), (1, 2), (60, 2)}
    assert hours[0, 2] in (15.25, 104.25) and hours[1, 2] == 3.0 and hours[60, 2] == 10.0
