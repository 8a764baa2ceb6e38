"""Late alerts over two streams: raised as deadlines pass, the same after restarts and whatever the batches."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from parity.plans import reference_sql, streams
from parity.streaming.late import late_alerts, pass_time, start_late_alerts
from tests.compare import assert_same_rows

START = dt.datetime(2026, 3, 29, 2, 30)  # a time that summer time skips in many zones
EXPECTED, ARRIVED, ALERT = "k long, due timestamp_ntz", "k long, at timestamp_ntz", "k long, due_at timestamp_ntz"


def _day(n: float) -> dt.datetime:
    return START + dt.timedelta(days=n)


class Feed:
    """Two tables that arrive file by file, and the alerts raised over them."""

    def __init__(self, spark, folder) -> None:
        self.spark, self.folder = spark, str(folder)
        self.tables = {name: os.path.join(self.folder, name) for name in ("expected", "arrived")}
        self.deliver([], [])

    def deliver(self, expected: list[tuple], arrived: list[tuple]) -> None:
        for path, rows, schema in zip(self.tables.values(), (expected, arrived), (EXPECTED, ARRIVED)):
            self.spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(path)

    def alerts(self) -> list[tuple]:
        expected, arrived = (
            self.spark.readStream.schema(schema).parquet(path) for path, schema in zip(self.tables.values(), (EXPECTED, ARRIVED))
        )
        work = os.path.join(self.folder, "work")
        start_late_alerts(expected, arrived, "k", F.col("due"), F.col("at"), work).awaitTermination()
        return sorted(map(tuple, late_alerts(self.spark, work, ALERT).collect()))


@pytest.mark.parametrize("zone", ["UTC", "Europe/Berlin"])
def test_alerts_come_with_deadlines_and_stay(spark, tmp_path, zone):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        feed = Feed(spark, tmp_path)
        feed.deliver([(k, _day(0)) for k in range(1, 5)], [(1, _day(-5)), (2, _day(0)), (None, _day(0)), (77, _day(0))])
        assert feed.alerts() == []
        feed.deliver([(5, _day(20)), (6, _day(21))], [(3, _day(0) + dt.timedelta(microseconds=1)), (1, _day(9)), (5, _day(10))])
        assert feed.alerts() == [(3, _day(0)), (4, _day(0))]  # too late by a microsecond, and never
        feed.deliver([], [(4, _day(12)), (4, _day(12))])  # a late arrival changes nothing
        assert feed.alerts() == [(3, _day(0)), (4, _day(0))]
        pass_time(spark, os.path.join(feed.folder, "work"), _day(30))
        assert feed.alerts() == feed.alerts() == [(3, _day(0)), (4, _day(0)), (6, _day(21))]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_late_positions_in_many_files(spark, small_dir, tmp_path):
    """The same alerts from tables that arrive in order of their event times, a file at a time."""
    for name, order in (("legacy_positions", "as_of"), ("migrated_positions", "loaded_at")):
        table = spark.read.parquet(os.path.join(small_dir, f"{name}.parquet"))
        days = [r[0] for r in table.select(F.to_date(order).alias("d")).distinct().orderBy("d").collect()]
        for first, last in zip(days[::9], [*days[9::9], dt.date.max]):
            part = table.filter((F.to_date(order) >= first) & (F.to_date(order) < last))
            part.coalesce(1).write.mode("append").parquet(os.path.join(tmp_path, f"{name}.parquet"))
    assert_same_rows(streams.late_position_alerts(spark, str(tmp_path), files_per_trigger=1), small_dir, reference_sql.LATE_POSITIONS_SQL)
