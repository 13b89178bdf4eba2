"""Vehicle queries against their reference SQL, and made-up rows for the cases that the tables lack."""

from __future__ import annotations

import datetime as dt

import pytest
from comparison import assert_same

from radarline.operators.asof import nearest_mark
from radarline.operators.timeline import overlay
from radarline.plans import vehicle_sql as R
from radarline.plans import vehicles
from radarline.plans.reference_sql import fill

SPAN = {"first": "2024-01-10", "last": "2024-02-08"}
CASES = [
    (vehicles.deployment_timeline_job, R.DEPLOYMENT_TIMELINE, {}),
    (vehicles.likely_drivers_job, R.LIKELY_DRIVERS, {}),
    (vehicles.peak_vehicles_in_use_job, R.PEAK_VEHICLES_IN_USE, SPAN),
    (vehicles.speeding_together_job, R.SPEEDING_TOGETHER, {"minutes": 10}),
]


@pytest.mark.parametrize("tables", ["sf_dir", "odd_dir"])
@pytest.mark.parametrize("job,sql,params", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, request, tables, job, sql, params):
    folder = request.getfixturevalue(tables)
    assert_same(job(spark, folder, **params), folder, fill(sql, **params))


def test_earlier_record_returns_after_a_later_one(spark):
    day = dt.date
    rows = [("p", day(2024, 1, 1), day(2024, 1, 31), "a"), ("p", day(2024, 1, 10), day(2024, 1, 12), "b"), ("p", day(2024, 1, 10), day(2024, 1, 11), "c"),
            ("p", day(2024, 2, 1), day(2024, 2, 3), "a"), ("p", day(2024, 3, 1), None, "d"), ("p", day(2024, 3, 5), day(2024, 3, 4), "e"), ("q", day(2024, 1, 1), day(9999, 12, 31), "a")]
    periods = overlay(spark.createDataFrame(rows + rows, "k string, de date, ate date, l string"), "k", "de", "ate", "l")
    assert sorted(map(tuple, periods.collect()), key=str) == sorted([
        ("p", day(2024, 1, 1), day(2024, 1, 9), "a"), ("p", day(2024, 1, 10), day(2024, 1, 12), "b"), ("p", day(2024, 1, 13), day(2024, 2, 3), "a"),
        ("p", day(2024, 3, 1), None, "d"), ("q", day(2024, 1, 1), day(9999, 12, 31), "a")], key=str)


def test_nearest_mark_looks_across_days(spark):
    at = lambda d, h: dt.datetime(2024, 1, d, h)
    points = spark.createDataFrame([("k", at(20, 12), 1), ("k", at(1, 0), 2), ("other", at(1, 0), 3)], "k string, t timestamp_ntz, n int")
    marks = spark.createDataFrame([("k", at(2, 12), "b"), ("k", at(2, 12), "a"), ("k", at(20, 12), "same instant"), ("k", at(21, 0), "c")], "k string, t timestamp_ntz, v string")
    before = nearest_mark(points, marks, "k", "t", "t", "v", ("v", "hours"))
    after = nearest_mark(points, marks, "k", "t", "t", "v", ("v", "hours"), later=True)
    assert {r["n"]: (r["v"], r["hours"]) for r in before.collect()} == {1: ("a", 432.0), 2: (None, None), 3: (None, None)}
    assert {r["n"]: (r["v"], r["hours"]) for r in after.collect()} == {1: ("c", 12.0), 2: ("a", 36.0), 3: (None, None)}
