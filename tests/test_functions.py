"""Column functions: time bands, weekdays, durations, normalisation, recipient splitting."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from radarline.functions import (duration_seconds, fallback_if_blank, is_blank, norm, split_recipients,
                                 time_band, week_start, weekday_label)

BANDS = [
    ("00:00:00", "00:00 - 03:00"), ("03:00:00", "00:00 - 03:00"), ("03:00:00.5", "0"), ("03:00:59", "0"),
    ("03:01:00", "03:00 - 06:00"), ("06:00:30", "0"), ("06:01:00", "06:00 - 09:00"), ("09:00:30", "0"),
    ("12:00:00", "09:00 - 12:00"), ("12:00:30", "12:00 - 15:00"), ("15:00:30", "0"), ("18:00:00", "15:00 - 18:00"),
    ("18:00:30", "0"), ("21:00:00", "18:00 - 21:00"), ("21:00:30", "0"), ("23:59:00", "21:00 - 00:00"),
    ("23:59:01", "0"),
]


def test_time_bands_with_gaps(spark):
    rows = [(dt.datetime.fromisoformat("2024-01-22 " + t), want) for t, want in BANDS]
    df = spark.createDataFrame(rows, "t timestamp_ntz, want string")
    got = df.select(time_band("t").alias("b"), "want").collect()
    assert [r["b"] for r in got] == [r["want"] for r in got]


def test_weekday_labels_start_on_sunday(spark):
    df = spark.createDataFrame([(dt.date(2024, 1, 21 + i),) for i in range(7)], "d date")
    got = [r[0] for r in df.select(weekday_label("d")).collect()]
    assert got == ["Domingo", "Segunda-feira", "Terça-feira", "Quarta-feira", "Quinta-feira", "Sexta-feira", "Sábado"]


def test_week_start_is_monday(spark):
    df = spark.createDataFrame([(dt.date(2024, 1, 28),), (dt.date(2024, 1, 29),)], "d date")
    assert [r[0] for r in df.select(week_start("d")).collect()] == [dt.date(2024, 1, 22), dt.date(2024, 1, 29)]


def test_duration_text(spark):
    cases = [("00:00:30", 30), (" 0:00:30\t", 30), ("100:00:01", 360001), ("--:--:--", None), ("", None),
             (None, None), ("1:60:00", None), ("00:30", None), ("12:34:56", 45296)]
    df = spark.createDataFrame(cases, "s string, want long")
    got = df.select(duration_seconds("s").alias("g"), "want").collect()
    assert [r["g"] for r in got] == [r["want"] for r in got]


def test_norm_and_blank(spark):
    df = spark.createDataFrame([("ana  ",), ("  ",), (None,), ("José",)], "s string")
    got = df.select(norm("s"), is_blank("s"), fallback_if_blank("s", F.lit("X"))).collect()
    assert [tuple(r) for r in got] == [("ANA", False, "ana  "), ("", True, "X"), (None, True, "X"),
                                       ("JOSÉ", False, "José")]


def test_split_recipients_strips_unicode_space(spark):
    df = spark.createDataFrame([("a@x.com ;\tb@x.com,,\u00a0c@x.com",)], "s string")
    assert df.select(split_recipients("s")).first()[0] == ["a@x.com", "b@x.com", "", "c@x.com"]
