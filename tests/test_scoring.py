"""Scores and forecasts checked on held-out weeks and held-out vehicles."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from radarline.plans import scoring
from radarline.plans.history import all_violations, driver_weekly_history, with_keys
from radarline.sources.tables import load_tables

WEEK = dt.date(2024, 2, 26)


@pytest.fixture(scope="module")
def av(spark):
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    t = load_tables(spark, os.path.join(root, "sf0.01"), contacts=False)
    return all_violations(t.events, t.sessions, t.history).cache()


def test_risk_ranks_next_week_offenders_higher(av):
    risk = scoring.driver_risk_score(av, WEEK)
    nxt = (driver_weekly_history(av).where(F.col("semana") == F.lit(WEEK)).select("motorista").distinct()
           .withColumn("hit", F.lit(1)))
    joined = risk.join(nxt, "motorista", "left").fillna({"hit": 0})
    means = {r["hit"]: r["m"] for r in joined.groupBy("hit").agg(F.avg("risco").alias("m")).collect()}
    assert means[1] > means[0]
    assert joined.where((F.col("risco") < 0) | (F.col("risco") > 1)).count() == 0


def test_forecast_beats_predicting_nothing(av):
    fc = scoring.site_violation_forecast(av, WEEK)
    actual = with_keys(av).where(F.col("semana") == F.lit(WEEK)).groupBy("obra").agg(
        F.count_distinct("id_excesso").alias("real"))
    j = fc.join(actual, "obra", "full").fillna({"real": 0, "previsao": 0.0})
    err = j.agg(F.avg(F.abs(F.col("previsao") - F.col("real"))).alias("e"), F.avg("real").alias("z")).first()
    assert err["e"] < err["z"]


def test_every_named_driver_gets_one_cluster(av):
    cl = scoring.driver_behaviour_clusters(av, k=4)
    drivers = with_keys(av).where(F.col("nm_colaborador").isNotNull() & (F.rtrim("nm_colaborador") != ""))
    assert cl.count() == drivers.select("motorista").distinct().count()
    assert {r[0] for r in cl.select("grupo").distinct().collect()} <= {0, 1, 2, 3}


def test_category_model_held_out_accuracy(spark):
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    t = load_tables(spark, os.path.join(root, "sf0.01"), contacts=False)
    _, acc = scoring.category_model(scoring.vehicle_speed_profiles(t.events, t.history))
    assert acc >= 0.8
