"""Scores and forecasts built on the violation history.

* ``driver_risk_score``: probability that a named driver has at least one
  violation next week, from an exponentially weighted rate of recent weeks
  (Poisson: 1 - exp(-rate)).
* ``site_violation_forecast``: next week's violation count per site, an
  exponentially weighted average of its recent weekly counts.
* ``driver_behaviour_clusters``: k-means (MLlib, distributed) over each
  driver's speeding profile: night share, mean excess over the limit and
  violations per active week.
* ``missing_category_inference``: logistic regression (MLlib) over each
  vehicle's speed profile, trained on vehicles of known class, applied to
  the events whose category is missing or unlisted.

All features are per-driver, per-site or per-vehicle aggregates, so the
models train on one row per entity, not on raw rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from radarline.config import ReportConfig, to_date
from radarline.functions.calendar import time_band
from radarline.functions.text import norm
from radarline.operators.classify import HEAVY, LIGHT, with_vehicle_class
from radarline.plans.history import all_violations, driver_weekly_history, named, with_keys
from radarline.sources.tables import load_tables, read_table

NIGHT_BANDS = ("21:00 - 00:00", "00:00 - 03:00", "03:00 - 06:00")


#: Weeks before the report date that a score looks back on.
WEEKS = 8


def _weights(as_of: dt.date, weeks: int, half_life: float):
    """Weight of each of the ``weeks`` weeks before ``as_of`` (most recent first) and their sum."""
    w = [0.5 ** (j / half_life) for j in range(weeks)]
    return w, sum(w)


def weighted_weekly_rate(weekly_counts: DataFrame, key: list[str], as_of: dt.date, weeks: int = WEEKS,
                         half_life: float = 2.0) -> DataFrame:
    """Exponentially weighted mean weekly count over the ``weeks`` weeks before ``as_of``."""
    last_week = as_of - dt.timedelta(days=7)
    first_week = as_of - dt.timedelta(days=7 * weeks)
    recent = weekly_counts.where((F.col("semana") >= F.lit(first_week)) & (F.col("semana") <= F.lit(last_week)))
    age = F.datediff(F.lit(last_week), F.col("semana")) / 7
    _, total = _weights(as_of, weeks, half_life)
    return recent.groupBy(*key).agg(
        (F.sum(F.col("n_eventos") * F.pow(F.lit(0.5), age / half_life)) / F.lit(total)).alias("taxa_ponderada"),
        F.count(F.lit(1)).alias("semanas_com_excesso"),
        F.max("semana").alias("ultima_semana"))


def driver_risk_score(av: DataFrame, as_of: dt.date, weeks: int = WEEKS, half_life: float = 2.0) -> DataFrame:
    per_driver = driver_weekly_history(av).groupBy("semana", "motorista").agg(F.sum("n_eventos").alias("n_eventos"))
    rate = weighted_weekly_rate(per_driver, ["motorista"], as_of, weeks, half_life)
    return rate.withColumn("risco", F.lit(1.0) - F.exp(-F.col("taxa_ponderada"))).withColumn(
        "as_of", F.lit(as_of))


def site_violation_forecast(av: DataFrame, as_of: dt.date, weeks: int = WEEKS, half_life: float = 2.0) -> DataFrame:
    per_site = with_keys(av).groupBy("semana", "obra").agg(F.count_distinct("id_excesso").alias("n_eventos"))
    rate = weighted_weekly_rate(per_site, ["obra"], as_of, weeks, half_life)
    return rate.select("obra", F.lit(as_of).alias("semana_prevista"),
                       F.col("taxa_ponderada").alias("previsao"), "semanas_com_excesso", "ultima_semana")


def driver_profiles(av: DataFrame) -> DataFrame:
    """One row per named driver: violations, active weeks, night share and mean excess."""
    ev = with_keys(named(av)).select("motorista", "id_excesso", F.col("dh_excesso_velocidade").alias("t"),
                                     (F.col("nu_velocidade") - F.col("limite")).alias("ex"), "semana").distinct()
    night = F.when(time_band("t").isin(*NIGHT_BANDS), 1.0).otherwise(0.0)
    return ev.groupBy("motorista").agg(
        F.count(F.lit(1)).alias("n_eventos"), F.count_distinct("semana").alias("semanas_ativas"),
        F.avg(night).alias("fracao_noturna"), F.avg("ex").alias("excesso_medio")).withColumn(
        "por_semana", F.col("n_eventos") / F.col("semanas_ativas"))


def driver_behaviour_clusters(av: DataFrame, k: int = 4, seed: int = 7) -> DataFrame:
    prof = driver_profiles(av)
    features = ["fracao_noturna", "excesso_medio", "por_semana"]
    pipe = Pipeline(stages=[
        VectorAssembler(inputCols=features, outputCol="_raw"),
        StandardScaler(inputCol="_raw", outputCol="_features", withMean=True, withStd=True),
        KMeans(featuresCol="_features", predictionCol="grupo", k=k, seed=seed),
    ])
    model = pipe.fit(prof)
    return model.transform(prof).select("motorista", "n_eventos", "semanas_ativas", "fracao_noturna",
                                        "excesso_medio", "por_semana", F.col("grupo").cast("int"))


def vehicle_speed_profiles(events: DataFrame, history: DataFrame, cfg: ReportConfig = ReportConfig()) -> DataFrame:
    """Per vehicle: class counts and speed profile over its events with a speed."""
    ev = with_vehicle_class(events.select("id_excesso", "cd_placa", "ds_categoria", "nu_velocidade").distinct()
                            .where(F.col("nu_velocidade").isNotNull()), history, cfg)
    return ev.groupBy(norm("cd_placa").alias("placa")).agg(
        F.count(F.lit(1)).alias("n"), F.avg("nu_velocidade").alias("v_media"),
        F.percentile_approx("nu_velocidade", 0.9, 1000).alias("v_p90"),
        F.avg(F.when(F.col("nu_velocidade") >= cfg.light_limit, 1.0).otherwise(0.0)).alias("f_acima_leve"),
        F.avg(F.when(F.col("nu_velocidade") >= 100, 1.0).otherwise(0.0)).alias("f_acima_100"),
        F.sum(F.when(F.col("classe") == LIGHT, 1).otherwise(0)).alias("n_leve"),
        F.sum(F.when(F.col("classe") == HEAVY, 1).otherwise(0)).alias("n_pesado"))


def category_model(profiles: DataFrame, seed: int = 7, holdout: float = 0.25):
    """Fit light-vs-heavy on vehicles of known class; returns (model, held-out accuracy)."""
    known = profiles.where((F.col("n_leve") + F.col("n_pesado")) > 0).withColumn(
        "label", F.when(F.col("n_leve") >= F.col("n_pesado"), 1.0).otherwise(0.0))
    train, test = known.randomSplit([1 - holdout, holdout], seed)
    pipe = Pipeline(stages=[
        VectorAssembler(inputCols=["v_media", "v_p90", "f_acima_leve", "f_acima_100"], outputCol="_raw"),
        StandardScaler(inputCol="_raw", outputCol="_features", withMean=True, withStd=True),
        LogisticRegression(featuresCol="_features", labelCol="label", maxIter=50),
    ])
    model = pipe.fit(train)
    scored = model.transform(test)
    acc = scored.select(F.avg((F.col("prediction") == F.col("label")).cast("double"))).first()[0]
    return model, acc


def missing_category_inference(events: DataFrame, history: DataFrame, cfg: ReportConfig = ReportConfig(),
                               seed: int = 7) -> DataFrame:
    profiles = vehicle_speed_profiles(events, history, cfg)
    model, acc = category_model(profiles, seed)
    scored = model.transform(profiles).select(
        "placa", F.when(F.col("prediction") == 1.0, F.lit(LIGHT)).otherwise(F.lit(HEAVY)).alias("classe_prevista"),
        vector_to_array("probability")[1].alias("prob_leve"))
    ev = with_vehicle_class(events.select("id_excesso", "cd_placa", "ds_categoria").distinct(), history, cfg).where(
        F.col("classe").isin("unknown", "unlisted"))
    return ev.select("id_excesso", norm("cd_placa").alias("placa"), "ds_categoria", "classe").join(
        scored, "placa", "left").withColumn("acuracia_validacao", F.lit(acc))


# ---------------------------------------------------------------- job entry points

def _av(spark: SparkSession, tables_dir: str, cfg: ReportConfig, as_of: dt.date | None = None) -> DataFrame:
    """All violations, or only those of the weeks that a score for ``as_of`` looks back on."""
    t = load_tables(spark, tables_dir, contacts=False)
    # A calendar week that starts on the last day still counts, so the window reaches a week further.
    window = None if as_of is None else (as_of - dt.timedelta(days=7 * WEEKS), as_of + dt.timedelta(days=6))
    return all_violations(t.events, t.sessions, t.history, cfg, window=window)


def driver_risk_score_job(spark: SparkSession, tables_dir: str, as_of: dt.date | str | None = None,
                          cfg: ReportConfig = ReportConfig()) -> DataFrame:
    """Each named driver's probability of a violation in the week starting ``as_of``."""
    return driver_risk_score(_av(spark, tables_dir, cfg, to_date(as_of)), to_date(as_of))


def site_violation_forecast_job(spark: SparkSession, tables_dir: str, as_of: dt.date | str | None = None,
                                cfg: ReportConfig = ReportConfig()) -> DataFrame:
    """Each site's forecast violation count for the week starting ``as_of``."""
    return site_violation_forecast(_av(spark, tables_dir, cfg, to_date(as_of)), to_date(as_of))


def driver_behaviour_clusters_job(spark: SparkSession, tables_dir: str, k: int = 4,
                                  cfg: ReportConfig = ReportConfig()) -> DataFrame:
    """Named drivers grouped by speeding profile into ``k`` behaviour types."""
    return driver_behaviour_clusters(_av(spark, tables_dir, cfg), k)


def missing_category_inference_job(spark: SparkSession, tables_dir: str,
                                   cfg: ReportConfig = ReportConfig()) -> DataFrame:
    """Predicted light/heavy class for events whose category is missing or unlisted."""
    return missing_category_inference(read_table(spark, tables_dir, "speed_events"),
                                      read_table(spark, tables_dir, "category_history"), cfg)
