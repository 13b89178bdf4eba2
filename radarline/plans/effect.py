"""Whether being named in a weekly ranking makes drivers speed less.

A ranking has twenty places. Where several drivers share the count of the last
place, only the alphabet decides who is listed, so the listed and the unlisted
ones are alike but for the list. Their counts one week later are compared.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from radarline.config import DEFAULT_FIRST_AS_OF, DEFAULT_LAST_AS_OF, ReportConfig, report_dates, to_date
from radarline.functions.text import norm
from radarline.operators.filters import filter_min_duration, filter_named_driver
from radarline.operators.ranking import top_k_per_group
from radarline.operators.recipients import recipient_directory
from radarline.plans.sites import route_by_site
from radarline.plans.trends import tagged_violations
from radarline.plans.weekly import count_by_driver_site
from radarline.sources.scratch import written
from radarline.sources.tables import load_tables


def full_rankings(tagged: DataFrame, directory: DataFrame, cfg: ReportConfig = ReportConfig()) -> DataFrame:
    """The entries of the global ranking (``obra`` NULL) and of each site's, uncut: ``as_of, ranking, obra, entry, qtd``.

    ``entry`` sorts as the rankings break ties: by driver, then site, NULL last.
    """
    whole = count_by_driver_site(filter_min_duration(tagged, cfg.min_duration_s), "as_of").select(
        "as_of", F.lit("").alias("ranking"), F.lit(None).cast("string").alias("obra"), "_kn", "_ks", F.col("qtd_excesso_semana").alias("qtd"))
    by_site = filter_named_driver(route_by_site(tagged, directory)).groupBy("as_of", "obra", norm("nm_colaborador").alias("_kn")).agg(F.count(F.lit(1)).alias("qtd"))
    by_site = by_site.select("as_of", F.concat(F.lit("="), "obra").alias("ranking"), "obra", "_kn", F.lit("").alias("_ks"), "qtd")
    entry = F.struct(F.col("_kn").alias("driver"), F.col("_ks").isNull().alias("no_site"), F.coalesce("_ks", F.lit("")).alias("site"))
    return whole.unionByName(by_site).select("as_of", "ranking", "obra", entry.alias("entry"), "qtd")


def report_effect(entries: DataFrame, dates: list[dt.date], cfg: ReportConfig = ReportConfig()) -> DataFrame:
    """Listed and unlisted drivers with the count of a ranking's last place, and their mean counts seven days later."""
    group = ["as_of", "ranking"]
    now = entries.where(F.col("as_of").isin(dates))
    top = top_k_per_group(now, group, [F.col("qtd").desc(), F.col("entry").asc()], cfg.top_k, keep_position=True)
    last = top.where(F.col("_pos") == cfg.top_k).select(*group, "qtd", F.col("entry").alias("last_listed"))
    later = entries.select(F.date_sub("as_of", 7).alias("as_of"), "ranking", "entry", F.col("qtd").alias("depois"))
    tied = now.join(last, [*group, "qtd"]).join(later, [*group, "entry"], "left").withColumn("depois", F.coalesce("depois", F.lit(0)))
    listed = F.col("entry") <= F.col("last_listed")
    found = tied.groupBy("as_of", "obra", "qtd").agg(
        F.count(F.when(listed, 1)).alias("n_listados"), F.count(F.when(~listed, 1)).alias("n_fora"),
        F.avg(F.when(listed, F.col("depois"))).alias("media_listados"), F.avg(F.when(~listed, F.col("depois"))).alias("media_fora"))
    return found.where("n_fora > 0")


# ---------------------------------------------------------------- job entry points

def report_effect_job(spark: SparkSession, tables_dir: str, first: dt.date | str | None = None, last: dt.date | str | None = None, step: int = 7,
                      cfg: ReportConfig = ReportConfig()) -> DataFrame:
    """For each ranking of a range of report dates that cut off drivers with the last listed count, how both sides did a week later."""
    dates = report_dates(to_date(first, DEFAULT_FIRST_AS_OF), to_date(last, DEFAULT_LAST_AS_OF), step)
    grid = report_dates(dates[0], dates[-1] + dt.timedelta(days=7), math.gcd(step, 7))
    wanted = {*dates, *(d + dt.timedelta(days=7) for d in dates)}
    t = load_tables(spark, tables_dir)
    tagged = written(tagged_violations(t.events, t.sessions, t.history, grid, cfg).where(F.col("as_of").isin(sorted(wanted))).select(
        "as_of", "nm_colaborador", "ds_obra", "hr_duracao"), "tagged-violations")
    return report_effect(written(full_rankings(tagged, recipient_directory(t.contacts), cfg), "full-rankings"), dates, cfg)
