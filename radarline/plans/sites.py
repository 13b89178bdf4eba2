"""Per-site reports: recipient directory, site detail and site ranking for every site at once.

Instead of one pair of queries per site, the violations are joined once to
the recipient directory on the normalised site name (the directory is bounded
by the contact table and broadcast after a size check), and the per-site
ranking is a top-k per group. No duration floor applies to site reports.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from radarline.config import ReportConfig, to_date
from radarline.functions.calendar import weekday_label
from radarline.functions.text import norm, not_blank
from radarline.operators.ranking import top_k_per_group
from radarline.operators.recipients import first_seen_pairs, recipient_directory
from radarline.operators.sizing import broadcast_if_small
from radarline.plans import violations as V
from radarline.schemas import DETAIL_COLUMNS
from radarline.sources.tables import load_tables, read_contacts_positional


def route_by_site(rows: DataFrame, directory: DataFrame) -> DataFrame:
    """Pair rows with every directory site whose normalised name equals their ``ds_obra``'s."""
    sites = broadcast_if_small(directory.select(F.col("obra"), norm("obra").alias("_site_key")))
    return rows.join(sites, norm("ds_obra") == F.col("_site_key"), "inner").drop("_site_key")


def site_detail(weekly: DataFrame, directory: DataFrame) -> DataFrame:
    """Detail rows of every directory site (obra first), any duration."""
    return site_detail_rows(route_by_site(weekly, directory))


def site_detail_rows(routed: DataFrame, *first: str) -> DataFrame:
    """Routed violation rows as site detail rows: the given columns, obra, then the 14 detail columns."""
    return routed.withColumn("Dia_da_semana", weekday_label(V.TS)).select(*first, "obra", *DETAIL_COLUMNS)


def site_top_drivers(site_rows: DataFrame, cfg: ReportConfig = ReportConfig(), position: str | None = None) -> DataFrame:
    """Each site's ``top_k`` named drivers by count, ties broken by normalised name."""
    named = site_rows.where(not_blank("nm_colaborador"))
    counts = named.groupBy("obra", norm("nm_colaborador").alias("_kn")).agg(
        F.min("nm_colaborador").alias("nm_colaborador"), F.min("ds_obra").alias("ds_obra"),
        F.count(F.lit(1)).alias("qtd_excesso_semana"))
    order = [F.col("qtd_excesso_semana").desc(), F.col("_kn").asc()]
    ranked = top_k_per_group(counts, ["obra"], order, cfg.top_k, position="_pos", keep_position=True)
    cols = ["obra"] + ([F.col("_pos").cast("int").alias(position)] if position else []) + [
        "nm_colaborador", "ds_obra", "qtd_excesso_semana"]
    return ranked.orderBy("obra", "_pos").select(*cols)


# ---------------------------------------------------------------- job entry points

def site_recipient_directory_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One ';'-joined recipient list per site, first-seen order, exact duplicates removed."""
    return recipient_directory(read_contacts_positional(spark, tables_dir)).orderBy("obra")


def site_address_first_seen_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The kept (site, address cell) pairs with their first-seen position within the site."""
    pairs = first_seen_pairs(read_contacts_positional(spark, tables_dir))
    return pairs.select("obra", "email", F.col("ordem").cast("int").alias("ordem"))


def site_weekly_detail_job(spark: SparkSession, tables_dir: str, as_of: dt.date | str | None = None,
                           cfg: ReportConfig = ReportConfig()) -> DataFrame:
    """Every listed site's violations of any duration, by site then newest first."""
    t = load_tables(spark, tables_dir)
    weekly = V.weekly_violations(t.events, t.sessions, t.history, to_date(as_of), cfg)
    rows = site_detail(weekly, recipient_directory(t.contacts))
    return rows.orderBy(F.col("obra").asc(), F.col(V.TS).desc())


def site_top_drivers_job(spark: SparkSession, tables_dir: str, as_of: dt.date | str | None = None,
                         cfg: ReportConfig = ReportConfig()) -> DataFrame:
    """Every listed site's 20 drivers with the most violations of any duration."""
    t = load_tables(spark, tables_dir)
    weekly = V.weekly_violations(t.events, t.sessions, t.history, to_date(as_of), cfg)
    rows = route_by_site(weekly, recipient_directory(t.contacts))
    return site_top_drivers(rows, cfg)
