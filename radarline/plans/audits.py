"""Data-quality and coverage audits of the report inputs.

They expose what the weekly report silently absorbs: unnamed violations,
overlapping sessions that count an event twice, category spellings, sites
without recipients, malformed address cells, namesakes and key conflicts,
repeated loads and site spellings that route to several messages.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from radarline.config import ReportConfig, to_date
from radarline.functions.calendar import week_start
from radarline.functions.text import WHITE_SPACE_CLASS, norm, not_blank, split_recipients, strip_space
from radarline.operators.classify import with_vehicle_class
from radarline.operators.interval_join import valid_sessions
from radarline.operators.recipients import recipient_directory, unpivot_addresses
from radarline.operators.sizing import broadcast_if_small
from radarline.plans import violations as V
from radarline.sources.tables import load_tables, read_contacts_positional, read_table

TS = V.TS

# A single address: local part, '@', and a domain with a dot that has text on both sides.
ADDRESS_PATTERN = "^[^@\\s]+@[^@\\s]+\\.[^@\\s]+$"


def unattributed_violations(events: DataFrame, sessions: DataFrame, history: DataFrame, as_of: dt.date,
                            cfg: ReportConfig = ReportConfig()) -> DataFrame:
    window = V.report_window(as_of, cfg.window_days)
    rows = V.resolved_violations(events, sessions, history, cfg, window)
    per_event = rows.groupBy("id_excesso", "ds_obra", "cd_placa").agg(
        F.max(not_blank("nm_colaborador")).alias("_named"),
        F.max(F.col("sessao_ini").isNotNull()).alias("_covered"))
    unnamed = per_event.where(~F.col("_named"))
    return unnamed.groupBy(norm("ds_obra").alias("obra"), norm("cd_placa").alias("placa")).agg(
        F.count(F.lit(1)).alias("n_eventos"),
        F.count(F.when(~F.col("_covered"), F.lit(1))).alias("n_sem_sessao"))


def _null_first(c: str):
    """Sort key placing NULL before every value."""
    return F.struct(F.col(c).isNotNull().alias("p"), F.col(c).alias("v"))


def overlapping_sessions(sessions: DataFrame) -> DataFrame:
    """Unordered pairs of distinct sessions of one vehicle whose intervals overlap or touch.

    Both sides are exploded by day and joined on (plate, day); a pair is kept
    only on the first day both cover, so each overlapping pair appears once
    and only sessions sharing a day are ever compared.
    """
    s = (sessions.where(valid_sessions(sessions)).distinct()
         .withColumn("placa", norm("cd_placa"))
         .withColumn("_ord", F.struct(_null_first("dh_ini_mov"), _null_first("dh_ult_mov"),
                                      _null_first("nm_colaborador"), _null_first("cd_ibutton"),
                                      _null_first("cd_placa")))
         .withColumn("_day", F.explode(F.sequence(F.to_date("dh_ini_mov"), F.to_date("dh_ult_mov")))))
    a = s.select(*[F.col(c).alias(f"a_{c}") for c in s.columns])
    b = s.select(*[F.col(c).alias(f"b_{c}") for c in s.columns])
    first_common = F.greatest(F.to_date("a_dh_ini_mov"), F.to_date("b_dh_ini_mov"))
    cond = ((F.col("a_placa") == F.col("b_placa")) & (F.col("a__day") == F.col("b__day"))
            & (F.col("a__ord") < F.col("b__ord"))
            & (F.col("a_dh_ini_mov") <= F.col("b_dh_ult_mov")) & (F.col("b_dh_ini_mov") <= F.col("a_dh_ult_mov"))
            & (F.col("a__day") == first_common))
    p = a.join(b, cond, "inner")
    later_start = F.greatest("a_dh_ini_mov", "b_dh_ini_mov")
    earlier_end = F.least("a_dh_ult_mov", "b_dh_ult_mov")
    return p.select(
        F.col("a_placa").alias("placa"),
        F.col("a_dh_ini_mov").alias("ini_a"), F.col("a_dh_ult_mov").alias("fim_a"),
        F.col("a_nm_colaborador").alias("motorista_a"), F.col("a_cd_ibutton").alias("chave_a"),
        F.col("b_dh_ini_mov").alias("ini_b"), F.col("b_dh_ult_mov").alias("fim_b"),
        F.col("b_nm_colaborador").alias("motorista_b"), F.col("b_cd_ibutton").alias("chave_b"),
        F.when(later_start == earlier_end, F.lit("touching")).otherwise(F.lit("overlap")).alias("tipo"))


def category_audit(events: DataFrame, history: DataFrame, cfg: ReportConfig = ReportConfig()) -> DataFrame:
    ev = events.groupBy("ds_categoria").agg(F.count_distinct("id_excesso").alias("n_eventos"))
    hi = history.groupBy("ds_categoria").agg(F.count(F.lit(1)).alias("n_historico"))
    both = ev.alias("e").join(hi.alias("h"), F.col("e.ds_categoria").eqNullSafe(F.col("h.ds_categoria")), "full")
    spell = both.select(F.coalesce(F.col("e.ds_categoria"), F.col("h.ds_categoria")).alias("ds_categoria"),
                        F.coalesce("n_eventos", F.lit(0)).alias("n_eventos"),
                        F.coalesce("n_historico", F.lit(0)).alias("n_historico"))
    classed = with_vehicle_class(spell, history, cfg)
    return classed.select("ds_categoria", norm("ds_categoria").alias("categoria_norm"), "classe",
                          "n_eventos", "n_historico")


def recipient_coverage_audit(events: DataFrame, sessions: DataFrame, history: DataFrame, contacts: DataFrame,
                             as_of: dt.date, cfg: ReportConfig = ReportConfig()) -> DataFrame:
    groups = recipient_directory(contacts).groupBy(norm("obra").alias("obra")).agg(
        F.count(F.lit(1)).alias("n_grupos"))
    weekly = V.weekly_violations(events, sessions, history, as_of, cfg).where(F.col("ds_obra").isNotNull())
    evs = weekly.groupBy(norm("ds_obra").alias("obra")).agg(F.count_distinct("id_excesso").alias("n_eventos"))
    both = groups.join(evs, "obra", "full").select(
        "obra", F.coalesce("n_grupos", F.lit(0)).alias("n_grupos"), F.coalesce("n_eventos", F.lit(0)).alias("n_eventos"))
    situacao = (F.when(F.col("n_grupos") == 0, F.lit("sem_destinatarios"))
                .when(F.col("n_eventos") == 0, F.lit("sem_eventos")).otherwise(F.lit("ok")))
    return both.withColumn("situacao", situacao)


def contact_address_quality(contacts: DataFrame) -> DataFrame:
    cells = unpivot_addresses(contacts).where(F.col("email").isNotNull())
    pieces = split_recipients("email")
    filled = F.filter(pieces, lambda x: x != F.lit(""))
    bad = F.exists(filled, lambda x: ~x.rlike(ADDRESS_PATTERN) | x.rlike(WHITE_SPACE_CLASS))
    n = F.size(filled)
    problema = (F.when(n == 0, F.lit("vazio")).when(bad, F.lit("invalido"))
                .when(F.size(pieces) > 1, F.lit("multiplo"))
                .when(strip_space("email") != F.col("email"), F.lit("espacos")).otherwise(F.lit("ok")))
    coluna = F.element_at(F.array(F.lit("email1"), F.lit("email2"), F.lit("email3")), F.col("slot"))
    return cells.select("contact_id", coluna.alias("coluna"), F.col("email").alias("valor"),
                        n.cast("int").alias("n_enderecos"), problema.alias("problema"))


def namesake_report(events: DataFrame) -> DataFrame:
    rows = events.where(not_blank("nm_colaborador") & F.col("id_colaborador").isNotNull())
    # The distinct ids of one name at one site are few; the set stays small.
    g = rows.groupBy(norm("nm_colaborador").alias("motorista"), norm("ds_obra").alias("obra")).agg(
        F.sort_array(F.collect_set("id_colaborador")).alias("ids"),
        F.count_distinct("id_excesso").alias("n_eventos"))
    return g.where(F.size("ids") >= 2)


def ibutton_name_conflicts(sessions: DataFrame) -> DataFrame:
    rows = sessions.where(F.col("cd_ibutton").isNotNull() & F.col("nm_colaborador").isNotNull())
    g = rows.groupBy("cd_ibutton").agg(F.sort_array(F.collect_set(norm("nm_colaborador"))).alias("nomes"),
                                       F.count(F.lit(1)).alias("n_sessoes"))
    return g.where(F.size("nomes") >= 2)


def duplicate_event_audit(events: DataFrame) -> DataFrame:
    g = events.groupBy(F.to_date("dh_carga").alias("dt_carga")).agg(
        F.count(F.lit(1)).alias("linhas"), F.count_distinct("id_excesso").alias("ids_distintos"))
    return g.withColumn("copias_extras", F.col("linhas") - F.col("ids_distintos"))


def site_name_reconciliation(events: DataFrame, contacts: DataFrame) -> DataFrame:
    spellings = events.where(F.col("ds_obra").isNotNull()).groupBy("ds_obra").agg(
        F.count_distinct("id_excesso").alias("n_eventos"))
    groups = broadcast_if_small(recipient_directory(contacts).groupBy(norm("obra").alias("_k")).agg(
        F.sort_array(F.collect_list("obra")).alias("grupos")))
    out = spellings.join(groups, norm("ds_obra") == F.col("_k"), "left")
    return out.select("ds_obra", norm("ds_obra").alias("obra_norm"), "n_eventos",
                      F.coalesce("grupos", F.array().cast("array<string>")).alias("grupos"))


def category_backfill_from_history(events: DataFrame, history: DataFrame) -> DataFrame:
    """Fill blank event categories from the vehicle's deployment active on the event date."""
    ev = events.select("id_excesso", "cd_placa", TS, "ds_categoria").distinct()
    own = ev.where(not_blank("ds_categoria")).select(
        "id_excesso", F.col("ds_categoria").alias("categoria"), F.lit("evento").alias("origem"))
    missing = ev.where(~not_blank("ds_categoria"))
    h = history.where(F.col("ds_categoria").isNotNull()).select(
        norm("cd_placa").alias("_hp"), "dt_inicio", "dt_fim", norm("ds_categoria").alias("_hc"))
    d = F.to_date(TS)
    cond = ((norm("cd_placa") == F.col("_hp")) & (F.col("dt_inicio") <= d)
            & (F.col("dt_fim").isNull() | (d <= F.col("dt_fim"))))
    cand = missing.join(h, cond, "left")
    # Latest deployment start first, then the smallest category.
    best = cand.groupBy("id_excesso").agg(
        F.min(F.when(F.col("_hc").isNotNull(),
                     F.struct((-F.unix_date("dt_inicio")).alias("k"), F.col("_hc").alias("c")))).alias("_best"))
    filled = best.select("id_excesso", F.col("_best.c").alias("categoria"),
                         F.when(F.col("_best").isNotNull(), F.lit("historico")).otherwise(F.lit("nenhuma")).alias("origem"))
    return own.unionByName(filled)


def plate_driver_counts(sessions: DataFrame) -> DataFrame:
    s = sessions.where(valid_sessions(sessions))
    return s.groupBy(norm("cd_placa").alias("placa"), week_start("dh_ini_mov").alias("semana")).agg(
        F.count(F.lit(1)).alias("n_sessoes"), F.count_distinct(norm("nm_colaborador")).alias("n_motoristas"))


# ---------------------------------------------------------------- job entry points

def unattributed_violations_job(spark: SparkSession, tables_dir: str, as_of: dt.date | str | None = None) -> DataFrame:
    """Last week's violations without any driver name, per site and vehicle."""
    t = load_tables(spark, tables_dir, contacts=False)
    return unattributed_violations(t.events, t.sessions, t.history, to_date(as_of))


def overlapping_sessions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of sessions of one vehicle that overlap or touch."""
    return overlapping_sessions(read_table(spark, tables_dir, "driver_sessions"))


def category_audit_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw category spelling with its class and its counts in events and history."""
    return category_audit(read_table(spark, tables_dir, "speed_events"), read_table(spark, tables_dir, "category_history"))


def recipient_coverage_audit_job(spark: SparkSession, tables_dir: str, as_of: dt.date | str | None = None) -> DataFrame:
    """Sites with violations but no recipients and sites with recipients but no violations."""
    t = load_tables(spark, tables_dir)
    return recipient_coverage_audit(t.events, t.sessions, t.history, t.contacts, to_date(as_of))


def contact_address_quality_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every address cell of the contact table checked for blanks, lists, spaces and malformed addresses."""
    return contact_address_quality(read_contacts_positional(spark, tables_dir))


def namesake_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Driver names at a site shared by several employee ids."""
    return namesake_report(read_table(spark, tables_dir, "speed_events"))


def ibutton_name_conflicts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Driver keys logging sessions under more than one name."""
    return ibutton_name_conflicts(read_table(spark, tables_dir, "driver_sessions"))


def duplicate_event_audit_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, distinct ids and extra copies of events per load day."""
    return duplicate_event_audit(read_table(spark, tables_dir, "speed_events"))


def site_name_reconciliation_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each site spelling of the events with the recipient groups it routes to."""
    return site_name_reconciliation(read_table(spark, tables_dir, "speed_events"),
                                    read_contacts_positional(spark, tables_dir))


def category_backfill_from_history_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Event categories, blank ones filled from the deployment active on the event date."""
    return category_backfill_from_history(read_table(spark, tables_dir, "speed_events"),
                                          read_table(spark, tables_dir, "category_history"))


def plate_driver_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sessions and distinct drivers per vehicle and calendar week."""
    return plate_driver_counts(read_table(spark, tables_dir, "driver_sessions"))
