"""Report assembly: HTML ranking tables, message bodies, exports and the outbox.

Instead of sending mail from a loop, a run writes the detail exports and one
outbox row per message: the global message (always) and one per site group
that has recipients and at least one violation. The weekly violations are
computed once per run and staged as a table, so every output of the run reads
the fact table a single time. Every write replaces exactly the outputs of its
report date, so a rerun, or a restart after a stop, leaves one copy of each
message and export; other report dates are never touched.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import html
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from radarline.config import DEFAULT_FIRST_AS_OF, DEFAULT_LAST_AS_OF, ReportConfig, report_dates, to_date
from radarline.functions.text import html_escape, split_recipients
from radarline.operators.recipients import recipient_directory
from radarline.plans import violations as V
from radarline.plans.sites import route_by_site, site_detail_rows, site_top_drivers
from radarline.plans.trends import tagged_violations
from radarline.plans.weekly import detail_rows, top_drivers
from radarline.schemas import DETAIL_COLUMNS, DETAIL_SCHEMA, OUTBOX_SCHEMA, RANKING_COLUMNS
from radarline.session import job_root
from radarline.sources import sinks
from radarline.sources.tables import load_tables, read_contacts_positional

OUTBOX_COLUMNS = tuple(f.name for f in OUTBOX_SCHEMA.fields)

TABLE_OPEN = '<table border="1" class="dataframe">'
TABLE_HEAD = ("<thead><tr>" + "".join(f"<th>{html.escape(c, quote=False)}</th>" for c in RANKING_COLUMNS)
              + "</tr></thead>")

# Default message template; ``{table}`` marks where the ranking goes.
DEFAULT_TEMPLATE = (
    '<html lang="pt"><body><h3>Excessos de velocidade: resumo da semana</h3>{table}'
    "<p>Todos os registros do período estão no arquivo anexo.</p></body></html>"
)


def ranking_row_html(cols: Sequence[str] = RANKING_COLUMNS) -> Column:
    """One ``<tr>`` of a ranking, cells escaped, NULL as an empty cell."""
    cells = []
    for c in cols:
        cells += [F.lit("<td>"), html_escape(c), F.lit("</td>")]
    return F.concat(F.lit("<tr>"), *cells, F.lit("</tr>"))


def table_html(body: Column) -> Column:
    """A complete table around a (possibly NULL) body of rows: header only when empty."""
    return F.concat(F.lit(TABLE_OPEN + TABLE_HEAD + "<tbody>"), F.coalesce(body, F.lit("")),
                    F.lit("</tbody></table>"))


def ranking_tables(ranking: DataFrame, group: Sequence[str], position: str) -> DataFrame:
    """One HTML table per group of a ranking (at most k rows each), rows in ranking order."""
    rows = ranking.select(*group, F.col(position).alias("_p"), ranking_row_html().alias("_tr"))
    g = rows.groupBy(*group).agg(
        F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("_p", "_tr"))), lambda x: x["_tr"]),
                     "").alias("_body"),
        F.count(F.lit(1)).alias("n_ranking_rows"))
    return g.select(*group, table_html(F.col("_body")).alias("table_html"), "n_ranking_rows")


def ranking_table(ranking: DataFrame, position: str) -> DataFrame:
    """One HTML table for a whole ranking (one row, also when the ranking is empty)."""
    rows = ranking.select(F.col(position).alias("_p"), ranking_row_html().alias("_tr"))
    body = F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("_p", "_tr"))), lambda x: x["_tr"]), "")
    return rows.agg(table_html(body).alias("table_html"), F.count(F.lit(1)).alias("n_ranking_rows"))


def render_report_body(table: Column, template: str = DEFAULT_TEMPLATE) -> Column:
    """Place a ranking table inside the message template."""
    prefix, _, suffix = template.partition("{table}")
    return F.concat(F.lit(prefix), table, F.lit(suffix))


def clean_recipients(addresses: Sequence[str]) -> list[str]:
    """Configured recipients without blanks and repeats, first occurrence kept."""
    seen, out = set(), []
    for a in addresses:
        s = (a or "").strip()
        if s and s not in seen:
            seen.add(s)
            out.append(s)
    return out


def site_recipients(emails: Column) -> Column:
    """A site's recipient list as sent: split, stripped, empty pieces and repeats removed."""
    return F.array_distinct(F.filter(split_recipients(emails), lambda x: x != F.lit("")))


def safe_file_name(site: Column, stem: str) -> Column:
    """A portable file name for a site's attachment, unique per site text."""
    slug = F.regexp_replace(F.regexp_replace(site, "[^0-9A-Za-z._-]+", "_"), "^[_.]+|_+$", "")
    return F.concat(F.lit(stem + "_"), slug, F.lit("_"), F.substring(F.sha2(site, 256), 1, 8), F.lit(".csv"))


def global_message(spark: SparkSession, detail: DataFrame, ranking: DataFrame, cfg: ReportConfig,
                   attachment_name: str, template: str = DEFAULT_TEMPLATE) -> DataFrame:
    """The one global outbox row; counts and table come from scalar subqueries over the data."""
    n_detail = detail.select(F.count(F.lit(1))).scalar()
    # One scalar subquery carrying both values; Spark evaluates a repeated subquery once.
    table = ranking_table(ranking, "posicao").select(F.struct("table_html", "n_ranking_rows").alias("t")).scalar()
    body, n_rank = table.getField("table_html"), table.getField("n_ranking_rows")
    recipients = F.array(*[F.lit(r) for r in clean_recipients(cfg.recipients)]).cast("array<string>")
    return spark.range(1).select(
        F.lit("global").alias("scope"), F.lit(None).cast("string").alias("obra"), F.lit(cfg.sender).alias("sender"),
        recipients.alias("recipients"), F.lit(cfg.title).alias("subject"),
        render_report_body(body, template).alias("body_html"),
        F.lit(attachment_name).alias("attachment_name"), n_detail.alias("n_detail_rows"),
        n_rank.alias("n_ranking_rows"))


def site_messages(directory: DataFrame, site_detail: DataFrame, site_ranking: DataFrame, cfg: ReportConfig,
                  template: str = DEFAULT_TEMPLATE, group: Sequence[str] = ()) -> DataFrame:
    """One outbox row per site group with recipients and at least one detail row."""
    keys = [*group, "obra"]
    counts = site_detail.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_detail_rows"))
    tables = ranking_tables(site_ranking, keys, "posicao")
    rows = counts.join(directory.select("obra", site_recipients("emails").alias("recipients")), "obra")
    rows = rows.where(F.size("recipients") > 0).join(tables, keys, "left")
    return rows.select(
        *group, F.lit("site").alias("scope"), "obra", F.lit(cfg.sender).alias("sender"), "recipients",
        F.concat(F.lit(cfg.title + " - "), F.col("obra")).alias("subject"),
        render_report_body(F.coalesce("table_html", table_html(F.lit(None))), template).alias("body_html"),
        safe_file_name(F.col("obra"), cfg.detail_file_stem).alias("attachment_name"), "n_detail_rows",
        F.coalesce("n_ranking_rows", F.lit(0)).cast("long").alias("n_ranking_rows"))


# ---------------------------------------------------------------- run layout

def _layout(root: str) -> dict[str, str]:
    return {"staging": f"{root}/staging", "global": f"{root}/exports/global", "sites": f"{root}/exports/sites",
            "outbox": f"{root}/outbox", "done": f"{root}/_done"}


def export_folders(root: str, as_of: dt.date) -> list[str]:
    """The folders with the detail exports of one report date: the global one and those of the sites."""
    lay = _layout(root)
    return [f"{lay[kind]}/as_of={as_of.isoformat()}" for kind in ("global", "sites")]


def _stage(df: DataFrame, path: str) -> DataFrame:
    """Materialise an intermediate result as a table in the shared folder and read it back."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def read_outbox(spark: SparkSession, root: str, as_of: Sequence[dt.date] | None = None) -> DataFrame:
    """The outbox rows (optionally of some report dates), global row first."""
    path = _layout(root)["outbox"]
    schema = T.StructType([*OUTBOX_SCHEMA.fields, T.StructField("as_of", T.DateType(), True)])
    df = spark.read.schema(schema).option("basePath", path).parquet(path)
    if as_of is not None:
        df = df.where(F.col("as_of").isin(list(as_of)))
    cols = ["as_of", *OUTBOX_COLUMNS]
    return df.select(*cols).orderBy(F.col("as_of"), F.col("scope").asc(), F.col("obra").asc_nulls_first())


def _write_outbox_part(df: DataFrame, root: str, as_of: dt.date, scope: str) -> None:
    path = f"{_layout(root)['outbox']}/as_of={as_of.isoformat()}/scope={scope}"
    df.drop("scope").write.mode("overwrite").parquet(path)


def global_report(spark: SparkSession, tables_dir: str, as_of: dt.date, cfg: ReportConfig, root: str,
                  weekly: DataFrame | None = None, template: str = DEFAULT_TEMPLATE) -> DataFrame:
    """Write the global detail export and the global outbox row of one report date."""
    lay = _layout(root)
    if weekly is None:
        t = load_tables(spark, tables_dir, contacts=False)
        weekly = _stage(V.weekly_violations(t.events, t.sessions, t.history, as_of, cfg),
                        f"{lay['staging']}/as_of={as_of.isoformat()}")
    detail = detail_rows(weekly, cfg)
    folder = f"{lay['global']}/as_of={as_of.isoformat()}"
    name = f"{cfg.detail_file_stem}_{as_of.isoformat()}.csv"
    sinks.write_csv(detail, folder, newest_first=V.TS)
    sinks.name_single_part(spark, folder, name)
    ranking = top_drivers(detail, cfg, position="posicao")
    msg = global_message(spark, detail, ranking, cfg, name, template)
    _write_outbox_part(msg, root, as_of, "global")
    return msg


def write_site_files(site_detail: DataFrame, folder: str, cfg: ReportConfig) -> None:
    """Write each site's rows, newest first, as one file that has the site's attachment name."""
    ordered = site_detail.repartition("obra").sortWithinPartitions("obra", F.col(V.TS).desc())
    sinks.write_csv(ordered, folder, partition_by=("obra",))
    # One row per site, as many as the contact table lists.
    names = site_detail.select("obra").distinct().select("obra", safe_file_name(F.col("obra"), cfg.detail_file_stem).alias("file_name"))
    sinks.name_partition_files(site_detail.sparkSession, folder, "obra", names)


def site_reports(spark: SparkSession, tables_dir: str, as_of: dt.date, cfg: ReportConfig, root: str,
                 weekly: DataFrame | None = None, contacts: DataFrame | None = None,
                 template: str = DEFAULT_TEMPLATE) -> DataFrame:
    """Write every site's detail folder and the per-site outbox rows of one report date."""
    lay = _layout(root)
    if weekly is None or contacts is None:
        t = load_tables(spark, tables_dir, contacts=True)
        contacts = t.contacts if contacts is None else contacts
        if weekly is None:
            weekly = _stage(V.weekly_violations(t.events, t.sessions, t.history, as_of, cfg),
                            f"{lay['staging']}/as_of={as_of.isoformat()}")
    directory = recipient_directory(contacts)
    routed = route_by_site(weekly, directory)
    site_detail = site_detail_rows(routed)
    write_site_files(site_detail, f"{lay['sites']}/as_of={as_of.isoformat()}", cfg)
    ranking = site_top_drivers(routed, cfg, position="posicao")
    msgs = site_messages(directory, site_detail, ranking, cfg, template)
    _write_outbox_part(msgs, root, as_of, "site")
    return msgs


def report_run(spark: SparkSession, tables_dir: str, as_of: dt.date, cfg: ReportConfig, root: str,
               template: str = DEFAULT_TEMPLATE) -> DataFrame:
    """The whole weekly run of one report date: validate, stage, export, write the outbox."""
    lay = _layout(root)
    t = load_tables(spark, tables_dir, contacts=True)  # validates every input before any write
    weekly = _stage(V.weekly_violations(t.events, t.sessions, t.history, as_of, cfg),
                    f"{lay['staging']}/as_of={as_of.isoformat()}")
    global_report(spark, tables_dir, as_of, cfg, root, weekly, template)
    site_reports(spark, tables_dir, as_of, cfg, root, weekly, t.contacts, template)
    sinks.write_marker(spark, f"{lay['done']}/as_of={as_of.isoformat()}")
    return read_outbox(spark, root, [as_of])


def _fingerprints(weekly: DataFrame, contacts: DataFrame, dates: Sequence[dt.date], settings: str) -> dict[dt.date, str]:
    """For each report date a digest of everything its report is made from."""
    total = lambda df: F.sum(F.xxhash64(*df.columns).cast("decimal(38,0)"))
    people = contacts.agg(F.count(F.lit(1)), total(contacts)).first()
    rows = {r[0]: (r[1], r[2]) for r in weekly.groupBy("as_of").agg(F.count(F.lit(1)), total(weekly)).collect()}
    return {d: hashlib.sha256(repr((settings, tuple(people), rows.get(d))).encode("utf-8")).hexdigest() for d in dates}


def report_backfill(spark: SparkSession, tables_dir: str, dates: Sequence[dt.date], cfg: ReportConfig, root: str,
                    template: str = DEFAULT_TEMPLATE) -> DataFrame:
    """Rebuild the outbox and exports of many report dates from one pass over the tables.

    A finished date is left alone while its violations, the contacts, the
    settings and the template are what they were; so a restart goes on with the
    unfinished weeks, and late rows or new settings rebuild the weeks they concern.
    """
    lay = _layout(root)
    t = load_tables(spark, tables_dir, contacts=True)
    tag = dates[0].isoformat() + "_" + dates[-1].isoformat()
    path = f"{lay['staging']}/backfill={tag}"
    tagged = tagged_violations(t.events, t.sessions, t.history, list(dates), cfg).select("as_of", *V.WEEKLY_COLUMNS)
    tagged.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("as_of").parquet(path)
    weekly = spark.read.schema(tagged.schema).parquet(path)
    for d, fingerprint in _fingerprints(weekly, t.contacts, dates, repr((cfg, template))).items():
        done = f"{lay['done']}/as_of={d.isoformat()}"
        if sinks.read_marker(spark, done) != fingerprint:
            week = weekly.where(F.col("as_of") == F.lit(d)).select(*V.WEEKLY_COLUMNS)
            global_report(spark, tables_dir, d, cfg, root, week, template)
            site_reports(spark, tables_dir, d, cfg, root, week, t.contacts, template)
            sinks.write_marker(spark, done, fingerprint)
    return read_outbox(spark, root, list(dates))


def read_global_export(spark: SparkSession, root: str, as_of: dt.date) -> DataFrame:
    folder = f"{_layout(root)['global']}/as_of={as_of.isoformat()}"
    return sinks.read_csv(spark, folder, DETAIL_SCHEMA)


def read_site_exports(spark: SparkSession, root: str, as_of: dt.date) -> DataFrame:
    folder = f"{_layout(root)['sites']}/as_of={as_of.isoformat()}"
    schema = T.StructType([*DETAIL_SCHEMA.fields, T.StructField("obra", T.StringType(), True)])
    df = sinks.read_csv(spark, folder, schema, base_path=folder)
    return df.select("obra", *DETAIL_COLUMNS)


# ---------------------------------------------------------------- job entry points

def _root(spark: SparkSession, output_dir: str | None, tables_dir: str, job: str) -> str:
    """The given output folder, or a default one per job and input tables (jobs never share files)."""
    return output_dir.rstrip("/") if output_dir else job_root(spark, job, tables_dir)


def ranking_html(spark: SparkSession, tables_dir: str, as_of: dt.date, cfg: ReportConfig) -> DataFrame:
    """The global ranking table and one table per site that gets a message (scope, obra, table, rows)."""
    t = load_tables(spark, tables_dir)
    weekly = V.weekly_violations(t.events, t.sessions, t.history, as_of, cfg)
    g = ranking_table(top_drivers(detail_rows(weekly, cfg), cfg, position="posicao"), "posicao").select(
        F.lit("global").alias("scope"), F.lit(None).cast("string").alias("obra"), "table_html", "n_ranking_rows")
    directory = recipient_directory(t.contacts)
    routed = route_by_site(weekly, directory)
    tables = ranking_tables(site_top_drivers(routed, cfg, position="posicao"), ["obra"], "posicao")
    with_rows = directory.where(F.size(site_recipients("emails")) > 0).join(routed.select("obra"), "obra", "left_semi")
    s = with_rows.select("obra").join(tables, "obra", "left").select(
        F.lit("site").alias("scope"), "obra", F.coalesce("table_html", table_html(F.lit(None))).alias("table_html"),
        F.coalesce("n_ranking_rows", F.lit(0)).cast("long").alias("n_ranking_rows"))
    return g.unionByName(s)


def render_ranking_html_job(spark: SparkSession, tables_dir: str, as_of: dt.date | str | None = None,
                            cfg: ReportConfig = ReportConfig()) -> DataFrame:
    """Every ranking of a report date as an HTML table: the global one and one per site message."""
    return ranking_html(spark, tables_dir, to_date(as_of), cfg)


def render_report_body_job(spark: SparkSession, tables_dir: str, as_of: dt.date | str | None = None,
                           cfg: ReportConfig = ReportConfig(), template: str = DEFAULT_TEMPLATE) -> DataFrame:
    """Each ranking table of a report date placed inside the message template."""
    tables = render_ranking_html_job(spark, tables_dir, as_of, cfg)
    return tables.select("scope", "obra", render_report_body(F.col("table_html"), template).alias("body_html"))


def export_weekly_detail_job(spark: SparkSession, tables_dir: str, as_of: dt.date | str | None = None,
                             output_dir: str | None = None, cfg: ReportConfig = ReportConfig()) -> DataFrame:
    """Write the weekly detail as one CSV file with a header, newest first; return it read back."""
    d = to_date(as_of)
    root = _root(spark, output_dir, tables_dir, "export-weekly-detail")
    t = load_tables(spark, tables_dir, contacts=False)
    detail = detail_rows(V.weekly_violations(t.events, t.sessions, t.history, d, cfg), cfg)
    folder = f"{_layout(root)['global']}/as_of={d.isoformat()}"
    sinks.write_csv(detail, folder, newest_first=V.TS)
    sinks.name_single_part(spark, folder, f"{cfg.detail_file_stem}_{d.isoformat()}.csv")
    return read_global_export(spark, root, d)


def export_site_detail_job(spark: SparkSession, tables_dir: str, as_of: dt.date | str | None = None,
                           output_dir: str | None = None, cfg: ReportConfig = ReportConfig()) -> DataFrame:
    """Write each site's weekly detail into its own folder, newest first; return all folders read back."""
    d = to_date(as_of)
    root = _root(spark, output_dir, tables_dir, "export-site-detail")
    t = load_tables(spark, tables_dir)
    weekly = V.weekly_violations(t.events, t.sessions, t.history, d, cfg)
    routed = route_by_site(weekly, recipient_directory(t.contacts))
    site_detail = site_detail_rows(routed)
    write_site_files(site_detail, f"{_layout(root)['sites']}/as_of={d.isoformat()}", cfg)
    return read_site_exports(spark, root, d)


def weekly_global_report_job(spark: SparkSession, tables_dir: str, as_of: dt.date | str | None = None,
                             output_dir: str | None = None, cfg: ReportConfig = ReportConfig()) -> DataFrame:
    """The global weekly job: detail export, ranking and the one global message row."""
    d = to_date(as_of)
    root = _root(spark, output_dir, tables_dir, "weekly-global-report")
    global_report(spark, tables_dir, d, cfg, root)
    return read_outbox(spark, root, [d]).where(F.col("scope") == "global").drop("as_of")


def weekly_site_reports_job(spark: SparkSession, tables_dir: str, as_of: dt.date | str | None = None,
                            output_dir: str | None = None, cfg: ReportConfig = ReportConfig()) -> DataFrame:
    """The per-site weekly job: a detail folder and a message row per site group with violations."""
    d = to_date(as_of)
    root = _root(spark, output_dir, tables_dir, "weekly-site-reports")
    site_reports(spark, tables_dir, d, cfg, root)
    return read_outbox(spark, root, [d]).where(F.col("scope") == "site").drop("as_of")


def weekly_report_run_job(spark: SparkSession, tables_dir: str, as_of: dt.date | str | None = None,
                          output_dir: str | None = None, cfg: ReportConfig = ReportConfig()) -> DataFrame:
    """The whole weekly run of one report date, rerunnable: the outbox rows of that date."""
    return report_run(spark, tables_dir, to_date(as_of), cfg, _root(spark, output_dir, tables_dir, "weekly-report-run"))


def weekly_report_backfill_job(spark: SparkSession, tables_dir: str, first: dt.date | str | None = None,
                               last: dt.date | str | None = None, step: int = 7, output_dir: str | None = None,
                               cfg: ReportConfig = ReportConfig()) -> DataFrame:
    """The outbox of every report date from ``first`` to ``last``, rebuilt in one job."""
    dates = report_dates(to_date(first, DEFAULT_FIRST_AS_OF), to_date(last, DEFAULT_LAST_AS_OF), step)
    root = _root(spark, output_dir, tables_dir, "weekly-report-backfill")
    return report_backfill(spark, tables_dir, dates, cfg, root)


def recipient_split_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each site's recipient list cut into the addresses a message is sent to (empties and repeats kept)."""
    directory = recipient_directory(read_contacts_positional(spark, tables_dir))
    return directory.select("obra", F.posexplode(split_recipients("emails")).alias("pos", "endereco")).select(
        "obra", (F.col("pos") + 1).cast("int").alias("pos"), "endereco")


def recipient_digest_job(spark: SparkSession, tables_dir: str, as_of: dt.date | str | None = None,
                         output_dir: str | None = None, cfg: ReportConfig = ReportConfig()) -> DataFrame:
    """For each recipient of a week's site messages, the sites whose messages reach them."""
    msgs = weekly_site_reports_job(spark, tables_dir, as_of, output_dir, cfg)
    per = msgs.select("obra", F.explode("recipients").alias("endereco")).distinct()
    return per.groupBy("endereco").agg(F.sort_array(F.collect_list("obra")).alias("obras"),
                                       F.count(F.lit(1)).alias("n_mensagens"))


def message_recipients(outbox: DataFrame) -> DataFrame:
    """One row per (message, recipient address): the envelope a mailer sends, in recipient order."""
    keys = [c for c in ("as_of", "scope", "obra") if c in outbox.columns]
    return outbox.select(*keys, "sender", "subject", "attachment_name",
                         F.posexplode("recipients").alias("pos", "endereco")).select(
        *keys, (F.col("pos") + 1).cast("int").alias("pos"), "endereco", "sender", "subject", "attachment_name")


def message_recipients_job(spark: SparkSession, tables_dir: str, as_of: dt.date | str | None = None,
                           output_dir: str | None = None, cfg: ReportConfig = ReportConfig()) -> DataFrame:
    """The delivery list of one weekly run: every message of the outbox with each of its recipients."""
    return message_recipients(weekly_report_run_job(spark, tables_dir, as_of, output_dir, cfg))
