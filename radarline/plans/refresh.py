"""Refresh of the shared fleet tables: all are rebuilt from the raw inputs and published together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from radarline.config import ReportConfig
from radarline.plans.history import all_violations, driver_weekly_history
from radarline.plans.vehicles import deployment_timeline
from radarline.session import job_root
from radarline.sources import ingest
from radarline.sources.published import new_run, publish, write_table
from radarline.sources.tables import load_tables


def refresh_tables(spark: SparkSession, tables_dir: str, root: str, cfg: ReportConfig = ReportConfig()) -> DataFrame:
    """Rebuild and publish the shared tables; returns each with its number of rows and of rejected rows.

    Violations and weekly counts are made from the events and sessions written
    by the same run, so all tables show one state of the inputs.
    """
    t = load_tables(spark, tables_dir)  # checks every input before any write
    run = new_run(root)
    events = write_table(ingest.clean_events(t.events), run, "eventos", ("dt_excesso",))
    sessions = write_table(ingest.clean_sessions(t.sessions), run, "sessoes")
    violations = write_table(all_violations(events, sessions, t.history, cfg), run, "excessos")
    tables = {
        "eventos": events,
        "sessoes": sessions,
        "contatos": write_table(t.contacts, run, "contatos"),
        "implantacoes": write_table(deployment_timeline(t.history), run, "implantacoes"),
        "excessos": violations,
        "semanas": write_table(driver_weekly_history(violations), run, "semanas"),
    }
    rejected = {
        "eventos": write_table(ingest.event_rejects(t.events), run, "eventos_quarentena"),
        "sessoes": write_table(ingest.session_rejects(t.sessions), run, "sessoes_quarentena"),
    }
    rows = [(name, table.count(), rejected[name].count() if name in rejected else 0) for name, table in tables.items()]
    publish(spark, root, run)
    return spark.createDataFrame(rows, "tabela string, n_linhas long, n_rejeitadas long")


# ---------------------------------------------------------------- job entry points

def table_refresh_run_job(spark: SparkSession, tables_dir: str, output_dir: str | None = None, cfg: ReportConfig = ReportConfig()) -> DataFrame:
    """Rebuild the shared fleet tables from the raw inputs and publish them together or not at all."""
    return refresh_tables(spark, tables_dir, output_dir.rstrip("/") if output_dir else job_root(spark, "table-refresh", tables_dir), cfg)
