"""Readers for the input tables, ingestion into curated tables, and database extracts."""

from radarline.sources.tables import FleetTables, load_tables, read_table

__all__ = ["FleetTables", "load_tables", "read_table"]
