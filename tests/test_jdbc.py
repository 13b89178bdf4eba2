"""Argument checks of the relational extract (no database is contacted)."""

from __future__ import annotations

import pytest

from radarline.sources.jdbc import jdbc_source


def test_needs_exactly_one_of_table_or_query(spark):
    with pytest.raises(ValueError):
        jdbc_source(spark, "jdbc:none:", table="t", query="select 1")
    with pytest.raises(ValueError):
        jdbc_source(spark, "jdbc:none:")


def test_partition_column_needs_bounds_and_count(spark):
    with pytest.raises(ValueError):
        jdbc_source(spark, "jdbc:none:", table="t", partition_column="contact_id", lower_bound=1)
