"""Speeding classification by vehicle category.

A category whose normalised text contains a light pattern is under the
light limit. Any other category is under the heavy limit only when it also
appears, normalised, among the non-NULL categories of the deployment
history that contain no light pattern; otherwise it is unlisted and never a
violation. NULL categories are unknown. Accents are significant.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from radarline.config import ReportConfig
from radarline.functions.text import contains_any, norm
from radarline.operators.sizing import broadcast_if_small

LIGHT, HEAVY, UNLISTED, UNKNOWN = "light", "heavy", "unlisted", "unknown"


def heavy_categories(history: DataFrame, cfg: ReportConfig = ReportConfig(), count_rows: bool = False) -> DataFrame:
    """Distinct normalised history categories subject to the heavy limit (column ``categoria``)."""
    c = F.col("ds_categoria")
    heavy = history.where(c.isNotNull() & ~contains_any(c, cfg.light_patterns))
    if count_rows:
        return heavy.groupBy(norm(c).alias("categoria")).agg(F.count(F.lit(1)).alias("n_linhas"))
    return heavy.select(norm(c).alias("categoria")).distinct()


def heavy_lookup(history: DataFrame, cfg: ReportConfig = ReportConfig()) -> DataFrame:
    """The heavy-category list as a join side (column ``_heavy_cat``), broadcast when proven small."""
    return broadcast_if_small(heavy_categories(history, cfg).withColumnRenamed("categoria", "_heavy_cat"))


def with_vehicle_class(events: DataFrame, history: DataFrame | None, cfg: ReportConfig = ReportConfig(),
                       category: str = "ds_categoria", heavy: DataFrame | None = None) -> DataFrame:
    """Add ``classe`` and ``limite`` to each event row; no row is added or dropped.

    ``heavy`` is a precomputed :func:`heavy_lookup` (for repeated use, as in
    a stream); otherwise it is derived from ``history``.
    """
    if heavy is None:
        heavy = heavy_lookup(history, cfg)
    joined = events.join(heavy, norm(category) == F.col("_heavy_cat"), "left")
    cat = F.col(category)
    classe = (F.when(cat.isNull(), F.lit(UNKNOWN))
              .when(contains_any(cat, cfg.light_patterns), F.lit(LIGHT))
              .when(F.col("_heavy_cat").isNotNull(), F.lit(HEAVY))
              .otherwise(F.lit(UNLISTED)))
    limite = (F.when(classe == LIGHT, F.lit(float(cfg.light_limit)))
              .when(classe == HEAVY, F.lit(float(cfg.heavy_limit))))
    return joined.withColumn("classe", classe).withColumn("limite", limite).drop("_heavy_cat")


def is_violation(speed: Column | str = "nu_velocidade", limite: Column | str = "limite") -> Column:
    """Confirmed violation: a limit applies and the speed reaches it (never NULL)."""
    s = F.col(speed) if isinstance(speed, str) else speed
    lim = F.col(limite) if isinstance(limite, str) else limite
    return F.coalesce(lim.isNotNull() & s.isNotNull() & (s >= lim), F.lit(False))
