"""Size-checked broadcast.

A side is broadcast only after a bounded read proves it has at most
``max_rows`` rows; the rows of that read become the broadcast side, so the
lookup is computed once. A larger side is returned unchanged and joined the
ordinary way (sort-merge, or a broadcast chosen at run time by adaptive
execution from measured sizes). Broadcasting gathers a side on the driver in
any case; the bound keeps that small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_MAX_BROADCAST_ROWS = 100_000



def broadcast_if_small(df: DataFrame, max_rows: int = DEFAULT_MAX_BROADCAST_ROWS) -> DataFrame:
    """A broadcast copy of ``df`` when it is proven to hold at most ``max_rows`` rows, else ``df``."""
    rows = df.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        return df
    return F.broadcast(df.sparkSession.createDataFrame(rows, df.schema))
