"""Recipient directory: the contact table reshaped into one address list per site.

Contact rows are visited by ``contact_id`` and, within a row, the address
columns in order. The first visit of each exact (site, cell) pair is kept;
cells are compared whole and are not split. Pairs with a NULL cell or a NULL
site are dropped (an empty cell stays), and each site's cells are joined
with ';' in first-seen order. Everything is a distributed aggregate: no row
loop and no quadratic membership scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from radarline.config import ADDRESS_COLUMNS
from radarline.operators.filters import drop_null_recipients


def unpivot_addresses(contacts: DataFrame, site: str = "CENTRO_DE_CUSTO",
                      columns: tuple[str, ...] = ADDRESS_COLUMNS) -> DataFrame:
    """One row per address cell: contact_id, slot (1-based column order), obra, email."""
    return contacts.select(
        "contact_id", F.col(site).alias("obra"),
        F.posexplode(F.array(*[F.col(c) for c in columns])).alias("slot", "email"),
    ).withColumn("slot", F.col("slot") + 1)


def first_seen_pairs(contacts: DataFrame) -> DataFrame:
    """Distinct (obra, email) pairs with the position of their first visit (``ordem``, 1-based)."""
    cells = drop_null_recipients(unpivot_addresses(contacts))
    first = cells.groupBy("obra", "email").agg(F.min(F.struct("contact_id", "slot")).alias("_first"))
    w = Window.partitionBy("obra").orderBy("_first")
    return first.withColumn("ordem", F.row_number().over(w))


def recipient_directory(contacts: DataFrame) -> DataFrame:
    """One row per site with its ';'-joined first-seen addresses (columns obra, emails)."""
    pairs = first_seen_pairs(contacts)
    joined = pairs.groupBy("obra").agg(
        F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("ordem", "email"))),
                                 lambda x: x["email"]), ";").alias("emails"))
    return joined
