"""Approximate string join: for each name the known name that takes the fewest edits.

Only names with a pair of neighbouring characters in common are compared. An edit
changes two such pairs at most, so of two names that are close enough, the first has few
pairs that the second lacks: it is enough to look up that many of its pairs and one more, the rarest ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Edits allowed: one for each so many characters of the longer name.
CHARACTERS_PER_EDIT = 5


def character_pairs(text: Column) -> Column:
    """The distinct pairs of neighbouring characters; none for a single character."""
    pairs = F.transform(F.sequence(F.lit(1), F.greatest(F.length(text) - 1, F.lit(1))), lambda at: F.substring(text, at, F.lit(2)))
    return F.when(F.length(text) > 1, F.array_distinct(pairs)).otherwise(F.array().cast("array<string>"))


def nearest_names(names: DataFrame, known: DataFrame) -> DataFrame:
    """``name, nearest, distance`` for each of ``names`` (column ``name``) that has a near one among ``known`` (``shown, name``).

    Distances count characters to insert, delete or replace between the two
    ``name`` columns. ``nearest`` is the ``shown`` text of the known name at the smallest distance, of several the smallest.
    """
    listed = known.select("shown", F.col("name").alias("known"), F.explode(character_pairs(F.col("name"))).alias("pair"))
    counts = listed.groupBy("pair").agg(F.count(F.lit(1)).alias("n"))
    most_edits = F.floor(F.length("name") / (CHARACTERS_PER_EDIT - 1))
    wanted = names.select("name", character_pairs(F.col("name")).alias("pairs"), (2 * most_edits + 1).alias("needed"))
    by_pair = wanted.where(F.size("pairs") >= F.col("needed")).select("name", "needed", F.explode("pairs").alias("pair")).join(counts, "pair", "left")
    rarest = Window.partitionBy("name").orderBy(F.coalesce("n", F.lit(0)), "pair")
    looked_up = by_pair.withColumn("at", F.row_number().over(rarest)).where("at <= needed").select("name", "pair")
    # Short or repetitive names have too few pairs to tell; they meet every known name under the empty pair.
    looked_up = looked_up.unionByName(wanted.where(F.size("pairs") < F.col("needed")).select("name", F.lit("").alias("pair")))
    listed = listed.unionByName(known.select("shown", F.col("name").alias("known"), F.lit("").alias("pair")))
    distance = F.levenshtein("name", "known")
    near = looked_up.join(listed, "pair").select("name", "known", "shown").distinct().withColumn("distance", distance)
    near = near.where(CHARACTERS_PER_EDIT * F.col("distance") <= F.greatest(F.length("name"), F.length("known")))
    best = near.groupBy("name").agg(F.min(F.struct("distance", "shown")).alias("best"))
    return best.select("name", F.col("best.shown").alias("nearest"), F.col("best.distance").alias("distance"))
