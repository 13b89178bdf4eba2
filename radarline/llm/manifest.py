"""Merkle manifest of a dataset: one root digest for all rows, and for each row a witness that leads to it.

Rows are the leaves of one tree per group, in order of their ids; the groups'
roots are the leaves of the top tree. Every run of ``ARITY`` consecutive nodes
has one parent, the last run may be shorter.

Leaves are appended to blocks of ``ARITY**LEVELS`` leaves, one after the other. A block
keeps only its open runs; when a run is complete, the witnesses of all leaves
below it grow by the digests beside them. Blocks are aligned with the tree, so
they are built apart from each other, and their roots are appended to the next
tier in the same way. A large group is thus spread over many tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from radarline.sources.scratch import written

ARITY = 3
#: Levels of a block, which so has 3^6 = 729 leaves.
LEVELS = 6
WITNESS = "array<struct<before string, after string>>"


def joined_digest(parts: Column) -> Column:
    return F.sha2(parts.cast("binary"), 256)


def row_digest(columns: Sequence[Column | str]) -> Column:
    """Digest of a row's values: each with its length in bytes, so that no two different rows read alike; ``-`` for null."""
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return joined_digest(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]))


def folded_root(leaf: Column, witness: Column) -> Column:
    """The root that a leaf leads to with its witness."""
    return F.aggregate(witness, leaf, lambda node, beside: joined_digest(F.concat(beside["before"], node, beside["after"])))


def siblings(witness: Column) -> Column:
    """All digests of a witness as one text, from the leaf to the root, left to right."""
    return F.array_join(F.transform(witness, lambda beside: F.concat(beside["before"], beside["after"])), "")


class OpenTree:
    """A tree that grows by appending; ``witnesses`` has the digests beside each leaf's path so far."""

    def __init__(self) -> None:
        self.witnesses: list[list[dict[str, str]]] = []
        self.runs: list[list[tuple[str, list[int]]]] = [[]]

    def append(self, digest: str) -> None:
        self.witnesses.append([])
        self._add(0, (digest, [len(self.witnesses) - 1]))

    def _add(self, level: int, node: tuple[str, list[int]]) -> None:
        if level == len(self.runs):
            self.runs.append([])
        self.runs[level].append(node)
        if len(self.runs[level]) == ARITY:
            self._complete(level)

    def _complete(self, level: int) -> None:
        run, self.runs[level] = self.runs[level], []
        digests = [digest for digest, _ in run]
        for at, (_, leaves) in enumerate(run):
            beside = {"before": "".join(digests[:at]), "after": "".join(digests[at + 1:])}
            for leaf in leaves:
                self.witnesses[leaf].append(beside)
        parent = hashlib.sha256("".join(digests).encode()).hexdigest()
        self._add(level + 1, (parent, [leaf for _, leaves in run for leaf in leaves]))

    def close(self, levels: int) -> str:
        """Complete the open runs up to a height of ``levels``; returns the root."""
        for level in range(levels):
            if self.runs[level]:
                self._complete(level)
        return self.runs[levels][0][0]


def height(n: int, most: int) -> int:
    """Levels above the leaves of a tree of ``n`` leaves, at most ``most``."""
    return next((level for level in range(most) if ARITY**level >= n), most)


def _append_blocks(batches: Iterator[pd.DataFrame], levels: int) -> Iterator[pd.DataFrame]:
    """Appends nodes, sorted by tree and place, to their blocks; returns each with its witness and its block's root."""
    tree, nodes, block, done = OpenTree(), [], None, []
    size = ARITY**levels

    def close() -> None:
        root = tree.close(height(nodes[0][2], levels))
        done.extend((*node, witness, root) for node, witness in zip(nodes, tree.witnesses))

    def table() -> pd.DataFrame:
        return pd.DataFrame(done, columns=["tree", "place", "n", "witness", "block_root"])

    for batch in batches:
        for name, place, n, digest in batch[["tree", "place", "n", "digest"]].itertuples(index=False, name=None):
            if nodes and block != (name, place // size):
                close()
                tree, nodes = OpenTree(), []
                if len(done) >= size:
                    yield table()
                    done.clear()
            block = (name, place // size)
            tree.append(digest)
            nodes.append((name, place, n))
    if nodes:
        close()
        yield table()


def _placed(nodes: DataFrame, order: Sequence[str]) -> DataFrame:
    """``nodes`` with their ``place`` among those of the same ``tree`` and the tree's number ``n``.

    Places come from a distributed sort and the number of rows in its parts, not from a window over a whole tree.
    """
    row = F.monotonically_increasing_id()
    ordered = nodes.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    ordered = written(ordered.withColumns({"part": F.spark_partition_id(), "row": row}), "ordered-nodes")
    parts = ordered.groupBy("tree", "part").agg(F.count(F.lit(1)).alias("in_part"), F.min("row").alias("first_row"))
    earlier = Window.partitionBy("tree").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.withColumn("earlier", F.coalesce(F.sum("in_part").over(earlier), F.lit(0)))
    totals = parts.groupBy("tree").agg(F.sum("in_part").alias("n"))
    starts = written(parts.join(totals, "tree").select("tree", "part", "n", (F.col("earlier") - F.col("first_row")).alias("start")), "tree-parts")
    return ordered.join(starts, ["tree", "part"]).withColumn("place", F.col("row") + F.col("start")).drop("part", "row", "start")


def _grown(nodes: DataFrame, levels: int) -> DataFrame:
    """Witness and block root of every node (``tree, place, n, digest``)."""
    blocks = nodes.select("tree", "place", "n", "digest").repartition("tree", F.floor(F.col("place") / ARITY**levels)).sortWithinPartitions("tree", "place")
    grown = blocks.mapInPandas(lambda batches: _append_blocks(batches, levels), f"tree string, place long, n long, witness {WITNESS}, block_root string")
    return written(grown, "witnesses")


def _tiers(nodes: DataFrame, levels: int) -> list[DataFrame]:
    """Witnesses of the nodes in their blocks, then of the blocks in theirs, until every tree is one block."""
    size = ARITY**levels
    tiers, largest = [_grown(nodes, levels)], nodes.agg(F.max("n")).first()[0] or 0
    while largest > size:
        blocks = tiers[-1].where(F.col("place") % size == 0).select(
            "tree", F.floor(F.col("place") / size).alias("place"), F.ceil(F.col("n") / size).alias("n"), F.col("block_root").alias("digest"))
        tiers.append(_grown(blocks, levels))
        largest = -(-largest // size)
    return tiers


def _extended(lower: DataFrame, above: DataFrame, levels: int, *carried: str) -> DataFrame:
    """The witnesses of ``lower`` continued by those of their blocks in ``above``."""
    blocks = above.select("tree", F.col("place").alias("block"), F.col("witness").alias("further"), *carried)
    return lower.withColumn("block", F.floor(F.col("place") / ARITY**levels)).join(blocks, ["tree", "block"]).select(
        "tree", "place", F.concat("witness", "further").alias("witness"), *carried)


def manifest(leaves: DataFrame, leaf: str, group: str, order: str, levels: int = LEVELS) -> DataFrame:
    """``leaves`` with ``subroot`` (its group's root), ``root`` and ``witness``.

    ``leaf`` is the column of the rows' digests; rows with the same ``order`` value
    follow each other by digest. A null group is a group of its own and comes first, as does a
    null ``order``. All columns stay, unless they have the name of a new one. An empty table gives an
    empty manifest. ``levels`` is the height of a block and has no influence on the result.
    """
    old = [c for c in leaves.columns if c.lower() not in ("subroot", "root", "witness")]
    # A text that sorts as the groups do, null before the empty text.
    tree = F.coalesce(F.concat(F.lit("="), F.col(f"`{group}`").cast("string")), F.lit(""))
    rows = _placed(leaves.select(tree.alias("tree"), F.col(f"`{order}`").alias("ordered_by"), F.col(f"`{leaf}`").alias("digest"),
                                 F.struct(*[F.col(f"`{c}`") for c in old]).alias("kept")), ["ordered_by", "digest"])
    tiers = _tiers(rows, levels)
    subroots = tiers[-1].where("place = 0").select(F.lit("").alias("tree"), F.col("tree").alias("name"), F.col("block_root").alias("digest"))
    groups = _placed(subroots, ["name"])
    top = _tiers(groups, levels)
    above = top[-1].select("tree", "place", "witness", F.col("block_root").alias("root"))
    for lower in reversed(top[:-1]):
        above = _extended(lower, above, levels, "root")
    above = groups.join(above, ["tree", "place"]).select(
        F.col("name").alias("tree"), F.lit(0).cast("long").alias("place"), "witness", "root", F.col("digest").alias("subroot"))
    for lower in reversed(tiers):
        above = written(_extended(lower, above, levels, "root", "subroot"), "extended-witnesses")
    return rows.select("tree", "place", "kept").join(above, ["tree", "place"]).select("kept.*", "subroot", "root", "witness")
