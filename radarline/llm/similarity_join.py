"""Exact similarity join of documents: a sparse matrix of documents by five-word shingles, multiplied with itself in blocks.

An entry of the product is the number of shingles that two documents share.
Most entries can't reach the wanted similarity, and the sizes of the two sets say
so before anything is multiplied:

* Shingles have one order for the whole corpus, frequent ones last. Two similar
  sets share one of their first shingles, so only those columns name candidates.
* A shared shingle far back in a document leaves too few shingles behind it, which
  bounds the size of a possible partner (``reach``).

The first order comes from filters of a fixed size, which tell rare shingles apart only
roughly on large corpora. So the shingles of the candidates are then counted exactly. What only one
candidate has can't be shared: documents with many of those leave, and the others are
named by fewer columns, the rarest ones.

What is left is multiplied block by block. First each column's documents are
compared with one of them, which joins groups of near copies by one comparison a
document. Then all pairs of a column that are not yet joined are compared. So no
link between groups is lost, and a group of n copies doesn't cost n squared.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from radarline.llm.text import groups_of_texts, mix, shingle_hashes, small_to_all, word_hashes
from radarline.operators.graph import connected_components
from radarline.sources.scratch import written

WORDS = 5
#: A shingle's level, from 0 to 3, is how many of these numbers of documents are below the number that have it.
LEVELS = (1, 8, 100)
#: Shingles are counted in parts of so many places each; a place is a shingle's last bits, as in the filters below.
STRIP = 1 << 16
#: Shingles that a task puts in order at once.
TOGETHER = 1_000_000
#: Size of the filters that tell which rows or shingles a later step may need; the more are marked, the more others pass as well.
BITS = 1 << 26


def _sets(texts: list[str | None]) -> Iterator[np.ndarray]:
    """Each text's sorted shingles; none for a text without words."""
    for a, b in groups_of_texts(texts):
        words, bounds = word_hashes(texts[a:b])
        for i in range(b - a):
            yield np.unique(shingle_hashes(words[bounds[i]:bounds[i + 1]], WORDS))


def _packed(values: np.ndarray) -> bytes:
    return zlib.compress(values.astype("<u4").tobytes(), 1)


def _counted(shingles: list[np.ndarray]) -> pd.DataFrame:
    """For each strip the shingles there, by their last 36 bits, and how often they occur. Rising numbers are kept as steps, which pack well."""
    joined = np.concatenate(shingles)
    strip = joined & np.uint64(BITS - 1) & ~np.uint64(STRIP - 1)
    rest = (joined >> np.uint64(26) & np.uint64(1023)) << np.uint64(16) | joined & np.uint64(STRIP - 1)
    keys, counts = np.unique(strip << np.uint64(16) | rest, return_counts=True)
    strips, starts = np.unique(keys >> np.uint64(32), return_index=True)
    parts = zip(np.split(keys & np.uint64(2**32 - 1), starts[1:]), np.split(counts, starts[1:]))
    packed = [(_packed(np.diff(k, prepend=np.uint64(0))), _packed(c)) for k, c in parts]
    return pd.DataFrame({"strip": strips.astype(np.int64), "steps": [k for k, _ in packed], "counts": [c for _, c in packed]})


def shingle_levels(docs: DataFrame) -> np.ndarray:
    """The level of the shingles at each place, two bits for each, the highest one where several meet. The size is the same for any corpus."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, n = [], 0
        for batch in batches:
            for shingles in _sets(batch["text"].tolist()):
                held.append(shingles)
                n += len(shingles)
                if n >= TOGETHER:
                    yield _counted(held)
                    held, n = [], 0
        if n:
            yield _counted(held)

    def add(key: tuple, parts: pd.DataFrame) -> pd.DataFrame:
        numbers = lambda column: [np.frombuffer(zlib.decompress(p), "<u4") for p in parts[column]]
        shingles = np.concatenate([np.cumsum(s, dtype=np.uint32) for s in numbers("steps")])
        order = np.argsort(shingles, kind="stable")
        shingles, starts = np.unique(shingles[order], return_index=True)
        totals = np.add.reduceat(np.concatenate(numbers("counts"))[order], starts, dtype=np.int64)
        level = np.zeros(STRIP, np.uint8)
        np.maximum.at(level, shingles & np.uint32(STRIP - 1), np.searchsorted(LEVELS, totals).astype(np.uint8))
        return pd.DataFrame({"strip": [key[0]], "levels": [(level.reshape(-1, 4) << np.array([0, 2, 4, 6], np.uint8)).sum(axis=1, dtype=np.uint8).tobytes()]})

    counts = docs.select("text").mapInPandas(count, "strip long, steps binary, counts binary")
    levels = np.zeros((BITS // STRIP, STRIP // 4), np.uint8)
    for strip in counts.groupBy("strip").applyInPandas(add, "strip long, levels binary").collect():
        levels[strip["strip"]] = np.frombuffer(strip["levels"], np.uint8)
    return levels.ravel()


def _level(levels: np.ndarray, shingles: np.ndarray) -> np.ndarray:
    at = (shingles & np.uint64(BITS - 1)).astype(np.int64)
    return levels[at >> 2] >> (2 * (at & 3)).astype(np.uint8) & 3


def first_shingles(docs: DataFrame, levels: np.ndarray, percent: int) -> DataFrame:
    """``id, row_hash, n_shingles, set_a, set_b, own, first``: the size of each document's set, its 128-bit digest, how many shingles no other document has,
    and those of the others that name candidates."""
    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for shingles in _sets(batch["text"].tolist()):
                n = len(shingles)
                level = _level(levels, shingles)
                own = int((level == 0).sum())
                # A partner shares at least this percentage of the set, so it has one of the others or the next.
                first = shingles[np.lexsort((shingles, level))[own:n - (percent * n + 99) // 100 + 1]] if n else shingles
                digest = [mix(shingles + np.uint64(salt)).sum(dtype=np.uint64).astype(np.int64) for salt in (1, 2)]
                rows.append((n, *digest, own, first.astype(np.int64)))
            found = pd.DataFrame(rows, columns=["n_shingles", "set_a", "set_b", "own", "first"])
            yield found.assign(id=batch["id"].to_numpy(), row_hash=batch["row_hash"].to_numpy())

    kind = docs.schema["id"].dataType.simpleString()
    return docs.mapInPandas(find, f"n_shingles long, set_a long, set_b long, own long, first array<long>, id {kind}, row_hash long")


def _shared_counts(left: pd.Series, right: pd.Series) -> pd.Series:
    """Entries of the product for a block of pairs: equal columns of the two rows, added up by pair."""
    if not len(left):
        return pd.Series([], dtype="int64")
    pair = np.repeat(np.arange(len(left)), [len(a) + len(b) for a, b in zip(left, right)])
    column = np.concatenate([x for both in zip(left, right) for x in both])
    order = np.lexsort((column, pair))
    pair, column = pair[order], column[order]
    equal = (column[1:] == column[:-1]) & (pair[1:] == pair[:-1])
    return pd.Series(np.bincount(pair[1:][equal], minlength=len(left)))


shared_counts = F.pandas_udf(_shared_counts, T.LongType())


def marked_bits(hashes: DataFrame) -> np.ndarray:
    """A bit for each value that the last bits of a hash can have, set for those in the only column of ``hashes``; ``BITS`` / 8 bytes for any number of rows."""
    place = hashes.select((F.col(hashes.columns[0]).bitwiseAND(F.lit(BITS - 1)) + 1).alias("place"))
    parts = place.groupBy(F.bitmap_bucket_number("place").alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position("place")).alias("bits")).collect()
    bits = np.zeros((BITS >> 15, 1 << 12), np.uint8)
    for part in parts:
        bits[part["part"] - 1] = np.frombuffer(part["bits"], np.uint8)
    return bits.ravel()


def _is_marked(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    at = hashes & (BITS - 1)
    return (bits[at >> 3] >> (at & 7) & 1).astype(bool)


def incidence_rows(docs: DataFrame, candidates: DataFrame) -> DataFrame:
    """``node, shingles`` of the ``candidates`` (``node, id, row_hash``); the other texts are not taken apart."""
    bits = marked_bits(candidates.select("row_hash"))

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            batch = batch[_is_marked(bits, batch["row_hash"].to_numpy())]
            if len(batch):
                yield batch[["id", "row_hash"]].assign(shingles=[s.astype(np.int64) for s in _sets(batch["text"].tolist())])

    kind = docs.schema["id"].dataType.simpleString()
    rows = docs.where("id IS NOT NULL").mapInPandas(find, f"id {kind}, row_hash long, shingles array<long>")
    return rows.join(small_to_all(candidates), ["id", "row_hash"]).select("node", "shingles").dropDuplicates(["node"])


def with_shared_shingles(sets: DataFrame, percent: int) -> DataFrame:
    """The ``sets`` (``node, shingles``) of which another one may have ``percent`` of the shingles, going by those that no other set has."""
    counts = sets.select("node", F.explode("shingles").alias("shingle")).groupBy("shingle").agg(F.min("node").alias("node"), F.count(F.lit(1)).alias("sets"))
    own = counts.where("sets = 1").groupBy("node").agg(F.count(F.lit(1)).alias("own"))
    left_out = sets.select("node", F.size("shingles").alias("n")).join(own, "node").where(F.col("own") * 100 > (100 - percent) * F.col("n"))
    return sets.join(small_to_all(written(left_out.select("node"), "unlike-all-others")), "node", "left_anti")


def rarest_shared(sets: DataFrame, percent: int) -> DataFrame:
    """``shingle, node, n_shingles, at`` for the first shingles of each of the ``sets``, ordered by how many of the sets have them.

    Those that no other set has come first and are left out. A partner shares at least ``percent`` of a set,
    so the first one that it shares has at least as many behind it, itself included.
    """
    entries = sets.select("node", F.size("shingles").alias("n_shingles"), F.explode("shingles").alias("shingle"))
    counts = entries.groupBy("shingle").agg(F.count(F.lit(1)).alias("sets")).where("sets > 1")
    from_last = F.row_number().over(Window.partitionBy("node").orderBy(F.desc("sets"), F.desc("shingle")))
    placed = entries.join(counts, "shingle").withColumn("left", from_last).where(F.col("left") * 100 >= percent * F.col("n_shingles"))
    return placed.select("shingle", "node", "n_shingles", (F.col("n_shingles") - F.col("left")).alias("at"))


def repeated_shingles(rows: DataFrame) -> DataFrame:
    """``rows`` (``node, n_shingles, own, first``) with the place of each first shingle that other documents have too, apart from some that none has."""
    counts = rows.select(F.explode("first").alias("shingle")).groupBy("shingle").agg(F.count(F.lit(1)).alias("n"))
    bits = marked_bits(counts.where("n > 1").select("shingle"))

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sizes = batch["first"].map(len).to_numpy()
            shingles = np.concatenate([*batch["first"], np.empty(0, np.int64)])
            kept = np.flatnonzero(_is_marked(bits, shingles))
            row = np.repeat(np.arange(len(batch)), sizes)[kept]
            at = kept - (np.cumsum(sizes) - sizes - batch["own"].to_numpy())[row]
            yield pd.DataFrame({"shingle": shingles[kept], "node": batch["node"].to_numpy()[row], "n_shingles": batch["n_shingles"].to_numpy()[row], "at": at})

    return rows.mapInPandas(find, "shingle long, node long, n_shingles long, at long")


def _fits(a: str, b: str) -> Column:
    """False for pairs of entries whose sizes and places rule out the wanted similarity."""
    return (F.col(f"{a}.n_shingles") <= F.col(f"{b}.reach")) & (F.col(f"{b}.n_shingles") <= F.col(f"{a}.reach"))


def _with_reach(entries: DataFrame, percent: int) -> DataFrame:
    """``shingle, node, n_shingles, reach``. Sizes x and y need (x + y) * percent / (100 + percent) shared shingles; from place ``at`` on, no more than n_shingles - at can be."""
    reach = F.floor((F.col("n_shingles") - F.col("at")) * (100 + percent) / percent) - F.col("n_shingles")
    return entries.select("shingle", "node", "n_shingles", reach.alias("reach"))


def _links(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those of the ``pairs`` (``src, dst``) whose sets are similar enough."""
    pairs = written(pairs.distinct(), "candidate-pairs")
    both = small_to_all(pairs)
    for side in ("dst", "src"):
        near = small_to_all(written(pairs.select(F.col(side).alias("node")).distinct(), "compared"))
        both = both.join(sets.join(near, "node", "left_semi").select(F.col("node").alias(side), F.col("shingles").alias(f"{side}_set")), side)
    counted = both.select("src", "dst", (F.size("src_set") + F.size("dst_set")).alias("sizes"), shared_counts("src_set", "dst_set").alias("shared"))
    return written(counted.where(F.col("shared") * 100 >= percent * (F.col("sizes") - F.col("shared"))).select("src", "dst"), "links")


def _open_entries(entries: DataFrame, joined: str) -> DataFrame:
    """The entries of columns in which not all documents are ``joined``, without those that can't reach any other there."""
    columns = entries.groupBy("shingle").agg(F.min(joined).alias("least"), F.max(joined).alias("most"), F.min("n_shingles").alias("smallest"),
                                             F.max("reach").alias("farthest")).where("least <> most")
    columns = written(columns.select("shingle", "smallest", "farthest"), "open-columns")
    return written(entries.join(columns, "shingle").where("reach >= smallest AND n_shingles <= farthest").select(*entries.columns), "open-entries")


def similar_documents(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", percent: int = 80) -> DataFrame:
    """One row per row of ``docs``: ``id, n_shingles, component_id``.

    Documents are linked if their sets of five-word shingles have a Jaccard
    similarity of at least ``percent``; ``component_id`` is the smallest id that links lead to.
    A text of one to four words is one shingle. A text without words has none and
    no links. Rows that repeat an id are compared by their own texts. A row with a null id has no links
    and a null component. An empty table gives no rows.
    """
    texts = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text")).withColumn("row_hash", F.xxhash64("id", "text"))
    sets = written(first_shingles(texts, shingle_levels(texts), percent), "first-shingles")
    usable = sets.where("n_shingles > 0 AND id IS NOT NULL")
    # Equal sets are one row of the matrix; the smallest id stands for them.
    heads = usable.groupBy("set_a", "set_b").agg(F.min(F.struct("id", "row_hash")).alias("head"))
    classes = written(heads.withColumn("node", F.monotonically_increasing_id()), "equal-sets")
    heads = usable.join(classes.select("node", "head.id", "head.row_hash"), ["id", "row_hash"])
    entries = repeated_shingles(written(heads.where(F.size("first") > 0).select("node", "n_shingles", "own", "first"), "distinct-sets"))
    entries = _open_entries(written(_with_reach(entries, percent), "matrix-entries"), "node")
    candidates = written(entries.select("node").distinct().join(classes.select("node", "head.id", "head.row_hash"), "node"), "candidates")
    candidate_sets = with_shared_shingles(written(incidence_rows(texts, candidates), "incidence-rows"), percent)
    entries = _open_entries(written(_with_reach(rarest_shared(candidate_sets, percent), percent), "matrix-entries"), "node")
    # The document with the most reach for its size has the fewest shingles of its own, so it is similar to the most others.
    share = (F.col("reach") / F.col("n_shingles")).alias("share")
    centres = entries.groupBy("shingle").agg(F.max(F.struct(share, F.xxhash64("node").alias("draw"), "node", "n_shingles", "reach")).alias("centre"))
    centres = written(centres.select("shingle", "centre.node", "centre.n_shingles", "centre.reach"), "column-centres")
    near = entries.alias("a").join(centres.alias("b"), "shingle").where((F.col("a.node") != F.col("b.node")) & _fits("a", "b"))
    links = _links(near.select(F.col("b.node").alias("src"), F.col("a.node").alias("dst")), candidate_sets, percent)
    # A centre has now been compared with its whole column. Documents that links already join need no further comparison.
    entries = entries.join(centres.select("shingle", "node"), ["shingle", "node"], "left_anti")
    entries = entries.join(connected_components(links), "node", "left").withColumn("joined", F.coalesce("component", "node")).drop("component")
    entries = _open_entries(entries, "joined")
    rest = entries.alias("a").join(entries.alias("b"), "shingle").where(
        (F.col("a.node") < F.col("b.node")) & (F.col("a.joined") != F.col("b.joined")) & _fits("a", "b"))
    links = links.unionByName(_links(rest.select(F.col("a.node").alias("src"), F.col("b.node").alias("dst")), candidate_sets, percent))
    grouped = classes.join(connected_components(links), "node", "left").select("set_a", "set_b", "head.id", F.coalesce("component", "node").alias("component"))
    smallest = written(grouped.groupBy("component").agg(F.min("id").alias("component_id")), "components")
    found = written(grouped.join(smallest, "component").select("set_a", "set_b", "component_id"), "sets-with-components")
    linked = (F.col("n_shingles") > 0) & F.col("id").isNotNull()
    return sets.join(found, ["set_a", "set_b"], "left").select("id", "n_shingles", F.when(linked, F.col("component_id")).otherwise(F.col("id")).alias("component_id"))
