"""Near-duplicate documents by ProbMinHash, banding and exact verification.

Documents are weighted sets of five-word shingles. Each shingle is the seed of a
Poisson process whose rate is its weight; every arrival falls into one of the
sketch's registers, and a register keeps the shingle that arrives first. The share
of equal registers estimates the probability Jaccard similarity. A shingle that a
text repeats weighs more than one that stands there once, but at most a fifth more:
the plain Jaccard similarity is what counts in the end, and the estimate must stay
close to it. Arrivals are drawn only up to a time by which all registers are usually
taken, so most shingles cost a single random number.

Candidates share a band of registers and are verified on whole shingle sets.
Shingles that only one of all candidates has can't be shared, so documents with many
of them leave before any are compared.
Groups are connected components of the verified links. First every document is
compared with one other, the same for most of a group and with few shingles of its own,
which joins large groups of near copies by one comparison a document. Then only bands that hold several
components are open: all their documents are compared with one of them, then with
eight times as many each time; compared documents leave the band, as all their links in it
are known. When few are left outside the band's main component, each of these is
compared with the likeliest member of every other component in the band, and with
the others only if that gave no link. No link between components is lost, but a
group of n copies costs some n comparisons, not n squared. Only documents that share
a band without being similar are all compared with each other.
"""

from __future__ import annotations

from functools import reduce
from operator import add

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from radarline.llm.text import groups_of_texts, mix, shingle_hashes, small_to_all, unused_names, word_hashes
from radarline.operators.graph import connected_components
from radarline.sources.scratch import written

WORDS = 5
#: At similarity 0.8, 9,997 of 10,000 pairs share a band; at 0.5 a quarter do.
BANDS, ROWS = 36, 7
REGISTERS = BANDS * ROWS
HASHES = T.ArrayType(T.LongType())
#: What a shingle's weight gains at most by being repeated in a text; one that stands there once weighs 1.
REPEATED = 0.1
#: Registers whose lowest bits may differ between similar texts. At similarity 0.8 some 26 of 252 do so, with a deviation of five.
DIFFERING = 48
BITS = ["bits_a", "bits_b", "bits_c", "bits_d"]
#: 256 bits, each of which says whether the set has an odd number of shingles that fall there.
ODD = ["odd_a", "odd_b", "odd_c", "odd_d"]
#: Once so many comparisons for each row of a band suffice, all that are left are made.
PAIRS_PER_ROW = 64
#: Characters of the texts that are sketched together.
TOGETHER = 200_000
_UNIT = 2.0**-53


def _exponential(state: np.ndarray) -> np.ndarray:
    """Exponentially distributed numbers made from 64-bit states."""
    return -np.log(((state >> np.uint64(11)).astype(np.float64) + 0.5) * _UNIT)


def sketch(sets: list[np.ndarray], counts: list[np.ndarray]) -> np.ndarray:
    """For each set a row of registers, each with the shingle that arrives there first; ``counts`` says how often the text has each shingle."""
    sizes = np.array([len(x) for x in sets], dtype=np.int64)
    registers = np.zeros((len(sets), REGISTERS), dtype=np.uint64)
    horizon = REGISTERS * (np.log(REGISTERS) + 2.0) / np.maximum(sizes, 1)
    seeds, owners = np.concatenate([np.empty(0, np.uint64), *sets]), np.repeat(np.arange(len(sets)), sizes)
    weights = 1 + REPEATED * (1 - 1 / np.concatenate([np.empty(0), *counts]))
    first = _exponential(mix(seeds)) / weights
    open_sets = sizes > 0
    while open_sets.any():
        best, winners = np.full(registers.size, np.inf), registers.ravel()
        best[np.repeat(~open_sets, REGISTERS)] = -np.inf
        now = np.flatnonzero((first < horizon[owners]) & open_sets[owners])
        time, seed, weight, owner = first[now], seeds[now], weights[now], owners[now]
        state = mix(seed)
        while len(time):
            place = owner * REGISTERS + (mix(state ^ np.uint64(0xA5A5A5A5)) % np.uint64(REGISTERS)).astype(np.int64)
            earlier = np.flatnonzero(time < best[place])
            earlier = earlier[np.argsort(-time[earlier], kind="stable")]  # the earliest arrival is written last
            best[place[earlier]], winners[place[earlier]] = time[earlier], seed[earlier]
            state = mix(state + np.uint64(0x9E3779B97F4A7C15))
            time = time + _exponential(state) / weight
            on = time < horizon[owner]
            time, state, seed, weight, owner = time[on], state[on], seed[on], weight[on], owner[on]
        open_sets = np.isposinf(best).reshape(registers.shape).any(axis=1)
        horizon[open_sets] *= 2
    return registers


def _sketches(texts: list[str | None]) -> pd.DataFrame:
    """Hash and size of each text's shingle set (0: no words), its band hashes, the lowest bit of every register, and the parities of the set."""
    salts, parts = mix(np.arange(1, BANDS + 1, dtype=np.uint64)), []
    for a, b in groups_of_texts(texts, TOGETHER):
        words, bounds = word_hashes(texts[a:b])
        found = [np.unique(shingle_hashes(words[bounds[i]:bounds[i + 1]], WORDS), return_counts=True) for i in range(b - a)]
        registers = sketch([s for s, _ in found], [c for _, c in found])
        low = np.zeros((b - a, 64 * len(BITS)), np.uint8)
        low[:, :REGISTERS] = mix(registers) & np.uint64(1)
        rows = registers.reshape(b - a, BANDS, ROWS)
        key = np.tile(salts, (b - a, 1))
        for k in range(ROWS):
            key = mix(key * np.uint64(3) + rows[:, :, k])
        total = [mix(s).sum(dtype=np.uint64) | np.uint64(1) if len(s) else np.uint64(0) for s, _ in found]
        places = np.concatenate([np.empty(0, np.int64), *[(s >> np.uint64(56)).astype(np.int64) + 256 * i for i, (s, _) in enumerate(found)]])
        odd = np.bincount(places, minlength=256 * (b - a)).reshape(b - a, 256) & 1
        parts.append(pd.DataFrame({
            "shingle_set": np.array(total, np.uint64).view(np.int64), "n": [len(s) for s, _ in found],
            "bands": [k if len(s) else None for k, (s, _) in zip(key.view(np.int64), found)],
            **dict(zip(BITS, np.packbits(low, axis=1).view(np.int64).T)), **dict(zip(ODD, np.packbits(odd, axis=1).view(np.int64).T))}))
    return pd.concat(parts, ignore_index=True) if parts else pd.DataFrame({c: [] for c in ["shingle_set", "n", "bands", *BITS, *ODD]})


SKETCH = T.StructType([T.StructField(c, HASHES if c == "bands" else T.LongType()) for c in ["shingle_set", "n", "bands", *BITS, *ODD]])
sketches = F.pandas_udf(lambda texts: _sketches(list(texts)), SKETCH)


def _sets(texts: pd.Series) -> pd.Series:
    out = []
    for a, b in groups_of_texts(list(texts)):
        words, bounds = word_hashes(list(texts[a:b]))
        out += [np.unique(shingle_hashes(words[bounds[i]:bounds[i + 1]], WORDS)).astype(np.int64) for i in range(b - a)]
    return pd.Series(out)


shingle_sets = F.pandas_udf(_sets, HASHES)


def _apart(a: str, b: str, columns: list[str]) -> Column:
    """Number of bits in which two documents differ."""
    return reduce(add, [F.bit_count(F.col(f"{a}.{c}").bitwiseXOR(F.col(f"{b}.{c}"))) for c in columns])


def _can_match(a: str, b: str) -> Column:
    """False if two documents can't be similar, or if their registers differ too much for it.

    Sets with a similarity of 4/5 have sizes of that ratio at least, and of both sets' shingles at most a ninth lack
    in the other set. Each bit of ``ODD`` that differs is due to one of those. Only ``common`` shingles can be shared.
    """
    na, nb = F.col(f"{a}.n"), F.col(f"{b}.n")
    return (5 * F.least(na, nb) >= 4 * F.greatest(na, nb)) & (9 * F.least(f"{a}.common", f"{b}.common") >= 4 * (na + nb)) & (9 * _apart(a, b, ODD) <= na + nb) & (_apart(a, b, BITS) <= DIFFERING)


def _with_common(heads: DataFrame, sets: DataFrame) -> DataFrame:
    """``heads`` with ``common``, how many of its shingles another one of the ``sets`` has as well, without those that can't be similar to any."""
    shingles = sets.select("id", F.explode("shingles").alias("shingle"))
    single = shingles.groupBy("shingle").agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("sets")).where("sets = 1")
    own = single.groupBy("id").agg(F.count(F.lit(1)).alias("own"))
    return heads.join(own, "id", "left").withColumn("common", F.col("n") - F.coalesce("own", F.lit(0))).drop("own").where("5 * common >= 4 * n")


def _verified(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs ``src, dst`` of documents whose shingle sets have a Jaccard similarity of at least 4/5."""
    pairs = written(pairs.distinct(), "candidate-pairs")
    near = pairs.select(F.col("src").alias("id")).unionByName(pairs.select(F.col("dst").alias("id"))).distinct()
    sets = sets.join(small_to_all(written(near, "candidates")), "id", "left_semi")
    common = F.size(F.array_intersect("a.shingles", "b.shingles"))
    return written(pairs.join(sets.alias("a"), F.col("src") == F.col("a.id")).join(sets.alias("b"), F.col("dst") == F.col("b.id"))
                   .where(9 * common >= 4 * (F.size("a.shingles") + F.size("b.shingles"))).select("src", "dst"), "links")


def _pair(a: str, b: str) -> list[Column]:
    return [F.least(a, b).alias("src"), F.greatest(a, b).alias("dst")]


def _labelled(members: DataFrame, links: DataFrame) -> DataFrame:
    """``members`` with ``c``, the component that the links put each document in."""
    labels = connected_components(links).withColumnsRenamed({"node": "id", "component": "label"})
    return written(members.join(labels, "id", "left").withColumn("c", F.coalesce("label", "id")).drop("label"), "labelled-bands")


def _links_to_centres(shared: DataFrame, sets: DataFrame) -> DataFrame:
    """Links of documents with the one that has the smallest share of own shingles among the centres of their bands; a large group thus has few centres."""
    numbered = shared.withColumn("draw", F.struct((1 - F.col("common") / F.col("n")).alias("own"), F.xxhash64("id").alias("number")))
    centres = numbered.groupBy("band").agg(F.min(F.struct("draw", "id", "n", "common", *BITS, *ODD)).alias("centre")).select("band", "centre.*")
    chosen = numbered.alias("a").join(centres.alias("b"), "band").where((F.col("a.id") != F.col("b.id")) & _can_match("a", "b")).groupBy("a.id").agg(
        F.min(F.struct("b.draw", "b.id")).alias("centre"))
    return _verified(chosen.select(*_pair("id", "centre.id")), sets)


def _last_links(found: DataFrame, sets: DataFrame) -> DataFrame:
    """Links among the candidates ``found`` (``a, b, a_c, b_c, differing``) that join all components which have any between them."""
    found = written(found.distinct(), "last-candidates")
    likeliest = found.groupBy("a", "b_c").agg(F.min(F.struct("differing", "b")).alias("best"))
    links = _verified(likeliest.select(*_pair("a", "best.b")), sets)
    labels = connected_components(_joined_components(found, links))
    now = lambda side: labels.select(F.col("node").alias(f"{side}_c"), F.col("component").alias(f"{side}_now"))
    rest = found.join(now("a"), "a_c", "left").join(now("b"), "b_c", "left").where(F.coalesce("a_now", "a_c") != F.coalesce("b_now", "b_c"))
    return links.unionByName(_verified(rest.join(likeliest.select("a", F.col("best.b").alias("b")), ["a", "b"], "left_anti").select(*_pair("a", "b")), sets))


def _joined_components(found: DataFrame, links: DataFrame) -> DataFrame:
    """The components that ``links`` join, as edges."""
    return found.select(*_pair("a", "b"), "a_c", "b_c").join(links, ["src", "dst"]).select(F.col("a_c").alias("src"), F.col("b_c").alias("dst")).distinct()


def _links(shared: DataFrame, sets: DataFrame) -> DataFrame:
    """Links that connect all similar documents among those that share a band."""
    links, turn = _links_to_centres(shared, sets), 0
    members = _labelled(shared, links)
    while True:
        # A number from 0 to 1 for each document, another one each time.
        members = members.withColumn("draw", F.xxhash64("id", F.lit(turn)) / F.lit(2.0**64) + 0.5)
        # Bands with more than one component: the largest is their main one.
        main = members.groupBy("band", "c").agg(F.count(F.lit(1)).alias("n"), F.min("draw").alias("least")).groupBy("band").agg(
            F.max(F.struct("n", "c")).alias("top"), F.sum("n").alias("all"), F.min("least").alias("least"), F.count(F.lit(1)).alias("components")).where("components > 1")
        # The document with the least number is compared, and as many more as the turn adds; in the end that is the whole band.
        bands = written(main.select("band", F.col("top.c").alias("main"), "all", (F.col("all") - F.col("top.n")).alias("outside"),
                                    F.greatest("least", F.lit(8.0**turn - 1) / F.col("all")).alias("bound")), "open-bands")
        rows, pairs = bands.agg(F.coalesce(F.sum("all"), F.lit(0)), F.coalesce(F.sum(F.col("all") * F.col("outside")), F.lit(0))).first()
        if not rows:
            return links
        open_rows = members.join(bands.select("band", "main", "bound"), "band")
        last = pairs <= PAIRS_PER_ROW * rows
        chosen = open_rows.where("c <> main" if last else "draw <= bound")
        found = chosen.alias("a").join(open_rows.alias("b"), "band").where((F.col("a.c") != F.col("b.c")) & _can_match("a", "b"))
        if last:
            return links.unionByName(_last_links(found.select(
                F.col("a.id").alias("a"), F.col("b.id").alias("b"), F.col("a.c").alias("a_c"), F.col("b.c").alias("b_c"), _apart("a", "b", BITS).alias("differing")), sets))
        links = links.unionByName(_verified(found.select(*_pair("a.id", "b.id")), sets))
        members = _labelled(open_rows.where("draw > bound").select(*shared.columns), links)
        turn += 1


def near_duplicate_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of ``docs``: ``id, group_id``, the smallest id of the document's group.

    Two documents are linked if their sets of five-word shingles have a Jaccard
    similarity of at least 0.8; a text of one to four words is one shingle.
    Texts without words, and rows with a null id, are groups of their own.
    Repeated ids count as one document.
    """
    texts = docs.select(F.col(doc_id).alias("id"), F.xxhash64(F.col(text)).alias("text_hash"), F.col(text).alias("text"))
    found = texts.select("id", "text_hash", sketches("text").alias("s")).select("id", "text_hash", "s.*")
    rows = written(found, "document-sketches")
    usable = rows.where("shingle_set <> 0 AND id IS NOT NULL")
    # Documents with equal shingle sets are represented by the smallest id.
    same = usable.groupBy("shingle_set").agg(F.min("id").alias("head"))
    member = written(usable.select("id", "shingle_set").join(same, "shingle_set").select("id", "head").distinct(), "document-members")
    heads = usable.join(same, (usable["id"] == same["head"]) & (usable["shingle_set"] == same["shingle_set"]), "left_semi")
    heads = written(heads.dropDuplicates(["id"]), "distinct-sets")
    banded = heads.select("id", F.explode("bands").alias("band"))
    several = written(banded.groupBy("band").agg(F.count(F.lit(1)).alias("documents")).where("documents > 1").select("band"), "bands-of-several")
    shared = written(banded.join(several, "band"), "shared-bands")
    candidates = written(heads.drop("bands", "shingle_set").join(shared.select("id").distinct(), "id", "left_semi"), "sharing-documents")
    sets = texts.join(small_to_all(candidates.select("id", "text_hash")), ["id", "text_hash"], "left_semi").dropDuplicates(["id"])
    sets = written(sets.select("id", shingle_sets("text").alias("shingles")), "candidate-shingles")
    candidates = written(_with_common(candidates.drop("text_hash"), sets), "candidates")
    links = _links(written(shared.join(candidates, "id"), "candidate-bands"), sets)
    groups = connected_components(links).withColumnsRenamed({"node": "head"})
    grouped = member.join(groups, "head", "left").select("id", F.coalesce("component", "head").alias("group_id"))
    return rows.select("id").join(grouped, "id", "left").select("id", F.coalesce("group_id", "id").alias("group_id"))


def without_near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with one document of each near-duplicate group, the one with the smallest id; columns stay as they are."""
    key, = unused_names(docs, "gone")
    gone = near_duplicate_groups(docs, doc_id, text).where("group_id <> id").select(F.col("id").alias(key)).distinct()
    return docs.join(gone, F.col(doc_id) == F.col(key), "left_anti")
