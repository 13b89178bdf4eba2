"""Benchmark decontamination by winnowing.

Both corpora are reduced to fingerprints: of every window of ``SPAN - GRAM + 1``
consecutive five-word grams, the smallest hash is kept. Two texts that share
``SPAN`` words in a row share such a window, so they always share a
fingerprint. Documents with a benchmark fingerprint are then compared with the
items word by word along each alignment, and every shared run that is long
enough counts as a hit.

All steps are DataFrame expressions. Fingerprints of the benchmark are
broadcast only after a bounded read has shown that they are few.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from radarline.llm.quality_rules import bound_to
from radarline.llm.text import row_key, unused_names
from radarline.operators.sizing import broadcast_if_small
from radarline.sources.scratch import written

#: Words in a row that make a hit; a shorter item must occur whole.
SPAN = 13
GRAM = 5
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Everything but ASCII letters and digits and characters of other scripts.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def word_hashes(text: Column) -> Column:
    """Hashes of the words of a text, with A-Z as a-z. Null has no words."""
    parts = F.split(F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER), BETWEEN_WORDS)
    return F.transform(F.filter(parts, lambda w: w != ""), lambda w: F.xxhash64(w))


def grams(words: Column, size: int) -> Column:
    """Hashes of all runs of ``size`` words; none if the text is shorter."""
    return F.when(F.size(words) < size, F.array().cast("array<bigint>")).otherwise(
        F.transform(F.sequence(F.lit(0), F.size(words) - size), lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(size)])))


def fingerprints(words: Column) -> Column:
    """Smallest gram hash of every window, each value once; none for texts of fewer than ``SPAN`` words."""
    width = SPAN - GRAM + 1
    return bound_to(grams(words, GRAM), lambda g: F.when(F.size(g) < width, F.array().cast("array<bigint>")).otherwise(
        F.array_distinct(F.transform(F.sequence(F.lit(0), F.size(g) - width), lambda i: F.least(*[F.get(g, i + k) for k in range(width)])))))


def _shared_runs(words: Column, item: Column, shift: Column) -> Column:
    """Runs of words, as half-open ranges in the document, in which item word i equals document word ``shift + i``."""
    least = F.least(F.lit(SPAN), F.size(item))
    differ = F.filter(F.sequence(F.lit(0), F.size(item) - 1),
                      lambda i: (shift + i < 0) | ~F.coalesce(F.get(words, F.greatest(shift + i, F.lit(0))) == F.get(item, i), F.lit(False)))
    ends = F.concat(F.array(F.lit(-1)), differ, F.array(F.size(item)))
    return bound_to(ends, lambda e: F.filter(
        F.transform(F.sequence(F.lit(1), F.size(e) - 1), lambda j: F.struct(
            (shift + F.get(e, j - 1) + 1).alias("start"), (shift + F.get(e, j)).alias("end"))),
        lambda r: r["end"] - r["start"] >= least))


def _anchors(items: DataFrame, short: list[int]) -> DataFrame:
    """Runs of words that lead to the items: ``item_key, size, item_at, probe``.

    An item of at least ``SPAN`` words has its fingerprints, a shorter one all its words as one run.
    """
    chosen = items.select("item_key", F.posexplode(grams(F.col("item_words"), GRAM)).alias("item_at", "probe"), fingerprints(F.col("item_words")).alias("f"))
    found = chosen.where(F.array_contains("f", F.col("probe"))).select("item_key", F.lit(GRAM).alias("size"), "item_at", "probe")
    for n in short:
        found = found.unionByName(items.where(F.size("item_words") == n).select(
            "item_key", F.lit(n).alias("size"), F.lit(0).alias("item_at"), grams(F.col("item_words"), n)[0].alias("probe")))
    return found


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id", text: str = "text",
                   item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """One row per row of ``docs``: ``id, text_hash, n_words, n_hit, items``.

    ``n_hit`` counts the document's words inside shared runs, ``items`` lists the
    ids of the benchmark items concerned in ascending order. Null and empty texts
    have no words and no hits, on either side. Rows that repeat id and text get
    equal results; an empty benchmark leaves all documents clean.
    """
    items = written(benchmark.select(F.col(item_id).alias("item"), word_hashes(F.col(item_text)).alias("item_words"))
                    .where(F.size("item_words") > 0).withColumn("item_key", F.xxhash64("item", "item_words")).distinct(), "benchmark-items")
    short = sorted(r[0] for r in items.where(F.size("item_words") < SPAN).select(F.size("item_words")).distinct().collect())
    anchors = broadcast_if_small(_anchors(items, short))

    # What is compared with the anchors: a document's fingerprints, and all its runs of the lengths that short items have.
    probes = lambda w: F.array_distinct(F.concat(fingerprints(w), *[grams(w, n) for n in short]))
    corpus = written(docs.select(row_key(doc_id, text).alias("key"), bound_to(word_hashes(F.col(text)), lambda w: F.struct(
        F.size(w).alias("n_words"), probes(w).alias("probes"))).alias("found")).select("key.*", "found.*"), "document-fingerprints")
    suspects = corpus.select("id", "text_hash", F.explode("probes").alias("probe")).join(anchors, "probe", "left_semi").select("id", "text_hash").distinct()

    same = lambda a, b: F.col(f"{a}.id").eqNullSafe(F.col(f"{b}.id")) & (F.col(f"{a}.text_hash") == F.col(f"{b}.text_hash"))
    keyed = docs.select(row_key(doc_id, text).alias("key"), F.col(text).alias("text")).select("key.*", "text")
    texts = written(keyed.alias("d").join(suspects.alias("s"), same("d", "s"), "left_semi").dropDuplicates(["id", "text_hash"])
                    .select("id", "text_hash", word_hashes(F.col("text")).alias("words")), "suspect-documents")
    runs_of = lambda n: texts.select("id", "text_hash", F.lit(n).alias("size"), F.posexplode(grams(F.col("words"), n)).alias("doc_at", "probe"))
    there = reduce(DataFrame.unionByName, [runs_of(n) for n in sorted({GRAM, *short})])
    places = there.join(anchors, ["size", "probe"]).select("id", "text_hash", "item_key", (F.col("doc_at") - F.col("item_at")).alias("shift")).distinct()

    aligned = texts.alias("t").join(places.alias("p"), same("t", "p")).join(items, "item_key")
    runs = aligned.select("t.id", "t.text_hash", "item", F.explode(_shared_runs(F.col("words"), F.col("item_words"), F.col("shift"))).alias("run"))
    hits = runs.select("id", "text_hash", "item", F.explode(F.sequence("run.start", F.col("run.end") - 1)).alias("word")).groupBy("id", "text_hash").agg(
        F.countDistinct("word").alias("n_hit"), F.sort_array(F.collect_set("item")).alias("items"))
    return corpus.alias("c").join(hits.alias("h"), same("c", "h"), "left").select(
        "c.id", "c.text_hash", F.col("n_words").cast("long").alias("n_words"), F.coalesce("n_hit", F.lit(0)).alias("n_hit"), "items")


def is_contaminated() -> Column:
    """True if at least one in twenty of a document's words lies in a passage shared with the benchmark."""
    return (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))


def without_contaminated(docs: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows of ``docs`` that are not contaminated, with their columns as they are."""
    key, text_hash = unused_names(docs, "id", "hash")
    bad = benchmark_hits(docs, benchmark, doc_id, text).where(is_contaminated()).select(F.col("id").alias(key), F.col("text_hash").alias(text_hash)).distinct()
    return docs.join(bad, F.col(doc_id).eqNullSafe(F.col(key)) & (F.xxhash64(F.col(text)) == F.col(text_hash)), "left_anti")
