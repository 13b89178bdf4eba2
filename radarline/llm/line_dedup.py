"""Removal of repeated lines: an exact set-similarity join over the words of lines.

A line is removed if an earlier line, by document id and position, has at least
four fifths of their joint words in common (Jaccard similarity 0.8). Equal lines
are merged first. The words of each remaining line are ordered by rarity; two
similar lines must then share a word in their prefixes, so only prefixes are
joined, and of the shorter line of a pair only about half a prefix. Filters on length, on the position of the shared word and on a 128-bit
digest of the word sets discard pairs that cannot be similar, and the rest is
verified on all words.

Copies of one line with small changes would make every pair of them a candidate.
So where many lines share a prefix word, each is compared with the first of them,
if it can resemble that one, and only otherwise with the whole list. Lines that
turn out to differ from those first lines are compared with the whole lists
afterwards.

All steps are DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from radarline.llm.quality_rules import bound_to
from radarline.llm.text import row_key, small_to_all, unused_names
from radarline.operators.sizing import broadcast_if_small
from radarline.sources.scratch import written

#: Word frequencies are kept for so many groups of words.
GROUPS = 1 << 18
PLACE = ("id", "text_hash", "line_no")
#: Which of two distinct lines came first.
ORDER = ("id", "line_no", "line")
#: In a longer list of lines that share a word, lines are compared with the first one before all others.
LONG_LIST = 1000
HAS_WORD = r"[^\x20\x09-\x0D]"


def split_words(text: Column) -> Column:
    """Words of ``text`` in lower case, with an empty one for each further white space. One space as the separator needs no pattern."""
    for c in "\t\n\v\f\r":
        text = F.replace(text, F.lit(c), F.lit(" "))
    return F.split(F.lower(text), " ")


def frequency_classes(docs: DataFrame, text: str) -> Column:
    """For each group of words a number that is larger for words seen more often in all of ``docs``, as a constant array."""
    words = docs.select(F.explode(split_words(F.col(text))).alias("w")).where("w <> ''")
    counts = words.groupBy(F.xxhash64("w").bitwiseAND(F.lit(GROUPS - 1)).alias("g")).agg(F.count(F.lit(1)).alias("n"))
    classes = [0] * GROUPS
    for row in counts.collect():  # at most GROUPS rows
        classes[row["g"]] = min(60, int(row["n"]).bit_length())
    return F.split(F.lit(",".join(map(str, classes))), ",").cast("array<bigint>")


def word_set(line: Column, classes: Column) -> Column:
    """Distinct words of a line as ascending numbers: the frequency class in front of 57 bits of the word's hash."""
    hashes = F.transform(F.array_remove(split_words(line), ""), lambda w: F.xxhash64(w))
    number = lambda h: F.shiftleft(F.coalesce(F.get(classes, h.bitwiseAND(F.lit(GROUPS - 1)).cast("int")), F.lit(0).cast("bigint")), 57).bitwiseOR(F.shiftrightunsigned(h, 7))
    return F.sort_array(F.transform(F.array_distinct(hashes), number))


def _signed(words: Column) -> Column:
    """What finds and filters a line's partners: number of words, 128-bit digest of the set, and its rarest words."""
    n = F.size(words)
    bit = lambda w: F.call_function("shiftleft", F.lit(1).cast("bigint"), w.bitwiseAND(F.lit(63)).cast("int"))
    half = lambda at: F.aggregate(words, F.lit(0).cast("bigint"), lambda d, w: F.when(w.bitwiseAND(F.lit(64)) == at, d.bitwiseXOR(bit(w))).otherwise(d))
    return F.struct(n.alias("n"), half(0).alias("low"), half(64).alias("high"), F.slice(words, F.lit(1), n - F.ceil(n * 4 / 5).cast("int") + 1).alias("prefix"))


def _prefixes(lines: DataFrame, *more: str) -> DataFrame:
    """A row for each word in a line's prefix, with what the filters need."""
    return lines.select("line", "n", "low", "high", *more, F.posexplode("prefix").alias("at", "word"))


def _can_match(a: str, b: str) -> Column:
    """False if lines ``a`` and ``b`` cannot reach the similarity, given that the word at hand is the first one they share."""
    na, nb = F.col(f"{a}n"), F.col(f"{b}n")
    most = F.least(na - F.col(f"{a}at"), nb - F.col(f"{b}at"))
    apart = lambda half: F.bit_count(F.col(f"{a}{half}").bitwiseXOR(F.col(f"{b}{half}")))
    return ((5 * na >= 4 * nb) & (5 * nb >= 4 * na) & (9 * most >= 4 * (na + nb))
            & (9 * (apart("low") + apart("high")) <= na + nb))


def _similar(pairs: DataFrame, distinct: DataFrame, lines: DataFrame) -> DataFrame:
    """``later``: the later line of each pair ``a, b`` whose word sets are similar. Only ``lines`` that occur in a pair are taken apart again."""
    near = written(pairs.select(F.explode(F.array("a", "b")).alias("line")).distinct(), "candidate-lines")
    places = written(distinct.select("line", F.struct(*PLACE).alias("first")).join(small_to_all(near), "line", "left_semi"), "candidate-places")
    words = F.transform(F.array_remove(split_words(F.col("content")), ""), lambda w: F.xxhash64(w))
    texts = lines.withColumn("line", F.xxhash64("content")).join(small_to_all(places), "line").where(F.struct(*PLACE).eqNullSafe(F.col("first")))
    sets = texts.select("line", F.struct(*ORDER).alias("place"), F.array_distinct(words).alias("words"))
    sets = written(sets.dropDuplicates(["line"]), "candidate-words")
    common = F.size(F.array_intersect("x.words", "y.words"))
    later = F.when(F.col("x.place") > F.col("y.place"), F.col("a")).otherwise(F.col("b"))
    return (small_to_all(pairs).join(sets.alias("x"), F.col("a") == F.col("x.line")).join(sets.alias("y"), F.col("b") == F.col("y.line"))
            .where(9 * common >= 4 * (F.size("x.words") + F.size("y.words"))).select(later.alias("later")).distinct())


def _distinct_lines(lines: DataFrame, classes: Column) -> DataFrame:
    """``line`` (a hash), the place where it stands first, ``copies``, and what finds its partners. The texts themselves are not moved."""
    places = lines.select(*PLACE, F.xxhash64("content").alias("line"))
    repeated = places.groupBy("line").agg(F.min(F.struct("id", "line_no", "text_hash")).alias("first"), F.count(F.lit(1)).alias("copies")).where("copies > 1")
    signed = lines.select(*PLACE, F.xxhash64("content").alias("line"), bound_to(word_set(F.col("content"), classes), _signed).alias("s"))
    firsts = signed.select(*PLACE, "line", "s.*").join(small_to_all(written(repeated, "repeated-lines")), "line", "left").where(
        F.col("first").isNull() | F.struct("id", "line_no", "text_hash").eqNullSafe(F.col("first"))).drop("first")
    firsts = written(firsts, "distinct-lines")
    # A document that is there twice has its first places twice.
    again = written(firsts.where("copies > 1").dropDuplicates(["line"]), "distinct-lines")
    return firsts.where("copies IS NULL").withColumn("copies", F.lit(1).cast("bigint")).unionByName(again)


def _pairs(longer: DataFrame, shorter: DataFrame) -> DataFrame:
    """Pairs of a line and a shorter one that share a prefix word and can match.

    Similar lines have at least 4/9 of their joint words in common, so 8/9 of the
    shorter one: one of its first words up to the remaining ninth is shared.
    """
    starts = shorter.where(F.expr("at <= n - ceil(n * 8 / 9)"))
    is_shorter = (F.col("b.n") < F.col("a.n")) | ((F.col("b.n") == F.col("a.n")) & (F.col("b.line") < F.col("a.line")))
    found = longer.alias("a").join(starts.alias("b"), (F.col("a.word") == F.col("b.word")) & is_shorter & _can_match("a.", "b."))
    return found.select(F.least("a.line", "b.line").alias("a"), F.greatest("a.line", "b.line").alias("b"))


def repeated_lines(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per line to remove: ``id, text_hash, line_no`` (from 0).

    Words are separated by ASCII white space and compared in lower case. Lines
    without a word stay, and so do all lines of null and empty texts. Rows that
    repeat id and text count as one document; a null id comes first.
    """
    # The key is made before the lines are taken apart, so that a text is hashed once and not for each line.
    keyed = docs.select(row_key(doc_id, text).alias("key"), F.split(F.col(text), "\n", -1).alias("contents"))
    lines = keyed.select("key", F.posexplode("contents").alias("line_no", "content")).where(F.col("content").rlike(HAS_WORD)).select("key.*", "line_no", "content")
    classes = frequency_classes(docs, text)
    distinct = _distinct_lines(lines, classes)

    rows = _prefixes(distinct)
    long_lists = small_to_all(written(rows.groupBy("word").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > LONG_LIST).select("word"), "long-lists"))
    short = rows.join(long_lists, "word", "left_anti")
    own = F.struct("line", "n", "at", "low", "high")
    listed = _prefixes(distinct, "id", "line_no").join(long_lists, "word", "left_semi").withColumn("head", F.first(own).over(Window.partitionBy("word").orderBy(*ORDER)))
    listed = written(listed.withColumn("near_head", F.coalesce(_can_match("", "head."), F.lit(False))), "long-list-rows")
    is_head = F.col("line") == F.col("head.line")
    to_head = written(listed.where(F.col("near_head") & ~is_head).select(
        F.col("line").alias("follower"), F.least("line", "head.line").alias("a"), F.greatest("line", "head.line").alias("b")).distinct(), "first-line-pairs")
    apart, others = listed.where(~F.col("near_head") & ~is_head), listed.where(F.col("near_head") | is_head)
    pairs = _pairs(short, short).unionByName(_pairs(apart, listed)).unionByName(_pairs(others, apart)).unionByName(to_head.select("a", "b"))
    pairs = written(pairs.distinct(), "line-pairs")
    found = written(_similar(pairs, distinct, lines), "similar-lines")
    # Lines that only looked like the first of a list may still resemble another line in it.
    open_lines = written(to_head.select(F.col("follower").alias("line")).distinct().join(found, F.col("line") == F.col("later"), "left_anti"), "open-lines")
    again = small_to_all(written(_prefixes(distinct.join(small_to_all(open_lines), "line", "left_semi")), "open-prefixes"))
    rest = written(_pairs(again, rows).unionByName(_pairs(rows, again)).distinct().join(pairs, ["a", "b"], "left_anti"), "line-pairs")

    removed = found.unionByName(_similar(rest, distinct, lines)).distinct().withColumnRenamed("later", "line").withColumn("removed", F.lit(True))
    verdict = distinct.select("line", "copies", F.struct(*PLACE).alias("first")).join(removed, "line", "left").where("removed OR copies > 1")
    return lines.select(*PLACE, F.xxhash64("content").alias("line")).join(verdict, "line").where(
        F.col("removed") | ~F.struct(*PLACE).eqNullSafe(F.col("first"))).select(*PLACE).distinct()


def removed_by_document(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``id, text_hash, removed``: the numbers of the lines to remove, for documents that have any."""
    return repeated_lines(docs, doc_id, text).groupBy("id", "text_hash").agg(F.sort_array(F.collect_list("line_no")).alias("removed"))


def without_repeated_lines(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` without the lines that repeat earlier ones; documents left without any word are dropped.

    Other columns stay as they are. Documents that had no word before are kept.
    """
    key, text_hash, removed = unused_names(docs, "id", "hash", "removed")
    found = written(removed_by_document(docs, doc_id, text).select(F.col("id").alias(key), F.col("text_hash").alias(text_hash), F.col("removed").alias(removed)), "removed-lines")
    joined = docs.join(found, F.col(doc_id).eqNullSafe(F.col(key)) & (F.xxhash64(F.col(text)) == F.col(text_hash)), "left")
    kept = F.array_join(F.filter(F.split(F.col(text), "\n", -1), lambda line, i: ~F.array_contains(removed, i)), "\n")
    cleaned = joined.withColumn(text, F.when(F.col(removed).isNull(), F.col(text)).otherwise(kept))
    return cleaned.where(F.col(removed).isNull() | F.col(text).rlike(HAS_WORD)).select(*[F.col(f"`{c}`") for c in docs.columns])
