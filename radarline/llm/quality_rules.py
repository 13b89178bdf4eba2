"""Quality rules, applied as a short-circuit cascade in the order that rejects most per unit of cost.

The text statistics behind the rules are plain column expressions over whole
texts. A sample shows how long each rule takes and how many rows it rejects;
the cascade then runs the rule with the most rejections per second first, and a
row that one rule rejects is not shown to the next. The order changes the
time, never the verdict.
"""

from __future__ import annotations

import time
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from radarline.llm.text import unused_names, with_columns_replaced

SPACES = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
WINDOW = 5
SAMPLE_ROWS = 2_000


@dataclass(frozen=True)
class Rule:
    """``rejects`` is a SQL condition over the text and its statistics; null counts as false."""

    name: str
    rejects: str


#: Rules for prose, stated over the columns of ``text_statistics``.
PROSE_RULES = (
    Rule("many_symbols", "n_symbols > 0.1 * word_chars"),
    Rule("many_repeated_lines", "n_dup_lines > 0.3 * n_lines AND n_dup_lines > 2"),
    Rule("long_words", "word_chars > 30 * n_words"),
    Rule("few_letters", "length(regexp_replace(text, '[^\\\\p{L}]', '')) < 0.5 * word_chars"),
    Rule("few_distinct_words", "n_words >= 20 AND size(array_distinct(split(lower(text), '[ \\\\t\\\\n\\\\x0B\\\\f\\\\r]+'))) < 2 * sqrt(n_words)"),
)


def bound_to(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once per row, however often ``use`` refers to it."""
    return F.transform(F.array(value), use)[0]


def words_of(text: Column) -> Column:
    """The words of a text: runs of characters other than ASCII white space. Null has none."""
    parts = F.split(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+")
    return F.filter(parts, lambda w: w != "")


def _covered(starts: Column) -> Column:
    """Words covered by windows that start at the given ascending positions."""
    return bound_to(starts, lambda s: F.when(F.size(s) == 0, F.lit(0)).otherwise(
        F.lit(WINDOW) + F.aggregate(F.sequence(F.lit(1), F.size(s) - 1), F.lit(0), lambda n, i: n + F.when(
            i < F.size(s), F.least(F.lit(WINDOW), F.get(s, i) - F.get(s, i - 1))).otherwise(0))))


def repeated_words(words: Column) -> Column:
    """Number of words inside five-word windows that the text holds at least twice, first occurrences included."""
    def count(w: Column) -> Column:
        hashes = F.when(F.size(w) < WINDOW, F.array().cast("array<bigint>")).otherwise(
            F.transform(F.sequence(F.lit(0), F.size(w) - WINDOW), lambda i: F.xxhash64(*[F.get(w, i + k) for k in range(WINDOW)])))
        return bound_to(hashes, of_hashes)

    def of_hashes(h: Column) -> Column:
        pairs = F.array_sort(F.transform(h, lambda x, i: F.struct(x.alias("h"), i.alias("i"))))
        same = lambda p: F.filter(p, lambda x, i: (x["h"] == F.get(p, i + 1)["h"]) | ((i > 0) & (x["h"] == F.get(p, i - 1)["h"])))
        starts = F.array_sort(F.transform(bound_to(pairs, same), lambda x: x["i"]))
        return F.when(F.size(F.array_distinct(h)) == F.size(h), F.lit(0)).otherwise(_covered(starts))

    return bound_to(words, count)


def text_statistics(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with the statistics ``n_words, word_chars, n_symbols, n_lines, n_dup_lines, n_repeat_words`` (long).

    ``n_lines`` counts lines that hold a word, ``n_dup_lines`` those of them that
    equal an earlier line. A null or empty text has zeros. Columns of these names are replaced.
    """
    t = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(t, "\n", -1), lambda x: F.length(F.translate(x, SPACES, "")) > 0)
    words = words_of(t)
    found = bound_to(F.struct(lines.alias("l"), words.alias("w")), lambda s: F.struct(
        F.size(s["w"]).cast("long").alias("n_words"),
        F.size(s["l"]).cast("long").alias("n_lines"),
        (F.size(s["l"]) - F.size(F.array_distinct(s["l"]))).cast("long").alias("n_dup_lines"),
        repeated_words(s["w"]).cast("long").alias("n_repeat_words")))
    whole, = unused_names(docs, "found")
    return docs.withColumn(whole, found).transform(lambda d: with_columns_replaced(
        d,
        n_words=F.col(f"{whole}.n_words"),
        word_chars=F.length(F.translate(t, SPACES, "")).cast("long"),
        n_symbols=(F.length(t) - F.length(F.translate(t, SYMBOLS, ""))).cast("long"),
        n_lines=F.col(f"{whole}.n_lines"),
        n_dup_lines=F.col(f"{whole}.n_dup_lines"),
        n_repeat_words=F.col(f"{whole}.n_repeat_words")).drop(whole))


@dataclass(frozen=True)
class Measured:
    rule: Rule
    seconds: float
    rejected: float


def measure(rules: tuple[Rule, ...], stats: DataFrame, sample_rows: int = SAMPLE_ROWS) -> list[Measured]:
    """Time and share of rejected rows of each rule on a sample, best ratio first."""
    sample = stats.limit(sample_rows).cache()
    rows = max(1, sample.count())
    found = []
    for rule in rules:
        began = time.perf_counter()
        rejected = sample.where(F.expr(rule.rejects)).count()
        found.append(Measured(rule, time.perf_counter() - began, rejected / rows))
    sample.unpersist()
    return sorted(found, key=lambda m: (-m.rejected / m.seconds, m.seconds))


def apply_rules(stats: DataFrame, ordered: list[Rule]) -> DataFrame:
    """``stats`` with ``passes``: false if any rule rejects the row. Later rules are evaluated only for rows still in."""
    verdict = F.lit(True)
    for rule in reversed(ordered):
        verdict = F.when(F.coalesce(F.expr(rule.rejects), F.lit(False)), F.lit(False)).otherwise(verdict)
    return with_columns_replaced(stats, passes=verdict)


def quality_cascade(docs: DataFrame, rules: tuple[Rule, ...] = PROSE_RULES, text: str = "text") -> DataFrame:
    """All rows of ``docs`` with their text statistics and ``passes``, the joint verdict of ``rules``.

    Repeated rows are judged alike; an empty table gives an empty result.
    """
    stats = text_statistics(docs, text)
    return apply_rules(stats, [m.rule for m in measure(rules, stats)])
