"""Personal data in texts: exact patterns, joined by a semi-Markov conditional random field.

The patterns find well-formed e-mail addresses, IP addresses, card and phone
numbers. The random field adds what no fixed pattern covers, such as keys and
passwords. It scores whole candidate spans (their shape, checksums, the word in
front), and a dynamic program over spans of bounded length and whole words
chooses borders and kinds of all spans of a passage together. It learns from the
patterns' own finds and from credentials told by their form or by the word in
front, in a bounded sample of texts in which every kind has its share.

Only passages with a digit or an @ can hold such data; all other characters
count as outside, whatever the weights. Texts are searched whole.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from radarline.llm.text import unused_names, with_columns_replaced

KINDS = ("email", "ip", "card", "phone", "secret")
Span = tuple[str, int, int]

LOCAL_PART = re.compile(r"[A-Za-z0-9._%+-]")
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]+\.[0-9]+\.[0-9]+")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
#: Credentials that the random field learns from: of a known form, or long words with letters and digits that are assigned to a telling name.
KNOWN_SECRET = re.compile(r"AKIA[0-9A-Z]{16}|(?<=password=)[0-9a-f]{8,}")
NAMED_SECRET = re.compile(r"""(?i:token|key|secret|password)["']?\s{0,3}[=:]\s{0,3}["']?((?=[A-Za-z_+/-]*[0-9])(?=[0-9_+/-]*[A-Za-z])[A-Za-z0-9]+(?:[_+/-]+[A-Za-z0-9]+)*)""")
NAMED_LENGTH = 16

#: Longest span in tokens (whole words can be longer), sample of texts for fitting, and distinct passages fitted on: without personal data, and with each kind.
LONGEST = 16
SAMPLE_ROWS = 20_000
PASSAGES = 400
PASSAGES_OF_KIND = 100
TOKEN = re.compile(r"[A-Za-z]+|[0-9]+|[^A-Za-z0-9]")
WORD = re.compile(r"[A-Za-z0-9]+(?:[_+/-]+[A-Za-z0-9]+)*")


def passes_luhn(digits: str) -> bool:
    total = 0
    for i, c in enumerate(reversed(digits)):
        d = int(c) * (1 + i % 2)
        total += d - 9 * (d > 9)
    return total % 10 == 0


def _digits(s: str) -> str:
    return re.sub("[^0-9]", "", s)


def is_card(s: str) -> bool:
    d = _digits(s)
    return 14 <= len(d) <= 19 and passes_luhn(d)


def is_ip(s: str) -> bool:
    return all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in s.split("."))


def is_phone(s: str) -> bool:
    return 10 <= len(_digits(s)) <= 15


def _emails(text: str) -> Iterator[Span]:
    """Leftmost matches that do not overlap; each starts as far left of its @ as the local part reaches."""
    end, at = 0, text.find("@")
    while at >= 0:
        if at >= end and (domain := DOMAIN.match(text, at)):
            start = at
            while start > end and LOCAL_PART.match(text, start - 1):
                start -= 1
            if start < at:
                end = domain.end()
                yield "email", start, end
        at = text.find("@", at + 1)


def pattern_spans(text: str) -> list[Span]:
    """Well-formed spans of the first four kinds, by start and then kind."""
    found = list(_emails(text))
    for kind, pattern, valid in (("ip", IP, is_ip), ("card", CARD, is_card), ("phone", PHONE, is_phone)):
        found += [(kind, m.start(), m.end()) for m in pattern.finditer(text) if valid(m[0])]
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


def known_spans(text: str, start: int, end: int) -> set[Span]:
    """What the random field is to find in a passage: spans of the patterns and known credentials, without overlaps."""
    known = [("secret", m.start(), m.end()) for m in KNOWN_SECRET.finditer(text)]
    known += [("secret", *m.span(1)) for m in NAMED_SECRET.finditer(text) if len(m[1]) >= NAMED_LENGTH]
    gold, taken = set(), 0
    for s in sorted([*pattern_spans(text), *known], key=lambda s: (s[1], -s[2])):
        if s[1] >= max(taken, start) and s[2] <= end:
            gold.add(s)
            taken = s[2]
    return gold


def passages(text: str) -> Iterator[tuple[int, int]]:
    """Ranges of neighbouring words that each hold a digit or an @."""
    start = end = -1
    for m in re.finditer(r"[0-9@]", text):
        if m.start() < end:
            continue
        a = m.start()
        while a > max(end, 0) and not text[a - 1].isspace():
            a -= 1
        stop = re.compile(r"\s").search(text, m.start())
        b = stop.start() if stop else len(text)
        if start >= 0 and a == end + 1 and text[end] == " ":
            end = b
            continue
        if start >= 0:
            yield start, end
        start, end = a, b
    if start >= 0:
        yield start, end


def _shape(s: str) -> str:
    return re.sub("[0-9]+", "9", re.sub("[a-z]+", "a", re.sub("[A-Z]+", "A", s)))


def _features(s: str, before: str, after: str) -> list[str]:
    """Properties of a whole candidate span and its neighbourhood."""
    digits, letters = sum(c.isdigit() for c in s), sum(c.isalpha() for c in s)
    # Words of letters and digits have weights of their own, so that keys do not make long numbers look like keys.
    mixed = s.isalnum() and digits > 0 and letters > 0
    out = [f"span={mixed}", f"digits={mixed}{min(digits, 20)}", f"whole={mixed}{not before[-1:].isalnum() and not after[:1].isalnum()}"]
    if mixed:
        out += [f"mixed={min(len(s) // 4, 8)}", f"case={s.isupper()}{s.islower()}", f"cue={(re.findall(r'[A-Za-z]+', before[-24:]) or [''])[-1].lower()}"]
    else:
        out.append("shape=" + _shape(s)[:24])
    if digits >= 4:
        out += [f"valid={k}" for k, ok in (
            ("card", CARD.fullmatch(s) and is_card(s)), ("ip", IP.fullmatch(s) and is_ip(s)), ("phone", PHONE.fullmatch(s) and is_phone(s))) if ok]
    return out


class SpanField:
    """Semi-Markov conditional random field; characters outside all spans score zero."""

    def __init__(self) -> None:
        self.weights: dict[tuple[str, str], float] = defaultdict(float)

    @staticmethod
    def candidates(text: str, start: int, end: int) -> tuple[list[int], list[tuple[int, int, list[str]]]]:
        """Token borders of a passage, and its possible spans as token numbers with their features."""
        tokens = list(TOKEN.finditer(text, start, end))
        borders = [t.start() for t in tokens] + [end]
        able = [t[0].isalnum() for t in tokens]
        spans = []
        number = {b: i for i, b in enumerate(borders)}
        words = {number[m.start()]: number[m.end()] for m in WORD.finditer(text, start, end)}
        for i, first in enumerate(tokens):
            if not (able[i] or first[0] in "+("):
                continue
            near = min(len(tokens), i + LONGEST)
            for j in [*range(i, near), *([words[i] - 1] if words.get(i, 0) > near else [])]:
                s = text[borders[i]:borders[j + 1]]
                if able[j] and len(s) >= 6 and any(c in "0123456789@" for c in s):
                    spans.append((i, j + 1, _features(s, text[max(0, borders[i] - 32):borders[i]], text[borders[j + 1]:borders[j + 1] + 1])))
        return borders, spans

    def scores(self, features: list[str]) -> list[float]:
        return [sum(self.weights.get((k, f), 0.0) for f in features) for k in KINDS]

    def _step(self, borders: list[int], spans: list[tuple[int, int, list[str]]], gold: set[Span], rate: float) -> None:
        """One gradient step on the log-likelihood of the given spans."""
        n = len(borders) - 1
        scored = [(i, j, f, self.scores(f)) for i, j, f in spans]
        ahead, back = [0.0] + [-math.inf] * n, [-math.inf] * n + [0.0]
        ending, starting = defaultdict(list), defaultdict(list)
        for s in scored:
            ending[s[1]].append(s)
            starting[s[0]].append(s)
        for t in range(1, n + 1):
            ahead[t] = float(np.logaddexp.reduce([ahead[t - 1], *(ahead[i] + x for i, _, _, sc in ending[t] for x in sc)]))
        for t in range(n - 1, -1, -1):
            back[t] = float(np.logaddexp.reduce([back[t + 1], *(back[j] + x for _, j, _, sc in starting[t] for x in sc)]))
        for i, j, features, sc in scored:
            for kind, x in zip(KINDS, sc):
                error = ((kind, borders[i], borders[j]) in gold) - math.exp(ahead[i] + x + back[j] - ahead[n])
                if abs(error) > 1e-4:
                    for f in features:
                        self.weights[kind, f] += rate * (error - 1e-3 * self.weights[kind, f])

    def fit(self, examples: list[tuple[str, int, int]], epochs: int = 8) -> SpanField:
        """Learn from passages, given as texts with ranges, and the spans known in them."""
        prepared = [(*self.candidates(text, start, end), known_spans(text, start, end)) for text, start, end in examples]
        for epoch in range(epochs):
            for borders, spans, gold in prepared:
                self._step(borders, spans, gold, 0.3 / (1 + epoch))
        self.weights = dict(self.weights)
        return self

    def best_spans(self, text: str, start: int, end: int) -> list[Span]:
        """The jointly best spans of a passage."""
        borders, spans = self.candidates(text, start, end)
        ending = defaultdict(list)
        for i, j, features in spans:
            sc = self.scores(features)
            k = max(range(len(KINDS)), key=sc.__getitem__)
            if sc[k] > 0:
                ending[j].append((i, KINDS[k], sc[k]))
        best, choice = [0.0], [None]
        for t in range(1, len(borders)):
            top, how = best[t - 1], None
            for i, kind, score in ending[t]:
                if best[i] + score > top:
                    top, how = best[i] + score, (i, kind)
            best.append(top)
            choice.append(how)
        out, t = [], len(borders) - 1
        while t > 0:
            if choice[t] is None:
                t -= 1
            else:
                i, kind = choice[t]
                out.append((kind, borders[i], borders[t]))
                t = i
        return out[::-1]


def all_spans(text: str, field: SpanField) -> tuple[list[Span], list[Span]]:
    """The patterns' spans, and these together with the field's spans that do not overlap them."""
    base = pattern_spans(text)
    added, k = [], 0
    for a, b in passages(text):
        while k < len(base) and base[k][2] <= a:
            k += 1
        near = []
        for s in base[k:]:
            if s[1] >= b:
                break
            near.append(s)
        added += [s for s in field.best_spans(text, a, b) if all(s[2] <= o[1] or o[2] <= s[1] for o in near)]
    return base, sorted([*base, *added], key=lambda s: (s[1], KINDS.index(s[0])))


def fit(docs: DataFrame, text: str = "text") -> SpanField:
    """Learn from passages in about ``SAMPLE_ROWS`` texts, one for each shape: the most frequent ones of each kind and of those without personal data."""
    texts = docs.select(F.col(text).alias("text")).where(F.col("text").rlike("[0-9@]"))
    share = min(1.0, SAMPLE_ROWS / max(1, docs.count()))

    def cut_out(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = {}
            for t in batch["text"]:
                for a, b in passages(t):
                    if b - a <= 200:
                        example = (t[max(0, a - 32):b + 1], min(a, 32), min(a, 32) + b - a)
                        for kind in {s[0] for s in known_spans(*example)} or {""}:
                            rows.setdefault((kind, _shape(t[a:b])), example)
            yield pd.DataFrame([(*k, *v) for k, v in rows.items()], columns=["kind", "shape", "text", "start", "end"])

    sample = texts.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < share * 1_000_000)
    shapes = sample.mapInPandas(cut_out, "kind string, shape string, text string, start int, end int").groupBy("kind", "shape").agg(
        F.min(F.struct("text", "start", "end")).alias("e"), F.count(F.lit(1)).alias("n"))
    place = F.row_number().over(Window.partitionBy("kind").orderBy(F.desc("n"), "shape"))
    found = shapes.withColumn("place", place).where(F.col("place") <= PASSAGES).where((F.col("kind") == "") | (F.col("place") <= PASSAGES_OF_KIND)).orderBy(
        "place", "kind").select("e.*").collect()
    return SpanField().fit(list(dict.fromkeys((r["text"], r["start"], r["end"]) for r in found)))


def find_personal_data(docs: DataFrame, field: SpanField, text: str = "text") -> DataFrame:
    """All rows and columns of ``docs`` with ``pattern_spans`` and ``spans``: arrays of kind, start and end (exclusive).

    Positions count code points. A null or empty text has no spans. Columns of
    these names are replaced; an empty table gives an empty result.
    """
    shared = docs.sparkSession.sparkContext.broadcast(field)
    spans = "array<struct<kind:string,start:long,end:long>>"

    @F.pandas_udf(f"pattern_spans {spans}, spans {spans}")
    def search(texts: pd.Series) -> pd.DataFrame:
        rows = [all_spans(t, shared.value) if t else ([], []) for t in texts]
        named = lambda found: [{"kind": k, "start": a, "end": b} for k, a, b in found]
        return pd.DataFrame({"pattern_spans": [named(r[0]) for r in rows], "spans": [named(r[1]) for r in rows]})

    found, = unused_names(docs, "found")
    return docs.withColumn(found, search(F.col(text))).transform(lambda d: with_columns_replaced(
        d, pattern_spans=F.col(f"{found}.pattern_spans"), spans=F.col(f"{found}.spans")).drop(found))
