"""Repeated lines, near-duplicates and benchmark passages against brute-force versions."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from radarline.llm import decontamination, line_dedup, near_duplicates
from radarline.sources.scratch import written

SPACED = re.compile(r"[^ \t-\r]+")


def _first_of_id(rows):
    return sorted({r[0]: r[1] for r in reversed(rows) if r[0] is not None}.items())


@pytest.mark.parametrize("long_list", [1, line_dedup.LONG_LIST])
def test_repeated_lines(docs, rows, no_docs, monkeypatch, long_list):
    """With short and with long lists of lines by word: the small rows only make lists of a few lines."""
    monkeypatch.setattr(line_dedup, "LONG_LIST", long_list)
    seen, want = [], set()
    for key, text in [(None, r[1]) for r in rows if r[0] is None and r[1]] + _first_of_id(rows):
        for at, line in enumerate((text or "").split("\n")):
            words = set(SPACED.findall(line.lower()))
            if words and any(9 * len(words & s) >= 4 * (len(words) + len(s)) for s in seen):
                want.add((key, at))
            if words:
                seen.append(words)
    got = {(r["id"], r["line_no"]) for r in line_dedup.repeated_lines(docs).collect()}
    assert got == want
    cleaned = line_dedup.without_repeated_lines(docs)
    assert cleaned.columns == docs.columns and cleaned.where("text IS NULL").count() == 2
    assert line_dedup.without_repeated_lines(no_docs).count() == 0


def test_texts_of_lines_stay_out_of_the_merge(spark, monkeypatch):
    """Lines are merged by hash and place; no table between the steps holds their texts."""
    tables = []
    monkeypatch.setattr(line_dedup, "written", lambda df, name: tables.append(df.columns) or written(df, name))
    texts = ["one two three four five six\nother words", "one two three four five six", "ONE two three four five six"]
    found = line_dedup.repeated_lines(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert {(r["id"], r["line_no"]) for r in found.collect()} == {(1, 0), (2, 0)}
    assert tables and not any("content" in columns for columns in tables)


def test_near_duplicates(docs, rows, no_docs):
    sets = {}
    for key, text in _first_of_id(rows):
        words = SPACED.findall((text or "").lower())
        sets[key] = {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    group = {k: k for k in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]):
                old, new = group[b], group[a]
                group = {k: min(old, new) if g in (old, new) else g for k, g in group.items()}
    got = {(r["id"], r["group_id"]) for r in near_duplicates.near_duplicate_groups(docs).collect()}
    assert got == {*group.items(), (None, None)}
    kept = near_duplicates.without_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert {r["doc_id"] for r in kept.collect()} == {g for g in group.values()} | {None}
    assert near_duplicates.near_duplicate_groups(no_docs).count() == 0


@pytest.mark.parametrize("pairs_per_row", [0, near_duplicates.PAIRS_PER_ROW])
def test_documents_that_share_a_passage_without_being_similar(spark, monkeypatch, pairs_per_row):
    """Two thirds of all shingles are common to any two of the first 120 texts, which thus share bands but no link.

    Without any pairs allowed for a row, bands stay open until each of their documents has been compared.
    """
    monkeypatch.setattr(near_duplicates, "PAIRS_PER_ROW", pairs_per_row)
    rng = random.Random(3)
    words = lambda n: [f"w{rng.randrange(10**9)}" for _ in range(n)]
    passage = words(260)
    texts = [" ".join(passage + words(60)) for _ in range(120)]
    texts += [t + " end" for t in texts[:5]]
    bands = near_duplicates._sketches(texts)["bands"]
    sizes = Counter(b for row in bands for b in row).values()
    assert sum(n * (n - 1) for n in sizes if n > 1) > 8 * sum(n for n in sizes if n > 1)
    groups = near_duplicates.near_duplicate_groups(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert {(r["id"], r["group_id"]) for r in groups.collect()} == {(i, i if i < 120 else i - 120) for i in range(125)}


def test_copies_with_many_changes_are_not_compared(spark, monkeypatch):
    """Each of 60 texts has changed a fifth of one original's shingles to some of its own, so no two are similar; only the last two are."""
    compared = []
    verified = near_duplicates._verified
    monkeypatch.setattr(near_duplicates, "_verified", lambda pairs, sets: compared.append(pairs.distinct().count()) or verified(pairs, sets))
    rng = random.Random(8)
    words = lambda n: [f"w{rng.randrange(10**9)}" for _ in range(n)]
    original = words(300)
    texts = [" ".join(original[:240] + words(60)) for _ in range(60)]
    texts.append(texts[-1] + " end")
    groups = near_duplicates.near_duplicate_groups(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert {(r["id"], r["group_id"]) for r in groups.collect()} == {(i, min(i, 59)) for i in range(61)}
    assert sum(compared) == 1


def test_similar_texts_share_a_band_however_often_a_passage_repeats():
    """The passage that only one text of each pair has stands there 50 times; 83 % of all shingles are common."""
    rng = random.Random(4)
    words = lambda n: " ".join(f"w{rng.randrange(10**9)}" for _ in range(n))
    for _ in range(60):
        common = words(200)
        bands = near_duplicates._sketches([common, common + (" " + words(35)) * 50])["bands"]
        assert set(bands[0]) & set(bands[1])


def test_filters_keep_all_pairs_at_the_limit():
    """Sets of 400 shingles, all of which are in another set of 500: a similarity of exactly 4/5."""
    rng = random.Random(6)
    for _ in range(40):
        words = [f"w{rng.randrange(10**9)}" for _ in range(504)]
        a, b = near_duplicates._sketches([" ".join(words[:404]), " ".join(words)]).to_dict("records")
        apart = lambda columns: sum(((a[c] ^ b[c]) & (2**64 - 1)).bit_count() for c in columns)
        assert (a["n"], b["n"]) == (400, 500)
        assert 9 * apart(near_duplicates.ODD) <= 900 and apart(near_duplicates.BITS) <= near_duplicates.DIFFERING


def test_benchmark_passages(spark, docs, rows, no_docs):
    rng, words_of = random.Random(1), lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").lower())
    long = words_of(rows[51][1])
    items = [(1, " ".join(long[40:70])), (2, "Ka, ka; KA"), (3, " ".join(long[200:212])), (4, None), (5, "..."), (6, " ".join(rng.sample(long, 20))),
             (7, " ".join(long[300:312] + ["other"] + long[313:330])), (7, "one")]
    windows = {}
    for key, text in items:
        w = words_of(text)
        for i in range(max(1, len(w) - 12) if w else 0):
            windows.setdefault(tuple(w[i:i + 13]), set()).add(key)
    want = set()
    for key, text, *_ in rows:
        w, hit, found = words_of(text), set(), set()
        for n in {len(x) for x in windows}:
            for i in range(len(w) - n + 1):
                if keys := windows.get(tuple(w[i:i + n])):
                    hit.update(range(i, i + n))
                    found |= keys
        want.add((key, len(w), len(hit), tuple(sorted(found))))
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    got = decontamination.benchmark_hits(docs, benchmark).collect()
    assert {(r["id"], r["n_words"], r["n_hit"], tuple(r["items"] or ())) for r in got} == want and len(got) == len(rows)
    assert decontamination.without_contaminated(docs, benchmark.limit(0)).count() == len(rows)
    assert decontamination.benchmark_hits(no_docs, benchmark).count() == 0
