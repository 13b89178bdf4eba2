"""Whitened embeddings, dataset manifest and similarity join against brute-force versions."""

from __future__ import annotations

import hashlib
import math
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from radarline.llm import manifest, similarity_join, whitening
from radarline.sources.scratch import written

SPACED = re.compile(r"[^ \t-\r]+")


@pytest.fixture(scope="module")
def vectors():
    rng = np.random.default_rng(1)
    out = [(i, [float(v) for v in row], "taken") for i, row in enumerate(rng.normal(size=(60, 5)) * [3, 2, 1, 0.5, 0.1])]
    out += [out[3]] * 20 + [(None, out[4][1], None)]
    return out, [(100, None, "x"), (101, [1.0, None, 1.0, 1.0, 1.0], "x"), (102, [math.nan] * 5, "x"), (103, [math.inf] * 5, "x"), (104, [], "x"), (105, [1.0], "x")]


def test_whitening(spark, vectors):
    """Copies count, unusable vectors have no row, and other columns may be called like the operator's own."""
    usable, others = vectors
    df = spark.createDataFrame(usable + others, "vec_id long, embedding array<double>, copies string").repartition(3)
    got = whitening.whitened_embeddings(df, components=4).collect()
    x = np.array([[math.floor(1024 * c) + 100_000 for c in v] for _, v, _ in usable])
    n, total = len(x), [int(s) for s in x.sum(axis=0)]
    values, axes = np.linalg.eigh(np.cov(x.T, bias=True))
    want = {}
    for (key, _, _), row in zip(usable, x):
        apart = sum((n * int(c) - s) ** 2 for c, s in zip(row, total))
        want[key] = (apart, [abs((row - x.mean(axis=0)) @ axes[:, -k]) / math.sqrt(values[-k]) for k in range(1, 5)])
    assert len(got) == 4 * n and {r["id"] for r in got} == set(want)
    for r in got:
        apart, whitened = want[r["id"]]
        assert (r["n"], r["deviation"]) == (n, apart)
        assert abs(r["whitened"]) == pytest.approx(whitened[r["component"] - 1], abs=1e-8)
        assert r["explained"] == pytest.approx(values[-r["component"]] / values.sum()) and r["identity_error"] < 1e-9


def test_whitening_without_variance(spark, vectors):
    same = spark.createDataFrame([(1, [2.0, 3.0]), (2, [2.0, 3.0])], "vec_id long, embedding array<double>")
    assert {(r["deviation"], r["whitened"], r["explained"], r["identity_error"]) for r in whitening.whitened_embeddings(same).collect()} == {(0, 0.0, 0.0, 0.0)}
    unusable = spark.createDataFrame(vectors[1][:5], "vec_id long, embedding array<double>, x string")
    assert whitening.whitened_embeddings(unusable).count() == 0


def test_squared_distances_beyond_64_bits():
    model = whitening.Whitening(10**9, np.array([0, 0]), np.eye(2), np.ones(2), 2.0)
    assert whitening._squared_distances(np.array([[10**5, 1]]), model) == [10**28 + 10**18]


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def grown(nodes: list[str]) -> tuple[str, list[list[str]]]:
    """Root of a list of nodes, and for each the digests beside its path."""
    below, beside = [[i] for i in range(len(nodes))], [[] for _ in nodes]
    while len(nodes) > 1:
        runs = [range(i, min(i + 3, len(nodes))) for i in range(0, len(nodes), 3)]
        for run in runs:
            for k in run:
                for leaf in below[k]:
                    beside[leaf] += [nodes[j] for j in run if j != k]
        below, nodes = [[leaf for k in run for leaf in below[k]] for run in runs], [digest("".join(nodes[k] for k in run)) for run in runs]
    return nodes[0], beside


@pytest.mark.parametrize("levels", [1, 2, 6])
def test_manifest(spark, levels):
    """Small blocks make several tiers; groups of many sizes, a null and an empty one among them."""
    sizes = {None: 2, "": 1, "a": 40, "b": 9, "é": 10, "z": 3, "B": 28}
    rows = [(g, i * 7 % 101, digest(f"{g}{i}"), "taken") for g, n in sizes.items() for i in range(n)]
    leaves = spark.createDataFrame(rows, "source string, doc_id long, leaf string, root string").repartition(5)
    got = manifest.manifest(leaves, "leaf", "source", "doc_id", levels).select(
        "source", "doc_id", "subroot", "root", manifest.siblings(F.col("witness")).alias("beside"), manifest.folded_root(F.col("leaf"), F.col("witness")).alias("folded")).collect()
    groups = sorted(sizes, key=lambda g: (g is not None, (g or "").encode()))
    members = {g: sorted((i, d) for s, i, d, _ in rows if s == g) for g in groups}
    trees = {g: grown([d for _, d in members[g]]) for g in groups}
    root, above = grown([trees[g][0] for g in groups])
    want = {(g, i): (trees[g][0], root, "".join(trees[g][1][k] + above[at]), root) for at, g in enumerate(groups) for k, (i, _) in enumerate(members[g])}
    assert {(r["source"], r["doc_id"]): tuple(r)[2:] for r in got} == want and len(got) == len(rows)


def test_manifest_of_repeated_and_no_rows(spark):
    kind = "source string, doc_id long, leaf string"
    twice = spark.createDataFrame([("a", 1, digest("x")), ("a", 1, digest("x")), ("a", None, digest("y"))], kind)
    listed = manifest.manifest(twice, "leaf", "source", "doc_id")
    assert {r["root"] for r in listed.collect()} == {digest(digest("y") + 2 * digest("x"))} and listed.count() == 3
    assert manifest.manifest(spark.createDataFrame([], kind), "leaf", "source", "doc_id").count() == 0


def test_row_digest(spark):
    """Values are delimited by their length in bytes, and null differs from a dash."""
    row = spark.createDataFrame([(7, "é\n", None, "-")], "a long, b string, c string, d string")
    assert row.select(manifest.row_digest(["a", "b", "c", "d"])).first()[0] == digest("1:73:é\n-1:-")


def test_similarity_join(spark, docs, rows, no_docs):
    """All pairs of rows by the definition, with groups of near copies of which not all are similar to each other."""
    base = [f"w{i}" for i in range(60)]
    chains = [(1000 + k * 100 + i, " ".join(w if not i <= at // 2 < i + k else "x" + str(i) for at, w in enumerate(base)), None, None, None) for k in range(3) for i in range(25)]
    every = rows + chains
    sets = []
    for key, text, *_ in every:
        words = SPACED.findall((text or "").lower())
        sets.append({tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    component = [key for key, *_ in every]
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(sets):
            for j, b in enumerate(sets[:i]):
                if a and b and component[i] != component[j] and None not in (every[i][0], every[j][0]) and 100 * len(a & b) >= 80 * len(a | b):
                    component[i] = component[j] = min(component[i], component[j])
                    changed = True
    want = sorted(((key, len(s), c) for (key, *_), s, c in zip(every, sets, component)), key=repr)
    df = docs.unionByName(spark.createDataFrame(chains, docs.schema))
    assert sorted(map(tuple, similarity_join.similar_documents(df).collect()), key=repr) == want
    assert similarity_join.similar_documents(no_docs).count() == 0


def test_copies_with_many_changes_are_not_paired(spark, monkeypatch):
    """Each of 60 texts has changed a fifth of one original's shingles to some of its own, so no two are similar; only the last two are.

    The filters let all shingles pass, as on a corpus with far more shingles than bits.
    """
    compared = []

    def keep(df, name):
        table = written(df, name)
        compared.append(table.count() if name == "candidate-pairs" else 0)
        return table

    monkeypatch.setattr(similarity_join, "written", keep)
    monkeypatch.setattr(similarity_join, "shingle_levels", lambda docs: np.full(similarity_join.BITS >> 2, 255, np.uint8))
    rng = random.Random(8)
    words = lambda n: [f"w{rng.randrange(10**9)}" for _ in range(n)]
    original = words(300)
    texts = [" ".join(original[:240] + words(60)) for _ in range(60)]
    texts.append(texts[-1] + " end")
    found = similarity_join.similar_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert {(r["id"], r["component_id"]) for r in found.collect()} == {(i, min(i, 59)) for i in range(61)}
    assert sum(compared) == 1
