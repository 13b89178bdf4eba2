"""Language-model scores from a probabilistic suffix tree.

The model predicts the next byte of a text (words in lower case with single
blanks between them, then an end mark) from the longest context it has kept, of
up to ``DEPTH`` bytes. A context is kept if its next-byte distribution diverges
from that of the next shorter context by enough to save a set share of the
corpus's code length. That share bounds the number of contexts for any corpus,
so the tree, turned into an automaton with a table row per context, can be
broadcast.

Counts cover all training texts: tasks add up the byte and word counts of as many texts
as fit into their memory, and Spark adds up those sums.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from radarline.llm.text import LOWER_ASCII, groups_of_texts, mix, word_hashes
from radarline.sources.scratch import written

DEPTH = 6
#: A context must save at least this share of a nat for each byte of the corpus, and so many nats for each next byte it has seen.
SHARE = 2e-6
NATS = 1.0
#: Words seen in at least one of so many places are looked up in a broadcast table, which therefore has at most that many rows.
FREQUENT = 1 << 20
END = 10
END_WORD = mix(np.array([END], dtype=np.uint64))
STEPS = 512
#: Counts that a task holds before it hands them on.
HELD = 1_000_000


def _stream(text: str | None) -> bytes:
    """Bytes of a text as the model sees them, without the end mark."""
    return b" ".join((text or "").encode("utf-8", "replace").translate(LOWER_ASCII).replace(b"\0", b"\1").split())


class Tally:
    """Sums of counts by 64-bit key, kept sorted and merged now and then."""

    def __init__(self) -> None:
        self.keys, self.counts, self.size = [], [], 0

    def add(self, keys: np.ndarray, counts: np.ndarray | None = None) -> None:
        keys = np.sort(keys) if counts is None else keys
        first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.empty(0, np.int64)
        self.keys.append(keys[first])
        self.counts.append(np.diff(np.append(first, len(keys))) if counts is None else np.add.reduceat(counts, first) if len(first) else counts)
        self.size += len(first)

    def merge(self) -> tuple[np.ndarray, np.ndarray]:
        keys, counts = np.concatenate([np.empty(0, np.uint64), *self.keys]), np.concatenate([np.empty(0, np.int64), *self.counts])
        order = np.argsort(keys, kind="stable")
        self.__init__()
        self.add(keys[order], counts[order])
        return self.keys[0], self.counts[0]


def count_corpus(docs: DataFrame, text: str = "text") -> DataFrame:
    """``kind, key, n``: counts of byte runs (kind 0: ``DEPTH`` bytes of context and the next) and of words (kind 1)."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tallies = runs, words = Tally(), Tally()

        def handed_on(least: int) -> Iterator[pd.DataFrame]:
            for kind, tally in enumerate(tallies):
                if tally.size > least:
                    keys, counts = tally.merge()
                    tally.__init__()
                    for at in range(0, len(keys), 200_000):
                        yield pd.DataFrame({"kind": kind, "key": keys[at:at + 200_000].view(np.int64), "n": counts[at:at + 200_000]})

        for batch in batches:
            for a, b in groups_of_texts(batch["text"].tolist()):
                texts = batch["text"][a:b].tolist()
                data = b"".join(b"\0" * (DEPTH - 1) + b"\n" + _stream(t) + b"\n" for t in texts) + b"\0"
                x = np.frombuffer(data, dtype=np.uint8).astype(np.uint64)
                keys = np.zeros(len(x) - DEPTH, dtype=np.uint64)
                for k in range(DEPTH + 1):
                    keys = (keys << np.uint64(8)) | x[k:len(x) - DEPTH + k]
                # Neither the padding nor the mark in front of a text is predicted.
                keys = keys[(x[DEPTH:] != 0) & ~((x[DEPTH:] == END) & (x[DEPTH - 1:-1] == 0))]
                runs.add(keys)
                words.add(np.concatenate([word_hashes(texts)[0], np.repeat(END_WORD, len(texts))]))
                yield from handed_on(HELD)
        yield from handed_on(0)

    rows = docs.select(F.col(text).alias("text")).mapInPandas(count, "kind int, key long, n long")
    return written(rows.groupBy("kind", "key").agg(F.sum("n").alias("n")), "corpus-counts")


@dataclass(frozen=True)
class Automaton:
    """For each state and byte class the log10 probability and the next state. State 0 has no context."""

    classes: np.ndarray
    log_probs: np.ndarray
    moves: np.ndarray
    start: int


def grow(counts: DataFrame) -> Automaton:
    """Choose the contexts by their divergence and build the automaton."""
    runs = counts.where("kind = 0").select("key", "n")
    low = lambda size: F.lit((1 << (8 * size)) - 1)
    by_depth = None
    for d in range(DEPTH + 1):
        level = runs.select(F.lit(d).alias("d"), F.col("key").bitwiseAND(low(d + 1)).alias("run"), "n")
        level = level if d == 0 else level.where(F.shiftright("run", 8 * d) != 0)
        by_depth = level if by_depth is None else by_depth.unionByName(level)
    seen = written(by_depth.groupBy("d", "run").agg(F.sum("n").alias("n")).withColumn("context", F.shiftright("run", 8)), "contexts")
    totals = seen.groupBy("d", "context").agg(F.sum("n").alias("total"), F.count(F.lit(1)).alias("nexts"))
    rates = seen.join(totals, ["d", "context"]).withColumn("rate", F.col("n") / F.col("total"))
    shorter = rates.select((F.col("d") + 1).alias("d"), F.col("run").alias("short_run"), F.col("rate").alias("short_rate"))
    drop_oldest = F.expr("run & (shiftleft(1L, 8 * d) - 1)")
    gains = rates.where("d > 0").withColumn("short_run", drop_oldest).join(shorter, ["d", "short_run"]).groupBy("d", "context").agg(
        F.sum(F.col("n") * F.log(F.col("rate") / F.col("short_rate"))).alias("gain"), F.max("nexts").alias("nexts"))
    size = seen.where("d = 0").agg(F.sum("n")).first()[0] or 0
    kept = gains.where((F.col("gain") >= SHARE * size) & (F.col("gain") >= NATS * F.col("nexts"))).select("d", "context").collect()

    # All beginnings and endings of a kept context are states too; then a state and a byte determine the next state.
    states = {(0, 0), (1, END)}
    for d, context in kept:
        for a in range(d):
            for b in range(a + 1, d + 1):
                states.add((b - a, (context >> (8 * a)) & ((1 << (8 * (b - a))) - 1)))
    order = sorted(states)
    index = {s: i for i, s in enumerate(order)}
    wanted = _as_table(seen, order)
    rows = seen.join(F.broadcast(wanted), ["d", "context"]).select("d", "context", F.col("run").bitwiseAND(F.lit(255)).alias("next"), "n").toPandas()

    # Bytes that the corpus lacks share one class.
    present = np.unique(rows["next"].to_numpy(np.int64))
    classes = np.full(256, len(present), np.int64)
    classes[present] = np.arange(len(present))
    width = len(present) + 1
    table = np.zeros((len(order), width))
    at = np.fromiter((index[s] for s in zip(rows["d"], rows["context"])), np.int64, len(rows))
    table[at, classes[rows["next"]]] = rows["n"]
    probs, moves = np.empty_like(table), np.zeros((len(order), width), np.int32)
    children = defaultdict(list)
    for (d, context), i in index.items():
        if d and classes[context & 255] < len(present):
            children[index[d - 1, context >> 8]].append((classes[context & 255], i))
    spare = 256 - len(present)
    probs[0] = (table[0] + 1) / (table[0].sum() + 256)
    probs[0, -1] = 1 / (table[0].sum() + 256) if spare else 0.0
    for i, (d, context) in enumerate(order):
        if d:
            shorter_state = index[d - 1, context & ((1 << (8 * (d - 1))) - 1)]
            nexts = max(1, np.count_nonzero(table[i]))
            probs[i] = (table[i] + nexts * probs[shorter_state]) / (table[i].sum() + nexts)
            moves[i] = moves[shorter_state]
        for c, longer in children[i]:
            moves[i, c] = longer
    return Automaton(classes.astype(np.uint8), np.log10(np.maximum(probs, 1e-300)).astype(np.float32), moves, index[1, END])


def _as_table(seen: DataFrame, states: list[tuple[int, int]]) -> DataFrame:
    """The states as a small table with the types of ``seen``."""
    return seen.sparkSession.createDataFrame(pd.DataFrame(states, columns=["d", "context"])).select(
        F.col("d").cast("int").alias("d"), F.col("context").cast("long").alias("context"))


def log_probabilities(texts: list[str | None], model: Automaton) -> np.ndarray:
    """log10 probability of each text with its end mark.

    The bytes of all texts are cut into rows that are read in step; each row first
    reads the ``DEPTH`` bytes before it, which determine its state.
    """
    streams = [_stream(t) + b"\n" for t in texts]
    codes = model.classes[np.frombuffer(b"\n" * DEPTH + b"".join(streams), dtype=np.uint8)]
    n = len(codes) - DEPTH
    rows = -(-n // STEPS)
    codes = np.concatenate([codes, np.zeros(rows * STEPS - n, np.uint8)])
    windows = np.lib.stride_tricks.as_strided(codes, (rows, STEPS + DEPTH), (STEPS, 1)).T.astype(np.int32, order="C")
    width, log_probs, moves = model.log_probs.shape[1], model.log_probs.ravel(), model.moves.ravel()
    state, out = np.zeros(rows, np.int32), np.empty((STEPS, rows), np.float32)
    for t in range(STEPS + DEPTH):
        place = state * width + windows[t]
        if t >= DEPTH:
            np.take(log_probs, place, out=out[t - DEPTH])
        state = moves[place]
    starts = np.concatenate([[0], np.cumsum([len(s) for s in streams])[:-1]]).astype(np.int64)
    return np.add.reduceat(out.T.ravel()[:n], starts, dtype=np.float64)


def score_texts(docs: DataFrame, counts: DataFrame, model: Automaton, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of ``docs``: ``id, n_tokens, n_known, train_tokens, unigram_score, score``.

    Tokens are the words and one end mark. ``unigram_score`` is the log10
    probability under add-one smoothed word frequencies, ``score`` that of the
    suffix tree. A null text counts as empty. Repeated rows are scored alike.
    """
    words = counts.where("kind = 1").select(F.col("key").alias("word"), "n")
    total, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    bound = total / FREQUENT
    frequent = words.where(F.col("n") >= bound).toPandas()
    keys = frequent["word"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(keys)
    scale = float(np.log10(total + 1.0 * (distinct + 1)))
    values = np.log10(frequent["n"].to_numpy(np.float64)[order] + 1) - scale
    shared = docs.sparkSession.sparkContext.broadcast((model, keys[order], values))

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        automaton, known, log_rates = shared.value
        row = TaskContext.get().partitionId() << 40
        for batch in batches:
            for a, b in groups_of_texts(batch["text"].tolist()):
                texts = batch["text"][a:b].tolist()
                hashes, bounds = word_hashes(texts)
                hashes = np.insert(hashes, bounds[1:], END_WORD[0])
                bounds = bounds + np.arange(len(bounds))
                at = np.minimum(np.searchsorted(known, hashes), max(0, len(known) - 1))
                hit = known[at] == hashes if len(known) else np.zeros(len(hashes), bool)
                rates = np.where(hit, log_rates[at], 0.0) if len(known) else np.zeros(len(hashes))
                yield pd.DataFrame({
                    "id": batch["id"][a:b].to_numpy(), "row": row + np.arange(b - a), "n_tokens": np.diff(bounds),
                    "n_frequent": np.add.reduceat(hit.astype(np.int64), bounds[:-1]), "sum_frequent": np.add.reduceat(rates, bounds[:-1]),
                    "score": log_probabilities(texts, automaton),
                    "others": [hashes[s:e][~hit[s:e]].view(np.int64) for s, e in zip(bounds[:-1], bounds[1:])]})
                row += b - a

    kind = docs.schema[doc_id].dataType.simpleString()
    scored = written(docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text")).mapInPandas(
        score, f"id {kind}, row long, n_tokens long, n_frequent long, sum_frequent double, score double, others array<long>"), "text-scores")
    others = scored.select("row", F.explode("others").alias("word")).join(words.where(F.col("n") < bound), "word", "left").groupBy("row").agg(
        F.count("n").alias("n_rare"), F.sum(F.log10(F.coalesce("n", F.lit(0)) + 1.0) - scale).alias("sum_rare"))
    return scored.drop("others").join(others, "row", "left").select(
        "id", "n_tokens", (F.col("n_frequent") + F.coalesce("n_rare", F.lit(0))).alias("n_known"), F.lit(int(total)).cast("long").alias("train_tokens"),
        (F.col("sum_frequent") + F.coalesce("sum_rare", F.lit(0.0))).alias("unigram_score"), "score")
