"""Packing of documents into training sequences by cutting-stock column generation.

A document's tokens are cut once into whole units of ``UNIT`` tokens (in pieces
of at most one sequence) and a tail shorter than a unit. Both kinds of pieces
then come in few sizes, so a histogram describes any corpus. For each kind a
linear program over filling patterns finds how often each pattern is used;
a knapsack dynamic program prices new patterns. The rounded patterns give every
rank within a size its sequence and offset by arithmetic, so pieces are placed
where they lie and only the histogram passes through the driver.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import cache
from itertools import chain

import numpy as np
import pandas as pd
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer, pre_tokenizers

from radarline.llm.text import LOWER_ASCII, groups_of_texts
from radarline.sources.scratch import written

LENGTH = 4096
UNIT = 64
#: Bytes of words and their tokens that a worker remembers, and what a word takes besides its letters and tokens.
REMEMBERED, PER_WORD = 64_000_000, 180
#: The linear program ends when its number of sequences is at most this share above the least possible.
GAP = 1e-4


#: A-Z as a-z, and every common white space as a blank.
PLAIN = LOWER_ASCII.translate(bytes.maketrans(b"\n\t\r", b"   "))


class WordNumbers(dict):
    """Numbers words in the order in which they are first looked up; ``new`` has those without tokens yet."""

    def __init__(self, words: list[str]):
        super().__init__(zip(words, range(len(words))))
        self.new: list[str] = []

    def __missing__(self, word: str) -> int:
        self.new.append(word)
        number = self[word] = len(self)
        return number


class PieceTokenizer:
    """Token ids of single words, without the steps of a tokenizer that prepare whole texts.

    Words of Latin letters are cut by the tokenizer's own pattern and given to
    its model piece by piece. All others, and all words of tokenizers that prepare texts in another way, go
    through the whole tokenizer.
    """

    LAST_LATIN = "\u024f"

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        steps = (json.loads(self.tokenizer.to_str())["pre_tokenizer"] or {}).get("pretokenizers", [])
        known = [s["type"] for s in steps] == ["Split", "ByteLevel"] and steps[0]["invert"] and not steps[1]["add_prefix_space"] and not steps[1]["use_regex"]
        self.pattern = regex.compile(steps[0]["pattern"]["Regex"]) if known else None
        self.model = self.tokenizer.model
        self.added = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        as_bytes = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        # Spelling of each Latin character in the model's vocabulary.
        self.spelling = {code: as_bytes.pre_tokenize_str(chr(code))[0][0] for code in range(33, ord(self.LAST_LATIN) + 1)}

    def ids(self, words: list[str]) -> list[list[int]]:
        words = [word.lower() for word in words]
        simple = [self.pattern is not None and word != "" and max(word) <= self.LAST_LATIN and word.isprintable()
                  and not any(token in word for token in self.added) for word in words]
        others = iter(self.tokenizer.encode_batch_fast([w for w, s in zip(words, simple) if not s], add_special_tokens=False))
        pieces: dict[str, list[int]] = {}
        out = []
        for word, is_simple in zip(words, simple):
            if not is_simple:
                out.append(next(others).ids)
                continue
            ids = []
            for piece in self.pattern.findall(word):
                if piece not in pieces:
                    pieces[piece] = [t.id for t in self.model.tokenize(piece.translate(self.spelling))]
                ids += pieces[piece]
            out.append(ids)
        return out


class WordTokenizer:
    """Token ids of texts, looked up word by word.

    This is for tokenizers that ignore case and never join characters across
    white space: the tokens of a text are then those of its words in order. Each
    distinct word is tokenized once and remembered. When the words take more than ``REMEMBERED``
    bytes, only those that occurred most are kept.
    """

    def __init__(self, path: str):
        self.tokenizer = PieceTokenizer(path)
        self.numbers = WordNumbers([])
        self.ids, self.starts, self.sizes, self.uses = np.empty(0, np.uint32), np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.held = 0

    def _flat(self, at: np.ndarray) -> np.ndarray:
        """Ids of the numbered words, one after the other."""
        sizes = self.sizes[at]
        ends = np.cumsum(sizes)
        return self.ids[np.repeat(self.starts[at] - ends + sizes, sizes) + np.arange(ends[-1])] if len(at) else self.ids[:0]

    def _learn(self) -> None:
        words, self.numbers.new = self.numbers.new, []
        new = self.tokenizer.ids(words)
        sizes = np.fromiter(map(len, new), np.int64, len(new))
        self.starts = np.concatenate([self.starts, len(self.ids) + np.cumsum(sizes) - sizes])
        self.sizes = np.concatenate([self.sizes, sizes])
        self.ids = np.concatenate([self.ids, np.fromiter(chain.from_iterable(new), np.uint32, int(sizes.sum()))])
        self.uses = np.concatenate([self.uses, np.zeros(len(words), np.int64)])
        self.held += sum(map(len, words)) + PER_WORD * len(words) + 4 * int(sizes.sum())

    def _forget(self) -> None:
        """Keep the more frequent half of the words, or fewer if most occurred once."""
        kept = np.argsort(-self.uses, kind="stable")[:len(self.uses) // 2]
        kept = np.sort(kept[self.uses[kept] > 1])
        words = list(self.numbers)
        self.ids, self.sizes, self.uses = self._flat(kept), self.sizes[kept], self.uses[kept]
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.numbers = WordNumbers([words[k] for k in kept])
        self.held = sum(map(len, self.numbers)) + PER_WORD * len(kept) + 4 * len(self.ids)

    def encode(self, texts: list[str | None], end: int) -> list[np.ndarray]:
        """Ids of each text, followed by ``end``; a null text counts as empty."""
        if self.held > REMEMBERED:
            self._forget()
        plain = [(t or "").encode("utf-8", "replace").translate(PLAIN) for t in texts]
        words = b" ".join(plain).decode().split(" ")
        at = np.fromiter(map(self.numbers.__getitem__, words), np.int64, len(words))
        self._learn()
        self.uses += np.bincount(at, minlength=len(self.uses))
        ends = np.cumsum(self.sizes[at])
        cuts = ends[np.cumsum([p.count(b" ") + 1 for p in plain]) - 1]
        return [np.append(x, np.uint32(end)) for x in np.split(self._flat(at), cuts[:-1])]


@cache
def word_tokenizer(path: str) -> WordTokenizer:
    """The worker process's tokenizer, which keeps its memory of words from task to task."""
    return WordTokenizer(path)


def cut(n_tokens: int) -> list[tuple[int, int]]:
    """Start and length of a document's pieces: full sequences, the remaining whole units, the tail."""
    full, rest = divmod(n_tokens, LENGTH)
    pieces = [(i * LENGTH, LENGTH) for i in range(full)]
    if units := rest // UNIT * UNIT:
        pieces.append((full * LENGTH, units))
    if rest % UNIT:
        pieces.append((full * LENGTH + units, rest % UNIT))
    return pieces


def size_class(length: int) -> int:
    """Tails have their length as class, pieces of whole units ``UNIT`` plus their number of units."""
    return length if length < UNIT else UNIT + length // UNIT


def token_pieces(docs: DataFrame, tokenizer: str, doc_id: str = "doc_id", text: str = "text", end_id: int = 2) -> DataFrame:
    """Every document's pieces with their ids (little-endian unsigned 32-bit) and their rank among the task's pieces of that size."""
    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words, part, ranks = word_tokenizer(tokenizer), TaskContext.get().partitionId(), {}
        for batch in batches:
            for a, b in groups_of_texts(batch["text"].tolist(), 1_000_000):
                rows = []
                for key, ids in zip(batch["id"][a:b], words.encode(batch["text"][a:b].tolist(), end_id)):
                    for start, length in cut(len(ids)):
                        kind = size_class(length)
                        ranks[kind] = ranks.get(kind, -1) + 1
                        rows.append((key, len(ids), start, length, ids[start:start + length].astype("<u4").tobytes(), part, kind, ranks[kind]))
                yield pd.DataFrame(rows, columns=["id", "doc_tokens", "start", "length", "ids", "part", "kind", "rank"])

    kind = docs.schema[doc_id].dataType.simpleString()
    return docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text")).mapInPandas(
        encode, f"id {kind}, doc_tokens long, start long, length long, ids binary, part int, kind int, rank long")


def best_filling(values: np.ndarray, sizes: np.ndarray, capacity: int) -> tuple[float, np.ndarray]:
    """Most valuable way to fill ``capacity`` with any numbers of each size (unbounded knapsack)."""
    best, chosen = np.zeros(capacity + 1), np.full(capacity + 1, -1)
    for room in range(1, capacity + 1):
        best[room] = best[room - 1]
        usable = sizes <= room
        if usable.any():
            worth = np.where(usable, values + best[np.maximum(room - sizes, 0)], -1.0)
            k = int(worth.argmax())
            if worth[k] > best[room] + 1e-12:
                best[room], chosen[room] = worth[k], k
    filling, room = np.zeros(len(sizes), np.int64), capacity
    while room > 0:
        if chosen[room] < 0:
            room -= 1
        else:
            filling[chosen[room]] += 1
            room -= int(sizes[chosen[room]])
    return float(best[capacity]), filling


def filling_patterns(sizes: np.ndarray, demand: np.ndarray, capacity: int) -> list[tuple[np.ndarray, int]]:
    """Patterns (pieces of each size in one sequence) and how often to use them, so that all pieces are placed.

    The linear program is solved by the revised simplex method with generated
    columns; its solution is rounded down and what is left, less than one
    sequence for each size, is filled greedily from the largest size on.
    """
    if not len(sizes):
        return []
    patterns = np.diag(capacity // sizes).astype(float)
    # Slightly uneven demands keep the simplex steps from having length zero.
    eased = demand + np.random.default_rng(3).uniform(0.001, 0.01, len(sizes))
    while True:
        use = np.linalg.solve(patterns, eased)
        prices = np.linalg.solve(patterns.T, np.ones(len(sizes)))
        value, filling = best_filling(prices, sizes, capacity)
        if value <= 1 + GAP:
            break
        change = np.linalg.solve(patterns, filling)
        rising = change > 1e-9
        ratio = np.where(rising, np.maximum(use, 0) / np.where(rising, change, 1), np.inf)
        patterns[:, int(ratio.argmin())] = filling
    out, left = [], demand.astype(np.int64).copy()
    for pattern, times in zip(patterns.T.astype(np.int64), np.floor(use + 1e-9).astype(np.int64)):
        held = pattern > 0
        times = min(int(times), int((left[held] // pattern[held]).min()))
        if times > 0:
            out.append((pattern, times))
            left -= pattern * times
    while left.any():
        pattern, room = np.zeros(len(sizes), np.int64), capacity
        for k in np.argsort(-sizes):
            pattern[k] = min(left[k], room // sizes[k])
            room -= int(pattern[k] * sizes[k])
        times = int((left[pattern > 0] // pattern[pattern > 0]).min())
        out.append((pattern, times))
        left -= pattern * times
    return out


def layout(histogram: dict[int, int]) -> list[tuple[int, int, int, int, int, int, int]]:
    """Where each rank of a size goes: ``kind, from_rank, to_rank, in_sequence, first_sequence, offset, size``."""
    rows, sequence = [], 0
    for tails in (False, True):
        kinds = np.array(sorted(k for k in histogram if (k < UNIT) == tails), dtype=np.int64)
        lengths = kinds if tails else (kinds - UNIT) * UNIT
        placed = np.zeros(len(kinds), np.int64)
        unit = 1 if tails else UNIT
        for pattern, times in filling_patterns(lengths // unit, np.array([histogram[k] for k in kinds], float), LENGTH // unit):
            offset = 0
            for k in np.flatnonzero(pattern):
                count = int(pattern[k])
                rows.append((int(kinds[k]), int(placed[k]), int(placed[k]) + count * times, count, sequence, offset, int(lengths[k])))
                placed[k] += count * times
                offset += count * int(lengths[k])
            sequence += times
    return rows


def pack(docs: DataFrame, tokenizer: str, doc_id: str = "doc_id", text: str = "text", end_id: int = 2) -> DataFrame:
    """One row per piece: ``id, start, length, ids, doc_tokens, sequence_id, offset``.

    Sequences have at most ``LENGTH`` tokens without gaps. A null or empty text
    is one piece that holds ``end_id`` alone. Repeated rows are packed as often as
    they occur; an empty table gives no pieces. ``tokenizer`` is the path of a
    tokenizer file that every executor can read.
    """
    pieces = written(token_pieces(docs, tokenizer, doc_id, text, end_id), "token-pieces")
    counts = pieces.groupBy("kind", "part").agg(F.count(F.lit(1)).alias("n"))
    before = F.coalesce(F.sum("n").over(Window.partitionBy("kind").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    offsets = counts.select("kind", "part", before.alias("before"))
    # The histogram has at most UNIT + LENGTH / UNIT sizes, the layout a row for each size in each pattern.
    histogram = {r["kind"]: r["n"] for r in counts.groupBy("kind").agg(F.sum("n").alias("n")).collect()}
    spans = docs.sparkSession.createDataFrame(layout(histogram), "kind int, from_rank long, to_rank long, in_sequence long, first_sequence long, at long, size long")
    place = F.col("overall") - F.col("from_rank")
    ranked = pieces.join(offsets, ["kind", "part"]).withColumn("overall", F.col("rank") + F.col("before"))
    return ranked.join(F.broadcast(spans), "kind").where("overall >= from_rank AND overall < to_rank").select(
        "id", "start", "length", "ids", "doc_tokens",
        (F.col("first_sequence") + F.floor(place / F.col("in_sequence"))).alias("sequence_id"),
        (F.col("at") + F.pmod(place, F.col("in_sequence")) * F.col("size")).alias("offset"))
