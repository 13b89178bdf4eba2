"""Toxicity scores: a factorization machine over hashed terms.

Besides a weight for each term the model learns a short vector for each term;
the product of two terms' vectors is the weight of seeing both in one text. So
an insult next to a mention of a group can count for more than the sum of its
parts, which additive weights cannot express.

Fitting uses a bounded sample of labelled texts; scoring runs on Spark over
whole texts with the weights broadcast (their size is fixed by ``BUCKETS`` and
``FACTORS``).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from radarline.llm.text import ALPHANUMERIC, groups_of_texts, unused_names, with_columns_replaced, word_hashes
from radarline.operators.sizing import broadcast_if_small

BITS = 18
BUCKETS = 1 << BITS
FACTORS = 4
#: Labelled texts used for fitting; larger label tables are sampled down to about this many.
TRAINING_ROWS = 20_000


@dataclass(frozen=True)
class FactorizationMachine:
    bias: float
    weights: np.ndarray
    vectors: np.ndarray


def term_buckets(texts: list[str | None]) -> list[np.ndarray]:
    """Sorted distinct term buckets of each text. Terms are runs of letters and digits; a null or empty text has none."""
    out = []
    for a, b in groups_of_texts(texts):
        hashes, bounds = word_hashes(texts[a:b], ALPHANUMERIC)
        text = np.repeat(np.arange(b - a, dtype=np.uint64), np.diff(bounds))
        keys = np.sort((text << np.uint64(BITS)) | (hashes >> np.uint64(64 - BITS)))
        keys = keys[np.diff(keys, prepend=np.uint64(2**64 - 1)) != 0]
        cuts = np.searchsorted(keys >> np.uint64(BITS), np.arange(1, b - a, dtype=np.uint64))
        out += np.split((keys & np.uint64(BUCKETS - 1)).astype(np.int32), cuts)
    return out


def _sums(terms: np.ndarray, starts: np.ndarray, m: FactorizationMachine) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each text (none may be empty): logit, the summed vectors; and the vectors of all terms."""
    vectors = m.vectors[terms]
    total = np.add.reduceat(vectors, starts, axis=0)
    pairs = 0.5 * (np.square(total) - np.add.reduceat(np.square(vectors), starts, axis=0)).sum(axis=1)
    return m.bias + np.add.reduceat(m.weights[terms], starts) + pairs, total, vectors


def logits(terms: list[np.ndarray], m: FactorizationMachine) -> np.ndarray:
    out = np.full(len(terms), m.bias, dtype=np.float64)
    sizes = np.array([len(t) for t in terms], dtype=np.int64)
    full = np.flatnonzero(sizes)
    if len(full):
        starts = np.concatenate([[0], np.cumsum(sizes[full])[:-1]])
        out[full] = _sums(np.concatenate([terms[i] for i in full]), starts, m)[0]
    return out


def _scattered(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys with the sums of their values' rows."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    first = np.flatnonzero(np.diff(keys, prepend=-1))
    return keys[first], np.add.reduceat(values[order], first, axis=0)


def fit_machine(terms: list[np.ndarray], labels: np.ndarray, epochs: int = 6, batch: int = 128, rate: float = 0.1, decay: float = 1e-5) -> FactorizationMachine:
    """Logistic loss, minimised with per-weight step sizes (Adagrad). Terms that no text holds keep zero weights."""
    rng = np.random.default_rng(7)
    share = min(max(float(np.mean(labels)) if len(labels) else 0.0, 1e-3), 1 - 1e-3)
    bias, bias_seen = float(np.log(share / (1 - share))), 1.0
    weights, vectors = np.zeros(BUCKETS, np.float32), np.zeros((BUCKETS, FACTORS), np.float32)
    seen_w, seen_v = np.full(BUCKETS, 1e-2, np.float32), np.full((BUCKETS, FACTORS), 1e-2, np.float32)
    usable = np.array([i for i, t in enumerate(terms) if len(t)], dtype=np.int64)
    if len(usable):
        known = np.unique(np.concatenate([terms[i] for i in usable]))
        vectors[known] = rng.normal(0, 0.01, (len(known), FACTORS))
    for _ in range(epochs):
        rng.shuffle(usable)
        for at in range(0, len(usable), batch):
            rows = usable[at:at + batch]
            sizes = np.array([len(terms[i]) for i in rows])
            flat = np.concatenate([terms[i] for i in rows])
            out, total, own = _sums(flat, np.concatenate([[0], np.cumsum(sizes)[:-1]]), FactorizationMachine(bias, weights, vectors))
            error = (1 / (1 + np.exp(-np.clip(out, -30, 30))) - labels[rows]).astype(np.float32)
            spread = np.repeat(error, sizes)
            keys, grad = _scattered(flat, np.column_stack([spread, spread[:, None] * (np.repeat(total, sizes, axis=0) - own)]))
            gw, gv = grad[:, 0] / len(rows) + decay * weights[keys], grad[:, 1:] / len(rows) + decay * vectors[keys]
            seen_w[keys] += gw**2
            seen_v[keys] += gv**2
            weights[keys] -= rate * gw / np.sqrt(seen_w[keys])
            vectors[keys] -= rate * gv / np.sqrt(seen_v[keys]) * 0.1
            g = float(error.mean())
            bias_seen += g * g
            bias -= rate * g / bias_seen**0.5
    return FactorizationMachine(bias, weights, vectors)


def fit(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", label: str = "toxic", rows: int = TRAINING_ROWS) -> FactorizationMachine:
    """Learn from the texts that ``labels`` marks 0 or 1; null ids and labels are passed over.

    With more than ``rows`` labels, about that many are drawn by a hash of the id.
    """
    key, mark = unused_names(docs, "id", "label")
    known = labels.where(F.col(label).isin(0, 1) & F.col(doc_id).isNotNull()).groupBy(F.col(doc_id).alias(key)).agg(F.max(label).alias(mark))
    share = min(1.0, rows / max(1, known.count()))
    sample = broadcast_if_small(known.where(F.pmod(F.xxhash64(key), F.lit(1_000_000)) < share * 1_000_000), 2 * rows)
    terms = F.pandas_udf(lambda texts: pd.Series([t.tobytes() for t in term_buckets(list(texts))]), "binary")
    held = docs.join(sample, F.col(doc_id) == F.col(key)).select(terms(F.col(text)).alias("terms"), F.col(mark).alias("label")).toPandas()
    held = held.sort_values(["label", "terms"])
    return fit_machine([np.frombuffer(t, np.int32) for t in held["terms"]], held["label"].to_numpy(np.float32))


def score_toxicity(docs: DataFrame, machine: FactorizationMachine, text: str = "text") -> DataFrame:
    """All rows and columns of ``docs`` with ``toxicity``, the probability that the text is toxic.

    A null or empty text gets the share of toxic texts seen in training. A column
    named ``toxicity`` is replaced; an empty table gives an empty result.
    """
    shared = docs.sparkSession.sparkContext.broadcast(machine)

    @F.pandas_udf("double")
    def probability(texts: pd.Series) -> pd.Series:
        return pd.Series(1 / (1 + np.exp(-np.clip(logits(term_buckets(list(texts)), shared.value), -30, 30))))

    return with_columns_replaced(docs, toxicity=probability(F.col(text)))
