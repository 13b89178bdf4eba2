"""Whitening of embeddings, fitted on distinct vectors weighted by how often each occurs.

Entries are put on an integer grid first, which makes near-equal vectors equal.
Each distinct grid vector is then counted, enters the mean and the covariance
once with its count as weight, and is whitened once; the rows take their
results from it. Only sums over all vectors, whose size follows the number of
dimensions, come to the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from radarline.sources.scratch import written

#: Grid steps in 1, and what is added so that grid values are positive.
STEPS, SHIFT = 1024, 100_000
#: Entries of this size or more count as non-finite, so that all sums of grid values are exact.
LARGEST = 2.0**20
COMPONENTS = 8


@dataclass(frozen=True)
class Whitening:
    """Mean and principal directions of the fitted vectors."""

    n: int
    sums: np.ndarray
    directions: np.ndarray
    variances: np.ndarray
    total_variance: float


def is_usable(vector: Column) -> Column:
    """True for vectors whose entries are all numbers of a sensible size."""
    fits = lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < LARGEST)
    return vector.isNotNull() & (F.size(vector) > 0) & F.forall(vector, fits)


def on_grid(vector: Column) -> Column:
    return F.transform(vector, lambda c: F.floor(c.cast("double") * STEPS) + SHIFT)


def _weighted_sums(vectors: DataFrame, column: str, size: int) -> tuple[int, list]:
    """Number of vectors and the sum of each dimension, copies counted."""
    row = vectors.agg(F.sum("copies"), *[F.sum(F.col(column)[i] * F.col("copies")) for i in range(size)]).first()
    return row[0], list(row[1:])


def covariance(vectors: DataFrame, column: str, size: int) -> tuple[int, np.ndarray, np.ndarray]:
    """Number, sums and covariance (divisor: the number) of the vectors in ``column``, each counted ``copies`` times.

    Every task multiplies its centred vectors and returns one matrix, whatever its number of rows.
    """
    n, sums = _weighted_sums(vectors, column, size)
    mean = np.array([float(s) for s in sums]) / n
    names = [f"c{i}" for i in range(size)]

    def products(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((size, size))
        for batch in batches:
            centred = np.stack(batch[column].to_numpy()).astype(np.float64) - mean
            total += (centred * batch["copies"].to_numpy()[:, None]).T @ centred
        yield pd.DataFrame(total, columns=names).assign(row=range(size))

    partial = vectors.select(column, "copies").mapInPandas(products, ", ".join(f"{c} double" for c in names) + ", row int")
    rows = partial.groupBy("row").agg(*[F.sum(c) for c in names]).collect()
    return n, np.array(sums), np.array([r[1:] for r in sorted(rows)], dtype=np.float64) / n


def fit(vectors: DataFrame, size: int, components: int = COMPONENTS) -> Whitening:
    """Principal directions of the grid vectors ``x`` by falling variance; the largest entry of each is positive."""
    n, sums, matrix = covariance(vectors, "x", size)
    variances, directions = np.linalg.eigh(matrix)
    order = np.argsort(-variances, kind="stable")[:components]
    directions = directions[:, order]
    directions = directions * np.sign(directions[np.abs(directions).argmax(axis=0), range(len(order))])
    return Whitening(n, sums, directions, np.maximum(variances[order], 0.0), float(np.trace(matrix)))


def _has_variance(model: Whitening) -> np.ndarray:
    return model.variances > len(model.sums) * np.finfo(float).eps * max(model.total_variance, 1e-300)


def _squared_distances(x: np.ndarray, model: Whitening) -> list[int]:
    """Exact sums over the dimensions of (n * x - sums) squared."""
    apart = model.n * x - model.sums
    if len(model.sums) * float(np.abs(apart).max()) ** 2 >= 2.0**62:
        apart = apart.astype(object)  # Python's integers have no largest value
    return (apart * apart).sum(axis=1).tolist()


def whiten(vectors: DataFrame, model: Whitening) -> DataFrame:
    """``vectors`` with ``deviation`` (text of an exact integer) and ``whitened``, one value for each direction.

    A direction without variance gives 0.
    """
    scale = np.where(_has_variance(model), 1 / np.sqrt(np.where(_has_variance(model), model.variances, 1.0)), 0.0)
    projection, mean = model.directions * scale, model.sums / model.n

    def project(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            x = np.stack(batch["x"].to_numpy())
            done = batch[["key_a", "key_b", "copies"]].assign(whitened=list((x - mean) @ projection))
            yield done.assign(deviation=[str(d) for d in _squared_distances(x, model)])

    return vectors.mapInPandas(project, "key_a long, key_b long, copies long, whitened array<double>, deviation string")


def whitened_embeddings(embeddings: DataFrame, vec_id: str = "vec_id", vector: str = "embedding", components: int = COMPONENTS) -> DataFrame:
    """One row per usable row and component: ``id, component, n, deviation, whitened, explained, identity_error``.

    Rows whose vector is null, empty or holds a null or non-finite entry are left
    out, and so are vectors that have another length than most. Repeated rows and
    null ids count as often as they occur. ``deviation`` is a decimal.
    ``identity_error`` compares the covariance of the whitened values with the
    identity over the directions that have variance. A table without usable
    vectors gives no rows.
    """
    x = on_grid(F.col(vector))
    usable = embeddings.where(is_usable(F.col(vector))).select(F.col(vec_id).alias("id"), x.alias("x"))
    # Two hashes with different seeds name a vector in 128 bits; the vector itself needs no second shuffle.
    keys = [F.xxhash64("x").alias("key_a"), F.xxhash64(F.lit(1), "x").alias("key_b")]
    distinct = written(usable.groupBy("x").agg(F.count(F.lit(1)).alias("copies")).select("x", "copies", *keys), "distinct-vectors")
    lengths = distinct.groupBy(F.size("x").alias("size")).agg(F.sum("copies").alias("n"))
    usual = lengths.agg(F.max(F.struct("n", "size"))["size"]).first()[0]
    rows = usable.where(F.size("x") == F.lit(usual)).select("id", *keys)
    if usual is None:
        return rows.selectExpr("id", "0 AS component", "0L AS n", "CAST(0 AS decimal(38,0)) AS deviation", "0D AS whitened", "0D AS explained", "0D AS identity_error")
    distinct = distinct.where(F.size("x") == usual)
    model = fit(distinct, usual, components)
    done = written(whiten(distinct, model), "whitened-vectors")
    kept = _has_variance(model)
    _, _, spread = covariance(done, "whitened", len(kept))
    error = float(np.abs(spread - np.eye(len(kept)))[np.ix_(kept, kept)].max(initial=0.0))
    explained = model.variances / model.total_variance if model.total_variance else np.zeros(len(kept))
    shares = F.array(*[F.lit(float(e)) for e in explained])
    joined = rows.join(done, ["key_a", "key_b"]).select("id", "deviation", F.posexplode("whitened").alias("at", "whitened"))
    return joined.select("id", (F.col("at") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"), F.col("deviation").cast("decimal(38,0)").alias("deviation"),
                         "whitened", shares[F.col("at")].alias("explained"), F.lit(error).alias("identity_error"))
