"""Language identification: multinomial naive Bayes over hashed character n-grams.

Counting runs on Spark: each task sums the n-grams of its texts per language
and hashed bucket, and one aggregation adds the tasks up. The resulting table
of log-probabilities has ``BUCKETS`` rows and one column per language, so its
size does not depend on the corpus; it is broadcast, and texts are scored in
batches with numpy. A text is always scored whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from radarline.llm.text import groups_of_texts, unused_names, with_columns_replaced

ORDERS = (1, 2, 3)
BUCKETS = 1 << 15
#: Label of texts without any letter.
UNDETERMINED = "und"
#: Labelled texts that are counted for each language; a sample of this size is drawn from larger corpora.
ROWS_PER_LANGUAGE = 5_000


@dataclass(frozen=True)
class LanguageModel:
    """Languages, and for each n-gram bucket the log-probability under each language."""

    languages: tuple[str, ...]
    log_probs: np.ndarray
    priors: np.ndarray


def _buckets(texts: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each n-gram order: the bucket of every n-gram, and where each text's n-grams start.

    Texts are lower-cased and put between spaces, so every text has an n-gram of every order.
    """
    padded = [f" {t.lower()} " for t in texts]
    chars = np.frombuffer("".join(padded).encode("utf-32-le", "replace"), dtype=np.uint32)
    starts = np.concatenate([[0], np.cumsum([len(t) for t in padded])[:-1]]).astype(np.int64)
    grams = np.zeros(len(chars), dtype=np.uint32)
    for order in range(1, max(ORDERS) + 1):
        grams = grams[:len(chars) - order + 1] * np.uint32(0x01000193) + (chars[order - 1:] + np.uint32(order))
        if order in ORDERS:
            # The last n-grams of a text reach into the next one's leading space; they are the same for all languages' texts.
            yield (grams * np.uint32(0x9E3779B1)) >> np.uint32(32 - 15), np.minimum(starts, len(grams) - 1)


def has_letter(text: str | None) -> bool:
    return text is not None and any(map(str.isalpha, text))


def fit(docs: DataFrame, text: str = "text", language: str = "lang", rows_per_language: int = ROWS_PER_LANGUAGE) -> LanguageModel:
    """Learn from the labelled rows of ``docs``; rows with a null text, a null label or no letter are passed over.

    Languages with more than ``rows_per_language`` rows are sampled down to about
    that many, by a hash of the text, so the result is the same in every run.
    """
    labelled = docs.select(F.col(text).alias("text"), F.col(language).alias("lang")).where("text IS NOT NULL AND lang IS NOT NULL")
    sizes = {r["lang"]: r["n"] for r in labelled.groupBy("lang").agg(F.count(F.lit(1)).alias("n")).collect()}
    if not sizes:
        return LanguageModel((), np.zeros((BUCKETS, 0), np.float32), np.zeros(0))
    languages = tuple(sorted(sizes))
    position = {v: i for i, v in enumerate(languages)}
    share = F.create_map(*[F.lit(x) for v in languages for x in (v, min(1.0, rows_per_language / sizes[v]))])
    sample = labelled.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < share[F.col("lang")] * 1_000_000)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals = np.zeros((len(languages), BUCKETS), dtype=np.int64)
        for batch in batches:
            for lang, texts in batch.groupby("lang")["text"]:
                texts = [t for t in texts if has_letter(t)]
                for a, b in groups_of_texts(texts):
                    for grams, _ in _buckets(texts[a:b]):
                        totals[position[lang]] += np.bincount(grams, minlength=BUCKETS)
        lang, bucket = np.nonzero(totals)
        yield pd.DataFrame({"lang": lang, "bucket": bucket, "n": totals[lang, bucket]})

    # At most languages x BUCKETS rows come back.
    rows = sample.mapInPandas(count, "lang int, bucket int, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas()
    counts = np.full((BUCKETS, len(languages)), 0.5)
    counts[rows["bucket"], rows["lang"]] += rows["n"]
    sampled = np.array([min(sizes[v], rows_per_language) for v in languages], dtype=float)
    return LanguageModel(languages, np.log(counts / counts.sum(axis=0)).astype(np.float32), np.log(sampled / sampled.sum()))


def predict(texts: list[str], model: LanguageModel) -> tuple[np.ndarray, np.ndarray]:
    """Index of the likeliest language and its posterior probability, for texts that have a letter."""
    scores = np.tile(model.priors, (len(texts), 1))
    for a, b in groups_of_texts(texts, 300_000):
        for grams, starts in _buckets(texts[a:b]):
            scores[a:b] += np.add.reduceat(model.log_probs[grams], starts, axis=0, dtype=np.float64)
    best = scores.argmax(axis=1)
    top = scores.max(axis=1)
    return best, 1.0 / np.exp(scores - top[:, None]).sum(axis=1)


def language_of(text: Column, model: LanguageModel, spark) -> Column:
    """Struct of ``lang`` and ``score``. A null text, or one without a letter, gets 'und' with score 0."""
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("lang string, score double")
    def identify(texts: pd.Series) -> pd.DataFrame:
        m = shared.value
        known = np.array([has_letter(t) for t in texts], dtype=bool) & (len(m.languages) > 0)
        lang = np.full(len(texts), UNDETERMINED, dtype=object)
        score = np.zeros(len(texts))
        if known.any():
            best, score[known] = predict(list(texts[known]), m)
            lang[known] = np.array(m.languages, dtype=object)[best]
        return pd.DataFrame({"lang": lang, "score": score})

    # Spark repeats a deterministic function in every filter on its result, which here would score each text twice.
    return identify.asNondeterministic()(text)


def identify_languages(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """All rows and columns of ``docs`` with ``lang_pred`` and ``lang_score``.

    Columns of these names in ``docs`` are replaced. Repeated rows are kept; an
    empty table gives an empty result. Without any learned language all texts are 'und'.
    """
    found, = unused_names(docs, "lang")
    return docs.withColumn(found, language_of(F.col(text), model, docs.sparkSession)).transform(
        lambda d: with_columns_replaced(d, lang_pred=F.col(f"{found}.lang"), lang_score=F.col(f"{found}.score")).drop(found))
