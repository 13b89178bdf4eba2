"""Shared helpers of the text operators: word hashing in numpy, row keys and columns.

Word hashes are 64 bits wide. They are computed for many texts at once, on the
UTF-8 bytes: a word's hash is a polynomial of its bytes, taken from running
sums, so the cost is a few array operations per byte and no Python loop runs
over words.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITE_SPACE = b" \t\n\x0b\x0c\r"
#: Every byte but ASCII white space belongs to a word.
SPACED = np.array([b not in WHITE_SPACE for b in range(256)])
#: Only ASCII letters, digits and bytes of other scripts belong to a word.
ALPHANUMERIC = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])
LOWER_ASCII = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))

#: Bytes handled at once; a longer run only occurs when a single word is longer.
BLOCK = 1 << 16

#: Rows of a few numbers that may be broadcast, some 50 MB.
SMALL = 1_000_000

_BASE = 0x9E3779B97F4A7C15
_powers: dict[str, np.ndarray] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power_table(base: int, n: int) -> np.ndarray:
    """1, base, base^2, ... modulo 2^64, at least ``n`` values."""
    key = str(base)
    if key not in _powers or len(_powers[key]) < n:
        steps = np.full(max(n, BLOCK + 1), base % 2**64, dtype=np.uint64)
        steps[0] = 1
        _powers[key] = np.multiply.accumulate(steps)
    return _powers[key]


def _blocks(member: np.ndarray) -> Iterator[tuple[int, int]]:
    """Ranges of about BLOCK bytes that end between words."""
    start, n = 0, len(member)
    while start < n:
        end = min(n, start + BLOCK)
        while end < n and member[end]:
            gaps = np.flatnonzero(~member[end:end + BLOCK])
            end = end + int(gaps[0]) if len(gaps) else min(n, end + BLOCK)
        yield start, end
        start = end


def word_hashes(texts: Sequence[str | None], inside: np.ndarray = SPACED) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of ``texts`` in order, and where each text's words start.

    ``inside`` marks the bytes that words consist of. A-Z count as a-z. A null
    text has no words. The second array has one entry more than ``texts``.
    """
    parts = [(t or "").encode("utf-8", "replace") for t in texts]
    joined = b"\n".join(parts)
    text_ends = np.cumsum(np.fromiter((len(p) + 1 for p in parts), dtype=np.int64, count=len(parts)))
    data = np.frombuffer(joined.translate(LOWER_ASCII), dtype=np.uint8)
    member = np.frombuffer(joined.translate(inside.astype(np.uint8).tobytes()), dtype=bool)
    inverse = pow(_BASE, -1, 2**64)
    hashes, starts = [], []
    for a, b in _blocks(member):
        n = b - a
        padded = np.zeros(n + 2, dtype=bool)
        padded[1:-1] = member[a:b]
        edges = np.flatnonzero(padded[1:] != padded[:-1])
        if not len(edges):
            continue
        first, last = edges[::2], edges[1::2]
        sums = np.zeros(n + 1, dtype=np.uint64)
        np.cumsum(np.multiply(data[a:b], _power_table(_BASE, n + 1)[:n], dtype=np.uint64), out=sums[1:])
        hashes.append(mix((sums[last] - sums[first]) * _power_table(inverse, n + 1)[first]))
        starts.append(first + a)
    if not hashes:
        return np.empty(0, dtype=np.uint64), np.zeros(len(texts) + 1, dtype=np.int64)
    bounds = np.concatenate([[0], np.searchsorted(np.concatenate(starts), text_ends)])
    return np.concatenate(hashes), bounds


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all runs of ``size`` words; a shorter, non-empty text is one run."""
    if len(words) == 0:
        return words
    size = min(size, len(words))
    out = words[:len(words) - size + 1].copy()
    for k in range(1, size):
        out = mix(out * np.uint64(3) + words[k:len(words) - size + 1 + k])
    return out


def groups_of_texts(texts: Sequence[str | None], most_chars: int = 2_000_000) -> Iterator[tuple[int, int]]:
    """Ranges of consecutive texts of about ``most_chars`` characters, so that memory follows that number."""
    start, held = 0, 0
    for i, t in enumerate(texts):
        held += len(t) if t else 0
        if held >= most_chars:
            yield start, i + 1
            start, held = i + 1, 0
    if start < len(texts):
        yield start, len(texts)


def small_to_all(table: DataFrame) -> DataFrame:
    """A written table of numbers, broadcast if a count shows that it has at most ``SMALL`` rows."""
    return F.broadcast(table) if table.count() <= SMALL else table


def row_key(id_column: str, text_column: str) -> Column:
    """Key of a document row: its id with a hash of its text.

    Rows that repeat an id with another text stay apart; rows that repeat both
    share a key, and with it every result computed from the text.
    """
    return F.struct(F.col(id_column).alias("id"), F.xxhash64(F.col(text_column)).alias("text_hash"))


def is_in_fold(id_column: str, folds: int, fold: int) -> Column:
    """True for documents whose id, as text, has a CRC-32 with remainder ``fold``. A null id counts as an empty one."""
    return F.crc32(F.coalesce(F.col(id_column).cast("string"), F.lit("")).cast("binary")) % folds == fold


def with_columns_replaced(df: DataFrame, **columns: Column) -> DataFrame:
    """``df`` with ``columns`` at its end; columns that already have such a name (in any case) give way."""
    taken = {c.lower() for c in columns}
    return df.select(*[F.col(f"`{c}`") for c in df.columns if c.lower() not in taken],
                     *[c.alias(n) for n, c in columns.items()])


def unused_names(df: DataFrame, *names: str) -> list[str]:
    """``names``, each with as many underscores in front as it takes to differ from all columns of ``df`` in any case."""
    most = max((len(c) - len(c.lstrip("_")) for c in df.columns), default=0)
    return [f"{'_' * (most + 1)}{n}" for n in names]
