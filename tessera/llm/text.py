"""Words, hashes and Arrow batches shared by the text operators.

Word splitting works on UTF-8 bytes. ``bytes.split()`` separates exactly at
tab, line feed, vertical tab, form feed, carriage return and space, and
``bytes.lower()`` changes A-Z only, so both follow the documented word rules
whatever the text's language.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

#: Arrow batches are handed on in pieces of about this many rows, so results never pile up.
ROWS_OUT = 2_000
#: Entries a per-worker lookup table may hold; later words are worked out each time they occur.
MEMO_ENTRIES = 400_000

# ASCII letters and digits stay (upper case becomes lower case), bytes of other
# scripts stay, every other ASCII character separates words.
ALNUM = bytes(
    b + 32 if 0x41 <= b <= 0x5A else b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256)
)


def alnum_words(text: bytes) -> list[bytes]:
    """Lower-cased runs of ASCII letters, ASCII digits and non-ASCII characters."""
    return text.translate(ALNUM).split()


class Memo(dict):
    """A lookup table that fills itself through ``work`` and stops growing at ``MEMO_ENTRIES``."""

    def __init__(self, work: Callable):
        super().__init__()
        self.work = work

    def __missing__(self, key):
        value = self.work(key)
        if len(self) < MEMO_ENTRIES:
            self[key] = value
        return value


WORD_HASHES = Memo(xxhash.xxh64_intdigest)


def word_hashes(words: list[bytes]) -> np.ndarray:
    """A 64-bit hash of each word, the same on every machine."""
    return np.fromiter(map(WORD_HASHES.__getitem__, words), np.uint64, len(words))


BASE = 0x9E3779B97F4A7C15
_POWERS: dict[int, np.ndarray] = {}


def _powers(base: int, n: int) -> np.ndarray:
    have = _POWERS.get(base)
    if have is None or len(have) < n:
        have = np.full(max(n, 4096) * 2, base, np.uint64)
        have[0] = 1
        have = _POWERS[base] = np.cumprod(have, dtype=np.uint64)
    return have[:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread a polynomial hash over all 64 bits."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def rolling_hashes(h: np.ndarray, length: int) -> np.ndarray:
    """Rabin-Karp hashes, modulo 2**64, of every window of ``length`` items.

    Differences of one running sum give each window's polynomial; dividing by
    the power of its first place makes equal windows equal wherever they stand.
    """
    n = len(h)
    if n < length:
        return np.empty(0, np.uint64)
    run = np.zeros(n + 1, np.uint64)
    np.cumsum(h * _powers(BASE, n), out=run[1:])
    return mix((run[length:] - run[:-length]) * _powers(pow(BASE, -1, 1 << 64), n - length + 1))


def sliding_min(h: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` neighbours, in time independent of ``width``."""
    n = len(h) - width + 1
    if n <= 0:
        return np.empty(0, h.dtype)
    padded = np.full(-(-len(h) // width) * width, np.iinfo(h.dtype).max, h.dtype)
    padded[: len(h)] = h
    blocks = padded.reshape(-1, width)
    left = np.minimum.accumulate(blocks, axis=1).ravel()
    right = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(right[:n], left[width - 1 : width - 1 + n])


def covered(starts: np.ndarray, length: int, n: int) -> np.ndarray:
    """Which of ``n`` places lie inside a window of ``length`` beginning at one of ``starts``."""
    edge = np.zeros(n + 1, np.int64)
    np.add.at(edge, starts, 1)
    np.add.at(edge, np.minimum(starts + length, n), -1)
    return np.cumsum(edge[:n]) > 0


def byte_texts(batch: pa.RecordBatch, column: str = "text") -> Iterator[bytes]:
    """The texts of a batch as UTF-8 bytes, one at a time; null reads as empty."""
    for value in batch.column(column).cast(pa.binary()):
        yield value.as_py() or b""


def in_batches(rows: Iterable[tuple], schema: pa.Schema, size: int = ROWS_OUT) -> Iterator[pa.RecordBatch]:
    """Pack row tuples into record batches of ``size`` rows."""
    held: list[tuple] = []
    for row in rows:
        held.append(row)
        if len(held) == size:
            yield _batch(held, schema)
            held = []
    if held:
        yield _batch(held, schema)


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(column, field.type) for column, field in zip(zip(*rows), schema)], schema=schema
    )


def free_name(df: DataFrame, name: str) -> str:
    """``name``, lengthened until no column of ``df`` has it in any case."""
    taken = {column.lower() for column in df.columns}
    while name.lower() in taken:
        name += "_"
    return name
