"""Vectorised word splitting and hashing for whole texts.

A word is a run of bytes other than the six ASCII white-space characters
(space, tab, line feed, vertical tab, form feed, carriage return).  Texts are
handled as UTF-8, where those six bytes never occur inside a character, so
words come out the same as from a split on the decoded text.

Every word is reduced to a 64-bit hash with a handful of numpy operations over
the joined bytes of many texts; no Python object is made per word.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

SPACE = np.zeros(256, dtype=bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True

#: Maps each byte to itself, A-Z to a-z.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE = np.random.default_rng(20240131).integers(1, 1 << 63, size=256, dtype=np.uint64)
_powers = {"up": np.ones(1, dtype=np.uint64), "down": np.ones(1, dtype=np.uint64)}


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0..n-1 of the hash base and of its inverse, modulo 2^64."""
    if len(_powers["up"]) < n:
        size = 1 << (n - 1).bit_length()
        for name, base in (("up", _BASE), ("down", _INVERSE)):
            table = np.full(size, base, dtype=np.uint64)
            table[0] = 1
            _powers[name] = np.cumprod(table, dtype=np.uint64)
    return _powers["up"], _powers["down"]


def mix(h: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def word_ranges(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each word of a text, given as bytes that end in white space, begins and ends."""
    gap = SPACE[text]
    edges = np.flatnonzero(gap[1:] != gap[:-1]) + 1
    if not gap[0]:
        edges = np.concatenate((np.zeros(1, dtype=edges.dtype), edges))
    return edges[0::2], edges[1::2]


class Words:
    """Words of several texts: ``hashes`` in text order, ``first[i]:first[i+1]``
    the words of text ``i``, and the byte range ``start:end`` of each word in
    ``data``, the texts joined by line feeds."""

    def __init__(self, texts: Sequence[bytes], lower: bool = False) -> None:
        self.data = b"\n".join(texts) + b"\n"
        buf = np.frombuffer(self.data, dtype=np.uint8)
        self.bytes = LOWER[buf] if lower else buf
        self.start, self.end = word_ranges(buf)
        lengths = np.fromiter((len(t) + 1 for t in texts), dtype=np.int64, count=len(texts))
        self.text_start = np.concatenate((np.zeros(1, dtype=np.int64), np.cumsum(lengths)))
        self.first = np.searchsorted(self.start, self.text_start)
        up, down = _power_tables(len(buf) + 1)
        sums = np.zeros(len(buf) + 1, dtype=np.uint64)
        np.cumsum(_BYTE[self.bytes] * up[:len(buf)], out=sums[1:])
        self.hashes = mix((sums[self.end] - sums[self.start]) * down[self.start] + (self.end - self.start).astype(np.uint64))


def use_short_batches(spark: SparkSession, rows: int = 1000) -> None:
    """Send texts to Python ``rows`` at a time unless the session chose a number: whole
    texts are long, and Spark's 10,000 rows would take much of an executor's memory.
    Holds for the session from then on."""
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if spark.conf.get(key) == "10000":
        spark.conf.set(key, rows)


def in_slices(texts: pa.Array, most_bytes: int = 1 << 20) -> Iterator[tuple[int, list[bytes]]]:
    """A column of UTF-8 bytes (null as empty) in runs of about ``most_bytes``,
    each with the position of its first text; a longer text is a run of its own."""
    begin, size, run = 0, 0, []
    for i, text in enumerate(texts):
        data = text.as_py() or b""
        if run and size + len(data) > most_bytes:
            yield begin, run
            begin, size, run = i, 0, []
        run.append(data)
        size += len(data)
    if run:
        yield begin, run


def windows(words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every run of ``width`` consecutive words inside one text, and the
    index of its first word."""
    n = len(words.hashes) - width + 1
    if n <= 0:
        return np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=np.int64)
    value = np.zeros(n, dtype=np.uint64)
    for j in range(width):
        value = value * np.uint64(_BASE) + words.hashes[j:j + n]
    last = np.repeat(words.first[1:], np.diff(words.first))
    at = np.flatnonzero(np.arange(n) + width <= last[:n])
    return mix(value[at]), at
