"""Document quality by word statistics and a likelihood ratio.

Two multinomials over hashed word n-grams are learned: one from documents that
were judged good, one from the whole corpus.  A document's score is the mean
log-ratio of its one- and two-word n-grams under the two, so long and short
texts compare.  A fixed threshold on that score decides, together with simple
rules on length and repetition; no document is drawn at random.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from pitwall.llm.words import SPACE, Words, in_slices, mix

#: n-grams are counted in 2^BUCKET_BITS buckets.
BUCKET_BITS = 16
_SYMBOL = np.zeros(256, dtype=bool)
_SYMBOL[list(b"#*$%&|<>")] = True


def ngram_buckets(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all one- and two-word n-grams, and the text that each is in."""
    n = len(words.hashes)
    owner = np.repeat(np.arange(len(words.first) - 1), np.diff(words.first))
    pair = np.flatnonzero(owner[1:] == owner[:-1])
    both = mix(words.hashes[pair] * np.uint64(3) + words.hashes[pair + 1])
    buckets = np.concatenate((words.hashes, both)) >> np.uint64(64 - BUCKET_BITS)
    return buckets.astype(np.int64), np.concatenate((owner[:n], owner[pair]))


def learn_ratio(docs: DataFrame, good: DataFrame, id_col: str = "doc_id", text_col: str = "text", most_good: int = 20_000) -> np.ndarray:
    """Log-ratio of every n-gram bucket, good documents against the corpus.

    The corpus side counts every document.  The good side counts at most
    ``most_good`` documents of ``good`` (ids), those with the smallest id hashes,
    so the ids sent to the tasks are bounded.  Counts are smoothed by one per
    bucket; without good documents all ratios are 0."""
    chosen = good.select(F.col(id_col).alias("good_id")).where("good_id IS NOT NULL").distinct().orderBy(F.xxhash64("good_id"), "good_id").limit(most_good)
    rows = docs.select(id_col, text_col).join(F.broadcast(chosen), F.col(id_col) == F.col("good_id"), "left")
    rows = rows.select(F.col("good_id").isNotNull().alias("good"), F.col(text_col).cast("binary").alias("text"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, 1 << BUCKET_BITS), dtype=np.int64)
        for batch in batches:
            is_good = batch.column(0).to_numpy(zero_copy_only=False)
            for begin, texts in in_slices(batch.column(1)):
                buckets, owner = ngram_buckets(Words(texts, lower=True))
                counts[0] += np.bincount(buckets, minlength=1 << BUCKET_BITS)
                counts[1] += np.bincount(buckets[is_good[begin + owner]], minlength=1 << BUCKET_BITS)
        at = np.flatnonzero(counts[0])
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(counts[0][at]), pa.array(counts[1][at])], names=["bucket", "n", "n_good"])

    sums = rows.mapInArrow(count, "bucket long, n long, n_good long").groupBy("bucket").agg(F.sum("n").alias("n"), F.sum("n_good").alias("n_good")).toArrow()
    counts = np.ones((2, 1 << BUCKET_BITS))
    counts[:, sums["bucket"].to_numpy()] += [sums["n"].to_numpy(), sums["n_good"].to_numpy()]
    if counts[1].sum() == counts.shape[1]:
        return np.zeros(counts.shape[1])
    share = counts / counts.sum(axis=1, keepdims=True)
    return np.log(share[1] / share[0])


def _repeated_lines(data: bytes) -> int:
    """Lines with a word that equal an earlier line."""
    lines = [line for line in data.split(b"\n") if line and not line.isspace()]
    return len(lines) - len(set(lines))


def _repeated_words(hashes: np.ndarray) -> int:
    """Words in three-word windows that occur twice or more in the text."""
    if len(hashes) < 4:
        return 0
    value = mix(mix(hashes[:-2] * np.uint64(3) + hashes[1:-1]) + hashes[2:])
    order = np.argsort(value, kind="stable")
    equal = np.flatnonzero(value[order][1:] == value[order][:-1])
    covered = np.zeros(len(hashes), dtype=bool)
    at = np.concatenate((order[equal], order[equal + 1]))
    for shift in range(3):
        covered[at + shift] = True
    return int(covered.sum())


def rate_documents(docs: DataFrame, ratio: np.ndarray, min_words: int = 50, max_repeated: int = 50, min_score: float = -0.5,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row: ``n_words``, ``word_chars`` (characters in words), ``n_symbols``
    (of ``#*$%&|<>``), ``n_dup_lines``, ``n_repeat_words``, ``base_failed`` (too few
    words, or more than ``max_repeated`` per cent of them repeated), ``kept`` (base
    rules passed and a score of ``min_score`` or more) and ``score``.

    A null text has no words and fails; its score is 0.  Repeated rows are rated
    each, other columns are ignored, an empty table gives an empty result."""
    sent = docs.sparkSession.sparkContext.broadcast(ratio)
    names = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "score"]

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, texts in in_slices(batch.column(1)):
                words = Words(texts)
                n = np.diff(words.first)
                # Characters are the bytes that don't continue one.
                bounds = words.text_start
                in_text = lambda flags: np.diff(np.concatenate((np.zeros(1, dtype=np.int64), np.cumsum(flags)))[bounds])
                plain = words.bytes
                buckets, owner = ngram_buckets(Words(texts, lower=True))
                grams = np.bincount(owner, minlength=len(texts))
                score = np.bincount(owner, weights=sent.value[buckets], minlength=len(texts)) / np.maximum(grams, 1)
                repeated = [_repeated_words(words.hashes[a:b]) for a, b in zip(words.first, words.first[1:])]
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(begin, len(texts)), pa.array(n, pa.int64()), pa.array(in_text(~SPACE[plain] & ((plain & 0xC0) != 0x80)), pa.int64()),
                    pa.array(in_text(_SYMBOL[plain]), pa.int64()), pa.array(map(_repeated_lines, texts), pa.int64()),
                    pa.array(repeated, pa.int64()), pa.array(score)], names=names)

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("binary").alias("text"))
    rated = rows.mapInArrow(rate, ", ".join(f"{c} long" for c in names[:-1]) + ", score double")
    failed = (F.col("n_words") < min_words) | (F.col("n_repeat_words") * 100 > F.col("n_words") * max_repeated)
    return rated.select(*names[:-1], failed.alias("base_failed"), (~failed & (F.col("score") >= min_score)).alias("kept"), "score")
