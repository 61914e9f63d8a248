"""Language identification by nearest centroid.

A text becomes a vector of its letter n-grams (one to three characters, hashed
into a fixed number of buckets), weighted by TF-IDF and scaled to length one.
Every language has several centroids, found by clustering its training texts,
so dialects, registers and noisy pages don't blur into one.  A text gets the
language of the centroid with the highest cosine, and is rejected when even that
one is much farther away than nearly all training texts of the language were.
Short texts have few n-grams and lie farther from every centroid; the distance is
corrected for that, so they aren't rejected for being short.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from pitwall.llm.words import use_short_batches

#: n-grams are counted in 2^BUCKET_BITS buckets.
BUCKET_BITS = 13
DIM = 1 << BUCKET_BITS
UNKNOWN = "und"


@dataclass
class LanguageModel:
    """``idf`` per bucket; unit ``centroids``, each with its language and the
    least closeness that counts as that language."""

    idf: np.ndarray
    centroids: np.ndarray
    languages: list[str]
    least: np.ndarray


def _counts(texts: list[str]) -> np.ndarray:
    """n-gram counts of whole texts, one row each.  Digits, marks and white space
    count as one separator, so numbers and layout say nothing about a language."""
    out = np.zeros((len(texts), DIM), dtype=np.float32)
    for row, text in enumerate(texts):
        for begin in range(0, len(text), 1 << 18):
            # Pieces overlap by two characters, so no n-gram is lost at their borders.
            part = text[max(0, begin - 2):begin + (1 << 18)].lower().encode("utf-32-le", "replace")
            code = np.frombuffer(part, dtype=np.uint32).astype(np.uint64)
            code = np.where((code < 97) | ((code > 122) & (code < 170)), np.uint64(32), code)
            code = code[np.concatenate(([True], (code[1:] != 32) | (code[:-1] != 32)))]
            one = code * np.uint64(0x9E3779B97F4A7C15)
            two = one[:-1] * np.uint64(31) + one[1:]
            three = two[:-1] * np.uint64(31) + one[2:]
            grams = np.concatenate((one[code != 32], two, three))
            grams = (grams ^ (grams >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
            out[row] += np.bincount((grams >> np.uint64(64 - BUCKET_BITS)).astype(np.int64), minlength=DIM)
    return out


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-12)


def _vectors(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    rows = np.log1p(counts)
    rows *= idf
    rows /= np.maximum(np.sqrt(np.einsum("ij,ij->i", rows, rows)), 1e-12)[:, None]
    return rows


def _closeness(cosine: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Cosine over what a text with so many n-grams can reach."""
    n = counts.sum(axis=1)
    return cosine / np.sqrt((n + 1) / (n + 200))


def _runs(texts: list | pd.Series, most: int = 100) -> Iterator[tuple[int, list[str]]]:
    for begin in range(0, len(texts), most):
        yield begin, [t or "" for t in texts[begin:begin + most]]


def _clusters(rows: np.ndarray, k: int, rounds: int = 20) -> np.ndarray:
    """Unit centroids by spherical k-means, started from rows far from each other."""
    chosen = [0]
    while len(chosen) < min(k, len(rows)):
        chosen.append(int((rows @ rows[chosen].T).max(axis=1).argmin()))
    centroids = rows[chosen]
    for _ in range(rounds):
        nearest = (rows @ centroids.T).argmax(axis=1)
        moved = _unit(np.stack([rows[nearest == i].sum(axis=0) if (nearest == i).any() else centroids[i] for i in range(len(centroids))]))
        if np.allclose(moved, centroids, atol=1e-6):
            break
        centroids = moved
    return centroids


def train(docs: DataFrame, centroids: int = 4, most_texts: int = 1000, margin: float = 0.4,
          text_col: str = "text", lang_col: str = "lang") -> LanguageModel:
    """Learn from labelled documents.

    Document frequencies count every document given.  Centroids are fitted on at
    most ``most_texts`` documents per language, those with the smallest
    hashes, a repeated text once.  A text is accepted from ``margin`` times the closeness that 99 per
    cent of the training texts reach.  Rows without text or language are ignored;
    without any row the model knows no language."""
    use_short_batches(docs.sparkSession)
    rows = docs.where(F.col(text_col).isNotNull() & F.col(lang_col).isNotNull())

    def frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, found = 0, np.zeros(DIM, dtype=np.int64)
        for batch in batches:
            for _, texts in _runs(batch.column(0).to_pylist()):
                found += np.count_nonzero(_counts(texts), axis=0)
                n += len(texts)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(DIM + 1)), pa.array(np.append(found, n))], names=["bucket", "n"])

    sums = rows.select(text_col).mapInArrow(frequencies, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    found = np.zeros(DIM + 1)
    found[sums["bucket"].to_numpy()] = sums["n"].to_numpy()
    idf = (np.log((1 + found[-1]) / (1 + found[:-1])) + 0.1).astype(np.float32)

    hashed = rows.select(F.col(lang_col).cast("string").alias("lang"), F.xxhash64(text_col).alias("h"), F.col(text_col).alias("text"))
    # First the hash up to which a language's texts are taken, so only that many texts are moved.
    # The smallest hashes of 64 parts come first: a common language is no single task's work.
    least = hashed.select("lang", "h", F.pmod("h", F.lit(64)).alias("part")).distinct()
    for keys in (["lang", "part"], ["lang"]):
        place = F.row_number().over(Window.partitionBy(*keys).orderBy("h"))
        least = least.withColumn("place", place).where(F.col("place") <= most_texts).drop("place")
    # One row per language, so it can be broadcast at any size of the corpus.
    limits = F.broadcast(least.groupBy("lang").agg(F.max("h").alias("last")))
    sample = hashed.join(limits, "lang").where("h <= last").select("lang", "h", "text").dropDuplicates(["lang", "h"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, texts in _runs(batch.column(2).to_pylist()):
                grams = pa.array([row.tobytes() for row in _counts(texts)], pa.binary())
                yield pa.RecordBatch.from_arrays([batch.column(i).slice(begin, len(texts)) for i in (0, 1)] + [grams], names=["lang", "h", "grams"])

    def fit(own: pd.DataFrame) -> pd.DataFrame:
        counts = np.frombuffer(b"".join(own.sort_values("h")["grams"]), dtype=np.float32).reshape(-1, DIM)
        vectors = _vectors(counts, idf)
        found = _clusters(vectors, centroids)
        least = margin * np.quantile(_closeness((vectors @ found.T).max(axis=1), counts), 0.01)
        return pd.DataFrame({"lang": own["lang"].iloc[0], "place": range(len(found)), "centroid": [c.astype(np.float32).tobytes() for c in found], "least": least})

    # A group holds at most ``most_texts`` vectors; the driver gets the centroids alone.
    fitted = (sample.mapInArrow(count, "lang string, h long, grams binary").groupBy("lang")
              .applyInPandas(fit, "lang string, place int, centroid binary, least double").collect())
    fitted.sort(key=lambda r: (r["lang"], r["place"]))
    return LanguageModel(idf, np.frombuffer(b"".join(r["centroid"] for r in fitted), dtype=np.float32).reshape(-1, DIM),
                         [r["lang"] for r in fitted], np.array([r["least"] for r in fitted]))


def predicted(model: LanguageModel, text: Column) -> Column:
    """``lang_pred``, ``score`` and ``rejected`` of a text, see :func:`identify`."""
    sent = SparkSession.active().sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double, rejected boolean")
    def predict(column: pd.Series, letters: pd.Series) -> pd.DataFrame:
        model = sent.value
        centroids = model.centroids.T.astype(np.float32)
        names = np.array([*model.languages, UNKNOWN], dtype=object)
        out = []
        for begin, texts in _runs(column):
            best, score, close = np.full(len(texts), len(names) - 1), np.zeros(len(texts)), np.zeros(len(texts))
            if len(names) > 1:
                known = letters.iloc[begin:begin + len(texts)].to_numpy(dtype=bool)
                counts = _counts(texts)
                cosine = _vectors(counts, model.idf).astype(np.float32) @ centroids
                best = np.where(known, cosine.argmax(axis=1), best)
                score = np.where(known, cosine.max(axis=1), 0.0).clip(0.0, 1.0).astype(np.float64)
                close = _closeness(score, counts)
            out.append(pd.DataFrame({"lang_pred": names[best], "score": score, "rejected": close < np.append(model.least, np.inf)[best]}))
        return pd.concat(out, ignore_index=True)

    return predict(text, F.coalesce(text.rlike(r"\p{L}"), F.lit(False)))


def identify(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row: ``doc_id``, ``lang_pred`` (the nearest centroid's language),
    ``score`` (its cosine, 0 to 1) and ``rejected`` (too far from every learned language).

    A text that is null or has no letter gets ``und``, score 0, and is rejected;
    so does every text if the model knows no language.  Other columns are ignored."""
    return docs.select(F.col(id_col).cast("long").alias("doc_id"), predicted(model, F.col(text_col)).alias("found")).select("doc_id", "found.*")
