"""Exact nearest neighbours by inner product, selected through histograms.

Every query vector is scored against every stored vector.  Instead of sorting
the scores, each round counts them in a histogram per query, summed over all
tasks, and narrows the range that holds the query's k-th best score to one bin.
After a few rounds the k-th score is known exactly.  A last pass keeps the
scores above it and fills up with the smallest ids among those equal to it.

Queries are taken in blocks of bounded size, each sent to all tasks; stored
vectors are only ever read in place.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from pitwall.sources.tables import stage, work_dir

#: A histogram round splits the range of each query into 2^BITS bins.
BITS = 7
_RESULT = "query_id long, rank int, vec_id long, score long"


def integer_vectors(vectors: DataFrame, scale: int = 1024, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``id`` and ``v``, every component x as floor(scale * x) in double arithmetic.

    Leaves out vectors that are null or hold a null, an infinity or a NaN, and
    rows without an id.  Of rows that share an id, the smallest vector counts."""
    v = F.col(vector_col)
    finite = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x.cast("double")) < float("inf")))
    rows = vectors.where(F.col(id_col).isNotNull() & v.isNotNull() & finite)
    scaled = F.transform(v, lambda x: F.floor(F.lit(float(scale)) * x.cast("double")).cast("long"))
    return rows.select(F.col(id_col).cast("long").alias("id"), scaled.alias("v")).groupBy("id").agg(F.min("v").alias("v"))


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    """Rows of integers, shorter ones filled up with zeros."""
    sizes = column.value_lengths().to_numpy(zero_copy_only=False)
    out = np.zeros((len(column), width), dtype=np.int64)
    out[np.arange(width) < sizes[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
    return out


def _scores(queries: np.ndarray, ids: np.ndarray, most: int, batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Candidate ids, their scores (query by candidate) and which of them count,
    a few million scores at a time."""
    width = queries.shape[1]
    # Products of whole numbers are exact in doubles while the sums stay below 2^53.
    exact = float(np.abs(queries).max(initial=0)) * most * width < 2.0**53
    left = queries.astype(np.float64) if exact else queries
    rows = max(1, 2_000_000 // len(queries))
    for batch in batches:
        found, vectors = batch.column(0).to_numpy(zero_copy_only=False), _matrix(batch.column(1), width)
        for at in range(0, len(found), rows):
            part = vectors[at:at + rows]
            scores = left @ (part.astype(np.float64) if exact else part).T
            yield found[at:at + rows], scores.astype(np.int64, copy=False), ids[:, None] != found[None, at:at + rows]


def top_k(vectors: DataFrame, is_query, k: int = 10, block: int = 4096) -> DataFrame:
    """The ``k`` best other vectors of each query, by inner product.

    ``vectors`` has ``id`` and ``v`` (array of long), ids unique; ``is_query`` is
    a condition on ``id``.  Returns ``query_id``, ``rank`` from 1, ``vec_id`` and
    ``score``; ties go to the smaller id, a query with fewer than ``k`` others
    gets them all.  Vectors of unequal length count as filled up with zeros.
    Scores must fit in a long, else the job fails."""
    spark = vectors.sparkSession
    vectors = stage(vectors, "topk-vectors")
    size = F.aggregate("v", F.lit(0.0), lambda s, x: F.greatest(s, F.abs(x.cast("double"))))
    n, width, most = vectors.agg(F.count_if(is_query), F.max(F.size("v")), F.max(size)).first()
    out = work_dir(spark, "topk")
    spark.createDataFrame([], _RESULT).write.parquet(out)
    if not n:
        return spark.read.parquet(out)
    blocks = -(-n // block)
    # Blocks by hash differ in size by a few per cent at most, as ids are unique.
    queries = vectors.where(is_query).withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks)))
    for i in range(blocks):
        rows = queries.where(F.col("block") == i).select("id", "v").orderBy("id").toArrow()
        if len(rows):
            matrix = _matrix(rows["v"].combine_chunks(), width)
            if float(np.abs(matrix).astype(np.float64).sum(axis=1).max()) * most >= 2.0**62:
                raise ArithmeticError("inner products of these vectors don't fit in 64 bits")
            _best(vectors, rows["id"].to_numpy(), matrix, int(most), k).write.mode("append").parquet(out)
    return spark.read.schema(_RESULT).parquet(out)


def _best(vectors: DataFrame, ids: np.ndarray, queries: np.ndarray, most: int, k: int) -> DataFrame:
    """Results of one block of queries."""
    context = vectors.sparkSession.sparkContext
    # |score| <= sum |q| * most: the first range of each query, as a power of two.
    bits = int(np.abs(queries).sum(axis=1).max() * most).bit_length() + 1
    shift = -(-bits // BITS) * BITS
    low = np.full(len(ids), -(1 << (bits - 1)), dtype=np.int64)
    above = np.zeros(len(ids), dtype=np.int64)
    everything = np.zeros(len(ids), dtype=bool)
    while shift:
        shift -= BITS
        sent = context.broadcast((queries, ids, low, shift))

        def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            queries, ids, low, shift = sent.value
            counts = np.zeros(len(ids) << BITS, dtype=np.int64)
            line = np.arange(len(ids))[:, None] << BITS
            for _, scores, other in _scores(queries, ids, most, batches):
                bins = (scores - low[:, None]) >> shift
                counts += np.bincount((line + bins)[other & (bins >= 0) & (bins < 1 << BITS)], minlength=len(counts))
            at = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(counts[at])], names=["bin", "n"])

        sums = vectors.mapInArrow(count, "bin long, n long").groupBy("bin").agg(F.sum("n").alias("n")).toArrow()
        table = np.zeros(len(ids) << BITS, dtype=np.int64)
        table[sums["bin"].to_numpy()] = sums["n"].to_numpy()
        table = table.reshape(len(ids), -1)
        # Scores in a bin or above it; the k-th best lies in the last bin where these are k or more.
        upward = table[:, ::-1].cumsum(axis=1)[:, ::-1] + above[:, None]
        everything |= upward[:, 0] < k
        chosen = np.maximum((upward >= k).sum(axis=1) - 1, 0)
        line = np.arange(len(ids))
        above = upward[line, chosen] - table[line, chosen]
        low = low + (chosen << shift)
        sent.unpersist()
    # A query with fewer than k others takes whatever there is.
    low[everything], above[everything] = np.iinfo(np.int64).min, 0
    sent = context.broadcast((queries, ids, low, k - above))

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries, ids, limit, wanted = sent.value
        ties: list[np.ndarray] = [np.zeros(0, dtype=np.int64)] * len(ids)
        for found, scores, other in _scores(queries, ids, most, batches):
            q, c = np.nonzero(other & (scores > limit[:, None]))
            yield pa.RecordBatch.from_arrays([pa.array(ids[q]), pa.array(found[c]), pa.array(scores[q, c])], names=["query_id", "vec_id", "score"])
            equal = other & (scores == limit[:, None])
            for q in np.flatnonzero(equal.any(axis=1)):
                # Only the smallest ids can be wanted, here as in the whole.
                ties[q] = np.sort(np.concatenate((ties[q], found[equal[q]])))[:wanted[q]]
        for q in np.flatnonzero([len(t) > 0 for t in ties]):
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(ties[q]), ids[q])), pa.array(ties[q]), pa.array(np.full(len(ties[q]), limit[q]))], names=["query_id", "vec_id", "score"])

    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    found = vectors.mapInArrow(pick, "query_id long, vec_id long, score long").withColumn("rank", rank).where(F.col("rank") <= k)
    return found.select("query_id", "rank", "vec_id", "score")
