"""Ranked lexical search by pipelined term partitioning.

Every document is ranked for every query item by the terms they share, rare terms
counting more.  One pass over the texts finds, per document, the terms of the items
and how often they occur; the documents stay in shards of bounded size.  Terms are
then dealt to owners, the rarest first.  Bundles of sparse accumulators, one partial
score for an item and a document, go from owner to owner: each is a cogroup of the
bundles with the owner's postings that adds integer contributions.

After each owner an accumulator is dropped if its document can't be among the best
any more, whatever the terms to come add.  So the frequent terms, which occur in
most documents, meet few accumulators, and the result stays exact.

Items are taken in blocks of bounded size, each against all documents.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from pitwall.llm.words import Words, in_slices
from pitwall.sources.tables import stage, work_dir

#: Turns each ASCII character that is neither letter nor digit into a space, A-Z into a-z.
TERM_BYTES = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in range(256)).lower()
#: Share of all postings that the owners before the last one get in all.
OWNED_BEFORE = (0.02, 0.25)
#: A shard is closed at so many postings.
SHARD_POSTINGS = 1 << 19
#: Scores that one step of an owner holds at once.
CELLS = 1 << 21
#: Stands for a document without an id, after all others.
NO_ID = 2**63 - 1
_RESULT = "item_id long, rank int, doc_id long, score long"
_BUNDLE = "shard long, doc int, doc_id long, item int, score long"


def _terms(texts: list[bytes]) -> Words:
    return Words([t.translate(TERM_BYTES) for t in texts])


def _item_terms(items: DataFrame) -> pa.Table:
    """``item`` and ``term`` (a 64-bit hash), each pair once."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, texts in in_slices(batch.column(1)):
                words = _terms(texts)
                owner = np.repeat(np.arange(begin, begin + len(texts)), np.diff(words.first))
                yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(owner)), pa.array(words.hashes.view(np.int64))], names=["item", "term"])

    return items.mapInArrow(run, "item int, term long").distinct().toArrow()


def _postings(docs: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    """``shard``, ``doc`` (its number there), ``doc_id``, ``n`` (its terms with repeats),
    and ``terms`` and ``tf`` of those in the sorted ``vocabulary``, for every
    document with a term."""
    sent = docs.sparkSession.sparkContext.broadcast(vocabulary)
    names = ["shard", "doc", "doc_id", "n", "terms", "tf"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = sent.value
        shard, docs, held = TaskContext.get().partitionId() << 32, 0, 0
        for batch in batches:
            for begin, texts in in_slices(batch.column(1)):
                words = _terms(texts)
                sizes = np.diff(words.first)
                at = np.searchsorted(vocabulary, words.hashes).clip(max=len(vocabulary) - 1)
                hit = vocabulary[at] == words.hashes
                owner = np.repeat(np.arange(len(texts)), sizes)[hit]
                pairs, tf = np.unique(owner * len(vocabulary) + at[hit], return_counts=True)
                first = np.searchsorted(pairs, np.arange(len(texts) + 1) * len(vocabulary))
                lists = [pa.ListArray.from_arrays(pa.array(first, pa.int32()), pa.array(x.astype(np.int32))) for x in (pairs % len(vocabulary), tf)]
                if held > SHARD_POSTINGS:
                    shard, docs, held = shard + 1, 0, 0
                columns = [pa.array(np.full(len(texts), shard)), pa.array(np.arange(docs, docs + len(texts), dtype=np.int32)),
                           batch.column(0).slice(begin, len(texts)), pa.array(sizes.astype(np.int64)), *lists]
                docs, held = docs + len(texts), held + len(pairs)
                yield pa.RecordBatch.from_arrays(columns, names=names).filter(pa.array(sizes > 0))

    return stage(docs.mapInArrow(run, "shard long, doc int, doc_id long, n long, terms array<int>, tf array<int>"), "postings")


def _document_counts(postings: DataFrame, size: int) -> np.ndarray:
    """How many documents hold each term of the vocabulary."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(size, dtype=np.int64)
        for batch in batches:
            found += np.bincount(batch.column(0).flatten().to_numpy(), minlength=size)
        at = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(found[at])], names=["term", "n"])

    sums = postings.select("terms").mapInArrow(run, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).toArrow()
    out = np.zeros(size, dtype=np.int64)
    out[sums["term"].to_numpy()] = sums["n"].to_numpy()
    return out


def _owned(postings: DataFrame, owner_of: np.ndarray, owner: int, weight: np.ndarray, n_docs: int, n_terms: int) -> DataFrame:
    """The postings of one owner's terms with what each adds to a score."""
    sent = postings.sparkSession.sparkContext.broadcast((owner_of, weight))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        owner_of, weight = sent.value
        for batch in batches:
            rows = np.repeat(np.arange(len(batch)), batch.column("terms").value_lengths().to_numpy())
            terms, tf = (batch.column(c).flatten().to_numpy() for c in ("terms", "tf"))
            mine = owner_of[terms] == owner
            rows, terms, tf = rows[mine], terms[mine], tf[mine].astype(np.int64)
            m = 10 + (90 * batch.column("n").to_numpy() * n_docs) // n_terms
            added = weight[terms] * ((1_000_000_000 * tf) // (1000 * tf + 8 * m[rows]))
            first = np.searchsorted(rows, np.arange(len(batch) + 1))
            lists = [pa.ListArray.from_arrays(pa.array(first, pa.int32()), pa.array(x)) for x in (terms, added)]
            out = pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("shard", "doc", "doc_id")), *lists], names=["shard", "doc", "doc_id", "terms", "added"])
            yield out.filter(pa.array(np.diff(first) > 0))

    return postings.mapInArrow(run, "shard long, doc int, doc_id long, terms array<int>, added array<long>")


def _best(scores: np.ndarray, k: int) -> np.ndarray:
    """The k-th highest score of each column, 1 if there is none."""
    if len(scores) < k:
        return np.ones(scores.shape[1], dtype=np.int64)
    return np.maximum(np.partition(scores, len(scores) - k, axis=0)[len(scores) - k], 1)


def _through_owner(bundles: DataFrame, owned: DataFrame, items_of: tuple[np.ndarray, np.ndarray], least: np.ndarray, ahead: np.ndarray, k: int) -> DataFrame:
    """Send the bundles through one owner.  ``least`` is a score that the k-th best
    document of each item reaches for sure, ``ahead`` what later owners can add at most."""
    sent = bundles.sparkSession.sparkContext.broadcast((*items_of, least, ahead))

    def add(bundle: pa.Table, postings: pa.Table) -> pa.Table:
        first_item, items, least, ahead = sent.value
        width, last = len(least), not ahead.any()
        docs = np.concatenate([t["doc"].to_numpy() for t in (bundle, postings)])
        ids = np.concatenate([t["doc_id"].to_numpy() for t in (bundle, postings)])
        docs, at = np.unique(docs, return_index=True)
        ids = ids[at]
        row, item, score = np.searchsorted(docs, bundle["doc"].to_numpy()), bundle["item"].to_numpy(), bundle["score"].to_numpy()
        order = np.argsort(row, kind="stable")
        row, item, score = row[order], item[order], score[order]
        lists = postings["terms"].combine_chunks()
        p_row = np.repeat(np.searchsorted(docs, postings["doc"].to_numpy()), lists.value_lengths().to_numpy())
        terms, added = lists.flatten().to_numpy(), postings["added"].combine_chunks().flatten().to_numpy()
        order = np.argsort(p_row, kind="stable")
        p_row, terms, added = p_row[order], terms[order], added[order]
        found = []
        step = max(k, CELLS // width)
        for begin in range(0, len(docs), step):
            cells = np.zeros((min(step, len(docs) - begin), width), dtype=np.int64)
            here = slice(*np.searchsorted(row, (begin, begin + step)))
            cells[row[here] - begin, item[here]] = score[here]
            here = np.arange(*np.searchsorted(p_row, (begin, begin + step)))
            for part in np.array_split(here, 1 + len(here) // (1 << 17)):
                # Every item with the term gets what the posting adds.
                count = first_item[terms[part] + 1] - first_item[terms[part]]
                each = np.repeat(part, count)
                nth = np.arange(len(each)) - np.repeat(np.cumsum(count) - count, count)
                np.add.at(cells.reshape(-1), (p_row[each] - begin) * width + items[first_item[terms[each]] + nth], added[each])
            hopeful = (cells > 0) & (cells + ahead >= np.maximum(least, _best(cells, k)))
            r, i = np.nonzero(hopeful)
            found.append((r + begin, i, cells[r, i]))
        r, i, s = (np.concatenate(x) for x in zip(*found))
        if last:
            # Equal scores can be many; the smaller ids win, here as in the whole.
            order = np.lexsort((ids[r], -s, i))
            r, i, s = r[order], i[order], s[order]
            place = np.arange(len(i)) - np.searchsorted(i, i)
            r, i, s = r[place < k], i[place < k], s[place < k]
        shard = (postings if len(postings) else bundle)["shard"][0].as_py()
        return pa.table({"shard": np.full(len(r), shard), "doc": docs[r].astype(np.int32), "doc_id": ids[r], "item": i.astype(np.int32), "score": s})

    return stage(bundles.groupBy("shard").cogroup(owned.groupBy("shard")).applyInArrow(add, _BUNDLE), "bundles")


def _ranks(bundles: DataFrame, k: int) -> DataFrame:
    place = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), "doc_id", "shard", "doc"))
    return bundles.withColumn("rank", place).where(F.col("rank") <= k)


def rank_documents(docs: DataFrame, items: DataFrame, k: int = 10, block: int = 1000, id_col: str = "doc_id",
                   text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """The ``k`` documents with the highest scores above 0 for each item: ``item_id``,
    ``rank`` from 1, ``doc_id`` and ``score``, equal scores by ascending ``doc_id``.

    Terms are runs of letters, digits and characters beyond ASCII, A-Z in lower case.
    A term's weight falls with the share of documents that hold it; its part of the
    score grows with its occurrences in the document, less so in a longer one.  Null
    texts have no terms.  Rows that share an item id are one item with the terms of all;
    every row of ``docs`` is a document, one without an id comes last among equals."""
    spark = docs.sparkSession
    docs = docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(NO_ID)).alias("doc_id"), F.col(text_col).cast("binary").alias("text"))
    items = items.select(F.col(item_col).cast("long").alias("item_id"), F.col(item_text_col).cast("binary").alias("text"))
    out = work_dir(spark, "ranking")
    spark.createDataFrame([], _RESULT).write.parquet(out)
    blocks = -(-items.select("item_id").distinct().count() // block)
    for i in range(blocks):
        # Blocks by hash differ in size by a few per cent at most.
        rows = items.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == i)
        names = rows.select("item_id").distinct().orderBy("item_id").toArrow()["item_id"].to_pylist()
        number = F.broadcast(spark.createDataFrame([(x, n) for n, x in enumerate(names)], "name long, item int"))
        numbered = rows.join(number, F.col("item_id").eqNullSafe(F.col("name"))).select("item", "text")
        found = _rank_block(spark, docs, _item_terms(numbered), len(names), k)
        if found is not None:
            found = found.join(number, "item").select(F.col("name").alias("item_id"), "rank", F.nullif("doc_id", F.lit(NO_ID)).alias("doc_id"), "score")
            found.write.mode("append").parquet(out)
    return spark.read.schema(_RESULT).parquet(out)


def _rank_block(spark: SparkSession, docs: DataFrame, pairs: pa.Table, width: int, k: int) -> DataFrame | None:
    """Results of ``width`` items with these ``pairs`` of item and term; None without any term."""
    vocabulary, term = np.unique(pairs["term"].to_numpy().view(np.uint64), return_inverse=True)
    item = pairs["item"].to_numpy().astype(np.int64)
    if not len(vocabulary):
        return None
    postings = _postings(docs, vocabulary)
    n_docs, n_terms = postings.agg(F.count("*"), F.sum("n")).first()
    if not n_docs:
        return None
    often = _document_counts(postings, len(vocabulary))
    weight = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * x + 1))) for x in often.tolist()], dtype=np.int64)
    order = np.argsort(term, kind="stable")
    items_of = np.searchsorted(term[order], np.arange(len(vocabulary) + 1)), item[order]

    # Rare terms go to the first owners.
    rarest = np.argsort(often, kind="stable")
    owner_of = np.empty(len(vocabulary), dtype=np.int64)
    owner_of[rarest] = np.searchsorted(np.array(OWNED_BEFORE) * often.sum(), often[rarest].cumsum())
    least = np.ones(width, dtype=np.int64)
    bundles = spark.createDataFrame([], _BUNDLE)
    for owner in range(len(OWNED_BEFORE) + 1):
        ahead = np.zeros(width, dtype=np.int64)
        later = owner_of[term] > owner
        # No occurrence adds a million times its weight.
        np.add.at(ahead, item[later], weight[term[later]] * 1_000_000)
        bundles = _through_owner(bundles, _owned(postings, owner_of, owner, weight, n_docs, n_terms), items_of, least, ahead, k)
        if owner < len(OWNED_BEFORE):
            reached = _ranks(bundles, k).where(F.col("rank") == k).select("item", "score").toArrow()
            least[reached["item"].to_numpy()] = reached["score"].to_numpy()
    return _ranks(bundles, k)
