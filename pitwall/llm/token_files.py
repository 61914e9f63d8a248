"""Token ids of a corpus in bit-packed files, for training readers.

File format (all numbers little-endian)::

    blocks     ids in blocks of 65,536, each id in ``width`` bits, lowest bit first
    documents  id of every document as int64, then one byte each: 1 if it has an id
    starts     int64 position of every document's first id, and the end of the last
    offsets    int64 byte offset of every block, and the end of the last
    trailer    int64 documents, ids, blocks, width, then the 8 bytes ``PWTOKENS``

``width`` is the fewest bits that hold every id of the vocabulary.  Eight ids
fill exactly ``width`` bytes, so blocks pack and unpack with a few array
operations, and any range of ids is read without touching the blocks around it.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F
from tokenizers import Tokenizer

from pitwall.llm.bpe import ByteVocabulary
from pitwall.llm.files import open_new, open_stored
from pitwall.llm.pieces import read_vocabulary, split
from pitwall.llm.words import use_short_batches
from pitwall.sources.tables import stage, work_dir

BLOCK = 65_536
MAGIC = b"PWTOKENS"


def pack(ids: np.ndarray, width: int) -> bytes:
    """Store each id in ``width`` bits (1 to 32); the last byte group is filled with zeros."""
    lanes = np.zeros((-(-len(ids) // 8), 8), dtype=np.uint64)
    lanes.reshape(-1)[:len(ids)] = ids
    out = np.zeros((len(lanes), width), dtype=np.uint8)
    for lane in range(8):
        byte, shift = divmod(lane * width, 8)
        value = lanes[:, lane] << np.uint64(shift)
        for k in range(-(-(shift + width) // 8)):
            out[:, byte + k] |= (value >> np.uint64(8 * k)).astype(np.uint8)
    return out.tobytes()


def unpack(data: bytes, width: int, count: int) -> np.ndarray:
    """The first ``count`` ids of packed data, as uint32."""
    groups = np.frombuffer(data, dtype=np.uint8).reshape(-1, width)
    out = np.zeros((len(groups), 8), dtype=np.uint32)
    for lane in range(8):
        byte, shift = divmod(lane * width, 8)
        value = np.zeros(len(groups), dtype=np.uint64)
        for k in range(-(-(shift + width) // 8)):
            value |= groups[:, byte + k].astype(np.uint64) << np.uint64(8 * k)
        out[:, lane] = (value >> np.uint64(shift)) & np.uint64((1 << width) - 1)
    return out.reshape(-1)[:count]


class TokenFileWriter:
    """Writes one file, document by document; holds one block of ids at a time."""

    def __init__(self, folder: str, width: int) -> None:
        self.path, self.out = open_new(folder, ".tokens")
        self.width, self.rest, self.held = width, [], 0
        self.docs, self.starts, self.offsets = [], [0], [0]

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        self.docs.append(doc_id)
        self.starts.append(self.starts[-1] + len(ids))
        self.rest.append(ids)
        self.held += len(ids)
        if self.held >= BLOCK:
            self._flush(self.held - self.held % BLOCK)

    def _flush(self, upto: int) -> None:
        ids = np.concatenate(self.rest) if self.rest else np.zeros(0, dtype=np.uint32)
        for at in range(0, upto, BLOCK):
            data = pack(ids[at:min(at + BLOCK, upto)], self.width)
            self.out.write(data)
            self.offsets.append(self.offsets[-1] + len(data))
        self.rest, self.held = [ids[upto:]], len(ids) - upto

    def close(self) -> None:
        self._flush(self.held)
        known = np.array([d is not None for d in self.docs], dtype=np.uint8)
        self.out.write(np.array([d or 0 for d in self.docs], dtype="<i8").tobytes() + known.tobytes())
        self.out.write(np.array(self.starts + self.offsets, dtype="<i8").tobytes())
        self.out.write(np.array([len(self.docs), self.starts[-1], len(self.offsets) - 1, self.width], dtype="<i8").tobytes() + MAGIC)
        self.out.close()


class TokenFile:
    """Random access to a stored file: ``docs``, ``starts`` and any range of ids."""

    def __init__(self, path: str) -> None:
        self.file = open_stored(path)
        size = self.file.size()
        trailer = self.file.read_at(40, size - 40)
        if trailer[32:] != MAGIC:
            raise ValueError(f"{path} is not a token file")
        n, self.n_ids, blocks, self.width = np.frombuffer(trailer[:32], dtype="<i8").tolist()
        index = self.file.read_at(9 * n + 8 * (n + 1 + blocks + 1), size - 40 - 9 * n - 8 * (n + blocks + 2))
        known = np.frombuffer(index, dtype=np.uint8, count=n, offset=8 * n)
        self.docs = [d if k else None for d, k in zip(np.frombuffer(index, dtype="<i8", count=n).tolist(), known)]
        rest = np.frombuffer(index, dtype="<i8", offset=9 * n)
        self.starts, self.offsets = rest[:n + 1], rest[n + 1:]

    def ids(self, start: int, end: int) -> np.ndarray:
        """Ids at positions ``start`` to ``end`` (exclusive)."""
        if start >= end:
            return np.zeros(0, dtype=np.uint32)
        first, last = start // BLOCK, (end - 1) // BLOCK + 1
        data = self.file.read_at(int(self.offsets[last] - self.offsets[first]), int(self.offsets[first]))
        return unpack(data, self.width, min(last * BLOCK, self.n_ids) - first * BLOCK)[start - first * BLOCK:end - first * BLOCK]


class PieceIds(dict):
    """Ids of text pieces as bytes, made by the library when first asked for.
    Beyond ``most`` pieces it starts afresh, which costs time but changes no value."""

    def __init__(self, content: str, kind: str, most: int = 1_000_000) -> None:
        super().__init__()
        self.tokenizer, self.vocabulary, self.kind, self.most = Tokenizer.from_str(content), ByteVocabulary(content), kind, most
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()

    def __missing__(self, piece: str) -> bytes:
        if len(self) >= self.most:
            self.clear()
        tokens = self.tokenizer.model.tokenize
        self[piece] = ids = np.array([t.id for word in self.vocabulary.cut(piece) for t in tokens(word)], dtype=self.kind).tobytes()
        return ids

    def encode(self, text: str) -> bytes:
        """Ids of a whole text.  Only one with strings of special tokens isn't cut into pieces."""
        if any(s in text for s in self.vocabulary.special):
            return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, dtype=self.kind).tobytes()
        return b"".join(map(self.__getitem__, split(text)))


@lru_cache(maxsize=1)
def _piece_ids(content: str, kind: str) -> PieceIds:
    """One for all tasks of a worker process."""
    return PieceIds(content, kind)


def token_count(spark: SparkSession, text: Column, vocabulary: str | None = None) -> Column:
    """Number of tokens in whole texts, 0 for a null one."""
    sent = spark.sparkContext.broadcast(read_vocabulary(vocabulary))
    use_short_batches(spark)

    @F.arrow_udf("long")
    def count(texts: pa.Array) -> pa.Array:
        pieces = _piece_ids(sent.value, "<u4")
        return pa.array([len(pieces.encode(t.as_py() or "")) // 4 for t in texts], pa.int64())

    return count(text)


#: Token files are written and read by up to so many tasks, each with several files beyond that.
MOST_TASKS = 20_000


def write_token_files(docs: DataFrame, vocabulary: str | None = None, end_id: int = 2, folder: str | None = None,
                      bytes_per_file: int = 16_000_000, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Tokenise whole texts, append ``end_id`` to each and write the ids, in
    ascending document order, to bit-packed files in ``folder`` (a new one in
    the shared folder by default), about ``bytes_per_file`` of text in each.

    Returns the list of files: ``file`` (their order), ``path``, ``n_docs``,
    ``n_ids``, ``start`` (ids in earlier files).  A null or empty text is the
    end id alone; documents without an id come first; rows that share an id
    stand together, ordered by text.  Other columns are ignored.  An empty
    table gives no files."""
    spark = docs.sparkSession
    folder = folder or work_dir(spark, "token-files")
    content = read_vocabulary(vocabulary)
    width = max(Tokenizer.from_str(content).get_vocab_size() - 1, end_id, 1).bit_length()
    kind = "<u2" if width <= 16 else "<u4"
    sent = spark.sparkContext.broadcast(content)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces, end, out, size = _piece_ids(sent.value, kind), np.array([end_id], dtype=kind).tobytes(), None, 0
        number = TaskContext.get().partitionId() << 32

        def closed() -> pa.RecordBatch:
            out.close()
            return pa.RecordBatch.from_pylist([{"file": number, "path": out.path, "n_docs": len(out.docs), "n_ids": out.starts[-1]}])

        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                if out and size >= bytes_per_file:
                    yield closed()
                    out, size, number = None, 0, number + 1
                out, text = out or TokenFileWriter(folder, width), text.as_py() or ""
                out.add(doc_id, np.frombuffer(pieces.encode(text) + end, dtype=kind))
                size += len(text)
        if out:
            yield closed()

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    total = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    order = [F.asc_nulls_first("doc_id"), F.asc_nulls_first("text")]
    ordered = rows.repartitionByRange(max(1, min(math.ceil(total / bytes_per_file), MOST_TASKS)), order[0]).sortWithinPartitions(*order)
    files = stage(ordered.mapInArrow(write, "file long, path string, n_docs long, n_ids long"), "token-file-list")
    # One small row per file: a million of them stand for some 16 TB of text.
    before = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    return files.withColumn("start", F.coalesce(F.sum("n_ids").over(before), F.lit(0)))


def read_token_files(files: DataFrame, ids_at_once: int = 1_000_000) -> DataFrame:
    """Per document of the listed files: ``doc_id``, ``start`` (ids of all
    documents before it), ``n_tokens`` and ``ids_crc32``, the CRC-32 of its ids
    as 32-bit little-endian integers."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, before in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                file = TokenFile(path)
                at, n = 0, len(file.docs)
                while at < n:
                    upto = max(at + 1, int(np.searchsorted(file.starts, file.starts[at] + ids_at_once, side="right")) - 1)
                    upto = min(upto, n)
                    data = memoryview(file.ids(int(file.starts[at]), int(file.starts[upto])).astype("<u4").tobytes())
                    bounds = (file.starts[at:upto + 1] - file.starts[at]).tolist()
                    crcs = [zlib.crc32(data[4 * a:4 * b]) for a, b in zip(bounds, bounds[1:])]
                    yield pa.RecordBatch.from_arrays([
                        pa.array(file.docs[at:upto], pa.int64()), pa.array(file.starts[at:upto] + before, pa.int64()),
                        pa.array(np.diff(file.starts[at:upto + 1]), pa.int64()), pa.array(crcs, pa.int64())], names=["doc_id", "start", "n_tokens", "ids_crc32"])
                    at = upto

    spread = files.select("path", "start").repartition(max(1, min(files.count(), MOST_TASKS)), "path")
    return spread.mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")
