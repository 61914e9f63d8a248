"""Removing passages that occur earlier in the corpus.

A word goes if it lies in a window of ``WINDOW`` consecutive words that starts
somewhere earlier: in a document with a smaller id, or before in the same one.
What is left of a repeated passage is its first occurrence.

Windows are compared by 64-bit fingerprints, dealt over buckets that fit in
memory.  Every few megabytes of documents first settle their own repeats: only
the first occurrence of a window among them can be the first of all, the others
are certain to go.  So a passage found in a third of all documents reaches its
bucket once per such piece, not once per document.

A bucket answers with one row for each group of documents, and a group turns the
windows that go into runs of words, one row for each document.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import StructType

from pitwall.llm.words import Words, in_slices, mix, windows, word_ranges

WINDOW = 20

#: Bytes of text whose windows are held in memory together.
PIECE = 4 << 20

_COLUMNS = ("ids", "tags", "counts", "starts", "hashes")
_DEALT = "key int, " + ", ".join(f"{name} binary" for name in _COLUMNS)


def _to_bytes(values: np.ndarray, size: int | None = None) -> bytes:
    """The lowest byte of every value, then the second ones and so on, up to
    ``size``.  High bytes are mostly zero and compress to next to nothing."""
    return np.ascontiguousarray(values).view(np.uint8).reshape(len(values), values.itemsize).T[:size].tobytes()


def _from_bytes(data: bytes, dtype: type, size: int | None = None) -> np.ndarray:
    planes = np.frombuffer(data, dtype=np.uint8).reshape(size or np.dtype(dtype).itemsize, -1)
    out = np.zeros((planes.shape[1], np.dtype(dtype).itemsize), dtype=np.uint8)
    out[:, :len(planes)] = planes.T
    return out.view(dtype).ravel()


def _deal(key: np.ndarray, id_: np.ndarray, tag: np.ndarray, start: np.ndarray, value: np.ndarray | None = None, keys_with_value: int = 0) -> pa.Table:
    """Windows, given in the order of documents and starts, as one row per key.

    Only keys below ``keys_with_value`` carry fingerprints.  Those give up their
    top byte: the bucket stands for the leading bits, and 56 more tell a few
    million windows apart as well as 64 do for the whole corpus."""
    order = np.argsort(key, kind="stable")
    key, id_, tag, start = key[order], id_[order], tag[order], start[order]
    bounds = np.append(np.flatnonzero(np.diff(key, prepend=-1)), len(key))
    rows = []
    for a, b in zip(bounds, bounds[1:]):
        i, t, s = id_[a:b], tag[a:b], start[a:b]
        at = np.flatnonzero(np.concatenate(([True], (i[1:] != i[:-1]) | (t[1:] != t[:-1]))))
        step = np.diff(s, prepend=s[:1])
        step[at] = s[at]
        hashes = _to_bytes(value[order[a:b]], 7) if key[a] < keys_with_value else None
        rows.append((int(key[a]), _to_bytes(np.diff(i[at], prepend=0)), _to_bytes(t[at]), _to_bytes(np.diff(at, append=b - a).astype(np.int32)), _to_bytes(step), hashes))
    columns = zip(*rows) if rows else [[]] * 6
    return pa.table([pa.array(c, t) for c, t in zip(columns, [pa.int32(), *[pa.binary()] * 5])], names=["key", *_COLUMNS])


def _dealt(group: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Id, tag, start and fingerprint (0 where there is none) of all windows in the rows of ``_deal``."""
    parts = []
    for row in zip(*(group.column(c) for c in _COLUMNS)):
        ids, tags, counts, starts, hashes = (x.as_py() for x in row)
        n, step = _from_bytes(counts, np.int32), _from_bytes(starts, np.int32)
        at, total = np.cumsum(n) - n, np.cumsum(step)
        start = (total - np.repeat(total[at] - step[at], n)).astype(np.int32)
        value = np.zeros(len(start), dtype=np.uint64) if hashes is None else _from_bytes(hashes, np.uint64, 7)
        parts.append((np.repeat(np.cumsum(_from_bytes(ids, np.int64)), n), np.repeat(_from_bytes(tags, np.uint32), n), start, value))
    return tuple(map(np.concatenate, zip(*parts)))


def _group_of(id_: np.ndarray, tag: np.ndarray, groups: int) -> np.ndarray:
    """The group of each document, from 0."""
    return (mix(id_.view(np.uint64) ^ mix(tag.astype(np.uint64))) % np.uint64(groups)).astype(np.int32)


def _in_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``PIECE`` bytes of text; a longer text is not split."""
    for batch in batches:
        size = np.cumsum(pc.fill_null(pc.binary_length(batch.column(2)), 0).to_numpy(zero_copy_only=False).astype(np.int64))
        bounds = np.append(np.flatnonzero(np.diff(size // PIECE, prepend=-1)), len(size))
        for a, b in zip(bounds, bounds[1:]):
            yield batch.slice(a, b - a)


def _fingerprints(docs: DataFrame, buckets: int) -> DataFrame:
    """Windows of all documents by bucket.  Keys from ``buckets`` on are groups of
    documents, with windows that are already known to go."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _in_pieces(batches):
            ids, tags = batch.column(0).to_numpy(), batch.column(1).to_numpy().astype(np.uint32)
            order = np.lexsort((tags, ids))
            # Rows that repeat an id and its text are one document.
            order = order[np.concatenate(([True], (np.diff(ids[order]) != 0) | (np.diff(tags[order]) != 0)))[:len(order)]]
            ids, tags = ids[order], tags[order]
            found = []
            for begin, texts in in_slices(batch.column(2).take(pa.array(order))):
                words = Words(texts)
                value, at = windows(words, WINDOW)
                row = np.searchsorted(words.first, at, side="right") - 1
                found.append((value, (row + begin).astype(np.int32), (at - words.first[row]).astype(np.int32)))
            if not found:
                continue
            value, row, start = map(np.concatenate, zip(*found))
            # In document order, equal fingerprints keep their first window.
            by_value = np.argsort(value, kind="stable")
            again = by_value[1:][value[by_value[1:]] == value[by_value[:-1]]]
            key = ((value >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int32)
            key[again] = buckets + _group_of(ids, tags, buckets)[row[again]]
            yield from _deal(key, ids[row], tags[row], start, value, buckets).to_batches()

    return docs.mapInArrow(run, _DEALT)


def _later_windows(group: pa.Table, buckets: int) -> pa.Table:
    """Windows of one bucket that occur earlier, by group of documents."""
    id_, tag, start, value = _dealt(group)
    if group.column("key")[0].as_py() < buckets:
        order = np.argsort(value, kind="stable")
        same = value[order[1:]] == value[order[:-1]]
        shared = order[np.append(same, False) | np.concatenate(([False], same))]
        shared = shared[np.lexsort((start[shared], tag[shared], id_[shared], value[shared]))]
        id_, tag, start, value = id_[shared], tag[shared], start[shared], value[shared]
        # Compare with the first window of the same fingerprint; a document that
        # was read in several batches does not come before itself.
        first = np.maximum.accumulate(np.where(np.diff(value, prepend=~value[:1]) != 0, np.arange(len(value)), 0))
        later = (id_ != id_[first]) | (tag != tag[first]) | (start != start[first])
        id_, tag, start = id_[later], tag[later], start[later]
    order = np.lexsort((start, tag, id_))
    id_, tag, start = id_[order], tag[order], start[order]
    return _deal(_group_of(id_, tag, buckets), id_, tag, start).drop_columns(["hashes"])


def _removed_runs(group: pa.Table) -> pa.Table:
    """Per document of a group, the runs of words that go: begin, end, begin, end ..."""
    id_, tag, start, _ = _dealt(group.append_column("hashes", pa.nulls(len(group), pa.binary())))
    order = np.lexsort((start, tag, id_))
    id_, tag, start = id_[order], tag[order], start[order]
    new = np.concatenate(([True], (id_[1:] != id_[:-1]) | (tag[1:] != tag[:-1])))
    begin = np.flatnonzero(new | (np.diff(start, prepend=0) > WINDOW))
    last = np.append(begin[1:], len(start)) - 1
    runs = np.column_stack((start[begin], start[last] + WINDOW)).ravel().astype(np.int32)
    document = np.flatnonzero(new[begin])
    offsets = np.append(document, len(begin)).astype(np.int32) * 2
    at = begin[document]
    return pa.table({"id": id_[at], "tag": tag[at].astype(np.int64), "runs": pa.ListArray.from_arrays(offsets, runs)})


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", windows_per_bucket: int = 2_000_000,
                             carry: Sequence[str] = ()) -> DataFrame:
    """Per row: ``doc_id``, ``n_words``, ``n_removed``, ``kept_sha256`` (of the kept
    words joined by one space) and ``kept_text`` (the text without the removed
    words, other white space as it was; null if the text is null).

    All windows are judged on the input.  A null text has no words.  Rows without
    an id come before all others; rows that share an id are ordered by a checksum
    of their text, and exact repeats of a row count as one document.  The columns
    named in ``carry`` come along unchanged in a struct ``row``, so a caller who
    wants them needs no further join; others are ignored.  An empty table gives an
    empty result."""
    text = F.col(text_col).cast("binary")
    rows = docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(-(1 << 63))).alias("id"), F.coalesce(F.crc32(text), F.lit(0)).alias("tag"), text.alias("text"),
                       *([F.struct(*(F.col(f"`{c}`") for c in carry)).alias("row")] if carry else []))
    # About one window per six bytes of text.
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = max(1, size // (6 * windows_per_bucket))
    dealt = _fingerprints(rows.select("id", "tag", "text"), buckets)
    later = dealt.groupBy("key").applyInArrow(lambda group: _later_windows(group, buckets), _DEALT.removesuffix(", hashes binary"))
    runs = later.groupBy("key").applyInArrow(_removed_runs, "id long, tag long, runs array<int>")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out: dict[str, list] = {"doc_id": [], "n_words": [], "n_removed": [], "kept_sha256": [], "kept_text": []}
            for id_, text, runs in zip(*batch.columns[:3]):
                text, id_ = text.as_py(), id_.as_py()
                words = (text or b"").split()
                n, kept = len(words), text
                if runs.is_valid:
                    # Each removed run goes up to the next word that stays.
                    begin = np.append(word_ranges(np.frombuffer(text + b"\n", dtype=np.uint8))[0], len(text))
                    pieces = np.concatenate(([0], begin[runs.values.to_numpy()], [len(text)])).reshape(-1, 2)
                    kept = b"".join(text[a:b] for a, b in pieces)
                    words = kept.split()
                out["doc_id"].append(None if id_ == -(1 << 63) else id_)
                out["n_words"].append(n)
                out["n_removed"].append(n - len(words))
                out["kept_sha256"].append(hashlib.sha256(b" ".join(words)).hexdigest())
                out["kept_text"].append(None if kept is None else kept.decode("utf-8", "replace"))
            types = [pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.string()]
            columns = [pa.array(values, t) for values, t in zip(out.values(), types)]
            yield pa.RecordBatch.from_arrays(columns + batch.columns[3:], names=[*out, *["row"] * bool(carry)])

    joined = rows.join(runs, ["id", "tag"], "left").select("id", "text", "runs", *rows.columns[3:])
    result = StructType.fromDDL("doc_id long, n_words long, n_removed long, kept_sha256 string, kept_text string")
    return joined.mapInArrow(cut, StructType(result.fields + [f for f in joined.schema if f.name == "row"]))
