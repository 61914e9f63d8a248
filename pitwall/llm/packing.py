"""Packing documents into fixed-length training sequences by best fit.

Documents are placed from the longest to the shortest, each into the fullest
sequence that still has room for it and holds neither its source nor its
duplicate cluster yet, so no sequence repeats a text or is dominated by one site.
Open sequences are ordered by the room they have left and carry the sources and
clusters they hold as bit sets; the search goes on from the tightest fit to the
next one until a compatible sequence is found, and opens a new one if none is.

Documents are dealt over many groups by the hash of their id, and every group is
packed on its own: its size depends neither on the corpus nor on how the sources
are distributed, and at most the last few sequences of a group stay open.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F

from pitwall.llm.token_files import token_count


class Sequences:
    """The open and full sequences of one group."""

    def __init__(self, capacity: int) -> None:
        self.capacity, self.count = capacity, 0
        #: By room left, then by sources held: the sequences and their clusters.
        self.open: dict[int, dict[int, list[tuple[int, int]]]] = {}
        #: Bit r is set if a sequence has r tokens of room left.
        self.rooms = 0

    def place(self, length: int, source: int, cluster: int) -> tuple[int, int]:
        """Put a document (its source and cluster as single bits or 0) into the
        tightest compatible sequence; returns that and the position in it."""
        later = self.rooms >> length << length
        while later:
            room = (later & -later).bit_length() - 1
            by_sources = self.open[room]
            for held, sequences in by_sources.items():
                if held & source:
                    continue
                at = next((i for i in range(len(sequences) - 1, -1, -1) if not sequences[i][1] & cluster), None)
                if at is not None:
                    number, clusters = sequences.pop(at)
                    if not sequences:
                        del by_sources[held]
                        if not by_sources:
                            del self.open[room]
                            self.rooms &= ~(1 << room)
                    self._keep(room - length, held | source, number, clusters | cluster)
                    return number, self.capacity - room
            later &= later - 1
        self.count += 1
        self._keep(self.capacity - length, source, self.count - 1, cluster)
        return self.count - 1, 0

    def _keep(self, room: int, held: int, number: int, clusters: int) -> None:
        if room:
            self.open.setdefault(room, {}).setdefault(held, []).append((number, clusters))
            self.rooms |= 1 << room


def _bits(values: pd.Series) -> list[int]:
    """One bit per distinct value, 0 for null."""
    codes, _ = pd.factorize(values)
    return [1 << int(c) if c >= 0 else 0 for c in codes]


def pack_documents(docs: DataFrame, capacity: int = 2048, docs_per_group: int = 5000, id_col: str = "doc_id",
                   text_col: str = "text", source_col: str = "source", cluster_col: str | None = None,
                   length: Column | None = None, vocabulary: str | None = None) -> DataFrame:
    """Where every document goes: one row per piece with ``doc_id``,
    ``sequence_id``, ``position`` in the sequence, ``start`` and ``length`` of the
    piece in the document, all in tokens of ``vocabulary``, or in whatever ``length``
    counts.

    A document longer than ``capacity`` is cut: its full pieces fill sequences of
    their own and the rest is packed like a short document.  Documents with the same
    value in ``cluster_col`` form a duplicate cluster, such as the groups that
    ``near_duplicates`` finds; without that column, texts do that are equal but for
    case and white space at the ends.  A null source or cluster conflicts with none; a
    text that is null or without tokens takes no room and stands at position 0 of no
    sequence (null).  Repeated rows are packed each, never together unless their
    cluster is null.  Other columns are ignored, an empty table gives no rows."""
    text = F.col(text_col)
    same = F.xxhash64(F.lower(F.trim(text)))
    length = token_count(docs.sparkSession, text, vocabulary) if length is None else length
    rows = docs.select(
        F.col(id_col).cast("long").alias("doc_id"), F.col(source_col).cast("string").alias("source"), same.alias("text"),
        (F.col(cluster_col).cast("string") if cluster_col else same).alias("cluster"), F.coalesce(length, F.lit(0)).cast("long").alias("size"))
    groups = max(1, -(-docs.count() // docs_per_group))
    # Rows that repeat an id are spread too: the hash takes in the text.
    rows = rows.withColumn("group", F.pmod(F.xxhash64("doc_id", "text", F.when(F.col("doc_id").isNull(), F.rand(7))), F.lit(groups)))

    def pack(group: tuple, part: pd.DataFrame) -> pd.DataFrame:
        part = part.assign(source=_bits(part["source"]), cluster=_bits(part["cluster"]), rest=part["size"] % capacity)
        part = part.sort_values(["rest", "doc_id", "size"], ascending=[False, True, True], kind="stable")
        sequences, out = Sequences(capacity), []
        for doc_id, size, rest, source, cluster in zip(part["doc_id"], part["size"], part["rest"], part["source"], part["cluster"]):
            for start in range(0, size - rest, capacity):
                out.append((doc_id, sequences.count, 0, start, capacity))
                sequences.count += 1
            if rest:
                number, position = sequences.place(rest, source, cluster)
                out.append((doc_id, number, position, size - rest, rest))
            elif not size:
                out.append((doc_id, None, 0, 0, 0))
        frame = pd.DataFrame(out, columns=["doc_id", "sequence_id", "position", "start", "length"])
        # Numbers of different groups never meet: groups take turns.
        frame["sequence_id"] = frame["sequence_id"].astype("Int64") * groups + int(group[0])
        return frame.astype({"doc_id": "Int64"})

    packed = "doc_id long, sequence_id long, position long, start long, length long"
    return rows.groupBy("group").applyInPandas(pack, packed)
