"""Byte-pair encoding by guess and check.

For every distinct word the longest vocabulary entries are proposed from left
to right.  That guess is the true encoding exactly if no merge would ever have
joined anything across the border of two neighbouring tokens, which is checked
for all neighbours of a batch of words at once.  Only words that fail are
merged step by step, again many at a time.

Two tokens can stand side by side if, going back through their merges from the
latest to the earliest, no pair of parts that touched at the border had a merge
that came before the next merge of either part.
"""

from __future__ import annotations

import hashlib
import json
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, functions as F

from pitwall.llm.pieces import Known, in_runs, read_vocabulary, split

_NEVER = np.int64(1 << 40)
#: Words of more symbols than this are merged one at a time.
_LONG = 48


def _byte_characters() -> list[str]:
    """The printable character that stands for each byte in vocabulary entries:
    itself if printable in Latin-1, else the next free one from 256 on."""
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    free = iter(range(256, 512))
    return [chr(b if b in shown else next(free)) for b in range(256)]


class ByteVocabulary:
    """A vocabulary with word ends (``</w>``), from its JSON description."""

    def __init__(self, content: str) -> None:
        data = json.loads(content)
        model = data["model"]
        self.end = model["end_of_word_suffix"]
        self.ids: dict[str, int] = model["vocab"]
        self.special = {t["content"]: t["id"] for t in data["added_tokens"]}
        self.strings = {i: s for s, i in (self.ids | self.special).items()}
        self.words = regex.compile(data["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self.marks = regex.compile("(" + "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) + ")") if self.special else None
        self.characters = dict(enumerate(_byte_characters()))
        self.longest = max(map(len, self.ids))
        n = max(self.strings) + 1
        self.rank = np.full(n, -1, dtype=np.int64)
        self.left, self.right = np.arange(n), np.arange(n)
        keys, made = [], []
        for rank, (a, b) in enumerate(m.split(" ") if isinstance(m, str) else m for m in model["merges"]):
            a, b, whole = self.ids[a], self.ids[b], self.ids[a + b]
            if self.rank[whole] >= 0 or max(self.rank[a], self.rank[b]) >= rank:
                raise ValueError("every token needs one merge, later than those of its parts")
            self.rank[whole], self.left[whole], self.right[whole] = rank, a, b
            keys.append(a * n + b)
            made.append(whole)
        order = np.argsort(np.array(keys, dtype=np.int64))
        self.n, self.pairs, self.made = n, np.array(keys, dtype=np.int64)[order], np.array(made, dtype=np.int64)[order]

    def pair_rank(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Rank of the merge of each pair; a huge number where there is none."""
        key = a * self.n + b
        at = np.minimum(np.searchsorted(self.pairs, key), len(self.pairs) - 1)
        return np.where((self.pairs[at] == key) & (a >= 0) & (b >= 0), self.rank[self.made[at]], _NEVER)

    def compatible(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether each pair of tokens can stand side by side."""
        good = np.ones(len(a), dtype=bool)
        limit = np.full(len(a), _NEVER)
        at = np.arange(len(a))
        while len(at):
            bad = self.pair_rank(a, b) < limit
            good[at[bad]] = False
            rank_a, rank_b = self.rank[a], self.rank[b]
            go = ~bad & (np.maximum(rank_a, rank_b) >= 0)
            back = rank_a > rank_b
            # Equal merges run from left to right: at the right token's own rank, a pair at the border comes first.
            limit = np.where(back, rank_a, rank_b + 1)[go]
            a, b, at = np.where(back, self.right[a], a)[go], np.where(back, b, self.left[b])[go], at[go]
        return good

    def guess(self, word: str) -> list[int]:
        """Longest entries from left to right; the last one carries the word end."""
        ids, out, at, n = self.ids, [], 0, len(word)
        whole = word + self.end
        while at < n:
            if n - at <= self.longest and (token := ids.get(whole[at:])) is not None:
                out.append(token)
                break
            for upto in range(min(n - 1, at + self.longest), at, -1):
                if (token := ids.get(word[at:upto])) is not None:
                    out.append(token)
                    at = upto
                    break
            else:
                raise ValueError(f"the vocabulary lacks the character {word[at]!r}")
        return out

    def symbols(self, word: str) -> list[int]:
        return [*map(self.ids.__getitem__, word[:-1]), self.ids[word[-1] + self.end]]

    def merge(self, words: list[str]) -> list[list[int]]:
        """Exact merging, lowest rank first and from left to right."""
        out: list[list[int]] = [[]] * len(words)
        order = sorted(range(len(words)), key=lambda i: len(words[i]))
        short = [i for i in order if len(words[i]) <= _LONG]
        for begin in range(0, len(short), 20_000):
            part = short[begin:begin + 20_000]
            table = np.full((len(part), len(words[part[-1]]) + 1), -1, dtype=np.int64)
            for row, i in enumerate(part):
                table[row, :len(words[i])] = self.symbols(words[i])
            rows = np.arange(len(part))
            while len(rows):
                now = table[rows]
                rank = self.pair_rank(now[:, :-1], now[:, 1:])
                at = rank.argmin(axis=1)
                go = rank[np.arange(len(rows)), at] < _NEVER
                rows, at, now = rows[go], at[go], now[go]
                line = np.arange(len(rows))
                key = now[line, at] * self.n + now[line, at + 1]
                column = np.arange(table.shape[1])
                source = np.minimum(column + (column > at[:, None]), table.shape[1] - 1)
                now = np.take_along_axis(now, source, axis=1)
                now[line, at] = self.made[np.searchsorted(self.pairs, key)]
                table[rows] = now
            for row, i in enumerate(part):
                out[i] = table[row][table[row] >= 0].tolist()
        for i in order[len(short):]:
            out[i] = self.merge_long(words[i])
        return out

    def merge_long(self, word: str) -> list[int]:
        """The same for one long word: each step joins every occurrence of one pair."""
        now = np.array(self.symbols(word), dtype=np.int64)
        while len(now) > 1:
            rank = self.pair_rank(now[:-1], now[1:])
            least = rank.min()
            if least == _NEVER:
                break
            at = np.flatnonzero(rank == least)
            # Of overlapping occurrences (a a a), every second one counts from the left.
            run = np.flatnonzero(np.diff(at, prepend=-2) > 1)
            at = at[(np.arange(len(at)) - np.repeat(run, np.diff(run, append=len(at)))) % 2 == 0]
            now[at] = self.made[np.searchsorted(self.pairs, now[at] * self.n + now[at + 1])]
            now = np.delete(now, at + 1)
        return now.tolist()

    def encode_words(self, words: list[str]) -> list[list[int]]:
        """Ids of words written in vocabulary characters: guess, check, merge what fails."""
        guesses = [self.guess(w) for w in words]
        flat = np.fromiter((t for g in guesses for t in g), dtype=np.int64)
        owner = np.repeat(np.arange(len(guesses)), list(map(len, guesses)))
        if len(flat) > 1:
            inside = np.flatnonzero(owner[1:] == owner[:-1])
            failed = np.unique(owner[inside[~self.compatible(flat[inside], flat[inside + 1])]]).tolist()
            for i, exact in zip(failed, self.merge([words[i] for i in failed])):
                guesses[i] = exact
        return guesses

    def spelled(self, word: str) -> str:
        """The word in vocabulary characters, one for each byte."""
        if word.isascii() and word.isprintable():
            return word
        return word.encode("utf-8", "replace").decode("latin-1").translate(self.characters)

    def cut(self, piece: str) -> list[str]:
        """The words that the vocabulary makes of a piece without white space, in lower case."""
        return list(map(self.spelled, self.words.findall(unicodedata.normalize("NFC", piece))))

    def encode_pieces(self, pieces: list[str]) -> list[list[int]]:
        """Ids of text pieces without white space, in lower case."""
        cut = list(map(self.cut, pieces))
        distinct = list(dict.fromkeys(w for ws in cut for w in ws))
        known = dict(zip(distinct, self.encode_words(distinct)))
        return [[t for w in ws for t in known[w]] for ws in cut]

    def segments(self, text: str) -> list[str]:
        """The text cut at special tokens, which stand at odd positions."""
        return self.marks.split(text) if self.marks else [text]

    def encode(self, text: str) -> list[int]:
        """Ids of a whole text; strings of special tokens become those tokens."""
        return [t for i, s in enumerate(self.segments(text)) for t in ([self.special[s]] if i % 2 else [t for ids in self.encode_pieces(split(s)) for t in ids])]

    def decode(self, ids: list[int]) -> str:
        """Vocabulary strings joined by spaces, as for every vocabulary that names no decoder."""
        return " ".join(self.strings[i] for i in ids)


@lru_cache(maxsize=1)
def _vocabulary(content: str) -> tuple[ByteVocabulary, Known]:
    """The vocabulary and, per piece, its number of tokens, ids and decoded text;
    one for all tasks of a worker process."""
    words = ByteVocabulary(content)
    values = lambda pieces: ((len(ids), " ".join(map(str, ids)), words.decode(ids)) for ids in words.encode_pieces(pieces))
    return words, Known(values)


def encode_texts(docs: DataFrame, vocabulary: str | None = None, id_col: str = "doc_id", text_col: str = "text",
                 keep_ids: bool = False) -> DataFrame:
    """Encode whole texts and decode them again.

    Per row: ``doc_id``, ``n_tokens``, ``ids_sha256`` (of the decimal ids joined
    by one space), ``decoded_sha256`` (of the decoded text) and, with
    ``keep_ids``, the ids.  A null text counts as empty and has no tokens.
    Repeated rows are encoded each, other columns are ignored, an empty table
    gives an empty result."""
    sent = docs.sparkSession.sparkContext.broadcast(read_vocabulary(vocabulary))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, known = _vocabulary(sent.value)
        digest = lambda parts: hashlib.sha256(" ".join(filter(None, parts)).encode("utf-8")).hexdigest()
        for batch in batches:
            out: dict[str, list] = {"doc_id": batch.column(0), "n_tokens": [], "ids_sha256": [], "decoded_sha256": []}
            if keep_ids:
                out["ids"] = []
            for texts in in_runs(batch.column(1).to_pylist()):
                cut = [words.segments(t) for t in texts]
                pieces = [[split(s) for s in segments[::2]] for segments in cut]
                known.learn([p for segments in pieces for p in segments])
                for segments, parts in zip(cut, pieces):
                    found = known.of(parts[0])
                    for token, part in zip(segments[1::2], parts[1:]):
                        found += [(1, str(words.special[token]), token), *known.of(part)]
                    counts, ids, decoded = zip(*found) if found else ((), (), ())
                    out["n_tokens"].append(sum(counts))
                    out["ids_sha256"].append(digest(ids))
                    out["decoded_sha256"].append(digest(decoded))
                    if keep_ids:
                        out["ids"].append([int(x) for x in " ".join(ids).split()])
            yield pa.RecordBatch.from_pydict(out, schema=pa.schema([(k, kinds[k]) for k in out]))

    kinds = {"doc_id": pa.int64(), "n_tokens": pa.int64(), "ids_sha256": pa.string(), "decoded_sha256": pa.string(), "ids": pa.list_(pa.int32())}
    schema = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string" + ", ids array<int>" * keep_ids
    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(run, schema)
