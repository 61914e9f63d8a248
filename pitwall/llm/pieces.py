"""Cutting texts into pieces that tokenise independently of each other.

The vocabulary splits texts at white space before anything else, and its
normaliser works within words too, so the token ids of a text are the ids of
its white-space separated pieces, one after the other.  A worker therefore
tokenises every distinct piece once and looks the rest up.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable, Iterator

import regex

#: Python's split() also cuts at these four control characters, tokenizers don't.
_ODD_SPACE = regex.compile("[\x1c-\x1f]")
_WHITE = regex.compile(r"\p{White_Space}+")


def read_vocabulary(path: str | None, name: str = "word_bpe_49k.json") -> str:
    """Content of the vocabulary file at ``path``; by default the file ``name``
    in the folder that TOKENIZER_DIR names.  It is read once, where the job is
    started, and sent to the tasks: a few megabytes, whatever the corpus."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def lower(text: str) -> str:
    """Lower case character by character: no special form of sigma at word ends."""
    return "".join(map(str.lower, text)) if "Σ" in text else text.lower()


def split(text: str) -> list[str]:
    """White-space separated pieces of a text, in lower case."""
    text = lower(text)
    return [p for p in _WHITE.split(text) if p] if _ODD_SPACE.search(text) else text.split()


def in_runs(texts: list[str | None], most: int = 1_000_000) -> Iterator[list[str]]:
    """The texts (null as empty) in runs of about ``most`` characters; a longer
    text is a run of its own."""
    run, size = [], 0
    for text in texts:
        text = text or ""
        if run and size + len(text) > most:
            yield run
            run, size = [], 0
        run.append(text)
        size += len(text)
    if run:
        yield run


class Known:
    """Values of distinct pieces, computed in batches.  Beyond ``size`` of them it
    starts afresh, which costs time but changes no value."""

    def __init__(self, compute: Callable[[list[str]], Iterable], size: int = 400_000) -> None:
        self.compute, self.size, self.values = compute, size, {}

    def learn(self, texts: list[list[str]]) -> None:
        """Have the values of all pieces of these texts at hand."""
        distinct = set().union(*texts)
        new = list(distinct.difference(self.values))
        if len(self.values) + len(new) > self.size:
            self.values, new = {}, list(distinct)
        if new:
            self.values.update(zip(new, self.compute(new)))

    def of(self, pieces: list[str]) -> list:
        return [*map(self.values.__getitem__, pieces)]
