"""Own byte-pair encoding and token files against the tokenizers library.
All texts here are made up for the tests."""

import hashlib
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from pitwall.llm import bpe, token_files
from pitwall.llm.pieces import read_vocabulary

ODD = ["", None, "a", "aaaaaaa aaaa", "Hello, World's <|endoftext|> it'll x\x1cy\x85z\xa0q", "Σας ΣΑΣ İstanbul ½ ²3 中文 😀",
       "ab" * 3000, "word " * 5000, "<|startoftext|><|endoftext|>a", " \x1f \n", "the the the"]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_str(read_vocabulary(None))


def _ids(library, text):
    return library.encode(text or "", add_special_tokens=False).ids


def test_random_words_encode_as_in_the_library(library):
    words, rng = bpe.ByteVocabulary(read_vocabulary(None)), random.Random(5)
    parts = ["a", "b", "th", "e", "in", " ", "er", "'s", "!", "1", "é", "ß", "Ü", "\n", "#", "中", "а", "́"]
    for _ in range(2000):
        text = "".join(rng.choice(parts) for _ in range(rng.randint(1, 60)))
        assert words.encode(text) == _ids(library, text), text


def test_encode_texts_matches_library(spark, library):
    rows = [(i, t, "x") for i, t in enumerate(ODD)] + [(2, "a", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string")
    got = sorted(bpe.encode_texts(docs).collect())
    sha = lambda s: hashlib.sha256(s.encode()).hexdigest()
    want = []
    for i, t, _ in rows:
        ids = _ids(library, t)
        want.append((i, len(ids), sha(" ".join(map(str, ids))), sha(library.decode(ids, skip_special_tokens=False))))
    assert [tuple(r) for r in got] == sorted(want)
    assert bpe.encode_texts(docs.limit(0)).count() == 0


@pytest.mark.parametrize("width", [1, 3, 8, 11, 16, 17, 31, 32])
def test_pack_round_trip(width):
    ids = np.random.default_rng(width).integers(0, 1 << width, size=1003, dtype=np.uint64)
    data = token_files.pack(ids, width)
    assert len(data) == -(-1003 // 8) * width
    assert (token_files.unpack(data, width, 1003) == ids).all()


def test_token_files_round_trip(spark, library, tmp_path):
    rows = [(7 * i % 23, t, "x") for i, t in enumerate(ODD)] + [(None, "no id", "x"), (7, "again", "y")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, start string").repartition(5)
    files = token_files.write_token_files(docs, folder=str(tmp_path / "ids"), bytes_per_file=9000)
    assert files.count() > 1
    got = sorted((tuple(r) for r in token_files.read_token_files(files, ids_at_once=100).collect()), key=lambda r: r[1])
    assert [r[0] for r in got] == sorted((r[0] for r in rows), key=lambda d: (d is not None, d))
    at = 0
    for doc_id, start, n, crc in got:
        assert start == at
        at += n
        assert (n, crc) in {(len(ids), zlib.crc32(np.array(ids, dtype="<u4").tobytes())) for d, t, _ in rows if d == doc_id for ids in [[*_ids(library, t), 2]]}
    path = max(files.collect(), key=lambda f: f.n_ids)
    stored = token_files.TokenFile(path.path)
    assert (stored.ids(5, 1500) == np.concatenate([stored.ids(5, 800), stored.ids(800, 1500)])).all()
    assert token_files.read_token_files(token_files.write_token_files(docs.limit(0))).count() == 0
