"""Corpus operators against plain Python versions on small texts made up for the tests."""

import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from pitwall.llm import language, packing, passages, quality, secrets
from pitwall.llm.pieces import read_vocabulary

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _texts():
    rng = random.Random(11)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(rng.randint(1, 7)))
    passage = " ".join(word() for _ in range(45))
    base = [word() for _ in range(120)]
    rows = [None, "", "  \n ", "one", "One", "a b c d", "a b c d e", "x " * 300, "é ü ß\x1cz " * 30]
    for i in range(60):
        text = [word() for _ in range(rng.randint(1, 90))]
        if i % 3 == 0:
            text[len(text) // 2:0] = passage.split()
        rows.append(" ".join(text))
    for i in range(40):  # near copies of one text
        copy = list(base)
        for _ in range(i % 9):
            copy[rng.randrange(120)] = word()
        rows.append("\n".join(copy))
    rows += rows[-5:] + rows[9:12]
    return [(i * 7 % 1009, t) for i, t in enumerate(rows)]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "en", f"src{i % 3}", len(t or ""), "x") for i, t in _texts()]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, id string").repartition(6)


def _words(text):
    return WORD.findall(text or "")


@pytest.mark.parametrize("per_bucket", [50, 2_000_000])
def test_repeated_passages(docs, per_bucket):
    seen, want = set(), set()
    for i, t in sorted(_texts(), key=lambda r: r[0]):
        w = _words(t)
        gone = set()
        for k in range(len(w) - 19):
            window = tuple(w[k:k + 20])
            if window in seen:
                gone.update(range(k, k + 20))
            seen.add(window)
        kept = [x for k, x in enumerate(w) if k not in gone]
        want.add((i, len(w), len(gone), hashlib.sha256(" ".join(kept).encode()).hexdigest()))
    got = passages.remove_repeated_passages(docs, windows_per_bucket=per_bucket).collect()
    assert {tuple(r)[:4] for r in got} == want
    assert passages.remove_repeated_passages(docs.limit(0)).count() == 0


def test_packing(docs):
    words = {i: len(_words(t)) for i, t in _texts()}
    source, text = {i: i % 3 for i in words}, {i: (t or "").strip(" ").lower() for i, t in _texts()}
    got = packing.pack_documents(docs, capacity=128, docs_per_group=40, length=F.regexp_count("text", F.lit(WORD.pattern))).collect()
    sequences, pieces = {}, {}
    for r in got:
        pieces.setdefault(r.doc_id, []).append((r.start, r.length))
        if r.sequence_id is not None:
            sequences.setdefault(r.sequence_id, []).append(r)
    for i, n in words.items():
        at = 0
        for start, length in sorted(pieces[i]):
            assert start == at
            at += length
        assert at == n
    for rows in sequences.values():
        at = 0
        for r in sorted(rows, key=lambda r: r.position):
            assert r.position == at
            at += r.length
        assert at <= 128
        assert len({source[r.doc_id] for r in rows}) == len({text[r.doc_id] for r in rows}) == len(rows)
    assert packing.pack_documents(docs.limit(0)).count() == 0


def test_packing_by_tokens_and_given_clusters(spark):
    """Made-up texts: 20 near copies from different sources, one long text, others, rows without a cluster."""
    library, rng = Tokenizer.from_str(read_vocabulary(None)), random.Random(4)
    text = lambda n: " ".join(rng.choice(["tokenization", "a", "unbelievable!", "x7", "É"]) for _ in range(n))
    near = text(9)
    rows = [(i, f"{near} {i}", f"s{i}", 1) for i in range(20)] + [(20, text(400), "s20", 2), (21, None, None, None), (22, "", "s1", 3)]
    rows += [(i, text(rng.randint(1, 12)), None, None if i % 2 else i) for i in range(23, 60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, cluster long")
    tokens = {i: len(library.encode(t or "", add_special_tokens=False).ids) for i, t, *_ in rows}
    got = packing.pack_documents(docs, capacity=100, cluster_col="cluster").collect()
    packed, sequences = dict.fromkeys(tokens, 0), {}
    for r in got:
        packed[r.doc_id] += r.length
        if r.sequence_id is not None:
            sequences.setdefault(r.sequence_id, []).append(r)
    assert packed == tokens
    assert all(sum(r.length for r in s) <= 100 and sum(r.doc_id < 20 for r in s) <= 1 for s in sequences.values())
    assert len({r.sequence_id for r in got if r.doc_id < 20}) == 20 and len(sequences) < len(rows)


def test_tightest_compatible_sequence():
    s = packing.Sequences(10)
    assert s.place(7, 1, 1) == (0, 0) and s.place(6, 2, 2) == (1, 0)
    assert s.place(3, 4, 4) == (0, 7)    # fills the tighter one
    assert s.place(3, 2, 8) == (2, 0)    # its source is in the only one with room
    assert s.place(4, 8, 2) == (2, 3)    # its cluster is in the tightest


def test_quality_figures(spark, docs):
    labels = spark.createDataFrame([(7 * i,) for i in range(20)], "doc_id long")
    got = quality.rate_documents(docs, quality.learn_ratio(docs, labels))
    want = set()
    for i, t in _texts():
        w, lines = _words(t), [x for x in (t or "").split("\n") if _words(x)]
        triples = [tuple(w[k:k + 3]) for k in range(len(w) - 2)]
        covered = {k + d for k, x in enumerate(triples) if triples.count(x) > 1 for d in range(3)}
        failed = len(w) < 50 or 100 * len(covered) > 50 * len(w)
        want.add((i, len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", t or "")), len(lines) - len(set(lines)), len(covered), failed))
    assert {tuple(r)[:7] for r in got.collect()} == want
    assert got.where("base_failed AND kept").count() == 0
    assert quality.rate_documents(docs.limit(0), quality.learn_ratio(docs.limit(0), labels)).count() == 0


def test_language_held_out_accuracy(spark):
    rng = random.Random(2)
    stems = {"aa": ["karu", "milo", "tasu", "neko"], "bb": ["schri", "wurtz", "gneff", "pfalt"], "cc": ["ção", "éire", "lhuê", "nhaõ"]}
    rows = [(i, " ".join(rng.choice(stems[k]) + rng.choice(stems[k]) for _ in range(rng.randint(3, 60))), k) for i in range(300) for k in [rng.choice(list(stems))]]
    frame = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.train(frame.where("doc_id % 3 != 0"))
    found = {r.doc_id: r for r in language.identify(frame, model).collect()}
    assert sum(found[i].lang_pred == k for i, _, k in rows if i % 3 == 0) >= 98
    assert sum(r.rejected for r in found.values()) <= 3
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "123 !?"), (4, "karumilo")], "doc_id long, text string")
    assert [(r.doc_id, r.lang_pred, r.rejected) for r in language.identify(odd, model).orderBy("doc_id").collect()] == [(1, "und", True), (2, "und", True), (3, "und", True), (4, "aa", False)]
    assert language.identify(odd, language.train(frame.limit(0))).where("lang_pred != 'und'").count() == 0


def _with_secrets(spark):
    """Invented credentials and look-alikes."""
    rng = random.Random(4)
    hexes = lambda n: "".join(rng.choice("0123456789abcdef") for _ in range(n - 2)) + "a7"
    rows = []
    for i in range(60):
        rows += [(6 * i, f'set token = "{hexes(40)}" here', True), (6 * i + 1, f"use password={hexes(18)} now", True),
                 (6 * i + 2, "key AKIA" + "".join(rng.choice("ABCDEFGH234567") for _ in range(16)) + " ok", True),
                 (6 * i + 3, f"card {rng.randrange(10**15, 10**16)} paid", False), (6 * i + 4, f"see release-notes-version{i}/overview/chapter here", False), (6 * i + 5, None, False)]
    return rows, spark.createDataFrame(rows, "doc_id long, text string, token boolean")


def test_secret_scan(spark):
    rows, frame = _with_secrets(spark)
    got = {r.doc_id: r.is_secret for r in secrets.scan(frame).collect()}
    assert all(got.get(i, False) == s for i, _, s in rows)
    masked = {r.doc_id: r.text for r in secrets.mask_secrets(frame).collect()}
    assert masked[1] == "use password=[secret] now" and masked[3] == rows[3][1] and masked[5] is None
    assert secrets.scan(frame.limit(0)).count() == 0


def test_assigned_values_of_any_form(spark):
    """Invented passwords that are short, have no digit, or hold other characters."""
    rows = [(1000, "log in with password=hunter2abc today", "log in with password=[secret] today"),
            (1001, 'passphrase: "correct horse battery staple" a', 'passphrase: "[secret]" a'),
            (1002, "DB_PASSWORD = p@ss!w0rd#2024&more-than-that, then go", "DB_PASSWORD = [secret], then go"),
            (1003, "pwd=a and a cat", "pwd=[secret] and a cat"),
            (1004, "password=${PASSWORD} stays", "password=${PASSWORD} stays"),
            (1005, "password='' is empty, passwords are long", "password='' is empty, passwords are long"),
            (1006, "token=correcthorsebatterystaple", "token=[secret]")]
    frame = spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string")
    want = {i: masked for i, _, masked in rows}
    for docs in (frame, frame.unionByName(_with_secrets(spark)[1].select("doc_id", "text"))):
        assert {r.doc_id: r.text for r in secrets.mask_secrets(docs).where("doc_id >= 1000").collect()} == want


def test_hashes_are_told_from_secrets(spark):
    """Invented findings of each kind, in words that no example of the library uses."""
    rng = random.Random(9)
    hexes = lambda n: "".join(rng.choice("0123456789abcdef") for _ in range(n))
    mixed = lambda n: "".join(rng.choice("abcdefghjkmnpqrstuvwxyzABCDEFGHJKMNPQRSTUVWXYZ23456789") for _ in range(n - 1)) + "7"
    kinds = {
        "commit": (lambda: f"fixed in commit {hexes(40)} last week", False), "merged": (lambda: f"Merge {hexes(40)} into main", False),
        "checksum": (lambda: f"archive.tgz md5 {hexes(32)} ok", False), "sum after": (lambda: f"{hexes(64)} (sha256) archive.tgz", False),
        "uuid": (lambda: f"uuid: {hexes(8)}-{hexes(4)}-4{hexes(3)}-a{hexes(3)}-{hexes(12)} was seen", False),
        "path": (lambda: f"look at /usr/share/common/chapter{rng.randrange(99)}/overview.html there", False),
        "key": (lambda: f"client_secret: {hexes(40)} stays private", True), "password": (lambda: f"passwd={mixed(9)} works", True),
        "quoted": (lambda: f'apiKey = "{mixed(32)}" in settings', True),
        "address": (lambda: f"postgres://admin:{mixed(8)}@db.local/prod is up", True)}
    rows = [(n, make(), real, kind) for n, (kind, (make, real)) in enumerate(list(kinds.items()) * 40)]
    frame = spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string")
    # Another corpus is what the forest learns from; these rows are only judged.
    corpus = _with_secrets(spark)[1].select("doc_id", "text").where("doc_id IS NOT NULL")
    found = {r.doc_id - 10_000 for r in secrets.scan(corpus.unionByName(frame.withColumn("doc_id", F.col("doc_id") + 10_000))).where("is_secret AND doc_id >= 10000").collect()}
    right = {kind: sum((n in found) == real for n, _, real, k in rows if k == kind) / 40 for kind in kinds}
    hits = sum(real for n, _, real, _ in rows if n in found)
    assert hits / len(found) >= 0.95 and hits / 160 >= 0.95, right
    masked = secrets.mask_secrets(spark.createDataFrame([(1, "postgres://admin:hunter2x@db.local/prod"), (2, f"see commit {hexes(40)} there")], "doc_id long, text string"))
    assert {r.doc_id: r.text.count("[secret]") for r in masked.collect()} == {1: 1, 2: 0}


def test_pipeline_stages(spark, docs):
    frame, columns = docs, docs.columns
    for name, step in corpus_pipeline.STAGES[:-1]:
        before = frame.count()
        frame = step(spark, frame, "")
        assert frame.columns == columns and 0 < frame.count() <= before, name
    assert corpus_pipeline.STAGES[-1][1](spark, frame, "").select("doc_id").distinct().count() == frame.count()


def test_pipeline_keeps_documents_with_missing_or_shared_ids(spark):
    """Made-up texts in one language, some without an id or with another's, and two copies."""
    rng = random.Random(3)
    text = lambda: " ".join(rng.choice(["karu", "milo", "tasu", "neko"]) + rng.choice(["karu", "milo", "tasu", "neko"]) + rng.choice("abcdef") for _ in range(60))
    rows = [(i if i > 5 else None if i < 3 else 7, text(), "aa", None, None) for i in range(40)]
    rows += [(None, rows[0][1], "aa", "s", None), (50, rows[1][1] + " x", "aa", "s", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    for name, step in corpus_pipeline.STAGES[:-1]:
        docs = step(spark, docs, "")
        # From the second stage on, the copies are gone: the row with an id stays.
        assert docs.count() == (42 if name == "language identification" else 40), name
    found = sorted((r.doc_id or 0 for r in docs.collect()))
    assert found[:2] == [0, 0] and found.count(7) == 4 and 50 in found
    assert corpus_pipeline.STAGES[-1][1](spark, docs, "").count() == 40


def test_pipeline_drops_copies_from_80_per_cent(spark):
    """Made-up texts whose shingle sets are 82 and 75 per cent alike."""
    text = [f"w{i}" for i in range(104)]
    rows = [(1, " ".join(text)), (2, " ".join(text[:94] + [f"x{i}" for i in range(10)])), (3, " ".join([f"y{i}" for i in range(14)] + text[14:]))]
    kept = corpus_pipeline.one_of_each_group(spark, spark.createDataFrame(rows, "doc_id long, text string"), "")
    assert {r.doc_id for r in kept.collect()} == {1, 3}
