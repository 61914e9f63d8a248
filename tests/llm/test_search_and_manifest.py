"""Line de-duplication, dataset manifest and ranked search against plain Python
versions, on small texts made up for the tests."""

import hashlib
import math
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from pitwall.llm import lexical, lines, manifest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, line string, item int"
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def _documents():
    """Shared lines in several spellings, empty and missing texts, one long text,
    copies, and columns that are null or named like the operators' own."""
    rng = random.Random(8)
    word = lambda: rng.choice(["Alpha", "beta", "gamma", "ÉTÉ", "été", "x1", "d-e", "zeta"]) + rng.choice(["", "s", "ing"])
    texts = [None, "", "\n", " \t\n\n", "no end\n", "\x7f-!", "long " * 30000 + "\nlong"]
    for i in range(90):
        body = [" ".join(word() for _ in range(rng.randint(0, 9))) for _ in range(rng.randint(1, 12))]
        if i % 3:
            body.insert(rng.randrange(len(body) + 1), rng.choice(["All rights reserved", " ALL rights RESERVED\r", "\tall rights reserved "]))
        if i % 9 == 0:
            body += ["in ten documents"] * 2
        texts.append("\n".join(body))
    texts += texts[20:24]
    langs = [None, "en", "de", "é", "one"]
    return [(i * 5003 % 100_003 - 40_000, t, "one" if i == 50 else langs[i % 4], None if i % 7 == 0 else f"s{i % 3}", None if t is None else len(t), "x", 1)
            for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(_documents(), SCHEMA).repartition(5)


@pytest.mark.parametrize("hot", [1000, 1])
def test_common_lines(docs, monkeypatch, hot):
    monkeypatch.setattr(lines, "HOT_LINES", hot)
    key = lambda line: line.strip(" \t\n\x0b\x0c\r").translate(LOWER)
    found = Counter(k for r in _documents() for k in {key(x) for x in (r[1] or "").split("\n")} if k)
    want = set()
    for r in _documents():
        own = (r[1] or "").split("\n")
        kept = [x for x in own if found[key(x)] < 10]
        want.add((r[0], len(own), len(own) - len(kept), "\n".join(kept)))
    got = lines.drop_common_lines(docs)
    assert {tuple(r) for r in got.collect()} == want and got.where("n_dropped > 1").count() > 0
    assert lines.drop_common_lines(docs.limit(0)).count() == 0


def test_common_lines_of_repeated_rows(spark):
    """A row stored ten times is one document; texts without an id are documents of their own."""
    again = spark.createDataFrame([(1, "a\nb")] * 10 + [(None, f"c\n{i}") for i in range(10)], "doc_id long, text string")
    got = lines.drop_common_lines(again)
    assert sorted(r.n_dropped for r in got.collect()) == [0] * 10 + [1] * 10


def _fold(nodes):
    """Root of a list of digests, and for each what stands before and after it on its way up."""
    ways, below = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [nodes[i:i + 8] for i in range(0, len(nodes), 8)]
        for n, run in enumerate(runs):
            for j in range(len(run)):
                for leaf in below[8 * n + j]:
                    ways[leaf].append(("".join(run[:j]), "".join(run[j + 1:])))
        below = [sum(below[i:i + 8], []) for i in range(0, len(nodes), 8)]
        nodes = [_digest("".join(run)) for run in runs]
    return nodes[0], ways


def _leaf(row):
    values = row[0], row[3], row[2], row[4], row[1]
    return _digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def test_manifest(docs):
    groups = defaultdict(list)
    for r in sorted(_documents(), key=lambda r: r[0]):
        groups[r[2]].append(r)
    order = sorted(groups, key=lambda x: (x is not None, (x or "").encode()))
    trees = {x: _fold([_leaf(r) for r in groups[x]]) for x in order}
    root, tops = _fold([trees[x][0] for x in order])
    want = set()
    for place, x in enumerate(order):
        for r, way in zip(groups[x], trees[x][1]):
            way, now = way + tops[place], _leaf((r[0], r[1] and r[1].translate(LOWER), *r[2:]))
            for before, after in way:
                now = _digest(before + now + after)
            want.add((r[0], _leaf(r), trees[x][0], root, _digest("".join(b + a for b, a in way)), now, now == root))
    stored = manifest.build_manifest(docs)
    altered = docs.withColumn("text", F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"))
    assert {tuple(r) for r in manifest.verify(altered, stored).collect()} == want
    assert 0 < sum(r[-1] for r in want) < len(want)
    # Order and partitions of the rows don't matter.
    assert manifest.build_manifest(docs.orderBy("text").coalesce(1)).root == root


def test_manifest_of_odd_ids(spark):
    kinds = "doc_id long, source string, lang string, n_chars long, text string"
    rows = [(i, None, "en", 1, f"t{i}") for i in (-2**63, -1, 0, 63, 64, 2**40, 2**63 - 1)]
    again = spark.createDataFrame(rows + rows[:2] + [(0, None, "en", 1, "another text"), (None, None, "en", 1, "no id")], kinds)
    stored = manifest.build_manifest(again)
    got = [(r.doc_id, r.verified) for r in manifest.verify(again, stored).collect()]
    # Of the two texts with id 0 the manifest vouches for one.
    assert sorted(v for i, v in got if i == 0) == [False, True] and (None, False) in got
    assert all(v for i, v in got if i not in (0, None)) and len(got) == len(rows) + 4
    stranger = spark.createDataFrame([(7, None, "en", 1, "t7"), (0, None, "de", 1, "t0")], kinds)
    assert [tuple(r)[1:4] + (r.verified,) for r in manifest.verify(stranger, stored).collect()] == [(None, None, None, False)] * 2
    one = manifest.build_manifest(again.where("doc_id = 64"))
    assert [(r.root, r.folded_root) for r in manifest.verify(again.where("doc_id = 64"), one).collect()] == [(one.root, one.root)]
    empty = manifest.build_manifest(again.limit(0))
    assert empty.root == _digest("") and manifest.verify(again.limit(0), empty).count() == 0


@pytest.mark.parametrize("k,block", [(10, 1000), (3, 4)])
def test_ranked_search(spark, docs, monkeypatch, k, block):
    monkeypatch.setattr(lexical, "SHARD_POSTINGS", 60)
    items = [(1, "alphas, BETA gammas"), (2, None), (3, "nothing here"), (4, "été ÉTÉ beta"), (5, "x1 d long"), (5, "x1 zetaing"), (None, "rights"), (6, ""), (7, "alpha " * 50)]
    term = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
    terms = lambda text: term.findall((text or "").translate(LOWER))
    held = [(r[0], Counter(terms(r[1]))) for r in _documents() if terms(r[1])]
    n, every = len(held), sum(sum(c.values()) for _, c in held)
    df = Counter(t for _, c in held for t in c)
    wanted, want = defaultdict(set), set()
    for i, text in items:
        wanted[i] |= set(terms(text))
    for i, own in wanted.items():
        scores = []
        for d, c in held:
            m = 10 + 90 * sum(c.values()) * n // every
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t in own if t in c)
            scores += [(-score, d)] if score > 0 else []
        want |= {(i, place + 1, d, -s) for place, (s, d) in enumerate(sorted(scores)[:k])}
    asked = spark.createDataFrame(items, "item_id long, text string")
    got = lexical.rank_documents(docs, asked, k=k, block=block).collect()
    assert {tuple(r) for r in got} == want and len(got) == len(want)
    assert lexical.rank_documents(docs.limit(0), asked).count() == lexical.rank_documents(docs, asked.limit(0)).count() == 0


def test_search_over_copies_and_missing_ids(spark):
    rows = spark.createDataFrame([(9, "needle"), (9, "needle"), (None, "needle"), (4, "needle"), (5, "hay"), (6, "hay"), (7, "hay")], "doc_id long, text string")
    got = lexical.rank_documents(rows, spark.createDataFrame([(1, "needle")], "item_id long, text string")).orderBy("rank").collect()
    assert [r.doc_id for r in got] == [4, 9, 9, None] and len({r.score for r in got}) == 1
