"""Merkle manifest of a dataset: one root digest that vouches for every document.

Per language, the digests of the documents are the leaves of a tree in the order of
their ids; every eight consecutive nodes become one.  The roots of the languages
form another tree, whose root stands for the whole dataset.  A document is checked
against the root with the digests beside its way up, without any other document.

Leaves find their places without a sort.  The ids of a language form a bitmap, of
which only 64-bit words with a document are kept; tasks merge their words with a
bitwise or.  A directory of popcounts over ever longer prefixes of the ids tells how
many ids come before a word, and the bits below an id tell the rest.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window, functions as F

from pitwall.sources.tables import stage

FANOUT = 8
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
#: Bits by which the prefixes of the popcount directory grow shorter, from words
#: upwards; no entry has more than 2^16 parts.
PREFIX_BITS = (10, 16, 16)


@dataclass
class Manifest:
    """``words`` rank the ids, ``runs`` hold the leaves, eight to a row, with the
    digests beside their way up."""

    words: DataFrame
    runs: DataFrame
    root: str
    fields: tuple[str, ...]


def digest(text: Column) -> Column:
    return F.sha2(text, 256)


def _leaves(docs: DataFrame, fields: tuple[str, ...], id_col: str, group_col: str) -> DataFrame:
    """``id``, ``tree`` (the language so that null comes first) and ``leaf``."""
    part = lambda c: F.coalesce(F.concat(F.octet_length(c).cast("string"), F.lit(":"), c), F.lit("-"))
    leaf = digest(F.concat(*(part(F.col(f).cast("string")) for f in fields)))
    return docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.concat(F.lit("+"), F.col(group_col).cast("string")), F.lit("")).alias("tree"), leaf.alias("leaf"))


def ranked_words(ids: DataFrame) -> DataFrame:
    """The bitmap of the ``id``s of each ``tree``: ``word`` (its number), ``bits``,
    ``before`` (ids of the tree in lower words) and ``n`` (ids of the tree)."""
    bit = F.expr("shiftleft(1L, cast(id & 63 as int))")
    words = stage(ids.groupBy("tree", F.shiftright("id", 6).alias("p0")).agg(F.bit_or(bit).alias("bits")), "id-bitmap")
    levels = [words.select("tree", "p0", F.bit_count("bits").cast("long").alias("n"))]
    for i, bits in enumerate(PREFIX_BITS):
        levels[i] = levels[i].withColumn(f"p{i + 1}", F.shiftright(f"p{i}", bits))
        levels.append(levels[i].groupBy("tree", f"p{i + 1}").agg(F.sum("n").alias("n")))
    top = len(PREFIX_BITS)
    tree = Window.partitionBy("tree")
    lower = lambda keys, by: F.coalesce(F.sum("n").over(Window.partitionBy(*keys).orderBy(by).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    known = levels[top].select("tree", f"p{top}", lower(["tree"], f"p{top}").alias("before"), F.sum("n").over(tree).alias("all"))
    for i in reversed(range(top)):
        keys = ["tree", f"p{i + 1}"]
        inside = levels[i].withColumn("inside", lower(keys, f"p{i}"))
        known = inside.join(known, keys).select("tree", f"p{i}", (F.col("before") + F.col("inside")).alias("before"), "all")
    return stage(words.join(known, ["tree", "p0"]).select("tree", F.col("p0").alias("word"), "bits", "before", F.col("all").alias("n")), "id-ranks")


def _ranked(leaves: DataFrame, words: DataFrame, how: str) -> DataFrame:
    """Leaves with ``i``, the place of their id in its tree; null where the bitmap lacks it."""
    both = leaves.withColumn("word", F.shiftright("id", 6)).join(words.hint("merge"), ["tree", "word"], how)
    # Shifted so, a word keeps the bits up to the id's own, which comes to stand first.
    both = both.withColumn("upto", F.expr("shiftleft(bits, cast(63 - (id & 63) as int))"))
    return both.withColumn("i", F.when(F.col("upto") < 0, F.col("before") + F.bit_count("upto") - 1))


def _grow(nodes: DataFrame, largest: int) -> list[DataFrame]:
    """The levels above ``nodes`` (``tree``, ``n`` of them in it, ``i``, ``digest``), up to
    one node a tree: rows of up to eight ``digests`` with their joint ``digest``."""
    levels = []
    while not levels or largest > 1:
        slots = F.transform(F.array_sort(F.collect_list(F.struct("i", "digest"))), lambda x: x["digest"])
        run = nodes.groupBy("tree", "n", F.expr(f"i div {FANOUT}").alias("run")).agg(slots.alias("digests"))
        # A tree of one leaf has it as its root.
        joint = F.when(F.col("n") == 1, F.col("digests")[0]).otherwise(digest(F.array_join("digests", "")))
        levels.append(stage(run.withColumn("digest", joint), "tree-level"))
        largest = -(-largest // FANOUT)
        nodes = levels[-1].where(F.col("n") > FANOUT).select("tree", F.ceil(F.col("n") / FANOUT).alias("n"), F.col("run").alias("i"), "digest")
    return levels


def _step(slot: Column) -> Column:
    """What stands beside a node in its run, as a list of one step; none for a lone leaf."""
    before, after = F.slice("digests", F.lit(1), slot), F.slice("digests", slot + 2, F.lit(FANOUT))
    step = F.array(F.struct(F.array_join(before, "").alias("before"), F.array_join(after, "").alias("after")))
    return F.when(F.col("n") == 1, F.slice(step, 1, 0)).otherwise(step)


def _with_paths(levels: list[DataFrame], roots: DataFrame) -> DataFrame:
    """The lowest level with ``path``, the steps from each run to the root, and the
    other columns of ``roots`` (``tree``, ``path``)."""
    extra = [c for c in roots.columns if c not in ("tree", "path")]
    above = roots.withColumn("run", F.lit(0).cast("long"))
    for level in reversed(levels[1:]):
        # Lower trees have no run at this level and wait for theirs.
        runs = level.join(above, ["tree", "run"])
        inner = runs.select("*", F.explode(F.sequence(F.lit(0), F.size("digests") - 1)).alias("slot"))
        inner = inner.select("tree", F.concat(_step(F.col("slot")), "path").alias("path"), *extra, (F.col("run") * FANOUT + F.col("slot")).alias("run"))
        waiting = above.join(level.select("tree").distinct(), "tree", "left_anti")
        # Stored, as the next level uses it twice.
        above = stage(inner.unionByName(waiting), "tree-paths")
    return levels[0].join(above, ["tree", "run"])


def build_manifest(docs: DataFrame, fields: tuple[str, ...] = FIELDS, id_col: str = "doc_id", group_col: str = "lang") -> Manifest:
    """The manifest of ``docs``: digests of ``fields``, one tree for each ``group_col``.

    A digest covers each value with its length in bytes, null as ``-``.  Rows without
    an id take no part.  Of different rows that share id and language, the one with the
    smallest digest is vouched for.  Without any row the root is the digest of nothing.
    Languages are few: their roots are put in order by one task."""
    spark = docs.sparkSession
    leaves = stage(_leaves(docs, fields, id_col, group_col).where("id IS NOT NULL"), "leaves")
    words = ranked_words(leaves)
    largest = words.agg(F.max("n")).first()[0]
    nodes = _ranked(leaves, words, "inner").groupBy("tree", "word", "n", "i").agg(F.min("leaf").alias("digest"))
    levels = _grow(nodes, largest or 0)
    subroots = reduce(DataFrame.unionByName, (x.where(F.col("n") <= FANOUT).select("tree", "digest") for x in levels))
    subroots = stage(subroots.select("tree", F.col("digest").alias("subroot"), (F.row_number().over(Window.orderBy("tree")) - 1).cast("long").alias("place")), "subroots")
    n = subroots.count()
    upper = _grow(subroots.select(F.lit("").alias("tree"), F.lit(n).cast("long").alias("n"), F.col("place").alias("i"), F.col("subroot").alias("digest")), n)
    root = upper[-1].first()["digest"] if n else spark.range(1).select(digest(F.lit(""))).first()[0]
    step = "array<struct<before:string,after:string>>"
    tops = _with_paths(upper, spark.range(1).select(F.lit("").alias("tree"), F.array().cast(step).alias("path")))
    tops = tops.select("n", "digests", "path", "run", F.explode(F.sequence(F.lit(0), F.size("digests") - 1)).alias("slot"))
    tops = tops.select((F.col("run") * FANOUT + F.col("slot")).alias("place"), F.concat(_step(F.col("slot")), "path").alias("path"))
    roots = subroots.join(tops, "place").select("tree", "path", "subroot")
    return Manifest(words, stage(_with_paths(levels, roots), "manifest"), root, fields)


def verify(docs: DataFrame, manifest: Manifest, id_col: str = "doc_id", group_col: str = "lang") -> DataFrame:
    """Check every row of ``docs`` against the manifest.

    Returns ``doc_id``; ``leaf``, ``subroot``, ``root`` and ``proof_sha256`` (digest of all
    digests beside its way up) as recorded; ``folded_root``, what the row as it is now
    leads to with the recorded digests; and ``verified``, whether that is the root.
    A row that the manifest doesn't know has nulls there and isn't verified."""
    found = _ranked(_leaves(docs, manifest.fields, id_col, group_col), manifest.words, "left").select("id", "tree", "leaf", "i")
    found = found.withColumn("run", F.expr(f"i div {FANOUT}")).join(manifest.runs.hint("merge"), ["tree", "run"], "left")
    slot = (F.col("i") % FANOUT).cast("int")
    found = found.select("id", "leaf", "subroot", F.get("digests", slot).alias("recorded"), F.concat(_step(slot), "path").alias("path"))
    folded = F.aggregate("path", F.col("leaf"), lambda h, x: digest(F.concat(x["before"], h, x["after"])))
    beside = F.array_join(F.transform("path", lambda x: F.concat(x["before"], x["after"])), "")
    known = F.col("recorded").isNotNull()
    return found.select(F.col("id").alias("doc_id"), F.col("recorded").alias("leaf"), "subroot", F.when(known, F.lit(manifest.root)).alias("root"),
                        digest(beside).alias("proof_sha256"), folded.alias("folded_root"), F.coalesce(folded == manifest.root, F.lit(False)).alias("verified"))
