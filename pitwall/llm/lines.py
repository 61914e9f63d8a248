"""Line de-duplication: menus, notices and licence lines that many documents share.

Texts are split into lines, each line is reduced to a 128-bit hash of its
normalised form, and the distinct documents of every hash are counted.  Lines of
the hashes at or over the threshold are found by position, and every document is
put together again from the positions that are left.

All steps are DataFrame expressions and run inside the JVM.  Only hashes and
positions are exploded; a text is moved once, whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from pitwall.sources.tables import stage

SPACE = " \t\n\x0b\x0c\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Lines in most documents are looked up in place.  Any other line then makes up at
#: most one part in this number of all lines, so no key is too much for one task.
HOT_LINES = 1000


def normalised(line: Column) -> Column:
    """A line without white space around it, A-Z in lower case."""
    line = F.btrim(line, F.lit(SPACE))
    # Both ways agree on ASCII, where the first is much faster.
    ascii_only = F.octet_length(line) == F.length(line)
    return F.when(ascii_only, F.lower(line)).otherwise(F.translate(line, UPPER, LOWER))


def _hashes(*columns: Column) -> list[Column]:
    return [F.xxhash64(*columns), F.xxhash64(F.lit(1), *columns)]


def drop_common_lines(docs: DataFrame, least_docs: int = 10, min_chars: int = 1, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Drop every line whose normalised form has ``min_chars`` characters or more and
    occurs in ``least_docs`` documents or more.

    Returns per row ``doc_id``, ``n_lines``, ``n_dropped`` and ``kept_text``, the
    other lines as they were, joined by line feeds.  A null or empty text is one
    empty line.  Rows that agree in id and text count as one document, others as
    documents of their own, also without an id.  Other columns are ignored."""
    rows = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    doc = ["doc_a", "doc_b"]
    rows = rows.select("doc_id", F.split("text", "\n").alias("lines"), *(h.alias(n) for h, n in zip(_hashes(F.col("text"), F.col("doc_id")), doc)))
    key = ["line_a", "line_b"]
    lines = rows.select(*doc, F.posexplode("lines").alias("at", "line")).select(*doc, "at", normalised(F.col("line")).alias("line"))
    lines = stage(lines.where(F.length("line") >= min_chars).select(*doc, "at", *(h.alias(n) for h, n in zip(_hashes(F.col("line")), key))), "lines")

    common = lines.groupBy(*key).agg(F.count_distinct(*doc).alias("docs")).where(F.col("docs") >= least_docs)
    common = stage(common, "common-lines")
    hot = F.broadcast(common.orderBy(F.desc("docs"), *key).limit(HOT_LINES).select(*key))
    found = lines.join(hot, key, "left_semi").unionByName(
        lines.join(hot, key, "left_anti").join(common.hint("merge"), key, "left_semi"))
    found = found.groupBy(*doc).agg(F.collect_set("at").alias("gone"))

    # The lines are a column of the join, not an expression, so each is reached by its position at once.
    placed = rows.join(found.hint("merge"), doc, "left")
    left = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), "gone")
    kept = F.when(F.col("gone").isNull(), F.col("lines")).otherwise(F.transform(left, lambda i: F.get("lines", i)))
    return placed.select("doc_id", F.size("lines").cast("long").alias("n_lines"),
                         F.coalesce(F.size("gone"), F.lit(0)).cast("long").alias("n_dropped"), F.array_join(kept, "\n").alias("kept_text"))
