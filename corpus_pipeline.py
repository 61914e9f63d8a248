"""From raw documents to packed training sequences.

Each stage takes the documents that the one before kept, does its work on all of
them and hands on the table of documents: unknown languages go, one document of
each near-duplicate group stays, passages that occur earlier are cut, secrets are
masked.  The last stage lays the rest out in training sequences.  Every document is
judged by its own row, so those without an id, or with one that others have too, pass
through like all others.

Stages write their result to the cluster's shared folder, so a failed stage
starts again from the one before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from pitwall.llm import language, near_duplicates, packing, passages, secrets
from pitwall.sources.tables import read_table, stage


def _with_text(docs: DataFrame, text: str) -> DataFrame:
    """The documents with the text in column ``text``, and its length."""
    out = docs.withColumn("text", F.col(text))
    return out.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else out


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in none of the languages that the labelled ones teach."""
    return docs.where(~language.predicted(language.train(docs), F.col("text"))["rejected"])


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of every group that is 80 per cent alike."""
    return near_duplicates.one_of_each_group(docs, percent=80)


def without_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that occur in an earlier document."""
    cut = passages.remove_repeated_passages(docs, carry=[c for c in docs.columns if c != "text"])
    return _with_text(cut.select("row.*", "kept_text"), "kept_text").select(docs.columns)


def without_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask credentials."""
    return _with_text(secrets.mask_secrets(docs), "text").select(docs.columns)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place of every document in the training sequences."""
    return packing.pack_documents(docs)


STAGES = [
    ("language identification", known_language),
    ("near duplicates", one_of_each_group),
    ("repeated passages", without_repeats),
    ("secrets", without_secrets),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, step in STAGES:
        docs = stage(step(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
