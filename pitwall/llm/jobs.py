"""Jobs over a folder of text tables: each reads its whole table, applies one
operator with production settings and returns the full result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from pitwall.llm import archives, bpe, language, lexical, lines, near_duplicates, packing, passages, quality, secrets, token_files, topk
from pitwall.sources.tables import read_table


def nearest_vectors(spark: SparkSession, base: str) -> DataFrame:
    """The ten nearest stored vectors of every hundredth one, exactly: the truth
    that approximate indexes over the same vectors are measured against."""
    return topk.top_k(topk.integer_vectors(read_table(spark, base, "embeddings")), F.col("id") % 100 == 0)


def near_duplicate_groups(spark: SparkSession, base: str) -> DataFrame:
    """Groups of near-duplicate documents and the one of each group to keep."""
    return near_duplicates.near_duplicates(read_table(spark, base, "documents"))


def archive_pages(spark: SparkSession, base: str) -> DataFrame:
    """Write all pages to web archives, store repeated content once, and list the
    records as read back from the archives."""
    return archives.read_packages(archives.write_packages(read_table(spark, base, "pages")), with_payload=False)


def document_languages(spark: SparkSession, base: str) -> DataFrame:
    """The language of every document, learned from two thirds of the labelled
    ones; ``held_out`` marks the third that shows how well that works."""
    docs = read_table(spark, base, "documents")
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(3)) == 1
    model = language.train(docs.where(~held_out))
    return language.identify(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected")


def document_quality(spark: SparkSession, base: str) -> DataFrame:
    """Quality figures of every document and whether to keep it for training."""
    docs = read_table(spark, base, "documents")
    ratio = quality.learn_ratio(docs, read_table(spark, base, "labels").where("quality = 1"))
    return quality.rate_documents(docs, ratio)


def packed_sequences(spark: SparkSession, base: str) -> DataFrame:
    """Place of every document in training sequences of 2048 tokens."""
    return packing.pack_documents(read_table(spark, base, "documents"))


def repeated_passages(spark: SparkSession, base: str) -> DataFrame:
    """How many words of every document repeat an earlier passage of 20 words or
    more, and a digest of what is left without them."""
    return passages.remove_repeated_passages(read_table(spark, base, "documents")).drop("kept_text")


def secret_findings(spark: SparkSession, base: str) -> DataFrame:
    """Every possible credential in the corpus and whether it is taken for one."""
    return secrets.scan(read_table(spark, base, "documents"))


def encode_and_decode(spark: SparkSession, base: str) -> DataFrame:
    """Token counts and digests of every document's ids and decoded text, to
    compare tokenizer versions or to check a corpus that was tokenised elsewhere."""
    return bpe.encode_texts(read_table(spark, base, "documents"))


def token_file_index(spark: SparkSession, base: str) -> DataFrame:
    """Write the corpus as bit-packed token files and list, from the files, where
    every document's ids begin, how many there are and their checksum."""
    return token_files.read_token_files(token_files.write_token_files(read_table(spark, base, "documents")))


def common_lines(spark: SparkSession, base: str) -> DataFrame:
    """How many lines of every document stand in ten documents or more, and a digest
    of the document without them."""
    kept = lines.drop_common_lines(read_table(spark, base, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256"))


def benchmark_sources(spark: SparkSession, base: str) -> DataFrame:
    """The ten documents closest in words to every benchmark item: where its text may
    have leaked into the corpus, or what to read up on it."""
    return lexical.rank_documents(read_table(spark, base, "documents"), read_table(spark, base, "benchmark"))
