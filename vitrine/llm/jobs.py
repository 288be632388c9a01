"""Ready-to-run jobs on a folder of corpus tables (``<folder>/<table>.parquet``).

The two tokenizing jobs read their vocabularies from the folder that the
environment variable ``TOKENIZER_DIR`` names.  Training and test documents are
told apart by the CRC-32 of their doc_id: one in five is held out.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.llm import (bpe, fingerprints, infill, language, main_text, near_text, packing, personal, quality,
                         repeated_lines, urls, vectors)
from vitrine.sources.tables import read_table

#: URL policy: host, start of the path, verdict.
URL_RULES = (("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow"))


def tokenizer_file(name: str, folder: str | None = None) -> bytes:
    """The content of a tokenizer file in ``folder`` (default: ``TOKENIZER_DIR``)."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name).read_bytes()


def held_out() -> Column:
    """Whether a document is kept from training: one in five."""
    return F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(5)) == 0, F.lit(False))


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Vectors of equal label with a cosine of 0.98 or more, and their groups."""
    return vectors.near_duplicates(read_table(spark, folder, "embeddings"), similarity=0.98)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents cut and laid into sequences of at most 1024 tokens."""
    return packing.pack(read_table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json"), with_ids=False)


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without later copies of passages of 50 words and more."""
    return repeated_lines.remove_repeated(read_table(spark, folder, "documents").select("doc_id", "text"))


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts and digests of every document's ids and of the text they decode to."""
    return bpe.encode_documents(read_table(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json"), with_output=False)


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Spans of personal data in every document, counted by kind."""
    found = personal.find(read_table(spark, folder, "documents").select("doc_id", "text"))
    count = lambda kind: F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")
    base = F.filter("found", lambda s: s["kind"].isin(*personal.KINDS))
    return found.select("doc_id", *(count(kind) for kind in personal.KINDS),
                        F.sha2(personal.written(base), 256).alias("base_sha256"), personal.written(F.col("found")).alias("spans"),
                        (F.size("found") > 0).alias("has_personal_data"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from labelled documents that are not held out."""
    docs = read_table(spark, folder, "documents")
    return language.identify(docs, language.learn(docs.where(~held_out())), F.col("doc_id"), held_out().alias("held_out"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 80 % of their 4-word shingles."""
    return near_text.near_duplicates(read_table(spark, folder, "documents"), words=4, similarity_percent=80)


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprints of every document, of its edited text and of its successor."""
    return fingerprints.document_fingerprints(read_table(spark, folder, "documents"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality scores of every document, learned from labels of documents that are not held out."""
    scored = quality.score(read_table(spark, folder, "documents"), read_table(spark, folder, "labels").where(~held_out()))
    return scored.select("doc_id", held_out().alias("held_out"), "score", "predicted")


def judged_pages(spark: SparkSession, folder: str) -> DataFrame:
    """The URL policy's verdict on every page."""
    return urls.judge(read_table(spark, folder, "pages"), URL_RULES)


def middles_last(spark: SparkSession, folder: str) -> DataFrame:
    """Every document as a fill-in-middle document: its cuts, and digests of the result and of the text restored from it."""
    moved = infill.move_middles(read_table(spark, folder, "documents"))
    return moved.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                        F.sha2(infill.restore(F.col("output"), F.col("form")), 256).alias("restored_sha256"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page, and its length in code points."""
    return main_text.extract(read_table(spark, folder, "pages")).withColumn("n_chars", F.length("text").cast("bigint"))
