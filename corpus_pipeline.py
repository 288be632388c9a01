"""Prepares a document table for training: languages, repeated passages, near duplicates, personal data, packing.

Each stage takes the rows that the stage before it kept and returns them
changed or filtered, with the columns of ``documents``; the last one returns the
packed sequences' pieces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.llm import language, near_text, packing, personal, repeated_lines
from vitrine.llm.jobs import tokenizer_file
from vitrine.llm.storage import release, store


def with_text(docs: DataFrame, text: DataFrame) -> DataFrame:
    """Bring ``n_chars``, where the table has it, in line with changed texts."""
    if "n_chars" in docs.columns:
        text = text.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return text.select(*docs.columns)


def keep_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Name the language of documents that lack one; drop those in no language: null texts and those without a letter."""
    automata = language.learn(docs)
    if not automata:
        return docs.where(language.lettered(F.col("text")))
    found = language.identify(docs, automata, *(F.col(c) for c in docs.columns))
    named = F.coalesce("lang", "lang_pred").alias("lang")
    return found.where("lang_pred <> 'und'").select(*(named if c == "lang" else c for c in docs.columns))


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Delete later copies of passages of 50 words and more, and documents of which nothing else is left."""
    clean = repeated_lines.remove_repeated(docs)
    return with_text(docs, clean.where((F.col("lines_removed") == 0) | F.col("text").rlike(r"\S")))


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group that shares 80 % of its 5-word shingles; rows without a doc_id stay."""
    groups = near_text.near_duplicates(docs)
    gone = groups.where("not kept").select("doc_id").distinct()
    return docs.join(gone, "doc_id", "left_anti").select(*docs.columns)


def redact_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace e-mail and IP addresses, card and phone numbers and secrets by their kind."""
    return with_text(docs, personal.redact(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut the documents' tokens into pieces and lay them into sequences of at most 1024."""
    return packing.pack(docs, tokenizer_file("byte_bpe_50k.json"))


STAGES = [
    ("language", keep_languages),
    ("repeated_lines", remove_repeated_lines),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("personal_data", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` in ``sf_dir``, each to the stored result of the one before."""
    docs = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")
    before = None
    for _, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir))
        if before is not None:
            release(before)
        before = docs
    return docs
