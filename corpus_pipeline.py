"""Prepare a corpus for training: from raw documents to packed sequences of tokens.

Each stage takes the documents that the stage before it kept and returns them
with the same columns; the last one returns the places of all pieces in the
packed sequences.  run() writes every stage's result in the shared folder and
reads it again, so a stage never runs twice.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultline.llm import language_id, line_dedup, near_dedup, packing, personal_data
from vaultline.llm.store import read_documents, written


def _like(docs: DataFrame, changed: DataFrame) -> DataFrame:
    """changed with the columns of docs, n_chars counting the new text."""
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        changed = changed.withColumn("n_chars", length)
    return changed.select(docs.columns)


def keep_known_languages(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents in a language; those without any letter go."""
    model = language_id.learn_languages(docs)
    found = language_id.identify_language(docs, model)
    has_language = F.col("lang_pred") != language_id.UNKNOWN
    return found.where(has_language).select(docs.columns) if model.languages else docs


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents without the lines that many of them share."""
    return _like(docs, line_dedup.drop_shared_lines(docs))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """The first document of each group of near duplicates."""
    groups = near_dedup.near_duplicates(docs)
    return docs.join(groups.where("doc_id <> component_id").select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def mask_personal_data(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents with e-mail and IP addresses, card and phone numbers masked."""
    return _like(docs, personal_data.redact_personal_data(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """The pieces of all documents and their places in sequences of 2048 tokens."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("language", keep_known_languages),
    ("lines", drop_repeated_lines),
    ("near duplicates", keep_one_of_each_group),
    ("personal data", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """The result of the last stage over all documents."""
    docs = read_documents(spark, source_dir)
    for name, stage in STAGES:
        docs = written(stage(spark, docs, source_dir), name.replace(" ", "-"))
    return docs
