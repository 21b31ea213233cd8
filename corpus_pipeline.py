"""Turns raw documents into packed training sequences.

STAGES names the steps in order. Each takes (spark, docs, folder) and returns a
DataFrame, which is written as Parquet and read again as the next one's docs. All
but the last return the columns of documents.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.llm.jobs import word_tokenizer
from rowtide.llm.language import fit_languages, identify_languages
from rowtide.llm.near_duplicates import near_duplicates
from rowtide.llm.packing import pack_documents
from rowtide.llm.quality import judge_quality
from rowtide.llm.secrets import scan_secrets
from rowtide.llm.tables import documents, held_out, saved


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that fit no learned language."""
    models = fit_languages(docs.filter(~held_out(docs["doc_id"]) & docs["lang"].isNotNull()))
    rejected = identify_languages(docs, models).filter("rejected").select("doc_id")
    return docs.join(rejected, "doc_id", "left_anti").select(docs.columns)


def good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that are more likely bad than good."""
    dropped = judge_quality(docs).filter("not kept").select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps of each group of near duplicates the document with the smallest id."""
    dropped = near_duplicates(docs).filter("doc_id <> component_id").select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)


def without_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replaces secrets in the texts with a mark."""
    others = F.struct(*[c for c in docs.columns if c != "text"]).alias("others")
    found = scan_secrets(docs.select(others, "text"), f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.tiktoken", "others")
    n_chars = F.char_length("text").cast(docs.schema["n_chars"].dataType)
    return found.select("others.*", F.col("redacted").alias("text")).withColumn("n_chars", n_chars).select(docs.columns)


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Packs the documents into training sequences."""
    return pack_documents(docs, word_tokenizer())


STAGES = [
    ("known language", known_language),
    ("good quality", good_quality),
    ("one of each group", one_of_each_group),
    ("without secrets", without_secrets),
    ("packed", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The packed sequences of all documents of a folder."""
    docs = documents(spark, folder)
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, folder), f"corpus-{name.replace(' ', '-')}")
    return docs
