"""Named jobs over the tables of a folder: (spark, folder) -> DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.llm.encoding import encode_documents
from rowtide.llm.filter_audit import audit_filters
from rowtide.llm.language import fit_languages, identify_languages
from rowtide.llm.near_duplicates import near_duplicates
from rowtide.llm.neighbours import nearest_neighbours
from rowtide.llm.packing import pack_documents
from rowtide.llm.quality import judge_quality
from rowtide.llm.secrets import scan_secrets
from rowtide.llm.sharding import shard_documents
from rowtide.llm.simhash import similar_fingerprints
from rowtide.llm.surrogates import replace_personal_data
from rowtide.llm.tables import documents, held_out
from rowtide.llm.toxicity import fit_toxicity, score_toxicity
from rowtide.llm.whitening import fit_whitening, usable_vectors, whiten


def word_tokenizer() -> str:
    return f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json"


def shards_of_equal_size(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 16 shards of near equal bytes; equal texts stay together."""
    placed = shard_documents(documents(spark, folder), 16)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics of all documents and whether each is worth keeping."""
    return judge_quality(documents(spark, folder)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "good_probability",
    )


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Where secrets stand in all documents."""
    found = scan_secrets(documents(spark, folder), f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.tiktoken")
    return found.select(
        "doc_id", "n_assign", "n_access", "n_hex", F.sha2("base_spans", 256).alias("base_sha256"), "spans"
    )


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of the token ids and of the decoded text of all documents."""
    return encode_documents(documents(spark, folder), word_tokenizer())


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as pieces of training sequences of 4096 tokens."""
    return pack_documents(documents(spark, folder), word_tokenizer())


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of all documents, learned from four fifths of those with a known one."""
    docs = documents(spark, folder)
    models = fit_languages(docs.filter(~held_out(docs["doc_id"]) & docs["lang"].isNotNull()))
    found = identify_languages(docs, models)
    return found.select("doc_id", held_out(found["doc_id"]).alias("held_out"), "lang_pred", "score", "rejected", "bits_per_character")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near duplicates that each document belongs to."""
    return near_duplicates(documents(spark, folder))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is toxic, learned from four fifths of the labelled ones."""
    docs = documents(spark, folder)
    labels = spark.read.parquet(f"{folder}/labels.parquet").filter("toxic is not null").select("doc_id", "toxic")
    model = fit_toxicity(labels.filter(~held_out(labels["doc_id"])), docs)
    scored = score_toxicity(docs, model)
    return scored.select("doc_id", held_out(scored["doc_id"]).alias("held_out"), "score", "predicted")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one."""
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet")
    return nearest_neighbours(vectors, vectors.filter("vec_id % 20 = 0"))


def texts_without_personal_data(spark: SparkSession, folder: str, key: str = "surrogates") -> DataFrame:
    """All documents with personal data replaced. Pass a secret key to keep others from drawing the same surrogates."""
    return replace_personal_data(documents(spark, folder), key)


def whitened_vectors(spark: SparkSession, folder: str, n_components: int = 16) -> DataFrame:
    """The whitened components of all vectors, one row each, fitted on vectors rounded to 1/64.

    `deviation` is a vector's squared distance from the mean, times the squared number of
    distinct vectors, as an exact whole number.
    """
    vectors = usable_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"), "embedding")
    rounded = F.transform("embedding", lambda c: F.floor(c.cast("double") * 64) + 1_000_000)
    rows = vectors.select("vec_id", rounded.alias("x"))
    model = fit_whitening(rows, "x", n_components)
    n = F.lit(model.n).cast("long")
    sums = F.array(*[F.lit(s).cast("long") for s in model.sums]).cast("array<long>")
    squares = F.zip_with("x", sums, lambda x, s: (n * x - s) * (n * x - s))
    explained = F.array(*map(F.lit, model.explained.tolist())).cast("array<double>")
    return (
        whiten(rows, model, "vec_id", "x")
        .select(
            "vec_id",
            F.aggregate(squares, F.lit(0).cast("long"), lambda total, square: total + square).alias("deviation"),
            F.posexplode("whitened").alias("place", "whitened"),
        )
        .select(
            "vec_id",
            (F.col("place") + 1).alias("component"),
            n.alias("n"),
            "deviation",
            "whitened",
            F.get(explained, F.col("place")).alias("explained"),
            F.lit(model.identity_error).alias("identity_error"),
        )
    )


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What five document filters remove, per source and in every order of applying them."""
    return audit_filters(documents(spark, folder), spark.read.parquet(f"{folder}/labels.parquet"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The fingerprint of each document and the group of documents with similar ones."""
    found = similar_fingerprints(documents(spark, folder))
    digits = F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    return found.select("doc_id", digits.alias("fingerprint"), "component_id")
