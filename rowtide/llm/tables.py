"""Intermediate tables in the shared folder, and size-checked broadcasts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.session import new_run_dir


def saved(df: DataFrame, name: str) -> DataFrame:
    """df written once to the shared folder and read back, so that later steps neither
    recompute it nor depend on the executors that made it."""
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def broadcast_up_to(df: DataFrame, rows: int) -> DataFrame:
    """df with a broadcast hint if it has at most `rows` rows; beyond that Spark shuffles it."""
    return F.broadcast(df) if df.limit(rows + 1).count() <= rows else df


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def held_out(doc_id) -> F.Column:
    """True for the fifth of documents that no model may learn from."""
    return F.crc32(doc_id.cast("string")) % 5 == 0
