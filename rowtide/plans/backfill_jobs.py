"""Jobs that send an existing contracts table through the change feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.functions.records import KEY_COLUMN
from rowtide.operators import backfill as B
from rowtide.operators import reconcile as R
from rowtide.plans import common as C
from rowtide.plans.replica_jobs import backfill_replica
from rowtide.session import new_run_dir
from rowtide.sources.changelog import read_changelog_text

# Metadata stamped on backfill records: replication domain, server and time.
BACKFILL_DOMAIN = 0
BACKFILL_SERVER = 0


def _changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.snapshot_to_changes(
        C.snapshot(spark, data_dir),
        domain=BACKFILL_DOMAIN,
        server_id=BACKFILL_SERVER,
        timestamp=F.unix_timestamp(F.current_timestamp()),
    )


def snapshot_to_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The contracts table as insert change records numbered 0..n-1, to backfill a replica."""
    return _changes(spark, data_dir)


def publish_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the backfill records, write them to a folder, return what was written."""
    path = new_run_dir(spark, "publish_changes")
    B.publish_changes(_changes(spark, data_dir)).write.mode("errorifexists").parquet(path)
    published = spark.read.parquet(path)
    B.write_messages(published, f"{path}-text")
    return published


def export_snapshot_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the table as a folder of JSON insert messages; return (Contract_ID, value)."""
    path = new_run_dir(spark, "export_snapshot_changelog")
    messages = B.publish_changes(_changes(spark, data_dir)).select(KEY_COLUMN, "value")
    B.write_messages(messages, path)
    return spark.read.text(path).select(
        F.get_json_object("value", "$.Contract_ID").alias(KEY_COLUMN), "value"
    )


def backfill_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot -> JSON messages in a folder -> new replica -> presence check.

    Fails if the replica differs from the snapshot in any row, so the one-row
    presence report is only returned for an exact round trip.
    """
    root = new_run_dir(spark, "backfill_roundtrip")
    table = C.snapshot(spark, data_dir)
    B.write_messages(B.publish_changes(_changes(spark, data_dir)), f"{root}/changelog")
    replica = backfill_replica(spark, read_changelog_text(spark, f"{root}/changelog"), f"{root}/target")
    differences = R.diff_tables(table, replica).limit(1).collect()
    if differences:
        row = differences[0]
        raise AssertionError(f"replica differs from snapshot at {row[KEY_COLUMN]!r}: {row['change']}")
    expected = table.select(KEY_COLUMN).distinct()
    found = replica.select(KEY_COLUMN, F.lit(True).alias("_found"))
    return (
        expected.join(found, on=KEY_COLUMN, how="left")
        .agg(F.count(F.lit(1)).alias("expected"), F.count("_found").alias("found"))
        .select(
            F.col("expected").cast("bigint"),
            F.col("found").cast("bigint"),
            (F.col("expected") - F.col("found")).cast("bigint").alias("missing"),
        )
    )

