"""Turn an existing table into a changelog, to backfill or rebuild a replica."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rowtide.functions.records import INSERT, KEY_COLUMN, RECORD_COLUMNS, ROW_COLUMNS, encode_record


def snapshot_to_changes(
    table: DataFrame,
    domain: Column | int | None = None,
    server_id: Column | int | None = None,
    timestamp: Column | int | None = None,
) -> DataFrame:
    """Each row as an insert with sequence = event_number = its row index.

    The index is a dense 0..n-1 numbering from `zipWithIndex`-style counting
    per partition (`monotonically_increasing_id` is not dense), computed
    without a global sort: partition sizes are counted once and offsets
    added per row. Metadata fields are caller-supplied constants or columns.
    """
    def meta(v, name):
        c = v if isinstance(v, Column) else F.lit(v)
        return c.cast("int").alias(name)

    indexed = dense_index(table, "_i")
    return indexed.select(
        meta(domain, "domain"),
        meta(server_id, "server_id"),
        F.col("_i").cast("int").alias("sequence"),
        F.col("_i").cast("int").alias("event_number"),
        meta(timestamp, "timestamp"),
        F.lit(INSERT).alias("event_type"),
        KEY_COLUMN,
        *ROW_COLUMNS,
    )


def dense_index(df: DataFrame, name: str) -> DataFrame:
    """Add a 0..n-1 index column.

    Rows are numbered within each input partition; a small per-partition count
    (one row per partition) gives each partition its starting offset.
    """
    pid = F.spark_partition_id()
    with_pid = df.withColumn("_pid", pid).withColumn("_mid", F.monotonically_increasing_id())
    # monotonically_increasing_id puts the partition id in the upper bits, so
    # the low 33 bits are the row's position within its partition.
    with_pos = with_pid.withColumn("_pos", F.col("_mid").bitwiseAND(F.lit((1 << 33) - 1)))
    sizes = with_pos.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    starts = sizes.select(
        "_pid",
        (F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1))).alias("_start"),
    )
    joined = with_pos.join(F.broadcast(starts), on="_pid", how="inner")
    return joined.withColumn(name, F.coalesce(F.col("_start"), F.lit(0)) + F.col("_pos")).drop(
        "_pid", "_mid", "_pos", "_start"
    )


def publish_changes(changes: DataFrame) -> DataFrame:
    """JSON message text per change record, with no message key.

    Null fields are left out of the text; strings keep NUL, quotes, spaces and
    any script, escaped as JSON requires.
    """
    return changes.select(
        KEY_COLUMN,
        F.lit(None).cast("string").alias("key"),
        encode_record(RECORD_COLUMNS).alias("value"),
    )


def write_messages(messages: DataFrame, path: str) -> None:
    """Write message payloads as text, one JSON object per line."""
    messages.select("value").write.mode("errorifexists").text(path)


def write_messages_kafka(messages: DataFrame, bootstrap_servers: str, topic: str) -> None:
    """Publish messages to a topic (needs the spark-sql-kafka connector)."""
    (
        messages.select("key", "value")
        .write.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("topic", topic)
        .save()
    )
