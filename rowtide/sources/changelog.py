"""Readers for the change feed and its side tables, always with declared schemas.

A file source and a live topic source yield the same columns, so every
operator downstream is shared by backfills, micro-batches and streams.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rowtide.functions.records import REPLICA_SCHEMA

# One landed topic message. `offset` is unique within (topic, partition).
MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("key", T.StringType()),
        T.StructField("value", T.StringType()),
        T.StructField("timestamp", T.TimestampType()),
    ]
)

MESSAGE_ID = ("topic", "partition", "offset")

MAX_FILES_PER_TRIGGER = 64

OFFSETS_SCHEMA = T.StructType(
    [
        T.StructField("commit_id", T.LongType()),
        T.StructField("group_id", T.StringType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("committed_offset", T.LongType()),
        T.StructField("committed_at", T.TimestampType()),
    ]
)

SENT_SCHEMA = T.StructType(
    [
        T.StructField("send_id", T.LongType()),
        T.StructField("batch_name", T.StringType()),
        T.StructField("Contract_ID", T.StringType()),
        T.StructField("sent_at", T.TimestampType()),
    ]
)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_changelog(spark: SparkSession, path: str) -> DataFrame:
    """Landed feed messages from parquet, read with the declared message schema."""
    return spark.read.schema(MESSAGE_SCHEMA).parquet(path)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether a path names a folder, in whatever file system holds it."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = target.getFileSystem(spark._jsc.hadoopConfiguration())
    return files.getFileStatus(target).isDirectory()


def read_changelog_stream(
    spark: SparkSession, path: str, max_files_per_trigger: int = MAX_FILES_PER_TRIGGER
) -> DataFrame:
    """The same messages as a stream from a table, which is a folder of parquet files or one file.

    A stream can only watch a folder, so a single file is read through the
    folder that holds it. Each micro-batch takes a bounded number of files.
    """
    reader = spark.readStream.schema(MESSAGE_SCHEMA).option("maxFilesPerTrigger", max_files_per_trigger)
    if is_folder(spark, path):
        return reader.parquet(path)
    folder, _, name = path.rstrip("/").rpartition("/")
    return reader.option("pathGlobFilter", name).parquet(folder)


def read_changelog_text(spark: SparkSession, path: str, stream: bool = False) -> DataFrame:
    """Messages written one payload per line (as published to a folder).

    Text files carry no topic coordinates, so the file name stands in for the
    topic, partition 0, and the line's position in its file for the offset. A
    stream cannot number lines; there the hash of the line is its offset, so that
    equal lines of a file count as copies of one message.
    """
    reader = spark.readStream if stream else spark.read
    lines = reader.format("text").load(path)
    file_col = F.col("_metadata.file_path") if stream else F.input_file_name()
    offset = F.xxhash64("value").bitwiseAND(F.lit((1 << 63) - 1)) if stream else F.monotonically_increasing_id()
    return lines.select(
        file_col.alias("topic"),
        F.lit(0).cast("int").alias("partition"),
        offset.alias("offset"),
        F.lit(None).cast("string").alias("key"),
        F.col("value"),
        F.current_timestamp().alias("timestamp"),
    )


def read_changelog_kafka(
    spark: SparkSession,
    bootstrap_servers: str,
    topic: str,
    stream: bool = True,
    starting_offsets: str = "earliest",
    max_offsets_per_trigger: int | None = None,
) -> DataFrame:
    """Messages straight from a Kafka topic, cast to the message schema.

    Needs the spark-sql-kafka connector on the classpath.
    """
    reader = spark.readStream if stream else spark.read
    reader = (
        reader.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
    )
    if stream and max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", max_offsets_per_trigger)
    raw = reader.load()
    return raw.select(
        F.col("topic"),
        F.col("partition").cast("int"),
        F.col("offset").cast("long"),
        F.col("key").cast("string"),
        F.col("value").cast("string"),
        F.col("timestamp"),
    )


def read_snapshot(spark: SparkSession, path: str) -> DataFrame:
    """A contracts table: one row per Contract_ID with the seven row columns."""
    return spark.read.schema(REPLICA_SCHEMA).parquet(path)


def read_consumer_offsets(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(OFFSETS_SCHEMA).parquet(path)


def read_sent_batches(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(SENT_SCHEMA).parquet(path)
