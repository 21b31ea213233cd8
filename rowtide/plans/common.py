"""Table loaders shared by the named jobs. Each job takes the folder that
holds the tables (`<name>.parquet`) and builds its plan from these."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.functions.records import DELETE, KEY_COLUMN
from rowtide.operators.apply import applied_orders, applied_state, compact, compact_keys
from rowtide.operators.classify import classify_messages
from rowtide.sources.changelog import (
    read_changelog,
    read_consumer_offsets,
    read_sent_batches,
    read_snapshot,
    table_path,
)

MESSAGES = "change_messages"
MULTI_SOURCE = "multi_source_messages"
SNAPSHOT = "contract_snapshot"
OFFSETS = "consumer_offsets"
SENT = "sent_batches"

# Group whose commits mark how far the replicator has applied the feed.
REPLICATOR_GROUP = "contract-replicator"
# Group that keeps a replica of its own for audits.
AUDITOR_GROUP = "contract-auditor"


def messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_changelog(spark, table_path(data_dir, MESSAGES))


def snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_snapshot(spark, table_path(data_dir, SNAPSHOT))


def offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_consumer_offsets(spark, table_path(data_dir, OFFSETS))


def sent(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_sent_batches(spark, table_path(data_dir, SENT))


def classified(spark: SparkSession, data_dir: str, keep=("timestamp",), row=True) -> DataFrame:
    """Every landed message with its outcome and decoded record.

    Jobs that never read the seven row columns pass `row=False`.
    """
    return classify_messages(messages(spark, data_dir), keep=keep, row=row)


def compacted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Winning applied change per Contract_ID over the whole feed."""
    return compact(applied_state(classified(spark, data_dir)))


def compacted_keys(spark: SparkSession, data_dir: str, columns=()) -> DataFrame:
    """Key, type and order of each key's winning change, plus only the row
    `columns` asked for; nothing else of the row image is decoded or shuffled."""
    rows = classified(spark, data_dir, row=tuple(columns))
    return compact_keys(applied_orders(rows, columns=tuple(columns)), tuple(columns))


def live_columns(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Contract_ID and the given row columns of every live replica row."""
    winners = compacted_keys(spark, data_dir, columns)
    return winners.filter(F.col("event_type") != DELETE).select(KEY_COLUMN, *columns)


def stored_rows(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Rows that a replicator's micro-batches stored, and the attempts that count."""
    deltas, commits = (spark.read.parquet(table_path(data_dir, t)) for t in ("replica_deltas", "replica_commits"))
    return deltas, commits
