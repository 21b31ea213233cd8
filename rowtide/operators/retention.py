"""Which landed messages are still needed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowtide.operators.apply import applied_orders, latest_per_key
from rowtide.operators.classify import MESSAGE_TS, classify_messages
from rowtide.operators.monitoring import PARTITION, latest_commits, processed
from rowtide.sources.changelog import MESSAGE_ID, MESSAGE_SCHEMA


def needed_messages(feed: DataFrame, commits: DataFrame) -> DataFrame:
    """Messages that some consumer group has not read, and those with a contract's latest change.

    The latest changes carry their message along through the ranking, which keeps one
    row per key and task before it shuffles, so messages to be dropped never move.
    """
    slowest = latest_commits(commits).groupBy(*PARTITION).agg(F.min("committed_offset").alias("resume_offset"))
    unread = feed.filter(~processed(slowest))
    classified = classify_messages(feed, keep=("timestamp", "value", "key"), row=False)
    latest = latest_per_key(applied_orders(classified, columns=("value", "key")))
    kept = latest.withColumnRenamed(MESSAGE_TS, "timestamp").select(*MESSAGE_SCHEMA.names)
    return unread.unionByName(kept).dropDuplicates(list(MESSAGE_ID))
