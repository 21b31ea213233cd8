"""Keeps the changes of one source transaction together, and rows whose key changed in one place.

A transaction's messages come separately, often in different micro-batches, and
an update that changes a row's key comes as a before-image under the old key and an
after-image under the new one. `whole_transactions` marks a feed so that `replicate`
holds a transaction back until everything that arrives within `HOLD_MINUTES` of its first
message is there, then applies it in one version, with a delete of the old key for
every row that moved. What is held back outlasts a stop (see `rowtide.streaming.waiting`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.functions.records import KEY_COLUMN, encode_record
from rowtide.operators.classify import MESSAGE_TS, classify_messages
from rowtide.sources import replica as store
from rowtide.sources.changelog import MESSAGE_ID
from rowtide.streaming.replicate import QUARANTINE, apply_batch, replicate, run_to_end
from rowtide.streaming.waiting import HOLD_UNTIL, PASSED_SCHEMA, moved_keys, still_waiting

HOLD_MINUTES = 10


def whole_transactions(feed: DataFrame) -> DataFrame:
    """The streaming feed, marked for `replicate` to apply each transaction in one version and to move rows with their key.

    Messages with equal domain, server and transaction number are one transaction. Those
    that arrive more than `HOLD_MINUTES` after its first one, and messages that lack any of the
    three, are applied at once. Nothing is dropped for being late.
    """
    return feed.withColumn(HOLD_UNTIL, F.col("timestamp") + F.make_interval(mins=F.lit(HOLD_MINUTES)))


def held_back(spark: SparkSession, own: str) -> DataFrame:
    """The messages that a stopped stream still holds in its store `own`, with deletes of the keys that rows left."""
    waiting, passed = still_waiting(spark, own)
    changes = classify_messages(waiting, keep=("timestamp",), row=False).filter("sequence IS NOT NULL")
    moved = moved_keys(changes.select(*PASSED_SCHEMA.names), passed)
    deletes = moved.select(
        *MESSAGE_ID,
        encode_record(("sequence", "event_number", "event_type", KEY_COLUMN)).alias("value"),
        F.col(MESSAGE_TS).alias("timestamp"),
    )
    return waiting.drop("key", HOLD_UNTIL).unionByName(deletes)


def replicate_transactions(spark: SparkSession, feed: DataFrame, root: str, checkpoint: str) -> None:
    """Apply what the feed holds to the replica at `root`, one transaction at a time as readers see it.

    Works as `replicate`, quarantining invalid messages. When the input ends, what is still
    held back is applied too. The stream goes on holding it, so that after a restart it is passed on
    again with the rest of its transaction, which changes nothing.
    """
    query = replicate(spark, whole_transactions(feed), root, checkpoint, QUARANTINE)
    run_to_end(query)
    rest = f"{query.id}-rest"
    earlier = store.visible(spark, store.consumer_store(f"{root}/replica", rest))
    version = earlier[-1]["version"] + 1 if earlier else 0
    own = store.consumer_store(f"{root}/replica", query.id)
    apply_batch(spark, held_back(spark, own), version, root, rest, QUARANTINE, compact_every=20)
