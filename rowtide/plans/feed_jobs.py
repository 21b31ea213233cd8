"""Jobs over the raw feed: reading, skipping, decoding, auditing, labelling."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.operators import classify as K
from rowtide.operators import envelope as E
from rowtide.operators.announced import announced_fields_of
from rowtide.operators.apply import applied_state
from rowtide.operators.apply import to_entity as entity_rows
from rowtide.operators.retention import needed_messages
from rowtide.plans import common as C
from rowtide.session import new_run_dir
from rowtide.sources import replica as store
from rowtide.sources.changelog import MESSAGE_ID, MESSAGE_SCHEMA
from rowtide.sources.versioned import read_latest, write_version

COORDS = ("topic", "partition", "offset", "value")


def read_changelog_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every landed message, repeats kept, with the declared message schema."""
    return C.messages(spark, data_dir).select(*COORDS, "timestamp")


def dedupe_landed_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feed with landed-twice rows removed: one row per (topic, partition, offset)."""
    msgs = C.messages(spark, data_dir)
    return K.dedupe_messages(msgs).select(*MESSAGE_ID, "value", "key", "timestamp")


def skip_schema_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feed without schema announcements."""
    return K.skip_schema_records(C.messages(spark, data_dir)).select(*COORDS)


def skip_empty_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feed without null, blank or literal-null payloads."""
    return K.skip_empty_payloads(C.messages(spark, data_dir)).select(*COORDS)


def decode_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed change records for every data message (repeats kept), marking those that do not decode."""
    return K.decode_changes(C.messages(spark, data_dir))


def audit_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outcome, event type and key of every distinct message, as a plan (audit_changes writes it)."""
    return K.audit_changes(C.messages(spark, data_dir))


def audit_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outcome table of every distinct message, written and read back."""
    path = new_run_dir(spark, "audit_changes")
    audit_rows(spark, data_dir).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def audit_outcome_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages per outcome; the totals add up to the number of distinct messages read."""
    return K.outcome_totals(audit_rows(spark, data_dir))


def require_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages with a known event type but no row key; the replicator fails on them."""
    return K.require_key(C.classified(spark, data_dir, keep=(), row=False))


def route_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The table action (insert, update, delete) of every applied message."""
    return K.route_changes(C.classified(spark, data_dir, keep=(), row=False))


def fail_on_invalid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages that stop the replicator. `check_feed` raises on the same rows."""
    return K.invalid_messages(C.messages(spark, data_dir))


def check_feed(spark: SparkSession, data_dir: str) -> None:
    """Raise before any write when the feed holds an invalid message."""
    K.raise_on_invalid(C.classified(spark, data_dir, keep=(), row=False), what="change_messages")


def event_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace label (sequence-event_number-timestamp-event_type-key) of every decoded message."""
    return E.event_keys(C.classified(spark, data_dir, keep=(), row=False))


def process_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process label (event_type-key) of every decoded message."""
    return E.process_ids(C.classified(spark, data_dir, keep=(), row=False))


def change_envelope(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hand-off record between decoding and applying, one per decoded
    message with a known event type: (key, processId, eventName, eventData)."""
    return E.change_envelope(C.classified(spark, data_dir, keep=()))


def to_entity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replica row image of every accepted message."""
    accepted = C.classified(spark, data_dir, keep=()).filter(F.col("outcome").isin(*K.ACCEPTED))
    return K.dedupe_messages(entity_rows(accepted))


def applied_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the replica, then the results of the same changes; return the results.

    Results are written only after the replica commit succeeds, so a reader of
    results never sees a change the replica does not hold yet.
    """
    root = new_run_dir(spark, "applied_results")
    classified = C.classified(spark, data_dir).persist(StorageLevel.MEMORY_AND_DISK)  # decoded once for both
    try:
        store.commit_base(spark, f"{root}/replica", 0, applied_state(classified))
        E.applied_results(classified).write.mode("errorifexists").parquet(f"{root}/results")
    finally:
        classified.unpersist()
    return spark.read.parquet(f"{root}/results")



def trim_landed_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landed feed cut to what is still needed, written as a new table; the old one stays as it is."""
    root = new_run_dir(spark, "trim_landed_feed")
    needed = needed_messages(C.messages(spark, data_dir), C.offsets(spark, data_dir))
    write_version(spark, root, "feed", 0, needed)
    return read_latest(spark, root, "feed", MESSAGE_SCHEMA)


def decode_announced_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fields that records carry beyond the fixed schema, and whether the announcement in force names them."""
    return announced_fields_of(C.classified(spark, data_dir, keep=("timestamp", "value"), row=False))
