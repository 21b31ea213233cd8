"""Jobs that build, apply to, or query the contracts replica.

Each job takes (spark, data_dir) and returns a DataFrame. Jobs that persist
tables write under the session's shared work folder and return what they
wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.functions.records import KEY_COLUMN, REPLICA_COLUMNS
from rowtide.operators import apply as A
from rowtide.operators import level
from rowtide.operators import monitoring as M
from rowtide.operators import reconcile as R
from rowtide.operators import stored_versions as stored
from rowtide.operators.backfill import publish_changes as published
from rowtide.operators.backfill import write_messages
from rowtide.operators.classify import APPLIED, DELETED, INSERTED, UPDATED, classify_messages, decode_changes
from rowtide.operators.undo import undo_records
from rowtide.plans import common as C
from rowtide.session import new_run_dir
from rowtide.sources import replica as store
from rowtide.sources.changelog import read_changelog_text
from rowtide.sources.versioned import SPLIT, read_latest, write_split_version, write_version

QUARANTINE = "quarantine"

# Source transaction numbers used by the point-in-time jobs.
AS_OF_SEQUENCE = 704800000
NET_CHANGES_FROM = 400000000
NET_CHANGES_TO = 704800000
TOMBSTONE_HORIZON = 704800000
# The transactions that undo_changes takes back: above the first number, up to the second.
BAD_AFTER = 600000000
BAD_UP_TO = 704800000
# Broker time of the wall-clock view, in epoch seconds: 2026-09-15 15:30 UTC.
AS_OF_TIME = 1789486200


def backfill_replica(spark: SparkSession, messages: DataFrame, root: str, table: DataFrame | None = None) -> DataFrame:
    """Batch backfill of a replica from a whole feed, in one pass over it.

    Skips non-data messages, sets invalid ones aside with their outcome, and
    commits the compacted state (tombstones kept, so later stale changes
    cannot revive deleted keys) as the base version of the store at
    `<root>/replica`, and the invalid messages as the quarantine of `<root>`.
    Both come from one job. With `table`, its rows start the state as inserts
    older than the feed.
    """
    classified = classify_messages(messages, keep=("timestamp", "value"))
    combined = A.compact_with_rejects(classified, table)
    write_split_version(
        spark,
        combined.withColumnRenamed("_output", SPLIT),
        {A.STATE_OUTPUT: (f"{root}/replica", store.BASE), A.QUARANTINE_OUTPUT: (root, QUARANTINE)},
        0,
        f"{root}/backfill",
    )
    return store.read_replica(spark, f"{root}/replica")


def materialize_contracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current contracts replica from the whole feed, written and read back."""
    root = new_run_dir(spark, "materialize_contracts")
    return backfill_replica(spark, C.messages(spark, data_dir), root)


def replica_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The replica of the whole feed as a plan, without writing it."""
    return A.live_rows(C.compacted(spark, data_dir))


def materialize_onto_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """The existing contracts table with the whole feed applied, as a new table."""
    root = new_run_dir(spark, "materialize_onto_snapshot")
    return backfill_replica(spark, C.messages(spark, data_dir), root, table=C.snapshot(spark, data_dir))


def onto_snapshot_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The contracts table with the whole feed applied, as a plan (materialize_onto_snapshot writes it)."""
    state = A.table_as_state(C.snapshot(spark, data_dir)).unionByName(
        A.applied_state(C.classified(spark, data_dir))
    )
    return A.materialize(state)


def write_replica(spark: SparkSession, data_dir: str) -> DataFrame:
    """Persist the replica as a committed version and read back what readers see."""
    root = new_run_dir(spark, "write_replica")
    state = A.applied_state(C.classified(spark, data_dir))
    store.commit_base(spark, root, 0, state)
    return store.read_replica(spark, root)


def apply_inserts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The contracts table with only the feed's inserts applied; the newest insert per key replaces the whole row."""
    return A.apply_only(C.snapshot(spark, data_dir), C.classified(spark, data_dir), INSERTED)


def apply_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The contracts table with only update after-images applied; an update of a missing key creates it."""
    return A.apply_only(C.snapshot(spark, data_dir), C.classified(spark, data_dir), UPDATED)


def apply_deletes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The contracts table with only the feed's deletes applied; deleting a missing key does nothing."""
    return A.apply_only(C.snapshot(spark, data_dir), C.classified(spark, data_dir, row=False), DELETED)


def compact_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The winning change per key, deletes kept as tombstones: the feed compacted to its last word per key."""
    return A.compact_changes(C.compacted(spark, data_dir))


def tombstone_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys whose latest change is a delete, with that delete's order."""
    return A.tombstones(C.compacted_keys(spark, data_dir))


def purge_tombstones(spark: SparkSession, data_dir: str) -> DataFrame:
    """The compacted state without tombstones older than the replay horizon; every live row kept."""
    purged = A.purge_tombstones(C.compacted_keys(spark, data_dir), TOMBSTONE_HORIZON)
    return purged.select(KEY_COLUMN, "event_type", "sequence", "event_number")


def state_as_of(spark: SparkSession, data_dir: str, sequence: int) -> DataFrame:
    state = A.applied_state(C.classified(spark, data_dir))
    return A.materialize(A.up_to_sequence(state, sequence))


def state_as_of_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    """The replica as it stood at a past source transaction number."""
    return state_as_of(spark, data_dir, AS_OF_SEQUENCE)


def net_changes_between(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys added, removed or changed between two transaction numbers."""
    state = A.applied_state(C.classified(spark, data_dir))
    return A.net_changes(state, NET_CHANGES_FROM, NET_CHANGES_TO)


def diff_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys added, removed or changed between the contracts table and the same table with the feed applied."""
    return R.diff_tables(C.snapshot(spark, data_dir), onto_snapshot_rows(spark, data_dir))


def lookup_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replica rows of the IDs verify runs sent.

    The winner is decided per key, so the feed is first cut down to changes of
    sent keys (a semi join; the planner broadcasts the ID list when AQE
    measures it small) and only those are ranked.
    """
    ids = C.sent(spark, data_dir).select(KEY_COLUMN)
    changes = A.applied_state(C.classified(spark, data_dir)).join(ids, on=KEY_COLUMN, how="left_semi")
    return R.lookup_keys(A.materialize(changes), ids)


def reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per verify run: distinct IDs sent, how many the replica holds, and how many are missing."""
    return R.reconcile(C.sent(spark, data_dir), A.live_keys(C.compacted_keys(spark, data_dir)))


def reconcile_missing_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per verify run, the sent IDs absent from the replica and why: deleted or never applied."""
    return R.missing_ids(C.sent(spark, data_dir), C.compacted_keys(spark, data_dir))


def key_spelling_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys of applied changes that collide once case and surrounding spaces are ignored."""
    keys = C.classified(spark, data_dir, keep=(), row=False).filter(
        F.col("outcome").isin(*APPLIED)
    )
    return R.spelling_collisions(keys)


def reconcile_near_misses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sent IDs absent from the replica that match a live key up to case and spaces."""
    return R.near_misses(C.sent(spark, data_dir), A.live_keys(C.compacted_keys(spark, data_dir)))


def replica_as_of_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """The replica as it stood at a moment of broker time: only messages appended before it count."""
    earlier = C.messages(spark, data_dir).filter(F.col("timestamp") < F.timestamp_seconds(F.lit(AS_OF_TIME)))
    return A.materialize(A.applied_state(classify_messages(earlier, keep=("timestamp",))))


def compact_replica_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored micro-batch rows folded into a new base, which readers see only once it is complete."""
    base = stored.compact_rows(*C.stored_rows(spark, data_dir), TOMBSTONE_HORIZON)
    root = new_run_dir(spark, "compact_replica_store")
    write_version(spark, root, store.BASE, 0, base)
    return read_latest(spark, root, store.BASE, base.schema)


def replica_size_by_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live rows and tombstones per committed version, to watch the store grow between compactions."""
    return stored.size_by_version(*C.stored_rows(spark, data_dir))


def product_counts_by_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live contracts per product, kept from version to version: one row per version that changed a count.

    The last counts are checked against a full recount.
    """
    rows = C.stored_rows(spark, data_dir)
    root = new_run_dir(spark, "product_counts_by_version")
    counts = stored.product_counts(*rows)
    write_version(spark, root, "counts", 0, counts)
    log = read_latest(spark, root, "counts", counts.schema)
    wrong = stored.miscounted_products(log, stored.product_recount(*rows)).take(1)
    if wrong:
        raise RuntimeError(f"product count differs from a full recount: {wrong[0].asDict()}")
    return log


def group_replica(spark: SparkSession, data_dir: str, group: str) -> DataFrame:
    """The replica as far as a consumer group has committed its reading."""
    seen = M.processed(M.resume_points(C.offsets(spark, data_dir), group))
    return A.materialize(A.applied_state(classify_messages(C.messages(spark, data_dir).filter(seen), keep=("timestamp",))))


def level_replicas(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the auditor's replica needs to equal the replicator's, applied to it and checked by a second comparison."""
    root = new_run_dir(spark, "level_replicas")
    leading, lagging, levelled = (f"{root}/{name}" for name in ("leading", "lagging", "levelled"))
    parts = level.n_parts(C.snapshot(spark, data_dir).count())
    level.write_parts(group_replica(spark, data_dir, C.REPLICATOR_GROUP), leading, parts)
    level.write_parts(group_replica(spark, data_dir, C.AUDITOR_GROUP), lagging, parts)
    found = level.differences(spark, leading, lagging)
    write_version(spark, root, "differences", 0, found)
    found = read_latest(spark, root, "differences", found.schema)
    level.write_parts(level.apply_differences(level.read_parts(spark, lagging), found), levelled, parts)
    left = level.differing_parts(spark, leading, levelled)
    if left:
        raise RuntimeError(f"replicas still differ in parts {left[:10]}")
    return found


def undo_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change records that restore every contract a range of bad transactions left wrong, published as messages."""
    root = new_run_dir(spark, "undo_changes")
    state = A.table_as_state(C.snapshot(spark, data_dir)).unionByName(A.applied_state(C.classified(spark, data_dir)))
    bad = (F.col("sequence") > BAD_AFTER) & (F.col("sequence") <= BAD_UP_TO)
    write_messages(published(undo_records(state, bad)), f"{root}/messages")
    records = decode_changes(read_changelog_text(spark, f"{root}/messages"))
    return records.select("sequence", "event_number", "event_type", *REPLICA_COLUMNS)
