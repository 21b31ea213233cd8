"""Apply keyed changes: the last effective change per key wins.

Ordering of changes to one key (highest wins):
    1. origin        rows of an existing table rank below every feed change
    2. sequence      source transaction number, null lowest
    3. event_number  place in the transaction, null lowest
    4. message_ts, topic, partition, offset
                     the later arrival breaks ties

Exact duplicates (landed twice, redelivered) tie completely and carry the
same image, so they need no separate deduplication pass: whichever copy
wins, the row is the same. This makes every function here idempotent and
independent of how the feed is split into batches.

The winner per key is `row_number() == 1` over the key. Spark plans it as
a partial WindowGroupLimit on each map partition before the shuffle and a
final one after, so a hot key ships at most one row per map partition
instead of all of its changes into one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rowtide.functions.records import (
    DELETE,
    INSERT,
    KEY_COLUMN,
    REPLICA_COLUMNS,
    ROW_COLUMNS,
)
from rowtide.operators.classify import APPLIED, DELETED, INSERTED, INVALID, UPDATED

# Order of a change: its origin, transaction position and arrival.
ORDER_COLUMNS = ("origin", "sequence", "event_number", "message_ts", "topic", "partition", "offset")
# A compacted change as the compact_changes job reports it.
COMPACT_COLUMNS = (KEY_COLUMN, "event_type", "sequence", "event_number") + ROW_COLUMNS
# A change as the replica store keeps it: key, type, order and row image.
STATE_COLUMNS = (KEY_COLUMN, "event_type") + ORDER_COLUMNS + ROW_COLUMNS

FEED_ORIGIN = 1
TABLE_ORIGIN = 0


def change_order() -> list[Column]:
    """Sort order that puts the winning change of a key first."""
    return [
        F.col("origin").desc(),
        F.col("sequence").desc_nulls_last(),
        F.col("event_number").desc_nulls_last(),
        F.col("message_ts").desc_nulls_last(),
        F.col("topic").desc_nulls_last(),
        F.col("partition").desc_nulls_last(),
        F.col("offset").desc_nulls_last(),
    ]


SOURCE = ("domain", "server_id")


def source_changes(classified: DataFrame) -> DataFrame:
    """Applied changes of a feed that several databases write, with a digest of each message's text (`value`)."""
    applied = classified.filter(F.col("outcome").isin(*APPLIED))
    return as_state(applied.withColumn("copy", F.sha2("value", 256)), *SOURCE, "copy")


def compact_sources(changes: DataFrame) -> DataFrame:
    """The changes that can still decide a row when several databases write the same keys.

    Messages of equal text are copies of one change, which arrived with the first of
    them. Transaction numbers rise within one source only: of each source and key the changes with the
    highest number stay, all of them if several have it. Changes that name no source have no
    numbering to trust and all stay, as a later copy must not count as new. Compacting
    parts of a feed and then their union gives the same as compacting the feed.
    """
    arrival = [F.col(c).asc_nulls_first() for c in ORDER_COLUMNS[3:]]
    first = latest_per_key(changes, keys=("copy",), order=arrival)
    unnumbered = F.col("domain").isNull() | F.col("server_id").isNull()
    of_source = Window.partitionBy(KEY_COLUMN, *SOURCE, F.when(unnumbered, F.col("copy"))).orderBy(*change_order()[1:3])
    return first.withColumn("_rank", F.rank().over(of_source)).filter("_rank = 1").drop("_rank")


def multi_source_rows(compacted: DataFrame) -> DataFrame:
    """Current rows from compacted changes of several sources: the latest to arrive wins.

    Record times are not compared: clocks differ, and some writers cut them short.
    """
    return live_rows(latest_per_key(compacted, order=change_order()[3:]))


def latest_per_key(changes: DataFrame, keys=(KEY_COLUMN,), order=None) -> DataFrame:
    """Keep the first row per key under `order` (default: the change order)."""
    w = Window.partitionBy(*keys).orderBy(*(order or change_order()))
    return changes.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").drop("_rn")


def as_state(changes: DataFrame, *extra, origin: int = FEED_ORIGIN) -> DataFrame:
    """Project accepted feed changes onto the state layout (plus `extra` columns)."""
    return changes.select(
        KEY_COLUMN,
        "event_type",
        F.lit(origin).alias("origin"),
        "sequence",
        "event_number",
        "message_ts",
        "topic",
        "partition",
        "offset",
        *ROW_COLUMNS,
        *extra,
    )


def table_as_state(table: DataFrame) -> DataFrame:
    """An existing contracts table as inserts older than any feed change."""
    return table.select(
        KEY_COLUMN,
        F.lit(INSERT).alias("event_type"),
        F.lit(TABLE_ORIGIN).alias("origin"),
        F.lit(None).cast("int").alias("sequence"),
        F.lit(None).cast("int").alias("event_number"),
        F.lit(None).cast("timestamp").alias("message_ts"),
        F.lit(None).cast("string").alias("topic"),
        F.lit(None).cast("int").alias("partition"),
        F.lit(None).cast("long").alias("offset"),
        *ROW_COLUMNS,
    )


def applied_state(classified: DataFrame, outcomes=APPLIED, origin: int = FEED_ORIGIN) -> DataFrame:
    """State rows for classified messages whose outcome is applied."""
    return as_state(classified.filter(F.col("outcome").isin(*outcomes)), origin=origin)


def compact(state: DataFrame) -> DataFrame:
    """Winning change per key; deletes stay as tombstones."""
    return latest_per_key(state.select(*STATE_COLUMNS))


KEY_STATE_COLUMNS = (KEY_COLUMN, "event_type") + ORDER_COLUMNS


def applied_orders(classified: DataFrame, outcomes=APPLIED, columns=()) -> DataFrame:
    """Key, type and order of applied changes, with only the row `columns` given."""
    return classified.filter(F.col("outcome").isin(*outcomes)).select(
        KEY_COLUMN, "event_type", F.lit(FEED_ORIGIN).alias("origin"), *ORDER_COLUMNS[1:], *columns
    )


def compact_keys(orders: DataFrame, columns=()) -> DataFrame:
    """Winning change's key, type and order per key, plus only the row
    `columns` asked for: `compact` without the rest of the row image, for jobs
    that ask which keys are live or read one column of them."""
    return latest_per_key(orders.select(*KEY_STATE_COLUMNS, *columns))


def live_keys(compacted: DataFrame) -> DataFrame:
    return compacted.filter(F.col("event_type") != DELETE).select(KEY_COLUMN)


def live_rows(compacted: DataFrame) -> DataFrame:
    """Replica view of a compacted state: hide tombstones."""
    return compacted.filter(F.col("event_type") != DELETE).select(*REPLICA_COLUMNS)


def materialize(state: DataFrame) -> DataFrame:
    """Current replica rows from any mix of table rows and feed changes."""
    return live_rows(compact(state))


def compact_changes(compacted: DataFrame) -> DataFrame:
    return compacted.select(*COMPACT_COLUMNS)


def tombstones(compacted: DataFrame) -> DataFrame:
    """Keys whose latest change is a delete, with that delete's order."""
    return compacted.filter(F.col("event_type") == DELETE).select(
        KEY_COLUMN, "sequence", "event_number"
    )


def purge_tombstones(compacted: DataFrame, horizon: int) -> DataFrame:
    """Drop tombstones below a replay horizon; every live row stays.

    A tombstone only guards against stale changes that can still replay. Once
    nothing below `horizon` can arrive again, it can go.
    """
    old = (F.col("event_type") == DELETE) & (
        F.col("sequence").isNull() | (F.col("sequence") < F.lit(horizon))
    )
    return compacted.filter(~old)


def up_to_sequence(state: DataFrame, sequence: int) -> DataFrame:
    """Changes that had happened by a source transaction number.

    Null sequences cannot be placed and are kept, as are table rows.
    """
    return state.filter(F.col("sequence").isNull() | (F.col("sequence") <= F.lit(sequence)))


def net_changes(state: DataFrame, earlier: int, later: int) -> DataFrame:
    """Keys added, removed or changed between the states at two sequences.

    Each change is tagged with the horizons it belongs to (a change up to
    `earlier`, or without a sequence, belongs to both), so one decode and one
    ranking give both states: the winner per (key, horizon). A key then has at
    most two rows, compared without a further join.
    """
    seq = F.col("sequence")
    horizons = F.when(seq.isNull() | (seq <= F.lit(earlier)), F.array(F.lit(1), F.lit(2))).when(
        seq <= F.lit(later), F.array(F.lit(2))
    )
    tagged = state.select(*STATE_COLUMNS, F.explode(horizons).alias("_h"))
    live = latest_per_key(tagged, keys=(KEY_COLUMN, "_h")).filter(F.col("event_type") != DELETE)
    image = F.struct(*[F.col(c) for c in ROW_COLUMNS])
    pairs = live.groupBy(KEY_COLUMN).agg(
        F.max(F.when(F.col("_h") == 1, image)).alias("_b"),
        F.max(F.when(F.col("_h") == 2, image)).alias("_a"),
    )
    differs = F.lit(False)
    for c in ROW_COLUMNS:
        differs = differs | ~F.col(f"_b.{c}").eqNullSafe(F.col(f"_a.{c}"))
    change = (
        F.when(F.col("_b").isNull(), F.lit("added"))
        .when(F.col("_a").isNull(), F.lit("removed"))
        .when(differs, F.lit("changed"))
    )
    return pairs.select(KEY_COLUMN, change.alias("change")).filter(F.col("change").isNotNull())


def apply_only(table: DataFrame, classified: DataFrame, outcome: str) -> DataFrame:
    """Apply one kind of change to a table.

    Inserts and update after-images replace the whole row or add the key;
    deletes remove the key. A mixed feed must go through `materialize`
    instead: chaining these would lose a delete followed by a re-insert.
    """
    changes = classified.filter(F.col("outcome") == outcome)
    if outcome == DELETED:
        keys = changes.select(KEY_COLUMN).distinct()
        return table.join(keys, on=KEY_COLUMN, how="left_anti").select(*REPLICA_COLUMNS)
    if outcome not in (INSERTED, UPDATED):
        raise ValueError(f"cannot apply outcome {outcome!r}")
    return materialize(table_as_state(table).unionByName(as_state(changes)))


STATE_OUTPUT = "state"
QUARANTINE_OUTPUT = "quarantine"


def _group_key(bad) -> Column:
    """Window key: the contract for changes, the message itself for rejects."""
    null_s, null_i, null_l = (F.lit(None).cast(t) for t in ("string", "int", "long"))
    change = F.struct(F.col(KEY_COLUMN).alias("k"), null_s.alias("t"), null_i.alias("p"), null_l.alias("o"))
    reject = F.struct(null_s.alias("k"), F.col("topic").alias("t"), F.col("partition").alias("p"), F.col("offset").alias("o"))
    return F.when(bad, reject).otherwise(change)


def compact_with_rejects(
    classified: DataFrame, table: DataFrame | None = None, origin: int = FEED_ORIGIN
) -> DataFrame:
    """Winning change per key plus one row per invalid message, in one pass.

    Both kinds come from a single projection of the classified feed, so the
    feed is scanned and decoded once and shuffled once: changes group by
    contract, rejected messages by their own coordinates (which also drops
    landed repeats). `_output` says which table a row belongs to; rejected
    rows keep their payload and outcome.
    """
    bad = F.col("outcome").isin(*INVALID)
    rows = classified.filter(F.col("outcome").isin(*(APPLIED + INVALID))).select(
        *[F.col(c) for c in (KEY_COLUMN, "event_type")],
        F.lit(origin).alias("origin"),
        *[F.col(c) for c in ORDER_COLUMNS[1:]],
        *ROW_COLUMNS,
        F.when(bad, F.col("value")).alias("value"),
        F.when(bad, F.col("outcome")).alias("outcome"),
        F.when(bad, F.lit(QUARANTINE_OUTPUT)).otherwise(F.lit(STATE_OUTPUT)).alias("_output"),
        _group_key(bad).alias("_k"),
    )
    if table is not None:
        rows = table_as_state(table).select(
            *STATE_COLUMNS,
            F.lit(None).cast("string").alias("value"),
            F.lit(None).cast("string").alias("outcome"),
            F.lit(STATE_OUTPUT).alias("_output"),
            _group_key(F.lit(False)).alias("_k"),
        ).unionByName(rows)
    return latest_per_key(rows, keys=("_k",)).drop("_k")


def to_entity(classified: DataFrame) -> DataFrame:
    """Replica row image of each accepted record, keyed by its message."""
    return classified.select("topic", "partition", "offset", *REPLICA_COLUMNS)

