"""A key's changes over time: versions, stale arrivals, renames, daily counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rowtide.functions.records import (
    DELETE,
    INSERT,
    KEY_COLUMN,
    ROW_COLUMNS,
    UPDATE_AFTER,
    UPDATE_BEFORE,
    utc_day,
)
from rowtide.operators.apply import latest_per_key
from rowtide.operators.classify import ACCEPTED, MESSAGE_TS, dedupe_messages
from rowtide.operators.ordered import last_before, min_over_higher, order_bucket, with_neighbours
from rowtide.session import work_root
from rowtide.sources.changelog import MESSAGE_ID

ORDER = ("sequence", "event_number")


def _arrival_desc():
    return [
        F.col(MESSAGE_TS).desc_nulls_last(),
        F.col("topic").desc_nulls_last(),
        F.col("partition").desc_nulls_last(),
        F.col("offset").desc_nulls_last(),
    ]


def counted_changes(applied: DataFrame) -> DataFrame:
    """One change per (key, sequence, event_number): the later arrival counts."""
    return latest_per_key(applied, keys=(KEY_COLUMN, *ORDER), order=_arrival_desc())


def versions(counted: DataFrame) -> DataFrame:
    """Every version of every key with the order range in which it was current.

    Each insert or update after-image starts a version; the key's next counted
    change of any type ends it.
    """
    linked = with_neighbours(counted, nxt=ORDER)
    return linked.filter(F.col("event_type").isin(INSERT, UPDATE_AFTER)).select(
        KEY_COLUMN,
        *ORDER,
        F.col("next_sequence").alias("end_sequence"),
        F.col("next_event_number").alias("end_event_number"),
        (~F.col("has_next")).alias("is_current"),
        *ROW_COLUMNS,
    )


def upserts_of_missing_keys(counted: DataFrame, table: DataFrame) -> DataFrame:
    """Update after-images that met a key which was not live at that point."""
    walked = with_neighbours(counted.select(KEY_COLUMN, "event_type", *ORDER), prev=("event_type",))
    in_table = table.select(KEY_COLUMN, F.lit(True).alias("_in_table"))
    joined = walked.filter(F.col("event_type") == UPDATE_AFTER).join(in_table, on=KEY_COLUMN, how="left")
    live_before = F.when(~F.col("has_prev"), F.col("_in_table").isNotNull()).otherwise(
        F.col("prev_event_type") != DELETE
    )
    return joined.filter(~live_before).select(KEY_COLUMN, *ORDER)


def _min_ts_of_higher_orders(rows: DataFrame, ts_col: str) -> DataFrame:
    """Per (key, sequence, event_number): the earliest `ts_col` among the key's
    rows with a strictly higher order (null when there is none).

    Rows are first reduced to one per order value (a map-side partial
    aggregation), then the running minimum runs per (key, order bucket).
    """
    groups = rows.groupBy(KEY_COLUMN, *ORDER).agg(F.min(ts_col).alias("_group_min"))
    return min_over_higher(groups, "_group_min", "_higher_min").select(KEY_COLUMN, *ORDER, "_higher_min")


def _join_on_order(left: DataFrame, right: DataFrame) -> DataFrame:
    """Attach `_higher_min` to each left row by (key, sequence, event_number), nulls equal."""
    r = right.select(
        F.col(KEY_COLUMN).alias("_k"),
        F.col("sequence").alias("_s"),
        F.col("event_number").alias("_e"),
        "_higher_min",
    )
    cond = (
        (F.col(KEY_COLUMN) == F.col("_k"))
        & F.col("sequence").eqNullSafe(F.col("_s"))
        & F.col("event_number").eqNullSafe(F.col("_e"))
    )
    return left.join(r, cond, "inner").drop("_k", "_s", "_e")


def out_of_order_arrivals(applied: DataFrame) -> DataFrame:
    """Per contract: changes that arrived after a newer change of the same key."""
    distinct = dedupe_messages(applied.select(*MESSAGE_ID, KEY_COLUMN, *ORDER, MESSAGE_TS))
    higher = _min_ts_of_higher_orders(distinct, MESSAGE_TS)
    marked = _join_on_order(distinct, higher)
    late = F.col("_higher_min").isNotNull() & (F.col("_higher_min") < F.col(MESSAGE_TS))
    return (
        marked.groupBy(KEY_COLUMN)
        .agg(
            F.count(F.when(late, F.lit(1))).alias("late_changes"),
            F.count(F.lit(1)).alias("changes"),
        )
        .filter(F.col("late_changes") > 0)
    )


def stale_changes_after_delete(applied: DataFrame) -> DataFrame:
    """Inserts and updates that arrived after a newer delete of the same key."""
    distinct = dedupe_messages(
        applied.select(*MESSAGE_ID, KEY_COLUMN, *ORDER, MESSAGE_TS, "event_type")
    )
    # Every branch reads the same columns of `distinct`, so the planner reuses
    # its shuffle instead of decoding the feed again for each branch.
    orders = distinct.select(
        KEY_COLUMN, *ORDER, F.when(F.col("event_type") == DELETE, F.col(MESSAGE_TS)).alias("_delete_ts")
    )
    upserts = distinct.filter(F.col("event_type").isin(INSERT, UPDATE_AFTER))
    marked = _join_on_order(upserts, _min_ts_of_higher_orders(orders, "_delete_ts"))
    stale = F.col("_higher_min").isNotNull() & (F.col("_higher_min") < F.col(MESSAGE_TS))
    return marked.filter(stale).select(*MESSAGE_ID, KEY_COLUMN, *ORDER)


def key_change_pairs(classified: DataFrame) -> DataFrame:
    """Updates whose before- and after-image carry different keys."""
    before = classified.filter(F.col("outcome") == "ignored").select(
        "sequence",
        (F.col("event_number").cast("long") + 1).alias("event_number"),
        F.col(KEY_COLUMN).alias("old_contract_id"),
    )
    after = classified.filter(F.col("outcome") == "updated").select(
        "sequence", "event_number", F.col(KEY_COLUMN).alias("new_contract_id")
    )
    return (
        before.join(after, on=["sequence", "event_number"], how="inner")
        .filter(F.col("old_contract_id") != F.col("new_contract_id"))
        .select("sequence", "old_contract_id", "new_contract_id")
        .dropDuplicates()
    )


def key_change_orphans(pairs: DataFrame, live: DataFrame) -> DataFrame:
    keys = live.select(F.col(KEY_COLUMN).alias("old_contract_id"), F.lit(True).alias("_live"))
    return pairs.join(keys, on="old_contract_id", how="left").select(
        "sequence",
        "old_contract_id",
        "new_contract_id",
        F.coalesce(F.col("_live"), F.lit(False)).alias("old_still_live"),
    )


def rename_chains(spark: SparkSession, pairs: DataFrame) -> DataFrame:
    """Follow key renames from each original key to where it ended up.

    From every start key (renamed away, never renamed to), each step takes the
    current key's rename with the lowest sequence above the previous step's,
    and stops at a dead end or a key already visited. All chains advance
    together, one join per hop. The edge list and each hop's frontier are
    checkpointed to the session's shared checkpoint folder, which cuts the
    lineage, so a hop never recomputes the feed or earlier hops; only the
    question whether the frontier is empty returns to the driver.
    """
    work_root(spark)
    edges = (
        pairs.select(
            F.col("old_contract_id").alias("_from"),
            F.col("new_contract_id").alias("_to"),
            F.col("sequence").alias("_seq"),
        )
        .dropDuplicates()
        .checkpoint()
    )
    targets = edges.select(F.col("_to").alias("_from")).distinct()
    starts = edges.select("_from").distinct().join(targets, on="_from", how="left_anti")
    frontier = starts.select(
        F.col("_from").alias("start_id"),
        F.col("_from").alias("current"),
        F.lit(None).cast("int").alias("last_sequence"),
        F.lit(0).alias("hops"),
        F.array(F.col("_from")).alias("visited"),
    ).checkpoint()
    state_cols = ["start_id", "current", "last_sequence", "hops", "visited"]
    finished = [frontier.limit(0)]
    while not frontier.isEmpty():
        usable = frontier.join(edges, frontier["current"] == edges["_from"], "inner").filter(
            F.col("last_sequence").isNull() | (F.col("_seq") > F.col("last_sequence"))
        )
        # Lowest sequence first; equal sequences go to the lowest target key.
        best = usable.groupBy(*state_cols).agg(F.min(F.struct("_seq", "_to")).alias("_e"))
        stuck = frontier.join(best.select("start_id"), on="start_id", how="left_anti")
        loops = best.filter(F.array_contains("visited", F.col("_e._to"))).select(*state_cols)
        finished.append(stuck.unionByName(loops))
        frontier = (
            best.filter(~F.array_contains("visited", F.col("_e._to")))
            .select(
                "start_id",
                F.col("_e._to").alias("current"),
                F.col("_e._seq").alias("last_sequence"),
                (F.col("hops") + 1).alias("hops"),
                F.array_union("visited", F.array(F.col("_e._to"))).alias("visited"),
            )
            .checkpoint()
        )
    done = finished[0]
    for part in finished[1:]:
        done = done.unionByName(part)
    return done.filter(F.col("hops") >= 1).select(
        "start_id",
        F.col("current").alias("final_id"),
        F.col("hops").cast("int").alias("hops"),
        F.col("last_sequence").cast("int").alias("last_sequence"),
    )


def live_count_daily(applied: DataFrame, messages: DataFrame) -> DataFrame:
    """Replica size at the end of each UTC day of the feed.

    A key's state after day D is its highest-ordered change that had arrived
    by the end of D. Changes are reduced to one best row per (key, day), a
    running maximum over the key's days gives the state after each day with
    arrivals, and the +1/-1 transitions are summed per day and accumulated.
    Days without messages still get a row; the days run from the first to
    the last broker time of `messages`.
    """
    best = F.struct(
        F.col("sequence").isNotNull(),
        F.coalesce(F.col("sequence"), F.lit(0)),
        F.col("event_number").isNotNull(),
        F.coalesce(F.col("event_number"), F.lit(0)),
        F.col(MESSAGE_TS),
        F.col("topic"),
        F.col("partition"),
        F.col("offset"),
        (F.col("event_type") != DELETE).alias("live"),
    )
    per_day = applied.groupBy(KEY_COLUMN, utc_day(F.col(MESSAGE_TS)).alias("day")).agg(
        F.max(best).alias("_best")
    )
    w = Window.partitionBy(KEY_COLUMN).orderBy("day")
    state = per_day.select(
        KEY_COLUMN,
        "day",
        F.max("_best").over(w.rowsBetween(Window.unboundedPreceding, 0))["live"].alias("_live"),
    )
    prev = F.lag("_live").over(w)
    delta = state.select(
        "day",
        (F.col("_live").cast("int") - F.coalesce(prev, F.lit(False)).cast("int")).alias("_delta"),
    )
    per_day_delta = delta.groupBy("day").agg(F.sum("_delta").alias("_delta"))
    bounds = messages.agg(
        utc_day(F.min("timestamp")).alias("_lo"), utc_day(F.max("timestamp")).alias("_hi")
    )
    days = bounds.select(F.explode(F.sequence("_lo", "_hi")).alias("day"))
    running = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return (
        days.join(per_day_delta, on="day", how="left")
        .select("day", F.sum(F.coalesce(F.col("_delta"), F.lit(0))).over(running).cast("bigint").alias("live_contracts"))
    )


def field_changes(classified: DataFrame) -> DataFrame:
    """One row per update and row column that it changed, with old and new value.

    An update is an after-image and the before-image of the same key and sequence with the
    event number one lower; of copies the last to arrive counts.
    """
    images = classified.filter(
        F.col("outcome").isin("ignored", "updated") & F.col("sequence").isNotNull() & F.col("event_number").isNotNull()
    )
    images = latest_per_key(images, keys=(KEY_COLUMN, *ORDER, "event_type"), order=_arrival_desc())
    row = F.struct(*ROW_COLUMNS)
    number = F.col("event_number").cast("long")
    before = images.filter("outcome = 'ignored'").select(KEY_COLUMN, "sequence", (number + 1).alias("_n"), row.alias("_old"))
    after = images.filter("outcome = 'updated'").select(
        KEY_COLUMN, "sequence", "event_number", number.alias("_n"), row.alias("_new")
    )
    columns = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"), F.col(f"_old.{c}").alias("old_value"), F.col(f"_new.{c}").alias("new_value")
            )
            for c in ROW_COLUMNS
        ]
    )
    return (
        after.join(before, [KEY_COLUMN, "sequence", "_n"])
        .select(KEY_COLUMN, *ORDER, F.inline(columns))
        .filter(~F.col("old_value").eqNullSafe(F.col("new_value")))
    )


def row_digest() -> F.Column:
    """Digest of the seven row columns; null and empty text differ."""
    return F.sha2(F.to_json(F.struct(*ROW_COLUMNS)), 256)


def old_image_mismatches(classified: DataFrame, table: DataFrame) -> DataFrame:
    """Old row images that differ from the row their key held at that point.

    Such an image is a sign that a change was lost before it reached the feed. The row
    held is that of the key's last change before the image in transaction order, or else the
    row of `table`, which is older than the feed. Rows are compared by digest, so no row
    image is shuffled. `problem` is no_row where the key had no row, other_row
    where it had a different one.
    """
    work_root(classified.sparkSession)
    images = classified.filter(F.col("outcome").isin(*ACCEPTED)).select(
        KEY_COLUMN, *ORDER, "event_type", *MESSAGE_ID, MESSAGE_TS, row_digest().alias("image")
    )
    latest = latest_per_key(images, keys=(KEY_COLUMN, *ORDER, "event_type"), order=_arrival_desc())
    # Of several changes with equal order only the last to arrive took effect.
    is_change = F.col("event_type") != UPDATE_BEFORE
    place = F.row_number().over(Window.partitionBy(KEY_COLUMN, *ORDER).orderBy(is_change.desc(), *_arrival_desc()))
    effect = F.struct((F.col("event_type") == DELETE).alias("deleted"), "image")
    rows = latest.withColumn("_place", place).select(
        KEY_COLUMN, *ORDER, "event_type", "image", F.when(is_change & (F.col("_place") == 1), effect).alias("_effect")
    )
    rows = rows.withColumn("_changes", F.col("_effect").isNotNull()).checkpoint()
    matched = last_before(
        rows, "_effect", (*ORDER, "_changes"), order_bucket(F.col("sequence")), "_held", keys=(KEY_COLUMN,)
    )
    start = table.select(KEY_COLUMN, row_digest().alias("_start"))
    old = matched.filter(F.col("event_type").isin(UPDATE_BEFORE, DELETE)).join(start, KEY_COLUMN, "left")
    expected = F.when(F.col("_held").isNull(), F.col("_start")).when(~F.col("_held.deleted"), F.col("_held.image"))
    problem = F.when(expected.isNull(), F.lit("no_row")).when(expected != F.col("image"), F.lit("other_row"))
    return old.select(KEY_COLUMN, *ORDER, "event_type", problem.alias("problem")).filter("problem is not null")
