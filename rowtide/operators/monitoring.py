"""Feed health: consumer positions, backlog, offset gaps, delivery lag, hot keys.

Aggregations group on many keys at once or pre-aggregate map-side, so one
busy contract or partition does not funnel its rows into a single task.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rowtide.functions.records import KEY_COLUMN, is_single_value, utc_day, utc_hour
from rowtide.operators.classify import MESSAGE_TS, dedupe_messages
from rowtide.sources.changelog import MESSAGE_ID

PARTITION = ("topic", "partition")


def latest_commits(offsets: DataFrame) -> DataFrame:
    """Committed offset of the highest commit_id per (group, topic, partition)."""
    return offsets.groupBy("group_id", *PARTITION).agg(
        F.max_by("committed_offset", "commit_id").alias("committed_offset")
    )


def resume_points(offsets: DataFrame, group: str) -> DataFrame:
    """Where a restarted consumer of `group` resumes, per topic partition.

    One row per partition the group ever committed.
    """
    commits = latest_commits(offsets.filter(F.col("group_id") == group))
    return commits.select(*PARTITION, F.col("committed_offset").alias("resume_offset"))


def processed(points: DataFrame) -> Column:
    """Condition that a message lies below its partition's resume point.

    Made of plain comparisons with one entry per topic partition, so the scan
    itself can skip files and row groups on either side.
    """
    done = F.lit(False)
    for row in points.collect():
        here = (F.col("topic") == row["topic"]) & (F.col("partition") == row["partition"])
        done = done | (here & (F.col("offset") < row["resume_offset"]))
    return done


def kafka_starting_offsets(points: DataFrame) -> str:
    """Resume points as the `startingOffsets` JSON of Spark's Kafka source.

    One entry per committed partition (bounded by the topics' partition count,
    so collecting it is safe). Kafka starts partitions missing from the JSON
    at the query's default, so pass `startingOffsets` for the rest as usual.
    """
    offsets: dict = {}
    for row in points.select("topic", "partition", "resume_offset").collect():
        offsets.setdefault(row["topic"], {})[str(row["partition"])] = int(row["resume_offset"])
    return json.dumps(offsets, sort_keys=True)


def at_or_after(messages: DataFrame, points: DataFrame) -> DataFrame:
    """Messages at or after their partition's resume point; all of a partition without one."""
    joined = messages.join(points, on=list(PARTITION), how="left")
    keep = F.col("resume_offset").isNull() | (F.col("offset") >= F.col("resume_offset"))
    return joined.filter(keep).drop("resume_offset")


def pending_messages(messages: DataFrame, offsets: DataFrame, group: str) -> DataFrame:
    distinct = dedupe_messages(messages.select(*MESSAGE_ID, "timestamp"))
    return at_or_after(distinct, resume_points(offsets, group))


def next_commits(backlog: DataFrame, commits: DataFrame, group: str) -> DataFrame:
    """A commit of `group` for each partition of its processed backlog, just past its last message.

    Commit ids go on from the highest there is, so that a restart reads these.
    """
    last = commits.agg(F.coalesce(F.max("commit_id"), F.lit(0)).alias("last"))
    positions = backlog.groupBy(*PARTITION).agg(
        (F.max("offset") + 1).alias("committed_offset"), F.countDistinct("offset").alias("messages")
    )
    number = F.row_number().over(Window.orderBy(*PARTITION))  # one row per partition of the topics
    return positions.crossJoin(F.broadcast(last)).select(
        (number + F.col("last")).alias("commit_id"),
        F.lit(group).alias("group_id"),
        *PARTITION,
        "committed_offset",
        F.current_timestamp().alias("committed_at"),
        "messages",
    )


def consumer_lag(messages: DataFrame, offsets: DataFrame) -> DataFrame:
    """Position, end and backlog of every consumer group per topic partition."""
    commits = latest_commits(offsets)
    present = messages.select(*MESSAGE_ID).distinct()
    ends = present.groupBy(*PARTITION).agg((F.max("offset") + 1).alias("end_offset"))
    backlog = (
        present.join(commits, on=list(PARTITION), how="inner")
        .filter(F.col("offset") >= F.col("committed_offset"))
        .groupBy("group_id", *PARTITION)
        .agg(F.count(F.lit(1)).alias("lag"))
    )
    return (
        commits.join(ends, on=list(PARTITION), how="left")
        .join(backlog, on=["group_id", *PARTITION], how="left")
        .select(
            "group_id",
            *PARTITION,
            "committed_offset",
            "end_offset",
            F.coalesce(F.col("lag"), F.lit(0)).cast("bigint").alias("lag"),
        )
    )


def offset_gaps(messages: DataFrame) -> DataFrame:
    """Runs of missing offsets inside each topic partition.

    Only run boundaries are ranked: an offset whose successor is absent ends a
    run, one whose predecessor is absent starts the next. The anti joins
    spread over all three message coordinates, so a huge partition is never
    sorted in one task; the k-th end (excluding the partition's last offset)
    pairs with the (k+1)-th start.
    """
    present = messages.select(*MESSAGE_ID).distinct()
    nxt = present.select(*PARTITION, (F.col("offset") - 1).alias("offset"))
    prv = present.select(*PARTITION, (F.col("offset") + 1).alias("offset"))
    ends = present.join(nxt, on=list(MESSAGE_ID), how="left_anti")
    starts = present.join(prv, on=list(MESSAGE_ID), how="left_anti")
    by_part = Window.partitionBy(*PARTITION).orderBy("offset")
    ends = ends.select(*PARTITION, F.col("offset").alias("end"), F.row_number().over(by_part).alias("k"))
    starts = starts.select(
        *PARTITION, F.col("offset").alias("start"), (F.row_number().over(by_part) - 1).alias("k")
    )
    return ends.join(starts, on=[*PARTITION, "k"], how="inner").select(
        *PARTITION,
        (F.col("end") + 1).alias("gap_start"),
        (F.col("start") - 1).alias("gap_end"),
    )


def delivery_lag(accepted: DataFrame) -> DataFrame:
    """Seconds from the database change (record timestamp) to the broker append.

    Tool-written inserts carry no server_id and are left out.
    """
    feed = accepted.filter(F.col("server_id").isNotNull() & F.col("timestamp").isNotNull())
    lag = F.unix_micros(F.col(MESSAGE_TS)) / F.lit(1_000_000.0) - F.col("timestamp").cast("double")
    return dedupe_messages(feed.select(*MESSAGE_ID, MESSAGE_TS, lag.alias("lag")))


def lag_hourly(lags: DataFrame) -> DataFrame:
    return lags.groupBy(utc_hour(F.col(MESSAGE_TS)).alias("hour")).agg(
        F.count(F.lit(1)).alias("changes"),
        F.avg("lag").alias("mean_lag_seconds"),
        F.max("lag").alias("max_lag_seconds"),
    )


def lag_percentiles_daily(lags: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median and tail lag per UTC day, from mergeable quantile sketches."""
    q = F.percentile_approx("lag", [0.5, 0.95, 0.99], accuracy)
    return (
        lags.groupBy(utc_day(F.col(MESSAGE_TS)).alias("day"))
        .agg(F.count(F.lit(1)).alias("changes"), q.alias("_q"))
        .select(
            "day",
            "changes",
            F.col("_q")[0].alias("p50_lag_seconds"),
            F.col("_q")[1].alias("p95_lag_seconds"),
            F.col("_q")[2].alias("p99_lag_seconds"),
        )
    )


def distinct_contracts_daily(accepted: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct contracts changed per UTC day.

    Landed repeats share their day and key, so they need no removal first.
    """
    return accepted.groupBy(utc_day(F.col(MESSAGE_TS)).alias("day")).agg(
        F.approx_count_distinct(KEY_COLUMN, rsd).cast("bigint").alias("contracts")
    )


def hourly_change_counts(accepted: DataFrame) -> DataFrame:
    distinct = dedupe_messages(accepted.select(*MESSAGE_ID, MESSAGE_TS, "event_type"))
    return distinct.groupBy(
        F.window(MESSAGE_TS, "1 hour").start.alias("window_start"), "event_type"
    ).agg(F.count(F.lit(1)).alias("changes"))


def top_changed(applied: DataFrame, n: int = 20) -> DataFrame:
    """The n contracts with the most distinct applied changes.

    Changes are first made distinct on (key, sequence, event_number, type),
    which spreads a hot key over many tasks, then counted per key with a
    map-side partial count; the top n is taken per partition, then merged.
    """
    changes = applied.select(KEY_COLUMN, "sequence", "event_number", "event_type").dropDuplicates()
    counts = changes.groupBy(KEY_COLUMN).agg(F.count(F.lit(1)).alias("changes"))
    top = counts.orderBy(F.col("changes").desc(), F.col(KEY_COLUMN).asc()).limit(n)
    rank = F.row_number().over(Window.orderBy(F.col("changes").desc(), F.col(KEY_COLUMN).asc()))
    return top.select(rank.cast("int").alias("rank"), KEY_COLUMN, "changes")


def duplicate_deliveries(accepted: DataFrame) -> DataFrame:
    """Change records delivered more than once, and whether the copies agree.

    Payloads are compared through their SHA-256 digest so the shuffle carries
    32 bytes per message instead of the whole text.
    """
    order = (KEY_COLUMN, "sequence", "event_number", "event_type")
    distinct = dedupe_messages(
        accepted.select(*MESSAGE_ID, *order, F.sha2(F.col("value"), 256).alias("_digest"))
    )
    return (
        distinct.groupBy(*order)
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.countDistinct("_digest").alias("distinct_values"),
        )
        .filter(F.col("copies") >= 2)
    )


def transaction_summary(accepted: DataFrame) -> DataFrame:
    """Row changes and contracts touched per source transaction."""
    feed = accepted.filter(F.col("server_id").isNotNull() & F.col("sequence").isNotNull())
    triples = feed.select("sequence", "event_number", "event_type", KEY_COLUMN).dropDuplicates()
    return triples.groupBy("sequence").agg(
        F.count(F.lit(1)).alias("changes"),
        F.countDistinct(KEY_COLUMN).alias("contracts"),
        F.max("event_number").alias("max_event_number"),
    )


def contract_change_summary(applied: DataFrame) -> DataFrame:
    """Per contract: distinct inserts, updates, deletes; sequence range; live now.

    Two map-side-combined aggregations and no join: first one row per distinct
    (key, type, sequence, event_number) carrying its latest arrival, then per
    key the counts, the sequence range, and the highest-ordered change, whose
    type says whether the key is live (the same winner rule as the replica).
    """
    arrival = F.struct(
        F.col(MESSAGE_TS).alias("ts"), F.col("topic").alias("t"), F.col("partition").alias("p"), F.col("offset").alias("o")
    )
    changes = applied.groupBy(KEY_COLUMN, "event_type", "sequence", "event_number").agg(
        F.max(arrival).alias("_arrival")
    )
    order = F.struct(
        F.col("sequence").isNotNull().alias("s0"),
        F.coalesce(F.col("sequence"), F.lit(0)).alias("s1"),
        F.col("event_number").isNotNull().alias("e0"),
        F.coalesce(F.col("event_number"), F.lit(0)).alias("e1"),
        F.col("_arrival").alias("a"),
        (F.col("event_type") != "delete").alias("live"),
    )

    def n(etype: str, name: str):
        return F.count(F.when(F.col("event_type") == etype, F.lit(1))).alias(name)

    return changes.groupBy(KEY_COLUMN).agg(
        n("insert", "inserts"),
        n("update_after", "updates"),
        n("delete", "deletes"),
        F.min("sequence").alias("first_sequence"),
        F.max("sequence").alias("last_sequence"),
        F.max(order)["live"].alias("live"),
    )


def announced_fields(schema_messages: DataFrame) -> DataFrame:
    """(field name, type) pairs listed by schema announcements, with how many list each.

    A type that is not a plain string (a union or nested record) is kept as
    its compact JSON text. Text after the announcement makes it no announcement;
    an element that is no object is passed over.
    """
    strict = {"allowSingleQuotes": "false"}
    distinct = dedupe_messages(schema_messages.filter(is_single_value(F.col("value"))).select(*MESSAGE_ID, "value"))
    listed = F.from_json("value", "fields array<string>", strict)["fields"]
    fields = distinct.select(*MESSAGE_ID, F.explode(listed).alias("_text")).filter(F.col("_text").startswith("{"))
    field = F.from_json("_text", "name string, type string", strict)
    pairs = fields.select(
        *MESSAGE_ID, field["name"].alias("field_name"), field["type"].alias("field_type")
    ).dropDuplicates()
    return pairs.groupBy("field_name", "field_type").agg(F.count(F.lit(1)).alias("announcements"))


def quarantine_summary(invalid: DataFrame) -> DataFrame:
    """Invalid messages per outcome, topic and UTC day of the broker time."""
    return invalid.groupBy(
        "outcome", "topic", utc_day(F.col("timestamp")).alias("day")
    ).agg(F.count(F.lit(1)).alias("messages"))


def arrival_latency(sent: DataFrame, inserts: DataFrame) -> DataFrame:
    """Per verify run: IDs sent, IDs whose insert reached the feed, and how long
    the first arrival after the send took.

    `inserts` holds (Contract_ID, message_ts) of valid insert messages. For each
    distinct (run, ID) the send time is its first send; the arrival is the
    earliest insert of that exact key at or after it. Inserts are first
    reduced to the IDs that were sent (a semi join), so the join that pairs
    sends with arrivals only sees keys a run asked about.
    """
    sends = sent.groupBy("batch_name", KEY_COLUMN).agg(F.min("sent_at").alias("sent_at"))
    asked = inserts.join(sends.select(KEY_COLUMN).distinct(), on=KEY_COLUMN, how="left_semi")
    pairs = sends.join(asked, on=KEY_COLUMN, how="left").filter(
        F.col(MESSAGE_TS).isNull() | (F.col(MESSAGE_TS) >= F.col("sent_at"))
    )
    first = pairs.groupBy("batch_name", KEY_COLUMN, "sent_at").agg(F.min(MESSAGE_TS).alias("arrived_at"))
    latency = (F.unix_micros(F.col("arrived_at")) - F.unix_micros(F.col("sent_at"))) / F.lit(1_000_000.0)
    per_id = sends.join(first.select("batch_name", KEY_COLUMN, "arrived_at"), on=["batch_name", KEY_COLUMN], how="left")
    return per_id.groupBy("batch_name").agg(
        F.count(F.lit(1)).alias("sent_ids"),
        F.count("arrived_at").alias("arrived_ids"),
        F.avg(latency).alias("mean_latency_seconds"),
        F.max(latency).alias("max_latency_seconds"),
    )
