"""Per-message outcome: skip, reject or accept each landed feed message.

The outcome of a message is decided by the first rule that matches:

    skipped_schema      payload starts with the schema announcement prefix
    skipped_empty       payload null, blank, or the word null
    invalid_json        payload is not one JSON object with 32-bit integer metadata
    invalid_event_type  event_type missing or not one of the four
    invalid_key         Contract_ID missing or null
    inserted / updated / deleted / ignored
                        insert / update_after / delete / update_before

All of it is one narrow projection over the scan; only the functions that
promise one row per message add a shuffle, and they do it on the small
projected columns, after decoding, never on the raw payload.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowtide.functions.records import (
    CORRUPT_COLUMN,
    DELETE,
    EVENT_TYPES,
    INSERT,
    KEY_COLUMN,
    RECORD_COLUMNS,
    ROW_COLUMNS,
    UPDATE_AFTER,
    UPDATE_BEFORE,
    decode_payload,
    is_empty_payload,
    is_schema_announcement,
    is_single_value,
    row_columns,
)
from rowtide.sources.changelog import MESSAGE_ID

MESSAGE_TS = "message_ts"

SKIPPED_SCHEMA = "skipped_schema"
SKIPPED_EMPTY = "skipped_empty"
INVALID_JSON = "invalid_json"
INVALID_EVENT_TYPE = "invalid_event_type"
INVALID_KEY = "invalid_key"
INSERTED = "inserted"
UPDATED = "updated"
DELETED = "deleted"
IGNORED = "ignored"

SKIPPED = (SKIPPED_SCHEMA, SKIPPED_EMPTY)
INVALID = (INVALID_JSON, INVALID_EVENT_TYPE, INVALID_KEY)
APPLIED = (INSERTED, UPDATED, DELETED)
ACCEPTED = APPLIED + (IGNORED,)
OUTCOMES = SKIPPED + INVALID + ACCEPTED

_ACTION_OF = {INSERT: INSERTED, UPDATE_AFTER: UPDATED, DELETE: DELETED, UPDATE_BEFORE: IGNORED}


def _outcome(value: Column, rec: Column, decoded_ok: Column) -> Column:
    event_type = rec["event_type"]
    accepted = F.when(event_type == INSERT, F.lit(INSERTED))
    for etype in (UPDATE_AFTER, DELETE, UPDATE_BEFORE):
        accepted = accepted.when(event_type == etype, F.lit(_ACTION_OF[etype]))
    return (
        F.when(is_schema_announcement(value), F.lit(SKIPPED_SCHEMA))
        .when(is_empty_payload(value), F.lit(SKIPPED_EMPTY))
        .when(~F.coalesce(decoded_ok, F.lit(False)), F.lit(INVALID_JSON))
        .when(event_type.isNull() | ~event_type.isin(*EVENT_TYPES), F.lit(INVALID_EVENT_TYPE))
        .when(rec[KEY_COLUMN].isNull(), F.lit(INVALID_KEY))
        .otherwise(accepted)
    )


def classify_messages(messages: DataFrame, keep=("timestamp", "value"), row=True) -> DataFrame:
    """Add `outcome` and the decoded record columns to every message.

    Messages that are skipped are never parsed; rejected ones keep null
    record columns, so a later filter on outcome sees only sound records.
    Columns kept from the input: topic, partition, offset plus `keep`; the
    message's broker `timestamp` is renamed `message_ts`, since the record
    has a `timestamp` field of its own. `row` picks the row columns to
    decode and return: True for all seven, False for none, or a list of
    names; outcomes are the same either way.
    """
    value = F.col("value")
    kept = [F.col(c).alias(MESSAGE_TS) if c == "timestamp" else F.col(c) for c in keep]
    names = [MESSAGE_TS if c == "timestamp" else c for c in keep]
    sound = ~is_schema_announcement(value) & ~is_empty_payload(value)
    # The parse sits in a one-row generator: filters on the outcome cannot be
    # pushed below it, so the optimizer never inlines `from_json` into each
    # condition that reads a field. Each payload is parsed exactly once.
    decoded = F.when(
        sound,
        F.struct(decode_payload(value, row).alias("rec"), is_single_value(value).alias("single")),
    )
    staged = messages.select(
        *MESSAGE_ID, *kept, value.alias("_payload"), F.explode(F.array(decoded)).alias("_d")
    )
    rec = F.col("_d.rec")
    rows = row_columns(row)
    decoded_ok = rec.isNotNull() & rec[CORRUPT_COLUMN].isNull() & F.col("_d.single")
    return staged.select(
        *MESSAGE_ID,
        *names,
        _outcome(F.col("_payload"), rec, decoded_ok).alias("outcome"),
        *[F.when(decoded_ok, rec[c]).alias(c) for c in RECORD_COLUMNS if c not in ROW_COLUMNS or c in rows],
    )


def dedupe_messages(df: DataFrame) -> DataFrame:
    """One row per (topic, partition, offset).

    Copies that share these three are whole-row repeats of one landing, so
    any copy will do. In a batch they are equal in every column derived from them,
    and distinct rows need no sort; a stream keeps only their ids as state.
    """
    return df.dropDuplicates(list(MESSAGE_ID)) if df.isStreaming else df.distinct()


def audit_changes(messages: DataFrame) -> DataFrame:
    """Outcome of every distinct message, with its decoded event type and key."""
    classified = classify_messages(messages, keep=(), row=False)
    return dedupe_messages(
        classified.select(*MESSAGE_ID, "outcome", "event_type", KEY_COLUMN)
    )


def outcome_totals(audit: DataFrame) -> DataFrame:
    return audit.groupBy("outcome").agg(F.count(F.lit(1)).alias("messages"))


def skip_schema_records(messages: DataFrame) -> DataFrame:
    """Drop schema announcements; null payloads stay."""
    return messages.filter(~is_schema_announcement(F.col("value")))


def skip_empty_payloads(messages: DataFrame) -> DataFrame:
    """Drop null, blank and literal-null payloads."""
    return messages.filter(~is_empty_payload(F.col("value")))


def decode_changes(messages: DataFrame) -> DataFrame:
    """Typed change records for every non-skipped message, repeats kept.

    `decode_error` marks payloads that did not decode; their record columns
    are null.
    """
    classified = classify_messages(messages, keep=())
    return classified.filter(~F.col("outcome").isin(*SKIPPED)).select(
        *MESSAGE_ID,
        (F.col("outcome") == INVALID_JSON).alias("decode_error"),
        *RECORD_COLUMNS,
    )


def invalid_messages(messages: DataFrame) -> DataFrame:
    """Distinct messages that would stop the replicator, with their payload."""
    classified = classify_messages(messages, keep=("value",), row=False)
    return dedupe_messages(
        classified.filter(F.col("outcome").isin(*INVALID)).select(
            *MESSAGE_ID, "value", "outcome"
        )
    )


class InvalidChangeError(RuntimeError):
    """Raised when a batch holds a message the replicator must not apply."""


def raise_on_invalid(classified: DataFrame, what: str = "batch") -> None:
    """Fail when any classified row is invalid, naming the first one found.

    This runs as its own action on the classified rows, so Catalyst cannot
    prune the check away because a later write does not read the columns.
    """
    bad = (
        classified.filter(F.col("outcome").isin(*INVALID))
        .select(*MESSAGE_ID, "outcome")
        .take(1)
    )
    if bad:
        row = bad[0]
        raise InvalidChangeError(
            f"{what}: invalid message topic={row['topic']} partition={row['partition']} "
            f"offset={row['offset']} outcome={row['outcome']}"
        )


def require_key(classified: DataFrame) -> DataFrame:
    """Records with a known event type but no row key; they fail the job."""
    return dedupe_messages(classified.filter(F.col("outcome") == INVALID_KEY).select(*MESSAGE_ID, "event_type"))


def route_changes(classified: DataFrame) -> DataFrame:
    """Table action of each applied record: insert, update or delete."""
    action = (
        F.when(F.col("outcome") == INSERTED, F.lit("insert"))
        .when(F.col("outcome") == UPDATED, F.lit("update"))
        .when(F.col("outcome") == DELETED, F.lit("delete"))
    )
    applied = classified.filter(F.col("outcome").isin(*APPLIED))
    return dedupe_messages(applied.select(*MESSAGE_ID, KEY_COLUMN, action.alias("action")))
