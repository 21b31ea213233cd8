"""Change-record layout and the column expressions that read raw payloads.

Everything here is a plain Catalyst expression, so the checks fuse into the
scan stage under whole-stage code generation; no Python runs per row.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Text that opens every schema announcement on the feed; matched exactly,
# spaces and case included.
SCHEMA_PREFIX = (
    '{"namespace": "MaxScaleChangeDataSchema.avro", "type": "record", '
    '"name": "ChangeRecord", "fields":'
)

# Event types a change record may carry.
INSERT = "insert"
UPDATE_BEFORE = "update_before"
UPDATE_AFTER = "update_after"
DELETE = "delete"
EVENT_TYPES = (INSERT, UPDATE_BEFORE, UPDATE_AFTER, DELETE)

# Metadata fields of a change record, all 32-bit integers.
META_COLUMNS = ("domain", "server_id", "sequence", "event_number", "timestamp")

KEY_COLUMN = "Contract_ID"

# The row image carried by each change record, after the key.
ROW_COLUMNS = (
    "Product_IDs",
    "Service_IDs",
    "ContractInfoAssets",
    "ContractOperations",
    "Channels",
    "ApplicableLocation",
    "Tags",
)

# Key plus row image: the columns of the replica table.
REPLICA_COLUMNS = (KEY_COLUMN,) + ROW_COLUMNS

RECORD_COLUMNS = META_COLUMNS + ("event_type",) + REPLICA_COLUMNS

CORRUPT_COLUMN = "_corrupt_record"

CHANGE_RECORD_SCHEMA = T.StructType(
    [T.StructField(c, T.IntegerType()) for c in META_COLUMNS]
    + [T.StructField("event_type", T.StringType())]
    + [T.StructField(c, T.StringType()) for c in REPLICA_COLUMNS]
)

REPLICA_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in REPLICA_COLUMNS])

# Decoding schema: the record plus a slot that receives the raw text of any
# payload the parser rejects (bad syntax, not an object, 32-bit overflow).
_DECODE_SCHEMA = T.StructType(
    CHANGE_RECORD_SCHEMA.fields + [T.StructField(CORRUPT_COLUMN, T.StringType())]
)


# Strict JSON: single quotes are not JSON, so they must not decode.
_DECODE_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": CORRUPT_COLUMN,
    "allowSingleQuotes": "false",
}

# Whitespace that may pad an empty payload: spaces, tabs and line breaks.
_EMPTY_PAYLOAD_PATTERN = r"^[ \t\r\n]*(null)?[ \t\r\n]*$"


def is_schema_announcement(value: Column) -> Column:
    """True when the payload starts with the schema prefix; false for null."""
    return F.coalesce(value.startswith(SCHEMA_PREFIX), F.lit(False))


def is_empty_payload(value: Column) -> Column:
    """True for null, blank text, or the word null padded with blanks."""
    return value.isNull() | value.rlike(_EMPTY_PAYLOAD_PATTERN)


def row_columns(row) -> tuple:
    """Row columns selected by `row`: True for all, False for none, or names."""
    if row is True:
        return ROW_COLUMNS
    if not row:
        return ()
    return tuple(c for c in ROW_COLUMNS if c in row)


def decode_payload(value: Column, row=True) -> Column:
    """Parse the payload into a change-record struct plus the corrupt slot.

    `row` picks which of the seven row columns to decode (all by default).
    Row fields are strings, which take any JSON value, so leaving some out
    never changes whether a payload decodes; the parser skips them instead
    of copying their text.
    """
    wanted = set(row_columns(row))
    schema = T.StructType(
        [f for f in _DECODE_SCHEMA.fields if f.name not in ROW_COLUMNS or f.name in wanted]
    )
    return F.from_json(value, schema, _DECODE_OPTIONS)


# Stands after the payload in `is_single_value`. No payload can hold it by intent.
_MARK = uuid.uuid4().hex


def is_single_value(value: Column) -> Column:
    """True when the text is exactly one JSON value, with nothing after it.

    The JSON reader stops after the first complete value and ignores what
    follows. Put into an array before a mark, the text is one value if the mark
    comes second: a further value would take its place, and a bracket of the text's own
    would end the array before it.
    """
    marked = F.concat(F.lit("["), value, F.lit(f',"{_MARK}"]'))
    return F.coalesce(F.get_json_object(marked, "$[1]") == _MARK, F.lit(False))


def utc_day(ts: Column) -> Column:
    """The UTC day of a timestamp, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def utc_hour(ts: Column) -> Column:
    """The start of a timestamp's UTC hour, whatever the session's time zone."""
    return F.timestamp_micros(F.unix_micros(ts) - F.pmod(F.unix_micros(ts), F.lit(3_600_000_000)))


def label(*parts: Column) -> Column:
    """Join parts with '-', printing a null part as the text null."""
    return F.format_string("-".join(["%s"] * len(parts)), *parts)


def event_key(rec: str = "") -> Column:
    """Trace label: sequence-event_number-timestamp-event_type-Contract_ID."""
    p = rec
    return label(
        F.col(p + "sequence"),
        F.col(p + "event_number"),
        F.col(p + "timestamp"),
        F.col(p + "event_type"),
        F.col(p + KEY_COLUMN),
    )


def process_id(rec: str = "") -> Column:
    """Process label: event_type-Contract_ID."""
    return label(F.col(rec + "event_type"), F.col(rec + KEY_COLUMN))


def encode_record(columns=RECORD_COLUMNS) -> Column:
    """JSON text of a change record; null fields are left out of the text."""
    return F.to_json(F.struct(*[F.col(c) for c in columns]))
