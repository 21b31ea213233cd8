"""Fields that change records carry beyond the fixed schema."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowtide.functions.embedded import string_member
from rowtide.functions.records import KEY_COLUMN, RECORD_COLUMNS, is_single_value
from rowtide.operators.classify import ACCEPTED, MESSAGE_TS, SKIPPED_SCHEMA, dedupe_messages
from rowtide.operators.ordered import last_before
from rowtide.session import work_root
from rowtide.sources.changelog import MESSAGE_ID

_STRICT = {"allowSingleQuotes": "false"}


def _announced_names(value: Column) -> Column:
    """Names that a schema announcement lists; null if the text is none."""
    fields = F.from_json(value, "fields array<string>", _STRICT)["fields"]
    return F.when(is_single_value(value), F.transform(fields, lambda field: string_member(field, "name")))


def _other_fields(value: Column) -> Column:
    """(key, value) of each field outside the fixed schema; of a repeated name the last."""
    entries = F.map_entries(F.from_json(value, "map<string,variant>", _STRICT))
    others = F.filter(entries, lambda e: ~e["key"].isin(*RECORD_COLUMNS))
    names = F.transform(others, lambda e: e["key"])

    def is_last(entry: Column, place: Column) -> Column:
        return ~F.array_contains(F.slice(names, place + 2, F.size(names)), entry["key"])

    return F.filter(others, is_last)


def announced_fields_of(classified: DataFrame) -> DataFrame:
    """One row per accepted message and field beyond the fixed schema.

    `announced` tells whether the last announcement to arrive before the message, on any topic,
    lists the field. Only messages with further fields are parsed again and matched
    with announcements, minute by minute of their arrival.
    """
    work_root(classified.sparkSession)
    value = F.col("value")
    has_more = F.exists(F.json_object_keys(value), lambda name: ~name.isin(*RECORD_COLUMNS))
    accepted = F.col("outcome").isin(*ACCEPTED)
    rows = dedupe_messages(
        classified.filter((F.col("outcome") == SKIPPED_SCHEMA) | (accepted & has_more)).select(
            *MESSAGE_ID, MESSAGE_TS, KEY_COLUMN, "value", accepted.alias("_record")
        )
    )
    rows = rows.select(
        *MESSAGE_ID,
        MESSAGE_TS,
        KEY_COLUMN,
        F.when(~F.col("_record"), _announced_names(value)).alias("_names"),
        F.when(F.col("_record"), value).alias("value"),
    ).checkpoint()
    minute = F.floor(F.unix_micros(MESSAGE_TS) / 60_000_000)
    matched = last_before(rows, "_names", (MESSAGE_TS, *MESSAGE_ID), minute, "_in_force")
    fields = matched.filter("value is not null").select(
        *MESSAGE_ID, KEY_COLUMN, "_in_force", F.explode(_other_fields(value)).alias("_f")
    )
    content = F.col("_f.value")
    kind = F.schema_of_variant(content)
    return fields.select(
        *MESSAGE_ID,
        KEY_COLUMN,
        F.col("_f.key").alias("field_name"),
        F.coalesce(F.exists("_in_force", lambda name: name.eqNullSafe(F.col("_f.key"))), F.lit(False)).alias("announced"),
        F.when(kind == "STRING", F.try_variant_get(content, "$", "string")).alias("text_value"),
        F.when(kind != "VOID", F.to_json(content)).alias("json_value"),
    )
