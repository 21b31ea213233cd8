"""Outcome of each kind of message, labels, and the sample records' fate."""

import json

import pytest
from pyspark.sql import functions as F

from feed_builder import messages, record
from rowtide.functions.records import SCHEMA_PREFIX
from rowtide.operators import classify as K

# Every payload below is made up for the test, including the probe text.
CASES = [
    (None, "skipped_empty"),
    ("", "skipped_empty"),
    ("   ", "skipped_empty"),
    ("\t\n", "skipped_empty"),
    ("null", "skipped_empty"),
    (" null\n", "skipped_empty"),
    ("NULL", "invalid_json"),
    (SCHEMA_PREFIX + ' [{"name": "Contract_ID", "type": "string"}]}', "skipped_schema"),
    (SCHEMA_PREFIX.replace(" ", "") + '[{"name":"Contract_ID","type":"string"}]}', "invalid_event_type"),
    ("verify run 7: warm-up probe, not a change record", "invalid_json"),
    ('{"domain": 0, "sequence": 1, "event_type": "insert", "Contract_ID": "A"', "invalid_json"),
    ("[" + record("insert", "A", 1) + "]", "invalid_json"),
    (record("insert", "A", 1).replace('"sequence": 1', '"sequence": 3147483647'), "invalid_json"),
    (record("insert", "A", 1).replace('"sequence": 1', '"sequence": "1"'), "invalid_json"),
    (record("insert", "A", 1).replace('"sequence": 1', '"sequence": 1.0'), "invalid_json"),
    ("{'Contract_ID': 'A', 'event_type': 'insert'}", "invalid_json"),
    ('"just a string"', "invalid_json"),
    (record("insert", "A", 1) + " trailing words", "invalid_json"),
    (record("insert", "A", 1) + record("insert", "B", 2), "invalid_json"),
    (record("insert", "A", 1) + "]", "invalid_json"),
    (record("insert", "A", 1) + "] x", "invalid_json"),
    (record("insert", "A", 1) + ", 1] x", "invalid_json"),
    (record("insert", "A", 1) + " \n", "inserted"),
    ("{}", "invalid_event_type"),
    (record("truncate", "A", 1), "invalid_event_type"),
    (record("INSERT", "A", 1), "invalid_event_type"),
    (record("insert", "A", 1, drop=("event_type",)), "invalid_event_type"),
    (record("insert", None, 1), "invalid_key"),
    (record("update_before", "A", 1, drop=("Contract_ID",)), "invalid_key"),
    (record("delete", None, 1), "invalid_key"),
    (record("insert", "", 1), "inserted"),
    (record("insert", "X" * 45, 1), "inserted"),
    (record("insert", "A", 1, extra_field="dropped"), "inserted"),
    (record("insert", "A", 1, ts=-5), "inserted"),
    (record("update_after", "A", 1), "updated"),
    (record("delete", "A", 1), "deleted"),
    (record("update_before", "A", 1), "ignored"),
]


def test_outcome_table(spark):
    df = messages(spark, [v for v, _ in CASES])
    got = {r["offset"]: r["outcome"] for r in K.audit_changes(df).collect()}
    for i, (value, expected) in enumerate(CASES):
        assert got[i] == expected, (value, got[i])


def test_outcomes_cover_every_message_once(spark):
    df = messages(spark, [v for v, _ in CASES] * 2)
    # The same message landed twice: same coordinates, so one audit row.
    df = df.unionByName(df)
    audit = K.audit_changes(df)
    totals = {r["outcome"]: r["messages"] for r in K.outcome_totals(audit).collect()}
    assert sum(totals.values()) == 2 * len(CASES)
    assert set(totals) <= set(K.OUTCOMES)


def test_decode_keeps_text_exact(spark):
    value = record("insert", "K1", 5, tags=" Täg \t😀 ", ContractInfoAssets="a\u0000b")
    rec = K.decode_changes(messages(spark, [value])).collect()[0]
    assert rec["decode_error"] is False
    assert rec["Tags"] == " Täg \t😀 "
    assert rec["ContractInfoAssets"] == "a\u0000b"
    assert rec["Product_IDs"] == '{"ProductIDs":[{"ID":"P1"}]}'


def test_missing_fields_decode_as_null(spark):
    value = json.dumps({"sequence": 0, "event_number": 0, "event_type": "insert", "Contract_ID": "Z"})
    rec = K.decode_changes(messages(spark, [value])).collect()[0]
    assert rec["domain"] is None and rec["server_id"] is None and rec["Tags"] is None


# One record of each kind and its expected labels, made up for the test.
SAMPLES = [
    (record("insert", "K-insert", 11, 1, 1700000001), "11-1-1700000001-insert-K-insert", "insert-K-insert", "inserted"),
    (record("update_before", "K-old", 12, 1, 1700000002), "12-1-1700000002-update_before-K-old", "update_before-K-old", "ignored"),
    (record("update_after", "K-new", 12, 2, 1700000002), "12-2-1700000002-update_after-K-new", "update_after-K-new", "updated"),
    (record("delete", "K-gone", 13, 1, 1700000003), "13-1-1700000003-delete-K-gone", "delete-K-gone", "deleted"),
]


def test_raise_on_invalid_names_message(spark):
    df = messages(spark, [record("insert", "A", 1), "not json"], topic="feed", partition=3, start_offset=40)
    classified = K.classify_messages(df, keep=())
    with pytest.raises(K.InvalidChangeError, match="topic=feed partition=3 offset=41"):
        K.raise_on_invalid(classified)


def test_check_survives_pruning(spark):
    """The check is its own action: selecting only the key must not hide it."""
    df = messages(spark, ["{\"sequence\": 99999999999}"])
    classified = K.classify_messages(df, keep=()).select("topic", "partition", "offset", "outcome")
    with pytest.raises(K.InvalidChangeError):
        K.raise_on_invalid(classified)


def test_skip_filters_keep_repeats(spark):
    df = messages(spark, ["null", SCHEMA_PREFIX + "[]}", None, record("insert", "A", 1)])
    df = df.unionByName(df)
    assert K.skip_schema_records(df).count() == 6
    assert K.skip_empty_payloads(df).count() == 4
    assert K.skip_empty_payloads(df).filter(F.col("value").isNull()).count() == 0
