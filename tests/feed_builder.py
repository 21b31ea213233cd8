"""Builds small change feeds for tests. All records here are made up for the tests."""

from __future__ import annotations

import datetime as dt
import json

from rowtide.sources.changelog import MESSAGE_SCHEMA

ROW = [
    "Product_IDs",
    "Service_IDs",
    "ContractInfoAssets",
    "ContractOperations",
    "Channels",
    "ApplicableLocation",
    "Tags",
]

BASE_TIME = dt.datetime(2026, 9, 7, 0, 0, 0)


def record(event_type, key, seq, num=1, ts=1788739200, tags="t", drop=(), **extra):
    """JSON text of one made-up change record."""
    rec = {
        "domain": 0,
        "server_id": 1,
        "sequence": seq,
        "event_number": num,
        "timestamp": ts,
        "event_type": event_type,
        "Contract_ID": key,
        "Product_IDs": '{"ProductIDs":[{"ID":"P1"}]}',
        "Service_IDs": '{"ServiceIDs":[{"ID":"S1"}]}',
        "ContractInfoAssets": "\u0000",
        "ContractOperations": '{"ContractOperations":{"CanUseATM":"true"}}',
        "Channels": "",
        "ApplicableLocation": "",
        "Tags": tags,
    }
    rec.update(extra)
    for k in drop:
        rec.pop(k, None)
    return json.dumps(rec)


def messages(spark, values, topic="t.cdc", partition=0, start_offset=0, minutes_apart=1):
    """A message DataFrame from payload texts, in arrival order."""
    rows = [
        (topic, partition, start_offset + i, None, v, BASE_TIME + dt.timedelta(minutes=minutes_apart * i))
        for i, v in enumerate(values)
    ]
    return spark.createDataFrame(rows, MESSAGE_SCHEMA)


def as_dicts(rows_df):
    return [r.asDict() for r in rows_df.collect()]
