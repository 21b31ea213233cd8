"""Streaming replication, auditing and counting: restarts, retries, redelivery."""

import uuid

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import model
from data_folders import data_dir
from rowtide.operators.classify import INVALID, audit_changes, classify_messages
from rowtide.sources.changelog import read_changelog


def split_feed(tmp, folder, parts, keep=None):
    """Write a table's messages as `parts` files named in arrival order."""
    table = pq.read_table(f"{data_dir(folder)}/change_messages.parquet")
    rows = table.to_pylist()
    if keep is not None:
        rows = [r for r in rows if keep(r)]
    rows.sort(key=lambda r: (r["timestamp"], r["topic"], r["partition"], r["offset"]))
    size = -(-len(rows) // parts)
    src = tmp / f"feed-{uuid.uuid4().hex[:8]}"
    src.mkdir()
    chunks = [rows[i : i + size] for i in range(0, len(rows), size)]
    return src, chunks, table.schema


def land(src, chunks, schema, names):
    for i in names:
        pq.write_table(pa.Table.from_pylist(chunks[i], schema=schema), src / f"part-{i:04d}.parquet")


def valid_only(r):
    outcome, _ = model.classify(r["value"])
    return outcome not in ("invalid_json", "invalid_event_type", "invalid_key")


def replica_dict(df):
    return {r["Contract_ID"]: tuple(r[c] for c in model.ROW) for r in df.collect()}


def test_invalid_outcomes_are_listed(spark):
    feed = read_changelog(spark, f"{data_dir('odd')}/change_messages.parquet")
    bad = classify_messages(feed, keep=()).filter(F.col("outcome").isin(*INVALID))
    assert bad.count() > 0
