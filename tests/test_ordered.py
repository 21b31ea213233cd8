"""Bucketed per-key windows give the same answer for any bucket width."""

import pytest
from pyspark.sql import functions as F

from data_folders import data_dir
from rowtide.operators.classify import APPLIED, classify_messages
from rowtide.operators.history import ORDER, counted_changes
from rowtide.operators.ordered import min_over_higher, with_neighbours
from rowtide.sources.changelog import read_changelog


@pytest.fixture(scope="module")
def counted(spark):
    feed = read_changelog(spark, f"{data_dir('odd')}/change_messages.parquet")
    applied = classify_messages(feed, keep=("timestamp",)).filter(F.col("outcome").isin(*APPLIED))
    return counted_changes(applied).select("Contract_ID", "event_type", *ORDER, "message_ts").cache()


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_neighbours_do_not_depend_on_width(spark, counted):
    results = [
        rows(with_neighbours(counted, nxt=ORDER, prev=("event_type",), width=w))
        for w in (1, 1000, 1 << 16, 1 << 40)
    ]
    assert all(r == results[-1] for r in results)


def test_min_over_higher_does_not_depend_on_width(spark, counted):
    results = [rows(min_over_higher(counted, "message_ts", "m", width=w)) for w in (1, 977, 1 << 40)]
    assert all(r == results[-1] for r in results)
