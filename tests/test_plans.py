"""Physical plan shape of the hot paths: the properties that make them scale."""

import re

import pytest

from data_folders import data_dir
from rowtide.plans import feed_jobs, monitor_jobs, replica_jobs


def physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def folder():
    return data_dir("sf0.001")


def test_payload_is_parsed_once(spark, folder):
    for job in (feed_jobs.decode_changes, replica_jobs.replica_rows, feed_jobs.audit_rows):
        plan = physical(job(spark, folder))
        assert plan.count("from_json(") == 1, job.__name__


def test_replica_ranks_partially_before_its_only_shuffle(spark, folder):
    plan = physical(replica_jobs.replica_rows(spark, folder))
    shuffles = re.findall(r"Exchange hashpartitioning\(([^,]+)", plan)
    assert len(shuffles) == 1 and "Contract_ID" in shuffles[0]
    # A partial top-1 per key runs on the map side, a final one after.
    assert plan.count("WindowGroupLimit") == 2


def test_scan_reads_only_needed_columns(spark, folder):
    plan = physical(monitor_jobs.consumer_lag(spark, folder))
    feed_schemas = [m for m in re.findall(r"ReadSchema: (struct<[^>]*>)", plan) if "offset" in m and "partition" in m]
    assert feed_schemas and all("value" not in s for s in feed_schemas)


def test_audit_decodes_without_row_image(spark, folder):
    plan = physical(feed_jobs.audit_rows(spark, folder))
    assert "ContractInfoAssets" not in plan


def test_backfill_is_one_scan_one_shuffle(spark, folder):
    from rowtide.operators.apply import compact_with_rejects
    from rowtide.operators.classify import classify_messages
    from rowtide.sources.changelog import read_changelog

    feed = read_changelog(spark, f"{folder}/change_messages.parquet")
    plan = physical(compact_with_rejects(classify_messages(feed, keep=("timestamp", "value"))))
    assert plan.count("FileScan parquet") == 1
    assert plan.count("from_json(") == 1
    assert len(re.findall(r"Exchange hashpartitioning", plan)) == 1
    assert plan.count("WindowGroupLimit") == 2
