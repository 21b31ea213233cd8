"""Reports and streams on rows that are easy to get wrong. All values are made up for the tests."""

import pytest
from pyspark.sql import functions as F

import model
from data_folders import data_dir
from feed_builder import messages, record
from rowtide.functions import embedded as J
from rowtide.operators import history as H
from rowtide.operators import monitoring as M
from rowtide.operators.classify import classify_messages
from rowtide.functions.records import SCHEMA_PREFIX
from rowtide.plans import history_jobs, monitor_jobs, replica_jobs


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def contracts(spark, column, values):
    return spark.createDataFrame([(f"K{i}", v) for i, v in enumerate(values)], f"Contract_ID string, {column} string")


def test_list_elements_of_odd_types_keep_their_place(spark):
    values = ['{"ProductIDs":[{"ID":"a"},5,{"ID":7},{"ID":{"x":1}},{},null]}', '{"ProductIDs":[{"ID":"b"}]} tail']
    got = rows(J.unnest_ids(contracts(spark, "Product_IDs", values), "Product_IDs", "product_id"))
    assert got == [("K0", 0, "a")] + [("K0", i, None) for i in range(1, 6)]


def test_last_of_a_repeated_operation_counts(spark):
    values = ['{"ContractOperations":{"Pay":"no","See":true,"Pay":"yes","Ask":null}}']
    got = rows(J.unnest_operations(contracts(spark, "ContractOperations", values)))
    assert got == [("K0", "Ask", "null"), ("K0", "Pay", "yes"), ("K0", "See", "true")]


def test_announcements_with_odd_elements(spark):
    value = SCHEMA_PREFIX + '[{"name":"a","type":"int"},3,{"name":"b","type":"string"}]}'
    got = rows(M.announced_fields(messages(spark, [value, value + " x"])))
    assert got == [("a", "int", 1), ("b", "string", 1)]


@pytest.mark.parametrize("zone", ["America/New_York", "Asia/Kolkata"])
def test_days_and_hours_are_utc_in_any_session(spark, zone):
    folder = data_dir("sf0.001")
    jobs = [history_jobs.live_count_daily, monitor_jobs.quarantine_summary, monitor_jobs.approx_distinct_contracts_daily,
            monitor_jobs.approx_lag_percentiles, monitor_jobs.replication_lag_hourly]

    def results():
        frames = [job(spark, folder) for job in jobs]
        frames[-1] = frames[-1].withColumn("hour", F.unix_micros("hour"))
        return [rows(df.select(*[F.round(c, 6) if t == "double" else c for c, t in df.dtypes])) for df in frames]

    expected = results()
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        assert results() == expected
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


@pytest.mark.parametrize(
    "renames,expected",
    [([], []), ([("A", "B"), ("B", "A")], []), ([("A", "B")], [("A", "B", 1, 10)])],
)
def test_rename_chains_without_starts(spark, renames, expected):
    values = [record("insert", "X", 1)]
    for i, (old, new) in enumerate(renames):
        values += [record("update_before", old, 10 + i, 1), record("update_after", new, 10 + i, 2)]
    pairs = H.key_change_pairs(classify_messages(messages(spark, values), keep=()))
    assert rows(H.rename_chains(spark, pairs)) == expected


def test_event_number_at_its_limit(spark):
    values = [record("update_before", "A", 1, 2147483647), record("update_after", "B", 1, 2)]
    assert rows(H.key_change_pairs(classify_messages(messages(spark, values), keep=()))) == []


def test_field_changes(spark):
    values = [
        record("update_before", "A", 1, 1, tags="old"),
        record("update_after", "A", 1, 2, tags="new", Channels=None),
        record("update_before", "B", 2, 1),
        record("update_after", "C", 2, 2),
    ]
    got = rows(H.field_changes(classify_messages(messages(spark, values))))
    assert got == [("A", 1, 2, "Channels", "", None), ("A", 1, 2, "Tags", "old", "new")]


@pytest.fixture(scope="module")
def folder_table(spark, tmp_path_factory):
    """The odd table as a folder of four files, and its valid messages likewise."""
    folder = str(tmp_path_factory.mktemp("tables"))
    table = spark.read.parquet(f"{data_dir('odd')}/change_messages.parquet")
    table.repartition(4).write.parquet(f"{folder}/change_messages.parquet")
    return folder


def test_replica_as_of_time_equals_a_replay_of_earlier_messages(spark):
    table = spark.read.parquet(f"{data_dir('odd')}/change_messages.parquet")
    earlier = table.filter(F.unix_seconds("timestamp") < replica_jobs.AS_OF_TIME)
    expected = model.replay([r.asDict() for r in earlier.collect()])
    got = {r["Contract_ID"]: tuple(r[c] for c in model.ROW) for r in replica_jobs.replica_as_of_time(spark, data_dir("odd")).collect()}
    assert got == expected
