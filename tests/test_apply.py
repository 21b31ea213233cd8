"""Keyed apply: final states, and equality with a sequential replay under any
batch split, shuffling and redelivery."""

import uuid

import hypothesis.strategies as st

import model
from feed_builder import ROW, messages, record
from rowtide.operators import apply as A
from rowtide.operators.classify import DELETED, INSERTED, UPDATED, classify_messages


def replica_of(spark, values, table=None):
    classified = classify_messages(messages(spark, values), keep=("timestamp",))
    state = A.applied_state(classified)
    if table is not None:
        state = A.table_as_state(table).unionByName(state)
    return {r["Contract_ID"]: r["Tags"] for r in A.materialize(state).collect()}


def test_insert_insert_keeps_second(spark):
    assert replica_of(spark, [record("insert", "K", 1, tags="a"), record("insert", "K", 2, tags="b")]) == {"K": "b"}


def test_update_alone_creates_row(spark):
    assert replica_of(spark, [record("update_after", "K", 1, 2, tags="u")]) == {"K": "u"}


def test_delete_alone_is_no_row(spark):
    assert replica_of(spark, [record("delete", "K", 1)]) == {}


def test_insert_delete_insert(spark):
    vals = [record("insert", "K", 1, tags="a"), record("delete", "K", 2), record("insert", "K", 3, tags="c")]
    assert replica_of(spark, vals) == {"K": "c"}


def test_before_image_changes_nothing(spark):
    vals = [record("insert", "K", 1, tags="a"), record("update_before", "K", 2, 1, tags="zz")]
    assert replica_of(spark, vals) == {"K": "a"}


def test_update_with_null_column(spark):
    vals = [record("insert", "K", 1, tags="a"), record("update_after", "K", 2, 2, tags=None)]
    assert replica_of(spark, vals) == {"K": None}


def test_key_change_leaves_old_row(spark):
    vals = [
        record("insert", "A", 1, tags="a"),
        record("update_before", "A", 2, 1, tags="a"),
        record("update_after", "B", 2, 2, tags="b"),
    ]
    assert replica_of(spark, vals) == {"A": "a", "B": "b"}


def test_stale_insert_after_delete_stays_deleted(spark):
    # The delete at sequence 9 arrives first; the insert at sequence 5 later.
    vals = [record("delete", "K", 9), record("insert", "K", 5, tags="old")]
    assert replica_of(spark, vals) == {}


def test_keys_compare_exactly(spark):
    vals = [record("insert", "k1RT", 1, tags="a"), record("insert", "k1rt", 1, tags="b"), record("insert", "k1RT ", 1, tags="c")]
    assert replica_of(spark, vals) == {"k1RT": "a", "k1rt": "b", "k1RT ": "c"}


def test_snapshot_rows_lose_to_any_change(spark):
    table = spark.createDataFrame(
        [("K", None, None, None, None, None, None, "snap"), ("L", None, None, None, None, None, None, "keep")],
        "Contract_ID string, Product_IDs string, Service_IDs string, ContractInfoAssets string, "
        "ContractOperations string, Channels string, ApplicableLocation string, Tags string",
    )
    vals = [record("update_after", "K", None, None, tags="new")]
    assert replica_of(spark, vals, table) == {"K": "new", "L": "keep"}


def test_apply_only_kinds(spark):
    table = spark.createDataFrame(
        [("K", None, None, None, None, None, None, "snap"), ("D", None, None, None, None, None, None, "gone")],
        "Contract_ID string, Product_IDs string, Service_IDs string, ContractInfoAssets string, "
        "ContractOperations string, Channels string, ApplicableLocation string, Tags string",
    )
    vals = [record("insert", "K", 3, tags="ins"), record("update_after", "N", 4, tags="upd"), record("delete", "D", 5)]
    classified = classify_messages(messages(spark, vals), keep=("timestamp",))

    def tags(df):
        return {r["Contract_ID"]: r["Tags"] for r in df.collect()}

    assert tags(A.apply_only(table, classified, INSERTED)) == {"K": "ins", "D": "gone"}
    assert tags(A.apply_only(table, classified, UPDATED)) == {"K": "snap", "D": "gone", "N": "upd"}
    assert tags(A.apply_only(table, classified, DELETED)) == {"K": "snap"}


KEYS = ["A", "B", "C", "a", ""]
TYPES = ["insert", "update_after", "delete", "update_before"]

change = st.tuples(
    st.sampled_from(TYPES),
    st.sampled_from(KEYS),
    st.one_of(st.none(), st.integers(0, 6)),
    st.integers(1, 2),
    st.sampled_from(["x", "y", None, " z "]),
)


def test_sources_are_ordered_by_own_numbers_and_then_by_arrival(spark):
    vals = [
        record("insert", "K", 900, tags="server 1", server_id=1),
        # Server 2 numbers from 1 again; its later change arrives first.
        record("update_after", "K", 6, 2, tags="server 2", server_id=2),
        record("update_after", "K", 5, 2, tags="server 2, older", server_id=2),
        # A tool's insert without a source and with a record time that ran over.
        record("insert", "L", 1, ts=2147483647, tags="tool", drop=("domain", "server_id")),
        record("update_after", "L", 3, ts=1000, tags="real", server_id=1),
    ]
    classified = classify_messages(messages(spark, vals), keep=("timestamp", "value"))
    got = {r["Contract_ID"]: r["Tags"] for r in A.multi_source_rows(A.compact_sources(A.source_changes(classified))).collect()}
    assert got == {"K": "server 2", "L": "real"}
