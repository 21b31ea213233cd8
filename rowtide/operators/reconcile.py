"""Read back and verify a replica: key lookups, presence checks, table diffs.

Keys compare exactly: case, trailing spaces and the empty string all matter.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowtide.functions.records import DELETE, KEY_COLUMN, REPLICA_COLUMNS, ROW_COLUMNS


def lookup_keys(replica: DataFrame, ids: DataFrame) -> DataFrame:
    """Replica rows for the given IDs; an ID asked for twice gives one row.

    A semi join never repeats replica rows. The planner broadcasts the ID side
    only when its measured size is under the broadcast threshold, otherwise it
    shuffles both sides on the key.
    """
    return replica.join(ids.select(KEY_COLUMN), on=KEY_COLUMN, how="left_semi").select(
        *REPLICA_COLUMNS
    )


def reconcile(sent: DataFrame, replica: DataFrame) -> DataFrame:
    """Per verify run: distinct IDs sent, how many the replica holds, and the rest."""
    expected = sent.select("batch_name", KEY_COLUMN).distinct()
    present = replica.select(KEY_COLUMN, F.lit(True).alias("_found"))
    joined = expected.join(present, on=KEY_COLUMN, how="left")
    return joined.groupBy("batch_name").agg(
        F.count(F.lit(1)).alias("expected"),
        F.count("_found").alias("found"),
    ).select(
        "batch_name",
        F.col("expected").cast("bigint"),
        F.col("found").cast("bigint"),
        (F.col("expected") - F.col("found")).cast("bigint").alias("missing"),
    )


def missing_ids(sent: DataFrame, compacted: DataFrame) -> DataFrame:
    """Sent IDs that are not live in the replica, and why.

    The compacted state holds each key's winning change. A key missing from
    the live rows either has a delete as its winner (`deleted`) or never had a
    valid change at all (`never_applied`).
    """
    expected = sent.select("batch_name", KEY_COLUMN).distinct()
    winners = compacted.select(KEY_COLUMN, F.col("event_type").alias("_winner"))
    joined = expected.join(winners, on=KEY_COLUMN, how="left")
    return joined.filter(F.col("_winner").isNull() | (F.col("_winner") == DELETE)).select(
        "batch_name",
        KEY_COLUMN,
        F.when(F.col("_winner") == DELETE, F.lit("deleted")).otherwise(F.lit("never_applied")).alias("reason"),
    )


def rows_differ(left: str, right: str, columns=ROW_COLUMNS):
    """True when any column differs between two aliased sides; null equals null."""
    return reduce(
        lambda acc, c: acc | ~F.col(f"{left}.{c}").eqNullSafe(F.col(f"{right}.{c}")),
        columns[1:],
        ~F.col(f"{left}.{columns[0]}").eqNullSafe(F.col(f"{right}.{columns[0]}")),
    )


def diff_tables(before: DataFrame, after: DataFrame) -> DataFrame:
    """Keys added, removed or changed between two versions of a table."""
    b = before.select(*REPLICA_COLUMNS, F.lit(True).alias("_in")).alias("b")
    a = after.select(*REPLICA_COLUMNS, F.lit(True).alias("_in")).alias("a")
    joined = b.join(a, F.col(f"b.{KEY_COLUMN}") == F.col(f"a.{KEY_COLUMN}"), "full_outer")
    change = (
        F.when(F.col("b._in").isNull(), F.lit("added"))
        .when(F.col("a._in").isNull(), F.lit("removed"))
        .when(rows_differ("b", "a"), F.lit("changed"))
    )
    return joined.select(
        F.coalesce(F.col(f"b.{KEY_COLUMN}"), F.col(f"a.{KEY_COLUMN}")).alias(KEY_COLUMN),
        change.alias("change"),
    ).filter(F.col("change").isNotNull())


def spelling(key):
    """Key folded for comparing spellings: surrounding spaces dropped, upper case."""
    return F.upper(F.trim(key))


def spelling_collisions(keys: DataFrame) -> DataFrame:
    """Groups of distinct keys that differ only in case or surrounding spaces.

    They are different keys to the replica, which is rarely what the source
    meant. One row per folded spelling with at least two distinct keys.
    """
    distinct = keys.select(KEY_COLUMN).distinct()
    grouped = distinct.groupBy(spelling(F.col(KEY_COLUMN)).alias("folded_key")).agg(
        F.count(F.lit(1)).alias("spellings"),
        F.array_sort(F.collect_list(KEY_COLUMN)).alias("keys"),
    )
    return grouped.filter(F.col("spellings") >= 2)


def near_misses(sent: DataFrame, replica_keys: DataFrame) -> DataFrame:
    """Sent IDs missing from the replica whose folded spelling matches a key
    that is there: likely recorded with a stray space or in other case."""
    expected = sent.select("batch_name", KEY_COLUMN).distinct()
    present = replica_keys.select(KEY_COLUMN)
    missing = expected.join(present, on=KEY_COLUMN, how="left_anti")
    candidates = present.select(
        F.col(KEY_COLUMN).alias("replica_key"), spelling(F.col(KEY_COLUMN)).alias("_folded")
    )
    return missing.join(
        candidates, spelling(missing[KEY_COLUMN]) == candidates["_folded"], "inner"
    ).select("batch_name", KEY_COLUMN, "replica_key")
