"""Jobs over each key's change history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.operators import history as H
from rowtide.operators.apply import live_keys
from rowtide.operators.classify import APPLIED
from rowtide.plans import common as C


def _applied(spark: SparkSession, data_dir: str, row: bool = False) -> DataFrame:
    return C.classified(spark, data_dir, row=row).filter(F.col("outcome").isin(*APPLIED))


def contract_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of every contract with the order range in which it was current (a history table)."""
    return H.versions(H.counted_changes(_applied(spark, data_dir, row=True)))


def upserts_of_missing_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update after-images that met a key which was not live at that point, so the replica created it."""
    return H.upserts_of_missing_keys(H.counted_changes(_applied(spark, data_dir)), C.snapshot(spark, data_dir))


def stale_changes_after_delete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inserts and updates that arrived after a newer delete of their key; the tombstone keeps them out."""
    return H.stale_changes_after_delete(_applied(spark, data_dir))


def out_of_order_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per contract, changes that arrived after a newer change of the same key, and all its changes."""
    return H.out_of_order_arrivals(_applied(spark, data_dir))


def key_change_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Updates that changed a row key, and whether the old key's row is still live in the replica."""
    pairs = H.key_change_pairs(C.classified(spark, data_dir, keep=(), row=False))
    return H.key_change_orphans(pairs, live_keys(C.compacted_keys(spark, data_dir)))


def key_rename_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each original key renamed by updates, the key it ended up under after following the renames."""
    pairs = H.key_change_pairs(C.classified(spark, data_dir, keep=(), row=False))
    return H.rename_chains(spark, pairs)


def live_count_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many contracts the replica held at the end of each UTC day of the feed, days without messages included."""
    return H.live_count_daily(_applied(spark, data_dir), C.messages(spark, data_dir))


def field_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which row columns each update changed, with old and new value: a contract's audit trail."""
    return H.field_changes(C.classified(spark, data_dir))


def missed_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Old row images that differ from the row the replica held then: signs of changes lost before the feed."""
    return H.old_image_mismatches(C.classified(spark, data_dir), C.snapshot(spark, data_dir))
