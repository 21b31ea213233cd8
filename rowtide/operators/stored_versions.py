"""Reports and compaction over the rows that a replicator's micro-batches stored.

Stored rows have a version and an attempt; only attempts listed as committed
count. Of a key's rows the one with the latest change wins, whichever version
holds it: nulls come first, and ties go to the later version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rowtide.functions.embedded import parse_embedded, string_member
from rowtide.functions.records import KEY_COLUMN, ROW_COLUMNS

CHANGE_ORDER = ("sequence", "event_number", "version")


def committed_rows(deltas: DataFrame, commits: DataFrame) -> DataFrame:
    """The stored rows whose attempt was committed."""
    return deltas.join(commits.select("version", "attempt"), ["version", "attempt"], "left_semi")


def compact_rows(deltas: DataFrame, commits: DataFrame, horizon: int) -> DataFrame:
    """The winning row of every key, without tombstones whose sequence is null or below horizon."""
    latest = Window.partitionBy(KEY_COLUMN).orderBy(*[F.desc_nulls_last(c) for c in CHANGE_ORDER])
    winners = committed_rows(deltas, commits).withColumn("place", F.row_number().over(latest)).filter("place = 1")
    replayable = F.coalesce(F.col("sequence") >= horizon, F.lit(False))
    return winners.filter(~F.col("deleted") | replayable).select(
        KEY_COLUMN, "deleted", "sequence", "event_number", *ROW_COLUMNS
    )


def size_by_version(deltas: DataFrame, commits: DataFrame) -> DataFrame:
    """Live rows and tombstones of the replica at every committed version.

    Each key adds to or takes from the counts only in versions that change its
    state; the running total then goes over one row per version.
    """
    rows = committed_rows(deltas, commits).select(KEY_COLUMN, "deleted", *CHANGE_ORDER).distinct()
    by_version = Window.partitionBy(KEY_COLUMN).orderBy("version")
    winner = F.max(F.struct(*CHANGE_ORDER, "deleted")).over(by_version)
    states = rows.select(KEY_COLUMN, "version", winner["deleted"].alias("deleted"))
    states = states.withColumn("before", F.lag("deleted").over(by_version))

    def change(is_deleted: bool):
        now = (F.col("deleted") == is_deleted).cast("long")
        return F.sum(now - F.coalesce((F.col("before") == is_deleted).cast("long"), F.lit(0)))

    changes = states.groupBy("version").agg(change(False).alias("live_rows"), change(True).alias("tombstones"))
    up_to = Window.orderBy("version").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return commits.select("version").distinct().join(changes, "version", "left").select(
        "version", *[F.coalesce(F.sum(c).over(up_to), F.lit(0)).alias(c) for c in ("live_rows", "tombstones")]
    )


def _products() -> F.Column:
    """Distinct product ids of a live stored row."""
    ids = F.transform(parse_embedded("Product_IDs"), lambda element: string_member(element, "ID"))
    return F.when(F.col("deleted") | ids.isNull(), F.array().cast("array<string>")).otherwise(
        F.array_distinct(F.array_compact(ids))
    )


def product_counts(deltas: DataFrame, commits: DataFrame) -> DataFrame:
    """Live contracts per product at every version that changed the number.

    A stored row takes its key off the products of the row before and adds it to its
    own, so each version costs what it stored; the counts carry over by running total.
    """
    rows = committed_rows(deltas, commits).select(KEY_COLUMN, *CHANGE_ORDER, _products().alias("products")).distinct()
    by_version = Window.partitionBy(KEY_COLUMN).orderBy("version")
    held = F.max(F.struct(*CHANGE_ORDER, "products")).over(by_version)["products"]
    states = rows.select(KEY_COLUMN, "version", held.alias("now")).withColumn(
        "before", F.coalesce(F.lag("now").over(by_version), F.array().cast("array<string>"))
    )
    moves = F.concat(
        F.transform(F.array_except("now", "before"), lambda p: F.struct(p.alias("product_id"), F.lit(1).alias("step"))),
        F.transform(F.array_except("before", "now"), lambda p: F.struct(p.alias("product_id"), F.lit(-1).alias("step"))),
    )
    steps = states.select("version", F.inline(moves)).groupBy("version", "product_id").agg(F.sum("step").alias("step"))
    total = F.sum("step").over(Window.partitionBy("product_id").orderBy("version"))
    return steps.filter("step <> 0").select("version", "product_id", total.alias("contracts"))


def product_recount(deltas: DataFrame, commits: DataFrame) -> DataFrame:
    """Live contracts per product at the last version, counted from the rows."""
    latest = Window.partitionBy(KEY_COLUMN).orderBy(*[F.desc_nulls_last(c) for c in CHANGE_ORDER])
    winners = committed_rows(deltas, commits).withColumn("place", F.row_number().over(latest)).filter("place = 1")
    return winners.select(F.explode(_products()).alias("product_id")).groupBy("product_id").agg(
        F.count("*").alias("contracts")
    )


def miscounted_products(log: DataFrame, recount: DataFrame) -> DataFrame:
    """Products whose latest logged count isn't the recounted one."""
    last = log.groupBy("product_id").agg(F.max_by("contracts", "version").alias("logged"))
    both = last.join(recount, "product_id", "full")
    return both.filter(F.coalesce("logged", F.lit(0)) != F.coalesce("contracts", F.lit(0)))
