"""Per-key ordered windows that do not funnel a hot key into one task.

A window partitioned by key alone sorts all of a key's changes in a single
task; one contract holding a third of the feed would stall the job. These
helpers partition by (key, order bucket) instead, where the bucket is the
sequence divided by a fixed width, so a bucket holds at most `width`
transaction numbers of one key. Each bucket computes its inner neighbours;
a small table with one row per (key, bucket) links a bucket's edge to the
next or previous non-empty bucket of the same key.

Rows must have distinct (sequence, event_number) per key. Order is
ascending with nulls first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rowtide.functions.records import KEY_COLUMN

BUCKET_WIDTH = 1 << 16
_NULL_BUCKET = -(1 << 40)
_B = "_order_bucket"


def order_bucket(sequence: Column, width: int = BUCKET_WIDTH) -> Column:
    """Order-preserving bucket of a sequence; null sequences come first."""
    return F.when(sequence.isNull(), F.lit(_NULL_BUCKET)).otherwise(
        F.floor(sequence.cast("long") / F.lit(width)).cast("long")
    )


def _asc():
    return [F.col("sequence").asc_nulls_first(), F.col("event_number").asc_nulls_first()]


def _desc():
    return [F.col("sequence").desc_nulls_last(), F.col("event_number").desc_nulls_last()]


def _position(*values: str) -> Column:
    """Struct whose min/max is the first/last row in order, carrying `values`."""
    return F.struct(
        F.col("sequence").isNotNull().alias("_s0"),
        F.coalesce(F.col("sequence"), F.lit(0)).alias("_s1"),
        F.col("event_number").isNotNull().alias("_e0"),
        F.coalesce(F.col("event_number"), F.lit(0)).alias("_e1"),
        *[F.col(v).alias(v) for v in values],
    )


def with_neighbours(df: DataFrame, nxt=(), prev=(), key: str = KEY_COLUMN, width: int = BUCKET_WIDTH) -> DataFrame:
    """Add `next_<c>` for c in `nxt`, `prev_<c>` for c in `prev`, and the
    flags `has_next` / `has_prev`: the key's neighbouring rows in order."""
    carry = sorted(set(nxt) | set(prev))
    b = df.withColumn(_B, order_bucket(F.col("sequence"), width))
    w = Window.partitionBy(key, _B).orderBy(*_asc())
    inner = b.select(
        "*",
        *[F.lead(c).over(w).alias(f"_in_next_{c}") for c in nxt],
        *[F.lag(c).over(w).alias(f"_in_prev_{c}") for c in prev],
        F.lead(F.lit(1)).over(w).isNotNull().alias("_in_has_next"),
        F.lag(F.lit(1)).over(w).isNotNull().alias("_in_has_prev"),
    )
    ends = b.groupBy(key, _B).agg(
        F.min(_position(*carry)).alias("_first"), F.max(_position(*carry)).alias("_last")
    )
    wb = Window.partitionBy(key).orderBy(_B)
    links = ends.select(
        key,
        _B,
        F.lead("_first").over(wb).alias("_next_bucket_first"),
        F.lag("_last").over(wb).alias("_prev_bucket_last"),
    )
    joined = inner.join(links, on=[key, _B], how="inner")
    out = joined.select(
        *df.columns,
        *[
            F.when(F.col("_in_has_next"), F.col(f"_in_next_{c}"))
            .otherwise(F.col("_next_bucket_first")[c])
            .alias(f"next_{c}")
            for c in nxt
        ],
        *[
            F.when(F.col("_in_has_prev"), F.col(f"_in_prev_{c}"))
            .otherwise(F.col("_prev_bucket_last")[c])
            .alias(f"prev_{c}")
            for c in prev
        ],
        (F.col("_in_has_next") | F.col("_next_bucket_first").isNotNull()).alias("has_next"),
        (F.col("_in_has_prev") | F.col("_prev_bucket_last").isNotNull()).alias("has_prev"),
    )
    return out


def min_over_higher(df: DataFrame, value: str, out: str, key: str = KEY_COLUMN, width: int = BUCKET_WIDTH) -> DataFrame:
    """Add `out`: the least `value` among the key's rows with a strictly higher order."""
    b = df.withColumn(_B, order_bucket(F.col("sequence"), width))
    w = Window.partitionBy(key, _B).orderBy(*_desc()).rowsBetween(Window.unboundedPreceding, -1)
    inner = b.select("*", F.min(value).over(w).alias("_in_higher"))
    per_bucket = b.groupBy(key, _B).agg(F.min(value).alias("_bucket_min"))
    wb = Window.partitionBy(key).orderBy(F.col(_B).desc()).rowsBetween(Window.unboundedPreceding, -1)
    later = per_bucket.select(key, _B, F.min("_bucket_min").over(wb).alias("_later_min"))
    joined = inner.join(later, on=[key, _B], how="inner")
    return joined.select(*df.columns, F.least(F.col("_in_higher"), F.col("_later_min")).alias(out))


def last_before(df: DataFrame, value: str, order: tuple, bucket: Column, out: str, keys: tuple = ()) -> DataFrame:
    """Add `out`: `value` of the nearest earlier row of the same keys that has one (not null).

    This is an as-of match of rows with the marks among them. `order` names the columns that
    set the order, nulls first; `bucket` must rise with it. Each bucket is searched by
    itself, so neither a hot key nor a table without keys goes through one
    task; one row per bucket carries the last value over to later buckets. The rows
    are used twice: pass a checkpointed or stored table.
    """
    b = df.withColumn(_B, bucket)
    before = Window.partitionBy(*keys, _B).orderBy(*[F.col(c).asc_nulls_first() for c in order])
    inner = b.withColumn("_inner", F.last(value, ignorenulls=True).over(before.rowsBetween(Window.unboundedPreceding, -1)))
    ends = b.groupBy(*keys, _B).agg(F.max(F.when(F.col(value).isNotNull(), F.struct(*order, value))).alias("_end"))
    by_bucket = Window.partitionBy(*keys).orderBy(_B).rowsBetween(Window.unboundedPreceding, -1)
    carried = ends.select(*keys, _B, F.last("_end", ignorenulls=True).over(by_bucket)[value].alias("_carried"))
    return inner.join(carried, [*keys, _B]).select(*df.columns, F.coalesce("_inner", "_carried").alias(out))
