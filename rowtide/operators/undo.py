"""Change records that take back bad transactions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowtide.functions.records import DELETE, INSERT, KEY_COLUMN, META_COLUMNS, ROW_COLUMNS, UPDATE_AFTER
from rowtide.operators.apply import STATE_COLUMNS, latest_per_key

LAST = 2**31 - 1


def undo_records(state: DataFrame, bad: Column) -> DataFrame:
    """A change record for every key whose row would be another without the bad changes.

    `state` holds table rows and feed changes. Each change is tagged with the
    outcomes it belongs to, with and without the bad ones, so that one ranking gives
    both. A record ranks just above its key's highest change; where no higher number
    is left it has the same and wins by arriving later.
    """
    good = ~F.coalesce(bad, F.lit(False))
    worlds = F.when(good, F.array(F.lit("now"), F.lit("wanted"))).otherwise(F.array(F.lit("now")))
    tagged = state.select(*STATE_COLUMNS, F.explode(worlds).alias("_world"))
    winners = latest_per_key(tagged, keys=(KEY_COLUMN, "_world"))
    row = F.struct(*ROW_COLUMNS)

    def of(world: str, value: Column) -> Column:
        return F.max(F.when(F.col("_world") == world, value))

    live = F.when(F.col("event_type") != DELETE, row)
    pairs = winners.groupBy(KEY_COLUMN).agg(
        of("now", live).alias("now"),
        of("wanted", live).alias("wanted"),
        of("now", F.col("sequence")).alias("_sequence"),
        of("now", F.col("event_number")).alias("_number"),
    )
    event_type = (
        F.when(F.col("now").isNull(), INSERT).when(F.col("wanted").isNull(), DELETE).otherwise(UPDATE_AFTER)
    )
    full = F.coalesce(F.col("_number") == LAST, F.lit(False)) & ~F.coalesce(F.col("_sequence") == LAST, F.lit(False))
    # Numbers are counted on as long ones, so that the last one doesn't overflow.
    next_sequence = F.coalesce(F.col("_sequence").cast("long") + 1, F.lit(-LAST - 1))
    next_number = F.least(F.coalesce(F.col("_number").cast("long") + 1, F.lit(0)), F.lit(LAST))
    meta = {c: F.lit(None).cast("int") for c in META_COLUMNS}
    meta["sequence"] = F.when(full, next_sequence).otherwise(F.col("_sequence")).cast("int")
    meta["event_number"] = F.when(full, F.lit(0)).otherwise(next_number).cast("int")
    return pairs.filter(~F.col("now").eqNullSafe(F.col("wanted"))).select(
        *[column.alias(name) for name, column in meta.items()],
        event_type.alias("event_type"),
        KEY_COLUMN,
        F.inline(F.array(F.coalesce("wanted", "now"))),
    )
