"""Compares two replicas by value and levels the one that lags.

A replica is written in parts by the hash of the key, with a digest per part.
Only parts whose digests differ are read row by row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rowtide.functions.records import KEY_COLUMN, REPLICA_COLUMNS, REPLICA_SCHEMA, ROW_COLUMNS

PART = "part"
ROWS_PER_PART = 100_000


def n_parts(rows: int) -> int:
    """Parts for a replica of so many rows. Replicas to be compared need equal numbers."""
    return rows // ROWS_PER_PART + 16


def write_parts(replica: DataFrame, path: str, parts: int) -> None:
    """Write the rows under `path`/rows and one digest per part under `path`/digests."""
    spark = replica.sparkSession
    dealt = replica.select(*REPLICA_COLUMNS, F.pmod(F.xxhash64(KEY_COLUMN), F.lit(parts)).alias(PART))
    dealt.repartition(PART).write.partitionBy(PART).parquet(f"{path}/rows")
    digest = F.sha2(F.to_json(F.struct(*REPLICA_COLUMNS)), 256)

    def total(start: int) -> F.Column:
        return F.sum(F.conv(F.substring(digest, start, 15), 16, 10).cast("decimal(20,0)"))

    # Sums don't depend on the order of rows; two of 60 bits each make equal sums of different rows unthinkable.
    sums = read_parts(spark, path).groupBy(PART).agg(total(1).alias("sum_1"), total(16).alias("sum_2"))
    sums.write.parquet(f"{path}/digests")


def read_parts(spark: SparkSession, path: str) -> DataFrame:
    """The rows of a replica written in parts, with the number of their part."""
    schema = T.StructType([*REPLICA_SCHEMA.fields, T.StructField(PART, T.LongType())])
    return spark.read.schema(schema).parquet(f"{path}/rows")


def differing_parts(spark: SparkSession, leading: str, lagging: str) -> list[int]:
    """Numbers of the parts that hold different rows; one number per part at most."""
    a, b = (spark.read.parquet(f"{path}/digests") for path in (leading, lagging))
    same = a.join(b, a.columns, "left_semi").select(PART)
    every = a.select(PART).union(b.select(PART)).distinct()
    return [r[PART] for r in every.join(same, PART, "left_anti").collect()]


def differences(spark: SparkSession, leading: str, lagging: str) -> DataFrame:
    """What the lagging replica needs to equal the leading one: a key, an action and the leading row."""
    parts = differing_parts(spark, leading, lagging)
    new, old = (read_parts(spark, path).filter(F.col(PART).isin(parts)) for path in (leading, lagging))
    row = F.struct(*ROW_COLUMNS)
    both = new.select(KEY_COLUMN, row.alias("new")).join(old.select(KEY_COLUMN, row.alias("old")), KEY_COLUMN, "full")
    action = (
        F.when(F.col("old").isNull(), "insert")
        .when(F.col("new").isNull(), "delete")
        .when(~F.col("new").eqNullSafe(F.col("old")), "update")
    )
    return both.select(KEY_COLUMN, action.alias("action"), "new.*").filter("action is not null")


def apply_differences(replica: DataFrame, found: DataFrame) -> DataFrame:
    """The lagging replica with the differences applied."""
    kept = replica.join(found, KEY_COLUMN, "left_anti").select(*REPLICA_COLUMNS)
    return kept.unionByName(found.filter("action <> 'delete'").select(*REPLICA_COLUMNS))
