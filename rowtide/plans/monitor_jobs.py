"""Jobs that watch the feed and the replica: positions, lag, gaps, profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.functions import embedded as J
from rowtide.operators import monitoring as M
from rowtide.functions.records import KEY_COLUMN, is_schema_announcement
from rowtide.operators.classify import ACCEPTED, APPLIED, INSERTED, INVALID, dedupe_messages
from rowtide.plans import common as C


def _accepted(spark: SparkSession, data_dir: str, keep=("timestamp",)) -> DataFrame:
    return C.classified(spark, data_dir, keep=keep, row=False).filter(F.col("outcome").isin(*ACCEPTED))


def _applied(spark: SparkSession, data_dir: str, keep=("timestamp",)) -> DataFrame:
    return C.classified(spark, data_dir, keep=keep, row=False).filter(F.col("outcome").isin(*APPLIED))


def pending_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages at or after the replicator group's last committed offset in their partition: its backlog."""
    return M.pending_messages(C.messages(spark, data_dir), C.offsets(spark, data_dir), C.REPLICATOR_GROUP)


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each consumer group's committed offset, partition end and remaining backlog per topic partition."""
    return M.consumer_lag(C.messages(spark, data_dir), C.offsets(spark, data_dir))


def partition_offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ranges of offsets missing inside each topic partition, to spot lost or skipped messages."""
    return M.offset_gaps(C.messages(spark, data_dir))


def replication_lag_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC hour: changes delivered, and mean and max seconds from database change to the feed."""
    return M.lag_hourly(M.delivery_lag(_accepted(spark, data_dir)))


def approx_lag_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC day: changes delivered, and estimated median, p95 and p99 delivery lag in seconds."""
    return M.lag_percentiles_daily(M.delivery_lag(_accepted(spark, data_dir)))


def approx_distinct_contracts_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated number of distinct contracts changed per UTC day (HyperLogLog++, about 1% error)."""
    return M.distinct_contracts_daily(_accepted(spark, data_dir))


def top_changed_contracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 contracts with the most distinct applied changes, exposing hot keys."""
    return M.top_changed(_applied(spark, data_dir), 20)


def duplicate_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change records delivered more than once, and whether the copies' payloads disagree."""
    return M.duplicate_deliveries(_accepted(spark, data_dir, keep=("value",)))


def transaction_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per source transaction: distinct row changes, contracts touched and highest event number."""
    return M.transaction_summary(_accepted(spark, data_dir, keep=()))


def contract_change_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per contract: distinct inserts, updates and deletes, first and last sequence, and whether it is live now."""
    return M.contract_change_summary(_applied(spark, data_dir))


def announced_schema_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fields and types the feed's schema announcements list, with how many announcements list each; watches for schema changes."""
    return M.announced_fields(C.messages(spark, data_dir).filter(is_schema_announcement(F.col("value"))))


def contract_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per product ID embedded in each live contract's Product_IDs document, with its position."""
    return J.unnest_ids(C.live_columns(spark, data_dir, "Product_IDs"), "Product_IDs", "product_id")


def contract_services(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per service ID embedded in each live contract's Service_IDs document, with its position."""
    return J.unnest_ids(C.live_columns(spark, data_dir, "Service_IDs"), "Service_IDs", "service_id")


def contract_operation_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per operation permission embedded in each live contract's ContractOperations document."""
    return J.unnest_operations(C.live_columns(spark, data_dir, "ContractOperations"))


def contracts_per_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of live contracts holding each product ID."""
    products = contract_products(spark, data_dir).filter(F.col("product_id").isNotNull())
    pairs = products.select("product_id", "Contract_ID").distinct()
    return pairs.groupBy("product_id").agg(F.count(F.lit(1)).alias("contracts"))


def malformed_embedded_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live contracts whose embedded JSON columns are present but not of the expected shape."""
    return J.malformed(C.live_columns(spark, data_dir, *J.EMBEDDED))


def quarantine_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invalid messages per outcome, topic and day, to triage the quarantine."""
    invalid = C.classified(spark, data_dir, keep=("timestamp",), row=False).filter(F.col("outcome").isin(*INVALID))
    distinct = dedupe_messages(invalid.select("topic", "partition", "offset", "outcome", F.col("message_ts").alias("timestamp")))
    return M.quarantine_summary(distinct)


def verify_arrival_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per verify run: sent IDs, how many reached the feed as inserts, and how fast."""
    inserts = C.classified(spark, data_dir, row=False).filter(F.col("outcome") == INSERTED).select(KEY_COLUMN, "message_ts")
    return M.arrival_latency(C.sent(spark, data_dir), inserts)
