"""JSON documents embedded as text in the contract's row columns.

    Product_IDs          {"ProductIDs": [{"ID": "..."}, ...]}
    Service_IDs          {"ServiceIDs": [{"ID": "..."}, ...]}
    ContractOperations   {"ContractOperations": {"<name>": "<flag text>", ...}}

Parsing is strict (no single quotes): a value wrapped in extra quotes is a
JSON string, not an object, and counts as malformed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rowtide.functions.records import KEY_COLUMN, is_single_value

_STRICT = {"allowSingleQuotes": "false", "mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_bad"}

# List elements are read as their JSON text, so one of an odd type spoils no other.
_ELEMENTS = T.ArrayType(T.StringType())

# column -> (member holding the list or map, its Spark type)
EMBEDDED = {
    "Product_IDs": ("ProductIDs", _ELEMENTS),
    "Service_IDs": ("ServiceIDs", _ELEMENTS),
    "ContractOperations": ("ContractOperations", T.MapType(T.StringType(), T.StringType())),
}


def parse_embedded(column: str) -> Column:
    """The inner list or map of an embedded document; null unless well formed."""
    member, dtype = EMBEDDED[column]
    schema = T.StructType([T.StructField(member, dtype), T.StructField("_bad", T.StringType())])
    doc = F.from_json(F.col(column), schema, _STRICT)
    is_object = F.col(column).rlike(r"^\s*\{") & is_single_value(F.col(column))
    return F.when(is_object & doc["_bad"].isNull(), doc[member])


def string_member(element: Column, name: str) -> Column:
    """The member of a JSON object's text if it is a string, else null."""
    member = F.try_variant_get(F.try_parse_json(element), f"$.{name}", "variant")
    return F.when(F.schema_of_variant(member) == "STRING", F.try_variant_get(member, "$", "string"))


def unnest_ids(replica: DataFrame, column: str, out_name: str) -> DataFrame:
    """One row per list element: Contract_ID, 0-based position, the element's ID if it is a string."""
    ids = replica.select(KEY_COLUMN, F.posexplode(parse_embedded(column)).alias("position", "_e"))
    return ids.select(KEY_COLUMN, F.col("position").cast("int"), string_member(F.col("_e"), "ID").alias(out_name))


def unnest_operations(replica: DataFrame) -> DataFrame:
    """One row per operation member: Contract_ID, operation name, flag text.

    A non-string flag is given as JSON text; a repeated name keeps its last value.
    """
    entries = replica.select(KEY_COLUMN, F.map_entries(parse_embedded("ContractOperations")).alias("_m"))

    def is_last(entry: Column, place: Column) -> Column:
        later = F.slice("_m", place + 2, F.size("_m"))
        return ~F.exists(later, lambda other: other["key"] == entry["key"])

    last = entries.select(KEY_COLUMN, F.explode(F.filter("_m", is_last)).alias("_e"))
    return last.select(
        KEY_COLUMN, F.col("_e.key").alias("operation"), F.coalesce("_e.value", F.lit("null")).alias("flag")
    )


def malformed(replica: DataFrame) -> DataFrame:
    """(Contract_ID, column_name) for each non-null embedded value of the wrong shape."""
    checks = [
        F.when(F.col(c).isNotNull() & parse_embedded(c).isNull(), F.lit(c)) for c in EMBEDDED
    ]
    flagged = replica.select(KEY_COLUMN, F.explode(F.array(*checks)).alias("column_name"))
    return flagged.filter(F.col("column_name").isNotNull())
