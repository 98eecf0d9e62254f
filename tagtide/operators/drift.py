"""Schema drift detection: profile the JSON fields and types that producers send.

Decoding sets fields of the wrong type to null and ignores unknown ones, so a producer's schema
change raises no error and would otherwise lower the counts unnoticed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, NumericType, StructField, StructType

from tagtide.operators.messages import decode

# Maps Spark type name prefixes to JSON types. Any other Spark type is a JSON number.
_JSON_TYPES = {
    "VOID": "null",
    "STRING": "string",
    "BOOLEAN": "boolean",
    "ARRAY": "array",
    "OBJECT": "object",
}


def profile_json_fields(records: DataFrame, schema: StructType) -> DataFrame:
    """Count records per arrival date, `member` and `json_type`, with first and last arrival times.

    `is_expected` is true if `schema` declares the field with that type and decoding preserves the
    value. Numbers that are not 32-bit integers and strings that are not valid timestamps are
    therefore counted in separate rows. Null matches any type.
    """
    json_fields = F.from_json(F.col("value").cast("string"), "map<string, variant>")
    field_checks = (
        F.when(F.col("member") == field.name, _is_preserved_by_decoding(field))
        for field in schema
    )
    group_keys = [F.to_date("arrived_at").alias("arrival_date"), "member", "json_type"]
    field_stats = (
        decode(records, schema)
        .filter("is_object")
        .select(
            "arrived_at", *schema.names, F.explode(json_fields).alias("member", "sent")
        )
        .withColumn(
            "spark_type", F.coalesce(F.schema_of_variant("sent"), F.lit("VOID"))
        )
        .withColumn("json_type", _json_type())
        .groupBy(
            *group_keys, F.coalesce(*field_checks, F.lit(False)).alias("is_expected")
        )
        .agg(
            F.count("*").alias("records"),
            F.min("arrived_at").alias("first_arrival"),
            F.max("arrived_at").alias("last_arrival"),
        )
    )
    return field_stats.select(*field_stats.drop("is_expected").columns, "is_expected")


def _is_preserved_by_decoding(field: StructField) -> Column:
    type_matches = F.col("json_type") == _declared_type(field.dataType)
    return (F.col("json_type") == "null") | (
        type_matches & F.col(field.name).isNotNull()
    )


def _json_type() -> Column:
    matches = (
        F.when(F.col("spark_type").startswith(prefix), name)
        for prefix, name in _JSON_TYPES.items()
    )
    return F.coalesce(*matches, F.lit("number"))


def _declared_type(data_type: DataType) -> str:
    if isinstance(data_type, ArrayType):
        return "array"
    return "number" if isinstance(data_type, NumericType) else "string"
