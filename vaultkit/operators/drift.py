"""Which fields the change records carry, against the columns that the source tables declare."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultkit.model import SOURCE_TABLES
from vaultkit.operators.changes import META_FIELDS, is_json_object, source_records


def _json_type(value: F.Column) -> F.Column:
    kind = F.coalesce(F.schema_of_variant(value), F.lit("VOID"))
    return (F.when(kind == "VOID", "null").when(kind == "STRING", "string").when(kind == "BOOLEAN", "boolean")
            .when(kind.startswith("OBJECT"), "object").when(kind.startswith("ARRAY"), "array").otherwise("number"))


def schema_drift(log: DataFrame) -> DataFrame:
    """Every field of every change topic with its JSON types, how many records have it, and since when.

    An expected field that some records lack has a row of type 'missing' for them. Values that are no
    JSON object are left out; of a name repeated in one object, the last value counts.
    """
    names = lambda t: F.array(*[F.lit(n) for n in (*[c.name for c in t.columns], *META_FIELDS)])
    declared = F.create_map(*[part for t in SOURCE_TABLES for part in (F.lit(t.name), names(t))])
    records = (source_records(log).filter(is_json_object(F.col("value")))
               .select(F.substring_index("topic", ".", -1).alias("table_name"), "ingested_at",
                       F.try_variant_get(F.try_parse_json("value"), "$", "map<string,variant>").alias("row"))
               .withColumn("declared", F.element_at(declared, F.col("table_name"))))
    found = F.transform(F.map_entries("row"), lambda e: F.struct(e["key"].alias("field"), _json_type(e["value"]).alias("json_type")))
    lacking = F.transform(F.array_except("declared", F.map_keys("row")),
                          lambda n: F.struct(n.alias("field"), F.lit("missing").alias("json_type")))
    fields = records.select("table_name", "ingested_at", "declared", F.explode(F.concat(found, lacking)).alias("f"))
    return (fields.groupBy("table_name", "f.field", "f.json_type", F.array_contains("declared", F.col("f.field")).alias("expected"))
            .agg(F.count(F.lit(1)).alias("records"), F.min("ingested_at").alias("first_seen"), F.max("ingested_at").alias("last_seen")))
