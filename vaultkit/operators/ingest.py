"""Extract loading: text lines to typed, de-duplicated source rows.

Every field is parsed by its declared kind (see ``vaultkit.functions.parsing``);
a line is accepted when no field fails. Rejected fields are kept as rows
(table, line, column, reason, raw value). Of the accepted lines, the lowest
line number per business key wins; order items have no key and keep every line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vaultkit.functions.parsing import NULL_REQUIRED, blank_to_null, parse_extract_value
from vaultkit.model import SourceTable


def _required(table: SourceTable, name: str) -> bool:
    c = table.column(name)
    return c.required or name == table.serial or name == table.business_key


def conform_extract(raw: DataFrame, table: SourceTable) -> DataFrame:
    """Typed columns plus ``rejects``: the failing fields of each line (empty when accepted).

    Typed values are projected first; the checks then compare each raw field
    with its typed column, so no parse expression is written twice.
    """
    raw_struct = F.struct(*[F.col(c.name).cast("string").alias(c.name) for c in table.columns])
    typed_cols = [parse_extract_value(F.col(c.name).cast("string"), c)[0].cast(c.spark_type)
                  .alias(c.name) for c in table.columns]
    step1 = raw.select(F.col("line_no").cast("bigint").alias("line_no"),
                       raw_struct.alias("_raw"), *typed_cols)
    failures = []
    for c in table.columns:
        raw_c = F.col("_raw").getField(c.name)
        present = blank_to_null(raw_c).isNotNull()
        if c.kind == "text":
            err = (F.when(F.length(raw_c) > c.width, F.lit("too_long")) if c.width
                   else F.lit(None).cast("string"))
        else:
            err = F.when(present & F.col(c.name).isNull(), F.lit("bad_type"))
        if _required(table, c.name):
            err = F.when(~present, F.lit(NULL_REQUIRED)).otherwise(err)
        failures.append(F.when(err.isNotNull(), F.struct(
            F.lit(c.name).alias("column_name"), err.alias("reason"),
            blank_to_null(raw_c).alias("value"))))
    rejects = F.filter(F.array(*failures), lambda x: x.isNotNull())
    return step1.select("line_no", *[c.name for c in table.columns], rejects.alias("rejects"))


def accepted_lines(conformed: DataFrame) -> DataFrame:
    return conformed.filter(F.size("rejects") == 0).drop("rejects")


def reject_rows(conformed: DataFrame, table: SourceTable) -> DataFrame:
    """One row per failing field: table_name, line_no, column_name, reason, value."""
    return (conformed.filter(F.size("rejects") > 0)
            .select("line_no", F.explode("rejects").alias("r"))
            .select(F.lit(table.extract_name).alias("table_name"), "line_no",
                    "r.column_name", "r.reason", "r.value"))


def first_line_per_key(accepted: DataFrame, key: str | None) -> DataFrame:
    """Keep the lowest line_no per key (insert-if-absent in file order).

    Each task drops later lines before lines travel, so a key that comes very often costs little.
    """
    if key is None:
        return accepted
    place = F.rank().over(Window.partitionBy(key).orderBy("line_no"))
    return (accepted.dropna(subset=[key, "line_no"]).withColumn("_place", place)
            .filter(F.col("_place") == 1).drop("_place"))


def ingest(raw: DataFrame, table: SourceTable) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(typed rows with line_no, rejected fields, conformed lines) for one extract."""
    conformed = conform_extract(raw, table)
    rows = first_line_per_key(accepted_lines(conformed), table.business_key)
    return rows, reject_rows(conformed, table), conformed


def key_violations(raw: DataFrame, table: SourceTable) -> DataFrame:
    """Lines whose business key is NULL or shared with another line of the extract."""
    key = table.business_key
    c = table.column(key)
    typed, _ = parse_extract_value(F.col(key).cast("string"), c)
    cleaned = F.lower(blank_to_null(F.col(key))) if c.kind == "uuid" else blank_to_null(F.col(key))
    keyed = raw.select(F.col("line_no").cast("bigint").alias("line_no"), cleaned.alias("business_key"))
    dup_keys = (keyed.filter(F.col("business_key").isNotNull()).groupBy("business_key")
                .agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > 1).select("business_key"))
    nulls = keyed.filter(F.col("business_key").isNull()).withColumn("violation", F.lit("null_key"))
    dups = keyed.join(dup_keys, "business_key", "left_semi").withColumn("violation", F.lit("duplicate_key"))
    return (nulls.unionByName(dups)
            .select(F.lit(table.extract_name).alias("table_name"), "line_no", "business_key", "violation"))
