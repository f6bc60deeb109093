"""Unnesting of JSON columns into full records: one per array element or object key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def flatten(rows: DataFrame, column: str, path: str = "$", outer: bool = False) -> DataFrame:
    """Unnest the value at a JSON path of a JSON text column.

    Adds to each row: seq (number of the input row, in any order), key (of an
    object's member), index (of an array's element, from 0), path (of the
    element within the unnested value, as [0], name or ['odd name']), value (the
    element as JSON text) and this (the whole unnested value as JSON text).

    A missing, null, scalar or empty value, or a text that is not JSON, gives no row;
    with outer it gives one, with null key, index and value and an empty path.
    """
    held = rows.withColumn("seq", F.monotonically_increasing_id()).withColumn(
        "_at", F.try_variant_get(F.try_parse_json(column), path, "variant"))
    table = rows.sparkSession.tvf
    explode = table.variant_explode_outer if outer else table.variant_explode
    plain = F.col("_key").rlike(r"\A[A-Za-z0-9_]+\z")
    place = (F.when(F.col("_key").isNull() & F.col("_pos").isNull(), "")
             .when(F.col("_key").isNull(), F.concat(F.lit("["), "_pos", F.lit("]")))
             .when(plain, F.col("_key")).otherwise(F.concat(F.lit("['"), "_key", F.lit("']"))))
    return held.lateralJoin(explode(F.col("_at").outer()).toDF("_pos", "_key", "_value")).select(
        *rows.columns, "seq", F.col("_key").alias("key"), place.alias("path"),
        F.when(F.col("_key").isNull(), F.col("_pos")).cast("bigint").alias("index"),
        F.to_json("_value").alias("value"), F.to_json("_at").alias("this"))
