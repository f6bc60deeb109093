"""Re-issued documents: upsert by revision and field-level differences.

A corrected document of a match carries a higher meta.revision and the same
info.match_type_number.  The winner per match is chosen with one aggregate
(map-side combined, so a match with many copies never gathers in one task),
and replacing a match's clean rows is an anti join plus an append.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.json_fields import as_bigint, as_date, match_number, parse_meta
from ..operators.dedup import kept_documents, with_match_number
from ..schemas import LINEAGE_COLUMNS


def latest_revision(rows: DataFrame) -> DataFrame:
    """Per match, the raw row with the highest revision (NULL lowest), then the latest file."""
    c = rows.select(match_number("info").alias("match_type_number"), "meta", *LINEAGE_COLUMNS,
                    as_bigint(parse_meta("meta")["revision"]).alias("revision"))
    order = F.struct(F.col("revision").isNotNull().alias("_has"), F.coalesce("revision", F.lit(0)),
                     "stg_modified_ts", "stg_file_name", "stg_file_row_number")
    best = c.groupBy("match_type_number").agg(
        F.max(F.struct(order.alias("_o"), "revision", F.col("meta"), "stg_file_name",
                       "stg_file_row_number", "stg_file_hashkey")).alias("_w"),
        F.countDistinct("stg_file_hashkey").alias("versions"))
    return best.select(
        "match_type_number", F.col("_w.revision").alias("revision"),
        as_date(parse_meta(F.col("_w.meta"))["created"]).alias("created"),
        F.col("_w.stg_file_name").alias("stg_file_name"),
        F.col("_w.stg_file_row_number").alias("stg_file_row_number"),
        F.col("_w.stg_file_hashkey").alias("stg_file_hashkey"), "versions")


def changed_documents(rows: DataFrame, latest: DataFrame, matches: DataFrame) -> DataFrame:
    """The winning documents that the clean match table does not hold yet, one per match.

    These are re-issues of cleaned matches and documents of matches never cleaned.
    Only their texts are moved; every other document is passed over by its keys.
    """
    position = ["stg_file_name", "stg_file_row_number", "stg_file_hashkey"]
    key = ["match_type_number", *position]
    changed = latest.select(*key).join(matches.select(*key), key, "left_anti")
    found = with_match_number(rows).join(changed, key, "left_semi")
    return found.select("match_type_number", *rows.columns).dropDuplicates(["match_type_number"])


def with_replaced(table: DataFrame, changed: DataFrame, new_rows: DataFrame, key: str = "match_type_number") -> DataFrame:
    """The table with all rows of the changed matches replaced by new_rows."""
    gone = changed.select(F.col("match_type_number").alias(key))
    return table.join(gone, key, "left_anti").unionByName(new_rows.select(*table.columns))


def revision_field_diff(raw: DataFrame, new_rows: DataFrame) -> DataFrame:
    """Top-level fields of meta and info that a re-issue changed against the first-loaded version.

    One row per (match, re-issued document, field) whose JSON value differs,
    with both values as JSON text; innings is compared as one field.
    """
    rows = raw.unionByName(new_rows)
    first = kept_documents(rows).select(
        "match_type_number", F.col("stg_file_hashkey").alias("first_hashkey"),
        F.col("meta").alias("m0"), F.col("info").alias("i0"), F.col("innings").alias("n0"))
    later = rows.select("*", match_number("info").alias("match_type_number")) \
        .join(first, "match_type_number") \
        .where(F.col("stg_file_hashkey") != F.col("first_hashkey"))

    def fields(root: str, new_col: str, old_col: str) -> DataFrame:
        new = F.from_json(new_col, "map<string, string>")
        old = F.from_json(old_col, "map<string, string>")
        keys = F.array_union(F.coalesce(F.map_keys(new), F.array().cast("array<string>")),
                             F.coalesce(F.map_keys(old), F.array().cast("array<string>")))
        return later.select(
            "match_type_number", "stg_file_name", "stg_file_row_number",
            F.lit(root).alias("root"), new.alias("_n"), old.alias("_o"),
            F.explode(keys).alias("field")).select(
            "match_type_number", "stg_file_name", "stg_file_row_number", "root", "field",
            F.col("_o")[F.col("field")].alias("first_value"),
            F.col("_n")[F.col("field")].alias("new_value"))

    meta_diff = fields("meta", "meta", "m0")
    info_diff = fields("info", "info", "i0")
    innings_diff = later.select(
        "match_type_number", "stg_file_name", "stg_file_row_number", F.lit("innings").alias("root"),
        F.lit("innings").alias("field"), F.lit(None).cast("string").alias("first_value"),
        F.lit(None).cast("string").alias("new_value"),
        (F.from_json("innings", "variant").cast("string")
         != F.from_json("n0", "variant").cast("string")).alias("_changed")) \
        .where("_changed").drop("_changed")
    both = meta_diff.unionByName(info_diff)
    changed = both.where(~F.col("first_value").eqNullSafe(F.col("new_value")))
    return changed.unionByName(innings_diff)
