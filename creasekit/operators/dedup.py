"""First-loaded selection of raw documents per match.

A match can reach the raw table several times: the same file under two
paths, a file loaded twice outright, or a later re-issue.  The clean layer
keeps the first-loaded document of each match: earliest stg_modified_ts, then
smallest stg_file_name, then smallest stg_file_row_number.

Most matches have one raw row, which passes straight through; only documents of
repeated matches are compared.  They are aggregated instead of ranked over a
window: the aggregate combines map-side, so a match number that holds a large
share of the rows is reduced in every task before the shuffle and never lands
whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.json_fields import match_number
from ..schemas import LINEAGE_COLUMNS
from ..session import new_work_dir

LOAD_ORDER = ["stg_modified_ts", "stg_file_name", "stg_file_row_number"]


def with_match_number(raw: DataFrame) -> DataFrame:
    return raw.withColumn("match_type_number", match_number("info"))


ROOTS = ("meta", "info", "innings")


def repeated_matches(raw: DataFrame) -> DataFrame:
    """Match numbers with several raw rows, as `_match`.

    They are written to the shared work folder, so that a join knows their size and
    broadcasts them only while they are few.
    """
    keyed = raw if "match_type_number" in raw.columns else with_match_number(raw)
    path = f"{new_work_dir(raw.sparkSession, 'repeated-matches')}/rows.parquet"
    (keyed.groupBy(F.col("match_type_number").alias("_match")).count().where("count > 1")
     .select("_match").write.parquet(path))
    return raw.sparkSession.read.schema("_match bigint").parquet(path)


def kept_documents(raw: DataFrame, roots: tuple[str, ...] = ROOTS, repeated: DataFrame | None = None) -> DataFrame:
    """One raw row per match_type_number: its first-loaded document.

    Returns match_type_number, the lineage columns and the requested roots
    (only those are read and moved, so a build that needs info alone never
    reads innings).  Of identical first rows exactly one survives: the
    ordering struct leads with the load order and the content key, and rows
    equal on those are copies of the same document.  repeated may hold the
    result of repeated_matches, for callers that keep documents several times.
    """
    keyed = raw if "match_type_number" in raw.columns else with_match_number(raw)
    order = LOAD_ORDER + ["stg_file_hashkey"] + list(roots)
    repeated = repeated_matches(keyed) if repeated is None else repeated
    same = keyed["match_type_number"].eqNullSafe(repeated["_match"])
    alone = keyed.join(repeated, same, "left_anti").select("match_type_number", *order)
    best = (keyed.join(repeated, same, "left_semi").groupBy("match_type_number")
            .agg(F.min(F.struct(*order)).alias("_first")))
    return alone.unionByName(best.select("match_type_number", *[F.col(f"_first.{c}").alias(c) for c in order]))


def kept_keys(raw: DataFrame) -> DataFrame:
    """Per match_type_number, the load position of the kept row (no document text moved)."""
    keyed = with_match_number(raw).select("match_type_number", *LOAD_ORDER, "stg_file_hashkey")
    best = keyed.groupBy("match_type_number").agg(
        F.min(F.struct(*LOAD_ORDER, "stg_file_hashkey")).alias("_first"))
    return best.select(
        "match_type_number",
        *[F.col(f"_first.{c}").alias(f"kept_{c}") for c in LOAD_ORDER + ["stg_file_hashkey"]])


def duplicate_documents(raw: DataFrame) -> DataFrame:
    """Raw rows the clean layer skips because an earlier-loaded document of the match exists.

    Every row except one copy of the kept row is reported; identical copies
    give identical report rows.
    """
    keyed = with_match_number(raw).select(
        "match_type_number", *LINEAGE_COLUMNS,
        F.from_json("meta", "revision string").getField("revision").try_cast("bigint").alias("revision"))
    kept = kept_keys(raw)
    joined = keyed.join(kept, keyed["match_type_number"].eqNullSafe(kept["match_type_number"]))
    is_kept_pos = ((F.col("stg_modified_ts") == F.col("kept_stg_modified_ts"))
                   & (F.col("stg_file_name") == F.col("kept_stg_file_name"))
                   & (F.col("stg_file_row_number") == F.col("kept_stg_file_row_number"))
                   & (F.col("stg_file_hashkey") == F.col("kept_stg_file_hashkey")))
    # Rows at the kept position: all but one are duplicates of the kept row.
    numbered = joined.withColumn("_at_kept", is_kept_pos)
    at_kept = (numbered.where("_at_kept")
               .groupBy(keyed["match_type_number"], *LINEAGE_COLUMNS, "revision",
                        "kept_stg_file_name", "kept_stg_file_row_number", "kept_stg_file_hashkey")
               .agg(F.count(F.lit(1)).alias("_n"))
               .where("_n > 1")
               .withColumn("_copy", F.explode(F.sequence(F.lit(2), F.col("_n"))))
               .drop("_n", "_copy"))
    others = numbered.where(~F.col("_at_kept")).select(
        keyed["match_type_number"], *LINEAGE_COLUMNS, "revision",
        "kept_stg_file_name", "kept_stg_file_row_number", "kept_stg_file_hashkey")
    return others.unionByName(at_kept).select(
        "match_type_number", "stg_file_name", "stg_file_row_number", "stg_file_hashkey", "revision",
        F.col("kept_stg_file_name").alias("kept_file_name"),
        F.col("kept_stg_file_row_number").alias("kept_row_number"),
        (F.col("stg_file_hashkey") == F.col("kept_stg_file_hashkey")).alias("same_content"))
