"""Dimensions: calendar, team, player, venue, match type and officials.

Each build takes clean tables (or kept raw documents for officials) and
returns the dimension with ids 1..n in natural-key order.  The incremental
variants add unseen members after the current largest id and never touch
existing rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.json_fields import null_token, parse_info
from ..operators.keys import assign_ids, next_ids
from ..schemas import DATE_DIM, VENUE_DIM

# Natural key and id column of each keyed dimension.
DIM_KEYS = {
    "team_dim": (["team_name"], "team_id"),
    "player_dim": (["team_id", "player_name"], "player_id"),
    "venue_dim": (["venue_name", "city"], "venue_id"),
    "match_type_dim": (["match_type"], "match_type_id"),
    "referee_dim": (["referee_name"], "referee_id"),
}


def match_dates(matches: DataFrame) -> tuple[dt.date | None, dt.date | None]:
    """Earliest and latest event_date (one aggregate row brought to the driver)."""
    row = matches.agg(F.min("event_date"), F.max("event_date")).first()
    return row[0], row[1]


def date_dim(spark: SparkSession, start: dt.date | None, end: dt.date | None,
             first_id: int = 1) -> DataFrame:
    """One row per day from start to end inclusive; none when start > end or either is missing."""
    if start is None or end is None or start > end:
        return spark.createDataFrame([], DATE_DIM)
    days = (end - start).days + 1
    d = F.date_add(F.lit(start), F.col("id").cast("int"))
    dow = F.dayofweek(d)
    return (spark.range(days)
            .select((F.col("id") + first_id).alias("date_id"), d.alias("full_dt"))
            .select(
                "date_id", "full_dt",
                F.dayofmonth("full_dt").cast("bigint").alias("day"),
                F.month("full_dt").cast("bigint").alias("month"),
                F.year("full_dt").cast("bigint").alias("year"),
                F.quarter("full_dt").cast("bigint").alias("quarter"),
                F.dayofweek("full_dt").cast("bigint").alias("dayofweek"),
                F.dayofmonth("full_dt").cast("bigint").alias("dayofmonth"),
                F.dayofyear("full_dt").cast("bigint").alias("dayofyear"),
                F.left(F.date_format("full_dt", "EEEE"), F.lit(3)).alias("dayofweekname"),
                F.dayofweek("full_dt").isin(1, 7).alias("isweekend")))


def extend_date_dim(existing: DataFrame, matches: DataFrame) -> DataFrame:
    """Days needed to cover the matches' dates that the calendar lacks.

    The calendar stays one contiguous range: new days extend it before its
    first or after its last day, with ids continuing after the largest id.
    """
    spark = existing.sparkSession
    row = existing.agg(F.min("full_dt"), F.max("full_dt"), F.max("date_id")).first()
    lo, hi = match_dates(matches)
    if row[0] is None:
        return date_dim(spark, lo, hi)
    parts = []
    top = row[2]
    if lo is not None and lo < row[0]:
        before = date_dim(spark, lo, row[0] - dt.timedelta(days=1), first_id=top + 1)
        parts.append(before)
        top += (row[0] - lo).days
    if hi is not None and hi > row[1]:
        parts.append(date_dim(spark, row[1] + dt.timedelta(days=1), hi, first_id=top + 1))
    out = spark.createDataFrame([], DATE_DIM)
    for p in parts:
        out = out.unionByName(p)
    return out


def team_members(matches: DataFrame) -> DataFrame:
    names = matches.select(F.explode(F.array("first_team", "second_team")).alias("team_name"))
    return names.where(F.col("team_name").isNotNull()).distinct()


def team_dim(matches: DataFrame) -> DataFrame:
    return assign_ids(team_members(matches), ["team_name"], "team_id")


def player_members(players: DataFrame, teams: DataFrame) -> DataFrame:
    """Distinct (team_id, player_name, team_name) of squad rows whose country is a team."""
    # The planner broadcasts the team dimension when its measured size allows.
    joined = players.select("country", "player_name").join(
        teams.select("team_id", F.col("team_name").alias("country")), "country")
    return joined.select("team_id", "player_name", F.col("country").alias("team_name")).distinct()


def player_dim(players: DataFrame, teams: DataFrame) -> DataFrame:
    members = player_members(players, teams)
    return assign_ids(members, ["team_name", "player_name"], "player_id").select(
        "player_id", "team_id", "player_name")


def venue_members(matches: DataFrame) -> DataFrame:
    return (matches.where(F.col("venue").isNotNull())
            .select(F.col("venue").alias("venue_name"), F.coalesce("city", F.lit("NA")).alias("city"))
            .distinct())


def _venue_columns(keyed: DataFrame) -> DataFrame:
    cols = []
    for f in VENUE_DIM.fields:
        if f.name in keyed.columns:
            cols.append(F.col(f.name))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    return keyed.select(*cols)


def venue_dim(matches: DataFrame) -> DataFrame:
    return _venue_columns(assign_ids(venue_members(matches), ["venue_name", "city"], "venue_id"))


def match_type_members(matches: DataFrame) -> DataFrame:
    return matches.where(F.col("match_type").isNotNull()).select("match_type").distinct()


def match_type_dim(matches: DataFrame) -> DataFrame:
    return assign_ids(match_type_members(matches), ["match_type"], "match_type_id")


def referee_members(kept_raw: DataFrame) -> DataFrame:
    """Names in five official slots of each kept document, role dropped."""
    o = parse_info("info")["officials"]
    slots = F.array(F.get(o["match_referees"], 0), F.get(o["reserve_umpires"], 0),
                    F.get(o["tv_umpires"], 0), F.get(o["umpires"], 0), F.get(o["umpires"], 1))
    names = kept_raw.select(F.explode(slots).alias("referee_name"))
    return names.select(null_token("referee_name").alias("referee_name")) \
        .where(F.col("referee_name").isNotNull()).distinct()


def referee_dim(kept_raw: DataFrame) -> DataFrame:
    return assign_ids(referee_members(kept_raw), ["referee_name"], "referee_id")


def add_members(existing: DataFrame, members: DataFrame, dim: str) -> DataFrame:
    """New rows for a keyed dimension: unseen members with ids after the largest one."""
    keys, id_col = DIM_KEYS[dim]
    if dim == "player_dim":
        new = next_ids(members, existing, keys, ["team_name", "player_name"], id_col)
        return new.select("player_id", "team_id", "player_name")
    new = next_ids(members, existing, keys, keys, id_col)
    if dim == "venue_dim":
        return _venue_columns(new)
    return new.select(id_col, *keys)
