"""Clean layer: typed match, player and delivery tables from raw documents.

All functions take raw rows (meta, info, innings as JSON text plus lineage)
and are narrow transformations: one from_json per root and generators that
unnest arrays and maps.  None of them shuffles; callers pass the kept
documents (operators.dedup.kept_documents) or any raw rows they choose.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.json_fields import (EXTRA_TYPES, as_bigint, as_date, match_number, null_token,
                                     parse_info, parse_innings)
from ..schemas import LINEAGE_COLUMNS


def _match_number(raw: DataFrame):
    """The document's match number: the column when present, else read from info."""
    if "match_type_number" in raw.columns:
        return F.col("match_type_number")
    return match_number("info").alias("match_type_number")


def match_detail(raw: DataFrame) -> DataFrame:
    """One typed row per raw document (match_detail_clean's columns)."""
    i = F.col("_i")
    text = null_token
    event_date = as_date(text(F.get(i["dates"], 0)))
    result = text(i["outcome"]["result"])
    winner = text(i["outcome"]["winner"])
    stage = F.coalesce(text(i["event"]["match_number"]), text(i["event"]["stage"]), F.lit("NA"))
    return (raw.select(_match_number(raw), parse_info("info").alias("_i"), *LINEAGE_COLUMNS)
            .select(
                "match_type_number",
                text(i["event"]["name"]).alias("event_name"),
                stage.alias("match_stage"),
                event_date.alias("event_date"),
                F.year(event_date).cast("bigint").alias("event_year"),
                F.month(event_date).cast("bigint").alias("event_month"),
                F.dayofmonth(event_date).cast("bigint").alias("event_day"),
                text(i["match_type"]).alias("match_type"),
                text(i["season"]).alias("season"),
                text(i["team_type"]).alias("team_type"),
                text(i["overs"]).alias("overs"),
                text(i["city"]).alias("city"),
                text(i["venue"]).alias("venue"),
                text(i["gender"]).alias("gender"),
                text(F.get(i["teams"], 0)).alias("first_team"),
                text(F.get(i["teams"], 1)).alias("second_team"),
                F.when(winner.isNotNull(), F.lit("Result Declared"))
                 .when(result == "tie", F.lit("Tie"))
                 .when(result == "no result", F.lit("No Result"))
                 .otherwise(result).alias("match_result"),
                F.coalesce(winner, F.lit("NA")).alias("winner"),
                text(i["toss"]["winner"]).alias("toss_winner"),
                F.initcap(text(i["toss"]["decision"])).alias("toss_decision"),
                *LINEAGE_COLUMNS))


def players(raw: DataFrame, lineage: bool = True) -> DataFrame:
    """One row per (match, squad key, listed name); non-text elements give no row."""
    keep = LINEAGE_COLUMNS if lineage else []
    squads = raw.select(_match_number(raw), parse_info("info")["players"].alias("_p"), *keep)
    teams = squads.select("match_type_number", F.explode("_p").alias("country", "_names"), *keep)
    names = teams.select("match_type_number", "country", F.explode("_names").alias("_e"), *keep)
    return (names.where(F.schema_of_variant("_e") == "STRING")
            .select("match_type_number", "country",
                    F.variant_get("_e", "$", "string").alias("player_name"), *keep))


def balls(raw: DataFrame, lineage: bool = False) -> DataFrame:
    """One row per delivery object with its 1-based innings, over and ball positions.

    Keeps the parsed delivery struct in `_d` for callers that fan it out.
    """
    keep = LINEAGE_COLUMNS if lineage else []
    inn = raw.select(_match_number(raw), F.posexplode(parse_innings("innings")).alias("_ip", "_inn"), *keep)
    ovs = inn.select("match_type_number", (F.col("_ip") + 1).alias("innings_no"),
                     F.col("_inn.team").alias("team_name"),
                     F.posexplode("_inn.overs").alias("_op", "_ov"), *keep)
    dels = ovs.select("match_type_number", "innings_no", "team_name",
                      (F.col("_op") + 1).alias("over_no"),
                      as_bigint(F.col("_ov.over")).alias("_stored_over"),
                      F.posexplode("_ov.deliveries").alias("_bp", "_d"), *keep)
    return dels.select("match_type_number", "innings_no", "over_no",
                       (F.col("_bp") + 1).alias("ball_no"), "_stored_over", "team_name", "_d", *keep)


def deliveries(raw: DataFrame, over_base: int = 1) -> DataFrame:
    """delivery_clean_tbl rows: each ball times its extra types times its wickets.

    A ball with e extra types and w wickets gives max(e,1) * max(w,1) rows;
    `over` is the stored over plus over_base (1 by default).
    """
    b = balls(raw, lineage=True)
    d = F.col("_d")
    base = b.select(
        "match_type_number", "team_name",
        (F.col("_stored_over") + F.lit(over_base)).alias("over"),
        d["bowler"].alias("bowler"), d["batter"].alias("batter"),
        d["non_striker"].alias("non_striker"),
        d["runs"]["batter"].alias("runs"), d["runs"]["extras"].alias("extras"),
        d["runs"]["total"].alias("total"),
        d["extras"].alias("_x"), d["wickets"].alias("_w"), *LINEAGE_COLUMNS)
    with_extras = base.select("*", F.explode_outer("_x").alias("extra_type", "_xv"))
    with_wkts = with_extras.select("*", F.explode_outer("_w").alias("_wk"))
    return with_wkts.select(
        "match_type_number", "team_name", "over", "bowler", "batter", "non_striker",
        "runs", "extras", "total", "extra_type", as_bigint("_xv").alias("extra_runs"),
        F.col("_wk.player_out").alias("player_out"), F.col("_wk.kind").alias("player_out_kind"),
        F.col("_wk.fielders").alias("player_out_fielders"), *LINEAGE_COLUMNS)


def deliveries_per_ball(raw: DataFrame) -> DataFrame:
    """One row per ball bowled, counting each ball once, extras split by type."""
    b = balls(raw)
    d = F.col("_d")

    def extra(k: str):
        return F.coalesce(as_bigint(d["extras"][k]), F.lit(0)).alias(k)

    return b.select(
        "match_type_number", "innings_no", "over_no", "ball_no",
        (F.col("_stored_over") + 1).alias("over"), "team_name",
        d["bowler"].alias("bowler"), d["batter"].alias("batter"), d["non_striker"].alias("non_striker"),
        as_bigint(d["runs"]["batter"]).alias("runs_batter"),
        as_bigint(d["runs"]["extras"]).alias("runs_extras"),
        as_bigint(d["runs"]["total"]).alias("runs_total"),
        *[extra(k) for k in EXTRA_TYPES],
        F.coalesce(F.array_size(d["wickets"]), F.lit(0)).cast("bigint").alias("wickets"))


def wicket_entries(raw: DataFrame) -> DataFrame:
    """One row per wicket entry of every ball, with the ball's position, batter and bowler."""
    b = balls(raw)
    return (b.select("match_type_number", "innings_no", "over_no", "ball_no", "team_name",
                     F.col("_d.batter").alias("batter"), F.col("_d.bowler").alias("bowler"),
                     F.explode("_d.wickets").alias("_wk"))
            .select("match_type_number", "innings_no", "over_no", "ball_no", "team_name", "batter", "bowler",
                    F.col("_wk.player_out").alias("player_out"), F.col("_wk.kind").alias("kind"),
                    F.col("_wk.fielders").alias("fielders")))
