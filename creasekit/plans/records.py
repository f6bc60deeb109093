"""Player, event and venue records over the clean tables, each ball counted once.

Balls and wicket entries are first reduced to one row per match and player;
only these rows meet the match table, which tells the fielding side.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.json_fields import as_bigint
from .analytics import BOWLER_WICKET_KINDS, match_scorecard

# What a team's match is worth in a points table; a defeat gives nothing.
POINTS_WON, POINTS_SHARED = 2, 1
ALL_OUT = 10


def _count_if(c: Column) -> Column:
    return F.count_if(c).cast("bigint")


def _with_match(df: DataFrame, matches: DataFrame, *columns: str) -> DataFrame:
    """df with columns of its match; rows of an unknown match keep nulls."""
    m = matches.select(F.col("match_type_number").alias("_match"), *columns)
    return df.join(m, df["match_type_number"].eqNullSafe(m["_match"]), "left").drop("_match")


def _other_team(team: str = "team_name") -> Column:
    """The match's other team, null unless `team` is exactly one of the two."""
    first, second, t = F.col("first_team"), F.col("second_team"), F.col(team)
    return (F.when(t.eqNullSafe(first) & ~t.eqNullSafe(second), second)
            .when(t.eqNullSafe(second) & ~t.eqNullSafe(first), first))


def _summed(parts: list[DataFrame], keys: list[str], measures: list[str]) -> DataFrame:
    """Parts that each hold some measures, added up by key; an absent measure counts 0."""
    every = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    return every.groupBy(*keys).agg(*[F.coalesce(F.sum(m), F.lit(0)).cast("bigint").alias(m) for m in measures])


def _batting() -> list[Column]:
    return [F.sum("runs_batter").alias("runs"), _count_if(F.col("wides") == 0).alias("balls_faced"),
            _count_if(F.col("runs_batter") == 4).alias("fours"), _count_if(F.col("runs_batter") == 6).alias("sixes")]


def batter_bowler_matchups(matches: DataFrame, per_ball: DataFrame, wickets: DataFrame) -> DataFrame:
    """Balls, runs, boundaries and dismissals of each batter against each bowler they met."""
    keys = ["match_type_number", "team_name", "batter", "bowler"]
    met = F.col("batter").isNotNull() & F.col("bowler").isNotNull()
    credited = F.col("kind").isin(*BOWLER_WICKET_KINDS) & (F.col("player_out") == F.col("batter"))
    measures = ["balls_faced", "runs", "fours", "sixes", "dismissals"]
    per_match = _summed([per_ball.where(met).groupBy(*keys).agg(*_batting()),
                         wickets.where(met & credited).groupBy(*keys).agg(F.count("*").alias("dismissals"))],
                        keys, measures)
    return (_with_match(per_match, matches, "first_team", "second_team")
            .groupBy(F.col("team_name").alias("batting_team"), "batter", _other_team().alias("bowling_team"), "bowler")
            .agg(*[F.sum(m).alias(m) for m in measures]))


def fielding_summary(matches: DataFrame, wickets: DataFrame) -> DataFrame:
    """Catches, stumpings and run-outs per fielding side and player.

    Each player counts once for an entry that names them; a bowler's own catch counts for the bowler.
    """
    kind = F.col("kind")
    named = F.from_json("fielders", "array<struct<name: string>>")["name"]
    fielders = (F.when(kind == "caught and bowled", F.array("bowler"))
                .when(kind.isin("caught", "stumped", "run out"), F.array_distinct(named)))
    per_match = (wickets.select("match_type_number", "team_name", "kind", F.explode(fielders).alias("fielder"))
                 .where(F.col("fielder").isNotNull())
                 .groupBy("match_type_number", "team_name", "fielder")
                 .agg(_count_if(kind.isin("caught", "caught and bowled")).alias("catches"),
                      _count_if(kind == "stumped").alias("stumpings"), _count_if(kind == "run out").alias("run_outs")))
    return (_with_match(per_match, matches, "first_team", "second_team")
            .groupBy(_other_team().alias("team_name"), "fielder")
            .agg(*[F.sum(m).alias(m) for m in ("catches", "stumpings", "run_outs")]))


def player_career_by_match_type(matches: DataFrame, per_ball: DataFrame, wickets: DataFrame) -> DataFrame:
    """Batting and bowling record of each player (a name within a team) per match type."""
    def per_match(df: DataFrame, player: str, bowls: bool, *measures: Column) -> DataFrame:
        return (df.where(F.col(player).isNotNull())
                .groupBy("match_type_number", "team_name", F.col(player).alias("player_name"), F.lit(bowls).alias("bowls"))
                .agg(*measures))

    innings = (per_ball.where(F.col("batter").isNotNull())
               .groupBy("match_type_number", "innings_no", "team_name", "batter").agg(*_batting()))
    legal = (F.col("wides") == 0) & (F.col("noballs") == 0)
    sums = ["runs", "balls_faced", "fours", "sixes", "outs", "balls_bowled", "runs_conceded", "wickets"]
    parts = [
        per_match(innings, "batter", False, *[F.sum(m).alias(m) for m in sums[:4]], F.max("runs").alias("highest_score")),
        per_match(wickets, "player_out", False, F.count("*").alias("outs")),
        per_match(per_ball, "bowler", True, _count_if(legal).alias("balls_bowled"),
                  F.sum(F.col("runs_batter") + F.col("wides") + F.col("noballs")).alias("runs_conceded")),
        per_match(wickets, "bowler", True, _count_if(F.col("kind").isin(*BOWLER_WICKET_KINDS)).alias("wickets")),
    ]
    every = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    player = ["team_name", "player_name", "match_type"]
    sides = _with_match(every, matches, "match_type", "first_team", "second_team").withColumn(
        "team_name", F.when(F.col("bowls"), _other_team()).otherwise(F.col("team_name")))
    totals = [F.coalesce(F.sum(m), F.lit(0)).cast("bigint").alias(m) for m in sums]
    best = F.coalesce(F.max("highest_score"), F.lit(0)).cast("bigint").alias("highest_score")
    career = (sides.groupBy("match_type_number", *player).agg(*totals, best)
              .groupBy(*player).agg(F.count("*").alias("matches"), *totals, best))
    return career.select(
        *player, "matches", *sums[:5], "highest_score",
        F.when(F.col("outs") > 0, F.col("runs") / F.col("outs")).alias("batting_average"), *sums[5:],
        F.when(F.col("balls_bowled") > 0, F.col("runs_conceded") * 6 / F.col("balls_bowled")).alias("economy"))


def venue_toss_bias(matches: DataFrame) -> DataFrame:
    """Share of decided matches that the toss winner won, per ground and toss decision."""
    decided = F.col("match_result") == "Result Declared"
    return (matches.where(F.col("venue").isNotNull())
            .groupBy(F.col("venue").alias("venue_name"), F.coalesce("city", F.lit("NA")).alias("city"), "toss_decision")
            .agg(F.count("*").alias("matches"), _count_if(decided).alias("decided"),
                 _count_if(decided & (F.col("winner") == F.col("toss_winner"))).alias("toss_winner_won"))
            .withColumn("share", F.when(F.col("decided") > 0, F.col("toss_winner_won") / F.col("decided"))))


def event_standings(matches: DataFrame, per_ball: DataFrame, wickets: DataFrame) -> DataFrame:
    """Points table of every event, season, match type and gender, with net run rate and position.

    A side that lost all its wickets is taken to have batted its full overs.
    """
    table = ["event_name", "season", "match_type", "gender"]
    events = matches.where(F.col("event_name").isNotNull())
    full = as_bigint("overs") * 6
    rated = F.col("match_result").isin("Result Declared", "Tie") & full.isNotNull()
    innings = _with_match(match_scorecard(per_ball, wickets).select("match_type_number", "team_name", "runs", "wickets", "legal_balls"),
                          events.where(rated), "first_team", "second_team", "overs")
    balls = F.when(F.col("wickets") >= ALL_OUT, full).otherwise(F.col("legal_balls"))
    scores = innings.groupBy("match_type_number").agg(*[
        F.sum(F.when(F.col("team_name") == F.col(team), value)).alias(f"{name}_{team}")
        for team in ("first_team", "second_team") for name, value in (("runs", F.col("runs")), ("balls", balls))])

    def side(team: str, other: str) -> Column:
        return F.struct(F.col(team).alias("team_name"), F.col(other).alias("other"),
                        F.col(f"runs_{team}").alias("runs"), F.col(f"balls_{team}").alias("balls"),
                        F.col(f"runs_{other}").alias("runs_against"), F.col(f"balls_{other}").alias("balls_against"))

    sides = F.array(side("first_team", "second_team"), side("second_team", "first_team"))
    rows = (_with_match(events, scores, *[c for c in scores.columns if c != "match_type_number"])
            .select(*table, "winner", "match_result", F.inline(sides)))

    def rate(runs: str, balls: str) -> Column:
        return F.when(F.sum(balls) > 0, F.coalesce(F.sum(runs), F.lit(0)) * 6 / F.sum(balls))

    teams = rows.groupBy(*table, "team_name").agg(
        F.count("*").alias("played"), _count_if(F.col("winner") == F.col("team_name")).alias("won"),
        _count_if(F.col("winner") == F.col("other")).alias("lost"), _count_if(F.col("match_result") == "Tie").alias("tied"),
        _count_if(F.col("match_result") == "No Result").alias("no_result"),
        _count_if(F.col("match_result") == "draw").alias("drawn"),
        (rate("runs", "balls") - rate("runs_against", "balls_against")).alias("net_run_rate"))
    points = POINTS_WON * F.col("won") + POINTS_SHARED * (F.col("tied") + F.col("no_result") + F.col("drawn"))
    order = Window.partitionBy(*table).orderBy(F.desc("points"), F.round("net_run_rate", 6).desc_nulls_last())
    return (teams.withColumn("points", points.cast("bigint")).withColumn("position", F.rank().over(order).cast("bigint"))
            .select(*table, "team_name", "played", "won", "lost", "tied", "no_result", "drawn", "points",
                    "net_run_rate", "position"))
