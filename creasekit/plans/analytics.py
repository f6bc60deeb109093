"""Analytical reports over the clean tables and the star schema.

Every report is grouped work over ball- or match-grain tables: aggregates
combine map-side before their shuffle, and ball-grain rows are reduced to
match grain before they meet another table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.json_fields import OFFICIAL_ROLES, null_token, parse_info

# Dismissal kinds credited to the bowler.
BOWLER_WICKET_KINDS = ["bowled", "caught", "lbw", "stumped", "caught and bowled", "hit wicket"]


def sixes_by_venue(delivery_fact: DataFrame, match_fact: DataFrame, venues: DataFrame) -> DataFrame:
    """Sixes per venue name, most first; matches absent from the match fact drop."""
    per_match = (delivery_fact.where(F.col("runs") == 6)
                 .groupBy("match_id").agg(F.count(F.lit(1)).alias("n")))
    joined = (per_match.join(match_fact.select("match_id", "venue_id"), "match_id")
              .join(venues.select("venue_id", "venue_name"), "venue_id"))
    return (joined.groupBy("venue_name").agg(F.sum("n").cast("bigint").alias("sixes"))
            .orderBy(F.col("sixes").desc(), F.asc_nulls_last("venue_name")))


def named_matches(match_fact: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """match_fact with its ids replaced by the names they stand for."""
    def named(df: DataFrame, id_col: str, dim: str, key: str, **columns: str) -> DataFrame:
        d = dims[dim].select(F.col(key).alias(id_col), *[F.col(c).alias(name) for name, c in columns.items()])
        return df.join(d, id_col, "left")

    m = named(match_fact, "date_id", "date_dim", "date_id", match_date="full_dt")
    m = named(m, "match_type_id", "match_type_dim", "match_type_id", match_type="match_type")
    for role, id_col in (("team_a", "team_a_id"), ("team_b", "team_b_id"), ("toss_winner", "toss_winner_team_id"),
                         ("winner", "winner_team_id")):
        m = named(m, id_col, "team_dim", "team_id", **{role: "team_name"})
    m = named(m, "venue_id", "venue_dim", "venue_id", venue_name="venue_name", city="city")
    m = named(m, "referee_id", "referee_dim", "referee_id", referee_name="referee_name")
    return m.select("match_id", "match_date", "match_type", "team_a", "team_b", "venue_name", "city", "referee_name",
                    "toss_winner", "winner", "total_score_by_team_a", "total_score_by_team_b")


def batter_runs(deliveries: DataFrame, match: int) -> DataFrame:
    """Runs per team and batter in one match, from the fanned-out clean rows."""
    return (deliveries.where(F.col("match_type_number") == match)
            .groupBy("team_name", "batter")
            .agg(F.sum(F.col("runs").try_cast("bigint")).alias("runs"))
            .orderBy(F.asc_nulls_last("team_name"), F.asc_nulls_last("batter")))


def team_totals(deliveries: DataFrame, match: int) -> DataFrame:
    """sum(runs) + sum(extra_runs) per team in one match; NULL when a team has no extra runs."""
    return (deliveries.where(F.col("match_type_number") == match)
            .groupBy("team_name")
            .agg((F.sum(F.col("runs").try_cast("bigint")) + F.sum("extra_runs")).alias("total"))
            .orderBy(F.asc_nulls_last("team_name")))


def match_scorecard(per_ball: DataFrame, wickets: DataFrame) -> DataFrame:
    """Innings summary per match: runs, wickets (retired hurt excluded), legal balls, extras."""
    legal = (F.col("wides") == 0) & (F.col("noballs") == 0)
    inn = per_ball.groupBy("match_type_number", "innings_no").agg(
        F.first("team_name", ignorenulls=False).alias("team_name"),
        F.sum("runs_total").alias("runs"),
        F.sum(F.when(legal, 1).otherwise(0)).cast("bigint").alias("legal_balls"),
        F.sum("runs_extras").alias("extras"))
    wk = (wickets.where(F.col("kind").isNull() | (F.col("kind") != "retired hurt"))
          .groupBy("match_type_number", "innings_no").agg(F.count(F.lit(1)).alias("wickets")))
    out = inn.join(wk, ["match_type_number", "innings_no"], "left")
    return out.select(
        "match_type_number", "innings_no", "team_name", "runs",
        F.coalesce("wickets", F.lit(0)).cast("bigint").alias("wickets"), "legal_balls", "extras",
        F.concat_ws(".", (F.col("legal_balls") / 6).cast("bigint").cast("string"),
                    (F.col("legal_balls") % 6).cast("string")).alias("overs_text"))


def venue_first_innings_average(matches: DataFrame, per_ball: DataFrame) -> DataFrame:
    first = (per_ball.where(F.col("innings_no") == 1)
             .groupBy("match_type_number").agg(F.sum("runs_total").alias("total")))
    m = matches.select("match_type_number", F.col("venue").alias("venue_name"),
                       F.coalesce("city", F.lit("NA")).alias("city"), "match_type")
    return (m.join(first, "match_type_number")
            .groupBy("venue_name", "city", "match_type")
            .agg(F.count(F.lit(1)).alias("innings"),
                 F.avg("total").cast("double").alias("average_total"),
                 F.max("total").alias("highest_total")))


def dismissal_kinds_by_season(matches: DataFrame, wickets: DataFrame) -> DataFrame:
    per_match = wickets.groupBy("match_type_number", "kind").agg(F.count(F.lit(1)).alias("n"))
    return (per_match.join(matches.select("match_type_number", "season", "match_type"),
                           "match_type_number")
            .groupBy("season", "match_type", "kind")
            .agg(F.sum("n").cast("bigint").alias("dismissals")))


def officials_workload(kept_raw: DataFrame) -> DataFrame:
    """Matches per (official, role), reading every listed official of every role."""
    o = parse_info("info")["officials"]
    roles = F.array(*[F.struct(F.lit(r).alias("role"), o[r].alias("names")) for r in OFFICIAL_ROLES])
    per_role = kept_raw.select("match_type_number", F.explode(roles).alias("_r"))
    names = per_role.select("match_type_number", F.col("_r.role").alias("role"),
                            F.explode("_r.names").alias("official"))
    return (names.select("match_type_number", "role", null_token("official").alias("official"))
            .where(F.col("official").isNotNull())
            .groupBy("official", "role")
            .agg(F.countDistinct("match_type_number").alias("matches")))


def distinct_batters_by_season_approx(matches: DataFrame, per_ball: DataFrame,
                                      lg_config_k: int = 14) -> DataFrame:
    """Sketch-based count of distinct (team, batter) pairs per season and gender.

    Ball rows are first reduced to distinct pairs per match (map-side), then
    each group is summarised by a mergeable HLL sketch.  With lgConfigK 14
    the relative standard error is about 0.8%; small groups stay in the
    sketch's exact list mode.
    """
    pairs = (per_ball.where(F.col("batter").isNotNull())
             .select("match_type_number", "team_name", "batter").distinct())
    m = matches.select("match_type_number", "season", "gender")
    pair_key = F.to_json(F.array("team_name", "batter"))
    return (pairs.join(m, "match_type_number")
            .groupBy("season", "gender")
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg(pair_key, lg_config_k))
                 .cast("bigint").alias("batters")))


def innings_totals(per_ball: DataFrame) -> DataFrame:
    return per_ball.groupBy("match_type_number", "innings_no").agg(F.sum("runs_total").alias("runs"))


def innings_total_quantiles_approx(matches: DataFrame, per_ball: DataFrame,
                                   accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of innings totals per match type.

    percentile_approx returns actual values of the column with rank error at
    most 1/accuracy of the group size.
    """
    totals = innings_totals(per_ball).join(matches.select("match_type_number", "match_type"),
                                           "match_type_number")
    return totals.groupBy("match_type").agg(
        F.count(F.lit(1)).alias("innings"),
        F.percentile_approx("runs", 0.5, accuracy).cast("bigint").alias("p50"),
        F.percentile_approx("runs", 0.9, accuracy).cast("bigint").alias("p90"))


def venue_city_variants(matches: DataFrame) -> DataFrame:
    per = matches.groupBy("venue").agg(
        F.countDistinct(F.coalesce("city", F.lit("NA"))).alias("cities"),
        F.max(F.col("city").isNull()).alias("has_na"),
        F.count(F.lit(1)).alias("matches"))
    return per.where((F.col("cities") > 1) | F.col("has_na"))


def player_match_appearances(players: DataFrame, matches: DataFrame) -> DataFrame:
    per = players.select("match_type_number", "country", "player_name").distinct()
    m = matches.select("match_type_number", "event_date")
    return (per.join(m, "match_type_number", "left")
            .groupBy("country", "player_name")
            .agg(F.countDistinct("match_type_number").alias("matches"),
                 F.min("event_date").alias("first_date"), F.max("event_date").alias("last_date")))


def batting_summary(per_ball: DataFrame, wickets: DataFrame) -> DataFrame:
    b = per_ball.where(F.col("batter").isNotNull())
    stats = b.groupBy("team_name", "batter").agg(
        F.countDistinct("match_type_number").alias("matches"),
        F.sum("runs_batter").alias("runs"),
        F.sum(F.when(F.col("wides") == 0, 1).otherwise(0)).cast("bigint").alias("balls_faced"),
        F.sum(F.when(F.col("runs_batter") == 4, 1).otherwise(0)).cast("bigint").alias("fours"),
        F.sum(F.when(F.col("runs_batter") == 6, 1).otherwise(0)).cast("bigint").alias("sixes"))
    outs = (wickets.where(F.col("player_out").isNotNull())
            .groupBy("team_name", F.col("player_out").alias("batter"))
            .agg(F.count(F.lit(1)).alias("outs")))
    return (stats.join(outs, ["team_name", "batter"], "left")
            .select("team_name", "batter", "matches", "runs", "balls_faced", "fours", "sixes",
                    F.coalesce("outs", F.lit(0)).cast("bigint").alias("outs")))


def bowling_summary(per_ball: DataFrame, wickets: DataFrame) -> DataFrame:
    legal = (F.col("wides") == 0) & (F.col("noballs") == 0)
    stats = per_ball.groupBy("bowler").agg(
        F.sum(F.when(legal, 1).otherwise(0)).cast("bigint").alias("balls"),
        F.sum(F.col("runs_batter") + F.col("wides") + F.col("noballs")).alias("runs_conceded"))
    credited = (wickets.where(F.col("kind").isin(*BOWLER_WICKET_KINDS))
                .groupBy("bowler").agg(F.count(F.lit(1)).alias("wickets")))
    out = stats.join(credited, stats["bowler"].eqNullSafe(credited["bowler"]), "left") \
        .select(stats["bowler"], "balls", "runs_conceded",
                F.coalesce("wickets", F.lit(0)).cast("bigint").alias("wickets"))
    return out.withColumn(
        "economy",
        F.when(F.col("balls") > 0, F.col("runs_conceded") * 6.0 / F.col("balls")).cast("double"))


def team_results_by_season(matches: DataFrame) -> DataFrame:
    sides = F.array(
        F.struct(F.col("first_team").alias("team"), F.col("second_team").alias("other")),
        F.struct(F.col("second_team").alias("team"), F.col("first_team").alias("other")))
    rows = matches.select("season", "winner", "match_result", F.explode(sides).alias("_s")) \
        .select(F.col("_s.team").alias("team_name"), F.col("_s.other").alias("other"),
                "season", "winner", "match_result")

    def count_if(c):
        return F.sum(F.when(c, 1).otherwise(0)).cast("bigint")

    return rows.groupBy("team_name", "season").agg(
        F.count(F.lit(1)).alias("played"),
        count_if(F.col("winner") == F.col("team_name")).alias("won"),
        count_if(F.col("winner") == F.col("other")).alias("lost"),
        count_if(F.col("match_result") == "Tie").alias("tied"),
        count_if(F.col("match_result") == "No Result").alias("no_result"),
        count_if(F.col("match_result") == "draw").alias("drawn"))


def toss_decision_outcomes(matches: DataFrame) -> DataFrame:
    decided = F.col("match_result") == "Result Declared"
    g = matches.groupBy("match_type", "toss_decision").agg(
        F.count(F.lit(1)).alias("matches"),
        F.sum(F.when(decided, 1).otherwise(0)).cast("bigint").alias("decided"),
        F.sum(F.when(decided & (F.col("winner") == F.col("toss_winner")), 1).otherwise(0))
        .cast("bigint").alias("toss_winner_won"))
    return g.withColumn("share", F.when(F.col("decided") > 0,
                                        F.col("toss_winner_won") / F.col("decided")).cast("double"))


def head_to_head(matches: DataFrame) -> DataFrame:
    t1 = F.least("first_team", "second_team")
    t2 = F.greatest("first_team", "second_team")
    m = matches.select(t1.alias("team_1"), t2.alias("team_2"), "match_type", "winner")
    g = m.groupBy("team_1", "team_2", "match_type").agg(
        F.count(F.lit(1)).alias("matches"),
        F.sum(F.when(F.col("winner") == F.col("team_1"), 1).otherwise(0)).cast("bigint").alias("team_1_wins"),
        F.sum(F.when(F.col("winner") == F.col("team_2"), 1).otherwise(0)).cast("bigint").alias("team_2_wins"))
    return g.withColumn("undecided", F.col("matches") - F.col("team_1_wins") - F.col("team_2_wins"))


def player_name_collisions(players: DataFrame, teams: DataFrame) -> DataFrame:
    j = players.join(teams, "team_id").select("player_name", "team_id", "team_name")
    g = j.groupBy("player_name").agg(
        F.countDistinct("team_id").alias("teams"),
        F.array_join(F.array_sort(F.collect_set("team_name")), " | ").alias("team_names"))
    return g.where(F.col("teams") > 1)


def ball_fanout_report(kept_raw: DataFrame) -> DataFrame:
    from .clean import balls
    b = balls(kept_raw)
    e = F.coalesce(F.array_size(F.map_keys("_d.extras")), F.lit(0)).cast("bigint")
    w = F.coalesce(F.array_size("_d.wickets"), F.lit(0)).cast("bigint")
    out = b.select("match_type_number", "innings_no", "over_no", "ball_no",
                   e.alias("extra_types"), w.alias("wickets"))
    rows = F.greatest("extra_types", F.lit(1)) * F.greatest("wickets", F.lit(1))
    return out.withColumn("rows", rows.cast("bigint")).where(F.col("rows") > 1)


def delivery_names_not_in_squad(per_ball: DataFrame, players: DataFrame,
                                matches: DataFrame) -> DataFrame:
    """Balls whose batter, non-striker or bowler is not in the relevant squad.

    Squad membership is a semi/anti join on (match, team, name), so nothing
    is paired within a match.
    """
    sides = matches.select("match_type_number", "first_team", "second_team")
    b = per_ball.join(sides, "match_type_number", "left").withColumn(
        "bowling_team",
        F.when(F.col("team_name") == F.col("first_team"), F.col("second_team"))
         .when(F.col("team_name") == F.col("second_team"), F.col("first_team")))
    roles = F.array(
        F.struct(F.lit("batter").alias("role"), F.col("batter").alias("name"),
                 F.col("team_name").alias("squad")),
        F.struct(F.lit("non_striker").alias("role"), F.col("non_striker").alias("name"),
                 F.col("team_name").alias("squad")),
        F.struct(F.lit("bowler").alias("role"), F.col("bowler").alias("name"),
                 F.col("bowling_team").alias("squad")))
    checks = b.select("match_type_number", "innings_no", "over_no", "ball_no",
                      F.explode(roles).alias("_r")).select(
        "match_type_number", "innings_no", "over_no", "ball_no", "_r.role", "_r.name", "_r.squad")
    squad = players.select("match_type_number", F.col("country").alias("squad"),
                           F.col("player_name").alias("name")).distinct()
    missing = checks.join(squad, ["match_type_number", "squad", "name"], "left_anti")
    return missing.select("match_type_number", "innings_no", "over_no", "ball_no", "role", "name")


def squad_size_check(kept_raw: DataFrame) -> DataFrame:
    i = parse_info("info")
    m = kept_raw.select("match_type_number", i["players"].alias("p"), i["teams"].alias("teams"))
    sizes = F.transform(F.map_values("p"), lambda a: F.array_size(a))
    as_text = F.transform(F.map_values("p"), lambda a: F.transform(a, lambda e: F.to_json(e)))
    repeated = F.transform(as_text, lambda a: F.array_size(F.array_distinct(
        F.filter(a, lambda e: F.array_size(F.filter(a, lambda x: x == e)) > 1))))
    repeats = F.aggregate(repeated, F.lit(0), lambda acc, x: acc + x)
    keys = F.coalesce(F.array_size(F.map_keys("p")), F.lit(0))
    s = m.select(
        "match_type_number",
        keys.cast("bigint").alias("squad_keys"),
        F.coalesce(F.array_min(sizes), F.lit(0)).cast("bigint").alias("min_size"),
        F.coalesce(F.array_max(sizes), F.lit(0)).cast("bigint").alias("max_size"),
        F.coalesce(repeats, F.lit(0)).cast("bigint").alias("repeats"),
        (F.array_sort(F.coalesce(F.map_keys("p"), F.array().cast("array<string>")))
         == F.array_sort(F.coalesce(F.array_distinct("teams"), F.array().cast("array<string>")))
         ).alias("_keys_ok"),
        F.array_size(F.coalesce("teams", F.array().cast("array<string>"))).alias("_nteams"))
    bad = (~F.coalesce(F.col("_keys_ok"), F.lit(False)) | (F.col("squad_keys") != 2)
           | (F.col("_nteams") != 2) | (F.col("min_size") != 11) | (F.col("max_size") != 11)
           | (F.col("repeats") > 0))
    return s.where(bad).select("match_type_number", "squad_keys", "min_size", "max_size", "repeats")


def partnership_runs(per_ball: DataFrame) -> DataFrame:
    """Runs and balls added by each batting pair in each innings.

    The pair is the two batters at the crease, unordered; every ball they
    share counts, extras included.  Balls without a known non-striker are
    left out.
    """
    b = per_ball.where(F.col("batter").isNotNull() & F.col("non_striker").isNotNull())
    return (b.groupBy("match_type_number", "innings_no", "team_name",
                      F.least("batter", "non_striker").alias("batter_1"),
                      F.greatest("batter", "non_striker").alias("batter_2"))
            .agg(F.sum("runs_total").alias("runs"), F.count(F.lit(1)).alias("balls")))


def over_run_rates(matches: DataFrame, per_ball: DataFrame) -> DataFrame:
    """Per match type and over number: innings reaching that over, runs and wickets per over."""
    per_over = per_ball.groupBy("match_type_number", "innings_no", "over").agg(
        F.sum("runs_total").alias("runs"), F.sum("wickets").alias("wickets"))
    typed = per_over.join(matches.select("match_type_number", "match_type"), "match_type_number")
    return typed.groupBy("match_type", "over").agg(
        F.count(F.lit(1)).alias("innings"),
        F.sum("runs").alias("runs"),
        F.sum("wickets").alias("wickets"),
        (F.sum("runs") / F.count(F.lit(1))).cast("double").alias("runs_per_over"))
