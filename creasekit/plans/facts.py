"""Facts: match_fact and delivery_fact, by the standard formulas and corrected.

The standard match fact is defined by joining matches to their delivery rows and then
aggregates, which moves every ball through the join.  Here the deliveries are
first aggregated to one row per (match, batting team) with map-side
combining, and only that small table meets the match rows; the per-team
columns are then pivoted with conditional sums.  The result equals the
ball-grain formula, including its NULL behaviour (a sum over only NULLs).

Dimension lookups are inner joins on small, deduplicated dimensions; the
planner broadcasts them when their measured size allows and shuffles
otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.json_fields import as_bigint, null_token, parse_info
from ..schemas import MATCH_FACT

SIDES = {"a": "first_team", "b": "second_team"}


def _lookup(df: DataFrame, dim: DataFrame, left_on: list[str], dim_on: list[str], id_col: str,
            alias: str, how: str = "inner") -> DataFrame:
    d = dim.select(*[F.col(c).alias(f"_{alias}_{c}") for c in dim_on], F.col(id_col).alias(alias))
    cond = [df[lc] == d[f"_{alias}_{dc}"] for lc, dc in zip(left_on, dim_on)]
    return df.join(d, cond, how).drop(*[f"_{alias}_{c}" for c in dim_on])


def first_referee(kept_raw: DataFrame) -> DataFrame:
    """match_referees[0] of each kept document (null tokens become NULL)."""
    return kept_raw.select(
        "match_type_number",
        null_token(F.get(parse_info("info")["officials"]["match_referees"], 0)).alias("referee_name"))


def match_members(matches: DataFrame, referees_by_match: DataFrame) -> DataFrame:
    """The dimension members that each match's lookups need, as (match_type_number, dimension, member)."""
    def need(dimension: str, *columns: str) -> Column:
        return F.struct(F.lit(dimension).alias("dimension"), F.to_json(F.array(*[F.col(c).cast("string") for c in columns])).alias("member"))

    needs = F.array(need("date_dim", "event_date"), need("match_type_dim", "match_type"), need("venue_dim", "venue", "city"),
                    need("referee_dim", "referee_name"),
                    *[need("team_dim", c) for c in ("first_team", "second_team", "toss_winner", "winner")])
    return matches.join(referees_by_match, "match_type_number").select("match_type_number", F.inline(needs))


def dimension_members(dimension: str, rows: DataFrame) -> DataFrame:
    """Rows of a dimension as (dimension, member), named as match_members names them."""
    keys = {"date_dim": ["full_dt"], "match_type_dim": ["match_type"], "venue_dim": ["venue_name", "city"],
            "referee_dim": ["referee_name"], "team_dim": ["team_name"]}[dimension]
    return rows.select(F.lit(dimension).alias("dimension"), F.to_json(F.array(*[F.col(c).cast("string") for c in keys])).alias("member"))


def ball_names(deliveries: DataFrame) -> DataFrame:
    """The distinct team and player names on each match's balls, which the delivery fact looks up."""
    names = F.array("team_name", "bowler", "batter", "non_striker")
    return deliveries.select("match_type_number", F.explode(names).alias("name")).distinct()


def _team_sums(deliveries: DataFrame) -> DataFrame:
    """Per (match, team_name): counts and sums of the clean delivery rows."""
    runs, extras = as_bigint("runs"), as_bigint("extras")
    return deliveries.groupBy("match_type_number", "team_name").agg(
        F.count(F.lit(1)).alias("n"),
        F.max("over").alias("max_over"),
        F.sum(extras).alias("s_extras"),
        F.sum("extra_runs").alias("s_extra_runs"),
        F.sum(runs).alias("s_runs"),
        F.count(F.col("player_out")).alias("outs"))


def standard_measures(matches: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Per match with delivery rows: the eight measures of each side by the standard formulas.

    For side X every delivery row of the match contributes X's value or 0
    for rows of other teams, NULLs skipped: a sum is NULL only when X holds
    all the rows and all its values are NULL.
    """
    per_team = _team_sums(deliveries)
    sides = matches.select("match_type_number", "first_team", "second_team")
    j = per_team.join(sides, "match_type_number")
    aggs = [F.sum("n").alias("rows")]
    for x, team_col in SIDES.items():
        mine = F.col("team_name") == F.col(team_col)
        aggs += [
            F.sum(F.when(mine, F.col("n")).otherwise(0)).alias(f"n_{x}"),
            F.max(F.when(mine, F.col("max_over"))).alias(f"mo_{x}"),
            F.sum(F.when(mine, F.col("s_extras"))).alias(f"se_{x}"),
            F.sum(F.when(mine, F.col("s_extra_runs"))).alias(f"ser_{x}"),
            F.sum(F.when(mine, F.col("s_runs"))).alias(f"sr_{x}"),
            F.sum(F.when(mine, F.col("outs")).otherwise(0)).alias(f"w_{x}"),
        ]
    g = j.groupBy("match_type_number").agg(*aggs)
    out = [F.col("match_type_number")]
    for x in SIDES:
        others = F.col("rows") - F.col(f"n_{x}") > 0

        def with_zeros(c: Column) -> Column:
            return F.when(others, F.coalesce(c, F.lit(0))).otherwise(c)

        overs = F.when(others, F.greatest(F.col(f"mo_{x}"), F.lit(0))).otherwise(F.col(f"mo_{x}"))
        ser = with_zeros(F.col(f"ser_{x}"))
        out += [
            overs.cast("bigint").alias(f"overs_played_by_team_{x}"),
            F.col(f"n_{x}").cast("bigint").alias(f"bowls_played_by_team_{x}"),
            with_zeros(F.col(f"se_{x}")).alias(f"extra_bowls_played_by_team_{x}"),
            ser.alias(f"extra_runs_scored_by_team_{x}"),
            F.lit(0).cast("bigint").alias(f"fours_by_team_{x}"),
            F.lit(0).cast("bigint").alias(f"sixes_by_team_{x}"),
            (with_zeros(F.col(f"sr_{x}")) + ser).alias(f"total_score_by_team_{x}"),
            F.col(f"w_{x}").cast("bigint").alias(f"wicket_lost_by_team_{x}"),
        ]
    return g.select(*out)


def match_keys(matches: DataFrame, referees_by_match: DataFrame, dates: DataFrame,
               teams: DataFrame, venues: DataFrame, match_types: DataFrame,
               referees: DataFrame | None) -> DataFrame:
    """Match rows whose every lookup matches, with their dimension ids (match grain).

    Without referees (their dimension is not built yet) every match gets the placeholder 0.
    """
    m = matches.join(referees_by_match, "match_type_number")
    m = _lookup(m, dates, ["event_date"], ["full_dt"], "date_id", "date_id")
    m = _lookup(m, teams, ["first_team"], ["team_name"], "team_id", "team_a_id")
    m = _lookup(m, teams, ["second_team"], ["team_name"], "team_id", "team_b_id")
    m = _lookup(m, match_types, ["match_type"], ["match_type"], "match_type_id", "match_type_id")
    m = _lookup(m, venues, ["venue", "city"], ["venue_name", "city"], "venue_id", "venue_id")
    m = _lookup(m, teams, ["toss_winner"], ["team_name"], "team_id", "toss_winner_team_id")
    m = _lookup(m, teams, ["winner"], ["team_name"], "team_id", "winner_team_id")
    if referees is None:
        return m.withColumn("referee_id", F.lit(0).cast("bigint"))
    return _lookup(m, referees, ["referee_name"], ["referee_name"], "referee_id", "referee_id")


def fill_referees(fact: DataFrame, referees_by_match: DataFrame, referees: DataFrame) -> DataFrame:
    """match_fact with placeholder referees replaced by the real ones; 0 stays where a match names none."""
    named = _lookup(referees_by_match, referees, ["referee_name"], ["referee_name"], "referee_id", "_referee")
    found = fact.join(named.select(F.col("match_type_number").alias("match_id"), "_referee"), "match_id", "left")
    return found.withColumn("referee_id", F.coalesce("_referee", "referee_id")).select(*fact.columns)


def match_fact_from_keys(keys: DataFrame, deliveries: DataFrame) -> DataFrame:
    """match_fact rows for matches that passed their lookups and have delivery rows."""
    measures = standard_measures(keys, deliveries)
    f = keys.join(measures, "match_type_number")
    return f.select(
        F.col("match_type_number").alias("match_id"),
        *[_fact_col(c.name) for c in MATCH_FACT.fields[1:]])


def match_fact(matches: DataFrame, deliveries: DataFrame, referees_by_match: DataFrame,
               dates: DataFrame, teams: DataFrame, venues: DataFrame, match_types: DataFrame,
               referees: DataFrame | None) -> DataFrame:
    """match_fact by the standard rules: every lookup must match, else the match drops.

    referees_by_match holds (match_type_number, referee_name): the first
    match referee of each kept document (first_referee).
    """
    keys = match_keys(matches, referees_by_match, dates, teams, venues, match_types, referees)
    return match_fact_from_keys(keys, deliveries)


def _fact_col(name: str) -> Column:
    if name == "total_overs":
        return F.lit(50).cast("bigint").alias(name)
    if name == "balls_per_over":
        return F.lit(6).cast("bigint").alias(name)
    return F.col(name)


def corrected_measures(per_ball: DataFrame, matches: DataFrame) -> DataFrame:
    """Per match: the measures the column names promise, each ball counted once."""
    legal = (F.col("wides") == 0) & (F.col("noballs") == 0)
    per_innings = per_ball.groupBy("match_type_number", "innings_no", "team_name").agg(
        F.max("over").alias("last_over"),
        F.sum(F.when(legal, 1).otherwise(0)).alias("legal"),
        F.sum(F.when(~legal, 1).otherwise(0)).alias("extra_balls"),
        F.sum("runs_extras").alias("extra_runs"),
        F.sum(F.when(F.col("runs_batter") == 4, 1).otherwise(0)).alias("fours"),
        F.sum(F.when(F.col("runs_batter") == 6, 1).otherwise(0)).alias("sixes"),
        F.sum("runs_total").alias("total"),
        F.sum("wickets").alias("wkts"))
    sides = matches.select("match_type_number", "first_team", "second_team")
    j = per_innings.join(sides, "match_type_number")
    aggs = []
    names = ["overs_played", "bowls_played", "extra_bowls_played", "extra_runs_scored", "fours",
             "sixes", "total_score", "wicket_lost"]
    src = ["last_over", "legal", "extra_balls", "extra_runs", "fours", "sixes", "total", "wkts"]
    for x, team_col in SIDES.items():
        mine = F.col("team_name") == F.col(team_col)
        for n, s in zip(names, src):
            aggs.append(F.coalesce(F.sum(F.when(mine, F.col(s))), F.lit(0)).cast("bigint")
                        .alias(f"{n}_by_team_{x}"))
    return j.groupBy("match_type_number").agg(*aggs)


def match_fact_corrected(matches: DataFrame, per_ball: DataFrame, kept_raw: DataFrame,
                         dates: DataFrame, teams: DataFrame, venues: DataFrame,
                         match_types: DataFrame, referees: DataFrame) -> DataFrame:
    """Match fact keeping every match whose date, type and both teams are found."""
    overs = parse_info("info")["overs"]
    info = kept_raw.select("match_type_number", null_token(F.get(
        parse_info("info")["officials"]["match_referees"], 0)).alias("referee_name"),
        as_bigint(null_token(overs)).alias("total_overs"))
    m = matches.withColumn("city_key", F.coalesce("city", F.lit("NA"))).join(
        info, "match_type_number", "left")
    m = _lookup(m, dates, ["event_date"], ["full_dt"], "date_id", "date_id")
    m = _lookup(m, match_types, ["match_type"], ["match_type"], "match_type_id", "match_type_id")
    m = _lookup(m, teams, ["first_team"], ["team_name"], "team_id", "team_a_id")
    m = _lookup(m, teams, ["second_team"], ["team_name"], "team_id", "team_b_id")
    m = _lookup(m, venues, ["venue", "city_key"], ["venue_name", "city"], "venue_id", "venue_id", "left")
    m = _lookup(m, teams, ["toss_winner"], ["team_name"], "team_id", "toss_winner_team_id", "left")
    m = _lookup(m, teams, ["winner"], ["team_name"], "team_id", "winner_team_id", "left")
    m = _lookup(m, referees, ["referee_name"], ["referee_name"], "referee_id", "referee_id", "left")
    measures = corrected_measures(per_ball, matches)
    f = m.join(measures, "match_type_number", "left")
    cols = []
    for c in MATCH_FACT.fields[1:]:
        if c.name == "balls_per_over":
            cols.append(F.lit(6).cast("bigint").alias(c.name))
        elif "_by_team_" in c.name:
            cols.append(F.coalesce(F.col(c.name), F.lit(0)).cast("bigint").alias(c.name))
        else:
            cols.append(F.col(c.name))
    return f.select(F.col("match_type_number").alias("match_id"), *cols)


def player_ids(names: DataFrame, players: DataFrame) -> DataFrame:
    """Per match, `ids`: each name on its balls with the ids of all players who bear it.

    names holds (match_type_number, name), as ball_names gives it: some dozens a match.
    """
    held = names.join(players.select(F.col("player_name").alias("name"), "player_id"), "name")
    by_name = held.groupBy("match_type_number", "name").agg(F.collect_list("player_id").alias("player_ids"))
    return by_name.groupBy(F.col("match_type_number").alias("_match")).agg(
        F.map_from_entries(F.collect_list(F.struct("name", "player_ids"))).alias("ids"))


def delivery_fact(deliveries: DataFrame, teams: DataFrame, players: DataFrame, names: DataFrame | None = None) -> DataFrame:
    """delivery_fact by name-only player lookups: a name held by k players gives k rows.

    Players are looked up once for each match and name.  The balls then meet one
    dictionary per match, so they are joined by match only, never by a player's name.  names
    may hold ball_names(deliveries), where it is already known.
    """
    d = _lookup(deliveries, teams, ["team_name"], ["team_name"], "team_id", "team_id")
    ids = player_ids(ball_names(deliveries) if names is None else names, players)
    d = d.join(ids, d["match_type_number"].eqNullSafe(ids["_match"]))
    for role, col in (("bowler_id", "bowler"), ("batter_id", "batter"), ("non_striker_id", "non_striker")):
        d = d.select("*", F.explode(F.try_element_at("ids", F.col(col))).alias(role))
    return d.select(
        F.col("match_type_number").alias("match_id"), "team_id", "bowler_id", "batter_id",
        "non_striker_id", "over", as_bigint("runs").alias("runs"),
        F.coalesce("extra_runs", F.lit(0)).alias("extra_runs"),
        F.coalesce("extra_type", F.lit("None")).alias("extra_type"),
        F.coalesce("player_out", F.lit("None")).alias("player_out"),
        F.coalesce("player_out_kind", F.lit("None")).alias("player_out_kind"))


def delivery_fact_corrected(per_ball: DataFrame, matches: DataFrame, teams: DataFrame,
                            players: DataFrame) -> DataFrame:
    """One row per ball; players looked up within their own team, the bowler in the other."""
    sides = matches.select("match_type_number", "first_team", "second_team")
    b = per_ball.join(sides, "match_type_number", "left").withColumn(
        "bowling_team",
        F.when(F.col("team_name") == F.col("first_team"), F.col("second_team"))
         .when(F.col("team_name") == F.col("second_team"), F.col("first_team")))
    pl = players.join(teams, "team_id").select("team_name", "player_name", "player_id")
    b = _lookup(b, teams, ["team_name"], ["team_name"], "team_id", "team_id", "left")
    b = _lookup(b, pl, ["team_name", "batter"], ["team_name", "player_name"], "player_id",
                "batter_id", "left")
    b = _lookup(b, pl, ["team_name", "non_striker"], ["team_name", "player_name"], "player_id",
                "non_striker_id", "left")
    b = _lookup(b, pl, ["bowling_team", "bowler"], ["team_name", "player_name"], "player_id",
                "bowler_id", "left")
    kinds = F.concat_ws(",", *[F.when(F.col(k) != 0, F.lit(k)) for k in
                               ["wides", "noballs", "legbyes", "byes", "penalty"]])
    return b.select(
        F.col("match_type_number").alias("match_id"), "innings_no", "over_no", "ball_no", "over",
        "team_id", "bowler_id", "batter_id", "non_striker_id",
        F.col("runs_batter").alias("runs"), F.col("runs_extras").alias("extra_runs"),
        F.col("runs_total").alias("total_runs"),
        F.when(kinds == "", F.lit("None")).otherwise(kinds).alias("extra_type"), "wickets")


def match_fact_drops(matches: DataFrame, deliveries: DataFrame, referees_by_match: DataFrame,
                     dates: DataFrame, teams: DataFrame, venues: DataFrame,
                     match_types: DataFrame, referees: DataFrame, fact: DataFrame) -> DataFrame:
    """Each clean match missing from the fact, with the first rule it fails."""
    missing = matches.join(fact.select(F.col("match_id").alias("match_type_number")),
                           "match_type_number", "left_anti")
    has_balls = (deliveries.join(missing.select("match_type_number"), "match_type_number", "left_semi")
                 .select("match_type_number").distinct().withColumn("has_balls", F.lit(True)))
    m = (missing.join(has_balls, "match_type_number", "left")
         .join(referees_by_match, "match_type_number", "left"))
    m = _lookup(m, dates, ["event_date"], ["full_dt"], "date_id", "date_id", "left")
    m = _lookup(m, match_types, ["match_type"], ["match_type"], "match_type_id", "mt_id", "left")
    m = _lookup(m, venues, ["venue", "city"], ["venue_name", "city"], "venue_id", "venue_id", "left")
    m = _lookup(m, teams, ["first_team"], ["team_name"], "team_id", "a_id", "left")
    m = _lookup(m, teams, ["second_team"], ["team_name"], "team_id", "b_id", "left")
    m = _lookup(m, teams, ["toss_winner"], ["team_name"], "team_id", "tw_id", "left")
    m = _lookup(m, teams, ["winner"], ["team_name"], "team_id", "w_id", "left")
    m = _lookup(m, referees, ["referee_name"], ["referee_name"], "referee_id", "ref_id", "left")
    reason = (F.when(F.col("has_balls").isNull(), "no_deliveries")
              .when(F.col("date_id").isNull(), "date")
              .when(F.col("mt_id").isNull(), "match_type")
              .when(F.col("venue_id").isNull(), "venue")
              .when(F.col("a_id").isNull() | F.col("b_id").isNull(), "team")
              .when(F.col("tw_id").isNull(), "toss_winner")
              .when(F.col("w_id").isNull(), "winner")
              .when(F.col("ref_id").isNull(), "referee"))
    return m.select("match_type_number", reason.alias("reason"))
