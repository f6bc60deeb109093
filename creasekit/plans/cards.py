"""Batting cards, team ratings and the dashboard's totals."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.json_fields import as_bigint
from . import clean
from .analytics import BOWLER_WICKET_KINDS, named_matches

START_RATING = 1500.0


def batting_card(kept_innings: DataFrame) -> DataFrame:
    """Every innings' batters in order of appearance, with their runs, how they got out and the score then.

    A name appears as batter, non-striker or player out.  The last wicket entry of a name counts.
    Someone retired hurt is on the card, but the wicket count does not go up.
    """
    innings = ["match_type_number", "innings_no"]
    so_far = Window.partitionBy(*innings).orderBy("over_no", "ball_no")
    d, entries = F.col("_d"), F.coalesce("_d.wickets", F.array())

    def fallen(held):
        return F.size(F.filter(held, lambda e: ~e["kind"].eqNullSafe(F.lit("retired hurt"))))

    balls = clean.balls(kept_innings).select(
        *innings, "over_no", "ball_no", "team_name", d["batter"].alias("batter"), d["non_striker"].alias("non_striker"),
        d["bowler"].alias("bowler"), as_bigint(d["runs"]["batter"]).alias("runs"),
        F.coalesce(as_bigint(d["extras"]["wides"]), F.lit(0)).alias("wides"), entries.alias("entries"),
        F.coalesce(F.sum(as_bigint(d["runs"]["total"])).over(so_far), F.lit(0)).alias("score"),
        (F.sum(fallen(entries)).over(so_far) - fallen(entries)).alias("before"))

    def seen(name, at, out):
        return F.struct(name.alias("batter"), at.alias("at"), out.alias("out"))

    nothing = F.lit(None).cast("struct<kind: string, bowler: string, score: bigint, wicket: bigint>")
    outs = F.transform("entries", lambda e, i: seen(e["player_out"], i + 2, F.struct(
        e["kind"].alias("kind"), F.when(e["kind"].isin(*BOWLER_WICKET_KINDS), F.col("bowler")).alias("bowler"),
        F.col("score").alias("score"), (F.col("before") + fallen(F.slice("entries", 1, i + 1))).alias("wicket"))))
    names = F.concat(F.array(seen(F.col("batter"), F.lit(0), nothing), seen(F.col("non_striker"), F.lit(1), nothing)), outs)
    place, faced = F.struct("over_no", "ball_no", "at"), F.col("at") == 0
    card = (balls.select(*innings, "over_no", "ball_no", "team_name", "runs", "wides", F.inline(names)).where("batter is not null")
            .groupBy(*innings, "team_name", "batter").agg(
                F.min(place).alias("first"), F.max(F.when(F.col("out").isNotNull(), F.struct(place, "out")))["out"].alias("out"),
                F.coalesce(F.sum(F.when(faced, F.col("runs"))), F.lit(0)).alias("runs"),
                *[F.count_if(faced & c).cast("bigint").alias(name) for name, c in {
                    "balls_faced": F.col("wides") == 0, "fours": F.col("runs") == 4, "sixes": F.col("runs") == 6}.items()]))
    return card.select(
        *[F.col(c).cast("bigint") for c in innings],
        F.row_number().over(Window.partitionBy(*innings).orderBy("first")).cast("bigint").alias("position"),
        "team_name", "batter", "runs", "balls_faced", "fours", "sixes",
        F.when(F.col("out").isNull(), "not out").otherwise(F.col("out.kind")).alias("how_out"), "out.bowler",
        F.col("out.score").alias("fall_score"), F.col("out.wicket").alias("fall_wicket"))


def team_ratings(matches: DataFrame, k: float = 32.0) -> DataFrame:
    """Elo rating of both teams before and after each decided, tied or drawn match.

    Match types and genders are rated apart.  Each rating follows from the one
    before, so the matches of one type and gender pass through one task in order; it
    holds no more than the teams' ratings.
    """
    one, two, winner = F.col("first_team"), F.col("second_team"), F.col("winner")
    shared = F.coalesce(F.col("match_result").isin("Tie", "draw"), F.lit(False))
    groups, order = ["match_type", "gender"], ["event_date", "match_type_number"]
    counted = matches.where(F.col("event_date").isNotNull() & (one != two) & (shared | (winner == one) | (winner == two))).select(
        *groups, *order, "first_team", "second_team",
        F.when(winner == one, 1.0).when(winner == two, 0.0).otherwise(0.5).alias("score"))

    def rate(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ratings, current = defaultdict(lambda: START_RATING), None
        for batch in batches:
            before = []
            for kind, gender, a, b, score in zip(*[batch[c] for c in (*groups, "first_team", "second_team", "score")]):
                if (kind, gender) != current:
                    current = kind, gender
                    ratings.clear()
                r, s = ratings[a], ratings[b]
                gain = k * (score - 1 / (1 + 10 ** ((s - r) / 400)))
                ratings[a], ratings[b] = r + gain, s - gain
                before.append((r, s, gain))
            yield batch.assign(**dict(zip(("r", "s", "gain"), map(list, zip(*before)) if before else ([], [], []))))

    rated = (counted.repartition(*groups).sortWithinPartitions(*groups, *order)
             .mapInPandas(rate, ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in counted.schema) + ", r double, s double, gain double"))
    side = lambda own, other, r, sign: F.struct(
        F.col(own).alias("team_name"), F.col(other).alias("opponent"), F.col(r).alias("rating_before"),
        (F.col(r) + sign * F.col("gain")).alias("rating_after"))
    sides = F.array(side("first_team", "second_team", "r", 1), side("second_team", "first_team", "s", -1))
    return rated.select("match_type_number", *groups, "event_date", F.inline(sides)).select(
        "match_type_number", "team_name", "opponent", *groups, "event_date", "rating_before", "rating_after")


def dashboard_summary(match_fact: DataFrame, delivery_fact: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Totals by year, match type, venue and batting team, for every subset of these four.

    The balls are first added up per match and team; only these rows are grouped sixteen ways.
    """
    teams = dims["team_dim"].select("team_id", "team_name")
    per_team = delivery_fact.groupBy("match_id", "team_id").agg(
        F.count("*").alias("balls"), F.sum("total_runs").alias("runs"), F.count_if(F.col("runs") == 4).alias("fours"),
        F.count_if(F.col("runs") == 6).alias("sixes"), F.sum("wickets").alias("wickets"))
    matches = named_matches(match_fact, dims).select(
        "match_id", F.year("match_date").cast("bigint").alias("year"), "match_type", F.struct("venue_name", "city").alias("venue"))
    subsets = {"year": "year", "match_type": "match_type", "venue": "venue", "team": "team_name"}
    measures = ["balls", "runs", "fours", "sixes", "wickets"]
    return (per_team.join(matches, "match_id").join(teams, "team_id", "left").cube(*subsets.values()).agg(
        F.concat_ws(",", *[F.when(F.grouping(c) == 0, name) for name, c in subsets.items()]).alias("grouped_by"),
        F.count_distinct("match_id").alias("matches"), *[F.sum(m).cast("bigint").alias(m) for m in measures])
        .where("matches > 0").select("grouped_by", "year", "match_type", "venue.venue_name", "venue.city", "team_name", "matches", *measures))
