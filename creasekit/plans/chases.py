"""Win probability of limited-overs chases, ball by ball.

A chase is treated as a drift towards the target: what counts is how far the runs
still needed lie from what the balls left usually yield, measured in the spread of
runs over that many balls, and how many wickets remain.  A logistic regression over
these few quantities is learned from every ball of earlier chases.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.json_fields import as_bigint
from ..session import new_work_dir

KEY = ["match_type_number", "over_no", "ball_no"]
FEATURES = ["pressure", "length", "wickets_lost", "thin_batting"]
# Shrinks the weights, so that a few dozen chases cannot give certainty.
PENALTY = 0.01


def chase_states(matches: DataFrame, per_ball: DataFrame, wickets: DataFrame) -> DataFrame:
    """One row per ball of every chase with the state before it, and whether the chasing side won.

    `won` is null for matches without a declared result.
    """
    limited = matches.select("match_type_number", "event_date", as_bigint("overs").alias("_overs"),
                             F.when(F.col("match_result") == "Result Declared", F.col("winner")).alias("_winner"))
    limited = limited.where(F.col("_overs").isNotNull())
    first = (per_ball.where("innings_no = 1").groupBy("match_type_number")
             .agg(F.sum("runs_total").alias("_first_total")))
    fallen = (wickets.where("innings_no = 2").where(F.col("kind").isNull() | (F.col("kind") != "retired hurt"))
              .groupBy(*KEY).agg(F.count("*").alias("_fallen")))
    before = (Window.partitionBy("match_type_number").orderBy("over_no", "ball_no")
              .rowsBetween(Window.unboundedPreceding, -1))

    def so_far(value):
        return F.coalesce(F.sum(value).over(before), F.lit(0))

    legal = F.when((F.col("wides") == 0) & (F.col("noballs") == 0), 1).otherwise(0)
    chase = (per_ball.where("innings_no = 2").select(*KEY, "team_name", "runs_total", legal.alias("_legal"))
             .join(fallen, KEY, "left").join(limited, "match_type_number").join(first, "match_type_number", "left"))
    return chase.select(
        *KEY, "team_name", "event_date",
        (F.coalesce("_first_total", F.lit(0)) + 1 - so_far("runs_total")).cast("bigint").alias("runs_needed"),
        (6 * F.col("_overs") - so_far("_legal")).cast("bigint").alias("balls_left"),
        so_far("_fallen").cast("bigint").alias("wickets_lost"),
        F.when(F.col("_winner").isNotNull(), F.coalesce(F.col("_winner") == F.col("team_name"), F.lit(False))).alias("won"))


def _with_features(states: DataFrame) -> DataFrame:
    spread = F.sqrt(F.greatest("balls_left", F.lit(0)) + F.lit(1.0))
    return (states.withColumn("pressure", F.col("runs_needed") / spread).withColumn("length", spread)
            .withColumn("thin_batting", F.col("wickets_lost") * spread))


def chase_win_probability(matches: DataFrame, per_ball: DataFrame, wickets: DataFrame,
                          since: dt.date | None = None, days: int = 365) -> DataFrame:
    """Chance that the chasing side wins before each ball of chases played on or after `since`.

    Only earlier chases with a declared result are learned from.  Where they all ended alike,
    or there are none, every ball gets the chance that their number alone suggests (0.5 for
    none).  By default `since` lies `days` before the latest match.
    """
    if since is None:
        latest = matches.agg(F.max("event_date")).first()[0]
        since = latest and latest - dt.timedelta(days=days)
    spark = matches.sparkSession
    path = f"{new_work_dir(spark, 'chases')}/rows.parquet"
    chase_states(matches, per_ball, wickets).write.parquet(path)  # the fit reads it several times
    states = spark.read.parquet(path)
    earlier = states.where((F.col("event_date") < F.lit(since)) & F.col("won").isNotNull())
    recent = states.where(F.col("event_date") >= F.lit(since))
    columns = [*KEY, "team_name", "runs_needed", "balls_left", "wickets_lost"]
    chases, won = (earlier.groupBy("match_type_number").agg(F.max(F.col("won").cast("int")).alias("won"))
                   .agg(F.count("*"), F.coalesce(F.sum("won"), F.lit(0))).first())
    if won in (0, chases):
        return recent.select(*columns, F.lit((won + 1) / (chases + 2)).alias("win_probability"))
    model = LogisticRegression(regParam=PENALTY, labelCol="label").fit(
        VectorAssembler(inputCols=FEATURES, outputCol="features").transform(_with_features(earlier))
        .select("features", F.col("won").cast("double").alias("label")))
    weighed = [F.col(name) * F.lit(float(w)) for name, w in zip(FEATURES, model.coefficients)]
    chance = 1 / (1 + F.exp(-sum(weighed, F.lit(float(model.intercept)))))
    return _with_features(recent).select(*columns, chance.alias("win_probability"))
