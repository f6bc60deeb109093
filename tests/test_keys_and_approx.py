"""Surrogate keys, approximate aggregates and checks against brute-force answers."""

import math
import os

from pyspark.sql import functions as F

from creasekit import jobs
from creasekit.operators.keys import assign_ids, next_ids


def test_assign_ids_dense_and_ordered(spark):
    names = spark.range(0, 2000).select(F.format_string("name-%05d", (F.col("id") * 7919) % 2000).alias("k"))
    out = assign_ids(names, ["k"], "id", partitions=16).collect()
    ordered = sorted(out, key=lambda r: r.k)
    assert [r.id for r in ordered] == list(range(1, 2001))


def test_next_ids_keep_existing(spark):
    existing = spark.createDataFrame([(1, "b"), (2, "d")], "team_id bigint, team_name string")
    new = spark.createDataFrame([("a",), ("d",), ("c",)], "team_name string")
    added = sorted((r.team_id, r.team_name) for r in next_ids(new, existing, ["team_name"], ["team_name"], "team_id").collect())
    assert added == [(3, "a"), (4, "c")]


def test_distinct_batters_estimate(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    s = jobs.star(spark, data_dir)
    exact = (s.per_ball.where(F.col("batter").isNotNull())
             .join(s.matches.select("match_type_number", "season", "gender"), "match_type_number")
             .groupBy("season", "gender").agg(F.countDistinct("team_name", "batter").alias("n")))
    want = {(r.season, r.gender): r.n for r in exact.collect()}
    got = {(r.season, r.gender): r.batters for r in jobs.distinct_batters_by_season_approx(spark, data_dir).collect()}
    assert set(got) == set(want)
    for k, n in want.items():
        assert got[k] == n if n < 100 else abs(got[k] - n) <= 0.05 * n


def test_innings_quantiles_are_actual_values_near_rank(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    s = jobs.star(spark, data_dir)
    totals = {}
    from creasekit.plans.analytics import innings_totals
    rows = innings_totals(s.per_ball).join(s.matches.select("match_type_number", "match_type"), "match_type_number")
    for r in rows.collect():
        totals.setdefault(r.match_type, []).append(r.runs)
    for r in jobs.innings_total_quantiles_approx(spark, data_dir).collect():
        vals = sorted(totals[r.match_type])
        assert r.innings == len(vals)
        slack = max(1, math.ceil(0.01 * len(vals)))
        for q, got in ((0.5, r.p50), (0.9, r.p90)):
            rank = math.ceil(q * len(vals))
            assert got in vals[max(0, rank - 1 - slack):rank + slack]


def test_checks_over_built_schema(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    widths = {(r.table_name, r.column_name): r.over_rows for r in jobs.check_widths(spark, data_dir).collect()}
    assert len(widths) == 22 and widths[("date_dim", "dayofweekname")] == 0
    nulls = jobs.check_not_null(spark, data_dir).collect()
    assert len(nulls) == 26


def test_ids_are_consecutive_for_many_members_with_other_columns(spark):
    members = spark.range(300_000).selectExpr("concat('p', lpad(id * 7919 % 300000, 6, '0')) as k", "id % 18 as team_id")
    got = assign_ids(members, ["k"], "id").selectExpr("min(id)", "max(id)", "count(distinct id)", "count(*)").first()
    assert tuple(got) == (1, 300_000, 300_000, 300_000)
