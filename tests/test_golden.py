"""The worked example match and its edge cases, in both fact modes."""

import json

from pyspark.sql import functions as F

from creasekit.plans import analytics
from creasekit.plans.star_schema import StarSchema
from tests.conftest import GOLDEN, golden, raw_rows


def test_clean_tables(spark):
    s = StarSchema(raw_rows(spark, [GOLDEN]))
    m = s.matches.collect()
    assert len(m) == 1
    assert (m[0].match_stage, m[0].match_result, m[0].toss_decision) == ("7", "Result Declared", "Field")
    assert s.players.count() == 5
    assert s.deliveries.count() == 9
    assert s.per_ball.count() == 8
    assert sorted(r.referee_name for r in s.referee_dim.collect()) == ["R1", "U1", "U2"]


def test_batter_runs_and_team_totals(spark):
    s = StarSchema(raw_rows(spark, [GOLDEN]))
    runs = {(r.team_name, r.batter): r.runs for r in analytics.batter_runs(s.deliveries, 9001).collect()}
    assert runs == {("North Isles", "N1"): 13, ("North Isles", "N2"): 2, ("Southland", "S1"): 6}
    totals = {r.team_name: r.total for r in analytics.team_totals(s.deliveries, 9001).collect()}
    assert totals == {"North Isles": 23, "Southland": None}


def _measures(row, side):
    names = ["overs_played", "bowls_played", "extra_bowls_played", "extra_runs_scored", "fours",
             "sixes", "total_score", "wicket_lost"]
    return [row[f"{n}_by_team_{side}"] for n in names]


def test_match_fact_both_modes(spark):
    s = StarSchema(raw_rows(spark, [GOLDEN]))
    ref = s.match_fact.collect()
    assert len(ref) == 1
    assert _measures(ref[0], "a") == [2, 7, 14, 8, 0, 0, 23, 2]
    assert _measures(ref[0], "b") == [1, 2, 0, 0, 0, 0, 6, 1]
    cor = s.match_fact_corrected.collect()
    assert _measures(cor[0], "a") == [2, 3, 3, 8, 1, 1, 22, 1]
    assert _measures(cor[0], "b") == [1, 2, 0, 0, 0, 1, 6, 1]
    assert cor[0].total_overs == 50


def test_sixes_by_venue(spark):
    s = StarSchema(raw_rows(spark, [GOLDEN]))
    out = analytics.sixes_by_venue(s.delivery_fact, s.match_fact, s.venue_dim).collect()
    assert [(r.venue_name, r.sixes) for r in out] == [("Quay Oval", 2)]


def test_results_that_drop_from_match_fact(spark):
    for outcome, label in (({"result": "tie"}, "Tie"), ({"result": "no result"}, "No Result"),
                           ({"result": "draw"}, "draw")):
        s = StarSchema(raw_rows(spark, [golden(outcome=outcome)]))
        assert s.matches.first().match_result == label
        assert s.match_fact.count() == 0
        assert s.delivery_fact.count() == 9
        assert s.match_fact_corrected.first().winner_team_id is None


def test_missing_city_and_referee(spark):
    for doc in (golden(city=None), golden(city=""), golden(officials={"umpires": ["U1"]})):
        s = StarSchema(raw_rows(spark, [doc]))
        assert s.match_fact.count() == 0
        assert s.match_fact_corrected.count() == 1
    s = StarSchema(raw_rows(spark, [golden(city="")]))
    assert [r.city for r in s.venue_dim.collect()] == ["NA"]


def test_stage_season_and_empty_innings(spark):
    s = StarSchema(raw_rows(spark, [golden(event={"name": "Cup", "stage": "Final"})]))
    assert s.matches.first().match_stage == "Final"
    s = StarSchema(raw_rows(spark, [golden(event=None, season=2023)]))
    row = s.matches.first()
    assert (row.match_stage, row.season) == ("NA", "2023")
    doc = golden()
    doc["innings"] = []
    s = StarSchema(raw_rows(spark, [doc]))
    assert (s.matches.count(), s.players.count(), s.deliveries.count(), s.match_fact.count()) == (1, 5, 0, 0)


def test_ball_fan_out(spark):
    doc = golden()
    ball = doc["innings"][1]["overs"][0]["deliveries"][1]
    ball["extras"], ball["wickets"] = {}, []
    s = StarSchema(raw_rows(spark, [doc]))
    rows = s.deliveries.where((F.col("team_name") == "Southland") & (F.col("runs") == "0")).collect()
    assert len(rows) == 1 and rows[0].extra_type is None and rows[0].player_out is None
    doc = golden()
    doc["innings"][1]["overs"][0]["deliveries"][0].update(
        extras={"wides": 1, "byes": 2},
        wickets=[{"player_out": "S1", "kind": "run out"}, {"player_out": "S2", "kind": "run out"}])
    s = StarSchema(raw_rows(spark, [doc]))
    assert s.deliveries.where((F.col("team_name") == "Southland") & (F.col("runs") == "6")).count() == 4


def test_name_only_player_lookup(spark):
    shared = golden(players={"North Isles": ["N1", "N2", "N3"], "Southland": ["S1", "S2", "N3"]})
    assert StarSchema(raw_rows(spark, [shared])).delivery_fact.count() == 10
    unknown = golden(players={"North Isles": ["N1", "N2"], "Southland": ["S1", "S2"]})
    assert StarSchema(raw_rows(spark, [unknown])).delivery_fact.count() == 8
    corrected = StarSchema(raw_rows(spark, [unknown])).delivery_fact_corrected
    assert corrected.count() == 8
    assert corrected.where(F.col("non_striker_id").isNull()).count() == 1


def test_first_loaded_document_wins(spark):
    first = raw_rows(spark, [golden(venue="First Oval")], name="a.json", ts="2023-10-16 10:00:00")
    later = raw_rows(spark, [golden(venue="Later Oval")], name="b.json", ts="2023-10-17 10:00:00")
    same_time = raw_rows(spark, [golden(venue="Name Order Oval")], name="0.json", ts="2023-10-17 10:00:00")
    s = StarSchema(later.unionByName(first).unionByName(same_time).unionByName(first))
    assert [r.venue for r in s.matches.collect()] == ["First Oval"]
    assert s.players.count() == 5


def test_golden_document_is_valid_json():
    assert json.loads(json.dumps(GOLDEN))["info"]["match_type_number"] == 9001
