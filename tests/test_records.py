"""Records checked against plain-Python counts over the raw documents."""

import json
import os
from collections import Counter, defaultdict

import pytest

from creasekit import jobs

CREDITED = {"bowled", "caught", "lbw", "stumped", "caught and bowled", "hit wicket"}


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def _balls(spark, data_dir):
    """(match, innings, team, other team, match type, ball) of each match's first-loaded document."""
    best = {}
    for r in jobs.read_raw(spark, data_dir).collect():
        m = json.loads(r.info).get("match_type_number")
        key = (r.stg_modified_ts, r.stg_file_name, r.stg_file_row_number, r.stg_file_hashkey)
        if m not in best or key < best[m][0]:
            best[m] = (key, json.loads(r.info), json.loads(r.innings))
    for m, (_, info, innings) in best.items():
        teams = info.get("teams") or []
        for i, inn in enumerate(innings):
            team = inn.get("team")
            other = next((t for t in teams[:2] if t != team), None) if teams[:2].count(team) == 1 else None
            for over in inn.get("overs") or []:
                for ball in over.get("deliveries") or []:
                    yield m, i, team, other, info.get("match_type"), ball


def test_matchups(spark, folder):
    want = defaultdict(Counter)
    for _, _, team, other, _, b in _balls(spark, folder):
        if b.get("batter") is None or b.get("bowler") is None:
            continue
        runs, c = b["runs"]["batter"], want[team, b["batter"], other, b["bowler"]]
        c.update(balls=not (b.get("extras") or {}).get("wides"), runs=runs, fours=runs == 4, sixes=runs == 6)
        c["out"] += sum(w.get("player_out") == b["batter"] and w.get("kind") in CREDITED for w in b.get("wickets") or [])
    got = {tuple(r)[:4]: tuple(r)[4:] for r in jobs.batter_bowler_matchups(spark, folder).collect()}
    assert got == {k: (c["balls"], c["runs"], c["fours"], c["sixes"], c["out"]) for k, c in want.items()}


def test_fielding(spark, folder):
    want = defaultdict(lambda: [0, 0, 0])
    place = {"caught": 0, "caught and bowled": 0, "stumped": 1, "run out": 2}
    for _, _, _, other, _, b in _balls(spark, folder):
        for w in b.get("wickets") or []:
            if w.get("kind") in place:
                own = w["kind"] == "caught and bowled"
                names = {b.get("bowler")} if own else {f.get("name") for f in w.get("fielders") or []}
                for name in names - {None}:
                    want[other, name][place[w["kind"]]] += 1
    assert {(r[0], r[1]): list(r)[2:] for r in jobs.fielding_summary(spark, folder).collect()} == dict(want)


def test_careers(spark, folder):
    seen, innings, counts = defaultdict(set), defaultdict(Counter), defaultdict(Counter)
    for m, i, team, other, kind, b in _balls(spark, folder):
        extras = b.get("extras") or {}
        wides, noballs, runs = extras.get("wides", 0), extras.get("noballs", 0), b["runs"]["batter"]
        bat, bowl = (team, b.get("batter"), kind), (other, b.get("bowler"), kind)
        seen[bat].add(m), seen[bowl].add(m)
        innings[bat][m, i] += runs
        counts[bat].update(runs=runs, faced=not wides)
        counts[bowl].update(balls=not (wides or noballs), conceded=runs + wides + noballs)
        for w in b.get("wickets") or []:
            seen[team, w.get("player_out"), kind].add(m)
            counts[team, w.get("player_out"), kind]["outs"] += 1
            counts[bowl]["wickets"] += w.get("kind") in CREDITED
    got = {tuple(r)[:3]: (r.matches, r.runs, r.balls_faced, r.outs, r.highest_score, r.balls_bowled, r.runs_conceded, r.wickets)
           for r in jobs.player_career_by_match_type(spark, folder).collect()}
    want = {k: (len(seen[k]), c["runs"], c["faced"], c["outs"], max(innings[k].values(), default=0),
                c["balls"], c["conceded"], c["wickets"]) for k, c in counts.items() if k[1] is not None}
    assert got == want


def test_standings_and_toss(spark, folder):
    matches = jobs.clean_match_detail(spark, folder).collect()
    rows = jobs.event_standings(spark, folder).collect()
    assert sum(r.played for r in rows) == 2 * sum(m.event_name is not None for m in matches)
    cards = defaultdict(list)
    for c in jobs.match_scorecard(spark, folder).collect():
        cards[c.match_type_number].append(c)
    tables = defaultdict(list)
    for r in rows:
        total = Counter()
        for m in matches:
            teams = (m.first_team, m.second_team)
            if m[1] == r.event_name and (m.season, m.match_type, m.gender) == (r.season, r.match_type, r.gender) \
                    and r.team_name in teams and m.match_result in ("Result Declared", "Tie") and m.overs is not None:
                for c in cards[m.match_type_number]:
                    if c.team_name in teams:
                        mine = c.team_name == r.team_name
                        total[mine, "runs"] += c.runs
                        total[mine, "balls"] += int(m.overs) * 6 if c.wickets >= 10 else c.legal_balls
        if total[True, "balls"] and total[False, "balls"]:
            rate = [6 * total[k, "runs"] / total[k, "balls"] for k in (True, False)]
            assert r.net_run_rate == pytest.approx(rate[0] - rate[1], abs=1e-9)
        else:
            assert r.net_run_rate is None
        assert r.points == 2 * r.won + r.tied + r.no_result + r.drawn
        rank = (-r.points, r.net_run_rate is None, -round(r.net_run_rate or 0, 6))
        tables[r.event_name, r.season, r.match_type, r.gender].append((rank, r.position))
    for table in tables.values():
        assert all(position == 1 + sum(other < rank for other, _ in table) for rank, position in table)
    toss = jobs.venue_toss_bias(spark, folder).collect()
    assert sum(r.matches for r in toss) == sum(m.venue is not None for m in matches)
    assert sum(r.toss_winner_won for r in toss) == sum(
        m.venue is not None and m.match_result == "Result Declared" and m.winner == m.toss_winner for m in matches)


def test_referees_filled_in_later(spark, folder):
    filled = jobs.match_fact_referee_backfill(spark, folder)
    full = jobs.fact_match(spark, folder)
    known = filled.where("referee_id > 0")
    assert known.exceptAll(full).count() == full.exceptAll(known).count() == 0
    assert filled.where("referee_id is null").count() == 0
