"""Batting cards, ratings and dashboard totals against plain-Python computations."""

import itertools
import os
from collections import defaultdict

import pytest

from creasekit import jobs

from .test_records import CREDITED, _balls


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def test_batting_card(spark, folder):
    cards = defaultdict(dict)
    totals, fallen = defaultdict(int), defaultdict(int)
    for match, i, team, _, _, ball in _balls(spark, folder):
        card, runs, entries = cards[match, i + 1, team], ball["runs"].get("batter"), ball.get("wickets") or []
        totals[match, i] += ball["runs"].get("total") or 0
        for name in (ball.get("batter"), ball.get("non_striker"), *(e.get("player_out") for e in entries)):
            if name is not None:
                card.setdefault(name, [0, 0, 0, 0, "not out", None, None, None])
        if ball.get("batter") is not None:
            own = card[ball["batter"]]
            own[:4] = (own[0] + (runs or 0), own[1] + (not (ball.get("extras") or {}).get("wides")), own[2] + (runs == 4), own[3] + (runs == 6))
        for e in entries:
            fallen[match, i] += e.get("kind") != "retired hurt"
            if e.get("player_out") is not None:
                card[e["player_out"]][4:] = (e.get("kind"), ball.get("bowler") if e.get("kind") in CREDITED else None,
                                             totals[match, i], fallen[match, i])
    want = {(m, i, at, team, name, *line) for (m, i, team), card in cards.items() for at, (name, line) in enumerate(card.items(), 1)}
    assert want and {tuple(r) for r in jobs.batting_card(spark, folder).collect()} == want


def test_team_ratings(spark, folder):
    ratings, want = defaultdict(lambda: 1500.0), {}
    matches = [m for m in jobs.clean_match_detail(spark, folder).collect() if m.event_date]
    for m in sorted(matches, key=lambda m: (m.event_date, m.match_type_number or 0)):
        a, b = m.first_team, m.second_team
        if None in (a, b) or a == b or not (m.match_result in ("Tie", "draw") or m.winner in (a, b)):
            continue
        group = m.match_type, m.gender
        r, s = ratings[group, a], ratings[group, b]
        gain = 32 * ((1 if m.winner == a else 0 if m.winner == b else 0.5) - 1 / (1 + 10 ** ((s - r) / 400)))
        ratings[group, a], ratings[group, b] = r + gain, s - gain
        want[m.match_type_number, a], want[m.match_type_number, b] = (b, r, r + gain), (a, s, s - gain)
    rows = jobs.team_ratings(spark, folder).collect()
    assert want and len(rows) == len(want)
    for r in rows:
        opponent, before, after = want[r.match_type_number, r.team_name]
        assert r.opponent == opponent and (r.rating_before, r.rating_after) == pytest.approx((before, after))


def test_dashboard_summary(spark, folder):
    matches = {m.match_id: m for m in jobs.fact_match_corrected(spark, folder).collect()}
    names = lambda job, key, *values: {r[key]: tuple(r[v] for v in values) for r in job(spark, folder).collect()}
    years, kinds = names(jobs.dim_date, "date_id", "full_dt"), names(jobs.dim_match_type, "match_type_id", "match_type")
    venues, teams = names(jobs.dim_venue, "venue_id", "venue_name", "city"), names(jobs.dim_team, "team_id", "team_name")
    want, seen = defaultdict(lambda: [0] * 5), defaultdict(set)
    for b in jobs.fact_delivery_corrected(spark, folder).collect():
        m = matches.get(b.match_id)
        if m is None:
            continue
        values = ((years[m.date_id][0].year,), kinds[m.match_type_id], venues.get(m.venue_id, (None, None)), teams.get(b.team_id, (None,)))
        for chosen in itertools.product((True, False), repeat=4):
            key = (",".join(n for n, c in zip(("year", "match_type", "venue", "team"), chosen) if c),
                   *(v for part, c in zip(values, chosen) for v in (part if c else (None,) * len(part))))
            seen[key].add(b.match_id)
            want[key] = [x + (y or 0) for x, y in zip(want[key], (1, b.total_runs, b.runs == 4, b.runs == 6, b.wickets))]
    rows = {tuple(r)[:6]: list(r)[6:] for r in jobs.dashboard_summary(spark, folder).collect()}
    assert want and rows == {k: [len(seen[k]), *v] for k, v in want.items()}
