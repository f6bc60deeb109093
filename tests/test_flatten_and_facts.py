"""Flatten records, the merged document schema and both facts against plain-Python computations."""

import json
import re
from collections import Counter, defaultdict

import pytest

from creasekit import jobs
from creasekit.operators.flatten import flatten
from creasekit.schemas import MATCH_REFEREE

from .conftest import raw_rows


def _records(value, outer):
    items = (list(value.items()) if isinstance(value, dict) else list(enumerate(value)) if isinstance(value, list) else [])
    for k, v in items:
        if isinstance(value, list):
            yield None, f"[{k}]", k, v
        else:
            yield k, k if re.fullmatch("[A-Za-z0-9_]+", k) else f"['{k}']", None, v
    if outer and not items:
        yield None, "", None, ...


def _key(value):
    return ... if value is ... else json.dumps(value, sort_keys=True)


@pytest.mark.parametrize("outer", [False, True])
def test_flatten_equals_plain_python(spark, outer):
    texts = ['{"a": [1, "x", null, {"b": 2}]}', '{"a": {"k": 1, "odd name": [2], "é": {}}}', '{"a": []}', '{"a": {}}', '{"a": 5}',
             '{"a": null}', "{}", "broken {", None, '{"a": [[], {}]}', '{"a": [1, "x", null, {"b": 2}]}']
    rows = flatten(spark.createDataFrame([(k, t) for k, t in enumerate(texts)], "n int, t string"), "t", "$.a", outer).collect()
    want = Counter()
    for n, text in enumerate(texts):
        try:
            value = json.loads(text or "x").get("a", ...)
        except ValueError:
            value = ...
        want.update((n, key, path, index, _key(v), _key(value)) for key, path, index, v in _records(value, outer))
    load = lambda text: ... if text is None else _key(json.loads(text))
    assert Counter((r.n, r.key, r.path, r["index"], load(r.value), load(r.this)) for r in rows) == want
    assert len({(r.n, r.seq) for r in rows}) == len({r.n for r in rows}) == len({r.seq for r in rows})


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_flatten_record_of_all_documents(spark, data_root, folder):
    want = Counter()
    for r in jobs.read_raw(spark, f"{data_root}/{folder}").collect():
        info = json.loads(r.info)
        for call in ("dates", "players", "officials"):
            value = info.get(call, ...)
            want.update((call, r.stg_file_name, r.stg_file_row_number, key, path, index, _key(v))
                        for key, path, index, v in _records(value, call == "officials"))
    rows = jobs.flatten_record(spark, f"{data_root}/{folder}").collect()
    assert Counter((r.call, r.stg_file_name, r.stg_file_row_number, r.key, r.path, r["index"],
                    ... if r.value is None else _key(json.loads(r.value))) for r in rows) == want


def _walk(path, value):
    kinds = {dict: "object", list: "array", str: "string", bool: "boolean", type(None): "null"}
    yield path, kinds.get(type(value), "number")
    for k, v in value.items() if isinstance(value, dict) else enumerate(value) if isinstance(value, list) else ():
        yield from _walk(f"{path}.{k}" if isinstance(value, dict) else f"{path}[]", v)


def _number(text):
    return int(text) if text is not None and re.fullmatch(r"-?\d+", text) else None


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def layers(request, spark, data_root):
    """Clean rows and dimensions, on which the facts are defined, and both facts."""
    folder = f"{data_root}/{request.param}"
    store = jobs.built_store(spark, folder, "facts")
    referees = {r.match_type_number: r.referee_name for r in store.read(MATCH_REFEREE).collect()}
    names = ["match_detail_clean", "delivery_clean_tbl", "date_dim", "team_dim", "player_dim", "venue_dim", "match_type_dim",
             "referee_dim", "match_fact", "delivery_fact"]
    return {n: store.read(n).collect() for n in names} | {"referees": referees}


def test_match_fact_equals_plain_python(layers):
    ids = lambda table, value, *key: {tuple(r[k] for k in key): r[value] for r in layers[table]}
    dates, teams = ids("date_dim", "date_id", "full_dt"), ids("team_dim", "team_id", "team_name")
    venues, kinds = ids("venue_dim", "venue_id", "venue_name", "city"), ids("match_type_dim", "match_type_id", "match_type")
    officials, balls = ids("referee_dim", "referee_id", "referee_name"), defaultdict(list)
    for b in layers["delivery_clean_tbl"]:
        balls[b.match_type_number].append(b)
    want = {}
    for m in layers["match_detail_clean"]:
        rows = balls[m.match_type_number]
        found = {
            "date_id": dates.get((m.event_date,)), "match_type_id": kinds.get((m.match_type,)),
            "referee_id": officials.get((layers["referees"].get(m.match_type_number),)),
            "venue_id": None if m.city is None else venues.get((m.venue, m.city)), "team_a_id": teams.get((m.first_team,)),
            "team_b_id": teams.get((m.second_team,)), "toss_winner_team_id": teams.get((m.toss_winner,)),
            "winner_team_id": teams.get((m.winner,))}
        if not rows or None in found.values():
            continue
        for side, team in (("a", m.first_team), ("b", m.second_team)):
            total = lambda value: sum(own) if (own := [v for b in rows if (v := value(b) if b.team_name == team else 0) is not None]) else None
            extra, runs = total(lambda b: b.extra_runs), total(lambda b: _number(b.runs))
            found |= {f"{name}_by_team_{side}": v for name, v in {
                "overs_played": max(b.over if b.team_name == team else 0 for b in rows),
                "bowls_played": sum(b.team_name == team for b in rows), "extra_bowls_played": total(lambda b: _number(b.extras)),
                "extra_runs_scored": extra, "fours": 0, "sixes": 0, "total_score": None if None in (extra, runs) else extra + runs,
                "wicket_lost": sum(b.team_name == team and b.player_out is not None for b in rows)}.items()}
        want[m.match_type_number] = found | {"match_id": m.match_type_number, "total_overs": 50, "balls_per_over": 6,
                                             "toss_decision": m.toss_decision, "match_result": m.match_result}
    assert want and {r.match_id: r.asDict() for r in layers["match_fact"]} == want


def test_delivery_fact_equals_plain_python(layers):
    teams, players = {r.team_name: r.team_id for r in layers["team_dim"]}, defaultdict(list)
    for p in layers["player_dim"]:
        players[p.player_name].append(p.player_id)
    want = Counter(
        (b.match_type_number, teams[b.team_name], bowler, batter, other, b.over, _number(b.runs), b.extra_runs or 0,
         b.extra_type or "None", b.player_out or "None", b.player_out_kind or "None")
        for b in layers["delivery_clean_tbl"] if b.team_name in teams
        for bowler in players.get(b.bowler, ()) for batter in players.get(b.batter, ()) for other in players.get(b.non_striker, ()))
    assert want and Counter(map(tuple, layers["delivery_fact"])) == want
