"""Each incremental step against a build over the same rows, and reports on made-up matches."""

import json
import os
from collections import Counter

import pytest

from creasekit import jobs
from creasekit.plans import facts
from creasekit.plans.star_schema import StarSchema, empty_store, write_layers
from creasekit.schemas import MATCH_REFEREE
from creasekit.session import new_work_dir

from .conftest import golden, raw_rows


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="module")
def refreshed(spark, folder):
    return jobs.refreshed_store(spark, folder, "t-steps")


@pytest.fixture
def one_refresh(refreshed, monkeypatch):
    """Let the jobs under test share one refresh."""
    monkeypatch.setattr(jobs, "refreshed_store", lambda *_, **__: refreshed)
    return refreshed[0]


def _rows(df, columns=None):
    return Counter(map(tuple, df.select(*(columns or df.columns)).collect()))


def test_clean_matches_equal_a_build_over_the_loaded_rows(spark, folder, one_refresh):
    found = jobs.clean_incremental(spark, folder)
    assert _rows(found) == _rows(StarSchema(one_refresh.read("match_raw")).matches, found.columns)


def test_new_members_follow_the_old_ones(spark, folder, one_refresh):
    old = {"team_dim": jobs.dim_team(spark, folder).select("team_id", "team_name"),
           "referee_dim": jobs.dim_referee(spark, folder).select("referee_id", "referee_name"),
           "venue_dim": jobs.dim_venue(spark, folder).select("venue_id", "venue_name", "city")}
    teams = dict(map(tuple, old["team_dim"].collect()))
    old["player_dim"] = [(r.player_id, r.player_name, teams[r.team_id]) for r in jobs.dim_player(spark, folder).collect()]
    found = jobs.incremental_dims(spark, folder).collect()
    for dim, before in old.items():
        before = {r[0]: tuple(r)[1:] for r in (before if isinstance(before, list) else before.collect())}
        extra = {"venue_dim": "city", "player_dim": "team_name"}.get(dim)
        after = {r.id: (r.name, r[extra]) if extra else (r.name,) for r in found if r.dimension == dim}
        assert sorted(after) == list(range(1, len(after) + 1)) and before.items() <= after.items()
        new = [after[k] for k in range(len(before) + 1, len(after) + 1)]
        order = (lambda m: (m[1], m[0])) if dim == "player_dim" else None
        assert new == sorted(new, key=order) and len(set(after.values())) == len(after)


def test_inserted_facts_equal_a_build_over_the_grown_tables(spark, folder, one_refresh):
    t = one_refresh.read
    whole = facts.match_fact(t("match_detail_clean"), t("delivery_clean_tbl"), t(MATCH_REFEREE), t("date_dim"), t("team_dim"),
                             t("venue_dim"), t("match_type_dim"), t("referee_dim"))
    start = StarSchema(jobs.read_raw(spark, folder))
    inserted = jobs.incremental_match_fact(spark, folder)
    before = start.match_fact.select("match_id")
    assert _rows(inserted) == _rows(whole.join(before, "match_id", "left_anti"), inserted.columns) != Counter()
    balls = jobs.incremental_delivery_fact(spark, folder)
    whole = facts.delivery_fact(t("delivery_clean_tbl"), t("team_dim"), t("player_dim"))
    before = start.delivery_fact.select("match_id").distinct()
    assert _rows(balls) == _rows(whole.join(before, "match_id", "left_anti"), balls.columns) != Counter()


def test_bootstrap_counts_equal_lazy_builds(spark, folder):
    counts = {r.table_name: r.row_count for r in jobs.star_schema_bootstrap(spark, folder).collect()}
    chosen = jobs.landed.chosen_files(jobs.read_landed(spark, folder), jobs.landed.empty_raw(spark))
    s = StarSchema(jobs.landed.raw_rows(chosen).checkpoint())
    assert counts == {name: s.table(name).count() for name in counts} and len(counts) == 12


def test_yearly_batches_equal_one_build(spark, folder):
    rows = {r.table_name: (r.rows_missing, r.rows_extra) for r in jobs.incremental_equals_bootstrap(spark, folder).collect()}
    # A later namesake doubles balls in one build, but never in matches inserted before.
    raw = StarSchema(jobs.read_raw(spark, folder))
    seen = {}
    years = {r.match_type_number: r.stg_modified_ts.year for r in raw.matches.collect()}
    for r in raw.players.collect():
        member = (r.country, r.player_name)
        seen[member] = min(years[r.match_type_number], seen.get(member, 9999))
    missing = 0
    for r in raw.deliveries.collect():
        every = before = 1
        for name in (r.bowler, r.batter, r.non_striker):
            first = [y for (_, n), y in seen.items() if n == name]
            every, before = every * len(first), before * sum(y <= years[r.match_type_number] for y in first)
        missing += every - before
    assert rows.pop("delivery_fact") == (missing, 0)
    assert len(rows) == 10 and set(rows.values()) == {(0, 0)}


def test_innings_of_a_match(spark, folder):
    found = jobs.match_innings(spark, folder).orderBy("innings_index").collect()
    number = found[0].match_type_number
    kept = min((r for r in jobs.read_raw(spark, folder).collect() if json.loads(r.info)["match_type_number"] == number),
               key=lambda r: (r.stg_modified_ts, r.stg_file_name, r.stg_file_row_number))
    want = [(i, f"[{i}]", n["team"], len(n["overs"]), n) for i, n in enumerate(json.loads(kept.innings))]
    assert [(r.innings_index, r.path, r.team, r.over_count, json.loads(r.value)) for r in found] == want


def test_each_reason_that_drops_a_match(spark):
    cases = {"no_deliveries": {}, "date": {"dates": None}, "match_type": {"match_type": None}, "venue": {"city": None},
             "team": {"teams": ["North Isles"]}, "toss_winner": {"toss": {"winner": "Strangers", "decision": "bat"}},
             "winner": {"outcome": {"result": "tie"}}, "referee": {"officials": {}}, None: {}}
    docs = [golden(match_type_number=k, **change) for k, change in enumerate(cases.values())]
    docs[0]["innings"] = []
    store = empty_store(spark, new_work_dir(spark, "t-drops"))
    store.append("match_raw", raw_rows(spark, docs), "first")
    write_layers(store, store.read("match_raw"))
    t = store.read
    found = facts.match_fact_drops(t("match_detail_clean"), t("delivery_clean_tbl"), t(MATCH_REFEREE), t("date_dim"), t("team_dim"),
                                   t("venue_dim"), t("match_type_dim"), t("referee_dim"), t("match_fact"))
    assert dict(map(tuple, found.collect())) == {k: reason for k, reason in enumerate(cases) if reason}
