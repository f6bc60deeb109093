"""Re-issued matches carried to the facts, and win probabilities of chases."""

import datetime as dt
import json
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from creasekit import jobs
from creasekit.plans import chases, facts, revisions
from creasekit.plans.star_schema import DIM_TABLES, empty_store, write_layers
from creasekit.schemas import MATCH_REFEREE
from creasekit.session import new_work_dir
from creasekit.streaming.reissues import apply_reissues, reissued_matches

from .conftest import StoppingStore, WriteStopped, files_of, golden, raw_rows


def _raw(spark, docs, *file):
    """Raw rows whose content keys differ as their documents do."""
    return raw_rows(spark, docs, *file).withColumn("stg_file_hashkey", F.md5(F.concat("meta", "info")))


def _same(a, b):
    return a.select(*b.columns).exceptAll(b).isEmpty() and b.exceptAll(a.select(*b.columns)).isEmpty()


def _facts_hold(store):
    """Both facts equal their builds over the store's own clean tables and dimensions."""
    matches, balls = store.read("match_detail_clean"), store.read("delivery_clean_tbl")
    dims = {d: store.read(d) for d in DIM_TABLES}
    fact = facts.match_fact(matches, balls, store.read(MATCH_REFEREE), dims["date_dim"], dims["team_dim"],
                            dims["venue_dim"], dims["match_type_dim"], dims["referee_dim"])
    return (_same(store.read("match_fact"), fact)
            and _same(store.read("delivery_fact"), facts.delivery_fact(balls, dims["team_dim"], dims["player_dim"])))


@pytest.fixture(scope="module")
def corrected(spark):
    """Made-up matches 1 to 3, a correction of 1 and 2, and a first document of match 4."""
    def doc(number, revision=1, **info):
        return {**golden(match_type_number=number, **info), "meta": {"revision": revision, "created": "2023-10-16"}}

    tie = {"result": "tie"}
    base = empty_store(spark, new_work_dir(spark, "t-reissue-base"))
    base.append("match_raw", _raw(spark, [doc(1, outcome=tie), doc(2), doc(3)]), "first")
    write_layers(base, base.read("match_raw"))
    squads = {"North Isles": ["N1", "N2", "N3", "S1"], "Southland": ["S1", "S2"]}
    later = [doc(1, 2), doc(2, 3, outcome=tie, players=squads), doc(2, 2), doc(4, dates=["2023-11-02"], city="Elsewhere")]
    return base, _raw(spark, later, "later.json", "2023-12-01 10:00:00")


def test_corrections_replace_older_versions(spark, corrected):
    base, later = corrected
    before = {d: base.read(d) for d in DIM_TABLES}
    store = StoppingStore(base, new_work_dir(spark, "t-reissue"))
    store.append("match_raw", later, "second")
    assert apply_reissues(store) == 3
    rows = {r.match_id: r for r in reissued_matches(store).collect()}
    # A correction brings match 1 into the fact and takes match 2 out.
    assert {k: (r.revision, r.in_match_fact, r.winner) for k, r in rows.items()} == {
        1: (2, True, "North Isles"), 2: (3, False, None)}
    # S1 now plays for two teams, so every ball that names S1 doubles, in the unchanged match too.
    per_match = {r[0]: r[1] for r in store.read("delivery_fact").groupBy("match_id").count().collect()}
    assert per_match[1] == per_match[2] == per_match[3] == per_match[4] > base.read("delivery_fact").where("match_id = 3").count()
    assert _facts_hold(store)
    assert store.read("date_dim").agg(F.max("full_dt")).first()[0] == dt.date(2023, 11, 2)
    assert all(rows.exceptAll(store.read(d)).isEmpty() for d, rows in before.items())
    written = files_of(store)
    assert written
    assert apply_reissues(store) == 0 and files_of(store) == written


@pytest.mark.parametrize("stop", [3, 6, 11])
def test_stopped_corrections_finish_on_rerun(spark, corrected, stop):
    base, later = corrected
    store = StoppingStore(base, new_work_dir(spark, f"t-reissue-{stop}"))
    store.append("match_raw", later, "second")
    store.left = stop
    with pytest.raises(WriteStopped):
        apply_reissues(store)
    store.left = None
    assert apply_reissues(store) == 3 and _facts_hold(store)
    assert all(store.read(t).groupBy(store.read(t).columns[0]).count().where("count > 1").isEmpty() for t in DIM_TABLES)


def test_reissues_of_landed_files(spark, data_root):
    d = os.path.join(data_root, "sf0.01")
    versions = {r.match_type_number: (r.revision, r.stg_file_name)
                for r in jobs.match_latest_revision(spark, d).where("versions > 1").collect()}
    rows = jobs.apply_reissued_matches(spark, d).collect()
    assert {r.match_id: (r.revision, r.stg_file_name) for r in rows} == versions and rows


def test_field_differences_of_a_correction(spark):
    first, second = golden(), golden(city="Elsewhere", season=None)
    second["meta"]["revision"] = 2
    found = revisions.revision_field_diff(_raw(spark, [first]), _raw(spark, [second], "r2.json", "2023-12-01 10:00:00"))
    assert {(r.root, r.field, r.first_value, r.new_value) for r in found.collect()} == {
        ("meta", "revision", "1", "2"), ("info", "city", "Harbour", "Elsewhere"), ("info", "season", "2023/24", None)}


def test_chase_states_by_brute_force(spark, data_root):
    s = jobs.star(spark, os.path.join(data_root, "sf0.01"))
    want = Counter()
    for r in s.kept.select("match_type_number", "info").join(
            s.kept_innings.select("match_type_number", "innings"), "match_type_number").collect():
        info, innings = json.loads(r.info), json.loads(r.innings)
        if len(innings) < 2 or not str(info.get("overs", "")).isdigit():
            continue
        balls = [[(i, j, b) for i, o in enumerate(n["overs"], 1) for j, b in enumerate(o["deliveries"], 1)] for n in innings[:2]]
        need, left, out = 1 + sum(b["runs"]["total"] for *_, b in balls[0]), 6 * int(info["overs"]), 0
        for i, j, b in balls[1]:
            want[(r.match_type_number, i, j, need, left, out)] += 1
            need -= b["runs"]["total"]
            left -= not {"wides", "noballs"} & set(b.get("extras") or {})
            out += sum(w.get("kind") != "retired hurt" for w in b.get("wickets") or [])
    states = chases.chase_states(s.matches, s.per_ball, s.wickets)
    assert want and Counter(map(tuple, states.select(*chases.KEY, "runs_needed", "balls_left", "wickets_lost").collect())) == want


def test_chances_beat_the_share_of_won_chases(spark, data_root):
    s = jobs.star(spark, os.path.join(data_root, "sf0.1"))
    states = chases.chase_states(s.matches, s.per_ball, s.wickets).where("won is not null")
    since = dt.date(2023, 12, 29)
    share = (states.where(F.col("event_date") < F.lit(since)).groupBy("match_type_number")
             .agg(F.max(F.col("won").cast("double")).alias("w")).agg(F.avg("w")).first()[0])
    rows = chases.chase_win_probability(s.matches, s.per_ball, s.wickets, since).join(states.select(*chases.KEY, "won"), chases.KEY)
    won = F.col("won").cast("double")
    error, plain = rows.agg(F.avg((won - F.col("win_probability")) ** 2), F.avg((won - F.lit(share)) ** 2)).first()
    assert error < 0.8 * plain


def test_chances_without_earlier_chases(spark, data_root):
    s = jobs.star(spark, os.path.join(data_root, "sf0.001"))
    rows = chases.chase_win_probability(s.matches, s.per_ball, s.wickets, dt.date(1900, 1, 1))
    assert rows.count() > 0 and rows.where("win_probability <> 0.5").isEmpty()
    none = chases.chase_win_probability(s.matches.limit(0), s.per_ball, s.wickets)
    assert none.isEmpty()
