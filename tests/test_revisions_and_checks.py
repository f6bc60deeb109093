"""Revision upsert, squad checks and foreign keys against plain-Python computations."""

import json
import os
from collections import Counter, defaultdict

from creasekit import jobs
from creasekit.sources import landed


def test_latest_revision_by_brute_force(spark, data_root):
    d = os.path.join(data_root, "sf0.01")
    raw = jobs.read_raw(spark, d)
    new = landed.raw_rows(landed.chosen_files(jobs.read_landed(spark, d), raw))
    cands = defaultdict(list)
    for r in raw.unionByName(new).collect():
        m = json.loads(r.info).get("match_type_number")
        rev = json.loads(r.meta).get("revision")
        cands[m].append((rev, r))
    want = {}
    for m, rows in cands.items():
        def key(item):
            rev, r = item
            return (rev is not None, rev or 0, r.stg_modified_ts, r.stg_file_name, r.stg_file_row_number)
        rev, best = max(rows, key=key)
        want[m] = (rev, best.stg_file_name, best.stg_file_row_number, best.stg_file_hashkey,
                   len({r.stg_file_hashkey for _, r in rows}))
    got = {r.match_type_number: (r.revision, r.stg_file_name, r.stg_file_row_number, r.stg_file_hashkey,
                                 r.versions) for r in jobs.match_latest_revision(spark, d).collect()}
    assert got == want


def test_squad_size_check_by_brute_force(spark, data_root):
    d = os.path.join(data_root, "odd")
    kept = {}
    for r in jobs.read_raw(spark, d).collect():
        info = json.loads(r.info)
        key = (r.stg_modified_ts, r.stg_file_name, r.stg_file_row_number, r.stg_file_hashkey)
        m = info.get("match_type_number")
        if m not in kept or key < kept[m][0]:
            kept[m] = (key, info)
    want = {}
    for m, (_, info) in kept.items():
        players = info.get("players") or {}
        sizes = [len(v) for v in players.values()]
        repeats = sum(sum(1 for c in Counter(json.dumps(x) for x in v).values() if c > 1)
                      for v in players.values())
        ok = (sorted(players) == sorted(set(info.get("teams") or [])) and len(players) == 2
              and len(info.get("teams") or []) == 2 and sizes and min(sizes) == max(sizes) == 11
              and repeats == 0)
        if not ok:
            want[m] = (len(players), min(sizes, default=0), max(sizes, default=0), repeats)
    got = {r.match_type_number: (r.squad_keys, r.min_size, r.max_size, r.repeats)
           for r in jobs.squad_size_check(spark, d).collect()}
    assert got == want


def test_foreign_key_orphans_are_dropped_matches(spark, data_root):
    d = os.path.join(data_root, "sf0.01")
    orphans = {(r.child_table, r.child_column, r.key_value): r.rows
               for r in jobs.check_foreign_key(spark, d).collect()}
    facts = {r.match_id for r in jobs.fact_match(spark, d).collect()}
    per_match = Counter(r.match_id for r in jobs.fact_delivery(spark, d).collect())
    want = {("delivery_fact", "match_id", m): n for m, n in per_match.items() if m not in facts}
    assert orphans == want
