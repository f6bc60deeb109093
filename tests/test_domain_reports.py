"""Reports checked against brute-force computations over the raw documents in plain Python."""

import json
import os
from collections import defaultdict

from creasekit import jobs


def _kept_docs(spark, data_dir):
    """First-loaded document per match, chosen in Python (earliest time, name, row)."""
    rows = jobs.read_raw(spark, data_dir).collect()
    best = {}
    for r in rows:
        m = json.loads(r.info).get("match_type_number")
        key = (r.stg_modified_ts, r.stg_file_name, r.stg_file_row_number, r.stg_file_hashkey)
        if m not in best or key < best[m][0]:
            best[m] = (key, json.loads(r.info), json.loads(r.innings))
    return {m: (info, innings) for m, (_, info, innings) in best.items()}


def test_partnerships_by_brute_force(spark, data_root):
    d = os.path.join(data_root, "sf0.01")
    want = defaultdict(lambda: [0, 0])
    for m, (_, innings) in _kept_docs(spark, d).items():
        for i, inn in enumerate(innings, start=1):
            for over in inn.get("overs", []):
                for ball in over.get("deliveries", []):
                    a, b = ball.get("batter"), ball.get("non_striker")
                    if a is None or b is None:
                        continue
                    k = (m, i, inn.get("team"), min(a, b), max(a, b))
                    want[k][0] += ball["runs"]["total"]
                    want[k][1] += 1
    got = {(r.match_type_number, r.innings_no, r.team_name, r.batter_1, r.batter_2): [r.runs, r.balls]
           for r in jobs.partnership_runs(spark, d).collect()}
    assert got == dict(want)


def test_over_run_rates_by_brute_force(spark, data_root):
    d = os.path.join(data_root, "sf0.01")
    acc = defaultdict(lambda: defaultdict(lambda: [0, 0]))
    for m, (info, innings) in _kept_docs(spark, d).items():
        for i, inn in enumerate(innings, start=1):
            for over in inn.get("overs", []):
                slot = acc[(info.get("match_type"), over["over"] + 1)][(m, i)]
                for ball in over.get("deliveries", []):
                    slot[0] += ball["runs"]["total"]
                    slot[1] += len(ball.get("wickets") or [])
    got = {(r.match_type, r.over): (r.innings, r.runs, r.wickets, r.runs_per_over)
           for r in jobs.over_run_rates(spark, d).collect()}
    want = {}
    for k, per_innings in acc.items():
        runs = sum(v[0] for v in per_innings.values())
        want[k] = (len(per_innings), runs, sum(v[1] for v in per_innings.values()), runs / len(per_innings))
    assert got.keys() == want.keys()
    for k in want:
        assert got[k][:3] == want[k][:3] and abs(got[k][3] - want[k][3]) < 1e-9
