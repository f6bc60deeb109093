"""Load history, the standing refresh, and what a refresh reads."""

import datetime as dt
import hashlib
import json
import os
import time

import pytest

from creasekit import jobs
from creasekit.functions.framing import split_documents
from creasekit.plans.star_schema import empty_store, write_layers
from creasekit.session import new_work_dir
from creasekit.sources import landed
from creasekit.streaming import ingest
from creasekit.streaming.refresh import load_new_files, refresh

from .conftest import files_of, golden, raw_rows

FILES = "source string, file_name string, last_modified timestamp, body string"
T0 = dt.datetime(2024, 1, 1)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_history_by_brute_force(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    files = jobs.read_landed(spark, d).collect()
    known = {r.stg_file_hashkey for r in jobs.read_raw(spark, d).collect()}
    md5 = {f: hashlib.md5(f.body.encode()).hexdigest() for f in files}
    first = {}
    for f in sorted(files, key=lambda f: (f.last_modified, f.source, f.file_name)):
        first.setdefault(md5[f], f)
    want = set()
    for f in files:
        docs = split_documents(f.body)
        good = sum(d["is_match"] for d in docs or [])
        bad = len(docs or []) - good
        reason = "parse" if docs is None else "roots" if bad else None
        if md5[f] in known or first[md5[f]] != f:
            fate = ("already_loaded" if md5[f] in known else "duplicate", 0, 0, None)
        else:
            fate = ("loaded" if reason is None else "partial" if good else "rejected", good, bad, reason)
        want.add((f.source, f.file_name, md5[f], f.last_modified, *fate))
    rows = jobs.load_history(spark, d).collect()
    assert len(rows) == len(files) and set(map(tuple, rows)) == want


def test_known_files_are_skipped_and_changed_ones_loaded(spark, tmp_path):
    store = ingest.stream_store(spark, str(tmp_path / "store"))
    one, two = json.dumps(golden()), json.dumps(golden(match_type_number=9002))
    landed = [("stage", "a.json", T0, one), ("stage", "b.json", T0, "{not json")]
    assert load_new_files(store, spark.createDataFrame(landed, FILES))[0] is not None
    before = files_of(store)
    assert before
    # The bodies of known files are never read: these would fail the load.
    unread = spark.createDataFrame(landed, FILES).selectExpr("source", "file_name", "last_modified", "raise_error('read') as body")
    assert load_new_files(store, unread)[0] is None and files_of(store) == before
    landed[0] = ("stage", "a.json", T0 + dt.timedelta(days=1), two)
    load_new_files(store, spark.createDataFrame(landed, FILES))
    assert store.read("match_raw").count() == 2 and store.read("load_rejects").count() == 1


def test_refresh_after_abandoned_match_reads_its_own_balls(spark, tmp_path, monkeypatch):
    store = ingest.stream_store(spark, str(tmp_path / "store"))
    abandoned = {**golden(match_type_number=9002), "innings": []}
    write_layers(store, raw_rows(spark, [golden(), abandoned]))
    read, seen = store.read, []
    monkeypatch.setattr(store, "read", lambda table, **k: (seen.append(table), read(table, **k))[1])
    new = json.dumps(golden(match_type_number=9003))
    refresh(store, spark.createDataFrame([("stage", "c.json", T0, new)], FILES))
    assert "delivery_clean_tbl" not in seen
    assert {r.match_id for r in read("delivery_fact").collect()} == {r.match_id for r in read("match_fact").collect()} == {9001, 9003}


def test_standing_refresh_fills_the_facts(spark, tmp_path):
    root, feed = str(tmp_path / "store"), str(tmp_path / "feed")
    store = ingest.stream_store(spark, root)
    for k in (1, 2):
        body = json.dumps(golden(match_type_number=9000 + k))
        rows = [("stage", f"{k}.json", T0 + dt.timedelta(days=k), body), ("bucket", f"bad{k}.json", T0, f"{{{k}")]
        spark.createDataFrame(rows, FILES).coalesce(1).write.parquet(f"{feed}/{k}")
        query = ingest.start_refresh(ingest.read_landed_feed(spark, feed), store, f"{root}/_ck", "standing")
        while query.isActive and not query.recentProgress:  # the first batch starts at once
            time.sleep(0.1)
        assert query.exception() is None
        query.stop()
        assert store.read("match_fact").count() == k and store.read("load_rejects").count() == k
    assert store.read("match_raw").count() == 2


def test_a_directory_load_opens_new_files_only(spark, tmp_path):
    # Made-up landed files; one name holds characters that globs use, another a space.
    def land(name, number):
        document = {"meta": {}, "info": {"match_type_number": number}, "innings": []}
        (tmp_path / name).write_text(json.dumps(document), encoding="utf-8")

    names = ["a.json", "b [1].json", "c {x}é.json"]
    for k, name in enumerate(names):
        land(name, k)
    store = empty_store(spark, new_work_dir(spark, "directory"))
    first = landed.new_files_in(spark, str(tmp_path), "stage", store.read("load_history"))
    assert sorted(r.file_name for r in first.collect()) == names
    load_new_files(store, first)
    assert landed.new_files_in(spark, str(tmp_path), "stage", store.read("load_history")) is None
    land("d *new.json", 9)
    os.utime(tmp_path / "d *new.json", (1, 1))  # older than every known file
    second = landed.new_files_in(spark, str(tmp_path), "stage", store.read("load_history"))
    assert len(second.inputFiles()) == 1 and [r.file_name for r in second.collect()] == ["d *new.json"]
    load_new_files(store, second)
    assert store.count("match_raw") == 4 and store.count("load_history") == 4


def test_a_load_compares_only_the_keys_of_its_files(spark):
    raw = spark.createDataFrame([(f"k{i % 500}",) for i in range(1000)] + [(None,)], "stg_file_hashkey string")
    files = spark.createDataFrame([("k1",), ("k1",), ("new",), (None,)], "stg_file_hashkey string")
    assert [r[0] for r in landed.loaded_keys(raw, files).collect()] == ["k1"]
