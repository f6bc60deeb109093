"""Stream ingest under a processing-time trigger, restart from checkpoint, and stores over outside tables."""

import datetime as dt
import json

from creasekit.sources.store import TableStore
from creasekit.streaming import ingest

# A made-up match document and landed files for the test.
DOC = {"meta": {"revision": 1}, "info": {"match_type_number": 1, "teams": ["A", "B"]}, "innings": []}


def _feed_file(spark, path, rows):
    df = spark.createDataFrame(rows, "source string, file_name string, last_modified timestamp, body string")
    df.coalesce(1).write.parquet(path)


def test_processing_time_trigger_and_restart(spark, tmp_path):
    root, feed = str(tmp_path / "store"), str(tmp_path / "feed")
    store = ingest.stream_store(spark, root)
    t0 = dt.datetime(2024, 1, 1)
    doc2 = {**DOC, "info": {**DOC["info"], "match_type_number": 2}}
    _feed_file(spark, f"{feed}/a", [("stage", "one.json", t0, json.dumps(DOC)),
                                    ("stage", "bad.json", t0, "{not json")])
    q = ingest.start_ingest(ingest.read_landed_feed(spark, feed), store, f"{root}/_ck", "t", trigger="1 second")
    q.processAllAvailable()
    q.stop()
    assert store.read("match_raw").count() == 1
    assert [r.reason for r in store.read("load_rejects").collect()] == ["parse"]
    _feed_file(spark, f"{feed}/b", [("stage", "two.json", t0 + dt.timedelta(days=1), json.dumps(doc2)),
                                    ("bucket", "copy.json", t0 + dt.timedelta(days=2), json.dumps(DOC))])
    q = ingest.start_ingest(ingest.read_landed_feed(spark, feed), store, f"{root}/_ck", "t", trigger="1 second")
    q.processAllAvailable()
    q.stop()
    names = sorted(r.stg_file_name for r in store.read("match_raw").collect())
    assert names == ["one.json", "two.json"]


def test_outside_tables_are_read_in_place_and_never_written(spark, tmp_path):
    base = TableStore(spark, str(tmp_path / "base"))
    teams = spark.createDataFrame([(1, "A")], "team_id bigint, team_name string")
    base.replace("team_dim", teams)
    other = TableStore(spark, str(tmp_path / "other"), external={"team_dim": base.data_paths("team_dim")})
    assert other.count("team_dim") == 1
    other.append("team_dim", spark.createDataFrame([(2, "B")], "team_id bigint, team_name string"), "b1")
    assert other.count("team_dim") == 2 and base.count("team_dim") == 1
    assert other.batches("team_dim") == ["b1"] and base.batches("team_dim") == []


def test_directory_stream_ingest(spark, tmp_path):
    from creasekit.sources import landed
    root, stage = str(tmp_path / "store"), tmp_path / "stage"
    (stage / "matches").mkdir(parents=True)
    doc2 = {**DOC, "info": {**DOC["info"], "match_type_number": 2}}
    (stage / "matches" / "bundle_1.json").write_text(json.dumps([DOC, doc2]), encoding="utf-8")
    store = ingest.stream_store(spark, root)
    files = landed.read_landed_dir(spark, str(stage), "stage", stream=True, max_files_per_trigger=1)
    ingest.run_to_end(ingest.start_ingest(files, store, f"{root}/_ck", "dir"))
    rows = sorted((r.stg_file_name, r.stg_file_row_number) for r in store.read("match_raw").collect())
    assert rows == [("matches/bundle_1.json", 1), ("matches/bundle_1.json", 2)]
    (stage / "matches" / "late.json").write_text(json.dumps(DOC) + "\n", encoding="utf-8")
    files = landed.read_landed_dir(spark, str(stage), "stage", stream=True, max_files_per_trigger=1)
    ingest.run_to_end(ingest.start_ingest(files, store, f"{root}/_ck", "dir"))
    assert store.read("match_raw").count() == 3


def test_new_checkpoint_under_the_same_name_loads_its_files(spark, tmp_path):
    root, feed = str(tmp_path / "store"), str(tmp_path / "feed")
    store = ingest.stream_store(spark, root)
    t0 = dt.datetime(2024, 1, 1)
    doc2 = {**DOC, "info": {**DOC["info"], "match_type_number": 2}}
    for k, doc in enumerate((DOC, doc2)):
        _feed_file(spark, f"{feed}/{k}", [("stage", f"{k}.json", t0, json.dumps(doc))])
        ingest.run_to_end(ingest.start_ingest(ingest.read_landed_feed(spark, feed), store, f"{root}/_ck{k}", "same"))
    assert sorted(r.stg_file_name for r in store.read("match_raw").collect()) == ["0.json", "1.json"]
    # A consumer that starts now gets none of these rows, and every later one.
    ingest.run_to_end(ingest.start_change_feed(store, "late", f"{root}/_feed"))
    assert store.read("change_feed").count() == 0
    doc3 = {**DOC, "info": {**DOC["info"], "match_type_number": 3}}
    _feed_file(spark, f"{feed}/2", [("stage", "2.json", t0, json.dumps(doc3))])
    ingest.run_to_end(ingest.start_ingest(ingest.read_landed_feed(spark, feed), store, f"{root}/_ck1", "same"))
    ingest.run_to_end(ingest.start_change_feed(store, "late", f"{root}/_feed"))
    assert [r.stg_file_name for r in store.read("change_feed").collect()] == ["2.json"]
