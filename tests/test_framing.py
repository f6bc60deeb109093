"""Framing landed bodies into documents, lineage, load-once and rejects."""

import hashlib
import json

from creasekit.functions.framing import split_documents, with_documents
from creasekit.sources import landed

MATCH = {"meta": {"revision": 1}, "info": {"match_type_number": 7}, "innings": []}


def test_split_shapes():
    one = json.dumps(MATCH)
    assert [d["row_number"] for d in split_documents(one)] == [1]
    bundle = split_documents(json.dumps([MATCH, MATCH, {"info": {}}]))
    assert [d["is_match"] for d in bundle] == [True, True, False]
    lines = split_documents(one + "\n" + one + "\n")
    assert len(lines) == 2 and all(d["match_type_number"] == 7 for d in lines)
    assert split_documents("﻿" + one)[0]["is_match"]
    pretty = split_documents(json.dumps(MATCH, indent=2))
    assert json.loads(pretty[0]["doc"]) == MATCH


def test_split_rejects_partial_and_empty_bodies():
    # Truncated, trailing-garbage and HTML bodies are made up for the test.
    one = json.dumps(MATCH)
    for bad in ("", "   \n", one[:-5], one + " trailing", "<html>error</html>"):
        assert split_documents(bad) is None
    assert split_documents("[]") == []
    assert split_documents("null") == [
        {"row_number": 1, "doc": "null", "is_match": False, "match_type_number": None}]


def _files(spark, rows):
    return spark.createDataFrame(rows, "source string, file_name string, last_modified timestamp, body string")


def test_documents_round_trip_and_lineage(spark):
    import datetime as dt
    t = dt.datetime(2024, 1, 1)
    # Made-up landed files: a bundle, a BOM-prefixed file, a broken file and a non-match.
    body_a = json.dumps([MATCH, {**MATCH, "info": {"match_type_number": 8}}])
    body_b = "﻿" + json.dumps(MATCH)
    rows = [("stage", "a.json", t, body_a), ("bucket", "b.json", t, body_b),
            ("stage", "c.json", t, '{"meta": {'), ("stage", "d.json", t, json.dumps({"meta": {}}))]
    files = _files(spark, rows)
    docs = landed.json_document_split(files).collect()
    assert sorted((d.file_name, d.row_number, d.is_match) for d in docs) == [
        ("a.json", 1, True), ("a.json", 2, True), ("b.json", 1, True), ("d.json", 1, False)]
    for d in docs:
        if d.is_match:
            assert json.loads(d.info)["match_type_number"] in (7, 8)
            assert json.loads(d.innings) == [] and json.loads(d.meta) == {"revision": 1}
    lineage = {(r.stg_file_name, r.stg_file_row_number): r.stg_file_hashkey
               for r in landed.file_lineage(files).collect()}
    assert lineage[("b.json", 1)] == hashlib.md5(body_b.encode("utf-8")).hexdigest()
    rejects = sorted((r.file_name, r.row_number, r.reason) for r in landed.load_rejects(files).collect())
    assert rejects == [("c.json", None, "parse"), ("d.json", 1, "roots")]


def test_load_once_skips_loaded_and_duplicate_content(spark):
    import datetime as dt
    body = json.dumps(MATCH)
    loaded_body = json.dumps({**MATCH, "info": {"match_type_number": 99}})
    files = _files(spark, [
        ("stage", "x.json", dt.datetime(2024, 1, 2), body),
        ("bucket", "y.json", dt.datetime(2024, 1, 2), body),
        ("stage", "z.json", dt.datetime(2024, 1, 1), loaded_body)])
    raw = spark.createDataFrame([(hashlib.md5(loaded_body.encode()).hexdigest(),)], "stg_file_hashkey string")
    chosen = [(r.source, r.file_name) for r in landed.load_once(files, raw).collect()]
    assert chosen == [("bucket", "y.json")]


def test_read_landed_dir_gives_relative_names_and_text(spark, tmp_path):
    import os
    root = tmp_path / "stage"
    (root / "matches" / "json").mkdir(parents=True)
    body = "﻿" + json.dumps(MATCH)
    (root / "matches" / "json" / "one (1).json").write_bytes(body.encode("utf-8"))
    (root / "top.json").write_text("[" + json.dumps(MATCH) + "]", encoding="utf-8")
    files = landed.read_landed_dir(spark, str(root), "stage")
    got = {r.file_name: r.body for r in files.collect()}
    assert set(got) == {"matches/json/one (1).json", "top.json"}
    assert got["matches/json/one (1).json"] == body
    docs = landed.json_document_split(files).collect()
    assert len(docs) == 2 and all(d.is_match for d in docs)
    assert os.path.isdir(root)


def test_bodies_outside_the_json_standard_are_rejected_and_odd_strings_survive():
    # Made-up bodies: NaN, nesting beyond what can be read, and an unpaired surrogate escape.
    assert split_documents('{"meta": NaN}') is None
    assert split_documents("[" * 200_000) is None
    documents = split_documents('[{"a": "\\ud800"}, {"b": 1}]')
    assert [d["doc"].encode() for d in documents] == [b'{"a":"\\ud800"}', b'{"b":1}']


def test_spark_frames_bodies_as_the_helper_does(spark):
    # Made-up bodies of every form, whole and broken.
    one, pretty = json.dumps(MATCH), json.dumps(MATCH, indent=1)
    odd = [{**MATCH, "info": {"match_type_number": n}} for n in (5.0, 5.5, "5", True, None, 1e30, -(2 ** 63), 2 ** 63, [1])]
    bodies = [None, "", " \n", one, "﻿" + pretty + "\n\n", one + "\n" + one, one + one, one + ",", one[:-3], one + " x", "null", "5",
              "[]", "[null]", '["a", {"meta": {}}, [1]]', json.dumps([MATCH] * 3), json.dumps([MATCH]) + " []", "<html>", "1], [2",
              '1,"end', '{"meta": NaN}', '{"a": 1, "a": 2}', '[{"a": "\\ud800"}, {"b": 1}]', '["{\\"meta\\": {}}"]', "[" * 3000,
              json.dumps({**MATCH, "meta": [], "innings": {}}), *map(json.dumps, odd), "[1, 2", "\xa0" + one]
    rows = with_documents(spark.createDataFrame(list(enumerate(bodies)), "n int, body string")).orderBy("n").collect()

    def told(docs):
        if docs is None:
            return None
        return [(d["row_number"], d["is_match"], d["match_type_number"], json.loads(d["doc"]) if (d["doc"] or "")[:1] == "{" else None)
                for d in docs]

    for r in rows:
        assert told(r.docs) == told(split_documents(r.body)), r.body
