"""Landed-file queries against a plain-Python computation over the same tables.

The Python side frames bodies differently from the library (whole-body parse,
then line by line), which covers the shapes the landed tables hold: one
document, one array of documents, or one document per line.
"""

import datetime as dt
import hashlib
import json
import os
from collections import Counter

from creasekit import jobs


def _frame(body):
    text = body[1:] if body.startswith("﻿") else body
    if not text.strip():
        return None
    try:
        value = json.loads(text)
        return value if isinstance(value, list) else [value]
    except ValueError:
        pass
    docs = []
    for line in text.splitlines():
        if not line.strip():
            continue
        try:
            docs.append(json.loads(line))
        except ValueError:
            return None
    return docs


def _is_match(doc):
    return (isinstance(doc, dict) and isinstance(doc.get("meta"), dict)
            and isinstance(doc.get("info"), dict) and isinstance(doc.get("innings"), list))


def _files(spark, d):
    out = []
    for r in spark.read.parquet(f"{d}/stage_files.parquet").collect():
        out.append(("stage", r.file_path, r.last_modified, r.body))
    for r in spark.read.parquet(f"{d}/bucket_objects.parquet").collect():
        out.append(("bucket", r.object_key, r.last_modified, r.body))
    return out


def test_document_split_and_rejects(spark, data_root):
    d = os.path.join(data_root, "sf0.01")
    want_docs, want_rejects = {}, set()
    for source, name, _, body in _files(spark, d):
        docs = _frame(body)
        if docs is None:
            want_rejects.add((source, name, None, "parse"))
            continue
        for i, doc in enumerate(docs, start=1):
            want_docs[(source, name, i)] = (_is_match(doc), doc)
            if not _is_match(doc):
                want_rejects.add((source, name, i, "roots"))
    got = {(r.source, r.file_name, r.row_number): r for r in jobs.json_document_split(spark, d).collect()}
    assert got.keys() == want_docs.keys()
    for k, (is_match, doc) in want_docs.items():
        r = got[k]
        assert r.is_match == is_match
        if is_match:
            assert json.loads(r.meta) == doc["meta"] and json.loads(r.info) == doc["info"]
            assert json.loads(r.innings) == doc["innings"]
            assert r.match_type_number == doc["info"].get("match_type_number")
    rejects = {(r.source, r.file_name, r.row_number, r.reason) for r in jobs.load_rejects(spark, d).collect()}
    assert rejects == want_rejects


def test_load_verification_and_lineage(spark, data_root):
    d = os.path.join(data_root, "sf0.01")
    files = _files(spark, d)
    loaded = {r.stg_file_hashkey for r in jobs.read_raw(spark, d).select("stg_file_hashkey").collect()}
    keyed = [(s, n, t, b, hashlib.md5(b.encode("utf-8")).hexdigest()) for s, n, t, b in files]
    first = {}
    for s, n, t, b, h in keyed:
        if h in loaded:
            continue
        if h not in first or (t, s, n) < first[h][:3]:
            first[h] = (t, s, n)
    chosen = {(s, n) for (t, s, n) in first.values()}
    want = Counter()
    for s, n, t, b, h in keyed:
        docs = _frame(b)
        want[(s, "files")] += 1
        if h in loaded:
            want[(s, "already_loaded")] += 1
        elif (s, n) not in chosen:
            want[(s, "duplicate_content")] += 1
        else:
            if docs is None or any(not _is_match(x) for x in docs):
                want[(s, "rejected_files")] += 1
            want[(s, "loaded_documents")] += sum(1 for x in (docs or []) if _is_match(x))
    for r in jobs.load_verification(spark, d).collect():
        for col in ("files", "already_loaded", "duplicate_content", "rejected_files", "loaded_documents"):
            assert r[col] == want[(r.source, col)], (r.source, col)
    lineage = {(r.source, r.stg_file_name, r.stg_file_row_number): r.stg_file_hashkey
               for r in jobs.file_lineage(spark, d).collect()}
    for s, n, t, b, h in keyed:
        for i, _ in enumerate(_frame(b) or [], start=1):
            assert lineage[(s, n, i)] == h


def test_late_file_report(spark, data_root):
    d = os.path.join(data_root, "sf0.01")
    want = Counter()

    def consider(source, name, row, info, ts):
        dates = info.get("dates") or []
        try:
            match_date = dt.date.fromisoformat(dates[0])
        except (IndexError, TypeError, ValueError):
            return
        landed_day = ts.astimezone(dt.timezone.utc).date() if ts.tzinfo else ts.date()
        late = (landed_day - match_date).days
        if late > 30:
            want[(source, name, row, info.get("match_type_number"), match_date, late)] += 1

    for r in jobs.read_raw(spark, d).collect():
        consider("raw", r.stg_file_name, r.stg_file_row_number, json.loads(r.info), r.stg_modified_ts)
    for s, n, t, b in _files(spark, d):
        for i, doc in enumerate(_frame(b) or [], start=1):
            if _is_match(doc):
                consider(s, n, i, doc["info"], t)
    got = Counter((r.source, r.file_name, r.row_number, r.match_type_number, r.match_date, r.days_late)
                  for r in jobs.late_file_report(spark, d).collect())
    assert got == want
