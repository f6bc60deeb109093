"""Incremental refresh: idle reruns, restart after a stopped write, commit modes."""

import os

import pytest

from creasekit import jobs
from creasekit.session import new_work_dir
from creasekit.streaming.refresh import refresh

from .conftest import StoppingStore, WriteStopped, files_of


def test_idle_refresh_adds_nothing(spark, data_root):
    rows = jobs.idle_refresh(spark, os.path.join(data_root, "sf0.001")).collect()
    assert len(rows) == 12 and all(r.rows_added == 0 for r in rows)


def test_restart_after_stop_equals_uninterrupted(spark, data_root):
    d = os.path.join(data_root, "sf0.001")
    ref, _ = jobs.refreshed_store(spark, d, "t-uninterrupted")
    files = jobs.read_landed(spark, d)
    store = StoppingStore(jobs.bootstrapped_store(spark, d, "t-base"), new_work_dir(spark, "t-stopped"), stop=3)
    try:
        refresh(store, files)
        raise AssertionError("the refresh should have stopped")
    except WriteStopped:
        pass
    store.left = None
    refresh(store, files)
    for t in ("match_raw", "match_detail_clean", "delivery_clean_tbl", "team_dim", "player_dim",
              "match_fact", "delivery_fact"):
        a, b = ref.read(t), store.read(t)
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0, t


def test_rerun_chooses_no_documents_again_once_their_tables_are_complete(spark, data_root, monkeypatch):
    d = os.path.join(data_root, "sf0.001")
    files = jobs.read_landed(spark, d)
    store = StoppingStore(jobs.bootstrapped_store(spark, d, "t-late-base"), new_work_dir(spark, "t-late"), stop=14)
    with pytest.raises(WriteStopped):
        refresh(store, files)
    assert store.batches("referee_dim") and not store.batches("delivery_fact")

    def chosen_again(*_):
        raise AssertionError("documents were chosen again")

    monkeypatch.setattr("creasekit.streaming.refresh.kept_documents", chosen_again)
    store.left = None
    refresh(store, files)
    assert store.batches("delivery_fact")


def test_second_refresh_does_no_work(spark, data_root):
    d = os.path.join(data_root, "sf0.01")
    store, first = jobs.refreshed_store(spark, d, "t-idle")
    assert first.raw_batch is not None and first.processed_batches
    before = files_of(store)
    assert before
    second = refresh(store, jobs.read_landed(spark, d))
    assert second.raw_batch is None and second.processed_batches == []
    assert files_of(store) == before


def test_marker_commits_match_rename_commits(spark, data_root):
    d = os.path.join(data_root, "sf0.001")
    a = {r.table_name: r.row_count for r in jobs.star_schema_refresh(spark, d).collect()}
    b = {r.table_name: r.row_count for r in jobs.refresh_on_object_store(spark, d).collect()}
    assert a == b


def test_bootstrap_counts_match_contract_tables(spark, data_root):
    d = os.path.join(data_root, "sf0.001")
    counts = {r.table_name: r.row_count for r in jobs.star_schema_rebuild_from_raw(spark, d).collect()}
    assert counts["match_detail_clean"] == jobs.clean_match_detail(spark, d).count()
    assert counts["delivery_clean_tbl"] == jobs.clean_deliveries(spark, d).count()
    assert counts["team_dim"] == jobs.dim_team(spark, d).count()


def test_not_null_violation_fails_the_write(spark, tmp_path):
    import pytest
    from creasekit.operators.checks import ConstraintViolation
    from creasekit.sources.store import TableStore
    store = TableStore(spark, str(tmp_path / "w"))
    bad = spark.createDataFrame([(1, None)], "team_id bigint, team_name string")
    with pytest.raises(ConstraintViolation):
        store.replace("team_dim", bad)
    with pytest.raises(ConstraintViolation):
        store.append("team_dim", bad, "b1")
    assert store.read("team_dim").count() == 0
    store.append("team_dim", spark.createDataFrame([(1, "A")], "team_id bigint, team_name string"), "b2")
    assert store.read("team_dim").count() == 1


def test_bulk_load_aborts_without_writing(spark, data_root):
    import pytest
    from creasekit.sources import landed
    from creasekit.sources.store import TableStore
    from creasekit.streaming.refresh import LoadRejected, bulk_load, load_new_files
    d = os.path.join(data_root, "sf0.01")
    files = jobs.read_landed(spark, d)
    raw = jobs.read_raw(spark, d)
    chosen_rejects = landed.load_rejects(landed.chosen_files(files, raw)).count()
    store = TableStore(spark, os.path.join(jobs.new_work_dir(spark, "abort"), "s"),
                       external={"match_raw": [f"{d}/match_raw.parquet"]})
    if chosen_rejects:
        with pytest.raises(LoadRejected):
            bulk_load(store, files)
        assert store.read("match_raw").count() == raw.count()
    load_new_files(store, files, on_error="continue")
    once = store.read("match_raw").count()
    load_new_files(store, files, on_error="continue")
    assert store.read("match_raw").count() == once > raw.count()
