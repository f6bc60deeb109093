"""Joins, files, mixing, packing and fingerprints against brute force and exact round trips."""

import hashlib
import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from creasekit.llm import fingerprints, mixing, packing, similarity_join, token_files, url_rules, warc
from creasekit.llm.tokens import TokenEncoder, default_tokenizer
from creasekit.session import new_work_dir


def _ids(text, end):
    ids = Tokenizer.from_file(default_tokenizer()).encode(text or "", add_special_tokens=False).ids + [end]
    return np.array(ids, "<u4")


def test_similar_documents_equal_brute_force(odd, none):
    rows = odd.select("doc_id", "text").collect()
    sets = []
    for r in rows:
        words = (r.text or "").encode().split()
        n = min(5, len(words))
        sets.append({tuple(words[i:i + n]) for i in range(len(words) - n + 1)} if words else set())
    alike = lambda a, b: bool(a) and len(a & b) >= 0.8 * len(a | b)
    want = Counter((r.doc_id, sum(alike(a, b) for k, b in enumerate(sets) if k != i)) for i, (r, a) in enumerate(zip(rows, sets)))
    found = similarity_join.similar_documents(odd)
    assert Counter((r.doc_id, r.links) for r in found.collect()) == want
    assert found.where("doc_id in (1, 2, 3)").select("group_id").distinct().collect() == [(1,)]
    kept = similarity_join.without_near_copies(odd)
    assert kept.columns == odd.columns and kept.count() == found.where("first").count() == odd.count() - 3
    assert similarity_join.similar_documents(none).count() == 0


def test_large_buckets_are_compared_whole(spark):
    base = [f"w{i}" for i in range(300)]
    rows = [(k, " ".join([*base[:k], f"new{k}", *base[k + 1:]])) for k in range(60)]
    found = similarity_join.similar_documents(spark.createDataFrame(rows, "doc_id bigint, text string"), small=4, block=16)
    assert {(r.links, r.group_id) for r in found.collect()} == {(59, 0)}


def test_packing_keeps_every_token_once(odd, none):
    pieces = packing.pack_documents(odd, default_tokenizer(), limit=256, block_size=16).toPandas()
    want = Counter()
    for r in odd.select("doc_id", "text").collect():
        ids = _ids(r.text, 0)
        want.update((r.doc_id or -1, s, len(ids[s:s + 256]), zlib.crc32(ids[s:s + 256].tobytes())) for s in range(0, len(ids), 256))
    columns = pieces[["doc_id", "start", "length", "ids_crc32"]].fillna(-1).astype("int64")
    assert Counter(columns.itertuples(index=False, name=None)) == want
    for _, one in pieces.sort_values("offset").groupby("sequence_id"):
        assert one["offset"].tolist() == (one["length"].cumsum() - one["length"]).tolist() and one["length"].sum() <= 256
    assert packing.pack_documents(none, default_tokenizer()).count() == 0


def test_children_keep_every_piece_and_never_get_worse():
    lengths = np.random.default_rng(5).integers(30, 70, 90).tolist()
    start = [packing.pack(lengths, 100), [[i] for i in range(90)]]
    best = packing.evolve(start, lengths, 100, 60, seed=1)[0]
    assert sorted(i for s in best for i in s) == list(range(90))
    assert max(sum(lengths[i] for i in s) for s in best) <= 100 and len(best) <= len(start[0])


@pytest.mark.parametrize("kind", ["bytes", "bits"])
def test_token_files_give_back_every_id(spark, odd, none, kind):
    folder = new_work_dir(spark, "ids")
    files = token_files.write_token_files(odd, folder, default_tokenizer(), block_size=1000, kind=kind)
    rows = token_files.read_token_files(files).orderBy("start").collect()
    assert [r.start for r in rows] == [sum(x.n_tokens for x in rows[:k]) for k in range(len(rows))]
    assert [r.doc_id or 0 for r in rows] == sorted(r.doc_id or 0 for r in rows)
    want = Counter((r.doc_id, zlib.crc32(_ids(r.text, 2).tobytes())) for r in odd.select("doc_id", "text").collect())
    assert Counter((r.doc_id, r.ids_crc32) for r in rows) == want
    assert token_files.read_token_files(token_files.write_token_files(none, folder, default_tokenizer())).count() == 0


def test_archives_give_back_every_page(spark, none):
    big = "<p>é" * 9000
    pages = [(1, "http://a/", big), (2, None, big), (3, "x", None), (4, "x", ""), (5, "http://ü/ b", "short"), (6, "x", "short"),
             (None, "x", big), (7, "x", "y" * 100), (7, "x", "y" * 100)]
    frame = spark.createDataFrame(pages, "page_id bigint, url string, html string").selectExpr("*", "1 as first_id", "2 as n")
    rows = warc.read_archives(warc.write_archives(frame, new_work_dir(spark, "warc"), segment_bytes=5000)).collect()
    digest = lambda html: hashlib.sha256((html or "").encode()).hexdigest()
    revisits = {2: 1, None: 1}
    want = Counter((i, len((h or "").encode()), digest(h), "revisit" if i in revisits else "response", revisits.get(i)) for i, _, h in pages)
    assert Counter(map(tuple, rows)) == want
    empty = none.selectExpr("doc_id as page_id", "text as url", "text as html")
    assert warc.read_archives(warc.write_archives(empty, new_work_dir(spark, "warc"))).count() == 0
    with pytest.raises(ValueError):
        warc.unchunked(b"5\r\nabcdefg\r\n0\r\n\r\n")


def test_mix_meets_its_targets(spark, data_root, odd, none):
    rows = mixing.document_mix(spark, f"{data_root}/sf0.01")
    sources = rows.join(spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").select("doc_id", "source"), "doc_id")
    for s in sources.groupBy("source").agg({"taken": "sum", "target": "max", "source_size": "max"}).collect():
        assert abs(s["sum(taken)"] - s["max(target)"]) <= 0.02 * s["max(target)"] <= 0.04 * s["max(source_size)"] + 1e-6
    assert rows.where("taken > 2 * size").count() == 0
    mixed = mixing.mixed_documents(odd)
    assert mixed.columns == odd.columns and mixed.count() == mixing.mix(odd).groupBy().sum("copies").first()[0]
    assert mixing.mix(odd).count() == odd.count() and mixing.mix(none).count() == 0


def test_mix_meets_its_targets_around_a_very_long_document(spark):
    sizes = [20 + k % 60 for k in range(300)]
    rows = [(1000 * s + k, "w " * n, f"{s}") for s in range(6) for k, n in enumerate([*sizes, sum(sizes) * (1 + s) // 6])]
    documents = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    found = mixing.mix(documents, weights=(8, 9, 11, 12, 13, 8), budget=1.0).join(documents, "doc_id")
    for s in found.groupBy("source").agg({"taken": "sum", "target": "max"}).collect():
        assert abs(s["sum(taken)"] - s["max(target)"]) <= 0.005 * s["max(target)"]


def test_fingerprints_follow_edits(odd, none):
    rows = odd.where("doc_id between 20 and 29").select("doc_id", "text").orderBy("doc_id", ascending=False).collect()
    found = {r.doc_id: r for r in fingerprints.compare_edits(odd.where("doc_id between 20 and 29")).collect()}
    for k, r in enumerate(rows):
        new = fingerprints.edited(r.text, rows[(k + 1) % len(rows)].text)
        assert found[r.doc_id].edited_sha256 == hashlib.sha256(new.encode()).hexdigest()
        assert found[r.doc_id].near_edited > 0.4 > found[r.doc_id].near_next
    assert fingerprints.compare_edits(odd).count() == odd.count() and fingerprints.compare_edits(none).count() == 0
    assert fingerprints.likeness(fingerprints.fingerprint("a"), fingerprints.fingerprint("a")) == 1


def test_an_insertion_changes_few_leaves_of_a_long_line():
    line = " ".join(f"w{k * 7919 % 1000}" for k in range(900))
    assert fingerprints.likeness(fingerprints.fingerprint(line), fingerprints.fingerprint("x" + line)) > 0.9
    assert "".join(fingerprints.pieces(line)) == line and fingerprints.pieces("a" * 1000) in (["a" * 1000], ["aaaa", "a" * 996])


def test_rules_are_mined_from_deep_folders_and_queries(spark):
    parts = [url_rules.url_parts("h.net", f"/{k}/x/{'ads' if k % 2 else 'news'}/{k}", "q=1&page=2") for k in range(60)]
    assert parts[1] == ["domain=h.net", "folder=1", "folder=ads", "folder=x", "query=page", "query=q", "site=h.net", "top=net"]
    labelled = spark.createDataFrame([(p, "block" if "folder=ads" in p else "allow") for p in parts], "parts array<string>, verdict string")
    mined = url_rules.mine_rules(labelled, least_support=0.1)
    assert mined.verdict(["folder=ads"]) == "block" and mined.verdict(["folder=news"]) == "allow"


def test_blocks_bound_the_shingles_compared_at_once(spark, odd, monkeypatch):
    want = {r.doc_id: r.links for r in similarity_join.similar_documents(odd).collect()}
    monkeypatch.setattr(similarity_join, "BLOCK_SHINGLES", 1)
    assert {r.doc_id: r.links for r in similarity_join.similar_documents(odd).collect()} == want


def test_pipeline_keeps_clean_documents(spark, data_root):
    import corpus_pipeline

    packed = corpus_pipeline.run(spark, f"{data_root}/sf0.001")
    assert packed.groupBy("sequence_id").sum("length").where("`sum(length)` > 2048").isEmpty()
    documents, labels = (spark.read.parquet(f"{data_root}/sf0.001/{t}.parquet") for t in ("documents", "labels"))
    found = labels.join(packed.select("doc_id").distinct(), "doc_id", "left_semi").join(documents, "doc_id")
    toxic, clean = found.where("toxic = 1").count(), labels.where("toxic = 0 and quality = 1").count()
    assert toxic <= 0.3 * labels.where("toxic = 1").count() and found.where("toxic = 0 and quality = 1").count() >= 0.5 * clean


def test_urls_by_written_and_mined_rules(spark):
    urls = ["http://A.Example.org/es/1?x", "https://example.org#f", "http://org/", "http://b.com/de/2", None, "no scheme", "http://c.net/en"]
    many = urls + [f"http://s{k % 9}.{'com' if k % 2 else 'org'}/{'de' if k % 2 else 'fr'}/{k}" for k in range(200)]
    pages = spark.createDataFrame(list(enumerate(many + ["http://new.net/de/9"])), "page_id bigint, url string")
    rows = url_rules.judge_urls(pages, url_rules.PAGE_RULES, least_support=0.05).orderBy("page_id").collect()
    assert [tuple(r)[1:] for r in rows[:7]] == [
        ("a.example.org", "/es/1", "example.org/es/", "block"), ("example.org", "", None, "allow"), ("org", "/", "org/", "allow"),
        ("b.com", "/de/2", "com/de/", "block"), ("", "", None, "allow"), ("", "", None, "allow"), ("c.net", "/en", None, "allow")]
    assert rows[-1].verdict == "block" and rows[-1].rule is None
    assert url_rules.judge_urls(pages.limit(0), url_rules.PAGE_RULES).count() == 0


def test_cutting_pieces_never_holds_a_batch_as_strings():
    class Documents:  # hands out the function that Spark would run over its Arrow batches
        def select(self, *columns):
            return self

        def mapInArrow(self, run, schema):
            return run

    run = packing.cut_pieces(Documents(), default_tokenizer(), 2048, 0, cached_words=1000)
    texts = ["made-up-words-for-the-test " * 1000 for _ in range(1500)]  # 40 MB of text made up for the test
    batch = pa.RecordBatch.from_pydict({"doc_id": list(range(1500)), "text": texts})
    del texts
    tracemalloc.start()
    pieces = sum(b.num_rows for b in run(iter([batch])))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert pieces >= 1500 and peak < 30e6


def test_word_ids_equal_the_library_and_plain_words_need_only_its_model():
    # Words made up for the test.
    plain = ["Plain words, 12 of them: DON'T 'Stop' we'll (they're) x'd a''s", "Été ÀÇÑ, Straße ÿ1é2! \x0b\t tail~ ~", "A.B-c_d"]
    odd = ["H\u0331 h\u0331 e\u0301 E\u0301s", "\u212aelvin lo\u017f \u0130stanbul \u039f\u03a3 \u00b5\u00d7\u00f7\u00aa", "a\x1cb \x00 \x7f a\u00a0b \u0085",
           "x<|endoftext|>Y <|ENDOFTEXT|> <|startoftext|>", "漢字 👍 ٣ Ⅷ", ""]
    encoder, seen = TokenEncoder(default_tokenizer(), cached_words=40), []
    whole = encoder._ids
    encoder._ids = lambda text: seen.append(text) or whole(text)
    for batch in ([*plain[:1], *plain[2:]], plain[1:2], odd, [*odd, *plain], [" ".join(odd + plain)]):
        assert [i + b"\0" * 4 for i in encoder.encode(batch)] == [_ids(t, 0).tobytes() for t in batch]
    assert any("漢字" in t for t in seen) and not any("Plain" in t or "Été" in t for t in seen)
