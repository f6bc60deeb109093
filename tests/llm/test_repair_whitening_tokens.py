"""Conversation repair, whitening and byte-pair encoding against brute force, numpy and the tokenizers library."""

import hashlib
import itertools
import os
import random
import re

import numpy as np
import pytest
from tokenizers import Tokenizer

from creasekit.llm import byte_pairs, conversation_repair, whitening
from creasekit.llm.conversation_repair import END, START, Search, chained, meet, routes


def _every_repair(messages, most_insertions=3):
    """(cost, audit, initials) of every way to edit messages of (initial, fault)."""
    if not messages:
        yield from ((3 * k, "I" * k, "".join(p)) for k in range(most_insertions + 1)
                    for p in itertools.product("ua", repeat=k))
        return
    (initial, fault), rest = messages[0], messages[1:]
    for k in range(most_insertions + 1):
        for before in itertools.product("ua", repeat=k):
            options = [(4, "D", "")]
            if fault not in "bd":
                more = 3 * (fault == "t")
                options += [(more, "K", initial), (3 + more, "R", "u"), (3 + more, "R", "a")]
            for cost, letter, made in options:
                for c, a, i in _every_repair(rest, most_insertions - k):
                    yield 3 * k + cost + c, "I" * k + letter + a, "".join(before) + made + i


def test_repair_is_the_cheapest_and_first_of_all():
    draw = random.Random(5)
    for _ in range(40):
        held = [(draw.choice("suuaa?"), draw.choice("...tbd")) for _ in range(draw.randint(0, 3))]
        want = min((c, a) for c, a, i in _every_repair(held) if re.fullmatch("(s?(ua)+)?", i))
        initials, faults = "".join(i for i, _ in held), "".join(f for _, f in held)
        assert routes(initials, faults, True, True) == [(START, END, *want)]


def test_blocks_join_to_the_route_of_the_whole():
    draw = random.Random(8)
    for _ in range(60):
        n = draw.randint(5, 14)
        initials, faults = "".join(draw.choices("suuaa?", k=n)), "".join(draw.choices("...tbd", k=n))
        cuts = [0, draw.randint(1, 2), draw.randint(3, n - 1), n]
        parts = chained([routes(initials[a:b], faults[a:b], a == 0, b == n) for a, b in zip(cuts, cuts[1:])])
        whole = meet(Search(initials, faults, (START,), True), Search(initials, faults, (START, 3), False))
        assert (sum(p[2] for p in parts), "".join(p[3] for p in parts)) == whole


# Made-up chat turns.
TURNS = [(1, 0, "system", "Be brief."), (1, 1, "user", "Hi?"), (1, 2, "assistant", "Hello."),
         (2, 0, "user", "Hi?"), (2, 0, "user", "Hi?"), (2, 3, "assistant", "Hello"),
         (3, 1, "assistant", None), (4, None, None, "Well."), (4, 7, "user", " \n"), (None, 1, "user", "Who?")]


def test_repaired_tables(spark, monkeypatch):
    rows = spark.createDataFrame(TURNS + [(9, k, "user" if k % 3 else "assistant", f"Line {k}.") for k in range(40)],
                                 "conv_id bigint, turn bigint, role string, text string").withColumn("block", conversation_repair.F.lit("x"))
    report = {r["conv_id"]: r for r in conversation_repair.repair_report(rows).collect()}
    got = {k: tuple(r)[1:-1] for k, r in report.items() if k != 9}
    assert got == {1: (0, 0, 0, 0, 0, 0, "KKK"), 2: (2, 0, 1, 1, 1, 7, "KDK"), 3: (0, 1, 0, 0, 0, 4, "D"),
                   4: (0, 1, 0, 0, 1, 8, "DD"), None: (0, 0, 0, 0, 0, 3, "KI")}
    lines = "system:Be brief.\nuser:Hi?\nassistant:Hello."
    assert report[1]["repaired_sha256"] == hashlib.sha256(lines.encode()).hexdigest()
    assert report[3]["repaired_sha256"] == hashlib.sha256(b"").hexdigest()
    assert report[None]["repaired_sha256"] == hashlib.sha256(b"user:Who?\nassistant:").hexdigest()
    monkeypatch.setattr(conversation_repair, "BLOCK_BITS", 2)
    assert {r["conv_id"]: r for r in conversation_repair.repair_report(rows).collect()} == report
    assert conversation_repair.repair_report(rows.limit(0)).count() == 0


def test_whitening_equals_numpy(spark):
    draw = np.random.default_rng(3)
    base = draw.normal(size=(300, 5)) * [40, 30, 20, 10, 5]
    # The sixth entry nearly repeats the first, the seventh never varies.
    held = np.column_stack([base, base[:, 0] * 1000 + draw.normal(size=300) * 0.5, np.zeros(300)]).astype("float32")
    vectors = [(k, v) for k, v in enumerate(held.tolist())]
    odd = [(900, None), (901, [1.0] * 6 + [None]), (902, [float("nan")] * 7), (903, [float("inf")] * 7), (904, [1.0]), (905, [])]
    df = spark.createDataFrame(vectors * 2 + odd, "vec_id bigint, embedding array<float>")
    rows = whitening.whitened(df.select("vec_id", whitening.on_grid("embedding").alias("x"))).toPandas()
    x = np.floor(held.astype(float) * 64).astype(np.int64) + 1_000_000
    centred = x - x.mean(axis=0)
    _, lengths, directions = np.linalg.svd(centred)
    values, directions = lengths[:6] ** 2 / 300, directions[:6].T
    assert len(rows) == 600 * 6 and set(rows["n"]) == {300} and rows["identity_error"].max() < 1e-6
    one = rows.drop_duplicates(["vec_id", "component"]).sort_values(["component", "vec_id"])
    assert one["deviation"].iloc[:300].tolist() == ((300 * x - x.sum(axis=0)) ** 2).sum(axis=1).tolist()
    for k in range(6):
        got, want = one["whitened"].iloc[300 * k:300 * (k + 1)], centred @ directions[:, k] / np.sqrt(values[k])
        assert np.allclose(got * np.sign(got.iloc[0] * want[0]), want, atol=1e-5)
        assert np.isclose(one["explained"].iloc[300 * k], values[k] / values.sum(), rtol=1e-4)


@pytest.mark.parametrize("vectors", [[], [None], [[1, 2]], [[1, 2], [1, 2]]])
def test_vectors_without_variance_have_no_components(spark, vectors):
    df = spark.createDataFrame([(k, v) for k, v in enumerate(vectors)], "vec_id bigint, x array<bigint>")
    assert whitening.whitened(df).count() == 0


def test_deviation_is_exact_or_null():
    model = whitening.Whitening(10 ** 9, np.array([10 ** 9 + 1] * 2), np.zeros((2, 0)), np.zeros(0), 0.0)
    assert model.deviation(np.array([[2, 1], [9, 1]])) == [(10 ** 9 - 1) ** 2 + 1, None]


@pytest.fixture(scope="module")
def byte_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_byte_pairs_equal_the_library(byte_file):
    with open(byte_file, encoding="utf-8") as file:
        pairs = byte_pairs.BytePairs(file.read())
    library = Tokenizer.from_file(byte_file)
    draw = random.Random(4)
    texts = ["", "a" * 3000, " " * 999 + "x", "<|endoftext|> it's<|endoftext|>\n\n we'll", "   \t\n é漢👍\x00"]
    texts += ["".join(map(chr, (draw.choice([draw.randint(32, 126), draw.randint(160, 0x2FFF), 32, 10]) for _ in range(80))))
              for _ in range(300)]
    texts += [library.decode([i], skip_special_tokens=False) for i in range(0, library.get_vocab_size(), 7)]
    for text in texts:
        ids = np.frombuffer(pairs.encode(text), "<u4").tolist()
        assert ids == library.encode(text, add_special_tokens=False).ids
        assert pairs.decode(pairs.encode(text)) == library.decode(ids, skip_special_tokens=False) == text


def test_token_digests(odd, none, byte_file):
    library = Tokenizer.from_file(byte_file)
    rows = byte_pairs.token_digests(odd, byte_file).collect()
    want = []
    for r in odd.select("doc_id", "text").collect():
        ids = np.array(library.encode(r.text or "", add_special_tokens=False).ids, "<u4")
        want.append((r.doc_id, len(ids), hashlib.sha256(ids.tobytes()).hexdigest(), hashlib.sha256((r.text or "").encode()).hexdigest()))
    assert sorted(map(str, map(tuple, rows))) == sorted(map(str, want))
    assert byte_pairs.token_digests(none, byte_file).count() == 0
