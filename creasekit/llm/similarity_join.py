"""N-gram Jaccard join by chosen paths: which documents share most of their five-word shingles.

Every set of shingles walks down a random tree.  At each node it follows the shingles
whose hash, seeded by the node, falls below a threshold of about one in its own
size; similar sets then follow the same shingle and meet again, others part.
Small buckets are compared pair by pair, larger ones are split one level
further, and what is still large at the last level (a mass of near copies) is
compared block against block.  Independent runs are repeated until the target
recall is reached for pairs that are just similar enough.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import process_cache, read_table, stored, texts, words

SHINGLE = 5
BLOCK_SHINGLES = 2_000  # for each set of a block, on average
LEVELS = 3  # buckets are first looked at on the last level but one
_ODD = np.uint64(0x9E3779B97F4A7C15)


def shingles(text: str) -> np.ndarray:
    """Sorted distinct hashes of the text's runs of five words; a shorter text is one run, an empty one none."""
    held = words(text)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, held), dtype=np.uint64, count=len(held))
    length = min(SHINGLE, len(held))
    if not length:
        return hashes
    runs = np.zeros(len(held) - length + 1, dtype=np.uint64)
    for i in range(length):
        runs = (runs + hashes[i:len(runs) + i]) * _ODD
        runs ^= runs >> np.uint64(29)
    return np.unique(runs)


def meeting_chance(levels: int) -> float:
    """Chance that two sets just at the threshold share a node on the given level of one run, at least."""
    # Each set follows 1/t of its shingles.  Of the sets with Jaccard t those meet least where one holds
    # the other: t of the larger set's shingles are common, so one of them is followed in common.
    chance = 1.0
    for _ in range(levels):
        chance = 1 - math.exp(-chance)
    return chance


def runs_for(recall: float) -> int:
    return math.ceil(math.log(1 - recall) / math.log(1 - meeting_chance(LEVELS)))


def chosen_paths(runs: np.ndarray, repeats: int, threshold: float) -> tuple[list[int], list[int]]:
    """Nodes of the last two levels that the set reaches, and the parent of each (0 above them)."""
    nodes, parents = [], []
    if not len(runs):
        return nodes, parents
    below = np.uint64(min(2.0 ** 64 / (threshold * len(runs)), 2.0 ** 64 - 4096))
    level = [(xxhash.xxh3_64_intdigest(r.to_bytes(4, "little")), 0) for r in range(repeats)]
    for depth in range(1, LEVELS + 1):
        reached = {}
        for node, _ in level:
            mixed = runs * np.uint64(node | 1)
            for value in mixed[mixed <= below].tolist():
                reached[(value * 0xD6E8FEB86659FD93 ^ node) & (2 ** 64 - 1)] = node
        level = list(reached.items())
        if depth >= LEVELS - 1:
            nodes += [n for n, _ in level]
            parents += [p if depth == LEVELS else 0 for _, p in level]
    return nodes, parents


def packed(values: np.ndarray) -> bytes:
    """Sorted 32-bit values as byte planes of their steps; the upper plane is nearly empty and compresses away."""
    steps = np.diff(values, prepend=np.zeros(1, dtype="<u4")).astype("<u4")
    return steps.view(np.uint8).reshape(-1, 4).T.tobytes()


def unpacked(data: bytes) -> np.ndarray:
    steps = np.ascontiguousarray(np.frombuffer(data, dtype=np.uint8).reshape(4, -1).T).view("<u4")
    return np.cumsum(steps.ravel(), dtype=np.uint32)


def describe(documents: DataFrame, repeats: int, threshold: float) -> DataFrame:
    """doc_id, row_hash, set_id (hash of all shingles, null without any), shingles (packed), size, nodes, parents."""

    @F.pandas_udf("set_id bigint, shingles binary, size int, nodes array<bigint>, parents array<bigint>")
    def run(column: pd.Series) -> pd.DataFrame:
        process_cache("similarity", dict)  # words remembered by earlier stages leave
        rows = []
        for text in texts(column):
            held = shingles(text)
            nodes, parents = chosen_paths(held, repeats, threshold)
            set_id = np.uint64(xxhash.xxh3_64_intdigest(held.tobytes())).astype(np.int64) if len(held) else None
            short = np.unique((held >> np.uint64(32)).astype("<u4"))
            rows.append((set_id, packed(short), len(short), np.array(nodes, np.uint64).view(np.int64),
                         np.array(parents, np.uint64).view(np.int64)))
        frame = pd.DataFrame(rows, columns=["set_id", "shingles", "size", "nodes", "parents"], dtype=object)
        return frame.assign(set_id=frame["set_id"].astype("Int64"))

    return documents.select("doc_id", F.xxhash64("doc_id", "text").alias("row_hash"), run("text").alias("set")).select(
        "doc_id", "row_hash", "set.*")


def find_buckets(sets: DataFrame, small: int, block: int) -> DataFrame:
    """set_id and its buckets: array of (bucket, blocks), for sets that share one with another set.

    sets has set_id, size, nodes and parents, one row per set.  Buckets that hold the
    same sets count once.  Larger buckets are dealt into blocks of about block sets and
    block * BLOCK_SHINGLES shingles at most, so memory does not grow with the length of texts.
    """
    member = (sets.select("set_id", "size", F.explode(F.arrays_zip("nodes", "parents")).alias("at"))
              .select("set_id", "size", "at.nodes", "at.parents"))
    filled = F.greatest(F.count("*") / block, F.sum("size") / (block * BLOCK_SHINGLES))
    sizes = stored(member.groupBy("nodes").agg(F.count("*").alias("n"), F.ceil(filled).cast("int").alias("blocks"))
                   .where("n > 1"), "node-sizes")
    split = sizes.where(F.col("n") > small).select(F.col("nodes").alias("parents"))
    shared = stored(member.drop("size").join(sizes, "nodes"), "shared-nodes")
    leaves = (shared.where((F.col("parents") == 0) & (F.col("n") <= small))
              .unionByName(shared.where("parents <> 0").join(split, "parents", "left_semi")))
    whole = (F.col("n") <= small) & (F.col("blocks") == 1)
    few = (leaves.where(whole).groupBy("nodes").agg(F.sort_array(F.collect_set("set_id")).alias("sets"))
           .groupBy("sets").agg(F.min("nodes").alias("bucket"))
           .select("bucket", F.lit(1).alias("blocks"), F.explode("sets").alias("set_id")))
    many = leaves.where(~whole).select(F.col("nodes").alias("bucket"), "blocks", "set_id")
    # A set has no more buckets than it reaches nodes.
    return few.unionByName(many).groupBy("set_id").agg(F.sort_array(F.collect_set(F.struct("bucket", "blocks"))).alias("buckets"))


def sorted_groups(batches: Iterator[pd.DataFrame], keys: list[str]) -> Iterator[pd.DataFrame]:
    """Rows with equal keys together, from batches sorted by them; holds one batch and one group."""
    held = None
    for batch in batches:
        held = batch if held is None else pd.concat([held, batch], ignore_index=True)
        values = held[keys].to_numpy()
        starts = np.flatnonzero(np.concatenate([[True], (values[1:] != values[:-1]).any(axis=1)])) if len(held) else []
        for a, b in zip(starts[:-1], starts[1:]):
            yield held.iloc[a:b]
        if len(starts):
            held = held.iloc[starts[-1]:]
    if held is not None and len(held):
        yield held


def overlaps(sets: list[np.ndarray]) -> np.ndarray:
    """Number of common elements of every two sets."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    distinct, column, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    place = np.cumsum(counts > 1) - 1
    several = counts[column] > 1
    owner, column = owner[several], place[column[several]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    common = np.zeros((len(sets), len(sets)), dtype=np.float32)
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, 4096):
        a, b = np.searchsorted(column, [start, start + 4096])
        held = np.zeros((len(sets), 4096 if len(column) > 4096 else int(column[-1]) + 1), dtype=np.float32)
        held[owner[a:b], column[a:b] - start] = 1
        common += held @ held.T
    return common


def compare_bucket(group: pd.DataFrame, threshold: float) -> pd.DataFrame | None:
    """Links within a bucket (or between two of its blocks): set_id, links, root.

    links counts documents on the other side of a link, each link in one bucket only: the
    smallest that its two sets share.  root is the smallest set that links lead to.
    """
    sets = [unpacked(s) for s in group["shingles"]]
    sizes = np.array([len(s) for s in sets], dtype=np.float64)
    linked = overlaps(sets) >= threshold / (1 + threshold) * (sizes[:, None] + sizes[None, :]) - 1e-6
    np.fill_diagonal(linked, False)
    first = group.iloc[0]
    if first["one"] != first["other"]:
        side = group["block"].to_numpy() == first["one"]
        linked &= side[:, None] != side[None, :]
    if not linked.any():
        return None
    earlier = [[b["bucket"] for b in buckets if b["bucket"] < first["bucket"]] for buckets in group["buckets"]]
    names = {b: k for k, b in enumerate(sorted({b for e in earlier for b in e}))}
    shared = np.zeros((len(sets), max(len(names), 1)), dtype=np.float32)
    for i, own in enumerate(earlier):
        shared[i, [names[b] for b in own]] = 1
    counted = linked & (shared @ shared.T == 0)
    ids = group["set_id"].to_numpy()
    root = ids.copy()
    while True:
        lowest = np.minimum(root, np.where(linked, root[None, :], np.iinfo(np.int64).max).min(axis=1))
        if (lowest == root).all():
            break
        root = lowest
    found = pd.DataFrame({"set_id": ids, "links": counted @ group["copies"].to_numpy(), "root": root})
    return found[linked.any(axis=1)]


def components(edges: DataFrame) -> DataFrame:
    """node and label, the smallest node that edges (a, b) lead to from it.

    Each round takes the neighbours' smallest label and then that label's own, so
    the rounds grow with the logarithm of the longest chain.
    """
    both = stored(edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct(), "edges")
    labels = stored(both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.min("a")).alias("label")), "labels")
    while True:
        near = (both.join(labels, both["b"] == labels["node"]).groupBy("a").agg(F.min("label").alias("near")))
        lower = labels.join(near, labels["node"] == near["a"]).select("node", "label", F.least("label", "near").alias("low"))
        onward = labels.select(F.col("node").alias("low"), F.col("label").alias("next"))
        new = stored(lower.join(onward, "low").select("node", F.least("low", "next").alias("new"), "label"), "labels")
        labels = new.select("node", F.col("new").alias("label"))
        if new.where("new <> label").isEmpty():
            return labels


def similar_documents(documents: DataFrame, threshold: float = 0.8, recall: float = 0.995, small: int = 64,
                      block: int = 512) -> DataFrame:
    """Group documents (doc_id, text) whose five-word shingles have a Jaccard similarity of threshold or more.

    Returns one row per input row: doc_id, row_hash (of id and text), set_id (equal
    for texts with the same shingles), links (number of other documents that are similar),
    group_id (smallest doc_id that links lead to) and first (true for one row of each group).  A link at the
    threshold is found with a chance of at least recall, closer ones nearly always; found
    ones are checked on the whole sets.  Null and empty texts are similar to nothing,
    nor to each other.  Texts of fewer than five words are similar if they are equal.
    """
    described = stored(describe(documents, runs_for(recall), threshold)
                       .withColumn("row", F.monotonically_increasing_id()), "shingles")
    copies = stored(described.where("set_id is not null").groupBy("set_id")
                    .agg(F.min("row").alias("row"), F.count("*").alias("copies")), "sets")
    sets = described.select("row", "set_id", "size", "nodes", "parents").join(copies.select("row"), "row", "left_semi")
    compared = (described.select("row", "shingles")
                .join(find_buckets(sets, small, block).join(copies, "set_id"), "row")
                .withColumn("at", F.explode("buckets")).selectExpr("*", "at.bucket as bucket", "at.blocks as blocks")
                .withColumn("block", F.expr("cast(pmod(set_id, blocks) as int)"))
                .withColumn("across", F.explode(F.expr("sequence(0, blocks - 1)")))
                .selectExpr("bucket", "least(block, across) as one", "greatest(block, across) as other", "block", "set_id",
                            "copies", "buckets", "shingles"))
    keys = ["bucket", "one", "other"]

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found = [compare_bucket(group, threshold) for group in sorted_groups(batches, keys)]
        found = [f for f in found if f is not None]
        if found:
            yield pd.concat(found)

    links = stored(compared.repartition(*keys).sortWithinPartitions(*keys)
                   .mapInPandas(compare, "set_id bigint, links bigint, root bigint"), "links")
    labels = components(links.where("set_id <> root").select(F.col("set_id").alias("a"), F.col("root").alias("b")))
    sets = (copies.join(links.groupBy("set_id").agg(F.sum("links").alias("links")), "set_id", "left")
            .join(labels.withColumnRenamed("node", "set_id"), "set_id", "left")
            .select("set_id", F.coalesce("label", "set_id").alias("label"),
                    (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links")))
    rows = stored(described.select("row", "doc_id", "row_hash", "set_id").join(sets, "set_id", "left"), "grouped")
    groups = rows.where("label is not null").groupBy("label").agg(
        F.min("doc_id").alias("group_id"), F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row")).alias("first"))
    return rows.join(groups, "label", "left").select(
        "doc_id", "row_hash", "set_id", F.coalesce("links", F.lit(0)).alias("links"),
        F.when(F.col("label").isNull(), F.col("doc_id")).otherwise(F.col("group_id")).alias("group_id"),
        F.coalesce(F.col("row") == F.col("first.row"), F.lit(True)).alias("first"))


def without_near_copies(documents: DataFrame) -> DataFrame:
    """The documents, with all their columns, without all but one of each group of similar ones.

    Rows are told apart by a hash of doc_id and text; of rows that agree in both
    one stays, unless their text is empty.
    """
    mark = "mark_" + "_".join(documents.columns)  # no column of documents has this name
    rows = similar_documents(documents).groupBy("row_hash").agg(F.count_if("first").alias("kept"), F.count("*").alias("held"))
    leaving = stored(rows.where("kept < held").select(F.col("row_hash").alias(mark), F.col("kept").alias(f"{mark}_kept")),
                     "near-copies")
    marked = documents.withColumn(mark, F.xxhash64("doc_id", "text")).join(leaving, mark, "left")
    kept = marked.where(F.col(f"{mark}_kept").isNull())
    repeated = F.col(f"{mark}_kept") > 0
    if not leaving.where(repeated).isEmpty():
        kept = kept.unionByName(marked.where(repeated).dropDuplicates([mark]))
    return kept.drop(mark, f"{mark}_kept")


def document_similarity(spark, data_dir: str) -> DataFrame:
    """Groups of near-duplicate documents, with each document's number of links."""
    return similar_documents(read_table(spark, data_dir, "documents"))
