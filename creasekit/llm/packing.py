"""Best-fit packing of documents into fixed-length token sequences by a grouping genetic algorithm.

Documents longer than a sequence are cut; full pieces are sequences of their
own.  The other pieces are dealt into blocks of a bounded size, and each block is
first packed best-fit, longest piece first.  Where that provably needs no fewer
sequences, the block is done.  Elsewhere several islands breed packings: a
child takes whole well-filled sequences of one parent into a copy of the other,
sequences that now hold a piece twice are dissolved, and their remaining pieces
are put back best-fit.  After each era the islands pass their best packing on.
"""

from __future__ import annotations

import math
import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import read_table, stored
from .tokens import CACHED_WORDS, default_tokenizer, encode_in_parts

Packing = list[list[int]]  # each sequence as a list of piece positions
PIECES = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint"


def cut_pieces(documents: DataFrame, tokenizer: str, limit: int, end_id: int,
               cached_words: int = CACHED_WORDS) -> DataFrame:
    """One row per piece of every document's ids, the end id included.

    Texts leave their Arrow batch one after another, so that a process never holds
    all of a batch as Python strings.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        end = np.array([end_id], dtype="<u4").tobytes()
        for batch in batches:
            rows = []
            found = encode_in_parts(tokenizer, (text.as_py() or "" for text in batch["text"]),
                                    cached_words=cached_words)
            for doc_id, ids in zip(batch["doc_id"].to_pylist(), found):
                ids += end
                for k, start in enumerate(range(0, len(ids) // 4, limit)):
                    part = ids[4 * start:4 * (start + limit)]
                    rows.append((doc_id, k, start, len(part) // 4, zlib.crc32(part)))
            columns = zip(*rows) if rows else [()] * len(kinds)
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds.values())], names=list(kinds))

    kinds = {"doc_id": pa.int64(), "piece": pa.int32(), "start": pa.int64(), "length": pa.int64(), "ids_crc32": pa.int64()}
    return documents.select("doc_id", "text").mapInArrow(run, PIECES)


def best_fit(packing: Packing, loads: list[int], items: list[int], lengths: list[int], limit: int) -> None:
    """Put items, longest first, where they leave the least room; open sequences when none has room."""
    room = sorted((limit - load, i) for i, load in enumerate(loads))
    for item in sorted(items, key=lambda i: -lengths[i]):
        at = bisect_left(room, (lengths[item], -1))
        if at < len(room):
            free, place = room.pop(at)
            packing[place] = packing[place] + [item]
        else:
            free, place = limit, len(packing)
            packing.append([item])
            loads.append(0)
        loads[place] += lengths[item]
        if free > lengths[item]:
            insort(room, (free - lengths[item], place))


def pack(lengths: list[int], limit: int) -> Packing:
    packing: Packing = []
    best_fit(packing, [], list(range(len(lengths))), lengths, limit)
    return packing


def fitness(packing: Packing, lengths: list[int]) -> tuple[int, int]:
    """Smaller is better: sequences, then how evenly they are filled (full and empty beats half-full)."""
    return len(packing), -sum(sum(lengths[i] for i in s) ** 2 for s in packing)


def child(mother: Packing, father: Packing, lengths: list[int], limit: int, random: np.random.Generator) -> Packing:
    """The mother's packing with some of the father's well-filled sequences in it."""
    fill = np.array([sum(lengths[i] for i in s) for s in father], dtype=float)
    count = min(len(father), 1 + int(random.integers(max(len(father) // 10, 1))))
    odds = (fill / limit) ** 8
    taken = random.choice(len(father), count, replace=False, p=odds / odds.sum())
    packing = [father[k] for k in taken]
    held = {i for s in packing for i in s}
    # One of the emptiest sequences is dissolved as well, which lets the child improve on both parents.
    emptiest = min(range(len(mother)), key=lambda k: sum(lengths[i] for i in mother[k]))
    displaced = []
    for k, sequence in enumerate(mother):
        if k == emptiest or not held.isdisjoint(sequence):
            displaced += [i for i in sequence if i not in held]
        else:
            packing.append(sequence)
    best_fit(packing, [sum(lengths[i] for i in s) for s in packing], displaced, lengths, limit)
    return packing


def evolve(population: list[Packing], lengths: list[int], limit: int, children: int, seed: int,
           size: int = 6) -> list[Packing]:
    """The best packings after so many children, best first; stops where no packing can be shorter."""
    random = np.random.default_rng(seed)
    bound = math.ceil(sum(lengths) / limit)
    ranked = sorted(((fitness(p, lengths), n, p) for n, p in enumerate(population)), key=lambda r: r[:2])
    for n in range(children):
        if ranked[0][0][0] <= bound:
            break
        a, b = random.integers(len(ranked), size=2)
        born = child(ranked[a][2], ranked[b][2], lengths, limit, random)
        ranked = sorted([*ranked, (fitness(born, lengths), len(population) + n, born)], key=lambda r: r[:2])[:size]
    return [p for _, _, p in ranked]


def _labels(packing: Packing, count: int) -> list[int]:
    """For each piece the number of its sequence."""
    labels = [0] * count
    for k, sequence in enumerate(packing):
        for i in sequence:
            labels[i] = k
    return labels


def _packing(labels: np.ndarray) -> Packing:
    packing: Packing = [[] for _ in range(int(max(labels)) + 1)]
    for i, k in enumerate(labels):
        packing[k].append(i)
    return packing


def pack_blocks(blocks: DataFrame, limit: int, islands: int, eras: int, children: int) -> DataFrame:
    """For each block (block, uids, lengths) its best packing: block, uids, lengths, labels."""

    def first(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [pack([int(x) for x in lengths], limit) for lengths in batch["lengths"]]
            yield batch.assign(labels=[_labels(p, len(x)) for p, x in zip(found, batch["lengths"])],
                               used=[len(p) for p in found],
                               bound=[math.ceil(int(sum(x)) / limit) for x in batch["lengths"]])

    kind = "block int, uids array<bigint>, lengths array<int>, labels array<int>, used int, bound int"
    solved = stored(blocks.mapInPandas(first, kind), "packed-blocks")
    state = (solved.where("used > bound").withColumn("island", F.explode(F.sequence(F.lit(0), F.lit(islands - 1))))
             .withColumn("visitor", F.col("labels")))

    for era in range(eras):
        def breed(batches: Iterator[pd.DataFrame], era=era) -> Iterator[pd.DataFrame]:
            for batch in batches:
                best = []
                for row in batch.itertuples():
                    lengths = [int(x) for x in row.lengths]
                    start = [_packing(row.labels), _packing(row.visitor)]
                    seed = (row.block * islands + row.island) * eras + era
                    best.append(evolve(start, lengths, limit, children, seed)[0])
                yield batch.assign(labels=[_labels(p, len(x)) for p, x in zip(best, batch["lengths"])],
                                   used=[len(p) for p in best])

        state = stored(state.repartition("block", "island").mapInPandas(breed, state.schema), f"packing-era-{era}")
        visitors = state.select("block", ((F.col("island") + 1) % islands).alias("island"), F.col("labels").alias("visitor"))
        state = state.drop("visitor").join(visitors, ["block", "island"]).select(state.columns)

    kept = ["block", "uids", "lengths", "labels"]
    bred = (state.groupBy("block").agg(F.min_by(F.struct("uids", "lengths", "labels"), F.struct("used", "island")).alias("b"))
            .select("block", "b.*"))
    return solved.where("used <= bound").select(kept).unionByName(bred.select(kept))


def pack_documents(documents: DataFrame, tokenizer: str, limit: int = 2048, end_id: int = 0, block_size: int = 4096,
                   islands: int = 3, eras: int = 2, children: int = 40, cached_words: int = CACHED_WORDS) -> DataFrame:
    """Pack the token ids of every document (doc_id, text) into sequences of at most limit tokens.

    Each document's ids are followed by end_id; null and empty texts are that id
    alone.  Returns one row per piece: doc_id, piece (from 0), start (ids of the
    document before it), length, ids_crc32, sequence_id and offset (place in the
    sequence, without gaps).  Repeated rows are packed as often as they occur, and
    documents without an id keep a null id.  Other columns are not read.  Each Python
    process remembers the ids of up to cached_words words: fewer take less memory, more time.
    """
    pieces = stored(cut_pieces(documents, tokenizer, limit, end_id, cached_words)
                    .withColumn("uid", F.monotonically_increasing_id()), "pieces")
    short = pieces.where(F.col("length") < limit)
    count = math.ceil(short.count() / block_size)
    blocks = (short.groupBy(F.pmod(F.xxhash64("uid"), F.lit(max(count, 1))).cast("int").alias("block"))
              .agg(F.sort_array(F.collect_list(F.struct("uid", F.col("length").cast("int").alias("length")))).alias("p"))
              .select("block", F.col("p.uid").alias("uids"), F.col("p.length").alias("lengths")))
    packed = pack_blocks(blocks, limit, islands, eras, children)

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                order = np.argsort(row.labels, kind="stable")
                labels, lengths = np.asarray(row.labels)[order], np.asarray(row.lengths, dtype=np.int64)[order]
                before = np.cumsum(lengths) - lengths
                first = np.searchsorted(labels, labels, side="left")
                yield pd.DataFrame({"uid": np.asarray(row.uids)[order], "offset": before - before[first],
                                    "sequence_id": (np.int64(row.block) << 32) + labels})

    places = packed.mapInPandas(place, "uid bigint, offset bigint, sequence_id bigint")
    # Sequences of full pieces take the negative numbers.
    full = pieces.where(F.col("length") == limit).select("*", (-F.col("uid") - 1).alias("sequence_id"),
                                                         F.lit(0).cast("bigint").alias("offset"))
    columns = ["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"]
    return short.join(places, "uid").select(columns).unionByName(full.select(columns))


def packed_documents(spark, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 2,048 tokens."""
    return pack_documents(read_table(spark, data_dir, "documents"), default_tokenizer())
