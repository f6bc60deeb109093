"""Document fingerprints: a Merkle tree over sentences, paragraphs and sections.

Leaves are the hashes of sentences; a paragraph's hash covers its sentences', a
section's its paragraphs', and the root all sections'.  Equal roots mean equal texts.
Where roots differ, only branches that differ need to be followed to find the edit.
Sections end at paragraphs whose own hash says so, so an insertion moves no later
section.  A fingerprint is written as text: the root, then sections separated by
"/", paragraphs by "." and within them the leaves, each of eight hex digits.
"""

from __future__ import annotations

import hashlib
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import read_table

SENTENCE = re.compile(r"(?<=[.!?]) ")
SECTION_EVERY = 8  # paragraphs on average
PIECE = 64  # characters on average; longer sentences are several leaves
LEAF = 8


def _hash(data: str) -> str:
    return xxhash.xxh3_64_hexdigest(data)


def pieces(sentence: str) -> list[str]:
    """A long sentence cut after letters whose own neighbourhood says so, so an insertion moves no later cut."""
    if len(sentence) <= PIECE:
        return [sentence]
    codes = np.frombuffer(sentence.encode("utf-32-le"), "<u4")
    mixed = (codes[:-3] * np.uint32(0x9E3779B1) + codes[1:-2] * np.uint32(0x85EBCA77) + codes[2:-1] * np.uint32(0xC2B2AE3D)
             + codes[3:] * np.uint32(0x27D4EB2F)) >> np.uint32(12)
    cut = mixed % PIECE == 0
    cut[1:] &= ~cut[:-1]  # a run of one letter is not cut at each
    ends = (np.flatnonzero(cut) + 4).tolist()
    return [sentence[a:b] for a, b in zip([0, *ends], [*ends, len(sentence)]) if a < b]


def fingerprint(text: str) -> str:
    """The text's tree as described above; the empty text has a root only."""
    sections, paragraphs = [], []
    for line in text.split("\n") if text else ():
        paragraphs.append("".join([
            _hash(piece)[:LEAF] for s in SENTENCE.split(line) for piece in pieces(s)]))
        if int(_hash(line)[-4:], 16) % SECTION_EVERY == 0:
            sections.append(".".join(paragraphs))
            paragraphs = []
    if paragraphs:
        sections.append(".".join(paragraphs))
    # The root also covers the whole text, so that equal roots do not rest on short leaf hashes.
    root = hashlib.sha256((text + "\0" + "/".join(map(_hash, sections))).encode()).hexdigest()[:32]
    return f"{root}:{'/'.join(sections)}"


def _leaves(paragraph: str) -> list[str]:
    return [paragraph[i:i + LEAF] for i in range(0, len(paragraph), LEAF)]


def differing(one: str, other: str) -> tuple[Counter, Counter]:
    """The leaves of two fingerprints in branches that the other lacks; equal branches are not entered."""
    if one == other:
        return Counter(), Counter()
    a, b = (Counter(x.partition(":")[2].split("/")) for x in (one, other))
    a, b = (Counter(p for s in x.elements() for p in s.split(".")) for x in (a - b, b - a))
    a, b = (Counter(leaf for p in x.elements() for leaf in _leaves(p)) for x in (a - b, b - a))
    return a - b, b - a


def likeness(one: str, other: str) -> float:
    """Share of the leaves that two fingerprints have in common, 0 to 1; equal ones give 1."""
    if one == other:
        return 1.0
    total = sum(len(x.partition(":")[2].replace("/", "").replace(".", "")) // LEAF for x in (one, other))
    a, b = differing(one, other)
    return 1.0 - (a.total() + b.total()) / total if total else 0.0


def edited(text: str, following: str) -> str:
    """text with its last third replaced by as many characters from the start of following."""
    third = len(text) // 3
    return text[:len(text) - third] + following[:third]


def with_following(documents: DataFrame) -> DataFrame:
    """Deal doc_id and text so that each document's successor in descending doc_id order is at hand.

    Adds part (a run of ids), place (order within it) and borrowed: the first row of
    each part stands, borrowed, also at the end of the part before, and the very first at
    the end of the last.  Rows without an id come last; rows that repeat an id are
    ordered by a hash of their text.
    """
    spark = documents.sparkSession
    rows = documents.select(F.col("doc_id").cast("bigint"), "text").withColumn("tie", F.xxhash64("text"))
    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), 1) * 4
    # Two numbers for each part reach the driver: its lower edge and its first row.
    edges = documents.select(F.percentile_approx("doc_id", [i / parts for i in range(1, parts)], 100 * parts)).first()[0]
    edges = np.unique(np.array(edges or [], dtype=np.int64))

    @F.pandas_udf("int")
    def part_of(doc_id: pd.Series) -> pd.Series:
        known = doc_id.notna()
        at = len(edges) - np.searchsorted(edges, doc_id.fillna(0).astype("int64"), side="right")
        return pd.Series(np.where(known, at, len(edges) + 1)).astype("int32")

    dealt = rows.withColumn("part", part_of("doc_id"))
    order = F.struct(F.coalesce("doc_id", F.lit(-(1 << 63))).alias("doc_id"), "tie")
    firsts = dealt.groupBy("part").agg(F.max(order).alias("first")).orderBy("part").collect()
    if not firsts:
        return dealt.withColumns({"place": order, "borrowed": F.lit(False)})
    lenders = spark.createDataFrame(
        [(f.part, f.first.doc_id, f.first.tie, firsts[k - 1].part) for k, f in enumerate(firsts)],
        "part int, doc_id bigint, tie bigint, lent_to int")
    key = F.coalesce("doc_id", F.lit(-(1 << 63)))
    lent = (dealt.withColumn("key", key).join(F.broadcast(lenders.withColumnsRenamed({"doc_id": "key", "part": "own"})),
                                              ["key", "tie"])
            .where("part = own").dropDuplicates(["own"])
            .select("doc_id", "text", "tie", F.col("lent_to").alias("part"), order.alias("place"), F.lit(True).alias("borrowed")))
    own = dealt.select("doc_id", "text", "tie", "part", order.alias("place"), F.lit(False).alias("borrowed"))
    return own.unionByName(lent)


def compare_edits(documents: DataFrame) -> DataFrame:
    """Fingerprint every text of documents (doc_id, text), and the same text after an edit.

    The edit replaces the last third of a text by the start of the next document's
    (descending doc_id; after the last comes the first).  Returns doc_id, n_chars,
    edited_sha256, fingerprint, edited_fingerprint, near_edited and near_next (likeness
    to the edited text and to the next document), one row per input row.  A null
    text is an empty one; a single document is its own next.
    """

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        before = None  # id, text, fingerprint, part
        for batch in batches:
            found = []
            for doc_id, text, part, borrowed in zip(batch["doc_id"], batch["text"], batch["part"], batch["borrowed"]):
                text = text if isinstance(text, str) else ""
                now = (doc_id, text, fingerprint(text), part)
                if before and before[3] == part:
                    new = edited(before[1], text)
                    print_of_new = fingerprint(new)
                    found.append((before[0], len(before[1]), hashlib.sha256(new.encode()).hexdigest(), before[2],
                                  print_of_new, likeness(before[2], print_of_new), likeness(before[2], now[2])))
                before = None if borrowed else now
            frame = pd.DataFrame(found, columns=["doc_id", "n_chars", "edited_sha256", "fingerprint",
                                                 "edited_fingerprint", "near_edited", "near_next"], dtype=object)
            yield frame

    ordered = (with_following(documents).repartition("part").sortWithinPartitions("part", "borrowed", F.desc("place"))
               .select(F.col("doc_id").cast("decimal(20,0)"), "text", "part", "borrowed"))
    return ordered.mapInPandas(compare, "doc_id decimal(20,0), n_chars bigint, edited_sha256 string, fingerprint string, "
                                        "edited_fingerprint string, near_edited double, near_next double"
                               ).withColumn("doc_id", F.col("doc_id").cast("bigint"))


def document_fingerprints(spark, data_dir: str) -> DataFrame:
    """Fingerprints of all documents, before and after an edit."""
    return compare_edits(read_table(spark, data_dir, "documents"))
