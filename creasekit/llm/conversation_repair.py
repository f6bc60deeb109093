"""Repair of conversations, so that user and assistant take turns, at the least cost.

A repaired conversation has an optional system message, then pairs of a user's and an
assistant's message.  Messages are kept, given to the other role or deleted, and empty
ones inserted; every edit has a cost.  The choices form a lattice of (messages
read, last role), which Dijkstra's search crosses from both ends at once.

Long conversations are cut into blocks.  Each block is searched on its own for every
role it may begin and end with, and the blocks' answers are then chained, so
no task searches a whole long conversation.
"""

from __future__ import annotations

import hashlib
import heapq
import math
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import zip_longest

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import stored

# The role that a conversation stands at; its last message may be an assistant's, or there is none.
START, SYSTEM, USER, ASSISTANT = range(4)
END = -1
NEXT = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
NAMES = {USER: "user", ASSISTANT: "assistant"}
CHANGED, DELETED, INSERTED, TRUNCATED = 3, 4, 3, 3
WHITE_SPACE = " \t\n\x0b\f\r"
BLOCK_BITS = 8


@lru_cache
def edits(initial: str, fault: str) -> list[tuple[int, int, int, str]]:
    """Edits of a message, as (role before, role after, cost, letter); blank and repeated ones must go."""
    found = [(s, s, DELETED, "D") for s in NEXT]
    if fault in "bd":
        return found
    extra = TRUNCATED if fault == "t" else 0
    found += [(s, t, CHANGED + extra, "R") for s, t in NEXT.items()]
    found += [(s, t, extra, "K") for s, t in NEXT.items() if initial == NAMES[t][0]]
    return found + ([(START, SYSTEM, extra, "K")] if initial == "s" else [])


INSERTIONS = [(s, t, INSERTED, "I") for s, t in NEXT.items()]


class Search:
    """Dijkstra's search from one end of the messages; found maps nodes to (cost, least audit)."""

    def __init__(self, initials: str, faults: str, roles: Iterable[int], forward: bool):
        self.messages, self.forward = list(zip(initials, faults)), forward
        start = 0 if forward else len(self.messages)
        self.found = {(start, role): (0, "") for role in roles}
        # Of equal costs the nodes nearer to the start come first, so an audit is final when its turn comes.
        self.heap = [(0, 0, role) for _, role in self.found]
        self.done = set()

    def cost(self) -> float:
        return self.heap[0][0] if self.heap else math.inf

    def advance(self) -> list[tuple[int, int]]:
        """Settle the cheapest node; returns the nodes whose cost or audit it lowers."""
        _, read, role = heapq.heappop(self.heap)
        at = read if self.forward else len(self.messages) - read
        if (at, role) in self.done:
            return []
        self.done.add((at, role))
        cost, audit = self.found[at, role]
        steps = [(0, INSERTIONS)]
        if read < len(self.messages):
            steps.append((1, edits(*self.messages[at if self.forward else at - 1])))
        lowered = []
        for more, options in steps:
            for before, after, price, letter in options:
                here, there = (before, after) if self.forward else (after, before)
                if here != role:
                    continue
                node = (at + more if self.forward else at - more, there)
                new = (cost + price, audit + letter if self.forward else letter + audit)
                if node not in self.found or new < self.found[node]:
                    self.found[node] = new
                    heapq.heappush(self.heap, (new[0], read + more, there))
                    lowered.append(node)
        return lowered


def meet(ahead: Search, back: Search) -> tuple[int, str] | None:
    """Least cost, and of the audits with that cost the first by letters; None if no path joins the ends.

    The searches go on until no equally cheap crossing can be left.
    """
    def through(nodes: Iterable) -> Iterator[int]:
        return (ahead.found[n][0] + back.found[n][0] for n in nodes if n in ahead.found and n in back.found)

    best = min(through(ahead.found), default=math.inf)
    while ahead.cost() + back.cost() <= best and ahead.heap and back.heap:
        side = ahead if ahead.cost() <= back.cost() else back
        best = min([best, *through(side.advance())])
    return min(((a[0] + back.found[n][0], a[1] + back.found[n][1]) for n, a in ahead.found.items() if n in back.found),
               default=None)


@lru_cache(maxsize=20_000)
def routes(initials: str, faults: str, starts: bool, ends: bool) -> list[tuple[int, int, int, str]]:
    """(role before, role after, cost, audit) of a block; END is the role after where the conversation ends."""
    backs = {END: Search(initials, faults, (START, ASSISTANT), False)} if ends else {
        t: Search(initials, faults, (t,), False) for t in NEXT}
    found = []
    for s in (START,) if starts else NEXT:
        ahead = Search(initials, faults, (s,), True)
        found += [(s, t, *best) for t, back in backs.items() if (best := meet(ahead, back))]
    return found


def _letters(chain: tuple | None) -> Iterator[str]:
    while chain:
        yield from chain[0][3]
        chain = chain[1]


def _earlier(a: tuple, b: tuple) -> bool:
    return next((x < y for x, y in zip_longest(_letters(a), _letters(b), fillvalue="") if x != y), False)


def chained(blocks: list[list[tuple[int, int, int, str]]]) -> list[tuple[int, int, int, str]]:
    """One route of each block, so that they join, cost least together and have the first audit by letters."""
    best = {START: (0, None), ASSISTANT: (0, None), END: (0, None)}
    for block in reversed(blocks):
        new: dict[int, tuple[int, tuple]] = {}
        for route in block:
            if route[1] in best:
                cost, chain = best[route[1]][0] + route[2], (route, best[route[1]][1])
                old = new.get(route[0])
                if old is None or cost < old[0] or cost == old[0] and _earlier(chain, old[1]):
                    new[route[0]] = cost, chain
        best = new
    chain, found = best[START][1], []
    while chain:
        found.append(chain[0])
        chain = chain[1]
    return found


def applied(audit: str, initials: str, role: int) -> list[tuple[int, str, str | None]]:
    """Every edit as (number of the message, letter, new role); deletions have no role, kept messages keep theirs."""
    at, found = 0, []
    for letter in audit:
        if letter in "RI" or letter == "K" and initials[at] != "s":
            role = NEXT[role]
        elif letter == "K":
            role = SYSTEM
        found.append((at, letter, NAMES[role] if letter in "RI" else None))
        at += letter != "I"
    return found


def _ordered(rows: DataFrame) -> DataFrame:
    """The messages with their place among all, in order of conversation, turn (null first), role and text."""
    plain = rows.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"),
                        F.coalesce("text", F.lit("")).alias("text"))
    order = ["conv_id", "turn", "role"]
    return stored(plain.repartitionByRange(*order, F.left("text", F.lit(32))).sortWithinPartitions(*order, "text")
                  .withColumn("place", F.monotonically_increasing_id()), "messages")


def _blocks(messages: DataFrame) -> DataFrame:
    """Up to 2 ** BLOCK_BITS neighbouring messages of a conversation: their initials, faults and routes."""
    new = messages.groupBy("conv_id", "role", F.md5("text")).agg(F.min("place").alias("place"))
    ending = F.rtrim("text", F.lit(WHITE_SPACE))
    initial = F.left("role", F.lit(1))
    flagged = (messages.select("conv_id", "place", F.when(initial.isin("s", "u", "a"), initial).otherwise("?").alias("initial"),
                               (ending == "").alias("blank"), (~F.right(ending, F.lit(1)).isin(".", "!", "?")).alias("open"))
               .join(new.select("place", F.lit(True).alias("new")), "place", "left"))
    fault = F.when(F.col("blank"), "b").when(F.col("new").isNull(), "d").when(F.col("open"), "t").otherwise(".")
    message = F.struct("place", "initial", fault.alias("fault"))
    blocks = (flagged.groupBy("conv_id", F.shiftright("place", BLOCK_BITS).alias("block"))
              .agg(F.array_sort(F.collect_list(message)).alias("held"))
              .select("conv_id", "block", F.col("held")[0]["place"].alias("first"),
                      F.array_join("held.initial", "").alias("initials"), F.array_join("held.fault", "").alias("faults")))
    # Only a block at a border of its 2 ** BLOCK_BITS places, or at the end of a partition, may have a neighbour.
    lasts = messages.groupBy(F.shiftright("place", 33).alias("part")).agg(F.max("place").alias("end"))
    last, border = F.col("first") + F.length("initials") - 1, (1 << BLOCK_BITS) - 1
    starts = F.col("first").bitwiseAND(F.lit(border)) != 0
    ends = (last.bitwiseAND(F.lit(border)) != border) & (last != F.col("end"))

    @F.pandas_udf("array<struct<before: int, after: int, cost: bigint, audit: string>>")
    def search(initials: pd.Series, faults: pd.Series, starts: pd.Series, ends: pd.Series) -> pd.Series:
        return pd.Series([[dict(zip(("before", "after", "cost", "audit"), r)) for r in routes(*block)]
                          for block in zip(initials, faults, map(bool, starts), map(bool, ends))], dtype=object)

    return (blocks.withColumn("part", F.shiftright("first", 33)).join(F.broadcast(lasts), "part")  # a row per partition
            .select("conv_id", "block", "first", "initials", "faults",
                    search("initials", "faults", starts, ends).alias("routes")))


def _choose(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Chain the blocks of each conversation, which lie together and in order; holds one conversation's blocks."""
    def finished(blocks: list) -> Iterator[tuple]:
        chosen = chained([[(r["before"], r["after"], r["cost"], r["audit"]) for r in b.routes] for b in blocks])
        for k, (block, (before, _, cost, audit)) in enumerate(zip(blocks, chosen)):
            roles = block.initials + (blocks[k + 1].initials[0] if k + 1 < len(blocks) else "")
            illegal = sum(roles[i:i + 2] not in ("su", "ua", "au") for i in range(len(roles) - 1))
            made = [dict(zip(("at", "edit", "role"), e)) for e in applied(audit, block.initials, before)]
            yield (block.conversation, block.block, block.first, cost, audit, illegal,
                   *map(block.faults.count, "bdt"), made)

    columns = ["conversation", "block", "first", "cost", "audit", "illegal", "blank", "duplicate", "truncated", "edits"]
    blocks, found = [], []
    for batch in batches:
        for block in batch.itertuples(index=False):
            if blocks and blocks[0].conversation != block.conversation:
                found += finished(blocks)
                blocks = []
            blocks.append(block)
        yield pd.DataFrame(found, columns=columns)
        found = []
    yield pd.DataFrame(finished(blocks) if blocks else [], columns=columns)


def repaired(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Repair conversations (conv_id, turn, role, text), taken in order of turn (null first), role and text.

    Returns two tables.  The first has a row per conversation: conv_id, gaps (turn numbers
    missing between the first and the last), blank, duplicate and truncated (messages
    whose first fault is to hold no word, to repeat an earlier one's role and text, or not to end in
    . ! or ?), illegal (neighbours that may not follow each other), cost and audit (the
    edits' letters: Keep, Rerole, Delete, Insert).  The second has the repaired messages: conv_id,
    block and step (their order), edit, role and text.

    Null roles and texts count as empty, and a null conv_id is a conversation of its own.
    Roles are told by their first letter.  The audit of a conversation is one value, so memory grows with its length,
    by some letters a message; texts are never gathered.
    """
    messages = _ordered(rows)
    kind = rows.schema["conv_id"].dataType
    conversation = F.col("conv_id").cast("string").alias("conversation")  # pandas has no whole numbers with nulls
    chosen = stored(
        _blocks(messages).select(F.coalesce(conversation, F.lit("")).alias("conversation"), "block", "first", "initials",
                                 "faults", "routes")
        .repartition("conversation").sortWithinPartitions("conversation", "block")
        .mapInPandas(_choose, "conversation string, block bigint, first bigint, cost bigint, audit string, illegal bigint, "
                              "blank bigint, duplicate bigint, truncated bigint, "
                              "edits array<struct<at: int, edit: string, role: string>>")
        .withColumn("conv_id", F.when(F.col("conversation") != "", F.col("conversation")).cast(kind)), "repairs")
    counts = ["blank", "duplicate", "truncated", "illegal", "cost"]
    audits = F.array_sort(F.collect_list(F.struct("block", "audit")))
    summed = chosen.groupBy("conv_id").agg(*[F.sum(c).alias(c) for c in counts], F.array_join(audits["audit"], "").alias("audit"))
    gaps = messages.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).cast("bigint").alias("gaps"))
    summary = gaps.withColumnRenamed("conv_id", "_id").join(summed, F.col("_id").eqNullSafe(F.col("conv_id"))).select(
        "conv_id", "gaps", *counts, "audit")
    steps = chosen.select("conv_id", "block", "first", F.posexplode("edits").alias("step", "e")).select(
        "conv_id", "block", "step", (F.col("first") + F.col("e.at")).alias("place"), "e.edit", F.col("e.role").alias("new"))
    held = steps.where("edit in ('K', 'R')").join(messages.select("place", "role", "text"), "place").select(
        "conv_id", "block", "step", "edit", F.coalesce("new", "role").alias("role"), "text")
    inserted = steps.where("edit = 'I'").select("conv_id", "block", "step", "edit", F.col("new").alias("role"),
                                                F.lit("").alias("text"))
    return summary, held.unionByName(inserted)


def conversation_digests(messages: DataFrame) -> DataFrame:
    """conv_id and SHA-256 of its messages (conv_id, block, step, role, text) as lines `role:text`, in order.

    A digest takes its text in order, so a conversation streams through one task, a batch at a time.
    """
    kind = messages.schema["conv_id"].dataType

    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        columns, current, running = ["conversation", "repaired_sha256"], None, hashlib.sha256()
        for batch in batches:
            found = []
            for conversation, line in zip(batch["conversation"], batch["line"]):
                if conversation == current:
                    running.update(b"\n")
                else:
                    if current is not None:
                        found.append((current, running.hexdigest()))
                    current, running = conversation, hashlib.sha256()
                running.update(line.encode())
            yield pd.DataFrame(found, columns=columns)
        yield pd.DataFrame([(current, running.hexdigest())] if current is not None else [], columns=columns)

    lines = messages.select(F.coalesce(F.col("conv_id").cast("string"), F.lit("")).alias("conversation"), "block", "step",
                            F.concat("role", F.lit(":"), "text").alias("line"))
    return (lines.repartition("conversation").sortWithinPartitions("conversation", "block", "step")
            .mapInPandas(digest, "conversation string, repaired_sha256 string")
            .select(F.when(F.col("conversation") != "", F.col("conversation")).cast(kind).alias("conv_id"), "repaired_sha256"))


def repair_report(rows: DataFrame) -> DataFrame:
    """Each conversation's faults and cheapest repair (see repaired), with a digest of the repaired messages."""
    summary, messages = repaired(rows)
    digests = conversation_digests(messages).withColumnRenamed("conv_id", "_id")
    return summary.join(digests, F.col("conv_id").eqNullSafe(F.col("_id")), "left").drop("_id").withColumn(
        "repaired_sha256", F.coalesce("repaired_sha256", F.sha2(F.lit("").cast("binary"), 256)))
