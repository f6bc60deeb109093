"""Incremental refresh of the star schema.

Order of work, as one refresh:

1. load: landed files that the load history lacks are hashed; those that
   load_once chooses against the raw table are framed once and appended to raw
   as one batch, and the history notes what became of each file;
2. for every raw batch the clean step has not read yet (a cursor per
   consumer, kept in the store), in batch order:
   clean (only matches never cleaned before, first-loaded document),
   dimensions (team before player; ids continue after the largest id),
   match fact (matches not yet in the fact), delivery fact (matches without
   delivery-fact rows), then the cursor moves past the batch.

Every write is a store batch named after the raw batch it comes from, and
every step reads the tables without its own batch, so a refresh stopped
after any write and rerun recomputes exactly what was missing: no write is
applied twice and no id moves.  A refresh that finds no new file and no
unread batch does nothing.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.dedup import kept_documents
from ..plans import clean, dimensions, facts
from ..plans.star_schema import ALL_TABLES, by_match, concurrently
from ..schemas import BALL_NAMES, DELIVERED_MATCHES, LOAD_HISTORY, MATCH_REFEREE
from ..sources import landed
from ..sources.store import TableStore

CLEAN_CONSUMER = "clean"


@dataclass
class RefreshResult:
    raw_batch: str | None
    processed_batches: list[str]
    rejects: DataFrame


def content_batch_id(keys: DataFrame) -> str:
    """An order-free id of a set of rows, from one aggregate row (no key list on the driver)."""
    row = keys.agg(F.count(F.lit(1)).alias("n"),
                   F.coalesce(F.sum(F.xxhash64(*keys.columns).cast("decimal(38,0)")), F.lit(0)).alias("s"),
                   F.coalesce(F.sum(F.hash(*keys.columns).cast("decimal(38,0)")), F.lit(0)).alias("t")).first()
    return f"{row['n']}-{int(row['s']) % (1 << 64):016x}-{int(row['t']) % (1 << 32):08x}"


def load_new_files(store: TableStore, files: DataFrame, on_error: str = "continue",
                   batch_id: str | None = None) -> tuple[str | None, DataFrame]:
    """Append the chosen files' match documents to raw; returns (batch id or None, rejects).

    Rejects are kept in the table load_rejects, and every file's fate in load_history.
    Files without a match document never make a raw batch, so they leave the
    change feed empty.  A batch is named after its files: a load that stopped
    half-way and runs again finds its own writes and completes them.
    """
    files = landed.unseen_files(files, store.read(LOAD_HISTORY, exclude_batch=batch_id and f"load-{batch_id}"))
    if files is None:
        return None, store.spark.createDataFrame([], store.schemas["load_rejects"])
    keyed = landed.with_hashkey(files).drop("body").checkpoint(eager=True)
    bid = f"load-{batch_id or content_batch_id(keyed)}"
    known = landed.loaded_keys(store.read("match_raw", exclude_batch=bid), keyed).checkpoint(eager=True)
    taken = landed.framed(landed.with_hashkey(landed.chosen_files(files, known, keyed))).drop("body").checkpoint(eager=True)
    history = landed.load_history(keyed, taken, known)
    rejects = landed.load_rejects(taken)
    rejected = not rejects.isEmpty()
    if rejected and on_error == "abort":
        raise LoadRejected(rejects)
    if rejected:
        store.append("load_rejects", rejects, bid)
    rows = landed.raw_rows(taken)
    loads = not rows.isEmpty()
    if loads:
        store.append("match_raw", rows, bid)
    store.append(LOAD_HISTORY, history, bid)
    return (bid if loads else None), rejects


def bulk_load(store: TableStore, files: DataFrame, on_error: str = "abort") -> tuple[str | None, DataFrame]:
    """Bulk load of landed files into raw: aborts without writing on any rejected file by
    default; with on_error="continue" loads the good documents and reports the rest."""
    return load_new_files(store, files, on_error=on_error)


class LoadRejected(Exception):
    def __init__(self, rejects: DataFrame):
        super().__init__("landed files rejected; nothing was loaded")
        self.rejects = rejects


def process_raw_batch(store: TableStore, batch: str) -> None:
    """Clean, dimension and fact steps for one raw batch (each write at most once)."""
    from_documents = {
        "match_detail_clean": clean.match_detail,
        "player_clean_tbl": lambda kept: by_match(clean.players(kept)),
        "delivery_clean_tbl": lambda kept: by_match(clean.deliveries(kept)),
        MATCH_REFEREE: facts.first_referee}
    # A rerun chooses the documents again only while a table made from them is missing.
    missing = [t for t in from_documents if not store.committed(t, batch)]
    if missing or not store.committed("referee_dim", batch):
        new_raw = store.read_batches("match_raw", [batch])
        done_matches = store.read("match_detail_clean", exclude_batch=batch).select("match_type_number")
        kept = (kept_documents(new_raw).join(done_matches, "match_type_number", "left_anti")
                .checkpoint(eager=True))
    if missing:
        concurrently(*[lambda t=t: store.append(t, from_documents[t](kept), batch) for t in missing])
    store.append(BALL_NAMES, facts.ball_names(store.read_batches("delivery_clean_tbl", [batch])), batch)

    md_new = store.read_batches("match_detail_clean", [batch])
    players_new = store.read_batches("player_clean_tbl", [batch])

    def add(dim: str, members_of) -> None:
        if not store.committed(dim, batch):
            store.append(dim, dimensions.add_members(store.read(dim, exclude_batch=batch),
                                                     members_of(), dim), batch)

    def teams_then_players() -> None:
        add("team_dim", lambda: dimensions.team_members(md_new))
        add("player_dim", lambda: dimensions.player_members(players_new, store.read("team_dim")))

    def dates() -> None:
        if not store.committed("date_dim", batch):
            store.append("date_dim", dimensions.extend_date_dim(
                store.read("date_dim", exclude_batch=batch), md_new), batch)

    concurrently(
        teams_then_players, dates,
        lambda: add("venue_dim", lambda: dimensions.venue_members(md_new)),
        lambda: add("match_type_dim", lambda: dimensions.match_type_members(md_new)),
        lambda: add("referee_dim", lambda: dimensions.referee_members(kept)))

    matches = store.read("match_detail_clean")
    batch_matches = md_new.select("match_type_number")

    def match_fact() -> None:
        if store.committed("match_fact", batch):
            return
        todo = matches.join(
            store.read("match_fact", exclude_batch=batch)
            .select(F.col("match_id").alias("match_type_number")),
            "match_type_number", "left_anti")
        # An older match is looked up again only when a member that it names has just arrived.
        arrived = reduce(DataFrame.unionByName, [
            facts.dimension_members(d, store.read_batches(d, [batch]))
            for d in ("date_dim", "team_dim", "venue_dim", "match_type_dim", "referee_dim")])
        reopened = (facts.match_members(todo, store.read(MATCH_REFEREE)).join(arrived, ["dimension", "member"], "left_semi")
                    .select("match_type_number"))
        todo = todo.join(reopened.union(batch_matches), "match_type_number", "left_semi")
        keys = facts.match_keys(todo, store.read(MATCH_REFEREE), store.read("date_dim"),
                                store.read("team_dim"), store.read("venue_dim"),
                                store.read("match_type_dim"), store.read("referee_dim")).checkpoint()
        bowled = keys.select("match_type_number").join(store.read(BALL_NAMES), "match_type_number", "left_semi")
        dels = _deliveries_of(store, bowled, batch, batch_matches)
        store.append("match_fact", facts.match_fact_from_keys(keys, dels), batch)

    def delivery_fact() -> None:
        if not store.committed("delivery_fact", batch):
            todo = matches.select("match_type_number").join(
                store.read(DELIVERED_MATCHES, exclude_batch=batch)
                .select(F.col("match_id").alias("match_type_number")),
                "match_type_number", "left_anti")
            added = store.read_batches("team_dim", [batch]).select(F.col("team_name").alias("name")).union(
                store.read_batches("player_dim", [batch]).select("player_name"))
            reopened = store.read(BALL_NAMES, exclude_batch=batch).join(added, "name", "left_semi")
            todo = todo.join(reopened.select("match_type_number").union(batch_matches), "match_type_number", "left_semi")
            dels = _deliveries_of(store, todo, batch, batch_matches)
            store.append("delivery_fact", by_match(facts.delivery_fact(
                dels, store.read("team_dim"), store.read("player_dim")), "match_id"), batch)
        if not store.committed(DELIVERED_MATCHES, batch):
            store.append(DELIVERED_MATCHES, store.read_batches("delivery_fact", [batch])
                         .select("match_id").distinct(), batch)

    match_fact()
    delivery_fact()
    store.acknowledge(CLEAN_CONSUMER, "match_raw", [batch])


def _deliveries_of(store: TableStore, wanted: DataFrame, batch: str, batch_matches: DataFrame) -> DataFrame:
    """Clean delivery rows of the wanted matches.

    Usually every wanted match was cleaned in this batch, so only the
    batch's rows are read; only when an older match is wanted (it has balls, and a
    dimension member that it may have lacked has arrived) is the whole table read.
    """
    older = wanted.join(batch_matches, "match_type_number", "left_anti")
    source = (store.read_batches("delivery_clean_tbl", [batch]) if older.isEmpty()
              else store.read("delivery_clean_tbl"))
    return source.join(wanted, "match_type_number", "left_semi")


def process_pending(store: TableStore) -> list[str]:
    """Take every raw batch not read yet through clean, dimensions and facts; returns their ids."""
    pending = store.unread_batches(CLEAN_CONSUMER, "match_raw")
    for b in pending:
        process_raw_batch(store, b)
    return pending


def refresh(store: TableStore, files: DataFrame | None) -> RefreshResult:
    """Take new landed files through raw, clean, dimensions and facts."""
    raw_batch, rejects = (None, None)
    if files is not None:
        raw_batch, rejects = load_new_files(store, files)
    pending = process_pending(store)
    if rejects is None:
        rejects = store.spark.createDataFrame([], store.schemas["load_rejects"])
    return RefreshResult(raw_batch, pending, rejects)


def table_counts(store: TableStore, tables: list[str] | None = None) -> DataFrame:
    rows = [(t, store.count(t)) for t in (tables or ALL_TABLES)]
    return store.spark.createDataFrame(rows, "table_name string, row_count bigint")
