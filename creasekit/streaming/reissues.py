"""Corrected re-issues of match documents, carried from raw to the facts.

The refresh keeps the first-loaded document of a match for good.  Where corrections
should win instead, apply_reissues lets the highest revision replace what an older
version left in the clean tables and facts.

The clean match table names the document that each match's rows come from, so it
tells which matches are out of date.  It is replaced last: a run stopped earlier
finds the same matches out of date, and repeats steps that give the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..plans import clean, dimensions, facts
from ..plans.revisions import changed_documents, latest_revision, with_replaced
from ..plans.star_schema import by_match, concurrently
from ..schemas import BALL_NAMES, DELIVERED_MATCHES, MATCH_REFEREE
from ..sources.store import TableStore
from .refresh import CLEAN_CONSUMER, content_batch_id, load_new_files

# Clean tables and their builds from documents; the match table comes last, as it marks the work done.
CLEAN_BUILDS = {
    "player_clean_tbl": clean.players,
    "delivery_clean_tbl": clean.deliveries,
    "match_detail_clean": clean.match_detail,
}


def apply_reissues(store: TableStore, files: DataFrame | None = None) -> int:
    """Load new files, then let each match's latest revision replace its rows in every layer.

    Dimensions gain the new documents' members and lose none.  Returns the number of
    matches replaced or added; a second run finds none and writes nothing.
    """
    if files is not None:
        load_new_files(store, files)
    loaded = store.unread_batches(CLEAN_CONSUMER, "match_raw")
    raw = store.read("match_raw")
    changed = changed_documents(raw, latest_revision(raw), store.read("match_detail_clean")).checkpoint(eager=True)
    count = changed.count()
    if count:
        _replace_matches(store, changed)
    store.acknowledge(CLEAN_CONSUMER, "match_raw", loaded)
    return count


def _replace_matches(store: TableStore, changed: DataFrame) -> None:
    batch = "reissue-" + content_batch_id(changed.select(
        "match_type_number", "stg_file_name", "stg_file_row_number", "stg_file_hashkey"))
    new_matches = clean.match_detail(changed)
    matches = with_replaced(store.read("match_detail_clean"), changed, new_matches).checkpoint(eager=True)

    def replace(table: str, new_rows: DataFrame) -> None:
        store.replace(table, by_match(with_replaced(store.read(table), changed, new_rows)))

    concurrently(
        lambda: replace("player_clean_tbl", clean.players(changed)),
        lambda: replace("delivery_clean_tbl", clean.deliveries(changed)),
        lambda: replace(MATCH_REFEREE, facts.first_referee(changed)),
        lambda: replace(BALL_NAMES, facts.ball_names(clean.deliveries(changed))))

    # A dimension's new members are one batch named after the changed documents, so a rerun
    # adds none twice and still knows which members are new.
    def add(dim: str, members: DataFrame) -> None:
        if not store.committed(dim, batch):
            store.append(dim, dimensions.add_members(store.read(dim), members, dim), batch)

    def teams_then_players() -> None:
        add("team_dim", dimensions.team_members(new_matches))
        add("player_dim", dimensions.player_members(clean.players(changed), store.read("team_dim")))

    def dates() -> None:
        if not store.committed("date_dim", batch):
            store.append("date_dim", dimensions.extend_date_dim(store.read("date_dim"), new_matches), batch)

    concurrently(
        teams_then_players, dates,
        lambda: add("venue_dim", dimensions.venue_members(new_matches)),
        lambda: add("match_type_dim", dimensions.match_type_members(new_matches)),
        lambda: add("referee_dim", dimensions.referee_members(changed)))

    balls = store.read("delivery_clean_tbl")
    store.replace("match_fact", _match_fact(store, matches, balls, changed))
    store.replace("delivery_fact", by_match(_delivery_fact(store, balls, changed, batch), "match_id"))
    store.replace(DELIVERED_MATCHES, store.read("delivery_fact").select("match_id").distinct())
    store.replace("match_detail_clean", matches)


def _match_fact(store: TableStore, matches: DataFrame, balls: DataFrame, changed: DataFrame) -> DataFrame:
    """Unchanged matches keep their rows; the others, and those that new members let in, are computed."""
    fact = store.read("match_fact")
    kept = fact.join(changed.select(F.col("match_type_number").alias("match_id")), "match_id", "left_anti")
    todo = matches.join(kept.select(F.col("match_id").alias("match_type_number")), "match_type_number", "left_anti")
    keys = facts.match_keys(todo, store.read(MATCH_REFEREE), *[
        store.read(d) for d in ("date_dim", "team_dim", "venue_dim", "match_type_dim", "referee_dim")]).checkpoint()
    of_keys = balls.join(keys.select("match_type_number"), "match_type_number", "left_semi")
    return kept.unionByName(facts.match_fact_from_keys(keys, of_keys))


def _delivery_fact(store: TableStore, balls: DataFrame, changed: DataFrame, batch: str) -> DataFrame:
    """Balls of changed matches, and of matches that name a new member, are looked up anew."""
    added = store.read_batches("team_dim", [batch]).select(F.col("team_name").alias("name")).union(
        store.read_batches("player_dim", [batch]).select("player_name"))
    named = store.read(BALL_NAMES).join(added, "name", "left_semi").select("match_type_number")
    todo = named.union(changed.select("match_type_number")).distinct().checkpoint()
    rows = facts.delivery_fact(balls.join(todo, "match_type_number", "left_semi"),
                               store.read("team_dim"), store.read("player_dim"))
    return with_replaced(store.read("delivery_fact"), todo, rows, "match_id")


def reissued_matches(store: TableStore) -> DataFrame:
    """Each match known in several versions: the version in force and what the facts hold of it."""
    latest = latest_revision(store.read("match_raw")).where("versions > 1").select(
        F.col("match_type_number").alias("match_id"), "revision", "stg_file_name")
    referees = store.read("referee_dim").select("referee_id", "referee_name")
    teams = store.read("team_dim").select(F.col("team_id").alias("winner_team_id"), F.col("team_name").alias("winner"))
    fact = (store.read("match_fact").join(referees, "referee_id", "left").join(teams, "winner_team_id", "left")
            .select("match_id", F.lit(True).alias("_held"), "referee_name", "winner",
                    "total_score_by_team_a", "total_score_by_team_b"))
    balls = store.read("delivery_fact").groupBy("match_id").agg(F.count("*").alias("_balls"))
    return latest.join(fact, "match_id", "left").join(balls, "match_id", "left").select(
        "match_id", "revision", "stg_file_name", F.coalesce("_held", F.lit(False)).alias("in_match_fact"),
        "referee_name", "winner", "total_score_by_team_a", "total_score_by_team_b",
        F.coalesce("_balls", F.lit(0)).alias("delivery_rows"))
