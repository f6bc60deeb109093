"""Whole-schema builds: every layer from the raw table or from landed files.

`StarSchema` holds the lazy DataFrames of every layer over one raw table.
`rebuild_from_raw` and `bootstrap` write them into a TableStore in
dependency order (clean, then dimensions with team before player, then
facts); each later layer reads the tables already written, so lineage is
cut at every layer and dimension sizes are known when facts join them.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from ..operators.dedup import kept_documents, repeated_matches
from ..schemas import BALL_NAMES, DELIVERED_MATCHES, KEPT_DOCUMENTS, LOAD_HISTORY, MATCH_REFEREE
from ..sources import landed
from ..sources.store import TableStore
from . import clean, dimensions, facts

CLEAN_TABLES = ["match_detail_clean", "player_clean_tbl", "delivery_clean_tbl"]
DIM_TABLES = ["date_dim", "team_dim", "player_dim", "venue_dim", "match_type_dim", "referee_dim"]
FACT_TABLES = ["match_fact", "delivery_fact"]
ALL_TABLES = ["match_raw"] + CLEAN_TABLES + DIM_TABLES + FACT_TABLES


class StarSchema:
    """Every layer over one raw table, as lazy DataFrames (only small work tables are written)."""

    def __init__(self, raw: DataFrame):
        self.raw = raw
        self.spark = raw.sparkSession

    @cached_property
    def repeated(self) -> DataFrame:
        return repeated_matches(self.raw)

    @cached_property
    def kept(self) -> DataFrame:
        """Kept documents with info only (match-level builds never read innings)."""
        return kept_documents(self.raw, ("info",), self.repeated)

    @cached_property
    def kept_innings(self) -> DataFrame:
        """Kept documents with innings only, for the ball-level builds."""
        return kept_documents(self.raw, ("innings",), self.repeated)

    @cached_property
    def matches(self) -> DataFrame:
        return clean.match_detail(self.kept)

    @cached_property
    def players(self) -> DataFrame:
        return clean.players(self.kept)

    @cached_property
    def deliveries(self) -> DataFrame:
        return clean.deliveries(self.kept_innings)

    @cached_property
    def per_ball(self) -> DataFrame:
        return clean.deliveries_per_ball(self.kept_innings)

    @cached_property
    def wickets(self) -> DataFrame:
        return clean.wicket_entries(self.kept_innings)

    @cached_property
    def date_dim(self) -> DataFrame:
        lo, hi = dimensions.match_dates(self.matches)
        return dimensions.date_dim(self.spark, lo, hi)

    @cached_property
    def team_dim(self) -> DataFrame:
        return dimensions.team_dim(self.matches)

    @cached_property
    def player_dim(self) -> DataFrame:
        return dimensions.player_dim(self.players, self.team_dim)

    @cached_property
    def venue_dim(self) -> DataFrame:
        return dimensions.venue_dim(self.matches)

    @cached_property
    def match_type_dim(self) -> DataFrame:
        return dimensions.match_type_dim(self.matches)

    @cached_property
    def referee_dim(self) -> DataFrame:
        return dimensions.referee_dim(self.kept)

    @cached_property
    def match_fact(self) -> DataFrame:
        return facts.match_fact(self.matches, self.deliveries, facts.first_referee(self.kept),
                                self.date_dim, self.team_dim, self.venue_dim, self.match_type_dim,
                                self.referee_dim)

    @cached_property
    def match_fact_corrected(self) -> DataFrame:
        return facts.match_fact_corrected(self.matches, self.per_ball, self.kept, self.date_dim,
                                          self.team_dim, self.venue_dim, self.match_type_dim,
                                          self.referee_dim)

    @cached_property
    def delivery_fact(self) -> DataFrame:
        return facts.delivery_fact(self.deliveries, self.team_dim, self.player_dim)

    @cached_property
    def delivery_fact_corrected(self) -> DataFrame:
        return facts.delivery_fact_corrected(self.per_ball, self.matches, self.team_dim,
                                             self.player_dim)

    def table(self, name: str) -> DataFrame:
        return {
            "match_raw": lambda: self.raw,
            "match_detail_clean": lambda: self.matches,
            "player_clean_tbl": lambda: self.players,
            "delivery_clean_tbl": lambda: self.deliveries,
        }.get(name, lambda: getattr(self, name))()


KEPT_WORK_TABLE = KEPT_DOCUMENTS


def by_match(df: DataFrame, col: str = "match_type_number") -> DataFrame:
    """Rows grouped by match inside each output file, so row-group statistics
    on the match key let single-match reads skip the rest (no shuffle)."""
    return df.sortWithinPartitions(col)


def concurrently(*writes) -> None:
    """Run independent table writes as concurrent Spark jobs (they share the cluster)."""
    with ThreadPoolExecutor(max_workers=len(writes)) as pool:
        for f in [pool.submit(w) for w in writes]:
            f.result()


def write_layers(store: TableStore, raw: DataFrame, fact_tables: tuple[str, ...] = tuple(FACT_TABLES)) -> None:
    """Replace the clean, dimension and fact tables with their builds over raw.

    fact_tables names the facts to write, for callers that need one or none.

    The kept documents feed four builds, so they are written once as a
    Parquet work table; each build then reads only the roots it needs.
    Writes that do not depend on each other run as concurrent jobs, in
    dependency order: clean, dimensions (team before player), facts.
    """
    store.replace(KEPT_WORK_TABLE, kept_documents(raw))
    kept = store.read(KEPT_WORK_TABLE)
    concurrently(
        lambda: store.replace(MATCH_REFEREE, facts.first_referee(kept)),
        lambda: store.replace("match_detail_clean", clean.match_detail(kept)),
        lambda: store.replace("player_clean_tbl", by_match(clean.players(kept))),
        lambda: store.replace("delivery_clean_tbl", by_match(clean.deliveries(kept))))
    matches = store.read("match_detail_clean")

    def dates() -> None:
        lo, hi = dimensions.match_dates(matches)
        store.replace("date_dim", dimensions.date_dim(store.spark, lo, hi))

    def teams_then_players() -> None:
        store.replace("team_dim", dimensions.team_dim(matches))
        store.replace("player_dim", dimensions.player_dim(store.read("player_clean_tbl"),
                                                          store.read("team_dim")))

    concurrently(
        dates, teams_then_players,
        lambda: store.replace(BALL_NAMES, facts.ball_names(store.read("delivery_clean_tbl"))),
        lambda: store.replace("venue_dim", dimensions.venue_dim(matches)),
        lambda: store.replace("match_type_dim", dimensions.match_type_dim(matches)),
        lambda: store.replace("referee_dim", dimensions.referee_dim(kept)))

    if "match_fact" in fact_tables:
        store.replace("match_fact", facts.match_fact(
            matches, store.read("delivery_clean_tbl"), store.read(MATCH_REFEREE),
            store.read("date_dim"), store.read("team_dim"), store.read("venue_dim"),
            store.read("match_type_dim"), store.read("referee_dim")))
    if "delivery_fact" in fact_tables:
        store.replace("delivery_fact", by_match(facts.delivery_fact(
            store.read("delivery_clean_tbl"), store.read("team_dim"), store.read("player_dim"),
            store.read(BALL_NAMES)), "match_id"))
        store.replace(DELIVERED_MATCHES, store.read("delivery_fact").select("match_id").distinct())


def table_counts(store: TableStore, tables: list[str]) -> DataFrame:
    rows = [(t, store.count(t)) for t in tables]
    return store.spark.createDataFrame(rows, "table_name string, row_count bigint")


def rebuild_from_raw(store: TableStore, raw: DataFrame) -> DataFrame:
    """Replace clean, dimension and fact tables from raw alone; raw is not touched."""
    write_layers(store, raw)
    return table_counts(store, ALL_TABLES[1:])


def bootstrap(store: TableStore, files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rebuild every layer from landed files; returns (table counts, rejected files/documents)."""
    spark = store.spark
    raw = landed.empty_raw(spark)
    keyed = landed.with_hashkey(files).drop("body").checkpoint(eager=True)
    taken = landed.framed(landed.with_hashkey(landed.chosen_files(files, raw, keyed))).drop("body").checkpoint(eager=True)
    store.replace("match_raw", landed.raw_rows(taken))
    store.replace("load_rejects", landed.load_rejects(taken))
    store.replace(LOAD_HISTORY, landed.load_history(keyed, taken, raw))
    write_layers(store, store.read("match_raw"))
    return table_counts(store, ALL_TABLES), store.read("load_rejects")


def empty_store(spark: SparkSession, root: str, raw_paths: list[str] | None = None,
                commit: str = "rename") -> TableStore:
    """A store whose raw table starts as the given Parquet paths (read in place)."""
    return TableStore(spark, root, commit=commit,
                      external={"match_raw": list(raw_paths or [])})


__all__ = ["StarSchema", "write_layers", "rebuild_from_raw", "bootstrap", "table_counts",
           "ALL_TABLES", "CLEAN_TABLES", "DIM_TABLES", "FACT_TABLES"]
