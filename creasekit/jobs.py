"""Runnable jobs: each takes (spark, data_dir) and returns its result DataFrame.

`data_dir` holds the Parquet tables match_raw, stage_files and
bucket_objects.  Jobs that must write tables (facts, builds, refreshes,
streams) write into a fresh folder under the session's checkpoint root and
return what they wrote, read back.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .operators import checks
from .operators.flatten import flatten
from .operators.dedup import duplicate_documents, kept_documents, with_match_number
from .plans import analytics, cards, clean, dimensions, facts, profiles, records
from .plans.star_schema import StarSchema, empty_store, write_layers
from .schemas import STAR_TABLES
from .session import new_work_dir
from .sources import landed


# -- inputs -------------------------------------------------------------------
def read_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/match_raw.parquet")


def read_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    return landed.stage_files(spark.read.parquet(f"{data_dir}/stage_files.parquet"))


def read_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    return landed.bucket_objects(spark.read.parquet(f"{data_dir}/bucket_objects.parquet"))


def read_landed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_stage(spark, data_dir).unionByName(read_bucket(spark, data_dir))


def star(spark: SparkSession, data_dir: str) -> StarSchema:
    return StarSchema(read_raw(spark, data_dir))


def chosen_match(raw: DataFrame) -> int | None:
    """The match with the most raw rows, ties to the smallest number (one row to the driver)."""
    row = (with_match_number(raw).where(F.col("match_type_number").isNotNull())
           .groupBy("match_type_number").count()
           .orderBy(F.col("count").desc(), F.col("match_type_number")).first())
    return None if row is None else int(row[0])


# -- raw profiles ---------------------------------------------------------------
def raw_meta_profile(spark, data_dir):
    return profiles.raw_meta_profile(read_raw(spark, data_dir))


def raw_info_profile(spark, data_dir):
    return profiles.raw_info_profile(read_raw(spark, data_dir))


def null_token_cleanup(spark, data_dir):
    return profiles.null_token_cleanup(read_raw(spark, data_dir))


def info_key_inventory(spark, data_dir):
    return profiles.info_key_inventory(read_raw(spark, data_dir))


def delivery_keys_inventory(spark, data_dir):
    return profiles.delivery_keys_inventory(read_raw(spark, data_dir))


def raw_duplicate_matches(spark, data_dir):
    return duplicate_documents(read_raw(spark, data_dir))


def check_primary_key(spark, data_dir):
    every = clean.match_detail(read_raw(spark, data_dir))
    return checks.check_primary_key(every, "match_type_number", "stg_file_hashkey")


# -- clean layer ------------------------------------------------------------------
def clean_match_detail(spark, data_dir):
    return star(spark, data_dir).matches


def clean_players(spark, data_dir):
    return star(spark, data_dir).players


def clean_deliveries(spark, data_dir):
    return star(spark, data_dir).deliveries


def clean_deliveries_per_ball(spark, data_dir):
    return star(spark, data_dir).per_ball


def match_date_range(spark, data_dir):
    m = star(spark, data_dir).matches
    return m.agg(F.min("event_date").alias("min_date"), F.max("event_date").alias("max_date"),
                 F.count(F.lit(1)).alias("matches"))


# -- one chosen match ---------------------------------------------------------------
def match_squads(spark, data_dir, match: int | None = None):
    raw = read_raw(spark, data_dir)
    m = chosen_match(raw) if match is None else match
    rows = with_match_number(raw).where(F.col("match_type_number") == F.lit(m))
    return clean.players(rows.drop("match_type_number"), lineage=False)


def _kept_of(spark, data_dir, match):
    raw = read_raw(spark, data_dir)
    m = chosen_match(raw) if match is None else match
    keyed = with_match_number(raw).where(F.col("match_type_number") == F.lit(m))
    return kept_documents(keyed.drop("match_type_number")), m


def match_innings(spark, data_dir, match: int | None = None):
    kept, _ = _kept_of(spark, data_dir, match)
    elems = flatten(kept.select("match_type_number", "innings"), "innings")
    inn = F.from_json("value", "team string, overs array<string>")
    return elems.select("match_type_number", F.col("index").alias("innings_index"), "path", inn["team"].alias("team"),
                        F.coalesce(F.array_size(inn["overs"]), F.lit(0)).cast("bigint").alias("over_count"),
                        "value")


def match_overs(spark, data_dir, match: int | None = None):
    kept, _ = _kept_of(spark, data_dir, match)
    innings = flatten(kept.select("match_type_number", "innings"), "innings").select(
        "match_type_number", F.col("index").alias("innings_index"), F.col("path").alias("innings_path"),
        F.get_json_object("value", "$.team").alias("team"), F.col("value").alias("held"))
    over = F.from_json("value", "over string, deliveries array<string>")
    return flatten(innings, "held", "$.overs").select(
        "match_type_number", "innings_index", F.col("index").alias("over_index"),
        F.concat("innings_path", F.lit(".overs"), "path").alias("path"), "team",
        over["over"].try_cast("bigint").alias("over"),
        F.coalesce(F.array_size(over["deliveries"]), F.lit(0)).cast("bigint").alias("delivery_count"))


def flatten_record(spark, data_dir):
    """Dates, squads and officials of every raw document as flatten records; matches without officials keep a row."""
    info = read_raw(spark, data_dir).select("stg_file_name", "stg_file_row_number", "info")
    calls = [flatten(info, "info", f"$.{path}", outer=path == "officials").withColumn("call", F.lit(path))
             for path in ("dates", "players", "officials")]
    return union_all(calls).select("call", "stg_file_name", "stg_file_row_number", "seq", "key", "path", "index", "value", "this")


def document_schema(spark, data_dir):
    return profiles.document_schema(read_raw(spark, data_dir))


def match_ball_extras(spark, data_dir, match: int | None = None):
    kept, _ = _kept_of(spark, data_dir, match)
    b = clean.balls(kept)
    q = b.where((F.array_size(F.map_keys("_d.extras")) > 0)
                & (F.col("_d.wickets").isNull() | (F.array_size("_d.wickets") == 0)))
    return q.select("match_type_number", F.col("team_name").alias("team"),
                    F.col("_stored_over").alias("over"), F.col("_d.batter").alias("batter"),
                    F.col("_d.bowler").alias("bowler"),
                    F.explode("_d.extras").alias("extra_type", "_v")).select(
        "match_type_number", "team", "over", "batter", "bowler", "extra_type",
        F.col("_v").try_cast("bigint").alias("extra_runs"))


def batter_runs(spark, data_dir, match: int | None = None):
    s = star(spark, data_dir)
    m = chosen_match(s.raw) if match is None else match
    return analytics.batter_runs(s.deliveries, m)


def team_totals(spark, data_dir, match: int | None = None):
    s = star(spark, data_dir)
    m = chosen_match(s.raw) if match is None else match
    return analytics.team_totals(s.deliveries, m)


# -- dimensions -------------------------------------------------------------------------
def dim_date(spark, data_dir, start=None, end=None):
    s = star(spark, data_dir)
    if start is None or end is None:
        lo, hi = dimensions.match_dates(s.matches)
        start, end = start or lo, end or hi
    return dimensions.date_dim(spark, start, end)


def dim_team(spark, data_dir):
    return star(spark, data_dir).team_dim


def dim_player(spark, data_dir):
    return star(spark, data_dir).player_dim


def dim_venue(spark, data_dir):
    return star(spark, data_dir).venue_dim


def dim_match_type(spark, data_dir):
    return star(spark, data_dir).match_type_dim


def dim_referee(spark, data_dir):
    return star(spark, data_dir).referee_dim


# -- facts (written, then read back) ---------------------------------------------------------
def built_store(spark, data_dir, label: str, fact_tables: tuple[str, ...] = ("match_fact", "delivery_fact")):
    store = empty_store(spark, new_work_dir(spark, label),
                        raw_paths=[f"{data_dir}/match_raw.parquet"])
    write_layers(store, store.read("match_raw"), fact_tables)
    return store


def fact_match(spark, data_dir):
    return built_store(spark, data_dir, "fact-match", ("match_fact",)).read("match_fact")


def fact_delivery(spark, data_dir):
    return built_store(spark, data_dir, "fact-delivery", ("delivery_fact",)).read("delivery_fact")


def match_fact_referee_backfill(spark, data_dir):
    """The match fact loaded before its referees are known, then updated from the referee dimension."""
    s = star(spark, data_dir)
    store = empty_store(spark, new_work_dir(spark, "referee-backfill"))
    named = facts.first_referee(s.kept)
    store.replace("match_fact", facts.match_fact(s.matches, s.deliveries, named, s.date_dim, s.team_dim, s.venue_dim,
                                                 s.match_type_dim, referees=None))
    store.replace("referee_dim", s.referee_dim)
    store.replace("match_fact", facts.fill_referees(store.read("match_fact"), named, store.read("referee_dim")))
    return store.read("match_fact")


def fact_match_corrected(spark, data_dir):
    return star(spark, data_dir).match_fact_corrected


def fact_delivery_corrected(spark, data_dir):
    return star(spark, data_dir).delivery_fact_corrected


def fact_match_drops(spark, data_dir):
    from .schemas import MATCH_REFEREE
    store = built_store(spark, data_dir, "fact-drops", ("match_fact",))
    return facts.match_fact_drops(
        store.read("match_detail_clean"), store.read("delivery_clean_tbl"), store.read(MATCH_REFEREE),
        store.read("date_dim"), store.read("team_dim"), store.read("venue_dim"),
        store.read("match_type_dim"), store.read("referee_dim"), store.read("match_fact"))


def sixes_by_venue(spark, data_dir):
    store = built_store(spark, data_dir, "sixes")
    return analytics.sixes_by_venue(store.read("delivery_fact"), store.read("match_fact"),
                                    store.read("venue_dim"))


# -- analytics over clean tables --------------------------------------------------------------
def match_scorecard(spark, data_dir):
    s = star(spark, data_dir)
    return analytics.match_scorecard(s.per_ball, s.wickets)


def venue_first_innings_average(spark, data_dir):
    s = star(spark, data_dir)
    return analytics.venue_first_innings_average(s.matches, s.per_ball)


def dismissal_kinds_by_season(spark, data_dir):
    s = star(spark, data_dir)
    return analytics.dismissal_kinds_by_season(s.matches, s.wickets)


def officials_workload(spark, data_dir):
    return analytics.officials_workload(star(spark, data_dir).kept)


def distinct_batters_by_season_approx(spark, data_dir):
    s = star(spark, data_dir)
    return analytics.distinct_batters_by_season_approx(s.matches, s.per_ball)


def innings_total_quantiles_approx(spark, data_dir):
    s = star(spark, data_dir)
    return analytics.innings_total_quantiles_approx(s.matches, s.per_ball)


def venue_city_variants(spark, data_dir):
    return analytics.venue_city_variants(star(spark, data_dir).matches)


def player_match_appearances(spark, data_dir):
    s = star(spark, data_dir)
    return analytics.player_match_appearances(s.players, s.matches)


def batting_summary(spark, data_dir):
    s = star(spark, data_dir)
    return analytics.batting_summary(s.per_ball, s.wickets)


def bowling_summary(spark, data_dir):
    s = star(spark, data_dir)
    return analytics.bowling_summary(s.per_ball, s.wickets)


def team_results_by_season(spark, data_dir):
    return analytics.team_results_by_season(star(spark, data_dir).matches)


def toss_decision_outcomes(spark, data_dir):
    return analytics.toss_decision_outcomes(star(spark, data_dir).matches)


def head_to_head(spark, data_dir):
    return analytics.head_to_head(star(spark, data_dir).matches)


def player_name_collisions(spark, data_dir):
    s = star(spark, data_dir)
    return analytics.player_name_collisions(s.player_dim, s.team_dim)


def ball_fanout_report(spark, data_dir):
    return analytics.ball_fanout_report(star(spark, data_dir).kept_innings)


def delivery_names_not_in_squad(spark, data_dir):
    s = star(spark, data_dir)
    return analytics.delivery_names_not_in_squad(s.per_ball, s.players, s.matches)


def partnership_runs(spark, data_dir):
    return analytics.partnership_runs(star(spark, data_dir).per_ball)


def over_run_rates(spark, data_dir):
    s = star(spark, data_dir)
    return analytics.over_run_rates(s.matches, s.per_ball)


def batter_bowler_matchups(spark, data_dir):
    s = star(spark, data_dir)
    return records.batter_bowler_matchups(s.matches, s.per_ball, s.wickets)


def fielding_summary(spark, data_dir):
    s = star(spark, data_dir)
    return records.fielding_summary(s.matches, s.wickets)


def player_career_by_match_type(spark, data_dir):
    s = star(spark, data_dir)
    return records.player_career_by_match_type(s.matches, s.per_ball, s.wickets)


def venue_toss_bias(spark, data_dir):
    return records.venue_toss_bias(star(spark, data_dir).matches)


def event_standings(spark, data_dir):
    s = star(spark, data_dir)
    return records.event_standings(s.matches, s.per_ball, s.wickets)


def batting_card(spark, data_dir):
    return cards.batting_card(star(spark, data_dir).kept_innings)


def team_ratings(spark, data_dir):
    return cards.team_ratings(star(spark, data_dir).matches)


def dashboard_summary(spark, data_dir):
    """The dashboard's totals, written as a table and read back."""
    s = star(spark, data_dir)
    dims = {d: getattr(s, d) for d in ("date_dim", "match_type_dim", "team_dim", "venue_dim", "referee_dim")}
    path = f"{new_work_dir(spark, 'dashboard')}/summary.parquet"
    cards.dashboard_summary(s.match_fact_corrected, s.delivery_fact_corrected, dims).write.parquet(path)
    return spark.read.parquet(path)


def chase_win_probability(spark, data_dir):
    from .plans import chases
    s = star(spark, data_dir)
    return chases.chase_win_probability(s.matches, s.per_ball, s.wickets)


def squad_size_check(spark, data_dir):
    return analytics.squad_size_check(star(spark, data_dir).kept)


# -- checks over the built star schema ------------------------------------------------------
def _built_tables(spark, data_dir, label):
    store = built_store(spark, data_dir, label)
    return {t: store.read(t) for t in STAR_TABLES}


def check_not_null(spark, data_dir):
    s = star(spark, data_dir)  # the builds themselves: a written table can hold no such null
    return checks.check_not_null({k: s.table(k) for k in checks.NOT_NULL})


def check_foreign_key(spark, data_dir):
    return checks.check_foreign_keys(_built_tables(spark, data_dir, "check-fk"))


def check_widths(spark, data_dir):
    t = _built_tables(spark, data_dir, "check-widths")
    return checks.check_widths({k: t[k] for k in ("match_fact", "delivery_fact", "date_dim")})


# -- landed files -----------------------------------------------------------------------------
def stage_listing(spark, data_dir, prefix: str = ""):
    return landed.stage_listing(read_stage(spark, data_dir), prefix)


def json_document_split(spark, data_dir):
    return landed.json_document_split(read_landed(spark, data_dir))


def file_lineage(spark, data_dir):
    return landed.file_lineage(read_landed(spark, data_dir))


def multi_source_raw(spark, data_dir):
    return landed.raw_rows(read_landed(spark, data_dir))


def load_once(spark, data_dir):
    return landed.load_once(read_landed(spark, data_dir), read_raw(spark, data_dir))


def load_rejects(spark, data_dir):
    return landed.load_rejects(read_landed(spark, data_dir))


def load_history(spark, data_dir):
    """What became of each landed file in one load of both sources into match_raw."""
    from .streaming.refresh import load_new_files
    store = empty_store(spark, new_work_dir(spark, "load-history"), raw_paths=[f"{data_dir}/match_raw.parquet"])
    load_new_files(store, read_landed(spark, data_dir))
    return landed.latest_history(store.read("load_history"))


def late_file_report(spark, data_dir, days: int = 30):
    return landed.late_documents(read_raw(spark, data_dir), read_landed(spark, data_dir), days)


def load_verification(spark, data_dir):
    files = read_landed(spark, data_dir)
    raw = read_raw(spark, data_dir)
    keyed = landed.with_hashkey(files).select("source", "file_name", "stg_file_hashkey")
    loaded = raw.select("stg_file_hashkey").distinct().withColumn("_loaded", F.lit(True))
    chosen = landed.load_once(files, raw).select("source", "file_name").withColumn("_chosen", F.lit(True))
    rejected = (landed.load_rejects(files).select("source", "file_name").distinct()
                .withColumn("_rejected", F.lit(True)))
    docs = (landed.documents(files).where("is_match").groupBy("source", "file_name")
            .agg(F.count(F.lit(1)).alias("_docs")))
    f = (keyed.join(loaded, "stg_file_hashkey", "left").join(chosen, ["source", "file_name"], "left")
         .join(rejected, ["source", "file_name"], "left").join(docs, ["source", "file_name"], "left"))
    is_loaded = F.coalesce("_loaded", F.lit(False))
    is_chosen = F.coalesce("_chosen", F.lit(False))

    def count_if(c):
        return F.sum(F.when(c, 1).otherwise(0)).cast("bigint")

    return f.groupBy("source").agg(
        F.count(F.lit(1)).alias("files"),
        count_if(is_loaded).alias("already_loaded"),
        count_if(~is_loaded & ~is_chosen).alias("duplicate_content"),
        count_if(is_chosen & F.coalesce("_rejected", F.lit(False))).alias("rejected_files"),
        F.sum(F.when(is_chosen, F.coalesce("_docs", F.lit(0))).otherwise(0)).cast("bigint")
        .alias("loaded_documents"))


def match_latest_revision(spark, data_dir):
    """Winning document per match over raw and newly chosen files; the clean tables take its rows."""
    from .plans import revisions
    from .streaming.reissues import CLEAN_BUILDS
    store = built_store(spark, data_dir, "latest-revision", fact_tables=())
    raw = store.read("match_raw")
    new_rows = landed.raw_rows(landed.chosen_files(read_landed(spark, data_dir), raw)).checkpoint(eager=True)
    rows = raw.unionByName(new_rows)
    latest = revisions.latest_revision(rows).checkpoint(eager=True)
    changed = revisions.changed_documents(rows, latest, store.read("match_detail_clean")).checkpoint(eager=True)
    # Each new version is written beside the one it reads; readers switch at the pointer.
    for table, build in CLEAN_BUILDS.items():
        store.replace(table, revisions.with_replaced(store.read(table), changed, build(changed)))
    return latest


def apply_reissued_matches(spark, data_dir):
    """Corrected re-issues carried through clean tables and dimensions into both facts."""
    from .streaming.reissues import apply_reissues, reissued_matches
    store = bootstrapped_store(spark, data_dir, "reissues")
    apply_reissues(store, read_landed(spark, data_dir))
    return reissued_matches(store)


def union_all(parts):
    return reduce(DataFrame.unionByName, parts)


# -- incremental refresh ------------------------------------------------------------------------
def bootstrapped_store(spark, data_dir, label: str, commit: str = "rename", root: str | None = None):
    """Every layer built from match_raw (read in place), ready for incremental refreshes."""
    store = empty_store(spark, root or new_work_dir(spark, label),
                        raw_paths=[f"{data_dir}/match_raw.parquet"], commit=commit)
    write_layers(store, store.read("match_raw"))
    return store


def refreshed_store(spark, data_dir, label: str, commit: str = "rename", root: str | None = None):
    """Layers bootstrapped from match_raw, then one refresh over both landed sources."""
    from .streaming.refresh import refresh
    store = bootstrapped_store(spark, data_dir, label, commit=commit, root=root)
    result = refresh(store, read_landed(spark, data_dir))
    return store, result


def star_schema_refresh(spark, data_dir):
    from .streaming.refresh import table_counts
    store, _ = refreshed_store(spark, data_dir, "refresh")
    return table_counts(store)


def idle_refresh(spark, data_dir):
    from .streaming.refresh import refresh
    store, _ = refreshed_store(spark, data_dir, "idle")
    before = {t: store.count(t) for t in STAR_TABLES}
    refresh(store, read_landed(spark, data_dir))
    rows = [(t, store.count(t) - before[t]) for t in STAR_TABLES]
    return spark.createDataFrame(rows, "table_name string, rows_added bigint")


def refresh_on_object_store(spark, data_dir):
    """The refresh with marker commits (no rename needed); a rerun adds nothing."""
    from .streaming.refresh import refresh, table_counts
    store, _ = refreshed_store(spark, data_dir, "object-store", commit="marker")
    refresh(store, read_landed(spark, data_dir))
    return table_counts(store)


def clean_incremental(spark, data_dir):
    store, _ = refreshed_store(spark, data_dir, "clean-incremental")
    return store.read("match_detail_clean").select(
        "match_type_number", "first_team", "second_team", "venue", "event_date", "match_result",
        "stg_file_name", "stg_file_row_number")


def incremental_dims(spark, data_dir):
    store, _ = refreshed_store(spark, data_dir, "incremental-dims")
    teams = store.read("team_dim")
    null = F.lit(None).cast("string")
    parts = [
        teams.select(F.lit("team_dim").alias("dimension"), F.col("team_id").alias("id"),
                     F.col("team_name").alias("name"), null.alias("team_name"), null.alias("city")),
        store.read("player_dim").join(teams, "team_id").select(
            F.lit("player_dim").alias("dimension"), F.col("player_id").alias("id"),
            F.col("player_name").alias("name"), "team_name", null.alias("city")),
        store.read("venue_dim").select(F.lit("venue_dim").alias("dimension"), F.col("venue_id").alias("id"),
                                       F.col("venue_name").alias("name"), null.alias("team_name"), "city"),
        store.read("match_type_dim").select(
            F.lit("match_type_dim").alias("dimension"), F.col("match_type_id").alias("id"),
            F.col("match_type").alias("name"), null.alias("team_name"), null.alias("city")),
        store.read("referee_dim").select(
            F.lit("referee_dim").alias("dimension"), F.col("referee_id").alias("id"),
            F.col("referee_name").alias("name"), null.alias("team_name"), null.alias("city")),
    ]
    return union_all(parts)


def incremental_match_fact(spark, data_dir):
    store, result = refreshed_store(spark, data_dir, "incremental-match-fact")
    return store.read_batches("match_fact", result.processed_batches).select(
        "match_id", "date_id", "referee_id", "team_a_id", "team_b_id", "venue_id",
        "total_score_by_team_a", "total_score_by_team_b", "winner_team_id")


def incremental_delivery_fact(spark, data_dir):
    store, result = refreshed_store(spark, data_dir, "incremental-delivery-fact")
    return store.read_batches("delivery_fact", result.processed_batches)


def sixes_by_venue_after_refresh(spark, data_dir):
    store, _ = refreshed_store(spark, data_dir, "sixes-refresh")
    return analytics.sixes_by_venue(store.read("delivery_fact"), store.read("match_fact"),
                                    store.read("venue_dim"))


# -- whole-schema builds and bulk loads -----------------------------------------------------------
def star_schema_rebuild_from_raw(spark, data_dir):
    from .plans.star_schema import rebuild_from_raw
    store = empty_store(spark, new_work_dir(spark, "rebuild"),
                        raw_paths=[f"{data_dir}/match_raw.parquet"])
    return rebuild_from_raw(store, store.read("match_raw"))


def star_schema_bootstrap(spark, data_dir):
    from .plans.star_schema import bootstrap
    store = empty_store(spark, new_work_dir(spark, "bootstrap"))
    counts, _rejects = bootstrap(store, read_landed(spark, data_dir))
    return counts


def raw_bulk_load(spark, data_dir, on_error: str = "continue"):
    """Stage files into the raw table (match_raw read in place), skipping loaded content.

    Returns the raw table after a run with on_error="continue"; the bulk
    load's own default (streaming.refresh.bulk_load) is "abort".
    """
    from .streaming.refresh import bulk_load
    store = empty_store(spark, new_work_dir(spark, "bulk-load"),
                        raw_paths=[f"{data_dir}/match_raw.parquet"])
    bulk_load(store, read_stage(spark, data_dir), on_error=on_error)
    return store.read("match_raw")


def team_ids_by_batch(spark, data_dir):
    """Team ids assigned batch by batch, batches being load years of the kept documents.

    Adding each batch's unseen names in name order after the current largest
    id gives, over all batches, ids in order of (first batch year, name), so
    one distributed numbering replaces the batch loop.
    """
    from .operators.keys import assign_ids
    m = star(spark, data_dir).matches
    year = F.year(F.date_from_unix_date(
        F.floor(F.unix_micros("stg_modified_ts") / F.lit(86_400_000_000)).cast("int"))).cast("bigint")
    names = m.select(year.alias("y"), F.explode(F.array("first_team", "second_team")).alias("team_name"))
    first = (names.where(F.col("team_name").isNotNull())
             .groupBy("team_name").agg(F.min("y").alias("first_year")))
    return assign_ids(first, ["first_year", "team_name"], "team_id").select(
        "team_id", "team_name", "first_year")


def revision_field_diff(spark, data_dir):
    from .plans import revisions
    raw = read_raw(spark, data_dir)
    new_rows = landed.raw_rows(landed.chosen_files(read_landed(spark, data_dir), raw))
    return revisions.revision_field_diff(raw, new_rows)


# -- equivalence of incremental and whole builds -------------------------------------------------
def incremental_equals_bootstrap(spark, data_dir):
    """Feed match_raw year by year (UTC year of stg_modified_ts) through the incremental steps
    and compare every table with the bootstrap over all of match_raw, on natural keys."""
    from .plans.compare import multiset_difference, natural
    from .streaming.refresh import refresh
    raw = read_raw(spark, data_dir)
    boot = empty_store(spark, new_work_dir(spark, "equal-bootstrap"),
                       raw_paths=[f"{data_dir}/match_raw.parquet"])
    write_layers(boot, boot.read("match_raw"))
    inc = empty_store(spark, new_work_dir(spark, "equal-incremental"))
    year = F.year(F.date_from_unix_date(
        F.floor(F.unix_micros("stg_modified_ts") / F.lit(86_400_000_000)).cast("int")))
    keyed = raw.withColumn("_year", year)
    years = [r[0] for r in keyed.select("_year").distinct().orderBy("_year").collect()]
    for y in years:
        inc.append("match_raw", keyed.where(F.col("_year") == y).drop("_year"), f"year-{y:04d}")
        refresh(inc, None)
    tables = [t for t in STAR_TABLES if t != "match_raw"]
    a = natural({t: boot.read(t) for t in tables})
    b = natural({t: inc.read(t) for t in tables})
    rows = [(t, *multiset_difference(a[t], b[t])) for t in tables]
    return spark.createDataFrame(rows, "table_name string, rows_missing bigint, rows_extra bigint")
