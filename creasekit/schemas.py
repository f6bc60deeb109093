"""Table schemas of every layer, with the keys and widths the star schema declares."""

from __future__ import annotations

from pyspark.sql import types as T

LINEAGE_FIELDS = [
    T.StructField("stg_file_name", T.StringType()),
    T.StructField("stg_file_row_number", T.LongType()),
    T.StructField("stg_file_hashkey", T.StringType()),
    T.StructField("stg_modified_ts", T.TimestampType()),
]
LINEAGE_COLUMNS = [f.name for f in LINEAGE_FIELDS]

# Raw layer: the three document roots kept as JSON text, plus file lineage.
MATCH_RAW = T.StructType([
    T.StructField("meta", T.StringType()),
    T.StructField("info", T.StringType()),
    T.StructField("innings", T.StringType()),
    *LINEAGE_FIELDS,
])


def _struct(ddl_pairs: list[tuple[str, T.DataType]], lineage: bool = False) -> T.StructType:
    fields = [T.StructField(n, t) for n, t in ddl_pairs]
    if lineage:
        fields += LINEAGE_FIELDS
    return T.StructType(fields)


S, L, D, B = T.StringType(), T.LongType(), T.DateType(), T.BooleanType()

MATCH_DETAIL_CLEAN = _struct([
    ("match_type_number", L), ("event_name", S), ("match_stage", S), ("event_date", D),
    ("event_year", L), ("event_month", L), ("event_day", L), ("match_type", S), ("season", S),
    ("team_type", S), ("overs", S), ("city", S), ("venue", S), ("gender", S),
    ("first_team", S), ("second_team", S), ("match_result", S), ("winner", S),
    ("toss_winner", S), ("toss_decision", S),
], lineage=True)

PLAYER_CLEAN = _struct([("match_type_number", L), ("country", S), ("player_name", S)], lineage=True)

DELIVERY_CLEAN = _struct([
    ("match_type_number", L), ("team_name", S), ("over", L), ("bowler", S), ("batter", S),
    ("non_striker", S), ("runs", S), ("extras", S), ("total", S), ("extra_type", S),
    ("extra_runs", L), ("player_out", S), ("player_out_kind", S), ("player_out_fielders", S),
], lineage=True)

DELIVERY_PER_BALL = _struct([
    ("match_type_number", L), ("innings_no", L), ("over_no", L), ("ball_no", L), ("over", L),
    ("team_name", S), ("bowler", S), ("batter", S), ("non_striker", S), ("runs_batter", L),
    ("runs_extras", L), ("runs_total", L), ("wides", L), ("noballs", L), ("legbyes", L),
    ("byes", L), ("penalty", L), ("wickets", L),
])

DATE_DIM = _struct([
    ("date_id", L), ("full_dt", D), ("day", L), ("month", L), ("year", L), ("quarter", L),
    ("dayofweek", L), ("dayofmonth", L), ("dayofyear", L), ("dayofweekname", S), ("isweekend", B),
])
TEAM_DIM = _struct([("team_id", L), ("team_name", S)])
PLAYER_DIM = _struct([("player_id", L), ("team_id", L), ("player_name", S)])
VENUE_DIM = _struct([
    ("venue_id", L), ("venue_name", S), ("city", S), ("state", S), ("country", S),
    ("continent", S), ("end_names", S), ("capacity", L), ("pitch", S), ("flood_light", B),
    ("established_dt", D), ("playing_area", S), ("other_sports", S), ("curator", S),
    ("lattitude", T.DecimalType(10, 6)), ("longitude", T.DecimalType(10, 6)),
])
MATCH_TYPE_DIM = _struct([("match_type_id", L), ("match_type", S)])
REFEREE_DIM = _struct([("referee_id", L), ("referee_name", S)])

TEAM_MEASURES = [
    "overs_played", "bowls_played", "extra_bowls_played", "extra_runs_scored",
    "fours", "sixes", "total_score", "wicket_lost",
]
MATCH_FACT = _struct(
    [("match_id", L), ("date_id", L), ("referee_id", L), ("team_a_id", L), ("team_b_id", L),
     ("match_type_id", L), ("venue_id", L), ("total_overs", L), ("balls_per_over", L)]
    + [(f"{m}_by_team_{x}", L) for x in ("a", "b") for m in TEAM_MEASURES]
    + [("toss_winner_team_id", L), ("toss_decision", S), ("match_result", S), ("winner_team_id", L)]
)
DELIVERY_FACT = _struct([
    ("match_id", L), ("team_id", L), ("bowler_id", L), ("batter_id", L), ("non_striker_id", L),
    ("over", L), ("runs", L), ("extra_runs", L), ("extra_type", S), ("player_out", S),
    ("player_out_kind", S),
])
DELIVERY_FACT_CORRECTED = _struct([
    ("match_id", L), ("innings_no", L), ("over_no", L), ("ball_no", L), ("over", L),
    ("team_id", L), ("bowler_id", L), ("batter_id", L), ("non_striker_id", L), ("runs", L),
    ("extra_runs", L), ("total_runs", L), ("extra_type", S), ("wickets", L),
])

# Stored table name -> schema, in build order (dimensions before facts, team before player).
STAR_TABLES = {
    "match_raw": MATCH_RAW,
    "match_detail_clean": MATCH_DETAIL_CLEAN,
    "player_clean_tbl": PLAYER_CLEAN,
    "delivery_clean_tbl": DELIVERY_CLEAN,
    "date_dim": DATE_DIM,
    "team_dim": TEAM_DIM,
    "player_dim": PLAYER_DIM,
    "venue_dim": VENUE_DIM,
    "match_type_dim": MATCH_TYPE_DIM,
    "referee_dim": REFEREE_DIM,
    "match_fact": MATCH_FACT,
    "delivery_fact": DELIVERY_FACT,
}

# Work tables kept beside the star schema: the first-loaded documents of a
# build, and match-grain side tables that keep incremental steps off the
# ball-grain tables.
KEPT_DOCUMENTS = "_kept_documents"
MATCH_REFEREE = "_match_referee"
DELIVERED_MATCHES = "_delivery_fact_matches"
BALL_NAMES = "_ball_names"
LOAD_HISTORY = "load_history"
WORK_TABLES = {
    KEPT_DOCUMENTS: T.StructType([T.StructField("match_type_number", T.LongType()), *MATCH_RAW.fields]),
    MATCH_REFEREE: T.StructType([T.StructField("match_type_number", T.LongType()),
                                 T.StructField("referee_name", T.StringType())]),
    DELIVERED_MATCHES: T.StructType([T.StructField("match_id", T.LongType())]),
    BALL_NAMES: T.StructType([T.StructField("match_type_number", T.LongType()), T.StructField("name", T.StringType())]),
    LOAD_HISTORY: T.StructType([
        T.StructField("source", T.StringType()), T.StructField("file_name", T.StringType()),
        T.StructField("stg_file_hashkey", T.StringType()), T.StructField("last_modified", T.TimestampType()),
        T.StructField("status", T.StringType()), T.StructField("loaded_documents", T.LongType()),
        T.StructField("rejected_documents", T.LongType()), T.StructField("reject_reason", T.StringType())]),
    "load_rejects": T.StructType([
        T.StructField("source", T.StringType()), T.StructField("file_name", T.StringType()),
        T.StructField("row_number", T.LongType()), T.StructField("reason", T.StringType())]),
}

# Columns the star schema declares NOT NULL, per stored table.
NOT_NULL = {
    "player_clean_tbl": ["match_type_number", "country", "player_name"],
    "delivery_clean_tbl": ["match_type_number", "team_name", "over", "bowler", "batter"],
    "team_dim": ["team_name"],
    "player_dim": ["team_id", "player_name"],
    "venue_dim": ["venue_name", "city"],
    "match_type_dim": ["match_type"],
    "referee_dim": ["referee_name"],
    "match_fact": ["match_id", "date_id", "referee_id", "team_a_id", "team_b_id", "match_type_id",
                   "venue_id", "toss_winner_team_id", "toss_decision", "match_result",
                   "winner_team_id"],
}

# Declared foreign keys: (child table, child column, parent table, parent column).
FOREIGN_KEYS = [
    ("player_clean_tbl", "match_type_number", "match_detail_clean", "match_type_number"),
    ("delivery_clean_tbl", "match_type_number", "match_detail_clean", "match_type_number"),
    ("player_dim", "team_id", "team_dim", "team_id"),
    ("match_fact", "date_id", "date_dim", "date_id"),
    ("match_fact", "referee_id", "referee_dim", "referee_id"),
    ("match_fact", "team_a_id", "team_dim", "team_id"),
    ("match_fact", "team_b_id", "team_dim", "team_id"),
    ("match_fact", "match_type_id", "match_type_dim", "match_type_id"),
    ("match_fact", "venue_id", "venue_dim", "venue_id"),
    ("match_fact", "toss_winner_team_id", "team_dim", "team_id"),
    ("match_fact", "winner_team_id", "team_dim", "team_id"),
    ("delivery_fact", "match_id", "match_fact", "match_id"),
    ("delivery_fact", "team_id", "team_dim", "team_id"),
    ("delivery_fact", "bowler_id", "player_dim", "player_id"),
    ("delivery_fact", "batter_id", "player_dim", "player_id"),
    ("delivery_fact", "non_striker_id", "player_dim", "player_id"),
]

# Declared widths: numbers as decimal digits, text as characters.
_TWO_DIGIT = {"overs_played", "wicket_lost"}
DIGITS = {
    "match_fact": {"total_overs": 3, "balls_per_over": 1,
                   **{f"{m}_by_team_{x}": (2 if m in _TWO_DIGIT else 3)
                      for x in ("a", "b") for m in TEAM_MEASURES}},
}
LENGTHS = {
    "delivery_fact": {"extra_type": 255, "player_out": 255, "player_out_kind": 255},
    "date_dim": {"dayofweekname": 3},
}
