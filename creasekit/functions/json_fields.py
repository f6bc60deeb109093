"""Typed reads of the JSON document roots, all JVM-side.

The roots are parsed with from_json against fixed schemas.  Scalar leaves are
read as text: a JSON string comes back as written, a number as its literal
text (50, 2021), an object or array as compact JSON text, so drifting types
never void a record.  Numbers and dates are then obtained with try_cast.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Tokens that the landing file format turns into NULL: the empty string, the
# word null and the two characters backslash and n.
NULL_TOKENS = ["", "null", "\\n"]

META_SCHEMA = "data_version string, created string, revision string"

INFO_SCHEMA = (
    "match_type_number string, match_type string, dates array<string>, "
    "event struct<name: string, match_number: string, stage: string, `group`: string>, "
    "season string, overs string, team_type string, gender string, city string, venue string, "
    "teams array<string>, "
    "outcome struct<winner: string, result: string, method: string, eliminator: string>, "
    "toss struct<winner: string, decision: string>, "
    "players map<string, array<variant>>, "
    "officials struct<match_referees: array<string>, reserve_umpires: array<string>, "
    "tv_umpires: array<string>, umpires: array<string>>"
)

DELIVERY_SCHEMA = (
    "struct<batter: string, bowler: string, non_striker: string, "
    "runs: struct<batter: string, extras: string, total: string>, "
    "extras: map<string, string>, "
    "wickets: array<struct<player_out: string, kind: string, fielders: string>>>"
)
INNINGS_SCHEMA = (
    "array<struct<team: string, overs: array<struct<over: string, "
    f"deliveries: array<{DELIVERY_SCHEMA}>>>>>"
)

# Official roles, in the order the document lists them.
OFFICIAL_ROLES = ["match_referees", "reserve_umpires", "tv_umpires", "umpires"]

# Extra types a ball can carry, in the order they are reported.
EXTRA_TYPES = ["wides", "noballs", "legbyes", "byes", "penalty"]


def parse_meta(col: str | Column = "meta") -> Column:
    return F.from_json(_c(col), META_SCHEMA)


def parse_info(col: str | Column = "info") -> Column:
    return F.from_json(_c(col), INFO_SCHEMA)


def parse_innings(col: str | Column = "innings") -> Column:
    return F.from_json(_c(col), INNINGS_SCHEMA)


def match_number(info_col: str | Column = "info") -> Column:
    """info.match_type_number as bigint, read without parsing the rest of info."""
    return as_bigint(F.from_json(_c(info_col), "match_type_number string").getField("match_type_number"))


def null_token(col: str | Column) -> Column:
    """NULL when the text is exactly one of the null tokens (case-sensitive, untrimmed)."""
    c = _c(col)
    return F.when(~c.isin(*NULL_TOKENS), c)


def as_bigint(col: str | Column) -> Column:
    return _try_cast(_c(col), "bigint")


def as_date(col: str | Column) -> Column:
    """A yyyy-mm-dd text as a date; anything else is NULL."""
    c = _c(col)
    return F.when(c.rlike(r"^\d{4}-\d{2}-\d{2}$"), _try_cast(c, "date"))


def utc_date(ts_col: str | Column) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_c(ts_col)) / F.lit(86_400_000_000)).cast("int"))


def _try_cast(c: Column, type_name: str) -> Column:
    return c.try_cast(type_name)


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col
