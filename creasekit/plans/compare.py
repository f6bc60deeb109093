"""Comparing two builds of the star schema on natural keys.

Surrogate ids depend on the order members were first seen, so two correct
builds may number them differently.  Each table is rewritten with every id
replaced by the natural key it stands for, then compared as multisets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _swap(df: DataFrame, id_col: str, dim: DataFrame, dim_id: str, cols: dict[str, str]) -> DataFrame:
    d = dim.select(F.col(dim_id).alias(f"_{id_col}"), *[F.col(c).alias(a) for c, a in cols.items()])
    return df.join(d, df[id_col].eqNullSafe(d[f"_{id_col}"]), "left").drop(id_col, f"_{id_col}")


def natural(tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The star schema's tables with surrogate ids replaced by natural keys."""
    teams, players = tables["team_dim"], tables["player_dim"]
    named_players = players.join(teams, "team_id").select("player_id", "team_name", "player_name")
    out = {t: tables[t] for t in ("match_detail_clean", "player_clean_tbl", "delivery_clean_tbl")}
    out["date_dim"] = tables["date_dim"].drop("date_id")
    out["team_dim"] = teams.drop("team_id")
    out["player_dim"] = named_players.drop("player_id")
    out["venue_dim"] = tables["venue_dim"].drop("venue_id")
    out["match_type_dim"] = tables["match_type_dim"].drop("match_type_id")
    out["referee_dim"] = tables["referee_dim"].drop("referee_id")
    mf = tables["match_fact"]
    mf = _swap(mf, "date_id", tables["date_dim"], "date_id", {"full_dt": "match_date"})
    mf = _swap(mf, "referee_id", tables["referee_dim"], "referee_id", {"referee_name": "referee"})
    for role in ("team_a_id", "team_b_id", "toss_winner_team_id", "winner_team_id"):
        mf = _swap(mf, role, teams, "team_id", {"team_name": role.replace("_id", "")})
    mf = _swap(mf, "match_type_id", tables["match_type_dim"], "match_type_id", {"match_type": "match_type"})
    mf = _swap(mf, "venue_id", tables["venue_dim"], "venue_id", {"venue_name": "venue", "city": "venue_city"})
    out["match_fact"] = mf
    df = _swap(tables["delivery_fact"], "team_id", teams, "team_id", {"team_name": "team"})
    for role in ("bowler_id", "batter_id", "non_striker_id"):
        r = role.replace("_id", "")
        df = _swap(df, role, named_players, "player_id", {"team_name": f"{r}_team", "player_name": r})
    out["delivery_fact"] = df
    return out


def multiset_difference(expected: DataFrame, actual: DataFrame) -> tuple[int, int]:
    """(rows in expected but not actual, rows in actual but not expected), with multiplicity."""
    cols = sorted(expected.columns)
    e, a = expected.select(*cols), actual.select(*cols)
    return e.exceptAll(a).count(), a.exceptAll(e).count()


def duplicate_rows(df: DataFrame) -> int:
    """Rows beyond the first of each set of identical rows."""
    return df.count() - df.distinct().count()
