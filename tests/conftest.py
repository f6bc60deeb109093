import json
import os
import threading

import pytest
from pyspark.sql import SparkSession

from creasekit.session import RECOMMENDED_CONF, checkpoint_root
from creasekit.sources.store import TableStore


@pytest.fixture(scope="session")
def data_root() -> str:
    """Folder holding sf0.001, sf0.01 and sf0.1 (and the small odd tables)."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    builder = SparkSession.builder.master("local[4]").appName("creasekit-tests")
    for k, v in {**RECOMMENDED_CONF, "spark.sql.shuffle.partitions": "4"}.items():
        builder = builder.config(k, v)
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    checkpoint_root(session)
    yield session


class WriteStopped(Exception):
    """Stands for a crash right after a table write."""


class StoppingStore(TableStore):
    """A store that starts with another's tables, read in place, and fails after `stop` writes."""

    def __init__(self, base, root, stop=None):
        super().__init__(base.spark, root, external={t: base.data_paths(t) for t in base.schemas}, schemas=base.schemas)
        self.left, self._one_at_a_time = stop, threading.Lock()

    def _publish(self, commit):
        with self._one_at_a_time:
            if self.left == 0:
                raise WriteStopped
            done = super()._publish(commit)
            if self.left is not None:
                self.left -= 1
                if self.left == 0:
                    raise WriteStopped
            return done


def files_of(store):
    """Every file below the store's folder; equal sets before and after a job mean that it wrote nothing."""
    return {os.path.join(folder, name) for folder, _, names in os.walk(store.root.removeprefix("file:")) for name in names}


# A made-up match document for the tests (the worked example of the clean,
# dimension and fact rules), and helpers that vary it.
GOLDEN = {
    "meta": {"data_version": "1.0.0", "created": "2023-10-16", "revision": 1},
    "info": {
        "match_type_number": 9001, "match_type": "ODI", "season": "2023/24", "overs": 50,
        "team_type": "international", "gender": "male", "dates": ["2023-10-15"],
        "event": {"name": "Test Cup", "match_number": 7}, "city": "Harbour", "venue": "Quay Oval",
        "teams": ["North Isles", "Southland"], "outcome": {"winner": "North Isles"},
        "toss": {"winner": "Southland", "decision": "field"},
        "players": {"North Isles": ["N1", "N2", "N3"], "Southland": ["S1", "S2"]},
        "officials": {"match_referees": ["R1"], "tv_umpires": ["U1"], "umpires": ["U1", "U2", "U3"]},
    },
    "innings": [
        {"team": "North Isles", "overs": [
            {"over": 0, "deliveries": [
                {"batter": "N1", "non_striker": "N2", "bowler": "S1", "runs": {"batter": 4, "extras": 0, "total": 4}},
                {"batter": "N1", "non_striker": "N2", "bowler": "S1", "runs": {"batter": 0, "extras": 1, "total": 1},
                 "extras": {"wides": 1}},
                {"batter": "N1", "non_striker": "N2", "bowler": "S1", "runs": {"batter": 6, "extras": 0, "total": 6}},
                {"batter": "N1", "non_striker": "N2", "bowler": "S1", "runs": {"batter": 1, "extras": 0, "total": 1}}]},
            {"over": 1, "deliveries": [
                {"batter": "N2", "non_striker": "N1", "bowler": "S2", "runs": {"batter": 1, "extras": 6, "total": 7},
                 "extras": {"noballs": 1, "penalty": 5},
                 "wickets": [{"player_out": "N2", "kind": "run out", "fielders": [{"name": "S1"}]}]},
                {"batter": "N1", "non_striker": "N3", "bowler": "S2", "runs": {"batter": 2, "extras": 1, "total": 3},
                 "extras": {"noballs": 1}}]}]},
        {"team": "Southland", "overs": [
            {"over": 0, "deliveries": [
                {"batter": "S1", "non_striker": "S2", "bowler": "N1", "runs": {"batter": 6, "extras": 0, "total": 6}},
                {"batter": "S1", "non_striker": "S2", "bowler": "N1", "runs": {"batter": 0, "extras": 0, "total": 0},
                 "wickets": [{"player_out": "S1", "kind": "bowled"}]}]}]},
    ],
}


def golden(**info_changes) -> dict:
    doc = json.loads(json.dumps(GOLDEN))
    for k, v in info_changes.items():
        if v is None:
            doc["info"].pop(k, None)
        else:
            doc["info"][k] = v
    return doc


def raw_rows(spark, docs, name="m.json", ts="2023-10-16 10:00:00"):
    """Raw-table rows for documents (one file, positions from 1)."""
    rows = [(json.dumps(d["meta"]), json.dumps(d["info"]), json.dumps(d["innings"]), name, i + 1,
             "0" * 32, ts) for i, d in enumerate(docs)]
    df = spark.createDataFrame(rows, "meta string, info string, innings string, stg_file_name string, "
                                     "stg_file_row_number bigint, stg_file_hashkey string, ts string")
    return df.selectExpr("meta", "info", "innings", "stg_file_name", "stg_file_row_number",
                         "stg_file_hashkey", "cast(ts as timestamp) as stg_modified_ts")
