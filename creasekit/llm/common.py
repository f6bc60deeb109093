"""Helpers shared by the corpus operators: work tables, words, labelled samples."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import new_work_dir

# A word is a run of anything but ASCII white space; bytes.split() splits alike.
WORD = r"[^\x20\x09-\x0D]+"


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write df once to the shared work folder and read it back.

    Later steps then read fixed rows instead of computing them again, also
    after an executor was lost.
    """
    path = f"{new_work_dir(df.sparkSession, label)}/rows.parquet"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_table(spark, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def words(text: str | None) -> list[bytes]:
    return (text or "").encode().split()


def texts(column: pd.Series) -> list[str]:
    """The column's texts, null as the empty text."""
    return [t if isinstance(t, str) else "" for t in column]


def held_out(doc_id: str = "doc_id") -> Column:
    """True for the fifth of the documents (by CRC of the id) that no model learns from."""
    remainder = F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5
    return F.coalesce(remainder == 0, F.lit(False))


def label_share(labels: DataFrame, label: str) -> float | None:
    """Share of ones among the labels that models may learn from; None without any."""
    return labels.where(F.col(label).isin(0, 1) & ~held_out()).agg(F.avg(label)).first()[0]


_cache: dict[str, object] = {}


def process_cache(name: str, create: Callable[[], object]) -> object:
    """What this Python process remembers for one kind of work.

    Spark reuses its processes from stage to stage.  Each holds one cache at a time, so that of an
    earlier stage makes room when another kind of work begins.
    """
    if name not in _cache:
        _cache.clear()
        _cache[name] = create()
    return _cache[name]


def labelled_features(documents: DataFrame, labels: DataFrame, label: str, most_per_class: int,
                      features: Callable[[str], np.ndarray]) -> tuple[list[np.ndarray], np.ndarray]:
    """Features and 0/1 labels of at most most_per_class labelled documents of each class.

    The sample is the documents with the smallest hash of their id, so reruns
    agree; documents held out for measuring never enter it.  Features are
    computed where the texts lie, and only they travel to the driver.
    """
    known = labels.where(F.col(label).isin(0, 1) & ~held_out()).select("doc_id", F.col(label).alias("y"))
    order = [F.xxhash64("doc_id"), F.col("doc_id")]
    sample = known.where("y = 0").orderBy(*order).limit(most_per_class).unionByName(
        known.where("y = 1").orderBy(*order).limit(most_per_class))

    def extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"], "y": batch["y"],
                                "x": [features(t).tobytes() for t in texts(batch["text"])]})

    # The sample's size is bounded by most_per_class, whatever the input's.
    rows = (documents.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
            .mapInPandas(extract, "doc_id bigint, y int, x binary").toPandas())
    rows = rows.sort_values(["doc_id", "y"], kind="stable")
    kind = features("").dtype
    return [np.frombuffer(x, kind) for x in rows["x"]], rows["y"].to_numpy(dtype=np.int64)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1.0 / (1.0 + np.exp(-np.clip(x, -30, 30)))


def text_score(score: Callable[[list[str]], np.ndarray]) -> Column:
    """Column that scores each whole text; only texts travel to Python, whatever else the rows hold."""

    @F.pandas_udf("double")
    def run(column: pd.Series) -> pd.Series:
        return pd.Series(score(texts(column)), dtype="float64")

    return run("text")
