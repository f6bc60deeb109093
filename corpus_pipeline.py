"""A corpus from raw documents to packed training sequences, stage by stage.

Each stage takes the documents that its predecessor kept and returns those it
keeps, with the columns of documents; the last returns the packed sequences.

Null and empty texts hold no words, so the quality rules drop them; a stage given them or
an empty table handles both.  Of rows that repeat each other one stays.  Further columns
pass through every stage but the last.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from creasekit.llm.common import read_table, stored
from creasekit.llm.mixing import mixed_documents
from creasekit.llm.packing import pack_documents
from creasekit.llm.quality_rules import without_poor
from creasekit.llm.similarity_join import without_near_copies
from creasekit.llm.tokens import default_tokenizer
from creasekit.llm.toxicity import without_toxic


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity classifier does not reject."""
    return without_toxic(docs, read_table(spark, sf_dir, "labels"))


def drop_poor(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality rules keep."""
    return without_poor(docs, read_table(spark, sf_dir, "labels"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return without_near_copies(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as their source's share of the mix asks for."""
    return mixed_documents(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document's pieces with their places in training sequences.

    The stages before it leave executors with little free memory, so few words are remembered.
    """
    return pack_documents(docs, default_tokenizer(), cached_words=250_000)


STAGES = [
    ("toxicity", drop_toxic),
    ("quality rules", drop_poor),
    ("near copies", drop_near_copies),
    ("source mix", mix_sources),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table, each on the written result of the one before."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
