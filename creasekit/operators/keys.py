"""Surrogate keys: consecutive integer ids in natural-key order, computed in parallel.

A global row_number() would pull every member into one task.  Instead the
members are range-partitioned on the natural key and sorted within each
partition; a tiny per-partition count (one row per partition) gives each
partition its offset, and a row's id is start + offset + its position.

The range-sorted members are written once to the shared work folder, with
partition and position.  Counting and numbering both read that copy, so they
agree whatever columns each of them needs, and also after an executor was lost.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import new_work_dir


_POS_MASK = (1 << 33) - 1


def assign_ids(members: DataFrame, order_cols: list[str], id_col: str, start: int = 0,
               partitions: int | None = None) -> DataFrame:
    """Give distinct members ids start+1, start+2, ... in ascending order of order_cols.

    String keys compare by UTF-8 bytes, which is code-point order.  The id
    column comes first, followed by the member's columns.
    """
    spark = members.sparkSession
    ranges = (members.repartitionByRange(partitions, *order_cols) if partitions
              else members.repartitionByRange(*order_cols))
    path = f"{new_work_dir(spark, 'ranged-' + id_col)}/rows.parquet"
    (ranges.sortWithinPartitions(*order_cols)
     .withColumn("_pid", F.spark_partition_id())
     .withColumn("_pos", F.monotonically_increasing_id().bitwiseAND(F.lit(_POS_MASK)))
     .write.parquet(path))
    ranged = spark.read.parquet(path)
    counts = ranged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_pid",
        F.coalesce(F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("_off"))
    # One row per partition: a bounded broadcast.
    numbered = ranged.join(F.broadcast(offsets), "_pid")
    ids = (F.lit(start) + F.col("_off") + F.col("_pos") + F.lit(1)).cast("bigint").alias(id_col)
    return numbered.select(ids, *members.columns)


def next_ids(new_members: DataFrame, existing: DataFrame, key_cols: list[str], order_cols: list[str],
             id_col: str) -> DataFrame:
    """Ids for members not yet in `existing`, continuing after its largest id.

    Existing ids never change.  NULL keys compare equal, as in a set difference.
    """
    cond = [new_members[c].eqNullSafe(existing[c]) for c in key_cols]
    unseen = new_members.select(*key_cols + [c for c in new_members.columns if c not in key_cols]) \
        .dropDuplicates(key_cols).join(existing.select(*key_cols), cond, "left_anti")
    top = existing.agg(F.max(id_col)).first()[0] or 0
    return assign_ids(unseen, order_cols, id_col, start=int(top))
