"""Key and constraint checks that Parquet tables do not enforce.

Each check is one aggregate per table (all columns at once) or an anti
join per declared key, so checking costs one scan per table.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..schemas import DIGITS, FOREIGN_KEYS, LENGTHS, NOT_NULL


class ConstraintViolation(Exception):
    """Raised before a write when a declared constraint does not hold."""


def null_counts(df: DataFrame, table: str, columns: list[str] | None = None) -> DataFrame:
    cols = columns or NOT_NULL[table]
    row = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
    stack = ", ".join(f"'{c}', `{c}`" for c in cols)
    return row.select(F.lit(table).alias("table_name"),
                      F.expr(f"stack({len(cols)}, {stack}) as (column_name, null_rows)"))


def check_not_null(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per declared NOT NULL column of the given tables, with its NULL count."""
    parts = [null_counts(df, name) for name, df in tables.items() if name in NOT_NULL]
    return reduce(DataFrame.unionByName, parts)


def check_primary_key(df: DataFrame, key: str, content_col: str | None = None) -> DataFrame:
    """Key values held by more than one row, or NULL, with their row counts."""
    aggs = [F.count(F.lit(1)).alias("rows")]
    if content_col:
        aggs.append(F.countDistinct(content_col).alias("documents"))
    g = df.groupBy(key).agg(*aggs)
    return g.where((F.col("rows") > 1) | F.col(key).isNull())


def check_foreign_keys(tables: dict[str, DataFrame]) -> DataFrame:
    """Orphan values per declared foreign key; NULL is never an orphan.

    Each child table is read once: all its keys are counted together, and their
    distinct values then meet the parents' keys in one join.
    """
    spark: SparkSession = next(iter(tables.values())).sparkSession
    parts = []
    for child in dict.fromkeys(key[0] for key in FOREIGN_KEYS):
        declared = [k for k in FOREIGN_KEYS if k[0] == child and child in tables and k[2] in tables]
        if not declared:
            continue
        pairs = F.array(*[F.struct(F.lit(col).alias("child_column"), F.col(col).cast("bigint").alias("key_value"))
                          for _, col, _, _ in declared])
        values = (tables[child].select(F.inline(pairs)).where("key_value is not null")
                  .groupBy("child_column", "key_value").agg(F.count(F.lit(1)).alias("rows")))
        keys = reduce(DataFrame.unionByName, [
            tables[parent].select(F.lit(col).alias("child_column"), F.col(pcol).cast("bigint").alias("key_value"))
            for _, col, parent, pcol in declared])
        parts.append(values.join(keys, ["child_column", "key_value"], "left_anti")
                     .select(F.lit(child).alias("child_table"), "child_column", "key_value", "rows"))
    if not parts:
        return spark.createDataFrame([], "child_table string, child_column string, key_value bigint, rows bigint")
    return reduce(DataFrame.unionByName, parts)


def check_widths(tables: dict[str, DataFrame]) -> DataFrame:
    """Per declared width: values with too many digits or characters."""
    parts = []
    for table, df in tables.items():
        conds = {}
        for c, digits in DIGITS.get(table, {}).items():
            conds[c] = F.abs(F.col(c)) >= F.lit(10 ** digits)
        for c, n in LENGTHS.get(table, {}).items():
            conds[c] = F.char_length(F.col(c)) > F.lit(n)
        if not conds:
            continue
        row = df.agg(*[F.count_if(cond).alias(c) for c, cond in conds.items()])
        stack = ", ".join(f"'{c}', `{c}`" for c in conds)
        parts.append(row.select(F.lit(table).alias("table_name"),
                                F.expr(f"stack({len(conds)}, {stack}) as (column_name, over_rows)")))
    return reduce(DataFrame.unionByName, parts)
