"""Top-k selections: global and per group, without single-task sorts of big data."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n(df: DataFrame, order: Sequence[Column], n: int, position: str = "posicion") -> DataFrame:
    """The first `n` rows in `order`, with `position` 1..n.

    `orderBy().limit()` plans as a take-ordered: each partition keeps its own
    best `n` and only those meet, so the final numbering window sees n rows.
    """
    best = df.orderBy(*order).limit(n)
    return best.withColumn(position, F.row_number().over(Window.orderBy(*order)))


def top_n_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column], n: int,
                    position: str = "posicion", spread: Column | None = None,
                    buckets: int | None = None) -> DataFrame:
    """The first `n` rows of each group in `order`, with `position` 1..n.

    Two rounds, so one large group never sorts in one task: rows are first
    cut into `buckets` slices per group by a hash of `spread` (a column that
    varies inside the group) and each slice keeps its best `n`; the group then
    ranks at most `n` x `buckets` survivors.
    """
    if spread is None:
        w = Window.partitionBy(*group).orderBy(*order)
        return df.withColumn(position, F.row_number().over(w)).where(F.col(position) <= n)
    b = buckets or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    slice_col = "_embudo_slice"
    sliced = df.withColumn(slice_col, F.pmod(F.xxhash64(spread), F.lit(b)))
    local = Window.partitionBy(*group, slice_col).orderBy(*order)
    survivors = (
        sliced.withColumn("_embudo_local_pos", F.row_number().over(local))
        .where(F.col("_embudo_local_pos") <= n)
        .drop("_embudo_local_pos", slice_col)
    )
    final = Window.partitionBy(*group).orderBy(*order)
    return survivors.withColumn(position, F.row_number().over(final)).where(F.col(position) <= n)
