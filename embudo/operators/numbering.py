"""Distributed sequential numbering (1, 2, 3 ... in a sort order).

Two schemes, both avoiding a global window in one task:

* `number_by_buckets` for a unique integer order key whose distribution can
  be sampled up front (export positions): rows go to fixed buckets cut at
  approximate quantiles of the key, are numbered inside their bucket, and
  each bucket adds the counts of the buckets before it. Bucket membership is
  a pure function of the key, so any recomputation gives the same numbers
  and nothing needs to be materialised.
* `number_rows` / `running_totals` for any sort order (including derived
  values and ties broken by further keys), described below.


A global `row_number()` window runs in one task. Here the rows are instead
range-partitioned on the sort order, sorted inside each partition and numbered
locally; each partition then adds the row count of the partitions before it.
Only one row per partition travels to compute those offsets.

Range boundaries come from sampling, so the partitioned rows are checkpointed
to the shared checkpoint folder: the counts and the numbers are then taken from
the same materialised rows, also when a lost executor forces a recomputation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from embudo.session import checkpoint_root

_PID = "_embudo_pid"
_MID = "_embudo_mid"
_CNT = "_embudo_cnt"
_FIRST = "_embudo_first"
_OFF = "_embudo_off"


def quantile_cuts(keys: DataFrame, col: str, buckets: int) -> list[float]:
    """Approximate quantile cut points of a numeric column (one scan-only
    aggregate), as Bucketizer splits covering every value.

    The sketch's relative error is half a bucket: each cut lies within half a
    bucket of its exact quantile, so no bucket holds more than twice the
    average, while the sketch (whose size grows with 1 / error, and of which
    one partial per tree-aggregation branch reaches the driver) stays small
    even with many thousands of buckets."""
    probs = [i / buckets for i in range(1, buckets)]
    cuts = sorted(set(keys.approxQuantile(col, probs, 1.0 / (2 * buckets)))) if buckets > 1 else []
    return [float("-inf"), *(cuts or [0.0]), float("inf")]


def number_by_buckets(df: DataFrame, key: str, out: str, cuts: list[float], by: Sequence[str] = ()) -> DataFrame:
    """Adds `out` = 1, 2, 3 ... in ascending `key` within each `by` group,
    where `key` is unique within a group and `cuts` are Bucketizer splits
    (see `quantile_cuts`). Each bucket is numbered by a window over its own
    rows; bucket offsets come from one small aggregate."""
    from pyspark.ml.feature import Bucketizer

    bucket = "_embudo_bucket"
    with_bucket = Bucketizer(splits=cuts, inputCol="_embudo_key", outputCol=bucket).transform(
        df.withColumn("_embudo_key", F.col(key).cast("double"))
    ).drop("_embudo_key")
    counts = with_bucket.groupBy(*by, bucket).agg(F.count(F.lit(1)).alias(_CNT))
    before = Window.partitionBy(*by).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn(_OFF, F.coalesce(F.sum(_CNT).over(before), F.lit(0))).drop(_CNT)
    local = Window.partitionBy(*by, bucket).orderBy(key)
    return (
        with_bucket.withColumn("_embudo_local", F.row_number().over(local))
        .join(offsets, [*by, bucket], "inner")
        .withColumn(out, F.col(_OFF) + F.col("_embudo_local"))
        .drop(bucket, _OFF, "_embudo_local")
    )


def _sort_key(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def number_rows(df: DataFrame, order: Sequence[Column | str], out: str,
                by: Sequence[str] = (), num_partitions: int | None = None) -> DataFrame:
    """Adds `out` = 1, 2, 3 ... following `order` within each `by` group.

    `order` (with `by`) should be unique per row for a repeatable numbering.
    `by` must have few distinct values (such as a kind of id); it is not a way
    to number many small groups.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [F.col(b) for b in by] + [_sort_key(o) for o in order]
    ranged = (
        df.repartitionByRange(n, *keys)
        .sortWithinPartitions(*keys)
        .withColumn(_PID, F.spark_partition_id())
        .withColumn(_MID, F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    stats = ranged.groupBy(*by, _PID).agg(F.count(F.lit(1)).alias(_CNT), F.min(_MID).alias(_FIRST))
    before = Window.partitionBy(*by).orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    offsets = stats.withColumn(_OFF, F.coalesce(F.sum(_CNT).over(before), F.lit(0)))
    return (
        ranged.join(offsets, [*by, _PID], "inner")
        .withColumn(out, F.col(_OFF) + (F.col(_MID) - F.col(_FIRST)) + 1)
        .drop(_PID, _MID, _CNT, _FIRST, _OFF)
    )


def running_totals(df: DataFrame, order: Sequence[Column | str], value: str,
                   position: str, running: str, num_partitions: int | None = None) -> DataFrame:
    """Adds `position` (1, 2, 3 ... in `order`) and `running`, the sum of
    `value` over all rows up to and including this one in that order.

    Same partition-offset scheme as `number_rows`: per-partition counts and
    sums are carried forward, and a window inside each range partition adds
    the local part.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [_sort_key(o) for o in order]
    ranged = (
        df.repartitionByRange(n, *keys)
        .withColumn(_PID, F.spark_partition_id())
        .checkpoint(eager=True)
    )
    stats = ranged.groupBy(_PID).agg(F.count(F.lit(1)).alias(_CNT), F.sum(value).alias("_embudo_sum"))
    before = Window.orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    offsets = stats.select(
        _PID,
        F.coalesce(F.sum(_CNT).over(before), F.lit(0)).alias(_OFF),
        F.coalesce(F.sum("_embudo_sum").over(before), F.lit(0.0)).alias("_embudo_off_sum"),
    )
    local = Window.partitionBy(_PID).orderBy(*keys).rowsBetween(Window.unboundedPreceding, 0)
    return (
        ranged.withColumn("_embudo_local_n", F.row_number().over(Window.partitionBy(_PID).orderBy(*keys)))
        .withColumn("_embudo_local_sum", F.sum(value).over(local))
        .join(offsets, _PID, "inner")
        .withColumn(position, F.col(_OFF) + F.col("_embudo_local_n"))
        .withColumn(running, F.col("_embudo_off_sum") + F.col("_embudo_local_sum"))
        .drop(_PID, _OFF, "_embudo_off_sum", "_embudo_local_n", "_embudo_local_sum")
    )
