"""Per-period revenue columns (a pivot by year) and period-over-period growth."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from embudo.functions.labels import growth_pct
from embudo.functions.numbers import exact_sum


def occurring_values(df: DataFrame, col: str) -> list[int]:
    """Sorted distinct non-null values of a low-cardinality column such as a
    calendar year (one small aggregate)."""
    rows = df.where(F.col(col).isNotNull()).select(col).distinct().collect()
    return sorted(r[0] for r in rows)


def period_columns(df: DataFrame, keys: Sequence[str], period: str, value: str,
                   periods: Iterable[int], prefix: str = "Importe_") -> DataFrame:
    """One row per key with one `prefix<period>` column per period: the sum of
    `value` over that period's rows, 0 when there are none.

    Written as conditional sums in a single aggregate (partial aggregation,
    one shuffle) rather than a pivot, which would aggregate twice.
    """
    aggs = [
        F.coalesce(exact_sum(F.when(F.col(period) == p, F.col(value))), F.lit(0.0)).alias(f"{prefix}{p}")
        for p in periods
    ]
    return df.groupBy(*keys).agg(*aggs)


def with_growth(df: DataFrame, base: int, target: int, prefix: str = "Importe_",
                out: str = "Crecimiento_pct") -> DataFrame:
    """Adds the percent growth from the base period column to the target one."""
    return df.withColumn(out, growth_pct(f"{prefix}{base}", f"{prefix}{target}"))
