"""Whole-row deduplication that keeps the earliest row in export order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def compared_columns(df: DataFrame, order_col: str, compare: Sequence[str] | None = None) -> list[str]:
    return list(compare) if compare is not None else [c for c in df.columns if c != order_col]


def with_digest(df: DataFrame, columns: Sequence[str], out: str) -> DataFrame:
    """Adds a SHA-256 digest of the columns: equal for rows that are equal in all
    of them (nulls equal, 0 and -0 too), to compare rows without moving them."""
    doubles = {name for name, kind in df.dtypes if kind == "double"}
    parts = [(F.col(c) + 0.0).alias(c) if c in doubles else F.col(c) for c in columns]
    return df.withColumn(out, F.unhex(F.sha2(F.to_json(F.struct(*parts)), 256)))


def without_stored(rows: DataFrame, stored: DataFrame | None, digest: str) -> DataFrame:
    """The rows whose digest (see `with_digest`) is not among the stored ones."""
    return rows if stored is None else rows.join(stored.select(digest), digest, "left_anti")


def keep_first(df: DataFrame, order_col: str, compare: Sequence[str] | None = None) -> DataFrame:
    """Of rows equal in every compared column (nulls equal), keeps the one with
    the lowest `order_col`.

    A hash aggregate on the compared columns: copies meet on one reducer, and
    the partial aggregate folds copies inside each input partition first, so a
    group of copies holding a third of all rows costs no more than one row per
    partition in the shuffle.
    """
    cols = compared_columns(df, order_col, compare)
    return df.groupBy(*cols).agg(F.min(order_col).alias(order_col)).select(order_col, *cols)


def dropped_rows(df: DataFrame, order_col: str, compare: Sequence[str] | None = None,
                 kept_col: str = "kept_seq") -> DataFrame:
    """Each row that `keep_first` drops, with the order value of the row kept
    in its place.

    Joins the rows back to the kept ones on all compared columns (null-safe).
    A hot group of copies lands on one join key; adaptive execution splits such
    a skewed partition, so no task has to hold the whole group.
    """
    cols = compared_columns(df, order_col, compare)
    kept = df.groupBy(*cols).agg(F.min(order_col).alias(kept_col))
    left, right = df.alias("row"), kept.alias("kept")
    cond = [F.col(f"row.{c}").eqNullSafe(F.col(f"kept.{c}")) for c in cols]
    return (
        left.join(right, cond, "inner")
        .where(F.col(f"row.{order_col}") > F.col(f"kept.{kept_col}"))
        .select(F.col(f"row.{order_col}").alias(order_col), F.col(f"kept.{kept_col}"))
    )
