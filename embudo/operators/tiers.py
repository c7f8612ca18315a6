"""Tercile classes by exact rank, with the repeated-edge failure of a quantile cut."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from embudo.operators.numbering import number_rows

_VALUE, _PLACE, _ALL = "_embudo_value", "_embudo_place", "_embudo_all"


def tercile_classes(df: DataFrame, value: str, out: str, labels: Sequence[str],
                    by: Sequence[str] = ()) -> DataFrame:
    """Adds `out`, the tercile class of `value` within each `by` group.

    With m = rows - 1 and r = rows with a strictly smaller value: labels[0]
    if 3r <= m, labels[1] if 3r <= 2m, else labels[2]. This equals cutting at
    the linearly interpolated 1/3 and 2/3 quantiles, closed on the right with
    the minimum included, but in integers, so rounding cannot move a value
    sitting on an edge. Equal values share a class.

    The cut is undefined when two of its four edges (minimum, both quantiles,
    maximum) coincide, e.g. a single row or all values equal; evaluating the
    class then fails the query. With sorted values x_0..x_m that happens
    exactly when x_0 = x_ceil(m/3), x_floor(m/3) = x_ceil(2m/3) or
    x_floor(2m/3) = x_m.

    Rows are numbered by value in range partitions, so no task sees them all;
    the edges are read off by position. `by` must have few distinct values, such
    as years.
    """
    # Sums of doubles depend on the order of rows in their last digits.
    held, by = df.withColumns({_VALUE: F.round(value, 4), _ALL: F.lit(0)}), [*by, _ALL]
    numbered = number_rows(held, [_VALUE], _PLACE, by)
    m = F.col("_embudo_m")
    positions = [F.lit(0), F.floor((m + 2) / 3), F.floor(m / 3), F.floor((2 * m + 2) / 3), F.floor(2 * m / 3), m]
    counted = numbered.groupBy(*by).agg((F.count(F.lit(1)) - 1).alias("_embudo_m"))
    places = numbered.select(*by, _PLACE, F.col(_VALUE).alias("_embudo_edge"))
    edges = _joined(places, counted, by).groupBy(*by).agg(
        *[F.max(F.when(F.col(_PLACE) == at + 1, F.col("_embudo_edge"))).alias(f"_embudo_x{i}") for i, at in enumerate(positions)]
    )
    x = [F.col(f"_embudo_x{i}") for i in range(len(positions))]
    degenerate = (x[0] == x[1]) | (x[2] == x[3]) | (x[4] == x[5])
    cls = F.when(F.col(_VALUE) <= x[2], labels[0]).when(F.col(_VALUE) <= x[4], labels[1]).otherwise(labels[2])
    edge_error = F.raise_error(F.lit(f"tercile edges of {value} are not unique; cannot cut into three classes"))
    return _joined(numbered, edges, by).select(*df.columns, F.when(degenerate, edge_error).otherwise(cls).alias(out))


def _joined(rows: DataFrame, groups: DataFrame, by: Sequence[str]) -> DataFrame:
    """Adds to each row the one row of its group. There are few groups."""
    same = groups.select(*[F.col(b).alias(f"_embudo_by_{b}") for b in by], *[c for c in groups.columns if c not in by])
    match = [rows[b].eqNullSafe(same[f"_embudo_by_{b}"]) for b in by]
    return rows.join(F.broadcast(same), match).drop(*[f"_embudo_by_{b}" for b in by])
