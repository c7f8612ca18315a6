"""Column expressions for bands, ratios, growth and display formatting."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def band(col: Column | str, edges: Sequence[float], labels: Sequence[str]) -> Column:
    """Label of the band holding the value: bands are closed on the right and
    the lowest edge is included; values outside every band are null."""
    if len(edges) != len(labels) + 1:
        raise ValueError("band needs one more edge than labels")
    c = F.col(col) if isinstance(col, str) else col
    expr = F.when((c >= edges[0]) & (c <= edges[1]), F.lit(labels[0]))
    for lo, hi, label in zip(edges[1:-1], edges[2:], labels[1:]):
        expr = expr.when((c > lo) & (c <= hi), F.lit(label))
    return expr


def ratio(num: Column | str, den: Column | str) -> Column:
    """num / den as a double; a zero denominator gives +Infinity, -Infinity or
    NaN as the numerator is positive, negative or zero (never an error)."""
    n = (F.col(num) if isinstance(num, str) else num).cast("double")
    d = (F.col(den) if isinstance(den, str) else den).cast("double")
    return (
        F.when(d != 0, n / d)
        .when(n > 0, F.lit(float("inf")))
        .when(n < 0, F.lit(float("-inf")))
        .when(n == 0, F.lit(float("nan")))
    )


def growth_pct(base: Column | str, target: Column | str) -> Column:
    """(target - base) / base x 100; a zero base gives +Infinity, -Infinity or
    NaN as target is positive, negative or zero. A negative base flips the sign."""
    b = (F.col(base) if isinstance(base, str) else base).cast("double")
    t = (F.col(target) if isinstance(target, str) else target).cast("double")
    return (
        F.when(b != 0, (t - b) / b * 100.0)
        .when(t > 0, F.lit(float("inf")))
        .when(t < 0, F.lit(float("-inf")))
        .when(t == 0, F.lit(float("nan")))
    )


def growth_status(col: Column | str) -> Column:
    """'finito', 'mas_infinito', 'menos_infinito' or 'indefinido' for a growth value."""
    c = F.col(col) if isinstance(col, str) else col
    return (
        F.when(F.isnan(c), F.lit("indefinido"))
        .when(c == float("inf"), F.lit("mas_infinito"))
        .when(c == float("-inf"), F.lit("menos_infinito"))
        .when(c.isNotNull(), F.lit("finito"))
    )


def money_text(col: Column | str) -> Column:
    """'#,##0.00' display text: rounded half away from zero to two decimals,
    thousands separated by commas; a value that rounds to zero is '0.00'."""
    c = F.col(col) if isinstance(col, str) else col
    rounded = F.round(c, 2)
    return F.when(rounded == 0, F.lit("0.00")).otherwise(F.format_number(rounded, 2))
