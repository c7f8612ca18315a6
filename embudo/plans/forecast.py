"""Monthly revenue forecasts per zone by exponential smoothing.

A zone's revenue level follows its months one by one: each month moves it a share
of the way to that month's revenue. The share is the one of a few that would have
forecast the zone's own past best. A zone has one array of months, which Spark's
own functions fold, so zones are independent of each other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from embudo.functions import exact_sum
from embudo.plans.detail import detail_frame

SHARES = (0.02, 0.05, 0.1, 0.2, 0.4)
WARM_UP = 6
"""Months whose mean the level starts from."""


def smoothed(months: Column) -> Column:
    """The level at the end of an array of monthly revenue, 0 if it is empty."""
    start = F.aggregate(F.slice(months, 1, WARM_UP), F.lit(0.0), lambda total, x: total + x) / F.greatest(F.least(F.size(months), F.lit(WARM_UP)), F.lit(1))

    def follow(share: float) -> Column:
        """How far the level was off in all months, and the level at last."""
        return F.aggregate(
            months, F.struct(F.lit(0.0).alias("off"), start.alias("level")),
            lambda now, x: F.struct((now["off"] + F.abs(x - now["level"])).alias("off"), (now["level"] + share * (x - now["level"])).alias("level")),
        )

    return F.array_min(F.array(*[follow(share) for share in SHARES]))["level"]


def forecasts(detail: DataFrame, ahead: int = 3) -> DataFrame:
    """Six rows per zone: the last `ahead` months with their revenue and what would
    have been forecast before them ('prueba'), and as many months to come
    ('futuro'). `error` is the zone's mean absolute error over the first three."""
    dated = detail.where(F.col("FechaCierre").isNotNull())
    monthly = dated.groupBy("Zona", F.trunc("FechaCierre", "month").alias("month")).agg(exact_sum("Importe_MXN").alias("revenue"))
    span = monthly.agg(F.min("month").alias("first"), F.max("month").alias("last"))
    known = monthly.groupBy("Zona").agg(F.map_from_entries(F.collect_list(F.struct("month", "revenue"))).alias("revenue"))
    # One row says which months all zones share.
    held = known.join(F.broadcast(span), F.col("first").isNotNull())
    series = F.transform(F.sequence("first", "last", F.expr("INTERVAL 1 MONTH")), lambda month: F.coalesce(F.try_element_at("revenue", month), F.lit(0.0)))
    held = held.select("Zona", "last", series.alias("series"))
    before = F.slice("series", 1, F.greatest(F.size("series") - ahead, F.lit(0)))
    held = held.select("Zona", "last", "series", smoothed(before).alias("tested"), smoothed(F.col("series")).alias("coming"))

    def month(step: int) -> Column:
        tested = step <= 0
        real = F.coalesce(F.get("series", F.size("series") - 1 + step), F.lit(0.0)) if tested else F.lit(None).cast("double")
        return F.struct(
            F.add_months("last", step).alias("mes"), F.lit("prueba" if tested else "futuro").alias("parte"),
            real.alias("Importe_real"), F.col("tested" if tested else "coming").alias("Importe_previsto"),
        )

    held = held.withColumn("months", F.array(*[month(step) for step in range(1 - ahead, ahead + 1)]))
    off = F.aggregate(F.slice("months", 1, ahead), F.lit(0.0), lambda total, m: total + F.abs(m["Importe_real"] - m["Importe_previsto"]))
    return held.withColumn("error", off / ahead).select("Zona", F.inline("months"), "error")


def zone_revenue_forecast(spark: SparkSession, root: str) -> DataFrame:
    """The next three months' revenue of each zone, with the error on the last three."""
    return forecasts(detail_frame(spark, root))
