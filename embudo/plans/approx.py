"""Approximate monitoring queries for very large exports.

They use Spark's mergeable sketches (HyperLogLog++ for distinct counts, the
Greenwald-Khanna summary behind `percentile_approx`), which aggregate
partially on each partition and merge small states, so their cost does not
depend on how many companies, owners or amounts a group holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from embudo.config import DEFAULT, Settings
from embudo.plans.detail import detail_frame, present, with_folio
from embudo.sources.tables import read_opportunities

# Relative standard deviation of the distinct-count sketch: 1% keeps every
# zone's estimate well inside a 5% error band.
DISTINCT_RSD = 0.01
# Rank accuracy of percentile_approx: rank error at most 1/ACCURACY of rows.
ACCURACY = 10_000


def approx_distinct_companies_of(detail: DataFrame) -> DataFrame:
    return detail.groupBy("Zona").agg(
        F.count(F.lit(1)).alias("filas"),
        F.approx_count_distinct("IdEmpresa", DISTINCT_RSD).cast("double").alias("companias_aprox"),
    )


def approx_owner_terciles_of(detail: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Owner classes cut at approximate 1/3 and 2/3 quantiles of the owner
    totals; the classes never decrease as the total grows."""
    keys = present(detail, "FolioPropietario", "IdPropietario")
    totals = detail.groupBy(*keys).agg(F.sum("Importe_MXN").alias("IngresoTotal"))
    cuts = totals.agg(
        F.percentile_approx("IngresoTotal", [1.0 / 3.0, 2.0 / 3.0], ACCURACY).alias("_embudo_q")
    ).first()[0]
    low, high = settings.tier_labels[0], settings.tier_labels[2]
    if not cuts:
        return totals.withColumn("Clasificacion", F.lit(None).cast("string"))
    q1, q2 = (float(v) for v in cuts)
    total = F.col("IngresoTotal")
    cls = F.when(total <= q1, F.lit(low)).when(total <= q2, F.lit(settings.tier_labels[1])).otherwise(F.lit(high))
    return totals.select(*keys, "IngresoTotal", cls.alias("Clasificacion"))


def approx_amount_percentiles_of(detail: DataFrame) -> DataFrame:
    q = F.percentile_approx("Importe_MXN", [0.5, 0.9, 0.99], ACCURACY)
    return (
        detail.groupBy("Zona")
        .agg(F.count(F.lit(1)).alias("filas"), q.alias("_embudo_q"))
        .select(
            "Zona", "filas",
            F.col("_embudo_q")[0].alias("p50"),
            F.col("_embudo_q")[1].alias("p90"),
            F.col("_embudo_q")[2].alias("p99"),
        )
    )


# Queries over a folder of tables -------------------------------------------


def approx_distinct_companies_by_zone(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct client companies per zone."""
    return approx_distinct_companies_of(detail_frame(spark, root))


def approx_owner_terciles(spark: SparkSession, root: str) -> DataFrame:
    """Owner tercile classes from approximate quantiles."""
    classes = approx_owner_terciles_of(detail_frame(spark, root))
    return with_folio(classes, read_opportunities(spark, root), "Propietario").select(
        "FolioPropietario", "IdPropietario", "IngresoTotal", "Clasificacion"
    )


def approx_amount_percentiles_by_zone(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of the MXN amount per zone."""
    return approx_amount_percentiles_of(detail_frame(spark, root))
