"""Answers to the sales dashboard's business questions.

Ties break on the key, ascending. Growth rankings only consider rows with a
positive base-year total, where the growth percent is finite.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from embudo.config import DEFAULT, Settings
from embudo.functions import exact_sum, growth_pct
from embudo.operators.periods import period_columns
from embudo.operators.ranking import top_n
from embudo.plans.detail import DETAIL_CTES_SQL, detail_frame, present, with_folio, zone_totals
from embudo.plans.growth import (
    COMPANY_GROWTH_SQL,
    GROWTH,
    OWNER_GROWTH_SQL,
    ZONE_GROWTH_SQL,
    company_growth_of,
    owner_growth_of,
    zone_growth_of,
)
from embudo.sources.tables import read_opportunities


def best_zone_of(detail: DataFrame, year: int) -> DataFrame:
    """The zone with the most MXN revenue closed in `year` (one row or none)."""
    col = f"Importe_{year}"
    totals = detail.where(F.col("AnoCierre") == year).groupBy("Zona").agg(exact_sum("Importe_MXN").alias(col))
    return top_n(totals, [F.col(col).desc(), F.col("Zona").asc()], 1).select("Zona", col)


def top_growth(growth: DataFrame, key: str, folio: str, n: int, settings: Settings = DEFAULT) -> DataFrame:
    """The `n` rows with the highest finite growth; posicion 1..n."""
    base, target = f"Importe_{settings.base_year}", f"Importe_{settings.target_year}"
    eligible = growth.where(F.col(base) > 0)
    best = top_n(eligible, [F.col(GROWTH).desc(), F.col(key).asc()], n)
    return best.select(F.col("posicion").cast("int"), *present(best, key, folio), base, target, GROWTH)


def top_gains(growth: DataFrame, n: int, settings: Settings = DEFAULT) -> DataFrame:
    """The `n` companies whose revenue rose most in absolute terms."""
    base, target = f"Importe_{settings.base_year}", f"Importe_{settings.target_year}"
    with_change = growth.withColumn("cambio", F.col(target) - F.col(base))
    best = top_n(with_change, [F.col("cambio").desc(), F.col("IdEmpresa").asc()], n)
    return best.select(F.col("posicion").cast("int"), *present(best, "IdEmpresa", "FolioEmpresa"), base, target, "cambio")


def largest_decline(zone_growth: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """The zone with the most negative finite growth (one row or none)."""
    base, target = f"Importe_{settings.base_year}", f"Importe_{settings.target_year}"
    fell = zone_growth.where((F.col(base) > 0) & (F.col(GROWTH) < 0))
    return top_n(fell, [F.col(GROWTH).asc(), F.col("Zona").asc()], 1).select("Zona", base, target, GROWTH)


def top_client_in_weakest(detail: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """In the zone with the least MXN revenue overall, the company with the
    highest finite growth, counting only that zone's rows."""
    base, target = settings.base_year, settings.target_year
    weakest = top_n(zone_totals(detail), [F.col("IngresoTotal").asc(), F.col("Zona").asc()], 1).select("Zona")
    rows = (
        detail.join(F.broadcast(weakest), "Zona", "left_semi")
        .where(F.col("IdEmpresa").isNotNull() & F.col("AnoCierre").isNotNull())
    )
    per_company = period_columns(rows, present(rows, "Zona", "IdEmpresa", "FolioEmpresa"), "AnoCierre", "Importe_MXN",
                                 [base, target])
    scored = per_company.withColumn(GROWTH, growth_pct(f"Importe_{base}", f"Importe_{target}"))
    eligible = scored.where(F.col(f"Importe_{base}") > 0)
    best = top_n(eligible, [F.col(GROWTH).desc(), F.col("IdEmpresa").asc()], 1)
    return best.select(
        *present(best, "Zona", "IdEmpresa", "FolioEmpresa"), f"Importe_{base}", f"Importe_{target}", GROWTH
    )


def participants_by_zone_of(detail: DataFrame) -> DataFrame:
    """Rows, total and mean MXN per (zone, cleaned participant count)."""
    return (
        detail.groupBy("Zona", "Participantes")
        .agg(F.count(F.lit(1)).alias("Filas"), F.sum("Importe_MXN").alias("IngresoTotal"))
        .withColumn("IngresoPromedio", F.col("IngresoTotal") / F.col("Filas"))
    )


# Queries over a folder of tables -------------------------------------------


def _compared() -> list[int]:
    """The answers only read the base and target years."""
    return [DEFAULT.base_year, DEFAULT.target_year]



def best_zone_in_year(spark: SparkSession, root: str) -> DataFrame:
    """The zone with the most MXN revenue closed in 2024."""
    return best_zone_of(detail_frame(spark, root), DEFAULT.target_year)


def fastest_growing_companies(spark: SparkSession, root: str) -> DataFrame:
    """The ten companies with the highest percent growth from 2023 to 2024."""
    growth = company_growth_of(detail_frame(spark, root), years=_compared())
    return with_folio(top_growth(growth, "IdEmpresa", "FolioEmpresa", 10), read_opportunities(spark, root), "Empresa")


def fastest_growing_owners(spark: SparkSession, root: str) -> DataFrame:
    """The ten owners with the highest percent growth from 2023 to 2024."""
    growth = owner_growth_of(detail_frame(spark, root), years=_compared())
    return with_folio(top_growth(growth, "IdPropietario", "FolioPropietario", 10), read_opportunities(spark, root), "Propietario")


def most_declining_zone(spark: SparkSession, root: str) -> DataFrame:
    """The zone whose revenue fell the most, in percent, from 2023 to 2024."""
    return largest_decline(zone_growth_of(detail_frame(spark, root), years=_compared()))


def top_client_in_weakest_zone(spark: SparkSession, root: str) -> DataFrame:
    """In the weakest zone, the company whose revenue grew most."""
    return with_folio(top_client_in_weakest(detail_frame(spark, root)), read_opportunities(spark, root), "Empresa")


def participants_by_zone(spark: SparkSession, root: str) -> DataFrame:
    """How participant counts relate to zone and MXN revenue."""
    return participants_by_zone_of(detail_frame(spark, root))


def top_revenue_gains_companies(spark: SparkSession, root: str) -> DataFrame:
    """The ten companies whose MXN revenue rose the most from 2023 to 2024."""
    growth = company_growth_of(detail_frame(spark, root), years=_compared())
    return with_folio(top_gains(growth, 10), read_opportunities(spark, root), "Empresa")


# DuckDB SQL stating the answers over the detail and growth SQL, used as checks.
BEST_ZONE_IN_YEAR_SQL = DETAIL_CTES_SQL + """
SELECT Zona, sum(Importe_MXN) AS Importe_2024 FROM detail WHERE AnoCierre = 2024
GROUP BY Zona ORDER BY Importe_2024 DESC, Zona LIMIT 1"""

FASTEST_GROWING_COMPANIES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY Crecimiento_pct DESC, IdEmpresa) AS INTEGER) AS posicion,
       IdEmpresa, FolioEmpresa, Importe_2023, Importe_2024, Crecimiento_pct
FROM ({COMPANY_GROWTH_SQL}) WHERE Importe_2023 > 0 ORDER BY Crecimiento_pct DESC, IdEmpresa LIMIT 10"""

FASTEST_GROWING_OWNERS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY Crecimiento_pct DESC, IdPropietario) AS INTEGER) AS posicion,
       IdPropietario, FolioPropietario, Importe_2023, Importe_2024, Crecimiento_pct
FROM ({OWNER_GROWTH_SQL}) WHERE Importe_2023 > 0 ORDER BY Crecimiento_pct DESC, IdPropietario LIMIT 10"""

MOST_DECLINING_ZONE_SQL = f"""
SELECT Zona, Importe_2023, Importe_2024, Crecimiento_pct FROM ({ZONE_GROWTH_SQL})
WHERE Importe_2023 > 0 AND Crecimiento_pct < 0 ORDER BY Crecimiento_pct, Zona LIMIT 1"""

TOP_CLIENT_IN_WEAKEST_ZONE_SQL = DETAIL_CTES_SQL + """, weakest AS (
  SELECT Zona FROM zone_totals ORDER BY IngresoTotal, Zona LIMIT 1
), per AS (
  SELECT d.Zona, IdEmpresa, FolioEmpresa,
         coalesce(sum(CASE WHEN AnoCierre = 2023 THEN Importe_MXN END), 0.0) AS Importe_2023,
         coalesce(sum(CASE WHEN AnoCierre = 2024 THEN Importe_MXN END), 0.0) AS Importe_2024
  FROM detail d JOIN weakest w ON d.Zona = w.Zona
  WHERE IdEmpresa IS NOT NULL AND AnoCierre IS NOT NULL GROUP BY ALL
)
SELECT *, (Importe_2024 - Importe_2023) / Importe_2023 * 100 AS Crecimiento_pct FROM per
WHERE Importe_2023 > 0 ORDER BY Crecimiento_pct DESC, IdEmpresa LIMIT 1"""

PARTICIPANTS_BY_ZONE_SQL = DETAIL_CTES_SQL + """
SELECT Zona, Participantes, count(*) AS Filas, sum(Importe_MXN) AS IngresoTotal,
       sum(Importe_MXN) / count(*) AS IngresoPromedio
FROM detail GROUP BY Zona, Participantes"""

TOP_REVENUE_GAINS_COMPANIES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY Importe_2024 - Importe_2023 DESC, IdEmpresa) AS INTEGER) AS posicion,
       IdEmpresa, FolioEmpresa, Importe_2023, Importe_2024, Importe_2024 - Importe_2023 AS cambio
FROM ({COMPANY_GROWTH_SQL}) ORDER BY cambio DESC, IdEmpresa LIMIT 10"""
