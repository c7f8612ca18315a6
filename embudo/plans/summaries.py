"""Revenue density per zone and company, and owner tiers, ranked by revenue.

Each summary is one partial/final hash aggregate over the detail rows. Zones
are a small business domain, ranked with an ordinary window; companies and owners
can number in the millions and are ranked with the distributed numbering of
`embudo.operators.numbering`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from embudo.config import DEFAULT, Settings
from embudo.functions import exact_sum, ratio
from embudo.operators.numbering import number_rows
from embudo.operators.tiers import tercile_classes
from embudo.plans.detail import DETAIL_CTES_SQL, detail_frame, with_folio
from embudo.sources.tables import read_opportunities


def folio_number(col: str) -> F.Column:
    """The number inside a folio label such as 'Empresa 12'."""
    return F.element_at(F.split(F.col(col), " "), -1).cast("bigint")


def density(detail: DataFrame, keys: list[str]) -> DataFrame:
    """IngresoTotal (sum of Importe_MXN), Oportunidades (non-null opportunity
    ids, repeats counted) and their ratio DensidadIngreso per key."""
    return (
        detail.groupBy(*keys)
        .agg(exact_sum("Importe_MXN").alias("IngresoTotal"), F.count("IdOportunidad").alias("Oportunidades"))
        .withColumn("DensidadIngreso", ratio("IngresoTotal", "Oportunidades"))
    )


def zone_density_of(detail: DataFrame) -> DataFrame:
    ranked = density(detail, ["Zona"])
    w = Window.orderBy(F.col("IngresoTotal").desc(), F.col("Zona").asc())
    return ranked.select(
        F.row_number().over(w).alias("posicion"), "Zona", "IngresoTotal", "Oportunidades", "DensidadIngreso"
    )


def company_density_of(detail: DataFrame) -> DataFrame:
    return ranked_companies(density(detail, ["FolioEmpresa", "IdEmpresa"]))


def ranked_companies(per_company: DataFrame) -> DataFrame:
    """Density rows of companies, numbered by revenue; ties by folio number."""
    per_company = per_company.withColumn("_embudo_folio_n", folio_number("FolioEmpresa"))
    order = [F.col("IngresoTotal").desc(), F.col("_embudo_folio_n").asc()]
    return number_rows(per_company, order, "posicion").select(
        "posicion", "FolioEmpresa", "IdEmpresa", "IngresoTotal", "Oportunidades", "DensidadIngreso"
    )


def owner_tiers_of(detail: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    totals = detail.groupBy("FolioPropietario", "IdPropietario").agg(exact_sum("Importe_MXN").alias("IngresoTotal"))
    return ranked_owners(totals, settings)


def ranked_owners(totals: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Owner totals with their tercile class, numbered by revenue; ties by folio number."""
    tiers = tercile_classes(totals, "IngresoTotal", "Clasificacion", settings.tier_labels)
    order = [F.col("IngresoTotal").desc(), folio_number("FolioPropietario").asc()]
    return number_rows(tiers, order, "posicion").select(
        "posicion", "FolioPropietario", "IdPropietario", "IngresoTotal", "Clasificacion"
    )


# Queries over a folder of tables -------------------------------------------


def zone_density(spark: SparkSession, root: str) -> DataFrame:
    """Total MXN, opportunity count and revenue per opportunity by zone."""
    return zone_density_of(detail_frame(spark, root))


def company_density(spark: SparkSession, root: str) -> DataFrame:
    """Total MXN, opportunity count and revenue per opportunity by company folio."""
    per_company = density(detail_frame(spark, root), ["IdEmpresa"])
    return ranked_companies(with_folio(per_company, read_opportunities(spark, root), "Empresa"))


def owner_tiers(spark: SparkSession, root: str) -> DataFrame:
    """Total MXN per owner folio and its tercile class Bajo, Medio or Top."""
    totals = detail_frame(spark, root).groupBy("IdPropietario").agg(exact_sum("Importe_MXN").alias("IngresoTotal"))
    return ranked_owners(with_folio(totals, read_opportunities(spark, root), "Propietario"))


# DuckDB SQL stating these summaries over the detail CTEs, used as checks.
ZONE_DENSITY_SQL = DETAIL_CTES_SQL + """
SELECT CAST(row_number() OVER (ORDER BY IngresoTotal DESC, Zona) AS INTEGER) AS posicion, Zona, IngresoTotal,
       Oportunidades,
       CASE WHEN Oportunidades <> 0 THEN IngresoTotal / Oportunidades
            WHEN IngresoTotal > 0 THEN 'inf'::DOUBLE WHEN IngresoTotal < 0 THEN '-inf'::DOUBLE
            ELSE 'nan'::DOUBLE END AS DensidadIngreso
FROM (SELECT Zona, sum(Importe_MXN) AS IngresoTotal, count(IdOportunidad) AS Oportunidades FROM detail GROUP BY Zona)"""

COMPANY_DENSITY_SQL = DETAIL_CTES_SQL + """
SELECT row_number() OVER (ORDER BY IngresoTotal DESC, CAST(split_part(FolioEmpresa, ' ', 2) AS BIGINT)) AS posicion,
       FolioEmpresa, IdEmpresa, IngresoTotal, Oportunidades,
       CASE WHEN Oportunidades <> 0 THEN IngresoTotal / Oportunidades
            WHEN IngresoTotal > 0 THEN 'inf'::DOUBLE WHEN IngresoTotal < 0 THEN '-inf'::DOUBLE
            ELSE 'nan'::DOUBLE END AS DensidadIngreso
FROM (SELECT FolioEmpresa, IdEmpresa, sum(Importe_MXN) AS IngresoTotal, count(IdOportunidad) AS Oportunidades
      FROM detail GROUP BY FolioEmpresa, IdEmpresa)"""

OWNER_TIERS_SQL = DETAIL_CTES_SQL + """, owners AS (
  SELECT FolioPropietario, IdPropietario, sum(Importe_MXN) AS IngresoTotal FROM detail GROUP BY ALL
), ranked AS (
  SELECT *, rank() OVER (ORDER BY IngresoTotal) - 1 AS r, count(*) OVER () - 1 AS m FROM owners
)
SELECT row_number() OVER (ORDER BY IngresoTotal DESC, CAST(split_part(FolioPropietario, ' ', 2) AS BIGINT)) AS posicion,
       FolioPropietario, IdPropietario, IngresoTotal,
       CASE WHEN 3 * r <= m THEN 'Bajo' WHEN 3 * r <= 2 * m THEN 'Medio' ELSE 'Top' END AS Clasificacion
FROM ranked"""
