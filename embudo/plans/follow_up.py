"""Lists for following up clients and sales reps: won-back companies, steady
sellers and company ids that need correction.

Whether a year or quarter has revenue is decided on exact decimal sums, so that
bookings and their cancellations add up to zero in any order of rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from embudo.functions import exact_sum, strip_unicode_space
from embudo.plans.detail import DETAIL_CTES_SQL, detail_frame

def won_back(detail: DataFrame, before: int = 2022, gap: int = 2023, after: int = 2024) -> DataFrame:
    """Companies with revenue in the years `before` and `after` but none in
    `gap`, all zones taken together: one row per zone with revenue in `after`,
    with the zone's revenue of both years.

    The window runs over one aggregated row per zone of a company."""
    amount, year = F.col("Importe_MXN"), F.col("AnoCierre")
    years = {f"Importe_{y}": y for y in (before, gap, after)}
    per_zone = (
        detail.where(F.col("IdEmpresa").isNotNull() & year.isin(*years.values()))
        .groupBy("Zona", "IdEmpresa")
        .agg(*(F.coalesce(exact_sum(F.when(year == y, amount)), F.lit(0.0)).alias(name) for name, y in years.items()))
    )
    company = Window.partitionBy("IdEmpresa")
    had = {y: exact_sum(name, company) > 0 for name, y in years.items()}
    return (
        per_zone.withColumn("_embudo_back", had[before] & ~had[gap] & had[after])
        .where(F.col("_embudo_back") & (F.col(f"Importe_{after}") > 0))
        .select("Zona", "IdEmpresa", f"Importe_{before}", f"Importe_{after}")
    )


def quarter_streaks(detail: DataFrame) -> DataFrame:
    """Per owner, `racha`: the most close quarters in a row with revenue, across
    years; 0 for owners without any.

    The window runs over one aggregated row per quarter of an owner."""
    quarters = (
        detail.where(F.col("IdPropietario").isNotNull())
        .groupBy("IdPropietario", (F.col("AnoCierre") * 4 + F.col("TrimestreCierre")).alias("_embudo_q"))
        .agg((exact_sum("Importe_MXN") > 0).alias("_embudo_sold"))
        .select("IdPropietario", F.when(F.col("_embudo_sold"), F.col("_embudo_q")).alias("_embudo_q"))
    )
    # Quarters in a row differ from their position by the same number.
    order = Window.partitionBy("IdPropietario").orderBy(F.col("_embudo_q").asc_nulls_last())
    runs = quarters.withColumn("_embudo_run", F.col("_embudo_q") - F.row_number().over(order))
    lengths = runs.groupBy("IdPropietario", "_embudo_run").agg(F.count("_embudo_q").alias("_embudo_n"))
    return lengths.groupBy("IdPropietario").agg(F.max("_embudo_n").cast("int").alias("racha"))


def id_variants(detail: DataFrame) -> DataFrame:
    """Company ids that differ from another one only in case or in white space
    around them, with `clave`, the form they share, their rows and revenue.

    The window runs over one aggregated row per spelling."""
    spellings = (
        detail.where(F.col("IdEmpresa").isNotNull())
        .groupBy("IdEmpresa")
        .agg(F.count(F.lit(1)).alias("filas"), F.sum("Importe_MXN").alias("IngresoTotal"))
        .withColumn("clave", F.upper(strip_unicode_space("IdEmpresa")))
    )
    shared = F.count(F.lit(1)).over(Window.partitionBy("clave"))
    return (
        spellings.withColumn("_embudo_n", shared).where("_embudo_n > 1")
        .select("IdEmpresa", "clave", "filas", "IngresoTotal")
    )


# Queries over a folder of tables -------------------------------------------


def company_reactivation(spark: SparkSession, root: str) -> DataFrame:
    """Clients with revenue in 2022 and 2024 but none in 2023, per zone."""
    return won_back(detail_frame(spark, root))


def owner_quarter_streaks(spark: SparkSession, root: str) -> DataFrame:
    """Each owner's longest run of quarters with revenue."""
    return quarter_streaks(detail_frame(spark, root))


def company_id_variants(spark: SparkSession, root: str) -> DataFrame:
    """Companies whose revenue is split over several spellings of their id."""
    return id_variants(detail_frame(spark, root))


# DuckDB SQL stating these lists over the detail CTEs, used as checks.
COMPANY_REACTIVATION_SQL = DETAIL_CTES_SQL + """, exact AS (
  SELECT Zona, IdEmpresa, AnoCierre, CAST(Importe_MXN AS DECIMAL(38, 6)) AS mxn FROM detail WHERE IdEmpresa IS NOT NULL
), back AS (
  SELECT IdEmpresa FROM exact GROUP BY IdEmpresa
  HAVING coalesce(sum(mxn) FILTER (WHERE AnoCierre = 2022), 0) > 0
     AND coalesce(sum(mxn) FILTER (WHERE AnoCierre = 2023), 0) <= 0
     AND coalesce(sum(mxn) FILTER (WHERE AnoCierre = 2024), 0) > 0
)
SELECT Zona, IdEmpresa, CAST(coalesce(sum(mxn) FILTER (WHERE AnoCierre = 2022), 0) AS DOUBLE) AS Importe_2022,
       CAST(sum(mxn) FILTER (WHERE AnoCierre = 2024) AS DOUBLE) AS Importe_2024
FROM exact JOIN back USING (IdEmpresa) GROUP BY Zona, IdEmpresa
HAVING sum(mxn) FILTER (WHERE AnoCierre = 2024) > 0"""

OWNER_QUARTER_STREAKS_SQL = DETAIL_CTES_SQL + """, sold AS (
  SELECT IdPropietario, AnoCierre * 4 + TrimestreCierre AS q FROM detail
  WHERE IdPropietario IS NOT NULL AND AnoCierre IS NOT NULL
  GROUP BY ALL HAVING sum(CAST(Importe_MXN AS DECIMAL(38, 6))) > 0
), starts AS (
  SELECT IdPropietario, q FROM sold s
  WHERE NOT EXISTS (FROM sold p WHERE p.IdPropietario = s.IdPropietario AND p.q = s.q - 1)
), ends AS (
  SELECT IdPropietario, q FROM sold s
  WHERE NOT EXISTS (FROM sold n WHERE n.IdPropietario = s.IdPropietario AND n.q = s.q + 1)
), runs AS (
  SELECT s.IdPropietario, min(e.q) - s.q + 1 AS n
  FROM starts s JOIN ends e ON e.IdPropietario = s.IdPropietario AND e.q >= s.q GROUP BY s.IdPropietario, s.q
)
SELECT d.IdPropietario, CAST(coalesce(max(n), 0) AS INTEGER) AS racha
FROM (SELECT DISTINCT IdPropietario FROM detail WHERE IdPropietario IS NOT NULL) d LEFT JOIN runs USING (IdPropietario)
GROUP BY d.IdPropietario"""

COMPANY_ID_VARIANTS_SQL = DETAIL_CTES_SQL + r""", spelled AS (
  SELECT IdEmpresa, upper(regexp_replace(IdEmpresa, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g')) AS clave,
         count(*) AS filas, sum(Importe_MXN) AS IngresoTotal
  FROM detail WHERE IdEmpresa IS NOT NULL GROUP BY IdEmpresa
)
SELECT IdEmpresa, clave, filas, IngresoTotal FROM spelled
WHERE clave IN (SELECT clave FROM spelled GROUP BY clave HAVING count(*) > 1)"""
