"""Year-over-year growth tables per company, owner and zone.

One conditional-sum aggregate per table gives a column per close year; the
growth percent is an expression on two of them. The years present are read
with one small distinct over the year column.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from embudo.config import DEFAULT, SEQ, Settings
from embudo.functions import growth_status, null_if_token, parse_close_date
from embudo.operators.periods import occurring_values, period_columns, with_growth
from embudo.plans.detail import DETAIL_CTES_SQL, detail_frame, present, with_folio
from embudo.sources.tables import read_opportunities

GROWTH = "Crecimiento_pct"


def _years(df: DataFrame, settings: Settings) -> list[int]:
    found = occurring_values(df, "AnoCierre")
    return sorted(set(found) | {settings.base_year, settings.target_year})


def export_year_sets(raw: DataFrame, key_sets: list[list[str]], settings: Settings = DEFAULT) -> list[list[int]]:
    """For each list of key columns, the close years of the raw export rows
    whose keys are all non-null after null markers, plus the compared years.

    Deduplication only drops rows that have an identical kept twin, so these
    are the years of the detail rows. One aggregate over the raw rows (the
    date and the key columns only, grouped by year, so one small row per year
    reaches the driver) answers every key set at once."""
    def keyed(keys: list[str]) -> Column:
        cond = F.lit(True)
        for k in keys:
            cond = cond & null_if_token(k).isNotNull()
        return cond

    keys_used = list(dict.fromkeys(k for keys in key_sets for k in keys))
    counts = [F.count(F.when(keyed(keys), 1)).alias(f"_embudo_n{i}") for i, keys in enumerate(key_sets)]
    # The year is computed once per row in a projection (the date rule is the
    # costly part), then filtered and grouped as a plain column.
    years = raw.select(
        F.year(parse_close_date(null_if_token("FechaCierre"))).alias("AnoCierre"), *keys_used
    )
    per_year = years.where(F.col("AnoCierre").isNotNull()).groupBy("AnoCierre").agg(*counts).collect()
    compared = {settings.base_year, settings.target_year}
    return [
        sorted({r["AnoCierre"] for r in per_year if r[f"_embudo_n{i}"] > 0} | compared)
        for i in range(len(key_sets))
    ]


def export_years(raw: DataFrame, keys: list[str], settings: Settings = DEFAULT) -> list[int]:
    """The close years of the raw rows whose `keys` are not null (see
    `export_year_sets`)."""
    return export_year_sets(raw, [keys], settings)[0]


def growth_table(detail: DataFrame, keys: list[str], settings: Settings = DEFAULT,
                 keep_undated: bool = False, years: list[int] | None = None) -> DataFrame:
    """Importe_<year> per key for every close year present (or `years`), and
    Crecimiento_pct from the base to the target year. Rows with a null key are
    left out; so are undated rows, unless `keep_undated`, which keeps keys that
    only have undated rows (with zeros)."""
    rows = detail.where(F.col("AnoCierre").isNotNull()) if not keep_undated else detail
    for k in keys:
        rows = rows.where(F.col(k).isNotNull())
    if years is None:
        years = _years(detail.where(F.col("AnoCierre").isNotNull()) if keep_undated else rows, settings)
    table = period_columns(rows, keys, "AnoCierre", "Importe_MXN", years)
    return with_growth(table, settings.base_year, settings.target_year, out=GROWTH)


def company_growth_of(detail: DataFrame, settings: Settings = DEFAULT, years: list[int] | None = None) -> DataFrame:
    return growth_table(detail, present(detail, "IdEmpresa", "FolioEmpresa"), settings, years=years)


def owner_growth_of(detail: DataFrame, settings: Settings = DEFAULT, years: list[int] | None = None) -> DataFrame:
    return growth_table(detail, present(detail, "IdPropietario", "FolioPropietario"), settings, years=years)


def zone_growth_of(detail: DataFrame, settings: Settings = DEFAULT, years: list[int] | None = None) -> DataFrame:
    return growth_table(detail, ["Zona"], settings, keep_undated=True, years=years)


def status_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Per table, rows whose growth is finite, +Infinity, -Infinity or NaN;
    all four states appear, zero counts included."""
    states = ("finito", "mas_infinito", "menos_infinito", "indefinido")
    parts = []
    for name, df in tables.items():
        st = growth_status(GROWTH)
        counts = df.agg(*[F.count(F.when(st == s, True)).alias(s) for s in states])
        parts.append(counts.select(F.inline(F.array(*[
            F.struct(F.lit(name).alias("tabla"), F.lit(s).alias("estado"), F.col(s).alias("filas"))
            for s in states
        ]))))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# Queries over a folder of tables -------------------------------------------


def company_growth(spark: SparkSession, root: str) -> DataFrame:
    """MXN revenue per company and close year, and growth from 2023 to 2024."""
    raw = read_opportunities(spark, root)
    years = export_years(raw, ["IdEmpresa"])
    return with_folio(company_growth_of(detail_frame(spark, root), years=years), raw, "Empresa")


def owner_growth(spark: SparkSession, root: str) -> DataFrame:
    """MXN revenue per owner and close year, and growth from 2023 to 2024."""
    raw = read_opportunities(spark, root)
    years = export_years(raw, ["IdPropietario"])
    return with_folio(owner_growth_of(detail_frame(spark, root), years=years), raw, "Propietario")


def zone_growth(spark: SparkSession, root: str) -> DataFrame:
    """MXN revenue per zone and close year, and growth from 2023 to 2024."""
    years = export_years(read_opportunities(spark, root), [])
    return zone_growth_of(detail_frame(spark, root), years=years)


def growth_status_summary(spark: SparkSession, root: str) -> DataFrame:
    """How many growth values are finite, infinite or undefined per table.
    Folios are one-to-one with ids, so grouping by id alone gives the same rows.
    Only the base and target years decide the growth, so only they are summed."""
    detail = detail_frame(spark, root)
    years = [DEFAULT.base_year, DEFAULT.target_year]
    return status_counts({
        "empresas": growth_table(detail, ["IdEmpresa"], years=years),
        "propietarios": growth_table(detail, ["IdPropietario"], years=years),
        "zonas": zone_growth_of(detail, years=years),
    })


def _growth_sql(keys: str, where: str, years: tuple[int, ...] = (2022, 2023, 2024, 2025)) -> str:
    cols = ", ".join(f"coalesce(sum(CASE WHEN AnoCierre = {y} THEN Importe_MXN END), 0.0) AS Importe_{y}"
                     for y in years)
    return DETAIL_CTES_SQL + f"""
SELECT *, CASE WHEN Importe_2023 <> 0 THEN (Importe_2024 - Importe_2023) / Importe_2023 * 100
               WHEN Importe_2024 > 0 THEN 'inf'::DOUBLE WHEN Importe_2024 < 0 THEN '-inf'::DOUBLE
               ELSE 'nan'::DOUBLE END AS Crecimiento_pct
FROM (SELECT {keys}, {cols} FROM detail WHERE {where} GROUP BY {keys})"""


# DuckDB SQL stating the growth tables over the detail CTEs (the years these
# tables hold), used as checks.
COMPANY_GROWTH_SQL = _growth_sql("IdEmpresa, FolioEmpresa", "IdEmpresa IS NOT NULL AND AnoCierre IS NOT NULL")
OWNER_GROWTH_SQL = _growth_sql("IdPropietario, FolioPropietario",
                               "IdPropietario IS NOT NULL AND AnoCierre IS NOT NULL")
ZONE_GROWTH_SQL = _growth_sql("Zona", "true")

GROWTH_STATUS_SUMMARY_SQL = f"""
WITH g AS (
  SELECT 'empresas' AS tabla, Crecimiento_pct AS v FROM ({COMPANY_GROWTH_SQL})
  UNION ALL SELECT 'propietarios', Crecimiento_pct FROM ({OWNER_GROWTH_SQL})
  UNION ALL SELECT 'zonas', Crecimiento_pct FROM ({ZONE_GROWTH_SQL})
), states AS (SELECT unnest(['finito', 'mas_infinito', 'menos_infinito', 'indefinido']) AS estado),
tables AS (SELECT unnest(['empresas', 'propietarios', 'zonas']) AS tabla)
SELECT t.tabla, s.estado, count(g.v) AS filas
FROM tables t JOIN states s ON true
LEFT JOIN g ON g.tabla = t.tabla AND s.estado = CASE WHEN isnan(g.v) THEN 'indefinido'
  WHEN g.v = 'inf'::DOUBLE THEN 'mas_infinito' WHEN g.v = '-inf'::DOUBLE THEN 'menos_infinito' ELSE 'finito' END
GROUP BY t.tabla, s.estado"""
