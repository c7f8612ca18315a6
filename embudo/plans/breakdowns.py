"""Revenue breakdowns over the detail rows: by zone, year, quarter, month,
band, currency, company and owner.

All are hash aggregates with partial (map-side) aggregation. Windows only run
over already aggregated rows whose groups are bounded by the calendar or by
the number of zones, never over raw detail rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from embudo.config import DEFAULT, SEQ, Settings
from embudo.functions import growth_pct
from embudo.operators.numbering import running_totals
from embudo.operators.periods import period_columns
from embudo.operators.ranking import top_n_per_group
from embudo.operators.tiers import tercile_classes
from embudo.plans.detail import DETAIL_CTES_SQL, detail_frame, present, with_folio
from embudo.plans.summaries import density
from embudo.sources.tables import read_opportunities



def _total() -> F.Column:
    return F.sum("Importe_MXN").alias("IngresoTotal")


def _rows() -> F.Column:
    return F.count(F.lit(1)).alias("filas")


def amount_outliers_of(detail: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Rows outside every amount band, with why: 'negativo' or 'sobre_tope'."""
    low, high = settings.band_edges[0], settings.band_edges[-1]
    mxn = F.col("Importe_MXN")
    return detail.where(F.col("RangoImporte").isNull()).select(
        SEQ, "IdOportunidad", "Zona", "TipoDivisaAjuste", "Importe", "Importe_MXN",
        F.when(mxn < low, F.lit("negativo")).when(mxn > high, F.lit("sobre_tope")).alias("motivo"),
    )


def company_close_span_of(detail: DataFrame) -> DataFrame:
    """Per company: rows, dated rows, first and last close date, active years
    and total MXN. Years per company are few, so the distinct set is small."""
    return (
        detail.where(F.col("IdEmpresa").isNotNull())
        .groupBy("IdEmpresa")
        .agg(
            _rows(),
            F.count("FechaCierre").alias("fechadas"),
            F.min("FechaCierre").alias("primera"),
            F.max("FechaCierre").alias("ultima"),
            F.size(F.collect_set("AnoCierre")).cast("bigint").alias("anos"),
            _total(),
        )
    )


def concentration_of(detail: DataFrame) -> DataFrame:
    """Companies by revenue with their share and cumulative share of the total."""
    totals = detail.where(F.col("IdEmpresa").isNotNull()).groupBy("IdEmpresa").agg(_total())
    ranked = running_totals(
        totals, [F.round("IngresoTotal", 4).desc(), F.col("IdEmpresa").asc()], "IngresoTotal", "posicion", "_embudo_run"
    )
    # The grand total is one number: aggregated on the cluster, read as a scalar.
    grand = totals.agg(F.sum("IngresoTotal")).first()[0] or 0.0
    t = F.lit(float(grand))
    return ranked.select(
        "IdEmpresa",
        F.col("posicion").cast("bigint"),
        "IngresoTotal",
        F.when(t != 0, F.col("IngresoTotal") / t).alias("participacion"),
        F.when(t != 0, F.col("_embudo_run") / t).alias("acumulada"),
    )


def zone_year_rollup_of(detail: DataFrame) -> DataFrame:
    """(zone, year), zone subtotal and grand total rows in one rollup."""
    level = F.grouping_id("Zona", "AnoCierre")
    return (
        detail.rollup("Zona", "AnoCierre")
        .agg(level.alias("_embudo_g"), _rows(), _total())
        .select(
            F.when(F.col("_embudo_g") == 0, F.lit("zona_ano"))
            .when(F.col("_embudo_g") == 1, F.lit("zona"))
            .otherwise(F.lit("total")).alias("nivel"),
            "Zona", "AnoCierre", "filas", "IngresoTotal",
        )
    )


def quarter_growth_of(detail: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Per zone and quarter 1-4: base- and target-year revenue and growth."""
    base, target = settings.base_year, settings.target_year
    keyed = detail.withColumn(
        "_embudo_yq", F.when(F.col("AnoCierre").isin(base, target), F.col("AnoCierre") * 10 + F.col("TrimestreCierre"))
    )
    cells = [y * 10 + q for y in (base, target) for q in (1, 2, 3, 4)]
    wide = period_columns(keyed, ["Zona"], "_embudo_yq", "Importe_MXN", cells, prefix="_embudo_")
    quarters = F.array(*[
        F.struct(
            F.lit(q).alias("TrimestreCierre"),
            F.col(f"_embudo_{base * 10 + q}").alias(f"Importe_{base}"),
            F.col(f"_embudo_{target * 10 + q}").alias(f"Importe_{target}"),
        )
        for q in (1, 2, 3, 4)
    ])
    return (
        wide.select("Zona", F.inline(quarters))
        .withColumn("Crecimiento_pct", growth_pct(f"Importe_{base}", f"Importe_{target}"))
    )


def zone_rank_by_year_of(detail: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Zones ranked by revenue inside each close year; the top ones flagged."""
    per = detail.where(F.col("AnoCierre").isNotNull()).groupBy("AnoCierre", "Zona").agg(_total())
    w = Window.partitionBy("AnoCierre").orderBy(F.round("IngresoTotal", 4).desc(), F.col("Zona").asc())
    return (
        per.withColumn("posicion", F.row_number().over(w))
        .withColumn("importante", F.col("posicion") <= settings.top_zones)
        .select("AnoCierre", "Zona", "IngresoTotal", "posicion", "importante")
    )


def zone_quarter_revenue_of(detail: DataFrame) -> DataFrame:
    return (
        detail.where(F.col("AnoCierre").isNotNull())
        .groupBy("Zona", "AnoCierre", "TrimestreCierre")
        .agg(_rows(), _total())
        .withColumn("IngresoPromedio", F.col("IngresoTotal") / F.col("filas"))
    )


def zone_month_running_of(detail: DataFrame) -> DataFrame:
    """Monthly revenue per zone and the running total inside each year."""
    monthly = (
        detail.where(F.col("AnoCierre").isNotNull())
        .groupBy("Zona", "AnoCierre", "MesCierre")
        .agg(F.sum("Importe_MXN").alias("IngresoMes"))
    )
    w = Window.partitionBy("Zona", "AnoCierre").orderBy("MesCierre").rowsBetween(Window.unboundedPreceding, 0)
    return monthly.withColumn("IngresoAcumulado", F.sum("IngresoMes").over(w))


def band_mix_of(detail: DataFrame) -> DataFrame:
    per = detail.groupBy("Zona", "RangoImporte").agg(_rows(), _total())
    zone_rows = F.sum("filas").over(Window.partitionBy("Zona"))
    return per.withColumn("participacion", F.col("filas") / zone_rows)


def currency_mix_of(detail: DataFrame) -> DataFrame:
    return detail.groupBy("AnoCierre", "TipoDivisaAjuste").agg(
        _rows(), F.sum("Importe").alias("Importe"), F.sum("Importe_MXN").alias("Importe_MXN")
    )


def owner_tiers_by_year_of(detail: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    keys = present(detail, "AnoCierre", "FolioPropietario", "IdPropietario")
    per = (
        detail.where(F.col("AnoCierre").isNotNull())
        .groupBy(*keys)
        .agg(_total())
    )
    return tercile_classes(per, "IngresoTotal", "Clasificacion", settings.tier_labels, by=["AnoCierre"]).select(
        *keys, "IngresoTotal", "Clasificacion"
    )


def zone_density_by_year_of(detail: DataFrame) -> DataFrame:
    return density(detail, ["Zona", "AnoCierre"])


def company_growth_by_zone_of(detail: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    base, target = settings.base_year, settings.target_year
    rows = detail.where(F.col("IdEmpresa").isNotNull() & F.col("AnoCierre").isNotNull())
    wide = period_columns(rows, ["Zona", "IdEmpresa"], "AnoCierre", "Importe_MXN", [base, target])
    return wide.withColumn("Crecimiento_pct", growth_pct(f"Importe_{base}", f"Importe_{target}"))


def top_companies_per_zone_of(detail: DataFrame, n: int = 5) -> DataFrame:
    """The `n` companies with the most revenue in each zone. A zone can hold
    millions of companies, so the ranking is split by company hash first."""
    per = detail.where(F.col("IdEmpresa").isNotNull()).groupBy("Zona", "IdEmpresa").agg(_total())
    best = top_n_per_group(
        per, ["Zona"], [F.round("IngresoTotal", 4).desc(), F.col("IdEmpresa").asc()], n, spread=F.col("IdEmpresa")
    )
    return best.select("Zona", F.col("posicion").cast("int"), "IdEmpresa", "IngresoTotal")


def owner_zone_revenue_of(detail: DataFrame) -> DataFrame:
    per = detail.groupBy("IdPropietario", "Zona").agg(_rows(), _total())
    owner_total = F.sum("IngresoTotal").over(Window.partitionBy("IdPropietario"))
    return per.withColumn(
        "participacion", F.when(owner_total != 0, F.col("IngresoTotal") / owner_total)
    )


def participants_band_of(detail: DataFrame) -> DataFrame:
    return detail.groupBy("Participantes", "RangoImporte").agg(
        _rows(), F.avg("Importe_MXN").alias("IngresoPromedio")
    )


def conflicting_versions_of(detail: DataFrame) -> DataFrame:
    """Opportunity ids kept more than once, with how their amounts differ.
    Two aggregation levels (id and amount, then id) count distinct amounts
    without collecting any id's rows in one place."""
    per_amount = (
        detail.where(F.col("IdOportunidad").isNotNull())
        .groupBy("IdOportunidad", "Importe_MXN")
        .agg(F.count(F.lit(1)).alias("_embudo_n"), F.min(SEQ).alias("_embudo_first"), F.max(SEQ).alias("_embudo_last"))
    )
    return (
        per_amount.groupBy("IdOportunidad")
        .agg(
            F.sum("_embudo_n").alias("versiones"),
            F.count(F.lit(1)).alias("importes"),
            F.min("Importe_MXN").alias("min_mxn"),
            F.max("Importe_MXN").alias("max_mxn"),
            F.min("_embudo_first").alias("first_seq"),
            F.max("_embudo_last").alias("last_seq"),
        )
        .where(F.col("versiones") >= 2)
    )


def owner_revenue_by_quarter_of(detail: DataFrame) -> DataFrame:
    """MXN revenue per owner, close year and quarter, with the quarter's share
    of the owner's revenue in that year (null when the year sums to 0). The
    window runs over at most four aggregated rows per owner and year."""
    per = (
        detail.where(F.col("AnoCierre").isNotNull() & F.col("IdPropietario").isNotNull())
        .groupBy(*present(detail, "IdPropietario", "FolioPropietario"), "AnoCierre", "TrimestreCierre")
        .agg(_rows(), _total())
    )
    year_total = F.sum("IngresoTotal").over(Window.partitionBy("IdPropietario", "AnoCierre"))
    return per.withColumn("participacion", F.when(year_total != 0, F.col("IngresoTotal") / year_total))


def company_first_close_of(detail: DataFrame) -> DataFrame:
    """Each company's first dated row: earliest close date, ties by export
    position, with its opportunity, MXN amount, year and month, and the
    company's number of dated rows.

    The first row is the minimum of a (date, position, ...) struct, an
    algebraic aggregate: each input split keeps one candidate per company
    before the shuffle, so a company holding a third of the export costs one
    row per split."""
    first = F.min(F.struct(
        F.col("FechaCierre").alias("fecha"), F.col(SEQ).alias("pos"),
        F.col("IdOportunidad").alias("opp"), F.col("Importe_MXN").alias("mxn"),
    ))
    per = (
        detail.where(F.col("IdEmpresa").isNotNull() & F.col("FechaCierre").isNotNull())
        .groupBy(*present(detail, "IdEmpresa", "FolioEmpresa"))
        .agg(first.alias("_embudo_first"), F.count(F.lit(1)).alias("cierres"))
    )
    return per.select(
        *present(per, "IdEmpresa", "FolioEmpresa"),
        F.col("_embudo_first.fecha").alias("FechaPrimerCierre"),
        F.col("_embudo_first.pos").alias(SEQ),
        F.col("_embudo_first.opp").alias("IdOportunidad"),
        F.col("_embudo_first.mxn").alias("Importe_MXN"),
        F.year("_embudo_first.fecha").alias("AnoCierre"),
        F.month("_embudo_first.fecha").alias("MesCierre"),
        "cierres",
    )


def zone_growth_by_band_of(detail: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Per zone and amount band (null: outside every band), MXN revenue of the
    base and target years and the percent growth between them, over dated
    rows. One conditional-sum aggregate."""
    rows = detail.where(F.col("AnoCierre").isNotNull())
    years = [settings.base_year, settings.target_year]
    table = period_columns(rows, ["Zona", "RangoImporte"], "AnoCierre", "Importe_MXN", years)
    return table.withColumn(
        "Crecimiento_pct",
        growth_pct(f"Importe_{settings.base_year}", f"Importe_{settings.target_year}"),
    )


def company_retention_of(detail: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Per zone, client retention from the base to the target year.

    A company is active in a zone and year when it has at least one dated row
    there that year (rows without a company are left out). Per zone:
    companies active in each year, retained (active in both), lost (base year
    only) and new (target year only), the target-year MXN revenue of retained
    and of new companies, the base-year MXN revenue of lost ones, and the
    retention rate retained / active in the base year (null when none were).

    Two aggregation levels, (zone, company) then zone, both with partial
    aggregation, so no company's or zone's rows meet in one task."""
    base, target = settings.base_year, settings.target_year
    year = F.col("AnoCierre")
    pairs = (
        detail.where(F.col("IdEmpresa").isNotNull() & year.isin(base, target))
        .groupBy("Zona", "IdEmpresa")
        .agg(
            (F.count(F.when(year == base, True)) > 0).alias("_embudo_b"),
            (F.count(F.when(year == target, True)) > 0).alias("_embudo_t"),
            F.coalesce(F.sum(F.when(year == base, F.col("Importe_MXN"))), F.lit(0.0)).alias("_embudo_rb"),
            F.coalesce(F.sum(F.when(year == target, F.col("Importe_MXN"))), F.lit(0.0)).alias("_embudo_rt"),
        )
    )
    b, t = F.col("_embudo_b"), F.col("_embudo_t")
    kept, lost, new = b & t, b & ~t, ~b & t
    return pairs.groupBy("Zona").agg(
        F.count(F.when(b, True)).alias(f"empresas_{base}"),
        F.count(F.when(t, True)).alias(f"empresas_{target}"),
        F.count(F.when(kept, True)).alias("retenidas"),
        F.count(F.when(lost, True)).alias("perdidas"),
        F.count(F.when(new, True)).alias("nuevas"),
        F.coalesce(F.sum(F.when(kept, F.col("_embudo_rt"))), F.lit(0.0)).alias("ingreso_retenido"),
        F.coalesce(F.sum(F.when(lost, F.col("_embudo_rb"))), F.lit(0.0)).alias("ingreso_perdido"),
        F.coalesce(F.sum(F.when(new, F.col("_embudo_rt"))), F.lit(0.0)).alias("ingreso_nuevo"),
    ).withColumn(
        "tasa_retencion",
        F.when(F.col(f"empresas_{base}") > 0, F.col("retenidas") / F.col(f"empresas_{base}")),
    )


def zone_currency_exposure_of(detail: DataFrame) -> DataFrame:
    """Per zone, close year and upper-cased currency code: rows, amount in the
    original currency, MXN revenue and its share of the zone's MXN revenue
    that year (null when the year sums to 0). Dated rows only. The window
    runs over one aggregated row per currency of each zone and year."""
    per = (
        detail.where(F.col("AnoCierre").isNotNull())
        .groupBy("Zona", "AnoCierre", "TipoDivisaAjuste")
        .agg(_rows(), F.sum("Importe").alias("ImporteOriginal"), _total())
    )
    zone_year = F.sum("IngresoTotal").over(Window.partitionBy("Zona", "AnoCierre"))
    return per.withColumn("participacion", F.when(zone_year != 0, F.col("IngresoTotal") / zone_year))


def owner_win_concentration_of(detail: DataFrame, n: int = 3) -> DataFrame:
    """Per owner: MXN revenue, number of companies, the revenue of the owner's
    `n` best companies (most revenue, ties by company id) and its share of
    the owner's revenue (null when that sums to 0). Rows without a company
    count toward the owner's revenue but are no company.

    Revenue per (owner, company) is one partial/final aggregate; the best
    companies are ranked in two rounds split by company hash, so an owner with
    millions of companies never sorts in one task."""
    per = detail.where(F.col("IdPropietario").isNotNull()).groupBy("IdPropietario", "IdEmpresa").agg(_total())
    totals = per.groupBy("IdPropietario").agg(
        F.count("IdEmpresa").alias("empresas"), F.sum("IngresoTotal").alias("IngresoTotal")
    )
    best = top_n_per_group(
        per.where(F.col("IdEmpresa").isNotNull()), ["IdPropietario"],
        [F.round("IngresoTotal", 4).desc(), F.col("IdEmpresa").asc()], n, spread=F.col("IdEmpresa"),
    ).groupBy("IdPropietario").agg(F.sum("IngresoTotal").alias("IngresoTop"))
    top = F.coalesce(F.col("IngresoTop"), F.lit(0.0))
    return totals.join(best, "IdPropietario", "left").select(
        "IdPropietario", "empresas", "IngresoTotal", top.alias("IngresoTop3"),
        F.when(F.col("IngresoTotal") != 0, top / F.col("IngresoTotal")).alias("participacion_top3"),
    )


# Queries over a folder of tables -------------------------------------------


def amount_outliers(spark: SparkSession, root: str) -> DataFrame:
    """Detail rows with a negative MXN amount or one above the top band."""
    return amount_outliers_of(detail_frame(spark, root))


def company_close_span(spark: SparkSession, root: str) -> DataFrame:
    """Client lifetimes: first and last close date and active years per company."""
    return company_close_span_of(detail_frame(spark, root))


def company_revenue_concentration(spark: SparkSession, root: str) -> DataFrame:
    """Companies ranked by revenue with share and cumulative share of the total."""
    return concentration_of(detail_frame(spark, root))


def zone_year_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Revenue and rows by zone and year, with zone subtotals and a grand total."""
    return zone_year_rollup_of(detail_frame(spark, root))


def quarter_growth_by_zone(spark: SparkSession, root: str) -> DataFrame:
    """Growth of each zone's revenue per quarter, 2024 against 2023."""
    return quarter_growth_of(detail_frame(spark, root))


def zone_rank_by_year(spark: SparkSession, root: str) -> DataFrame:
    """Zones ranked by revenue inside each close year, top three flagged."""
    return zone_rank_by_year_of(detail_frame(spark, root))


def zone_quarter_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Revenue and rows per zone, close year and quarter."""
    return zone_quarter_revenue_of(detail_frame(spark, root))


def zone_month_running_total(spark: SparkSession, root: str) -> DataFrame:
    """Monthly revenue per zone with the running total inside each year."""
    return zone_month_running_of(detail_frame(spark, root))


def band_mix_by_zone(spark: SparkSession, root: str) -> DataFrame:
    """How each zone's rows spread over the amount bands."""
    return band_mix_of(detail_frame(spark, root))


def currency_mix_by_year(spark: SparkSession, root: str) -> DataFrame:
    """Rows and amounts per close year and currency."""
    return currency_mix_of(detail_frame(spark, root))


def owner_tiers_by_year(spark: SparkSession, root: str) -> DataFrame:
    """Owner tercile classes computed inside each close year."""
    classes = owner_tiers_by_year_of(detail_frame(spark, root))
    return with_folio(classes, read_opportunities(spark, root), "Propietario").select(
        "AnoCierre", "FolioPropietario", "IdPropietario", "IngresoTotal", "Clasificacion"
    )


def zone_density_by_year(spark: SparkSession, root: str) -> DataFrame:
    """Revenue density per zone and close year."""
    return zone_density_by_year_of(detail_frame(spark, root))


def company_growth_by_zone(spark: SparkSession, root: str) -> DataFrame:
    """Growth of each company's revenue from 2023 to 2024 inside each zone."""
    return company_growth_by_zone_of(detail_frame(spark, root))


def top_companies_per_zone(spark: SparkSession, root: str) -> DataFrame:
    """The five companies with the most revenue in each zone."""
    return top_companies_per_zone_of(detail_frame(spark, root))


def owner_zone_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Revenue per owner and zone with the zone's share of the owner's total."""
    return owner_zone_revenue_of(detail_frame(spark, root))


def participants_band_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Rows and mean MXN per participant count and amount band."""
    return participants_band_of(detail_frame(spark, root))


def conflicting_versions(spark: SparkSession, root: str) -> DataFrame:
    """Opportunity ids that survive cleaning more than once."""
    return conflicting_versions_of(detail_frame(spark, root))


def owner_revenue_by_quarter(spark: SparkSession, root: str) -> DataFrame:
    """Revenue per owner and quarter with the quarter's share of the owner's year."""
    per = owner_revenue_by_quarter_of(detail_frame(spark, root))
    return with_folio(per, read_opportunities(spark, root), "Propietario")


def company_first_close(spark: SparkSession, root: str) -> DataFrame:
    """Each company's first closed opportunity, for client acquisition by month."""
    firsts = company_first_close_of(detail_frame(spark, root))
    return with_folio(firsts, read_opportunities(spark, root), "Empresa")


def zone_growth_by_band(spark: SparkSession, root: str) -> DataFrame:
    """Growth of each zone's revenue within each amount band."""
    return zone_growth_by_band_of(detail_frame(spark, root))


def company_retention(spark: SparkSession, root: str) -> DataFrame:
    """Per zone, companies kept, lost and won from 2023 to 2024, with revenue."""
    return company_retention_of(detail_frame(spark, root))


def zone_currency_exposure(spark: SparkSession, root: str) -> DataFrame:
    """Share of each zone's yearly revenue booked in each currency."""
    return zone_currency_exposure_of(detail_frame(spark, root))


def owner_win_concentration(spark: SparkSession, root: str) -> DataFrame:
    """Share of each owner's revenue that comes from their three best companies."""
    return owner_win_concentration_of(detail_frame(spark, root))


# DuckDB SQL stating these breakdowns over the detail CTEs, used as checks.
_DENSITY = """CASE WHEN count(IdOportunidad) <> 0 THEN sum(Importe_MXN) / count(IdOportunidad)
  WHEN sum(Importe_MXN) > 0 THEN 'inf'::DOUBLE WHEN sum(Importe_MXN) < 0 THEN '-inf'::DOUBLE ELSE 'nan'::DOUBLE END"""
_GROWTH = """CASE WHEN Importe_2023 <> 0 THEN (Importe_2024 - Importe_2023) / Importe_2023 * 100
  WHEN Importe_2024 > 0 THEN 'inf'::DOUBLE WHEN Importe_2024 < 0 THEN '-inf'::DOUBLE ELSE 'nan'::DOUBLE END"""

AMOUNT_OUTLIERS_SQL = DETAIL_CTES_SQL + """
SELECT _seq, IdOportunidad, Zona, TipoDivisaAjuste, Importe, Importe_MXN,
       CASE WHEN Importe_MXN < 0 THEN 'negativo' WHEN Importe_MXN > 34000000 THEN 'sobre_tope' END AS motivo
FROM detail WHERE RangoImporte IS NULL"""

COMPANY_CLOSE_SPAN_SQL = DETAIL_CTES_SQL + """
SELECT IdEmpresa, count(*) AS filas, count(FechaCierre) AS fechadas, min(FechaCierre) AS primera,
       max(FechaCierre) AS ultima, count(DISTINCT AnoCierre) AS anos, sum(Importe_MXN) AS IngresoTotal
FROM detail WHERE IdEmpresa IS NOT NULL GROUP BY IdEmpresa"""

COMPANY_REVENUE_CONCENTRATION_SQL = DETAIL_CTES_SQL + """, t AS (
  SELECT IdEmpresa, sum(Importe_MXN) AS IngresoTotal FROM detail WHERE IdEmpresa IS NOT NULL GROUP BY IdEmpresa
)
SELECT IdEmpresa, row_number() OVER w AS posicion, IngresoTotal,
       CASE WHEN sum(IngresoTotal) OVER () <> 0 THEN IngresoTotal / sum(IngresoTotal) OVER () END AS participacion,
       CASE WHEN sum(IngresoTotal) OVER () <> 0
            THEN sum(IngresoTotal) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
                 / sum(IngresoTotal) OVER () END AS acumulada
FROM t WINDOW w AS (ORDER BY IngresoTotal DESC, IdEmpresa)"""

ZONE_YEAR_ROLLUP_SQL = DETAIL_CTES_SQL + """
SELECT CASE grouping(Zona, AnoCierre) WHEN 0 THEN 'zona_ano' WHEN 1 THEN 'zona' ELSE 'total' END AS nivel,
       Zona, AnoCierre, count(*) AS filas, sum(Importe_MXN) AS IngresoTotal
FROM detail GROUP BY ROLLUP (Zona, AnoCierre)"""

QUARTER_GROWTH_BY_ZONE_SQL = DETAIL_CTES_SQL + f""", q AS (
  SELECT z.Zona, q.TrimestreCierre,
    coalesce(sum(CASE WHEN d.AnoCierre = 2023 THEN d.Importe_MXN END), 0.0) AS Importe_2023,
    coalesce(sum(CASE WHEN d.AnoCierre = 2024 THEN d.Importe_MXN END), 0.0) AS Importe_2024
  FROM (SELECT DISTINCT Zona FROM detail) z
  JOIN (SELECT CAST(unnest([1, 2, 3, 4]) AS INTEGER) AS TrimestreCierre) q ON true
  LEFT JOIN detail d ON d.Zona = z.Zona AND d.TrimestreCierre = q.TrimestreCierre
  GROUP BY z.Zona, q.TrimestreCierre
)
SELECT *, {_GROWTH} AS Crecimiento_pct FROM q"""

ZONE_RANK_BY_YEAR_SQL = DETAIL_CTES_SQL + """
SELECT AnoCierre, Zona, IngresoTotal,
       CAST(row_number() OVER (PARTITION BY AnoCierre ORDER BY IngresoTotal DESC, Zona) AS INTEGER) AS posicion,
       row_number() OVER (PARTITION BY AnoCierre ORDER BY IngresoTotal DESC, Zona) <= 3 AS importante
FROM (SELECT AnoCierre, Zona, sum(Importe_MXN) AS IngresoTotal FROM detail WHERE AnoCierre IS NOT NULL GROUP BY ALL)"""

ZONE_QUARTER_REVENUE_SQL = DETAIL_CTES_SQL + """
SELECT Zona, AnoCierre, TrimestreCierre, count(*) AS filas, sum(Importe_MXN) AS IngresoTotal,
       sum(Importe_MXN) / count(*) AS IngresoPromedio
FROM detail WHERE AnoCierre IS NOT NULL GROUP BY ALL"""

ZONE_MONTH_RUNNING_TOTAL_SQL = DETAIL_CTES_SQL + """
SELECT Zona, AnoCierre, MesCierre, IngresoMes,
       sum(IngresoMes) OVER (PARTITION BY Zona, AnoCierre ORDER BY MesCierre
                             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS IngresoAcumulado
FROM (SELECT Zona, AnoCierre, MesCierre, sum(Importe_MXN) AS IngresoMes FROM detail
      WHERE AnoCierre IS NOT NULL GROUP BY ALL)"""

BAND_MIX_BY_ZONE_SQL = DETAIL_CTES_SQL + """
SELECT Zona, RangoImporte, filas, IngresoTotal, filas / sum(filas) OVER (PARTITION BY Zona) AS participacion
FROM (SELECT Zona, RangoImporte, count(*) AS filas, sum(Importe_MXN) AS IngresoTotal FROM detail GROUP BY ALL)"""

CURRENCY_MIX_BY_YEAR_SQL = DETAIL_CTES_SQL + """
SELECT AnoCierre, TipoDivisaAjuste, count(*) AS filas, sum(Importe) AS Importe, sum(Importe_MXN) AS Importe_MXN
FROM detail GROUP BY ALL"""

OWNER_TIERS_BY_YEAR_SQL = DETAIL_CTES_SQL + """, o AS (
  SELECT AnoCierre, FolioPropietario, IdPropietario, sum(Importe_MXN) AS IngresoTotal
  FROM detail WHERE AnoCierre IS NOT NULL GROUP BY ALL
), r AS (
  SELECT *, rank() OVER (PARTITION BY AnoCierre ORDER BY IngresoTotal) - 1 AS r,
         count(*) OVER (PARTITION BY AnoCierre) - 1 AS m FROM o
)
SELECT AnoCierre, FolioPropietario, IdPropietario, IngresoTotal,
       CASE WHEN 3 * r <= m THEN 'Bajo' WHEN 3 * r <= 2 * m THEN 'Medio' ELSE 'Top' END AS Clasificacion
FROM r"""

ZONE_DENSITY_BY_YEAR_SQL = DETAIL_CTES_SQL + f"""
SELECT Zona, AnoCierre, sum(Importe_MXN) AS IngresoTotal, count(IdOportunidad) AS Oportunidades,
       {_DENSITY} AS DensidadIngreso
FROM detail GROUP BY Zona, AnoCierre"""

COMPANY_GROWTH_BY_ZONE_SQL = DETAIL_CTES_SQL + f"""
SELECT *, {_GROWTH} AS Crecimiento_pct FROM (
  SELECT Zona, IdEmpresa,
         coalesce(sum(CASE WHEN AnoCierre = 2023 THEN Importe_MXN END), 0.0) AS Importe_2023,
         coalesce(sum(CASE WHEN AnoCierre = 2024 THEN Importe_MXN END), 0.0) AS Importe_2024
  FROM detail WHERE IdEmpresa IS NOT NULL AND AnoCierre IS NOT NULL GROUP BY Zona, IdEmpresa)"""

TOP_COMPANIES_PER_ZONE_SQL = DETAIL_CTES_SQL + """
SELECT Zona, posicion, IdEmpresa, IngresoTotal FROM (
  SELECT Zona, IdEmpresa, IngresoTotal,
         CAST(row_number() OVER (PARTITION BY Zona ORDER BY IngresoTotal DESC, IdEmpresa) AS INTEGER) AS posicion
  FROM (SELECT Zona, IdEmpresa, sum(Importe_MXN) AS IngresoTotal FROM detail
        WHERE IdEmpresa IS NOT NULL GROUP BY ALL))
WHERE posicion <= 5"""

OWNER_ZONE_REVENUE_SQL = DETAIL_CTES_SQL + """
SELECT IdPropietario, Zona, filas, IngresoTotal,
       CASE WHEN sum(IngresoTotal) OVER (PARTITION BY IdPropietario) <> 0
            THEN IngresoTotal / sum(IngresoTotal) OVER (PARTITION BY IdPropietario) END AS participacion
FROM (SELECT IdPropietario, Zona, count(*) AS filas, sum(Importe_MXN) AS IngresoTotal FROM detail GROUP BY ALL)"""

PARTICIPANTS_BAND_MATRIX_SQL = DETAIL_CTES_SQL + """
SELECT Participantes, RangoImporte, count(*) AS filas, avg(Importe_MXN) AS IngresoPromedio
FROM detail GROUP BY ALL"""

CONFLICTING_VERSIONS_SQL = DETAIL_CTES_SQL + """
SELECT IdOportunidad, count(*) AS versiones, count(DISTINCT Importe_MXN) AS importes, min(Importe_MXN) AS min_mxn,
       max(Importe_MXN) AS max_mxn, min(_seq) AS first_seq, max(_seq) AS last_seq
FROM detail WHERE IdOportunidad IS NOT NULL GROUP BY IdOportunidad HAVING count(*) >= 2"""

OWNER_REVENUE_BY_QUARTER_SQL = DETAIL_CTES_SQL + """
SELECT IdPropietario, FolioPropietario, AnoCierre, TrimestreCierre, filas, IngresoTotal,
       CASE WHEN sum(IngresoTotal) OVER (PARTITION BY IdPropietario, AnoCierre) <> 0
            THEN IngresoTotal / sum(IngresoTotal) OVER (PARTITION BY IdPropietario, AnoCierre) END AS participacion
FROM (SELECT IdPropietario, FolioPropietario, AnoCierre, TrimestreCierre, count(*) AS filas,
             sum(Importe_MXN) AS IngresoTotal
      FROM detail WHERE AnoCierre IS NOT NULL AND IdPropietario IS NOT NULL GROUP BY ALL)"""

COMPANY_FIRST_CLOSE_SQL = DETAIL_CTES_SQL + """
SELECT IdEmpresa, FolioEmpresa, FechaCierre AS FechaPrimerCierre, _seq, IdOportunidad, Importe_MXN,
       AnoCierre, MesCierre, cierres
FROM (SELECT *, row_number() OVER (PARTITION BY IdEmpresa ORDER BY FechaCierre, _seq) AS rn,
             count(*) OVER (PARTITION BY IdEmpresa) AS cierres
      FROM detail WHERE IdEmpresa IS NOT NULL AND FechaCierre IS NOT NULL)
WHERE rn = 1"""

ZONE_GROWTH_BY_BAND_SQL = DETAIL_CTES_SQL + f"""
SELECT *, {_GROWTH} AS Crecimiento_pct
FROM (SELECT Zona, RangoImporte,
             coalesce(sum(CASE WHEN AnoCierre = 2023 THEN Importe_MXN END), 0.0) AS Importe_2023,
             coalesce(sum(CASE WHEN AnoCierre = 2024 THEN Importe_MXN END), 0.0) AS Importe_2024
      FROM detail WHERE AnoCierre IS NOT NULL GROUP BY Zona, RangoImporte)"""

COMPANY_RETENTION_SQL = DETAIL_CTES_SQL + """, pairs AS (
  SELECT Zona, IdEmpresa, count(*) FILTER (WHERE AnoCierre = 2023) > 0 AS b,
         count(*) FILTER (WHERE AnoCierre = 2024) > 0 AS t,
         coalesce(sum(Importe_MXN) FILTER (WHERE AnoCierre = 2023), 0.0) AS rb,
         coalesce(sum(Importe_MXN) FILTER (WHERE AnoCierre = 2024), 0.0) AS rt
  FROM detail WHERE IdEmpresa IS NOT NULL AND AnoCierre IN (2023, 2024) GROUP BY Zona, IdEmpresa
)
SELECT Zona, count(*) FILTER (WHERE b) AS empresas_2023, count(*) FILTER (WHERE t) AS empresas_2024,
       count(*) FILTER (WHERE b AND t) AS retenidas, count(*) FILTER (WHERE b AND NOT t) AS perdidas,
       count(*) FILTER (WHERE t AND NOT b) AS nuevas,
       coalesce(sum(rt) FILTER (WHERE b AND t), 0.0) AS ingreso_retenido,
       coalesce(sum(rb) FILTER (WHERE b AND NOT t), 0.0) AS ingreso_perdido,
       coalesce(sum(rt) FILTER (WHERE t AND NOT b), 0.0) AS ingreso_nuevo,
       CASE WHEN count(*) FILTER (WHERE b) > 0
            THEN count(*) FILTER (WHERE b AND t) / count(*) FILTER (WHERE b) END AS tasa_retencion
FROM pairs GROUP BY Zona"""

ZONE_CURRENCY_EXPOSURE_SQL = DETAIL_CTES_SQL + """
SELECT Zona, AnoCierre, TipoDivisaAjuste, filas, ImporteOriginal, IngresoTotal,
       CASE WHEN sum(IngresoTotal) OVER (PARTITION BY Zona, AnoCierre) <> 0
            THEN IngresoTotal / sum(IngresoTotal) OVER (PARTITION BY Zona, AnoCierre) END AS participacion
FROM (SELECT Zona, AnoCierre, TipoDivisaAjuste, count(*) AS filas, sum(Importe) AS ImporteOriginal,
             sum(Importe_MXN) AS IngresoTotal
      FROM detail WHERE AnoCierre IS NOT NULL GROUP BY ALL)"""

OWNER_WIN_CONCENTRATION_SQL = DETAIL_CTES_SQL + """, per AS (
  SELECT IdPropietario, IdEmpresa, sum(Importe_MXN) AS IngresoTotal
  FROM detail WHERE IdPropietario IS NOT NULL GROUP BY IdPropietario, IdEmpresa
), tot AS (
  SELECT IdPropietario, count(IdEmpresa) AS empresas, sum(IngresoTotal) AS IngresoTotal FROM per GROUP BY IdPropietario
), best AS (
  SELECT IdPropietario, sum(IngresoTotal) AS IngresoTop
  FROM (SELECT *, row_number() OVER (PARTITION BY IdPropietario ORDER BY IngresoTotal DESC, IdEmpresa) AS rn
        FROM per WHERE IdEmpresa IS NOT NULL)
  WHERE rn <= 3 GROUP BY IdPropietario
)
SELECT tot.IdPropietario, empresas, IngresoTotal, coalesce(IngresoTop, 0.0) AS IngresoTop3,
       CASE WHEN IngresoTotal <> 0 THEN coalesce(IngresoTop, 0.0) / IngresoTotal END AS participacion_top3
FROM tot LEFT JOIN best ON tot.IdPropietario = best.IdPropietario"""
