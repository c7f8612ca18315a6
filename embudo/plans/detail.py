"""The enriched detail table: cleaned rows converted to MXN and labelled.

Stages: clean (one shuffle for deduplication) -> convert currencies (a join
with the rates) -> bands and calendar parts (expressions) -> top zones (a
small aggregate joined back by broadcast; at most `top_zones` rows) -> folios
(first-appearance numbering, joined back by id).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from embudo.config import DEFAULT, DETAIL_COLUMNS, SEQ, Settings
from embudo.functions import band, exact_sum, null_if_token
from embudo.operators.numbering import number_by_buckets, quantile_cuts
from embudo.operators.ranking import top_n
from embudo.plans.cleaning import CLEANED_CTES_SQL, clean
from embudo.sources.rates import with_rate
from embudo.sources.tables import read_opportunities, read_rates


def convert(cleaned: DataFrame, rates: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Upper-cases the currency code (untrimmed) and adds Importe_MXN,
    Importe_USD, Importe_EUR, RangoImporte and the close year, month and quarter.

    A code that is null or has no rate makes any use of Importe_MXN fail.
    """
    code = F.upper(F.col("TipoDivisaAjuste"))
    rate = F.col("_embudo_rate")
    unknown = F.raise_error(F.concat(F.lit("unknown currency code: "), F.coalesce(code, F.lit("null"))))
    mxn = F.when(rate.isNull(), unknown).otherwise(F.col("Importe") * rate).cast("double")
    return (
        with_rate(cleaned, rates, code, "_embudo_rate")
        .withColumn("Importe_MXN", mxn)
        .withColumn("TipoDivisaAjuste", code)
        .drop("_embudo_rate")
        .withColumns({
            "Importe_USD": F.col("Importe_MXN") / settings.usd_divisor,
            "Importe_EUR": F.col("Importe_MXN") / settings.eur_divisor,
            "RangoImporte": band("Importe_MXN", settings.band_edges, settings.band_labels),
            "AnoCierre": F.year("FechaCierre"),
            "MesCierre": F.month("FechaCierre"),
            "TrimestreCierre": F.quarter("FechaCierre"),
        })
    )


def unknown_codes(rows: DataFrame, rates: DataFrame) -> list[str | None]:
    """Upper-cased currency codes of the rows that have no rate (at most 21).

    `rows` may be the raw export (null markers are read as null here):
    deduplication only drops rows with an identical kept twin, so the raw
    rows carry the same codes as the cleaned ones and the check needs no
    shuffle of whole rows, only a partial distinct of one column."""
    known = rates.select(F.col("currency").alias("_embudo_code"))
    codes = rows.select(F.upper(null_if_token("TipoDivisaAjuste")).alias("_embudo_code")).distinct()
    missing = codes.join(known, codes["_embudo_code"].eqNullSafe(known["_embudo_code"]), "left_anti")
    return [r[0] for r in missing.limit(21).collect()]


def check_currencies(rows: DataFrame, rates: DataFrame) -> None:
    """Fails when any row's upper-cased currency code is null or has no rate."""
    missing = unknown_codes(rows, rates)
    if missing:
        shown = ", ".join("null" if c is None else repr(c) for c in missing[:20])
        shown += " and more" if len(missing) > 20 else ""
        raise ValueError(f"unknown currency codes: {shown}")


def zone_totals(converted: DataFrame) -> DataFrame:
    """Total MXN per cleaned zone over all rows, dated or not.

    The totals are read from the rows that carry their kept export position
    (`_seq` is never null, so no row is left out). Reading the position keeps
    the deduplication aggregate of this branch identical to that of the rows
    the totals are joined back to, so Spark computes the dedup shuffle once and
    reuses it for both, instead of deduplicating the export a second time."""
    rows = converted.where(F.col(SEQ).isNotNull()) if SEQ in converted.columns else converted
    return rows.groupBy("Zona").agg(exact_sum("Importe_MXN").alias("IngresoTotal"))


def leading_zones(converted: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """The `top_zones` zones with the most MXN, ties by zone name; `posicion` 1..n."""
    order = [F.col("IngresoTotal").desc(), F.col("Zona").asc()]
    return top_n(zone_totals(converted), order, settings.top_zones).select("posicion", "Zona", "IngresoTotal")


def flag_zones(converted: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Adds ClasificacionZona: 'Importante' for the leading zones, else 'Otras'.
    The leading zones are at most `top_zones` rows, so they are broadcast."""
    top = F.broadcast(leading_zones(converted, settings).select("Zona", F.lit(True).alias("_embudo_top")))
    important, other = settings.zone_labels
    return (
        converted.join(top, "Zona", "left")
        .withColumn("ClasificacionZona", F.when(F.col("_embudo_top"), F.lit(important)).otherwise(F.lit(other)))
        .drop("_embudo_top")
    )


def position_cuts(rows: DataFrame, order_col: str = SEQ) -> list[float]:
    """Bucket cuts at approximate quantiles of the export positions."""
    buckets = 4 * int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return quantile_cuts(rows.select(F.col(order_col).alias("_embudo_pos")), "_embudo_pos", buckets)


def folios(rows: DataFrame, settings: Settings = DEFAULT, order_col: str = SEQ,
           kinds: tuple[str, ...] | None = None, cuts: list[float] | None = None) -> DataFrame:
    """(kind, id, first_seq, folio): ids of each kind numbered 1, 2, 3 ... by
    first appearance in export order; a null id is one id of its own.

    `rows` may be the raw export: deduplication only drops rows that have an
    identical kept twin earlier in the export, so an id's first position is
    the same before and after it. Each kind therefore reads two columns, takes
    the first position per id in one partial/final aggregate, and is numbered
    in buckets cut at approximate quantiles of the export positions (one
    scan-only sketch shared by the kinds); no step sees all ids in one task.
    """
    cuts = cuts if cuts is not None else position_cuts(rows, order_col)
    parts = []
    for kind, id_col, _ in settings.folio_kinds:
        if kinds is not None and kind not in kinds:
            continue
        firsts = (
            rows.select(F.col(order_col).alias("_embudo_seq"), null_if_token(id_col).alias("id"))
            .groupBy("id").agg(F.min("_embudo_seq").alias("first_seq"))
        )
        numbered = number_by_buckets(firsts, "first_seq", "_embudo_n", cuts)
        parts.append(numbered.select(
            F.lit(kind).alias("kind"), "id", "first_seq",
            F.concat(F.lit(kind + " "), F.col("_embudo_n").cast("string")).alias("folio"),
        ))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def attach_folios(df: DataFrame, rows: DataFrame, settings: Settings = DEFAULT,
                  kinds: tuple[str, ...] | None = None) -> DataFrame:
    """Joins each id column to its folio (null-safe: the null id has one too),
    with folios numbered over `rows` (the raw export or the cleaned rows).
    Adaptive execution broadcasts the small company and owner maps by their
    measured size; the opportunity map is as large as the table and is joined
    by shuffle."""
    out = df
    cuts = position_cuts(rows)
    for kind, id_col, folio_col in settings.folio_kinds:
        if kinds is not None and kind not in kinds:
            continue
        m = folios(rows, settings, kinds=(kind,), cuts=cuts).select(
            F.col("id").alias("_embudo_id"), F.col("folio").alias(folio_col)
        )
        out = out.join(m, out[id_col].eqNullSafe(m["_embudo_id"]), "left").drop("_embudo_id")
    return out


def present(df: DataFrame, *names: str) -> list[str]:
    """Those of the names that are columns of `df`: rows are grouped with their
    folio where they have one, and by id alone where it is added later."""
    return [name for name in names if name in df.columns]


def with_folio(table: DataFrame, positions: DataFrame, kind: str, settings: Settings = DEFAULT) -> DataFrame:
    """Adds the folio of one kind right after its id column.

    Meant for aggregated tables: one row per id is joined instead of every
    detail row, so a company with a tenth of the export is one row here."""
    id_col, folio_col = next((i, f) for k, i, f in settings.folio_kinds if k == kind)
    at = table.columns.index(id_col) + 1
    return attach_folios(table, positions, settings, (kind,)).select(*table.columns[:at], folio_col, *table.columns[at:])


def enrich(cleaned: DataFrame, rates: DataFrame, settings: Settings = DEFAULT,
           folio_kinds: tuple[str, ...] | None = None, zone_flag: bool = True,
           positions: DataFrame | None = None) -> DataFrame:
    """Cleaned rows -> `_seq` plus the detail columns in published order.

    `folio_kinds` limits which folio columns are added (None: all three) and
    `zone_flag` whether ClasificacionZona is; a query that needs neither skips
    their joins. Missing columns are simply left out of the result. Folios are
    numbered over `positions` (the raw export the rows were cleaned from) when
    given, which spares them the deduplication.
    """
    out = convert(cleaned, rates, settings)
    if zone_flag:
        out = flag_zones(out, settings)
    if folio_kinds is None or folio_kinds:
        wanted = None if folio_kinds is None else tuple(folio_kinds)
        out = attach_folios(out, positions if positions is not None else cleaned, settings, wanted)
    return out.select(SEQ, *[c for c in DETAIL_COLUMNS if c in out.columns])


def build_detail(raw: DataFrame, rates: DataFrame, settings: Settings = DEFAULT,
                 validate: bool = True) -> DataFrame:
    """`_seq` plus the 19 detail columns in their published order. With
    `validate`, unknown currency codes fail here, before anything is written."""
    if validate:
        check_currencies(raw, rates)
    return enrich(clean(raw, settings), rates, settings, positions=raw)


def detail_frame(spark: SparkSession, root: str, settings: Settings = DEFAULT,
                 folio_kinds: tuple[str, ...] | None = (), zone_flag: bool = False) -> DataFrame:
    """Detail rows of the export in `root` with only the optional parts a
    query needs (see `enrich`). Unknown currency codes fail here, whichever
    rows and columns the query goes on to use."""
    raw, rates = read_opportunities(spark, root), read_rates(spark, root)
    check_currencies(raw, rates)
    return enrich(clean(raw, settings), rates, settings, folio_kinds, zone_flag, positions=raw)


# Queries over a folder of tables -------------------------------------------


def detail_rows(spark: SparkSession, root: str, settings: Settings = DEFAULT) -> DataFrame:
    """The detail table (`_seq` plus 19 columns) of the export in `root`."""
    return detail_frame(spark, root, settings, folio_kinds=None, zone_flag=True)


def entity_folios(spark: SparkSession, root: str) -> DataFrame:
    """Readable labels for opportunity, company and owner ids."""
    return folios(read_opportunities(spark, root))


def top_zones(spark: SparkSession, root: str) -> DataFrame:
    """The zones with the most MXN revenue, which the detail labels 'Importante'."""
    return leading_zones(detail_frame(spark, root))


def currency_code_audit(spark: SparkSession, root: str) -> DataFrame:
    """Each currency code as exported, upper-cased, whether it has a rate, rows."""
    cleaned = clean(read_opportunities(spark, root))
    codes = cleaned.groupBy("TipoDivisaAjuste").agg(F.count(F.lit(1)).alias("filas"))
    upper = F.upper(F.col("TipoDivisaAjuste"))
    return with_rate(codes, read_rates(spark, root), upper, "_embudo_rate").select(
        "TipoDivisaAjuste",
        upper.alias("codigo"),
        F.col("_embudo_rate").isNotNull().alias("conocido"),
        "filas",
    )


# DuckDB SQL stating the detail rules, used to check the Spark job. It adds to
# the cleaning CTEs: conv (currencies), zone_totals, top_zones, firsts, folios
# and detail; it reads the views opportunity_export and fx_rates.
DETAIL_CTES_SQL = CLEANED_CTES_SQL + """, conv AS (
  SELECT c._seq, c.IdOportunidad, c.IdEmpresa, c.IdPropietario, c.Zona, upper(c.TipoDivisaAjuste) AS TipoDivisaAjuste,
         c.Importe, c.Importe * CAST(r.rate AS DOUBLE) AS Importe_MXN, c.FechaCierre, c.Participantes
  FROM cleaned c LEFT JOIN fx_rates r ON upper(c.TipoDivisaAjuste) = r.currency
), zone_totals AS (
  SELECT Zona, sum(Importe_MXN) AS IngresoTotal FROM conv GROUP BY Zona
), top_zones AS (
  SELECT CAST(row_number() OVER (ORDER BY IngresoTotal DESC, Zona) AS INTEGER) AS posicion, Zona, IngresoTotal
  FROM zone_totals ORDER BY IngresoTotal DESC, Zona LIMIT 3
), firsts AS (
  SELECT 'Oportunidad' AS kind, IdOportunidad AS id, min(_seq) AS first_seq FROM cleaned GROUP BY IdOportunidad
  UNION ALL SELECT 'Empresa', IdEmpresa, min(_seq) FROM cleaned GROUP BY IdEmpresa
  UNION ALL SELECT 'Propietario', IdPropietario, min(_seq) FROM cleaned GROUP BY IdPropietario
), folios AS (
  SELECT kind, id, first_seq,
         kind || ' ' || CAST(row_number() OVER (PARTITION BY kind ORDER BY first_seq) AS VARCHAR) AS folio
  FROM firsts
), detail AS (
  SELECT v._seq, v.IdOportunidad, fo.folio AS FolioOportunidad, v.IdEmpresa, fe.folio AS FolioEmpresa,
         v.IdPropietario, fp.folio AS FolioPropietario, v.Zona,
         CASE WHEN t.Zona IS NOT NULL THEN 'Importante' ELSE 'Otras' END AS ClasificacionZona,
         v.TipoDivisaAjuste, v.Importe, v.Importe_MXN, v.Importe_MXN / 20 AS Importe_USD,
         v.Importe_MXN / 22 AS Importe_EUR,
         CASE WHEN v.Importe_MXN >= 0 AND v.Importe_MXN <= 217000 THEN 'Bajo'
              WHEN v.Importe_MXN > 217000 AND v.Importe_MXN <= 537000 THEN 'Medio'
              WHEN v.Importe_MXN > 537000 AND v.Importe_MXN <= 34000000 THEN 'Alto' END AS RangoImporte,
         v.FechaCierre, CAST(year(v.FechaCierre) AS INTEGER) AS AnoCierre,
         CAST(month(v.FechaCierre) AS INTEGER) AS MesCierre,
         CAST(quarter(v.FechaCierre) AS INTEGER) AS TrimestreCierre, v.Participantes
  FROM conv v
  LEFT JOIN top_zones t ON v.Zona = t.Zona
  LEFT JOIN folios fo ON fo.kind = 'Oportunidad' AND v.IdOportunidad IS NOT DISTINCT FROM fo.id
  LEFT JOIN folios fe ON fe.kind = 'Empresa' AND v.IdEmpresa IS NOT DISTINCT FROM fe.id
  LEFT JOIN folios fp ON fp.kind = 'Propietario' AND v.IdPropietario IS NOT DISTINCT FROM fp.id
)"""

DETAIL_ROWS_SQL = DETAIL_CTES_SQL + "\nSELECT * FROM detail"

ENTITY_FOLIOS_SQL = DETAIL_CTES_SQL + "\nSELECT kind, id, first_seq, folio FROM folios"

TOP_ZONES_SQL = DETAIL_CTES_SQL + "\nSELECT posicion, Zona, IngresoTotal FROM top_zones"

CURRENCY_CODE_AUDIT_SQL = CLEANED_CTES_SQL + """
SELECT c.TipoDivisaAjuste, upper(c.TipoDivisaAjuste) AS codigo,
       coalesce(bool_or(r.currency IS NOT NULL), false) AS conocido, count(*) AS filas
FROM cleaned c LEFT JOIN fx_rates r ON upper(c.TipoDivisaAjuste) = r.currency
GROUP BY c.TipoDivisaAjuste"""
