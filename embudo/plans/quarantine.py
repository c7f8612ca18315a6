"""Loading an export without stopping at bad rows.

Rows with an unreadable currency, amount or date are set aside with their
original text and the reasons; all others become the detail table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from embudo.config import DEFAULT, SEQ, Settings
from embudo.functions import null_if_token, parse_close_date
from embudo.functions.numbers import amount_reading
from embudo.plans.cleaning import CLEANED_CTES_SQL, NUMBER_SQL
from embudo.plans.publish import parquet_writers, publish, stored_detail
from embudo.session import scratch_dir
from embudo.sources.rates import with_rate
from embudo.sources.tables import read_opportunities, read_rates


def judged(raw: DataFrame, rates: DataFrame) -> DataFrame:
    """The raw rows with `motivos`, the reasons why a row cannot be loaded:
    'divisa' (its currency code has no rate), 'importe' (its amount is no
    number) and 'fecha' (its date cannot be read). Missing amounts and dates
    are no reason."""
    amount, date = null_if_token("Importe"), null_if_token("FechaCierre")
    reasons = F.array(
        F.when(F.col("_embudo_rate").isNull(), F.lit("divisa")),
        F.when(amount.isNotNull() & amount_reading(amount).isNull(), F.lit("importe")),
        F.when(date.isNotNull() & parse_close_date(date).isNull(), F.lit("fecha")),
    )
    rated = with_rate(raw, rates, F.upper(null_if_token("TipoDivisaAjuste")), "_embudo_rate")
    return rated.withColumn("motivos", F.array_compact(reasons)).select(*raw.columns, "motivos")


def load(raw: DataFrame, rates: DataFrame, out_root: str, settings: Settings = DEFAULT) -> DataFrame:
    """Writes the detail table of the loadable rows (`Datos`) and the rows set
    aside (`Cuarentena`) under `out_root`; a rerun replaces both.

    Returns one row per export row: `_seq`, `destino` ('cargada', 'duplicada'
    for a repeat of a loaded row, or 'cuarentena'), `motivos` and the amount in
    MXN of loaded rows."""
    rows = judged(raw, rates)
    accepted = F.size("motivos") == 0
    detail = stored_detail(rows.where(accepted).select(*raw.columns), rates, settings)
    publish(raw.sparkSession, parquet_writers({"Datos": detail.drop(SEQ), "Cuarentena": rows.where(~accepted)}), out_root)
    loaded = detail.select(SEQ, "Importe_MXN", F.lit(True).alias("_embudo_loaded"))
    fate = F.when(~accepted, "cuarentena").when(F.col("_embudo_loaded"), "cargada").otherwise("duplicada")
    return rows.select(SEQ, "motivos").join(loaded, SEQ, "left").select(SEQ, fate.alias("destino"), "motivos", "Importe_MXN")


def quarantine_load(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Loads the export and tells what became of each of its rows."""
    return load(read_opportunities(spark, root), read_rates(spark, root), out or scratch_dir(spark, "quarantine"))


# DuckDB SQL stating what becomes of each export row, used as a check.
QUARANTINE_LOAD_SQL = CLEANED_CTES_SQL + f""", judged AS (
  SELECT p.*, CAST(r.rate AS DOUBLE) AS rate, list_filter([
           CASE WHEN r.currency IS NULL THEN 'divisa' END,
           CASE WHEN t.Importe IS NOT NULL AND f.st IS NULL
                 AND NOT (regexp_full_match(t.Importe, '{NUMBER_SQL}') AND TRY_CAST(t.Importe AS DOUBLE) IS NOT NULL)
                THEN 'importe' END,
           CASE WHEN t.FechaCierre IS NOT NULL AND p.FechaCierre IS NULL THEN 'fecha' END
         ], lambda x: x IS NOT NULL) AS motivos
  FROM repaired p JOIN tok t ON t._seq = p._seq JOIN folded f ON f._seq = p._seq
  LEFT JOIN fx_rates r ON r.currency = upper(t.TipoDivisaAjuste)
), placed AS (
  SELECT *, CASE WHEN len(motivos) > 0 THEN 'cuarentena'
                 WHEN row_number() OVER (PARTITION BY len(motivos) = 0, IdOportunidad, IdEmpresa, IdPropietario, Zona,
                        TipoDivisaAjuste, Importe, FechaCierre, Participantes, Descripcion ORDER BY _seq) > 1
                 THEN 'duplicada' ELSE 'cargada' END AS destino
  FROM judged
)
SELECT _seq, destino, motivos, CASE WHEN destino = 'cargada' THEN Importe * rate END AS Importe_MXN FROM placed"""
