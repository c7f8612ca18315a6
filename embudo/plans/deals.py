"""What happened to a deal or a client over time: versions of an opportunity,
deals entered twice, and clients handed from one owner to another.

One company may hold a large part of all rows. No step here orders or compares
all rows of a company in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from embudo.config import DEFAULT, SEQ, Settings
from embudo.functions import exact_sum
from embudo.operators.dedup import keep_first
from embudo.plans.cleaning import CLEANED_CTES_SQL, repair_rows
from embudo.plans.detail import DETAIL_CTES_SQL, detail_frame
from embudo.plans.publish import parquet_writers, publish
from embudo.session import scratch_dir
from embudo.sources.tables import read_opportunities

ID = "IdOportunidad"


def versions(raw: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """The versions of every opportunity in export order, with the columns that
    changed and the position up to which each was valid.

    An export row that only repeats the one before it is no version. Rows without
    an id can't be matched: each distinct one is a version of its own."""
    rows = repair_rows(raw, settings)
    content = [name for name in rows.columns if name not in (SEQ, ID)]
    named = rows.where(F.col(ID).isNotNull())
    order = Window.partitionBy(ID).orderBy(SEQ)
    before = F.lag(F.struct(*content)).over(order)
    changed = F.array_compact(F.array(*[F.when(~F.col(c).eqNullSafe(F.col("_embudo_before")[c]), c) for c in content]))
    first = F.col("_embudo_before").isNull()
    found = (
        named.withColumn("_embudo_before", before)
        .withColumn("cambios", F.when(first, F.array().cast("array<string>")).otherwise(changed))
        .where(first | (F.size("cambios") > 0)).drop("_embudo_before")
        .withColumns({"version": F.row_number().over(order), "hasta_seq": F.lead(SEQ).over(order)})
    )
    alone = keep_first(rows.where(F.col(ID).isNull()), SEQ).withColumns({
        "cambios": F.array().cast("array<string>"), "version": F.lit(1), "hasta_seq": F.lit(None).cast("bigint"),
    })
    return found.unionByName(alone).select(SEQ, ID, "version", "hasta_seq", "cambios", *content)


def _within_a_hundredth(a: Column, b: Column) -> Column:
    """Whether two positive amounts differ by at most 1% of the larger one. Usual
    amounts are compared as decimals, so that the limit itself counts."""
    low, high = F.least(a, b), F.greatest(a, b)
    exact = lambda amount: F.when(high < 1e16, amount).cast("decimal(28,12)")
    return F.coalesce(exact(low) * 100 >= exact(high) * 99, low * 100 >= high * 99)


def reentered(detail: DataFrame, days: int = 7) -> DataFrame:
    """Rows that probably repeat an earlier one under another opportunity id:
    same company, close dates at most `days` apart, amounts within 1%.

    A join on ranges: dates and the logarithms of amounts are cut into cells as
    wide as a match can reach, so a match lies in the same or the next cell. One
    side of the join is repeated for the cells of neighbouring dates, the other for
    those of neighbouring amounts: three copies of each instead of nine of one. Of
    rows with the same company, date and amount only the first two with different
    ids can be the earliest match of another row; the others are not joined."""
    rows = detail.where(
        F.col(ID).isNotNull() & F.col("IdEmpresa").isNotNull() & F.col("FechaCierre").isNotNull() & (F.col("Importe_MXN") > 0)
    ).select(SEQ, ID, "IdEmpresa", "FechaCierre", "Importe_MXN")
    # Without a null to filter out, both sides read the same rows, and Spark deduplicates the export once for both.
    cell = lambda place, width: F.coalesce(F.floor(place / width), F.lit(0))
    day = cell(F.unix_date("FechaCierre"), days + 1).alias("day")
    amount = cell(F.log("Importe_MXN"), 0.0102).alias("amount")  # -log(0.99) and a little more
    rows = rows.select("*", day, amount)

    same = ["IdEmpresa", "FechaCierre", "Importe_MXN", "day", "amount"]
    firsts = rows.groupBy(*same, ID).agg(F.min(SEQ).alias(SEQ))
    place = F.row_number().over(Window.partitionBy(*same).orderBy(SEQ))
    earlier = firsts.withColumn("place", place).where("place <= 2").drop("place")
    earlier = earlier.select("IdEmpresa", "day", "amount", *[F.col(c).alias(f"_embudo_{c}") for c in (SEQ, ID, "FechaCierre", "Importe_MXN")])

    near = lambda name: F.explode(F.array(*[F.col(name) + step for step in (-1, 0, 1)]))
    asking, earlier = rows.withColumn("day", near("day")), earlier.withColumn("amount", near("amount"))
    match = (
        (F.col(f"_embudo_{SEQ}") < F.col(SEQ)) & (F.col(f"_embudo_{ID}") != F.col(ID))
        & (F.abs(F.datediff("_embudo_FechaCierre", "FechaCierre")) <= days)
        & _within_a_hundredth(F.col("Importe_MXN"), F.col("_embudo_Importe_MXN"))
    )
    first = F.min(F.struct(*[F.col(f"_embudo_{c}").alias(c) for c in (SEQ, ID, "Importe_MXN")])).alias("_embudo_first")
    found = asking.join(earlier, ["IdEmpresa", "day", "amount"]).where(match).groupBy(SEQ, ID, "IdEmpresa", "Importe_MXN").agg(first)
    return found.select(
        SEQ, ID, "IdEmpresa", "Importe_MXN", F.col(f"_embudo_first.{SEQ}").alias("previa_seq"),
        F.col(f"_embudo_first.{ID}").alias("previa_id"), F.col("_embudo_first.Importe_MXN").alias("previa_MXN"),
    )


def handovers(detail: DataFrame) -> DataFrame:
    """Every change of the owner who serves a company, with the revenue of the
    stretch before it and of the one it starts.

    Rows are ordered within each day of a company only. The owner who ends a day
    and the number of changes in it are enough to number the stretches across days,
    from one row a day."""
    rows = detail.where(F.col("IdEmpresa").isNotNull() & F.col("IdPropietario").isNotNull() & F.col("FechaCierre").isNotNull())
    rows = rows.select(SEQ, "IdEmpresa", "IdPropietario", "FechaCierre", "Importe_MXN")
    within = Window.partitionBy("IdEmpresa", "FechaCierre").orderBy(SEQ)
    differs = F.lag("IdPropietario").over(within) != F.col("IdPropietario")
    rows = rows.withColumn("changed", F.coalesce(differs, F.lit(False)).cast("long"))
    rows = rows.withColumn("here", F.sum("changed").over(within.rowsBetween(Window.unboundedPreceding, 0)))
    days = rows.groupBy("IdEmpresa", "FechaCierre").agg(
        F.min_by("IdPropietario", SEQ).alias("opens"), F.max_by("IdPropietario", SEQ).alias("closes"), F.sum("changed").alias("inside")
    )
    by_day = Window.partitionBy("IdEmpresa").orderBy("FechaCierre")
    days = days.withColumn("opening", F.coalesce(F.lag("closes").over(by_day) != F.col("opens"), F.lit(False)).cast("long"))
    up_to = F.sum(F.col("opening") + F.col("inside")).over(by_day.rowsBetween(Window.unboundedPreceding, 0))
    days = days.select("IdEmpresa", "FechaCierre", (up_to - F.col("inside")).alias("start"))
    stretches = (
        rows.join(days, ["IdEmpresa", "FechaCierre"]).withColumn("stretch", F.col("start") + F.col("here"))
        .groupBy("IdEmpresa", "stretch")
        .agg(F.min(F.struct("FechaCierre", SEQ, "IdPropietario")).alias("first"), exact_sum("Importe_MXN").alias("revenue"))
    )
    before = stretches.select(
        "IdEmpresa", (F.col("stretch") + 1).alias("stretch"), F.col("first.IdPropietario").alias("anterior"), F.col("revenue").alias("Importe_antes")
    )
    return stretches.join(before, ["IdEmpresa", "stretch"]).select(
        f"first.{SEQ}", "IdEmpresa", "first.FechaCierre", "anterior", "first.IdPropietario", "Importe_antes",
        F.col("revenue").alias("Importe_despues"),
    )


# Queries over a folder of tables -------------------------------------------


def opportunity_history(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Writes the table of versions, replacing an earlier one, and returns it."""
    found = versions(read_opportunities(spark, root))
    paths = publish(spark, parquet_writers({"Historial": found}), out or scratch_dir(spark, "history"))
    return spark.read.schema(found.schema).parquet(paths["Historial"])


def reentered_opportunities(spark: SparkSession, root: str) -> DataFrame:
    """Opportunities that were probably entered again under a new id."""
    return reentered(detail_frame(spark, root))


def owner_handovers(spark: SparkSession, root: str) -> DataFrame:
    """Changes of the owner who serves a client, with revenue before and after."""
    return handovers(detail_frame(spark, root))


# DuckDB SQL stating these lists, used as checks.
_CONTENT = ("IdEmpresa", "IdPropietario", "Zona", "TipoDivisaAjuste", "Importe", "FechaCierre", "Participantes", "Descripcion")

OPPORTUNITY_HISTORY_SQL = CLEANED_CTES_SQL + f""", moves AS (
  SELECT *, lag(_seq) OVER w IS NULL AS inicial, list_filter([{", ".join(
      f"CASE WHEN {c} IS DISTINCT FROM lag({c}) OVER w THEN '{c}' END" for c in _CONTENT)}], lambda c: c IS NOT NULL) AS cambios
  FROM repaired WHERE IdOportunidad IS NOT NULL WINDOW w AS (PARTITION BY IdOportunidad ORDER BY _seq)
)
SELECT _seq, IdOportunidad, CAST(row_number() OVER w AS INTEGER) AS version, lead(_seq) OVER w AS hasta_seq,
       CASE WHEN inicial THEN [] ELSE cambios END AS cambios, {", ".join(_CONTENT)}
FROM moves WHERE inicial OR len(cambios) > 0 WINDOW w AS (PARTITION BY IdOportunidad ORDER BY _seq)
UNION ALL
SELECT _seq, IdOportunidad, 1, NULL, [], {", ".join(_CONTENT)} FROM cleaned WHERE IdOportunidad IS NULL"""

REENTERED_OPPORTUNITIES_SQL = DETAIL_CTES_SQL + """, deals AS (
  SELECT * FROM detail WHERE IdOportunidad IS NOT NULL AND IdEmpresa IS NOT NULL AND FechaCierre IS NOT NULL AND Importe_MXN > 0
)
SELECT b._seq, b.IdOportunidad, b.IdEmpresa, b.Importe_MXN, min(a._seq) AS previa_seq,
       arg_min(a.IdOportunidad, a._seq) AS previa_id, arg_min(a.Importe_MXN, a._seq) AS previa_MXN
FROM deals a JOIN deals b ON a.IdEmpresa = b.IdEmpresa AND a._seq < b._seq AND a.IdOportunidad <> b.IdOportunidad
 AND abs(datediff('day', a.FechaCierre, b.FechaCierre)) <= 7
 AND 100 * CAST(least(a.Importe_MXN, b.Importe_MXN) AS DECIMAL(30, 8)) >= 99 * CAST(greatest(a.Importe_MXN, b.Importe_MXN) AS DECIMAL(30, 8))
GROUP BY ALL"""

OWNER_HANDOVERS_SQL = DETAIL_CTES_SQL + """, served AS (
  SELECT *, coalesce(lag(IdPropietario) OVER w <> IdPropietario, false) AS cambia FROM detail
  WHERE IdEmpresa IS NOT NULL AND IdPropietario IS NOT NULL AND FechaCierre IS NOT NULL
  WINDOW w AS (PARTITION BY IdEmpresa ORDER BY FechaCierre, _seq)
), numbered AS (
  SELECT *, sum(CAST(cambia AS INTEGER)) OVER (PARTITION BY IdEmpresa ORDER BY FechaCierre, _seq) AS tramo FROM served
), stretches AS (
  SELECT IdEmpresa, tramo, min(struct_pack(f := FechaCierre, s := _seq)) AS inicio, any_value(IdPropietario) AS propietario,
         sum(Importe_MXN) AS ingreso
  FROM numbered GROUP BY ALL
)
SELECT b.inicio.s AS _seq, b.IdEmpresa, b.inicio.f AS FechaCierre, a.propietario AS anterior, b.propietario AS IdPropietario,
       a.ingreso AS Importe_antes, b.ingreso AS Importe_despues
FROM stretches a JOIN stretches b ON a.IdEmpresa = b.IdEmpresa AND b.tramo = a.tramo + 1"""
