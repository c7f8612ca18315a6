"""Key figures for combinations of attributes."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from embudo.config import DEFAULT, Settings
from embudo.functions import exact_sum
from embudo.plans.detail import DETAIL_CTES_SQL, detail_frame
from embudo.plans.publish import parquet_writers, publish
from embudo.session import scratch_dir

FILTERS = ("Zona", "AnoCierre", "RangoImporte", "TipoDivisaAjuste", "Participantes")
DRIVERS = ("Zona", "RangoImporte", "TipoDivisaAjuste", "IdPropietario")
SUBSETS = [chosen for size in range(len(FILTERS) + 1) for chosen in combinations(FILTERS, size)]


def fixed_names(attributes: Sequence[str]) -> Column:
    """Within a cube: the names of the attributes that a row fixes, joined by
    '+', or 'total'. It tells a fixed null from an attribute left out."""
    names = F.concat_ws("+", *[F.when(F.grouping(name) == 0, name) for name in attributes])
    return F.when(names == "", "total").otherwise(names)


def in_subsets(cells: DataFrame, figures: Callable[[tuple[str, ...]], dict[str, Column]]) -> DataFrame:
    """Every row once for each subset of the filters: `nivel`, the filters (null
    unless in the subset) and the figures that count there."""
    kinds, rows = dict(cells.dtypes), []
    for chosen in SUBSETS:
        filters = [(F.col(name) if name in chosen else F.lit(None).cast(kinds[name])).alias(name) for name in FILTERS]
        values = [value.alias(name) for name, value in figures(chosen).items()]
        rows.append(F.struct(F.lit("+".join(chosen) or "total").alias("nivel"), *filters, *values))
    return cells.select(F.inline(F.array(*rows)))


def first_in_groups(rows: pa.Table) -> pa.Table:
    """The filters of each row of (key, filters) and `first`: bit n is set if no
    earlier row has the same key and the same values in the n-th subset."""
    codes = [column.combine_chunks().dictionary_encode("encode").indices.to_numpy(zero_copy_only=False).astype("int64") for column in rows.columns]
    key, filters = codes[0], dict(zip(FILTERS, codes[1:]))
    groups, first = {}, np.zeros(len(key), "int64")
    for number, chosen in enumerate(SUBSETS):
        # Numbers of groups are below the number of rows, so the products stay small.
        wider = groups[chosen[:-1]] * (filters[chosen[-1]].max() + 1) + filters[chosen[-1]] if chosen else key
        groups[chosen] = pd.factorize(wider)[0]
        found = np.maximum.accumulate(groups[chosen])
        first |= np.diff(found, prepend=-1) << number
    return rows.select(FILTERS).append_column("first", pa.array(first))


def distinct_holders(detail: DataFrame, key: str, out: str, bucket_rows: int = 200_000) -> DataFrame:
    """In how many groups' rows each key occurs, as parts to be summed up per group.

    A key counts for a group in the first of its rows there. All rows of a key are
    looked through together, in buckets of about `bucket_rows`, and are multiplied
    only after they are counted per full combination of filters. A key never has
    more rows than there are such combinations."""
    parts = max(detail.count() // bucket_rows, int(detail.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    pairs = detail.where(F.col(key).isNotNull()).select(key, *FILTERS).distinct()
    kinds = StructType([*detail.select(*FILTERS).schema, StructField("first", LongType())])
    found = pairs.groupBy(F.pmod(F.xxhash64(key), F.lit(parts))).applyInArrow(first_in_groups, kinds)
    counts = {chosen: f"_embudo_n{number}" for number, chosen in enumerate(SUBSETS)}
    cells = found.groupBy(*FILTERS).agg(*[F.sum(F.getbit("first", F.lit(n)).cast("long")).alias(name) for n, name in enumerate(counts.values())])
    return in_subsets(cells, lambda chosen: {out: F.col(counts[chosen])})


def dashboard_figures(detail: DataFrame) -> DataFrame:
    """Rows, opportunities, companies, owners and revenue for every combination of
    dashboard filters, with `nivel` naming the filters that are set.

    Rows are summed per full combination before the 32 groupings multiply them.
    `detail` is read three times."""
    sums = ("filas", "Oportunidades", "ingreso")
    cells = detail.groupBy(*FILTERS).agg(
        F.count(F.lit(1)).alias("filas"), F.count("IdOportunidad").alias("Oportunidades"), exact_sum("Importe_MXN").alias("ingreso")
    )
    parts = in_subsets(cells, lambda chosen: {name: F.col(name) for name in sums})
    for key, out in (("IdEmpresa", "companias"), ("IdPropietario", "propietarios")):
        parts = parts.unionByName(distinct_holders(detail, key, out), allowMissingColumns=True)
    return parts.groupBy("nivel", *FILTERS).agg(
        *[F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in ("filas", "Oportunidades", "companias", "propietarios")],
        exact_sum("ingreso").alias("IngresoTotal"),
    )


def change_drivers(detail: DataFrame, settings: Settings = DEFAULT, least_percent: int = 1) -> DataFrame:
    """Revenue of both compared years and its change for every combination of
    zone, band, currency and owner that moves at least `least_percent` of the
    volume, the sum of absolute amounts.

    No combination is larger than one of its values alone. Values that are too
    small alone, such as nearly all owners, are therefore put together first; what
    is left to combine is small however many owners there are."""
    years = {f"Importe_{year}": F.col("AnoCierre") == year for year in (settings.base_year, settings.target_year)}
    rows = detail.where(F.col("AnoCierre").isin(settings.base_year, settings.target_year))
    amount = F.col("Importe_MXN")
    sums = [exact_sum(F.abs(amount)).alias("volumen")]
    sums += [F.coalesce(exact_sum(F.when(chosen, amount)), F.lit(0.0)).alias(name) for name, chosen in years.items()]
    summed = rows.groupBy(*DRIVERS).agg(*sums)
    total = summed.agg(exact_sum("volumen")).first()[0] or 0.0
    enough = F.col("volumen") * 100 >= total * least_percent

    for name in DRIVERS:  # at most 100 / least_percent values of each are large enough
        values = summed.groupBy(F.col(name).alias("_embudo_value")).agg(exact_sum("volumen").alias("volumen"))
        large = values.where(enough).select("_embudo_value", F.lit(True).alias(f"{name}_large"))
        summed = summed.join(F.broadcast(large), summed[name].eqNullSafe(large["_embudo_value"]), "left").drop("_embudo_value")
    marked = [F.struct(F.coalesce(f"{name}_large", F.lit(False)).alias("large"), F.when(F.col(f"{name}_large"), F.col(name)).alias("value")).alias(name) for name in DRIVERS]
    cells = summed.select(*marked, "volumen", *years).groupBy(*DRIVERS).agg(*[exact_sum(c).alias(c) for c in ("volumen", *years)])
    found = cells.cube(*DRIVERS).agg(fixed_names(DRIVERS).alias("atributos"), *[exact_sum(c).alias(c) for c in ("volumen", *years)])
    whole = F.lit(True)
    for name in DRIVERS:
        whole &= F.coalesce(F.col(name)["large"], F.lit(True))
    base, target = years
    return found.where(whole & enough).select(
        "atributos", *[F.col(name)["value"].alias(name) for name in DRIVERS], "volumen", base, target, (F.col(target) - F.col(base)).alias("cambio")
    )


# Queries over a folder of tables -------------------------------------------


def dashboard_cube(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Writes the dashboard's table of key figures, replacing an earlier one, and
    returns it."""
    detail = detail_frame(spark, root).select(*FILTERS, "IdOportunidad", "IdEmpresa", "IdPropietario", "Importe_MXN")
    path = scratch_dir(spark, "cube-detail")
    detail.write.parquet(path)
    found = dashboard_figures(spark.read.schema(detail.schema).parquet(path))
    paths = publish(spark, parquet_writers({"Cubo": found}), out or scratch_dir(spark, "cube"))
    return spark.read.schema(found.schema).parquet(paths["Cubo"])


def revenue_change_drivers(spark: SparkSession, root: str) -> DataFrame:
    """Combinations that account for the change in revenue from 2023 to 2024."""
    return change_drivers(detail_frame(spark, root))


# DuckDB SQL stating these tables, used as checks.
def _cube_sql(attributes: Sequence[str], name: str, figures: str) -> str:
    """One SELECT for each subset of the attributes."""
    parts = []
    for size in range(len(attributes) + 1):
        for chosen in combinations(attributes, size):
            columns = ", ".join(a if a in chosen else f"NULL AS {a}" for a in attributes)
            group = f" GROUP BY {', '.join(chosen)}" if chosen else ""
            parts.append(f"SELECT '{'+'.join(chosen) or 'total'}' AS {name}, {columns}, {figures} FROM rows_{group}")
    return "\nUNION ALL ".join(parts)


DASHBOARD_CUBE_SQL = DETAIL_CTES_SQL + ", rows_ AS (SELECT * FROM detail)\n" + _cube_sql(
    FILTERS, "nivel",
    "count(*) AS filas, count(IdOportunidad) AS Oportunidades, count(DISTINCT IdEmpresa) AS companias, "
    "count(DISTINCT IdPropietario) AS propietarios, sum(Importe_MXN) AS IngresoTotal",
)

REVENUE_CHANGE_DRIVERS_SQL = (
    DETAIL_CTES_SQL + ", rows_ AS (SELECT * FROM detail WHERE AnoCierre IN (2023, 2024)), found AS (\n"
    + _cube_sql(DRIVERS, "atributos", "sum(abs(Importe_MXN)) AS volumen, "
                "coalesce(sum(Importe_MXN) FILTER (WHERE AnoCierre = 2023), 0) AS Importe_2023, "
                "coalesce(sum(Importe_MXN) FILTER (WHERE AnoCierre = 2024), 0) AS Importe_2024")
    + ")\nSELECT *, Importe_2024 - Importe_2023 AS cambio FROM found "
    "WHERE 100 * volumen >= (SELECT volumen FROM found WHERE atributos = 'total')"
)
