"""Small stored profiles of export files, merged to describe any span of files.

A profile holds exact row and null counts, a sketch of each column's distinct
texts and one of the amounts. It takes a few kilobytes however long the file is,
and profiles of several files are merged without reading their rows again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from embudo.config import REQUIRED_COLUMNS
from embudo.functions import amount_value
from embudo.session import scratch_dir
from embudo.sources.export_files import parse_lines
from embudo.sources.tables import read_export_lines

AMOUNT = "Importe"
DISTINCT_BITS = 14
"""2^14 registers: a standard error below 1% for distinct counts."""
MEDIAN_SIZE = 1000
"""Sketch size that keeps the rank of a median within 0.5%."""


def file_profiles(lines: DataFrame) -> DataFrame:
    """`file_name, columna, filas, nulos, textos, importes` from the lines of CSV
    export files: one row per file and data column, header-only files included."""
    rows = parse_lines(lines)
    figures = [F.count("line_no").alias("filas"), F.kll_sketch_agg_double(amount_value(AMOUNT), MEDIAN_SIZE).alias("importes")]
    figures += [F.count(c).alias(f"n_{c}") for c in REQUIRED_COLUMNS]
    figures += [F.hll_sketch_agg(c, DISTINCT_BITS).alias(f"d_{c}") for c in REQUIRED_COLUMNS]
    per_file = rows.groupBy("file_name").agg(*figures)
    every = lines.select("file_name").distinct().join(per_file, "file_name", "left").withColumn("filas", F.coalesce("filas", F.lit(0)))
    columns = F.array(*[
        F.struct(
            F.lit(c).alias("columna"), (F.col("filas") - F.coalesce(f"n_{c}", F.lit(0))).alias("nulos"), F.col(f"d_{c}").alias("textos"),
            (F.col("importes") if c == AMOUNT else F.lit(None).cast("binary")).alias("importes"),
        )
        for c in REQUIRED_COLUMNS
    ])
    return every.select("file_name", "filas", F.inline(columns)).select("file_name", "columna", "filas", "nulos", "textos", "importes")


def add_profiles(lines: DataFrame, store: str) -> None:
    """Stores the profiles of newly arrived files next to the earlier ones."""
    file_profiles(lines).write.mode("append").parquet(store)


def _figures(nulls: Column, texts: Column, amounts: Column) -> list[Column]:
    """What a profile says: exact nulls, about how many texts, about the median."""
    return [
        nulls.alias("nulos"), F.coalesce(F.hll_sketch_estimate(texts), F.lit(0)).cast("double").alias("distintos"),
        F.kll_sketch_get_quantile_double(amounts, F.lit(0.5)).alias("mediana"),
    ]


def _amounts() -> Column:
    """The merged sketch of amounts; other columns and no rows merge to an empty one."""
    return F.when((F.col("columna") == AMOUNT) & (F.col("filas") > 0), F.col("importes"))


def span_profile(profiles: DataFrame, first: str | None = None, last: str | None = None) -> DataFrame:
    """`columna, filas, nulos, distintos, mediana` over the files from `first` to
    `last` in name order, both included; without them, from or to the end."""
    inside = F.lit(True)
    if first is not None:
        inside &= F.col("file_name") >= first
    if last is not None:
        inside &= F.col("file_name") <= last
    merged = profiles.where(inside).groupBy("columna").agg(
        F.sum("filas").alias("filas"), F.sum("nulos").alias("nulos"),
        F.hll_union_agg("textos").alias("textos"), F.kll_merge_agg_double("importes").alias("importes"),
    )
    return merged.select("columna", "filas", *_figures(F.col("nulos"), F.col("textos"), _amounts()))


def history(profiles: DataFrame) -> DataFrame:
    """Each file's profile ('archivo') and that of all files up to it ('acumulado').
    The window runs over one row per file."""
    so_far = Window.partitionBy("columna").orderBy("file_name").rowsBetween(Window.unboundedPreceding, 0)
    own = profiles.select("file_name", F.lit("archivo").alias("tramo"), "columna", "filas", *_figures(F.col("nulos"), F.col("textos"), F.col("importes")))
    merged = profiles.select(
        "file_name", "columna", F.sum("filas").over(so_far).alias("filas"), F.sum("nulos").over(so_far).alias("nulos"),
        F.hll_union_agg("textos").over(so_far).alias("textos"), F.kll_merge_agg_double("importes").over(so_far).alias("importes"),
    )
    upto = merged.select("file_name", F.lit("acumulado").alias("tramo"), "columna", "filas", *_figures(F.col("nulos"), F.col("textos"), _amounts()))
    return own.unionByName(upto)


def profile_history(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Stores a profile of every export file and reports them one by one and added up."""
    store = store or scratch_dir(spark, "profiles")
    add_profiles(read_export_lines(spark, root), store)
    return history(spark.read.parquet(store))
