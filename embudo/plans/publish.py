"""Publishing the results: display formatting, CSV export, the report bundle
and the whole batch job.

The datasets of a run are written to a new folder and moved to their places
once every one of them is complete, so a failed run leaves no output.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from embudo.config import DEFAULT, DETAIL_COLUMNS, SEQ, Settings
from embudo.functions import money_text
from embudo.plans.cleaning import clean
from embudo.plans.detail import DETAIL_CTES_SQL, check_currencies, detail_rows, enrich, flag_zones
from embudo.plans.growth import company_growth_of, export_year_sets, owner_growth_of, zone_growth_of
from embudo.plans.summaries import company_density_of, owner_tiers_of, zone_density_of
from embudo.session import scratch_dir
from embudo.sources.tables import read_opportunities, read_rates

# Types of the published detail columns, in order.
DETAIL_SCHEMA = StructType([
    StructField(name, dtype, True)
    for name, dtype in zip(
        DETAIL_COLUMNS,
        [StringType()] * 9 + [DoubleType()] * 4 + [StringType(), DateType()] + [IntegerType()] * 3 + [DoubleType()],
    )
])

_CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "dateFormat": "yyyy-MM-dd",
}


def formatted(df: DataFrame, keep: tuple[str, ...] = (SEQ,)) -> DataFrame:
    """Every column as display text by its type: dates 'YYYY-MM-DD', doubles
    '#,##0.00' (half away from zero), integers plain digits, text unchanged;
    null stays null. Columns in `keep` are left as they are."""
    out = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if f.name in keep or isinstance(f.dataType, StringType):
            out.append(c)
        elif isinstance(f.dataType, DateType):
            out.append(F.date_format(c, "yyyy-MM-dd").alias(f.name))
        elif isinstance(f.dataType, DoubleType):
            out.append(money_text(c).alias(f.name))
        elif isinstance(f.dataType, (IntegerType, LongType)):
            out.append(c.cast("string").alias(f.name))
        else:
            out.append(c.cast("string").alias(f.name))
    return df.select(*out)


def write_csv(df: DataFrame, path: str, file_rows: int = 250_000) -> None:
    """UTF-8 CSV part files with a header line: null is an empty field, text
    with a comma, quote or line break is quoted with inner quotes doubled, and
    surrounding spaces are kept. Replaces an earlier output at `path`.

    A file has at most `file_rows` rows. Values may hold line breaks, so each file
    is read by one task, and a company with many rows would fill one large file."""
    df.write.mode("overwrite").options(**_CSV_OPTIONS, maxRecordsPerFile=file_rows).csv(path)


# Marker no real value takes: an unquoted empty field stays null when read,
# while a quoted empty field is read back as the empty string it was.
_READ_NULL_MARKER = "\u0000embudo-null\u0000"


def read_csv(spark: SparkSession, path: str, schema: StructType = DETAIL_SCHEMA) -> DataFrame:
    """Reads CSV written by `write_csv`, checking the header names against
    `schema` and parsing each column to its type. Null (an empty field) and
    the empty string (a quoted empty field) stay apart."""
    return (
        spark.read.schema(schema)
        .options(**_CSV_OPTIONS)
        .option("nullValue", _READ_NULL_MARKER)
        .option("emptyValue", "")
        .option("multiLine", "true")
        .option("enforceSchema", "false")
        .option("mode", "FAILFAST")
        .csv(path)
    )


def publish(spark: SparkSession, writers: dict[str, Callable[[str], None]], root: str) -> dict[str, str]:
    """Publishes datasets as `<root>/<name>`, all or none. Returns the paths.

    Each writer gets a path in a new folder. When all have succeeded, their
    datasets are moved into place; if one fails, or a move does, the new folder is
    removed and earlier outputs are as they were. Replaced outputs are kept under
    `<root>/_replaced-<run>`, for the caller to remove."""
    new_path = spark._jvm.org.apache.hadoop.fs.Path
    base, run = root.rstrip("/"), uuid.uuid4().hex
    attempt, replaced = f"{base}/_attempt-{run}", f"{base}/_replaced-{run}"
    fs = new_path(attempt).getFileSystem(spark._jsc.hadoopConfiguration())

    def move(source: str, target: str) -> None:
        fs.mkdirs(new_path(target).getParent())
        if not fs.rename(new_path(source), new_path(target)):
            raise RuntimeError(f"could not move {source} to {target}")

    try:
        for name, write in writers.items():
            write(f"{attempt}/{name}")
    except BaseException:
        fs.delete(new_path(attempt), True)
        raise
    moved: list[tuple[str, str]] = []
    try:
        for name in writers:
            steps = [(f"{attempt}/{name}", f"{base}/{name}")]
            if fs.exists(new_path(f"{base}/{name}")):
                steps.insert(0, (f"{base}/{name}", f"{replaced}/{name}"))
            for source, target in steps:
                move(source, target)
                moved.append((source, target))
    except BaseException:
        for source, target in reversed(moved):
            move(target, source)
        fs.delete(new_path(attempt), True)
        raise
    fs.delete(new_path(attempt), True)
    return {name: f"{base}/{name}" for name in writers}


def parquet_writers(tables: dict[str, DataFrame]) -> dict[str, Callable[[str], None]]:
    """What `publish` needs to write each table as Parquet."""
    return {name: table.write.parquet for name, table in tables.items()}


def report_summary(spark: SparkSession, paths: dict[str, str]) -> DataFrame:
    """One row per written dataset: its name, rows read back and columns."""
    parts = []
    for name, path in paths.items():
        back = spark.read.parquet(path)
        parts.append(back.agg(F.count(F.lit(1)).alias("filas")).select(
            F.lit(name).alias("tabla"), "filas", F.lit(len(back.columns)).alias("columnas")
        ))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def growth_tables(detail: DataFrame, settings: Settings = DEFAULT, raw: DataFrame | None = None) -> dict[str, DataFrame]:
    """The three growth tables; with `raw`, their years are read from it."""
    companies, owners, zones = (
        export_year_sets(raw, [["IdEmpresa"], ["IdPropietario"], []], settings) if raw is not None
        else (None, None, None)
    )
    return {
        "Crecimiento_Empresas": company_growth_of(detail, settings, companies),
        "Crecimiento_Propietarios": owner_growth_of(detail, settings, owners),
        "Crecimiento_Zonas": zone_growth_of(detail, settings, zones),
    }


def stored_detail(raw: DataFrame, rates: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """The detail rows, for fanning out to several outputs.

    The rows are written once to the shared scratch folder before the zone
    flag, and the leading zones are summed from the written rows. The export is
    therefore deduplicated once for every output, and a lost executor costs no
    recomputation."""
    spark = raw.sparkSession
    rows = enrich(clean(raw, settings), rates, settings, zone_flag=False, positions=raw)
    path = scratch_dir(spark, "detail")
    rows.write.parquet(path)
    return flag_zones(spark.read.schema(rows.schema).parquet(path), settings).select(SEQ, *DETAIL_COLUMNS)


@dataclass
class EtlResult:
    """What the batch job produced: the detail rows (with `_seq`) and the
    written output paths. The ranked summaries are computed when asked for."""

    detail: DataFrame
    outputs: dict[str, str]
    settings: Settings = DEFAULT

    @property
    def zone_density(self) -> DataFrame:
        return zone_density_of(self.detail)

    @property
    def company_density(self) -> DataFrame:
        return company_density_of(self.detail)

    @property
    def owner_tiers(self) -> DataFrame:
        return owner_tiers_of(self.detail, self.settings)


def run_etl(raw: DataFrame, rates: DataFrame, out_root: str, settings: Settings = DEFAULT) -> EtlResult:
    """The whole batch job: raw export -> detail table, CSV copy, growth
    tables and ranked summaries.

    Unknown currency codes and repeated owner tercile edges fail the job. A
    failed run leaves no output, and a rerun replaces all outputs (see
    `publish`)."""
    check_currencies(raw, rates)
    result = EtlResult(stored_detail(raw, rates, settings), {}, settings)
    # Evaluates every class without keeping any, for the check of the edges.
    result.owner_tiers.write.format("noop").mode("overwrite").save()
    published = result.detail.drop(SEQ)
    writers = parquet_writers({"Datos": published, **growth_tables(result.detail, settings, raw)})
    result.outputs = publish(raw.sparkSession, {**writers, "Datos_csv": lambda path: write_csv(published, path)}, out_root)
    return result


# Queries over a folder of tables -------------------------------------------


def formatted_detail(spark: SparkSession, root: str) -> DataFrame:
    """The detail table rendered as display text by column type."""
    return formatted(detail_rows(spark, root))


def detail_csv_export(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Writes the detail table as CSV and returns the files read back."""
    path = out or scratch_dir(spark, "detail_csv")
    write_csv(detail_rows(spark, root).drop(SEQ), path)
    return read_csv(spark, path)


def report_bundle(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Writes the detail and the three growth tables under one folder and
    returns what was written per dataset."""
    target = out or scratch_dir(spark, "report")
    raw = read_opportunities(spark, root)
    detail = stored_detail(raw, read_rates(spark, root))
    tables = {"Datos": detail.drop(SEQ), **growth_tables(detail, raw=raw)}
    return report_summary(spark, publish(spark, parquet_writers(tables), target))


def opportunity_etl(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Runs the whole batch job and returns its detail rows."""
    target = out or scratch_dir(spark, "etl")
    result = run_etl(read_opportunities(spark, root), read_rates(spark, root), target)
    return result.detail


# DuckDB SQL stating what the publishing queries return, as checks.
OPPORTUNITY_ETL_SQL = DETAIL_CTES_SQL + "\nSELECT * FROM detail"

DETAIL_CSV_EXPORT_SQL = DETAIL_CTES_SQL + "\nSELECT * EXCLUDE (_seq) FROM detail"

REPORT_BUNDLE_SQL = DETAIL_CTES_SQL + """
SELECT 'Datos' AS tabla, count(*) AS filas, 19 AS columnas FROM detail
UNION ALL SELECT 'Crecimiento_Empresas', count(DISTINCT IdEmpresa), 7 FROM detail
  WHERE IdEmpresa IS NOT NULL AND AnoCierre IS NOT NULL
UNION ALL SELECT 'Crecimiento_Propietarios', count(DISTINCT IdPropietario), 7 FROM detail
  WHERE IdPropietario IS NOT NULL AND AnoCierre IS NOT NULL
UNION ALL SELECT 'Crecimiento_Zonas', count(DISTINCT Zona), 6 FROM detail"""
