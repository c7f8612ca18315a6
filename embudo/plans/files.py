"""Jobs over CSV export files: validation summary, ingest and the detail job.

Export order across files is file name, then line number. It is encoded as
one sortable bigint (the file's rank in name order in the high bits, the
line number in the low 32 bits), which takes the place of `_seq`, so the
same cleaning and labelling code runs unchanged; the encoding maps back to
(file_name, line_no) through the small table of file ranks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from embudo.config import DEFAULT, DETAIL_COLUMNS, REQUIRED_COLUMNS, SEQ, Settings
from embudo.plans.cleaning import CLEANED_CTES_SQL, clean, repair_rows
from embudo.plans.detail import check_currencies, enrich
from embudo.plans.publish import parquet_writers, publish
from embudo.session import scratch_dir
from embudo.sources.export_files import file_summary, parse_lines, read_file_lines
from embudo.sources.record_files import read_records
from embudo.sources.tables import read_export_lines

# Columns that some export files add to the eight required ones.
EXTRA_COLUMNS: tuple[str, ...] = ("Descripcion", "Etapa")
_LINE_BITS = 32


def ingest(spark: SparkSession, folder: str) -> DataFrame:
    """(file_name, line_no) and the eight required text columns of every CSV
    export file in `folder`."""
    return parse_lines(read_file_lines(spark, folder))


def export_order(parsed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Adds `_seq` in export order; returns (rows, file ranks)."""
    ranks = parsed.select("file_name").distinct().withColumn(
        "_embudo_file_n", F.row_number().over(Window.orderBy("file_name")).cast("bigint")
    )
    rows = parsed.join(ranks, "file_name").withColumn(
        SEQ, F.shiftleft(F.col("_embudo_file_n"), _LINE_BITS) + F.col("line_no")
    )
    return rows.drop("_embudo_file_n"), ranks


def files_detail(parsed: DataFrame, rates: DataFrame, settings: Settings = DEFAULT,
                 validate: bool = True) -> DataFrame:
    """file_name, line_no and the 19 detail columns from parsed export rows
    (with extras): cleaned, deduplicated (extras compared, position not),
    converted and labelled over these rows only."""
    rows, ranks = export_order(parsed)
    data = rows.drop("file_name", "line_no")
    if validate:
        check_currencies(data, rates)
    detail = enrich(clean(data, settings), rates, settings, positions=data)
    back = ranks.withColumnRenamed("_embudo_file_n", "_embudo_back")
    return (
        detail.join(back, F.shiftright(F.col(SEQ), _LINE_BITS) == F.col("_embudo_back"))
        .select(
            "file_name",
            F.col(SEQ).bitwiseAND(F.lit((1 << _LINE_BITS) - 1)).cast("int").alias("line_no"),
            *DETAIL_COLUMNS,
        )
    )


def run_files_etl(spark: SparkSession, folder: str, rates: DataFrame, out_root: str,
                  settings: Settings = DEFAULT) -> DataFrame:
    """Reads every export file in `folder`, builds the detail table and
    writes it as `<out_root>/Datos`; unknown currency codes fail first. The
    returned rows are read from a written table, not computed again."""
    parsed = parse_lines(read_file_lines(spark, folder), extras=EXTRA_COLUMNS)
    detail = files_detail(parsed, rates, settings)
    path = scratch_dir(spark, "files-detail")
    detail.write.parquet(path)
    stored = spark.read.schema(detail.schema).parquet(path)
    publish(spark, parquet_writers({"Datos": stored.drop("file_name", "line_no")}), out_root)
    return stored


def load_records(spark: SparkSession, folder: str, settings: Settings = DEFAULT) -> DataFrame:
    """The distinct cleaned rows of CSV files whose quoted values may run over
    several lines, with every further column that some file has, as text.

    Rows are compared in all columns, nulls being equal. A column that a file
    lacks is null in its rows."""
    rows, extras = read_records(spark, folder)
    distinct = repair_rows(rows, settings).distinct()
    return distinct.toDF(*REQUIRED_COLUMNS, *extras)


# Queries over a folder of tables -------------------------------------------


def export_file_summary(spark: SparkSession, root: str) -> DataFrame:
    """Validation summary per export file, from its raw lines."""
    return file_summary(read_export_lines(spark, root))


# DuckDB SQL stating the rows loaded from CSV files that hold the view
# opportunity_export with notes over several lines and a column Lote.
RECORD_LOAD_SQL = CLEANED_CTES_SQL + """
SELECT DISTINCT IdOportunidad, IdEmpresa, IdPropietario, Zona, TipoDivisaAjuste, Importe, FechaCierre, Participantes,
       replace(Descripcion, ', ', chr(10)) AS Descripcion, CAST(_seq % 2 AS VARCHAR) AS Lote
FROM repaired"""

# DuckDB SQL stating the file summary over the view export_lines, as a check.
EXPORT_FILE_SUMMARY_SQL = """
WITH f AS (
  SELECT file_name, count(*) AS lineas,
         count(*) FILTER (WHERE line_no > 1 AND regexp_replace(line, '\\r$', '') <> '') AS filas_datos,
         max(CASE WHEN line_no = 1 THEN line END) AS header
  FROM export_lines GROUP BY file_name
), n AS (
  SELECT *, string_split(regexp_replace(regexp_replace(header, '\\r$', ''), '^\\x{FEFF}', ''), ',') AS columnas FROM f
)
SELECT file_name, lineas, filas_datos, starts_with(header, chr(65279)) AS bom, ends_with(header, chr(13)) AS crlf,
       columnas,
       list_filter(['IdOportunidad', 'IdEmpresa', 'IdPropietario', 'Zona', 'TipoDivisaAjuste', 'Importe',
                    'FechaCierre', 'Participantes'], lambda r: NOT list_contains(columnas, r)) AS faltantes,
       list_filter(columnas, lambda c: c NOT IN ('IdOportunidad', 'IdEmpresa', 'IdPropietario', 'Zona',
                    'TipoDivisaAjuste', 'Importe', 'FechaCierre', 'Participantes')) AS extras
FROM n"""
