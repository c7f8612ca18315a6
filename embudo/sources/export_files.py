"""CSV export files: reading them as numbered lines and parsing each file by
its own header.

Export files differ in column order and extra columns, so one schema cannot
be bound by position. Instead every file is read as text lines (splittable,
like any text input), each line gets its line number, and data lines are
parsed with Spark's CSV parser and mapped to columns through their file's
header. Line numbers come from per-split offsets: a split knows its lines'
local order; the line counts of the splits before it in the same file give
the offset. Only one row per split travels for that.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from embudo.config import REQUIRED_COLUMNS
from embudo.functions import null_if_token

BOM = "\ufeff"
CSV_NAMES = "*.[cC][sS][vV]"


def clean_line(col: F.Column) -> F.Column:
    """A line without a trailing carriage return."""
    return F.regexp_replace(col, "\r$", "")


def text_lines(reader_source: DataFrame) -> DataFrame:
    """Adds file and split columns to the `value` lines of a text source."""
    return reader_source.select(
        F.col("_metadata.file_path").alias("_embudo_path"),
        # The name comes URL-encoded, with "+" as it is.
        F.url_decode(F.replace("_metadata.file_name", F.lit("+"), F.lit("%2B"))).alias("file_name"),
        F.col("_metadata.file_block_start").alias("_embudo_block"),
        F.col("value").alias("line"),
    )


def number_lines(lines: DataFrame) -> DataFrame:
    """(_embudo_path, file_name, line_no, line) from the output of `text_lines`.

    Inside a split the read order gives the local position; each split adds
    the line count of the earlier splits of its file.
    """
    raw = lines.withColumn("_embudo_mid", F.monotonically_increasing_id())
    splits = raw.groupBy("_embudo_path", "_embudo_block").agg(
        F.count(F.lit(1)).alias("_embudo_n"), F.min("_embudo_mid").alias("_embudo_first")
    )
    before = Window.partitionBy("_embudo_path").orderBy("_embudo_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.withColumn("_embudo_off", F.coalesce(F.sum("_embudo_n").over(before), F.lit(0)))
    return (
        raw.join(offsets, ["_embudo_path", "_embudo_block"], "inner")
        .select(
            "_embudo_path",
            "file_name",
            (F.col("_embudo_off") + F.col("_embudo_mid") - F.col("_embudo_first") + 1).cast("int").alias("line_no"),
            "line",
        )
    )


def refuse_hidden_files(spark: SparkSession, folder: str) -> None:
    """Fails naming the CSV files of a folder that Spark would pass over: those
    whose names start with an underscore or a dot."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark._jsc.hadoopConfiguration())
    names = [file.getPath().getName() for found in fs.globStatus(path) or () for file in fs.listStatus(found.getPath())]
    hidden = sorted(name for name in names if name[0] in "_." and name.lower().endswith(".csv"))
    if hidden:
        raise ValueError(f"files that would be skipped, rename them: {', '.join(hidden)}")


def read_file_lines(spark: SparkSession, folder: str, pattern: str = CSV_NAMES) -> DataFrame:
    """(_embudo_path, file_name, line_no, line) for every line of the matching files.

    Spark passes over names that start with an underscore or a dot; a folder
    holding such files fails, naming them, rather than losing their rows.

    Lines split on line feeds only, so a carriage return stays at the end of
    its line. Input files must not change while they are read.
    """
    refuse_hidden_files(spark, folder)
    source = spark.read.option("lineSep", "\n").option("pathGlobFilter", pattern).text(folder)
    return number_lines(text_lines(source))


def _header_names(header: F.Column) -> F.Column:
    """Comma-separated header names without byte-order mark or carriage return."""
    return F.split(F.regexp_replace(clean_line(header), "^" + BOM, ""), ",")


def csv_fields(line: F.Column, width: int) -> F.Column:
    """The fields of a CSV line, as an array of `width` texts."""
    schema = ", ".join(f"c{i} string" for i in range(width))
    parsed = F.from_csv(line, schema, {"escape": '"', "mode": "PERMISSIVE"})
    # Taken from `parsed` itself, each field would have the line parsed again.
    return F.transform(F.array(parsed), lambda fields: F.array(*[fields[f"c{i}"] for i in range(width)]))[0]


def parse_lines(lines: DataFrame, required: Sequence[str] = REQUIRED_COLUMNS,
                extras: Sequence[str] = ()) -> DataFrame:
    """Rows of the data lines of (file_name, line_no, line) files, by header.
    Files of the same name are told apart by `_embudo_path`, if there is one.

    Line 1 of each file is its header; empty lines are skipped. Fields are
    comma separated; a double-quoted field may hold commas, and two double
    quotes stand for one. Each output column is taken by header name; null
    markers become null and other text is kept exactly. A file whose header
    lacks a required column fails the job, naming the column. Optional
    `extras` columns are null where a file lacks them.
    """
    wanted = list(required) + [e for e in extras if e not in required]
    file = "_embudo_path" if "_embudo_path" in lines.columns else "file_name"
    first = lines.where(F.col("line_no") == 1)
    # Commas inside quoted names count too, which only makes the arrays longer.
    width = first.agg(F.max(F.size(_header_names(F.col("line"))))).first()[0] or 1
    header = csv_fields(F.regexp_replace(clean_line(F.col("line")), "^" + BOM, ""), width)
    names = F.transform(header, lambda name: F.coalesce(name, F.lit("")))
    headers = first.select(*dict.fromkeys((file, "file_name")), names.alias("_embudo_names"))
    check_headers(headers, required)
    body = lines.where(F.col("line_no") > 1).withColumn("_embudo_text", clean_line(F.col("line")))
    body = body.where(F.col("_embudo_text") != "")
    parsed = body.withColumn("_embudo_fields", csv_fields(F.col("_embudo_text"), width))
    joined = parsed.join(headers.select(file, "_embudo_names"), file, "inner")

    def field(name: str) -> F.Column:
        pos = F.array_position(F.col("_embudo_names"), F.lit(name)).cast("int")
        return null_if_token(F.when(pos > 0, F.element_at(F.col("_embudo_fields"), pos))).alias(name)

    return joined.select("file_name", F.col("line_no").cast("int"), *[field(n) for n in wanted])


def check_headers(headers: DataFrame, required: Sequence[str] = REQUIRED_COLUMNS) -> None:
    """Fails naming a required column missing from some file's header."""
    req = F.array(*[F.lit(r) for r in required])
    missing = headers.select(
        "file_name", F.filter(req, lambda r: ~F.array_contains(F.col("_embudo_names"), r)).alias("m")
    ).where(F.size("m") > 0)
    bad = missing.limit(1).collect()
    if bad:
        raise ValueError(f"required column missing: {bad[0].m[0]} (file {bad[0].file_name})")


def file_summary(lines: DataFrame, required: Sequence[str] = REQUIRED_COLUMNS) -> DataFrame:
    """Per file: lines, data rows, byte-order mark, CRLF endings, header
    names, missing required names and extra names. One aggregate per file."""
    text = clean_line(F.col("line"))
    per_file = lines.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lineas"),
        F.count(F.when((F.col("line_no") > 1) & (text != ""), True)).alias("filas_datos"),
        F.max(F.when(F.col("line_no") == 1, F.col("line"))).alias("_embudo_header"),
    )
    header = F.col("_embudo_header")
    names = _header_names(header)
    req = F.array(*[F.lit(r) for r in required])
    return per_file.select(
        "file_name", "lineas", "filas_datos",
        F.coalesce(header.startswith(BOM), F.lit(False)).alias("bom"),
        F.coalesce(header.endswith("\r"), F.lit(False)).alias("crlf"),
        names.alias("columnas"),
        F.filter(req, lambda r: ~F.array_contains(names, r)).alias("faltantes"),
        F.filter(names, lambda n: ~F.array_contains(req, n)).alias("extras"),
    )
