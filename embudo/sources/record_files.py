"""CSV files whose quoted values run over several lines and whose headers differ.

Spark's own parser reads whole records, one file per task, by position. Each
file's header then says which position holds which column.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from embudo.config import REQUIRED_COLUMNS
from embudo.session import scratch_dir
from embudo.sources.export_files import BOM, CSV_NAMES, check_headers, csv_fields, refuse_hidden_files

EXTRA = "_embudo_extra_"


def file_headers(spark: SparkSession, folder: str) -> DataFrame:
    """`_embudo_path, file_name, _embudo_names` for each file that is not empty:
    the names in its first line. Names hold no line breaks.

    The first lines are written to a table of their own, so that the files are read
    for them once, however often the headers are used."""
    lines = spark.read.option("lineSep", "\n").option("pathGlobFilter", CSV_NAMES).text(folder)
    starts = lines.where("_metadata.file_block_start = 0").select(
        F.col("_metadata.file_path").alias("_embudo_path"), F.col("_metadata.file_name").alias("file_name"),
        F.monotonically_increasing_id().alias("at"), "value",
    )
    first = starts.groupBy("_embudo_path", "file_name").agg(F.min_by("value", "at").alias("value"))
    path = scratch_dir(spark, "file-headers")
    first.write.parquet(path)
    first = spark.read.schema(first.schema).parquet(path).withColumn("value", F.regexp_replace("value", f"^{BOM}|\r$", ""))
    width = first.agg(F.max(F.size(F.split("value", ",")))).first()[0] or 1
    names = F.transform(csv_fields(F.col("value"), width), lambda name: F.coalesce(name, F.lit("")))
    return first.select("_embudo_path", "file_name", names.alias("_embudo_names"))


def read_records(spark: SparkSession, folder: str, required: Sequence[str] = REQUIRED_COLUMNS) -> tuple[DataFrame, list[str]]:
    """The records of all CSV files of a folder as text, and the names of their
    further columns.

    The required columns come under their own names and the further ones, which
    may have any name, as `_embudo_extra_0`, `_embudo_extra_1` and so on. A column
    that a file lacks is null in its rows. All text is kept exactly, line breaks
    within quotes included; in files whose lines end with a carriage return and a
    line feed, such a break is read as a line feed. A header that lacks a required column or has a name
    twice fails the job.
    """
    refuse_hidden_files(spark, folder)
    headers = file_headers(spark, folder)
    check_headers(headers, required)
    named = headers.select("file_name", F.posexplode("_embudo_names").alias("at", "name")).where("name <> ''")
    twice = named.groupBy("file_name", "name").count().where("count > 1").limit(1).collect()
    if twice:
        raise ValueError(f"column named twice: {twice[0].name} (file {twice[0].file_name})")
    found = named.groupBy("name").agg(F.min("at").alias("at")).orderBy("at", "name").collect()
    extras = [row.name for row in found if row.name not in required]
    width = headers.agg(F.max(F.size("_embudo_names"))).first()[0] or 1

    values = [f"_embudo_{i}" for i in range(width)]
    # Without a line separator given, each file's own one is found in its header.
    options = {
        "header": "true", "multiLine": "true", "quote": '"', "escape": '"', "pathGlobFilter": CSV_NAMES,
        "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false", "enforceSchema": "true",
    }
    records = spark.read.schema(", ".join(f"{name} string" for name in values)).options(**options).csv(folder)
    records = records.select(F.col("_metadata.file_path").alias("_embudo_path"), F.array(*values).alias("_embudo_values"))

    def column(name: str, out: str) -> F.Column:
        at = F.array_position("_embudo_names", F.lit(name)).cast("int")
        return F.when(at > 0, F.element_at("_embudo_values", at)).alias(out)

    columns = [column(name, name) for name in required] + [column(name, f"{EXTRA}{i}") for i, name in enumerate(extras)]
    return records.join(headers, "_embudo_path").select(*columns), extras
