"""Structured Streaming versions of the cleaning and revenue jobs.

The layout is a chain of restartable queries, each with its own checkpoint:

  raw export --clean_stream--> cleaned table --zone_revenue_stream-->
                                             --monthly_zone_revenue_stream-->

* `clean_stream` cleans and deduplicates each batch like the batch job and
  stores a digest with every row it keeps. A later batch looks its rows up
  among these digests, one narrow column, so a repeat is dropped even when its
  first copy arrived many batches earlier. The digests are published with their
  rows, so a restart finds both or neither.
* Each batch's rows are written to a temporary folder and renamed into
  `batch=<id>` in one step; a replayed batch whose folder exists is not
  written again. Readers therefore see each batch whole and exactly once.
* The revenue queries aggregate the cleaned table in complete mode. Their
  groups (zones, zone-months) are few, so the state stays small, and no
  watermark is set: rows that arrive months late still count.
* `file_ingest_stream` watches a landing folder for CSV export files; the
  file source records which files each batch took, so each file is parsed
  once, and its rows are published like the cleaned batches.

Rows are expected in export order across batches, as the export is read.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from embudo.config import DEFAULT, SEQ, Settings
from embudo.operators.dedup import with_digest, without_stored
from embudo.plans.cleaning import CLEAN_OPPORTUNITIES_SQL, clean
from embudo.plans.detail import DETAIL_CTES_SQL, convert
from embudo.sources.export_files import CSV_NAMES, number_lines, parse_lines, refuse_hidden_files, text_lines

DIGEST = "_embudo_digest"
"""The column of stored rows by which later batches find repeats; readers leave it out."""


def published_batches(spark: SparkSession, root: str) -> dict[int, str]:
    """The folders `batch=<id>` under `root`, by id in ascending order."""
    path = spark._jvm.org.apache.hadoop.fs.Path(f"{root.rstrip('/')}/batch=*")
    found = path.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(path) or ()
    folders = [status.getPath() for status in found]
    return dict(sorted((int(folder.getName().split("=")[1]), folder.toString()) for folder in folders))


def publish_folder(spark: SparkSession, root: str, batch_id: int, write: Callable[[str], None]) -> None:
    """Publishes what `write` writes as the folder `<root>/batch=<id>`.

    It goes to a new temporary folder first, which is then renamed into place,
    so the batch appears whole or not at all. If the folder already exists, the
    batch was published before a restart and is left as it is.
    """
    target = spark._jvm.org.apache.hadoop.fs.Path(f"{root.rstrip('/')}/batch={batch_id}")
    fs = target.getFileSystem(spark._jsc.hadoopConfiguration())
    if fs.exists(target):
        return
    attempt = f"{root.rstrip('/')}/_attempt-{batch_id}-{uuid.uuid4().hex}"
    source = spark._jvm.org.apache.hadoop.fs.Path(attempt)
    try:
        write(attempt)
    except BaseException:
        fs.delete(source, True)
        raise
    fs.mkdirs(target.getParent())
    if not fs.rename(source, target):
        raise RuntimeError(f"could not publish batch {batch_id} under {root}")


def publish_batch(batch: DataFrame, root: str, batch_id: int) -> None:
    """Publishes one micro-batch's rows (see `publish_folder`)."""
    publish_folder(batch.sparkSession, root, batch_id, batch.write.parquet)


def read_published(spark: SparkSession, root: str) -> DataFrame:
    """Every row published so far under `root` (batch read)."""
    return spark.read.option("recursiveFileLookup", "true").parquet(root).drop(DIGEST)


def stream_published(spark: SparkSession, root: str, schema) -> DataFrame:
    """The rows published under `root`, as a stream of new batches."""
    return spark.readStream.schema(schema).option("recursiveFileLookup", "true").parquet(root)


def clean_stream(raw: DataFrame, output_path: str, checkpoint_path: str, settings: Settings = DEFAULT,
                 trigger: dict | None = None) -> StreamingQuery:
    """Starts the continuous cleaning job on a streaming DataFrame of raw
    export rows (`_seq` and text columns): publishes under `output_path`
    each cleaned row unless an equal cleaned row was already kept."""
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batches = published_batches(spark, output_path)
        if batch_id in batches:
            return
        cleaned = clean(batch, settings)
        rows = with_digest(cleaned, [c for c in cleaned.columns if c != SEQ], DIGEST)
        kept = spark.read.schema(f"{DIGEST} binary").parquet(*batches.values()) if batches else None
        publish_batch(without_stored(rows, kept, DIGEST).select(*cleaned.columns, DIGEST), output_path, batch_id)

    writer = raw.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint_path)
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()


def _replace_table(path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(path)
    return write


def zone_revenue_stream(cleaned: DataFrame, rates: DataFrame, output_path: str, checkpoint_path: str,
                        settings: Settings = DEFAULT, trigger: dict | None = None) -> StreamingQuery:
    """Continuously maintained IngresoTotal, Oportunidades and DensidadIngreso
    per zone over a streaming DataFrame of cleaned rows; each batch rewrites
    the small result table at `output_path`. Unknown currency codes fail it."""
    from embudo.functions import ratio

    totals = (
        convert(cleaned, rates, settings)
        .groupBy("Zona")
        .agg(F.sum("Importe_MXN").alias("IngresoTotal"), F.count("IdOportunidad").alias("Oportunidades"))
        .withColumn("DensidadIngreso", ratio("IngresoTotal", "Oportunidades"))
    )
    writer = (
        totals.writeStream.outputMode("complete").foreachBatch(_replace_table(output_path))
        .option("checkpointLocation", checkpoint_path)
    )
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()


def monthly_zone_revenue_stream(cleaned: DataFrame, rates: DataFrame, output_path: str, checkpoint_path: str,
                                settings: Settings = DEFAULT, trigger: dict | None = None) -> StreamingQuery:
    """Continuously maintained rows and MXN revenue per zone and close month
    (undated rows left out). No watermark: late rows are never dropped."""
    monthly = (
        convert(cleaned, rates, settings)
        .where(F.col("AnoCierre").isNotNull())
        .groupBy("Zona", "AnoCierre", "MesCierre")
        .agg(F.count(F.lit(1)).alias("filas"), F.sum("Importe_MXN").alias("IngresoMes"))
    )
    writer = (
        monthly.writeStream.outputMode("complete").foreachBatch(_replace_table(output_path))
        .option("checkpointLocation", checkpoint_path)
    )
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()


def file_ingest_stream(spark: SparkSession, landing: str, output_path: str, checkpoint_path: str,
                       trigger: dict | None = None, max_files: int | None = None) -> StreamingQuery:
    """Watches `landing` for CSV export files and appends their parsed rows
    (as `export_file_ingest`) under `output_path`, each file exactly once.
    A file whose header lacks a required column fails the query. So does a CSV
    file that Spark would pass over for its name, at the start or with the next
    batch; once it is renamed, a restart goes on from there."""
    refuse_hidden_files(spark, landing)
    reader = spark.readStream.option("lineSep", "\n").option("pathGlobFilter", CSV_NAMES)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    lines = text_lines(reader.text(landing))

    def write(batch: DataFrame, batch_id: int) -> None:
        refuse_hidden_files(spark, landing)
        if batch.isEmpty():
            return
        publish_batch(parse_lines(number_lines(batch)), output_path, batch_id)

    writer = lines.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint_path)
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()


def read_ingested(spark: SparkSession, output_path: str) -> DataFrame:
    """The rows written so far by `file_ingest_stream`."""
    return read_published(spark, output_path)


# DuckDB SQL stating the final results of the streaming jobs once the whole
# export has arrived (the batch answers), as checks.
STREAMING_CLEAN_INGEST_SQL = CLEAN_OPPORTUNITIES_SQL

STREAMING_ZONE_REVENUE_SQL = DETAIL_CTES_SQL + """
SELECT Zona, sum(Importe_MXN) AS IngresoTotal, count(IdOportunidad) AS Oportunidades,
       CASE WHEN count(IdOportunidad) <> 0 THEN sum(Importe_MXN) / count(IdOportunidad)
            WHEN sum(Importe_MXN) > 0 THEN 'inf'::DOUBLE WHEN sum(Importe_MXN) < 0 THEN '-inf'::DOUBLE
            ELSE 'nan'::DOUBLE END AS DensidadIngreso
FROM detail GROUP BY Zona"""

STREAMING_MONTHLY_ZONE_REVENUE_SQL = DETAIL_CTES_SQL + """
SELECT Zona, AnoCierre, MesCierre, count(*) AS filas, sum(Importe_MXN) AS IngresoMes
FROM detail WHERE AnoCierre IS NOT NULL GROUP BY ALL"""
