"""The detail table kept up to date as the export grows.

Every batch is published as one folder with the new detail rows, the ids first
seen in it with their folio numbers, a digest of each kept row, the revenue it
adds per zone, and the leading zones from then on. The folder is renamed into
place in one step: a batch that fails leaves the stored table as it was, and one
that is replayed after a restart changes nothing.

Nothing published is rewritten. A folio never changes once it is given, and the
label of a row's zone is not stored with the row: readers take it from the latest
leading zones, so that a change among them relabels all earlier rows at once.

Looking up a batch's rows and ids reads a few columns of what earlier batches
stored. The batch itself is read and cleaned once, and its ids are looked up once:
both results stay on the executors' disks until the batch is published.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from embudo.config import DEFAULT, DETAIL_COLUMNS, REQUIRED_COLUMNS, SEQ, Settings
from embudo.functions import exact_sum, null_if_token
from embudo.operators.dedup import with_digest, without_stored
from embudo.operators.numbering import number_by_buckets
from embudo.operators.ranking import top_n
from embudo.plans.cleaning import clean
from embudo.plans.detail import check_currencies, convert, position_cuts
from embudo.streaming.ingest import publish_folder, published_batches


def _stored(spark: SparkSession, folders: list[str], name: str) -> DataFrame | None:
    """One of the tables of all given batches; None if there are none."""
    return spark.read.parquet(*[f"{folder}/{name}" for folder in folders]) if folders else None


def _together(earlier: DataFrame | None, new: DataFrame) -> DataFrame:
    return new if earlier is None else earlier.unionByName(new)


def batch_ids(batch: DataFrame, known: DataFrame | None, settings: Settings = DEFAULT) -> DataFrame:
    """`kind, id, first, number` for every id of a batch: where it appears first, and
    the number that an earlier batch gave it or null. A null id is an id too."""
    named = [F.struct(F.lit(kind).alias("kind"), null_if_token(id_col).alias("id")) for kind, id_col, _ in settings.folio_kinds]
    ids = batch.select(F.col(SEQ).alias("first"), F.inline(F.array(*named))).groupBy("kind", "id").agg(F.min("first").alias("first"))
    if known is None:
        return ids.withColumn("number", F.lit(None).cast("bigint"))
    seen = known.select(F.col("kind").alias("seen_kind"), F.col("id").alias("seen"), "number")
    same = (ids["kind"] == seen["seen_kind"]) & ids["id"].eqNullSafe(seen["seen"])
    return ids.join(seen, same, "left").select("kind", "id", "first", "number")


def new_ids(ids: DataFrame, known: DataFrame | None, cuts: list[float]) -> DataFrame:
    """`kind, id, number` for those of a batch's ids (see `batch_ids`) that have no
    number yet. Numbers go on from the highest one known, in export order."""
    number = F.col("number")
    if known is not None:
        highest = dict(known.groupBy("kind").agg(F.max("number")).collect())
        for kind, last in highest.items():
            number = F.when(F.col("kind") == kind, F.col("number") + last).otherwise(number)
    numbered = number_by_buckets(ids.where("number IS NULL").drop("number"), "first", "number", cuts, by=["kind"])
    return numbered.select("kind", "id", number.alias("number"))


def with_folios(rows: DataFrame, ids: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Adds the folio columns from a table of `kind, id, number` that has every id of the rows."""
    for kind, id_col, folio_col in settings.folio_kinds:
        of_kind = ids.where(F.col("kind") == kind).select(
            F.col("id").alias("_embudo_id"), F.concat(F.lit(f"{kind} "), F.col("number").cast("string")).alias(folio_col)
        )
        rows = rows.join(of_kind, rows[id_col].eqNullSafe(of_kind["_embudo_id"])).drop("_embudo_id")
    return rows


def add_batch(batch: DataFrame, batch_id: int, rates: DataFrame, root: str, settings: Settings = DEFAULT) -> None:
    """Adds newly arrived export rows to the detail table stored under `root`.

    Their positions must be higher than those of earlier batches. A currency
    code that is null or has no rate fails the batch before it writes anything.
    """
    spark = batch.sparkSession
    batches = published_batches(spark, root)
    if batch_id in batches or batch.isEmpty():
        return
    folders = list(batches.values())
    known = _stored(spark, folders, "ids")
    cleaned = clean(batch, settings)
    cleaned = with_digest(cleaned, [c for c in cleaned.columns if c != SEQ], "digest").select(SEQ, *REQUIRED_COLUMNS, "digest")
    cleaned = cleaned.persist(StorageLevel.DISK_ONLY)
    found = batch_ids(cleaned, known, settings).persist(StorageLevel.DISK_ONLY)

    def write(path: str) -> None:
        def put(table: DataFrame, name: str) -> DataFrame:
            table.write.parquet(f"{path}/{name}")
            return spark.read.schema(table.schema).parquet(f"{path}/{name}")

        added = put(new_ids(found, known, position_cuts(cleaned)), "ids")
        ids = found.where("number IS NOT NULL").select("kind", "id", "number").unionByName(added)
        fresh = without_stored(cleaned, _stored(spark, folders, "rows"), "digest")
        wanted = [name for name in DETAIL_COLUMNS if name != "ClasificacionZona"]
        rows = put(with_folios(convert(fresh, rates, settings), ids, settings).select(SEQ, *wanted, "digest"), "rows")
        revenue = put(rows.groupBy("Zona").agg(exact_sum("Importe_MXN").alias("revenue")), "zones")
        totals = _together(_stored(spark, folders, "zones"), revenue).groupBy("Zona").agg(exact_sum("revenue").alias("revenue"))
        leading = top_n(totals, [F.col("revenue").desc(), F.col("Zona")], settings.top_zones)
        put(leading.select("posicion", "Zona"), "leading_zones")

    try:
        check_currencies(cleaned, rates)
        publish_folder(spark, root, batch_id, write)
    finally:
        found.unpersist()
        cleaned.unpersist()


def read_detail(spark: SparkSession, root: str, settings: Settings = DEFAULT) -> DataFrame:
    """The stored detail table: `_seq` and the 19 columns of all batches so far."""
    folders = list(published_batches(spark, root).values())
    if not folders:
        raise ValueError(f"no batch has been published under {root}")
    leading = _stored(spark, folders[-1:], "leading_zones").select("Zona", F.lit(True).alias("_embudo_leads"))
    important, other = settings.zone_labels
    label = F.when(F.col("_embudo_leads"), important).otherwise(other)
    rows = _stored(spark, folders, "rows").join(F.broadcast(leading), "Zona", "left")
    return rows.withColumn("ClasificacionZona", label).select(SEQ, *DETAIL_COLUMNS)


def detail_stream(raw: DataFrame, rates: DataFrame, root: str, checkpoint_path: str,
                  settings: Settings = DEFAULT, trigger: dict | None = None) -> StreamingQuery:
    """Starts the job on a streaming DataFrame of raw export rows that arrive in
    export order. A failed batch stops it; a restart takes that batch again."""
    writer = raw.writeStream.option("checkpointLocation", checkpoint_path).foreachBatch(
        lambda batch, batch_id: add_batch(batch, batch_id, rates, root, settings)
    )
    return (writer.trigger(**trigger) if trigger else writer).start()
