"""Exact deduplication with stateful streaming.

Arriving documents are reduced to a digest, an identifier and a locator (the
file that holds the text). A streaming aggregation on RocksDB keeps, without
expiry, one state entry per digest: the identifier and locator of the document
that stays and the number of copies seen. Texts never enter the state. Where a
digest was seen again, the full texts are compared, and texts that only share
the digest are told apart.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from embudo.llm.common import join_groups, read_table, shared_folder, with_row_keys, written

STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Else each partition's store reserves some megabytes of disk in advance.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}


def sha256(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def arrivals(docs: DataFrame, *, id: str, text: str, digest: Callable[[Column], Column]) -> DataFrame:
    """Digest, identifier and locator of each document; a null text counts as empty."""
    return docs.select(
        F.col(id).alias("id"),
        digest(F.coalesce(F.col(text), F.lit(""))).alias("digest"),
        F.input_file_name().alias("locator"),
    )


def follow(stream: DataFrame, folder: str) -> DataFrame:
    """Run the arrivals that are there through the keyed state and return one
    row per digest: `digest, keep_id, locator, group_size`.

    `folder` keeps the state and the published changes; a later call with the
    same folder goes on from there and reads only new arrivals.
    """
    spark = stream.sparkSession
    state = stream.groupBy("digest").agg(
        F.max(F.struct("id", "locator")).alias("kept"), F.count("*").alias("group_size")
    )
    changes = state.select("digest", F.col("kept.id").alias("keep_id"), "kept.locator", "group_size")

    def publish(batch: DataFrame, number: int) -> None:
        batch.write.mode("overwrite").parquet(f"{folder}/changes/batch={number}")

    before = {name: spark.conf.get(name, None) for name in STATE_SETTINGS}
    for name, value in STATE_SETTINGS.items():
        spark.conf.set(name, value)
    try:
        query = (
            changes.writeStream.outputMode("update")
            .option("checkpointLocation", f"{folder}/state")
            .trigger(availableNow=True)
            .foreachBatch(publish)
            .start()
        )
        query.awaitTermination()
    finally:
        for name, value in before.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
    published = spark.read.schema(changes.schema.add("batch", "long")).parquet(f"{folder}/changes")
    latest = F.max(F.struct("batch", "keep_id", "locator", "group_size")).alias("latest")
    return published.groupBy("digest").agg(latest).select("digest", "latest.keep_id", "latest.locator", "latest.group_size")


def exact_copies(
    docs: DataFrame,
    *,
    id: str = "doc_id",
    text: str = "text",
    digest: Callable[[Column], Column] = sha256,
    files_per_batch: int = 1000,
) -> DataFrame:
    """Groups of documents with identical texts: one row `id, digest, keep_id,
    group_size` per document, where the document with the largest identifier
    stays.

    Null texts count as empty; empty texts are copies of each other. Rows that
    repeat an identifier count as copies in the group size and stay or go
    together. A row without identifier never stays while another copy has one.
    An empty table gives no rows, and other columns are ignored.
    """
    spark = docs.sparkSession
    folder = shared_folder(spark, "exact-dedup")
    landed = arrivals(docs, id=id, text=text, digest=digest)
    landed.write.parquet(f"{folder}/arrivals")
    landed = spark.read.schema(landed.schema).parquet(f"{folder}/arrivals")
    stream = (
        spark.readStream.schema(landed.schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(f"{folder}/arrivals")
    )
    total = landed.count()
    if not total:
        return landed.select("id", "digest", F.col("id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"))
    groups = follow(stream, folder).drop("locator")
    members = written(join_groups(landed.drop("locator"), groups, "digest", "group_size", total), "copies")
    members = members.select("id", "digest", "keep_id", "group_size")

    # Full texts of documents whose digest came more than once. Equal texts are
    # folded in each partition before the shuffle, so a large group stays small.
    hits = members.where(F.col("group_size") > 1).select("id", "digest").distinct()
    texts = docs.select(F.col(id).alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    held = texts.join(hits, texts["id"].eqNullSafe(hits["id"])).select(texts["id"], "digest", "text")
    held = held.where(digest(F.col("text")) == F.col("digest"))
    differing = written(
        held.groupBy("digest")
        .agg(F.min("text").alias("first"), F.max("text").alias("last"))
        .where("first <> last")
        .select("digest"),
        "differing",
    )
    if differing.isEmpty():
        return members
    apart = held.join(differing, "digest", "left_semi")
    regrouped = apart.groupBy("digest", "text").agg(F.max("id").alias("keep_id"), F.count("*").alias("group_size"))
    return members.join(differing, "digest", "left_anti").unionByName(
        apart.join(regrouped, ["digest", "text"]).select("id", "digest", "keep_id", "group_size")
    )


def without_copies(docs: DataFrame, *, id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row for each distinct text, with all its columns: the row with the
    largest identifier. Rows are told apart even if they share an identifier or
    have none; one of them stays, and a row with an identifier goes before one
    without."""
    keyed = with_row_keys(docs, "_embudo_row")
    rows = keyed.select(F.struct(F.col(id).alias("id"), "_embudo_row").alias("key"), F.col(text).alias("text"))
    found = exact_copies(rows, id="key", text="text").select("id._embudo_row", F.col("keep_id._embudo_row").alias("kept"))
    dropped = found.where("_embudo_row <> kept").select("_embudo_row")
    return keyed.join(dropped, "_embudo_row", "left_anti").select(*docs.columns)


def document_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents repeat the whole text of another, and which of them stays."""
    found = exact_copies(read_table(spark, tables_dir, "documents"))
    return found.select(
        F.col("id").alias("doc_id"),
        "keep_id",
        "group_size",
        (F.col("id") == F.col("keep_id")).alias("kept"),
        F.col("digest").alias("text_sha256"),
    )


DOCUMENT_COPIES_SQL = """
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW same AS (PARTITION BY coalesce(text, ''))
"""
