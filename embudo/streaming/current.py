"""A stored table with the latest version of every opportunity.

A batch publishes its own rows and a list of the rows, stored earlier or its own,
that a later version replaces. Both lie in one folder, renamed into place in one
step; readers leave the listed rows out. So nothing stored is rewritten. A batch
that fails changes nothing, and one that is replayed after a restart is not merged
twice. Rows are divided into buckets by opportunity id, and a batch looks for
earlier versions in the buckets it touches alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from embudo.config import DEFAULT, SEQ, Settings
from embudo.operators.dedup import with_digest
from embudo.plans.cleaning import CLEANED_CTES_SQL, repair_rows
from embudo.streaming.ingest import DIGEST, publish_folder, published_batches

ID = "IdOportunidad"


def latest_versions(rows: DataFrame, key: str, order_col: str = SEQ) -> DataFrame:
    """Of rows with the same key the one that came last. Rows without a key have
    no versions: of equal ones the first stays, with its digest in a further column."""
    keyed = with_digest(rows, [name for name in rows.columns if name != order_col], DIGEST)
    alone = F.col(key).isNull()
    best = keyed.groupBy(F.col(key).alias("_embudo_key"), F.when(alone, F.col(DIGEST)).alias(DIGEST)).agg(
        F.min_by(F.struct(*rows.columns), F.when(alone, F.col(order_col)).otherwise(-F.col(order_col))).alias("_embudo_row")
    )
    return best.select("_embudo_row.*", DIGEST)


def table_folder(spark: SparkSession, root: str, buckets: int) -> str:
    """The folder of the table under `root`; fails if it has another number of buckets."""
    path = spark._jvm.org.apache.hadoop.fs.Path(f"{root.rstrip('/')}/buckets-*")
    found = path.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(path) or ()
    names = {status.getPath().getName() for status in found}
    if names - {f"buckets-{buckets}"}:
        raise ValueError(f"the table under {root} is divided into {', '.join(sorted(names))}")
    return f"{root.rstrip('/')}/buckets-{buckets}"


def replaced_rows(new: DataFrame, stored: DataFrame) -> DataFrame:
    """Batch, id and digest of each row that gives way to another with its id or,
    without an id, to an equal one."""
    names = ("batch", ID, DIGEST)
    position, earlier = F.col(f"new.{SEQ}"), F.col(f"old.{SEQ}")
    stays = F.when(F.col(f"new.{ID}").isNull(), position < earlier).otherwise(position > earlier)
    new_row, old_row = (F.struct(*[F.col(f"{side}.{name}").alias(name) for name in names]) for side in ("new", "old"))
    same = F.col(f"new.{ID}").eqNullSafe(F.col(f"old.{ID}")) & F.col(f"new.{DIGEST}").eqNullSafe(F.col(f"old.{DIGEST}"))
    pairs = new.alias("new").join(stored.alias("old"), same)
    return pairs.select(F.when(stays, old_row).otherwise(new_row).alias("loser")).select("loser.*")


def stored_rows(spark: SparkSession, folder: str, batches: list[str]) -> DataFrame:
    """All rows of the given batches, replaced ones too."""
    return spark.read.option("basePath", folder).parquet(*batches).withColumn("batch", F.col("batch").cast("long"))


def merge_batch(batch: DataFrame, batch_id: int, root: str, buckets: int = 64, settings: Settings = DEFAULT) -> None:
    """Merges newly arrived export rows into the table stored under `root`.

    `buckets` stays the same for the life of a table. Choose so many that a
    batch's rows of one bucket fit a task."""
    spark = batch.sparkSession
    folder = table_folder(spark, root, buckets)
    batches = published_batches(spark, folder)
    if batch_id in batches or batch.isEmpty():
        return

    def write(path: str) -> None:
        bucket = F.pmod(F.xxhash64(ID, DIGEST), F.lit(buckets)).cast("int")
        rows = latest_versions(repair_rows(batch, settings), ID).withColumn("bucket", bucket)
        rows.repartition("bucket").write.partitionBy("bucket").parquet(path)
        new = spark.read.schema(rows.schema).parquet(path).withColumn("batch", F.lit(batch_id).cast("long"))
        if batches:
            touched = [row.bucket for row in new.select("bucket").distinct().collect()]
            stored = stored_rows(spark, folder, list(batches.values())).where(F.col("bucket").isin(touched))
        else:
            stored = new.where(F.lit(False))
        replaced_rows(new, stored).write.parquet(f"{path}/_replaced")

    publish_folder(spark, folder, batch_id, write)


def read_current(spark: SparkSession, root: str, buckets: int = 64) -> DataFrame:
    """The latest version of every opportunity that has arrived so far."""
    folder = table_folder(spark, root, buckets)
    batches = list(published_batches(spark, folder).values())
    if not batches:
        raise ValueError(f"no batch has been merged under {root}")
    rows = stored_rows(spark, folder, batches)
    replaced = spark.read.parquet(*[f"{batch}/_replaced/*.parquet" for batch in batches])
    same = [rows[name].eqNullSafe(replaced[name]) for name in ("batch", ID, DIGEST)]
    return rows.join(replaced, same[0] & same[1] & same[2], "left_anti").drop("batch", "bucket", DIGEST)


def current_stream(raw: DataFrame, root: str, checkpoint_path: str, buckets: int = 64,
                   settings: Settings = DEFAULT, trigger: dict | None = None) -> StreamingQuery:
    """Starts the job on a streaming DataFrame of raw export rows."""
    writer = raw.writeStream.option("checkpointLocation", checkpoint_path).foreachBatch(
        lambda batch, batch_id: merge_batch(batch, batch_id, root, buckets, settings)
    )
    return (writer.trigger(**trigger) if trigger else writer).start()


# DuckDB SQL stating the table once the whole export has arrived.
CURRENT_OPPORTUNITIES_SQL = CLEANED_CTES_SQL + """
SELECT * FROM repaired WHERE IdOportunidad IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY IdOportunidad ORDER BY _seq DESC) = 1
UNION ALL
SELECT * FROM cleaned WHERE IdOportunidad IS NULL"""
