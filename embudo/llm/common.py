"""Helpers shared by the corpus operators."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

ASCII_LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def byte_characters() -> list[str]:
    """The character that stands for each byte in byte-level vocabularies:
    printable bytes for themselves, the others from U+0100 on."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(byte if byte in printable else next(others)) for byte in range(256)]


def words(text: str | None) -> list[bytes]:
    """The words of a text: runs of bytes between ASCII white space, with A-Z
    in lower case. A null text has none."""
    return (text or "").encode("utf-8", "surrogatepass").translate(ASCII_LOWER).split()


def fold(id_column: str, folds: int) -> Column:
    """The fold (0 to folds - 1) a row belongs to, fixed by its identifier."""
    return F.crc32(F.col(id_column).cast("string").cast("binary")) % folds


def shared_folder(spark: SparkSession, purpose: str) -> str:
    """A new folder name under the session's checkpoint folder, which every
    executor can reach. A session without one gets a folder in its warehouse."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/checkpoints"
    return f"{root.rstrip('/')}/{purpose}-{uuid.uuid4().hex}"


def written(df: DataFrame, purpose: str) -> DataFrame:
    """Write a table to the shared folder and read it back: later steps start
    from its files, so a lost executor costs no recomputation."""
    path = shared_folder(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def with_row_keys(df: DataFrame, name: str) -> DataFrame:
    """The rows with a unique number each in a new column. They are written, so
    that a row has the same number in every later read."""
    return written(df.withColumn(name, F.monotonically_increasing_id()), "keyed-rows")


def remove_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder made by shared_folder in this run."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark._jsc.hadoopConfiguration()).delete(target, True)


def join_groups(rows: DataFrame, groups: DataFrame, key: str, size: str, total: int) -> DataFrame:
    """Inner join of rows with the one row their group has in `groups`.

    A group holding over a thousandth of all rows would fill one task. There
    are fewer than a thousand such groups, so they are broadcast; the others
    are joined by a shuffle.
    """
    large = F.col(size) > max(total // 1000, 100)
    marked = rows.join(F.broadcast(groups.where(large)), key, "left")
    rest = marked.where(F.col(size).isNull()).select(*rows.columns).join(groups.where(~large), key)
    return marked.where(F.col(size).isNotNull()).unionByName(rest)
