"""Reading the opportunity tables from a folder of Parquet datasets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from embudo.config import REQUIRED_COLUMNS, SEQ

OPPORTUNITIES = "opportunity_export"
RATES = "fx_rates"
EXPORT_LINES = "export_lines"


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The dataset `<root>/<name>.parquet`."""
    return spark.read.parquet(table_path(root, name))


def check_required(df: DataFrame, required: tuple[str, ...] = REQUIRED_COLUMNS) -> DataFrame:
    """Fails naming the first required column the frame lacks."""
    present = set(df.columns)
    for name in required:
        if name not in present:
            raise ValueError(f"required column missing: {name}")
    return df


def read_opportunities(spark: SparkSession, root: str) -> DataFrame:
    """The raw opportunity export: `_seq` (export order) plus text columns."""
    return check_required(read_table(spark, root, OPPORTUNITIES), (SEQ,) + REQUIRED_COLUMNS)


def read_rates(spark: SparkSession, root: str) -> DataFrame:
    """Currency rates: `currency` and `rate`, MXN per unit."""
    return read_table(spark, root, RATES)


def read_export_lines(spark: SparkSession, root: str) -> DataFrame:
    """Raw lines of CSV export files: `file_name`, `line_no`, `line`."""
    return read_table(spark, root, EXPORT_LINES)
