"""Joining currency rates to rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_rate(df: DataFrame, rates: DataFrame, code: Column, out: str) -> DataFrame:
    """Adds `out`, the rate (double) of each row's currency `code`, null where
    there is none. Spark broadcasts the rates if they are small. A currency
    with two rates, or one that is null, fails the query."""
    found = rates.groupBy("currency").agg(
        F.min("rate").alias("_embudo_low"), F.max("rate").alias("_embudo_high"), F.count_if(F.col("rate").isNull()).alias("_embudo_nulls")
    )
    one = (F.col("_embudo_low") == F.col("_embudo_high")) & (F.col("_embudo_nulls") == 0)
    broken = F.raise_error(F.concat(F.lit("currency without one clear rate: "), F.coalesce("currency", F.lit("null"))))
    found = found.select(
        F.col("currency").alias("_embudo_currency"), F.when(one, F.col("_embudo_low")).otherwise(broken).cast("double").alias(out)
    )
    return df.join(found, code == F.col("_embudo_currency"), "left").drop("_embudo_currency")
